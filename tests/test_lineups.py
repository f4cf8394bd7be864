"""Plus-minus against a minute-by-minute replay of made-up games."""

import random

from starhouse.plans.lineups import player_plus_minus


def replay(lineups, events):
    """Walk through each game; players who leave in a minute still see its goals, those who enter don't."""
    table = {}
    games = {g for _, g, _, _, kind in lineups if kind == "starting_lineup"}
    for game in games:
        own = sorted({e[1:] for e in events if e[1] == game and e[3] in ("Goals", "Substitutions")} , key=str)
        if any(minute is None or minute < 0 for _, minute, *_ in own):
            continue
        pitch = {(club, player) for _, g, club, player, kind in lineups if g == game and kind == "starting_lineup"}
        seen, left = set(pitch), set()
        count = {key: [0, 0] for key in pitch}
        for minute in range(121):
            goals = [e for e in events if e[1] == game and e[2] == minute and e[3] == "Goals"]
            goals = {e[0]: e for e in goals}.values()
            for club, player in pitch - left:
                for goal in goals:
                    if goal[4] is not None:
                        count[club, player][goal[4] != club] += 1
            changes = [e for e in events if e[1] == game and e[2] == minute and e[3] == "Substitutions" and e[4] is not None]
            for _, _, _, _, club, _, enters in changes:
                if enters is not None and (club, enters) not in seen:
                    seen.add((club, enters))
                    pitch.add((club, enters))
                    count[club, enters] = [0, 0]
            left |= {(club, out) for _, _, _, _, club, out, _ in changes if (club, out) in pitch}
        for (club, player), (scored, conceded) in count.items():
            total = table.setdefault((player, club), [0, 0, 0])
            for i, n in enumerate((1, scored, conceded)):
                total[i] += n
    return {key: (*total, total[1] - total[2]) for key, total in table.items()}


def test_plus_minus_matches_a_replay(spark):
    rng = random.Random(6)
    lineups, events = [], []
    for game in range(60):
        for club in (1, 2):
            if game != 7:
                lineups += [(f"l{game}{club}{p}", game, club, 10 * club + p, "starting_lineup") for p in range(4)]
            lineups += [(f"s{game}{club}{p}", game, club, 10 * club + p, "substitutes") for p in range(4, 7)]
        for i in range(rng.randint(0, 14)):
            kind = rng.choice(["Goals", "Goals", "Substitutions", "Substitutions", "Cards"])
            minute = rng.choice([0, 10, 10, 11, 45, 90, 120] * 8 + [-1, None])
            club = rng.choice([1, 2, 1, 2, 1, 2, None])
            player, enters = (10 * (club or 1) + rng.randint(0, 6) for _ in range(2))
            events.append((f"e{game}.{i}", game, minute, kind, club, player, enters if kind == "Substitutions" else None))
    found = player_plus_minus(
        spark.createDataFrame(lineups + lineups[:9], "game_lineups_id string, game_id long, club_id long, player_id long, type string"),
        spark.createDataFrame(events + events[:50], "game_event_id string, game_id long, minute int, type string, club_id long, player_id long, player_in_id long"),
    ).collect()
    assert {(r.player_id, r.club_id): tuple(r)[2:] for r in found} == replay(lineups, events)
