"""Transfer questions on small made-up rows whose answers are written out."""

from datetime import date

from starhouse.plans import transfers as T

TRANSFER = (
    "player_id long, transfer_date date, from_club_id long, to_club_id long, from_club_name string, "
    "to_club_name string, transfer_fee double, market_value_in_eur double"
)


def test_subtotals_and_unknown_leagues_stay_apart(spark):
    day = date(2020, 5, 1)
    rows = [(1, day, 5, 10, None, None, 2.0, None), (1, day, 5, 11, None, None, None, None), (2, day, 5, None, None, None, 3.0, 4.0)]
    clubs = spark.createDataFrame([(10, "L1"), (11, None)], "club_id long, domestic_competition_id string")
    players = spark.createDataFrame([(1, "Attack")], "player_id long, position string")
    found = T.transfer_cube(spark.createDataFrame(rows, TRANSFER), clubs, players).collect()
    by_league = {r.league: r.transfers for r in found if r.level == "league"}
    assert by_league == {"L1": 1, None: 2}
    assert [(r.transfers, r.total_transfer_fee, r.total_market_value) for r in found if r.level == "all"] == [(3, 5.0, 4.0)]
    levels = {}
    for r in found:
        levels[r.level] = levels.get(r.level, 0) + r.transfers
    assert len(levels) == 8 and set(levels.values()) == {3}


def test_club_ids_come_from_names_however_they_are_spelled(spark):
    day = date(2020, 5, 1)
    rows = [
        (1, day, None, 2, " café  fc", "Two", None, None),       # listed in clubs, decomposed accent there
        (2, day, None, None, "Twin", "TWO", 1.0, None),               # two ids bear the first, one the second
        (3, day, 7, None, "Seven", "nobody", None, None),
        (3, day, 7, None, "Seven", "nobody", None, None),
        (4, day, None, 7, None, "other name", None, None),
        (5, day, None, 1, "seven", "  ", None, None),                 # only a transfer shows the id
    ]
    clubs = spark.createDataFrame(
        [(1, "Café FC"), (3, "Twin"), (4, "twin "), (9, None)], "club_id long, name string"
    )
    found = T.resolve_transfer_clubs(spark.createDataFrame(rows, TRANSFER), clubs).collect()
    assert sorted((r.player_id, r.from_club_id, r.from_club_status, r.to_club_id, r.to_club_status) for r in found if r.player_id != 2) == [
        (1, 1, "resolved", 2, "given"), (3, 7, "given", None, "unknown"), (3, 7, "given", None, "unknown"),
        (4, None, "unknown", 7, "given"), (5, 7, "resolved", 1, "given"),
    ]
    second = next(r for r in found if r.player_id == 2)
    assert (second.from_club_id, second.from_club_status, second.to_club_id, second.to_club_status) == (None, "ambiguous", 2, "resolved")


def test_a_signing_is_judged_until_the_next_transfer_day(spark):
    may, june, july = date(2020, 5, 1), date(2020, 6, 1), date(2020, 7, 1)
    rows = [
        (1, may, 5, 6, None, None, 10.0, None), (1, may, 5, 6, None, None, 10.0, None),  # a repeated row
        (1, may, 6, 8, None, None, None, None),                                          # the same day
        (1, june, 6, 7, None, None, 25.0, None), (1, june, 6, 9, None, None, 30.0, None),
    ]
    played = [
        (1, 6, may, 1, None, 90), (1, 6, date(2020, 5, 31), 2, 1, 45), (1, 6, june, 5, 5, 90),  # sold that day
        (1, 7, july, 1, 0, 10), (1, 8, date(2020, 4, 1), 9, 9, 90), (1, None, may, 3, 3, 90),
    ]
    appearances = spark.createDataFrame(
        played + played[:1], "player_id long, player_club_id long, date date, goals int, assists int, minutes_played int"
    )
    found = T.transfer_outcome(spark.createDataFrame(rows, TRANSFER), appearances).collect()
    assert {(r.transfer_date, r.to_club_id): tuple(r)[5:] for r in found} == {
        (may, 6): (june, 2, 3, 1, 135, 30.0, 20.0), (may, 8): (june, 0, 0, 0, 0, None, None),
        (june, 7): (None, 1, 1, 0, 10, None, None), (june, 9): (None, 0, 0, 0, 0, None, None),
    }
    assert len(found) == 4
