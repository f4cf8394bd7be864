"""Club strengths against Newton's method on the same equations, on made-up leagues with few links."""

import random

import numpy as np
import pytest

from starhouse.plans.strength import club_strength_rating

SCHEMA = "home_club_id string, away_club_id string, home_club_goals string, away_club_goals string"


def made_up_games():
    rng, rows = random.Random(1), []
    for league in range(6):
        for _ in range(80):
            a, b = rng.sample(range(6), 2)
            rows.append((league * 100 + a + 1, league * 100 + b + 1, rng.randint(0, 3) + (a > b), rng.randint(0, 3)))
        if league:
            rows.append((league * 100 + 1, league * 100 - 99, 2, 0))
    return rows + [(900, 1, 5, 0)]


def solved(rows):
    clubs = sorted({club for row in rows for club in row[:2]})
    met, wins = np.zeros((len(clubs),) * 2), np.zeros(len(clubs))
    for home, away, goals, others in rows:
        i, j = clubs.index(home), clubs.index(away)
        met[i, j] += 1
        met[j, i] += 1
        won = (1 + np.sign(goals - others)) / 2
        wins[i] += won
        wins[j] += 1 - won
    x = np.zeros(len(clubs))
    for _ in range(60):
        share, alone = 1 / (1 + np.exp(x[None] - x[:, None])), 1 / (1 + np.exp(-x))
        gap = wins + 1 - (met * share).sum(1) - 2 * alone
        slope = met * share * (1 - share)
        x += np.clip(np.linalg.solve(np.diag(slope.sum(1) + 2 * alone * (1 - alone)) - slope, gap), -1, 1)
    assert np.abs(gap).max() < 1e-9
    return dict(zip(clubs, np.exp(x))), dict(zip(clubs, wins))


def test_strengths_solve_the_equations(spark):
    rows = made_up_games()
    strength, wins = solved(rows)
    text = [(str(a), f"{b}.0", str(x), str(y)) for a, b, x, y in rows]
    odd = [("1", "1", "2", "0"), (None, "2", "1", "0"), ("1", "2", "x", "0"), ("1", "2", "1", None)]
    found = {r.club_id: r for r in club_strength_rating(spark.createDataFrame(text + odd, SCHEMA)).collect()}
    assert found.keys() == strength.keys() and all(found[c].wins == w for c, w in wins.items())
    assert all(found[c].strength == pytest.approx(s, rel=1e-5) for c, s in strength.items())
    turned = spark.createDataFrame([(b, a, y, x) for a, b, x, y in text], SCHEMA)
    assert all(r.strength == pytest.approx(strength[r.club_id], rel=1e-5) for r in club_strength_rating(turned).collect())


def test_clubs_are_rated_closer_than_the_solver_gets(spark):
    rows = made_up_games()
    strength, _ = solved(rows)
    frame = spark.createDataFrame([tuple(map(str, row)) for row in rows], SCHEMA)
    found = club_strength_rating(frame, tolerance=1e-11).collect()
    assert all(r.strength == pytest.approx(strength[r.club_id], rel=1e-9) for r in found)


def test_too_few_iterations_raise(spark):
    frame = spark.createDataFrame([tuple(map(str, row)) for row in made_up_games()], SCHEMA)
    with pytest.raises(RuntimeError):
        club_strength_rating(frame, max_iterations=2)
    assert club_strength_rating(frame.limit(0)).count() == 0
