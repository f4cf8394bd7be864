"""The nearest players against all distances, however the positions are cut into slabs."""

from itertools import count

import numpy as np
import pandas as pd
import pytest

from starhouse.plans.similar import TRAITS, _in_slabs, _slabs, player_traits, similar_players
from tests.oracle import duck

TRAITS_SQL = """
WITH a AS (
  SELECT player_id, coalesce(sum(goals), 0) AS goals, coalesce(sum(assists), 0) AS assists, sum(minutes_played) AS m,
         sum(coalesce(yellow_cards, 0) + coalesce(red_cards, 0)) AS cards
  FROM (SELECT DISTINCT * FROM appearances) GROUP BY player_id HAVING sum(minutes_played) >= 900)
SELECT player_id, position, date_of_birth - DATE '1970-01-01', height_in_cm, 90.0 * goals / m, 90.0 * assists / m, 90.0 * cards / m
FROM players JOIN a USING (player_id)
WHERE position IS NOT NULL AND date_of_birth IS NOT NULL AND height_in_cm > 0
"""


@pytest.mark.parametrize("dataset, slab_players", [("odd", 4096), ("odd", 9), ("sf0.1", 150)])
def test_nearest_players_match_all_distances(spark, data_root, dataset, slab_players):
    tables = [spark.read.parquet(f"{data_root}/{dataset}/{t}.parquet") for t in ("players", "appearances")]
    groups = {}
    for player, position, *traits in duck(f"{data_root}/{dataset}").sql(TRAITS_SQL).fetchall():
        groups.setdefault(position, []).append((player, [float(t) for t in traits]))
    found = {}
    for r in similar_players(*tables, slab_players=slab_players).orderBy("rank").collect():
        found.setdefault(r.player_id, []).append((r.rank, r.similar_player_id, r.distance))
    assert found.keys() == {player for group in groups.values() for player, _ in group}
    for group in groups.values():
        ids, points = [p for p, _ in group], np.array([t for _, t in group])
        points = points / np.where(points.std(0) > 0, points.std(0), np.inf)
        for i, player in enumerate(ids):
            distances = np.sqrt(((points - points[i]) ** 2).sum(1))
            rank, similar, got = zip(*found[player])
            assert rank == tuple(range(1, min(10, len(ids) - 1) + 1)) and player not in similar
            assert got == pytest.approx(np.sort(np.delete(distances, i))[:10], abs=1e-9)
            assert got == pytest.approx([distances[ids.index(s)] for s in similar], abs=1e-9)


def test_no_regular_players_give_no_rows(spark, data_root):
    players, appearances = (spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("players", "appearances"))
    assert player_traits(players, appearances, 10**9).count() == 0
    assert similar_players(players, appearances.limit(0)).count() == 0


def test_a_search_reads_few_of_many_slabs():
    points = np.random.default_rng(1).normal(size=(30_000, len(TRAITS)))  # made-up traits
    slabs = {"Attack": _slabs(points, 300, numbers := count())}
    asked = pd.DataFrame(points[:200], columns=TRAITS).assign(position="Attack")
    reach = np.array([np.sort(np.sqrt(((points - point) ** 2).sum(1)))[10] for point in points[:200]])
    assert next(numbers) >= 100
    assert len(_in_slabs(asked, slabs, reach)) < 15 * len(asked)
