"""Players like a given one: the nearest in the same position by age, height and output per 90 minutes.

The search is exact without comparing everyone. Each position is cut into slabs of players who are alike
in all traits. A player's nearest in their own slab give a distance beyond which nobody is of interest, and
only slabs closer than that are searched as well. Slabs keep their size however many players there are, and
so does the number of them that a search touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage
from starhouse.sources.tables import read_table

NEAREST = 10
MIN_MINUTES = 900
SLAB_PLAYERS = 4096
TRAITS = ("born", "height", "goals", "assists", "cards")

_FOUND = "player_id long, similar_player_id long, distance double"
_PLACED = f"player_id long, slab int, {', '.join(f'{c} double' for c in TRAITS)}"
_AT_ONCE = 1 << 17  # distances that a task holds; so many stay in a processor's cache
_CUT_BY = 200_000  # players, drawn at random, whose traits decide where slabs are cut


def player_traits(players: DataFrame, appearances: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """``(player_id, position, traits)`` of every regular player, each trait divided by its standard
    deviation in the position; one without spread is 0 for all."""
    played = appearances.dropDuplicates().groupBy("player_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("goals", "assists", "minutes_played")],
        F.sum(F.coalesce("yellow_cards", F.lit(0)) + F.coalesce("red_cards", F.lit(0))).alias("cards"),
    ).filter(F.col("minutes_played") >= min_minutes)
    regular = (
        players.filter("position IS NOT NULL AND date_of_birth IS NOT NULL AND height_in_cm > 0")
        .select("player_id", "position", F.datediff("date_of_birth", F.lit("1970-01-01").cast("date")).alias("born"),
                F.col("height_in_cm").alias("height"))
        .join(played, "player_id")
        .select("player_id", "position", "born", "height", *[
            (90.0 * F.col(c) / F.col("minutes_played")).alias(c) for c in ("goals", "assists", "cards")
        ])
    )
    spread = regular.groupBy("position").agg(*[F.stddev_pop(c).alias(f"{c}_spread") for c in TRAITS])
    return regular.join(spread, "position").select("player_id", "position", F.array(*[
        F.when(F.col(f"{c}_spread") > 0, F.col(c) / F.col(f"{c}_spread")).otherwise(0.0) for c in TRAITS
    ]).alias("traits"))


def _slabs(points: np.ndarray, most: int, numbers: Iterator[int]) -> int | tuple:
    """``points`` cut in two, again and again, along the trait that differs most, until at most ``most``
    are left: ``(trait, cut, up to the cut, above it)``, or the number of a slab."""
    trait = int(points.std(0).argmax()) if len(points) > most else 0
    values = points[:, trait]
    cut = min(np.median(values), values.mean())  # both sides get some, however many have the largest value
    low = values <= cut
    if len(points) <= most or low.all():
        return next(numbers)
    return trait, cut, _slabs(points[low], most, numbers), _slabs(points[~low], most, numbers)


def _touched(
    slabs: int | tuple, rows: np.ndarray, points: np.ndarray, reach: np.ndarray, away: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Each slab with the ``rows`` that are no farther from it than their ``reach``. ``away`` holds how
    far they are from the part in ``slabs``, trait by trait."""
    if isinstance(slabs, int):
        yield rows, slabs
        return
    trait, cut, low, high = slabs
    beyond = points[rows, trait] - cut
    for part, distance in ((low, beyond), (high, -beyond)):
        farther = away.copy()
        farther[:, trait] = np.maximum(farther[:, trait], distance)
        near = (farther**2).sum(1) <= reach[rows] ** 2
        if near.any():
            yield from _touched(part, rows[near], points, reach, farther[near])


def _in_slabs(frame: pd.DataFrame, slabs: dict[str, int | tuple], reach: np.ndarray) -> pd.DataFrame:
    """Rows of ``frame`` with the number of every slab in their position within ``reach``."""
    points, found = frame[[*TRAITS]].to_numpy(), []
    for position, rows in frame.groupby("position").indices.items():
        for near, slab in _touched(slabs[position], rows, points, reach, np.zeros((len(rows), len(TRAITS)))):
            found.append(frame.iloc[near].assign(slab=slab))
    return pd.concat(found) if found else frame.assign(slab=0)


def _nearest(asked: pd.DataFrame, stored: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """For each row of ``asked`` its nearest in ``stored``, itself left out, no farther than its ``reach``."""
    out = [pd.DataFrame({"player_id": [], "similar_player_id": [], "distance": []})]
    stored = stored.sort_values("player_id")  # of equally distant ones the first are taken
    ids, points = stored["player_id"].to_numpy(), stored[[*TRAITS]].to_numpy()
    owns, places, reaches = asked["player_id"].to_numpy(), asked[[*TRAITS]].to_numpy(), asked["reach"].to_numpy()
    rows = max(1, _AT_ONCE // max(1, len(ids)))
    for i in range(0, len(asked) if len(ids) else 0, rows):
        own, place, reach = owns[i : i + rows], places[i : i + rows], reaches[i : i + rows]
        distance = np.sqrt(sum((place[:, None, k] - points[None, :, k]) ** 2 for k in range(len(TRAITS))))
        distance[own[:, None] == ids[None]] = np.inf
        if len(ids) > nearest:
            reach = np.minimum(reach, np.partition(distance, nearest - 1, axis=1)[:, nearest - 1])
        close = (distance <= reach[:, None]) & np.isfinite(distance)
        for row in np.nonzero(close.sum(1) > nearest)[0]:  # equally distant ones
            close[row, np.argsort(distance[row], kind="stable")[nearest:]] = False
        at, column = np.nonzero(close)
        out.append(pd.DataFrame({
            "player_id": own[at], "similar_player_id": ids[column], "distance": distance[at, column]
        }))
    return pd.concat(out[1:] or out)


def similar_players(
    players: DataFrame, appearances: DataFrame, nearest: int = NEAREST, min_minutes: int = MIN_MINUTES,
    slab_players: int = SLAB_PLAYERS,
) -> DataFrame:
    """``(player_id, rank, similar_player_id, distance)``: for every regular player the ``nearest`` others
    in the same position, fewer if there are fewer. Of equally distant ones the smaller id comes first.
    """
    traits = cut_lineage(player_traits(players, appearances, min_minutes), "player-traits").select(
        "player_id", "position", *[F.col("traits")[i].alias(c) for i, c in enumerate(TRAITS)]
    )
    # Who is drawn only moves the cuts; everybody is put into a slab and searched.
    share = min(1.0, _CUT_BY / max(1, traits.count()))
    drawn = (traits.sample(share, seed=1) if share < 1 else traits).toPandas()
    numbers = count()
    slabs = {
        position: _slabs(group[[*TRAITS]].to_numpy(), max(1, int(slab_players * share)), numbers)
        for position, group in drawn.groupby("position")
    }
    # A position of which nobody was drawn is one slab.
    slabs |= {r.position: next(numbers) for r in traits.select("position").distinct().collect() if r.position not in slabs}
    tasks = max(1, next(numbers))  # a slab is little data but much work, so small ones must not be put together

    def home(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # On a cut two slabs are equally close; the first is home.
            placed = _in_slabs(frame, slabs, np.zeros(len(frame)))
            yield placed[~placed.index.duplicated()]

    def inside(group: pd.DataFrame) -> pd.DataFrame:
        return _nearest(group.assign(reach=np.inf), group, nearest)

    def searches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = _in_slabs(frame, slabs, frame["reach"].to_numpy())
            yield found.loc[found["slab"] != found["home"], ["player_id", "slab", *TRAITS, "reach"]]

    def beside(asked: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        return _nearest(asked, group, nearest)

    placed = cut_lineage(traits.mapInPandas(home, f"{_PLACED}, position string"), "player-slabs")
    stored = placed.drop("position").repartition(tasks, "slab")
    own = cut_lineage(stored.groupBy("slab").applyInPandas(inside, _FOUND), "nearest")
    reach = own.groupBy("player_id").agg(F.max("distance").alias("reach"), F.count(F.lit(1)).alias("n"))
    # A little more, so that rounding at a slab's edge loses nobody.
    limit = F.when(F.col("n") == nearest, F.col("reach") * (1 + 1e-9)).otherwise(float("inf"))
    asked = (
        placed.withColumnRenamed("slab", "home").join(reach, "player_id", "left")
        .withColumn("reach", F.coalesce(limit, F.lit(float("inf")))).drop("n")
        .mapInPandas(searches, f"{_PLACED}, reach double").repartition(tasks, "slab")
    )
    others = asked.groupBy("slab").cogroup(stored.groupBy("slab")).applyInPandas(beside, _FOUND)
    rank = F.row_number().over(Window.partitionBy("player_id").orderBy("distance", "similar_player_id"))
    return own.unionByName(others).withColumn("rank", rank).filter(F.col("rank") <= nearest).select(
        "player_id", "rank", "similar_player_id", "distance"
    )


def run_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_players(read_table(spark, data_dir, "players"), read_table(spark, data_dir, "appearances"))
