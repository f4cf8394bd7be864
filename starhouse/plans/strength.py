"""Playing strength of clubs from all their results, opponents taken into account.

The strength s of a club says how it fares against others: against a club of strength t it is expected
to take s / (s + t) of the wins. These are the odds of a logistic regression with one coefficient per
club, the logarithm of its strength, fitted to all games; Spark's own solver finds it. Each club also
gets one win and one loss against a club of strength 1, which ties all clubs to one scale and keeps
those that won or lost everything finite.

The solver compares sums over all games, in which a small error of one club among thousands is lost to
rounding. So what it returns is put into the equations, and Newton's method takes away what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.keys import with_dense_key
from starhouse.functions.text import parse_integer_text
from starhouse.session import cut_lineage
from starhouse.sources.tables import read_table

#: How far a strength may be from the exact solution, relative to itself.
TOLERANCE = 1e-5
MAX_ITERATIONS = 2000
#: Passes over the pairs that may follow the solver; a dozen is usual.
MAX_CORRECTIONS = 100


def _pairings(games: DataFrame) -> DataFrame:
    """``(a, b, games, wins)``: every pair of clubs that met, in both orders, with a's wins; a draw is
    half a win."""
    goals, others = parse_integer_text("home_club_goals"), parse_integer_text("away_club_goals")
    played = games.select(
        parse_integer_text("home_club_id").alias("a"), parse_integer_text("away_club_id").alias("b"),
        F.when(goals > others, 1.0).when(goals == others, 0.5).when(goals < others, 0.0).alias("won"),
    ).filter("a <> b AND won IS NOT NULL")
    met = played.groupBy("a", "b").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
    turned = met.select(F.col("b").alias("a"), F.col("a").alias("b"), "games", (F.col("games") - F.col("wins")).alias("wins"))
    return met.unionByName(turned).groupBy("a", "b").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))


def _corrected(links: DataFrame, wins: np.ndarray, x: np.ndarray, tolerance: float, passes: int) -> np.ndarray:
    """``x``, the logarithms of the strengths, brought within ``tolerance`` of the solution.

    ``links`` has ``(own, other, games)`` for every pair of clubs that met, in both orders. Each Newton
    step is solved by conjugate gradients, with one pass over ``links`` per iteration. The driver holds
    a few numbers per club, as it does for the coefficients of any regression.
    """
    spark = links.sparkSession

    def sums(step: np.ndarray) -> np.ndarray:
        """Per club: the wins that the strengths explain, their slope, and their change by ``step``."""
        clubs = lambda side: F.broadcast(spark.createDataFrame(
            pa.table({side: np.arange(len(x)), f"{side}_x": x, f"{side}_step": step})
        ))
        share = 1 / (1 + F.exp(F.col("other_x") - F.col("own_x")))
        slope = F.col("games") * share * (1 - share)
        found = links.join(clubs("own"), "own").join(clubs("other"), "other").groupBy("own").agg(
            F.sum(F.col("games") * share).alias("explained"), F.sum(slope).alias("slope"),
            F.sum(slope * (F.col("own_step") - F.col("other_step"))).alias("change"),
        ).toArrow().sort_by("own")
        return np.array([found[c].to_numpy() for c in ("explained", "slope", "change")])

    while True:
        share = 1 / (1 + np.exp(-x))  # against the club of strength 1
        anchor = 2 * share * (1 - share)
        explained, slope, _ = sums(np.zeros(len(x)))
        gap = wins + 1 - explained - 2 * share
        # A club's error is at most the largest gap over the smallest slope of the anchoring term.
        allowed, error = tolerance * anchor.min(), np.abs(gap).max() / anchor.min()
        if error <= tolerance:
            return x
        step, scaled = np.zeros(len(x)), gap / (slope + anchor)
        towards = scaled
        while np.abs(gap).max() > allowed / 2:
            if not passes:
                raise RuntimeError(f"strengths did not converge: {error:.2g} off")
            passes -= 1
            change = sums(towards)[2] + anchor * towards
            length, before = gap @ scaled / (towards @ change), gap @ scaled
            step, gap = step + length * towards, gap - length * change
            scaled = gap / (slope + anchor)
            towards = scaled + gap @ scaled / before * towards
        x = x + step


def club_strength_rating(
    games: DataFrame, tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """``(club_id, games, wins, strength)`` of every club with a game whose clubs and score are known.

    The games are added up per pair of clubs first, so all passes read one row per pair. The difference
    between the wins that a club has and those that its strength explains bounds the error.
    ``RuntimeError`` if that still exceeds ``tolerance`` after all iterations.
    """
    pairs = cut_lineage(_pairings(games), "pairings")
    clubs = with_dense_key(
        pairs.groupBy(F.col("a").alias("club_id")).agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")),
        ["club_id"], "place",
    )
    n = clubs.count()
    if not n:
        return games.sparkSession.createDataFrame([], "club_id long, games long, wins double, strength double")

    @F.udf(VectorUDT())
    def against(own, other):
        return Vectors.sparse(n, {own: 1.0} if other is None else {own: 1.0, other: -1.0})

    places = clubs.select("club_id", "place")
    half = (
        pairs.filter("a < b").join(places.toDF("a", "own"), "a").join(places.toDF("b", "other"), "b")
        .select("own", "other", "wins", (F.col("games") - F.col("wins")).alias("losses"))
    )
    anchors = clubs.select(F.col("place").alias("own"), F.lit(None).cast("long").alias("other"), F.lit(1.0).alias("wins"), F.lit(1.0).alias("losses"))
    outcomes = cut_lineage(half.unionByName(anchors).select(against("own", "other").alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("wins").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("losses").alias("weight")),
    )).alias("outcome")).select("features", "outcome.*").filter("weight > 0"), "outcomes")
    # Near the solution the solver may log that a line search failed: it can't get closer.
    model = LogisticRegression(
        fitIntercept=False, standardization=False, weightCol="weight", tol=1e-9, maxIter=max_iterations
    ).fit(outcomes)
    links = cut_lineage(
        pairs.join(places.toDF("a", "own"), "a").join(places.toDF("b", "other"), "b").select("own", "other", "games"), "links"
    )
    wins = clubs.select("place", "wins").toArrow().sort_by("place")["wins"].to_numpy()
    x = _corrected(links, wins, model.coefficients.toArray(), tolerance, min(max_iterations, MAX_CORRECTIONS))
    strengths = games.sparkSession.createDataFrame(pa.table({"place": np.arange(n), "strength": np.exp(x)}))
    return cut_lineage(clubs.join(strengths, "place").select("club_id", "games", "wins", "strength"), "strengths")


def run_club_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_strength_rating(read_table(spark, data_dir, "games"))
