"""Approximate statistics with stated error bounds, computed in one pass with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.session import cut_lineage
from starhouse.sources.tables import read_table

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size (0.01% here).
QUANTILE_ACCURACY = 10000
# Logarithm of the registers in a stored distinct-count sketch; 2^14 give a standard error of 0.8%.
SKETCH_SIZE = 14


def approx_distinct_players_per_competition(appearances: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct players per competition id (raw text).

    Each task builds one HyperLogLog++ sketch per competition and only sketches are shuffled, so
    a competition holding a tenth of all rows costs no more than any other.
    """
    return appearances.groupBy("competition_id").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_players")
    )


EXACT_DISTINCT_PLAYERS_SQL = """
SELECT competition_id, CAST(count(DISTINCT player_id) AS DOUBLE) AS approx_players
FROM appearances GROUP BY competition_id
"""


def approx_market_value_quantiles(players: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of market value per position (NULL is a position).

    Positions without any value give no row. Each returned value is one of the group's values.
    """
    q = F.percentile_approx("market_value_in_eur", [0.5, 0.9], accuracy)
    return (
        players.filter(F.col("market_value_in_eur").isNotNull())
        .groupBy("position")
        .agg(q.alias("q"))
        .select("position", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def monthly_player_sketches(appearances: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(competition_id, month, players)``: a mergeable sketch of the players of every competition and
    month, to be stored and added to as months go by."""
    return appearances.groupBy("competition_id", F.trunc("date", "month").alias("month")).agg(
        F.hll_sketch_agg("player_id", size).alias("players")
    )


def active_players_rolling(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated number of different players in each competition over the last ``months`` months, for
    every month up to the competition's last, from ``monthly_player_sketches``."""
    last = sketches.groupBy("competition_id").agg(F.max("month").alias("last"))
    windows = F.sequence(
        "month", F.least(F.add_months("month", months - 1), F.col("last")), F.expr("INTERVAL 1 MONTH")
    )
    return (
        sketches.join(last, "competition_id")
        .select("competition_id", F.explode(windows).alias("month"), "players")
        .groupBy("competition_id", "month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("active_players"))
    )


def run_active_players_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sketches are written once; the windows are merged from the written table."""
    stored = cut_lineage(monthly_player_sketches(read_table(spark, data_dir, "appearances")), "player-sketches")
    return active_players_rolling(stored)


def run_approx_distinct_players_per_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_players_per_competition(read_table(spark, data_dir, "appearances"))


def run_approx_market_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_market_value_quantiles(read_table(spark, data_dir, "players"))
