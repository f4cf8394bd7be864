"""Incremental maintenance of the yearly transfer fact.

The fact is stored partitioned by transfer year (see ``starhouse.sources.partitioned``). A batch
of new transfers is applied as one commit that rewrites only the years it touches: the batch is
aggregated per (player, year) and merged with the stored rows of those years. The stored sums
are additive (NULL + NULL stays NULL), so the merged result equals the fact recomputed over every
transfer applied so far. Applying a batch id twice changes nothing, also after a stop mid-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.models import _fee_measures
from starhouse.schemas import STAR_TABLES
from starhouse.sources.partitioned import (
    applied_commits, commit_partitions, read_partitioned, stage_partitions,
)

FACT_SCHEMA = STAR_TABLES["transfer_fact"].schema
PARTITION = ("transfer_year",)


def _add(a: Column, b: Column) -> Column:
    """Sum of two partial sums where NULL means 'no value': NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def read_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    """The stored fact with its declared columns."""
    return read_partitioned(spark, fact_root, FACT_SCHEMA)


def _merged_years(spark: SparkSession, fact_root: str, batch: DataFrame):
    def compute() -> DataFrame:
        delta = batch.groupBy("player_id", F.year("transfer_date").alias("transfer_year")).agg(
            F.sum("transfer_fee").alias("fee"), F.sum("market_value_in_eur").alias("value")
        )
        years = [r[0] for r in delta.select("transfer_year").distinct().collect()]
        stored = read_fact(spark, fact_root).filter(F.col("transfer_year").isin(years)).select(
            "player_id", "transfer_year",
            F.col("total_transfer_fee").alias("old_fee"), F.col("total_market_value").alias("old_value"),
        )
        merged = stored.join(delta, ["player_id", "transfer_year"], "full")
        fee, value = _add(F.col("old_fee"), F.col("fee")), _add(F.col("old_value"), F.col("value"))
        return merged.select("player_id", "transfer_year", *_fee_measures(fee, value))

    return compute


def apply_transfer_batch(spark: SparkSession, fact_root: str, batch: DataFrame, batch_id: str) -> bool:
    """Apply one batch of raw transfers; False when ``batch_id`` was applied before."""
    return commit_partitions(spark, fact_root, batch_id, _merged_years(spark, fact_root, batch), PARTITION)


def stage_transfer_batch(spark: SparkSession, fact_root: str, batch: DataFrame, batch_id: str) -> None:
    """Only the first half of applying a batch (what a job stopped before publishing leaves)."""
    stage_partitions(spark, fact_root, batch_id, _merged_years(spark, fact_root, batch), PARTITION)


def applied_batches(spark: SparkSession, fact_root: str) -> list[str]:
    return applied_commits(spark, fact_root)
