"""Parquet tables updated by replacing whole partitions, exactly once per commit id.

Plain Parquet has no in-place update. A table here is ``<path>/data`` partitioned by a column,
and every change is a commit that replaces only the partitions it touches:

1. *stage*: the new content of the touched partitions is computed and written to
   ``<path>/_pending/<commit id>``; the ledger records the commit as staged;
2. *publish*: the staged partitions replace their counterparts in ``data`` with dynamic
   partition overwrite; the ledger records the commit as applied.

A commit that is already applied is skipped, so repeating it changes nothing. A job stopped
while staging leaves ``data`` untouched and the commit is recomputed; a job stopped while
publishing is finished from the staged copy, which holds absolute values, so nothing is counted
twice. The ledger is a folder of JSON lines written through Spark, so all of this works on any
Hadoop file system shared by the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.sources.formats import delete_folder

LEDGER_SCHEMA = "commit_id string, state string"


def data_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/data"


def _ledger(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_commits"


def _pending(table_path: str, commit_id: str) -> str:
    return f"{table_path.rstrip('/')}/_pending/{commit_id}"


def commit_state(spark: SparkSession, table_path: str, commit_id: str) -> str | None:
    """'applied', 'staged' or None for a commit id."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).json(_ledger(table_path))
    except AnalysisException:
        return None
    states = {r.state for r in ledger.filter(F.col("commit_id") == commit_id).select("state").distinct().collect()}
    if "applied" in states:
        return "applied"
    return "staged" if "staged" in states else None


def _record(spark: SparkSession, table_path: str, commit_id: str, state: str) -> None:
    spark.createDataFrame([(commit_id, state)], LEDGER_SCHEMA).coalesce(1).write.mode("append").json(
        _ledger(table_path)
    )


def applied_commits(spark: SparkSession, table_path: str) -> list[str]:
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).json(_ledger(table_path))
    except AnalysisException:
        return []
    return sorted(r.commit_id for r in ledger.filter(F.col("state") == "applied").select("commit_id").distinct().collect())


def read_partitioned(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The table's current rows, or an empty frame with ``schema`` before the first commit."""
    try:
        return spark.read.schema(schema).parquet(data_path(table_path)).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stage_partitions(
    spark: SparkSession, table_path: str, commit_id: str, compute: Callable[[], DataFrame],
    partition_by: tuple[str, ...],
) -> bool:
    """Write the touched partitions' new content for ``commit_id``; False if already staged."""
    if commit_state(spark, table_path, commit_id) is not None:
        return False
    compute().write.mode("overwrite").partitionBy(*partition_by).parquet(_pending(table_path, commit_id))
    _record(spark, table_path, commit_id, "staged")
    return True


def publish_partitions(
    spark: SparkSession, table_path: str, commit_id: str, partition_by: tuple[str, ...]
) -> bool:
    """Replace the touched partitions from the staged copy; False if already applied."""
    state = commit_state(spark, table_path, commit_id)
    if state == "applied":
        return False
    if state != "staged":
        raise ValueError(f"commit {commit_id!r} was never staged")
    try:
        staged = spark.read.parquet(_pending(table_path, commit_id))
    except AnalysisException:
        staged = None  # the commit touched no partition (an empty update)
    if staged is not None:
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(data_path(table_path))
        )
    _record(spark, table_path, commit_id, "applied")
    return True


def commit_partitions(
    spark: SparkSession, table_path: str, commit_id: str, compute: Callable[[], DataFrame],
    partition_by: tuple[str, ...],
) -> bool:
    """Stage and publish one commit; True when it changed the table, False when already applied."""
    if commit_state(spark, table_path, commit_id) == "applied":
        return False
    staged_here = stage_partitions(spark, table_path, commit_id, compute, partition_by)
    published = publish_partitions(spark, table_path, commit_id, partition_by)
    if staged_here:
        # The staged copy was written by this very call and has served its purpose.
        delete_folder(spark, _pending(table_path, commit_id))
    return published


# --- keyed tables ----------------------------------------------------------------------------

BUCKET = "bucket"


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _same_key(keys: list[str], left: str, right: str) -> Column:
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return condition


def upsert_by_key(
    spark: SparkSession, table_path: str, updates: DataFrame, keys: list[str], commit_id: str,
    buckets: int, schema: T.StructType,
) -> bool:
    """Insert or replace rows by ``keys`` (NULL equal to NULL), rewriting only touched buckets.

    The table is hash-partitioned into ``buckets`` by the key, so one commit rewrites only the
    buckets its keys fall in, and never the whole table unless the update touches every bucket.
    """
    def compute() -> DataFrame:
        fresh = updates.select(*schema.fieldNames()).withColumn(BUCKET, bucket_of(keys, buckets))
        touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
        stored = T.StructType(list(schema.fields)).add(BUCKET, T.IntegerType())
        current = read_partitioned(spark, table_path, stored).filter(
            F.col(BUCKET).isin(touched)
        )
        kept = current.alias("old").join(fresh.select(*keys).alias("new"), _same_key(keys, "old", "new"), "left_anti")
        return kept.unionByName(fresh)

    return commit_partitions(spark, table_path, commit_id, compute, (BUCKET,))


def read_keyed(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    return read_partitioned(spark, table_path, schema)
