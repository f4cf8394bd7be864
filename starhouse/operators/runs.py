"""Unbroken runs of equal values, such as a club's games under one manager.

A window over each key's whole history would put a hot key into one task. Instead the rows are cut
into range chunks by key and order. Runs are numbered inside each chunk; one summary row per chunk
tells whether its first run goes on from the chunk before and how many runs came earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage

ROWS_PER_CHUNK = 1_000_000


def number_runs(df: DataFrame, key: str, order: list[str], value: str, chunks: int | None = None) -> DataFrame:
    """``df`` with ``run``, which numbers each ``key``'s runs of equal ``value`` from 1 on.

    ``order`` must put a key's rows in a total order. NULL equals NULL. ``chunks`` defaults to one per
    ``ROWS_PER_CHUNK`` rows, and at least the session's shuffle partition count.
    """
    rows = cut_lineage(df, "runs")
    if chunks is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = max(partitions, -(-rows.count() // ROWS_PER_CHUNK))
    chunked = cut_lineage(
        rows.repartitionByRange(chunks, key, *order).withColumn("__chunk", F.spark_partition_id()), "runs"
    )
    inside = Window.partitionBy(key, "__chunk").orderBy(*order)
    changed = (F.row_number().over(inside) > 1) & ~F.lag(value).over(inside).eqNullSafe(F.col(value))
    numbered = chunked.withColumn("__new", changed.cast("int")).withColumn("run", F.sum("__new").over(inside))

    place = F.struct(*order)
    chunk_rows = numbered.groupBy(key, "__chunk").agg(
        F.min_by(F.struct(value), place).alias("first"), F.max_by(F.struct(value), place).alias("last"),
        F.sum("__new").alias("more"),
    )
    by_chunk = Window.partitionBy(key).orderBy("__chunk")
    starts = (~F.coalesce(F.lag("last").over(by_chunk).eqNullSafe(F.col("first")), F.lit(False))).cast("int")
    offsets = chunk_rows.withColumn("__starts", starts).select(
        F.col(key).alias("__key"), F.col("__chunk").alias("__at"),
        (F.sum(F.col("__starts") + F.col("more")).over(by_chunk) - F.col("more")).alias("__before"),
    )
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__chunk") == F.col("__at"))
    return numbered.join(offsets, same).select(
        *df.columns, (F.col("run") + F.col("__before")).cast("int").alias("run")
    )
