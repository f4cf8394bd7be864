"""As-of join: attach to each left row the latest right row of the same key dated on or before it.

Spark has no as-of join, and a window over each key's whole history would put a hot key into a
single task. Instead the union of both sides is written once, and the history of hot keys is cut:

1. keys with more than ``ROWS_PER_CHUNK`` rows are found by counting, and their dates are cut into chunks
   of about that many rows; every other key is one chunk. The cuts are written, so that all uses below
   see the same chunks;
2. inside each (key, chunk) a window ordered by date, right rows before left rows of the same
   date, gives every left row the last right row seen so far in its chunk. This is the only step that
   shuffles whole rows;
3. every chunk of a hot key keeps only its last right row; a window over those summaries per key (one
   row per chunk of the key) carries the latest right row of the earlier chunks forward;
4. a left row without an in-chunk match takes its chunk's carried value.

No row of either side is dropped or capped, and no task needs more than one chunk at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage

_SIDE = "__asof_side"    # 0 for right rows, 1 for left rows
_CHUNK = "__asof_chunk"
_DATE = "__asof_date"
_VALUE = "__asof_value"
_ROW = "__asof_row"
_HOT = "__asof_hot"
_CUTS = "__asof_cuts"
ROWS_PER_CHUNK = 1_000_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    right_value: str,
    out_date: str,
    out_value: str,
    chunks: int | None = None,
) -> DataFrame:
    """Every ``left`` row (repeats kept) with ``out_date``/``out_value`` from the latest ``right``
    row whose ``right_date`` is on or before ``left_date``; NULL when there is none or when the
    left date is NULL.

    ``right`` must hold at most one row per (key, date); pre-aggregate it first. With ``chunks``, a
    chunk has that share of all rows instead of ``ROWS_PER_CHUNK``.
    """
    value_type = F.struct(F.col(right_date).alias("d"), F.col(right_value).alias("v"))
    right_rows = right.filter(F.col(right_date).isNotNull()).select(
        F.col(key), F.col(right_date).alias(_DATE), F.lit(0).alias(_SIDE),
        value_type.alias(_VALUE),
    )
    left_rows = left.select(
        F.col(key), F.col(left_date).alias(_DATE), F.lit(1).alias(_SIDE),
        F.struct(*[F.col(c) for c in left.columns]).alias(_ROW),
    )
    union = right_rows.withColumn(_ROW, F.lit(None).cast(left_rows.schema[_ROW].dataType)).unionByName(
        left_rows.withColumn(_VALUE, F.lit(None).cast(right_rows.schema[_VALUE].dataType))
    )
    # Counting, cutting and shuffling all read the written union, not what led to it.
    union = cut_lineage(union, "asof-union")
    most = -(-union.count() // chunks) if chunks else ROWS_PER_CHUNK
    hot = union.groupBy(F.col(key).alias(_HOT)).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most)
    hot = cut_lineage(hot, "asof-hot-keys")
    largest = hot.agg(F.max("n")).first()[0]
    is_hot = F.col(key).eqNullSafe(F.col(_HOT))
    if largest:
        parts = -(-largest // most)
        cuts = cut_lineage(
            union.join(F.broadcast(hot), is_hot).groupBy(_HOT)
            .agg(F.percentile_approx(_DATE, [i / parts for i in range(1, parts)]).alias(_CUTS)), "asof-cuts",
        )
        before = F.size(F.filter(_CUTS, lambda cut: cut < F.col(_DATE)))
        chunked = union.join(F.broadcast(cuts), is_hot, "left").withColumn(
            _CHUNK, F.when(F.col(_CUTS).isNull(), 0).otherwise(before)
        )
    else:
        chunked = union

    # Step 2: last right row so far inside each (key, chunk).
    in_chunk = Window.partitionBy(key, *([_CHUNK] if largest else [])).orderBy(_DATE, _SIDE).rowsBetween(Window.unboundedPreceding, 0)
    matched = chunked.withColumn("__hit", F.last(_VALUE, ignorenulls=True).over(in_chunk)).filter(
        F.col(_SIDE) == 1
    )

    def result(rows: DataFrame, value: Column) -> DataFrame:
        best = F.when(F.col(_DATE).isNotNull(), value)  # nothing for a NULL left date
        # The key itself, not its copy in the row: Spark then knows that the rows are still together by key.
        columns = [F.col(key) if c == key else F.col(_ROW)[c].alias(c) for c in left.columns]
        return rows.select(*columns, best["d"].alias(out_date), best["v"].alias(out_value))

    if not largest:
        return result(matched, F.col("__hit"))

    # Step 3: the latest right row of the earlier chunks of the same key.
    cut = chunked.filter(F.col(_CUTS).isNotNull())
    last_in_chunk = cut.filter(F.col(_SIDE) == 0).groupBy(key, _CHUNK).agg(F.max(_VALUE).alias(_VALUE))
    wanted = cut.filter(F.col(_SIDE) == 1).select(key, _CHUNK).distinct().withColumn(
        _VALUE, F.lit(None).cast(right_rows.schema[_VALUE].dataType)
    )
    summaries = last_in_chunk.withColumn(_SIDE, F.lit(0)).unionByName(wanted.withColumn(_SIDE, F.lit(1)))
    # A left marker sorts before its own chunk's summary, so only earlier chunks are carried.
    earlier = Window.partitionBy(key).orderBy(_CHUNK, F.desc(_SIDE)).rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        summaries.withColumn("__carry", F.last(_VALUE, ignorenulls=True).over(earlier))
        .filter(F.col(_SIDE) == 1)
        .select(key, _CHUNK, "__carry")
    )

    # Step 4: in-chunk match first, then the carried value.
    return result(matched.join(carried, [key, _CHUNK], "left"), F.coalesce("__hit", "__carry"))
