"""Dense, deterministic keys that do not depend on how the data is partitioned.

A global ``row_number()`` window would move every row into one task. Instead the rows are
sorted by the full natural order (a distributed range sort), each row takes its position inside
its sorted partition, and every partition adds the number of rows in the partitions before it.
That per-partition count table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

The sorted, numbered rows are checkpointed once so that the counts and the rows they are added to
come from the same materialization, and a lost executor cannot renumber anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage

_POS = "__row_pos"
_PART = "__row_part"
_OFFSET = "__row_offset"
# monotonically_increasing_id() puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def with_dense_key(
    df: DataFrame, order_by: list[Column | str], key: str, start: int = 0, first: bool = True
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start+1, ...`` in the total order ``order_by``.

    Rows that tie on every ordering column receive consecutive keys in an unspecified order, so
    pass a total order when the key must be fully reproducible. The key column comes first when
    ``first`` is true.
    """
    ordered = df.orderBy(*order_by).withColumn(_POS, F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    part = F.shiftright(F.col(_POS), _PARTITION_SHIFT)
    offsets = (
        ordered.groupBy(part.alias(_PART))
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("__n")
    )
    numbered = ordered.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    local = F.col(_POS) - F.shiftleft(F.col(_PART), _PARTITION_SHIFT)
    numbered = numbered.withColumn(key, (F.lit(start) + F.col(_OFFSET) + local).cast("bigint"))
    columns = [c for c in df.columns if c != key]
    return numbered.select(key, *columns) if first else numbered.select(*columns, key)
