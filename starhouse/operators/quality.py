"""Data-quality operators: schema conformance, key checks, orphan references, copy collapsing.

Every check is an aggregation or a join keyed on the column it checks; nothing is collected.
Hot values (a club in a third of all transfers, say) are counted map-side before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.text import is_unparsable_date_text, is_unparsable_integer_text
from starhouse.schemas import StagingSpec, text_length_limit
from starhouse.session import cut_lineage

#: So many 64-bit codes are sent to every task (tens of MB); more are joined by shuffling.
BROADCAST_CODES = 2_000_000

REJECTION = T.StructType([T.StructField("rule", T.StringType()), T.StructField("column", T.StringType())])


def _rejection(condition: Column, rule: str, column: str) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))


def rejection_reasons(df: DataFrame, spec: StagingSpec) -> Column:
    """Array of (rule, column) that a row breaks; empty for a valid row.

    Rules: a required column is NULL; a text column is longer (in characters) than its declared
    length; a numeric or date text is non-empty but unparsable. Other NULLs are allowed.
    """
    checks = [_rejection(F.col(c).isNull(), "required", c) for c in spec.required]
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            limit = text_length_limit(field.name)
            checks.append(_rejection(F.char_length(field.name) > limit, f"longer than {limit}", field.name))
    checks += [_rejection(is_unparsable_integer_text(c), "not an integer", c) for c in spec.integer_text]
    checks += [_rejection(is_unparsable_date_text(c), "not a date", c) for c in spec.date_text]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def key_text(keys: list[str]) -> Column:
    """The key as text (parts joined by '|'), or NULL when any part is NULL."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return F.when(~any_null, F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))


def key_violations(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows, plus one row for all rows with a NULL key part.

    Returns (table_name, key_value, row_count, distinct_rows). Key counts are a map-side combined
    aggregation of the key alone; whole rows are only compared for the violating keys.
    """
    keyed = df.withColumn("__key", key_text(keys))
    counts = (
        keyed.groupBy("__key")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter((F.col("row_count") > 1) | F.col("__key").isNull())
    )
    row = F.struct(*[F.col(c) for c in df.columns])
    distinct = (
        keyed.join(counts.select(F.col("__key").alias("__bad")), F.col("__key").eqNullSafe(F.col("__bad")), "left_semi")
        .groupBy(F.col("__key").alias("__dkey"))
        .agg(F.count_distinct(row).alias("distinct_rows"))
    )
    return counts.join(distinct, F.col("__key").eqNullSafe(F.col("__dkey"))).select(
        F.lit(table_name).alias("table_name"), F.col("__key").alias("key_value"), "row_count", "distinct_rows"
    )


def orphan_counts(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, relation: str
) -> DataFrame:
    """One row: child rows (repeats counted) and distinct values whose reference has no parent.

    NULL child values are never orphans. Child values are counted per value first, so the
    anti-join sees each value once however many rows carry it.
    """
    values = (
        child.select(F.col(child_column).alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orphans = values.join(parent.select(F.col(parent_column).alias("v")), "v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_values")


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit digests of a row. Which columns are NULL is part of them, since the hash itself
    passes over NULLs."""
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*values).alias("digest_a"), F.xxhash64(F.lit("b"), *values).alias("digest_b")]


def key_violations_across(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``key_violations`` for several tables at once: (table_name, key_value, row_count,
    distinct_rows).

    All tables are read once. Equal rows are counted first, by key and a 128-bit digest, so that no
    whole row is shuffled and a row repeated very often is one row per task; then the digests are
    counted per key.
    """
    keyed = None
    for name, (df, keys) in tables.items():
        part = df.select(
            F.lit(name).alias("table_name"), key_text(keys).alias("key_value"),
            *row_digest(df.columns),
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    return (
        keyed.groupBy("table_name", "key_value", "digest_a", "digest_b").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("table_name", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
    )


def orphans_across(sources: dict[str, DataFrame], relations) -> DataFrame:
    """``orphan_counts`` for many references in one pipeline: (relation, orphan_rows,
    orphan_values).

    Each child table is scanned once: its reference columns are stacked into (relation, parent,
    value) rows and counted per value, map-side. The counted values meet the stacked parent keys
    in a single anti-join; relations without orphans report zeros. Values compare as text, which
    is exact for both integer ids and text codes.
    """
    spark = next(iter(sources.values())).sparkSession
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    parents: dict[tuple[str, str], None] = {}
    for child, column, parent, parent_column in relations:
        by_child.setdefault(child, []).append((column, parent, f"{child}.{column}"))
        parents[(parent, parent_column)] = None
    values = None
    for child, refs in by_child.items():
        stacked = sources[child].select(
            F.explode(F.array(*[
                F.struct(F.lit(rel).alias("relation"), F.lit(parent).alias("parent"),
                         F.col(column).cast("string").alias("value"))
                for column, parent, rel in refs
            ])).alias("ref")
        ).select("ref.*")
        values = stacked if values is None else values.unionByName(stacked)
    counted = (
        values.filter(F.col("value").isNotNull())
        .groupBy("relation", "parent", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = None
    for parent, parent_column in parents:
        part = sources[parent].select(F.lit(parent).alias("parent"), F.col(parent_column).cast("string").alias("value"))
        keys = part if keys is None else keys.unionByName(part)
    orphans = counted.join(keys, ["parent", "value"], "left_anti").groupBy("relation").agg(
        F.sum("n").cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )
    names = spark.createDataFrame([(f"{c}.{col}",) for c, col, _, _ in relations], "relation string")
    return names.join(orphans, "relation", "left").select(
        "relation",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
    )


def collapse_copies(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into (one row per consistent key, distinct rows of all other keys).

    A key is consistent when all its rows are equal in every column (NULL equal to NULL). Hash codes of
    the keys are counted first, so rows whose key is theirs alone need no shuffle. Of the others, exact
    copies are dropped, which each task begins on its own rows, so a row repeated very often costs one
    row per task. Their distinct rows are counted per key and written once. The second result has a
    column ``copies`` with the number of equal rows.
    """
    code = F.xxhash64(key)  # keys that share a code by chance are told apart below
    codes = df.groupBy(code.alias("__code")).agg(F.count(F.lit(1)).alias("__rows")).filter("__rows > 1")
    repeated = cut_lineage(codes.select("__code"), "repeated-keys")
    if repeated.count() <= BROADCAST_CODES:
        repeated = F.broadcast(repeated)
    again = code == F.col("__code")
    distinct = df.join(repeated, again, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy(key))
    marked = cut_lineage(distinct.withColumn("__versions", versions), "distinct-rows")
    kept = df.join(repeated, again, "left_anti").unionByName(marked.filter("__versions = 1").select(*df.columns))
    return kept, marked.filter("__versions > 1").drop("__versions")
