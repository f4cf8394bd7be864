"""Mixing documents of many sources so that each source gets its target share of words.

Targets follow per-source weights. A source may be repeated up to three times its size; what its
weight would give beyond that goes to the other sources, again by weight, until no target is above.

Documents are then drawn by systematic sampling. Every document of a source expects the same number
of copies, target over size. The running sum of these expectations, shifted by one offset per
source, is emitted once for each whole number it crosses, so a document gets the expected number
rounded down or up. Documents are lined up by size, which spreads every size class evenly. Of a few
evenly spaced offsets, starting from one drawn by seed, the one that brings the source's words
nearest to the target is used. Running positions come from a distributed sort, so a source that
holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.keys import with_dense_key
from starhouse.llm.text import WORDS, read_documents, row_id
from starhouse.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)  # for the sources in order of their names, repeating
MAX_REPEAT = 3
OFFSETS = 32
SEED = 42


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT
) -> DataFrame:
    """``sources(source, source_size)`` with the word ``target`` of each; a null name sorts last."""
    ranked = with_dense_key(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    shares = cut_lineage(ranked.select(
        "source", "source_size", weight.alias("weight"), (max_repeat * F.col("source_size")).alias("most")
    ))
    level, settled = 0.0, False
    while not settled:
        full = F.col("weight") * level >= F.col("most")
        total, given, open_weight = shares.select(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = ((total or 0) - (given or 0)) / open_weight if open_weight else level
        settled, level = raised <= level, max(raised, level)
    return shares.select(
        "source", "source_size",
        F.least(F.col("weight") * level, F.col("most").cast("double")).alias("target"),
    )


def _copies(expected: Column, place: Column, offset: Column, max_repeat: int) -> Column:
    crossed = F.floor(expected * (place + 1) + offset) - F.floor(expected * place + offset)
    return F.least(crossed, F.lit(max_repeat))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT,
    offsets: int = OFFSETS, seed: int = SEED,
) -> DataFrame:
    """``(id, doc_id, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` counts words; a null or empty text has none and adds nothing. A null source is a
    source of its own. Equal rows share their fate only by chance of position: they stay separate
    rows. The result depends on the rows and the seed, not on how they are partitioned.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(docs.select(
        row_id().alias("id"), F.col("doc_id").cast("long"), "source",
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"), F.xxhash64(text).alias("digest"),
    ), "mixing")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    lined_up = with_dense_key(
        sized, ["source", F.col("size").desc(), "id", "digest"], "position"
    )
    first = lined_up.groupBy("source").agg(F.min("position").alias("first"))
    targets = source_targets(sources, weights, max_repeat)
    plan = (
        targets.join(first.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(F.lit(0.0)))
        # Offsets are multiples of 2^-20, which sums with large positions keep exactly.
        .withColumn("start", F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20))
        .drop("source")
    )
    placed = lined_up.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "place", F.col("position") - F.col("first")
    )
    offset = lambda k: (F.col("start") + k / offsets) % 1.0
    taken = placed.groupBy("name", "target").agg(*[
        F.sum(_copies(F.col("expected"), F.col("place"), offset(k), max_repeat) * F.col("size")).alias(f"taken_{k}")
        for k in range(offsets)
    ])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k)) for k in range(offsets)
    ]))["col2"]
    chosen = taken.select(F.col("name").alias("chosen_name"), nearest.alias("k"))
    return placed.join(chosen, F.col("name").eqNullSafe(F.col("chosen_name"))).select(
        "id", "doc_id", "size", "source_size", "target",
        _copies(F.col("expected"), F.col("place"), (F.col("start") + F.col("k") / offsets) % 1.0, max_repeat)
        .cast("int").alias("copies"),
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it was drawn. Rows that share an id are drawn
    alike."""
    copies = mix(docs).filter("copies > 0").groupBy("id").agg(F.max("copies").alias("__copies"))
    return (
        docs.withColumn("__id", row_id())
        .join(copies.withColumnRenamed("id", "__id"), "__id")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
        .select(*docs.columns)
    )
