"""Passages of over 50 words that documents repeat from one another, with their exact ends.

A gear rolling hash runs over the words of each text. Every stretch of the least length is anchored
where the hash is smallest inside it, and neighbouring stretches with one anchor form a chunk. Anchors
depend only on the words near them, so chunks vary in length and an insertion shifts none behind it.

Chunks are told apart by digest. An anchor that a single document has rules its chunk out; where all
chunks at an anchor are alike, they are shared as a whole. Only where different chunks meet at one
anchor, as at the ends of a passage, are stretches compared, and each different chunk only once,
however many documents have it. How words are spaced makes no difference.

The document with the smallest id keeps a stretch; the others can drop it. As this is decided for
each stretch by itself, every word that is dropped somewhere stays in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.text import read_documents, row_id, text_digest, whole_text
from starhouse.session import cut_lineage

MIN_WORDS = 51  # words of the shortest repeated passage
_ROWS_AT_ONCE = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that every word counts with all its bits
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _rolled(words: np.ndarray, n: int, factor: int) -> np.ndarray:
    """The hash ``h = factor * h + word`` over the ``n`` words from each position on."""
    if n == 1:
        return words
    half = _rolled(words, n // 2, factor)
    step = n // 2
    h = half[:-step] * np.uint64(pow(factor, step, 1 << 64)) + half[step:]
    return h[:-1] * np.uint64(factor) + words[n - 1 :] if n % 2 else h


def _word_hashes(data: bytes) -> np.ndarray:
    return np.array([*map(xxhash.xxh64_intdigest, data.split())], np.uint64)


def _word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes at which words start and end."""
    space = np.r_[True, _SPACES[np.frombuffer(data, np.uint8)], True]
    return np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])


def chunks(data: bytes, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """``(anchor, digest, place, stretches, start, end)`` of a text's chunks.

    The gear hash ``h = 2h + word`` covers half the least length. ``place`` is the first word of a
    chunk's first stretch, ``start`` and ``end`` are the bytes of all its stretches together.
    """
    words = _word_hashes(data)
    count = len(words) - min_words + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 6
    gear = _rolled(words, (min_words + 1) // 2, 2)
    at, width = np.arange(len(gear)), 1
    while width < len(gear) - count + 1:  # leftmost smallest hash of every stretch
        step = min(width, len(gear) - count + 1 - width)
        left, right = at[:-step], at[step:]
        at = np.where(gear[right] < gear[left], right, left)
        width += step
    place = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    behind = np.r_[place[1:], count]
    starts, ends = _word_bounds(data)
    start, end = starts[place], ends[behind + min_words - 2]
    view = memoryview(data)
    digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())]
    return gear[at[place]].view(np.int64), np.array(digests, np.uint64).view(np.int64), place, behind - place, start, end


def _stretches(data: bytes, place: np.ndarray, count: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """``(digest, place, start, end)`` of each of the ``count`` stretches from each ``place`` on,
    counted from there."""
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(place, count) + inside
    starts, ends = _word_bounds(data)
    origin = np.repeat(starts[place], count)
    digests = _rolled(_word_hashes(data), min_words, _FACTOR)[at].view(np.int64)
    return digests, inside, starts[at] - origin, ends[at + min_words - 1] - origin


def _in_parts(found: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of the arrays in ``found``, none much larger than those of the largest document."""
    parts, size = [], 0
    for arrays in found:
        parts.append(arrays)
        size += len(arrays[0])
        if size > _ROWS_AT_ONCE:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))
            parts, size = [], 0
    if size:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with neighbouring or overlapping stretches of the same ``keys`` made one."""
    in_order = Window.partitionBy(*keys).orderBy("place")
    reach = F.max(F.col("place") + F.col("stretches")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.select(*keys, "place", "stretches", "start", "end").distinct()
        .withColumn("opens", F.when(F.col("place") <= reach, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run").agg(
            F.min("place").alias("place"),
            (F.max(F.col("place") + F.col("stretches")) - F.min("place")).alias("stretches"),
            F.min("start").alias("start"), F.max("end").alias("end"),
        )
        .drop("run")
    )


def shared_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, body, first, place, stretches, start, end)``: runs of stretches of ``min_words`` words
    that another document has too, ``first`` being the smallest id with them. ``body`` is a digest of
    the text, which tells rows with one id apart; ``start`` and ``end`` are bytes of UTF-8."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = ((row, body, chunks(data, min_words)) for row, body, data in zip(rows["id"], rows["body"], rows["text"]))
            yield from _in_parts(
                ((np.full(len(c[0]), row), np.full(len(c[0]), body), *c) for row, body, c in found),
                ["id", "body", "anchor", "digest", "place", "stretches", "start", "end"],
            )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            columns = (rows[name] for name in ("id", "text", "anchor", "digest", "last", "place", "stretches"))
            yield from _in_parts(
                ((np.full(count.sum(), row), *(np.repeat(c, count) for c in (anchor, digest, last)),
                  *_stretches(data, place, count, min_words))
                 for row, data, anchor, digest, last, place, count in zip(*columns)),
                ["first", "anchor", "digest", "last", "words", "place", "start", "end"],
            )

    texts = docs.select(row_id().alias("id"), text_digest().alias("body"), whole_text().alias("text"))
    found = texts.mapInPandas(
        split, "id long, body long, anchor long, digest long, place long, stretches long, start long, end long"
    )
    # Spark can split a join's largest groups only if no side comes straight from an aggregation by its
    # keys, so the aggregates are written first.
    anchors = cut_lineage(
        found.groupBy("anchor").agg(
            F.min("id").alias("first"), F.max("id").alias("last"),
            (F.min("digest") < F.max("digest")).alias("differ"),
        ).filter("first < last").drop("last"), "shared-anchors",
    )
    shared = cut_lineage(found.join(anchors, "anchor"), "shared-chunks")

    differing = shared.filter("differ").drop("first", "differ")
    once = differing.groupBy("anchor", "digest").agg(
        F.max("id").alias("last"), F.min(F.struct("id", "body", "place", "stretches")).alias("at")
    )
    per_text = once.groupBy("at.id", "at.body").agg(
        F.collect_list(F.struct("anchor", "digest", "last", "at.place", "at.stretches")).alias("c")
    )
    stretches = cut_lineage(
        texts.join(per_text, ["id", "body"])
        .select("id", "text", "c.anchor", "c.digest", "c.last", "c.place", "c.stretches")
        .mapInPandas(
            compare, "first long, anchor long, digest long, last long, words long, place long, start long, end long"
        ), "stretches",
    )
    holders = cut_lineage(
        stretches.groupBy("anchor", "words").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .filter("first < last").drop("last"), "holders",
    )
    parts = _joined(
        stretches.drop("first", "last").join(holders, ["anchor", "words"])
        .withColumn("stretches", F.lit(1).cast("long")),
        ["anchor", "digest", "first"],
    )
    in_part = differing.alias("d").join(parts.alias("p"), ["anchor", "digest"]).select(
        "id", "body", "first", (F.col("d.place") + F.col("p.place")).alias("place"), "p.stretches",
        (F.col("d.start") + F.col("p.start")).alias("start"), (F.col("d.start") + F.col("p.end")).alias("end"),
    )
    whole = shared.filter("NOT differ").select(*in_part.columns)
    return _joined(whole.unionByName(in_part), ["id", "body", "first"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, end, words, first_doc_id, keeps)`` for every passage of at least
    ``min_words`` words that another document repeats.

    ``start`` and ``end`` are byte positions in the UTF-8 text, at the passage's first and after its
    last word. ``first_doc_id`` is the smallest id that holds the passage; the document with that id
    ``keeps`` it. Passages overlap where a part of one has an earlier holder than the rest. Null and
    empty texts have no passages. Rows that share an id count as one document, so they repeat nothing
    from one another; each of their different texts has its own passages. Ids of rows without one are
    numbers from 2^62 up that follow from their texts.
    """
    return shared_stretches(docs, min_words).select(
        F.col("id").alias("doc_id"), "start", "end", (F.col("stretches") + (min_words - 1)).alias("words"),
        F.col("first").alias("first_doc_id"), (F.col("id") == F.col("first")).alias("keeps"),
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from every document but the one that keeps them."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, drop in zip(texts, spans):
            if text is not None and drop is not None:
                data, at, parts = text.encode(), 0, []
                for span in sorted(drop, key=lambda s: s["start"]):
                    parts.append(data[at : span["start"]])
                    at = max(at, span["end"])
                text = b"".join([*parts, data[at:]]).decode(errors="ignore")
            out.append(text)
        return pd.Series(out, dtype=object)

    drop = shared_stretches(docs, min_words).filter("id > first").groupBy(
        F.col("id").alias("__id"), F.col("body").alias("__body")
    ).agg(F.collect_list(F.struct("start", "end")).alias("__drop"))
    return (
        docs.withColumn("__id", row_id()).withColumn("__body", text_digest()).join(drop, ["__id", "__body"], "left")
        .withColumn("text", cut("text", "__drop")).select(*docs.columns)
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents repeat from one another."""
    return repeated_passages(read_documents(spark, data_dir))
