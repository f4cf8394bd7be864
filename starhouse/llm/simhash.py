"""Near-duplicate documents by SimHash.

Each document becomes a 64-bit fingerprint: a bit is set when it is set in more than half of the
hashes of the document's word shingles. Documents whose fingerprints differ in at most three bits
are linked, and linked documents form groups.

Links are found by the pigeonhole principle. The 64 bits are cut into five blocks; three differing
bits spoil at most three of them, so every close pair agrees on two whole blocks and meets under
one of ten keys. Rows under one key are compared where they meet. A key that gathers more rows than
fit a comparison in memory is not compared: the bits it leaves free are cut again into four blocks,
one of which a close pair must share, until the groups are small or at most three free bits are
left, when all rows of the group are close. Nothing is sampled or capped on the way.

Exact copies share a fingerprint and take part once, so a text repeated a million times costs one
row in the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import read_documents, row_id, whole_text
from starhouse.operators.graph import connected_components
from starhouse.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
GROUP_ROWS = 16_384  # distinct fingerprints under one key that are compared in memory
_HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; a text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles))
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[i : i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, doc_id, text_hash, fingerprint)`` of every document."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [fingerprint(text, shingle_words) for text in rows.pop("text")]
            yield rows.assign(fingerprint=np.array(found, np.int64))

    return docs.select(
        row_id().alias("id"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
        whole_text().alias("text"),
    ).mapInPandas(per_batch, "id long, doc_id long, text_hash long, fingerprint long")


def _blocks(free: int, count: int) -> list[int]:
    """The set bits of ``free`` as ``count`` masks of neighbouring bits."""
    bits = [b for b in range(64) if free >> b & 1]
    return [sum(1 << int(b) for b in part) for part in np.array_split(bits, count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def first_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Key masks such that two fingerprints within ``max_bits`` agree under at least one."""
    return [a | b for a, b in combinations(_blocks((1 << 64) - 1, max_bits + 2), 2)]


def finer_masks(mask: int, max_bits: int = MAX_BITS) -> list[int]:
    """Longer key masks with the same promise for fingerprints that already agree under ``mask``."""
    return [mask | block for block in _blocks(~mask & (1 << 64) - 1, max_bits + 1)]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Of many links, a few that connect the same fingerprints."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = ([], [])
    for x, y in zip(a.tolist(), b.tolist()):
        if (rx := root(x)) != (ry := root(y)):
            parent[rx] = ry
            kept[0].append(x)
            kept[1].append(y)
    return kept


def _compare(masks: np.ndarray, values: np.ndarray, max_bits: int, group_rows: int) -> pd.DataFrame:
    """Links within whole groups of rows sorted by (mask, key); groups that are too large come
    back as one row with their mask and key."""
    keys = values & masks
    new = np.r_[True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(values)])
    group = np.cumsum(new) - 1
    rank = np.arange(len(values)) - starts[group]
    # bitwise_count takes the absolute value of signed numbers, so bits are counted unsigned.
    all_close = np.bitwise_count((~masks).view(np.uint64)) <= max_bits
    large = (sizes > group_rows) & ~all_close[starts]
    links_a, links_b = [], []
    active = np.flatnonzero(~large[group] & (rank > 0))
    lag = 1
    while len(active):
        a, b = values[active], values[active - lag]
        close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        links_a.append(a[close])
        links_b.append(b[close])
        lag += 1
        active = active[(rank[active] >= lag) & ~all_close[active]]
    a, b = _spanning(np.concatenate(links_a), np.concatenate(links_b)) if links_a else ([], [])
    again = starts[large]
    return pd.DataFrame({
        "a": np.r_[np.array(a, np.int64), keys[again]],
        "b": np.r_[np.array(b, np.int64), keys[again]],
        "mask": np.r_[np.zeros(len(a), np.int64), masks[again]],
    })


def _compare_sorted(max_bits: int, group_rows: int):
    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = values = np.empty(0, np.int64)
        for rows in batches:
            masks = np.r_[masks, rows["mask"].to_numpy(np.int64)]
            values = np.r_[values, rows["fingerprint"].to_numpy(np.int64)]
            if not len(values):
                continue
            keys = values & masks
            last = np.flatnonzero((masks != masks[-1]) | (keys != keys[-1]))
            open_from = last[-1] + 1 if len(last) else 0
            if open_from:
                yield _compare(masks[:open_from], values[:open_from], max_bits, group_rows)
            # A group that is already too large is only carried on by as many rows as show it.
            masks, values = masks[open_from:][: group_rows + 1], values[open_from:][: group_rows + 1]
        if len(values):
            yield _compare(masks, values, max_bits, group_rows)

    return per_partition


def close_links(
    distinct: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """``(a, b)`` links that connect all distinct ``fingerprint`` values within ``max_bits``.

    Not every close pair is listed, but each is connected through links that are.
    """

    def compare(keyed: DataFrame) -> DataFrame:
        key = F.col("fingerprint").bitwiseAND(F.col("mask"))
        return cut_lineage(
            keyed.repartition("mask", key)
            .sortWithinPartitions("mask", key)
            .mapInPandas(_compare_sorted(max_bits, group_rows), "a long, b long, mask long"),
            "simhash-links",
        )

    masks = F.array(*[F.lit(_signed(m)) for m in first_masks(max_bits)])
    found = compare(distinct.select("fingerprint", F.explode(masks).alias("mask")))
    links = found.filter("mask = 0").select("a", "b")
    while crowded := [r.mask for r in found.filter("mask <> 0").select("mask").distinct().collect()]:
        # Masks are ten at first and grow fourfold with each cut, whatever the number of groups.
        finer = F.create_map(*[
            part for m in crowded
            for part in (F.lit(m), F.array(*[F.lit(_signed(x)) for x in finer_masks(m % (1 << 64), max_bits)]))
        ])
        groups = found.filter("mask <> 0").select("mask", F.col("a").alias("key"))
        inside = (
            distinct.select("fingerprint", F.explode(F.array(*[F.lit(m) for m in crowded])).alias("mask"))
            .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
            .join(groups, ["mask", "key"], "left_semi")
        )
        found = compare(inside.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).distinct())
        links = links.unionByName(found.filter("mask = 0").select("a", "b"))
    return links


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``(id, doc_id, text_hash, fingerprint, group, component_id)`` for every row of ``docs(doc_id,
    text)``.

    ``group`` tells groups apart. ``component_id`` is the smallest id reachable over links, the
    document's own included; two groups only have the same where documents share an id. Null and
    empty texts have fingerprint zero and are linked like any other; repeated rows stay repeated. A
    row without a doc_id goes by a number from 2^62 up that follows from its text.
    """
    hashed = cut_lineage(fingerprints(docs, shingle_words), "simhash")
    distinct = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash")
    links = close_links(distinct.select("fingerprint"), max_bits, group_rows).toDF("src", "dst")
    members = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")), links)
    grouped = cut_lineage(
        distinct.join(members.toDF("fingerprint", "group"), "fingerprint", "left")
        .withColumn("group", F.coalesce("group", "fingerprint")),
        "simhash",
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "group").select("fingerprint", "group", "component_id")
    # The join may split a fingerprint that very many copies share: it ends the plan.
    return hashed.join(labels, "fingerprint").select(
        "id", "doc_id", "text_hash", "fingerprint", "group", "component_id"
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Documents that share an id but not their text are told apart; a repeated row stays once.
    """
    kept = near_duplicate_groups(docs).groupBy("group").agg(F.min(F.struct("id", "text_hash")).alias("__name"))
    named = docs.withColumn("__name", F.struct(row_id().alias("id"), F.xxhash64("text").alias("text_hash")))
    # Rows that repeat a name meet in one task after the join, so dropping them moves nothing.
    return named.join(kept.select("__name"), "__name", "left_semi").dropDuplicates(["__name"]).select(*docs.columns)
