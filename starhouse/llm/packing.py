"""Packing tokenized documents into training sequences without mixing documents.

Each document's token ids, closed by an end id, are cut into pieces whose lengths are powers of two:
as many of the longest allowed as fit, then the binary digits of the rest. Every piece is a sequence
of its own, so no sequence crosses documents, nothing is padded and nothing is dropped. Training
batches take sequences of one length; ``write_sequences`` stores each length in a folder of its own.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import read_documents

MAX_TOKENS = 2048
END_ID = 1
#: Tokens that a task gathers before it hands them on, so that its memory doesn't follow the input.
OUT_TOKENS = 1 << 19
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
#: Names that stand for one token of their own wherever a text holds them.
NAMED_TOKENS = {"<|endoftext|>": 50256}
#: How a byte-level BPE splits text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, with the named tokens."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, special_tokens=NAMED_TOKENS,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
    )


def piece_lengths(tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``max_tokens``."""
    whole, rest = divmod(tokens, max_tokens)
    return [max_tokens] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _table(pieces: list[tuple], tokens: list[np.ndarray], with_ids: bool) -> pa.RecordBatch:
    columns = [pa.array(column, pa.int64()) for column in zip(*pieces)]
    if with_ids:
        ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        columns.append(pa.ListArray.from_arrays(ends, np.concatenate(tokens).astype(np.int32)))
    return pa.RecordBatch.from_arrays(columns, COLUMNS[: len(columns)])


def pack(
    docs: DataFrame, ranks_path: str | None = None, max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID, with_ids: bool = True,
) -> DataFrame:
    """One row per sequence: ``(doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id,
    offset)``.

    ``max_tokens`` must be a power of two. ``ids`` is left out on request. A null or empty text is
    the end id alone. Repeated documents are packed as often as they occur. ``offset`` is always 0,
    since a sequence holds one piece.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    with open(ranks_path or default_ranks(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        pieces, tokens, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(*rows.columns):
                ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), end_id).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), max_tokens):
                    piece = ids[start : start + length]
                    pieces.append((doc_id.as_py(), start, length, zlib.crc32(piece), len(ids)))
                    tokens.append(piece)
                    start += length
                    held += length
                    if held >= OUT_TOKENS:
                        yield _table(pieces, tokens, with_ids)
                        pieces, tokens, held = [], [], 0
        if pieces:
            yield _table(pieces, tokens, with_ids)

    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in COLUMNS[: 5 + with_ids])
    packed = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(per_batch, schema)
    return packed.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long")
    )


def write_sequences(packed: DataFrame, path: str) -> None:
    """Store the sequences with one folder per length, from which batches are read."""
    packed.write.partitionBy("length").parquet(path)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies among the training sequences."""
    return pack(read_documents(spark, data_dir), with_ids=False)
