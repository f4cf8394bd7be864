"""What the text operators share: how words are split and how rows without an id are named.

Words are runs of characters other than the six ASCII white-space characters (blank, and tab to
carriage return); lower-casing touches A to Z only. ``bytes.lower`` and ``bytes.split`` do exactly
that on UTF-8, so operators that work in Python take texts as binary columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty where it is null."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def text_digest(text_column: str = "text") -> Column:
    """A 64-bit digest of the text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))


def row_id(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """The row's id; a row without one gets a number from 2^62 up that follows from its text."""
    return F.coalesce(
        F.col(id_column).cast("long"),
        F.shiftrightunsigned(text_digest(text_column), 2).bitwiseOR(F.lit(1 << 62)),
    )


def id_remainder(divisor: int, id_column: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split into training and rest.
    A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % divisor
