"""Text matching and lenient parsing of numbers and dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: digits, optionally followed by ".0" (how some scrapers print whole numbers).
INTEGER_TEXT_PATTERN = r"^[0-9]+(\.0)?$"
# The two date layouts valuations use.
ISO_DATE_FORMAT = "yyyy-MM-dd"
DOTTED_DATE_FORMAT = "dd.MM.yyyy"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"


def contains_term(column: str | Column, term: str) -> Column:
    """SQL ``LIKE '%term%'``: case-sensitive on the raw text; ``%`` and ``_`` in the term are
    wildcards, and a backslash is a plain character. A NULL value never matches."""
    col = F.col(column) if isinstance(column, str) else column
    return col.like("%" + term.replace("\\", "\\\\") + "%")


def parse_integer_text(column: str | Column) -> Column:
    """Digits with an optional trailing ``.0`` become a bigint; anything else becomes NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(
        col.rlike(INTEGER_TEXT_PATTERN),
        F.regexp_extract(col, r"^([0-9]+)", 1).try_cast("bigint"),
    )


def is_unparsable_integer_text(column: str | Column) -> Column:
    """True for non-empty text that is not integer text; NULL and empty text are not errors."""
    col = F.col(column) if isinstance(column, str) else column
    return col.isNotNull() & (col != "") & parse_integer_text(col).isNull()


def parse_date_text(column: str | Column) -> Column:
    """``YYYY-MM-DD`` or ``DD.MM.YYYY`` text to a date; other text (or an impossible date) is NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, ISO_DATE_FORMAT)).when(
        col.rlike(DOTTED_DATE_PATTERN), F.try_to_date(col, DOTTED_DATE_FORMAT)
    )


def is_unparsable_date_text(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.isNotNull() & (col != "") & parse_date_text(col).isNull()
