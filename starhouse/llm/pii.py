"""Personal data in texts, in plain and in disguised spelling, with exact source positions.

Plain e-mail addresses, IPv4 addresses, payment card numbers and phone numbers are found by pattern.
Disguised ones are found by undoing the disguise. Two transducers rewrite the text: the first maps
look-alike characters to ASCII and drops invisible ones; the second turns spelled digits into digits
and "at" and "dot" in words or brackets into "@" and ".". Each records which source characters every
rewritten stretch came from, so what the same patterns find in the rewritten text is reported, and
masked, by its place in the source. The word "at" only counts as a sign where a spelled "dot"
follows: "look at example.com" is prose.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import read_documents

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive and anchored forms match the same as plain ones, in time linear in the text.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Letters of other alphabets that look like ASCII letters, each above its double.
_LOOKALIKES = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρα",
    "ABEKMHOPCTYXaeopcyxijsdhABEZHIKMNOPTYXovpa",
))
_INVISIBLE = "­​‌‍⁠﻿"
_DASHES = "‐‑‒–—−"

#: The digits zero to nine as words, one line per language.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {w: str(i) for line in _DIGIT_WORDS for i, w in enumerate(line.split())} | {"oh": "0"}

Span = tuple[str, int, int]


def _plain_characters() -> dict[str, str]:
    """Characters that stand for one ASCII character: compatibility forms such as full-width or
    circled ones, digits of other scripts, look-alikes, dashes and invisible characters."""
    table = {}
    for code in range(0x80, 0x20000):
        char = chr(code)
        if 0xD800 <= code < 0xE000 or unicodedata.category(char) == "Cn":
            continue
        plain = unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and "\x20" <= plain < "\x7f":
            table[char] = plain
        elif (digit := unicodedata.digit(char, None)) is not None:
            table[char] = str(digit)
    return table | _LOOKALIKES | dict.fromkeys(_INVISIBLE, "") | dict.fromkeys(_DASHES, "-")


_PLAIN = _plain_characters()

_DIGIT_WORD = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
# White space before a sign is taken whole or not at all, so that long runs of it are read once.
_GAP = r"(?<!\s)\s++"
_SPELLED = re.compile(
    rf"\b(?:plus[ -]+)?{_DIGIT_WORD}(?:[ -]+(?:{_DIGIT_WORD}|[0-9]+)\b|\s+dot\s+{_DIGIT_WORD}\b){{3,}}", re.I
)
_SPELLED_PART = re.compile(r"\s+dot\s+|[^\W\d_]+|[0-9]+|[ -]+", re.I)
_AT = rf"(?:{_GAP})?(?:\[\s*(?:at|@)\s*\]|\(\s*(?:at|@)\s*\)|\{{\s*(?:at|@)\s*\}}|<\s*(?:at|@)\s*>)\s*"
_DOT = rf"(?:{_GAP})?(?:\[\s*(?:dot|\.)\s*\]|\(\s*(?:dot|\.)\s*\)|\{{\s*(?:dot|\.)\s*\}}|<\s*(?:dot|\.)\s*>)\s*"
_SIGNS = re.compile(
    rf"(?P<at>{_AT}|{_GAP}at\s+(?=[a-z0-9-]+(?:\s+dot\s+|{_DOT})[a-z0-9]))"
    rf"|(?P<dot>{_DOT}|(?<=[a-z0-9])\s++dot\s+(?=[a-z0-9]))", re.I
)
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|\.)\s*[\])}>]", re.I)
_SPELLING_WORDS = frozenset([*_DIGIT_OF, "plus", "dot"])


class Rewriting:
    """A text after some of its stretches were replaced, with the way back to source positions."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        parts, self._out, self._edits, at, length = [], [], [], 0, 0
        for start, end, new in edits:
            parts += source[at:start], new
            length += start - at
            self._out.append(length)
            self._edits.append((length, length + len(new), start, end))
            length += len(new)
            at = end
        self.text = "".join([*parts, source[at:]])

    def to_source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source stretch of ``text[start:end]`` and whether a replacement lies in it."""
        first, last = self._at(start), self._at(end - 1)
        begin = start if first is None else (first[2] if start < first[1] else start - first[1] + first[3])
        stop = end if last is None else (last[3] if end - 1 < last[1] else end - last[1] + last[3])
        return begin, stop, last is not None and last[1] >= start and last[3] > begin

    def _at(self, position: int):
        i = bisect_right(self._out, position) - 1
        return self._edits[i] if i >= 0 else None


def _digits(run: re.Match) -> list[tuple[int, int, str]]:
    edits = []
    for part in _SPELLED_PART.finditer(run[0]):
        word = part[0].lower()
        if word.strip() == "dot":
            new = "."
        elif word == "plus":
            new = "+"
        elif word in _DIGIT_OF:
            new = _DIGIT_OF[word]
        elif not word.strip(" -"):
            new = ""  # the gap between spelled digits
        else:
            continue
        edits.append((run.start() + part.start(), run.start() + part.end(), new))
    return edits


def rewrite(text: str) -> list[Rewriting]:
    """The rewritings that apply to ``text``, each reading the one before it; none if it is plain.

    Cheap tests keep the costly patterns from texts that cannot match them.
    """
    steps = []
    disguised = "" if text.isascii() else "".join(_PLAIN.keys() & set(text))
    if disguised:
        found = re.finditer(f"[{re.escape(disguised)}]", text)
        steps.append(Rewriting(text, [(m.start(), m.end(), _PLAIN[m[0]]) for m in found]))
        text = steps[-1].text
    lowered = text.lower()
    # The inner parts of a spelled number stand free, be they words or numerals; its ends may touch other signs.
    spelling = bytes(w in _SPELLING_WORDS or w.isdecimal() for w in lowered.replace("-", " ").split())
    if b"\1\1" in spelling:
        edits = [edit for run in _SPELLED.finditer(text) for edit in _digits(run)]
        if edits:
            steps.append(Rewriting(text, edits))
            text = steps[-1].text
    if "dot" in lowered or any(sign in text for sign in "[({<") and _BRACKETED.search(text):
        edits = [(m.start(), m.end(), "@" if m["at"] else ".") for m in _SIGNS.finditer(text)]
        if edits:
            steps.append(Rewriting(text, edits))
    return steps


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    values = np.frombuffer(digits.encode(), np.uint8)[::-1] - 48
    doubled = values[1::2] * 2
    return int(values[::2].sum() + (doubled - 9 * (doubled > 9)).sum()) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans of undisguised personal data, by kind as listed in ``KINDS``, then by start."""
    found = list(_emails(text))
    for m in _DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in four):
                found.append(("ip", at, end))
            at = end + 1
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only the rewritten text shows, none inside a plain span of its kind."""
    steps = rewrite(text)
    found = []
    for kind, start, end in plain_spans(steps[-1].text) if steps else []:
        disguised = False
        for step in reversed(steps):
            start, end, replaced = step.to_source(start, end)
            disguised |= replaced
        if disguised and not any(k == kind and s <= start and end <= e for k, s, e in plain):
            found.append((kind, start, end))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and these together with the disguised ones in the same order."""
    plain = plain_spans(text)
    both = sorted([*plain, *disguised_spans(text, plain)], key=lambda s: (KINDS.index(s[0]), s[1]))
    return plain, both


def mask(text: str) -> str:
    """The text with each piece of personal data replaced by its kind in angle brackets.

    Overlapping pieces are replaced as one, by the kind of the longest.
    """
    merged = []
    for kind, start, end in sorted(all_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][2]:
            longest, begin, stop, length = merged[-1]
            merged[-1] = (kind if end - start > length else longest, begin, max(stop, end), max(length, end - start))
        else:
            merged.append((kind, start, end, end - start))
    parts, at = [], 0
    for kind, start, end, _ in merged:
        parts += text[at:start], f"<{kind}>"
        at = end
    return "".join([*parts, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_disguised)`` per document.

    Counts and digest cover the plain spans; ``spans`` lists all as ``kind:start:end`` in code
    points. A null text counts as empty; repeated rows give repeated results.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows.pop("text"):
                plain, both = all_spans(text)
                kinds = Counter(kind for kind, _, _ in plain)
                digest = hashlib.sha256(_written(plain).encode()).hexdigest()
                found.append((*(kinds[k] for k in KINDS), digest, _written(both), len(both) - len(plain)))
            columns = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
            yield pd.concat([rows.astype("Int64"), pd.DataFrame(found, columns=columns)], axis=1)

    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInPandas(
        per_batch,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "spans string, n_disguised long",
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn("text", masked("text"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_documents(spark, data_dir))
