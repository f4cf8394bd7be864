"""Language identification in two steps: the language family, then the language within it.

Texts become normalised counts of hashed byte trigrams. Linear support vector machines, one for each
pair of classes, first vote on the family; a second set, trained only on that family's languages,
then tells close relatives apart. Both are fitted on a bounded number of labelled documents, spread
evenly over the languages; every document is classified from its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import id_remainder, read_documents

FEATURES = 2048
SAMPLE_ROWS = 4000  # labelled documents that the classifiers learn from at most
UNDETERMINED = "und"
_BYTES_AT_ONCE = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def features(text: str) -> np.ndarray:
    """Square roots of hashed trigram counts over the whole text, scaled to length one."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for i in range(0, len(data) - 2, _BYTES_AT_ONCE):
        part = data[i : i + _BYTES_AT_ONCE + 2].astype(np.uint32)
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(21), minlength=FEATURES)
    values = np.sqrt(counts)
    return (values / max(np.linalg.norm(values), 1e-9)).astype(np.float32)


def _fit_svm(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by accelerated gradient descent. Both
    classes weigh the same, whatever their sizes."""
    weight = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead)) * sign * weight
        new = ahead - 0.5 * (penalty * ahead - 2 * (x.T @ slack))
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


@dataclass
class PairwiseClassifier:
    """One linear machine for each pair of classes; the class with most support wins."""

    classes: list[str]
    weights: np.ndarray  # one row per pair, in the order of ``combinations``

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseClassifier:
        classes = sorted(set(labels))
        rows = []
        for a, b in combinations(classes, 2):
            both = (labels == a) | (labels == b)
            rows.append(_fit_svm(x[both], np.where(labels[both] == a, 1.0, -1.0)))
        return cls(classes, np.array(rows).reshape(len(rows), x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class per row, and how sure the machines are of it, from 0 to 1."""
        first = 1 / (1 + np.exp(-4 * (x @ self.weights.T)))
        support = np.ones((len(x), len(self.classes), len(self.classes)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            support[:, a, b], support[:, b, a] = first[:, k], 1 - first[:, k]
        best = support.sum(2).argmax(1)
        return best, support[np.arange(len(x)), best].min(1)


@dataclass
class LanguageModel:
    families: PairwiseClassifier
    languages: dict[str, PairwiseClassifier]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY_OF.get(lang, lang) for lang in langs])
        return cls(
            PairwiseClassifier.fit(x, family),
            {f: PairwiseClassifier.fit(x[family == f], langs[family == f]) for f in set(family)},
        )

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.predict(x)
        langs = np.full(len(x), UNDETERMINED, object)
        for i in set(family):
            rows = np.flatnonzero(family == i)
            within = self.languages[self.families.classes[i]]
            best, certain = within.predict(x[rows])
            langs[rows] = np.array(within.classes, object)[best]
            sure[rows] *= certain
        return langs, sure


def language_shares(counts: dict[str, int], sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """The share of each language's documents to learn from, so that all together are about
    ``sample_rows`` and no language has many more than another while that one has rows left."""
    shares, left = {}, sample_rows
    for i, lang in enumerate(sorted(counts, key=lambda lang: (counts[lang], lang))):
        take = min(counts[lang], left // (len(counts) - i))
        shares[lang] = take / counts[lang]
        left -= take
    return shares


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """The model learned from ``docs``; ``None`` when no document has a label.

    It learns from labelled documents outside the held-out part, picked by a hash of id and text. No
    more than ``sample_rows`` rows reach the driver, however often some are repeated.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["lang", "place"]].assign(x=[features(t).tobytes() for t in rows["text"]])

    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").filter(id_remainder(4) != 2)
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    shares = F.create_map(*[F.lit(v) for pair in language_shares(counts, sample_rows).items() for v in pair])
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)  # from 0 to 1
    rows = (
        known.select("lang", "text", place.alias("place")).filter(F.col("place") < shares[F.col("lang")])
        .mapInPandas(per_batch, "lang string, place double, x binary")
        .orderBy("place", "lang", "x").limit(sample_rows).toPandas()
    )
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "x"])  # the same model whatever order the rows arrive in
    x = np.stack([np.frombuffer(row, np.float32) for row in rows["x"]]).astype(float)
    return LanguageModel.fit(x, rows["lang"].to_numpy(object))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``, from the text alone.

    Null texts, texts without a letter, and all texts when there is no model are ``und`` with score
    0. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few rows of FEATURES numbers

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = rows.pop("text")
            langs, scores = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
            lettered = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
            if lettered and shared.value:
                x = np.stack([features(texts.iloc[i]) for i in lettered])
                langs[lettered], scores[lettered] = shared.value.predict(x)
            yield rows.astype({"doc_id": "Int64"}).assign(lang_pred=langs, score=scores)

    return docs.select(
        F.col("doc_id").cast("long"), (id_remainder(4) == 2).alias("held_out"), "text"
    ).mapInPandas(per_batch, "doc_id long, held_out boolean, lang_pred string, score double")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_documents(spark, data_dir)
    return identify(docs, fit(docs))
