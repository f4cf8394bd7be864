"""Scoring texts with a log-bilinear language model.

The model predicts a word from the two words before it. Each word has a vector; the vectors of the
context, each multiplied by a matrix for its position, add up to a prediction, and its inner product
with a word's own vector, plus that word's bias, is the word's score. The parameters are trained in
numpy with noise-contrastive estimation: first on a sample, which gives all tasks a common start,
then by every task on its share of the whole training corpus, after which the tasks' models are
averaged.

The most frequent words have vectors of their own; every other word, also one never seen before, has
the vector of its ending, which says much about its language and its part in the sentence. Words with
the same ending are told apart by how often they occur in the whole training corpus. The number of
vectors grows with the distinct words of the corpus, up to what fits a task's memory. Since scores add
up over the context, a few matrix products give every score and, for every pair of context words, the
exact normaliser; a token then costs three table look-ups and all probabilities add up to one.

Counts cover every token of the training corpus. Frequent words' counts go to all tasks as a
dictionary of fixed size; only the remaining tokens are joined with theirs.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import id_remainder, read_documents, row_id, whole_text
from starhouse.session import cut_lineage

VECTOR_GROWTH = 6  # words with vectors of their own for each cube root of distinct words
MOST_VECTORS = 1500  # such words, and endings, at most: look-up tables grow with their square
ENDING_BYTES = 3
DICTIONARY_WORDS = 200_000  # frequent words whose counts every task holds
MAX_WORD_BYTES = 64  # longer words are left out of the dictionary
SAMPLE_TOKENS = 500_000  # tokens that the common start is trained on, about
SAMPLE_PER_DOC = 20_000  # of one document at most, spread over all of it
DIMENSIONS = 24
NOISE_WORDS = 10
TOKENS_AT_ONCE = 1 << 19  # that a task holds while it trains
PIECES = 64  # that a model is cut into for averaging
END = b""  # counts as a token; words are never empty


@dataclass
class ScoreTables:
    """Scores of class ``w`` after context classes: ``near[c1, w] + far[c2, w] - log_z[c2, c1]``.

    Classes are word ranks, then endings, then one for all other words; contexts also have one for the
    start.
    """

    near: np.ndarray
    far: np.ndarray
    log_z: np.ndarray

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Natural log probability of each token of a text, given those before it."""
        start = self.near.shape[0] - 1
        before = np.r_[start, start, classes]
        c1, c2 = before[1:-1], before[:-2]
        return self.near[c1, classes] + self.far[c2, classes] - self.log_z[c2, c1]


def _sums_by_row(rows: np.ndarray, gradient: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows the sum of its gradients."""
    width = gradient.shape[1]
    cells = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, gradient.ravel(), count * width).reshape(count, width).astype(np.float32)


class LogBilinear:
    """The model's parameters while they are being trained.

    Noise-contrastive estimation learns to tell each true word from words drawn by frequency, so no
    step sums over all words. Steps are scaled by Adagrad.
    """

    def __init__(self, class_counts: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 42):
        """``class_counts`` is the noise distribution."""
        rng = np.random.default_rng(seed)
        classes = len(class_counts)
        noise = (class_counts + 1.0) / (class_counts + 1.0).sum()
        self.cumulative = np.cumsum(noise)
        self.log_noise = np.log(noise).astype(np.float32)
        vectors = lambda n: rng.normal(0, 0.1, (n, dimensions)).astype(np.float32)
        halves = [np.eye(dimensions, dtype=np.float32) / 2 for _ in range(2)]
        # Biases, word vectors, context vectors by position, matrices by position.
        self.parameters = [
            self.log_noise.copy(), vectors(classes), vectors(classes + 1), vectors(classes + 1), *halves
        ]
        self.steps = [np.full_like(p, 0.1) for p in self.parameters]

    def _step(self, i: int, gradient: np.ndarray, rate: float) -> None:
        self.steps[i] += gradient**2
        self.parameters[i] -= rate * gradient / np.sqrt(self.steps[i])

    def learn(
        self, texts: list[np.ndarray], epochs: int = 1, noise_words: int = NOISE_WORDS,
        shared_noise: int = 32, batch: int = 4096, rate: float = 0.2, seed: int = 42,
    ) -> None:
        """Take steps for every token of ``texts``, given as class numbers."""
        rng = np.random.default_rng(seed)
        bias, words, *context_and_matrix = self.parameters
        context, matrix = context_and_matrix[:2], context_and_matrix[2:]
        start = len(bias)
        padded = [np.r_[start, start, t] for t in texts if len(t)]
        if not padded:
            return
        target = np.concatenate([t[2:] for t in padded])
        before = [np.concatenate([t[1:-1] for t in padded]), np.concatenate([t[:-2] for t in padded])]
        odds = math.log(noise_words)
        for _ in range(epochs):
            order = rng.permutation(len(target))
            for i in range(0, len(order), batch):
                rows = order[i : i + batch]
                # One set of noise words serves the whole batch, which turns scoring into a product.
                drawn = np.minimum(np.searchsorted(self.cumulative, rng.random(shared_noise)), start - 1)
                true, seen = target[rows], [before[k][rows] for k in range(2)]
                # Matrices meet each context word once, however many tokens follow it.
                predicted = (context[0] @ matrix[0]).take(seen[0], 0)
                predicted += (context[1] @ matrix[1]).take(seen[1], 0)
                true_words = words.take(true, 0)
                s_true = np.einsum("ij,ij->i", predicted, true_words) + (bias - self.log_noise)[true] - odds
                g_true = (1 / (1 + np.exp(-s_true)) - 1) / len(rows)
                # The largest array of a step is worked on in place.
                g_noise = predicted @ -words[drawn].T
                g_noise -= bias[drawn] - self.log_noise[drawn] - odds
                np.exp(g_noise, out=g_noise)
                g_noise += 1
                np.divide(noise_words / len(drawn) / len(rows), g_noise, out=g_noise)
                g_predicted = g_noise @ words[drawn]
                true_words *= g_true[:, None]
                g_predicted += true_words
                g_bias = np.bincount(true, g_true, start) + np.bincount(drawn, np.ones_like(g_true) @ g_noise, start)
                g_words = _sums_by_row(true, g_true[:, None] * predicted, start)
                g_words += _sums_by_row(drawn, g_noise.T @ predicted, start)
                self._step(0, g_bias.astype(np.float32), rate)
                self._step(1, g_words, rate)
                for k in range(2):
                    g_context = _sums_by_row(seen[k], g_predicted, start + 1)
                    g_matrix = context[k].T @ g_context
                    self._step(2 + k, g_context @ matrix[k].T, rate)
                    self._step(4 + k, g_matrix, rate)

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters])

    def set_flat(self, values: np.ndarray) -> None:
        at = 0
        for p in self.parameters:
            p[...] = values[at : at + p.size].reshape(p.shape)
            at += p.size

    def tables(self) -> ScoreTables:
        bias, words, *context_and_matrix = self.parameters
        near, far = (context_and_matrix[k] @ context_and_matrix[2 + k] @ words.T for k in range(2))
        near = near + bias
        top_near, top_far = near.max(1), far.max(1)
        log_z = (
            np.log(np.exp(far - top_far[:, None]) @ np.exp(near - top_near[:, None]).T)
            + top_far[:, None] + top_near
        )
        return ScoreTables(*(t.astype(np.float32) for t in (near, far, log_z)))


def token_counts(docs: DataFrame) -> DataFrame:
    """``(token, n)`` over whole texts; each text ends in one end token."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts: Counter[bytes] = Counter()
            for text in rows["text"]:
                counts.update(text.lower().split())
            counts[END] += len(rows)
            yield pd.DataFrame({"token": list(counts), "n": list(counts.values())})

    partial = docs.select(whole_text().alias("text")).mapInPandas(per_batch, "token binary, n long")
    return partial.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Ranks and counts of frequent words, and the classes that stand for all words in the model."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int
    model_words: int
    endings: dict[bytes, int]  # classes of the words without a vector of their own
    class_tokens: np.ndarray
    log_mass: np.ndarray  # log10 of what the counts in a class are divided by; 0 for single words

    @cached_property
    def model_ranks(self) -> dict[bytes, int]:
        return dict(islice(self.ranks.items(), self.model_words))

    def classes(self, tokens: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.model_ranks.get, tokens, repeat(-1)), np.int32, len(tokens))
        others = np.flatnonzero(found < 0)
        last, ending = len(self.class_tokens) - 1, self.endings.get
        found[others] = [ending(tokens[i][-ENDING_BYTES:], last) for i in others.tolist()]
        return found

    def classes_of(self, text: bytes) -> np.ndarray:
        return self.classes([*text.lower().split(), END])


def vocabulary(counts: DataFrame, model_words: int | None, dictionary_words: int) -> Vocabulary:
    """``model_words`` is the number of words, and of endings, with vectors; by default it follows from
    the number of distinct words."""
    # Tokens by the binary length of their count: at most 64 rows, which also say how rare a token
    # can be and still belong to the most frequent ones. Rarer ones are not sorted.
    short = F.length("token") <= MAX_WORD_BYTES
    bits = F.length(F.bin("n")).alias("bits")
    sizes = counts.groupBy(bits).agg(F.sum("n"), F.count(F.lit(1)), F.count_if(short)).collect()
    sizes.sort(reverse=True)
    total = sum(s[1] for s in sizes), sum(s[2] for s in sizes)
    covered = accumulate(s[3] for s in sizes)
    least = next((1 << s[0] - 1 for s, n in zip(sizes, covered) if n >= dictionary_words), 0)
    frequent = (
        counts.filter(short & (F.col("n") >= least)).orderBy(F.col("n").desc(), "token")
        .limit(dictionary_words).toPandas()  # at most dictionary_words short words
    )
    frequent = frequent.sort_values(["n", "token"], ascending=[False, True])
    ranks = {bytes(token): i for i, token in enumerate(frequent["token"])}
    if model_words is None:
        model_words = min(MOST_VECTORS, round(VECTOR_GROWTH * total[1] ** (1 / 3)))
    singles = frequent.head(model_words)

    ending = F.substring("token", -ENDING_BYTES, ENDING_BYTES).alias("ending")
    # One row for each of the most frequent endings, less what the words with their own vectors take.
    common = counts.groupBy(ending).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).orderBy(
        F.col("n").desc(), "ending"
    ).limit(model_words).collect()
    left = {bytes(r.ending): [r.n, r.words] for r in common}
    for token, n in zip(singles["token"], singles["n"]):
        if (own := left.get(bytes(token)[-ENDING_BYTES:])) is not None:
            own[0] -= n
            own[1] -= 1
    shared = np.array([*left.values(), [0, 0]], np.int64).reshape(-1, 2)
    shared[-1] = total[0] - singles["n"].sum() - shared[:, 0].sum(), total[1] - len(singles) - shared[:, 1].sum()
    return Vocabulary(
        ranks, frequent["n"].to_numpy(np.int64), total[0], total[1], len(singles),
        {e: len(singles) + i for i, e in enumerate(left)},
        np.r_[singles["n"].to_numpy(np.int64), shared[:, 0]],
        np.r_[np.zeros(len(singles)), np.log10(shared.sum(1) + 1.0)],
    )


def _training_texts(docs: DataFrame, words, tokens: int, sample_tokens: int) -> list[np.ndarray]:
    """Whole documents, picked by hash, as class numbers: about ``sample_tokens`` tokens."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                classes = words.value.classes_of(text)
                # Of a very long text, equally spaced stretches stand for the whole.
                stretches = np.array_split(classes, max(1, len(classes) // 100))
                step = -(-len(classes) // SAMPLE_PER_DOC)
                out += [s.tobytes() for s in stretches[::step]] if step > 1 else [classes.tobytes()]
            yield pd.DataFrame({"classes": out})

    share = min(1.0, sample_tokens / max(tokens, 1))
    picked = docs.filter(F.pmod(F.xxhash64(row_id()), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    rows = picked.select(whole_text().alias("text")).mapInPandas(per_batch, "classes binary").toPandas()
    return [np.frombuffer(row, np.int32) for row in sorted(map(bytes, rows["classes"]))]


def learn_everywhere(model: LogBilinear, docs: DataFrame, words) -> None:
    """Train ``model`` on every token of ``docs``.

    Each task goes on from the same parameters over its share of the texts. The results are averaged,
    weighted by tokens, in pieces, so what reaches the driver is as large as one model.
    """
    started = docs.sparkSession.sparkContext.broadcast(model)  # a few numbers for each vector, twice

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, seed, tokens = copy.deepcopy(started.value), TaskContext.get().partitionId(), 0
        waiting, size = [], 0
        for rows in batches:
            for text in rows["text"]:
                waiting.append(words.value.classes_of(text))
                size += len(waiting[-1])
                if size >= TOKENS_AT_ONCE:
                    own.learn(waiting, seed=seed)
                    tokens, waiting, size = tokens + size, [], 0
        own.learn(waiting, seed=seed)
        if tokens + size:
            pieces = np.array_split(own.flat().astype(float), PIECES)
            yield pd.DataFrame({"piece": range(PIECES), "numbers": pieces, "tokens": float(tokens + size)})

    trained = docs.select(whole_text().alias("text")).mapInPandas(
        per_partition, "piece int, numbers array<double>, tokens double"
    )
    mean = Summarizer.mean(array_to_vector("numbers"), F.col("tokens"))
    pieces = trained.groupBy("piece").agg(mean.alias("mean")).collect()  # one model
    if pieces:
        model.set_flat(np.concatenate([r["mean"].toArray() for r in sorted(pieces, key=lambda r: r.piece)]))


def score_texts(
    docs: DataFrame, training: DataFrame, model_words: int | None = None,
    dictionary_words: int = DICTIONARY_WORDS, sample_tokens: int = SAMPLE_TOKENS,
) -> DataFrame:
    """``(id, doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Both scores are log10 probabilities of the whole text with its end: ``base_score`` from smoothed
    word counts alone, ``score`` from the model. Null and empty texts are the end alone. Repeated
    rows get equal scores. An empty training corpus leaves every word unknown.
    """
    spark = docs.sparkSession
    counts = cut_lineage(token_counts(training), "token-counts")
    known = vocabulary(counts, model_words, dictionary_words)
    words = spark.sparkContext.broadcast(known)  # at most dictionary_words words
    model = LogBilinear(known.class_tokens.astype(float))
    model.learn(_training_texts(training, words, known.tokens, sample_tokens), epochs=3)
    learn_everywhere(model, training, words)
    tables = spark.sparkContext.broadcast(model.tables())  # at most some (2 * MOST_VECTORS)^2 numbers each

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab, model = words.value, tables.value
        log_counts = np.log10(vocab.counts + 1.0)
        for rows in batches:
            found = []
            for text in rows.pop("text"):
                tokens = [*text.lower().split(), END]
                ranks = np.fromiter(map(vocab.ranks.get, tokens, repeat(-1)), np.int64, len(tokens))
                classes = vocab.classes(tokens)
                frequent_logs = log_counts[ranks[ranks >= 0]]
                within = log_counts[ranks[ranks >= vocab.model_words]].sum() - vocab.log_mass[classes].sum()
                found.append((
                    len(tokens), len(frequent_logs), float(frequent_logs.sum()),
                    float(model.log_probabilities(classes).sum(dtype=float) / math.log(10) + within),
                    [tokens[i] for i in np.flatnonzero(ranks < 0)],
                ))
            columns = ["n_tokens", "n_frequent", "log_counts", "log_model", "rare"]
            yield pd.concat([rows.astype("Int64"), pd.DataFrame(found, columns=columns)], axis=1)

    scored = cut_lineage(
        docs.select(
            row_id().alias("id"), F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
            whole_text().alias("text"),
        ).mapInPandas(
            per_batch,
            "id long, doc_id long, row long, n_tokens long, n_frequent long, "
            "log_counts double, log_model double, rare array<binary>",
        ), "scores",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("log_rare"), F.count(F.lit(1)).alias("n_rare"))
    )
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    all_mass = math.log10(known.tokens + known.distinct + 1)
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("log_model") + log_rare).alias("score"),
    )


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that learned from six sevenths of them."""
    docs = read_documents(spark, data_dir)
    held_out = id_remainder(7) == 2
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
