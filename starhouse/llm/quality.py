"""Document quality rules: plain text statistics, and likeness to trusted text.

Likeness is a log-likelihood ratio over hashed n-grams. Two multinomial models share one set of
buckets: one counts the words and word pairs of documents that people rated as good, the other those
of the whole corpus. A document's score is the mean, over its n-grams, of the log ratio of the two
probabilities, so long documents are not favoured. Documents below a fixed threshold are rejected;
the same document and models always give the same verdict.

Everything here is DataFrame functions. The documents are scanned once to count n-grams, of which
only one row per bucket and task is shuffled, and once to score them, which shuffles nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import SPACES, read_documents

BUCKETS = 10_000
SMOOTHING = 1.0
#: Rated documents that the trusted model learns from at most; the corpus model counts everything.
TRUSTED_DOCS = 10_000
THRESHOLD = -0.15
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _total(values: Column, start: Column) -> Column:
    return F.aggregate(values, start, lambda total, x: total + x)


def _hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _word_bucket(word: Column, buckets: int) -> Column:
    return F.pmod(word, F.lit(buckets)).cast("int")


def _pair_bucket(hashes: str, word: Column, i: Column, buckets: int) -> Column:
    """The bucket of a word with the one after it; ``hashes`` is the name of the column that holds
    the hashes of all words, since an expression would be evaluated again for every word."""
    return F.pmod(F.xxhash64(word, F.get(hashes, i + 1)), F.lit(buckets)).cast("int")


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of documents rated good and not toxic: all of them, or ``limit`` picked by hash."""
    return (
        labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
        .select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )


def ngram_weights(
    docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, smoothing: float = SMOOTHING
) -> list[float]:
    """Per bucket, log P(bucket | trusted text) - log P(bucket | corpus)."""
    trusted = trusted_ids(labels).withColumn("trusted", F.lit(1))
    counts = (
        docs.select("doc_id", _words(F.col("text")).alias("words"))
        .join(F.broadcast(trusted), "doc_id", "left")  # at most TRUSTED_DOCS rows
        .select("trusted", _hashes("words").alias("hashes"))
        .select("trusted", F.explode(F.concat(
            F.transform("hashes", lambda word: _word_bucket(word, buckets)),
            F.transform("hashes", lambda word, i: _pair_bucket("hashes", word, i, buckets)),
        )).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("trusted"))
    )
    all_buckets = counts.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
    smoothed = all_buckets.join(counts, "bucket", "left").select(
        "bucket", *[(F.coalesce(c, F.lit(0)) + smoothing).alias(c) for c in ("corpus", "trusted")]
    )
    rows = smoothed.collect()  # one row per bucket, whatever the corpus
    corpus, good = (sum(r[c] for r in rows) for c in ("corpus", "trusted"))
    ratio = {r.bucket: (r.trusted / good) / (r.corpus / corpus) for r in rows}
    return [math.log(ratio[b]) for b in range(buckets)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, with the ``hashes`` of its words and the counts that
    the rules read. Two windows count as equal when their 64-bit hashes are."""
    base = docs.select(
        F.struct(*docs.columns).alias("document"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("words", _words(F.col("text"))).withColumn("hashes", _hashes("words"))
    lines = base.withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ).withColumn(
        "windows",
        F.when(
            F.size("words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Only documents that repeat a window sort their windows to find where the repeats lie.
    placed = lines.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    neighbour = lambda i: F.get(F.col("placed"), i)["h"]
    starts = placed.withColumn(
        "starts",
        F.sort_array(F.transform(
            F.filter("placed", lambda x, i: F.coalesce(
                (x["h"] == neighbour(i + 1)), F.lit(False)
            ) | F.coalesce((i > 0) & (x["h"] == neighbour(i - 1)), F.lit(False))),
            lambda x: x["i"],
        )),
    )
    covered = F.transform(
        "starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))
    )
    return starts.select(
        "document", "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_total(covered, F.lit(0)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, with its statistics, ``base_failed``,
    ``likeness`` and ``kept``.

    A document fails the base rules with fewer than 20 words, or when over 30% of its words lie in
    8-word windows that occur twice or more in it. Of the rest, those are kept whose mean log ratio
    reaches ``threshold``. Null texts count as empty and fail; without any ratings both models are
    nearly alike and only the base rules reject.
    """
    weights = ngram_weights(docs, labels)
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    ratios = F.transform("hashes", lambda word, i: (
        F.get(table, _word_bucket(word, len(weights)))
        + F.get(table, _pair_bucket("hashes", word, i, len(weights)))
    ))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        text_statistics(docs)
        .withColumn("likeness", _total(ratios, F.lit(0.0)) / F.greatest(2 * F.size("hashes"), F.lit(1)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
        .drop("hashes")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged."""
    # A plain filter on the verdict would be pushed down to the scan, with all that it is computed
    # from repeated inside; a filter on what a generator returns stays above it.
    kept = F.explode_outer(F.when(F.col("kept"), F.array("document"))).alias("document")
    return judge(docs, labels).select(kept).filter("document IS NOT NULL").select("document.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and the verdict for every document."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return judge(docs, labels).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "likeness",
    )
