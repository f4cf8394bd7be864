"""Finding benchmark items inside training documents.

A document is contaminated where it holds ten consecutive words of a benchmark item, or all words of
a shorter one. Comparing every ten words of the corpus would be dear, so documents are first picked
by winnowing: of the hashes of the five-word runs inside each ten words only the smallest counts as a
fingerprint. Equal stretches have equal fingerprints, so that no shared stretch is missed, while only
about two words in seven give one. Documents that share a fingerprint with the benchmark are then
compared window by window.

Everything here is DataFrame functions. The texts are split once, and what is exchanged are hashes.
Documents with the same text are compared once. Texts and windows count as equal when two hashes of
64 bits each are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import read_documents
from starhouse.session import cut_lineage

WINDOW_WORDS = 10
RUN_WORDS = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and small letters


def _word_hashes(text: str) -> Column:
    """Hashes of the words, of which ASCII letters are compared in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.array_remove(F.split(lower, BETWEEN_WORDS), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _next(column: str, i: Column, count: int) -> list[Column]:
    """``count`` elements from ``i`` on, null after the last. The array is named, since an expression
    would be evaluated again for every element."""
    return [F.get(column, i + j if j else i) for j in range(count)]


def _with_fingerprints(df: DataFrame, window_lengths: list[int], run_words: int) -> DataFrame:
    """Add ``fingerprints``, those of all windows of the given lengths, to ``df(hashes, ...)``.

    Windows that reach over the end give some that no stretch needs; they do no harm.
    """
    columns = df.columns
    found = []
    for length in window_lengths:
        run = min(length, run_words)
        if f"runs{run}" not in df.columns:
            df = df.withColumn(f"runs{run}", F.transform(
                "hashes", lambda _, i: F.xxhash64(*_next("hashes", i, run))
            ))
        inside = length - run + 1
        found.append(F.transform(
            f"runs{run}", lambda x, i: F.least(*_next(f"runs{run}", i, inside))
        ) if inside > 1 else F.col(f"runs{run}"))
    return df.select(*columns, F.array_distinct(F.concat(*found)).alias("fingerprints"))


def _windows(df: DataFrame, lengths: list[int]) -> DataFrame:
    """One row ``(key, first, end, a, b)`` per window of ``df(key, hashes)``: its place among the words
    and two hashes of it."""
    windows = F.concat(*[
        F.transform("hashes", lambda _, i: F.when(i + length <= F.size("hashes"), F.struct(
            i.alias("first"), (i + length).alias("end"),
            F.xxhash64(*_next("hashes", i, length)).alias("a"),
            F.xxhash64(F.lit(length), *_next("hashes", i, length)).alias("b"),
        )))
        for length in lengths
    ])
    return df.select("key", F.explode(windows).alias("w")).filter("w IS NOT NULL").select("key", "w.*")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, run_words: int = RUN_WORDS
) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)`` for every row of ``docs(doc_id, text)``.

    ``n_hit`` counts the document's words that lie in a window of an item of ``benchmark(item_id,
    text)``, and ``item_ids`` lists the items with such windows as text, sorted. An item's windows are
    its runs of ``window_words`` words, or all its words if it has fewer. Null texts have no words,
    items without words match nothing, and items without an id count as hits but are not listed.
    Repeated rows stay repeated.
    """
    items = cut_lineage(
        benchmark.select(F.col("item_id").cast("string"), _word_hashes("text").alias("hashes")).filter("size(hashes) > 0"),
        "benchmark",
    )
    by_length = F.least(F.size("hashes"), F.lit(window_words))
    # At most as many lengths as a window has words.
    lengths = sorted(r[0] for r in items.select(by_length).distinct().collect()) or [window_words]

    key = F.struct(*[F.xxhash64(*salt, F.coalesce("text", F.lit(""))).alias(name) for name, salt in (("p", []), ("q", [F.lit(1)]))])
    hashed = docs.select("doc_id", key.alias("key"), _word_hashes("text").alias("hashes"))
    documents = cut_lineage(
        _with_fingerprints(hashed, lengths, run_words)
        .select("doc_id", "key", F.size("hashes").cast("long").alias("n_words"), "fingerprints"),
        "fingerprints",
    )
    wanted = _with_fingerprints(items, lengths, run_words).select(F.explode("fingerprints").alias("fingerprint")).distinct()
    picked = (
        documents.select("key", F.explode("fingerprints").alias("fingerprint"))
        .join(wanted, "fingerprint", "left_semi").select("key").distinct()
    )

    item_windows = cut_lineage(
        _windows(items.select(F.struct("item_id", by_length.alias("length")).alias("key"), "hashes"), lengths)
        .filter("end - first = key.length")
        .groupBy("a", "b").agg(F.array_sort(F.collect_set("key.item_id")).alias("item_ids"))
        .withColumn("owners", F.xxhash64("item_ids")),
        "benchmark-windows",
    )
    # Many windows have the same owners, whose list is only attached once per document.
    owners = item_windows.groupBy("owners").agg(F.first("item_ids").alias("item_ids"))
    texts = docs.select(key.alias("key"), "text").join(picked, "key", "left_semi").dropDuplicates(["key"])
    hits = (
        _windows(texts.select("key", _word_hashes("text").alias("hashes")), lengths)
        .join(item_windows.drop("item_ids"), ["a", "b"])
        .groupBy("key").agg(
            F.array_sort(F.collect_list(F.struct("first", "end"))).alias("windows"),
            F.collect_set("owners").alias("owners"),
        )
    )
    covered = F.aggregate(
        "windows", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("words")),
        lambda done, w: F.struct(
            F.greatest(done["upto"], w["end"]).alias("upto"),
            (done["words"] + F.greatest(F.lit(0), w["end"] - F.greatest(done["upto"], w["first"]))).alias("words"),
        ),
        lambda done: done["words"],
    )
    found = (
        hits.select("key", covered.alias("n_hit"), F.explode("owners").alias("owners"))
        .join(owners, "owners")
        .groupBy("key").agg(
            F.first("n_hit").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
    )
    # The join may split a text that very many documents share.
    return documents.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_items(read_documents(spark, data_dir), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
