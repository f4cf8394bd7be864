"""Exact top-k search by inner product with Fagin's threshold algorithm.

The vectors are dealt into blocks. In a block, every dimension has a list of the vectors sorted by
that component. A query reads all lists from the end that suits its sign, scores each vector it
meets in full, and stops when no unread vector can beat or tie its k-th best: the bound is the score
of an imaginary vector made of the last value read from each list. Queries are blocked too, and each
pair of blocks is one unit of work, so neither side has to fit in one task. The best of all blocks
are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage

TOP = 10
SCALE = 1024
BLOCK_ROWS = 16_384
QUERY_BLOCK_ROWS = 4096
_EXACT = 1 << 53  # whole numbers up to here are exact in floating point


def whole_components(vector: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: str) -> Column:
    """Whether the vector and all its components are there and finite."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def threshold_search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, top: int
) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of the best ``top`` vectors for each query, its own left out;
    ties go to the smaller id."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    if largest < _EXACT:
        vectors, queries = vectors.astype(float), queries.astype(float)
    rising = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, rising, 0)
    dims, n = np.arange(vectors.shape[1]), len(vectors)
    found = []
    for query_id, query in zip(query_ids, queries):
        read = dims[query != 0]  # the other lists cannot tell vectors apart
        down = query[read] > 0
        met = np.zeros(n, bool)
        best_rows, best = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        depth, step = 0, 4 * top
        while depth < n:
            until = min(n, depth + step) if len(read) else n
            at = np.arange(depth, until)[:, None]
            place = np.where(down, n - 1 - at, at)
            rows = np.unique(rising[place, read]) if len(read) else np.arange(n)
            rows = rows[~met[rows]]
            met[rows] = True
            rows = rows[ids[rows] != query_id]
            best_rows = np.r_[best_rows, rows]
            best = np.r_[best, vectors[rows] @ query]
            order = np.lexsort((ids[best_rows], -best))[:top]
            best_rows, best = best_rows[order], best[order]
            depth, step = until, 2 * step
            if len(best) == top and len(read) and values[place[-1], read] @ query[read] < best[-1]:
                break
        found += zip([int(query_id)] * len(best), ids[best_rows].tolist(), map(int, best))
    return found


def top_matches(
    vectors: DataFrame, queries: DataFrame, top: int = TOP,
    block_rows: int = BLOCK_ROWS, query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries(vec_id, vector)`` the ``top``
    rows of ``vectors(vec_id, vector)`` with the highest inner product, fewer if there are fewer.

    Vectors hold whole numbers; a shorter one counts as filled up with zeros. Rows without an id
    take no part, and of rows that share an id the smallest vector counts. Scores must fit 64 bits.
    """

    def blocks(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        unique = cut_lineage(df.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")))
        count = max(1, -(-unique.count() // rows))
        return unique.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")), count

    def match(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        width = max(stored["vector"].map(len).max(), asked["vector"].map(len).max())
        found = threshold_search(
            stored["vec_id"].to_numpy(), _matrix(stored["vector"], width),
            asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), top,
        )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    stored, n_blocks = blocks(vectors, block_rows, "block")
    asked, n_query_blocks = blocks(queries, query_block_rows, "query_block")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    best = (
        stored.withColumn("query_block", every(n_query_blocks)).groupBy("block", "query_block")
        .cogroup(asked.withColumn("block", every(n_blocks)).groupBy("block", "query_block"))
        .applyInPandas(match, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all embeddings."""
    vectors = (
        spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").filter(usable("embedding"))
        .select(F.col("vec_id").cast("long"), whole_components("embedding").alias("vector"))
    )
    return top_matches(vectors, vectors.filter("vec_id % 100 = 0"))
