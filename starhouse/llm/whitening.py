"""Whitening embeddings: uncorrelated components of unit variance, strongest first.

The model is fitted to each distinct vector once, so that copies don't bend it. The centred vectors
become the rows of a block matrix. Its transpose times itself is the scatter, whose eigenvectors are
found on the driver (one row and column per dimension, whatever the number of vectors); the block
matrix times the scaled eigenvectors gives the whitened vectors. Vectors hold whole numbers, so the
sums are exact and subtracting the mean costs no precision, however far from zero the vectors lie.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.keys import with_dense_key
from starhouse.llm.search import usable
from starhouse.session import cut_lineage

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
BLOCK_ROWS = 1024
#: A component with less than this share of the strongest one's variance is rounding error.
LEAST_VARIANCE = 1e-11
_BLOCKS_PER_TASK = 8

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, "
    "identity_error double"
)


def whole_components(vector: str, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """``floor(scale * c) + offset`` of every component."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def _squared(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, a small matrix on the driver.

    The rows are summed in many tasks. Only the Java method takes their number; without it all blocks
    of a product this small would meet in one task.
    """
    tasks = -(-matrix.numRowBlocks // _BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, tasks
    )
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit eigenvectors as columns; the largest entry of each is positive."""
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    told_apart = variances > LEAST_VARIANCE * max(variances[0], 0)
    variances, axes = variances[told_apart], axes[:, told_apart]
    return variances, axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(variances))])


def whiten(vectors: DataFrame, components: int = COMPONENTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every row of
    ``vectors(vec_id, vector)`` and each of the strongest components, numbered from 1.

    ``n`` distinct vectors were learned from. ``deviation`` is n^2 times the squared distance from their
    mean, ``explained`` the component's share of all variance and ``identity_error`` the largest
    difference between the whitened vectors' covariance and the identity. Components without variance
    are left out: fewer than two distinct vectors give no rows. Rows without a vector give none
    either, repeated rows stay repeated, and a shorter vector counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "vector").filter("vector IS NOT NULL")
    fit = with_dense_key(rows.select("vector").distinct(), ["vector"], "row")
    n = fit.count()
    totals = fit.select(F.posexplode("vector").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x").alias("x"))
    sums = [r.x for r in totals.orderBy("dimension").collect()]  # one row per dimension
    if n < 2 or not sums:
        return spark.createDataFrame([], RESULT)

    centred = fit.select("row", "vector", F.zip_with(
        "vector", F.lit(sums), lambda x, total: F.coalesce(x, F.lit(0)) * F.lit(n).cast("long") - total
    ).alias("off"))
    table = centred.select("row", array_to_vector(F.transform("off", lambda x: x / n)).alias("vector"))
    matrix = IndexedRowMatrix(
        MLUtils.convertVectorColumnsFromML(table, "vector"), n, len(sums)
    ).toBlockMatrix(block_rows, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)  # read three times
    covariance = _squared(matrix) / n
    variances, axes = principal_axes(covariance, components)
    k = len(variances)
    if not k:
        return spark.createDataFrame([], RESULT)
    scaled = DenseMatrix(len(sums), k, (axes / np.sqrt(variances)).ravel("F"))
    whitened = matrix.multiply(
        BlockMatrix(spark.sparkContext.parallelize([((0, 0), scaled)], 1), len(sums), k)
    )
    error = float(np.abs(_squared(whitened) / n - np.eye(k)).max())

    projected = spark.createDataFrame(
        whitened.blocks.flatMap(lambda b: enumerate(b[1].toArray().tolist(), b[0][0] * block_rows)),
        "row long, whitened array<double>",
    )
    learned = cut_lineage(centred.join(projected, "row").select(
        "vector", "whitened", F.aggregate("off", F.lit(0).cast("long"), lambda sum, x: sum + x * x).alias("deviation"),
    ), "whitened")
    explained = (variances / np.trace(covariance)).tolist()
    # The join may split a vector that very many rows share.
    return rows.join(learned, "vector").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.lit(explained), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding."""
    embeddings = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").filter(usable("embedding"))
    return whiten(embeddings.select("vec_id", whole_components("embedding").alias("vector")))
