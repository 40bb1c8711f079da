"""Whiten embeddings: directions of equal variance, without correlation.

Entries are first rounded down to steps of 1 / ``steps``, so that sums over them are
exact and don't depend on their order.  The model is fitted on every different
vector once, whatever the number of its copies.  Centred vectors are the rows of
a distributed BlockMatrix A; the scatter matrix A'A is small, its eigenvectors
are computed on Spark's driver, and A times the whitening matrix gives the rows'
new coordinates.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored
from wordcast.llm.vectors import dimensions, is_finite
from wordcast.session import new_run_root
from wordcast.sources.sinks import read_with_positions

BLOCK_ROWS = 1024
# Blocks that one task multiplies.
TASK_BLOCKS = 16
EXACT = "decimal(38,0)"
RESULT = ("vec_id {}, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """A'A.  The multiplication is split along the rows; otherwise the one block
    of the result would have one task read them all."""
    splits = -(-matrix.numRowBlocks // TASK_BLOCKS)
    # Python's multiply() doesn't have the number of splits that the JVM's has.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _exact_deviation(n: int, sums: list[int]):
    """Sum over dimensions of (n * x - sum)^2; null if it doesn't fit a long."""
    totals = F.array(*(F.lit(Decimal(s)).cast(EXACT) for s in sums))

    def square(x, total):
        d = F.try_subtract(F.try_multiply(F.lit(Decimal(n)).cast("decimal(19,0)"), x.cast("decimal(19,0)")), total)
        return F.try_multiply(d, d).cast(EXACT)

    return F.aggregate(F.zip_with("x", totals, square), F.lit(Decimal(0)).cast(EXACT),
                       lambda total, d: F.try_add(total, d).cast(EXACT)).try_cast("long")


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``
    for every row of ``vectors`` (``vec_id, embedding``) and component.

    Components are numbered from 1 by falling variance; those without variance
    are left out, so a table with a single different vector gives no rows.
    ``n`` counts the different vectors and ``deviation`` is the sum over
    dimensions of (n * x - sum of x)^2, null if it doesn't fit a long.
    ``explained`` is the component's share of all variance, ``identity_error``
    the largest entry of the covariance of ``whitened`` minus the identity.
    Rows whose vector is null, is empty or holds null or non-finite entries are left
    out; vectors of different lengths raise ValueError.
    """
    spark = vectors.sparkSession
    schema = RESULT.format(vectors.schema["vec_id"].dataType.simpleString())
    rows = stored(vectors.where(is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(F.lit(float(steps)) * c.cast("double"))).alias("x")),
        "vector-steps")
    width = dimensions(rows, "x")
    if not width:
        return spark.createDataFrame([], schema)
    root = new_run_root(spark, "different-vectors")
    rows.select("x").distinct().write.parquet(root)
    different = read_with_positions(spark, root, rows.select("x").schema)
    sums = different.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(
        F.count("c").alias("n"), F.sum(F.col("c").cast("decimal(19,0)")).alias("total")).orderBy("at").collect()
    n, sums = sums[0].n, [int(r.total) for r in sums]
    means = F.array(*(F.lit(s / n) for s in sums))
    centred = different.select(F.col("position").alias("index"), array_to_vector(
        F.zip_with("x", means, lambda c, mean: c.cast("double") - mean)).alias("vector"))
    # Positions count from 1; the matrix has an empty row 0, which adds nothing to sums.
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n + 1, width).toBlockMatrix(
        BLOCK_ROWS, width).persist(StorageLevel.MEMORY_AND_DISK)
    values, directions = np.linalg.eigh(_scatter(matrix) / n)
    largest = [i for i in np.argsort(-values, kind="stable")[:components]
               if values[i] > width * np.finfo(float).eps * values.max()]
    if not largest:
        return spark.createDataFrame([], schema)
    whitener = directions[:, largest] / np.sqrt(values[largest])
    block = Matrices.dense(width, len(largest), whitener.ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, len(largest))).persist(
        StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(_scatter(projected) / n - np.eye(len(largest))).max())
    coordinates = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    found = stored(
        spark.createDataFrame(coordinates, "position long, coordinates array<double>").join(different, "position")
        .select("x", "coordinates", _exact_deviation(n, sums).alias("deviation")), "whitened-vectors")
    explained = F.array(*(F.lit(float(e / values.sum())) for e in values[largest]))
    return (rows.join(found, "x").select("vec_id", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
