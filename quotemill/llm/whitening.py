"""Whitening of embedding vectors with distributed block matrices.

Vectors are read as whole numbers, so that counts and sums are exact on any
number of executors.  Centred rows are numbered and grouped into the blocks of
an MLlib ``BlockMatrix``.  Its transpose times itself is the scatter matrix,
only as large as the vectors are long, whose eigenvectors are found locally;
the blocks times the whitening matrix are the whitened vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, functions as F

from quotemill.llm.tables import checkpointed

#: Components returned, those with the largest variance first.
COMPONENTS = 8
#: Steps into which a unit of an entry is divided, and what is added to stay positive.
SCALE, SHIFT = 1024, 100_000
#: Rows of a matrix block, and blocks that one task multiplies.
BLOCK_ROWS = 4096
TASK_BLOCKS = 16
#: Entries from this size on are no embedding's and count as non-finite.
LARGEST = 2.0**31
#: Part of all variance below which a component has none but rounding errors.
_NO_VARIANCE = 1e-12


def whole_entries(vector: Column) -> Column:
    """Entries as whole numbers; null for a vector with an entry that is none."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with consecutive numbers from 0, stable as the rows are checkpointed."""
    placed = checkpointed(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).orderBy("part").collect()
    starts = np.cumsum([0, *[s["rows"] for s in sizes]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(s["part"], start) for s, start in zip(sizes, starts)], "part long, start long")
    within = F.col("place").bitwiseAND(2**33 - 1)
    return placed.join(F.broadcast(offsets), part == F.col("part")).withColumn("index", F.col("start") + within).drop("place", "part", "start")


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """A block matrix from ``index, row``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def _times(left: BlockMatrix, right: BlockMatrix, parts: int = 1) -> BlockMatrix:
    """The product, with the dimension that is summed over split into ``parts``.

    Python's own ``multiply`` can't split it and would bring every block of a
    scatter matrix to one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _identity_error(white: DataFrame, k: int) -> float:
    """Largest entry of the whitened covariance minus the identity."""
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    entries = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(entries, pairs))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Uncorrelated components of unit variance for every usable vector.

    An entry ``c`` is read as ``x = floor(1024 c) + 100000``.  Returns one row
    per vector and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (vectors used), ``deviation`` (``sum((n x - S)^2)`` with
    ``S`` the sums of ``x``, an exact decimal), ``whitened``, ``explained``
    (part of all variance) and ``identity_error`` (how far the covariance of the
    result is from the identity).

    Null and empty vectors, those with null, non-finite or immense entries, and
    those of another length than most (of equally frequent lengths the longest
    counts) are left out.  Null and repeated ids are rows like others.
    Components without variance can't be whitened and are not returned; an
    empty table or equal vectors give no rows.
    """
    usable = vectors.select(F.col(id_col).alias("id"), whole_entries(F.col(vector_col)).alias("x")).where("x is not null")
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    n, width = (lengths["count"], lengths["width"]) if lengths else (0, 1)
    rows = _numbered(usable.where(F.size("x") == width))
    totals = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    sums = [t[1] for t in totals] or [0]

    means = F.lit([s / max(1, n) for s in sums])
    centred = _blocks(rows.select("index", F.zip_with("x", means, lambda x, m: x - m).alias("row")), n, width) if n else None
    values, axes, variance = np.zeros(0), np.zeros((width, 0)), 0.0
    if n:
        tasks = -(-n // (BLOCK_ROWS * TASK_BLOCKS))
        scatter = _times(centred.transpose(), centred, tasks).toLocalMatrix().toArray() / n
        values, axes = np.linalg.eigh((scatter + scatter.T) / 2)
        variance = float(np.trace(scatter))
        strong = [i for i in np.argsort(-values)[:components] if values[i] > _NO_VARIANCE * variance]
        values, axes = values[strong], axes[:, strong]
    k = len(values)
    if not k:
        return _result(rows.where("false").withColumn("white", F.array().cast("array<double>")), id_col, sums, 0, [], 0.0)
    whitening = Matrices.dense(width, k, (axes / np.sqrt(values)).flatten("F").tolist())
    spark = vectors.sparkSession
    projected = _times(centred, BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, k))
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    white = checkpointed(found.select("index", vector_to_array("vector").alias("white")))
    return _result(rows.join(white, "index"), id_col, sums, n, (values / variance).tolist(), _identity_error(white, k))


def _result(rows: DataFrame, id_col: str, sums: list[int], n: int, explained: list[float], error: float) -> DataFrame:
    apart = F.zip_with("x", F.lit(sums), lambda x, s: (x * F.lit(n).cast("decimal(19,0)") - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    each = rows.select("id", squares.alias("deviation"), F.posexplode("white").alias("at", "whitened"))
    return each.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained or [0.0]), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
