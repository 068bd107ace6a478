"""Whitening vectors: projections on the principal components, scaled to unit variance.

Entries become integers first, so sums over all vectors are exact and don't depend on how the rows
are spread. Tasks add up products of entries; only the matrix of their sums, whose size is the square
of the vector length, reaches the driver. Its components come from the exact characteristic polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.polynomials import DIGITS, principal_components
from bizlens.llm.stored import stored
from bizlens.session import run_dir

SCALE = 256  # steps per unit that entries are rounded down to
COMPONENTS = 4
ROWS = 4096  # rows whose products are added up at once
SMALL = 1 << 20  # products of ROWS pairs of smaller entries are exact in doubles


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as a matrix of integers: of doubles' exact range if entries are small, of any size otherwise."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return x if not x.size or max(int(x.max()), -int(x.min())) < SMALL else x.astype(object)


def scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums per dimension and sums of products of the integer vectors ``x``, exactly."""

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = sum(parts, np.zeros((size + 1, size + 1), object))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[str(v) for v in held.ravel()]])})

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                x = matrix(batch.column("x").slice(first, ROWS), size)
                x = np.column_stack([np.ones(len(x), x.dtype), x])
                exact = (x.astype(float).T @ x.astype(float)).astype(np.int64) if x.dtype != object else x.T @ x
                yield exact.astype(object)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.array([int(v) for v in row], object).reshape(size + 1, -1) for b in batches for row in b.column("sums").to_pylist())

    parts = vectors.rdd.getNumPartitions()
    sums = vectors.select("x").mapInArrow(lambda batches: total(products(batches)), "sums array<string>")
    while parts > 1:  # partial sums are added up in a tree
        parts = -(-parts // 16)
        sums = sums.repartition(parts).mapInArrow(lambda batches: total(parse(batches)), "sums array<string>")
    whole = next(parse([pa.RecordBatch.from_pydict({"sums": [sums.first()["sums"]]})]))
    return int(whole[0, 0]), whole[0, 1:], whole[1:, 1:]


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector and component: the key, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Entries are rounded down to steps of 1/``SCALE``. Components and all statistics are those of the ``n``
    distinct vectors, so copies don't weigh more. ``deviation`` is n² times the squared distance from the
    mean, exact. ``explained`` is the component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened values is from the identity at most.

    Left out are vectors that are null, empty, hold a null or non-finite entry, or are of another
    length than most (of equally common lengths, the longest counts), and components without
    variance. Rows with equal keys are separate rows.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    named = vectors.select(F.col(key).alias("key"), F.transform(F.when(usable, v), lambda c: F.floor(c * SCALE)).alias("x"))
    sizes = named.groupBy(F.size("x").alias("size")).count().where(F.col("size") > 0)
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    named = named.where(F.size("x") == size) if size else named.where(F.lit(False))
    fitted = stored(named.select("x").distinct(), f"{folder}/distinct")
    n, sums, products = scatter(fitted, size)
    spread = n * products - np.outer(sums, sums)  # n² times the covariance
    values, directions = principal_components(spread, components) if size else ([], np.zeros((0, 0)))
    with localcontext(prec=DIGITS):
        weights = np.array([[float(c * n / e.sqrt()) for c in row] for row, e in zip(directions, values)]).reshape(len(values), size)
        explained = [float(e / Decimal(int(np.trace(spread)))) for e in values]
    mean, square = np.array([int(s) / n for s in sums]), int((sums * sums).sum()) if size else 0
    whole = [int(s) for s in sums]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                x = matrix(part.column("x"), size)
                white = (x.astype(float) - mean) @ weights.T
                exact = x.astype(object)
                far = n * n * (exact * exact).sum(axis=1) - 2 * n * (exact @ np.array(whole, object)) + square
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([Decimal(int(f)) for f in far], pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))],
                    ["key", "deviation", "white"],
                )

    kind = named.schema["key"].dataType.simpleString()
    result = f"key {kind}, deviation decimal(38,0), white array<double>"
    fit = fitted.select(F.lit(None).cast(kind).alias("key"), "x").mapInArrow(project, result)
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    off = [F.abs(F.covar_pop(F.col("white")[i], F.col("white")[j]) - float(i == j)) for i, j in pairs]
    error = fit.agg(F.array_max(F.array(*off)).alias("error")).first()["error"] if pairs else None
    long = named.mapInArrow(project, result).select("key", "deviation", F.posexplode("white").alias("at", "whitened"))
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return long.select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
