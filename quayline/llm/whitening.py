"""Whitening: embeddings as uncorrelated components of unit variance.

Three passes over the vectors: exact sums, exact products of centred vectors, and the
projection. Only sums over all rows reach the driver: one number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.eigen import leading_pairs
from quayline.llm.vectors import matrix, same_length

NO_VARIANCE = 1e-12  # components with less than this share of the variance are left out


def _summed(vectors: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of_rows`` (a matrix for some rows) over all rows.

    Each task sums its own rows first; the task totals are added by Spark, entry by entry.
    ``kind`` is bigint for exact sums, as Python integers, or double.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of_rows(matrix(batch.column(0), width))
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(len(total))), pa.array(list(total))], ["i", "entries"])

    parts = vectors.mapInArrow(totals, f"i long, entries array<{kind}>").select("i", F.posexplode("entries").alias("j", "entry"))
    entry = F.col("entry").cast("decimal(38,0)") if kind == "bigint" else F.col("entry")
    found = parts.groupBy("i", "j").agg(F.sum(entry).alias("entry")).toArrow()
    out = np.zeros((max(found["i"].to_pylist()) + 1, max(found["j"].to_pylist()) + 1), dtype=object if kind == "bigint" else float)
    for i, j, value in zip(*(found[name].to_pylist() for name in ("i", "j", "entry"))):
        out[i, j] = int(value) if kind == "bigint" else value
    return out


@dataclass(frozen=True)
class Whitening:
    """What a fit over ``rows`` vectors found: exact sums per dimension, and for each
    component its share of the variance and the projection that gives it variance 1."""

    rows: int
    sums: np.ndarray
    explained: list[float]
    projection: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``rows * x - sums``: exact, and ``rows`` times the distance from the mean."""
        return self.rows * x - self.sums


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Fit on all rows whose ``vector`` (whole numbers) is not null and has the commonest
    length; None if there are none.

    Products are taken of distances from the rounded mean and corrected by the rest of it,
    all in whole numbers, so that the covariance is exact before its one rounding to double,
    in whatever order tasks finish. (Exact for distances up to 900,000.)
    """
    used, rows, width = same_length(vectors.select(vector), vector)
    if not rows:
        return None
    sums = _summed(used, width, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    near = np.array([round(Fraction(s, rows)) for s in sums], dtype=np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - near).astype(float)
        return (y.T @ y).astype(np.int64)

    rest = sums - rows * near.astype(object)
    exact = rows * _summed(used, width, products, "bigint") - np.outer(rest, rest)
    covariance = np.array([[float(Fraction(v, rows * rows)) for v in row] for row in exact])
    trace = float(np.trace(covariance))
    if not trace:
        return Whitening(rows, sums.astype(np.int64), [], np.zeros((width, 0)))
    values, axes = leading_pairs(covariance, components)
    kept = values > NO_VARIANCE * trace
    values, axes = values[kept], axes[:, kept]
    return Whitening(rows, sums.astype(np.int64), [float(v / trace) for v in values], axes / np.sqrt(values))


def whiten(vectors: DataFrame, key: str, vector: str, fit: Whitening) -> DataFrame:
    """``key, deviation, whitened``: components of every vector of the length fitted.

    ``deviation`` is the exact sum of squares of ``rows * x - sums`` over the dimensions,
    null where it exceeds a long. Other rows give none; repeated rows are kept.
    """
    width = len(fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = fit.centred(matrix(batch.column(1), width))
            if float(np.abs(apart).max(initial=0)) ** 2 * width < 2**62:
                squares = pa.array((apart * apart).sum(axis=1))
            else:
                exact = (apart.astype(object) ** 2).sum(axis=1)
                squares = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            whitened = apart / fit.rows @ fit.projection
            lists = pa.array(list(whitened), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), squares, lists], [key, "deviation", "whitened"])

    used = vectors.where(F.size(vector) == width).select(key, vector)
    return used.mapInArrow(project, f"{key} {used.schema[key].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity."""
    width = fit.projection.shape[1]
    if not width:
        return 0.0

    def moments(w: np.ndarray) -> np.ndarray:
        return np.vstack((w.T @ w, w.sum(axis=0)))

    total = _summed(whitened.select("whitened"), width, moments, "double") / fit.rows
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


def whitened_components(vectors: DataFrame, key: str, vector: str, components: int) -> DataFrame:
    """Fit on all ``vectors`` (whole numbers) and list every vector's leading components.

    ``<key>, component`` (from 1 by falling variance), ``n`` vectors fitted, ``deviation`` and
    ``whitened`` as of :func:`whiten`, ``explained`` share of the variance, and the
    ``identity_error`` of the whole result. Without vectors, or variance, there are no rows.
    """
    columns = "{key}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(vectors, vector, components)
    if fit is None or not fit.explained:
        kind = vectors.schema[key].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], columns.format(key=f"{key} {kind}"))
    whitened = whiten(vectors, key, vector, fit)
    error = identity_error(whitened, fit)
    each = whitened.select("*", F.posexplode("whitened").alias("at", "entry"))
    explained = F.get(F.array(*map(F.lit, fit.explained)), F.col("at"))
    return each.select(key, (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation",
                       F.col("entry").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error"))
