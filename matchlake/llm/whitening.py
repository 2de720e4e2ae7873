"""Whitening of embeddings: uncorrelated components of equal spread.

Vectors are taken on a grid of whole numbers, so Spark adds up their sums and
products without rounding, and the covariance follows from those exact totals
however far the data lie from zero. Each different vector counts once, which
keeps groups of copies from bending the components towards themselves.

The covariance has one row per dimension, whatever the number of vectors. Its
eigenvectors are found in single precision and then corrected by iterations of
matrix products in a higher one (Ogita and Aishima's method). A correction
divides by the difference of two eigenvalues; where several lie too close
together for that, a small eigenproblem within their space separates them first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from matchlake.llm.common import grid_steps, usable_vector

GRID = 64  # steps per unit
OFFSET = 1_000_000  # added to every step number
_EXACT = 2**20  # products of smaller numbers add up exactly in a double, 4096 at a time
_VECTOR = "__llm_vector"


@dataclass(frozen=True)
class Whitening:
    """What fitting learns: ``count`` different vectors, their sums, and the directions by falling variance."""

    count: int
    sums: list[int]  # per dimension, offset included
    variances: np.ndarray  # per direction
    directions: np.ndarray  # one unit column per direction
    total_variance: float
    identity_error: float  # of the covariance of the whitened vectors


def _products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of every two dimensions over a task's vectors; dimension 0 is 1 for all of them."""
    total = 0
    for frame in frames:
        if len(frame) == 0:
            continue
        x = np.stack(frame[_VECTOR].to_numpy()).astype(np.int64)
        x = np.hstack([np.ones((len(x), 1), np.int64), x])
        if np.abs(x).max() < _EXACT:
            for part in np.split(x.astype(float), range(4096, len(x), 4096)):
                total = total + (part.T @ part).astype(np.int64).astype(object)
        else:
            total = total + x.astype(object).T @ x.astype(object)
    if isinstance(total, np.ndarray):
        rows, columns = np.triu_indices(len(total))
        sums = total[rows, columns]
        # Halves of 32 bits, so that adding them up in longs stays exact.
        yield pd.DataFrame({"a": rows, "b": columns, "high": [s >> 32 for s in sums], "low": [s & 0xFFFFFFFF for s in sums]})


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric long-double matrix, beyond double precision."""
    _, found = np.linalg.eigh(matrix.astype(np.float32))
    x = found[:, ::-1].astype(np.longdouble)
    eye = np.eye(len(x), dtype=np.longdouble)
    scale = np.abs(matrix).max() or 1
    last = np.inf
    for _ in range(100):
        r = eye - x.T @ x
        s = x.T @ matrix @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        close = 2 * (np.linalg.norm(off.astype(float)) + float(scale) * len(x) * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        correction = np.where(apart, (s + r * values[None, :]) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ correction
        size = float(np.abs(correction).max())
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        separated = _separate(matrix, x, values, close)
        if size < 1e-17 or (size >= last / 2 and size < 1e-14 and not separated):
            break
        last = size
    x = _orthogonal(_orthogonal(x))
    return np.diag(x.T @ matrix @ x), x


def _orthogonal(x: np.ndarray) -> np.ndarray:
    """Nearly orthogonal unit columns, made so to about twice as many digits."""
    return x + x @ (np.eye(x.shape[1]) - x.T @ x) / 2


def _separate(matrix: np.ndarray, x: np.ndarray, values: np.ndarray, close: float) -> bool:
    """Solve within each run of eigenvalues no more than ``close`` apart, in place; whether anything turned."""
    turned = False
    starts = np.flatnonzero(np.concatenate([[True], values[:-1] - values[1:] > close, [True]]))
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start > 1:
            basis = _orthogonal(x[:, start:end])
            inner = basis.T @ (matrix @ basis - basis * values[start:end].mean())
            spread = np.abs(inner).max()
            off = np.abs(inner - np.diag(np.diag(inner))).max()
            if off > 1e-18 * np.abs(matrix).max():
                _, turn = np.linalg.eigh((inner / spread).astype(float))
                x[:, start:end] = basis @ turn[:, ::-1].astype(np.longdouble)
                turned = turned or float(off / spread) > 1e-12
    return turned


def fit_whitening(vectors: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Fit on every different usable vector of ``vectors`` once; None without any.

    Null vectors and those with a null or non-finite entry are left out. All
    others must have one length. The driver receives one number per pair of
    dimensions, never a vector.
    """
    different = vectors.where(usable_vector(F.col(vector))).select(grid_steps(F.col(vector), GRID).alias(_VECTOR)).distinct()
    partial = different.mapInPandas(_products, "a int, b int, high long, low long")
    sums = partial.groupBy("a", "b").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not sums:
        return None
    product = {(r["a"], r["b"]): (r["high"] << 32) + r["low"] for r in sums}
    dimensions = range(1, max(b for _, b in product) + 1)
    n, total = product[0, 0], [product[0, i] for i in dimensions]

    def covariance(i: int, j: int) -> np.longdouble:
        exact = Fraction(n * product[min(i, j), max(i, j)] - total[i - 1] * total[j - 1], n * n)
        return np.longdouble(float(exact)) + np.longdouble(float(exact - Fraction(float(exact))))

    matrix = np.array([[covariance(i, j) for j in dimensions] for i in dimensions])
    values, directions = refined_eigenvectors(matrix)
    trace = np.trace(matrix)
    kept = values > trace * np.finfo(float).eps * len(values)  # directions in which the vectors differ at all
    values, directions = values[kept].astype(float), directions[:, kept].astype(float)
    scaled = (directions / np.sqrt(values)).astype(np.longdouble)
    error = np.abs(scaled.T @ matrix @ scaled - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, [t + n * OFFSET for t in total], values, directions, float(trace), float(error))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding", components: int = 16) -> DataFrame:
    """The usable rows of ``vectors`` with ``deviation`` and ``whitened`` appended.

    ``whitened`` holds up to ``components`` numbers, fewer if the fitted vectors
    differ in fewer directions. ``deviation`` is the sum over dimensions of
    (count * step - sum) squared, null where that exceeds a long. Columns that
    bear one of the two names are replaced; repeated rows stay.
    """
    names = ["deviation", "whitened"]
    vectors = vectors.drop(*names)
    rows = vectors.where(usable_vector(F.col(vector))).withColumn(_VECTOR, grid_steps(F.col(vector), GRID))
    schema = StructType([*vectors.schema.fields, StructField(names[0], LongType()), StructField(names[1], ArrayType(DoubleType()))])
    n, sums = fitted.count, np.array([s - fitted.count * OFFSET for s in fitted.sums])
    scaled = fitted.directions[:, :components] / np.sqrt(fitted.variances[:components])

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame) == 0:
                continue
            x = np.stack(frame[_VECTOR].to_numpy()).astype(np.int64)
            off = n * x - sums  # whole numbers
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**62
            squares = pd.Series(np.where(fits, (off * off).sum(axis=1), 0), index=frame.index, dtype="Int64").where(fits)
            whitened = (off / n) @ scaled
            yield frame.drop(columns=_VECTOR).assign(deviation=squares, whitened=list(whitened))

    return rows.mapInPandas(apply, schema)
