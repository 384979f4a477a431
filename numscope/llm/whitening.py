"""Whitening of embedding vectors: uncorrelated components of unit variance.

Every different vector counts once, so that copies do not bend the axes.  Means
and covariance come from distributed passes; the covariance matrix (dimensions
squared) is decomposed on the Spark driver in mixed precision: a fast solution
in 32 bits, then refined by matrix multiplications in 64 bits (Ogita and
Aishima).  Eigenvalues too close to be told apart by a refinement step are
solved again among themselves, shifted to their own middle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numscope.llm.text import packed, unpacked
from numscope.llm.vectors import common_length, matrix, quantised
from numscope.session import ensure_checkpoint_dir

REFINEMENTS = 12
RESULTS = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def refine(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Eigenvectors of the symmetric matrix ``a`` to the precision of its type,
    from the approximate ones in the columns of ``x``."""
    norm, least, best = np.linalg.norm(a), np.inf, x
    for _ in range(REFINEMENTS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2  # else close eigenvalues magnify its rounding
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(r))
        if error < least:
            least, best = error, x
        if error <= 4 * len(a) * np.finfo(float).eps * norm:
            break
        close = 100 * error
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        x = x + x @ np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = _solve_clusters(a, x, values, close)
    return best


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, close: float) -> np.ndarray:
    """Rotate the vectors of eigenvalues that lie within ``close`` of each
    other onto the axes of their own small problem."""
    order = np.argsort(values)
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(run) > 1:
            part = x[:, run]
            inner = part.T @ (a @ part - values[run].mean() * part)
            x[:, run] = part @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors (columns)."""
    scale = np.abs(a).max()
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = refine(a, np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64))
    x = x / np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


@dataclass(frozen=True)
class Whitening:
    """Statistics of ``n`` different vectors and their leading components."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray  # variance along each component, falling
    axes: np.ndarray  # one column per component
    total: float  # variance of all dimensions together

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean, rounded once."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        return (x - np.array(whole)) - np.array(rest) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum of (n * x - sums) squared over the dimensions, exactly."""
        largest = self.n * float(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        exact = x if largest ** 2 * x.shape[1] < 1 << 62 else x.astype(object)
        return ((self.n * exact - np.array(self.sums, exact.dtype)) ** 2).sum(axis=1).tolist()


def _scatter(vectors: DataFrame, fit: Whitening, width: int, whiten: bool) -> np.ndarray:
    """Covariance over ``vectors`` of their centred or whitened values.  A task
    returns one matrix, summed up by position."""
    length = len(fit.sums)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column(0), length)
            y = fit.whitened(x) if whiten else fit.centred(x)
            total += y.T @ y
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    sums = vectors.select("x").mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(
        F.sum("v").alias("v")).toPandas()
    out = np.zeros((width, width))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["v"] / fit.n
    return out


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening, float] | None:
    """Fit on the different vectors ``x`` of one length, a table that is read
    three times.  Returns the fit and the largest departure of the whitened
    vectors' covariance from the identity; None for an empty table.  Components
    without variance are left out."""
    sums = dict(vectors.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("s")).collect())
    if not sums:
        return None
    n, d = vectors.count(), len(sums)
    fit = Whitening(n, tuple(int(sums[i]) for i in range(d)), np.ones(d), np.eye(d), 0.0)
    covariance = _scatter(vectors, fit, d, whiten=False)
    values, axes = eigen(covariance)
    k = min(components, int((values > values[0] * d * np.finfo(float).eps).sum()))
    fit = Whitening(n, fit.sums, values[:k], axes[:, :k], float(np.trace(covariance)))
    error = np.abs(_scatter(vectors, fit, k, whiten=True) - np.eye(k)).max() if k else 0.0
    return fit, float(error)


def whiten(df: DataFrame, vector: Column, components: int = 4, steps: int = 256) -> DataFrame:
    """Whiten the vectors of a table, taken as ``floor(steps * v)``.

    One row per row and component, with the columns of ``df`` and

    * ``component``, from 1 by falling variance, and ``whitened``, its value;
    * ``n`` different vectors, and ``deviation``: the sum over the dimensions
      of (n * x - sum of x) squared, exactly (null beyond 38 digits);
    * ``explained``, the component's share of the variance, and
      ``identity_error``, the largest entry by which the covariance of the
      whitened vectors differs from the identity.

    Rows without a usable vector (null, empty, with null or non-finite entries,
    or not of the commonest length) are left out.  Repeated rows stay, each with
    the same values.  Components without variance are not returned, so equal
    vectors alone, or an empty table, give no rows.  Result columns replace
    columns of the same name."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = packed(df, x=quantised(vector, steps)).where("x is not null")
    different = rows.select("x").distinct().checkpoint()
    length = common_length(different)
    fitted = fit_whitening(different.where(F.size("x") == length), components)
    fit, error = fitted or (Whitening(0, (), np.ones(0), np.zeros((0, 0)), 0.0), 0.0)
    shares = (fit.values / fit.total).tolist() if fit.total else []

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def apply(xs: pd.Series) -> pd.DataFrame:
        x = np.stack(xs) if len(xs) else np.zeros((0, length), np.int64)
        exact = [Decimal(v) if v < 10 ** 38 else None for v in fit.deviations(x)]
        return pd.DataFrame({"deviation": exact, "whitened": list(fit.whitened(x))})

    if not shares:
        rows = rows.where("false")
    found = rows.where(F.size("x") == length).select("row", apply("x").alias("w"))
    each = found.select("row", F.lit(fit.n).cast("long").alias("n"), "w.deviation",
                        F.posexplode("w.whitened").alias("at", "whitened"))
    return unpacked(each.select(
        "*", (F.col("at") + 1).alias("component"), F.lit(error).alias("identity_error"),
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained")), df.columns, RESULTS)
