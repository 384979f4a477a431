"""Principal component analysis of standardised features.

The scaled covariance is aggregated on the executors in a single pass
(means, sample standard deviations and pairwise sample covariances of the
raw features; the covariance of the z-scores is then the correlation
matrix, with 0 for constant features).  Only the d x d matrix reaches the
Spark driver, where NumPy decomposes it - the same split MLlib's PCA makes.
Very wide inputs use MLlib's distributed correlation instead of one
aggregate per pair.

Components are unit eigenvectors in descending eigenvalue order; each is
signed so that its largest-magnitude loading is positive (lowest position
on a tie).  Scores are z times the component, with no further centring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numscope.functions.vectors import dot
from numscope.operators.features import Scaler

# Up to this width the covariance is one aggregate per pair; beyond it the
# Gramian is accumulated by MLlib.
PAIRWISE_MAX_WIDTH = 8


@dataclass(frozen=True)
class Moments:
    n: int
    means: np.ndarray
    stds: np.ndarray
    cov: np.ndarray  # sample covariance of the raw features (n - 1)


def moments(df: DataFrame, features: Sequence[str]) -> Moments:
    d = len(features)
    if d > PAIRWISE_MAX_WIDTH:
        return _moments_mllib(df, features)
    xs = [F.col(f).cast("double") for f in features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    aggs += [F.stddev_samp(x).alias(f"s{i}") for i, x in enumerate(xs)]
    for i in range(d):
        for j in range(i + 1, d):
            aggs.append(F.covar_samp(xs[i], xs[j]).alias(f"c{i}_{j}"))
    r = df.agg(*aggs).first()
    n = int(r["n"])
    means = np.array([r[f"m{i}"] if r[f"m{i}"] is not None else np.nan for i in range(d)], dtype=float)
    stds = np.array([r[f"s{i}"] if r[f"s{i}"] is not None else 0.0 for i in range(d)], dtype=float)
    stds = np.nan_to_num(stds, nan=0.0)
    cov = np.diag(stds ** 2)
    for i in range(d):
        for j in range(i + 1, d):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    return Moments(n, means, stds, cov)


def _moments_mllib(df: DataFrame, features: Sequence[str]) -> Moments:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    from numscope.operators.features import fit_scaler

    sc = fit_scaler(df, features)
    vec = VectorAssembler(inputCols=list(features), outputCol="_v", handleInvalid="error").transform(
        df.select(*[F.col(f).cast("double").alias(f) for f in features]))
    corr = np.array(Correlation.corr(vec, "_v").first()[0].toArray(), dtype=float)
    stds = np.array(sc.stds, dtype=float)
    corr = np.nan_to_num(corr, nan=0.0)
    cov = corr * np.outer(stds, stds)
    return Moments(sc.n, np.array(sc.means, dtype=float), stds, cov)


def scaled_covariance(m: Moments) -> np.ndarray:
    """Covariance of the z-scores: the correlation matrix, 0 for constants."""
    s = m.stds
    out = np.zeros_like(m.cov)
    live = s > 0
    out[np.ix_(live, live)] = m.cov[np.ix_(live, live)] / np.outer(s[live], s[live])
    np.fill_diagonal(out, np.where(live, 1.0, 0.0))
    return out


def canonical_sign(v: np.ndarray) -> np.ndarray:
    """Flip so the largest-magnitude entry is positive (lowest index on a tie)."""
    mags = np.round(np.abs(v), 12)
    i = int(np.argmax(mags))  # argmax returns the first maximum
    return -v if v[i] < 0 else v


def decompose(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending, tiny negatives clipped) and canonically signed
    unit eigenvectors as rows."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals = np.clip(vals[order], 0.0, None)
    comps = np.array([canonical_sign(vecs[:, i]) for i in order])
    return vals, comps


@dataclass
class PcaFit:
    scaler: Scaler
    eigenvalues: list[float]      # all d, descending
    components: list[list[float]]  # the kept k, each of length d
    n: int

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def k(self) -> int:
        return len(self.components)

    @property
    def ratios(self) -> list[float | None]:
        """Each eigenvalue over the sum of all d (null when that sum is 0)."""
        total = float(sum(self.eigenvalues))
        if total <= 0:
            return [None] * len(self.eigenvalues)
        return [float(v) / total for v in self.eigenvalues]

    def score_columns(self, zs: Sequence[Column], prefix: str = "pc_") -> list[Column]:
        return [dot(zs, comp).alias(f"{prefix}{i}") for i, comp in enumerate(self.components)]

    def reconstruction_error(self, zs: Sequence[Column]) -> Column:
        """Squared distance from z to its projection on the kept components."""
        scores = [dot(zs, comp) for comp in self.components]
        err = None
        for j, z in enumerate(zs):
            recon = None
            for s, comp in zip(scores, self.components):
                t = s * F.lit(float(comp[j]))
                recon = t if recon is None else recon + t
            t = (z - recon) * (z - recon)
            err = t if err is None else err + t
        return err


def fit_pca(df: DataFrame, features: Sequence[str], k: int = 2) -> PcaFit:
    """Standardise then PCA; needs 1 <= k <= d and at least two rows."""
    from numscope.operators.features import check_numeric

    d = len(features)
    if not 1 <= k <= d:
        raise ValueError(f"PCA needs 1 <= k <= {d}, got {k}")
    check_numeric(df, features)
    m = moments(df, features)
    if m.n < 2:
        raise ValueError("PCA needs at least two rows")
    vals, comps = decompose(scaled_covariance(m))
    scaler = Scaler(tuple(features), tuple(float(v) for v in m.means), tuple(float(v) for v in m.stds), m.n)
    return PcaFit(scaler, [float(v) for v in vals], [[float(x) for x in c] for c in comps[:k]], m.n)
