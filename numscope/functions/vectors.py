"""Vector arithmetic as column expressions.

Two forms are offered:

* literal models (centres, loadings known on the Spark driver) unroll into
  plain arithmetic, which code generation compiles into tight loops;
* per-row models (a model looked up by a join) use array higher-order
  functions over the joined arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zscore(x: Column | str, mean: float, std: float) -> Column:
    """(x - mean) / std as a double; 0 where std is 0 (a constant feature)."""
    x = _col(x).cast("double")
    if std == 0 or std is None:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def sq_distance(xs: Sequence[Column], center: Sequence[float]) -> Column:
    """Squared Euclidean distance from a row's coordinates to a fixed point."""
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_center(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); ties go to the
    lowest index."""
    ds = [sq_distance(xs, c) for c in centers]
    if len(ds) == 1:
        return F.lit(0), ds[0]
    best = F.least(*ds)
    idx = None
    for i, d in enumerate(ds):
        idx = F.when(d == best, F.lit(i)) if idx is None else idx.when(d == best, F.lit(i))
    return idx, best


def dot(xs: Sequence[Column], weights: Sequence[float]) -> Column:
    out = None
    for x, w in zip(xs, weights):
        t = x * F.lit(float(w))
        out = t if out is None else out + t
    return out


# ---- per-row models held in array columns --------------------------------

def array_sq_distance(a: str, b: str) -> str:
    """SQL text: squared distance between two equal-length double arrays."""
    return f"aggregate(zip_with({a}, {b}, (p, q) -> (p - q) * (p - q)), 0D, (s, v) -> s + v)"


def nearest_sql(point: str, centers: str) -> str:
    """SQL text: struct(idx, sq) of the nearest centre in an array of centres
    (array<array<double>>); ties go to the lowest index."""
    dist = array_sq_distance(point, f"{centers}[i]")
    return (
        f"aggregate(sequence(0, size({centers}) - 1), "
        f"named_struct('idx', -1, 'sq', CAST('Infinity' AS DOUBLE)), "
        f"(acc, i) -> CASE WHEN {dist} < acc.sq THEN named_struct('idx', i, 'sq', {dist}) ELSE acc END)"
    )


def array_nearest(point: str, centers: str) -> Column:
    return F.expr(nearest_sql(point, centers))


def scaled_sql(values_by_name: str, features: str, means: str, stds: str) -> str:
    """SQL text: z_j = (value of features[j] - means[j]) / stds[j], 0 where stds[j] = 0,
    with the values looked up by name in a map column."""
    return (
        f"transform({features}, (f, j) -> CASE WHEN {stds}[j] = 0 THEN 0D "
        f"ELSE (CAST(element_at({values_by_name}, f) AS DOUBLE) - {means}[j]) / {stds}[j] END)"
    )


def array_scaled(values_by_name: str, features: str, means: str, stds: str) -> Column:
    return F.expr(scaled_sql(values_by_name, features, means, stds))
