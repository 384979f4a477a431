"""Descriptive statistics over feature columns, computed as single
aggregation passes whose small results are reshaped inside Spark (no rows
are brought to the Spark driver)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_summary(df: DataFrame, features: Sequence[str], nan_features: Sequence[str]) -> DataFrame:
    """feature, n_rows, n_null, n_nan, min, max, mean, std over the values
    that are neither null nor NaN (std is sample std, null below two)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        x = F.col(f).cast("double")
        usable = x if f not in nan_features else F.when(~F.isnan(x), x)
        aggs += [
            F.count_if(x.isNull()).alias(f"{f}__null"),
            (F.count_if(F.isnan(x)) if f in nan_features else F.lit(0).cast("bigint")).alias(f"{f}__nan"),
            F.min(usable).alias(f"{f}__min"), F.max(usable).alias(f"{f}__max"),
            F.avg(usable).alias(f"{f}__mean"), F.stddev_samp(usable).alias(f"{f}__std"),
        ]
    if not nan_features:
        aggs = [a for a in aggs]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col("n_rows"),
                 F.col(f"{f}__null").alias("n_null"), F.col(f"{f}__nan").cast("bigint").alias("n_nan"),
                 F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"),
                 F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("std"))
        for f in features
    ])
    return wide.select(F.inline(rows))


def covariance_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """feature_i, feature_j, cov: sample covariance of every ordered pair."""
    xs = {f: F.col(f).cast("double") for f in features}
    aggs = []
    for i, a in enumerate(features):
        for b in features[i:]:
            aggs.append(F.covar_samp(xs[a], xs[b]).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)

    def cell(a, b):
        i, j = features.index(a), features.index(b)
        return f"{a}__{b}" if i <= j else f"{b}__{a}"

    pairs = F.array(*[F.struct(F.lit(a).alias("feature_i"), F.lit(b).alias("feature_j"),
                               F.col(cell(a, b)).alias("cov"))
                      for a in features for b in features])
    return wide.select(F.inline(pairs))


def correlation_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """feature_i, feature_j, corr: Pearson correlation of every ordered
    pair; 1 on the diagonal, null for any pair with a constant feature."""
    xs = {f: F.col(f).cast("double") for f in features}
    aggs = [F.stddev_samp(xs[f]).alias(f"{f}__sd") for f in features]
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            aggs.append(F.corr(xs[a], xs[b]).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)

    def cell(a, b):
        live = (F.col(f"{a}__sd") > 0) & (F.col(f"{b}__sd") > 0)
        if a == b:
            return F.when(live, F.lit(1.0))
        i, j = features.index(a), features.index(b)
        name = f"{a}__{b}" if i < j else f"{b}__{a}"
        return F.when(live, F.col(name))

    pairs = F.array(*[F.struct(F.lit(a).alias("feature_i"), F.lit(b).alias("feature_j"),
                               cell(a, b).alias("corr"))
                      for a in features for b in features])
    return wide.select(F.inline(pairs))


def approx_quantiles(df: DataFrame, features: Sequence[str], qs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """feature, q, value: Greenwald-Khanna style sketches merged across
    tasks; rank error at most n / accuracy."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [F.percentile_approx(F.col(f).cast("double"), qarr, accuracy).alias(f) for f in features]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(float(q)).alias("q"), F.col(f)[i].alias("value"))
        for f in features for i, q in enumerate(qs)
    ])
    return wide.select(F.inline(rows))


def approx_distinct_by(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group (sketches merge before the
    shuffle, so a hot group costs one sketch per task)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("n"))
