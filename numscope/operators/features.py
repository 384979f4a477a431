"""Feature selection, assembly and standard scaling.

Scaling centres each feature on its mean and divides by its *sample*
standard deviation (n - 1); a constant feature, or a single row, scales
to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.functions.vectors import zscore
from numscope.operators.joins import broadcast_if_small

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType, T.BooleanType)


def check_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Fail early, with the column named, when a feature is missing or not a
    number (strings, arrays, dates and timestamps cannot be assembled)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in features:
        if name not in types:
            raise ValueError(f"feature {name!r} is not a column")
        if not isinstance(types[name], NUMERIC_TYPES):
            raise TypeError(f"feature {name!r} has type {types[name].simpleString()}, not a number")


def drop_invalid(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all present and not NaN (handle_invalid='skip')."""
    ok = None
    for f in features:
        x = F.col(f).cast("double")
        t = x.isNotNull() & ~F.isnan(x)
        ok = t if ok is None else ok & t
    return df.filter(ok)


def features_by_position(df: DataFrame) -> list[str]:
    """Every column after the first (the label) is a feature."""
    return list(df.columns[1:])


def select_features(df: DataFrame, keys: Sequence[str], label: str | None,
                    names: Sequence[str], prefix: str = "f") -> DataFrame:
    """Keys, label, then the named features as doubles under f0, f1, ...
    A name that is not a column is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"not columns of the table: {missing}")
    cols = [F.col(k) for k in keys]
    if label is not None:
        cols.append(F.col(label))
    cols += [F.col(n).cast("double").alias(f"{prefix}{i}") for i, n in enumerate(names)]
    return df.select(*cols)


def assemble_long(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """The feature vector of each row in long form: keys, position, value.
    Zeros are kept, so dense and sparse vectors look the same."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f).cast("double").alias("value"))
        for i, f in enumerate(features)
    ])
    return df.select(*keys, F.inline(pairs))


@dataclass(frozen=True)
class Scaler:
    """Fitted standard-scaler statistics (model-sized: 2 x d numbers)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    n: int

    def z(self, j: int, source: str | Column | None = None) -> Column:
        src = source if source is not None else self.features[j]
        return zscore(src, self.means[j], self.stds[j])

    def z_columns(self, prefix: str = "z_", sources: Sequence[str] | None = None) -> list[Column]:
        srcs = sources or self.features
        return [self.z(j, srcs[j]).alias(f"{prefix}{self.features[j]}") for j in range(len(self.features))]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, float(m), float(s)) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]
        schema = "feature string, position int, mean double, std double"
        return spark.createDataFrame(rows, schema)


# Above this many features the statistics come from MLlib's vector
# summarizer instead of one aggregate per column (generated code stays small).
WIDE = 8


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Mean and sample std of each feature in one aggregation pass (partial
    aggregates per task, one small merge).  No rows is an error."""
    check_numeric(df, features)
    if len(features) > WIDE:
        return _fit_scaler_vector(df, features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit a scaler on an empty table")
    means = tuple(float(row[f"m{i}"]) for i in range(len(features)))
    stds = tuple(float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(features)))
    stds = tuple(0.0 if s != s else s for s in stds)
    return Scaler(tuple(features), means, stds, n)


def _fit_scaler_vector(df: DataFrame, features: Sequence[str]) -> Scaler:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Summarizer

    vec = VectorAssembler(inputCols=list(features), outputCol="_v", handleInvalid="error").transform(
        df.select(*[F.col(f).cast("double").alias(f) for f in features]))
    r = vec.select(Summarizer.metrics("count", "mean", "std").summary(F.col("_v")).alias("s")).first()["s"]
    n = int(r["count"])
    if n == 0:
        raise ValueError("cannot fit a scaler on an empty table")
    stds = tuple(0.0 if (v != v or n < 2) else float(v) for v in r["std"].toArray())
    return Scaler(tuple(features), tuple(float(v) for v in r["mean"].toArray()), stds, n)


def group_scaler_stats(df: DataFrame, group: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per-group scaler statistics, one row per group: n, m_<f>, s_<f>.

    A plain grouped aggregate: partial sums are combined inside each task
    before the shuffle, so a group holding a large share of the rows costs
    no more than any other."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s_{f}")]
    return df.groupBy(*group).agg(*aggs)


def standardize_by_group(df: DataFrame, group: Sequence[str], features: Sequence[str],
                         prefix: str = "z_", stats: DataFrame | None = None) -> DataFrame:
    """Scale each row with its own group's statistics.

    The statistics table has one row per group.  It is broadcast when its
    measured size allows, so that ``df`` is not shuffled by group.  ``df`` and
    ``stats`` are read more than once: pass written or checkpointed tables."""
    stats = stats if stats is not None else group_scaler_stats(df, group, features)
    joined = df.join(broadcast_if_small(stats), list(group), "inner")
    zs = []
    for f in features:
        s = F.col(f"s_{f}")
        zs.append(F.when(s == 0, F.when(F.col(f).isNotNull(), F.lit(0.0)))
                  .otherwise((F.col(f).cast("double") - F.col(f"m_{f}")) / s).alias(f"{prefix}{f}"))
    keep = [c for c in df.columns]
    return joined.select(*keep, *zs)


def long_stats_frame(stats: DataFrame, group: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per-group statistics in long form: group..., feature, n, mean, std."""
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
        for f in features
    ])
    return stats.select(*group, "n", F.inline(pairs)).select(*group, "feature", "n", "mean", "std")


def array_to_columns(col: str, width: int, prefix: str) -> list[Column]:
    """Elements 0..width-1 of an array column as doubles; missing ones null."""
    return [F.try_element_at(F.col(col), F.lit(i + 1)).cast(T.DoubleType()).alias(f"{prefix}{i}")
            for i in range(width)]
