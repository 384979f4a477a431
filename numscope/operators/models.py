"""Saved models in registry form.

A model is one ``saved_models`` row (algorithm, k, feature names in vector
order, scaler means and stds) plus its ``model_vectors`` rows (k-means
centres in scaled units, or unit PCA loadings), one per idx.  Scoring reads
only these numbers, so a table is scored without refitting.

Single models are small enough to inline as literals; when every row names
its own model, the models table is joined in and the arithmetic runs on
array columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.functions.validity import RATE_FEATURES
from numscope.functions.vectors import array_nearest, array_scaled, dot, nearest_center, zscore
from numscope.operators.joins import broadcast_if_small
from numscope.operators.silhouette import UNROLL_MAX_TERMS

SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("stds", T.ArrayType(T.DoubleType())),
    T.StructField("seed", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])
MODEL_VECTORS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])
VECTOR_KIND = {"kmeans": "center", "pca": "component"}


def vector_kind() -> Column:
    return F.when(F.col("algorithm") == "kmeans", F.lit("center")).when(F.col("algorithm") == "pca", F.lit("component"))


def models_frame(saved_models: DataFrame, model_vectors: DataFrame) -> DataFrame:
    """One row per saved model with its vectors of the model's kind as an
    array in idx order (copies of a vector row count once)."""
    vecs = (model_vectors.select("model_id", "kind", "idx", "vec").distinct()
            .groupBy("model_id", "kind")
            .agg(F.array_sort(F.collect_list(F.struct("idx", "vec"))).alias("_v"),
                 F.count(F.lit(1)).alias("n_vectors"), F.countDistinct("idx").alias("n_idx"),
                 F.min("idx").alias("min_idx"), F.max("idx").alias("max_idx")))
    m = saved_models.withColumn("kind", vector_kind())
    return (m.join(vecs, ["model_id", "kind"], "left")
            .withColumn("vectors", F.transform(F.col("_v"), lambda s: s["vec"]))
            .drop("_v"))


def model_check(models: DataFrame) -> DataFrame:
    """model_id, valid, reason: the first failing consistency rule."""
    allowed = F.array(*[F.lit(f) for f in RATE_FEATURES])
    f = F.col("features")
    bad_features = (
        (F.size(f) != F.size("means")) | (F.size(f) != F.size("stds"))
        | (F.size(F.array_except(f, allowed)) > 0) | (F.size(F.array_distinct(f)) != F.size(f))
        | F.exists(f, lambda x: x.isNull())
    )
    count_ok = (F.coalesce(F.col("n_vectors"), F.lit(0)) == F.col("k")) & (F.col("n_idx") == F.col("k")) \
        & (F.col("min_idx") == 0) & (F.col("max_idx") == F.col("k") - 1)
    length_bad = F.exists(F.col("vectors"), lambda v: F.size(v) != F.size(f))
    zero_std = F.exists(F.col("stds"), lambda s: s == 0)
    reason = (F.when(bad_features, F.lit("bad_features"))
              .when(~F.coalesce(count_ok, F.lit(False)), F.lit("vector_count"))
              .when(length_bad, F.lit("vector_length"))
              .when(zero_std, F.lit("zero_std")))
    return models.select("model_id", reason.isNull().alias("valid"), reason.alias("reason"))


def latest_per_group(saved_models: DataFrame, group: Sequence[str] = ("state_code", "algorithm")) -> DataFrame:
    """The model in force per group: latest created_at, then larger model_id.
    A null state_code (all provinces) forms its own group."""
    w = Window.partitionBy(*group).orderBy(F.col("created_at").desc(), F.col("model_id").desc())
    return saved_models.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def with_state_model(df: DataFrame, in_force: DataFrame) -> DataFrame:
    """Give each row the model of its ``state_code``, or the all-province model
    where its province has none; nulls where there is neither.  ``in_force`` has
    one model per province (null: all provinces)."""
    everywhere = F.lit("*")  # stands for the null that joins skip
    models = in_force.select(F.coalesce("state_code", everywhere).alias("scope"),
                             "model_id", "features", "means", "stds", "vectors")
    own = models.select(F.col("scope").alias("state_code"), F.lit(True).alias("has_own"))
    scoped = df.join(broadcast_if_small(own), "state_code", "left").withColumn(
        "scope", F.when(F.col("has_own"), F.col("state_code")).otherwise(everywhere))
    return scoped.join(broadcast_if_small(models), "scope", "left").drop("scope", "has_own")


def default_model_id(saved_models: DataFrame, algorithm: str) -> int:
    """The latest all-province model of ``algorithm``."""
    row = (saved_models.filter((F.col("algorithm") == algorithm) & F.col("state_code").isNull())
           .orderBy(F.col("created_at").desc(), F.col("model_id").desc()).select("model_id").first())
    if row is None:
        raise ValueError(f"no all-province {algorithm} model saved")
    return int(row[0])


@dataclass(frozen=True)
class SavedModel:
    model_id: int
    algorithm: str
    state_code: str | None
    k: int
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    vectors: tuple[tuple[float, ...], ...]

    def z(self, j: int) -> Column:
        return zscore(F.col(self.features[j]), self.means[j], self.stds[j])

    def z_columns(self, prefix: str = "z_") -> list[Column]:
        return [self.z(j).alias(f"{prefix}{j}") for j in range(len(self.features))]

    def nearest(self, zs: Sequence[Column]) -> tuple[Column, Column]:
        return nearest_center(zs, self.vectors)

    def scores(self, zs: Sequence[Column]) -> list[Column]:
        return [dot(zs, v) for v in self.vectors]


def load_model(models: DataFrame, model_id: int, algorithm: str) -> SavedModel:
    """Bring one model (k vectors of length d) to the Spark driver."""
    rows = models.filter(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {model_id} not found")
    r = rows[0]
    if r["algorithm"] != algorithm:
        raise ValueError(f"model {model_id} is {r['algorithm']}, not {algorithm}")
    if not r["vectors"]:
        raise ValueError(f"model {model_id} has no vectors")
    return SavedModel(int(r["model_id"]), r["algorithm"], r["state_code"], int(r["k"]),
                      tuple(r["features"]), tuple(float(v) for v in r["means"]),
                      tuple(float(v) for v in r["stds"]),
                      tuple(tuple(float(x) for x in v) for v in r["vectors"]))


def value_map(features: Sequence[str] = RATE_FEATURES) -> Column:
    """The row's features by name, as doubles, for per-row model lookups."""
    return F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))])


def score_with_joined_model(df: DataFrame) -> DataFrame:
    """For rows carrying their model's features, means, stds and vectors
    (after a join), append z (array), cluster / distance for k-means and
    scores (array) for PCA."""
    out = df.withColumn("_x", value_map()).withColumn("_z", array_scaled("_x", "features", "means", "stds"))
    near = array_nearest("_z", "vectors")
    out = out.withColumn("_near", near)
    scores = F.expr("transform(vectors, v -> aggregate(zip_with(_z, v, (p, q) -> p * q), 0D, (s, t) -> s + t))")
    return (out.withColumn("cluster", F.col("_near.idx").cast("int"))
            .withColumn("distance", F.sqrt(F.col("_near.sq")))
            .withColumn("scores", scores)
            .drop("_x", "_near"))


def label_with_joined_models(rows: DataFrame, models: DataFrame, on: str, when: str = "true") -> DataFrame:
    """Join each row with its k-means models, where ``when`` holds, and append
    the nearest centre's number as ``cluster`` (the lowest on a tie, null where
    a feature is missing).  Of a model, ``model_id`` and ``created_at`` stay.

    The models' numbers become plain columns, whose arithmetic is compiled;
    functions on arrays take about ten times as long.  They serve where models
    are too large to unroll."""
    k, d = (v or 1 for v in models.agg(F.max(F.size("vectors")), F.max(F.size("features"))).first())
    kept = ["model_id", "created_at"]
    if k * d > UNROLL_MAX_TERMS:
        joined = rows.join(broadcast_if_small(models), on).where(when)
        return score_with_joined_model(joined).withColumn("cluster", F.expr("nullif(cluster, -1)")).select(
            *rows.columns, *[c for c in kept if c not in rows.columns], "cluster")
    wide = models.selectExpr(
        on, *[c for c in kept if c != on], *[e for j in range(d) for e in (
            f"get(features, {j}) AS _f{j}", f"get(means, {j}) AS _m{j}", f"coalesce(get(stds, {j}), 0D) AS _s{j}")],
        *[f"CASE WHEN size(get(vectors, {i})) = size(features) THEN coalesce(get(get(vectors, {i}), {j}), 0D) END AS _c{i}_{j}"
          for i in range(k) for j in range(d)])
    value = " ".join(f"WHEN '{f}' THEN CAST({f} AS DOUBLE)" for f in RATE_FEATURES)
    z = [f"CASE WHEN _s{j} = 0 THEN 0D ELSE (CASE _f{j} {value} END - _m{j}) / _s{j} END AS _z{j}" for j in range(d)]
    away = [" + ".join(f"(_z{j} - _c{i}_{j}) * (_z{j} - _c{i}_{j})" for j in range(d)) + f" AS _d{i}" for i in range(k)]
    least = f"least({', '.join(f'_d{i}' for i in range(k))})" if k > 1 else "_d0"
    number = ", ".join(f"CASE WHEN _d{i} = _least THEN {i} END" for i in range(k))
    keep = [*rows.columns, *[c for c in kept if c not in rows.columns]]
    centres, distances = [f"_c{i}_{j}" for i in range(k) for j in range(d)], [f"_d{i}" for i in range(k)]
    return (rows.join(broadcast_if_small(wide), on).where(when).selectExpr(*keep, *centres, *z).selectExpr(*keep, *away)
            .selectExpr(*keep, *distances, f"{least} AS _least").selectExpr(*keep, f"coalesce({number}) AS cluster"))


# ---- writing models ---------------------------------------------------------

def model_rows(spark: SparkSession, model_id: int, algorithm: str, state_code: str | None,
               features: Sequence[str], means: Sequence[float], stds: Sequence[float],
               vectors: Sequence[Sequence[float]], seed: int = 1) -> tuple[DataFrame, DataFrame]:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    m = spark.createDataFrame([(model_id, algorithm, state_code, len(vectors), list(features),
                                [float(v) for v in means], [float(v) for v in stds], seed, now)],
                              SAVED_MODELS_SCHEMA)
    v = spark.createDataFrame([(model_id, VECTOR_KIND[algorithm], i, [float(x) for x in vec])
                               for i, vec in enumerate(vectors)], MODEL_VECTORS_SCHEMA)
    return m, v


def model_rows_per_group(centres: DataFrame, stats: DataFrame, group: str, features: Sequence[str], seed: int,
                         run: int) -> tuple[DataFrame, DataFrame]:
    """Registry rows of one k-means model per group, from its centres and its
    scaler statistics with ``k``.  An id is a hash of run and group: no global
    numbering pass."""
    model_id = F.abs(F.xxhash64(F.lit(run), F.coalesce(F.col(group), F.lit(""))))
    models = stats.select(
        model_id.alias("model_id"), F.lit("kmeans").alias("algorithm"), F.col(group).alias("state_code"), "k",
        F.array(*[F.lit(f) for f in features]).alias("features"),
        F.array(*[F.col(f"m_{f}") for f in features]).alias("means"),
        F.array(*[F.col(f"s_{f}") for f in features]).alias("stds"),
        F.lit(seed).alias("seed"), F.current_timestamp().alias("created_at"))
    vectors = centres.select(model_id.alias("model_id"), F.lit("center").alias("kind"),
                             F.col("cluster").alias("idx"), F.col("center").alias("vec"))
    return models.select(*[F.col(f.name).cast(f.dataType) for f in SAVED_MODELS_SCHEMA.fields]), vectors


def write_model_rows(path: str, models: DataFrame, vectors: DataFrame) -> None:
    models.write.mode("append").parquet(f"{path}/saved_models")
    vectors.write.mode("append").parquet(f"{path}/model_vectors")


def write_pca_model(spark: SparkSession, path: str, fit, model_id: int | None = None,
                    state_code: str | None = None) -> int:
    from numscope.plans.common import new_id

    model_id = model_id or new_id()
    m, v = model_rows(spark, model_id, "pca", state_code, fit.features, fit.scaler.means,
                      fit.scaler.stds, fit.components)
    write_model_rows(path, m, v)
    return model_id


def write_kmeans_model(spark: SparkSession, path: str, fit, model_id: int | None = None,
                       state_code: str | None = None, seed: int = 1) -> int:
    from numscope.plans.common import new_id

    model_id = model_id or new_id()
    m, v = model_rows(spark, model_id, "kmeans", state_code, fit.features, fit.scaler.means,
                      fit.scaler.stds, fit.centers, seed)
    write_model_rows(path, m, v)
    return model_id
