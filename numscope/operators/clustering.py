"""K-means on standardised features, fitted with MLlib.

The fit is a three-stage MLlib pipeline: VectorAssembler -> StandardScaler (centre
and scale, sample std) -> KMeans (Euclidean, k-means|| start, seed 1, at most
20 iterations, tolerance 1e-4).  MLlib's cluster ids are arbitrary, so
clusters are renumbered by the lexicographic order of their centres; the
renumbering is derived from the centres alone, so a reloaded model numbers
its clusters the same way.

Labelling does not call back into the pipeline: the fitted statistics and
centres are model-sized, so they are inlined as literals and the nearest
centre is a generated-code expression, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numscope.functions.vectors import nearest_center
from numscope.operators.features import Scaler


def canonical_order(centers: Sequence[Sequence[float]]) -> list[int]:
    """Indices of ``centers`` sorted lexicographically (rounded to 9 places
    so that float noise cannot reorder equal coordinates)."""
    return sorted(range(len(centers)), key=lambda i: (tuple(round(float(v), 9) for v in centers[i]), i))


@dataclass
class KMeansFit:
    """A fitted scale-then-cluster model with canonical cluster numbers."""

    scaler: Scaler
    centers: list[list[float]]      # canonical order, scaled units
    pipeline: PipelineModel | None  # the MLlib pipeline, for saving
    mllib_to_canonical: list[int]   # canonical id of each MLlib cluster index

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def k(self) -> int:
        return len(self.centers)

    def z_columns(self, prefix: str = "z_") -> list[Column]:
        return self.scaler.z_columns(prefix)

    def assign(self, df: DataFrame, cluster_col: str = "cluster", z_prefix: str | None = "z_",
               distance_col: str | None = None) -> DataFrame:
        """Append the scaled features (when ``z_prefix`` is given) and the
        nearest canonical centre (ties: lowest id)."""
        zs = [self.scaler.z(j) for j in range(len(self.features))]
        zcols = [f"{z_prefix or '_z_'}{f}" for f in self.features]
        out = df.select("*", *[z.alias(n) for z, n in zip(zs, zcols)])
        idx, sq = nearest_center([F.col(n) for n in zcols], self.centers)
        out = out.withColumn(cluster_col, idx.cast("int"))
        if distance_col:
            out = out.withColumn(distance_col, F.sqrt(sq))
        if z_prefix is None:
            out = out.drop(*zcols)
        return out


def _kmeans_pipeline(features: Sequence[str], k: int, seed: int, max_iter: int, tol: float,
                     init_mode: str, init_steps: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"),
        StandardScaler(inputCol="features", outputCol="scaled_features", withStd=True, withMean=True),
        KMeans(featuresCol="scaled_features", predictionCol="prediction", k=k, seed=seed,
               maxIter=max_iter, tol=tol, initMode=init_mode, initSteps=init_steps),
    ])


def kmeans_from_pipeline(model: PipelineModel, features: Sequence[str]) -> KMeansFit:
    """Read a fitted (or reloaded) scale-then-cluster pipeline."""
    scaler_model, km = model.stages[1], model.stages[2]
    means = tuple(float(v) for v in scaler_model.mean.toArray())
    stds = tuple(float(v) for v in scaler_model.std.toArray())
    raw = [[float(v) for v in c] for c in km.clusterCenters()]
    order = canonical_order(raw)
    to_canon = [0] * len(raw)
    for canon, i in enumerate(order):
        to_canon[i] = canon
    return KMeansFit(Scaler(tuple(features), means, stds, -1), [raw[i] for i in order], model, to_canon)


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1,
               max_iter: int = 20, tol: float = 1e-4, init_mode: str = "k-means||",
               init_steps: int = 2, handle_invalid: str = "error") -> KMeansFit:
    """Fit standardise-then-k-means on ``df``'s ``features``.

    Unless ``df`` is already cached, the projected input is persisted
    (memory, spilling to disk) for the scaler pass, the k-means|| start and
    the Lloyd iterations, then released; a lost cached block is recomputed
    from lineage.  ``handle_invalid`` is 'error' (a null or NaN feature
    fails the fit) or 'skip' (such rows are left out)."""
    from numscope.operators.features import check_numeric, drop_invalid

    if k < 2:
        raise ValueError("k-means needs k >= 2")
    if handle_invalid not in ("error", "skip"):
        raise ValueError("handle_invalid must be 'error' or 'skip'")
    check_numeric(df, features)
    if handle_invalid == "skip":
        df = drop_invalid(df, features)
    data = df.select(*[F.col(f).cast("double").alias(f) for f in features])
    own_cache = not df.storageLevel.useMemory and not df.storageLevel.useDisk
    if own_cache:
        data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _kmeans_pipeline(features, k, seed, max_iter, tol, init_mode, init_steps).fit(data)
    finally:
        if own_cache:
            data.unpersist()
    return kmeans_from_pipeline(model, features)


def cluster_summary(labelled: DataFrame, z_cols: Sequence[str], cluster_col: str = "cluster",
                    group: Sequence[str] = ()) -> DataFrame:
    """Per cluster: size, the members' mean of each scaled feature (the
    centre), and cost = sum of squared distances to that centre
    (n * sum of population variances, numerically stable)."""
    aggs = [F.count(F.lit(1)).alias("size")]
    for i, z in enumerate(z_cols):
        aggs += [F.avg(z).alias(f"c{i}"), F.var_pop(z).alias(f"v{i}")]
    s = labelled.groupBy(*group, cluster_col).agg(*aggs)
    cost = None
    for i in range(len(z_cols)):
        t = F.col(f"v{i}") * F.col("size")
        cost = t if cost is None else cost + t
    return s.select(*group, cluster_col, "size", *[f"c{i}" for i in range(len(z_cols))], cost.alias("cost"))


def centers_long(summary: DataFrame, features: Sequence[str], cluster_col: str = "cluster") -> DataFrame:
    """cluster, feature, center from a :func:`cluster_summary`."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("center"))
                      for i, f in enumerate(features)])
    return summary.select(cluster_col, F.inline(pairs))


class ScaledVectors:
    """Standardised feature vectors shared by several k-means fits (a sweep
    over k, other seeds or partitionings): the scaler is fitted once.  The
    vectors are left uncached on purpose - MLlib then caches its own
    deserialized copy per fit, which its iterations read far faster than
    cached rows."""

    def __init__(self, df: DataFrame, scaler: Scaler, partitions: int | None = None):
        from pyspark.ml.feature import VectorAssembler

        self.scaler = scaler
        z = df.select(*[scaler.z(j).alias(f"_z{j}") for j in range(len(scaler.features))])
        if partitions:
            z = z.repartition(partitions)
        self.data = VectorAssembler(inputCols=[f"_z{j}" for j in range(len(scaler.features))],
                                    outputCol="scaled_features", handleInvalid="error").transform(z).select("scaled_features")

    def fit(self, k: int, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
            init_mode: str = "k-means||", init_steps: int = 2) -> KMeansFit:
        if k < 2:
            raise ValueError("k-means needs k >= 2")
        km = KMeans(featuresCol="scaled_features", predictionCol="prediction", k=k, seed=seed,
                    maxIter=max_iter, tol=tol, initMode=init_mode, initSteps=init_steps).fit(self.data)
        raw = [[float(v) for v in c] for c in km.clusterCenters()]
        order = canonical_order(raw)
        to_canon = [0] * len(raw)
        for canon, i in enumerate(order):
            to_canon[i] = canon
        return KMeansFit(self.scaler, [raw[i] for i in order], None, to_canon)

    def release(self) -> None:
        """Nothing is held between fits; kept for symmetry with callers."""
