"""Jobs around saved models: checking and choosing them, scoring current
rates with them, and fitting one model per province."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numscope.functions.validity import RATE_FEATURES
from numscope.functions.vectors import array_sq_distance
from numscope.operators.features import group_scaler_stats, standardize_by_group
from numscope.operators.grouped import grouped_kmeans, grouped_pca
from numscope.operators.models import (
    default_model_id, latest_per_group, load_model, model_check, model_rows_per_group, models_frame, score_with_joined_model,
    with_state_model,
)
from numscope.operators.silhouette import silhouette_scores
from numscope.plans.common import current_valid, new_id, write_table
from numscope.session import ensure_checkpoint_dir, run_folder
from numscope.sources.tables import read_table

FEATURES = list(RATE_FEATURES)
KEY = ["district_id", "year"]


def saved(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "model_vectors")


def all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return models_frame(*saved(spark, data_dir))


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_check(all_models(spark, data_dir))


def latest_model_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    sm, _ = saved(spark, data_dir)
    return latest_per_group(sm).select("state_code", "algorithm", "model_id", "k", "created_at")


def _model(spark: SparkSession, data_dir: str, algorithm: str, model_id: int | None):
    sm, mv = saved(spark, data_dir)
    mid = model_id if model_id is not None else default_model_id(sm, algorithm)
    return load_model(models_frame(sm, mv), mid, algorithm)


def _scored(spark: SparkSession, data_dir: str, model_id: int | None, c: DataFrame | None = None) -> tuple[DataFrame, object]:
    """C with the model's z columns, cluster and distance (literal model)."""
    m = _model(spark, data_dir, "kmeans", model_id)
    c = current_valid(spark, data_dir) if c is None else c
    zcols = [f"z_{j}" for j in range(len(m.features))]
    scaled = c.select("*", *m.z_columns())
    idx, sq = m.nearest([F.col(z) for z in zcols])
    return scaled.withColumn("cluster", idx.cast("int")).withColumn("distance", F.sqrt(sq)), m


def score_rates_saved_model(spark: SparkSession, data_dir: str, model_id: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Label C with a saved k-means model (default: the latest all-province
    one) and write the scored rows as a table."""
    scored, m = _scored(spark, data_dir, model_id)
    out = scored.select(*KEY, F.lit(m.model_id).cast("bigint").alias("model_id"), "cluster", "distance")
    return write_table(out, run_folder(spark, "score_rates_saved_model", out_dir) + "/scored")


def project_rates_saved_pca(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """One row per row of C and component of a saved PCA model."""
    m = _model(spark, data_dir, "pca", model_id)
    c = current_valid(spark, data_dir)
    zs = [m.z(j) for j in range(len(m.features))]
    pairs = F.array(*[F.struct(F.lit(i).alias("component"), s.alias("score")) for i, s in enumerate(m.scores(zs))])
    return c.select(*KEY, F.inline(pairs))


def saved_pca_variance(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Share of today's scaled variance each saved component still explains."""
    m = _model(spark, data_dir, "pca", model_id)
    c = current_valid(spark, data_dir)
    zs = [m.z(j) for j in range(len(m.features))]
    aggs = [F.var_samp(s).alias(f"v{i}") for i, s in enumerate(m.scores(zs))]
    aggs += [F.var_samp(z).alias(f"z{j}") for j, z in enumerate(zs)]
    wide = c.agg(*aggs)
    total = None
    for j in range(len(zs)):
        total = F.col(f"z{j}") if total is None else total + F.col(f"z{j}")
    rows = F.array(*[F.struct(F.lit(i).alias("component"),
                              F.when(total != 0, F.col(f"v{i}") / total).alias("share"))
                     for i in range(len(m.vectors))])
    return wide.select(F.inline(rows))


def saved_model_silhouette(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    scored, m = _scored(spark, data_dir, model_id, current_valid(spark, data_dir).select(*FEATURES))
    labelled = scored.select("cluster", *FEATURES)
    labelled.persist(StorageLevel.MEMORY_AND_DISK)  # find the nearest centres once for statistics and scoring
    try:
        both = labelled.select("cluster", *[F.col(f).cast("double").alias(f"r_{f}") for f in FEATURES], *m.z_columns())
        res = silhouette_scores(both, {"raw": [f"r_{f}" for f in FEATURES],
                                       "scaled": [f"z_{j}" for j in range(len(m.features))]}, "cluster", allow_single=True)
    finally:
        labelled.unpersist()
    rows = [(space, sc.n_clusters, sc.silhouette) for space, sc in res.items()]
    return spark.createDataFrame(rows, "space string, n_clusters int, silhouette double")


def saved_model_outliers(spark: SparkSession, data_dir: str, model_id: int | None = None, top: int = 100) -> DataFrame:
    scored, _ = _scored(spark, data_dir, model_id)
    best = scored.select(*KEY, "cluster", "distance").orderBy(F.col("distance").desc(), *KEY).limit(top).collect()
    rows = [(i + 1, r["district_id"], r["year"], r["cluster"], r["distance"]) for i, r in enumerate(best)]
    return spark.createDataFrame(rows, "rank int, district_id bigint, year int, cluster int, distance double")


def cluster_share_by_year(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    scored, _ = _scored(spark, data_dir, model_id)
    per = scored.groupBy("year", "cluster").agg(F.count(F.lit(1)).alias("n"))
    return per.select("year", "cluster", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("year"))).alias("share"))


def cluster_transitions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Districts' cluster in year y against year y + 1.  A self-join on
    (district_id, year + 1): both sides shuffle on the district key."""
    scored, _ = _scored(spark, data_dir, model_id)
    s = scored.select("district_id", "year", "cluster")
    nxt = s.select("district_id", (F.col("year") - 1).alias("year"), F.col("cluster").alias("to_cluster"))
    return (s.join(nxt, ["district_id", "year"]).groupBy(F.col("cluster").alias("from_cluster"), "to_cluster")
            .agg(F.count(F.lit(1)).alias("n")))


def score_with_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of C scored with its province's latest k-means model, or the
    latest all-province model when its province has none.  Rows to which no
    model applies stay, without a score."""
    in_force = latest_per_group(all_models(spark, data_dir).filter(F.col("algorithm") == "kmeans"), ["state_code"])
    scored = score_with_joined_model(with_state_model(current_valid(spark, data_dir), in_force))
    return scored.select(*KEY, "model_id", "cluster", "distance")


def explain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rates place each row of C in its segment rather than in the next
    nearest one.  A rate's pull is how much closer it is to the own centre than
    to the runner-up's, in squared scaled units; the pulls add up to ``margin``.
    Without a model or a second centre there is nothing to explain: nulls."""
    in_force = latest_per_group(all_models(spark, data_dir).filter(F.col("algorithm") == "kmeans"), ["state_code"])
    scored = score_with_joined_model(with_state_model(current_valid(spark, data_dir), in_force))
    away = F.expr(f"transform(vectors, (v, i) -> named_struct('sq', {array_sq_distance('_z', 'v')}, 'i', i))")
    others = F.filter(away, lambda a: a["i"] != F.col("cluster"))
    found = scored.withColumn("runner_up", F.array_min(others)["i"])
    pulls = F.expr("map_from_arrays(features, transform(_z, (z, j) -> "
                   "power(z - vectors[runner_up][j], 2) - power(z - vectors[cluster][j], 2)))")
    explained = found.withColumn("pulls", F.when(F.col("runner_up").isNotNull(), pulls))
    each = {f: F.when(F.col("pulls").isNotNull(), F.coalesce(F.try_element_at("pulls", F.lit(f)), F.lit(0.0))) for f in FEATURES}
    out = explained.select(*KEY, "model_id", "cluster", "runner_up", *[p.alias(f"pull_{f}") for f, p in each.items()])
    names = [f"pull_{f}" for f in FEATURES]
    main = F.coalesce(*[F.when(F.col(n) == F.greatest(*names), F.lit(f)) for n, f in zip(names, FEATURES)])
    return out.withColumn("margin", sum((F.col(n) for n in names[1:]), F.col(names[0]))).withColumn("main_rate", main)


# ---- one model per province -------------------------------------------------

def fit_per_state(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1):
    """Scale each province with its own statistics, then fit k-means for all
    provinces together (see :mod:`numscope.operators.grouped`)."""
    ensure_checkpoint_dir(spark)
    c = current_valid(spark, data_dir).select("state_code", *KEY, *FEATURES).checkpoint()
    stats = group_scaler_stats(c, ["state_code"], FEATURES).checkpoint()
    scaled = standardize_by_group(c, ["state_code"], FEATURES, stats=stats)
    labelled, centres = grouped_kmeans(scaled, ["state_code"], KEY, [f"z_{f}" for f in FEATURES], k=k, seed=seed)
    return labelled, centres, stats


def cluster_per_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      k: int = 2, seed: int = 1) -> DataFrame:
    """Label every row of C with its province's own two-cluster model and
    save one model per province."""
    folder = run_folder(spark, "cluster_per_state", out_dir)
    labelled, centres, stats = fit_per_state(spark, data_dir, k, seed)
    models, vectors = model_rows_per_group(centres, stats.withColumn("k", F.lit(k)), "state_code", FEATURES, seed, new_id())
    models.write.parquet(f"{folder}/models/saved_models")
    vectors.write.parquet(f"{folder}/models/model_vectors")
    return write_table(labelled.select("state_code", *KEY, "cluster"), f"{folder}/labelled")


def save_fitted_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      k: int = 2, seed: int = 1) -> DataFrame:
    """Fit one model per province and save each in registry form; return the
    saved model rows."""
    folder = run_folder(spark, "save_fitted_model", out_dir)
    _, centres, stats = fit_per_state(spark, data_dir, k, seed)
    models, vectors = model_rows_per_group(centres, stats.withColumn("k", F.lit(k)), "state_code", FEATURES, seed, new_id())
    models.write.parquet(f"{folder}/saved_models")
    vectors.write.parquet(f"{folder}/model_vectors")
    return spark.read.parquet(f"{folder}/saved_models").select(
        "state_code", "algorithm", "k", "features", "means", "stds")


def pca_per_state(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    c = current_valid(spark, data_dir).select("state_code", *FEATURES)
    return grouped_pca(c, ["state_code"], FEATURES, k=k)


def cluster_drift_by_year(spark: SparkSession, data_dir: str, model_id: int | None = None, seed: int = 1) -> DataFrame:
    """How far the segments of each year have moved from a saved k-means
    model: every year of C is scaled with the model's statistics and
    clustered on its own (all years in the same distributed passes) with the
    model's k; each yearly centre is matched to its nearest saved centre.

    Columns: year, cluster (yearly, numbered by centre order), n rows,
    saved_cluster (nearest saved centre) and drift (distance to it)."""
    from numscope.functions.vectors import nearest_center

    m = _model(spark, data_dir, "kmeans", model_id)
    zcols = [f"z_{j}" for j in range(len(m.features))]
    c = current_valid(spark, data_dir).select("year", *KEY[:1], *[F.col(f) for f in FEATURES])
    scaled = c.select("year", "district_id", *m.z_columns())
    labelled, centres = grouped_kmeans(scaled, ["year"], ["district_id"], zcols, k=m.k, seed=seed)
    sizes = labelled.groupBy("year", "cluster").agg(F.count(F.lit(1)).alias("n"))
    coords = [F.col("center")[j] for j in range(len(zcols))]
    idx, sq = nearest_center(coords, m.vectors)
    matched = centres.select("year", "cluster", idx.cast("int").alias("saved_cluster"), F.sqrt(sq).alias("drift"))
    return sizes.join(matched, ["year", "cluster"]).select("year", "cluster", "n", "saved_cluster", "drift")
