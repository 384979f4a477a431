"""Jobs over the delivered district rate records.

Every fit uses the current valid rates C (see :mod:`numscope.sources.rates`)
with the features murder, assault, urban_pop, rape in that order.
"""

from __future__ import annotations

import math
import random

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numscope.functions.validity import NAN_FEATURES, RATE_FEATURES
from numscope.operators import stats as st
from numscope.operators.clustering import KMeansFit, centers_long, cluster_summary, fit_kmeans
from numscope.operators.decomposition import PcaFit, fit_pca
from numscope.operators.features import (
    assemble_long, fit_scaler, group_scaler_stats, long_stats_frame, select_features,
    standardize_by_group,
)
from numscope.operators.keyed_table import merge_latest, read_keyed
from numscope.operators.silhouette import silhouette_score, silhouette_scores, with_silhouette
from numscope.operators.sweep import score_fits
from numscope.plans.common import (
    append_run, current_valid, entries_frame, hash_fraction, kmeans_run_entries,
    pca_run_entries, rates, write_table,
)
from numscope.session import ensure_checkpoint_dir, run_folder
from numscope.sources.rates import RATE_COLUMNS, distinct_records, latest_report, superseded_at, valid_records
from numscope.sources.tables import DISTRICT_RATES_SCHEMA

FEATURES = list(RATE_FEATURES)
Z = [f"z_{f}" for f in FEATURES]
KEY = ["district_id", "year"]
PARTITION_ROWS = 1_000_000


# ---- cleaning -------------------------------------------------------------

def validate_district_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every distinct record; write valid records and quarantined ones
    (with their reason) as two tables; return record_id, valid, reason."""
    from numscope.functions.validity import invalid_reason

    folder = run_folder(spark, "validate_district_rates", out_dir)
    reason = invalid_reason()
    both = distinct_records(rates(spark, data_dir)).withColumns({"valid": reason.isNull(), "reason": reason})
    both.persist(StorageLevel.MEMORY_AND_DISK)  # one de-duplication feeds both tables
    try:
        write_table(both.filter("valid").drop("valid", "reason"), f"{folder}/valid")
        write_table(both.filter("NOT valid").drop("valid"), f"{folder}/quarantine")
    finally:
        both.unpersist()
    valid = spark.read.parquet(f"{folder}/valid").select("record_id", F.lit(True).alias("valid"),
                                                         F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{folder}/quarantine").select("record_id", F.lit(False).alias("valid"), "reason")
    return valid.unionByName(bad)


def dedupe_exact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id; revisions (new record_ids) all stay."""
    return distinct_records(rates(spark, data_dir))


def merge_current(folder: str, reports: DataFrame) -> int:
    """Merge reports into a table of current rates: per district and year the
    latest by ``reported_at`` (tie: larger record_id), however late it comes."""
    return merge_latest(folder, reports.select(*RATE_COLUMNS), KEY, latest_report())


def current_rates_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all delivered records into the current table in ``table_dir``,
    keyed by district and year.  Without ``table_dir`` a new table is started."""
    folder = table_dir or run_folder(spark, "current_rates")
    merge_current(folder, rates(spark, data_dir))
    return read_keyed(spark, folder, DISTRICT_RATES_SCHEMA)


def rates_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every report with the time span in which it was the current one, so that
    the data behind an earlier fit can be read again.

    The reports are merged into the table in ``table_dir`` by district, year and
    time of arrival.  Spans and version numbers follow from these and are worked
    out on reading, so late reports need no rewriting of their neighbours."""
    folder = table_dir or run_folder(spark, "rates_history")
    merge_latest(folder, rates(spark, data_dir).select(*RATE_COLUMNS), [*KEY, "reported_at"], latest_report())
    version = F.row_number().over(Window.partitionBy(*KEY).orderBy("reported_at"))
    return read_keyed(spark, folder, DISTRICT_RATES_SCHEMA).select(
        *KEY, version.alias("version"), F.col("reported_at").alias("valid_from"), superseded_at(*KEY).alias("valid_to"),
        "record_id", "state_code", "district_name", *FEATURES, "source")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    # Resends are exact copies, so the id and the features identify a record.
    recs = rates(spark, data_dir).select("record_id", *FEATURES).distinct()
    return st.feature_summary(recs, FEATURES, NAN_FEATURES)


# ---- scaling --------------------------------------------------------------

def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_scaler(current_valid(spark, data_dir), FEATURES).to_frame(spark)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    c = current_valid(spark, data_dir)
    sc = fit_scaler(c, FEATURES)
    return c.select(*KEY, *sc.z_columns())


def scaler_stats_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = group_scaler_stats(current_valid(spark, data_dir), ["state_code"], FEATURES)
    return long_stats_frame(stats, ["state_code"], FEATURES)


def standardize_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    c = current_valid(spark, data_dir).select("state_code", *KEY, *FEATURES).checkpoint()
    return standardize_by_group(c, ["state_code"], FEATURES).select("state_code", *KEY, *Z)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.correlation_long(current_valid(spark, data_dir), FEATURES)


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.covariance_long(current_valid(spark, data_dir), FEATURES)


def zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    c = current_valid(spark, data_dir)
    sc = fit_scaler(c, FEATURES)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), sc.z(j).alias("z")) for j, f in enumerate(FEATURES)])
    return c.select(*KEY, F.inline(pairs)).filter(F.abs("z") > threshold)


def features_by_name(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    return select_features(current_valid(spark, data_dir), KEY, "district_name", names or FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_long(current_valid(spark, data_dir), KEY, FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             qs: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    return st.approx_quantiles(current_valid(spark, data_dir), FEATURES, qs)


def approx_distinct_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (st.approx_distinct_by(rates(spark, data_dir), "state_code", "district_id")
            .withColumnRenamed("n", "n_districts"))


# ---- k-means --------------------------------------------------------------

def fit_current_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> tuple[DataFrame, KMeansFit]:
    c = current_valid(spark, data_dir)
    return c, fit_kmeans(c, FEATURES, k=k, seed=seed)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Per cluster: size and within-cluster cost in scaled units."""
    c, fit = fit_current_kmeans(spark, data_dir, k)
    return cluster_summary(fit.assign(c), Z).select(F.col("cluster").cast("int"), "size", "cost")


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Label every valid delivered record (superseded ones too) with the
    nearest centre of the model fitted on C."""
    _, fit = fit_current_kmeans(spark, data_dir, k)
    recs = valid_records(rates(spark, data_dir), ("record_id",))
    return fit.assign(recs, z_prefix=None).select("record_id", "cluster")


def kmeans_centers(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Each centre feature by feature: the members' mean in scaled units."""
    c, fit = fit_current_kmeans(spark, data_dir, k)
    return centers_long(cluster_summary(fit.assign(c), Z), FEATURES)


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Size, share and mean raw rates of each segment (k summary rows)."""
    c, fit = fit_current_kmeans(spark, data_dir, k)
    lab = fit.assign(c, z_prefix=None)
    per = lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                     *[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in FEATURES]).collect()
    total = sum(r["size"] for r in per)
    rows = [(int(r["cluster"]), int(r["size"]), r["size"] / total, *[r[f"mean_{f}"] for f in FEATURES]) for r in per]
    return spark.createDataFrame(rows, "cluster int, size bigint, share double, "
                                 + ", ".join(f"mean_{f} double" for f in FEATURES))


def raw_silhouette(labelled: DataFrame, cluster_col: str = "cluster") -> float:
    raw = labelled.select(cluster_col, *[F.col(f).cast("double").alias(f"r_{f}") for f in FEATURES])
    return silhouette_score(raw, [f"r_{f}" for f in FEATURES], cluster_col).silhouette


def cluster_district_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           k: int = 2) -> DataFrame:
    """The clustering job: fit on C, write every labelled row, record k, the
    raw-space silhouette and the scaled centres, save the fitted pipeline."""
    folder = run_folder(spark, "cluster_district_rates", out_dir)
    c = current_valid(spark, data_dir).select(*KEY, "state_code", "district_name", *FEATURES)
    c.persist(StorageLevel.MEMORY_AND_DISK)  # the fit and the labelled write share C
    try:
        fit = fit_kmeans(c, FEATURES, k=k, seed=1)
        labelled = fit.assign(c).select(*KEY, "state_code", "district_name", "cluster", *Z, *FEATURES)
        table = write_table(labelled, f"{folder}/labelled")
    finally:
        c.unpersist()
    sil = raw_silhouette(table)
    fit.pipeline.write().overwrite().save(f"{folder}/model")
    append_run(spark, f"{folder}/run_log", kmeans_run_entries(fit.k, sil, fit.centers),
               tags={"algorithm": "kmeans", "dataset": "district_rates"})
    return table.select(*KEY, "state_code", "district_name", "cluster", *Z)


def record_run(spark: SparkSession, data_dir: str, log_path: str | None = None, k: int = 2) -> DataFrame:
    """Fit as the clustering job and append its record to the run log in
    ``log_path`` under a new run_id (status FINISHED, or FAILED without
    metrics).  Without ``log_path`` a new log is started."""
    log_path = log_path or run_folder(spark, "run_log")
    try:
        c, fit = fit_current_kmeans(spark, data_dir, k)
        sil = raw_silhouette(fit.assign(c, z_prefix=None))
        entries = kmeans_run_entries(fit.k, sil, fit.centers)
    except Exception:
        append_run(spark, log_path, [("param", "k_clusters", str(k))], status="FAILED",
                   tags={"algorithm": "kmeans", "dataset": "district_rates"})
        raise
    append_run(spark, log_path, entries, tags={"algorithm": "kmeans", "dataset": "district_rates"})
    return entries_frame(spark, entries)


def score_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      last_fit_year: int = 2012) -> DataFrame:
    """Fit on early years, save the pipeline, reload it, and label later
    years from the reloaded copy without refitting."""
    from pyspark.ml import PipelineModel

    from numscope.operators.clustering import kmeans_from_pipeline

    folder = run_folder(spark, "score_saved_model", out_dir)
    c = current_valid(spark, data_dir)
    fit = fit_kmeans(c.filter(F.col("year") <= last_fit_year), FEATURES, k=2, seed=1)
    fit.pipeline.write().overwrite().save(f"{folder}/model")
    loaded = PipelineModel.load(f"{folder}/model")
    canon = kmeans_from_pipeline(loaded, FEATURES).mllib_to_canonical
    later = c.filter(F.col("year") >= last_fit_year + 1).select(*KEY, *[F.col(f).cast("double").alias(f) for f in FEATURES])
    mapping = F.array(*[F.lit(i) for i in canon])
    return loaded.transform(later).select(*KEY, F.element_at(mapping, F.col("prediction") + 1).cast("int").alias("cluster"))


def kmeans_seed_stability(spark: SparkSession, data_dir: str, k: int = 2,
                          runs: tuple[tuple[int, int | None], ...] = ((1, None), (2, None), (3, None), (1, 1), (1, 4), (1, 7))) -> DataFrame:
    """Refit with other seeds and partitionings; compare each fit with the
    first by cost, cluster sizes, largest centre shift and the share of rows
    given the same cluster.  A run's number of partitions is meant for each
    ``PARTITION_ROWS`` rows or part of them.  All labellings are computed in one pass, since
    every model is a literal expression."""
    import numpy as np

    from numscope.functions.vectors import nearest_center
    from numscope.operators.clustering import ScaledVectors

    c = current_valid(spark, data_dir).select(*KEY, *FEATURES)
    c.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_scaler(c, FEATURES)
        fits = []
        for seed, parts in runs:
            if parts:  # no task gets more rows for there being more in all
                parts *= max(1, math.ceil(scaler.n / PARTITION_ROWS))
            vectors = ScaledVectors(c, scaler, partitions=parts)
            try:
                fits.append((seed, parts, vectors.fit(k, seed=seed)))
            finally:
                vectors.release()
        base = fits[0][2]
        scaled = c.select(*[scaler.z(j).alias(Z[j]) for j in range(len(FEATURES))])
        cols = []
        for i, (_, _, fit) in enumerate(fits):
            idx, sq = nearest_center([F.col(z) for z in Z], fit.centers)
            cols += [idx.alias(f"l{i}"), sq.alias(f"q{i}")]
        lab = scaled.select(*cols)
        aggs = []
        for i in range(len(fits)):
            aggs += [F.sum(f"q{i}").alias(f"cost{i}"),
                     F.avg((F.col(f"l{i}") == F.col("l0")).cast("double")).alias(f"agree{i}")]
            aggs += [F.count_if(F.col(f"l{i}") == j).alias(f"n{i}_{j}") for j in range(k)]
        r = lab.agg(*aggs).first()
        rows = []
        for i, (seed, parts, fit) in enumerate(fits):
            shift = max(min(float(np.linalg.norm(np.array(a) - np.array(b))) for b in base.centers) for a in fit.centers)
            rows.append((seed, parts, fit.k, float(r[f"cost{i}"]), [int(r[f"n{i}_{j}"]) for j in range(k)],
                         float(r[f"agree{i}"]), shift))
    finally:
        c.unpersist()
    schema = ("seed int, partitions int, n_clusters int, cost double, sizes array<bigint>, "
              "agreement double, max_center_shift double")
    return spark.createDataFrame(rows, schema)


# ---- silhouette -----------------------------------------------------------

def _state_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """C with raw (r_*) and scaled (z_*) features, labelled by state_code."""
    c = current_valid(spark, data_dir)
    sc = fit_scaler(c, FEATURES)
    out = c.select(*KEY, "state_code", *[F.col(f).cast("double").alias(f"r_{f}") for f in FEATURES], *sc.z_columns())
    return out, [f"r_{f}" for f in FEATURES]


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the state_code labelling, raw and scaled."""
    c = current_valid(spark, data_dir).select(*KEY, "state_code", *FEATURES)
    c.persist(StorageLevel.MEMORY_AND_DISK)  # scaler, statistics and scoring passes
    try:
        sc = fit_scaler(c, FEATURES)
        lab = c.select("state_code", *[F.col(f).cast("double").alias(f"r_{f}") for f in FEATURES], *sc.z_columns())
        res = silhouette_scores(lab, {"raw": [f"r_{f}" for f in FEATURES], "scaled": Z}, "state_code")
    finally:
        c.unpersist()
    rows = [(space, r.n_rows, r.n_clusters, r.silhouette) for space, r in res.items()]
    return spark.createDataFrame(rows, "space string, n_rows bigint, n_clusters int, silhouette double")


def silhouette_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette per province, raw and scaled, scored in one pass."""
    from numscope.operators.silhouette import cluster_stats_multi, score_rows

    lab, raw = _state_labelled(spark, data_dir)
    spaces = {"raw": raw, "scaled": Z}
    stats = cluster_stats_multi(lab, spaces, "state_code")
    scored = lab
    for name, xs in spaces.items():
        scored = score_rows(scored, xs, "state_code", stats[name], prefix=f"{name}_")
    per = scored.groupBy("state_code").agg(F.count(F.lit(1)).alias("n"),
                                           *[F.avg(f"{name}_s").alias(name) for name in spaces])
    pairs = F.array(*[F.struct(F.lit(name).alias("space"), F.col(name).alias("silhouette")) for name in spaces])
    return per.select("state_code", "n", F.inline(pairs)).select("space", "state_code", "n", "silhouette")


def silhouette_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    lab, raw = _state_labelled(spark, data_dir)
    return with_silhouette(lab, raw, "state_code").select(*KEY, "state_code", "a", "b", "s")


def _sample_fraction(spark: SparkSession, data_dir: str, target_rows: int, floor: float) -> float:
    total = rates(spark, data_dir).count()  # answered from Parquet footers
    return 1.0 if total == 0 else min(1.0, max(1.1 * floor, target_rows / total))  # draws scatter around it


def sampled_rates(spark: SparkSession, data_dir: str, fraction: float, seed: int) -> DataFrame:
    """A random sample of C by (district_id, year): the draw is a hash of the
    key, so the filter runs below the latest-report shuffle and the sample
    is exactly C restricted to the drawn keys."""
    r = rates(spark, data_dir)
    if fraction < 1.0:
        r = r.filter(hash_fraction(KEY, seed) < F.lit(fraction))
    from numscope.sources.rates import current_valid_rates
    return current_valid_rates(r)


def sampled_silhouette(spark: SparkSession, data_dir: str, target_rows: int = 40000,
                       min_fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Scaled-space silhouette of the state_code labelling, scoring only a
    random sample of C (at least ``min_fraction`` of it, about
    ``target_rows`` rows).

    The scaler and per-cluster statistics come from one aggregation over
    all of C (O(n * d)); only the O(n * k * d) scoring runs on the sample.
    Statistics taken from the sample itself would add noise that dominates
    when clusters overlap."""
    seed = random.randrange(1 << 31) if seed is None else seed
    frac = _sample_fraction(spark, data_dir, target_rows, min_fraction)
    ensure_checkpoint_dir(spark)
    c = current_valid(spark, data_dir).select(*KEY, "state_code", *FEATURES).checkpoint()
    sc = fit_scaler(c, FEATURES)
    lab = c.select(*KEY, "state_code", *sc.z_columns())
    from numscope.operators.silhouette import cluster_stats, score_rows
    stats = cluster_stats(lab, Z, "state_code")
    if len(stats) < 2:
        raise ValueError("silhouette needs at least two clusters")
    sample = lab.filter(hash_fraction(KEY, seed) < F.lit(frac)) if frac < 1.0 else lab
    r = score_rows(sample, Z, "state_code", stats).agg(F.avg("s").alias("e"), F.count(F.lit(1)).alias("n")).first()
    return spark.createDataFrame([(r["e"], r["n"])], "silhouette_estimate double, n_sampled bigint")


# ---- PCA ------------------------------------------------------------------

def fit_current_pca(spark: SparkSession, data_dir: str, k: int = 2) -> tuple[DataFrame, PcaFit]:
    c = current_valid(spark, data_dir)
    return c, fit_pca(c, FEATURES, k)


def pca_fit(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    _, fit = fit_current_pca(spark, data_dir, k)
    rows = [(i, f, float(comp[j])) for i, comp in enumerate(fit.components) for j, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def pca_explained_variance(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    _, fit = fit_current_pca(spark, data_dir, k)
    return spark.createDataFrame([(i, fit.ratios[i]) for i in range(k)], "component int, ratio double")


def cumulative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = fit_current_pca(spark, data_dir, len(FEATURES))
    rows, acc = [], 0.0
    for i, r in enumerate(fit.ratios):
        acc = None if r is None or acc is None else acc + r
        rows.append((i, r, acc))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def _zs(fit: PcaFit):
    return [fit.scaler.z(j) for j in range(len(FEATURES))]


def pca_project(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Scores of every valid delivered record on components fitted on C."""
    _, fit = fit_current_pca(spark, data_dir, k)
    recs = valid_records(rates(spark, data_dir), ("record_id",))
    return recs.select("record_id", *fit.score_columns(_zs(fit)))


def pca_reconstruction_error(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    c, fit = fit_current_pca(spark, data_dir, k)
    return c.select(*KEY, fit.reconstruction_error(_zs(fit)).alias("error"))


def pca_outliers(spark: SparkSession, data_dir: str, k: int = 2, top: int = 100) -> DataFrame:
    """The ``top`` rows least explained by k components (a distributed
    top-n: each task keeps its best ``top`` before one small merge)."""
    c, fit = fit_current_pca(spark, data_dir, k)
    err = c.select(*KEY, fit.reconstruction_error(_zs(fit)).alias("error"))
    best = err.orderBy(F.col("error").desc(), "district_id", "year").limit(top).collect()
    rows = [(i + 1, r["district_id"], r["year"], r["error"]) for i, r in enumerate(best)]
    return spark.createDataFrame(rows, "rank int, district_id bigint, year int, error double")


def reduce_district_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          k: int = 2) -> DataFrame:
    """The PCA job: fit on C, write every row's scores, record k and the
    explained-variance ratios, save the scaler and components."""
    from numscope.operators.models import write_pca_model

    folder = run_folder(spark, "reduce_district_rates", out_dir)
    c, fit = fit_current_pca(spark, data_dir, k)
    table = write_table(c.select(*KEY, *fit.score_columns(_zs(fit))), f"{folder}/projected")
    write_pca_model(spark, f"{folder}/model", fit)
    append_run(spark, f"{folder}/run_log", pca_run_entries(k, fit.ratios),
               tags={"algorithm": "pca", "dataset": "district_rates"})
    return table


def pca_on_sample(spark: SparkSession, data_dir: str, target_rows: int = 40000,
                  min_fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Explained-variance ratios of components 0 and 1 from a random sample
    of C (at least ``min_fraction`` of it)."""
    seed = random.randrange(1 << 31) if seed is None else seed
    frac = _sample_fraction(spark, data_dir, target_rows, min_fraction)
    fit = fit_pca(sampled_rates(spark, data_dir, frac, seed), FEATURES, 2)
    return spark.createDataFrame([(i, fit.ratios[i]) for i in range(2)], "component int, ratio double")


# ---- comparing fits ---------------------------------------------------------

def compare_fits(spark: SparkSession, data_dir: str, kmeans_ks: tuple[int, ...] = (2, 3, 4),
                 pca_ks: tuple[int, ...] = (1, 2)) -> DataFrame:
    """One long table of what each run records: raw-space silhouette per
    k-means k, explained-variance ratio per kept PCA component.  C is
    scaled once and shared by every fit."""
    from numscope.operators.clustering import ScaledVectors

    c = current_valid(spark, data_dir).select(*[F.col(f).cast("double").alias(f) for f in FEATURES])
    c.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        pfit = fit_pca(c, FEATURES, max(pca_ks))
        vectors = ScaledVectors(c, pfit.scaler)
        try:
            fits = [vectors.fit(k, seed=1).centers for k in kmeans_ks]
        finally:
            vectors.release()
        for k, score in zip(kmeans_ks, score_fits(c, pfit.scaler, fits)):
            if score["raw"] is None:
                raise ValueError("silhouette needs at least two clusters")
            rows.append(("kmeans", k, "silhouette_score", score["raw"]))
        for k in pca_ks:
            rows += [("pca", k, f"pca_expl_var_{i}", pfit.ratios[i]) for i in range(k)]
    finally:
        c.unpersist()
    return spark.createDataFrame(rows, "algorithm string, k int, metric string, value double")


def compare_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    """Per k: clusters found, cost, and silhouette on raw and scaled
    features.  C is scaled once; each k is one MLlib fit, and all fits are
    scored together."""
    from numscope.operators.clustering import ScaledVectors

    c = current_valid(spark, data_dir).select(*[F.col(f).cast("double").alias(f) for f in FEATURES])
    c.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_scaler(c, FEATURES)
        vectors = ScaledVectors(c, scaler)
        try:
            fits = [vectors.fit(k, seed=1).centers for k in ks]
        finally:
            vectors.release()
        rows = [(k, r["n_clusters"], r["cost"], r["raw"], r["scaled"]) for k, r in zip(ks, score_fits(c, scaler, fits))]
    finally:
        c.unpersist()
    return spark.createDataFrame(rows, "k int, n_clusters int, cost double, silhouette_raw double, silhouette_scaled double")
