"""Jobs over uploaded CSV files (one row per physical line)."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numscope.operators.clustering import fit_kmeans
from numscope.operators.decomposition import fit_pca
from numscope.operators.features import group_scaler_stats, standardize_by_group
from numscope.operators.grouped import grouped_kmeans, grouped_silhouette
from numscope.operators.models import write_kmeans_model, write_pca_model
from numscope.operators.silhouette import silhouette_score
from numscope.plans.common import append_run, group_runs, kmeans_run_entries, pca_run_entries, write_table
from numscope.session import ensure_checkpoint_dir, run_folder
from numscope.sources.csv_uploads import parse_uploads, quarantined_lines, scan_types
from numscope.sources.tables import read_if_exists, read_table

FEATURES = ["murder", "assault", "urban_pop", "rape"]
Z = [f"z_{f}" for f in FEATURES]
LINE_KEY = ["file_id", "line_no"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def ingest_csv_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every file; write parsed rows and rejected lines as tables."""
    folder = run_folder(spark, "ingest_csv_uploads", out_dir)
    src = lines(spark, data_dir)
    write_table(quarantined_lines(src), f"{folder}/quarantine")
    return write_table(parse_uploads(src), f"{folder}/rows")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_lines(lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_types(lines(spark, data_dir))


def features_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label first, then every later column as a feature f0.. by position."""
    p = parse_uploads(lines(spark, data_dir))
    return p.select(*LINE_KEY, "label", *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(FEATURES)])


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines whose four features are all present."""
    p = parse_uploads(lines(spark, data_dir))
    return p.filter(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))


def cluster_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 2) -> DataFrame:
    """The clustering job over all uploads: columns after the label are
    the features; standardise, two-cluster k-means, label every kept line,
    record the fit (with the count of lines left out), save the model."""
    folder = run_folder(spark, "cluster_csv_job", out_dir)
    parsed = parse_uploads(lines(spark, data_dir))
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(
            F.expr(" OR ".join(f"{f} IS NULL" for f in FEATURES))).alias("left_out")).first()
        kept = parsed.filter(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))
        fit = fit_kmeans(kept, FEATURES, k=k, seed=1)
        labelled = fit.assign(kept).select(*LINE_KEY, "label", "cluster", *Z, *FEATURES)
        table = write_table(labelled, f"{folder}/labelled")
    finally:
        parsed.unpersist()
    raw = table.select("cluster", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    sil = silhouette_score(raw, FEATURES, "cluster", allow_single=True).silhouette
    entries = kmeans_run_entries(fit.k, sil if sil is not None else float("nan"), fit.centers)
    entries.append(("metric", "rows_left_out", str(int(counts["left_out"]))))
    fit.pipeline.write().overwrite().save(f"{folder}/model")
    write_kmeans_model(spark, f"{folder}/registry", fit)
    append_run(spark, f"{folder}/run_log", entries, tags={"algorithm": "kmeans", "dataset": "csv_uploads"})
    return table.select(*LINE_KEY, "label", "cluster", *Z)


def pca_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 2) -> DataFrame:
    """The PCA job over all uploads: standardise, k components, project
    every kept line, record k and the ratios, save the model."""
    folder = run_folder(spark, "pca_csv_job", out_dir)
    kept = complete_rows(spark, data_dir)
    kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_pca(kept, FEATURES, k)
        zs = [fit.scaler.z(j) for j in range(len(FEATURES))]
        table = write_table(kept.select(*LINE_KEY, "label", *fit.score_columns(zs)), f"{folder}/projected")
    finally:
        kept.unpersist()
    write_pca_model(spark, f"{folder}/registry", fit)
    append_run(spark, f"{folder}/run_log", pca_run_entries(k, fit.ratios),
               tags={"algorithm": "pca", "dataset": "csv_uploads"})
    return table


def cluster_each_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        k: int = 2, seed: int = 1) -> DataFrame:
    """Each file is its own data set: scale and cluster every file on its
    own (all files in the same distributed passes), then record one run per
    file with k, raw-space silhouette and centres."""
    folder = run_folder(spark, "cluster_each_upload", out_dir)
    ensure_checkpoint_dir(spark)
    kept = complete_rows(spark, data_dir).select(*LINE_KEY, *[F.col(f).cast("double").alias(f) for f in FEATURES]).checkpoint()
    stats = group_scaler_stats(kept, ["file_id"], FEATURES).checkpoint()
    scaled = standardize_by_group(kept, ["file_id"], FEATURES, stats=stats)
    labelled, centres = grouped_kmeans(scaled, ["file_id"], LINE_KEY, Z, k=k, seed=seed)
    table = write_table(labelled.select(*LINE_KEY, "cluster", *FEATURES), f"{folder}/labelled")
    sil = grouped_silhouette(table, ["file_id"], FEATURES)
    runs = group_runs(sil, centres, "file_id", "cluster_each_upload", F.lit(k))
    runs.write.parquet(f"{folder}/run_log")
    return table.select(*LINE_KEY, "cluster")


# ---- incremental ingest -------------------------------------------------------

def _committed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return read_if_exists(spark, f"{state_dir}/manifest")


def ingest_pending(spark: SparkSession, src: DataFrame, state_dir: str, files_per_batch: int = 1000,
                   stop_after: int | None = None) -> int:
    """Parse the files not yet done in upload order, batch by batch; files of
    the same moment share a batch.  The first batch has about
    ``files_per_batch`` files and each later one twice as many as the one
    before: first rows come soon, and many files need few batches.  Returns the
    number of batches done, at most ``stop_after``.

    The lines are first dealt out to the batches in one pass, so that a batch
    reads its own lines only.  It writes its rows and quarantine under
    batch=<n> (overwriting any half-written attempt of the same n), then its
    manifest entry: the manifest is the commit, so a stop at any point loses or
    repeats nothing."""
    done = _committed(spark, state_dir)
    files = src.filter(F.col("line_no") == 1).select("file_id", F.unix_micros("uploaded_at").alias("moment"))
    if done is not None:
        files = files.join(done.select("file_id"), "file_id", "left_anti")
    n_files = files.count()
    if not n_files:
        return 0
    n_batches = math.ceil(math.log2(n_files / files_per_batch + 1))
    shares = [(2 ** i - 1) * files_per_batch / n_files for i in range(1, n_batches)] or [1.0]
    cuts = files.agg(F.percentile_approx("moment", shares, 100_000)).first()[0] or []
    part = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("moment")))
    staged = run_folder(spark, "staged", state_dir)
    (src.join(files.select("file_id", part.alias("part")), "file_id")
     .repartition("part", F.pmod(F.xxhash64("file_id", "line_no"), F.expr("shiftleft(1L, part)")))
     .write.partitionBy("part").parquet(staged))
    parts = sorted(r[0] for r in spark.read.parquet(staged).select("part").distinct().collect())[:stop_after]
    first = 0 if done is None else done.agg(F.max("batch")).first()[0] + 1
    for batch, number in enumerate(parts, first):
        own = spark.read.schema(src.schema).parquet(f"{staged}/part={number}")
        parse_uploads(own).write.mode("overwrite").parquet(f"{state_dir}/rows/batch={batch}")
        quarantined_lines(own).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch}")
        own.select("file_id").distinct().coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/manifest/batch={batch}")
    return len(parts)


def ingested_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows of committed batches only."""
    done = _committed(spark, state_dir)
    rows = spark.read.parquet(f"{state_dir}/rows")
    if done is None:
        return rows.limit(0).drop("batch")
    committed = done.select("batch").distinct()
    return rows.join(committed, "batch", "left_semi").drop("batch")


def incremental_csv_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           files_per_batch: int = 10, stop_after: int | None = 2) -> DataFrame:
    """Ingest all uploads batch by batch.  When ``stop_after`` is set, the
    first run stops after that many batches and a second run resumes from
    the manifest, as a restarted job would."""
    state_dir = state_dir or run_folder(spark, "incremental_csv_ingest")
    src = lines(spark, data_dir)
    ingest_pending(spark, src, state_dir, files_per_batch, stop_after)
    ingest_pending(spark, src, state_dir, files_per_batch)
    return ingested_rows(spark, state_dir)
