"""Both analyses, clusters and principal components, of any table that has a
label in its first column and numbers in all others."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numscope.operators.clustering import fit_kmeans
from numscope.operators.decomposition import fit_pca
from numscope.operators.features import features_by_position
from numscope.operators.models import write_pca_model
from numscope.operators.silhouette import silhouette_score
from numscope.plans.common import append_run, kmeans_run_entries, pca_run_entries, write_table
from numscope.session import run_folder
from numscope.sources.csv_files import read_csv
from numscope.sources.tables import read_table


def analyse_table(spark: SparkSession, table: DataFrame | str, out_dir: str | None = None, k: int = 2,
                  components: int = 2, name: str = "table") -> DataFrame:
    """Standardise all columns after the first, cluster the rows and project
    them: the label, ``cluster`` and ``pc_0``, ``pc_1``, ...

    ``table`` is a DataFrame or the path of a CSV file with a header.  Its
    features are found, not named: a column that is no number, and a null or NaN
    value, are errors.  The result, a run log (k, silhouette on raw features,
    scaled centres, explained variance) and both fitted models are written to a
    new folder under ``out_dir``."""
    folder = run_folder(spark, "analyse_table", out_dir)
    rows = read_csv(spark, table) if isinstance(table, str) else table
    label, features = rows.columns[0], features_by_position(rows)
    rows.persist(StorageLevel.MEMORY_AND_DISK)  # two fits and the result share it
    try:
        clusters = fit_kmeans(rows, features, k=k, seed=1)
        axes = fit_pca(rows, features, min(components, len(features)))
        zs = [f"z_{f}" for f in features]
        found = clusters.assign(rows).select(label, "cluster", *axes.score_columns([F.col(f"`{z}`") for z in zs]), *features)
        written = write_table(found, f"{folder}/rows")
    finally:
        rows.unpersist()
    score = silhouette_score(written, features, "cluster", allow_single=True).silhouette
    clusters.pipeline.write().save(f"{folder}/kmeans")
    write_pca_model(spark, f"{folder}/pca", axes)
    append_run(spark, f"{folder}/run_log", kmeans_run_entries(
        clusters.k, float("nan") if score is None else score, clusters.centers),
        tags={"algorithm": "kmeans", "dataset": name})
    append_run(spark, f"{folder}/run_log", pca_run_entries(axes.k, axes.ratios), tags={"algorithm": "pca", "dataset": name})
    return written.drop(*features)


def events_per_user(events: DataFrame) -> DataFrame:
    """How often each user did what: a column for every type of event that
    occurs, in text order."""
    known = events.where("user_id IS NOT NULL AND event_type IS NOT NULL")
    types = [r[0] for r in known.select("event_type").distinct().orderBy("event_type").collect()]
    return known.groupBy("user_id").pivot("event_type", types).count().fillna(0)


def analyse_labelled_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users grouped and projected by what they do."""
    users = events_per_user(read_table(spark, data_dir, "events"))
    return analyse_table(spark, users, out_dir, name="events")
