"""Fitting jobs record their runs in a run-log table."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from numscope.plans import rates, uploads


def test_record_run_logs_k_silhouette_and_centres(spark, sf0001, scratch):
    path = f"{scratch}/log"
    entries = {r.key: (r.kind, r.value) for r in rates.record_run(spark, sf0001, log_path=path).collect()}
    assert entries["k_clusters"] == ("param", "2")
    assert entries["silhouette_score"][0] == "metric" and -1 <= float(entries["silhouette_score"][1]) <= 1
    for i in range(2):
        kind, value = entries[f"cluster_{i}"]
        assert kind == "param" and value.startswith("[") and len(value.strip("[]").split(",")) == 4
    rates.record_run(spark, sf0001, log_path=path)
    log = spark.read.parquet(path)
    assert log.select("run_id").distinct().count() == 2
    assert log.filter((F.col("key") == "status") & (F.col("value") == "FINISHED")).count() == 2


def test_failed_fit_is_logged_without_metrics(spark, sf0001, scratch):
    with pytest.raises(ValueError):
        rates.record_run(spark, sf0001, log_path=f"{scratch}/log", k=1)
    log = spark.read.parquet(f"{scratch}/log")
    assert log.filter((F.col("key") == "status") & (F.col("value") == "FAILED")).count() == 1
    assert log.filter(F.col("kind") == "metric").count() == 0


def test_one_run_per_uploaded_file(spark, sf0001, scratch):
    labelled = uploads.cluster_each_upload(spark, sf0001, out_dir=scratch)
    files = {r.file_id for r in labelled.select("file_id").distinct().collect()}
    log = spark.read.parquet(glob.glob(f"{scratch}/cluster_each_upload/*/run_log")[0])
    runs = log.groupBy("run_id").agg(F.collect_set("key").alias("keys")).collect()
    assert len(runs) == len(files)
    for r in runs:
        assert {"k_clusters", "silhouette_score", "status", "dataset", "cluster_0"} <= set(r.keys)
