"""K-means laws, planted clusters and saved pipelines."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from numscope.operators.clustering import cluster_summary, fit_kmeans
from numscope.plans import profiles, rates
from numscope.sources.tables import read_table

from .laws import check_lexicographic, check_nearest_member_mean

FEATURES = ["murder", "assault", "urban_pop", "rape"]
Z = [f"z_{f}" for f in FEATURES]


def planted(spark, data_dir):
    """Three well separated groups built from customer rows by id % 3."""
    c = read_table(spark, data_dir, "customer")
    return c.select(
        F.col("c_custkey").alias("id"),
        ((F.col("c_custkey") % 3) * 100 + F.col("c_acctbal") / 1e4).alias("x1"),
        (((F.col("c_custkey") + 1) % 3) * 1000 + F.col("c_nationkey") / 1e1).alias("x2"),
        (((F.col("c_custkey") + 2) % 3) * 10 + (F.col("c_custkey") % 7) / 1e2).alias("x3"))


@pytest.mark.parametrize("parts", [1, 4, 7])
def test_recovers_planted_groups(spark, sf001, parts):
    df = planted(spark, sf001).repartition(parts)
    fit = fit_kmeans(df, ["x1", "x2", "x3"], k=3, seed=1)
    got = fit.assign(df, z_prefix=None).select((F.col("cluster") == F.col("id") % 3).alias("ok"))
    assert got.filter(~F.col("ok")).count() == 0


def test_fit_laws_on_current_rates(spark, sf0001):
    c = rates.current_valid(spark, sf0001)
    fit = fit_kmeans(c, FEATURES, k=3)
    lab = fit.assign(c).select("cluster", *Z).collect()
    pts = np.array([[r[z] for z in Z] for r in lab])
    labels = np.array([r.cluster for r in lab])
    check_nearest_member_mean(pts, labels)
    check_lexicographic(np.array(fit.centers))
    summ = cluster_summary(fit.assign(c), Z).orderBy("cluster").collect()
    assert sum(r.size for r in summ) == len(lab)
    for r in summ:
        members = pts[labels == r.cluster]
        assert r.cost == pytest.approx(((members - members.mean(0)) ** 2).sum(), rel=1e-9)


def test_assign_agrees_with_fit_on_current_rows(spark, sf0001):
    got = {r.record_id: r.cluster for r in rates.kmeans_assign(spark, sf0001).collect()}
    c, fit = rates.fit_current_kmeans(spark, sf0001)
    again = {r.record_id: r.cluster for r in fit.assign(c, z_prefix=None).select("record_id", "cluster").collect()}
    assert all(got[k] == v for k, v in again.items())


def test_degenerate_inputs(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double")
    with pytest.raises(ValueError):
        fit_kmeans(df, ["x"], k=1)
    fit = fit_kmeans(df, ["x"], k=5)
    assert fit.k == 2
    nan = spark.createDataFrame([(1.0,), (float("nan"),), (2.0,)], "x double")
    with pytest.raises(Exception):
        fit_kmeans(nan, ["x"], k=2)


def test_saved_pipeline_scores_like_the_fit(spark, sf0001, scratch):
    out = rates.score_saved_model(spark, sf0001, out_dir=scratch).collect()
    c = rates.current_valid(spark, sf0001)
    fit = fit_kmeans(c.filter("year <= 2012"), FEATURES, k=2, seed=1)
    direct = {(r.district_id, r.year): r.cluster
              for r in fit.assign(c.filter("year >= 2013"), z_prefix=None).collect()}
    assert len(out) == len(direct)
    assert all(direct[(r.district_id, r.year)] == r.cluster for r in out)


def test_segments_sum_to_profiled_customers(spark, sf0001):
    seg = profiles.customer_spend_segments(spark, sf0001).collect()
    n = profiles.customer_profiles(read_table(spark, sf0001, "orders")).count()
    assert sum(r.size for r in seg) == n and all(r.size > 0 for r in seg)


def test_profile_shares_sum_to_one(spark, sf0001):
    rows = rates.cluster_profile(spark, sf0001).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert sum(r.size for r in rows) == rates.current_valid(spark, sf0001).count()


def test_compare_tables(spark, sf0001):
    sweep = rates.compare_k_sweep(spark, sf0001, ks=(2, 3)).orderBy("k").collect()
    assert [r.k for r in sweep] == [2, 3] and sweep[0].cost >= sweep[1].cost
    fits = rates.compare_fits(spark, sf0001).collect()
    keys = sorted((r.algorithm, r.k, r.metric) for r in fits)
    assert keys == [("kmeans", 2, "silhouette_score"), ("kmeans", 3, "silhouette_score"), ("kmeans", 4, "silhouette_score"),
                    ("pca", 1, "pca_expl_var_0"), ("pca", 2, "pca_expl_var_0"), ("pca", 2, "pca_expl_var_1")]


def test_clustering_job_labels_records_and_saves(spark, sf0001, scratch):
    rows = rates.cluster_district_rates(spark, sf0001, out_dir=scratch).collect()
    points, labels = np.array([[r[z] for z in Z] for r in rows]), np.array([r["cluster"] for r in rows])
    assert len(rows) == rates.current_valid(spark, sf0001).count()
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0, ddof=1), 1)
    check_nearest_member_mean(points, labels)

    (folder,) = os.listdir(f"{scratch}/cluster_district_rates")
    folder = f"{scratch}/cluster_district_rates/{folder}"
    logged = {r["key"]: r["value"] for r in spark.read.parquet(f"{folder}/run_log").collect()}
    labelled = spark.read.parquet(f"{folder}/labelled")
    assert float(logged["silhouette_score"]) == pytest.approx(rates.raw_silhouette(labelled))
    centres = np.array([[float(v) for v in logged[f"cluster_{i}"].strip("[]").split(",")] for i in range(2)])
    saved = PipelineModel.load(f"{folder}/model").stages[-1].clusterCenters()
    assert np.allclose(sorted(map(tuple, saved)), centres)
    assert (((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == labels).all()


def test_reported_centres_are_the_means_of_their_rows(spark, sf0001):
    found = {(r["cluster"], r["feature"]): r["center"] for r in rates.kmeans_centers(spark, sf0001).collect()}
    centres = np.array([[found[i, f] for f in FEATURES] for i in range(2)])
    check_lexicographic(centres)
    points = np.array([list(r)[2:] for r in rates.standardize(spark, sf0001).collect()])
    labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.abs(np.array([points[labels == i].mean(axis=0) for i in range(2)]) - centres).max() < 0.02


def test_stability_compares_with_the_first_fit(spark, sf0001):
    out = rates.kmeans_seed_stability(spark, sf0001, runs=((1, None), (2, 3))).collect()
    n = rates.current_valid(spark, sf0001).count()
    assert [r["seed"] for r in out] == [1, 2] and all(sum(r["sizes"]) == n and r["n_clusters"] == 2 for r in out)
    assert (out[0]["agreement"], out[0]["max_center_shift"]) == (1.0, 0.0)
    alike = out[1]["agreement"] * n
    assert alike <= n - max(abs(a - b) for a, b in zip(out[0]["sizes"], out[1]["sizes"]))
