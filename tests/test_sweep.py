"""Fits with several numbers of clusters at once, against fits one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from numscope.operators import models as saved
from numscope.operators.clustering import cluster_summary, fit_kmeans
from numscope.operators.features import standardize_by_group
from numscope.operators.grouped import grouped_kmeans, grouped_silhouette, sweep_groups
from numscope.operators.silhouette import silhouette_scores
from numscope.operators.sweep import score_fits
from numscope.plans import models, rates
from numscope.sources.tables import DISTRICT_RATES_SCHEMA

from .frames import rate_row


def points(spark, n=300):
    """Made-up rows in two groups; one feature of group b is constant."""
    x = np.random.default_rng(3).normal(size=(n, 2)).round(2)
    rows = [(i, "ab"[i % 2], float(a + i % 3 * 2), 5.0 if i % 2 else float(b)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "id int, g string, x double, y double")


def test_groups_with_every_k_at_once(spark):
    df = points(spark)
    got = {(r["g"], r["k"]): r["raw"] for r in sweep_groups(df, "g", ["id"], ["x", "y"], (2, 3, 5)).collect()}
    assert len(got) == 6
    for k in (2, 3, 5):
        labelled, _ = grouped_kmeans(standardize_by_group(df, ["g"], ["x", "y"]), ["g"], ["id"], ["z_x", "z_y"], k=k)
        for r in grouped_silhouette(labelled, ["g"], ["x", "y"]).collect():
            assert got[r["g"], k] == pytest.approx(r["silhouette"], abs=1e-9)


def test_partitions_grow_with_the_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(rates, "PARTITION_ROWS", 500)
    (row,) = rates.kmeans_seed_stability(spark, sf0001, runs=((1, 1),)).collect()
    assert row["partitions"] == -(-sum(row["sizes"]) // 500) > 1


@pytest.mark.parametrize("terms", [0, 256])
def test_labels_with_joined_models(spark, sf0001, monkeypatch, terms):
    monkeypatch.setattr(saved, "UNROLL_MAX_TERMS", terms)
    kmeans = models.all_models(spark, sf0001).where("algorithm = 'kmeans'").select(
        "model_id", "created_at", "features", "means", "stds", "vectors").withColumn("all", F.lit(1))
    rows = models.current_valid(spark, sf0001).limit(50).withColumn("all", F.lit(1)).checkpoint()
    key = ["district_id", "year", "model_id", "cluster"]
    got = saved.label_with_joined_models(rows, kmeans, "all").select(key)
    want = saved.score_with_joined_model(rows.join(kmeans, "all")).select(key)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_saved_model_is_scored_on_kept_rates(spark, sf0001, monkeypatch):
    seen = []

    def scores(df, *args, **kwargs):
        seen.append(df._jdf.queryExecution().withCachedData().toString())
        return silhouette_scores(df, *args, **kwargs)

    monkeypatch.setattr(models, "silhouette_scores", scores)
    assert models.saved_model_silhouette(spark, sf0001).count() == 2
    scoring, kept = seen[0].split("InMemoryRelation")
    assert kept.strip().startswith("[cluster") and "least(" not in scoring  # nearest centres are not found again


def test_saved_model_silhouette_leaves_out_unusable_rates(spark, scratch):
    """Made-up reports: four usable ones, one sent twice, one replaced later."""
    unusable = [rate_row(7, 5, 2000, murder=None), rate_row(8, 6, 2000, murder=float("nan")), rate_row(9, 7, 2000, rape=-1.0)]
    usable = [rate_row(i, i, 2000, day=2, murder=m) for i, m in enumerate((0.0, 2.0, 10.0, 12.0))]
    names = ["murder", "assault", "urban_pop", "rape"]
    tables = saved.model_rows(spark, 1, "kmeans", None, names, [0.0] * 4, [2.0, 0.0, 0.0, 0.0], [[0.5, 0, 0, 0], [5.5, 0, 0, 0]])
    for case, rows in {"none": unusable, "four": [*unusable, *usable, usable[0], rate_row(6, 1, 2000, murder=50.0)]}.items():
        spark.createDataFrame(rows, DISTRICT_RATES_SCHEMA).write.parquet(f"{scratch}/{case}/district_rates.parquet")
        for name, table in zip(("saved_models", "model_vectors"), tables):
            table.write.parquet(f"{scratch}/{case}/{name}.parquet")
    assert {tuple(r) for r in models.saved_model_silhouette(spark, f"{scratch}/none").collect()} == {("raw", 0, None), ("scaled", 0, None)}
    four = models.saved_model_silhouette(spark, f"{scratch}/four").collect()
    assert [r["n_clusters"] for r in four] == [2, 2]
    assert [r["silhouette"] for r in four] == pytest.approx([1 - (4 / 122 + 4 / 82) / 2] * 2)


def test_scores_of_several_fits(spark):
    df = points(spark)
    fits = [fit_kmeans(df, ["x", "y"], k=k) for k in (2, 4)]
    for fit, got in zip(fits, score_fits(df, fits[0].scaler, [f.centers for f in fits])):
        labelled = fit.assign(df)
        want = silhouette_scores(labelled, {"raw": ["x", "y"], "scaled": ["z_x", "z_y"]}, "cluster")
        assert (got["raw"], got["scaled"]) == pytest.approx((want["raw"].silhouette, want["scaled"].silhouette))
        assert got["n_clusters"] == labelled.select("cluster").distinct().count()
        summary = cluster_summary(labelled, ["z_x", "z_y"]).agg({"cost": "sum"})
        assert got["cost"] == pytest.approx(summary.first()[0])
