"""Clustering of the shared tables: sizes add up, rows sit nearest their centre."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from numscope.operators.features import fit_scaler
from numscope.plans import profiles
from numscope.sources.tables import read_table

from .laws import check_nearest_member_mean


def test_lineitem_segments_count_every_usable_line(spark, sf0001):
    rows = profiles.lineitem_segments(spark, sf0001).collect()
    li = read_table(spark, sf0001, "lineitem")
    usable = li.filter(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in profiles.LINE)).count()
    assert sum(r.size for r in rows) == usable and all(r.size > 0 for r in rows)


def test_embedding_clusters_follow_the_laws(spark, sf0001):
    labels = {r.vec_id: r.cluster for r in profiles.embedding_kmeans(spark, sf0001).collect()}
    rows, cols = profiles.embedding_rows(spark, sf0001)
    sc = fit_scaler(rows, cols)
    z = rows.select("vec_id", *sc.z_columns()).collect()
    pts = np.array([[r[f"z_{c}"] for c in cols] for r in z])
    check_nearest_member_mean(pts, np.array([labels[r.vec_id] for r in z]))


def test_profile_clusters_cover_complete_rows(spark, sf0001):
    rows = profiles.profile_vectors_kmeans(spark, sf0001).collect()
    complete = profiles.expand_profile_vectors(spark, sf0001).filter(F.col("complete")).count()
    assert sum(r.size for r in rows) == complete
    assert [r.cluster for r in sorted(rows, key=lambda r: r.cluster)] == list(range(len(rows)))


def test_embedding_variance_equals_the_correlation_spectrum(spark, sf0001):
    x = np.array([r[0] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("embedding").collect()])
    values = np.linalg.eigvalsh(np.corrcoef(x.T))[::-1]
    got = profiles.embedding_pca_variance(spark, sf0001).orderBy("component").collect()
    assert np.allclose([r["ratio"] for r in got], values[:len(got)] / values.sum()) and got
