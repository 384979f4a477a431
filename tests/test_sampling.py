"""Sample-based estimates stay within their stated error of the exact value."""

from __future__ import annotations

import pytest

from numscope.plans import rates


def test_sampled_silhouette_close_to_exact(spark, sf001):
    exact = {r.space: r.silhouette for r in rates.silhouette(spark, sf001).collect()}["scaled"]
    for seed in (1, 2, 3):
        est = rates.sampled_silhouette(spark, sf001, target_rows=8000, seed=seed).first()
        assert est.n_sampled < 20000
        assert est.silhouette_estimate == pytest.approx(exact, abs=0.01)


def test_pca_on_sample_close_to_exact(spark, sf001):
    exact = [r.ratio for r in rates.pca_explained_variance(spark, sf001).orderBy("component").collect()]
    for seed in (1, 2):
        est = [r.ratio for r in rates.pca_on_sample(spark, sf001, target_rows=8000, seed=seed).orderBy("component").collect()]
        assert est == pytest.approx(exact, abs=0.01)


def test_quantiles_within_rank_error(spark, sf001):
    c = rates.current_valid(spark, sf001)
    n = c.count()
    for r in rates.approx_feature_quantiles(spark, sf001).collect():
        # With tied values the rank of a value is the interval [count below, count at most].
        below = c.filter(c[r.feature] < r.value).count()
        at_most = c.filter(c[r.feature] <= r.value).count()
        assert below - 0.001 * n <= r.q * n <= at_most + 0.001 * n


def test_distinct_districts_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    exact = {r.state_code: r.n for r in rates.rates(spark, sf001).groupBy("state_code")
             .agg(F.countDistinct("district_id").alias("n")).collect()}
    for r in rates.approx_distinct_districts(spark, sf001).collect():
        assert abs(r.n_districts - exact[r.state_code]) <= 0.05 * exact[r.state_code]
