"""PCA laws and agreement with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from numscope.operators.decomposition import canonical_sign, fit_pca
from numscope.operators.grouped import grouped_pca
from numscope.plans import profiles, rates

FEATURES = ["murder", "assault", "urban_pop", "rape"]


def numpy_pca(x):
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(-vals)
    return vals[order] / vals.sum(), np.array([canonical_sign(vecs[:, i]) for i in order])


def test_matches_numpy_on_current_rates(spark, sf0001):
    c = rates.current_valid(spark, sf0001)
    x = np.array([[float(v) for v in r] for r in c.select(*FEATURES).collect()])
    ratios, comps = numpy_pca(x)
    fit = fit_pca(c, FEATURES, 4)
    assert np.allclose(fit.ratios, ratios, atol=1e-10)
    assert np.allclose(np.array(fit.components), comps, atol=1e-8)
    m = np.array(fit.components)
    assert np.allclose(m @ m.T, np.eye(4), atol=1e-10)
    for comp in fit.components:
        i = int(np.argmax(np.abs(comp)))
        assert comp[i] > 0


def test_reconstruction_error_sums_to_dropped_variance(spark, sf0001):
    c = rates.current_valid(spark, sf0001)
    fit = fit_pca(c, FEATURES, 2)
    zs = [fit.scaler.z(j) for j in range(4)]
    total = c.select(fit.reconstruction_error(zs).alias("e")).agg(F.sum("e")).first()[0]
    n = c.count()
    assert total == pytest.approx((n - 1) * (fit.eigenvalues[2] + fit.eigenvalues[3]), rel=1e-9)


def test_customer_profiles_match_known_values(spark, sf001):
    rows = profiles.customer_profile_pca(spark, sf001).orderBy("component").collect()
    assert rows[0].ratio == pytest.approx(0.587128, abs=1e-6)
    assert rows[1].ratio == pytest.approx(0.288285, abs=1e-6)
    assert [round(v, 6) for v in rows[0][2:]] == [0.50428, 0.617271, 0.369862, 0.477369]
    assert [round(v, 6) for v in rows[1][2:]] == [-0.586483, -0.218877, 0.685811, 0.371206]


def test_hand_sized_cases(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "a double, b double")
    fit = fit_pca(df, ["a", "b"], 1)
    assert fit.ratios[0] == pytest.approx(1.0)
    for k in (0, 3):
        with pytest.raises(ValueError):
            fit_pca(df, ["a", "b"], k)
    with pytest.raises(ValueError):
        fit_pca(df.limit(1), ["a", "b"], 1)
    const = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "a double, b double")
    assert fit_pca(const, ["a", "b"], 1).ratios[0] is None


def test_wide_input_uses_distributed_correlation(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 12)) @ rng.normal(size=(12, 12))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ", ".join(f"c{i} double" for i in range(12)))
    fit = fit_pca(df, [f"c{i}" for i in range(12)], 3)
    ratios, comps = numpy_pca(x)
    assert np.allclose(fit.ratios, ratios, atol=1e-9)
    assert np.allclose(np.array(fit.components), comps[:3], atol=1e-6)


def test_grouped_pca_matches_per_group_numpy(spark):
    rng = np.random.default_rng(1)
    rows, xs = [], {}
    for g, n in (("big", 300), ("small", 20)):
        x = rng.normal(size=(n, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.1, 0.0, 0.5]])
        xs[g] = x
        rows += [(g, *map(float, r)) for r in x]
    rows.append(("one", 1.0, 2.0, 3.0))  # too few rows: not fitted
    df = spark.createDataFrame(rows, "g string, a double, b double, c double")
    got = grouped_pca(df, ["g"], ["a", "b", "c"], k=2).collect()
    assert {r.g for r in got} == {"big", "small"}
    for g, x in xs.items():
        ratios, comps = numpy_pca(x)
        mine = sorted((r for r in got if r.g == g), key=lambda r: r.component)
        for r in mine:
            assert r.ratio == pytest.approx(ratios[r.component], abs=1e-9)
            assert np.allclose([r.loading_a, r.loading_b, r.loading_c], comps[r.component], atol=1e-8)
