"""Scaling, selection and assembly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from numscope.functions.validity import invalid_reason
from numscope.operators.features import assemble_long, fit_scaler, select_features, standardize_by_group
from numscope.plans import rates


def test_scaler_uses_sample_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    sc = fit_scaler(df, ["x", "y"])
    assert sc.means == (2.0, 5.0) and sc.stds == (1.0, 0.0)
    got = [tuple(r) for r in df.select(*sc.z_columns()).orderBy("z_x").collect()]
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_scaler_single_row_and_empty(spark):
    one = spark.createDataFrame([(4.0,)], "x double")
    sc = fit_scaler(one, ["x"])
    assert sc.stds == (0.0,)
    assert one.select(*sc.z_columns()).first()[0] == 0.0
    with pytest.raises(ValueError):
        fit_scaler(one.limit(0), ["x"])


def test_wide_scaler_matches_narrow(spark):
    rows = [tuple(float((i * 7 + j * 3) % 11) for j in range(12)) for i in range(40)]
    df = spark.createDataFrame(rows, ", ".join(f"c{j} double" for j in range(12)))
    wide = fit_scaler(df, [f"c{j}" for j in range(12)])
    narrow = [fit_scaler(df, [f"c{j}"]) for j in range(12)]
    for j in range(12):
        assert math.isclose(wide.means[j], narrow[j].means[0], rel_tol=1e-12)
        assert math.isclose(wide.stds[j], narrow[j].stds[0], rel_tol=1e-12)


def test_standardized_rates_have_unit_spread(spark, sf0001):
    z = rates.standardize(spark, sf0001)
    r = z.agg(*[F.avg(c).alias(f"m_{c}") for c in z.columns[2:]],
              *[F.stddev_samp(c).alias(f"s_{c}") for c in z.columns[2:]]).first()
    for c in z.columns[2:]:
        assert abs(r[f"m_{c}"]) < 1e-9 and abs(r[f"s_{c}"] - 1) < 1e-9


def test_per_group_scaling(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 10.0), ("c", 7.0)], "g string, x double")
    got = sorted((r.g, round(r.z_x, 12)) for r in standardize_by_group(df, ["g"], ["x"]).collect())
    assert got == [("a", round(-1 / math.sqrt(2), 12)), ("a", round(1 / math.sqrt(2), 12)), ("b", 0.0), ("b", 0.0), ("c", 0.0)]


def test_select_by_name_reorders_and_rejects(spark):
    df = spark.createDataFrame([(1, "x", 1.0, 2)], "k int, label string, a double, b int")
    r = select_features(df, ["k"], "label", ["b", "a"]).first()
    assert (r.f0, r.f1) == (2.0, 1.0)
    with pytest.raises(ValueError):
        select_features(df, ["k"], "label", ["nope"])


def test_assemble_keeps_zeros(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 1.0)], "k int, a double, b double, c double, d double")
    got = [(r.position, r.value) for r in assemble_long(df, ["k"], ["a", "b", "c", "d"]).orderBy("position").collect()]
    assert got == [(0, 0.0), (1, 0.0), (2, 0.0), (3, 1.0)]


def test_validity_rules_in_order(spark):
    # made-up rows covering each rule
    rows = [(1, None, 1, 1, 1.0), (2, float("nan"), -1, 1, 1.0), (3, 1.0, -1, 1, 1.0),
            (4, 1.0, 1, 999, 1.0), (5, 1.0, 1, 100, float("nan")), (6, 0.0, 0, 0, 0.0)]
    df = spark.createDataFrame(rows, "id int, murder double, assault int, urban_pop int, rape double")
    got = dict((r.id, r.reason) for r in df.select("id", invalid_reason().alias("reason")).collect())
    assert got == {1: "null_feature", 2: "nan_feature", 3: "negative", 4: "urban_pop_range", 5: "nan_feature", 6: None}


def test_non_numeric_features_are_rejected(spark):
    import datetime as dt

    from numscope.operators.clustering import fit_kmeans
    from numscope.operators.decomposition import fit_pca
    df = spark.createDataFrame([("a", [1.0], dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), 1.0, True)],
                               "s string, arr array<double>, d date, ts timestamp, x double, flag boolean")
    for col in ("s", "arr", "d", "ts"):
        with pytest.raises(TypeError):
            fit_scaler(df, ["x", col])
        with pytest.raises(TypeError):
            fit_kmeans(df, ["x", col])
        with pytest.raises(TypeError):
            fit_pca(df, ["x", col], 1)
    assert fit_scaler(df, ["x", "flag"]).n == 1


def test_invalid_rows_fail_or_are_skipped(spark):
    from numscope.operators.clustering import fit_kmeans
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (float("nan"), 4.0), (5.0, 9.0), (6.0, 8.0)], "a double, b double")
    with pytest.raises(Exception):
        fit_kmeans(df, ["a", "b"], k=2)
    fit = fit_kmeans(df, ["a", "b"], k=2, handle_invalid="skip")
    assert fit.k == 2 and fit.scaler.means == pytest.approx((4.0, 19 / 3))
