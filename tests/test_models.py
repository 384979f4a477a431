"""Scoring with saved models against NumPy, and model checks."""

from __future__ import annotations

import numpy as np
import pytest

from numscope.plans import models

FEATURES = ["murder", "assault", "urban_pop", "rape"]


def registry(spark, data_dir):
    sm, mv = models.saved(spark, data_dir)
    return sm, mv


def test_scores_match_numpy(spark, sf0001, scratch):
    sm, mv = registry(spark, sf0001)
    mid = models.default_model_id(sm, "kmeans")
    m = models.load_model(models.models_frame(sm, mv), mid, "kmeans")
    got = {(r.district_id, r.year): (r.cluster, r.distance)
           for r in models.score_rates_saved_model(spark, sf0001, out_dir=scratch).collect()}
    c = models.current_valid(spark, sf0001).collect()
    cent = np.array(m.vectors)
    for r in c:
        z = np.array([0.0 if s == 0 else (float(r[f]) - mu) / s for f, mu, s in zip(m.features, m.means, m.stds)])
        d = np.sqrt(((cent - z) ** 2).sum(1))
        cl, dist = got[(r.district_id, r.year)]
        assert cl == int(np.argmin(d)) and dist == pytest.approx(d.min(), rel=1e-9)


def test_model_checks_on_made_up_models(spark):
    from numscope.operators.models import MODEL_VECTORS_SCHEMA, SAVED_MODELS_SCHEMA, model_check, models_frame
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    f4 = ["murder", "assault", "urban_pop", "rape"]
    sm = spark.createDataFrame([
        (1, "kmeans", None, 2, f4, [0.0] * 4, [1.0] * 4, 1, t),
        (2, "kmeans", None, 2, ["murder", "murder", "rape", "assault"], [0.0] * 4, [1.0] * 4, 1, t),
        (3, "pca", None, 2, f4, [0.0] * 4, [1.0] * 4, 1, t),
        (4, "kmeans", None, 1, f4, [0.0] * 4, [1.0] * 4, 1, t),
        (5, "kmeans", None, 1, f4, [0.0] * 4, [1.0, 0.0, 1.0, 1.0], 1, t),
    ], SAVED_MODELS_SCHEMA)
    mv = spark.createDataFrame([
        (1, "center", 0, [0.0] * 4), (1, "center", 1, [1.0] * 4), (1, "center", 1, [1.0] * 4),
        (2, "center", 0, [0.0] * 4), (2, "center", 1, [1.0] * 4),
        (3, "component", 0, [1.0, 0.0, 0.0, 0.0]),
        (4, "center", 0, [0.0] * 3),
        (5, "center", 0, [0.0] * 4),
    ], MODEL_VECTORS_SCHEMA)
    got = {r.model_id: r.reason for r in model_check(models_frame(sm, mv)).collect()}
    assert got == {1: None, 2: "bad_features", 3: "vector_count", 4: "vector_length", 5: "zero_std"}


def test_state_model_falls_back_to_all_provinces(spark, sf0001):
    out = models.score_with_state_model(spark, sf0001)
    assert out.count() == models.current_valid(spark, sf0001).count()
    latest = {r.state_code: r.model_id for r in models.latest_model_per_state(spark, sf0001).collect()
              if r.algorithm == "kmeans"}
    states = {r.district_id: r.state_code for r in models.current_valid(spark, sf0001).select("district_id", "state_code").collect()}
    for r in out.limit(500).collect():
        assert r.model_id == latest.get(states[r.district_id], latest[None])


def test_saved_pca_model_reproduces_the_scores(spark, sf0001, scratch):
    from numscope.plans import rates
    from numscope.operators.models import load_model, models_frame

    projected = {(r.district_id, r.year): (r.pc_0, r.pc_1)
                 for r in rates.reduce_district_rates(spark, sf0001, out_dir=scratch).collect()}
    import glob
    folder = glob.glob(f"{scratch}/reduce_district_rates/*/model")[0]
    sm, mv = spark.read.parquet(f"{folder}/saved_models"), spark.read.parquet(f"{folder}/model_vectors")
    mid = sm.first()["model_id"]
    m = load_model(models_frame(sm, mv), mid, "pca")
    zs = [m.z(j) for j in range(len(m.features))]
    again = models.current_valid(spark, sf0001).select("district_id", "year", *[s.alias(f"s{i}") for i, s in enumerate(m.scores(zs))])
    for r in again.collect():
        a = projected[(r.district_id, r.year)]
        assert abs(a[0] - r.s0) < 1e-9 and abs(a[1] - r.s1) < 1e-9
    assert again.count() == len(projected)
