"""One k-means model per group, fitted for all groups together."""

from __future__ import annotations

import numpy as np

from numscope.operators.grouped import grouped_kmeans
from numscope.plans import models

from .laws import check_lexicographic, check_nearest_member_mean


def skewed(spark):
    """Made-up groups: 'hot' holds a third of the rows, 'flat' one distinct point."""
    rng = np.random.default_rng(11)
    rows, i = [], 0
    for g, n in (("hot", 600), ("a", 300), ("b", 300), ("c", 2), ("flat", 5)):
        for _ in range(n):
            if g == "flat":
                p = (1.0, 1.0)
            else:
                side = rng.integers(0, 2)
                p = tuple(float(v) for v in rng.normal(loc=side * 4.0, scale=1.0, size=2))
            rows.append((g, i, *p))
            i += 1
    return spark.createDataFrame(rows, "g string, id long, z0 double, z1 double")


def check(labelled, centres):
    lab = labelled.collect()
    cent = centres.collect()
    for g in {r.g for r in lab}:
        pts = np.array([[r.z0, r.z1] for r in lab if r.g == g])
        labels = np.array([r.cluster for r in lab if r.g == g])
        check_nearest_member_mean(pts, labels)
        check_lexicographic(np.array([list(r.center) for r in sorted(cent, key=lambda r: r.cluster) if r.g == g]))
    flat = {r.cluster for r in lab if r.g == "flat"}
    assert flat == {0}


def test_every_group_is_fitted(spark):
    df = skewed(spark)
    labelled, centres = grouped_kmeans(df, ["g"], ["id"], ["z0", "z1"], k=2)
    check(labelled, centres)
    assert labelled.count() == df.count()
    assert {r.g: r["count"] for r in centres.groupBy("g").count().collect()} == {
        "hot": 2, "a": 2, "b": 2, "c": 2, "flat": 1}


def test_per_state_models_are_saved(spark, sf0001, scratch):
    out = models.cluster_per_state(spark, sf0001, out_dir=scratch)
    assert out.count() == models.current_valid(spark, sf0001).count()
    saved = models.save_fitted_model(spark, sf0001, out_dir=scratch).collect()
    assert {r.state_code for r in saved} == {r.state_code for r in out.select("state_code").distinct().collect()}
    assert all(r.k == 2 and list(r.features) == ["murder", "assault", "urban_pop", "rape"] for r in saved)

