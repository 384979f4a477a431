"""Data-quality summary and yearly drift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from numscope.plans import models, quality


def test_drift_by_year_fits_every_year(spark, sf0001):
    out = models.cluster_drift_by_year(spark, sf0001).collect()
    c = models.current_valid(spark, sf0001)
    per_year = {r.year: r["count"] for r in c.groupBy("year").count().collect()}
    sums = {}
    for r in out:
        sums[r.year] = sums.get(r.year, 0) + r.n
        assert r.drift >= 0 and r.n > 0
    assert sums == per_year
    sm, mv = models.saved(spark, sf0001)
    k = models.load_model(models.models_frame(sm, mv), models.default_model_id(sm, "kmeans"), "kmeans").k
    assert max(np.bincount([r.year for r in out])) <= k
    assert c.select(F.countDistinct("year")).first()[0] == len(per_year)


def test_days_add_up_to_the_summary(spark, sf0001):
    by_day = quality.quarantine_by_day(spark, sf0001)
    summary = {(r["source"], r["reason"]): r["n"] for r in quality.quarantine_summary(spark, sf0001).collect()}
    assert {(r["source"], r["reason"]): r["n"] for r in by_day.groupBy("source", "reason").agg(
        F.sum("n").alias("n")).collect()} == summary
    assert by_day.count() == by_day.select("source", "reason", "day").distinct().count()
