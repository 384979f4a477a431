"""Saved models over time: retraining, choosing k, replays, and the analysis of
any labelled table.  Numeric results of the other jobs are checked by SQL."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from numscope.plans import labelled, versions
from numscope.streaming import replays

from .laws import check_nearest_member_mean


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    square = ((x[:, None] - x) ** 2).sum(axis=2)
    out = []
    for i, own in enumerate(labels):
        mean = {c: square[i, labels == c].sum() / ((labels == c).sum() - (c == own) or 1) for c in set(labels)}
        a, b = mean.pop(own), min(mean.values())
        out.append(0.0 if (labels == own).sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_promoted_models_are_in_force_next_time(spark, sf0001, scratch):
    first = {r["state_code"]: r for r in versions.retrain_and_promote(spark, sf0001, registry=scratch).collect()}
    saved = {r["state_code"]: r["model_id"] for r in versions.models_in_force(spark, sf0001, scratch).collect()}
    assert any(r["promoted"] for r in first.values())
    for state, r in first.items():
        better = r["challenger_silhouette"] is not None and (
            r["champion_silhouette"] is None or r["champion_silhouette"] < r["challenger_silhouette"])
        assert r["promoted"] == better
        assert better == (saved[state] != r["champion_id"])
    runs = spark.read.parquet(f"{scratch}/run_log")
    assert runs.select("run_id").distinct().count() == len(first)

    # The published models describe the same data as well as when they were fitted.
    second = versions.retrain_and_promote(spark, sf0001, registry=scratch).collect()
    for r in second:
        if first[r["state_code"]]["promoted"]:
            assert r["champion_id"] == saved[r["state_code"]] and not r["promoted"]
            assert r["champion_silhouette"] == pytest.approx(first[r["state_code"]]["challenger_silhouette"], abs=0.02)


def test_a_stopped_publication_changes_nothing(spark, sf0001, scratch):
    before = versions.models_in_force(spark, sf0001).collect()
    versions.retrain_and_promote(spark, sf0001, registry=f"{scratch}/whole")
    shutil.copytree(f"{scratch}/whole/model_vectors", f"{scratch}/stopped/model_vectors")  # no model rows yet
    after = versions.models_in_force(spark, sf0001, f"{scratch}/stopped").collect()
    assert {r["model_id"] for r in after} == {r["model_id"] for r in before}


def test_best_k_per_province(spark, sf0001):
    for r in versions.silhouette_per_state_k(spark, sf0001, ks=(2, 3, 4)).collect():
        values = r["silhouettes"]
        assert len(values) == 3 and all(v is None or -1 <= v <= 1 for v in values)
        assert r["silhouette"] == max((v for v in values if v is not None), default=None)
        assert r["k"] == (None if r["silhouette"] is None else 2 + values.index(r["silhouette"]))


def test_replays_answer_once(spark, sf0001, scratch):
    answers = replays.replay_quarantined_requests(spark, sf0001, scratch)
    n = answers.count()
    assert n == answers.select("msg_id").distinct().count() > 0
    # A run that stopped half-way left some of its files; the next one adds the rest.
    some = answers.where("msg_id % 2 = 0")
    some.write.parquet(f"{scratch}/again/scored/{replays.REPLAYED}")
    assert replays.replay_quarantined_requests(spark, sf0001, f"{scratch}/again").count() == n
    assert replays.replay_quarantined_requests(spark, sf0001, scratch).count() == n


def test_any_labelled_table_or_csv_file(spark, scratch):
    """Made-up numbers in two groups, found without naming a column."""
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(40, 3)), rng.normal(size=(40, 3)) + 6]).round(3)
    df = spark.createDataFrame([(f"row {i}", *map(float, v)) for i, v in enumerate(x)], "name string, a double, b double, c double")
    df.coalesce(1).write.option("header", True).csv(f"{scratch}/csv")
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    axes = np.linalg.eigh(np.cov(z.T))[1][:, ::-1][:, :2]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(2)])
    for table in (df, f"{scratch}/csv"):
        got = labelled.analyse_table(spark, table, scratch).toPandas().set_index("name").loc[[f"row {i}" for i in range(80)]]
        check_nearest_member_mean(z, got["cluster"].to_numpy())
        assert np.allclose(got[["pc_0", "pc_1"]], z @ axes)
    values = {r["key"]: float(r["value"]) for r in spark.read.parquet(*[f"{scratch}/analyse_table/*/run_log"]).where(
        "key IN ('silhouette_score', 'k_clusters')").collect()}
    assert values["silhouette_score"] == pytest.approx(brute_silhouette(x, got["cluster"].to_numpy()))
    with pytest.raises(TypeError):
        labelled.analyse_table(spark, df.withColumn("d", df["name"]), scratch)
