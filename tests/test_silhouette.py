"""The closed-form silhouette against hand values and brute force."""

from __future__ import annotations

import random

import pytest

import numscope.operators.silhouette as sil
from numscope.operators.grouped import grouped_silhouette


def brute(points, labels):
    """Pairwise squared-Euclidean silhouette, straight from the definition."""
    n = len(points)
    out = []
    for i in range(n):
        by = {}
        for j in range(n):
            if i == j:
                continue
            d = sum((a - b) ** 2 for a, b in zip(points[i], points[j]))
            by.setdefault(labels[j], []).append(d)
        own = by.get(labels[i], [])
        if not own:
            out.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(sum(v) / len(v) for c, v in by.items() if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(out) / n


def frame(spark, points, labels):
    d = len(points[0])
    rows = [tuple(p) + (l,) for p, l in zip(points, labels)]
    return spark.createDataFrame(rows, ", ".join(f"x{i} double" for i in range(d)) + ", cl string")


@pytest.mark.parametrize("points,labels,expected", [
    ([[0.0], [2.0], [10.0], [12.0]], ["a", "a", "b", "b"], 1 - (4 / 122 + 4 / 82) / 2),
    ([[0.0], [2.0], [10.0]], ["a", "a", "b"], (0.96 + 0.9375 + 0) / 3),
    ([[1.0], [1.0], [1.0], [1.0]], ["a", "a", "b", "b"], 0.0),
])
def test_hand_values(spark, points, labels, expected):
    got = sil.silhouette_score(frame(spark, points, labels), ["x0"], "cl").silhouette
    assert got == pytest.approx(expected, abs=1e-12)


def test_single_cluster_rejected(spark):
    with pytest.raises(ValueError):
        sil.silhouette_score(frame(spark, [[0.0], [1.0]], ["a", "a"]), ["x0"], "cl")
    assert sil.silhouette_score(frame(spark, [[0.0], [1.0]], ["a", "a"]), ["x0"], "cl", allow_single=True).silhouette is None


@pytest.mark.parametrize("unroll", [True, False])
def test_matches_brute_force(spark, unroll, monkeypatch):
    if not unroll:
        monkeypatch.setattr(sil, "UNROLL_MAX_TERMS", 0)
    rnd = random.Random(7)
    pts = [[rnd.gauss(c * 3, 1), rnd.gauss(0, 2), rnd.random()] for c in (0, 1, 2) for _ in range(15)]
    labels = [str(i % 4) for i in range(len(pts))]
    pts.append([100.0, 100.0, 100.0])
    labels.append("solo")  # a singleton cluster scores 0
    got = sil.silhouette_score(frame(spark, pts, labels), ["x0", "x1", "x2"], "cl").silhouette
    assert got == pytest.approx(brute(pts, labels), abs=1e-9)


def test_per_row_terms(spark):
    pts, labels = [[0.0], [2.0], [10.0]], ["a", "a", "b"]
    rows = sorted(sil.with_silhouette(frame(spark, pts, labels), ["x0"], "cl").select("x0", "a", "b", "s").collect())
    assert [(r.a, r.b) for r in rows] == [(4.0, 100.0), (4.0, 64.0), (0.0, 82.0)]
    assert rows[2].s == 0.0


def test_grouped_matches_brute_force(spark):
    rnd = random.Random(3)
    rows, expect = [], {}
    for g in ("g1", "g2", "g3"):
        pts = [[rnd.gauss(0, 1), rnd.gauss(0, 1)] for _ in range(12)]
        labels = [i % 3 for i in range(12)]
        rows += [(g, *p, l) for p, l in zip(pts, labels)]
        expect[g] = brute(pts, labels)
    rows += [("g4", 1.0, 1.0, 0), ("g4", 2.0, 2.0, 0)]  # one cluster only: no score
    df = spark.createDataFrame(rows, "g string, x0 double, x1 double, cluster int")
    got = {r.g: r.silhouette for r in grouped_silhouette(df, ["g"], ["x0", "x1"]).collect()}
    for g, v in expect.items():
        assert got[g] == pytest.approx(v, abs=1e-9)
    assert got["g4"] is None


def test_identical_points_score_zero(spark):
    rows = spark.createDataFrame([(0.1, int(i < 3)) for i in range(10)], "x double, cluster int")
    assert sil.silhouette_score(rows, ["x"], "cluster").silhouette == 0


def test_thousands_of_clusters(spark):
    k = 2100  # cluster c holds 10c and 10c + 1
    rows = spark.range(2 * k).selectExpr("double(10 * (id div 2) + id % 2) x", "id div 2 cluster")
    inner, end = 1 - 1 / 90.5, 1 - 1 / 110.5
    assert sil.silhouette_score(rows, ["x"], "cluster").silhouette == pytest.approx(((k - 1) * inner + end) / k)
