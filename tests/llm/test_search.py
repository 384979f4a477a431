"""Whitening and the two searches against plain NumPy and Python versions.

Vectors, texts and ids are made up here; nulls, copies, ties and missing ids
are part of them."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from numscope.llm import lexical
from numscope.llm.lexical import best_documents
from numscope.llm.products import CoverTree, largest_products
from numscope.llm.whitening import eigen, whiten

RNG = np.random.default_rng(3)
BIG = (1 << 53) + 1
SCHEMA = "vec_id long, embedding array<double>, component string, row int"


def vectors(spark, clusters: int = 6):
    """Clusters of different length, copies of one vector, and odd rows."""
    middle = RNG.normal(size=(clusters, 5)) * 4
    rows = [(i, (middle[i % clusters] * (1 + i % clusters) + RNG.normal(size=5)).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 460)] + [rows[3]] * 2 + [(BIG, rows[9][1]), (None, rows[7][1])]
    good = list(rows)
    rows += [(900, None), (950, [1.0, None, 1.0, 1.0, 1.0]), (1000, [1.0, math.nan, 1.0, 1.0, 1.0]), (1050, []),
             (1100, [math.inf] * 5), (1150, [1.0, 2.0])]
    return spark.createDataFrame([(*r, "taken", 1) for r in rows], SCHEMA).repartition(5), good


def whole(x) -> np.ndarray:
    return np.floor(256 * np.array(x)).astype(np.int64)


def test_whitened_components(spark):
    df, good = vectors(spark)
    got = whiten(df, F.col("embedding"), components=3).collect()
    x = np.unique(whole([v for _, v in good]), axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 3 * len(good)
    for r in got:
        v, c = whole(r["embedding"]), r["component"]
        assert abs(r["whitened"]) == pytest.approx(
            abs((v - x.mean(axis=0)) @ axes[:, -c]) / math.sqrt(values[-c]), abs=1e-9)
        assert r["explained"] == pytest.approx(values[-c] / values.sum())
        assert (r["n"], int(r["deviation"])) == (len(x), int(((len(x) * v - x.sum(axis=0)) ** 2).sum()))
        assert r["identity_error"] < 1e-9 and r["row"] == 1


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0])] * 3, [(1, None)]])
def test_no_variance_no_components(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whiten(df, F.col("embedding")).collect() == []


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1 + 1e-9, 1 + 2e-9, 1e-6, 0], [1, 1 - 1e-12, 0.5, 0.5, 0.5 + 1e-7]])
def test_eigenvectors_of_clustered_values(values):
    q, _ = np.linalg.qr(RNG.normal(size=(5, 5)))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    got, x = eigen(a)
    assert np.allclose(got, sorted(values, reverse=True), atol=1e-14 * 5)
    assert np.abs(x.T @ x - np.eye(5)).max() < 1e-14
    assert np.abs(a @ x - x * got).max() < 1e-14 * 5


def test_largest_products_equal_brute_force(spark):
    df, good = vectors(spark)
    got = [tuple(r) for r in largest_products(df, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 5 == 0).collect()]
    rows = {(i, tuple(whole(v).tolist())) for i, v in good}
    expected = []
    for i, v in rows:
        if i is not None and i % 5 == 0:
            scores = sorted((-int(np.dot(v, w)), j is None, j or 0) for j, w in rows if j != i)[:5]
            expected += [(i, k + 1, None if none else j, -s) for k, (s, none, j) in enumerate(scores)]

    def key(r):
        return r[:2]

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_few_vectors(spark):
    def search(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        return [tuple(r) for r in largest_products(df, F.col("vec_id"), F.col("embedding"), F.lit(True)).collect()]

    assert search([]) == [] and search([(1, None)]) == [] and search([(1, [1.0])]) == []
    assert sorted(search([(1, [1.0]), (2, [-1.0])])) == [(1, 1, 2, -65536), (2, 1, 1, -65536)]


def test_far_branches_are_not_visited():
    """Clusters in different directions: queries stay with their own."""
    middle = np.eye(8) * 1000
    x = np.repeat(middle, 50, axis=0) + RNG.integers(-9, 9, (400, 8))
    tree = CoverTree(x)
    leaf, distance = tree.nearest(x)
    assert distance.max() == 0
    radius = np.zeros(len(tree.leaves))
    worst = np.array([np.sort(x @ c)[-6] for c in tree.leaves])
    visits = tree.pairs(radius, worst, radius)
    assert 5 / 400 < visits.mean() < 0.2
    for i, c in enumerate(tree.leaves):
        assert visits[i][tree.leaves @ c >= worst[i]].all()


WORDS = ["Ab", "cD9", "éa", "x", "ÀB", "zz", "q-q", "ß_1"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


@pytest.mark.parametrize("segment", [50, 10 ** 6])
def test_best_documents_equal_full_scores(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(lexical, "FIRST_READ", 2)
    texts = [" ".join(RNG.choice(WORDS, RNG.integers(1, 40))) for _ in range(300)] + ["Ab x"] * 30 + [None, "", " -- "]
    docs = [(i if i != 310 else None, t) for i, t in enumerate(texts)]
    items = [(1, "x AB ab éa"), (2, "zz"), (3, "unknown"), (4, None), (5, ""), (2, "zz"), (None, "ß")]
    got = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), F.col("doc_id"),
                         F.col("text"), spark.createDataFrame(items, "item_id int, text string"), F.col("item_id"),
                         F.col("text"), size=20).collect()
    found = [(i, c, c.total()) for i, t in docs if (c := terms(t))]
    n, length = len(found), sum(f[2] for f in found)
    holders = Counter(t for _, c, _ in found for t in c)
    expected = []
    for item, text in dict.fromkeys(items):
        scores = []
        for i, c, size in found:
            norm = 75 + 25 * size * n // length
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * norm)) for t, k in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        expected += [(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:20])]

    def key(r):
        return r[0] or 0, r[1]

    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    for queries in (items, items.where("false")):
        assert best_documents(docs, F.col("doc_id"), F.col("text"), queries, F.col("item_id"), F.col("text")).collect() == []
