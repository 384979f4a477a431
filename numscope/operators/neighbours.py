"""Nearest neighbours among all rows of a table, without comparing all pairs.

Space is cut into boxes that hold about equally many rows.  Each row first
searches its own box.  The distance to the worst neighbour found there bounds
the search: only boxes that lie closer can hold a better one, so only those
are visited.  The result is exact.

Rows at the same point are compared once, and of each such group only as many
rows as can be among the neighbours take part, so a point that many rows share
costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numscope.session import ensure_checkpoint_dir

MAX_DEPTH = 15  # at most 32,768 boxes
SAMPLED_PER_BOX = 32
VISITORS = 50_000  # rows, about, that search a box in one task
BLOCK = 256


class Boxes:
    """Space halved ``depth`` times, each time at the median of the widest
    dimension of the sampled points.  Halves of node i are 2i and 2i + 1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.dims, self.cuts = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        todo = [(1, sample)] if depth else []
        while todo:
            i, points = todo.pop()
            if len(points):
                self.dims[i] = (points.max(axis=0) - points.min(axis=0)).argmax()
                self.cuts[i] = np.median(points[:, self.dims[i]])
            if 2 * i < len(self.dims):
                right = points[:, self.dims[i]] > self.cuts[i]
                todo += [(2 * i, points[~right]), (2 * i + 1, points[right])]

    def of(self, x: np.ndarray) -> np.ndarray:
        """The box that holds each point."""
        node = np.ones(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (x[np.arange(len(x)), self.dims[node]] > self.cuts[node])
        return node

    def within(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a point's position and a box no farther from it than
        ``reach``."""
        row, node, away = np.arange(len(x)), np.ones(len(x), np.int64), np.zeros(x.shape)
        for _ in range(self.depth):
            dim, at = self.dims[node], np.arange(len(node))
            offset = x[row, dim] - self.cuts[node]
            right = offset > 0
            other = away.copy()
            other[at, dim] = np.abs(offset)
            near = (other ** 2).sum(axis=1) <= reach[row] ** 2 * (1 + 1e-12)
            row = np.concatenate([row, row[near]])
            node = np.concatenate([2 * node + right, (2 * node + ~right)[near]])
            away = np.concatenate([away, other[near]])
        return row, node


def nearest_points(x: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` points nearest to each row of ``x``
    (all points, where there are fewer), in blocks of rows."""
    k = min(k, len(points))
    found, distances = [], []
    for start in range(0, len(x), BLOCK):
        square = ((x[start:start + BLOCK, None, :] - points) ** 2).sum(axis=2)
        best = np.argpartition(square, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(square, best, axis=1)
        order = near.argsort(axis=1, kind="stable")
        found.append(np.take_along_axis(best, order, axis=1))
        distances.append(np.sqrt(np.take_along_axis(near, order, axis=1)))
    return np.concatenate(found), np.concatenate(distances)


def nearest_rows(df: DataFrame, key: str, xs: Sequence[str], k: int = 5, rows_per_box: int = 2000) -> DataFrame:
    """The ``k`` nearest other rows of each row by Euclidean distance over the
    columns ``xs``: ``key``, ``rank`` from 1, ``peer`` and ``distance``.

    ``key`` must be a unique whole number and ``xs`` free of nulls.  Fewer than
    ``k`` other rows give fewer results.  Equally distant rows stand in any
    order.  ``df`` is read several times: pass a written or checkpointed table."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = [f"x{i}" for i in range(len(xs))]
    # Adding zero turns -0.0 into 0.0, which is another point for a hash.
    rows = df.select(F.col(key).cast("long").alias("id"), *[(F.col(x).cast("double") + F.lit(0.0)).alias(c)
                                                            for x, c in zip(xs, cols)])
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, rows.count()) / rows_per_box))))
    drawn = rows.select(cols).sample(min(1.0, SAMPLED_PER_BOX / rows_per_box), seed=1) if depth else rows.limit(0)
    boxes = Boxes(drawn.select(cols).toPandas().to_numpy(float), depth)
    shared = df.sparkSession.sparkContext.broadcast(boxes)

    @F.pandas_udf("long")
    def box_of(*x: pd.Series) -> pd.Series:
        return pd.Series(shared.value.of(np.column_stack(x)))

    @F.pandas_udf("array<long>")
    def other_boxes(box: pd.Series, reach: pd.Series, *x: pd.Series) -> pd.Series:
        row, node = shared.value.within(np.column_stack(x), reach.to_numpy())
        other = node != box.to_numpy()[row]
        row, node = row[other], node[other]
        node = node[np.argsort(row, kind="stable")]
        ends = np.cumsum(np.bincount(row, minlength=len(box)))
        return pd.Series(np.split(node, ends)[:len(box)], dtype=object)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """``k`` + 1 neighbours: a row finds itself, or a row at its own point."""
        if asking.empty or held.empty:
            return pd.DataFrame({"spot": [], "ids": [], "distances": []}, dtype=object)
        at, distances = nearest_points(asking[cols].to_numpy(), held[cols].to_numpy(), k + 1)
        return pd.DataFrame({"spot": asking["id"], "ids": list(held["id"].to_numpy()[at]), "distances": list(distances)})

    found_schema = "spot long, ids array<long>, distances array<double>"
    same_point = Window.partitionBy(*cols).orderBy("id")
    held = (rows.withColumn("copy", F.row_number().over(same_point)).where(F.col("copy") <= k + 1)
            .withColumn("box", box_of(*cols)).checkpoint())
    asking = held.where("copy = 1")  # one row asks for all at its point
    at_home = held.groupBy("box").applyInPandas(
        lambda part: search(part[part["copy"] == 1], part), found_schema).checkpoint()

    reach = F.when(F.size("distances") > k, F.element_at("distances", -1)).otherwise(F.lit(math.inf))
    visits = (asking.join(at_home.select(F.col("spot").alias("id"), reach.alias("reach")), "id")
              .withColumn("box", F.explode(other_boxes("box", "reach", *cols))).select("box", "id", *cols).checkpoint())
    # A box that very many rows visit is searched in several tasks.
    parts = visits.groupBy("box").agg(F.ceil(F.count("*") / VISITORS).alias("parts"))
    dealt = visits.join(F.broadcast(parts), "box").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    visited = held.join(F.broadcast(parts), "box").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visited = visited.select(*[F.col(c).alias(c) for c in visited.columns])  # apart from the same columns of dealt
    abroad = dealt.groupBy("box", "part").cogroup(visited.groupBy("box", "part")).applyInPandas(search, found_schema)

    pairs = F.transform(F.arrays_zip("distances", "ids"), lambda p: F.struct(
        p["distances"].alias("distance"), p["ids"].alias("peer")))
    merged = at_home.unionByName(abroad).groupBy("spot").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k + 1).alias("near"))
    spots = asking.select(F.col("id").alias("spot"), *cols).join(merged, "spot")
    others = F.slice(F.filter("near", lambda p: p["peer"] != F.col("id")), 1, k)
    return rows.join(spots, cols).select("id", F.posexplode(others).alias("at", "near")).select(
        F.col("id").alias(key), (F.col("at") + 1).alias("rank"), "near.peer", "near.distance")
