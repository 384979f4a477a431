"""Exact search for the vectors with the largest inner products.

One cover tree indexes queries and searched vectors together.  It is built on a
bounded sample, and every vector joins the leaf whose centre is nearest, so a
node is a ball: its centre, and a radius that covers all its vectors.  For a
pair of nodes, centres and radii bound every inner product between them.  A
pair is left out where this bound is below the worst result so far of the
queries in its node: first for whole branches of the tree, then, while the
vectors are read in tree order, for small groups of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numscope.llm.vectors import NO_ID, common_length, matrix, quantised
from numscope.session import ensure_checkpoint_dir, run_folder

SAMPLE = 2048  # vectors that shape the tree
QUERY_BATCH = 16_384  # queries, about, that every task holds at a time
ROWS_PER_TASK = 65_536
GROUP = 256  # vectors in the smallest nodes


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, exactly; those beyond 64
    bits are cut to the largest number."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -(1 << 63), NO_ID).astype(np.int64)


def bounds(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
    """What no inner product between a ball of ``a`` and a ball of ``b`` exceeds."""
    a_norm, b_norm = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    top = a @ b.T + np.outer(a_radius, b_norm) + np.outer(a_norm + a_radius, b_radius)
    return top + 1 + 1e-9 * np.outer(a_norm + a_radius, b_norm + b_radius)  # room for rounding


class CoverTree:
    """Centres in levels: each level holds the one above it, covers all points
    within half its radius, and keeps its centres farther apart than that.
    ``parents[i]`` leads from level i + 1 to level i.  Leaves are numbered in
    tree order, so neighbours in number are neighbours in space."""

    def __init__(self, points: np.ndarray):
        points = np.unique(points, axis=0).astype(np.float64)

        def away(i: int) -> np.ndarray:
            return np.linalg.norm(points - points[i], axis=1)

        centres, near, owner = [0], away(0), np.zeros(len(points), int)
        levels, parents, radius = [centres], [], near.max()
        while near.max() > 0:
            radius /= 2
            above, centres = owner.copy(), list(centres)
            while near.max() > radius:
                centres.append(int(near.argmax()))
                distance = away(centres[-1])
                owner[distance < near] = len(centres) - 1
                near = np.minimum(near, distance)
            if len(centres) > len(levels[-1]):
                parents.append(above[centres])
                levels.append(centres)
        for level in range(1, len(levels)):
            order = np.argsort(parents[level - 1], kind="stable")
            levels[level] = [levels[level][i] for i in order]
            parents[level - 1] = parents[level - 1][order]
            if level < len(parents):
                parents[level] = np.argsort(order)[parents[level]]
        self.centres, self.parents = [points[c] for c in levels], parents

    @property
    def leaves(self) -> np.ndarray:
        return self.centres[-1]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of every vector, and the distance to its centre."""
        leaf = ((self.leaves ** 2).sum(axis=1) - 2 * x @ self.leaves.T).argmin(axis=1)
        return leaf, np.linalg.norm(x - self.leaves[leaf], axis=1)

    def _upwards(self, leaf_radius: np.ndarray) -> list[np.ndarray]:
        """Covering radius of every node; negative where it covers nothing."""
        out = [leaf_radius]
        for level in range(len(self.parents) - 1, -1, -1):
            up, child = self.parents[level], out[0]
            reach = np.linalg.norm(self.centres[level + 1] - self.centres[level][up], axis=1) + child
            radius = np.full(len(self.centres[level]), -1.0)
            np.maximum.at(radius, up[child >= 0], reach[child >= 0])
            out.insert(0, radius)
        return out

    def pairs(self, query_radius: np.ndarray, worst: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which leaves (columns) the queries of each leaf (rows) must visit:
        both sides are followed down the tree together.  ``worst`` is the least
        that a result of each leaf's queries can score."""
        queries, others, least = self._upwards(query_radius), self._upwards(radius), [worst]
        for up, centres in zip(self.parents[::-1], self.centres[-2::-1]):
            level = np.full(len(centres), np.inf)
            np.minimum.at(level, up, least[0])
            least.insert(0, level)
        alive = np.ones((1, 1), bool)
        for level, centres in enumerate(self.centres):
            if level:
                up = self.parents[level - 1]
                alive = alive[up][:, up]
            q, r = queries[level], others[level]
            alive &= (q >= 0)[:, None] & (r >= 0) & (
                bounds(centres, q.clip(0), centres, r.clip(0)) >= least[level][:, None])
        return alive


class Node:
    """Neighbouring vectors and the ball around them."""

    def __init__(self, x: np.ndarray):
        self.x, self.centre = x, x.mean(axis=0)
        self.radius = np.linalg.norm(x - self.centre, axis=1).max()


def nodes(x: np.ndarray) -> tuple[list[Node], np.ndarray, np.ndarray]:
    found = [Node(x[i:i + GROUP]) for i in range(0, len(x), GROUP)]
    return found, np.array([n.centre for n in found]), np.array([n.radius for n in found])


class Search:
    """The best ``size`` vectors for each of many queries, in tree order.
    ``worst`` starts at what the results are known to reach."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, worst: np.ndarray, size: int):
        self.ids, self.worst, self.size = ids, worst.copy(), size
        self.nodes, self.centres, self.radii = nodes(x)
        # Per node of queries: the query's place, id and score of each result.
        self.found = [np.zeros((0, 3), np.int64) for _ in self.nodes]

    def read(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Compare the queries with more vectors, the most promising first."""
        others, centres, radii = nodes(x)
        top = bounds(self.centres, self.radii, centres, radii)
        for q, node in enumerate(self.nodes):
            at = slice(q * GROUP, q * GROUP + len(node.x))
            for o in np.argsort(-top[q]):
                if top[q, o] < self.worst[at].min():
                    break
                self._add(q, at, products(node.x, others[o].x), ids[o * GROUP:o * GROUP + len(others[o].x)])

    def _add(self, node: int, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.worst[at, None]) & (ids != self.ids[at, None])
        query, column = np.nonzero(good)
        if len(query):
            new = np.column_stack([query + at.start, ids[column], scores[query, column]])
            best = np.unique(np.concatenate([self.found[node], new]), axis=0)
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            query, start, count = np.unique(best[:, 0], return_index=True, return_counts=True)
            rank = np.arange(len(best)) - np.repeat(start, count)
            full = count >= self.size
            last = best[start[full] + self.size - 1, 2]
            self.worst[query[full]] = np.maximum(self.worst[query[full]], last)
            self.found[node] = best[rank < self.size]


def _placed(rows: DataFrame, tree: CoverTree, ids: np.ndarray, sample: np.ndarray, size: int) -> DataFrame:
    """Rows with their leaf, the distance to its centre, and ``worst``: the
    score that their results reach within the sample alone."""
    shared = rows.sparkSession.sparkContext.broadcast((tree, ids, sample))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, sample = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP):
                part = batch.slice(start, GROUP)
                x = matrix(part.column("x"), sample.shape[1])
                leaf, distance = tree.nearest(x)
                worst = np.full(len(x), -(1 << 63))
                if size and len(ids) > size:
                    scores = products(x, sample)
                    scores[part.column("id").to_numpy()[:, None] == ids] = -(1 << 63)
                    worst = np.partition(scores, -size, axis=1)[:, -size]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(leaf), pa.array(distance), pa.array(worst)],
                    ["id", "x", "leaf", "distance", "worst"])

    return rows.select("id", "x").mapInArrow(place, "id long, x array<long>, leaf long, distance double, worst long")


def _radii(rows: DataFrame, leaves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per leaf: covering radius (negative: no rows), least ``worst`` and rows."""
    stats = rows.groupBy("leaf").agg(F.max("distance").alias("r"), F.min("worst").alias("w"),
                                     F.count("*").alias("n")).toPandas()
    radius, worst, count = np.full(leaves, -1.0), np.full(leaves, np.inf), np.zeros(leaves, np.int64)
    radius[stats["leaf"]], worst[stats["leaf"]], count[stats["leaf"]] = stats["r"], stats["w"], stats["n"]
    return radius, worst, count


def largest_products(df: DataFrame, row_id: Column, vector: Column, is_query: Column, size: int = 5,
                     steps: int = 256) -> DataFrame:
    """For each row that is a query, the ``size`` other rows with the largest
    inner products of the vectors, taken as ``floor(steps * v)``: ``query_id``,
    ``rank`` from 1, ``id`` and ``score``.

    Equal scores are ranked by smaller id; rows without an id come last, with a
    null id, and are no queries.  Rows without a usable vector (null, empty,
    with null or non-finite entries, or not of the commonest length) take no
    part.  Rows that repeat both id and vector count once; an id with several
    vectors is searched for with all of them.  Fewer rows than ``size`` give
    fewer results, and an empty table none.

    Of equal vectors, only the ``size`` + 1 smallest ids can be among the
    results, so no more are compared.  Queries are read in batches of about
    ``QUERY_BATCH``, each compared with the vectors of the leaves it must visit."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.select(F.coalesce(row_id.cast("long"), F.lit(NO_ID)).alias("id"), quantised(vector, steps).alias("x"),
                     F.coalesce(is_query & row_id.isNotNull(), F.lit(False)).alias("asks")).where("x is not null")
    length = common_length(rows)
    rows = rows.where(F.size("x") == length)
    drawn = rows.select("id", "x").orderBy(F.xxhash64("id"), "x").limit(SAMPLE).distinct().toArrow()
    if not len(drawn):
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    ids, sample = drawn["id"].to_numpy(), matrix(drawn["x"].combine_chunks(), length)
    tree = CoverTree(sample)

    folder = run_folder(spark, "products")
    copies = Window.partitionBy("x").orderBy("id")
    some = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= size + 1)
    tasks = max(spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    _placed(some, tree, ids, sample, 0).repartitionByRange(tasks, "leaf", F.xxhash64("id")).sortWithinPartitions(
        "leaf").write.parquet(f"{folder}/vectors")
    _placed(rows.where("asks"), tree, ids, sample, size).write.parquet(f"{folder}/queries")
    vectors, queries = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")

    radius, _, _ = _radii(vectors, len(tree.leaves))
    query_radius, worst, count = _radii(queries, len(tree.leaves))
    visits = tree.pairs(query_radius, worst, radius)
    # Batches follow the tree order; a leaf's queries spread over its share of them.
    before = spark.createDataFrame(
        [(i, int(b), int(n)) for i, (b, n) in enumerate(zip(np.cumsum(count) - count, count)) if n],
        "leaf long, before long, count long")
    place = F.col("before") + F.pmod(F.xxhash64("id"), "count")
    dealt = queries.join(F.broadcast(before), "leaf").withColumn("batch", F.floor(place / QUERY_BATCH)).checkpoint()
    results = spark.createDataFrame([], "query_id long, id long, score long")
    for batch in range(math.ceil(int(count.sum()) / QUERY_BATCH)):
        asked = dealt.where(F.col("batch") == batch).orderBy("leaf").toArrow()
        if len(asked):
            leaves = np.flatnonzero(visits[np.unique(asked["leaf"].to_numpy())].any(axis=0)).tolist()
            near = vectors if len(leaves) == len(tree.leaves) else vectors.where(F.col("leaf").isin(leaves))
            results = results.unionByName(_compared(near, asked, length, size))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select(
        "query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")


def _compared(vectors: DataFrame, asked: pa.Table, length: int, size: int) -> DataFrame:
    """The best results of each task for a batch of queries."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        (asked["id"].to_numpy(), matrix(asked["x"].combine_chunks(), length), asked["worst"].to_numpy(), size))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value)
        for batch in batches:
            if batch.num_rows:
                found.read(batch.column("id").to_numpy(), matrix(batch.column("x"), length))
        query, ids, scores = np.concatenate(found.found).T
        yield pa.RecordBatch.from_arrays([pa.array(found.ids[query]), pa.array(ids), pa.array(scores)],
                                         ["query_id", "id", "score"])

    return vectors.select("id", "x").mapInArrow(search, "query_id long, id long, score long")
