"""Mixing the sources of a corpus to target weights.

Every source is cut into equally large blocks of its permuted documents.  The
number of blocks that the mix takes of each source is exact.  A splitting tree
deals these quotas out to the output shards: each node draws, without
replacement, how many blocks of each source go to its left half
(multivariate hypergeometric), down to single shards.  The shards then take
disjoint runs of the permuted blocks and shuffle their rows locally.

Only one row per source reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.llm.text import packed, unpacked
from numscope.llm.totals import cell_totals, within_cells

PLAN = T.StructType([
    T.StructField("grp", T.StringType(), False),
    T.StructField("source_size", T.LongType(), False),
    T.StructField("target", T.DoubleType(), False),
    T.StructField("quota", T.LongType(), False),
    T.StructField("cuts", T.ArrayType(T.LongType(), False), False),
])


def target_sizes(sizes: list[int], weights: list[float], budget: float, max_epochs: float) -> list[float]:
    """Share ``budget`` by weight.  A target stops at ``max_epochs`` times its
    source's size, and what is above is shared by weight among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), budget
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= max_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = max_epochs * sizes[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal block quotas out to shards: one row per shard; columns add up to
    ``quotas`` and rows differ in total by one block at most per tree level."""
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    take = int(quotas.sum()) * left // n_shards
    drawn = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng),
                      split_quotas(quotas - drawn, n_shards - left, rng)])


def plan_mix(docs: DataFrame, source: Column, size: Column, row_id: Column, *,
             weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
             max_epochs: int = 2, n_shards: int = 8, blocks: int = 4096,
             seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with what the mix takes of it.

    Sources in code-point order, null last, have the given weights in turn.
    Together they get ``budget`` times the total size, but none more than
    ``max_epochs`` times its own.  Adds ``size``, ``source_size``, ``target``
    and ``draws``: an array with a (shard, position) for each time the mix
    takes the row; empty when it does not.  Positions order a shard's rows.

    Null sources form one source of their own.  Rows of size 0 follow the
    block they lie in.  A source without any size has the target 0.  Repeated
    rows are drawn each by itself.  The same rows always give the same mix.
    """
    # the prefix keeps null apart from every string
    rows = packed(docs, size=F.coalesce(size, F.lit(0)).cast("long"),
                  grp=F.coalesce(F.concat(F.lit("="), source), F.lit("")),
                  order=F.xxhash64(F.lit(seed), row_id))
    sizes = sorted(((r["grp"], int(r["s"])) for r in rows.groupBy("grp").agg(F.sum("size").alias("s")).collect()),
                   key=lambda r: (r[0] == "", r[0]))
    given = [weights[i % len(weights)] for i in range(len(sizes))]
    totals = [s for _, s in sizes]
    targets = target_sizes(totals, given, budget * sum(totals), max_epochs)
    quotas = np.array([round(blocks * t / s) if s else 0 for t, s in zip(targets, totals)], dtype=np.int64)
    by_shard = split_quotas(quotas, n_shards, np.random.default_rng(seed))
    plan = [(g, s, float(t), int(q), [int(c) for c in np.cumsum(cuts)])
            for (g, s), t, q, cuts in zip(sizes, targets, quotas, by_shard.T)]
    plan_df = docs.sparkSession.createDataFrame(plan, PLAN)

    rows = (rows.withColumn("bucket", F.pmod("order", F.lit(256)).cast("int"))
            .withColumn("part", F.lit(0)))
    cells = cell_totals(rows.select("grp", "bucket", "part", "size")).select("grp", "bucket", "part", "size_before")
    middle = F.col("size_before") + F.col("size_in_cell") + F.col("size") / 2
    block = F.when(F.col("source_size") > 0,
                   F.least(F.floor(middle * blocks / F.col("source_size")), F.lit(blocks - 1))).otherwise(0)
    # epoch e takes the blocks numbered e * blocks and up, as far as the quota goes
    numbers = F.filter(F.array(*[F.col("block") + e * blocks for e in range(max_epochs)]),
                       lambda n: n < F.col("quota"))
    draws = F.transform(numbers, lambda n: F.struct(
        F.size(F.filter("cuts", lambda c: c <= n)).alias("shard"),
        F.xxhash64(F.lit(seed), n, "order").alias("position")))
    mixed = (within_cells(rows, [F.col("order"), F.col("size")])
             .join(cells, ["grp", "bucket", "part"])
             .join(plan_df, "grp")
             .withColumn("block", block.cast("long"))
             .withColumn("draws", draws))
    return unpacked(mixed, docs.columns, ["size", "source_size", "target", "draws"])


def take_mix(planned: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed rows themselves: each row as often as it is drawn, in its
    shard, in shuffled order, with the given columns."""
    drawn = planned.select(*columns, F.explode("draws").alias("draw"))
    return (drawn.repartition(F.col("draw.shard"), F.pmod(F.col("draw.position"), F.lit(64)))
            .sortWithinPartitions("draw.shard", "draw.position").select(*columns))
