"""Many models at once: one k-means or PCA fit per group.

Looping over groups on the Spark driver would run one job chain per group,
and shipping a group to one task fails when a single group holds a large
share of the rows.  Instead every step below is one distributed pass for
*all* groups together:

* k-means++ seeding by an exponential race: per group, the next centre is
  the row minimising -ln(u) / D(x)^2 (u a hashed uniform draw, D the
  distance to the chosen centres), which samples exactly with probability
  proportional to D^2.  That is a grouped min_by aggregate.
* Lloyd iterations: join each row with its group's centres (one row per
  group, broadcast when its measured size allows), pick the nearest centre,
  and average per group.  Partial aggregation before the shuffle makes a hot
  group as cheap as any other.
* The centres table is cut off from its lineage in each iteration: model-sized
  ones pass through the Spark driver, larger ones through the shared checkpoint
  folder.  Both survive executor loss.
* PCA: one grouped aggregate of means, standard deviations and pairwise
  covariances; each group's d x d matrix is decomposed by NumPy inside a
  grouped-map task (one row in, k rows out).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numscope.operators.decomposition import canonical_sign
from numscope.operators.features import group_scaler_stats, standardize_by_group
from numscope.operators.joins import BROADCAST_BYTES
from numscope.operators.silhouette import array_silhouette
from numscope.operators.sweep import Sweep, packed, total
from numscope.session import ensure_checkpoint_dir


def _uniform(keys: Sequence[str], seed: int, salt: int) -> F.Column:
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in keys]), F.lit(1 << 53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _centre(i: int, zs: Sequence[str]) -> list[str]:
    """Columns that hold centre ``i`` of a group, all null where it has none."""
    return [f"_c{i}_{t}" for t in range(len(zs))]


def _nearest(rows: DataFrame, centres: DataFrame, group: Sequence[str], zs: Sequence[str], k: int) -> DataFrame:
    """Append the centres of the row's group, the nearest one's number ``_i``
    (the lowest on a tie) and the squared distance ``_sq`` to it.  The terms are
    SQL text: built column by column, they took longer than running them."""
    away = {f"_d{i}": " + ".join(f"(`{z}` - {c}) * (`{z}` - {c})" for z, c in zip(zs, _centre(i, zs))) for i in range(k)}
    least = f"least({', '.join(away)})" if k > 1 else "_d0"
    number = ", ".join(f"CASE WHEN {d} = _sq THEN {i} END" for i, d in enumerate(away))
    return (rows.join(centres, list(group)).selectExpr("*", *[f"{v} AS {d}" for d, v in away.items()])
            .selectExpr("*", f"{least} AS _sq").selectExpr("*", f"coalesce({number}) AS _i").drop(*away))


def _settled(df: DataFrame, small: bool) -> DataFrame:
    """The table of centres cut off from how it was computed: as local rows if
    it was found small, which saves most of a step's jobs, else checkpointed."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema) if small else df.checkpoint()


def _seed_centres(data: DataFrame, group: Sequence[str], keys: Sequence[str], zs: Sequence[str], k: int,
                  seed: int, small: bool) -> DataFrame:
    """k-means++: one row per group with up to ``_k`` different points."""
    centres = None
    for i in range(k):
        race = _uniform(keys, seed, i)
        rows = data.where(F.col("_k") > i)
        if centres is not None:
            rows = _nearest(rows, F.broadcast(centres) if small else centres, group, zs, i).where("_sq > 0")
            race = -F.log(race) / F.col("_sq")
        drawn = rows.groupBy(*group).agg(F.min_by(F.struct(*zs), race).alias("p")).select(
            *group, *[F.col("p")[z].alias(c) for z, c in zip(zs, _centre(i, zs))])
        centres = _settled(drawn if centres is None else centres.join(drawn, list(group), "left"), small)
    return centres


def _move_centres(data: DataFrame, centres: DataFrame, group: Sequence[str], zs: Sequence[str], k: int) -> DataFrame:
    """Every centre at the mean of its rows, and ``moved``: the largest squared
    move in the group, infinite where a centre lost its last row."""
    means, moves = [], []
    for i in range(k):
        old = _centre(i, zs)
        means += [F.expr(f"avg(CASE WHEN _i = {i} THEN `{z}` END) AS new{c}") for z, c in zip(zs, old)]
        square = " + ".join(f"(new{c} - {c}) * (new{c} - {c})" for c in old)
        moves.append(f"CASE WHEN {old[0]} IS NOT NULL AND new{old[0]} IS NULL THEN double('infinity') ELSE {square} END")
    columns = [c for i in range(k) for c in _centre(i, zs)]
    moved = _nearest(data, centres, group, zs, k).groupBy(*group).agg(
        *means, *[F.expr(f"max({c}) AS {c}") for c in columns])
    largest = f"greatest({', '.join(moves)})" if k > 1 else moves[0]
    return moved.selectExpr(*[f"`{g}`" for g in group], *[f"new{c} AS {c}" for c in columns], f"{largest} AS moved")


def grouped_kmeans(df: DataFrame, group: Sequence[str], keys: Sequence[str], zs: Sequence[str],
                   k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
                   group_k: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit k-means separately within each group of ``df`` on the (already
    scaled) columns ``zs``.  ``keys`` identify rows (for the seeding draws).
    ``group_k`` names a column with each group's own number of clusters, up to
    ``k``; without it every group gets ``k``.

    Returns (labelled rows with ``cluster`` and ``distance``, centres as
    group..., cluster, center array).  Clusters are numbered per group by
    the lexicographic order of their centres; a group with fewer distinct
    points than k gets fewer clusters (all rows in cluster 0 when it has
    one)."""
    if k < 2:
        raise ValueError("k-means needs k >= 2")
    ensure_checkpoint_dir(df.sparkSession)
    group = list(group)
    data = df.select(*group, *keys, *[F.col(z).cast("double").alias(z) for z in zs],
                     (F.col(group_k) if group_k else F.lit(k)).alias("_k"))
    data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The centres keep their size, one row per group: measured once.
        small = data.select(*group).distinct().count() * (8 * k * len(zs) + 64) <= BROADCAST_BYTES
        centres = _seed_centres(data, group, keys, zs, k, seed, small)
        for _ in range(max_iter):
            step = _settled(_move_centres(data, F.broadcast(centres) if small else centres, group, zs, k), small)
            centres = step.drop("moved")
            if (step.agg(F.max("moved")).first()[0] or 0.0) <= tol * tol:
                break
    finally:
        data.unpersist()
    points = [F.when(F.col(_centre(i, zs)[0]).isNotNull(), F.array(*_centre(i, zs))) for i in range(k)]
    ordered = centres.select(*group, F.array_sort(F.array_compact(F.array(*points))).alias("points")).checkpoint()
    numbered = ordered.select(*group, *[F.get(F.get("points", F.lit(i)), F.lit(t)).alias(c)
                                        for i in range(k) for t, c in enumerate(_centre(i, zs))])
    labelled = _nearest(df, F.broadcast(numbered) if small else numbered, group, zs, k).select(
        *df.columns, F.col("_i").alias("cluster"), F.sqrt("_sq").alias("distance"))
    return labelled, ordered.select(*group, F.posexplode("points").alias("cluster", "center"))


def sweep_groups(df: DataFrame, group: str, keys: Sequence[str], features: Sequence[str], ks: Sequence[int],
                 seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """Fit k-means in each group with every number of clusters in ``ks`` and
    score the fits: ``group, k, n_clusters, cost, raw, scaled``, the last two
    being silhouettes.  The fits are those of :func:`grouped_kmeans`.  A fit
    starts from the first k of the same drawn points, so they are drawn once."""
    ensure_checkpoint_dir(df.sparkSession)
    sweep, most, zs = Sweep(tuple(ks), len(features)), max(ks), [f"z_{f}" for f in features]
    stats = group_scaler_stats(df, [group], features).checkpoint()
    scaled = standardize_by_group(df, [group], features, stats=stats).select(
        group, *keys, *[F.col(z).cast("double").alias(z) for z in zs], F.lit(most).alias("_k"))
    scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        small = stats.count() * (8 * sum(ks) * len(zs) + 64) <= BROADCAST_BYTES
        drawn = _seed_centres(scaled, [group], keys, zs, most, seed, small)
    finally:
        scaled.unpersist()
    points = [c for i in range(most) for c in _centre(i, zs)]
    means, stds = [f"m_{f}" for f in features], [f"s_{f}" for f in features]

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres = batch[points].to_numpy(float).reshape(len(batch), most, -1)
            yield batch[[group]].assign(model=[sweep.model(m, s, [c[:k] for k in ks]) for m, s, c in zip(
                batch[means].to_numpy(float), batch[stds].to_numpy(float), centres)])

    key = f"`{group}` {df.schema[group].dataType.simpleString()}, model binary"
    models = _settled(stats.join(drawn, group).select(group, *means, *stds, *points).mapInPandas(starts, key), small)
    blocks = packed(df, group, features).persist(StorageLevel.MEMORY_AND_DISK)
    largest = F.pandas_udf(lambda m: m.map(lambda b: np.frombuffer(b)[-1]), "double")
    try:
        for _ in range(max_iter):
            models = _settled(total(blocks, models, group, sweep.members, sweep.moved), small)
            if (models.agg(F.max(largest("model"))).first()[0] or 0.0) <= tol * tol:
                break
        return sweep.scores(blocks, models, group).checkpoint()
    finally:
        blocks.unpersist()


def grouped_moments(df: DataFrame, group: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per group: n, mean m<i>, sample std s<i>, sample covariance c<i>_<j>."""
    xs = [F.col(f).cast("double") for f in features]
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    aggs += [F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s{i}") for i, x in enumerate(xs)]
    aggs += [F.coalesce(F.covar_samp(xs[i], xs[j]), F.lit(0.0)).alias(f"c{i}_{j}")
             for i in range(d) for j in range(i + 1, d)]
    return df.groupBy(*group).agg(*aggs)


def grouped_pca(df: DataFrame, group: Sequence[str], features: Sequence[str], k: int = 2,
                min_rows: int = 2) -> DataFrame:
    """group..., component, ratio, loading_<feature>... for every group with
    at least ``min_rows`` rows: PCA of the group's standardised features."""
    d = len(features)
    group = list(group)
    mom = grouped_moments(df, group, features).filter(F.col("n") >= min_rows)

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            s = np.array([r[f"s{i}"] for i in range(d)], dtype=float)
            cov = np.diag(s ** 2)
            for i in range(d):
                for j in range(i + 1, d):
                    cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
            live = s > 0
            z = np.zeros((d, d))
            z[np.ix_(live, live)] = cov[np.ix_(live, live)] / np.outer(s[live], s[live])
            np.fill_diagonal(z, np.where(live, 1.0, 0.0))
            vals, vecs = np.linalg.eigh(z)
            order = np.argsort(-vals, kind="stable")
            vals = np.clip(vals[order], 0.0, None)
            total = vals.sum()
            for c in range(min(k, d)):
                v = canonical_sign(vecs[:, order[c]])
                row = {g: r[g] for g in group}
                row["component"] = c
                row["ratio"] = float(vals[c] / total) if total > 0 else None
                for i, f in enumerate(features):
                    row[f"loading_{f}"] = float(v[i])
                out.append(row)
        cols = group + ["component", "ratio"] + [f"loading_{f}" for f in features]
        return pd.DataFrame(out, columns=cols)

    key_fields = [fld for fld in mom.schema.fields if fld.name in group]
    schema = ", ".join([f"{fld.name} {fld.dataType.simpleString()}" for fld in key_fields]
                       + ["component int", "ratio double"] + [f"loading_{f} double" for f in features])
    return mom.groupBy(*group).applyInPandas(decompose, schema)


def grouped_silhouette(labelled: DataFrame, group: Sequence[str], xs: Sequence[str],
                       cluster_col: str = "cluster") -> DataFrame:
    """Mean squared-Euclidean silhouette within each group: group...,
    n_clusters, silhouette (null for a group with one cluster).

    Per (group, cluster) statistics are gathered into one array per group
    and joined back, so each row scores against its own group's clusters
    with array functions; no pairs of rows are formed."""
    group = list(group)
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs)]
    aggs += [F.var_pop(x).alias(f"_v{i}") for i, x in enumerate(xs)]
    per = labelled.groupBy(*group, cluster_col).agg(*aggs)
    vsum = None
    for i in range(d):
        vsum = F.col(f"_v{i}") if vsum is None else vsum + F.col(f"_v{i}")
    stats = (per.select(*group, F.struct(F.col(cluster_col).alias("cl"), F.col("n").alias("n"),
                                         F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("m"),
                                         vsum.alias("v")).alias("st"))
             .groupBy(*group).agg(F.collect_list("st").alias("_stats"), F.count(F.lit(1)).alias("n_clusters")))
    rows = labelled.select(*group, *xs, F.col(cluster_col).alias("_own"))
    scored = array_silhouette(rows.join(stats, group), xs, "_own", F.col("_stats"), F.col("n_clusters"))
    return scored.groupBy(*group).agg(
        F.first("n_clusters").cast("int").alias("n_clusters"), F.avg("s").alias("silhouette"))
