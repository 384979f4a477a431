"""Mean squared-Euclidean silhouette without pairwise distances.

For a row x and cluster c with n_c members, mean m_c and summed population
variance v_c, the mean squared distance from x to the members of c is
D(x, c) = |x - m_c|^2 + v_c.  Then a = D(x, own) * n / (n - 1) (x's distance
to itself is 0), b = min over other clusters of D(x, c), and
s = (b - a) / max(a, b); s = 0 for a singleton and when a = b = 0.

This needs one grouped aggregation (k rows of statistics) and one scoring
pass: O(n * k * d) work, no self-join, no pairs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numscope.functions.vectors import sq_distance


@dataclass(frozen=True)
class ClusterStats:
    cluster: object
    n: int
    mean: tuple[float, ...]
    var_sum: float


def _exact(x: str, statistic: Column, if_constant: Column) -> Column:
    """A statistic of a feature that rounding must not touch where all its
    values in a cluster are equal: distances there are exactly 0."""
    return F.when(F.min(x) == F.max(x), if_constant.cast("double")).otherwise(statistic)


def cluster_stats(df: DataFrame, xs: Sequence[str], cluster_col: str) -> list[ClusterStats]:
    """Statistics per cluster (model-sized: one row per cluster)."""
    if len(xs) > 8:
        return _cluster_stats_vector(df, xs, cluster_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, x in enumerate(xs):
        aggs += [_exact(x, F.avg(x), F.min(x)).alias(f"m{i}"), _exact(x, F.var_pop(x), F.lit(0.0)).alias(f"v{i}")]
    rows = (df.filter(F.col(cluster_col).isNotNull()).groupBy(cluster_col).agg(*aggs).collect())
    out = []
    for r in rows:
        out.append(ClusterStats(r[cluster_col], int(r["n"]),
                                tuple(float(r[f"m{i}"]) for i in range(len(xs))),
                                float(sum(r[f"v{i}"] for i in range(len(xs))))))
    return out


def _cluster_stats_vector(df: DataFrame, xs: Sequence[str], cluster_col: str) -> list[ClusterStats]:
    """Wide inputs: MLlib's vector summarizer as the grouped aggregate."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Summarizer

    vec = VectorAssembler(inputCols=list(xs), outputCol="_v", handleInvalid="error").transform(
        df.filter(F.col(cluster_col).isNotNull()).select(cluster_col, *[F.col(x).cast("double").alias(x) for x in xs]))
    summ = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("_v")).alias("s")
    rows = vec.groupBy(cluster_col).agg(summ).collect()
    out = []
    for r in rows:
        n = int(r["s"]["count"])
        low, mean, variance = (r["s"][k].toArray() for k in ("min", "mean", "variance"))
        constant = low == r["s"]["max"].toArray()
        var_sum = float(variance[~constant].sum()) * (n - 1) / n if n > 1 else 0.0
        mean[constant] = low[constant]
        out.append(ClusterStats(r[cluster_col], n, tuple(float(v) for v in mean), var_sum))
    return out


def _stage_silhouette(df: DataFrame, xs: Sequence[str], cluster_col: str,
                      stats: Sequence[ClusterStats], prefix: str = "") -> DataFrame:
    """Append a, b and s in three projections: the per-cluster distances,
    then a and b, then s.  Each stage refers to the previous one's columns,
    so the optimizer keeps every distance computed once per row instead of
    copying the expression trees into each use."""
    xcols = [F.col(x) for x in xs]
    own = F.col(cluster_col)
    dist = {f"_{prefix}d{i}": sq_distance(xcols, st.mean) + F.lit(st.var_sum) for i, st in enumerate(stats)}
    out = df.withColumns(dist)
    a = n_own = None
    b_terms = []
    for i, st in enumerate(stats):
        d = F.col(f"_{prefix}d{i}")
        hit = own == F.lit(st.cluster)
        a_c = d * F.lit(st.n / (st.n - 1)) if st.n > 1 else F.lit(0.0)
        a = F.when(hit, a_c) if a is None else a.when(hit, a_c)
        n_own = F.when(hit, F.lit(st.n)) if n_own is None else n_own.when(hit, F.lit(st.n))
        b_terms.append(F.when(~hit, d))
    b = F.least(*b_terms) if len(b_terms) > 1 else b_terms[0]
    ca, cb, cn = f"{prefix}a", f"{prefix}b", f"_{prefix}n_own"
    out = out.withColumns({ca: a, cb: b, cn: n_own}).drop(*dist)
    top = F.greatest(F.col(ca), F.col(cb))
    s = (F.when(F.col(cn) <= 1, F.lit(0.0)).when(top == 0, F.lit(0.0))
         .otherwise((F.col(cb) - F.col(ca)) / top))
    return out.withColumn(f"{prefix}s", s).drop(cn)


# Beyond this many clusters x dimensions the per-row distances are evaluated
# with array functions over a literal statistics array instead of unrolled
# arithmetic, whose generated code would outgrow the JVM's method limit.
UNROLL_MAX_TERMS = 256


def stats_array(stats: Sequence[ClusterStats], cluster_type: str) -> Column:
    """The cluster statistics as one literal array<struct<cl, n, m, v>>.  A
    single text that Spark parses while planning stays cheap for any number
    of clusters, unlike one expression per value."""
    rows = [{"cl": st.cluster, "n": st.n, "m": [float(v) for v in st.mean], "v": float(st.var_sum)} for st in stats]
    return F.from_json(F.lit(json.dumps(rows, default=str)),
                       f"array<struct<cl:{cluster_type},n:bigint,m:array<double>,v:double>>")


def array_silhouette(df: DataFrame, xs: Sequence[str], cluster_col: str, stats_col: Column,
                     n_clusters: Column | None = None, prefix: str = "") -> DataFrame:
    """a, b, s with array functions, against a column holding the cluster
    statistics (a literal, or one joined in per group)."""
    x, st = f"_{prefix}x", f"_{prefix}stats"
    ca, cb, cn = f"{prefix}a", f"{prefix}b", f"_{prefix}n_own"
    out = df.withColumn(x, F.array(*[F.col(c).cast("double") for c in xs])).withColumn(st, stats_col)
    dist = f"(aggregate(zip_with({x}, s.m, (p, q) -> (p - q) * (p - q)), 0D, (t, u) -> t + u) + s.v)"
    own = f"`{cluster_col}`"
    out = (out.withColumn(ca, F.expr(f"aggregate(filter({st}, s -> s.cl = {own}), 0D, "
                                     f"(acc, s) -> CASE WHEN s.n > 1 THEN {dist} * s.n / (s.n - 1) ELSE 0D END)"))
           .withColumn(cb, F.expr(f"array_min(transform(filter({st}, s -> s.cl != {own}), s -> {dist}))"))
           .withColumn(cn, F.expr(f"filter({st}, s -> s.cl = {own})[0].n")))
    top = F.greatest(ca, cb)
    s = F.when(F.col(cn) <= 1, F.lit(0.0)).when(top == 0, F.lit(0.0)).otherwise((F.col(cb) - F.col(ca)) / top)
    if n_clusters is not None:
        s = F.when(n_clusters < 2, F.lit(None).cast("double")).otherwise(s)
    return out.withColumn(f"{prefix}s", s).drop(x, st, cn)


def score_rows(df: DataFrame, xs: Sequence[str], cluster_col: str, stats: Sequence[ClusterStats],
               prefix: str = "") -> DataFrame:
    """Append <prefix>a, <prefix>b and <prefix>s against fixed statistics."""
    if len(stats) * len(xs) > UNROLL_MAX_TERMS:
        return array_silhouette(df, xs, cluster_col,
                                stats_array(stats, df.schema[cluster_col].dataType.simpleString()), prefix=prefix)
    return _stage_silhouette(df, xs, cluster_col, stats, prefix)


def with_silhouette(df: DataFrame, xs: Sequence[str], cluster_col: str,
                    stats: Sequence[ClusterStats] | None = None) -> DataFrame:
    """Append a, b and s to every row."""
    stats = stats if stats is not None else cluster_stats(df, xs, cluster_col)
    if len(stats) < 2:
        raise ValueError("silhouette needs at least two clusters")
    return score_rows(df, xs, cluster_col, stats)


@dataclass(frozen=True)
class SilhouetteScore:
    silhouette: float | None
    n_rows: int
    n_clusters: int


def silhouette_score(df: DataFrame, xs: Sequence[str], cluster_col: str,
                     allow_single: bool = False) -> SilhouetteScore:
    """Mean silhouette over all rows; fewer than two clusters is an error
    (or a null score when ``allow_single``)."""
    stats = cluster_stats(df, xs, cluster_col)
    n = sum(st.n for st in stats)
    if len(stats) < 2:
        if allow_single:
            return SilhouetteScore(None, n, len(stats))
        raise ValueError("silhouette needs at least two clusters")
    scored = score_rows(df.filter(F.col(cluster_col).isNotNull()), xs, cluster_col, stats)
    value = scored.agg(F.avg("s")).first()[0]
    return SilhouetteScore(float(value), n, len(stats))


def cluster_stats_multi(df: DataFrame, spaces: dict[str, Sequence[str]], cluster_col: str) -> dict[str, list[ClusterStats]]:
    """Statistics of several feature spaces of one labelling; narrow spaces
    share a single grouped aggregate."""
    total = sum(len(xs) for xs in spaces.values())
    if total > 16:
        return {name: cluster_stats(df, xs, cluster_col) for name, xs in spaces.items()}
    cols = [x for xs in spaces.values() for x in xs]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, x in enumerate(cols):
        aggs += [_exact(x, F.avg(x), F.min(x)).alias(f"m{i}"), _exact(x, F.var_pop(x), F.lit(0.0)).alias(f"v{i}")]
    rows = (df.filter(F.col(cluster_col).isNotNull()).groupBy(cluster_col).agg(*aggs).collect())
    out, start = {}, 0
    for name, xs in spaces.items():
        idx = range(start, start + len(xs))
        out[name] = [ClusterStats(r[cluster_col], int(r["n"]), tuple(float(r[f"m{i}"]) for i in idx),
                                  float(sum(r[f"v{i}"] for i in idx))) for r in rows]
        start += len(xs)
    return out


def silhouette_scores(df: DataFrame, spaces: dict[str, Sequence[str]], cluster_col: str,
                      allow_single: bool = False) -> dict[str, SilhouetteScore]:
    """Mean silhouette of one labelling in several feature spaces: one
    statistics aggregate and one scoring pass for all of them."""
    labelled = df.filter(F.col(cluster_col).isNotNull())
    stats = cluster_stats_multi(labelled, spaces, cluster_col)
    any_stats = next(iter(stats.values()))
    n = sum(st.n for st in any_stats)
    if len(any_stats) < 2:
        if allow_single:
            return {name: SilhouetteScore(None, n, len(any_stats)) for name in spaces}
        raise ValueError("silhouette needs at least two clusters")
    scored = labelled
    for i, (name, xs) in enumerate(spaces.items()):
        scored = score_rows(scored, xs, cluster_col, stats[name], prefix=f"sp{i}_")
    r = scored.agg(*[F.avg(f"sp{i}_s").alias(f"s{i}") for i in range(len(spaces))]).first()
    return {name: SilhouetteScore(float(r[f"s{i}"]), n, len(any_stats)) for i, name in enumerate(spaces)}
