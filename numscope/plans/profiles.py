"""Clustering and PCA of other numeric tables: customer spending profiles
(from orders), order lines, embedding vectors and district indicator
profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numscope.operators.clustering import cluster_summary, fit_kmeans
from numscope.operators.decomposition import fit_pca
from numscope.operators.features import array_to_columns, fit_scaler
from numscope.operators.silhouette import silhouette_scores
from numscope.sources.tables import read_table, spread

PROFILE = ["n_orders", "total_spend", "avg_price", "max_price"]
LINE = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
INDICATORS = 20


def customer_profiles(orders: DataFrame) -> DataFrame:
    """Per customer: order count, total, mean and largest order price."""
    o = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    return o.groupBy(F.col("o_custkey").alias("id")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("o_totalprice").alias("total_spend"),
        F.avg("o_totalprice").alias("avg_price"), F.max("o_totalprice").alias("max_price"))


def customer_spend_segments(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Segment customers with standardised k-means; size and mean spend and
    order count of each segment."""
    prof = customer_profiles(read_table(spark, data_dir, "orders"))
    prof.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_kmeans(prof, PROFILE, k=k, seed=1)
        out = (fit.assign(prof, z_prefix=None).groupBy("cluster")
               .agg(F.count(F.lit(1)).alias("size"), F.avg("total_spend").alias("mean_total_spend"),
                    F.avg("n_orders").alias("mean_n_orders")))
        rows = out.collect()
    finally:
        prof.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "cluster int, size bigint, mean_total_spend double, mean_n_orders double")


def customer_profile_pca(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    fit = fit_pca(customer_profiles(read_table(spark, data_dir, "orders")), PROFILE, k)
    rows = [(i, fit.ratios[i], *[float(v) for v in comp]) for i, comp in enumerate(fit.components)]
    return spark.createDataFrame(rows, "component int, ratio double, " + ", ".join(f"loading_{f} double" for f in PROFILE))


def _lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    li = spread(read_table(spark, data_dir, "lineitem").select(*LINE))
    ok = None
    for f in LINE:
        t = F.col(f).isNotNull() & ~F.isnan(f)
        ok = t if ok is None else ok & t
    return li.filter(ok)


def lineitem_segments(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Cluster every usable order line (repeats count) by its four amounts."""
    li = _lineitems(spark, data_dir)
    li.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_kmeans(li, LINE, k=k, seed=1)
        names = ["mean_quantity", "mean_extendedprice", "mean_discount", "mean_tax"]
        rows = (fit.assign(li, z_prefix=None).groupBy("cluster")
                .agg(F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(n) for f, n in zip(LINE, names)]).collect())
    finally:
        li.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "cluster int, size bigint, " + ", ".join(f"{n} double" for n in names))


# ---- embeddings ---------------------------------------------------------------

def embedding_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled, complete embeddings of the most common length d (ties: the
    larger d), expanded into columns e0..e<d-1> as doubles."""
    e = read_table(spark, data_dir, "embeddings")
    clean = e.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                     & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)))
    top = (clean.groupBy(F.size("embedding").alias("d")).count()
           .orderBy(F.col("count").desc(), F.col("d").desc()).first())
    if top is None:
        raise ValueError("no usable embeddings")
    d = int(top["d"])
    cols = [f"e{i}" for i in range(d)]
    rows = clean.filter(F.size("embedding") == d).select(
        "vec_id", "label", *[F.col("embedding")[i].cast("double").alias(c) for i, c in enumerate(cols)])
    return rows, cols


def embedding_kmeans(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    rows, cols = embedding_rows(spark, data_dir)
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_kmeans(rows, cols, k=k, seed=1)
    finally:
        rows.unpersist()
    return fit.assign(rows.select("vec_id", *cols), z_prefix=None).select("vec_id", "cluster")


def embedding_pca_variance(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rows, cols = embedding_rows(spark, data_dir)
    fit = fit_pca(rows, cols, k)
    return spark.createDataFrame([(i, fit.ratios[i]) for i in range(k)], "component int, ratio double")


def embedding_label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, cols = embedding_rows(spark, data_dir)
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sc = fit_scaler(rows, cols)
        lab = rows.select("label", *cols, *sc.z_columns())
        res = silhouette_scores(lab, {"raw": cols, "scaled": [f"z_{c}" for c in cols]}, "label")
        out = [(space, r.n_clusters, r.silhouette) for space, r in res.items()]
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "space string, n_clusters int, silhouette double")


# ---- district indicator profiles ------------------------------------------------

def expand_profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "district_profiles")
    n_values = F.coalesce(F.size(F.filter("indicators", lambda x: x.isNotNull())), F.lit(0))
    n_values = F.when(F.col("indicators").isNull(), F.lit(0)).otherwise(n_values)
    return p.select("district_id", "year", *array_to_columns("indicators", INDICATORS, "ind_"),
                    n_values.cast("int").alias("n_values"), (n_values == INDICATORS).alias("complete"))


def complete_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    e = expand_profile_vectors(spark, data_dir).filter("complete")
    return e, [f"ind_{i}" for i in range(INDICATORS)]


def profile_vectors_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    rows, cols = complete_profiles(spark, data_dir)
    rows = spread(rows.select(*cols))
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_kmeans(rows, cols, k=k, seed=1)
        zs = [f"z_{c}" for c in cols]
        out = cluster_summary(fit.assign(rows), zs).select(F.col("cluster").cast("int"), "size", "cost").collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame([tuple(r) for r in out], "cluster int, size bigint, cost double")


def profile_vectors_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rows, cols = complete_profiles(spark, data_dir)
    fit = fit_pca(rows, cols, k)
    out = [(i, j, float(comp[j]), fit.ratios[i]) for i, comp in enumerate(fit.components) for j in range(len(cols))]
    return spark.createDataFrame(out, "component int, position int, loading double, ratio double")
