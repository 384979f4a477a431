"""Shared steps of the jobs: loading the fitting table, writing tables and
recording fitting runs."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.sources.rates import current_valid_rates
from numscope.sources.tables import read_table

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_rates")


def current_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitting table C: latest report per district and year, valid only."""
    return current_valid_rates(rates(spark, data_dir))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_id() -> int:
    """A fresh positive 63-bit identifier."""
    return uuid.uuid4().int >> 65


def vector_text(values: Iterable[float]) -> str:
    """A vector as a logged parameter: '[a, b, c, d]'."""
    return "[" + ", ".join(repr(float(v)) for v in values) + "]"


def kmeans_run_entries(k: int, silhouette: float, centers: Sequence[Sequence[float]]) -> list[tuple[str, str, str]]:
    """The record of a clustering fit: k, raw-space silhouette, each centre."""
    out = [("param", "k_clusters", str(int(k))), ("metric", "silhouette_score", repr(float(silhouette)))]
    out += [("param", f"cluster_{i}", vector_text(c)) for i, c in enumerate(centers)]
    return out


def pca_run_entries(k: int, ratios: Sequence[float | None]) -> list[tuple[str, str, str]]:
    out = [("param", "pcas", repr(float(k)))]
    out += [("metric", f"pca_expl_var_{i}", "nan" if r is None else repr(float(r))) for i, r in enumerate(ratios[:k])]
    return out


def append_run(spark: SparkSession, log_path: str, entries: Sequence[tuple[str, str, str]],
               status: str = "FINISHED", tags: dict[str, str] | None = None,
               run_id: int | None = None) -> int:
    """Append one run's entries to a run-log table (Parquet, append-only).

    The entries of a run are few (model-sized), so they are built on the
    Spark driver.  A failed run keeps only its parameters and tags."""
    run_id = run_id if run_id is not None else new_id()
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for kind, key, value in entries:
        if status != "FINISHED" and kind == "metric":
            continue
        rows.append((run_id, kind, key, value, 0, now))
    for key, value in (tags or {}).items():
        rows.append((run_id, "tag", key, value, 0, now))
    rows.append((run_id, "tag", "status", status, 0, now))
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(log_path)
    return run_id


def group_runs(fits: DataFrame, centres: DataFrame, group: str, job: str, k: F.Column) -> DataFrame:
    """Run-log rows for one clustering fit per ``group``, built inside Spark.
    ``fits`` has a group's silhouette, ``centres`` its cluster numbers and
    centres.  A run's id is a hash of job and group: no global numbering."""
    run_id = F.abs(F.xxhash64(F.lit(job), F.col(group)))
    vec = F.concat(F.lit("["), F.array_join(F.transform("center", lambda x: x.cast("string")), ", "), F.lit("]"))

    def entry(kind: str, key: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(key).alias("key"), value.cast("string").alias("value"))

    base = fits.select(run_id.alias("run_id"), F.inline(F.array(
        entry("param", "k_clusters", k),
        entry("metric", "silhouette_score", F.coalesce(F.col("silhouette").cast("string"), F.lit("nan"))),
        entry("tag", "dataset", F.col(group)),
        entry("tag", "algorithm", F.lit("kmeans")),
        entry("tag", "status", F.lit("FINISHED")))))
    positions = centres.select(run_id.alias("run_id"), F.lit("param").alias("kind"),
                               F.concat(F.lit("cluster_"), F.col("cluster").cast("string")).alias("key"),
                               vec.alias("value"))
    return base.unionByName(positions).select(
        "run_id", "kind", "key", "value", F.lit(0).cast("bigint").alias("step"),
        F.current_timestamp().alias("logged_at"))


def entries_frame(spark: SparkSession, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(entries), "kind string, key string, value string")


def hash_fraction(cols: Sequence[str], seed: int) -> F.Column:
    """A uniform number in [0, 1) from a hash of key columns: a repeatable
    random draw per key, which Catalyst can push below shuffles on those keys."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 53))
    return h.cast("double") / F.lit(float(1 << 53))
