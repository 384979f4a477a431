"""A table with one row per key, kept up to date by merging new rows into it.

Rows are dealt into buckets by a hash of their key.  A merge reads and rewrites
only the buckets that its rows fall into, as new files in a folder of its own,
and then adds one small file to the table's manifest that says where each of
these buckets now is.  This file is the commit: a merge that stops before it
has changed nothing, and readers of older files are not disturbed.  One writer
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from numscope.sources.rates import latest_per_key
from numscope.sources.tables import read_if_exists

MANIFEST = "merge bigint, bucket int, buckets int, files string"


def _places(spark: SparkSession, folder: str) -> list:
    """Where each bucket is: at most one row per bucket."""
    manifest = read_if_exists(spark, f"{folder}/manifest")
    if manifest is None:
        return []
    return manifest.groupBy("bucket").agg(F.max_by(F.struct("merge", "buckets", "files"), "merge").alias("at")).select(
        "bucket", "at.*").collect()


def read_keyed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table as of its last merge; empty before the first."""
    paths = [f"{folder}/{p['files']}/bucket={p['bucket']}" for p in _places(spark, folder)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_latest(folder: str, rows: DataFrame, keys: Sequence[str], order: list[Column], buckets: int = 64) -> int:
    """Merge ``rows`` into the table: per key, the first row under ``order`` of
    the table's and the new ones stays.  So rows may come late, repeatedly and in
    any order.  Returns the number of buckets written.

    ``buckets`` is set by the first merge: choose it so that one holds about a
    gigabyte."""
    spark = rows.sparkSession
    places = {p["bucket"]: p for p in _places(spark, folder)}
    buckets = next((p["buckets"] for p in places.values()), buckets)
    new = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return 0
    old = [f"{folder}/{places[b]['files']}/bucket={b}" for b in touched if b in places]
    if old:
        new = new.unionByName(spark.read.schema(rows.schema).parquet(*old).withColumn(
            "bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")))
    merge = max((p["merge"] for p in places.values()), default=0) + 1
    files = f"merge-{merge}-{uuid.uuid4().hex}"
    latest_per_key(new.repartition("bucket"), ["bucket", *keys], order).write.partitionBy("bucket").parquet(
        f"{folder}/{files}")
    spark.createDataFrame([(merge, b, buckets, files) for b in touched], MANIFEST).coalesce(1).write.mode(
        "append").parquet(f"{folder}/manifest")
    return len(touched)
