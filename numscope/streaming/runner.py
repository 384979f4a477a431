"""Running micro-batch jobs with exactly-once table output.

Every job below hands each micro-batch to a handler through foreachBatch.
A handler writes only to ``<table>/batch_id=<n>`` folders, overwriting them:
Structured Streaming replays a failed batch with the same data and id, so a
replay replaces its own output instead of adding to it.  Stream progress and
operator state live in the checkpoint folder; rerunning a job on the same
folder resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from numscope.sources.tables import read_if_exists


def read_stream(spark: SparkSession, schema: StructType, data_dir: str | None = None,
                table: str | None = None, path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files (``path``), or over one
    table file ``<data_dir>/<table>.parquet``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path is not None:
        return reader.option("recursiveFileLookup", "true").parquet(path)
    base = data_dir.rstrip("/")
    return reader.option("basePath", base).parquet(f"{base}/{table}.parquet*")


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All batches written so far (empty with ``schema`` when none)."""
    written = read_if_exists(spark, table_path)
    return spark.createDataFrame([], schema) if written is None else written.drop("batch_id")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def first_arrivals(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Per ``key``, the row with the smallest ``order`` seen so far, plus
    ``first_seen`` (trigger time of the batch that first saw the key) and
    ``batch_ts`` (this batch's trigger time).  Run in update mode: a key is
    new in a batch exactly when first_seen == batch_ts, so redeliveries in
    later batches - however late - are recognised, and duplicates inside one
    batch resolve to the earliest row.  The state is a JVM state store
    keyed by ``key``; nothing runs in Python per row."""
    cols = [c for c in stream.columns if c != key]
    return (stream.withColumn("_seen", F.current_timestamp()).groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"), F.min("_seen").alias("first_seen"))
            .select(key, "_r.*", "first_seen", F.current_timestamp().alias("batch_ts")))


def only_new(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("first_seen") == F.col("batch_ts")).drop("first_seen", "batch_ts")
