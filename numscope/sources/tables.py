"""Reading the input tables by name from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas, used where a reader must not infer (streams, empty inputs).
DISTRICT_RATES_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("district_id", T.LongType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("murder", T.DoubleType()),
    T.StructField("assault", T.IntegerType()),
    T.StructField("urban_pop", T.IntegerType()),
    T.StructField("rape", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RATE_STREAM_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("district_id", T.LongType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("murder", T.DoubleType()),
    T.StructField("assault", T.IntegerType()),
    T.StructField("urban_pop", T.IntegerType()),
    T.StructField("rape", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
])

SCHEMAS = {
    "district_rates": DISTRICT_RATES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "rate_stream": RATE_STREAM_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table.  Columns are pruned and filters pushed down by Catalyst
    from whatever the caller selects later."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A written table, or None if nothing was written there yet.  Any other
    failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a freshly scanned table enough partitions for every core.

    Call only right after a scan (it inspects the scan's partition count,
    which costs no job).  Large inputs already have many splits, so this is a
    no-op at scale; a small file with one row group is otherwise read and
    iterated over by a single task."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
