"""Reading a headed CSV file with inferred or declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Header names and, unless a schema is given, inferred types.

    A blank header cell becomes ``_c0`` (``_c<i>`` by position).  Inference
    costs an extra pass over the file; pass ``schema`` for large inputs."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
