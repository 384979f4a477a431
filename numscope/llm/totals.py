"""Running totals over a whole table without sorting it in one task.

Rows are dealt into cells by hashes.  One row per cell is enough to know what
comes before the cell; inside a cell a window adds the rest.  A cell is a
(group, bucket, part): the number of buckets and parts is fixed, so the table
of cells stays small however many rows there are, and a bucket that holds a
third of all rows is still spread over its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cell_totals(rows: DataFrame) -> DataFrame:
    """One row per (grp, bucket, part) of ``rows`` with its total ``size`` and
    row count, what lies before it in its group, and the totals of its bucket
    and its group."""
    cells = rows.groupBy("grp", "bucket", "part").agg(
        F.sum("size").alias("cell_size"), F.count("*").alias("cell_rows"))
    group = Window.partitionBy("grp")
    bucket = Window.partitionBy("grp", "bucket")
    ordered = group.orderBy("bucket", "part").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(ordered), F.lit(0))

    return (cells
            .withColumn("size_before", before("cell_size"))
            .withColumn("rows_before", before("cell_rows"))
            .withColumn("group_size", F.sum("cell_size").over(group))
            .withColumn("bucket_size", F.sum("cell_size").over(bucket))
            .withColumn("bucket_before", F.min("size_before").over(bucket)))


def within_cells(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with the total size (``size_in_cell``) and the number
    (``rows_in_cell``) of the rows before each one in its cell."""
    earlier = (Window.partitionBy("grp", "bucket", "part").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("size_in_cell", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .withColumn("rows_in_cell", F.count(F.lit(1)).over(earlier)))
