"""Contiguous output shards of equal byte size, from global prefix sums.

The rows are put in an order by a hash of their content, so equal texts lie
side by side.  Totals per cell of that order (see ``totals``) give every
cell's distance from the start; the order is cut where the distance passes an
equal share of all bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numscope.llm.text import packed, unpacked
from numscope.llm.totals import cell_totals, within_cells


def assign_shards(docs: DataFrame, n_shards: int, size: Column, content: Column, row_id: Column, *,
                  slack: float = 0.05, buckets: int = 512, parts: int = 64) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each
    shard) to every row of ``docs``.

    ``size`` is a row's weight in bytes (null counts as 0) and ``content``
    what rows are grouped by; ``row_id`` orders rows of equal content.
    Such rows stay in one shard unless their bucket is larger than ``slack`` times a shard's target; then the cut
    goes through it.  Cuts fall between cells, so a shard misses its target by
    about half a cell at each end, or half a row where rows are larger.

    Null content is a value like any other.  An empty table gives an empty
    result.  Rows that repeat get slots of their own.  Columns named ``shard``
    or ``slot`` in the input are replaced.
    """
    key = F.xxhash64(content)
    rows = packed(docs, size=F.coalesce(size, F.lit(0)).cast("long"), key=key,
                  tie=F.xxhash64(F.lit(1), row_id))
    rows = (rows.withColumn("grp", F.lit(0))
            .withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
            .withColumn("part", F.pmod("tie", F.lit(parts)).cast("int")))
    share = F.col("group_size") / F.lit(n_shards)
    middle = F.when(F.col("bucket_size") <= share * slack,
                    F.col("bucket_before") + F.col("bucket_size") / 2
                    ).otherwise(F.col("size_before") + F.col("cell_size") / 2)
    shard = F.when(F.col("group_size") > 0, F.floor(middle / share)).otherwise(0)
    cells = (cell_totals(rows.select("grp", "bucket", "part", "size"))
             .withColumn("shard", F.least(shard, F.lit(n_shards - 1)).cast("int"))
             .withColumn("first", F.col("rows_before")
                         - F.min("rows_before").over(Window.partitionBy("shard")))
             .select("grp", "bucket", "part", "shard", "first"))
    placed = (within_cells(rows, [F.col("key"), F.col("tie")])
              .join(cells, ["grp", "bucket", "part"])
              .withColumn("slot", F.col("first") + F.col("rows_in_cell")))
    return unpacked(placed, docs.columns, ["shard", "slot"])
