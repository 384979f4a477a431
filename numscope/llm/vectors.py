"""Embedding vectors as whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a missing id where ids are compared: such rows come last in ties.
NO_ID = (1 << 63) - 1


def quantised(vector: Column, steps: int) -> Column:
    """``floor(steps * v)`` of every entry; null for vectors that are null,
    empty or hold a null, NaN or infinite entry."""
    entry = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(entry, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(entry, lambda v: F.floor(v * steps).cast("long")))


def common_length(vectors: DataFrame) -> int:
    """The commonest length of the vectors ``x`` (on a tie the larger); 0 for
    an empty table."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
