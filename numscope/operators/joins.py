"""Joining large tables with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its rows take at most ``limit`` bytes as
    text.  Otherwise Spark chooses the join.  This reads all of ``df``."""
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def lookup(df: DataFrame, table: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """Left join with a much smaller ``table`` that has one row per ``key``.

    A key that very many rows of ``df`` share is spread over ``parts`` tasks:
    rows go to one of as many copies of the table.  Rows without a key match
    nothing and are spread alike."""
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int"))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, "_part"], "left").drop("_part")
