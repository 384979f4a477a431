"""Column expressions on text that several operators share."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"[^\x20\x09-\x0D]+"  # words are separated by ASCII white space only
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed(df: DataFrame, **inputs: Column) -> DataFrame:
    """The whole row as one column ``row`` beside the named inputs, so that no
    column of the caller's table can clash with an operator's own."""
    return df.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in inputs.items()])


def unpacked(df: DataFrame, columns: list[str], results: list[str]) -> DataFrame:
    """The caller's columns again, followed by the results.  A result replaces
    a column of the same name (compared without case, as Spark does)."""
    taken = {r.lower() for r in results}
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *results)


@F.pandas_udf(T.BinaryType())
def zipped(texts: pd.Series) -> pd.Series:
    """Texts in half the space, for shuffles that carry all of a corpus."""
    zip_ = zstandard.ZstdCompressor().compress
    return texts.map(lambda t: zip_(t.encode("utf-8", "surrogatepass")), na_action="ignore")


def unzipped(data: pd.Series) -> pd.Series:
    """The texts again, inside another function on pandas data."""
    unzip = zstandard.ZstdDecompressor().decompress
    return data.map(lambda b: unzip(b).decode("utf-8", "surrogatepass"), na_action="ignore")
