"""Parsing uploaded CSV files stored one physical line per row.

Files have the shape ``label,Murder,Assault,UrbanPop,Rape``; columns bind
by position, never by header name.  Parsing is a set of column expressions
(no Python per line): strip one trailing CR (and a byte-order mark on line
1), split on commas outside double quotes, unquote fields (a doubled quote
becomes one), then type the four numbers.  Each header is joined back to
its file's lines (one row per file; adaptive execution broadcasts it when
the measured size allows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split on a comma only when an even number of quotes follows it.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Cell texts (lower-cased, trimmed) that mean "missing".
NULL_MARKERS = ("", "na", "n/a", "nan")
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE = r"^[+-]?[0-9]+$"
# A value the CSV type inference accepts as a number.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"
COLUMNS = ("label", "murder", "assault", "urban_pop", "rape")
FEATURE_TYPES = (("murder", "decimal"), ("assault", "whole"), ("urban_pop", "whole"), ("rape", "decimal"))


def _unquote_all(fields: str) -> Column:
    return F.expr(
        f"transform({fields}, f -> CASE WHEN length(f) >= 2 AND startswith(f, '\"') AND endswith(f, '\"') "
        f"THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean`` (CR and, on line 1, BOM removed) and ``fields``."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    out = lines.withColumn("clean", text)
    out = out.withColumn("_raw_fields", F.split(F.col("clean"), SPLIT_OUTSIDE_QUOTES, -1))
    return out.withColumn("fields", _unquote_all("_raw_fields")).drop("_raw_fields")


def with_header(clean: DataFrame) -> DataFrame:
    headers = clean.filter(F.col("line_no") == 1).select("file_id", F.col("clean").alias("header"))
    return clean.filter(F.col("line_no") > 1).join(headers, "file_id", "left")


def _token(i: int) -> Column:
    return F.trim(F.col("fields")[i])


def _is_null_marker(t: Column) -> Column:
    return F.lower(t).isin(*NULL_MARKERS)


def _parse(t: Column, kind: str) -> Column:
    if kind == "decimal":
        return F.when(t.rlike(DECIMAL), t.try_cast("double"))
    return F.when(t.rlike(WHOLE), t.try_cast("int"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with ``reason`` (null for a good line:
    'empty', 'header', 'field_count', 'not_numeric') and the typed columns."""
    df = with_header(clean_lines(lines))
    n_fields = F.size("fields")
    typed, bad = {}, None
    for i, (name, kind) in enumerate(FEATURE_TYPES, start=1):
        t = _token(i)
        value = _parse(t, kind)
        typed[name] = F.when(~_is_null_marker(t), value)
        miss = (~_is_null_marker(t)) & value.isNull()
        bad = miss if bad is None else (bad | miss)
    reason = (F.when(F.trim("clean") == "", F.lit("empty"))
              .when(F.lower(F.trim("clean")) == F.lower(F.trim(F.col("header"))), F.lit("header"))
              .when(n_fields != 5, F.lit("field_count"))
              .when(bad, F.lit("not_numeric")))
    out = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.select(
        "file_id", "line_no", "line", "reason",
        F.when(ok, F.col("fields")[0]).alias("label"),
        *[F.when(ok, typed[name]).alias(name) for name, _ in FEATURE_TYPES],
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Good data lines as typed rows: file_id, line_no, label, murder,
    assault, urban_pop, rape (nulls kept, repeated lines kept)."""
    return (classify_lines(lines).filter(F.col("reason").isNull())
            .select("file_id", "line_no", "label", "murder", "assault", "urban_pop", "rape"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")


def scan_types(lines: DataFrame, width: int = 5) -> DataFrame:
    """Per file and column position: the header name and the type CSV
    inference gives over the file's data lines ('int', 'bigint', 'double'
    or 'string'), ignoring empty cells."""
    df = clean_lines(lines)
    heads = df.filter(F.col("line_no") == 1).select("file_id", F.col("fields").alias("hfields"), F.col("clean").alias("header"))
    names = heads.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"),
                 F.when(F.coalesce(F.try_element_at("hfields", F.lit(i + 1)), F.lit("")) == "", F.lit(f"_c{i}"))
                 .otherwise(F.try_element_at("hfields", F.lit(i + 1))).alias("name"))
        for i in range(width)])))
    body = (df.filter(F.col("line_no") > 1).join(heads.select("file_id", "header"), "file_id", "left")
            .filter((F.size("fields") == width)
                    & (F.lower(F.trim("clean")) != F.coalesce(F.lower(F.trim("header")), F.lit("\u0000")))))
    cells = body.select("file_id", F.posexplode("fields").alias("position", "v")).filter(F.col("v") != "")
    v = F.col("v")
    whole = v.rlike(WHOLE)
    as_long = v.try_cast("bigint")
    kinds = cells.groupBy("file_id", "position").agg(
        F.bool_and(whole & F.coalesce(as_long.between(-(1 << 31), (1 << 31) - 1), F.lit(False))).alias("all_int"),
        F.bool_and(whole).alias("all_long"),
        F.bool_and(v.rlike(NUMBER)).alias("all_num"))
    t = (F.when(F.col("all_int"), F.lit("int")).when(F.col("all_long"), F.lit("bigint"))
         .when(F.col("all_num"), F.lit("double")).otherwise(F.lit("string")))
    return (names.join(kinds, ["file_id", "position"], "left")
            .select("file_id", F.col("position").cast("int"), "name",
                    F.coalesce(t, F.lit("string")).alias("inferred_type")))
