"""Cleaning the delivered rate records.

Delivered records hold exact resends (same record_id), revisions (same
district and year under a new record_id), late arrivals, nulls, NaN and
sentinel values.  The *current valid rates* used by every fit are: per
(district_id, year) the latest report (reported_at, then record_id), kept only
if its four features pass the validity rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numscope.functions.validity import RATE_FEATURES, invalid_reason, valid_features

RATE_COLUMNS = (
    "record_id", "state_code", "district_id", "district_name", "year",
    "murder", "assault", "urban_pop", "rape", "reported_at", "source",
)


def latest_report() -> list[Column]:
    """The order in which the report that counts comes first."""
    return [F.col("reported_at").desc(), F.col("record_id").desc()]


def distinct_records(rates: DataFrame) -> DataFrame:
    """One row per record_id.  Resends are exact copies, so a hash aggregate on
    all columns (partial aggregation before the shuffle) removes them."""
    return rates.select(*RATE_COLUMNS).distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns).

    The row_number = 1 filter plans as a partial group limit before the
    shuffle and a final one after it, so each map task ships at most one row
    per key: a hot key cannot flood one reducer."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_rates(rates: DataFrame) -> DataFrame:
    """Per (district_id, year) the latest report, valid or not."""
    return latest_per_key(rates, ["district_id", "year"], latest_report())


def superseded_at(*keys: str) -> Column:
    """When the next report of the same keys arrived, null for the last one.  A
    report was the current one from ``reported_at`` until then; one that others
    with the same time replaced never was."""
    return F.lead("reported_at").over(Window.partitionBy(*keys).orderBy("reported_at", "record_id"))


def current_valid_rates(rates: DataFrame) -> DataFrame:
    """The fitting table: current rates whose features pass the rules."""
    return current_rates(rates).filter(valid_features())


def validate_records(rates: DataFrame) -> DataFrame:
    """record_id, valid, reason for every distinct record (resends once)."""
    reason = invalid_reason()
    return (
        rates.select("record_id", *RATE_FEATURES)
        .distinct()
        .select("record_id", reason.isNull().alias("valid"), reason.alias("reason"))
    )


def valid_records(rates: DataFrame, columns: tuple[str, ...] = RATE_COLUMNS) -> DataFrame:
    """Every distinct delivered record with usable features, superseded
    revisions included.  Only ``columns`` (record_id and the features are
    always kept) take part in the de-duplicating shuffle: resends are exact
    copies, so fewer columns give the same records with less data moved."""
    keep = list(dict.fromkeys(["record_id", *RATE_FEATURES, *columns]))
    return rates.select(*keep).distinct().filter(valid_features())
