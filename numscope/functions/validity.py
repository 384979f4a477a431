"""Validity rules for the four rate features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four rate features, in vector order.
RATE_FEATURES = ("murder", "assault", "urban_pop", "rape")
# Features stored as doubles, the only ones that can hold NaN.
NAN_FEATURES = ("murder", "rape")


def invalid_reason(prefix: str = "") -> Column:
    """First failing rule, or null for a usable row:
    'null_feature', 'nan_feature', 'negative', 'urban_pop_range'.

    NaN compares above every number in Spark, so the NaN rule comes before
    the range rules."""
    c = {f: F.col(prefix + f) for f in RATE_FEATURES}
    any_null = None
    for f in RATE_FEATURES:
        any_null = c[f].isNull() if any_null is None else (any_null | c[f].isNull())
    any_nan = F.isnan(c["murder"]) | F.isnan(c["rape"])
    any_negative = (c["murder"] < 0) | (c["assault"] < 0) | (c["urban_pop"] < 0) | (c["rape"] < 0)
    return (
        F.when(any_null, F.lit("null_feature"))
        .when(any_nan, F.lit("nan_feature"))
        .when(any_negative, F.lit("negative"))
        .when(c["urban_pop"] > 100, F.lit("urban_pop_range"))
    )


def valid_features(prefix: str = "") -> Column:
    """True exactly when :func:`invalid_reason` is null."""
    return invalid_reason(prefix).isNull()


def usable_value(feature: str) -> Column:
    """The feature's value, or null where its own rule fails: NaN, negative,
    or an ``urban_pop`` above 100."""
    x = F.col(feature)
    good = x >= 0
    if feature in NAN_FEATURES:
        good = good & ~F.isnan(x)
    if feature == "urban_pop":
        good = good & (x <= 100)
    return F.when(good, x)
