"""Data-quality reporting across the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numscope.functions.validity import RATE_FEATURES, invalid_reason, valid_features
from numscope.operators.models import model_check, models_frame
from numscope.sources.csv_uploads import quarantined_lines
from numscope.sources.rates import validate_records
from numscope.sources.run_log import bad_reason
from numscope.sources.tables import read_table


def _request_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why first arrivals of scoring requests could not be scored by any
    saved model (the algorithm a consumer needs is not known here)."""
    req = read_table(spark, data_dir, "rate_stream")
    first = req.groupBy("msg_id").agg(F.min_by(F.struct(*[c for c in req.columns if c != "msg_id"]),
                                               F.col("arrival_time")).alias("r")).select("msg_id", "r.*")
    known = read_table(spark, data_dir, "saved_models").select("model_id", F.lit(True).alias("_known"))
    j = first.join(known, "model_id", "left")
    reason = (F.when(F.col("model_id").isNull(), F.lit("no_model"))
              .when(F.col("_known").isNull(), F.lit("unknown_model"))
              .when(~valid_features(), F.lit("invalid_features")))
    return j.select(reason.alias("reason"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, reason, n: rows each cleaning rule keeps out of the fits, for
    reported rates, uploaded lines, logged run values, scoring requests and
    saved models.  Every part is a grouped count with partial aggregation."""
    parts = {
        "district_rates": validate_records(read_table(spark, data_dir, "district_rates")).select("reason"),
        "csv_lines": quarantined_lines(read_table(spark, data_dir, "csv_lines")).select("reason"),
        "run_log": read_table(spark, data_dir, "run_log").select(bad_reason().alias("reason")),
        "rate_stream": _request_reasons(spark, data_dir),
        "saved_models": model_check(models_frame(read_table(spark, data_dir, "saved_models"),
                                                 read_table(spark, data_dir, "model_vectors"))).select("reason"),
    }
    out = None
    for source, df in parts.items():
        counted = (df.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.lit(source).alias("source"), "reason", "n"))
        out = counted if out is None else out.unionByName(counted)
    return out


def utc_day(time: str) -> Column:
    """The date of a moment in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def quarantine_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, reason, day, n: rejected data by the day it arrived, to see when a
    source starts sending bad data.  A request is judged by its first arrival; of
    several at that moment a faultless one counts, else the first reason."""
    tables = {t: read_table(spark, data_dir, t) for t in (
        "district_rates", "csv_lines", "run_log", "rate_stream", "saved_models", "model_vectors")}
    known = tables["saved_models"].select("model_id", F.lit(True).alias("known"))
    fault = (F.when(F.col("model_id").isNull(), F.struct(F.lit(1), F.lit("no_model")))
             .when(F.col("known").isNull(), F.struct(F.lit(2), F.lit("unknown_model")))
             .when(~valid_features(), F.struct(F.lit(3), F.lit("invalid_features")))
             .otherwise(F.struct(F.lit(0), F.lit(None).cast("string"))))
    requests = (tables["rate_stream"].join(F.broadcast(known), "model_id", "left")
                .groupBy("msg_id").agg(F.min(F.struct("arrival_time", fault.alias("fault"))).alias("r")))
    uploads = tables["csv_lines"].groupBy("file_id").agg(F.min("uploaded_at").alias("at"))
    models = model_check(models_frame(tables["saved_models"], tables["model_vectors"]))
    parts = {
        "district_rates": tables["district_rates"].select("record_id", *RATE_FEATURES, F.col("reported_at").alias("at"))
        .distinct().select(invalid_reason().alias("reason"), "at"),
        "csv_lines": quarantined_lines(tables["csv_lines"]).join(uploads, "file_id").select("reason", "at"),
        "run_log": tables["run_log"].select(bad_reason().alias("reason"), F.col("logged_at").alias("at")),
        "rate_stream": requests.select(F.col("r.fault.col2").alias("reason"), F.col("r.arrival_time").alias("at")),
        "saved_models": models.join(tables["saved_models"], "model_id").select("reason", F.col("created_at").alias("at")),
    }
    day = utc_day("at").alias("day")
    days = [df.where("reason IS NOT NULL").groupBy(F.lit(source).alias("source"), "reason", day).agg(
        F.count("*").alias("n")) for source, df in parts.items()]
    return reduce(DataFrame.unionByName, days)
