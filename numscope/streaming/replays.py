"""Answering scoring requests again that could not be answered as they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numscope.functions.validity import RATE_FEATURES, valid_features
from numscope.operators.models import score_with_joined_model, with_state_model
from numscope.plans.common import rates
from numscope.plans.versions import models_in_force
from numscope.session import run_folder
from numscope.sources.tables import read_if_exists, read_table

REPLAYED = "batch_id=-1"  # beside the batches that a stream writes


def replay_quarantined_requests(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Answer requests that name no known model by the model of the district's
    own province, or the all-province one.

    Answers are appended to the scored requests in ``state_dir``, the folder of
    the scoring stream.  They are the ledger as well: a request that has an
    answer there is not answered again, so a run may be repeated, or resumed
    after a stop, at any point.  Returns all answers given this way."""
    scored = f"{state_dir.rstrip('/') if state_dir else run_folder(spark, 'replay_quarantined_requests')}/scored"
    first = read_table(spark, data_dir, "rate_stream").groupBy("msg_id").agg(F.min_by(
        F.struct("model_id", "district_id", "event_time", *RATE_FEATURES), "arrival_time").alias("r")).select("msg_id", "r.*")
    known = read_table(spark, data_dir, "saved_models").select("model_id")
    unanswered = first.join(F.broadcast(known), "model_id", "left_anti").where(valid_features()).drop("model_id")
    answered = read_if_exists(spark, scored)
    if answered is not None:
        unanswered = unanswered.join(answered.select("msg_id"), "msg_id", "left_anti")
    provinces = rates(spark, data_dir).groupBy("district_id").agg(
        F.max_by("state_code", F.struct("reported_at", "record_id")).alias("state_code"))
    answers = score_with_joined_model(with_state_model(
        unanswered.join(provinces, "district_id", "left"), models_in_force(spark, data_dir)))
    answers.select("msg_id", "model_id", "event_time", "cluster", "distance").write.mode("append").parquet(
        f"{scored}/{REPLAYED}")
    return spark.read.parquet(f"{scored}/{REPLAYED}")
