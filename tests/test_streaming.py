"""Streaming jobs: restarts, redeliveries and exactly-once output."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from numscope.sources.rates import current_rates
from numscope.sources.tables import read_table
from numscope.streaming import requests, upserts
from numscope.streaming.runner import read_batches, write_batch


def split_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet folders in ``order``; return their paths."""
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p:03d}")
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def staged_input(spark, data_dir, scratch, parts=6):
    src = read_table(spark, data_dir, "rate_stream")
    staging = os.path.join(scratch, "staging")
    paths = split_files(src, staging, parts, ["arrival_time", "msg_id"])
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    return src, paths, inbox


def deliver(paths, inbox):
    for p in paths:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))


def test_dedupe_survives_restart(spark, sf0001, scratch):
    src, paths, inbox = staged_input(spark, sf0001, scratch)
    state = os.path.join(scratch, "state")
    deliver(paths[:3], inbox)
    requests.stream_dedupe_messages(spark, sf0001, state_dir=state, input_path=inbox, max_files=1)
    deliver(paths[3:], inbox)
    out = requests.stream_dedupe_messages(spark, sf0001, state_dir=state, input_path=inbox, max_files=1)
    got = {r.msg_id: r.arrival_time for r in out.collect()}
    want = {r.msg_id: r.a for r in src.groupBy("msg_id").agg(F.min("arrival_time").alias("a")).collect()}
    assert got == want
    assert out.count() == len(want)


def test_scoring_partitions_every_message(spark, sf0001, scratch):
    src, paths, inbox = staged_input(spark, sf0001, scratch, parts=3)
    deliver(paths, inbox)
    state = os.path.join(scratch, "state")
    scored = requests.stream_score_saved_kmeans(spark, sf0001, state_dir=state, input_path=inbox, max_files=1)
    bad = requests.quarantined_requests(spark, state)
    n_msgs = src.select("msg_id").distinct().count()
    assert scored.count() + bad.count() == n_msgs
    assert scored.select("msg_id").distinct().count() == scored.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"no_model", "unknown_model", "wrong_algorithm", "invalid_features"}


def test_window_counts_add_up(spark, sf0001, scratch):
    src, paths, inbox = staged_input(spark, sf0001, scratch, parts=3)
    deliver(paths, inbox)
    counts = requests.stream_cluster_counts_windowed(spark, sf0001, state_dir=os.path.join(scratch, "s1"),
                                                     input_path=inbox, max_files=1)
    scored = requests.stream_score_saved_kmeans(spark, sf0001, state_dir=os.path.join(scratch, "s2"),
                                                input_path=inbox, max_files=2)
    assert counts.agg(F.sum("n")).first()[0] == scored.count()
    assert counts.filter(F.minute("window_start") != 0).count() == 0


def test_upsert_in_any_order_equals_batch(spark, sf0001, scratch):
    rates = read_table(spark, sf0001, "district_rates")
    staging = os.path.join(scratch, "staging")
    paths = split_files(rates.withColumn("_r", F.rand(5)), staging, 5, ["_r"])
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    state = os.path.join(scratch, "state")
    deliver(paths[:2], inbox)
    upserts.stream_upsert_rates(spark, sf0001, state_dir=state, input_path=inbox, max_files=1)
    deliver(paths[2:], inbox)
    got = upserts.stream_upsert_rates(spark, sf0001, state_dir=state, input_path=inbox, max_files=2)
    want = current_rates(rates)
    key = ["district_id", "year", "record_id"]
    assert got.count() == want.count()
    assert got.select(*key).subtract(want.select(*key)).count() == 0


def test_replayed_batch_is_written_once(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df, os.path.join(scratch, "t"), 0)
    write_batch(df, os.path.join(scratch, "t"), 0)
    assert read_batches(spark, os.path.join(scratch, "t"), df.schema).count() == 2


def test_streaming_kmeans_moves_centres(spark, sf0001, scratch):
    out = requests.streaming_kmeans(spark, sf0001, state_dir=os.path.join(scratch, "s")).collect()
    assert out and all(r.weight >= 0 for r in out)
    assert {r.feature for r in out} == {"murder", "assault", "urban_pop", "rape"}


def test_daily_stats_add_up_across_batches_and_restarts(spark, sf0001, scratch):
    from numscope.functions.validity import valid_features
    src, paths, inbox = staged_input(spark, sf0001, scratch, parts=5)
    state = os.path.join(scratch, "state")
    deliver(paths[:2], inbox)
    requests.stream_feature_stats(spark, sf0001, state_dir=state, input_path=inbox, max_files=1)
    deliver(paths[2:], inbox)
    got = {r.day: r for r in requests.stream_feature_stats(spark, sf0001, state_dir=state, input_path=inbox,
                                                             max_files=1).collect()}
    w = Window.partitionBy("msg_id").orderBy("arrival_time")
    first = src.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").filter(valid_features())
    want = first.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.avg("murder").alias("m"))
    want = {r.day: r for r in want.collect()}
    assert set(got) == set(want)
    for day, r in want.items():
        assert got[day].n == r.n and abs(got[day].mean_murder - r.m) < 1e-9


def test_quarantine_reasons_match_a_batch_computation(spark, sf0001, scratch):
    from numscope.functions.validity import valid_features
    src, paths, inbox = staged_input(spark, sf0001, scratch, parts=2)
    deliver(paths, inbox)
    state = os.path.join(scratch, "state")
    requests.stream_project_saved_pca(spark, sf0001, state_dir=state, input_path=inbox, max_files=1)
    got = {r.msg_id: r.reason for r in requests.quarantined_requests(spark, state).collect()}
    w = Window.partitionBy("msg_id").orderBy("arrival_time")
    first = src.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    models = read_table(spark, sf0001, "saved_models").select("model_id", F.col("algorithm").alias("alg"))
    j = first.join(models, "model_id", "left")
    reason = (F.when(F.col("model_id").isNull(), "no_model").when(F.col("alg").isNull(), "unknown_model")
              .when(F.col("alg") != "pca", "wrong_algorithm").when(~valid_features(), "invalid_features"))
    want = {r.msg_id: r.reason for r in j.select("msg_id", reason.alias("reason")).filter("reason IS NOT NULL").collect()}
    assert got == want
