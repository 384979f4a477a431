"""Streaming jobs over scoring requests.

Requests arrive in arrival order and may be redelivered (same msg_id and
content, later arrival).  Every job first reduces the stream to each
message's first arrival (see :func:`numscope.streaming.runner.first_arrivals`),
then works on the new messages of each micro-batch as a static DataFrame.
Totals (windowed counts, daily means) are written as per-batch partial sums
and summed on read, so late messages update their windows without a
watermark and a replayed batch never counts twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.functions.validity import RATE_FEATURES, valid_features
from numscope.operators.joins import broadcast_if_small
from numscope.operators.models import default_model_id, load_model, models_frame, score_with_joined_model
from numscope.session import run_folder
from numscope.sources.tables import RATE_STREAM_SCHEMA, read_if_exists, read_table
from numscope.streaming.runner import first_arrivals, only_new, read_batches, read_stream, run_available, write_batch

MESSAGE_COLUMNS = RATE_STREAM_SCHEMA.names


def _messages(spark: SparkSession, data_dir: str, input_path: str | None, max_files: int | None) -> DataFrame:
    src = read_stream(spark, RATE_STREAM_SCHEMA, data_dir=data_dir, table="rate_stream", path=input_path,
                      max_files_per_trigger=max_files)
    return first_arrivals(src, "msg_id", "arrival_time")


def _folder(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir.rstrip("/") if state_dir else run_folder(spark, job)


def _run(spark, data_dir, job, state_dir, input_path, max_files, handle) -> str:
    folder = _folder(spark, job, state_dir)
    run_available(_messages(spark, data_dir, input_path, max_files), lambda b, i: handle(folder, b, i),
                  f"{folder}/checkpoint", output_mode="update")
    return folder


def stream_dedupe_messages(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           input_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each message once, with the columns of its first arrival."""
    def handle(folder, batch, batch_id):
        write_batch(only_new(batch).select(*MESSAGE_COLUMNS), f"{folder}/messages", batch_id)

    folder = _run(spark, data_dir, "stream_dedupe_messages", state_dir, input_path, max_files, handle)
    return read_batches(spark, f"{folder}/messages", RATE_STREAM_SCHEMA)


def stream_late_rows(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     input_path: str | None = None, max_files: int | None = None,
                     threshold_seconds: int = 3600) -> DataFrame:
    """Messages whose first arrival came more than an hour after event_time."""
    lateness = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("bigint")
    schema = "msg_id bigint, event_time timestamp, arrival_time timestamp, lateness_seconds bigint"

    def handle(folder, batch, batch_id):
        late = (only_new(batch).select("msg_id", "event_time", "arrival_time", lateness.alias("lateness_seconds"))
                .filter(F.col("lateness_seconds") > threshold_seconds))
        write_batch(late, f"{folder}/late", batch_id)

    folder = _run(spark, data_dir, "stream_late_rows", state_dir, input_path, max_files, handle)
    return read_batches(spark, f"{folder}/late", T._parse_datatype_string(schema))


def _request_models(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models_frame(read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "model_vectors"))
    m = m.select("model_id", F.col("algorithm").alias("_algorithm"), "features", "means", "stds", "vectors")
    return broadcast_if_small(m)


def _decide(new: DataFrame, models: DataFrame, algorithm: str) -> DataFrame:
    """Attach the named model and the quarantine reason (null when usable)."""
    j = new.join(models, "model_id", "left")
    reason = (F.when(F.col("model_id").isNull(), F.lit("no_model"))
              .when(F.col("_algorithm").isNull(), F.lit("unknown_model"))
              .when(F.col("_algorithm") != algorithm, F.lit("wrong_algorithm"))
              .when(~valid_features(), F.lit("invalid_features")))
    return j.withColumn("reason", reason)


QUARANTINE_SCHEMA = "msg_id bigint, model_id bigint, reason string, event_time timestamp, arrival_time timestamp"


def _scoring_handler(models: DataFrame, algorithm: str, project):
    def handle(folder, batch, batch_id):
        new = only_new(batch)
        decided = _decide(new, models, algorithm)
        decided.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = score_with_joined_model(decided.filter(F.col("reason").isNull()))
            write_batch(project(ok), f"{folder}/scored", batch_id)
            write_batch(decided.filter(F.col("reason").isNotNull())
                        .select("msg_id", "model_id", "reason", "event_time", "arrival_time"),
                        f"{folder}/quarantine", batch_id)
        finally:
            decided.unpersist()
    return handle


def _kmeans_out(ok: DataFrame) -> DataFrame:
    return ok.select("msg_id", "model_id", "event_time", "cluster", "distance")


KMEANS_SCORED_SCHEMA = "msg_id bigint, model_id bigint, event_time timestamp, cluster int, distance double"


def run_kmeans_scoring(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       input_path: str | None = None, max_files: int | None = None) -> str:
    handle = _scoring_handler(_request_models(spark, data_dir), "kmeans", _kmeans_out)
    return _run(spark, data_dir, "stream_score_saved_kmeans", state_dir, input_path, max_files, handle)


def stream_score_saved_kmeans(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              input_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score each new message with the k-means model it names; unusable
    messages go to a quarantine table with the reason."""
    folder = run_kmeans_scoring(spark, data_dir, state_dir, input_path, max_files)
    return read_batches(spark, f"{folder}/scored", T._parse_datatype_string(KMEANS_SCORED_SCHEMA))


def quarantined_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/quarantine", T._parse_datatype_string(QUARANTINE_SCHEMA))


def _pca_out(ok: DataFrame) -> DataFrame:
    return ok.select("msg_id", "model_id", F.posexplode("scores").alias("component", "score")).select(
        "msg_id", "model_id", F.col("component").cast("int"), "score")


def stream_project_saved_pca(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             input_path: str | None = None, max_files: int | None = None) -> DataFrame:
    handle = _scoring_handler(_request_models(spark, data_dir), "pca", _pca_out)
    folder = _run(spark, data_dir, "stream_project_saved_pca", state_dir, input_path, max_files, handle)
    return read_batches(spark, f"{folder}/scored",
                        T._parse_datatype_string("msg_id bigint, model_id bigint, component int, score double"))


def stream_cluster_counts_windowed(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                   input_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Scored messages per hour of event time, model and cluster."""
    models = _request_models(spark, data_dir)
    score = _scoring_handler(models, "kmeans", _kmeans_out)

    def handle(folder, batch, batch_id):
        score(folder, batch, batch_id)
        scored = spark.read.parquet(f"{folder}/scored/batch_id={batch_id}")
        part = (scored.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "model_id", "cluster")
                .agg(F.count(F.lit(1)).alias("n")))
        write_batch(part, f"{folder}/counts", batch_id)

    folder = _run(spark, data_dir, "stream_cluster_counts_windowed", state_dir, input_path, max_files, handle)
    parts = read_batches(spark, f"{folder}/counts",
                         T._parse_datatype_string("window_start timestamp, model_id bigint, cluster int, n bigint"))
    return parts.groupBy("window_start", "model_id", "cluster").agg(F.sum("n").cast("bigint").alias("n"))


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stream_feature_stats(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         input_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily (UTC) count and mean of each feature over new valid messages."""
    def handle(folder, batch, batch_id):
        v = only_new(batch).filter(valid_features())
        part = v.groupBy(_utc_day("event_time").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f).cast("double")).alias(f"sum_{f}") for f in RATE_FEATURES])
        write_batch(part, f"{folder}/daily", batch_id)

    folder = _run(spark, data_dir, "stream_feature_stats", state_dir, input_path, max_files, handle)
    schema = "day date, n bigint, " + ", ".join(f"sum_{f} double" for f in RATE_FEATURES)
    parts = read_batches(spark, f"{folder}/daily", T._parse_datatype_string(schema))
    agg = parts.groupBy("day").agg(F.sum("n").cast("bigint").alias("n"),
                                   *[F.sum(f"sum_{f}").alias(f"sum_{f}") for f in RATE_FEATURES])
    return agg.select("day", "n", *[(F.col(f"sum_{f}") / F.col("n")).alias(f"mean_{f}") for f in RATE_FEATURES])


# ---- streaming k-means ------------------------------------------------------------

CENTRES_SCHEMA = "cluster int, center array<double>, weight double"


def streaming_kmeans(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     input_path: str | None = None, max_files: int | None = None,
                     model_id: int | None = None, decay: float = 0.9,
                     saved_weight: float = 100.0) -> DataFrame:
    """Keep k-means centres current as requests arrive.

    Starts from a saved model's scaler and centres (default: the latest
    all-province k-means model).  Each micro-batch of new valid messages is
    scaled with the saved statistics, assigned to the nearest current
    centre, and every centre moves to the weighted mean of its old position
    (weight times ``decay``) and its new members - the mini-batch update of
    streaming k-means.  A ``decay`` below 1 lets old requests fade, so centres
    follow drifting rates; a saved centre starts with the weight of
    ``saved_weight`` requests.  Centres (k x d numbers) are versioned per batch, so
    a replayed batch recomputes from the same previous version."""
    sm, mv = read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "model_vectors")
    mid = model_id if model_id is not None else default_model_id(sm, "kmeans")
    model = load_model(models_frame(sm, mv), mid, "kmeans")
    d = len(model.features)

    def centres_before(folder: str, batch_id: int) -> list[tuple[list[float], float]]:
        written = read_if_exists(spark, f"{folder}/centres")
        hist = None if written is None else written.filter(F.col("batch_id") < batch_id)
        last = None if hist is None else hist.agg(F.max("batch_id")).first()[0]
        if last is None:
            return [(list(v), saved_weight) for v in model.vectors]
        rows = hist.filter(F.col("batch_id") == last).orderBy("cluster").collect()
        return [(list(r["center"]), float(r["weight"])) for r in rows]

    def handle(folder, batch, batch_id):
        cur = centres_before(folder, batch_id)
        from numscope.functions.vectors import nearest_center
        new = only_new(batch).filter(valid_features())
        zs = [model.z(j) for j in range(d)]
        idx, _ = nearest_center(zs, [c for c, _ in cur])
        sums = (new.select(idx.alias("cluster"), *[z.alias(f"z{j}") for j, z in enumerate(zs)])
                .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), *[F.sum(f"z{j}").alias(f"s{j}") for j in range(d)])
                .collect())
        got = {int(r["cluster"]): r for r in sums}
        out = []
        for i, (c, w) in enumerate(cur):
            r = got.get(i)
            w_old = w * decay
            if r is None:
                out.append((i, c, w_old))
                continue
            m = float(r["m"])
            total = w_old + m
            out.append((i, [(w_old * c[j] + float(r[f"s{j}"])) / total for j in range(d)], total))
        write_batch(spark.createDataFrame(out, CENTRES_SCHEMA), f"{folder}/centres", batch_id)

    folder = _run(spark, data_dir, "streaming_kmeans", state_dir, input_path, max_files, handle)
    allc = read_if_exists(spark, f"{folder}/centres")
    if allc is None:
        final = spark.createDataFrame([(i, list(v), saved_weight) for i, v in enumerate(model.vectors)], CENTRES_SCHEMA)
    else:
        final = allc.filter(F.col("batch_id") == allc.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    names = F.array(*[F.lit(f) for f in model.features])
    return final.select("cluster", F.posexplode("center").alias("position", "center"), "weight").select(
        "cluster", F.element_at(names, F.col("position") + 1).alias("feature"), "center", "weight")
