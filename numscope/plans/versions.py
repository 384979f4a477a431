"""Jobs that follow saved models over time: the data behind them, new versions,
and what a new version changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numscope.functions.validity import RATE_FEATURES, valid_features
from numscope.functions.vectors import nearest_sql, scaled_sql
from numscope.operators.features import group_scaler_stats, standardize_by_group
from numscope.operators.grouped import grouped_kmeans, grouped_silhouette, sweep_groups
from numscope.operators.joins import broadcast_if_small
from numscope.operators.models import (
    label_with_joined_models, latest_per_group, model_rows_per_group, models_frame, score_with_joined_model, value_map,
)
from numscope.plans.common import current_valid, group_runs, new_id, rates
from numscope.plans.quality import utc_day
from numscope.session import ensure_checkpoint_dir, run_folder
from numscope.sources.rates import superseded_at
from numscope.sources.tables import read_if_exists, read_table

FEATURES = list(RATE_FEATURES)
KEY = ["district_id", "year"]
Z = [f"z_{f}" for f in FEATURES]
ALL = "*"  # stands for all provinces where a code is needed to join


# ---- the data known when a model was saved -------------------------------------

def saved_model_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each saved model's scaler against the data it could have been fitted
    on: the reports in force when it was saved.

    A report is in force from its arrival to that of the next one for its
    district and year.  In the sorted moments at which a province's models were
    saved, these are the models from one position up to another.  So every
    report adds its values at the first position and takes them off at the
    second, and running totals over the positions give the statistics of all
    models: one pass over the reports, however many models there are."""
    scope = F.coalesce("state_code", F.lit(ALL)).alias("scope")
    models = read_table(spark, data_dir, "saved_models").withColumn("scope", scope)
    moments = models.groupBy("scope").agg(F.array_sort(F.collect_set("created_at")).alias("moments"))
    reports = rates(spark, data_dir).select("state_code", *KEY, *FEATURES, "reported_at", "record_id")
    # Sums of squares around a value near the mean lose no digits.
    near = [v or 0.0 for v in reports.where(valid_features()).agg(*map(F.avg, FEATURES)).first()]
    spans = reports.withColumn("until", superseded_at(*KEY)).withColumn(
        "until_here", superseded_at("state_code", *KEY)).where(valid_features())
    # A province's models know the reports of that province only.
    scoped = spans.select(
        *[(F.col(f) - m).alias(f) for f, m in zip(FEATURES, near)], "reported_at", F.inline(F.array(
            F.struct(scope, F.col("until_here").alias("until")), F.struct(F.lit(ALL).alias("scope"), "until"))))
    known = scoped.join(broadcast_if_small(moments), "scope").select(
        "scope", *FEATURES, _moments_before("reported_at").alias("first"),
        F.coalesce(_moments_before("until"), F.size("moments")).alias("last")).where("first < last")
    changes = known.select("scope", *FEATURES, F.inline(F.array(
        F.struct(F.col("first").alias("position"), F.lit(1).alias("sign")),
        F.struct(F.col("last").alias("position"), F.lit(-1).alias("sign")))))
    sums = {"n": F.col("sign").cast("long")}
    for f in FEATURES:
        sums |= {f"s_{f}": F.col("sign") * F.col(f), f"q_{f}": F.col("sign") * F.col(f) * F.col(f)}
    steps = changes.groupBy("scope", "position").agg(*[F.sum(v).alias(c) for c, v in sums.items()])

    # From here on, a few rows per model.
    so_far = Window.partitionBy("scope").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    totals = moments.select("scope", F.posexplode("moments").alias("position", "created_at")).join(
        steps, ["scope", "position"], "left").select(
        "scope", "created_at", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums])
    n = F.col("n")
    by_name = F.create_map(*[x for f, m in zip(FEATURES, near) for x in (F.lit(f), F.struct(
        F.when(n > 0, F.col(f"s_{f}") / n + m).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest((F.col(f"q_{f}") - F.col(f"s_{f}") ** 2 / n) / (n - 1), F.lit(0.0)))).alias("std")))])
    return (models.join(totals.select("scope", "created_at", "n", by_name.alias("stats")), ["scope", "created_at"])
            .select("model_id", "means", "stds", "n", "stats", F.posexplode("features").alias("position", "feature"))
            .select("model_id", "position", "feature", F.get("means", "position").alias("saved_mean"),
                    F.get("stds", "position").alias("saved_std"), F.col("n").alias("n_rows"),
                    F.try_element_at("stats", "feature")["mean"].alias("data_mean"),
                    F.try_element_at("stats", "feature")["std"].alias("data_std")))


def _moments_before(time: str) -> Column:
    """How many of the sorted ``moments`` lie before ``time``; null for null."""
    return F.when(F.col(time).isNotNull(), F.size(F.filter("moments", lambda m: m < F.col(time))))


def overturned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that a saved k-means model gave to the data known when it was
    saved, and that later reports overturned: by another label, or by values
    that can't be labelled (null).  Only reports that were superseded are
    compared, each with the models saved while it was in force."""
    models = models_frame(read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "model_vectors")).where(
        "algorithm = 'kmeans'").select(F.coalesce("state_code", F.lit(ALL)).alias("scope"), "model_id", "created_at",
                                       "features", "means", "stds", "vectors")
    fields = [*FEATURES, "record_id", "reported_at"]

    def newest(*keys: str) -> Column:
        history = Window.partitionBy(*keys).orderBy("reported_at", "record_id")
        return F.last(F.struct(*fields)).over(history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    spans = rates(spark, data_dir).select("state_code", *KEY, *fields).withColumns({
        "until": superseded_at(*KEY), "new": newest(*KEY)}).withColumns({
            "until_here": superseded_at("state_code", *KEY), "new_here": newest("state_code", *KEY)})
    scoped = spans.where(valid_features()).select(*KEY, value_map().alias("x"), F.col("reported_at").alias("since"), F.inline(F.array(
        F.struct(F.col("state_code").alias("scope"), F.col("until_here").alias("until"), F.col("new_here").alias("new")),
        F.struct(F.lit(ALL).alias("scope"), "until", "new")))).where("since < until")
    known = scoped.join(broadcast_if_small(models), "scope").where("created_at >= since AND created_at < until")
    after = F.when(valid_features("new."), F.create_map(*[
        v for f in FEATURES for v in (F.lit(f), F.col(f"new.{f}").cast("double"))]))
    scaled = known.withColumn("y", after).withColumns({
        f"z{v}": F.expr(scaled_sql(v, "features", "means", "stds")) for v in ("x", "y")})
    labels = scaled.select("model_id", *KEY, F.expr(nearest_sql("zx", "vectors"))["idx"].alias("old_cluster"), F.when(
        F.col("y").isNotNull(), F.expr(nearest_sql("zy", "vectors"))["idx"]).alias("new_cluster"), "new.record_id", "new.reported_at")
    return labels.where("NOT old_cluster <=> new_cluster")


def request_drift_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, whether the requests sent to a saved k-means model still
    fall into its clusters in the same shares as the data it could have been
    fitted on.  ``drift`` is half the sum of the differences: 0 for equal shares,
    1 for clusters without overlap."""
    tables = {t: read_table(spark, data_dir, t) for t in ("saved_models", "model_vectors", "rate_stream")}
    models = models_frame(tables["saved_models"], tables["model_vectors"]).where("algorithm = 'kmeans'").select(
        F.coalesce("state_code", F.lit(ALL)).alias("scope"), "model_id", "created_at", "features", "means", "stds", "vectors")
    first = tables["rate_stream"].groupBy("msg_id").agg(F.min_by(
        F.struct("model_id", "event_time", *FEATURES), "arrival_time").alias("r")).select("r.*").where(valid_features())
    month = F.trunc(utc_day("event_time"), "month").alias("month")
    requests = label_with_joined_models(first, models, "model_id").groupBy(
        "model_id", month, "cluster").agg(F.count("*").alias("n_requests"))

    spans = rates(spark, data_dir).select("state_code", *KEY, *FEATURES, "reported_at", "record_id").withColumn(
        "until", superseded_at(*KEY)).withColumn("until_here", superseded_at("state_code", *KEY)).where(valid_features())
    scoped = spans.select(*FEATURES, F.col("reported_at").alias("since"), F.inline(F.array(
        F.struct(F.col("state_code").alias("scope"), F.col("until_here").alias("until")),
        F.struct(F.lit(ALL).alias("scope"), "until"))))
    training = label_with_joined_models(
        scoped, models, "scope", "created_at >= since AND (until IS NULL OR created_at < until)").groupBy("model_id", "cluster").agg(F.count("*").alias("n_training"))

    # From here on, a row per model, month and cluster.
    each = (requests.select("model_id", "month").distinct()
            .join(models.select("model_id", F.posexplode("vectors").alias("cluster", "centre")).drop("centre"), "model_id")
            .join(requests, ["model_id", "month", "cluster"], "left").join(training, ["model_id", "cluster"], "left")
            .fillna(0, ["n_requests", "n_training"]))
    shown = Window.partitionBy("model_id", "month")
    total = F.sum("n_training").over(shown)
    shares = each.withColumns({"share_requests": F.col("n_requests") / F.sum("n_requests").over(shown),
                               "share_training": F.when(total > 0, F.try_divide("n_training", total))})
    return shares.select("model_id", "month", "cluster", "n_requests", "share_requests", "share_training", (F.sum(
        F.abs(F.col("share_requests") - F.col("share_training"))).over(shown) / 2).alias("drift"))


# ---- choosing k and replacing models ---------------------------------------------

def silhouette_per_state_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(2, 9)),
                           seed: int = 1) -> DataFrame:
    """The number of clusters that separates each province's districts best.
    All provinces and all k are fitted in the same passes."""
    ensure_checkpoint_dir(spark)
    c = current_valid(spark, data_dir).select("state_code", *KEY, *FEATURES).checkpoint()
    sizes = (c.groupBy("state_code", *FEATURES).agg(F.count("*").alias("n"))
             .groupBy("state_code").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_distinct")))
    labels = sweep_groups(c, "state_code", KEY, FEATURES, ks, seed)
    scores = labels.groupBy("state_code").agg(F.map_from_entries(F.collect_list(F.struct("k", "raw"))).alias("by_k"))
    values = F.array(*[F.when(F.col("n_distinct") >= k, F.try_element_at("by_k", F.lit(k))) for k in ks])
    return (sizes.join(scores, "state_code", "left").withColumn("silhouettes", values)
            .withColumn("silhouette", F.array_max("silhouettes"))
            .select("state_code", "n_rows", F.get(F.array(*map(F.lit, ks)),
                    F.array_position("silhouettes", F.col("silhouette")).cast("int") - 1).alias("k"),
                    "silhouette", "silhouettes"))


def models_in_force(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """The latest saved k-means model per province, with its vectors.  Models
    of ``registry`` count as soon as their row is written, which
    :func:`publish` does last."""
    tables = {}
    for name in ("saved_models", "model_vectors"):
        tables[name] = read_table(spark, data_dir, name)
        added = read_if_exists(spark, f"{registry}/{name}") if registry else None
        if added is not None:
            tables[name] = tables[name].unionByName(added)
    return latest_per_group(models_frame(**tables).where("algorithm = 'kmeans'"), ["state_code"])


def publish(models: DataFrame, vectors: DataFrame, registry: str) -> None:
    """Add model versions to a registry.  A run that stops in between leaves
    vectors without a model, which nothing reads: the old versions stay in
    force."""
    vectors.write.mode("append").parquet(f"{registry}/model_vectors")
    models.write.mode("append").parquet(f"{registry}/saved_models")


def retrain_and_promote(spark: SparkSession, data_dir: str, registry: str | None = None, seed: int = 1) -> DataFrame:
    """Refit every province with its model's k on today's data.  A new fit is
    published in ``registry`` only where it separates the districts better, by
    silhouette on raw features, than the model in force.  Every fit is recorded
    in the registry's run log.  The next run starts from what was published."""
    ensure_checkpoint_dir(spark)
    registry = registry or run_folder(spark, "retrain_and_promote")
    champions = models_in_force(spark, data_dir, registry).where("state_code IS NOT NULL").select(
        "state_code", F.col("model_id").alias("champion_id"), "features", "means", "stds", "vectors", "k").checkpoint()
    rows = current_valid(spark, data_dir).select("state_code", *KEY, *FEATURES).join(
        broadcast_if_small(champions.select("state_code", "k")), "state_code", "left").withColumn(
        "k", F.coalesce("k", F.lit(2))).checkpoint()
    labelled = score_with_joined_model(rows.drop("k").join(broadcast_if_small(champions), "state_code"))
    old = grouped_silhouette(labelled, ["state_code"], FEATURES).withColumnRenamed(
        "silhouette", "champion_silhouette")

    stats = group_scaler_stats(rows, ["state_code"], FEATURES).checkpoint()
    scaled = standardize_by_group(rows, ["state_code"], FEATURES, stats=stats)
    most = max(2, rows.agg(F.max("k")).first()[0] or 2)
    refitted, centres = grouped_kmeans(scaled, ["state_code"], KEY, Z, k=most, seed=seed, group_k="k")
    new = grouped_silhouette(refitted, ["state_code"], FEATURES)
    better = F.col("silhouette").isNotNull() & (
        F.col("champion_silhouette").isNull() | (F.col("champion_silhouette") < F.col("silhouette")))
    decided = (rows.groupBy("state_code").agg(F.count("*").alias("n_rows"), F.first("k").alias("k"))
               .join(champions.select("state_code", "champion_id"), "state_code", "left")
               .join(old.drop("n_clusters"), "state_code", "left").join(new.drop("n_clusters"), "state_code", "left")
               .withColumn("promoted", better).checkpoint())

    group_runs(decided, centres, "state_code", f"retrain {new_id()}", F.col("k")).write.mode("append").parquet(
        f"{registry}/run_log")
    won = decided.where("promoted").select("state_code", "k")
    publish(*model_rows_per_group(centres.join(won.select("state_code"), "state_code"), stats.join(won, "state_code"),
                                  "state_code", FEATURES, seed, new_id()), registry)
    return decided.select("state_code", "n_rows", "champion_id", "k", "champion_silhouette",
                          F.col("silhouette").alias("challenger_silhouette"), "promoted")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each new version of a saved k-means model regroups the rows of the
    version before.  A row is labelled once by every version of its province's
    model and of the all-province model, then counted by neighbouring pairs."""
    models = models_frame(read_table(spark, data_dir, "saved_models"), read_table(spark, data_dir, "model_vectors"))
    versions = models.where("algorithm = 'kmeans'").groupBy("state_code").agg(F.array_sort(F.collect_list(F.struct(
        "created_at", "model_id", "features", "means", "stds", "vectors"))).alias("versions")).where("size(versions) > 1")
    rows = current_valid(spark, data_dir).select("state_code", value_map().alias("x"))
    chains = [rows.join(broadcast_if_small(versions), "state_code"),
              rows.drop("state_code").join(broadcast_if_small(versions.where("state_code IS NULL")))]
    # The scaled row first: it is compared with several centres.
    scaled = F.expr("transform(versions, m -> named_struct('id', m.model_id, 'vectors', m.vectors, "
                    f"'z', {scaled_sql('x', 'm.features', 'm.means', 'm.stds')}))")
    each = chains[0].unionByName(chains[1]).withColumn("scaled", scaled)
    labels = F.expr(f"transform(scaled, m -> named_struct('id', m.id, 'cluster', {nearest_sql('m.z', 'm.vectors')}.idx))")
    pairs = each.select("state_code", labels.alias("l")).select("state_code", F.inline(F.transform(
        F.sequence(F.lit(1), F.size("l") - 1), lambda i: F.struct(
            F.get("l", i - 1)["id"].alias("old_model_id"), F.get("l", i)["id"].alias("new_model_id"),
            F.get("l", i)["cluster"].alias("new_cluster"), F.get("l", i - 1)["cluster"].alias("old_cluster")))))
    counted = pairs.groupBy("state_code", "old_model_id", "new_model_id", "new_cluster", "old_cluster").agg(
        F.count("*").alias("n"))
    return counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("new_model_id", "new_cluster")))
