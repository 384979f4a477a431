"""Jobs about the reporting districts: their peers, gaps in their reports, and
finding them by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numscope.functions.validity import RATE_FEATURES, usable_value
from numscope.operators.features import fit_scaler
from numscope.operators.joins import lookup
from numscope.operators.neighbours import nearest_rows
from numscope.plans.common import current_valid, rates, write_table
from numscope.plans.labelled import analyse_table
from numscope.session import ensure_checkpoint_dir, run_folder
from numscope.sources.csv_uploads import parse_uploads
from numscope.sources.rates import current_rates
from numscope.sources.tables import read_table

FEATURES = list(RATE_FEATURES)


def similar_districts(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Each district's closest peers by standardised rates of its latest year,
    so that it can be compared with its like."""
    ensure_checkpoint_dir(spark)
    latest = (current_valid(spark, data_dir).groupBy("district_id")
              .agg(F.max_by(F.struct(*FEATURES), "year").alias("x")).select("district_id", "x.*").checkpoint())
    if latest.isEmpty():
        return spark.createDataFrame([], "district_id bigint, rank int, peer_id bigint, distance double")
    scaled = latest.select("district_id", *fit_scaler(latest, FEATURES).z_columns())
    return nearest_rows(scaled, "district_id", [f"z_{f}" for f in FEATURES], k=peers).withColumnRenamed("peer", "peer_id")


def nearest_in_time(value: Column, time: str, key: str) -> Column:
    """``value`` where it isn't null, else the value of the nearest row in
    ``time`` of the same ``key`` that has one; on a tie the earlier."""
    history = Window.partitionBy(key).orderBy(time)
    known = F.when(value.isNotNull(), F.struct(F.col(time).alias("at"), value.alias("value")))
    before = F.last(known, ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(known, ignorenulls=True).over(history.rowsBetween(1, Window.unboundedFollowing))
    later = before.isNull() | (after["at"] - F.col(time) < F.col(time) - before["at"])
    return F.coalesce(value, F.when(later, after["value"]), before["value"])


def fill_missing_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace unusable rates by the same district's value of the nearest year,
    so that fits keep districts they would otherwise drop.  Only reported
    values are taken over.  The filled rows are written as a table."""
    usable = {f: usable_value(f) for f in FEATURES}
    current = current_rates(rates(spark, data_dir)).select("district_id", "year", "state_code", *[
        v.alias(f) for f, v in usable.items()])
    # Each rate's windows add a column of their own: move and sort the rows before that.
    histories = current.repartition("district_id").sortWithinPartitions("district_id", "year")
    filled = histories.select("*", *[nearest_in_time(F.col(f), "year", "district_id").alias(f"new_{f}") for f in FEATURES])
    replaced = [(F.col(f).isNull() & F.col(f"new_{f}").isNotNull()).cast("int") for f in FEATURES]
    present = [F.col(f"new_{f}").isNotNull() for f in FEATURES]
    out = filled.select("district_id", "year", "state_code", *[F.col(f"new_{f}").alias(f) for f in FEATURES],
                        sum(replaced[1:], replaced[0]).alias("n_filled"),
                        (present[0] & present[1] & present[2] & present[3]).alias("complete"))
    return write_table(out, run_folder(spark, "fill_missing_rates", out_dir) + "/filled")


def analyse_district_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both analyses with one row per district: its rates of all years side by
    side, so that districts are compared by their whole history.  Gaps are
    filled as in :func:`fill_missing_rates`; ``n_filled`` counts them.  Districts
    without any usable value of some rate are left out."""
    ensure_checkpoint_dir(spark)
    current = current_rates(rates(spark, data_dir)).select("district_id", "year", *[
        usable_value(f).alias(f) for f in FEATURES]).checkpoint()
    first, last = current.agg(F.min("year"), F.max("year")).first()
    if first is None:
        raise ValueError("no reports to analyse")
    grid = current.select("district_id").distinct().withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last))))
    filled = grid.join(current, ["district_id", "year"], "left").select("district_id", "year", *[
        F.struct(nearest_in_time(F.col(f), "year", "district_id").cast("double").alias("value"),
                 F.col(f).isNull().cast("int").alias("filled")).alias(f) for f in FEATURES])
    n_filled = sum((F.sum(F.col(f)["filled"]) for f in FEATURES[1:]), F.sum(F.col(FEATURES[0])["filled"]))
    # A rate that is missing after filling is missing in all years.
    whole = sum((F.count(F.col(f)["value"]) for f in FEATURES[1:]), F.count(F.col(FEATURES[0])["value"]))
    wide = (filled.groupBy("district_id").agg(
        n_filled.cast("int").alias("n_filled"), whole.alias("whole"), F.array_sort(F.collect_list(F.struct("year", F.array(*[
            F.col(f)["value"] for f in FEATURES]).alias("x")))).alias("years"))
        .where(F.col("whole") == len(FEATURES) * (last - first + 1))
        .select("district_id", "n_filled", F.flatten("years.x").alias("x")).checkpoint())
    names = [f"{f}_{year}" for year in range(first, last + 1) for f in FEATURES]
    table = wide.select("district_id", "n_filled", *[F.col("x")[i].alias(name) for i, name in enumerate(names)]).checkpoint()
    found = analyse_table(spark, table.drop("n_filled"), out_dir, name="district_histories")
    return table.select("district_id", "n_filled").join(found, "district_id")


def comparable_name(name: Column) -> Column:
    """A name without regard to case and to the number of spaces; null where
    nothing else is in it."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, " +", " "))), F.lit(""))


def link_uploads_to_districts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the district of each uploaded line by its label.  Districts are
    known under every name that they ever reported.  A name of several
    districts is never guessed: such lines, and those without a match, are
    written to a table for review, the linked ones to another."""
    folder = run_folder(spark, "link_uploads_to_districts", out_dir)
    names = (rates(spark, data_dir).select(comparable_name(F.col("district_name")).alias("name"), "district_id")
             .where("name is not null").distinct()
             .groupBy("name").agg(F.count("*").alias("n"), F.min("district_id").alias("only")))
    lines = parse_uploads(read_table(spark, data_dir, "csv_lines")).select(
        "file_id", "line_no", "label", comparable_name(F.col("label")).alias("name"))
    linked = lookup(lines, names, "name").select(
        "file_id", "line_no", "label", F.coalesce("n", F.lit(0)).alias("n_districts"),
        F.when(F.col("n") == 1, F.col("only")).alias("district_id"))
    both = write_table(linked.withColumn("linked", F.col("district_id").isNotNull()), f"{folder}/lines", ["linked"])
    return both.drop("linked")
