"""Keeping the current rate table up to date from a stream of reports.

Each micro-batch is merged into a table with one row per district and year (see
:mod:`numscope.operators.keyed_table`).  "Latest by (reported_at, record_id)"
gives the same table in whatever order and batches reports arrive, and a batch
that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numscope.operators.keyed_table import read_keyed
from numscope.plans.rates import merge_current
from numscope.session import run_folder
from numscope.sources.tables import DISTRICT_RATES_SCHEMA
from numscope.streaming.runner import read_stream, run_available


def stream_upsert_rates(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        input_path: str | None = None, max_files: int | None = None) -> DataFrame:
    folder = state_dir.rstrip("/") if state_dir else run_folder(spark, "stream_upsert_rates")
    src = read_stream(spark, DISTRICT_RATES_SCHEMA, data_dir=data_dir, table="district_rates",
                      path=input_path, max_files_per_trigger=max_files)
    run_available(src, lambda batch, _: merge_current(f"{folder}/current", batch) and None, f"{folder}/checkpoint",
                  output_mode="append")
    return read_keyed(spark, f"{folder}/current", DISTRICT_RATES_SCHEMA)
