"""Reading CSV files and merging rate reports."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from numscope.operators.keyed_table import read_keyed
from numscope.plans.rates import current_rates_upsert, merge_current, rates_history
from numscope.sources.csv_files import read_csv
from numscope.sources.rates import current_rates
from numscope.sources.tables import DISTRICT_RATES_SCHEMA, read_table

from .frames import rate_row


def test_csv_with_blank_header_cell(spark, scratch):
    # invented rows in the shape of a labelled rates file
    text = "\n".join([
        ",Murder,Assault,UrbanPop,Rape",
        "North Vale,4.7,388,71,12.9",
        "East Reach,15,172,66,27.4",
        "Old Harbour,2.6,519,39,18",
        "Lower Fen,11.3,97,84,33.6",
    ]) + "\n"
    path = os.path.join(scratch, "rates.csv")
    with open(path, "w") as fh:
        fh.write(text)
    df = read_csv(spark, path)
    assert df.columns == ["_c0", "Murder", "Assault", "UrbanPop", "Rape"]
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types == {"_c0": T.StringType(), "Murder": T.DoubleType(), "Assault": T.IntegerType(),
                     "UrbanPop": T.IntegerType(), "Rape": T.DoubleType()}
    assert [r._c0 for r in df.collect()] == ["North Vale", "East Reach", "Old Harbour", "Lower Fen"]
    declared = read_csv(spark, path, schema=df.schema)
    assert declared.count() == 4


def test_merge_is_idempotent_and_order_free(spark, sf0001, scratch):
    rates = read_table(spark, sf0001, "district_rates")
    halves = rates.randomSplit([0.5, 0.5], seed=3)
    tables = {"once": [rates], "twice": [rates, rates], "late first": [halves[1], halves[0]]}
    for name, merges in tables.items():
        for rows in merges:
            merge_current(f"{scratch}/{name}", rows)
    want = current_rates(rates)
    for name in tables:
        got = read_keyed(spark, f"{scratch}/{name}", DISTRICT_RATES_SCHEMA)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_merges_into_the_existing_table(spark, sf0001, scratch):
    first = current_rates_upsert(spark, sf0001, table_dir=scratch)
    again = current_rates_upsert(spark, sf0001, table_dir=scratch)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_merge_rewrites_touched_buckets_only(spark, scratch):
    """Made-up reports; one arrives late and one is newer."""
    def merge(*rows):
        return merge_current(scratch, spark.createDataFrame(list(rows), DISTRICT_RATES_SCHEMA))

    def table():
        return {r["district_id"]: r["record_id"] for r in read_keyed(spark, scratch, DISTRICT_RATES_SCHEMA).collect()}

    assert merge() == 0 and table() == {}
    assert merge(*[rate_row(i, i, 2000, day=5) for i in range(300)]) > 50
    assert merge(rate_row(1000, 7, 2000, day=9), rate_row(1001, 7, 2000, day=8)) == 1
    assert merge(rate_row(1002, 8, 2000, day=1)) == 1  # late: the newer report stays
    want = {i: i for i in range(300)} | {7: 1000}
    assert table() == want

    # A merge that stopped before its commit left files that nothing refers to.
    stopped = spark.createDataFrame([rate_row(1003, 9, 2000, day=9)], DISTRICT_RATES_SCHEMA)
    stopped.write.parquet(f"{scratch}/merge-4-stopped/bucket=0")
    assert table() == want
    merge(rate_row(1004, 9, 2000, day=10))
    assert table() == want | {9: 1004}


def test_history_takes_late_reports(spark, scratch):
    """Made-up reports of one district and year, delivered out of order; two
    share a moment."""
    def history(*rows):
        folder = f"{scratch}/in-{rows[0][0]}"
        spark.createDataFrame(list(rows), DISTRICT_RATES_SCHEMA).write.parquet(f"{folder}/district_rates.parquet")
        got = rates_history(spark, folder, f"{scratch}/history").orderBy("version").collect()
        assert [r["version"] for r in got] == list(range(1, len(got) + 1))
        assert [r["valid_to"] for r in got] == [*[r["valid_from"] for r in got[1:]], None]
        return [r["record_id"] for r in got]

    assert history(rate_row(1, 7, 2000, day=9), rate_row(2, 7, 2000, day=3)) == [2, 1]
    assert history(rate_row(3, 7, 2000, day=5, murder=-1.0), rate_row(4, 7, 2000, day=9)) == [2, 3, 4]
    assert history(rate_row(0, 7, 2000, day=9), rate_row(2, 7, 2000, day=3)) == [2, 3, 4]
