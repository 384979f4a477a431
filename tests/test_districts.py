"""Peers of districts, gaps in their reports, and finding them by name."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from numscope.operators.neighbours import nearest_rows
from numscope.plans import districts
from numscope.plans.common import write_table
from numscope.sources.tables import CSV_LINES_SCHEMA, DISTRICT_RATES_SCHEMA

from .frames import rate_row


def points() -> np.ndarray:
    """Made-up points: a cloud, a dense spot, one point many times, far ones."""
    rng = np.random.default_rng(1)
    return np.concatenate([rng.normal(size=(900, 3)), rng.normal(size=(300, 3)) * 0.01 + 3,
                           np.tile([[9.0, 0.0, -0.0], [9.0, -0.0, 0.0]], (80, 1)), rng.normal(size=(20, 3)) * 50])


@pytest.mark.parametrize("rows_per_box", [40, 10_000])
def test_nearest_rows_equal_all_pairs(spark, rows_per_box):
    x = points()
    df = spark.createDataFrame(pd.DataFrame(x, columns=list("abc")).assign(id=np.arange(len(x)))).repartition(4)
    got = nearest_rows(df, "id", list("abc"), 5, rows_per_box).toPandas().sort_values(["id", "rank"])
    away = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    np.fill_diagonal(away, math.inf)
    assert got["rank"].tolist() == [1, 2, 3, 4, 5] * len(x)
    assert np.allclose(got["distance"].to_numpy().reshape(-1, 5), np.sort(away, axis=1)[:, :5])
    assert np.allclose(got["distance"], away[got["id"], got["peer"]])
    assert not got.duplicated(["id", "peer"]).any()


def test_few_rows_have_few_neighbours(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, 3.0)], "id long, x double")
    got = {tuple(r) for r in nearest_rows(df, "id", ["x"], 5).collect()}
    assert {r[:2] + r[3:] for r in got} == {(1, 1, 3.0), (1, 2, 3.0), (2, 1, 0.0), (2, 2, 3.0), (3, 1, 0.0), (3, 2, 3.0)}
    assert nearest_rows(df.limit(1), "id", ["x"], 5).count() == 0
    assert nearest_rows(df.limit(0), "id", ["x"], 5).count() == 0


def test_similar_districts(spark, sf0001):
    got = districts.similar_districts(spark, sf0001).toPandas()
    assert (got["district_id"] != got["peer_id"]).all() and len(got) == 5 * got["district_id"].nunique()


def test_histories_are_filled_and_analysed(spark, scratch):
    """Made-up reports: district 3 never gave a usable murder rate."""
    rows = [rate_row(10 * d + y, d, 2000 + y, murder=float(d + y)) for d in (1, 2, 4, 5) for y in range(3) if (d, y) != (1, 1)]
    rows += [rate_row(90 + y, 3, 2000 + y, murder=-1.0) for y in range(3)]
    spark.createDataFrame(rows, DISTRICT_RATES_SCHEMA).write.parquet(f"{scratch}/district_rates.parquet")
    got = {r["district_id"]: r for r in districts.analyse_district_histories(spark, scratch, scratch).collect()}
    assert {d: r["n_filled"] for d, r in got.items()} == {1: 4, 2: 0, 4: 0, 5: 0}
    assert {r["cluster"] for r in got.values()} == {0, 1}
    filled = {(r["district_id"], r["year"]): r for r in districts.fill_missing_rates(spark, scratch, scratch).collect()}
    assert filled[3, 2000]["murder"] is None and not filled[3, 2000]["complete"]


def test_gaps_are_filled_from_the_nearest_year(spark, scratch, monkeypatch):
    """Made-up reports: one sent twice, one replaced later, some without a district."""
    given = {(1, 2000): 1.0, (1, 2001): None, (1, 2002): 3.0, (1, 2004): math.nan, (None, 2000): -1.0, (None, 2003): 7.0}
    rows = [rate_row(i, d, y, day=2, murder=m) for i, ((d, y), m) in enumerate(given.items())]
    spark.createDataFrame([*rows, rows[0], rate_row(50, 1, 2001, murder=9.0)],
                          DISTRICT_RATES_SCHEMA).write.parquet(f"{scratch}/district_rates.parquet")
    plans = []

    def write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(districts, "write_table", write)
    got = {(r["district_id"], r["year"]): (r["murder"], r["n_filled"]) for r in districts.fill_missing_rates(spark, scratch, scratch).collect()}
    assert got == {(1, 2000): (1.0, 0), (1, 2001): (1.0, 1), (1, 2002): (3.0, 0), (1, 2004): (3.0, 1),
                   (None, 2000): (7.0, 1), (None, 2003): (7.0, 0)}
    filling, moved = plans[0].split("Exchange", 1)
    assert "struct(" in filling and "struct(" not in moved  # only the rates themselves are shuffled


def test_uploads_are_linked_and_reviewed(spark, scratch):
    """Made-up lines and names: one unique, one shared, one unknown, one blank."""
    names = {1: " Old  TOWN ", 2: "Shared", 3: "shared", 4: None, 5: "  "}
    spark.createDataFrame([rate_row(d, d, 2000, name=n) for d, n in names.items()],
                          DISTRICT_RATES_SCHEMA).write.parquet(f"{scratch}/district_rates.parquet")
    lines = [",Murder,Assault,UrbanPop,Rape", *[f"{name},1,2,3,4" for name in ("old town", "SHARED", "Unknown", " ", "old town")]]
    spark.createDataFrame([(7, "f.csv", None, i + 1, text) for i, text in enumerate(lines)],
                          CSV_LINES_SCHEMA).write.parquet(f"{scratch}/csv_lines.parquet")
    got = {r["line_no"]: (r["n_districts"], r["district_id"])
           for r in districts.link_uploads_to_districts(spark, scratch, out_dir=f"{scratch}/out").collect()}
    assert got == {2: (1, 1), 3: (2, None), 4: (0, None), 5: (0, None), 6: (1, 1)}
    review = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{scratch}/out")
    assert review.count() == 5
