"""CSV upload parsing against Python's csv module, and incremental ingest."""

from __future__ import annotations

import csv
import datetime as dt
import re

from pyspark.sql import functions as F

from numscope.plans import uploads
from numscope.sources.csv_uploads import parse_uploads, quarantined_lines, scan_types
from numscope.sources.tables import CSV_LINES_SCHEMA

NULLS = {"", "na", "n/a", "nan"}
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$")


def fields(text):
    return next(csv.reader([text])) if text != "" else [""]


def expected(lines):
    """Brute-force parse of (file_id, line_no, line) rows."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    good, bad = {}, {}
    for f, ls in by_file.items():
        header = ls.get(1, "")
        header = header[:-1] if header.endswith("\r") else header
        header = header.lstrip("﻿")
        for n, raw in ls.items():
            if n == 1:
                continue
            text = raw[:-1] if raw.endswith("\r") else raw
            if text.strip() == "":
                bad[(f, n)] = "empty"
                continue
            if text.strip().lower() == header.strip().lower():
                bad[(f, n)] = "header"
                continue
            parts = fields(text)
            if len(parts) != 5:
                bad[(f, n)] = "field_count"
                continue
            vals, ok = [], True
            for t, kind in zip(parts[1:], ("d", "w", "w", "d")):
                t = t.strip()
                if t.lower() in NULLS:
                    vals.append(None)
                elif (DEC if kind == "d" else WHOLE).match(t):
                    vals.append(float(t) if kind == "d" else int(t))
                else:
                    ok = False
            if not ok:
                bad[(f, n)] = "not_numeric"
                continue
            good[(f, n)] = (parts[0], *vals)
    return good, bad


def made_up_lines(spark):
    """Invented upload lines covering the awkward cases."""
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "﻿,Murder,Assault,UrbanPop,Rape\r", 1), (1, '"Alpha, North",1.5,20,30,4\r', 2),
        (1, '"Say ""hi""",2,3,4,5.5\r', 3), (1, "\r", 4), (1, ",murder,assault,urbanpop,rape\r", 5),
        (1, "Beta,NA,n/a,,NaN\r", 6), (1, "Gamma,12.5%,1,2,3\r", 7), (1, "Delta,1,2,3\r", 8),
        (1, "Eps,1,2.5,3,4\r", 9), (1, "  Spaced  , 1.0 , 2 , 3 , 4 \r", 10), (1, "Neg,-1,-1,50,2", 11),
        (2, "District,Murder,Assault,UrbanPop,Rape", 1), (2, "district,MURDER,assault,urbanpop,rape", 2),
        (2, "A,1,2,3,4,5", 3), (2, "B,1e,2,3,4", 4), (2, '"C",.5,7,8,9.', 5),
    ]
    return spark.createDataFrame([(f, f"u/{f}.csv", t, n, line) for f, line, n in rows], CSV_LINES_SCHEMA)


def compare(lines_df):
    lines = [(r.file_id, r.line_no, r.line) for r in lines_df.collect()]
    good, bad = expected(lines)
    got_good = {(r.file_id, r.line_no): (r.label, r.murder, r.assault, r.urban_pop, r.rape)
                for r in parse_uploads(lines_df).collect()}
    got_bad = {(r.file_id, r.line_no): r.reason for r in quarantined_lines(lines_df).collect()}
    assert got_good == good
    assert got_bad == bad
    after_header = {(f, n) for f, n, _ in lines if n > 1}
    assert set(got_good) | set(got_bad) == after_header and not set(got_good) & set(got_bad)


def test_made_up_lines(spark):
    compare(made_up_lines(spark))


def test_all_uploads(spark, sf001):
    compare(uploads.lines(spark, sf001))


def test_scan_types(spark):
    got = {(r.file_id, r.position): (r.name, r.inferred_type) for r in scan_types(made_up_lines(spark)).collect()}
    assert got[(1, 0)] == ("_c0", "string")
    assert got[(1, 1)][0] == "Murder"
    assert got[(2, 0)] == ("District", "string")
    assert got[(2, 2)] == ("Assault", "int")
    assert got[(2, 4)] == ("Rape", "double")
    assert got[(2, 1)] == ("Murder", "string")


def test_incremental_ingest_restarts_without_gaps(spark, sf0001, scratch):
    src = uploads.lines(spark, sf0001)
    assert uploads.ingest_pending(spark, src, scratch, files_per_batch=3, stop_after=1) == 1
    # a stopped run: rows of a half-written next batch without its manifest entry
    uploads.parse_uploads(src).limit(5).write.parquet(f"{scratch}/rows/batch=1")
    first = spark.read.parquet(f"{scratch}/manifest").select("file_id")
    assert uploads.ingest_pending(spark, src, scratch, files_per_batch=3) >= 1
    assert uploads.ingest_pending(spark, src, scratch, files_per_batch=3) == 0
    uploaded = src.select("file_id", "uploaded_at").distinct()
    latest = uploaded.join(first, "file_id").agg(F.max("uploaded_at")).first()[0]
    assert uploaded.join(first, "file_id", "left_anti").agg(F.min("uploaded_at")).first()[0] >= latest
    got = sorted((r.file_id, r.line_no) for r in uploads.ingested_rows(spark, scratch).collect())
    want = sorted((r.file_id, r.line_no) for r in parse_uploads(src).collect())
    assert got == want


def test_many_files_need_few_batches(spark, scratch):
    # made-up uploads of one row each
    text = ["District,Murder,Assault,UrbanPop,Rape", "A,1,2,3,4"]
    lines = spark.createDataFrame([(f, f"{f}.csv", dt.datetime(2024, 1, 1, 0, f), i + 1, t) for f in range(40)
                                   for i, t in enumerate(text)], CSV_LINES_SCHEMA)
    assert uploads.ingest_pending(spark, lines, scratch, files_per_batch=1) == 6
    sizes = spark.read.parquet(f"{scratch}/manifest").groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in sizes] == [1, 2, 4, 8, 16, 9]
    assert sorted(r["file_id"] for r in uploads.ingested_rows(spark, scratch).collect()) == list(range(40))


def test_cluster_csv_job_laws(spark, sf0001, scratch):
    import numpy as np

    from .laws import check_nearest_member_mean
    out = uploads.cluster_csv_job(spark, sf0001, out_dir=scratch).collect()
    pts = np.array([[r.z_murder, r.z_assault, r.z_urban_pop, r.z_rape] for r in out])
    check_nearest_member_mean(pts, np.array([r.cluster for r in out]))
    assert len(out) == uploads.complete_rows(spark, sf0001).count()


def test_scan_types_of_very_wide_whole_numbers(spark):
    # made-up upload with a whole number beyond 64 bits
    text = [",A,B,C,D", "x,5,1,1,1", "y,99999999999999999999,3000000000,2,2.5"]
    at = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame([(1, "f.csv", at, i + 1, t) for i, t in enumerate(text)], CSV_LINES_SCHEMA)
    got = {r["name"]: r["inferred_type"] for r in scan_types(lines).collect()}
    assert got == {"_c0": "string", "A": "bigint", "B": "bigint", "C": "int", "D": "double"}
