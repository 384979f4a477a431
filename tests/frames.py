"""Comparing result tables independent of row order, with float tolerance.

Rows are compared as plain Python values (from Spark's ``collect`` and
DuckDB's ``fetchall``) so that null and NaN stay distinct."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ("district_rates", "csv_lines", "rate_stream", "saved_models", "model_vectors", "run_log",
          "district_profiles", "orders", "lineitem", "embeddings", "customer")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def close(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        if isinstance(b, float) and math.isnan(b):
            return False
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                tol: float = 1e-7) -> None:
    (ca, ra), (cb, rb) = actual, expected
    assert ca == cb, (ca, cb)
    assert len(ra) == len(rb), (len(ra), len(rb))
    ra, rb = sorted(ra, key=_key), sorted(rb, key=_key)
    for i, (x, y) in enumerate(zip(ra, rb)):
        assert close(x, y, tol), f"row {i}: {x} != {y}"


def rate_row(record_id: int, district: int, year: int, day: int = 1, state: str = "AAA", **values) -> tuple:
    """A made-up report, usable unless ``values`` say otherwise."""
    v = {"name": f"District {district}", "murder": 5.0, "assault": 100, "urban_pop": 50, "rape": 20.0} | values
    return (record_id, state, district, v["name"], year, v["murder"], v["assault"], v["urban_pop"], v["rape"],
            _dt.datetime(2020, 1, 1) + _dt.timedelta(days=day), "api")
