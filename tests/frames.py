"""Comparison of Spark results with DuckDB results, as multisets of rows."""

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ("weather_rows", "places", "case_docs", "ili_envelopes", "region_codes", "population_estimates")


def duckdb_rows(input_dir: str, sql: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(input_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", 0) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(got, want, rel=1e-6):
    got, want = normalized(got), normalized(want)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
