"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from epiroll import jobs
from epiroll.plans.reference_sql import REFERENCE_SQL
from frames import assert_same_rows, duckdb_rows

BATCH_JOBS = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    columns, want = duckdb_rows(small_dir, REFERENCE_SQL[name])
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], want)


ODD_JOBS = [
    "insert_if_absent_weather", "insert_if_absent_cases", "latest_daily_cases", "cumulative_to_daily",
    "load_cases", "load_ili", "weather_conflicts", "weather_repeated_rows", "weather_orphans",
    "case_doc_revisions", "ili_revisions", "latest_ili", "seasonal_report", "case_feed_rejects",
    "city_weather", "ili_nowcast",
]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    columns, want = duckdb_rows(odd, REFERENCE_SQL[name])
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], want)
