"""Physical plans: no Python evaluation, small dimensions broadcast, windows partitioned by key."""

import pytest

from epiroll import jobs

NOT_WRITING = [
    "week_ids", "epiweek_start", "week_id_to_monday", "tag_seasons", "read_weather", "read_case_feed",
    "case_feed_rejects", "read_ili_feed", "ili_feed_rejects", "ili_scope", "encode_region",
    "insert_if_absent_weather", "insert_if_absent_cases", "latest_daily_cases", "daily_fahrenheit",
    "cumulative_to_daily", "upsert_latest_weeks", "weekly_ili_total", "case_series", "ili_series",
    "season_summary", "peak_weeks", "top_case_weeks", "rolling_four_week_cases", "share_of_national",
    "ili_share_of_national", "weather_conflicts", "weather_repeated_rows", "weather_gaps", "case_corrections",
    "case_doc_revisions", "latest_ili", "ili_revisions", "series_coverage", "missing_readings",
    "late_weather_rows", "feed_freshness", "cases_weekly_as_of", "late_case_revisions", "epiweek_temperature",
    "epiweek_new_cases", "weekly_temperature_by_region", "ili_temperature_weekly", "ili_temperature_correlation",
    "ili_temperature_regression", "cases_ili_weekly", "season_temperature", "approx_weekly_stations",
    "approx_temperature_quantiles", "approx_case_quantiles", "weekly_case_forecast", "ili_seasonal_baseline",
    "ili_epidemic_spells", "weekly_case_forecast_backtest", "case_ili_lag_correlation",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NOT_WRITING)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_region_codes_are_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(jobs.encode_region(spark, small_dir))


def test_differencing_window_is_partitioned_by_series(spark, small_dir):
    plan = _plan(jobs.cumulative_to_daily(spark, small_dir))
    assert "Window [" in plan and "hashpartitioning(series" in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.read_ili_feed(spark, small_dir))
    assert "PushedFilters: [IsNotNull(result), EqualTo(result,1)" in plan


def test_trial_slices_limit_each_station_before_the_shuffle(spark, small_dir):
    from pyspark.sql import functions as F

    from epiroll.plans import loading
    from epiroll.session import input_table
    from epiroll.sources import feeds

    src = feeds.read_weather(input_table(spark, small_dir, "weather_rows")).withColumn("dataset", F.col("location"))
    active = src.groupBy("dataset").agg(F.lit(0).alias("runs"), F.lit(0).cast("long").alias("stored"))
    plan = _plan(loading._offered(src, active, loading.weather_spec(None), 4, 25))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_orphan_rows_are_matched_against_the_small_unknown_code_set(spark, small_dir):
    from epiroll.session import input_table
    from epiroll.sources import feeds

    df = feeds.weather_orphans(input_table(spark, small_dir, "weather_rows"), input_table(spark, small_dir, "places"))
    df.count()
    assert "LeftSemi" in _plan(df)


def test_a_full_run_numbers_no_rows(spark):
    from epiroll.plans import loading

    src = spark.createDataFrame([("a", 1), ("b", 2)], "dataset string, n int")
    active = spark.createDataFrame([("a", 4, 100)], "dataset string, runs int, stored long")
    offered = loading._offered(src, active, loading.weather_spec(None), 4, 25)
    assert "Window" not in _plan(offered)
    assert [tuple(r) for r in offered.collect()] == [("a", 1)]


def test_a_reading_stays_one_row_for_all_cities(spark, small_dir):
    plan = [line for line in _plan(jobs.city_weather(spark, small_dir)).splitlines() if "partial_min_by" in line and "to Detroit" in line]
    assert plan and all("key=[date#" in line for line in plan)


def test_case_documents_are_parsed_once(spark, small_dir):
    assert _plan(jobs.read_case_feed(spark, small_dir)).count("from_json") == 1


def test_stored_keys_and_new_rows_need_no_join(spark):
    from epiroll.operators.keyed import insert_if_absent

    stored = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    batch = spark.createDataFrame([("a", 9, 0), (None, 9, 1), ("c", None, 2), ("c", 4, 3)], "k string, v int, pos int")
    new = insert_if_absent(stored, batch, ["k"], ["pos"], ["v"])
    assert "Join" not in _plan(new)
    assert [tuple(r) for r in new.collect()] == [("c", None)]


def test_reports_of_a_day_are_shuffled_once(spark, small_dir):
    assert _plan(jobs.case_doc_revisions(spark, small_dir)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["season_summary", "peak_weeks"])
def test_seasons_are_looked_up_per_week_not_per_day(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "Window" not in plan, plan  # differencing daily totals ended with the stored weeks
