"""One function per job: ``job(spark, input_dir) -> DataFrame``.

``input_dir`` holds the landed feeds as ``<table>.parquet``: ``weather_rows``,
``places``, ``case_docs``, ``ili_envelopes`` and ``region_codes``.  Jobs that
write tables create a fresh store under the session's shared checkpoint
folder and return what they wrote, read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiroll import functions as fx
from epiroll import settings
from epiroll.operators.rollups import cumulative_to_daily as difference_totals
from epiroll.operators.rollups import weekly_ili_total as ili_totals
from epiroll.plans import analysis, daily, loading, quality, reports
from epiroll.session import feed_table, fresh_store_dir, written
from epiroll.sources import feeds
from epiroll.sources.store import TableStore

AS_OF = dt.datetime(2021, 6, 1)


def _t(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return feed_table(spark, input_dir, name)


def _weather_daily(spark, input_dir):
    return daily.weather_daily(_t(spark, input_dir, "weather_rows"))


def _cases_daily(spark, input_dir):
    return daily.cases_daily(_t(spark, input_dir, "case_docs"))


def _daily_cases(spark, input_dir):
    return difference_totals(_cases_daily(spark, input_dir))


def _cases_weekly(spark, input_dir):
    return daily.cases_weekly(_cases_daily(spark, input_dir))


def _complete_case_weeks(spark, input_dir):
    return analysis.complete_weeks(_cases_weekly(spark, input_dir), _daily_cases(spark, input_dir))


def _ili_weekly(spark, input_dir):
    return daily.ili_weekly(_t(spark, input_dir, "ili_envelopes"), _t(spark, input_dir, "region_codes"))


def _observed_days(spark, input_dir):
    return _t(spark, input_dir, "weather_rows").select(F.col("time").alias("date")).distinct()


def _store(spark, name):
    return TableStore(spark, fresh_store_dir(spark, name))


# ---------------------------------------------------------------- calendars


def week_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three week calendars of every observed weather day."""
    return _observed_days(spark, input_dir).select(
        "date",
        fx.monday_week_id("date").alias("monday_week_id"),
        fx.sunday_week_id("date").alias("sunday_week_id"),
        fx.epiweek("date").alias("epiweek"),
    )


def epiweek_start(spark: SparkSession, input_dir: str) -> DataFrame:
    """The Sunday starting each epiweek code found in the ILI responses."""
    entries = _t(spark, input_dir, "ili_envelopes").select(F.explode("epidata").alias("e"))
    codes = entries.select(F.col("e.epiweek").alias("epiweek")).filter(F.col("epiweek").isNotNull()).distinct()
    return codes.select("epiweek", fx.epiweek_start("epiweek").alias("week_start"))


def week_id_to_monday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode every Monday- and Sunday-based week id of the observed days."""
    days = _observed_days(spark, input_dir)
    ids = days.select(fx.monday_week_id("date").alias("week_id")).unionByName(
        days.select(fx.sunday_week_id("date").alias("week_id"))
    ).distinct()
    return ids.select("week_id", fx.week_id_to_monday("week_id").alias("week_start"))


def tag_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Season label of every observed weather day."""
    return _observed_days(spark, input_dir).select("date", fx.season_of("date").alias("season"))


# ---------------------------------------------------------------- feeds


def read_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    return feeds.read_weather(_t(spark, input_dir, "weather_rows"))


def read_case_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    return feeds.read_case_feed(_t(spark, input_dir, "case_docs")).drop("fetched_at")


def case_feed_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    return feeds.case_feed_rejects(_t(spark, input_dir, "case_docs"))


def read_ili_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    return feeds.read_ili_feed(_t(spark, input_dir, "ili_envelopes")).drop("requested_at")


def ili_feed_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    return feeds.ili_feed_rejects(_t(spark, input_dir, "ili_envelopes"))


def ili_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    return feeds.ili_scope(read_ili_feed(spark, input_dir))


def encode_region(spark: SparkSession, input_dir: str) -> DataFrame:
    coded = feeds.encode_region(read_ili_feed(spark, input_dir), _t(spark, input_dir, "region_codes"))
    return coded.select("envelope_id", "pos", "region", "region_key")


def weather_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine landed rows of unknown stations; returns the quarantine table."""
    store = _store(spark, "weather_orphans")
    store.ensure_tables(["weather_orphans", "load_commits"])
    orphans = feeds.weather_orphans(_t(spark, input_dir, "weather_rows"), _t(spark, input_dir, "places"))
    load_id = store.next_load()
    store.write("weather_orphans", orphans, load_id)
    store.commit(load_id, ["weather_orphans"])
    return store.read("weather_orphans")


# ---------------------------------------------------------------- first-write-wins tables


def insert_if_absent_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    return _weather_daily(spark, input_dir)


def insert_if_absent_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return _cases_daily(spark, input_dir)


def latest_daily_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return daily.latest_daily_cases(_t(spark, input_dir, "case_docs"))


def daily_fahrenheit(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.daily_fahrenheit(_weather_daily(spark, input_dir))


def cumulative_to_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    return _daily_cases(spark, input_dir)


def upsert_latest_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.upsert_latest_weeks(feeds.read_case_feed(_t(spark, input_dir, "case_docs")))


def weekly_ili_total(spark: SparkSession, input_dir: str) -> DataFrame:
    return ili_totals(_ili_weekly(spark, input_dir))


# ---------------------------------------------------------------- loads into a store


def load_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full weather load; returns the weekly table."""
    store = _store(spark, "load_weather")
    loading.load_weather(store, _t(spark, input_dir, "weather_rows"))
    return store.read("weather_weekly")


def load_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full case load; returns the weekly table."""
    store = _store(spark, "load_cases")
    loading.load_cases(store, _t(spark, input_dir, "case_docs"))
    return store.read("cases_weekly")


def load_ili(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full ILI load; returns the keyed ILI table."""
    store = _store(spark, "load_ili")
    loading.load_ili(store, _t(spark, input_dir, "ili_envelopes"), _t(spark, input_dir, "region_codes"))
    return store.read("ili_weekly")


def _loaded_store(spark, input_dir, name) -> TableStore:
    store = _store(spark, name)
    loading.load_all(
        store,
        _t(spark, input_dir, "weather_rows"),
        _t(spark, input_dir, "case_docs"),
        _t(spark, input_dir, "ili_envelopes"),
        _t(spark, input_dir, "region_codes"),
    )
    return store


def load_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full load of all three feeds; returns one report row per dataset."""
    return _loaded_store(spark, input_dir, "load_all").read("load_ledger")


def catch_up_load(spark: SparkSession, input_dir: str, until: dt.datetime = dt.datetime(2022, 1, 1)) -> DataFrame:
    """Load what had arrived before ``until``, then everything; returns the report rows of both loads."""
    store = _store(spark, "catch_up_load")
    feeds_by_arrival = (("weather_rows", "landed_at"), ("case_docs", "fetched_at"), ("ili_envelopes", "requested_at"))
    whole = [_t(spark, input_dir, name) for name, _ in feeds_by_arrival]
    early = [rows.filter(F.col(arrival) < F.lit(until)) for rows, (_, arrival) in zip(whole, feeds_by_arrival)]
    for arrived in (early, whole):
        loading.load_all(store, *arrived, _t(spark, input_dir, "region_codes"))
    return store.read("load_ledger")


def audit_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full load, then the check of the tables the report needs."""
    return loading.audit_tables(_loaded_store(spark, input_dir, "audit_tables"))


def row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full load, then stored rows per table and series key."""
    return loading.stored_row_counts(_loaded_store(spark, input_dir, "row_counts"))


def staged_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged loading with one run counter per station; returns the ledger."""
    return loading.staged_backfill(_store(spark, "staged_backfill"), _t(spark, input_dir, "weather_rows"))


def staged_case_ili_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged loading of cases (one run counter per series) and ILI (one for all regions); returns a row per run."""
    return loading.staged_case_ili_backfill(
        _store(spark, "staged_case_ili_backfill"),
        *(_t(spark, input_dir, name) for name in ("case_docs", "ili_envelopes", "region_codes")),
    )


# ---------------------------------------------------------------- report


def case_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.case_series(_cases_weekly(spark, input_dir))


def ili_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.ili_series(_ili_weekly(spark, input_dir))


def _report(spark, input_dir):
    # Stored weeks keep Spark from decoding the week and looking up its season once for every day.
    return reports.seasonal_report(
        written(_cases_weekly(spark, input_dir), "cases-weekly"), _ili_weekly(spark, input_dir), _t(spark, input_dir, "region_codes")
    )


def seasonal_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load of cases and ILI, table check, then the report written to the store and read back."""
    store = _store(spark, "seasonal_report")
    codes = _t(spark, input_dir, "region_codes")
    loading.load_cases(store, _t(spark, input_dir, "case_docs"))
    loading.load_ili(store, _t(spark, input_dir, "ili_envelopes"), codes)
    loading.audit_tables(store)
    report = reports.seasonal_report(
        store.read("cases_weekly"), store.read("ili_weekly"), codes
    )
    load_id = store.next_load()
    store.write("seasonal_report", report, load_id)
    store.commit(load_id, ["seasonal_report"])
    return store.read("seasonal_report")


def region_charts(spark: SparkSession, input_dir: str, region_key: int = 1) -> DataFrame:
    """Weekly new cases and ILI totals of one region, cases first, in week order."""
    return reports.region_charts(
        case_series(spark, input_dir), ili_series(spark, input_dir), _t(spark, input_dir, "region_codes"), region_key)


def weekly_incidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly new cases per 100,000 residents of every series."""
    return reports.weekly_incidence(_cases_weekly(spark, input_dir), _t(spark, input_dir, "population_estimates"))


def city_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly temperatures of six cities, from the nearest station with a reading on each day."""
    return analysis.city_weather(_weather_daily(spark, input_dir), _t(spark, input_dir, "places"))


def ili_nowcast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest weekly ILI counts, corrected for reports still to come."""
    return analysis.ili_nowcast(daily.ili_entries(_t(spark, input_dir, "ili_envelopes"), _t(spark, input_dir, "region_codes")))


def weekly_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cases, ILI, temperature and rates of every region and epidemiological week, side by side."""
    return analysis.weekly_panel(
        _t(spark, input_dir, "region_codes"), _daily_cases(spark, input_dir), _ili_weekly(spark, input_dir),
        _weather_daily(spark, input_dir), _t(spark, input_dir, "places"), _t(spark, input_dir, "population_estimates"),
    )


def season_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.season_summary(_report(spark, input_dir))


def peak_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.peak_weeks(_report(spark, input_dir))


def top_case_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_weeks(_cases_weekly(spark, input_dir))


def rolling_four_week_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.rolling_four_weeks(_cases_weekly(spark, input_dir))


def share_of_national(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.share_of_national(written(_cases_weekly(spark, input_dir), "cases-weekly"))


def ili_share_of_national(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.ili_share_of_national(_ili_weekly(spark, input_dir))


# ---------------------------------------------------------------- data quality


def weather_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.weather_conflicts(_t(spark, input_dir, "weather_rows"))


def weather_repeated_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.weather_repeated_rows(_t(spark, input_dir, "weather_rows"))


def weather_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.weather_gaps(_weather_daily(spark, input_dir))


def case_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.case_corrections(_daily_cases(spark, input_dir))


def case_doc_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.case_doc_revisions(feeds.read_case_feed(_t(spark, input_dir, "case_docs")))


def latest_ili(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.latest_ili(feeds.read_ili_feed(_t(spark, input_dir, "ili_envelopes")))


def ili_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.ili_revisions(feeds.read_ili_feed(_t(spark, input_dir, "ili_envelopes")))


def series_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.series_coverage(_cases_daily(spark, input_dir))


def missing_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.missing_readings(_weather_daily(spark, input_dir))


def late_weather_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.late_weather_rows(_t(spark, input_dir, "weather_rows"))


def feed_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.feed_freshness(_t(spark, input_dir, "weather_rows"), _t(spark, input_dir, "case_docs"))


# ---------------------------------------------------------------- revisions over fetch time


def _cases_weekly_as_of(spark, input_dir, as_of: dt.datetime):
    docs = _t(spark, input_dir, "case_docs").filter(F.col("fetched_at") < F.lit(as_of).cast("timestamp_ntz"))
    return daily.cases_weekly(daily.cases_daily(docs))


def cases_weekly_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    return _cases_weekly_as_of(spark, input_dir, AS_OF)


def late_case_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    versions = written(daily.cases_daily_versions(_t(spark, input_dir, "case_docs"), AS_OF), "case-versions")
    then, now = (
        daily.cases_weekly(versions.filter(F.col(version).isNotNull()).select("series", "date", f"{version}.cases"))
        for version in ("then", "now")
    )
    return analysis.weekly_change(then, now)


# ---------------------------------------------------------------- weather beside ILI and cases


def epiweek_temperature(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.epiweek_temperature(_weather_daily(spark, input_dir))


def epiweek_new_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.epiweek_new_cases(_daily_cases(spark, input_dir))


def weekly_temperature_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.weekly_temperature_by_region(_weather_daily(spark, input_dir), _t(spark, input_dir, "places"))


def _ili_temps(spark, input_dir):
    return analysis.ili_temperature_weekly(
        _ili_weekly(spark, input_dir), _t(spark, input_dir, "region_codes"), _weather_daily(spark, input_dir),
        _t(spark, input_dir, "places"),
    )


def ili_temperature_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    return _ili_temps(spark, input_dir)


def ili_temperature_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.ili_temperature_correlation(_ili_temps(spark, input_dir))


def ili_temperature_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.ili_temperature_regression(_ili_temps(spark, input_dir))


def cases_ili_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.cases_ili_weekly(
        _ili_weekly(spark, input_dir), _t(spark, input_dir, "region_codes"), _daily_cases(spark, input_dir)
    )


def case_ili_lag_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.case_ili_lag_correlation(cases_ili_weekly(spark, input_dir))


def season_temperature(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.season_temperature(_weather_daily(spark, input_dir))


def approx_weekly_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.approx_weekly_stations(_weather_daily(spark, input_dir))


def approx_temperature_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.approx_temperature_quantiles(_weather_daily(spark, input_dir))


def approx_case_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.approx_case_quantiles(_cases_weekly(spark, input_dir))


def weekly_case_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.weekly_case_forecast(_complete_case_weeks(spark, input_dir))


def ili_seasonal_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.ili_seasonal_baseline(_ili_weekly(spark, input_dir))


def ili_epidemic_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.ili_epidemic_spells(analysis.ili_seasonal_baseline(_ili_weekly(spark, input_dir)))


def weekly_case_forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.weekly_case_forecast_backtest(_complete_case_weeks(spark, input_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "fx", "settings", "dt", "analysis", "daily", "loading", "quality",
    "reports", "feeds", "TableStore", "fresh_store_dir", "feed_table", "AS_OF", "annotations",
    "difference_totals", "ili_totals",
}]
