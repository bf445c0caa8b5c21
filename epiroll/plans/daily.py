"""The stored tables as pure functions of the landed feeds.

These build, in one pass over all input, the same tables the loaders write
incrementally: first-write-wins daily tables and their weekly rollups.  They
are what the analytical jobs read, and what the loaders are checked against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiroll import settings
from epiroll.functions import epiweek_start, sunday_week_id
from epiroll.operators.keyed import first_by_order, last_by_order
from epiroll.operators.rollups import cumulative_to_daily, weekly_new_cases, weekly_temperature
from epiroll.sources import feeds

WEATHER_KEY = ("location", "date")
WEATHER_VALUES = ("tavg", "tmin", "tmax")
CASES_KEY = ("series", "date")
ILI_KEY = ("region_key", "date")


def weather_daily(rows: DataFrame) -> DataFrame:
    """First-write-wins daily weather: one row per exact ``(location, date)``."""
    return first_by_order(feeds.read_weather(rows), WEATHER_KEY, feeds.WEATHER_ORDER, WEATHER_VALUES)


def cases_daily(docs: DataFrame) -> DataFrame:
    """First-write-wins cumulative totals: one row per ``(series, date)``, NULLs kept."""
    return first_by_order(feeds.read_case_feed(docs), CASES_KEY, feeds.CASE_ORDER, ("cases",))


def cases_daily_versions(docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """First-write-wins totals per ``(series, date)``, now and as of a moment, from one pass over the documents.

    ``now`` and ``then`` are structs holding ``cases``; ``then`` is NULL for days first reported later.
    """
    order = F.struct(*feeds.CASE_ORDER)
    known = F.col("fetched_at") < F.lit(as_of).cast("timestamp_ntz")
    return feeds.read_case_feed(docs).groupBy(*CASES_KEY).agg(
        F.min_by(F.struct("cases"), order).alias("now"),
        F.min_by(F.struct("cases"), F.when(known, order)).alias("then"),
    )


def latest_daily_cases(docs: DataFrame) -> DataFrame:
    """Last-write-wins cumulative totals with the document that reported them."""
    return last_by_order(feeds.read_case_feed(docs), CASES_KEY, feeds.CASE_ORDER, ("cases", "doc_id"))


def ili_entries(
    envelopes: DataFrame,
    region_codes: DataFrame,
    first: int = settings.ILI_EPIWEEK_FIRST,
    last: int = settings.ILI_EPIWEEK_LAST,
) -> DataFrame:
    """Loadable ILI entries: known region, epiweek in range, with key, date and week id.

    ``date`` is the Sunday starting the MMWR week and ``week_id`` its
    Sunday-based id.  The source order columns are kept.
    """
    codes = F.broadcast(region_codes.select("region", "region_key"))
    kept = feeds.read_ili_feed(envelopes).filter(F.col("epiweek").between(first, last)).join(codes, "region")
    dated = kept.withColumn("date", epiweek_start("epiweek")).filter(F.col("date").isNotNull())
    return dated.withColumn("week_id", sunday_week_id("date"))


def ili_weekly(envelopes: DataFrame, region_codes: DataFrame) -> DataFrame:
    """First-write-wins ILI table keyed by ``(region_key, date)``."""
    entries = ili_entries(envelopes, region_codes)
    return first_by_order(entries, ILI_KEY, feeds.ILI_ORDER, ("week_id", "num_ili"))


def weather_weekly(daily: DataFrame, start: dt.date = settings.STUDY_START, end: dt.date = settings.STUDY_END) -> DataFrame:
    """Weekly Fahrenheit means per location and Monday week of in-range stored days."""
    return weather_weekly_columns(weekly_temperature(daily, ("location",), start, end))


def weather_weekly_columns(df: DataFrame) -> DataFrame:
    return df.select("location", "week_id", "tavg_f", "tmin_f", "tmax_f")


def cases_weekly(daily: DataFrame, start: dt.date = settings.STUDY_START, end: dt.date = settings.STUDY_END) -> DataFrame:
    """Weekly new cases per series and Monday week from first-write-wins totals."""
    return weekly_new_cases(cumulative_to_daily(daily, ("series",), "cases", start, end), ("series",))
