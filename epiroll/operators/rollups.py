"""Daily-to-weekly rollups and the cumulative-to-daily difference.

Keys are parameters: a rollup groups by ``keys`` plus a week id, so any
number of series, stations or regions is handled by one shuffle on those
columns, with partial aggregation before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiroll import settings
from epiroll.functions import celsius_to_fahrenheit, monday_week_id


def in_date_range(df: DataFrame, column: str = "date", start: dt.date = settings.STUDY_START,
                  end: dt.date = settings.STUDY_END) -> DataFrame:
    """Rows whose ``column`` lies within ``[start, end]``."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def cumulative_to_daily(
    totals: DataFrame,
    keys: Sequence[str] = ("series",),
    value: str = "cases",
    start: dt.date = settings.STUDY_START,
    end: dt.date = settings.STUDY_END,
) -> DataFrame:
    """Daily increments of a cumulative counter, per series.

    Order matters: NULL totals and out-of-range days are dropped first, so a
    total before the range is never a baseline; then each remaining day is
    differenced against the previous remaining day of its series; the first
    day has no previous and is dropped.  Gaps put the whole change on the next
    kept day and drops give negative values.  The window is partitioned by the
    series key, and a series holds at most one row per calendar day.
    """
    kept = in_date_range(totals, "date", start, end).filter(F.col(value).isNotNull())
    w = Window.partitionBy(*keys).orderBy("date")
    diffed = kept.select(*keys, "date", (F.col(value) - F.lag(value).over(w)).alias("daily_cases"))
    return diffed.filter(F.col("daily_cases").isNotNull()).withColumn("daily_cases", F.col("daily_cases").cast("long"))


def weekly_new_cases(daily: DataFrame, keys: Sequence[str] = ("series",), week: Column | None = None) -> DataFrame:
    """Sum of daily increments per series and Monday-based week id."""
    week = monday_week_id("date") if week is None else week
    return daily.groupBy(*keys, week.alias("week_id")).agg(F.sum("daily_cases").cast("long").alias("weekly_cases"))


def weekly_temperature(
    daily: DataFrame,
    keys: Sequence[str] = ("location",),
    start: dt.date = settings.STUDY_START,
    end: dt.date = settings.STUDY_END,
    week: Column | None = None,
    week_name: str = "week_id",
) -> DataFrame:
    """Weekly means in degrees Fahrenheit of the daily mean, minimum and maximum.

    Each column skips its own NULLs and is NULL when the week has none.
    """
    week = monday_week_id("date") if week is None else week
    days = in_date_range(daily, "date", start, end)
    return days.groupBy(*keys, week.alias(week_name)).agg(
        F.avg(celsius_to_fahrenheit("tavg")).alias("tavg_f"),
        F.avg(celsius_to_fahrenheit("tmin")).alias("tmin_f"),
        F.avg(celsius_to_fahrenheit("tmax")).alias("tmax_f"),
    )


TEMPERATURES = ("tavg", "tmin", "tmax")
MICRO = 1_000_000


def temperature_sums(days: DataFrame, keys: Sequence[str], week: Column, week_name: str = "week_id") -> DataFrame:
    """Per key and week: the sum and count of each Fahrenheit reading (NULLs skipped).

    Sums and counts add up across batches of new days, so a weekly mean can
    be maintained without reading the days already rolled up.  Readings are
    summed as whole millionths of a degree in 64-bit integers, so the sums
    do not depend on the order rows are added in (a week gets the same mean
    however its days were batched) and stay in fixed-width aggregation
    buffers.  Readings with up to six decimals are represented exactly.
    """
    sums = []
    for c in TEMPERATURES:
        micro = F.round(celsius_to_fahrenheit(c) * MICRO).cast("long")
        sums += [F.sum(micro).alias(f"{c}_sum"), F.count(micro).alias(f"{c}_n")]
    return days.groupBy(*keys, week.alias(week_name)).agg(*sums)


def merge_temperature_sums(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up sums and counts of the same key and week."""
    return parts.groupBy(*keys).agg(
        *[agg for c in TEMPERATURES
          for agg in (F.sum(f"{c}_sum").alias(f"{c}_sum"), F.sum(f"{c}_n").alias(f"{c}_n"))]
    )


def temperature_means(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weekly means from sums and counts; NULL where a reading had no values."""
    return sums.select(
        *keys,
        *[F.when(F.col(f"{c}_n") > 0,
                 F.col(f"{c}_sum").cast("double") / (F.col(f"{c}_n").cast("double") * MICRO)).alias(f"{c}_f")
          for c in TEMPERATURES],
    )


def weekly_ili_total(ili_weekly: DataFrame) -> DataFrame:
    """Sum of stored ILI counts and stored rows per region key and week id."""
    return ili_weekly.groupBy("region_key", "week_id").agg(
        F.sum("num_ili").cast("long").alias("total_ili"), F.count(F.lit(1)).alias("rows")
    )


def row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def order_by_week(df: DataFrame, keys: Sequence[str] = (), week: str = "week_id") -> DataFrame:
    """Rows in ascending key and week order, for presentation.

    A global sort is a range-partitioned shuffle, so jobs leave their output
    unordered and a caller sorts once, at the very end, when it needs order.
    """
    return df.orderBy(*keys, week)
