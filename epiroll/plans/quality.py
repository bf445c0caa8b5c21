"""Data-quality reports over the landed feeds and the first-write-wins tables.

Every report is one or two aggregations keyed by the natural key of its feed,
with partial aggregation before the shuffle, so copies and re-deliveries of a
hot key are combined inside each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiroll import settings
from epiroll.operators.rollups import in_date_range
from epiroll.sources import feeds


def weather_conflicts(rows: DataFrame) -> DataFrame:
    """Station-days delivered with differing temperatures, and the delivery kept.

    ``versions`` counts distinct (tavg, tmin, tmax) triples, NULLs equal.
    """
    w = feeds.read_weather(rows)
    triple = F.struct("tavg", "tmin", "tmax")
    per_key = w.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(triple).alias("versions"),
        F.min_by(F.struct("feed_file", "pos"), F.struct(*feeds.WEATHER_ORDER)).alias("_k"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        "location", "date", "rows", "versions", F.col("_k.feed_file").alias("kept_file"),
        F.col("_k.pos").alias("kept_pos"),
    )


def weather_repeated_rows(rows: DataFrame) -> DataFrame:
    """Landed rows occurring more than once, identical in every column (NaN equals NaN)."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select("feed_file", "pos", "copies")


def weather_gaps(weather_daily: DataFrame, start: dt.date = settings.STUDY_START,
                 end: dt.date = settings.STUDY_END) -> DataFrame:
    """Per station, days missing between its first and last stored in-range day."""
    days = in_date_range(weather_daily, "date", start, end)
    span = days.groupBy("location").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("stored")
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("long")
    return span.select(
        "location", "first_date", "last_date", expected.alias("expected"), "stored",
        (expected - F.col("stored")).alias("missing"),
    )


def case_doc_revisions(feed: DataFrame) -> DataFrame:
    """Series-days whose non-NULL cumulative total differs between reports.

    Reports are shuffled once, by series and day.  Counting distinct documents and distinct totals in one
    aggregate would send each of them several times.
    """
    rows = feed.filter(F.col("cases").isNotNull()).repartition("series", "date")
    of_document = Window.partitionBy("series", "date", "doc_id").orderBy("pos")
    first_of_document = (F.row_number().over(of_document) == 1) & F.col("doc_id").isNotNull()
    order = F.struct(*feeds.CASE_ORDER)
    per_total = rows.withColumn("new_doc", first_of_document.cast("long")).groupBy("series", "date", "cases").agg(
        F.sum("new_doc").alias("docs"), F.min(order).alias("first"), F.max(order).alias("last"))
    per_key = per_total.groupBy("series", "date").agg(
        F.sum("docs").alias("docs"),
        F.count(F.lit(1)).alias("values"),
        F.min("cases").alias("min_cases"),
        F.max("cases").alias("max_cases"),
        F.min_by("cases", "first").alias("first_cases"),
        F.max_by("cases", "last").alias("last_cases"),
    )
    return per_key.filter(F.col("values") > 1)


def latest_ili(feed: DataFrame) -> DataFrame:
    """Latest reported ILI count per exact region and epiweek, NULL counts included."""
    order = F.struct(*feeds.ILI_ORDER)
    return feed.groupBy("region", "epiweek").agg(
        F.max_by(F.struct("num_ili", "envelope_id"), order).alias("_l"), F.count(F.lit(1)).alias("reports")
    ).select("region", "epiweek", "_l.num_ili", "_l.envelope_id", "reports")


def ili_revisions(feed: DataFrame) -> DataFrame:
    """Region-epiweeks whose non-NULL ILI count changed between reports."""
    rows = feed.filter(F.col("num_ili").isNotNull())
    order = F.struct(*feeds.ILI_ORDER)
    per_key = rows.groupBy("region", "epiweek").agg(
        F.count_distinct("num_ili").alias("values"),
        F.min_by("num_ili", order).alias("first_ili"),
        F.max_by("num_ili", order).alias("last_ili"),
    )
    return per_key.filter(F.col("values") > 1).withColumn("change", F.col("last_ili") - F.col("first_ili"))


def series_coverage(cases_daily: DataFrame) -> DataFrame:
    """Per case series: stored span, stored days, NULL totals and missing days."""
    span = cases_daily.groupBy("series").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("stored"),
        F.count_if(F.col("cases").isNull()).alias("null_cases"),
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("long")
    return span.withColumn("missing", expected - F.col("stored"))


def missing_readings(weather_daily: DataFrame) -> DataFrame:
    """Per station, stored days lacking each temperature reading."""
    return weather_daily.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("tavg").isNull()).alias("tavg_missing"),
        F.count_if(F.col("tmin").isNull()).alias("tmin_missing"),
        F.count_if(F.col("tmax").isNull()).alias("tmax_missing"),
        F.count_if(F.col("tavg").isNull() & F.col("tmin").isNull() & F.col("tmax").isNull()).alias("all_missing"),
    )


def late_weather_rows(rows: DataFrame, late_days: int = 30) -> DataFrame:
    """Per station, landed rows that arrived more than ``late_days`` after their day."""
    delay = F.datediff(F.to_date("landed_at"), F.col("time"))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def feed_freshness(rows: DataFrame, case_docs: DataFrame) -> DataFrame:
    """Latest day covered and latest arrival per weather station and case series."""
    weather = rows.groupBy("location").agg(
        F.max("time").alias("last_date"), F.max("landed_at").alias("last_arrival")
    ).select(F.lit("weather").alias("feed"), F.col("location").alias("name"), "last_date", "last_arrival")
    covered = feeds.doc_coverage(case_docs).groupBy("series").agg(
        F.max("entries").alias("entries"), F.max("last_date").alias("last_date"), F.max("fetched_at").alias("last_arrival"))
    cases = covered.filter((F.col("entries") > 0) & F.col("series").isNotNull()).select(
        F.lit("cases").alias("feed"), F.col("series").alias("name"), "last_date", "last_arrival"
    )
    return weather.unionByName(cases)
