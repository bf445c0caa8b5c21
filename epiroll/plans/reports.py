"""Report series: dated positive weeks, the seasonal report and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiroll import settings
from epiroll.functions import month_label, season_of, season_start_of, thousands_label, week_id_to_monday
from epiroll.operators.rollups import weekly_ili_total


def case_series(cases_weekly: DataFrame) -> DataFrame:
    """Positive weekly new cases with the Monday each week id names.

    Zero, negative and NULL weeks are dropped, as are ids that do not decode.
    Both ids of a New Year week stay, with the same ``week_start``.
    """
    dated = cases_weekly.select("series", "week_id", week_id_to_monday("week_id").alias("week_start"), "weekly_cases")
    return dated.filter((F.col("weekly_cases") > 0) & F.col("week_start").isNotNull())


def for_region(df: DataFrame, region_key: int) -> DataFrame:
    """Rows of one region key (a filter Spark pushes down to the scan)."""
    return df.filter(F.col("region_key") == region_key)


def ili_series(ili_weekly: DataFrame) -> DataFrame:
    """Positive weekly ILI totals per region key, dated by decoding the week id.

    The stored id is Sunday-based and is decoded as if it were Monday-based,
    so ``week_start`` is the Monday after the epiweek's Sunday in most years.
    """
    totals = weekly_ili_total(ili_weekly)
    dated = totals.select("region_key", "week_id", week_id_to_monday("week_id").alias("week_start"), "total_ili")
    return dated.filter((F.col("total_ili") > 0) & F.col("week_start").isNotNull())


def seasonal_report(cases_weekly: DataFrame, ili_weekly: DataFrame, region_codes: DataFrame,
                    seasons=settings.SEASONS) -> DataFrame:
    """One long table of the case and ILI series of every region with a case series.

    ``measure`` is 'cases' (series = the region's case series) or 'ili'
    (series = the same code, value = the region's ILI total).  Seasons and
    labels are projections; the region dimension is small and broadcast.
    """
    regions = F.broadcast(region_codes.filter(F.col("case_series").isNotNull()).select("region_key", "case_series"))
    cases = case_series(cases_weekly).join(
        regions.select(F.col("case_series").alias("series")).distinct(), "series", "left_semi"
    ).select(F.lit("cases").alias("measure"), "series", "week_id", "week_start", F.col("weekly_cases").alias("value"))
    ili = ili_series(ili_weekly).join(regions, "region_key").select(
        F.lit("ili").alias("measure"), F.col("case_series").alias("series"), "week_id", "week_start",
        F.col("total_ili").alias("value"),
    )
    both = cases.unionByName(ili)
    return both.select(
        "measure",
        "series",
        "week_id",
        "week_start",
        F.col("value").cast("long").alias("value"),
        thousands_label("value").alias("value_label"),
        season_of("week_start", seasons).alias("season"),
        month_label("week_start").alias("month_label"),
    )


def season_summary(report: DataFrame) -> DataFrame:
    """Weeks, total and mean value of each report series per season label."""
    tagged = report.filter(F.col("season").isNotNull())
    return tagged.groupBy("measure", "series", "season").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("value").cast("long").alias("total"),
        (F.sum("value") / F.count(F.lit(1))).cast("double").alias("mean_value"),
    )


def peak_weeks(report: DataFrame, seasons=settings.SEASONS) -> DataFrame:
    """Highest week of each report series within each season interval; ties to the smaller id."""
    tagged = report.filter(F.col("season").isNotNull()).withColumn(
        "season_start", season_start_of("week_start", seasons)
    )
    best = tagged.groupBy("measure", "series", "season_start").agg(
        F.max_by(
            F.struct("season", "week_id", "week_start", "value"),
            F.struct(F.col("value"), (-F.col("week_id")).alias("neg_week")),
        ).alias("_p")
    )
    return best.select(
        "measure", "series", "season_start", "_p.season", "_p.week_id", "_p.week_start", "_p.value"
    )


def top_weeks(cases_weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` weeks with the most new cases per series, ranked 1 to ``k``.

    A series has at most one row per week id of the study range, so the
    ranking window per series is small.
    """
    w = Window.partitionBy("series").orderBy(F.col("weekly_cases").desc(), F.col("week_id").asc())
    ranked = cases_weekly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("series", "rank", "week_id", "weekly_cases")


def rolling_four_weeks(cases_weekly: DataFrame) -> DataFrame:
    """Weekly new cases with the sum over the week and the three weeks before it.

    The frame is by date (21 days back to the week's Monday), so both ids of a
    New Year week count.
    """
    dated = cases_weekly.select(
        "series", "week_id", week_id_to_monday("week_id").alias("week_start"), "weekly_cases"
    ).filter(F.col("week_start").isNotNull())
    day_no = F.datediff("week_start", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("series").orderBy(day_no).rangeBetween(-21, 0)
    return dated.withColumn("cases_4w", F.sum("weekly_cases").over(w).cast("long"))


def share_of_national(cases_weekly: DataFrame, national: str = settings.NATIONAL_SERIES) -> DataFrame:
    """Each series' weekly new cases as a share of the national series' same week.

    The national series has one row per week of the calendar, so it is broadcast.
    ``cases_weekly`` is read twice and should be a stored table.
    """
    nat = F.broadcast(cases_weekly.filter(F.col("series") == national).select(
        "week_id", F.col("weekly_cases").alias("us_cases")
    ))
    others = cases_weekly.filter(F.col("series") != national)
    joined = others.join(nat, "week_id", "left")
    share = F.when(F.col("us_cases").isNotNull() & (F.col("us_cases") != 0),
                   F.col("weekly_cases").cast("double") / F.col("us_cases").cast("double"))
    return joined.select("series", "week_id", "weekly_cases", "us_cases", share.alias("share"))


def ili_share_of_national(ili_weekly: DataFrame, national_key: int = settings.NATIONAL_REGION_KEY) -> DataFrame:
    """Each region's ILI count as a share of the national region on the same epiweek date."""
    nat = ili_weekly.filter(F.col("region_key") == national_key).select("date", F.col("num_ili").alias("nat_ili"))
    others = ili_weekly.filter(F.col("region_key") != national_key)
    joined = others.join(nat, "date", "left")
    share = F.when(
        F.col("num_ili").isNotNull() & F.col("nat_ili").isNotNull() & (F.col("nat_ili") != 0),
        F.col("num_ili").cast("double") / F.col("nat_ili").cast("double"),
    )
    return joined.select("region_key", "date", "num_ili", "nat_ili", share.alias("share"))


def region_charts(cases: DataFrame, ili: DataFrame, region_codes: DataFrame, region_key: int) -> DataFrame:
    """The case and ILI series of one region (``measure``, ``week_id``, ``week_start``, ``value``) in chart order."""
    chosen = region_codes.filter(F.col("region_key") == region_key).select(F.col("case_series").alias("series"))
    own_cases = cases.join(F.broadcast(chosen), "series", "left_semi")
    own_ili = ili.filter(F.col("region_key") == region_key)
    rows = own_cases.select(F.lit("cases").alias("measure"), "week_id", "week_start", F.col("weekly_cases").cast("long").alias("value"))
    return rows.unionByName(
        own_ili.select(F.lit("ili").alias("measure"), "week_id", "week_start", F.col("total_ili").cast("long").alias("value"))
    ).orderBy("measure", "week_id")


def latest_population(estimates: DataFrame) -> DataFrame:
    """The usable population estimate released last, per series and year."""
    usable = estimates.filter(F.col("population") > 0)
    return usable.groupBy("series", "year").agg(F.max_by("population", F.struct("released", "estimate_id")).alias("population"))


def weekly_incidence(cases_weekly: DataFrame, estimates: DataFrame) -> DataFrame:
    """Weekly new cases per 100,000 residents, by the latest usable estimate for the series and the week id's year."""
    weeks = cases_weekly.withColumn("year", F.floor(F.col("week_id") / 100).cast("int"))
    return weeks.join(latest_population(estimates), ["series", "year"], "left").select(
        "series", "week_id", "weekly_cases", "population",
        (F.col("weekly_cases") * F.lit(100000.0) / F.col("population")).alias("cases_per_100k"))
