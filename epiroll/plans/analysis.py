"""Analyses that line the feeds up: epiweek rollups, weather beside ILI, statistics.

Temperature is always aggregated per station and week *before* it meets the
station or region dimension, so a station delivered far more often than the
others is reduced to one row per week inside each task, and the joins that
follow are between small, aggregated sides keyed on ``(region, week)``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiroll import settings
from epiroll.functions import (
    celsius_to_fahrenheit,
    epiweek,
    epiweek_sunday,
    monday_week_id,
    season_of,
    season_start_of,
    week_id_to_monday,
)
from epiroll.operators.keyed import first_by_order, last_by_order
from epiroll.operators.rollups import cumulative_to_daily, in_date_range, weekly_new_cases
from epiroll.plans.reports import latest_population

# ---------------------------------------------------------------- weekly rollups


def daily_fahrenheit(weather_daily: DataFrame) -> DataFrame:
    """Daily table with the three temperatures in degrees Fahrenheit."""
    return weather_daily.select(
        "location", "date",
        celsius_to_fahrenheit("tavg").alias("tavg_f"),
        celsius_to_fahrenheit("tmin").alias("tmin_f"),
        celsius_to_fahrenheit("tmax").alias("tmax_f"),
    )


def epiweek_temperature(weather_daily: DataFrame, start: dt.date = settings.STUDY_START,
                        end: dt.date = settings.STUDY_END) -> DataFrame:
    """Weekly Fahrenheit means and stored days per station and MMWR epiweek."""
    days = in_date_range(weather_daily, "date", start, end)
    return days.groupBy("location", epiweek("date").alias("epiweek")).agg(
        F.avg(celsius_to_fahrenheit("tavg")).alias("tavg_f"),
        F.avg(celsius_to_fahrenheit("tmin")).alias("tmin_f"),
        F.avg(celsius_to_fahrenheit("tmax")).alias("tmax_f"),
        F.count(F.lit(1)).alias("days"),
    )


def epiweek_new_cases(daily_cases: DataFrame) -> DataFrame:
    """Weekly new cases and differenced days per series and MMWR epiweek."""
    return daily_cases.groupBy("series", epiweek("date").alias("epiweek")).agg(
        F.sum("daily_cases").cast("long").alias("weekly_cases"), F.count(F.lit(1)).alias("days")
    )


def case_corrections(daily_cases: DataFrame) -> DataFrame:
    """Days with a negative daily increment (a downward correction of the total)."""
    return daily_cases.filter(F.col("daily_cases") < 0).withColumn("week_id", monday_week_id("date"))


def _station_week_sums(weather_daily: DataFrame, week_col, week_name: str) -> DataFrame:
    """Per station and week: sums and counts of each Fahrenheit reading (sums in double)."""
    sums = []
    for c in ("tavg", "tmin", "tmax"):
        f = celsius_to_fahrenheit(c)
        sums += [F.sum(f).alias(f"{c}_sum"), F.count(f).alias(f"{c}_n")]
    return weather_daily.groupBy("location", week_col.alias(week_name)).agg(*sums)


def _station_regions(places: DataFrame) -> DataFrame:
    return places.filter(F.col("region").isNotNull()).select("location", "region")


def weekly_temperature_by_region(weather_daily: DataFrame, places: DataFrame,
                                 start: dt.date = settings.STUDY_START,
                                 end: dt.date = settings.STUDY_END) -> DataFrame:
    """Weekly Fahrenheit means over all station-days of each region, Monday weeks."""
    days = in_date_range(weather_daily, "date", start, end)
    per_station = _station_week_sums(days, monday_week_id("date"), "week_id")
    tagged = per_station.join(_station_regions(places), "location")
    agg = tagged.groupBy("region", "week_id").agg(
        *[F.sum(f"{c}_sum").alias(f"{c}_sum") for c in ("tavg", "tmin", "tmax")],
        *[F.sum(f"{c}_n").alias(f"{c}_n") for c in ("tavg", "tmin", "tmax")],
        F.count(F.lit(1)).alias("stations"),
    )
    means = [
        F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum") / F.col(f"{c}_n")).alias(f"{c}_f")
        for c in ("tavg", "tmin", "tmax")
    ]
    return agg.select("region", "week_id", *means, "stations")


def season_temperature(weather_daily: DataFrame, seasons=settings.SEASONS) -> DataFrame:
    """Mean Fahrenheit temperature and stored days per station and season interval."""
    tagged = weather_daily.select(
        "location", "tavg", season_start_of("date", seasons).alias("season_start"),
        season_of("date", seasons).alias("season"),
    ).filter(F.col("season_start").isNotNull())
    return tagged.groupBy("location", "season_start", "season").agg(
        F.count(F.lit(1)).alias("days"), F.avg(celsius_to_fahrenheit("tavg")).alias("tavg_f")
    )


# ---------------------------------------------------------------- weather beside ILI and cases


def _region_week_sums(weather_daily: DataFrame, places: DataFrame) -> DataFrame:
    """Sum and number of Fahrenheit readings of a region's stations per week, dated by its Sunday."""
    per_station = _station_week_sums(weather_daily, epiweek_sunday("date"), "date")
    return per_station.join(_station_regions(places), "location").groupBy("region", "date").agg(
        F.sum("tavg_sum").alias("tavg_sum"), F.sum("tavg_n").alias("station_days")
    )


def ili_temperature_weekly(ili_weekly: DataFrame, region_codes: DataFrame, weather_daily: DataFrame,
                           places: DataFrame) -> DataFrame:
    """Each stored ILI week beside the mean temperature of its region's stations that week.

    An ILI row is dated by the Sunday starting its epiweek, so the days
    ``date`` to ``date + 6`` are exactly the days whose week Sunday is
    ``date``: the match is an equi-join on that Sunday, never on week ids.
    """
    per_region = _region_week_sums(weather_daily, places)
    codes = F.broadcast(region_codes.select("region_key", "region"))
    ili = ili_weekly.join(codes, "region_key").select("region", "date", "num_ili")
    joined = ili.join(per_region, ["region", "date"], "left")
    n = F.coalesce(F.col("station_days"), F.lit(0)).cast("long")
    return joined.select(
        "region", "date", "num_ili",
        F.when(n > 0, F.col("tavg_sum") / n).alias("tavg_f"),
        n.alias("station_days"),
    )


def weekly_panel(region_codes: DataFrame, daily_new_cases: DataFrame, ili_weekly: DataFrame, weather_daily: DataFrame,
                 places: DataFrame, estimates: DataFrame, first: dt.date = settings.ILI_FIRST_SUNDAY,
                 last: dt.date = settings.ILI_LAST_SUNDAY) -> DataFrame:
    """Cases, ILI, temperature and rates per 100,000 residents of every region and week from ``first`` to ``last``.

    Weeks without data are there too, with NULLs.  Every table is summed to
    regions or series and weeks, dated by their Sunday, before it is joined.
    """
    weeks = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS")))
    spine = region_codes.select("region", "region_key", F.col("case_series").alias("series"), weeks.alias("date"))
    cases = daily_new_cases.groupBy("series", epiweek_sunday("date").alias("date")).agg(
        F.sum("daily_cases").alias("new_cases"), F.count("daily_cases").alias("case_days"))
    panel = (
        spine.withColumn("year", F.year("date"))
        .join(cases, ["series", "date"], "left")
        .join(ili_weekly.select("region_key", "date", "num_ili"), ["region_key", "date"], "left")
        .join(_region_week_sums(weather_daily, places), ["region", "date"], "left")
        .join(latest_population(estimates), ["series", "year"], "left")
    )
    rate = F.lit(100000.0) / F.col("population")
    return panel.select(
        "region", epiweek("date").alias("epiweek"), "date", "new_cases", F.coalesce("case_days", F.lit(0)).alias("case_days"),
        "num_ili", F.when(F.col("station_days") > 0, F.col("tavg_sum") / F.col("station_days")).alias("tavg_f"), "population",
        (F.col("new_cases") * rate).alias("cases_per_100k"), (F.col("num_ili") * rate).alias("ili_per_100k"),
        season_of("date").alias("season"),
    )


def _paired(ili_temps: DataFrame) -> DataFrame:
    return ili_temps.filter(F.col("num_ili").isNotNull() & F.col("tavg_f").isNotNull()).select(
        "region", F.col("num_ili").cast("double").alias("y"), F.col("tavg_f").alias("x")
    )


def ili_temperature_correlation(ili_temps: DataFrame) -> DataFrame:
    """Per region, the sample Pearson correlation of weekly ILI and temperature."""
    stats = _paired(ili_temps).groupBy("region").agg(
        F.count(F.lit(1)).alias("weeks"), F.corr("y", "x").alias("r"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
    )
    ok = (F.col("weeks") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("region", "weeks", F.when(ok, F.col("r")).alias("r"))


def ili_temperature_regression(ili_temps: DataFrame) -> DataFrame:
    """Per region, the least-squares line ``num_ili = intercept + slope * tavg_f`` and its r2."""
    stats = _paired(ili_temps).groupBy("region").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    fit = (F.col("weeks") >= 3) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    r2 = (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy"))
    return stats.select(
        "region", "weeks",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), r2).alias("r2"),
    )


def cases_ili_weekly(ili_weekly: DataFrame, region_codes: DataFrame, daily_cases: DataFrame) -> DataFrame:
    """Each stored ILI week beside the new cases of the region's case series that week."""
    per_week = daily_cases.groupBy("series", epiweek_sunday("date").alias("date")).agg(
        F.sum("daily_cases").cast("long").alias("new_cases")
    )
    codes = F.broadcast(
        region_codes.filter(F.col("case_series").isNotNull()).select("region_key", "region", "case_series")
    )
    ili = ili_weekly.join(codes, "region_key").select("region", F.col("case_series").alias("series"), "date", "num_ili")
    joined = ili.join(per_week, ["series", "date"], "left")
    return joined.select("region", "date", "num_ili", "new_cases")


# ---------------------------------------------------------------- approximate summaries


def approx_weekly_stations(weather_daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per Monday week (HyperLogLog++)."""
    days = in_date_range(weather_daily)
    return days.groupBy(monday_week_id("date").alias("week_id")).agg(
        F.approx_count_distinct("location", rsd).alias("stations_approx")
    )


def approx_temperature_quantiles(weather_daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily mean temperature per Monday week."""
    days = in_date_range(weather_daily).filter(F.col("tavg").isNotNull())
    q = F.percentile_approx("tavg", [0.5, 0.9], accuracy)
    return days.groupBy(monday_week_id("date").alias("week_id")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("week_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_case_quantiles(cases_weekly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weekly new cases across series per week."""
    q = F.percentile_approx("weekly_cases", [0.5, 0.9], accuracy)
    return cases_weekly.filter(F.col("weekly_cases").isNotNull()).groupBy("week_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("week_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ---------------------------------------------------------------- revisions over fetch time


def upsert_latest_weeks(feed: DataFrame, start: dt.date = settings.STUDY_START,
                        end: dt.date = settings.STUDY_END) -> DataFrame:
    """Each document's own weekly rollup applied as upserts in fetch order.

    Every document is rolled up alone (first element per date, differenced in
    date order); then, per ``(series, week_id)``, the row of the latest
    document wins.  A document holds at most one row per day, so the
    per-document window is small.
    """
    per_doc = first_by_order(feed, ("doc_id", "series", "date"), ("pos",), ("cases", "fetched_at"))
    keys = ("doc_id", "series", "fetched_at")
    weekly = weekly_new_cases(cumulative_to_daily(per_doc, keys, "cases", start, end), keys)
    return last_by_order(weekly, ("series", "week_id"), ("fetched_at", "doc_id"), ("weekly_cases", "doc_id"))


def weekly_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Weeks whose new-case count differs between two versions; absence counts as NULL."""
    b = before.select("series", "week_id", F.col("weekly_cases").alias("before_cases"))
    a = after.select("series", "week_id", F.col("weekly_cases").alias("after_cases"))
    both = b.join(a, ["series", "week_id"], "full_outer")
    return both.filter(~F.col("before_cases").eqNullSafe(F.col("after_cases"))).select(
        "series", "week_id", "before_cases", "after_cases"
    )


# ---------------------------------------------------------------- forecast and seasonal baseline


def _weekly_by_monday(cases_weekly: DataFrame) -> DataFrame:
    """Weekly new cases per series and Monday; the two ids of a New Year week are combined."""
    dated = cases_weekly.withColumn("week_start", week_id_to_monday("week_id")).filter(
        F.col("week_start").isNotNull() & F.col("weekly_cases").isNotNull()
    )
    return dated.groupBy("series", "week_start").agg(F.sum("weekly_cases").cast("double").alias("y"))


def complete_weeks(cases_weekly: DataFrame, daily_new_cases: DataFrame) -> DataFrame:
    """The weeks that a series covers to their Sunday; a week cut off by its last day looks like a collapse."""
    last = daily_new_cases.groupBy("series").agg(F.max("date").alias("last_day"))
    covered = F.date_add(week_id_to_monday("week_id"), 6) <= F.col("last_day")
    return cases_weekly.join(last, "series").filter(covered).select(*cases_weekly.columns)


def weekly_case_forecast(cases_weekly: DataFrame, horizon: int = 4, basis_weeks: int = 8) -> DataFrame:
    """Forecast the next ``horizon`` weeks of new cases per series.

    Method: a least-squares linear trend over each series' last
    ``basis_weeks`` weeks (by Monday), projected forward and floored at zero,
    since new cases cannot be negative.  With a single basis week the
    forecast is flat.  The fit uses built-in regression aggregates per series.
    """
    weeks = _weekly_by_monday(cases_weekly)
    w = Window.partitionBy("series").orderBy(F.col("week_start").desc())
    recent = weeks.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= basis_weeks)
    t = (F.datediff("week_start", F.lit(settings.STUDY_START)) / 7.0).alias("t")
    fit = recent.select("series", "week_start", "y", t).groupBy("series").agg(
        F.count(F.lit(1)).alias("basis_weeks"),
        F.max("week_start").alias("last_week_start"),
        F.max("t").alias("t_last"),
        F.avg("y").alias("y_mean"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    trend = F.when(
        F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("horizon"))
    ).otherwise(F.col("y_mean"))
    return steps.select(
        "series",
        F.col("horizon").cast("int").alias("horizon"),
        F.date_add("last_week_start", 7 * F.col("horizon")).alias("week_start"),
        F.greatest(trend, F.lit(0.0)).alias("forecast"),
        F.col("basis_weeks").cast("long").alias("basis_weeks"),
        "last_week_start",
    )


_SEASONAL_PERIOD_WEEKS = 365.25 / 7.0
_SERFLING_TERMS = ("one", "t", "c", "s")


def _serfling_design(df: DataFrame) -> DataFrame:
    t = F.datediff("date", F.lit(settings.STUDY_START)) / 7.0
    angle = 2.0 * math.pi * t / _SEASONAL_PERIOD_WEEKS
    return df.select("*", F.lit(1.0).alias("one"), t.alias("t"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))


def _det(m: list[list]) -> object:
    """Determinant of a small square matrix of Columns, by cofactor expansion."""
    if len(m) == 1:
        return m[0][0]
    if len(m) == 2:
        return m[0][0] * m[1][1] - m[0][1] * m[1][0]
    total = None
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1:] for row in m[1:]]
        term = m[0][j] * _det(minor)
        total = term if total is None else (total + term if j % 2 == 0 else total - term)
    return total


def _serfling_fit(points: DataFrame) -> DataFrame:
    """Least-squares coefficients per region, solved from the aggregated normal equations.

    The sums of products ``X'X`` and ``X'y`` are aggregated per region, and
    the 4 x 4 system is solved by Cramer's rule as Column arithmetic, so the
    whole fit stays inside Spark's generated code.
    """
    k = len(_SERFLING_TERMS)
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    for i in range(k):
        sums.append(F.sum(F.col(_SERFLING_TERMS[i]) * F.col("y")).alias(f"xy_{i}"))
        for j in range(i, k):
            sums.append(F.sum(F.col(_SERFLING_TERMS[i]) * F.col(_SERFLING_TERMS[j])).alias(f"xx_{i}_{j}"))
    normal = points.groupBy("region_key").agg(*sums)
    xtx = [[F.col(f"xx_{min(i, j)}_{max(i, j)}") for j in range(k)] for i in range(k)]
    xty = [F.col(f"xy_{i}") for i in range(k)]
    det = _det(xtx)
    betas = []
    for i in range(k):
        replaced = [[xty[r] if c == i else xtx[r][c] for c in range(k)] for r in range(k)]
        betas.append((_det(replaced) / det).alias(f"b_{_SERFLING_TERMS[i]}"))
    solved = normal.withColumn("_det", det).select("region_key", "n", "yy", "_det", *xty, *betas)
    # Residual sum of squares: y'y - 2 b'X'y + b'X'X b, which equals y'y - b'X'y at the solution.
    rss = F.col("yy") - sum((F.col(f"b_{t}") * F.col(f"xy_{i}") for i, t in enumerate(_SERFLING_TERMS)), F.lit(0.0))
    ok = (F.col("n") > k) & (F.abs(F.col("_det")) > F.lit(1e-9))
    sigma = F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - k))
    return solved.select(
        "region_key", "n", *[F.when(ok, F.col(f"b_{t}")).alias(f"b_{t}") for t in _SERFLING_TERMS],
        F.when(ok, sigma).alias("sigma"),
    )


def _with_baseline(points: DataFrame, coef: DataFrame, z: float) -> DataFrame:
    joined = points.join(F.broadcast(coef.drop("n")), "region_key", "left")
    baseline = sum((F.col(f"b_{t}") * F.col(t) for t in _SERFLING_TERMS[1:]), F.col("b_one"))
    return joined.withColumn("baseline", baseline).withColumn("threshold", F.col("baseline") + z * F.col("sigma"))


def ili_seasonal_baseline(ili_weekly: DataFrame, z: float = 1.645, passes: int = 2) -> DataFrame:
    """Seasonal (Serfling) baseline of weekly ILI per region with an epidemic flag.

    Per region the model ``num_ili = a + b t + c cos(2 pi t / 52.18) + d sin(...)``
    (``t`` in weeks) is fitted by least squares; the threshold is the
    baseline plus ``z`` residual standard deviations.  Later passes refit
    without the weeks the previous pass flagged, so epidemic peaks do not
    inflate the baseline.  The normal equations are aggregated by Spark; only
    the 4 x 4 solve is Column arithmetic on one row per region.  The
    coefficient table has one row per region and is broadcast.
    """
    points = _serfling_design(
        ili_weekly.filter(F.col("num_ili").isNotNull()).select(
            "region_key", "date", "week_id", F.col("num_ili").cast("double").alias("y"), "num_ili"
        )
    )
    fit_points = points
    scored = None
    for _ in range(max(passes, 1)):
        coef = _serfling_fit(fit_points)
        scored = _with_baseline(points, coef, z)
        fit_points = scored.filter(~(F.col("y") > F.col("threshold")) | F.col("threshold").isNull()).select(
            points.columns
        )
    return scored.select(
        "region_key", "date", "week_id", "num_ili", "baseline", "threshold",
        (F.col("threshold").isNotNull() & (F.col("y") > F.col("threshold"))).alias("epidemic"),
    )


def ili_epidemic_spells(baseline: DataFrame) -> DataFrame:
    """Runs of consecutive weeks above the epidemic threshold, per region.

    Consecutive flagged weeks (dates seven days apart) form one spell; the
    week number minus the row number is constant along a run.  Per spell:
    first and last week, length, the peak week and count, and the excess of
    ILI over the baseline summed over the spell.
    """
    flagged = baseline.filter(F.col("epidemic"))
    week_no = F.floor(F.datediff("date", F.lit(settings.STUDY_START)) / 7)
    w = Window.partitionBy("region_key").orderBy("date")
    runs = flagged.withColumn("_run", week_no - F.row_number().over(w))
    return runs.groupBy("region_key", "_run").agg(
        F.min("date").alias("spell_start"),
        F.max("date").alias("spell_end"),
        F.count(F.lit(1)).alias("weeks"),
        F.max_by(F.struct("num_ili", "date"), F.struct("num_ili", (-F.datediff("date", F.lit(settings.STUDY_START)))))
        .alias("_peak"),
        F.sum(F.col("num_ili") - F.col("baseline")).alias("excess_ili"),
    ).select(
        "region_key", "spell_start", "spell_end", "weeks", F.col("_peak.date").alias("peak_date"),
        F.col("_peak.num_ili").alias("peak_ili"), "excess_ili",
    )


def weekly_case_forecast_backtest(cases_weekly: DataFrame, horizon: int = 4, basis_weeks: int = 8) -> DataFrame:
    """Held-out accuracy of ``weekly_case_forecast``, per series and horizon.

    Every week of a series is taken in turn as the last known week: the
    forecast method is refitted on the ``basis_weeks`` weeks ending there (a
    sliding window frame of regression aggregates) and compared with the
    actual total of the Monday ``h`` weeks later, where the series has one.
    ``mae`` is the mean absolute error and ``bias`` the mean of forecast
    minus actual.
    """
    weeks = _weekly_by_monday(cases_weekly).withColumn(
        "t", F.datediff("week_start", F.lit(settings.STUDY_START)) / 7.0
    )
    frame = Window.partitionBy("series").orderBy("week_start").rowsBetween(-(basis_weeks - 1), 0)
    fits = weeks.select(
        "series", "week_start", "t",
        F.regr_slope("y", "t").over(frame).alias("slope"),
        F.regr_intercept("y", "t").over(frame).alias("intercept"),
        F.avg("y").over(frame).alias("y_mean"),
    )
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    trend = F.when(
        F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * (F.col("t") + F.col("horizon"))
    ).otherwise(F.col("y_mean"))
    predicted = steps.select(
        "series", F.col("horizon").cast("int").alias("horizon"),
        F.date_add("week_start", 7 * F.col("horizon")).alias("target"),
        F.greatest(trend, F.lit(0.0)).alias("forecast"),
    )
    actual = weeks.select("series", F.col("week_start").alias("target"), F.col("y").alias("actual"))
    scored = predicted.join(actual, ["series", "target"])
    err = F.col("forecast") - F.col("actual")
    return scored.groupBy("series", "horizon").agg(
        F.count(F.lit(1)).alias("cuts"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


def case_ili_lag_correlation(cases_ili: DataFrame, max_lag_weeks: int = 4) -> DataFrame:
    """Per region and lag, the correlation of weekly new cases with ILI counts ``lag`` weeks later.

    Input rows are ``cases_ili_weekly`` (region, epiweek Sunday, num_ili,
    new_cases).  For lag ``k`` the new cases of a week are paired with the ILI
    count of the week starting ``7 k`` days later, by an equi-join on
    ``(region, date)``; both sides hold one row per region and week.  ``r`` is
    the sample Pearson correlation, NULL with fewer than three pairs or no
    variance on either side.
    """
    cases = cases_ili.filter(F.col("new_cases").isNotNull()).select(
        "region", "date", F.col("new_cases").cast("double").alias("x"),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag_weeks))).alias("lag_weeks"),
    ).withColumn("ili_date", F.date_add("date", 7 * F.col("lag_weeks")))
    ili = cases_ili.filter(F.col("num_ili").isNotNull()).select(
        "region", F.col("date").alias("ili_date"), F.col("num_ili").cast("double").alias("y")
    )
    pairs = cases.join(ili, ["region", "ili_date"])
    stats = pairs.groupBy("region", "lag_weeks").agg(
        F.count(F.lit(1)).alias("weeks"), F.corr("x", "y").alias("r"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
    )
    ok = (F.col("weeks") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("region", F.col("lag_weeks").cast("int").alias("lag_weeks"), "weeks",
                        F.when(ok, F.col("r")).alias("r"))


# ---------------------------------------------------------------- cities and late reports


def city_weather(weather_daily: DataFrame, places: DataFrame, cities: dict[str, tuple[float, float]] = settings.CITIES) -> DataFrame:
    """Weekly Fahrenheit temperatures per city, each day from the nearest station with a mean temperature.

    Stations with impossible coordinates are left out, and the smaller code wins
    between equally near ones.  A reading stays one row, compared for all cities at
    once, and tasks pass on one candidate per city and day.
    """
    stations = places.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180)).select("location", "lat", "lon")

    def haversine(lat: float, lon: float) -> Column:
        return (F.pow(F.sin(F.radians(F.col("lat") - lat) / 2), 2)
                + F.cos(F.radians("lat")) * F.cos(F.radians(F.lit(lat))) * F.pow(F.sin(F.radians(F.col("lon") - lon) / 2), 2))

    near = stations.select("location", *[haversine(*at).alias(f"to {city}") for city, at in cities.items()])
    days = in_date_range(weather_daily, "date", settings.STUDY_START, settings.STUDY_END).filter(F.col("tavg").isNotNull())
    nearest = days.join(near, "location").groupBy("date").agg(
        *[F.min_by(F.struct("location", "tavg", "tmin", "tmax"), F.struct(f"to {city}", "location")).alias(city) for city in cities])
    taken = nearest.select("date", F.inline(F.array(*[F.struct(F.lit(city).alias("city"), F.col(city).alias("day")) for city in cities])))
    return taken.groupBy("city", monday_week_id("date").alias("week_id")).agg(
        *[F.avg(celsius_to_fahrenheit(f"day.{c}")).alias(f"{c}_f") for c in ("tavg", "tmin", "tmax")],
        F.count("*").alias("days"), F.countDistinct("day.location").alias("stations"))


def ili_nowcast(entries: DataFrame, as_of: dt.date = settings.STUDY_END, settled_weeks: int = settings.SETTLED_WEEKS) -> DataFrame:
    """Latest ILI count per region and week, scaled up by how complete counts of that age have been.

    ``entries`` are loadable ILI entries, repeats included; those requested from ``as_of`` on are
    ignored.  A week whose latest report came ``settled_weeks`` or more after its Sunday is complete.
    """
    known = entries.filter(F.col("num_ili").isNotNull() & (F.col("requested_at") < F.lit(as_of).cast("timestamp_ntz")))
    delay = F.floor(F.datediff("requested_at", "date") / 7).cast("int")
    ages = known.withColumn("delay_weeks", delay).groupBy("region_key", "date", "delay_weeks").agg(
        F.sum("num_ili").alias("reported"), F.count("*").alias("reports"),
        F.max(F.struct("requested_at", "envelope_id", "pos", "num_ili", "delay_weeks")).alias("last"))
    ages = ages.withColumn("latest", F.max("last").over(Window.partitionBy("region_key", "date")))
    settled = F.col("latest.delay_weeks") >= settled_weeks
    shares = ages.filter(settled).groupBy("delay_weeks").agg(
        F.try_divide(F.sum("reported"), F.sum(F.col("reports") * F.col("latest.num_ili"))).alias("share"))
    weeks = ages.filter(F.col("delay_weeks") == F.col("latest.delay_weeks")).join(shares, "delay_weeks", "left")
    return weeks.withColumn("completeness", F.when(settled, 1.0).otherwise(F.col("share"))).select(
        "region_key", "date", "latest.num_ili", "delay_weeks", "completeness",
        F.try_divide("latest.num_ili", "completeness").alias("nowcast"))
