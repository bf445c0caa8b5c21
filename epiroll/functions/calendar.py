"""Season tags and month labels of the weekly report.

Seasons are literal date intervals (see ``settings.SEASONS``).  The tag is a
lookup in a literal array of those intervals, so tagging is a projection
rather than a join, and its size does not grow with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiroll import settings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _holding(d: Column, seasons: Sequence[tuple[dt.date, dt.date, str]]) -> Column:
    """The first season interval holding ``d`` (ends inclusive), as a struct, else NULL.

    A literal array has the interval of every day from the first season on, so
    the date appears once in the expression and is worked out once per row,
    wherever Spark moves it and however many intervals there are.
    """
    kind = "struct<start:date,end:date,label:string>"
    if not seasons:
        return F.lit(None).cast(kind)
    changes = sorted({day for start, end, _ in seasons for day in (start, end + dt.timedelta(1))})
    stretches = []
    for day, change in zip(changes, changes[1:]):
        held = next((F.struct(F.lit(s).alias("start"), F.lit(e).alias("end"), F.lit(label).alias("label"))
                     for s, e, label in seasons if s <= day <= e), F.lit(None))
        stretches.append(F.array_repeat(held.cast(kind), (change - day).days))
    return F.get(F.concat(*stretches), F.datediff(d, F.lit(changes[0])))


def season_of(d, seasons: Sequence[tuple[dt.date, dt.date, str]] = settings.SEASONS) -> Column:
    """Label of the first season interval holding date ``d`` (ends inclusive), else NULL."""
    return _holding(_col(d), seasons)["label"]


def season_start_of(d, seasons: Sequence[tuple[dt.date, dt.date, str]] = settings.SEASONS) -> Column:
    """First day of the season interval holding date ``d``, else NULL."""
    return _holding(_col(d), seasons)["start"]


def month_label(
    d,
    start: dt.date = settings.STUDY_START,
    end: dt.date = settings.STUDY_END,
) -> Column:
    """Axis label of the month holding ``d``.

    NULL when the month's first day is outside ``[start, end]``; otherwise
    ``'Mar 2020'`` style text in March, June, September and December and the
    empty string in other months.
    """
    m = F.trunc(_col(d), "MM")
    quarter_month = (F.month(m) % 3) == 0
    return F.when(
        m.between(F.lit(start), F.lit(end)),
        F.when(quarter_month, F.date_format(m, "MMM yyyy")).otherwise(F.lit("")),
    )


def month_spine(spark: SparkSession, start: dt.date = settings.STUDY_START, end: dt.date = settings.STUDY_END) -> DataFrame:
    """Calendar dimension: every month start within ``[start, end]`` with its axis label.

    The rows come from a ``sequence`` over the range (37 for the default
    study range), so the dimension is a fixed, small table.
    """
    months = spark.range(1).select(
        F.explode(F.sequence(F.trunc(F.lit(start), "MM"), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    kept = months.filter(F.col("month_start") >= F.lit(start))
    return kept.select("month_start", month_label("month_start", start, end).alias("month_label"))
