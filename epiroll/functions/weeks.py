"""Week calendars as native Column expressions.

Three calendars are in use, and none of them is Spark's ISO ``weekofyear``:

* Monday-based ids, ``year * 100 + week``: weeks start on Monday and the days
  before the year's first Monday are week 0.  A week that spans New Year gets
  two ids (202052 and 202100 are the same Monday week).
* Sunday-based ids: the same with weeks starting on Sunday.
* MMWR epiweeks, ``mmwr_year * 100 + week``: Sunday-to-Saturday weeks, week 1
  being the one that holds January 4, and a week belonging to the year of its
  Wednesday.

All functions here are pure Column arithmetic, so they stay inside whole-stage
code generation.  ANSI mode is on, so every decoder guards its inputs and
returns NULL rather than raising on a code it cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monday_week_id(d) -> Column:
    """``year * 100`` plus the Monday-based week number of date ``d``."""
    d = _col(d)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7)
    return (F.year(d) * 100 + week).cast("int")


def sunday_week_id(d) -> Column:
    """``year * 100`` plus the Sunday-based week number of date ``d``."""
    d = _col(d)
    week = F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7)
    return (F.year(d) * 100 + week).cast("int")


def epiweek_sunday(d) -> Column:
    """The Sunday that starts the Sunday-to-Saturday week holding date ``d``."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def epiweek(d) -> Column:
    """MMWR epiweek code ``YYYYWW`` of date ``d``.

    The week belongs to the year of its Wednesday; its number counts the
    weeks since the one whose Wednesday falls on January 1 to 7.
    """
    d = _col(d)
    wednesday = F.date_add(d, 4 - F.dayofweek(d))
    week = F.floor((F.dayofyear(wednesday) + 6) / 7)
    return (F.year(wednesday) * 100 + week).cast("int")


def _split_code(code) -> tuple[Column, Column]:
    """Year (first four characters) and week (the rest) of a week code, NULL if not numbers.

    ``substring`` past the end gives the empty string, which ``try_cast``
    turns into NULL, so short codes need no branch.
    """
    text = _col(code).cast("string")
    return F.substring(text, 1, 4).try_cast("int"), F.substring(text, 5, 8).try_cast("int")


def _year_start(year: Column, day: int) -> Column:
    """January ``day`` of ``year``; NULL for years before 1."""
    return F.make_date(F.when(year >= 1, year), F.lit(1), F.lit(day))


def epiweek_start(code) -> Column:
    """The Sunday that starts MMWR epiweek ``code`` (int or text ``YYYYWW``).

    Week 1 starts on the Sunday on or before January 4.  NULL when the week
    is below 1 or the year has no such week, that is when the Wednesday of the
    resulting week is not in the code's year.
    """
    year, week = _split_code(code)
    jan4 = _year_start(year, 4)
    start = F.date_add(jan4, 7 * week - 6 - F.dayofweek(jan4))
    return F.when((week >= 1) & (F.year(F.date_add(start, 3)) == year), start)


def week_id_to_monday(code) -> Column:
    """The Monday named by a Monday-based week id (int or text ``YYYYWW``).

    Week 0 is the Monday on or before January 1; weeks 1 to 53 count from the
    year's first Monday (week 53 may fall in the next year).  Anything else,
    including text that does not parse, gives NULL.  Applied to a Sunday-based
    id it reads the id as if it were Monday-based.

    With ``wd`` the weekday of January 1 (Monday 0), week ``w`` starts
    ``7 w - wd`` days after January 1, less a week when the year starts on a
    Monday (then week 0 and week 1 are the same Monday).
    """
    year, week = _split_code(code)
    jan1 = _year_start(year, 1)
    wd = F.weekday(jan1)
    monday_start = ((wd == 0) & (week >= 1)).cast("int")
    return F.when(week.between(0, 53), F.date_add(jan1, 7 * week - wd - 7 * monday_start))


def normalize_date(text) -> Column:
    """Parse ``YYYY-MM-DD`` text (a time part is allowed) into a date; NULL if it is not a date."""
    return F.substring(_col(text), 1, 10).try_cast("date")
