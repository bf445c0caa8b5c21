"""Value conversions and display labels as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def celsius_to_fahrenheit(c) -> Column:
    """Degrees Celsius to Fahrenheit, ``c * 9 / 5 + 32``, NULL stays NULL."""
    return _col(c).cast("double") * 9.0 / 5.0 + 32.0


def thousands_label(c) -> Column:
    """Truncate to an integer and group thousands with commas: 1234567.9 -> '1,234,567'."""
    return F.format_number(_col(c).cast("long"), 0)
