"""Column expressions: week calendars, unit conversions, seasons and labels."""

from epiroll.functions.calendar import month_label, month_spine, season_of, season_start_of
from epiroll.functions.units import celsius_to_fahrenheit, nan_to_null, thousands_label
from epiroll.functions.weeks import (
    epiweek,
    epiweek_start,
    epiweek_sunday,
    monday_week_id,
    normalize_date,
    sunday_week_id,
    week_id_to_monday,
)

__all__ = [
    "celsius_to_fahrenheit",
    "epiweek",
    "epiweek_start",
    "epiweek_sunday",
    "month_label",
    "month_spine",
    "monday_week_id",
    "nan_to_null",
    "normalize_date",
    "season_of",
    "season_start_of",
    "sunday_week_id",
    "thousands_label",
    "week_id_to_monday",
]
