"""Defaults of the surveillance study: date range, ILI request scope, seasons.

Every job takes these as parameters; the values here are the defaults the
weekly report was designed around.
"""

from __future__ import annotations

import datetime as dt

# Study range, both ends inclusive.
STUDY_START = dt.date(2020, 3, 1)
STUDY_END = dt.date(2023, 3, 1)

# Scope of the ILI request: regions and the inclusive MMWR epiweek range.
ILI_REGIONS = ("mi", "nat")
ILI_EPIWEEK_FIRST = 202010
ILI_EPIWEEK_LAST = 202310
# The Sundays that start the first and the last of these weeks.
ILI_FIRST_SUNDAY = dt.date(2020, 3, 1)
ILI_LAST_SUNDAY = dt.date(2023, 3, 5)

# Report seasons: (first day, last day, label), both ends inclusive.
SEASONS = (
    (dt.date(2020, 6, 1), dt.date(2020, 8, 31), "Summer Months"),
    (dt.date(2021, 6, 1), dt.date(2021, 8, 31), "Summer Months"),
    (dt.date(2022, 6, 1), dt.date(2022, 8, 31), "Summer Months"),
    (dt.date(2020, 12, 1), dt.date(2021, 2, 28), "Winter Months"),
    (dt.date(2021, 12, 1), dt.date(2022, 2, 28), "Winter Months"),
    (dt.date(2022, 12, 1), dt.date(2023, 2, 28), "Winter Months"),
)

# Cities with weather of their own: latitude and longitude in degrees.
CITIES = {
    "Detroit": (42.3314, -83.0458),
    "New York": (40.7128, -74.0060),
    "Los Angeles": (34.0522, -118.2437),
    "Chicago": (41.8781, -87.6298),
    "Houston": (29.7604, -95.3698),
    "Miami": (25.7617, -80.1918),
}

# ILI counts are taken as complete this many weeks after their week began.
SETTLED_WEEKS = 8

# Staged loading: trial runs of a fixed slice size, then one run offering all rows.
TRIAL_RUNS = 4
SLICE_SIZE = 25

# Region key of the national ILI region and code of the national case series.
NATIONAL_REGION_KEY = 2
NATIONAL_SERIES = "US"

# Tables the seasonal report needs, in the order a failed check names them.
REPORT_TABLES = ("cases_weekly", "ili_weekly")
