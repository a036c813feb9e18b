"""Column expressions shared by the reports: parsing, bucketing and predicates.

Everything here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from blotter.functions.columns import (
    age_band,
    digits_or_null,
    has_age,
    has_weapon,
    hour_of,
    is_sex,
    normalise_location,
    signed_int_or_null,
    time_hhmm,
    truncated_div,
    truncated_pct,
)
from blotter.functions.dates import (
    us_date,
    utc_date,
    utc_hour,
    weekday_as_written,
    weekday_iso,
    year_month,
)

__all__ = [
    "age_band", "digits_or_null", "has_age", "has_weapon", "hour_of", "is_sex",
    "normalise_location", "signed_int_or_null", "time_hhmm", "truncated_div",
    "truncated_pct", "us_date", "utc_date", "utc_hour", "weekday_as_written", "weekday_iso",
    "year_month",
]
