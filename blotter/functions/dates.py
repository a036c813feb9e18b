"""Date parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year, one- or two-digit month and day
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def us_date(text: Column | str) -> Column:
    """Date from the text before the first space, read as ``M/d/yyyy``.

    Null when the text is missing, in another form, or names an impossible
    day such as 02/30; never raises under ANSI mode.
    """
    head = F.substring_index(F.col(text) if isinstance(text, str) else text, " ", 1)
    return F.when(head.rlike(_US_DATE), F.try_to_date(head, "M/d/yyyy"))


def weekday_iso(d: Column | str) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return F.weekday(d) + F.lit(1)


def weekday_as_written(d: Column | str) -> Column:
    """Day of week, 1 Sunday to 7 Saturday, of a date moved one month ahead
    with overflow: the first day of the next month plus (day - 1) days, so
    31 January becomes 2 or 3 March.  A plain ``add_months`` would clamp at
    the month end instead of overflowing.
    """
    d = F.col(d) if isinstance(d, str) else d
    shifted = F.date_add(F.add_months(F.trunc(d, "month"), 1), F.dayofmonth(d) - 1)
    return F.dayofweek(shifted)


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(d, "yyyy-MM")


def utc_date(t: Column | str) -> Column:
    """The day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / 86_400_000_000).cast("int"))


def utc_hour(t: Column | str) -> Column:
    """The instant at which an instant's hour began in UTC, whatever the session's
    time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(t) / 3_600_000_000) * 3600)
