"""Time expressions: the trailing report window, send days and log stamps.

Send times are ``timestamp_ntz``: no session time zone ever shifts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact day label of run-log file names, month-day-year.
DAY_LABEL_FORMAT = "MMddyyyy"
# 12-hour run-log stamp, e.g. 11/30/2026 01:05:09 PM.
STAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalises a job parameter to a naive ``datetime``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.combine(value, dt.time())


def window_bounds(as_of: dt.datetime | str, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Lower and upper bound, both inclusive, of the trailing window.

    The lower bound is midnight of the day ``days`` days before ``as_of``;
    the upper bound is ``as_of`` itself, so the window touches ``days + 1``
    calendar days.  Bounds are plain literals, so Catalyst pushes the range
    into the Parquet scan.
    """
    upper = as_timestamp(as_of)
    lower = dt.datetime.combine(upper.date() - dt.timedelta(days=days), dt.time())
    return lower, upper


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal; built from text so no session time zone can shift it."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: Column, as_of: dt.datetime | str, days: int) -> Column:
    lower, upper = window_bounds(as_of, days)
    return ts.between(ntz_literal(lower), ntz_literal(upper))


def send_day(ts: Column) -> Column:
    """Calendar day of a send time; the time of day is dropped."""
    return F.to_date(ts)


def day_label(ts: Column) -> Column:
    return F.date_format(ts, DAY_LABEL_FORMAT)


def log_stamp(ts: Column) -> Column:
    """12-hour stamp with upper-case AM/PM; fractions of a second are dropped."""
    return F.upper(F.date_format(ts, STAMP_FORMAT))
