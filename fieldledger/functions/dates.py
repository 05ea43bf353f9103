"""Calendar expressions: periods, report windows and trend buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_period(period: str) -> tuple[int, int]:
    """'2025-12' -> (2025, 12)."""
    year, month = str(period).split("-")[:2]
    return int(year), int(month)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next (half-open)."""
    start = dt.date(year, month, 1)
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    return start, nxt


def ntz(value: dt.datetime) -> Column:
    """A zoneless timestamp literal (a Python datetime literal would be read in the
    session time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_dates(col: Column, start=None, end=None) -> Column:
    """Inclusive date window on a date column; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (col <= F.lit(as_date(end)))
    return cond


def in_days(ts_col: Column, start=None, end=None) -> Column:
    """A timestamp within whole days: from start 00:00 to before end + 1 day."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts_col >= ntz(dt.datetime.combine(as_date(start), dt.time())))
    if end is not None:
        stop = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())
        cond = cond & (ts_col < ntz(stop))
    return cond


def default_report_start(as_of) -> dt.date:
    """First of the month two months before ``as_of``'s month."""
    d = as_date(as_of)
    months = d.year * 12 + d.month - 1 - 2
    return dt.date(months // 12, months % 12 + 1, 1)


def month_bucket(d: Column) -> Column:
    """yyyy-MM key."""
    return F.date_format(d, "yyyy-MM")


def month_label(d: Column) -> Column:
    """English month abbreviation and year, like 'Apr 2026'."""
    return F.date_format(d, "MMM yyyy")


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d)


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def week_bucket(d: Column) -> Column:
    """ISO year × 100 + ISO week."""
    return (iso_year(d) * 100 + iso_week(d)).cast("int")


def week_label(d: Column) -> Column:
    """'Wk 05 2026'."""
    return F.format_string("Wk %02d %d", iso_week(d), iso_year(d))


def elapsed_hours(start: Column, end: Column) -> Column:
    """Complete hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)
