"""Calendar helpers: months as yyyy-MM text and day-grain date ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of ``month`` (yyyy-MM) and first day of the next month."""
    year, mon = (int(p) for p in month.split("-"))
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def in_month(date_col, month: str) -> Column:
    """``date_col`` falls in ``month``. Written as a range so that it prunes
    Parquet row groups, which a formatted-month comparison would not."""
    start, end = month_bounds(month)
    d = _col(date_col)
    return (d >= F.lit(start)) & (d < F.lit(end))


def month_text(date_col) -> Column:
    """A date as yyyy-MM."""
    return F.date_format(_col(date_col), "yyyy-MM")


def months_back_overflowing(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` moved back whole months keeping the day number, overflowing
    into the next month when that day does not exist (2023-05-31 minus three
    months is 2023-03-03)."""
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        m += 12
        y -= 1
    return dt.date(y, m, 1) + dt.timedelta(days=as_of.day - 1)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def utc_date(ts_col) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts_col))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_midnight(date_col) -> Column:
    """00:00 UTC of a day, as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("long") * 86400)
