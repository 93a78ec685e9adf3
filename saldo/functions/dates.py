"""Strict parsing of extract date texts and report period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats of the extracts: the regular expression admits only the shape
# (one or two digit day and month, four digit year).  Where the day comes first,
# the separator tells how to turn the text around.
FORMATS = {
    "d-m-yyyy": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "-"),
    "d.m.yyyy": (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "."),
    "yyyy-m-d": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", None),
}


def parse_date(text: Column | str, fmt: str) -> Column:
    """Parse ``text`` with one of the extract formats; anything else is null, also days like 30-02-2024.

    A cast reads a date several times faster than a date pattern does.
    """
    col = F.col(text) if isinstance(text, str) else text
    shape, separator = FORMATS[fmt]
    iso = col
    if separator:
        month = F.substring_index(F.substring_index(col, separator, 2), separator, -1)
        iso = F.concat_ws("-", F.substring_index(col, separator, -1), month, F.substring_index(col, separator, 1))
    return F.when(col.rlike(shape), iso.try_cast("date"))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clips to the month's last day (31 Mar - 1 = 29 Feb)."""
    month_index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def report_period(report_date: dt.date | str) -> tuple[dt.date, dt.date, dt.date]:
    """(from_date, to_date, opening_day) of the month before ``report_date``."""
    r = as_date(report_date)
    from_date = add_months(r, -1)
    to_date = r - dt.timedelta(days=1)
    return from_date, to_date, from_date - dt.timedelta(days=1)


def day_range(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
