"""Date handling for post timestamps.

A post's ``createdDate`` is local text with a numeric offset.  It is read
strictly: the exact ``yyyy.MM.dd HH:mm:ss +HHMM`` shape and a real calendar date
and time, anything else gives null.  The calendar day is always taken from the
instant in an explicit zone, never sliced out of the text.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletalk.schemas import (CREATED_DATE_LENGTH, CREATED_DATE_PATTERN, CREATED_DATE_REGEX,
                               SHORT_DATE_PATTERN)

_MICROS_PER_DAY = 86_400_000_000
_BOUND_RE = re.compile(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$")


def created_at(text: Column | str) -> Column:
    """The instant named by a post date text, or null when the text is not strict."""
    c = F.col(text) if isinstance(text, str) else text
    well_formed = (F.length(c) == CREATED_DATE_LENGTH) & c.rlike(CREATED_DATE_REGEX)
    return F.when(well_formed, F.try_to_timestamp(c, F.lit(CREATED_DATE_PATTERN)))


def local_day(instant: Column, tz: str = "UTC") -> Column:
    """Calendar date of an instant in ``tz``, independent of the session zone."""
    micros = F.unix_micros(instant if tz == "UTC" else F.from_utc_timestamp(instant, tz))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def short_date(day: Column) -> Column:
    """A date as ``yyyy.MM.dd`` text."""
    return F.date_format(day, SHORT_DATE_PATTERN)


def day_parts(day: Column) -> dict[str, Column]:
    """Short date text, year, month (1-12) and day of month of a date column."""
    return {"shortDate": short_date(day), "year": F.year(day), "month": F.month(day),
            "day": F.dayofmonth(day)}


def parse_day(value: str | dt.date) -> dt.date:
    """Validate a report bound: a ``date`` or ``yyyy.MM.dd`` text, anything else raises."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"date bound must be a date, not a datetime: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _BOUND_RE.match(value):
        raise ValueError(f"date bound must look like yyyy.MM.dd: {value!r}")
    try:
        return dt.datetime.strptime(value, "%Y.%m.%d").date()
    except ValueError as exc:
        raise ValueError(f"date bound is not a real date: {value!r}") from exc


def text_day_bounds(start: dt.date, end: dt.date) -> tuple[str, str]:
    """Inclusive/exclusive text bounds on ``createdDate`` that cover [start, end].

    The local date written in a strict date text is within one day of the UTC
    day, and the day in any zone is within one day of the UTC day, so a two-day
    margin is safe.  The bounds compare as plain strings, which lets Parquet
    skip row groups and pages on the raw column.  Past either end of the calendar
    the bound is a text that sorts before or after every date.
    """
    low = (start - dt.timedelta(days=2)).isoformat() if (start - dt.date.min).days >= 2 else ""
    high = (end + dt.timedelta(days=3)).isoformat() if (dt.date.max - end).days >= 3 else "~"
    return low.replace("-", "."), high.replace("-", ".")
