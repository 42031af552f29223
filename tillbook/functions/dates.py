"""UTC date helpers, based on epoch time so that they are independent of the session time zone."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = date(1970, 1, 1)


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a constant timestamp, allowing predicate pushdown."""
    return timestamp_seconds(lit((day - EPOCH).days * SECONDS_PER_DAY))


def in_months(timestamp_col: str, months: Iterable[date]) -> Column:
    """Check whether a timestamp is in any of the given UTC months.

    Uses range comparisons to allow predicate pushdown.
    """
    ranges = (
        (col(timestamp_col) >= utc_midnight(month_start(month)))
        & (col(timestamp_col) < utc_midnight(month_start(month, 1)))
        for month in months
    )
    return reduce(operator.or_, ranges, lit(False))


def days_until(day: date, timestamp: Column | str) -> Column:
    """Count calendar days from the timestamp's UTC date to ``day``; negative if it is after it."""
    return datediff(date_literal(day), utc_date(timestamp))


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count calendar months between two dates; for example, 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def microseconds_between(end: Column | str, start: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
