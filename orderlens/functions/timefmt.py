"""Timestamp parsing and calendar / duration columns.

All timestamps are ``timestamp_ntz`` (wall-clock, no zone), so nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp texts: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# English weekday names, Monday first (ISO order).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(col: Column | str) -> Column:
    """Parse timestamp text to ``timestamp_ntz``; anything else, including '' and impossible dates, is null.

    The shape check keeps other ISO forms out; ``try_cast`` rejects impossible
    calendar values such as 2023-02-30 instead of failing under ANSI mode.
    """
    c = _col(col)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def duration_days(end: Column | str, start: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Purchase date, 'yyyy-MM' month, 'yyyyQn' quarter, year and English weekday of a timestamp; all null if it is."""
    day = F.to_date(_col(ts))
    year = F.year(day)
    return {
        "order_purchase_date": day,
        "order_purchase_month": F.date_format(day, "yyyy-MM"),
        "order_purchase_quarter": F.concat(F.date_format(day, "yyyy"), F.lit("Q"), F.quarter(day).cast("string")),
        "order_purchase_year": year,
        "purchase_weekday": weekday_name(day),
    }


def weekday_name(day: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.when(day.isNotNull(), F.element_at(names, F.weekday(day) + 1))
