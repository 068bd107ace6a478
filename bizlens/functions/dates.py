"""Dates and times without time zones.

Timestamps in exports are wall-clock minutes in one of two layouts. Parsing them
field by field into TIMESTAMP_NTZ keeps the session time zone out of the result,
and ``try_make_timestamp_ntz`` turns impossible values such as 31 February into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-first and day-first minute timestamps; fields may lack leading zeros.
ISO_MINUTE = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})\z"
DAY_FIRST_MINUTE = r"\A(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2})\z"


def _fields(c: Column, pattern: str, order: tuple[int, int, int, int, int]) -> Column:
    y, mo, d, h, mi = (F.regexp_extract(c, pattern, i).cast("int") for i in order)
    return F.when(
        c.rlike(pattern),
        F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0)),
    )


def parse_minute_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm``, else ``dd.MM.yyyy HH:mm``, as TIMESTAMP_NTZ; otherwise null."""
    return F.coalesce(
        _fields(c, ISO_MINUTE, (1, 2, 3, 4, 5)),
        _fields(c, DAY_FIRST_MINUTE, (3, 2, 1, 4, 5)),
    )


def week_end(ts: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of ``ts`` (a Sunday maps to itself)."""
    day = F.to_date(ts)
    days_since_monday = (F.dayofweek(day) + 5) % 7
    return F.date_add(day, 6 - days_since_monday)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)
