"""Date rules of the vendor files as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd_to_date(v: Column, min_year: int | None = None) -> Column:
    """Date of an integer yyyymmdd, or null when it is not acceptable.

    The month must lie in 1..12 and the day in 1..31; with ``min_year`` the year
    must be at least that. A day past the month's end rolls forward, so 20230231
    is 2023-03-03. Zero is never a date.
    """
    y = F.floor(v / 10000).cast("int")
    m = F.floor((v % 10000) / 100).cast("int")
    d = (v % 100).cast("int")
    ok = (v > 0) & m.between(1, 12) & d.between(1, 31)
    if min_year is not None:
        ok = ok & (y >= min_year)
    # The year is clamped inside the guard so that make_date never sees an
    # impossible value; ANSI mode would raise instead of returning null.
    safe_y = F.when(ok & y.between(1, 9999), y).otherwise(F.lit(2000))
    return F.when(ok & y.between(1, 9999), F.date_add(F.make_date(safe_y, F.when(ok, m).otherwise(1), F.lit(1)), d - 1))


def packed_minute_date(v: Column) -> Column:
    """Date of the minute file's packed u16: year = v div 2048 + 2004, then month*100 + day."""
    y = (F.floor(v / 2048) + 2004).cast("int")
    rest = (v % 2048).cast("int")
    m = F.floor(rest / 100).cast("int")
    d = (rest % 100).cast("int")
    ok = m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.date_add(F.make_date(y, F.when(ok, m).otherwise(1), F.lit(1)), d - 1))


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (dayofweek is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(date).isin(1, 7)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal with no time zone conversion on the way."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
