"""Numeric rules shared by every metric and price view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Scale by 10^places, round half away from zero, scale back.

    Spark's ``round(x, n)`` rounds the decimal text of a double (1.005 -> 1.01);
    scaling first and rounding to an integer rounds the binary value instead
    (1.005 * 100 = 100.49999999999999 -> 100), which is the rule the stored
    prices and metrics follow.
    """
    scale = float(10 ** places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def to_f32(x: Column) -> Column:
    """Narrow a double to the file format's 32-bit float and widen it back."""
    return x.cast("float").cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0 or null (ANSI mode raises on x / 0)."""
    return F.when(den != 0, num / den)
