"""Stored daily bars: classes, filters, extents and ordered reads."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.symbols import symbol_class

BAR_COLUMNS = ("symbol", "open", "high", "low", "close", "amount", "volume", "date")


def build_symbol_class(bars: DataFrame) -> DataFrame:
    """One row per distinct symbol of the bars with its class; ``unknown`` is kept."""
    return bars.select("symbol").distinct().select("symbol", symbol_class("symbol").alias("class"))


def of_class(df: DataFrame, *classes: str, classes_df: DataFrame | None = None) -> DataFrame:
    """Rows whose symbol has one of ``classes``.

    The class is a pure function of the symbol, so without a stored class table
    it is evaluated inline (no join). With a stored table the rows are semi-joined
    to it; the table holds one short row per listed symbol and AQE broadcasts it
    once its measured size is under the broadcast threshold.
    """
    if classes_df is None:
        return df.where(symbol_class("symbol").isin(*classes))
    wanted = classes_df.where(F.col("class").isin(*classes)).select("symbol")
    return df.join(wanted, "symbol", "left_semi")


VALUE_COLUMNS = ("open", "high", "low", "close", "amount", "volume")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Distinct bar rows with ``copies`` (how often each was stored) and the
    earliest ``load_order`` of each.

    Repeated records collapse in the map-side phase of the aggregate, so a
    symbol or day whose records were stored many times costs one row per
    distinct record in every later shuffle and window.
    """
    return bars.groupBy("symbol", "date", *VALUE_COLUMNS).agg(
        F.min("load_order").alias("load_order"), F.count(F.lit(1)).alias("copies")
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """One row per stored copy again, dropping the ``copies`` column."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")


def first_per_day(bars: DataFrame) -> DataFrame:
    """The first record of each (symbol, date) in load order (an aggregate that
    combines map-side, so repeated days do not pile up in one task)."""
    cols = [c for c in bars.columns if c not in ("symbol", "date")]
    first = bars.groupBy("symbol", "date").agg(F.min_by(F.struct(*cols), "load_order").alias("_first"))
    return first.select("symbol", "date", *[F.col(f"_first.{c}").alias(c) for c in cols])


def bar_corrections(package: DataFrame, stored: DataFrame) -> DataFrame:
    """Bars of ``package`` that ``stored`` lacks (``change`` is added) or holds with other
    values (changed), with the package's values and load order.

    The first record of each (symbol, date) counts on both sides. The aggregates that find
    them leave both sides dealt by the key of the join.
    """
    before = first_per_day(stored).select("symbol", "date", F.struct(*VALUE_COLUMNS).alias("_before"))
    compared = first_per_day(package).join(before, ["symbol", "date"], "left")
    change = F.when(F.col("_before").isNull(), "added").when(
        ~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("_before")), "changed")
    return compared.withColumn("change", change).where(F.col("change").isNotNull()).drop("_before")


def filter_equals(df: DataFrame, conditions: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows where every given column equals its value; no conditions keeps all rows.

    Null never equals anything. Equality predicates on stored columns reach the
    Parquet scan as pushed filters.
    """
    out = df
    for column, value in (conditions or {}).items():
        out = out.where(F.col(column) == F.lit(value))
    return out


def bars_for_symbol(bars: DataFrame, symbol: str, start=None, end=None) -> DataFrame:
    """One symbol's bars between optional inclusive dates, in date order."""
    out = bars.where(F.col("symbol") == symbol)
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out.orderBy("date")


def symbols_by_class(classes_df: DataFrame, *classes: str) -> DataFrame:
    """Symbols of the given classes in code-point order; no classes gives no rows."""
    if not classes:
        return classes_df.select("symbol").limit(0)
    return classes_df.where(F.col("class").isin(*classes)).select("symbol").distinct().orderBy("symbol")


def table_extent(df: DataFrame, date_col: str, name: str) -> DataFrame:
    """Earliest and latest date and row count of one table (null dates when empty)."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.to_date(F.min(date_col)).alias("min_date"),
        F.to_date(F.max(date_col)).alias("max_date"),
        F.count(F.lit(1)).alias("row_count"),
    )


def read_ordered(df: DataFrame, sort_key: tuple[str, ...], symbol: str | None = None) -> DataFrame:
    """A table in its sort-key order, optionally one symbol's rows only
    (basics by date for a symbol, actions by (symbol, date), holidays by date)."""
    out = df if symbol is None else df.where(F.col("symbol") == symbol)
    return out.orderBy(*sort_key)
