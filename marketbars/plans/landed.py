"""Landed inputs and the warehouse tables derived from them in one plan.

``Landed`` reads the landed tables of one folder with their declared schemas.
``Derived`` builds every warehouse table from them lazily, each DataFrame made
once per instance so that a query touching several tables shares their plans
(Spark reuses identical exchanges within one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.actions import decode_action_records
from marketbars.operators.bars import BAR_COLUMNS, build_symbol_class, distinct_bars, expand_copies, first_per_day, of_class
from marketbars.operators.metrics import basics_of, daily_metrics, factors_of
from marketbars.operators.snapshots import APPENDED_LOAD_ORDER, snapshot_to_bars, with_new_bars
from marketbars.schemas import LANDED
from marketbars.sources.bar_files import read_daily_bars


class Landed:
    """The landed tables under one folder: ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDED[name]).parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return self.table(name)
        raise AttributeError(name)


class Derived:
    """Warehouse tables computed from landed inputs.

    init_rows       distinct records of the landed .day files, with copies
    init_bars       every record of every landed .day file, in load order
    appended_bars   snapshot bars newer than each symbol's stored history
    stored_rows     distinct stored records with copies
    stored_bars     init_bars plus appended_bars (repeated records kept)
    actions         decoded corporate actions
    metrics         per (symbol, date) of stock and etf bars: adjustments,
                    basics and factors
    """

    def __init__(self, landed: Landed):
        self.landed = landed
        self.spark = landed.spark

    @cached_property
    def init_records(self) -> DataFrame:
        """Every full-load record as it is decoded."""
        return read_daily_bars(self.landed.day_files)

    @cached_property
    def init_rows(self) -> DataFrame:
        """Distinct full-load bar rows with their copies and first load order."""
        return distinct_bars(self.init_records.select(*BAR_COLUMNS, F.col("record").alias("load_order")))

    @cached_property
    def init_bars(self) -> DataFrame:
        """Every full-load record, repeats kept."""
        return expand_copies(self.init_rows)

    @cached_property
    def snapshot_bars(self) -> DataFrame:
        return snapshot_to_bars(self.landed.snapshot_codes, self.landed.snapshot_quotes)

    @cached_property
    def stored_rows(self) -> DataFrame:
        """Distinct stored rows (full load plus snapshot bars newer than each
        symbol's history) with ``copies``; ``appended`` marks the snapshot bars."""
        candidates = self.snapshot_bars.select(
            *BAR_COLUMNS, F.lit(APPENDED_LOAD_ORDER).cast("bigint").alias("load_order"),
            F.lit(1).cast("bigint").alias("copies"),
        )
        return with_new_bars(self.init_rows, candidates)

    @cached_property
    def stored_bars(self) -> DataFrame:
        """Every stored record, repeats kept."""
        return expand_copies(self.stored_rows)

    @cached_property
    def appended_bars(self) -> DataFrame:
        return self.stored_rows.where(F.col("appended")).select(*BAR_COLUMNS)

    @cached_property
    def symbol_class(self) -> DataFrame:
        # A snapshot bar is stored or its symbol has a history already.
        return build_symbol_class(self.init_records.select("symbol").unionAll(self.snapshot_bars.select("symbol")))

    @cached_property
    def stored_dates(self) -> DataFrame:
        """Dates with the same first and last one as the stored bars: both ends of each
        symbol's history, and those of the snapshot bars after it."""
        ends = self.init_records.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
        newer = self.snapshot_bars.select("symbol", "date").join(ends, "symbol", "left")
        return ends.select(F.explode(F.array("first", "last")).alias("date")).unionAll(
            newer.where("last is null or date > last").select("date")
        )

    @cached_property
    def actions(self) -> DataFrame:
        return decode_action_records(self.landed.action_records)

    @cached_property
    def adjustable_bars(self) -> DataFrame:
        """Distinct stock and etf bar rows, with load order."""
        return of_class(self.stored_rows, "stock", "etf")

    @cached_property
    def metrics(self) -> DataFrame:
        return daily_metrics(self.adjustable_bars, self.actions)

    @cached_property
    def basics(self) -> DataFrame:
        return basics_of(self.metrics)

    @cached_property
    def factors(self) -> DataFrame:
        return factors_of(self.metrics)

    @cached_property
    def first_bars(self) -> DataFrame:
        """Stock and etf bars, first record per (symbol, date)."""
        return first_per_day(self.adjustable_bars).select(*BAR_COLUMNS)
