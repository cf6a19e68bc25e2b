"""Warehouse jobs: full load, daily refresh, repair, and minute-bar update and import.

Each job reads the warehouse's committed state, computes with Spark, and commits
each table with the warehouse's marker, so a failed run leaves every table
readable and a rerun does what was left. Loads and refreshes end by publishing the
price views over the stored tables. Only one-row summaries (the freshness plan, a
day count) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.dates import ntz_literal
from marketbars.operators.actions import decode_action_records
from marketbars.operators.bars import (
    BAR_COLUMNS, VALUE_COLUMNS, bar_corrections, build_symbol_class, distinct_bars, expand_copies, of_class,
)
from marketbars.operators.calendar import freshness_report
from marketbars.operators.listings import build_block_info, build_block_members, build_symbol_names
from marketbars.operators.metrics import basics_of, daily_metrics, factors_of
from marketbars.operators.snapshots import APPENDED_LOAD_ORDER, new_bars_only, snapshot_to_bars
from marketbars.operators.analytics import bar_quality
from marketbars.operators.views import publish_views
from marketbars.operators.ticks import clean_ticks, quarantined_ticks, ticks_to_minute_bars
from marketbars.sinks.warehouse import Warehouse
from marketbars.sources.bar_files import check_lengths, read_daily_bars, read_minute_bars
from marketbars.sources.holidays import parse_holiday_lines

log = logging.getLogger(__name__)

MINUTE_BACKLOG_LIMIT = 30
REFRESH = "refresh"
REPAIR = "repair"


class BacklogError(RuntimeError):
    """Too many tick days are waiting; they must be loaded by hand first."""


def init_warehouse(spark: SparkSession, day_files: DataFrame, warehouse: Warehouse) -> bool:
    """Full history load from landed .day files; True when bars were loaded.

    Checks and stamps the schema version, loads nothing when the daily bars
    table already has rows, writes the bars range-partitioned and sorted by
    (symbol, date), derives the symbol class table and publishes the price views,
    which show raw prices until the first refresh. A run that was lost in between is
    completed by the next one.
    """
    warehouse.check_version()
    warehouse.create_tables()
    warehouse.stamp_version()
    load = not warehouse.extent("raw_kline_daily").rows
    if load:
        bars = read_daily_bars(day_files).select(*BAR_COLUMNS, F.col("record").alias("load_order"))
        warehouse.replace("raw_kline_daily", bars)
    if load or not warehouse.exists("raw_symbol_class"):
        warehouse.replace("raw_symbol_class", build_symbol_class(warehouse.read("raw_kline_daily")))
    publish_price_views(warehouse)
    return load


def publish_price_views(warehouse: Warehouse) -> list[str]:
    """Makes the six price views available to Spark SQL by name, over the tables as they
    are stored now. Another session that wants them calls this too."""
    return publish_views(
        warehouse.spark, warehouse.read("raw_kline_daily"), warehouse.read("raw_basic_daily"),
        warehouse.read("raw_adjust_factor"), warehouse.read("raw_symbol_class"),
    )


@dataclass
class RefreshInputs:
    """Landed inputs of one daily refresh (any of them may be an empty frame)."""

    snapshot_codes: DataFrame
    snapshot_quotes: DataFrame
    action_records: DataFrame
    holiday_lines: DataFrame
    symbol_listings: DataFrame
    block_listings: DataFrame
    block_members: DataFrame
    # Given, the refresh also adds minute bars.
    ticks: DataFrame | None = None


class RefreshTask(NamedTuple):
    """``run`` returns a warning where it left its tables as they were. An error in a task
    that is not ``vital`` doesn't stop the refresh."""

    needed: bool
    vital: bool
    run: Callable[[], str | None]


@dataclass
class RefreshReport:
    plan: dict
    ran: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)


def append_new_bars(warehouse: Warehouse, candidates: DataFrame) -> int:
    """Append candidate bars newer than each symbol's stored history; returns the count.

    The batch is staged (written and counted) before it is appended, and the
    comparison is with the committed table, so replaying a batch appends nothing.
    The class table is written first: if the run is lost in between, the class table
    knows symbols whose bars the next run appends, never the reverse.
    """
    stored = warehouse.read("raw_kline_daily")
    new = new_bars_only(candidates.select(*BAR_COLUMNS), stored).withColumn(
        "load_order", F.lit(APPENDED_LOAD_ORDER).cast("bigint")
    )
    stage = f"{warehouse.root}/_staging/bars-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    new.write.mode("errorifexists").parquet(stage)
    staged = warehouse.spark.read.parquet(stage)
    count = staged.count()
    if count:
        symbols = stored.select("symbol").unionByName(staged.select("symbol"))
        warehouse.replace("raw_symbol_class", build_symbol_class(symbols))
        warehouse.append("raw_kline_daily", staged)
    return count


def stored_freshness(warehouse: Warehouse, today: dt.date) -> dict:
    """What the refresh must update, from the tables' stored extents; of the tables'
    rows only the holidays are read."""
    spark = warehouse.spark

    def latest(table: str) -> DataFrame:
        return spark.createDataFrame([(warehouse.extent(table).last,)], "date date")

    tables = (latest(name) for name in ("raw_kline_daily", "raw_basic_daily", "raw_adjust_factor"))
    return freshness_report(*tables, warehouse.read("raw_holidays"), today, spark).first().asDict()


def store_basics_and_factors(warehouse: Warehouse) -> str | None:
    """Replace basics and factors together with those of the stored bars; an empty result
    keeps the old tables."""
    stored = warehouse.read("raw_kline_daily")
    metrics = daily_metrics(of_class(distinct_bars(stored), "stock", "etf"), warehouse.read("raw_gbbq"))
    stage = f"{warehouse.root}/_staging/metrics-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    metrics.write.mode("errorifexists").parquet(stage)
    staged = warehouse.spark.read.parquet(stage)
    if staged.isEmpty():
        return "empty result, old tables kept"
    warehouse.replace("raw_basic_daily", basics_of(staged))
    warehouse.replace("raw_adjust_factor", factors_of(staged))
    return None


def daily_refresh(spark: SparkSession, inputs: RefreshInputs, warehouse: Warehouse, today: dt.date) -> RefreshReport:
    """Plan from table freshness, then update tables in dependency order.

    Bars, actions, basics and factors stop the run on error; holidays, names, blocks and
    minute bars only warn. When the plan needs nothing, no table changes. What a run
    planned and did not finish, because it was lost or only warned, is left to the next
    one, whatever its own plan says.
    """
    warehouse.check_version(loaded=True)
    if not warehouse.extent("raw_kline_daily").rows:
        raise RuntimeError("the daily bars table is empty: run the full load first")
    plan = stored_freshness(warehouse, today)
    report = RefreshReport(plan=plan)
    tasks = _refresh_tasks(inputs, warehouse, plan, today)
    left = warehouse.open_tasks(REFRESH)
    todo = [name for name, task in tasks.items() if task.needed or name in left]
    if not todo:
        publish_price_views(warehouse)
        return report
    warehouse.plan_tasks(REFRESH, todo)
    for name in todo:
        try:
            warning = tasks[name].run()
        except Exception as exc:
            if tasks[name].vital:
                raise
            log.warning("%s failed: %s", name, exc)
            report.warnings.append(f"{name}: {exc}")
            continue
        warehouse.finish_task(REFRESH, name)
        if warning:
            report.warnings.append(f"{name}: {warning}")
        else:
            report.ran.append(name)
    publish_price_views(warehouse)
    return report


def repair_daily_bars(day_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Correct the stored daily bars by a full history package, and return the corrections
    (see ``bar_corrections``).

    A corrected day holds the package's bar alone; all other stored rows stay. Classes,
    basics and factors follow from the corrected bars. The bars change in one swap, so a
    repair that fails before it changes nothing, and one lost after it is completed by the
    next run, which finds nothing to correct.
    """
    warehouse.check_version(loaded=True)
    stored = warehouse.read("raw_kline_daily")
    package = read_daily_bars(day_files).select(*BAR_COLUMNS, F.col("record").alias("load_order"))
    stage = f"{warehouse.root}/_staging/repair-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    bar_corrections(package, stored).write.mode("errorifexists").parquet(stage)
    corrections = warehouse.spark.read.parquet(stage)

    def correct_bars() -> None:
        kept = stored.join(corrections.select("symbol", "date"), ["symbol", "date"], "left_anti")
        warehouse.replace("raw_kline_daily", kept.unionByName(corrections.drop("change")))

    tasks = {
        "bars": correct_bars,
        "classes": lambda: warehouse.replace("raw_symbol_class", build_symbol_class(warehouse.read("raw_kline_daily"))),
        "basics_and_factors": lambda: store_basics_and_factors(warehouse),
    }
    if corrections.isEmpty():
        todo = [name for name in warehouse.open_tasks(REPAIR) if name != "bars"]
    else:
        todo = list(tasks)
        warehouse.plan_tasks(REPAIR, todo)
    for name in todo:
        tasks[name]()
        warehouse.finish_task(REPAIR, name)
    publish_price_views(warehouse)
    return corrections.select("symbol", "date", "change", *VALUE_COLUMNS)


def _refresh_tasks(inputs: RefreshInputs, warehouse: Warehouse, plan: dict, today: dt.date) -> dict[str, RefreshTask]:
    """All tasks of a refresh in dependency order."""
    some = any(plan[name] for name in ("need_daily", "need_gbbq", "need_holidays", "need_basic", "need_factor"))

    def replace(table: str, build: Callable[..., DataFrame], *landed: DataFrame) -> Callable[[], None]:
        def run() -> None:
            warehouse.replace(table, build(*landed))

        return run

    def add_bars() -> None:
        append_new_bars(warehouse, snapshot_to_bars(inputs.snapshot_codes, inputs.snapshot_quotes))

    def add_minutes() -> None:
        update_minute_bars(inputs.ticks, warehouse, today)

    tasks = {
        "actions": RefreshTask(plan["need_gbbq"], True, replace("raw_gbbq", decode_action_records, inputs.action_records)),
        "holidays": RefreshTask(plan["need_holidays"], False, replace("raw_holidays", parse_holiday_lines, inputs.holiday_lines)),
        "bars": RefreshTask(plan["need_daily"], True, add_bars),
        "basics_and_factors": RefreshTask(
            plan["need_basic"] or plan["need_factor"], True, lambda: store_basics_and_factors(warehouse)),
        "symbol_names": RefreshTask(some, False, replace("raw_symbol_name", build_symbol_names, inputs.symbol_listings)),
        "block_info": RefreshTask(some, False, replace("raw_block_info", build_block_info, inputs.block_listings)),
        "block_members": RefreshTask(
            some, False, replace("raw_block_members", build_block_members, inputs.block_members, inputs.block_listings)),
    }
    if inputs.ticks is not None:
        tasks["minute_bars"] = RefreshTask(some, False, add_minutes)
    return tasks


def update_minute_bars(ticks: DataFrame, warehouse: Warehouse, today: dt.date) -> DataFrame | None:
    """Append one-minute bars for the days after the table's latest up to today.

    An empty table starts from today. With 30 or more tick days waiting the job
    refuses (raises BacklogError) and writes nothing. The bars are staged, since the
    sorted append reads its rows several times. Returns the appended rows.
    """
    latest = warehouse.extent("raw_kline_1min").last
    start = today if latest is None else latest + dt.timedelta(days=1)
    if start > today:
        return None
    # A range on ts reaches the Parquet scan; a bar ending at 00:00 of ``start``
    # holds ticks of the minute before, hence the one-minute margin.
    lo = dt.datetime.combine(start, dt.time()) - dt.timedelta(minutes=1)
    hi = dt.datetime.combine(today + dt.timedelta(days=1), dt.time())
    recent = ticks.where((F.col("ts") >= ntz_literal(lo)) & (F.col("ts") < ntz_literal(hi)))
    bars = ticks_to_minute_bars(clean_ticks(recent, by_minute=True))
    todo = bars.where(F.to_date("datetime").between(F.lit(start), F.lit(today)))
    tick_days = recent.where(F.to_date("ts").between(F.lit(start), F.lit(today))).select(
        F.to_date("ts").alias("d")).distinct().count()
    if tick_days >= MINUTE_BACKLOG_LIMIT:
        raise BacklogError(f"{tick_days} tick days waiting since {start}; load them by hand first")
    stage = f"{warehouse.root}/_staging/minutes-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    todo.write.mode("errorifexists").parquet(stage)
    staged = warehouse.spark.read.schema(todo.schema).parquet(stage)
    warehouse.append("raw_kline_1min", staged)
    return staged


def import_minute_files(files: DataFrame, warehouse: Warehouse) -> int:
    """Append the bars of landed minute files for each symbol's days of which the minute
    table has no bar; returns how many.

    Days that are stored in part are not topped up. A file that is no whole number of
    records fails the import before anything is written, and files that landed twice
    count once.
    """
    check_lengths(files, ".01")
    day = F.to_date("datetime").alias("day")
    stored_days = warehouse.read("raw_kline_1min").select("symbol", day).distinct()
    bars = read_minute_bars(files).distinct().select("*", day)
    stage = f"{warehouse.root}/_staging/minutes-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    bars.join(stored_days, ["symbol", "day"], "left_anti").drop("day").write.mode("errorifexists").parquet(stage)
    staged = warehouse.spark.read.parquet(stage)
    count = staged.count()
    if count:
        warehouse.append("raw_kline_1min", staged)
    return count


def quarantine_ticks(ticks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the tick quarantine with the ticks missing a price or a volume
    (once per seq) and return the validated ticks."""
    warehouse.replace("quarantine_ticks", quarantined_ticks(ticks))
    return clean_ticks(ticks)


def quarantine_bars(warehouse: Warehouse) -> None:
    """Replace the bar quarantine with the stored bars that break an invariant,
    each with the names of the broken rules."""
    bars = distinct_bars(warehouse.read("raw_kline_daily"))
    warehouse.replace("quarantine_daily", expand_copies(bar_quality(bars)))
