"""Corrections of the stored daily bars and imports of missing minute history."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_multiset_match
from marketbars.operators.bars import BAR_COLUMNS, first_per_day
from marketbars.plans import jobs
from marketbars.plans import queries as q
from marketbars.plans.landed import Derived, Landed
from marketbars.sinks.warehouse import Warehouse
from marketbars.sources.bar_files import MINUTE_RECORD

BASICS = ("symbol", "date", "close", "preclose", "turnover")


def rows(df, cols):
    return [r.asDict() for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    """Folder of a warehouse whose bars lost a month, hold wrong values for one symbol and
    go on after the package's last day."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    landed = Landed(spark, sf001)
    jobs.init_warehouse(spark, landed.day_files, wh)
    wh.replace("raw_gbbq", Derived(landed).actions)
    return wh


def damage(wh: Warehouse) -> dict:
    """Breaks the stored bars; returns the corrections that undo it."""
    bars = wh.read("raw_kline_daily")
    symbol = bars.agg(F.min("symbol")).first()[0]
    last = bars.agg(F.max("date")).first()[0]
    lost = F.date_format("date", "yyyy-MM") == f"{last:%Y-%m}"
    wrong = (F.col("symbol") == symbol) & ~lost
    days = first_per_day(bars).select("symbol", "date", F.when(lost, "added").when(wrong, "changed").alias("change"))
    want = {(r["symbol"], r["date"]): r["change"] for r in days.where("change is not null").collect()}
    later = bars.where(wrong).limit(1).withColumn("date", F.lit(last + dt.timedelta(days=1)))
    broken = bars.where(~lost).withColumn("amount", F.when(wrong, F.col("amount") + 0.5).otherwise(F.col("amount")))
    wh.replace("raw_kline_daily", broken.unionByName(later))
    return want


def test_repair_restores_lost_and_wrong_bars(spark, sf001, loaded):
    package = Landed(spark, sf001).day_files
    want = damage(loaded)
    assert {"added", "changed"} == set(want.values())
    last = loaded.extent("raw_kline_daily").last
    got = jobs.repair_daily_bars(package, loaded)
    assert {(r["symbol"], r["date"]): r["change"] for r in got.collect()} == want
    assert got.count() == len(want)

    repaired = first_per_day(loaded.read("raw_kline_daily")).where(F.col("date") < F.lit(last))
    clean = first_per_day(Derived(Landed(spark, sf001)).init_rows)
    assert_multiset_match(rows(repaired, BAR_COLUMNS), rows(clean, BAR_COLUMNS), BAR_COLUMNS)
    assert loaded.read("raw_kline_daily").where(F.col("date") == F.lit(last)).count() == 1
    assert loaded.extent("raw_basic_daily").last >= last - dt.timedelta(days=1)

    paths = loaded.paths("raw_kline_daily")
    assert jobs.repair_daily_bars(package, loaded).count() == 0
    assert loaded.paths("raw_kline_daily") == paths


def test_failed_repair_keeps_the_bars_and_a_lost_one_is_completed(spark, sf001, loaded, monkeypatch):
    package = Landed(spark, sf001).day_files
    damage(loaded)
    before = {name: loaded.paths(name) for name in ("raw_kline_daily", "raw_basic_daily")}
    torn = package.withColumn("content", F.expr("substring(content, 1, octet_length(content) - 1)"))
    with pytest.raises(Exception, match="multiple of 32"):
        jobs.repair_daily_bars(torn, loaded)
    assert {name: loaded.paths(name) for name in before} == before

    def lost(warehouse):
        raise RuntimeError("simulated loss of the job after the bars were corrected")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "store_basics_and_factors", lost)
        with pytest.raises(RuntimeError):
            jobs.repair_daily_bars(package, loaded)
    assert loaded.paths("raw_basic_daily") == before["raw_basic_daily"]
    assert jobs.repair_daily_bars(package, loaded).count() == 0
    assert loaded.paths("raw_basic_daily") != before["raw_basic_daily"]
    assert loaded.open_tasks(jobs.REPAIR) == []


def minute_file(symbol: str, times: list[dt.datetime]) -> tuple[str, bytearray]:
    """A made-up minute file: one bar at 10.00 for each time."""
    records = np.zeros(len(times), MINUTE_RECORD)
    records["date"] = [(t.year - 2004) * 2048 + t.month * 100 + t.day for t in times]
    records["minute"] = [t.hour * 60 + t.minute for t in times]
    for price in ("open", "high", "low", "close"):
        records[price] = 1000
    records["volume"] = 7
    return f"sh/minline/{symbol}.01", bytearray(records.tobytes())


def test_minute_import_fills_whole_missing_days_only(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    monday, tuesday = dt.datetime(2024, 12, 2, 9, 31), dt.datetime(2024, 12, 3, 9, 31)
    minute = dt.timedelta(minutes=1)
    schema = "path string, content binary"
    files = [minute_file("sh600000", [monday, monday + minute, tuesday]), minute_file("sh600004", [monday])]
    landed = spark.createDataFrame([*files, files[0]], schema)
    wh.append("raw_kline_1min", spark.createDataFrame(
        [("sh600000", 9.0, 9.0, 9.0, 9.0, 9.0, 1, monday)], wh.read("raw_kline_1min").schema))

    torn = spark.createDataFrame([*files, ("sh/minline/sh600006.01", bytearray(33))], schema)
    with pytest.raises(ValueError, match="sh600006"):
        jobs.import_minute_files(torn, wh)
    assert wh.extent("raw_kline_1min").rows == 1

    assert jobs.import_minute_files(landed, wh) == 2
    got = sorted((r["symbol"], r["datetime"], r["close"]) for r in wh.read("raw_kline_1min").collect())
    assert got == [("sh600000", monday, 9.0), ("sh600000", tuesday, 10.0), ("sh600004", monday, 10.0)]
    assert jobs.import_minute_files(landed, wh) == 0
    assert len(wh.paths("raw_kline_1min")) == 2
