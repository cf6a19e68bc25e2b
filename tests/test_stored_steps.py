"""Queries leave their tables behind, and refreshes do what earlier ones left."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_multiset_match
from marketbars.plans import jobs
from marketbars.plans import queries as q
from marketbars.plans.landed import Landed
from marketbars.sinks.warehouse import Extent, Warehouse

STORED = {
    "build_symbol_class": "raw_symbol_class", "load_corporate_actions": "raw_gbbq", "load_holidays": "raw_holidays",
    "refresh_symbol_names": "raw_symbol_name", "refresh_block_info": "raw_block_info", "refresh_block_members": "raw_block_members",
    "compute_basic_daily": "raw_basic_daily", "compute_hfq_factors": "raw_adjust_factor", "bar_quality_report": "quarantine_daily",
}


def fresh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def digest(df):
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first())


@pytest.mark.parametrize("name", sorted(STORED))
def test_query_replaces_its_table(spark, odd, name):
    wh = fresh(spark)
    first = getattr(q, name)(spark, odd, warehouse=wh)
    assert digest(wh.read(STORED[name])) == digest(first)
    getattr(q, name)(spark, odd, warehouse=wh)
    assert digest(wh.read(STORED[name])) == digest(first)


def test_extent_is_known_without_reading_the_table(spark):
    wh = fresh(spark)
    schema = "symbol string, open double, high double, low double, close double, amount double, volume bigint, datetime timestamp_ntz"
    assert wh.extent("raw_kline_1min") == Extent(0, None, None)
    for day in (5, 3):
        wh.append("raw_kline_1min", spark.createDataFrame([("a", *[1.0] * 5, 1, dt.datetime(2024, 1, day, 10))] * day, schema))
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    assert wh.extent("raw_kline_1min") == Extent(8, dt.date(2024, 1, 3), dt.date(2024, 1, 5))
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) == list(jobs_before)


def test_views_show_raw_prices_until_the_first_refresh(spark, sf001):
    wh = fresh(spark)
    jobs.init_warehouse(spark, Landed(spark, sf001).day_files, wh)
    raw, adjusted = (spark.table(f"v_stock_{kind}").select("symbol", "date", F.round("close", 2)) for kind in ("bfq", "qfq"))
    assert digest(raw.toDF("s", "d", "c")) == digest(adjusted.toDF("s", "d", "c"))


TABLES = ("raw_kline_daily", "raw_basic_daily", "raw_adjust_factor", "raw_gbbq", "raw_holidays", "raw_symbol_name", "raw_block_info",
          "raw_block_members", "raw_symbol_class", "raw_kline_1min")


def test_interrupted_evenings_give_the_undisturbed_tables(spark, sf001):
    """Each evening's refresh is stopped once, each time behind another table."""

    class Lost(BaseException):
        pass

    class Stopping(Warehouse):
        def finish_task(self, job, task):
            if task == self.stop_at:
                raise Lost
            super().finish_task(job, task)

    calm, broken, landed = fresh(spark), fresh(spark), Landed(spark, sf001)
    minutes = q.nightly_refreshes(spark, sf001, warehouse=calm)
    wanted = q.ticks_to_minute_bars(spark, sf001).where(F.to_date("datetime").between("2024-12-02", "2024-12-31"))
    assert_multiset_match([r.asDict() for r in minutes.collect()], [r.asDict() for r in wanted.collect()], minutes.columns, rel=1e-9)
    jobs.init_warehouse(spark, landed.day_files, broken)
    for today, stop_at in ((dt.date(2024, 12, 2), "basics_and_factors"), (dt.date(2024, 12, 23), "symbol_names"), (dt.date(2024, 12, 31), "minute_bars")):
        stopping = Stopping(spark, broken.root)
        stopping.stop_at = stop_at
        with pytest.raises(Lost):
            jobs.daily_refresh(spark, q._landed_by(landed, today), stopping, today)
        report = jobs.daily_refresh(spark, q._landed_by(landed, today), broken, today)
        assert report.ran[0] == stop_at and not report.warnings
        assert jobs.daily_refresh(spark, q._landed_by(landed, today), broken, today).ran == []
    assert {name: digest(broken.read(name)) for name in TABLES} == {name: digest(calm.read(name)) for name in TABLES}


def test_failed_minute_bars_only_warn_and_are_tried_again(spark, sf001):
    wh, today, landed = fresh(spark), dt.date(2024, 12, 31), Landed(spark, sf001)
    jobs.init_warehouse(spark, landed.day_files, wh)
    inputs = q._landed_by(landed, today)
    good, inputs.ticks = inputs.ticks, landed.ticks.drop("price")
    report = jobs.daily_refresh(spark, inputs, wh, today)
    assert [warning.split(":")[0] for warning in report.warnings] == ["minute_bars"] and "block_members" in report.ran
    inputs.ticks = good
    assert jobs.daily_refresh(spark, inputs, wh, today).ran == ["minute_bars"] and wh.extent("raw_kline_1min").rows
