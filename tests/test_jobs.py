"""Warehouse jobs and streams: reruns add nothing, state survives restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marketbars.plans import jobs
from marketbars.plans import queries as q
from marketbars.plans.landed import Landed
from marketbars.schemas import META
from marketbars.sinks.warehouse import SchemaVersionError, Warehouse

BARS = ("symbol", "open", "high", "low", "close", "amount", "volume", "date")
MINUTE = ("symbol", "open", "high", "low", "close", "amount", "volume", "datetime")


def fresh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def rows(df, cols):
    return [r.asDict() for r in df.select(*cols).collect()]


def test_init_loads_once_and_checks_version(spark, sf001):
    wh = fresh(spark)
    landed = Landed(spark, sf001)
    assert jobs.init_warehouse(spark, landed.day_files, wh)
    first = wh.read("raw_kline_daily").count()
    assert first == q.init_bars(spark, sf001).count()
    assert not jobs.init_warehouse(spark, landed.day_files, wh)
    assert wh.read("raw_kline_daily").count() == first
    assert wh.read("raw_symbol_class").count() == q.init_bars(spark, sf001).select("symbol").distinct().count()
    wh.replace("_meta", spark.createDataFrame([("schema_version", "4.1")], META))
    with pytest.raises(SchemaVersionError):
        jobs.init_warehouse(spark, landed.day_files, wh)


def test_replace_keeps_old_table_when_empty(spark):
    wh = fresh(spark)
    basics = spark.createDataFrame([(dt.date(2024, 1, 2), "sh600000", 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
                                   "date date, symbol string, close double, preclose double, change_pct double, "
                                   "amplitude double, turnover double, floatmv double, totalmv double")
    assert wh.replace("raw_basic_daily", basics)
    assert not wh.replace("raw_basic_daily", basics.limit(0), keep_if_empty=True)
    assert wh.read("raw_basic_daily").count() == 1


def test_minute_update_refuses_backlog_and_reruns_add_nothing(spark, sf001):
    ticks = Landed(spark, sf001).ticks
    wh = fresh(spark)
    jobs.update_minute_bars(ticks, wh, dt.date(2024, 12, 31))
    got = wh.read("raw_kline_1min")
    assert got.where(F.to_date("datetime") != F.lit(dt.date(2024, 12, 31))).count() == 0
    n = got.count()
    assert n > 0
    assert jobs.update_minute_bars(ticks, wh, dt.date(2024, 12, 31)) is None
    assert wh.read("raw_kline_1min").count() == n
    # Made-up ticks: one per day for 30 and for 29 days after the table's latest bar.
    def days_of_ticks(n):
        return spark.createDataFrame(
            [("sh600000", dt.datetime(2024, 1, 2, 10, 0) + dt.timedelta(days=i), i, 10.0, 100) for i in range(n)],
            "symbol string, ts timestamp_ntz, seq bigint, price double, volume bigint")

    for n, refused in ((30, True), (29, False)):
        seeded = fresh(spark)
        seeded.append("raw_kline_1min", spark.createDataFrame(
            [("sh600000", 1.0, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 1, 9, 31))],
            "symbol string, open double, high double, low double, close double, amount double, volume bigint, "
            "datetime timestamp_ntz"))
        today = dt.date(2024, 1, 2) + dt.timedelta(days=n - 1)
        if refused:
            with pytest.raises(jobs.BacklogError):
                jobs.update_minute_bars(days_of_ticks(n), seeded, today)
            assert seeded.read("raw_kline_1min").count() == 1
        else:
            jobs.update_minute_bars(days_of_ticks(n), seeded, today)
            assert seeded.read("raw_kline_1min").count() == 1 + n


def _split_landing(spark, df, folder, key):
    """Write one Parquet file per value of ``key`` into ``folder`` (a landing area),
    landing them one after another in key order."""
    for i, value in enumerate(sorted(r[0] for r in df.select(key).distinct().collect())):
        part = f"{folder}/part{i:04d}"
        df.where(F.col(key) == value).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return folder


def _land_quotes(spark, quotes):
    """Quote rows landed week by week, so that they wait for the codes of their day."""
    named = quotes.withColumn("landing", F.date_trunc("week", "date"))
    return _split_landing(spark, named, tempfile.mkdtemp(prefix="quotes-") + "/in", "landing") + "/*"


def test_quarantine_jobs(spark, odd):
    from marketbars.operators.ticks import quarantined_ticks

    wh = fresh(spark)
    landed = Landed(spark, odd)
    jobs.init_warehouse(spark, landed.day_files, wh)
    assert os.path.exists(f"{wh.root}/raw_kline_1min/_schema.json")
    clean = jobs.quarantine_ticks(landed.ticks, wh)
    bad = wh.read("quarantine_ticks")
    assert bad.count() == quarantined_ticks(landed.ticks).count() > 0
    assert bad.where(F.col("price").isNotNull() & F.col("volume").isNotNull()).count() == 0
    assert clean.count() + bad.count() == landed.ticks.select("seq").distinct().count()
    jobs.quarantine_bars(wh)
    stored = wh.read("quarantine_daily")
    from marketbars.operators.analytics import bar_quality

    assert stored.count() == bar_quality(wh.read("raw_kline_daily")).count()


def test_refresh_keeps_basics_when_the_new_result_is_empty(spark, sf001):
    wh = fresh(spark)
    landed = Landed(spark, sf001)
    jobs.init_warehouse(spark, landed.day_files, wh)
    jobs.daily_refresh(spark, q._refresh_inputs(landed), wh, dt.date(2024, 12, 31))
    before = {t: wh.paths(t) for t in ("raw_basic_daily", "raw_adjust_factor")}
    # Replace the bars with an index-only table: no stock or etf bar is left, so the
    # new basics would be empty and the stored ones must stay.
    index_bars = wh.read("raw_kline_daily").where(F.col("symbol") == "sh000000")
    staged = tempfile.mkdtemp(prefix="bars-") + "/b"
    index_bars.write.parquet(staged)
    wh.replace("raw_kline_daily", spark.read.parquet(staged))
    wh.replace("raw_basic_daily", wh.read("raw_basic_daily").where(F.col("date") < F.lit(dt.date(2024, 12, 1))))
    report = jobs.daily_refresh(spark, q._refresh_inputs(landed), wh, dt.date(2024, 12, 31))
    assert any("old tables kept" in w for w in report.warnings)
    assert wh.paths("raw_adjust_factor") == before["raw_adjust_factor"]


def test_refresh_needs_a_loaded_warehouse(spark, sf001):
    with pytest.raises(SchemaVersionError):
        jobs.daily_refresh(spark, q._refresh_inputs(Landed(spark, sf001)), fresh(spark), dt.date(2024, 12, 31))


@pytest.mark.parametrize("lost_after", ["raw_gbbq", "raw_symbol_class", "raw_kline_daily", "raw_basic_daily"])
def test_refresh_resumes_after_a_lost_run(spark, sf001, refreshed, lost_after):
    class Lost(Exception):
        pass

    class Stopping(Warehouse):
        def replace(self, table, df, keep_if_empty=False):
            done = super().replace(table, df, keep_if_empty)
            if table == lost_after:
                raise Lost
            return done

        def append(self, table, df):
            super().append(table, df)
            if table == lost_after:
                raise Lost

    landed, wh = Landed(spark, sf001), fresh(spark)
    jobs.init_warehouse(spark, landed.day_files, wh)
    with pytest.raises(Lost):
        jobs.daily_refresh(spark, q._refresh_inputs(landed), Stopping(spark, wh.root), dt.date(2024, 12, 31))
    jobs.daily_refresh(spark, q._refresh_inputs(landed), wh, dt.date(2024, 12, 31))
    assert table_digests(wh) == refreshed


def table_digests(wh):
    tables = ("raw_gbbq", "raw_symbol_class", "raw_kline_daily", "raw_basic_daily", "raw_adjust_factor")
    return {t: tuple(wh.read(t).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()) for t in tables}


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    """Digests of the tables of an undisturbed load and refresh."""
    landed, wh = Landed(spark, sf001), fresh(spark)
    jobs.init_warehouse(spark, landed.day_files, wh)
    jobs.daily_refresh(spark, q._refresh_inputs(landed), wh, dt.date(2024, 12, 31))
    return table_digests(wh)
