"""Price alerts: the rule on hand-worked ticks, and delivery by the stream."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars.operators.price_alerts import price_alerts
from marketbars.schemas import TICKS
from marketbars.sinks.warehouse import Warehouse
from marketbars.streaming.price_alerts import PriceAlertStream

START = dt.datetime(2024, 12, 2, 9, 30)


def tick(minutes: float, seq: int, price: float, symbol: str = "sh600000"):
    """A made-up tick some minutes after the start."""
    return symbol, START + dt.timedelta(minutes=minutes), seq, price, 100


def found(df):
    return sorted((r["symbol"], (r["started"] - START).total_seconds() / 60, (r["ended"] - START).total_seconds() / 60,
                   r["ticks"], round(r["max_rise"], 4), round(r["max_fall"], 4)) for r in df.collect())


def test_both_ends_of_the_five_minutes_count(spark):
    ticks = [
        tick(1, 1, 10.0), tick(6, 2, 10.3),  # exactly five minutes, exactly 3 %
        tick(11, 3, 10.61), tick(16, 4, 10.3),  # five minutes after the last sharp tick: 3.01 % up, then 2.92 % down
        tick(1, 5, 10.0, "sz000001"), tick(6.01, 6, 10.4, "sz000001"),  # just too late
        tick(3, 7, 20.0, "sz000002"), tick(3, 8, 19.0, "sz000002"),  # at one time, each sees the other
        tick(3, 9, 0.0, "sz000002"), tick(4, 10, -1.0, "sz000002"),  # no price
    ]
    got = found(price_alerts(spark.createDataFrame(ticks, TICKS)))
    assert got == [("sh600000", 6, 11, 2, 0.0301, 0.0), ("sz000002", 3, 3, 2, 0.0526, 0.05)]
    assert price_alerts(spark.createDataFrame([], TICKS)).count() == 0


class Landing:
    """Tick files that land one after another."""

    def __init__(self, spark):
        self.spark, self.folder, self.ticks = spark, tempfile.mkdtemp(prefix="ticks-"), []

    def land(self, *ticks):
        self.spark.createDataFrame(list(ticks), TICKS).coalesce(1).write.parquet(f"{self.folder}/n{len(self.ticks):03d}")
        self.ticks += ticks

    def whole(self):
        return found(price_alerts(self.spark.createDataFrame(self.ticks, TICKS).distinct()))


def test_alerts_are_delivered_once_when_they_can_no_longer_change(spark):
    landing, wh, ckpt = Landing(spark), Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), tempfile.mkdtemp(prefix="ckpt-")

    def run(complete=False):
        PriceAlertStream(spark, wh, ckpt, lateness=dt.timedelta(minutes=2)).run(landing.folder + "/*", complete)
        return found(wh.read("price_alerts"))

    landing.land(tick(0, 1, 10.0), tick(2, 2, 10.5), tick(8, 3, 10.5))
    assert run() == []  # a tick at 6.5 minutes may still join
    landing.land(tick(6.5, 4, 10.9), tick(2, 2, 10.5), tick(20, 5, 10.9))
    first = run()
    assert first == landing.whole() and [a[1:4] for a in first] == [(2, 8, 3)]
    landing.land(tick(22, 6, 12.0), tick(26, 7, 12.0))
    assert run() == first
    assert run(complete=True) == landing.whole() and len(landing.whole()) == 2
    assert run(complete=True) == landing.whole()


def test_a_lost_batch_neither_loses_nor_repeats_an_alert(spark):
    landing, wh, ckpt = Landing(spark), Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), tempfile.mkdtemp(prefix="ckpt-")
    landing.land(tick(0, 1, 10.0), tick(2, 2, 10.5), tick(30, 3, 10.5))

    class Lost(PriceAlertStream):
        def _deliver(self, alerts):
            super()._deliver(alerts)
            raise RuntimeError("simulated loss of the job after an alert was delivered")

    with pytest.raises(Exception, match="simulated loss"):
        Lost(spark, wh, ckpt, dt.timedelta(minutes=1)).run(landing.folder + "/*", complete=False)
    landing.land(tick(31, 4, 11.0), tick(60, 5, 11.0))
    PriceAlertStream(spark, wh, ckpt, dt.timedelta(minutes=1)).run(landing.folder + "/*", complete=True)
    assert found(wh.read("price_alerts")) == landing.whole()
    assert wh.read("price_alerts").agg(F.count("*")).first()[0] == 2
