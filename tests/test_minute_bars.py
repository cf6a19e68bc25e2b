"""Minute bars from a feed with replays, in one shuffle of the ticks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketbars.operators.ticks import clean_ticks, minute_end, ticks_to_minute_bars, with_minute
from marketbars.schemas import TICKS


def test_minute_bars_shuffle_the_ticks_once(spark):
    at = dt.datetime(2024, 12, 2, 9, 30)
    late = dt.timedelta(seconds=59)
    # Made-up ticks: seq 1 and 2 share a time, 1 and 3 came three times, 4 and 5 lack a value.
    feed = [("sh600000", at, 1, 10.0, 100), ("sh600000", at, 2, 12.0, 200), ("sh600000", at + late, 3, 11.0, 300)]
    feed += [feed[0], feed[2]] * 2 + [("sh600000", at, 4, None, 100), ("sh600000", at, 5, 9.0, None)]
    feed += [("sh600000", at + 2 * late, 6, 12.0, 100), ("sz000001", at, 7, 10.0, 100)]
    ticks = spark.createDataFrame(feed, TICKS)
    bars = ticks_to_minute_bars(clean_ticks(ticks, by_minute=True))
    first, second = at + dt.timedelta(minutes=1), at + dt.timedelta(minutes=2)
    want = [
        ("sh600000", 10.0, 12.0, 10.0, 11.0, 6700.0, 600, first),
        ("sh600000", 12.0, 12.0, 12.0, 12.0, 1200.0, 100, second),
        ("sz000001", 10.0, 10.0, 10.0, 10.0, 1000.0, 100, first),
    ]
    assert sorted(map(tuple, bars.collect())) == want
    assert sorted(map(tuple, ticks_to_minute_bars(clean_ticks(ticks)).collect())) == want
    assert bars._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_minute_of_any_time(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 12, 31, 23, 59, 1), None]
    ticks = spark.createDataFrame([("sh600000", at, 1, 1.0, 1) for at in times], TICKS)
    got = with_minute(ticks).select("datetime", minute_end(F.col("ts"))).collect()
    assert len(got) == len(times) and all(a == b for a, b in got)
