"""CSV staging: exact round trips, time offsets and malformed lines."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from marketbars.plans import queries as q
from marketbars.schemas import TABLES
from marketbars.sources.csv_files import read_table_csv, write_table_csv

MINUTE_DDL = ("symbol string, open double, high double, low double, close double, amount double, volume bigint, "
              "datetime timestamp_ntz")


def test_daily_bars_round_trip_exactly(spark, sf001):
    got = q.export_table_csv(spark, sf001)
    want = q.init_bars(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_minute_bars_round_trip_with_offsets(spark, sf001):
    bars = q.ticks_to_minute_bars(spark, sf001)
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_table_csv(bars, "raw_kline_1min", folder)
    back = read_table_csv(spark, "raw_kline_1min", folder)
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0
    first = spark.read.text(folder).first()[0]
    assert first.startswith("symbol,open,high,low,close,amount,volume,datetime")


def test_offsets_convert_to_exchange_time_and_bad_lines_fail(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("symbol,open,high,low,close,amount,volume,datetime\n")
        f.write("sh600000,1.0,1.0,1.0,1.0,10.0,10,2024-12-02T09:31:00+08:00\n")
        f.write("sh600000,1.0,1.0,1.0,1.0,10.0,10,2024-12-02T01:32:00Z\n")
        f.write("sh600000,1.0,1.0,1.0,1.0,10.0,10,2024-12-02T02:33:00+01:00\n")
        f.write("sh600000,1.0,1.0,1.0,1.0,10.0,10,2024-12-02 09:34\n")
    got = sorted(r.datetime for r in read_table_csv(spark, "raw_kline_1min", folder).collect())
    assert got == [dt.datetime(2024, 12, 2, 9, m) for m in (31, 32, 33, 34)]
    bad = tempfile.mkdtemp(prefix="csv-")
    with open(f"{bad}/a.csv", "w") as f:
        f.write("symbol,open,high,low,close,amount,volume,datetime\n")
        f.write("sh600000,1.0,oops,1.0,1.0,10.0,10,2024-12-02 09:34\n")
    with pytest.raises(Exception):
        read_table_csv(spark, "raw_kline_1min", bad).collect()


def test_empty_text_nulls_and_fractions_survive(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up bar and block rows.
    bar = spark.sql("select 'sh600000' symbol, 1d open, 1d high, 1d low, 1d close, null amount, 10L volume, "
                    "timestamp_ntz'2024-12-02 09:31:00.25' datetime").select(*spark.createDataFrame([], MINUTE_DDL).columns)
    write_table_csv(bar, "raw_kline_1min", f"{folder}/minute")
    assert read_table_csv(spark, "raw_kline_1min", f"{folder}/minute").collect() == bar.collect()
    schema = TABLES["raw_block_info"][0]
    texts = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    rows = [{name: value for name in texts} | {texts[0]: str(i)} for i, value in enumerate(["", None, "x"])]
    blocks = spark.createDataFrame(rows, schema)
    write_table_csv(blocks, "raw_block_info", f"{folder}/blocks")
    back = read_table_csv(spark, "raw_block_info", f"{folder}/blocks")
    assert sorted(back.collect(), key=lambda r: r[texts[0]]) == blocks.collect()


def test_daily_bars_load_from_eight_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("symbol,open,high,low,close,amount,volume,date\nsh600000,1.0,1.0,1.0,1.0,10.0,10,2024-12-02\n")
    row = read_table_csv(spark, "raw_kline_daily", folder).first()
    assert (row.symbol, row.date, row.load_order) == ("sh600000", dt.date(2024, 12, 2), 0)
