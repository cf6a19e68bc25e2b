"""Byte layouts pinned with literal records, and the symbol and date rules."""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np
from pyspark.sql import functions as F

from marketbars.functions.symbols import price_divisor, resolve_code, symbol_class
from marketbars.sinks.day_files import day_file_appends
from marketbars.sources.action_file import blowfish_decrypt, read_action_records, split_key_table
from marketbars.sources.archives import read_archives
from marketbars.sources.bar_files import read_daily_bars, read_minute_bars, scan_bar_files
from marketbars.sources.snapshot_files import read_snapshot_codes, read_snapshot_quotes

# One .day record: 2026-03-18, OHLC 1489.00 1496.50 1463.15 1468.80, amount 5239992522
# narrowed to f32, volume 3555100, reserved 0x10000.
DAY_RECORD_HEX = "de253501a4450200924802008b3b0200c03d0200f8299c4f1c3f360000000100"


def files_df(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary").withColumn("length", F.octet_length("content"))


def test_day_record_layout(spark):
    df = files_df(spark, [("sh/lday/sh600000.day", bytes.fromhex(DAY_RECORD_HEX))])
    (row,) = read_daily_bars(df).collect()
    assert row.date == dt.date(2026, 3, 18)
    assert (row.open, row.high, row.low, row.close) == (1489.0, 1496.5, 1463.15, 1468.8)
    assert row.amount == 5239992320.0 and row.volume == 3555100


def test_day_file_writer_packs_the_same_bytes(spark):
    bars = spark.createDataFrame(
        [("sh600000", 1489.0, 1496.5, 1463.15, 1468.8, 5239992522.0, 3555100, dt.date(2026, 3, 18))],
        "symbol string, open double, high double, low double, close double, amount double, volume bigint, date date",
    )
    (row,) = day_file_appends(bars).collect()
    assert row.path == "sh/lday/sh600000.day"
    assert bytes(row.content).hex() == DAY_RECORD_HEX


def test_day_file_writer_skips_dates_not_after_the_last_record(spark):
    def rec(date_raw):
        return struct.pack("<IIIIIfII", date_raw, 100, 100, 100, 100, 1.0, 1, 0x10000)

    existing = files_df(spark, [("sh/lday/sh600000.day", rec(20260318))])
    schema = ("symbol string, open double, high double, low double, close double, amount double, "
              "volume bigint, date date")
    days = [dt.date(2026, 3, 18), dt.date(2026, 3, 17), dt.date(2026, 3, 19), dt.date(2026, 3, 19)]
    bars = spark.createDataFrame([("sh600000", 1.0, 1.0, 1.0, 1.0, 1.0, 1, d) for d in days], schema)
    (row,) = day_file_appends(bars, existing).collect()
    assert len(row.content) == 32
    assert struct.unpack_from("<I", row.content)[0] == 20260319


def test_volume_overflow_and_dates(spark):
    def rec(date_raw, volume, reserved):
        return struct.pack("<IIIIIfII", date_raw, 100, 100, 100, 100, 1.0, volume, reserved)

    content = b"".join([
        rec(20240102, 189_000_000, 0x10000),
        rec(20240103, 478_000_000, 0),
        rec(20240104, 478_000_000, 0x2A),
        rec(20230231, 1, 0x10000),   # rolls into March
        rec(20231301, 1, 0x10000),   # month 13: dropped
        rec(18991231, 1, 0x10000),   # before 1900: dropped
        rec(20240100, 1, 0x10000),   # day 0: dropped
    ])
    df = files_df(spark, [("sz/lday/sz000001.day", content)])
    rows = sorted(read_daily_bars(df).collect(), key=lambda r: r.record)
    assert [r.volume for r in rows[:3]] == [189_000_000, 47_800_000_000, 47_800_000_042]
    assert rows[3].date == dt.date(2023, 3, 3)
    assert len(rows) == 4


def test_scan_ignores_other_names_and_fails_on_partial_records(spark):
    good = bytes.fromhex(DAY_RECORD_HEX)
    df = files_df(spark, [("sh/lday/sh600000.day", good), ("sz/lday/SZ000777.day", good),
                          ("sh/lday/shx000.day", good), ("sz/lday/sz300000.day", b""),
                          ("sh/lday/sh600000.txt", good)])
    assert sorted(r.symbol for r in scan_bar_files(df).collect()) == ["sh600000", "sz300000"]
    bad = files_df(spark, [("sh/lday/sh600001.day", good + b"\x00")])
    try:
        read_daily_bars(bad).collect()
    except Exception as exc:
        assert "multiple of 32" in str(exc)
    else:
        raise AssertionError("a 33-byte file must fail the job")


def test_minute_record_layout(spark):
    v = (2024 - 2004) * 2048 + 12 * 100 + 2
    rec = struct.pack("<HHIIIIfII", v, 9 * 60 + 31, 1050, 1060, 1040, 1055, 12345.5, 700, 0)
    df = files_df(spark, [("sh/minline/sh510300.01", rec)])
    (row,) = read_minute_bars(df).collect()
    assert row.datetime == dt.datetime(2024, 12, 2, 9, 31)
    assert (row.open, row.close, row.volume) == (1.05, 1.055, 700)


def test_snapshot_names_and_records(spark):
    cod = bytearray(300)
    cod[0:6] = b"600519"
    cod[32:34] = struct.pack("<H", 42)
    cod[150:156] = b"000001"
    cod[182:184] = struct.pack("<H", 7)
    files = files_df(spark, [("sh260318.cod", bytes(cod)), ("ab.cod", bytes(cod)), ("sh13.cod", bytes(cod)),
                             ("sh990101.cod", bytes(cod))])
    rows = sorted(read_snapshot_codes(files).collect(), key=lambda r: (r.date, r.position))
    assert [(r.market, r.date, r.code, r.seq) for r in rows] == [
        ("sh", dt.date(1999, 1, 1), "600519", 42), ("sh", dt.date(1999, 1, 1), "000001", 7),
        ("sh", dt.date(2026, 3, 18), "600519", 42), ("sh", dt.date(2026, 3, 18), "000001", 7),
    ]
    block = bytearray(512)
    struct.pack_into("<dddd", block, 12, 100.50, 105.00, 99.00, 103.25)
    struct.pack_into("<I", block, 56, 50000)
    struct.pack_into("<d", block, 72, 5000000.0)
    md1 = files_df(spark, [("sz260318.md1", bytes(block) + b"\x01" * 100)])
    (q,) = read_snapshot_quotes(md1).collect()
    assert (q.market, q.date, q.seq) == ("sz", dt.date(2026, 3, 18), 0)
    assert (q.open, q.high, q.low, q.close, q.volume, q.amount) == (100.5, 105.0, 99.0, 103.25, 50000, 5000000.0)


def _plain_encrypt(left: int, right: int, p, s) -> tuple[int, int]:
    """Blowfish encryption of one block, written out plainly for the test."""
    def f(x):
        return ((((s[0][x >> 24] + s[1][(x >> 16) & 255]) & 0xFFFFFFFF) ^ s[2][(x >> 8) & 255])
                + s[3][x & 255]) & 0xFFFFFFFF

    for i in range(16):
        left ^= p[i]
        right ^= f(left)
        left, right = right, left
    left, right = right, left
    right ^= p[16]
    left ^= p[17]
    return left, right


def test_action_file_deciphers(spark):
    # A random key table and records made up for the test.
    rng = np.random.default_rng(5)
    key = rng.integers(0, 2**32, size=1042, dtype=np.uint64).astype("<u4").tobytes()
    p, s = split_key_table(key)
    pl, sl = [int(x) for x in p], [[int(x) for x in row] for row in s]
    records = [(1, b"600000", 20240105, 1, 1.5, 0.0, 3.0, 0.0), (0, b"000001", 20230231, 11, 0.0, 0.0, 2.0, 0.0),
               (0, b"399001", 20240105, 1, 1.0, 0.0, 0.0, 0.0)]
    body = b""
    for market, code, date_raw, cat, c1, c2, c3, c4 in records:
        clear = struct.pack("<B7sIBffff", market, code, date_raw, cat, c1, c2, c3, c4)
        head = b""
        for k in range(3):
            left, right = struct.unpack_from("<II", clear, 8 * k)
            head += struct.pack("<II", *_plain_encrypt(left, right, pl, sl))
        body += head + clear[24:]
    blob = struct.pack("<I", 2) + body + b"\x07\x07"   # count 2: the third record is not read
    one = np.array([[0x01234567, 0x89ABCDEF]], dtype=np.uint32)
    enc = np.array([_plain_encrypt(0x01234567, 0x89ABCDEF, pl, sl)], dtype=np.uint32)
    assert (blowfish_decrypt(enc, p, s) == one).all()
    files = spark.createDataFrame([("gbbq", blob)], "path string, content binary")
    rows = sorted(read_action_records(files, key, records_per_chunk=1).collect(), key=lambda r: r.rec_no)
    assert [(r.rec_no, r.market, r.code, r.date_raw, r.category, r.c1, r.c3) for r in rows] == [
        (0, 1, "600000", 20240105, 1, 1.5, 3.0), (1, 0, "000001", 20230231, 11, 0.0, 2.0)]


def test_archives_flat_and_nested(spark):
    import io
    import zipfile

    def z(members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as f:
            for name, body in members:
                f.writestr(name, body)
        return buf.getvalue()

    inner = z([("needini.dat", b"Y2024=2024,0101")])
    outer = z([("zhb.zip", inner), ("sh/lday/sh600000.day", b"x" * 32)])
    df = spark.createDataFrame([("gbbq.zip", outer)], "path string, content binary")
    flat = {r.path: bytes(r.content) for r in read_archives(df).collect()}
    assert flat == {"zhb.zip": inner, "sh/lday/sh600000.day": b"x" * 32}
    nested = {r.path: bytes(r.content) for r in read_archives(df, nested=True).collect()}
    assert nested == {"zhb.zip/needini.dat": b"Y2024=2024,0101", "sh/lday/sh600000.day": b"x" * 32}


def test_symbol_rules(spark):
    cases = ["sh600000", "sz000001", "sh900936", "sz200541", "sh510300", "sh000001", "sz399001", "bj830001",
             "bj920001", "bj899050", "sh880001", "sz", "xx600000", "sh5"]
    df = spark.createDataFrame([(c,) for c in cases], "symbol string")
    got = {r.symbol: (r.cls, r.div) for r in df.select("symbol", symbol_class("symbol").alias("cls"),
                                                       price_divisor("symbol").alias("div")).collect()}
    assert got["sh600000"] == ("stock", 100.0)
    assert got["sh900936"] == ("bstock", 1000.0) and got["sz200541"] == ("bstock", 1000.0)
    assert got["sh510300"] == ("etf", 1000.0)
    assert got["sh000001"][0] == "index" and got["sz399001"][0] == "index" and got["bj899050"][0] == "index"
    assert got["bj920001"][0] == "stock" and got["sh880001"][0] == "block"
    assert got["sz"][0] == "unknown" and got["xx600000"][0] == "unknown" and got["sh5"][0] == "unknown"
    codes = spark.createDataFrame([(c,) for c in ["600000", "900936", "200541", "510300", "000001", "880001",
                                                  "399001", "", "39"]], "code string")
    res = {r.code: r.s for r in codes.select("code", resolve_code("code").alias("s")).collect()}
    assert res == {"600000": "sh600000", "900936": "sh900936", "200541": "sz200541", "510300": "sh510300",
                   "000001": "sz000001", "880001": "bj880001", "399001": None, "": None, "39": None}


def test_bar_files_read_from_a_folder_tree(spark, sf001):
    import pathlib
    import tempfile

    from helpers import day_file_pairs
    from marketbars.plans import queries as q
    from marketbars.sources.landing import landed_files

    root = pathlib.Path(tempfile.mkdtemp(prefix="vipdoc-"))
    for path, content in day_file_pairs(sf001):
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    files = landed_files(spark, str(root), ".day")
    got = sorted(tuple(r) for r in read_daily_bars(files).drop("record").collect())
    want = sorted(tuple(r) for r in q.init_bars(spark, sf001).collect())
    assert got == want
