"""Readers of the vendor's per-symbol bar files.

A landed file arrives as one row ``(path, length, content)``: from a ``binaryFile``
scan, from an archive member or from a landing table. Decoding is vectorised with
NumPy inside ``mapInArrow``: the Arrow binary column already holds all contents
back to back, so a whole batch of files is read as one array of 32-byte records
with no per-file Python loop. Everything after the raw integers (dates, price
scaling, volume repair) is built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.dates import packed_minute_date, yyyymmdd_to_date
from marketbars.functions.numeric import to_f32
from marketbars.functions.symbols import SYMBOL_PATTERN, price_divisor
from marketbars.shipping import ship_by_value

ship_by_value(__name__)

RECORD_BYTES = 32

# Record layouts, little-endian: .day has u32 yyyymmdd, .01 a packed u16 date and a
# u16 minute of day; both continue with u32 open, high, low, close, f32 amount,
# u32 volume and u32 reserved.
DAY_RECORD = np.dtype(
    [("date", "<u4"), ("open", "<u4"), ("high", "<u4"), ("low", "<u4"), ("close", "<u4"),
     ("amount", "<f4"), ("volume", "<u4"), ("reserved", "<u4")]
)
MINUTE_RECORD = np.dtype(
    [("date", "<u2"), ("minute", "<u2"), ("open", "<u4"), ("high", "<u4"), ("low", "<u4"), ("close", "<u4"),
     ("amount", "<f4"), ("volume", "<u4"), ("reserved", "<u4")]
)

RAW_RECORDS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("record", T.LongType()),
        T.StructField("date_raw", T.LongType()),
        T.StructField("minute_raw", T.LongType()),
        T.StructField("open_raw", T.LongType()),
        T.StructField("high_raw", T.LongType()),
        T.StructField("low_raw", T.LongType()),
        T.StructField("close_raw", T.LongType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("volume_raw", T.LongType()),
        T.StructField("reserved", T.LongType()),
    ]
)


def file_stem(path: Column, suffix: str) -> Column:
    """Last path component without ``suffix``; empty when the path lacks the suffix."""
    return F.regexp_extract(path, r"(?:^|/)([^/]*)" + re.escape(suffix) + "$", 1)


def scan_bar_files(files: DataFrame, suffix: str = ".day") -> DataFrame:
    """Landed files whose name is ``<symbol><suffix>``, with the symbol from the name.

    Files of other names are ignored whatever they hold. A listed file whose
    length is not a whole number of records fails the job.
    """
    stem = file_stem(F.col("path"), suffix)
    listed = files.where(F.col("path").endswith(suffix) & stem.rlike(SYMBOL_PATTERN))
    checked = F.when(F.col("length") % RECORD_BYTES == 0, stem).otherwise(
        F.raise_error(F.concat(F.lit("bar file length is not a multiple of 32: "), F.col("path")))
    )
    return listed.select("path", checked.alias("symbol"))


def check_lengths(files: DataFrame, suffix: str) -> None:
    """Raises a ValueError when a listed file is not a whole number of records."""
    length = F.col("length") if "length" in files.columns else F.octet_length("content")
    listed = files.where(F.col("path").endswith(suffix) & file_stem(F.col("path"), suffix).rlike(SYMBOL_PATTERN))
    bad = listed.where(length % RECORD_BYTES != 0).select("path").first()
    if bad:
        raise ValueError(f"bar file length is not a multiple of {RECORD_BYTES}: {bad['path']}")


def _records_of_batch(batch: pa.RecordBatch, layout: np.dtype) -> pa.RecordBatch:
    symbols = batch.column("symbol")
    content = batch.column("content")
    if isinstance(content, pa.ChunkedArray):
        content = content.combine_chunks()
    n_files = len(content)
    off_type = np.int64 if pa.types.is_large_binary(content.type) else np.int32
    bufs = content.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[content.offset : content.offset + n_files + 1].astype(np.int64)
    lengths = np.diff(offsets)
    if content.null_count:
        lengths = np.where(content.is_null().to_numpy(zero_copy_only=False), 0, lengths)
    if np.any(lengths % RECORD_BYTES):
        bad = int(np.flatnonzero(lengths % RECORD_BYTES)[0])
        raise ValueError(f"bar file of {symbols[bad]} has {lengths[bad]} bytes, not a multiple of 32")
    counts = lengths // RECORD_BYTES
    total = int(counts.sum())
    if total == 0:
        return pa.RecordBatch.from_pylist([], schema=_ARROW_RAW)
    data = np.frombuffer(bufs[2], dtype=np.uint8)
    if content.null_count == 0:
        # Arrow stores the contents back to back: one view over all records.
        rec = np.frombuffer(data[offsets[0] : offsets[-1]], dtype=layout)
    else:
        parts = [data[offsets[i] : offsets[i] + lengths[i]] for i in range(n_files) if lengths[i]]
        rec = np.frombuffer(np.concatenate(parts).tobytes(), dtype=layout)
    file_idx = np.repeat(np.arange(n_files), counts)
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    record = np.arange(total, dtype=np.int64) - starts
    has_minute = "minute" in layout.names
    cols = [
        pa.array(np.asarray(symbols.to_numpy(zero_copy_only=False), dtype=object)[file_idx], pa.string()),
        pa.array(record),
        pa.array(rec["date"].astype(np.int64)),
        pa.array(rec["minute"].astype(np.int64)) if has_minute else pa.nulls(total, pa.int64()),
        pa.array(rec["open"].astype(np.int64)),
        pa.array(rec["high"].astype(np.int64)),
        pa.array(rec["low"].astype(np.int64)),
        pa.array(rec["close"].astype(np.int64)),
        pa.array(rec["amount"]),
        pa.array(rec["volume"].astype(np.int64)),
        pa.array(rec["reserved"].astype(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(cols, schema=_ARROW_RAW)


_ARROW_RAW = pa.schema(
    [
        ("symbol", pa.string()), ("record", pa.int64()), ("date_raw", pa.int64()), ("minute_raw", pa.int64()),
        ("open_raw", pa.int64()), ("high_raw", pa.int64()), ("low_raw", pa.int64()), ("close_raw", pa.int64()),
        ("amount", pa.float32()), ("volume_raw", pa.int64()), ("reserved", pa.int64()),
    ]
)


def _decoder(layout: np.dtype):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _records_of_batch(batch, layout)

    return decode


def raw_records(files: DataFrame, suffix: str = ".day") -> DataFrame:
    """Raw integer fields of every record of every listed bar file.

    ``record`` is the record's position in its file, which keeps file order
    available to later steps.
    """
    stem = file_stem(F.col("path"), suffix)
    listed = files.where(F.col("path").endswith(suffix) & stem.rlike(SYMBOL_PATTERN))
    checked = F.when(F.octet_length("content") % RECORD_BYTES == 0, stem).otherwise(
        F.raise_error(F.concat(F.lit("bar file length is not a multiple of 32: "), F.col("path")))
    )
    layout = MINUTE_RECORD if suffix == ".01" else DAY_RECORD
    return listed.select(checked.alias("symbol"), "content").mapInArrow(_decoder(layout), RAW_RECORDS)


def normalize_daily_records(raw: DataFrame) -> DataFrame:
    """Raw day records to bars: scaled prices, repaired volume, checked dates.

    Records with a year before 1900, a month outside 1..12 or a day outside 1..31
    are dropped; a day past the month's end rolls into the next month. Volume is
    the raw value when reserved is 0x10000, else raw * 100 + (reserved & 0xFF).
    """
    div = price_divisor("symbol")
    volume = F.when(F.col("reserved") == 0x10000, F.col("volume_raw")).otherwise(
        F.col("volume_raw") * 100 + F.col("reserved").bitwiseAND(0xFF)
    )
    return raw.select(
        "symbol",
        (F.col("open_raw") / div).alias("open"),
        (F.col("high_raw") / div).alias("high"),
        (F.col("low_raw") / div).alias("low"),
        (F.col("close_raw") / div).alias("close"),
        F.col("amount").cast("double").alias("amount"),
        volume.alias("volume"),
        yyyymmdd_to_date(F.col("date_raw"), min_year=1900).alias("date"),
        "record",
    ).where(F.col("date").isNotNull())


def read_daily_bars(files: DataFrame) -> DataFrame:
    """Daily bars of every ``<symbol>.day`` file, with ``record`` = position in the file."""
    return normalize_daily_records(raw_records(files, ".day"))


def read_minute_bars(files: DataFrame) -> DataFrame:
    """Minute bars of every ``<symbol>.01`` file: packed date plus minute of day,
    prices over the class divisor, amount widened, raw volume (reserved ignored)."""
    raw = raw_records(files, ".01")
    div = price_divisor("symbol")
    day = packed_minute_date(F.col("date_raw"))
    ts = F.timestamp_add("MINUTE", F.col("minute_raw"), day.cast("timestamp_ntz"))
    return raw.select(
        "symbol",
        (F.col("open_raw") / div).alias("open"),
        (F.col("high_raw") / div).alias("high"),
        (F.col("low_raw") / div).alias("low"),
        (F.col("close_raw") / div).alias("close"),
        to_f32(F.col("amount").cast("double")).alias("amount"),
        F.col("volume_raw").alias("volume"),
        ts.alias("datetime"),
    ).where(F.col("datetime").isNotNull())
