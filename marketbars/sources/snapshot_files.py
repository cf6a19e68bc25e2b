"""Readers of the daily snapshot pair: ``<mkt><yymmdd>.cod`` codes and ``.md1`` quotes.

Market and date come from the file name; records are decoded with NumPy in
``mapInArrow`` over whole Arrow batches of files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.dates import yyyymmdd_to_date
from marketbars.shipping import ship_by_value

ship_by_value(__name__)

COD_RECORD = 150
MD1_BLOCK = 512

# .cod record: ASCII code at byte 0 (6 bytes, NUL-padded), u16 seq at byte 32.
COD_LAYOUT = np.dtype({"names": ["code", "seq"], "formats": ["S6", "<u2"], "offsets": [0, 32],
                       "itemsize": COD_RECORD})
# .md1 block: f64 open, high, low, close at 12, 20, 28, 36; u32 volume at 56; f64 amount at 72.
MD1_LAYOUT = np.dtype({"names": ["open", "high", "low", "close", "volume", "amount"],
                       "formats": ["<f8", "<f8", "<f8", "<f8", "<u4", "<f8"],
                       "offsets": [12, 20, 28, 36, 56, 72], "itemsize": MD1_BLOCK})


def _name_parts(files: DataFrame, suffix: str) -> DataFrame:
    """Add market and date from ``<market><yymmdd><suffix>``: yy <= 80 is 20yy, else
    19yy; month 1..12 and day 1..31, else the file is not a snapshot (nulls)."""
    pattern = r"^(?:.*/)?(..)([0-9]{2})([0-9]{2})([0-9]{2})" + suffix.replace(".", r"\.") + "$"
    parts = files.select(
        "*", F.regexp_extract("path", pattern, 1).alias("_m"), F.regexp_extract("path", pattern, 2).alias("_yy"),
        F.regexp_extract("path", pattern, 3).alias("_mm"), F.regexp_extract("path", pattern, 4).alias("_dd"),
    ).where(F.col("_m") != "")
    yy = F.col("_yy").cast("int")
    year = F.when(yy <= 80, 2000 + yy).otherwise(1900 + yy)
    raw = (year * 10000 + F.col("_mm").cast("int") * 100 + F.col("_dd").cast("int")).cast("bigint")
    staged = parts.withColumn("_raw", raw)
    return staged.withColumn("market", F.col("_m")).withColumn("date", yyyymmdd_to_date(F.col("_raw"))).drop(
        "_m", "_yy", "_mm", "_dd", "_raw"
    )


def _offsets(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    off_type = np.int64 if pa.types.is_large_binary(content.type) else np.int32
    offsets = np.frombuffer(content.buffers()[1], dtype=off_type)[content.offset: content.offset + len(content) + 1]
    return offsets.astype(np.int64), np.frombuffer(content.buffers()[2], dtype=np.uint8)


def _records(batch: pa.RecordBatch, size: int, layout: np.dtype, strict: bool):
    content = batch.column("content")
    offsets, data = _offsets(content)
    lengths = np.diff(offsets)
    if strict and np.any(lengths % size):
        bad = int(np.flatnonzero(lengths % size)[0])
        raise ValueError(f"snapshot file {batch.column('path')[bad]} has {lengths[bad]} bytes, not whole records")
    counts = lengths // size
    parts = [data[offsets[i]: offsets[i] + counts[i] * size] for i in range(len(counts)) if counts[i]]
    rec = np.frombuffer(np.concatenate(parts).tobytes(), dtype=layout) if parts else np.zeros(0, layout)
    file_idx = np.repeat(np.arange(len(counts)), counts)
    index = np.arange(len(rec), dtype=np.int64) - np.repeat(np.cumsum(counts) - counts, counts)
    return rec, file_idx, index


COD_SCHEMA = T.StructType([T.StructField("market", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("position", T.LongType()), T.StructField("code", T.StringType()),
                           T.StructField("seq", T.IntegerType())])
MD1_SCHEMA = T.StructType([T.StructField("market", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("seq", T.IntegerType()), T.StructField("open", T.DoubleType()),
                           T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
                           T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
                           T.StructField("amount", T.DoubleType())])


def _decode_cod(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rec, fi, idx = _records(batch, COD_RECORD, COD_LAYOUT, strict=True)
        codes = np.char.decode(np.char.rstrip(rec["code"], b"\x00 "), "ascii", "replace")
        keep = codes != ""
        yield pa.RecordBatch.from_arrays(
            [batch.column("market").take(pa.array(fi[keep])), batch.column("date").take(pa.array(fi[keep])),
             pa.array(idx[keep]), pa.array(codes[keep].astype(object), pa.string()),
             pa.array(rec["seq"][keep].astype(np.int32))],
            schema=pa.schema([("market", pa.string()), ("date", pa.date32()), ("position", pa.int64()),
                              ("code", pa.string()), ("seq", pa.int32())]),
        )


def _decode_md1(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rec, fi, idx = _records(batch, MD1_BLOCK, MD1_LAYOUT, strict=False)
        yield pa.RecordBatch.from_arrays(
            [batch.column("market").take(pa.array(fi)), batch.column("date").take(pa.array(fi)),
             pa.array(idx.astype(np.int32)), pa.array(rec["open"]), pa.array(rec["high"]), pa.array(rec["low"]),
             pa.array(rec["close"]), pa.array(rec["volume"].astype(np.int64)), pa.array(rec["amount"])],
            schema=pa.schema([("market", pa.string()), ("date", pa.date32()), ("seq", pa.int32()),
                              ("open", pa.float64()), ("high", pa.float64()), ("low", pa.float64()),
                              ("close", pa.float64()), ("volume", pa.int64()), ("amount", pa.float64())]),
        )


def _named(files: DataFrame, suffix: str) -> DataFrame:
    named = _name_parts(files.select("path", "content"), suffix)
    return named.select("path", "market", "date", "content").where(F.col("date").isNotNull())


def read_snapshot_codes(files: DataFrame) -> DataFrame:
    """``.cod`` files to (market, date, position, code, seq); blank codes dropped.

    A file whose length is not a whole number of 150-byte records fails the job.
    """
    return _named(files, ".cod").mapInArrow(_decode_cod, COD_SCHEMA)


def read_snapshot_quotes(files: DataFrame) -> DataFrame:
    """``.md1`` files to one quote row per whole 512-byte block, seq = block number;
    a trailing partial block is ignored."""
    return _named(files, ".md1").mapInArrow(_decode_md1, MD1_SCHEMA)
