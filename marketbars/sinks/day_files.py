"""Append new daily bars to per-symbol ``.day`` files in the vendor's layout.

Each symbol's new records are encoded in one group on an executor (a symbol
appends at most a handful of days per run) and returned as (path, bytes to
append); ``updated_day_files`` turns them into the updated landing table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.numeric import round_half_away
from marketbars.functions.symbols import price_divisor
from marketbars.shipping import ship_by_value
from marketbars.sources.bar_files import DAY_RECORD, file_stem

ship_by_value(__name__)

NORMAL_RESERVED = 0x10000
APPENDS = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])


def last_record_dates(files: DataFrame) -> DataFrame:
    """(symbol, last_raw_date): the raw yyyymmdd of each .day file's last record."""
    size = F.octet_length("content")
    last = F.substring("content", size - 31, 4)
    raw = F.conv(F.hex(F.concat(*[F.substring(last, i, 1) for i in (4, 3, 2, 1)])), 16, 10).cast("bigint")
    stem = file_stem(F.col("path"), ".day")
    return files.where(F.col("path").endswith(".day") & (size >= 32)).select(
        stem.alias("symbol"), raw.alias("last_raw_date")
    )


def _encode(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date_raw", kind="stable")
    last = pdf["last_raw_date"].iloc[0]
    keep, current = [], (-1 if pd.isna(last) else int(last))
    for d in pdf["date_raw"].to_numpy():
        keep.append(bool(d > current))
        if d > current:
            current = int(d)
    rows = pdf[np.array(keep, dtype=bool)]
    rec = np.zeros(len(rows), dtype=DAY_RECORD)
    rec["date"] = rows["date_raw"].to_numpy(np.uint32)
    for c in ("open", "high", "low", "close"):
        rec[c] = rows[f"{c}_ticks"].to_numpy(np.uint32)
    rec["amount"] = rows["amount"].to_numpy(np.float32)
    rec["volume"] = rows["volume"].to_numpy(np.uint32)
    rec["reserved"] = NORMAL_RESERVED
    symbol = pdf["symbol"].iloc[0]
    return pd.DataFrame({"path": [f"{symbol[:2]}/lday/{symbol}.day"], "content": [rec.tobytes()]})


def day_file_appends(bars: DataFrame, existing_files: DataFrame | None = None) -> DataFrame:
    """(path, appended bytes) per symbol of ``bars``.

    Prices are put on the integer tick of the class (R(price * div)), amount is
    narrowed to f32, reserved is 0x10000. A record is skipped when the file's last
    record (or the record just appended) has the same or a later date.
    """
    div = price_divisor("symbol")
    enc = bars.select(
        "symbol",
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("bigint").alias("date_raw"),
        *[round_half_away(F.col(c) * div, 0).cast("bigint").alias(f"{c}_ticks")
          for c in ("open", "high", "low", "close")],
        "amount", "volume",
    )
    if existing_files is not None:
        enc = enc.join(last_record_dates(existing_files), "symbol", "left")
    else:
        enc = enc.withColumn("last_raw_date", F.lit(None).cast("bigint"))
    return enc.groupBy("symbol").applyInPandas(_encode, APPENDS)


def updated_day_files(existing_files: DataFrame, appends: DataFrame) -> DataFrame:
    """The day-file table after appending: (path, length, content) with each file's
    appended bytes added to its end; files without appends are unchanged and
    new symbols get new files. Written as Parquet, it is the same landing table
    that the bar reader takes, so no executor writes loose files."""
    old = existing_files.select("path", F.col("content").alias("old"))
    new = appends.select("path", F.col("content").alias("new"))
    both = old.join(new, "path", "full")
    content = F.concat(F.coalesce("old", F.lit(b"")), F.coalesce("new", F.lit(b"")))
    return both.select("path", F.octet_length(content).cast("bigint").alias("length"), content.alias("content"))
