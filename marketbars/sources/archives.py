"""Landed zip archives to (path, content) rows that feed the other readers.

Each archive row is opened in memory on an executor with ``zipfile``; members
come back byte for byte. Archives are the vendor's per-market or per-day
packages, each small enough for one task; the many archives of a landing are
spread over all tasks.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars.shipping import ship_by_value

ship_by_value(__name__)

MEMBERS = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])


def _members(data: bytes, nested: bool, prefix: str = ""):
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for info in z.infolist():
            if info.is_dir():
                continue
            body = z.read(info)
            if nested and info.filename.lower().endswith(".zip"):
                yield from _members(body, nested, prefix + info.filename + "/")
            else:
                yield prefix + info.filename, body


def _unpacker(nested: bool):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("content", pa.binary())])
        for batch in batches:
            paths, bodies = [], []
            for data in batch.column("content").to_pylist():
                if data is None:
                    continue
                for path, body in _members(data, nested):
                    paths.append(path)
                    bodies.append(body)
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(bodies, pa.binary())],
                                             schema=schema)

    return unpack


def read_archives(archives: DataFrame, nested: bool = False) -> DataFrame:
    """One row per file member of every archive; inner zips are expanded when
    ``nested``, with their members' paths under the inner archive's name."""
    return archives.select("content").mapInArrow(_unpacker(nested), MEMBERS)
