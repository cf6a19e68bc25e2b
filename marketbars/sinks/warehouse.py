"""Parquet warehouse with staged replacement and idempotent appends.

Layout under the root folder::

    <table>/g<generation>/b<batch>/part-*.parquet, _COMMITTED

A replacement writes a new generation; an append writes a new batch into the
current generation. A folder counts only once its ``_COMMITTED`` marker exists,
and the marker is written after Spark has committed the data, so a job that
fails half-way leaves the previous state readable: the swap is the marker.
Readers take the newest committed generation and all its committed batches.
Stale uncommitted folders are never read and never reused.

A batch's marker holds its row count and its first and last date, observed while it
was written, so how far a table reaches is known without reading its data. Jobs of
several tasks note in ``_jobs/<job>`` which of them are left.

Files are written sorted by the table's key within each task and never in one
folder per symbol, so a symbol or date filter is answered from Parquet
statistics.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketbars.schemas import META, SCHEMA_VERSION, TABLES

MARKER = "_COMMITTED"
CLUSTERED = ("raw_kline_daily", "raw_kline_1min", "raw_basic_daily", "raw_adjust_factor")
_GEN = re.compile(r"^g(\d{8})$")
_BATCH = re.compile(r"^b(\d{8})$")
_RUN = re.compile(r"^r(\d{8})$")


class SchemaVersionError(RuntimeError):
    pass


class Extent(NamedTuple):
    """How many rows a table holds, and their first and last date (null without dates)."""

    rows: int
    first: dt.date | None
    last: dt.date | None


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------------
    def _children(self, folder: str, pattern: re.Pattern) -> list[tuple[int, str, bool]]:
        path = self._Path(folder)
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            m = pattern.match(name)
            if m and status.isDirectory():
                committed = self._fs.exists(self._Path(f"{folder}/{name}/{MARKER}"))
                out.append((int(m.group(1)), f"{folder}/{name}", committed))
        return sorted(out)

    def _put(self, path: str, text: str = "") -> None:
        out = self._fs.create(self._Path(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _text(self, path: str) -> str:
        status = self._fs.getFileStatus(self._Path(path))
        file = self._fs.open(self._Path(path))
        try:
            return bytes(file.readNBytes(status.getLen())).decode("utf-8")
        finally:
            file.close()

    def _mark(self, folder: str, summary: str = "") -> None:
        self._put(f"{folder}/{MARKER}", summary)

    def _generation(self, table: str) -> tuple[int | None, int]:
        """(newest committed generation or None, next free generation number)."""
        gens = self._children(f"{self.root}/{table}", _GEN)
        committed = [g for g, _, ok in gens if ok]
        return (committed[-1] if committed else None), (gens[-1][0] + 1 if gens else 1)

    def _batches(self, table: str, gen: int) -> list[tuple[int, str, bool]]:
        return self._children(f"{self.root}/{table}/g{gen:08d}", _BATCH)

    # -- reads ---------------------------------------------------------------
    def paths(self, table: str) -> list[str]:
        gen, _ = self._generation(table)
        if gen is None:
            return []
        return [p for _, p, ok in self._batches(table, gen) if ok]

    def read(self, table: str) -> DataFrame:
        schema = TABLES[table][0]
        paths = self.paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self, table: str) -> bool:
        return self._generation(table)[0] is not None

    def extent(self, table: str) -> Extent:
        """Rows and dates of the committed table, from its markers. Only batches whose
        marker has no summary are read."""
        found = []
        for path in self.paths(table):
            text = self._text(f"{path}/{MARKER}")
            found.append(json.loads(text) if text else self._summary(self.spark.read.schema(TABLES[table][0]).parquet(path), table))
        dates = [dt.date.fromisoformat(batch[edge]) for batch in found for edge in ("first", "last") if batch[edge]]
        return Extent(sum(batch["rows"] for batch in found), min(dates, default=None), max(dates, default=None))

    def _measures(self, table: str) -> list:
        column = TABLES[table][2]
        date = F.to_date(column) if column else F.lit(None).cast("date")
        return [F.count(F.lit(1)).alias("rows"), F.min(date).cast("string").alias("first"), F.max(date).cast("string").alias("last")]

    def _summary(self, rows: DataFrame, table: str) -> dict:
        return rows.agg(*self._measures(table)).first().asDict()

    # -- jobs of several tasks -----------------------------------------------
    def open_tasks(self, job: str) -> list[str]:
        """Tasks that the job's last run planned but did not finish."""
        runs = self._children(f"{self.root}/_jobs/{job}", _RUN)
        if not runs or not self._fs.exists(self._Path(f"{runs[-1][1]}/plan")):
            return []
        planned = self._text(f"{runs[-1][1]}/plan").split()
        return [task for task in planned if not self._fs.exists(self._Path(f"{runs[-1][1]}/{task}.done"))]

    def plan_tasks(self, job: str, tasks: list[str]) -> None:
        """Notes what a new run of the job is about to do."""
        runs = self._children(f"{self.root}/_jobs/{job}", _RUN)
        self._put(f"{self.root}/_jobs/{job}/r{runs[-1][0] + 1 if runs else 1:08d}/plan", "\n".join(tasks))

    def finish_task(self, job: str, task: str) -> None:
        self._put(f"{self._children(f'{self.root}/_jobs/{job}', _RUN)[-1][1]}/{task}.done")

    # -- notes of streams ----------------------------------------------------
    def note(self, name: str) -> str:
        """The text last set under ``name``, empty without one."""
        path = f"{self.root}/_notes/{name}"
        return self._text(path) if self._fs.exists(self._Path(path)) else ""

    def set_note(self, name: str, text: str) -> None:
        self._put(f"{self.root}/_notes/{name}", text)

    # -- writes --------------------------------------------------------------
    def _write(self, df: DataFrame, table: str, folder: str) -> dict:
        """Writes the rows and returns their summary."""
        schema, key, _ = TABLES[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if key and table in CLUSTERED:
            # Range-partition on the key so each file covers a narrow key range and a
            # symbol filter skips whole files and row groups by their statistics.
            out = out.repartitionByRange(*key).sortWithinPartitions(*key)
        elif key:
            out = out.sortWithinPartitions(*key)
        seen = Observation()
        out.observe(seen, *self._measures(table)).write.mode("errorifexists").parquet(folder)
        return seen.get

    def replace(self, table: str, df: DataFrame, keep_if_empty: bool = False) -> bool:
        """Write ``df`` as the table's new content; True when it was swapped in.

        With ``keep_if_empty`` an empty result leaves the old content in place.
        """
        _, gen = self._generation(table)
        folder = f"{self.root}/{table}/g{gen:08d}/b{0:08d}"
        summary = self._write(df, table, folder)
        if keep_if_empty and not summary["rows"]:
            return False
        self._mark(folder, json.dumps(summary))
        self._mark(f"{self.root}/{table}/g{gen:08d}")
        return True

    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df``'s rows to the table as one committed batch."""
        gen, free = self._generation(table)
        if gen is None:
            self.replace(table, df)
            return
        batches = self._batches(table, gen)
        nxt = batches[-1][0] + 1 if batches else 0
        folder = f"{self.root}/{table}/g{gen:08d}/b{nxt:08d}"
        self._mark(folder, json.dumps(self._write(df, table, folder)))

    def create_tables(self) -> None:
        """Declare every table: a ``_schema.json`` beside the data of each table
        that has none yet (no Spark job; readers use the declared schemas)."""
        for table, (schema, _, _) in TABLES.items():
            path = self._Path(f"{self.root}/{table}/_schema.json")
            if not self._fs.exists(path):
                self._put(f"{self.root}/{table}/_schema.json", schema.json())

    # -- schema version --------------------------------------------------------
    def check_version(self, loaded: bool = False) -> None:
        """Refuse a warehouse whose stored major version differs from ours and, with
        ``loaded``, one that has no version because it was never loaded."""
        meta = self.read("_meta").where(F.col("key") == "schema_version").select("value").take(1)
        if loaded and not meta:
            raise SchemaVersionError("the warehouse has no schema version: run the full load first")
        if meta and meta[0][0].split(".")[0] != SCHEMA_VERSION.split(".")[0]:
            raise SchemaVersionError(f"warehouse schema {meta[0][0]} is not compatible with {SCHEMA_VERSION}")

    def stamp_version(self) -> None:
        if not self.exists("_meta"):
            row = self.spark.createDataFrame([("schema_version", SCHEMA_VERSION)], META)
            self.replace("_meta", row)
