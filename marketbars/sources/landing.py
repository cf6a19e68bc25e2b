"""Landed files read straight from a folder tree with Spark's ``binaryFile`` source.

The readers in this package take a (path, length, content) frame, so they work
alike on files in a folder, on archive members and on rows of a landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_files(spark: SparkSession, root: str, suffix: str | None = None) -> DataFrame:
    """(path, modified, length, content) of every file under ``root``, recursively,
    optionally only names ending in ``suffix``. Files are split across tasks by
    Spark's file listing; each file is read whole by one task."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    df = reader.load(root)
    return df.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        "length",
        "content",
    )
