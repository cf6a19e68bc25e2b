"""Typed CSV staging of warehouse tables.

Written files have a header, ISO dates and RFC 3339 timestamps with the
exchange's +08:00 offset (empty for a missing time). Reading uses the table's
declared schema without ``load_order`` (0 in what is read), converts any offset to the exchange wall clock, accepts the
minute-precision form ``yyyy-mm-dd hh:mm`` too, and fails on a malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.schemas import TABLES

LOAD_ORDER = "load_order"
EXCHANGE_OFFSET_MINUTES = 8 * 60
_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"


def _staged_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType, True)
        for f in schema.fields if f.name != LOAD_ORDER
    ])


def parse_wall_clock(text) -> F.Column:
    """Exchange wall-clock time of an RFC 3339 or minute-precision text."""
    day = F.regexp_extract(text, _TS, 1)
    hm = F.regexp_extract(text, _TS, 2)
    sec = F.regexp_extract(text, _TS, 3)
    zone = F.regexp_extract(text, _TS, 5)
    local = F.to_timestamp_ntz(F.concat(day, F.lit(" "), hm, F.when(sec == "", F.lit(":00")).otherwise(sec)))
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    offset = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    shift = F.when(zone == "", F.lit(0)).otherwise(F.lit(EXCHANGE_OFFSET_MINUTES) - offset)
    parsed = F.timestamp_add("MINUTE", shift, local)
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz")).when(
        text.rlike(_TS), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("malformed timestamp: "), text)).cast("timestamp_ntz"))


def read_table_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Load staged CSV files of a warehouse table with its declared schema."""
    schema = TABLES[table][0]
    raw = (
        spark.read.schema(_staged_schema(schema))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        # What an unquoted empty field reads as; a quoted one stays an empty text.
        .option("nullValue", "\u0000")
        .csv(path)
    )
    if LOAD_ORDER in schema.fieldNames():
        raw = raw.withColumn(LOAD_ORDER, F.lit(0).cast("bigint"))
    cols = [
        parse_wall_clock(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def format_rfc3339(ts) -> F.Column:
    """RFC 3339 text of an exchange wall-clock time, with its +08:00 offset."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    exact = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.when(exact.endswith(".000000"), whole).otherwise(exact), F.lit("+08:00"))


def write_table_csv(df: DataFrame, table: str, path: str) -> None:
    """Write ``df`` as CSV files with a header, in the table's column order. A null is
    an empty field, an empty text a quoted one."""
    schema = TABLES[table][0]
    cols = []
    for f in schema.fields:
        if f.name == LOAD_ORDER:
            continue
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = format_rfc3339(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("errorifexists").option("header", True).csv(path)
