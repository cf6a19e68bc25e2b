"""Declared schemas of the warehouse tables and the landed inputs.

Nothing is inferred from data: every read and write names its schema here.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMA_VERSION = "5.0"


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
    "boolean": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """StructType of a flat "name type, ..." list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


DAILY_BARS = _schema(
    "symbol string, open double, high double, low double, close double, amount double, volume bigint, date date"
)
MINUTE_BARS = _schema(
    "symbol string, open double, high double, low double, close double, amount double, volume bigint, "
    "datetime timestamp_ntz"
)
# Stored daily bars carry their load order, so the first record of a repeated
# (symbol, date) can still be told apart after storage.
STORED_DAILY_BARS = _schema(
    "symbol string, open double, high double, low double, close double, amount double, volume bigint, date date, "
    "load_order bigint"
)
SYMBOL_CLASS = _schema("symbol string, class string")
FACTORS = _schema("symbol string, date date, hfq_factor double")
ACTIONS = _schema("category bigint, symbol string, date date, c1 double, c2 double, c3 double, c4 double")
BASICS = _schema(
    "date date, symbol string, close double, preclose double, change_pct double, amplitude double, "
    "turnover double, floatmv double, totalmv double"
)
HOLIDAYS = _schema("date date")
BLOCK_INFO = _schema(
    "block_type string, block_name string, block_symbol string, block_code string, parent_code string, "
    "block_level bigint"
)
BLOCK_MEMBERS = _schema("stock_symbol string, block_code string")
SYMBOL_NAMES = _schema("symbol string, name string, class string")
META = _schema("key string, value string")

# Landed inputs.
DAY_FILES = _schema("path string, modified timestamp_ntz, length bigint, content binary")
TICKS = _schema("symbol string, ts timestamp_ntz, seq bigint, price double, volume bigint")
ACTION_RECORDS = _schema(
    "rec_no bigint, market int, code string, date_raw bigint, category int, c1 float, c2 float, c3 float, c4 float"
)
SNAPSHOT_CODES = _schema("market string, date date, position bigint, code string, seq int")
SNAPSHOT_QUOTES = _schema(
    "market string, date date, seq int, open double, high double, low double, close double, volume bigint, "
    "amount double"
)
HOLIDAY_LINES = _schema("line_no bigint, line string")
SYMBOL_LISTINGS = _schema("market int, code string, name string")
BLOCK_LISTINGS = _schema("list_type int, position bigint, market int, code string, name string")
MEMBER_LISTINGS = _schema("block_code string, market int, code string")

TICK_QUARANTINE = _schema("symbol string, ts timestamp_ntz, seq bigint, price double, volume bigint")
BAR_QUARANTINE = T.StructType(DAILY_BARS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()), True)])
PRICE_ALERTS = _schema(
    "symbol string, started timestamp_ntz, ended timestamp_ntz, ticks bigint, max_rise double, max_fall double"
)

# Warehouse tables: name -> (schema, sort key, date column).
TABLES: dict[str, tuple[T.StructType, tuple[str, ...], str | None]] = {
    "raw_kline_daily": (STORED_DAILY_BARS, ("symbol", "date"), "date"),
    "raw_kline_1min": (MINUTE_BARS, ("symbol", "datetime"), "datetime"),
    "raw_symbol_class": (SYMBOL_CLASS, ("symbol",), None),
    "raw_adjust_factor": (FACTORS, ("symbol", "date"), "date"),
    "raw_gbbq": (ACTIONS, ("symbol", "date"), "date"),
    "raw_basic_daily": (BASICS, ("symbol", "date"), "date"),
    "raw_holidays": (HOLIDAYS, (), "date"),
    "raw_block_info": (BLOCK_INFO, ("block_code",), None),
    "raw_block_members": (BLOCK_MEMBERS, ("block_code", "stock_symbol"), None),
    "raw_symbol_name": (SYMBOL_NAMES, ("symbol",), None),
    "_meta": (META, ("key",), None),
    "quarantine_ticks": (TICK_QUARANTINE, ("symbol", "ts"), "ts"),
    "quarantine_daily": (BAR_QUARANTINE, ("symbol", "date"), "date"),
    "price_alerts": (PRICE_ALERTS, ("symbol", "started"), "started"),
}

LANDED: dict[str, T.StructType] = {
    "day_files": DAY_FILES,
    "ticks": TICKS,
    "action_records": ACTION_RECORDS,
    "snapshot_codes": SNAPSHOT_CODES,
    "snapshot_quotes": SNAPSHOT_QUOTES,
    "holiday_lines": HOLIDAY_LINES,
    "symbol_listings": SYMBOL_LISTINGS,
    "block_listings": BLOCK_LISTINGS,
    "block_members": MEMBER_LISTINGS,
}
