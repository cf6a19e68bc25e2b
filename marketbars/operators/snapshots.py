"""Daily snapshot pairs (.cod codes + .md1 quotes) to daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import round_half_away, to_f32
from marketbars.functions.symbols import class_sql, price_divisor

# Position of appended rows in load order: after every record a bar file can hold.
APPENDED_LOAD_ORDER = 1 << 40


def traded_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes of symbols that traded: not (volume and amount both 0), open > 0, close > 0."""
    return quotes.where(
        ~((F.col("volume") == 0) & (F.col("amount") == 0)) & (F.col("open") > 0) & (F.col("close") > 0)
    )


def snapshot_to_bars(codes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join codes to quotes on (market, date, seq) and turn traded rows into bars.

    Blank codes and unpaired rows drop out. Prices are put back on the tick
    (R(x * div) / div, div 1000 for etf and bstock, else 100), amount is narrowed
    to 32-bit float and widened back. Quote rows landed twice count once, and
    two code rows naming one symbol on one day keep the first by position.
    """
    # Code rows equal in (market, date, position) are copies of one row, so a
    # distinct over all columns removes them with a hash aggregate.
    c = (
        codes.select("market", "date", "position", "code", "seq")
        .distinct()
        .where(F.trim(F.col("code")) != "")
        .select("market", "date", "seq", "position", F.concat(F.col("market"), F.rtrim(F.col("code"))).alias("symbol"))
    )
    q = traded_quotes(quotes.dropDuplicates(["market", "date", "seq"]))
    return paired_to_bars(c.join(q, ["market", "date", "seq"], "inner"))


def paired_to_bars(joined: DataFrame) -> DataFrame:
    """Bars of traded quotes that carry their ``symbol`` and code ``position``; of several
    rows for one symbol and day the first by position counts."""
    div = price_divisor("symbol")

    def tick(x: str):
        return round_half_away(F.col(x) * div, 0) / div

    bars = joined.select(
        "symbol",
        tick("open").alias("open"),
        tick("high").alias("high"),
        tick("low").alias("low"),
        tick("close").alias("close"),
        to_f32(F.col("amount")).alias("amount"),
        F.col("volume").cast("bigint").alias("volume"),
        "date",
        "position",
    )
    # row_number() == 1 runs as a window group limit: each task keeps one row per
    # (symbol, date) before the shuffle.
    w = Window.partitionBy("symbol", "date").orderBy("position")
    return bars.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "position")


def with_new_bars(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored bars plus the candidates dated after their symbol's latest stored bar.

    Both sides are unioned and one window per symbol finds the latest stored
    date, so the stored bars are scanned once and no join is needed; the result
    stays hash-partitioned by symbol for the per-symbol steps that follow.
    Rows carry ``appended`` (true for accepted candidates).
    """
    tagged = stored.withColumn("appended", F.lit(False)).unionByName(
        candidates.withColumn("appended", F.lit(True)), allowMissingColumns=True
    )
    latest = F.max(F.when(~F.col("appended"), F.col("date"))).over(Window.partitionBy("symbol"))
    return tagged.withColumn("_latest", latest).where(
        ~F.col("appended") | F.col("_latest").isNull() | (F.col("date") > F.col("_latest"))
    ).drop("_latest")


def new_bars_only(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates dated after their symbol's latest stored bar; a symbol without
    stored bars takes every candidate. Candidates are one row per (symbol, date).

    The per-symbol latest date is one small row per symbol; AQE picks a
    broadcast join when its measured size allows, else a shuffle join.
    """
    latest = stored.groupBy("symbol").agg(F.max("date").alias("_latest"))
    return (
        candidates.join(latest, "symbol", "left")
        .where(F.col("_latest").isNull() | (F.col("date") > F.col("_latest")))
        .drop("_latest")
    )


# Snapshot pairs to bars in SQL for DuckDB, to test the plan with an independent engine.
SNAPSHOT_BARS_SQL = (
    "WITH c AS (SELECT market, date, seq, position, market || rtrim(code) AS symbol FROM snapshot_codes "
    "WHERE trim(code) <> ''), "
    "q AS (SELECT DISTINCT ON (market, date, seq) * FROM snapshot_quotes), "
    "j AS (SELECT c.symbol, c.date, c.position, q.*, "
    "CASE WHEN " + class_sql("c.symbol") + " IN ('etf', 'bstock') THEN 1000.0 ELSE 100.0 END AS dv "
    "FROM c JOIN q ON c.market = q.market AND c.date = q.date AND c.seq = q.seq "
    "WHERE NOT (q.volume = 0 AND q.amount = 0) AND q.open > 0 AND q.close > 0), "
    "f AS (SELECT DISTINCT ON (symbol, date) * FROM j ORDER BY symbol, date, position) "
    "SELECT symbol, round(open * dv) / dv AS open, round(high * dv) / dv AS high, round(low * dv) / dv AS low, "
    "round(close * dv) / dv AS close, amount::FLOAT::DOUBLE AS amount, volume::BIGINT AS volume, date FROM f"
)
