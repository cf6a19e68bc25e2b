"""Tick feed: validation, one-minute and five-minute bars, and tick analytics.

Ticks are the largest input and one symbol may carry a large share of them, so
every step here groups by keys finer than the symbol (seq, or symbol plus minute
or day): a hot symbol is spread over many keys. Minute bars, whose groups are small,
take one shuffle of the ticks; the other steps pre-aggregate before theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import ntz_literal


def dedup_ticks(ticks: DataFrame, by_minute: bool = False) -> DataFrame:
    """One row per seq.

    Replays of a tick carry identical values, so a distinct over all columns
    is the seq dedup; unlike ``dropDuplicates(["seq"])`` it runs as a hash
    aggregate with a map-side phase and needs no sort of the feed.

    With ``by_minute`` the ticks also carry ``datetime``, the end of their minute, and
    lie together by symbol and minute, so that grouping by these needs no further
    shuffle or sort. Replays then follow one another and all but the first are dropped.
    """
    rows = ticks.select("symbol", "ts", "seq", "price", "volume")
    if not by_minute:
        return rows.distinct()
    tick = F.struct("ts", "seq", "price", "volume")
    feed = Window.partitionBy("symbol", "datetime").orderBy("ts", "seq", "price", "volume")
    return (
        with_minute(rows)
        .withColumn("replay", tick.eqNullSafe(F.lag(tick).over(feed)))
        .where(~F.col("replay"))
        .drop("replay")
    )


def valid_tick():
    return F.col("price").isNotNull() & F.col("volume").isNotNull()


def clean_ticks(ticks: DataFrame, by_minute: bool = False) -> DataFrame:
    """Ticks with a price and a volume, once per seq; nothing is dropped for
    arriving late or out of session. ``by_minute`` as in ``dedup_ticks``."""
    return dedup_ticks(ticks.where(valid_tick()), by_minute)


def quarantined_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks missing a price or a volume, once per seq."""
    return dedup_ticks(ticks.where(~valid_tick()))


def minute_start(ts) -> F.Column:
    """Start of the minute holding a wall-clock ``ts`` (no time zone involved)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def minute_end(ts) -> F.Column:
    """End of the minute [m, m + 1 minute) holding ``ts``: m + 1 minute."""
    return F.timestamp_add("MINUTE", F.lit(1), minute_start(ts))


def with_minute(ticks: DataFrame) -> DataFrame:
    """Adds ``datetime``, the end of each tick's minute, as ``minute_end`` gives it. A time
    window costs a fraction of that, but drops rows without a time; a stand-in keeps them."""
    ts = F.coalesce("ts", ntz_literal(dt.datetime(1970, 1, 1)))
    return ticks.withColumn("datetime", F.when(F.col("ts").isNotNull(), F.window(ts, "1 minute")["end"]))


def ticks_to_minute_bars(clean: DataFrame) -> DataFrame:
    """One-minute OHLCV per (symbol, minute end) from validated ticks.

    open and close are the first and last price by (ts, seq); amount is the sum
    of price * volume. Minutes without ticks give no row. Ticks that were cleaned
    ``by_minute`` are not shuffled again.
    """
    order = F.struct("ts", "seq")
    timed = clean if "datetime" in clean.columns else with_minute(clean)
    return (
        timed.groupBy("symbol", "datetime")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.col("price") * F.col("volume")).alias("amount"),
            F.sum("volume").alias("volume"),
        )
        .select("symbol", "open", "high", "low", "close", "amount", "volume", "datetime")
    )


def five_minute_end(e) -> F.Column:
    """The earliest time at or after ``e`` whose minute is a multiple of 5."""
    pad = (F.lit(5) - F.minute(e) % 5) % 5
    return F.timestamp_add("MINUTE", pad, e)


def resample_minute_bars(minute_bars: DataFrame) -> DataFrame:
    """Five-minute bars labelled by their end, from one-minute bars."""
    return (
        minute_bars.withColumn("end", five_minute_end(F.col("datetime")))
        .groupBy("symbol", "end")
        .agg(
            F.min_by("open", "datetime").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "datetime").alias("close"),
            F.sum("amount").alias("amount"),
            F.sum("volume").alias("volume"),
        )
        .select("symbol", F.col("end").alias("datetime"), "open", "high", "low", "close", "amount", "volume")
    )


def tick_daily_vwap(clean: DataFrame) -> DataFrame:
    """Per symbol and day: vwap, volume, tick count, first and last tick time."""
    agg = clean.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("value"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("value") / F.col("volume"))
    return agg.select("symbol", "date", vwap.alias("vwap"), "volume", "ticks", "first_ts", "last_ts")


def intraday_volume_profile(minute_bars: DataFrame) -> DataFrame:
    """Each symbol's share of volume by minute of the day, over all days.

    After the (symbol, time of day) aggregate a symbol has at most one row per
    minute of the trading day, so the per-symbol total is a bounded window.
    """
    prof = minute_bars.groupBy("symbol", F.date_format("datetime", "HH:mm").alias("time_of_day")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("volume").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    share = F.when(total != 0, F.col("volume") / total)
    return prof.select("symbol", "time_of_day", "days", "volume", share.alias("share"))


def daily_tick_close(clean: DataFrame) -> DataFrame:
    """Per symbol and day: summed volume and the last price by (ts, seq)."""
    return clean.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.sum("volume").alias("tick_volume"), F.max_by("price", F.struct("ts", "seq")).alias("tick_close")
    )


def reconcile_with_snapshots(clean: DataFrame, snapshot_bars: DataFrame) -> DataFrame:
    """Compare daily tick volume and last price with the day's snapshot bar."""
    snap = snapshot_bars.select(
        "symbol", "date", F.col("volume").alias("snapshot_volume"), F.col("close").alias("snapshot_close")
    )
    j = daily_tick_close(clean).join(snap, ["symbol", "date"], "inner")
    return j.select(
        "symbol", "date", "tick_volume", "snapshot_volume",
        (F.col("tick_volume") - F.col("snapshot_volume")).alias("volume_diff"), "tick_close", "snapshot_close",
    )


def active_symbols_per_minute(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per minute (HyperLogLog++ sketches, merged
    map-side; relative standard deviation ``rsd``)."""
    return clean.groupBy(minute_end(F.col("ts")).alias("datetime")).agg(
        F.approx_count_distinct("symbol", rsd).alias("active_symbols")
    )


def heavy_hitters(clean: DataFrame, share: float = 0.05) -> DataFrame:
    """Per day, symbols with at least ``share`` of the day's ticks.

    Counts per (day, symbol) are combined map-side, so the shuffle carries one
    partial count per symbol and day from each task, however hot a symbol is.
    A day then holds one row per traded symbol, a set bounded by the listing.
    """
    counts = clean.groupBy(F.to_date("ts").alias("date"), "symbol").agg(F.count(F.lit(1)).alias("est_ticks"))
    day_total = F.sum("est_ticks").over(Window.partitionBy("date"))
    with_total = counts.withColumn("day_ticks", day_total)
    return with_total.where(F.col("est_ticks") >= F.lit(share) * F.col("day_ticks")).select(
        "date", "symbol", "est_ticks"
    )


# The same queries in SQL for DuckDB (landed tables registered as views by name),
# used to test them with an independent engine.
_CLEAN_TICKS_CTE = """
WITH t AS (
    SELECT DISTINCT ON (seq) symbol, ts, seq, price, volume
    FROM ticks WHERE price IS NOT NULL AND volume IS NOT NULL
)"""

CLEAN_TICKS_SQL = _CLEAN_TICKS_CTE + "\nSELECT symbol, ts, seq, price, volume FROM t"

MINUTE_BARS_SQL = _CLEAN_TICKS_CTE + """
SELECT symbol,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(price * volume) AS amount,
       sum(volume)::BIGINT AS volume, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS datetime
FROM t GROUP BY symbol, date_trunc('minute', ts)"""

FIVE_MINUTE_BARS_SQL = """
WITH m AS (""" + MINUTE_BARS_SQL + """),
e AS (SELECT *, datetime + to_minutes(((5 - minute(datetime) % 5) % 5)::BIGINT) AS e FROM m)
SELECT symbol, e AS datetime, first(open ORDER BY datetime) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY datetime) AS close, sum(amount) AS amount, sum(volume)::BIGINT AS volume
FROM e GROUP BY symbol, e"""

TICK_DAILY_VWAP_SQL = _CLEAN_TICKS_CTE + """
SELECT symbol, ts::DATE AS date,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
       sum(volume)::BIGINT AS volume, count(*)::BIGINT AS ticks, min(ts) AS first_ts, max(ts) AS last_ts
FROM t GROUP BY symbol, ts::DATE"""

INTRADAY_VOLUME_PROFILE_SQL = """
WITH m AS (""" + MINUTE_BARS_SQL + """),
p AS (SELECT symbol, strftime(datetime, '%H:%M') AS time_of_day, count(*)::BIGINT AS days,
             sum(volume)::BIGINT AS volume FROM m GROUP BY ALL)
SELECT symbol, time_of_day, days, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY symbol) END AS share
FROM p"""

ACTIVE_SYMBOLS_SQL = _CLEAN_TICKS_CTE + """
SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS datetime, count(DISTINCT symbol)::BIGINT AS active_symbols
FROM t GROUP BY 1"""

HEAVY_HITTERS_SQL = _CLEAN_TICKS_CTE + """,
c AS (SELECT ts::DATE AS date, symbol, count(*)::BIGINT AS est_ticks FROM t GROUP BY ALL),
n AS (SELECT *, sum(est_ticks) OVER (PARTITION BY date) AS day_ticks FROM c)
SELECT date, symbol, est_ticks FROM n WHERE est_ticks >= 0.05 * day_ticks"""


def _reconciliation_sql() -> str:
    from marketbars.operators.snapshots import SNAPSHOT_BARS_SQL

    return _CLEAN_TICKS_CTE + """,
d AS (SELECT symbol, ts::DATE AS date, sum(volume)::BIGINT AS tick_volume,
             last(price ORDER BY ts, seq) AS tick_close FROM t GROUP BY ALL),
s AS (""" + SNAPSHOT_BARS_SQL + """)
SELECT d.symbol, d.date, tick_volume, s.volume AS snapshot_volume, tick_volume - s.volume AS volume_diff,
       tick_close, s.close AS snapshot_close
FROM d JOIN s ON d.symbol = s.symbol AND d.date = s.date"""


TICK_SNAPSHOT_RECONCILIATION_SQL = _reconciliation_sql()
