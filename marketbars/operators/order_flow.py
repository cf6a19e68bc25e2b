"""Who drives the tape: bought and sold volume, and the day's average price so far.

A symbol's day of ticks can be large, so no window spans one. Ticks are scanned
minute by minute, and a day is put together from one summary row per minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.ticks import minute_end, valid_tick


def _different(price: Column, before: Column) -> Column:
    """``before`` where the price has just moved away from it."""
    return F.when(before != price, before)


def order_flow_imbalance(ticks: DataFrame) -> DataFrame:
    """Volume bought and sold per (symbol, minute end), and their imbalance.

    A tick is bought if its price is above the last different price of the day, sold
    if below, and unsigned before the first move. Ticks may be landed in any order and
    more than once.

    Within a minute that price is found by a window over the minute alone. Ticks before
    the minute's first move depend on earlier minutes; they share one price and so one
    side, which is settled afterwards from what each minute hands on: its last price and
    the last one that differs from it.
    """
    minute = Window.partitionBy("symbol", "datetime").orderBy("ts", "seq")
    order = F.struct("ts", "seq")
    scanned = (
        ticks.where(valid_tick())
        .select("symbol", minute_end(F.col("ts")).alias("datetime"), "ts", "seq", "price", "volume")
        # Replays of a tick share its minute and lie beside it.
        .withColumn("replay", F.coalesce(F.lag("seq").over(minute) == F.col("seq"), F.lit(False)))
        .where(~F.col("replay"))
        .withColumn("left", _different(F.col("price"), F.lag("price").over(minute)))
        .withColumn("other", F.last("left", ignorenulls=True).over(minute.rowsBetween(Window.unboundedPreceding, 0)))
    )

    def volume(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("volume"))), F.lit(0))

    minutes = scanned.groupBy("symbol", "datetime").agg(
        volume(F.col("price") > F.col("other")).alias("bought"),
        volume(F.col("price") < F.col("other")).alias("sold"),
        volume(F.col("other").isNull()).alias("open"),
        F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"), F.max_by("other", order).alias("other"),
    )
    # The last minute of a day ends at midnight.
    day = Window.partitionBy("symbol", F.to_date(F.timestamp_add("MINUTE", F.lit(-1), F.col("datetime")))).orderBy("datetime")
    handed = minutes.withColumn("before", F.lag("last").over(day)).withColumn(
        "other", F.last(F.coalesce("other", _different(F.col("last"), F.col("before"))), ignorenulls=True)
        .over(day.rowsBetween(Window.unboundedPreceding, 0))
    )
    settled = handed.withColumn("against", F.coalesce(_different(F.col("first"), F.col("before")), F.lag("other").over(day)))
    up, down = F.col("first") > F.col("against"), F.col("first") < F.col("against")
    out = settled.select(
        "symbol", "datetime",
        (F.col("bought") + F.when(up, F.col("open")).otherwise(0)).alias("buy_volume"),
        (F.col("sold") + F.when(down, F.col("open")).otherwise(0)).alias("sell_volume"),
        F.when(F.col("against").isNull(), F.col("open")).otherwise(0).alias("unsigned_volume"),
    )
    signed = F.col("buy_volume") + F.col("sell_volume")
    return out.withColumn("imbalance", F.when(signed != 0, (F.col("buy_volume") - F.col("sell_volume")) / signed))


def minute_vwap_bands(minute_bars: DataFrame, least: float = 1e-5) -> DataFrame:
    """Per minute bar, the day's volume-weighted average price so far, the deviation of
    minute prices from it, and the band they span.

    Bars without volume repeat the values before them, null while there are none. Prices
    are taken relative to the day's first one, so that small moves of a high price don't
    cancel out. A deviation below ``least`` times the average price is 0.
    """
    day = Window.partitionBy("symbol", F.to_date("datetime")).orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    traded = F.col("volume") > 0
    price = F.when(traded, F.col("amount") / F.col("volume"))
    rows = minute_bars.withColumn("price", price).withColumn("first", F.first("price", ignorenulls=True).over(day))
    moved, weight = F.col("price") - F.col("first"), F.when(traded, F.col("volume"))
    rows = rows.select(
        "symbol", "datetime", "close", "first", F.sum(weight).over(day).alias("weight"),
        F.sum(F.when(traded, F.col("amount"))).over(day).alias("amount"),
        F.sum(weight * moved).over(day).alias("moved"), F.sum(weight * moved * moved).over(day).alias("squared"),
    )
    mean = F.col("moved") / F.col("weight")
    variance = F.col("squared") / F.col("weight") - mean * mean
    rows = rows.select(
        "symbol", "datetime", "close", (F.col("amount") / F.col("weight")).alias("vwap"),
        F.sqrt(F.when(variance < 0, 0.0).otherwise(variance)).alias("deviation"),
    )
    deviation = F.when(F.col("deviation") < F.col("vwap") * least, 0.0).otherwise(F.col("deviation"))
    return rows.withColumn("deviation", deviation).select(
        "*", (F.col("vwap") - F.col("deviation")).alias("lower"), (F.col("vwap") + F.col("deviation")).alias("upper")
    )


# The same in SQL for DuckDB, over the landed ticks.
ORDER_FLOW_SQL = """
WITH t AS (
    SELECT DISTINCT ON (seq) symbol, ts, seq, price, volume
    FROM ticks WHERE price IS NOT NULL AND volume IS NOT NULL
),
m AS (SELECT *, lag(price) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, seq) AS before FROM t),
o AS (SELECT *, last_value(CASE WHEN before <> price THEN before END IGNORE NULLS) OVER (
          PARTITION BY symbol, ts::DATE ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS other FROM m),
g AS (SELECT symbol, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS datetime,
             coalesce(sum(volume) FILTER (price > other), 0)::BIGINT AS buy_volume,
             coalesce(sum(volume) FILTER (price < other), 0)::BIGINT AS sell_volume,
             coalesce(sum(volume) FILTER (other IS NULL), 0)::BIGINT AS unsigned_volume FROM o GROUP BY ALL)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0
               THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance FROM g"""
