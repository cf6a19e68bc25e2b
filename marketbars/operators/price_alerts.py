"""Sharp price moves within five minutes, gathered into alerts.

A symbol's day is cut into blocks of five minutes, and every tick counts in its own
block and, five minutes later, in the next one. The five minutes up to a tick are then
the ticks of its block up to it and those of the block before that are at or after it
once moved, so two running extremes per block replace a sliding window, and a busy
symbol spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MINUTES = 5
LEAST_MOVE = 0.03


def _block(ts: Column) -> Column:
    """Start of the five minutes of the hour that hold a wall-clock ``ts``."""
    minute = F.minute(ts) - F.minute(ts) % BLOCK_MINUTES
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0))


def _later(ts: Column) -> Column:
    return F.timestamp_add("MINUTE", F.lit(BLOCK_MINUTES), ts)


def price_alerts(clean: DataFrame, least_move: float = LEAST_MOVE) -> DataFrame:
    """One row per alert from validated ticks; ticks without a positive price don't count.

    A tick is sharp when its price is at least ``least_move`` (as a share, to six places)
    above the lowest or below the highest price of the five minutes up to it, both ends
    included. Sharp ticks of a symbol at most five minutes apart form one alert.
    """
    here = F.struct(_block(F.col("ts")).alias("block"), F.col("ts").alias("at"), F.lit(True).alias("own"))
    next_block = F.struct(_later(_block(F.col("ts"))).alias("block"), _later(F.col("ts")).alias("at"), F.lit(False).alias("own"))
    placed = clean.where(F.col("price") > 0).select("symbol", "price", F.inline(F.array(here, next_block)))

    block = Window.partitionBy("symbol", "block")
    own, carried = F.when(F.col("own"), F.col("price")), F.when(~F.col("own"), F.col("price"))
    until, since = block.orderBy("at"), block.orderBy(F.desc("at"))
    moves = placed.select(
        "symbol", "block", "at", "own",
        (F.col("price") / F.least(F.min(own).over(until), F.min(carried).over(since)) - 1).alias("rise"),
        (1 - F.col("price") / F.greatest(F.max(own).over(until), F.max(carried).over(since))).alias("fall"),
    )
    sharp = moves.where(F.col("own") & (F.round(F.greatest("rise", "fall"), 6) >= least_move))

    # The sharp ticks of one block are less than five minutes apart, so only blocks are chained.
    spells = sharp.groupBy("symbol", "block").agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("ticks"),
        F.max("rise").alias("max_rise"), F.max("fall").alias("max_fall"),
    )
    in_order = Window.partitionBy("symbol").orderBy("block")
    joins = F.coalesce(_later(F.lag("ended").over(in_order)) >= F.col("started"), F.lit(False))
    return (
        spells.withColumn("opens", F.when(joins, 0).otherwise(1))
        .withColumn("alert", F.sum("opens").over(in_order))
        .groupBy("symbol", "alert")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("ticks").alias("ticks"),
             F.max("max_rise").alias("max_rise"), F.max("max_fall").alias("max_fall"))
        .drop("alert")
    )


# The same alerts in SQL for DuckDB, with a sliding window, to test the plan with an independent engine.
PRICE_ALERTS_SQL = """
WITH clean AS (
    SELECT DISTINCT symbol, ts, seq, price FROM ticks WHERE price > 0 AND volume IS NOT NULL
), moves AS (
    SELECT symbol, ts, seq, price / min(price) OVER near - 1 AS rise, 1 - price / max(price) OVER near AS fall
    FROM clean
    WINDOW near AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW)
), sharp AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
    FROM moves WHERE round(greatest(rise, fall), 6) >= 0.03
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS alert FROM sharp
)
SELECT symbol, min(ts) AS started, max(ts) AS ended, count(*) AS ticks, max(rise) AS max_rise, max(fall) AS max_fall
FROM numbered GROUP BY symbol, alert
"""
