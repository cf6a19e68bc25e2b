"""Trading calendar, last trading day, gap report and freshness plan.

Date ranges are expanded with ``sequence`` + ``explode``; their size is bounded
by the calendar (a few thousand days per decade), never by the data volume.
The holiday table is a fixed-size list of closed days (about 15 per year), so it
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.dates import is_weekend

LOOKBACK_DAYS = 29


def _holiday_set(holidays: DataFrame) -> DataFrame:
    return F.broadcast(holidays.select("date").where(F.col("date").isNotNull()).distinct()
                       .withColumn("is_holiday", F.lit(True)))


def date_span(df: DataFrame, date_col: str = "date", extend_to=None) -> DataFrame:
    """Every calendar date from the earliest to the latest date of ``df``
    (or to ``extend_to`` when that is later)."""
    hi = F.max(date_col)
    if extend_to is not None:
        hi = F.greatest(hi, F.lit(extend_to).cast("date"))
    span = df.agg(F.min(date_col).alias("lo"), hi.alias("hi")).where(F.col("lo").isNotNull())
    return span.select(F.explode(F.sequence("lo", "hi")).alias("date"))


def flag_days(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add is_weekend, is_holiday and is_trading_day to a frame of dates."""
    out = dates.join(_holiday_set(holidays), "date", "left")
    return (
        out.withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False)))
        .withColumn("is_weekend", is_weekend(F.col("date")))
        .withColumn("is_trading_day", ~F.col("is_weekend") & ~F.col("is_holiday"))
    )


def trading_calendar(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each calendar date of the bar history flagged weekend, holiday or trading."""
    return flag_days(date_span(bars), holidays).select("date", "is_weekend", "is_holiday", "is_trading_day")


def last_trading_day(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each date d the latest trading day in [d - 29, d], else d - 30.

    Each date is expanded to its 30 candidate days (a fixed fan-out), the
    candidates are flagged against the broadcast holiday set, and the latest
    trading candidate is kept: no window over the whole calendar.
    """
    cands = dates.select("date").distinct().select(
        "date", F.explode(F.sequence(F.date_sub("date", LOOKBACK_DAYS), F.col("date"))).alias("cand")
    )
    flagged = cands.join(_holiday_set(holidays).withColumnRenamed("date", "cand"), "cand", "left")
    trading = ~is_weekend(F.col("cand")) & F.col("is_holiday").isNull()
    best = flagged.groupBy("date").agg(F.max(F.when(trading, F.col("cand"))).alias("ltd"))
    return best.select("date", F.coalesce("ltd", F.date_sub("date", LOOKBACK_DAYS + 1)).alias("last_trading_day"))


def last_trading_day_of(spark: SparkSession, day, holidays: DataFrame) -> DataFrame:
    """One-row frame: the last trading day on or before ``day``."""
    d = spark.range(1).select(F.lit(day).cast("date").alias("date"))
    return last_trading_day(d, holidays)


def pending_dates(latest, today, landed_dates: DataFrame, holidays: DataFrame, spark: SparkSession) -> DataFrame:
    """Label each date in (latest, today]: landed, holiday, weekend, not_published, missing."""
    today = F.lit(today).cast("date")
    start = F.date_add(F.lit(latest).cast("date"), 1)
    span = spark.range(1).where(start <= today).select(F.explode(F.sequence(start, today)).alias("date"))
    landed = landed_dates.select("date").distinct().withColumn("is_landed", F.lit(True))
    out = span.join(landed, "date", "left").join(_holiday_set(holidays), "date", "left")
    status = (
        F.when(F.col("is_landed"), "landed")
        .when(F.col("is_holiday"), "holiday")
        .when(is_weekend(F.col("date")), "weekend")
        .when(F.col("date") == today, "not_published")
        .otherwise("missing")
    )
    return out.select("date", status.alias("status"))


def freshness_report(bars: DataFrame, basics: DataFrame, factors: DataFrame, holidays: DataFrame,
                     today, spark: SparkSession) -> DataFrame:
    """One row: which tables the daily refresh must update, and why.

    Every input is reduced to tagged dates and folded by one global aggregate
    (partial aggregation on every partition), so no table is collected and no
    single-row frames are joined. An empty table's latest date is null and counts
    as earlier than any date. Rules, first match wins: no holidays -> everything
    needed ('no_holidays'); no bars -> nothing ('no_bars'); else need_daily =
    latest bar < last trading day of today, gbbq and holidays follow it, basics
    when daily or latest basic < latest bar, factors when daily or latest factor <
    latest basic; the reason is update, catch_up, holiday, weekend or up_to_date.
    """
    day = F.lit(today).cast("date")
    cands = spark.range(LOOKBACK_DAYS + 1).select(F.date_sub(day, F.col("id").cast("int")).alias("date"))
    open_days = cands.join(_holiday_set(holidays), "date", "left_anti").where(~is_weekend(F.col("date")))
    tagged = (
        open_days.select(F.lit("ltd").alias("tag"), "date")
        .unionByName(bars.select(F.lit("daily").alias("tag"), "date"))
        .unionByName(basics.select(F.lit("basic").alias("tag"), "date"))
        .unionByName(factors.select(F.lit("factor").alias("tag"), "date"))
        .unionByName(holidays.select(F.lit("holiday").alias("tag"), "date"))
    )

    def latest(tag: str):
        return F.max(F.when(F.col("tag") == tag, F.col("date")))

    row = tagged.agg(
        latest("ltd").alias("ltd"),
        latest("daily").alias("latest_bar"),
        latest("basic").alias("latest_basic"),
        latest("factor").alias("latest_factor"),
        F.count(F.when(F.col("tag") == "holiday", 1)).alias("holidays"),
        F.max(F.when(F.col("tag") == "holiday", F.col("date") == day)).alias("today_holiday"),
    )
    ltd = F.coalesce(F.col("ltd"), F.date_sub(day, LOOKBACK_DAYS + 1))

    def before(a, b):
        return b.isNotNull() & (a.isNull() | (a < b))

    no_hol = F.col("holidays") == 0
    no_bars = F.col("latest_bar").isNull()
    need_daily = before(F.col("latest_bar"), ltd)
    need_basic = need_daily | before(F.col("latest_basic"), F.col("latest_bar"))
    need_factor = need_daily | before(F.col("latest_factor"), F.col("latest_basic"))

    def flag(normal):
        return F.when(no_hol, True).when(no_bars, False).otherwise(normal)

    reason = (
        F.when(no_hol, "no_holidays")
        .when(no_bars, "no_bars")
        .when(need_daily, "update")
        .when(need_basic | need_factor, "catch_up")
        .when(F.coalesce(F.col("today_holiday"), F.lit(False)), "holiday")
        .when(is_weekend(day), "weekend")
        .otherwise("up_to_date")
    )
    return row.select(
        flag(need_daily).alias("need_daily"),
        flag(need_daily).alias("need_gbbq"),
        flag(need_daily).alias("need_holidays"),
        flag(need_basic).alias("need_basic"),
        flag(need_factor).alias("need_factor"),
        reason.alias("reason"),
        F.when(~no_hol, ltd).alias("last_trading_day"),
    )
