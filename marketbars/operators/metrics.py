"""Daily basics and backward-adjustment factors.

Everything here is computed per symbol over one timeline: the symbol's bars and
its price and share-capital actions, unioned and sorted by date. The whole chain
(dedup of repeated bars, forward as-of landing of actions, backward as-of share
capital, previous close, metrics, running factor product) needs one shuffle on
``symbol``: the later aggregate on ``(symbol, bar)`` and the later windows on
``symbol`` are all satisfied by that hash partitioning.

A symbol's timeline holds at most one bar per trading day plus its actions, so a
window partition is bounded by the calendar (a few thousand rows per symbol over
decades) no matter how large the market grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import round_half_away
from marketbars.operators.actions import ACTION_ORDER, EX_RIGHTS, SPLIT, is_share_change

BAR, ACTION = 1, 0
FACTOR_TOLERANCE = 1e-9

_BAR_COLS = ("open", "high", "low", "close", "amount", "volume")
_ACTION_COLS = (("category", "bigint"), ("c1", "double"), ("c2", "double"), ("c3", "double"), ("c4", "double"))


def _timeline(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars and the relevant actions of each symbol as one frame.

    Repeated action records are collapsed into one row with ``copies`` by an
    aggregate that combines map-side, so copies never pile up in a symbol's
    window; every sum below weighs a row by its copies.
    """
    b = bars.select(
        "symbol", "date", F.lit(BAR).alias("kind"), F.col("load_order").cast("bigint").alias("load_order"),
        *_BAR_COLS, *[F.lit(None).cast(t).alias(c) for c, t in _ACTION_COLS], F.lit(1).cast("bigint").alias("copies"),
    )
    relevant = (F.col("category") == EX_RIGHTS) | ((F.col("category") == SPLIT) & (F.col("c3") > 0)) | is_share_change()
    a = (
        actions.where(relevant)
        .select("symbol", "date", *[F.col(c).cast(t).alias(c) for c, t in _ACTION_COLS])
        .groupBy("symbol", "date", *[c for c, _ in _ACTION_COLS])
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            "symbol", "date", F.lit(ACTION).alias("kind"), F.lit(None).cast("bigint").alias("load_order"),
            *[F.lit(None).cast("bigint" if c == "volume" else "double").alias(c) for c in _BAR_COLS],
            *[c for c, _ in _ACTION_COLS], "copies",
        )
    )
    return b.unionByName(a)


def bar_adjustments(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per (symbol, date) of ``bars``: the first record of the day in load
    order, with the previous bar's close, the merged price actions landing on it
    and the share capital in force.

    ``bars`` holds symbol, date, open, high, low, close, amount, volume and
    load_order (position in load order; the first record of a day wins).
    ``actions`` holds the actions table; only categories that move prices or
    share capital are read. Price actions land on the first bar on or after
    their date; actions after the last bar land nowhere. A bar takes the float and
    total capital (c3, c4) of the last share change on or before it; bars before
    every change take the capital before the first change: its (c1, c2) when c1 > 0,
    else (c3, c4) of the earliest change with c3 > 0, else zeros.
    """
    order = [F.col(c) for c in ("date", "kind", "category", "c1", "c2", "c3", "c4", "load_order")]
    w = Window.partitionBy("symbol").orderBy(*order)
    dup = F.coalesce(
        (F.col("kind") == BAR) & (F.lag("kind").over(w) == BAR) & (F.lag("date").over(w) == F.col("date")),
        F.lit(False),
    )
    rows = _timeline(bars, actions).withColumn("dup", dup).where(~F.col("dup"))

    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("symbol")
    share = is_share_change()
    action_key = F.struct(*[F.col(c) for c in ACTION_ORDER])
    is_bar = F.col("kind") == BAR
    rows = rows.select(
        "*",
        (F.sum("kind").over(run) + (1 - F.col("kind"))).alias("land_id"),
        F.last(F.when(share, F.struct(F.col("c3").alias("f"), F.col("c4").alias("t"))), ignorenulls=True)
        .over(run).alias("capital"),
        F.last(F.when(is_bar, F.col("close")), ignorenulls=True).over(before).alias("prev_close"),
        F.min_by(F.struct("c1", "c2", "c3", "c4"), F.when(share, action_key)).over(whole).alias("first_change"),
        F.min_by(F.struct("c3", "c4"), F.when(share & (F.col("c3") > 0), action_key)).over(whole)
        .alias("first_float_change"),
    )

    ex = (F.col("kind") == ACTION) & (F.col("category") == EX_RIGHTS)
    sp = (F.col("kind") == ACTION) & (F.col("category") == SPLIT) & (F.col("c3") > 0)
    bar_struct = F.struct(
        "date", *_BAR_COLS, "prev_close", "capital", "first_change", "first_float_change"
    )
    n = F.col("copies")
    merged = rows.groupBy("symbol", "land_id").agg(
        F.max(F.when(is_bar, bar_struct)).alias("bar"),
        F.coalesce(F.sum(F.when(ex | sp, n)), F.lit(0)).alias("price_actions"),
        F.coalesce(F.sum(F.when(ex, F.col("c1") * n)), F.lit(0.0)).alias("cash"),
        F.coalesce(F.sum(F.when(ex, F.col("c3") * n)), F.lit(0.0)).alias("bonus"),
        F.coalesce(F.sum(F.when(ex, F.col("c4") * n)), F.lit(0.0)).alias("rights"),
        F.coalesce(F.max_by(F.col("c2"), F.when(ex & (F.col("c2") > 0), action_key)), F.lit(0.0))
        .alias("rights_price"),
        F.coalesce(F.sum(F.when(sp, n)), F.lit(0)).alias("splits"),
        F.coalesce(F.product(F.when(sp, F.when(n == 1, F.col("c3")).otherwise(F.pow(F.col("c3"), n)))), F.lit(0.0))
        .alias("split"),
    ).where(F.col("bar").isNotNull())

    first = F.col("bar.first_change")
    initial_f = (
        F.when(first.isNull(), 0.0)
        .when(first["c1"] > 0, first["c1"])
        .otherwise(F.coalesce(F.col("bar.first_float_change.c3"), F.lit(0.0)))
    )
    initial_t = (
        F.when(first.isNull(), 0.0)
        .when(first["c1"] > 0, first["c2"])
        .otherwise(F.coalesce(F.col("bar.first_float_change.c4"), F.lit(0.0)))
    )
    capital = F.col("bar.capital")
    return merged.select(
        "symbol",
        F.col("bar.date").alias("date"),
        *[F.col(f"bar.{c}").alias(c) for c in _BAR_COLS],
        F.coalesce(F.col("bar.prev_close"), F.col("bar.close")).alias("prev_close"),
        F.col("bar.prev_close").isNull().alias("first_bar"),
        "price_actions", "cash", "bonus", "rights", "rights_price", "splits", "split",
        F.when(capital.isNotNull(), capital["f"]).otherwise(initial_f).alias("float_shares"),
        F.when(capital.isNotNull(), capital["t"]).otherwise(initial_t).alias("total_shares"),
    )


def preclose_expr() -> Column:
    """Previous close adjusted for the actions that landed on the bar, unrounded.

    p = ((prev*10 - cash) + rights*rights_price) / (10 + rights + bonus), divided by
    the split ratio when a split landed; prev itself when nothing landed or the
    denominator is 0. The order of operations is kept as written.
    """
    prev = F.col("prev_close")
    den = F.lit(10.0) + F.col("rights") + F.col("bonus")
    p = ((prev * 10.0 - F.col("cash")) + F.col("rights") * F.col("rights_price")) / F.when(den != 0, den)
    adjusted = F.when(F.col("splits") > 0, p / F.col("split")).otherwise(p)
    return F.when((F.col("price_actions") == 0) | (den == 0), prev).otherwise(adjusted)


def with_metrics(adj: DataFrame) -> DataFrame:
    """Add preclose, change_pct, amplitude, turnover, floatmv and totalmv.

    Each metric is 0 when its guard fails: preclose > 0 for the price metrics,
    float capital > 0 for turnover and float value, total capital > 0 for total value.
    """
    df = adj.withColumn("preclose", preclose_expr())
    pre, flt, tot = F.col("preclose"), F.col("float_shares"), F.col("total_shares")
    safe_pre = F.when(pre > 0, pre)
    safe_flt = F.when(flt > 0, flt * 10000.0)
    return df.select(
        "*",
        F.when(pre > 0, round_half_away((F.col("close") - pre) / safe_pre * 100.0, 2)).otherwise(0.0)
        .alias("change_pct"),
        F.when(pre > 0, round_half_away((F.col("high") - F.col("low")) / safe_pre * 100.0, 2)).otherwise(0.0)
        .alias("amplitude"),
        F.when(flt > 0, round_half_away(F.col("volume") / safe_flt, 6)).otherwise(0.0).alias("turnover"),
        F.when(flt > 0, round_half_away(flt * 10000.0 * F.col("close"), 2)).otherwise(0.0).alias("floatmv"),
        F.when(tot > 0, round_half_away(tot * 10000.0 * F.col("close"), 2)).otherwise(0.0).alias("totalmv"),
    )


def with_factors(basics: DataFrame) -> DataFrame:
    """Add hfq_factor (running product of previous close / preclose) and
    latest_hfq (the factor on the symbol's latest date).

    The first row of a symbol is 1; a step is skipped when preclose is 0 or the
    ratio lies within 1e-9 of 1. ``product`` over a running frame multiplies left
    to right, exactly like a loop over the symbol's rows.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    ratio = F.col("prev_close") / F.when(F.col("preclose") != 0, F.col("preclose"))
    step = (
        F.when(F.col("first_bar") | (F.col("preclose") == 0), 1.0)
        .when(F.abs(ratio - 1.0) < FACTOR_TOLERANCE, 1.0)
        .otherwise(ratio)
    )
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        basics.withColumn("ratio", ratio)
        .withColumn("hfq_factor", F.product(step).over(run))
        .withColumn("latest_hfq", F.last("hfq_factor").over(whole))
        .withColumn("latest_date", F.last("date").over(whole))
    )


def daily_metrics(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars with adjustments, basics metrics and factors, one row per (symbol, date)."""
    return with_factors(with_metrics(bar_adjustments(bars, actions)))


BASICS_COLUMNS = ("date", "symbol", "close", "preclose", "change_pct", "amplitude", "turnover", "floatmv", "totalmv")
FACTOR_COLUMNS = ("symbol", "date", "hfq_factor")


def basics_of(metrics: DataFrame) -> DataFrame:
    return metrics.select(*BASICS_COLUMNS)


def factors_of(metrics: DataFrame) -> DataFrame:
    return metrics.select(*FACTOR_COLUMNS)


def latest_factors(factors: DataFrame) -> DataFrame:
    """Each symbol's factor on its latest factor date (anchor of forward adjustment)."""
    return factors.groupBy("symbol").agg(
        F.max("date").alias("latest_date"),
        F.max_by("hfq_factor", "date").alias("latest_hfq"),
    )


def initial_share_capital(actions: DataFrame) -> DataFrame:
    """Per symbol, the (float, total) capital before its first share change.

    The first change's (c1, c2) when its c1 > 0, else (c3, c4) of the earliest
    change with c3 > 0, else zeros. One aggregate per symbol, combined map-side.
    """
    share = actions.where(is_share_change())
    key = F.struct(*[F.col(c) for c in ACTION_ORDER])
    agg = share.groupBy("symbol").agg(
        F.min_by(F.struct("c1", "c2"), key).alias("first"),
        F.min_by(F.struct("c3", "c4"), F.when(F.col("c3") > 0, key)).alias("first_float"),
    )
    use_first = F.col("first.c1") > 0
    return agg.select(
        "symbol",
        F.when(use_first, F.col("first.c1")).otherwise(F.coalesce(F.col("first_float.c3"), F.lit(0.0)))
        .alias("float_shares"),
        F.when(use_first, F.col("first.c2")).otherwise(F.coalesce(F.col("first_float.c4"), F.lit(0.0)))
        .alias("total_shares"),
    )


def attach_share_capital(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """(symbol, date, float_shares, total_shares) in force on each bar (backward as-of)."""
    return bar_adjustments(bars, actions).select("symbol", "date", "float_shares", "total_shares")


def with_preclose(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """(symbol, date, close, preclose) of each bar, adjusted for the actions landing on it."""
    return bar_adjustments(bars, actions).withColumn("preclose", preclose_expr()).select(
        "symbol", "date", "close", "preclose"
    )


def basic_daily(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """The basics table: one row per stock or etf bar (first record of its day)."""
    return basics_of(with_metrics(bar_adjustments(bars, actions)))


def hfq_factors(basics: DataFrame) -> DataFrame:
    """Backward factors from a basics table (symbol, date, close, preclose).

    The previous row's close over this row's preclose, multiplied left to right
    per symbol; the first row is 1 and steps with preclose 0 or a ratio within
    1e-9 of 1 are skipped.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    df = basics.select("symbol", "date", "close", "preclose", prev.alias("prev_close"))
    df = df.withColumn("first_bar", F.col("prev_close").isNull()).withColumn(
        "prev_close", F.coalesce("prev_close", "close")
    )
    return with_factors(df).select(*FACTOR_COLUMNS)
