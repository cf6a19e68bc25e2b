"""Backtests, forecasts and event studies over adjusted prices.

Symbols are followed in windows bounded by the calendar and ranked in windows
bounded by the listing. What a model learns from the past is kept as running sums
of monthly totals, so no month reads earlier rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import safe_div
from marketbars.operators.analytics import adjusted_close, daily_returns
from marketbars.operators.bars import of_class
from marketbars.shipping import ship_by_value


def _in_order() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def _bars(first: int | None = None, last: int = 0) -> Window:
    """A symbol's bars from ``first`` to ``last``, counted from the current one."""
    start = Window.unboundedPreceding if first is None else first
    return _in_order().rowsBetween(start, last)


# -- volatility ----------------------------------------------------------------------

SPANS = (1, 5, 22)


def volatility_forecasts(returns: DataFrame, least_cases: int = 100) -> DataFrame:
    """Next-day squared return (in squared percent) of each symbol, forecast and actual.

    The forecast is linear in the latest squared return and its means over 5 and 22 rows.
    Each calendar month has its own fit, of all symbols' cases before that month; months
    with fewer than ``least_cases`` or without a unique fit give no rows.
    """
    squared = returns.where("ret is not null").select("symbol", "date", F.pow(100 * F.col("ret"), 2).alias("v"))
    cases = squared.select(
        "symbol", F.lead("date").over(_in_order()).alias("date"), F.lead("v").over(_in_order()).alias("actual"),
        F.row_number().over(_in_order()).alias("at"), *(F.avg("v").over(_bars(1 - span)).alias(f"x{span}") for span in SPANS),
    ).where((F.col("at") >= max(SPANS)) & F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    values = [F.lit(1.0), *(F.col(f"x{span}") for span in SPANS), F.col("actual")]
    products = [F.sum(a * b).alias(f"s{i}_{j}") for i, a in enumerate(values) for j, b in enumerate(values) if i <= j]
    # One row a month: the window over all of them is bounded by the calendar.
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = cases.groupBy("month").agg(*products)
    sums = monthly.select("month", *(F.sum(name).over(past).alias(name) for name in monthly.columns[1:]))
    fits = sums.where(F.col("s0_0") >= least_cases).mapInPandas(_solve, "month date, weights array<double>")
    forecast = sum((F.col("weights")[i] * value for i, value in enumerate(values[:-1])), F.lit(0.0))
    return cases.join(F.broadcast(fits), "month").select("symbol", "date", forecast.alias("forecast"), "actual")


def _solve(months: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares weights from each month's sums of products."""
    size = len(SPANS) + 2
    for rows in months:
        found = []
        for row in rows.to_dict("records"):
            products = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
            scale = np.sqrt(np.diag(products)[:-1])
            if not scale.all():
                continue
            squares = products[:-1, :-1] / np.outer(scale, scale)
            if np.linalg.matrix_rank(squares, tol=1e-10, hermitian=True) == size - 1:
                found.append((row["month"], np.linalg.solve(squares, products[:-1, -1] / scale) / scale))
        yield pd.DataFrame({"month": [month for month, _ in found], "weights": [weights.tolist() for _, weights in found]})


# -- momentum ------------------------------------------------------------------------

def momentum_portfolios(stock_metrics: DataFrame, lookback: int = 6, portfolios: int = 5) -> DataFrame:
    """Monthly returns of groups of stocks ranked by their return over ``lookback`` months.

    A month's price is the adjusted close on its last bar. Stocks are ranked at the end
    of every month but the last, held for the next one and then ranked anew; the highest
    group number holds the winners. A stock without a bar in the month it is held
    returns 0. ``level`` chains a group's returns.
    """
    prices = adjusted_close(stock_metrics).groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.max_by("P", "date").alias("price")
    )

    def moved(months: int, name: str) -> DataFrame:
        return prices.select("symbol", F.add_months("month", months).alias("month"), F.col("price").alias(name))

    all_months = prices.select("month").distinct()
    followed = all_months.select("month", F.lead("month").over(Window.orderBy("month")).alias("later")).where("later is not null")
    ranked = (
        prices.where("price > 0").join(moved(lookback, "past").where("past > 0"), ["symbol", "month"])
        .join(F.broadcast(followed.select("month")), "month")
        .withColumn("momentum", F.col("price") / F.col("past"))
    )
    by_month = Window.partitionBy("month")
    place = F.row_number().over(by_month.orderBy("momentum", "symbol")) - 1
    group = F.floor(place * portfolios / F.count(F.lit(1)).over(by_month)) + 1
    held = ranked.withColumn("portfolio", group).join(moved(-1, "next"), ["symbol", "month"], "left")
    returns = held.groupBy(F.add_months("month", 1).alias("month"), "portfolio").agg(
        F.count(F.lit(1)).alias("stocks"), F.avg(F.coalesce(F.col("next") / F.col("price") - 1, F.lit(0.0))).alias("ret")
    )
    chained = Window.partitionBy("portfolio").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return returns.withColumn("level", F.product(1 + F.col("ret")).over(chained))


# -- dividends -----------------------------------------------------------------------

def dividend_event_study(stock_metrics: DataFrame, reach: int = 10) -> DataFrame:
    """Average return beyond the market's, from ``reach`` bars before to ``reach`` bars
    after the bar on which a stock goes ex-dividend.

    The market is the mean return of all stocks on the date. Events are aligned by the
    stock's own bars; a bar near several events counts for each.
    """
    market = Window.partitionBy("date")
    returns = daily_returns(stock_metrics).where("ret is not null")
    abnormal = returns.select("symbol", "date", (F.col("ret") - F.avg("ret").over(market)).alias("abnormal"))
    bars = stock_metrics.select("symbol", "date", F.row_number().over(_in_order()).alias("bar"), "cash")
    near = bars.where("cash > 0").select("symbol", "bar", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("offset"))
    reached = near.select("symbol", (F.col("bar") + F.col("offset")).alias("bar"), "offset").join(
        bars.select("symbol", "date", "bar").join(abnormal, ["symbol", "date"]), ["symbol", "bar"]
    )
    by_offset = reached.groupBy("offset").agg(F.count(F.lit(1)).alias("events"), F.avg("abnormal").alias("mean_abnormal"))
    so_far = Window.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return by_offset.withColumn("cumulative", F.sum("mean_abnormal").over(so_far))


# -- blocks --------------------------------------------------------------------------

def index_constituent_returns(metrics: DataFrame, members: DataFrame, index: DataFrame) -> DataFrame:
    """Per block and date, its members' mean return and their return weighted by float
    value, beside the return of the block's ``index`` (block_code, date, level).

    Weights come from each member's previous bar, so a day's move doesn't change that
    day's weights.
    """
    weights = metrics.select("symbol", "date", F.lag("floatmv").over(_in_order()).alias("weight"))
    returns = daily_returns(metrics).where("ret is not null").join(weights, ["symbol", "date"])
    pairs = members.select(F.col("stock_symbol").alias("symbol"), "block_code").distinct()
    total = F.sum("weight")
    by_block = returns.join(pairs, "symbol").groupBy("block_code", "date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("ret").alias("equal_return"),
        F.when(total != 0, F.sum(F.col("ret") * F.col("weight")) / total).alias("float_return"),
    )
    before = F.lag("level").over(Window.partitionBy("block_code").orderBy("date"))
    index_return = index.select("block_code", "date", (safe_div(F.col("level"), before) - 1).alias("index_return"))
    return by_block.join(index_return, ["block_code", "date"], "left")


# -- trends and patterns ---------------------------------------------------------------

def trend_following_trades(stock_metrics: DataFrame, fast: int = 20, slow: int = 60, margin: float = 1e-6) -> DataFrame:
    """Trades that hold a stock from the bar after its ``fast`` average of adjusted closes
    rises above the ``slow`` one until the bar after it no longer is.

    Trades are made at the open. One still held at the stock's last bar has no
    ``sell_date`` and is valued at the last close.
    """

    def average(bars: int) -> Column:
        return F.avg("close").over(_bars(1 - bars))

    factor = F.col("hfq_factor")
    bars = stock_metrics.select("symbol", "date", (F.col("open") * factor).alias("open"), (F.col("close") * factor).alias("close"))
    up = (F.row_number().over(_in_order()) >= slow) & (average(fast) > average(slow) * (1 + margin))
    held = bars.withColumn("up", up).select(
        "*", F.coalesce(F.lag("up").over(_in_order()), F.lit(False)).alias("held"),
        F.lead("date").over(_in_order()).alias("next_date"), F.lead("open").over(_in_order()).alias("next_open"),
    )
    # Bars that aren't held number the runs between them.
    trades = held.withColumn("trade", F.count_if(~F.col("held")).over(_bars())).where("held").groupBy("symbol", "trade").agg(
        F.min("date").alias("buy_date"), F.max_by(F.struct("next_date", "next_open", "close"), "date").alias("end"),
        F.count(F.lit(1)).alias("bars"), F.min_by("open", "date").alias("paid"),
    )
    got = F.when(F.col("end.next_date").isNull(), F.col("end.close")).otherwise(F.col("end.next_open"))
    return trades.select(
        "symbol", "buy_date", F.col("end.next_date").alias("sell_date"), "bars", F.when(F.col("paid") > 0, got / F.col("paid") - 1).alias("ret")
    )


def similar_price_patterns(metrics: DataFrame, pattern: list[float], k: int = 50) -> DataFrame:
    """The ``k`` symbols with a stretch of adjusted closes most like ``pattern``, by
    correlation, and what each returned over as many bars afterwards.

    Every stretch that has enough bars after it is compared, each symbol keeps its best
    one (the latest on a tie). A constant pattern or stretch is like nothing.
    """
    size = len(pattern)
    centred = np.array(pattern, float) - np.mean(pattern) if size else np.zeros(0)
    length = float(np.sqrt(np.square(centred).sum()))
    prices = adjusted_close(metrics)
    if not size or min(pattern) == max(pattern):
        prices, length = prices.where("false"), 1.0
    stretch = _bars(1 - max(size, 1))
    # The pattern's values add up to 0, so the stretch's level makes no difference.
    product = sum((float(c) * (F.lag("P", size - 1 - i).over(_in_order()) - F.col("P")) for i, c in enumerate(centred)), F.lit(0.0))
    likeness = F.round(product / (length * F.sqrt(F.lit(float(max(size, 1)))) * F.stddev_pop("P").over(stretch)), 9)
    later = F.lead("P", size).over(_in_order())
    candidates = prices.select(
        "symbol", F.lag("date", max(size, 1) - 1).over(_in_order()).alias("start_date"), F.col("date").alias("end_date"),
        (F.min("P").over(stretch) < F.max("P").over(stretch)).alias("moves"), later.isNotNull().alias("followed"),
        likeness.alias("likeness"), (safe_div(later, F.col("P")) - 1).alias("next_ret"),
    ).where("moves and followed and start_date is not null")
    best = candidates.groupBy("symbol").agg(F.max(F.struct("likeness", "end_date", "start_date", "next_ret")).alias("best"))
    # One row a symbol at most.
    rank = F.row_number().over(Window.orderBy(F.desc("best.likeness"), "symbol"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "rank", "symbol", "best.start_date", "best.end_date", "best.likeness", "best.next_ret"
    )


ship_by_value(__name__)
