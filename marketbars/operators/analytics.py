"""Research queries over bars, basics and factors.

Per-symbol windows are bounded by the calendar (one bar per trading day), and
per-date windows by the number of listed symbols, so no window partition grows
with the history of the whole market.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.dates import is_weekend
from marketbars.functions.numeric import round_half_away, safe_div
from marketbars.functions.symbols import symbol_class
from marketbars.session import shared_root
from marketbars.shipping import ship_by_value

ship_by_value(__name__)

def _materialized(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, so that a summary
    taken from it and the job that uses the summary do not both recompute it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def _run(start=Window.unboundedPreceding, end=Window.currentRow):
    return _by_symbol().rowsBetween(start, end)


def adjusted_close(metrics: DataFrame) -> DataFrame:
    """(symbol, date, P) with P = close * hfq_factor, unrounded."""
    return metrics.select("symbol", "date", (F.col("close") * F.col("hfq_factor")).alias("P"))


def daily_returns(metrics: DataFrame) -> DataFrame:
    """ret = P / P_prev - 1 per bar except each symbol's first; null after a close of 0."""
    prev = F.lag("P").over(_by_symbol())
    return (
        adjusted_close(metrics)
        .withColumn("prev", prev)
        .where(F.col("prev").isNotNull())
        .select("symbol", "date", (safe_div(F.col("P"), F.col("prev")) - 1).alias("ret"))
    )


def week_start(date) -> F.Column:
    """Monday of the week holding ``date`` (dayofweek: Sunday 1 .. Saturday 7)."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def resample_daily(bars: DataFrame, period_col: str, period, price_factor=None) -> DataFrame:
    """OHLCV bars per (symbol, period) from daily bars; prices times ``price_factor``."""
    f = price_factor if price_factor is not None else F.lit(1.0)
    adj = bars.select(
        "symbol", "date", period.alias(period_col),
        (F.col("open") * f).alias("open"), (F.col("high") * f).alias("high"),
        (F.col("low") * f).alias("low"), (F.col("close") * f).alias("close"),
        "volume", "amount",
    )
    return adj.groupBy("symbol", period_col).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("bars"),
    )


def weekly_hfq_bars(metrics: DataFrame) -> DataFrame:
    return resample_daily(metrics, "week_start", week_start(F.col("date")), F.col("hfq_factor"))


def monthly_bars(first_bars: DataFrame) -> DataFrame:
    return resample_daily(first_bars, "month", F.trunc("date", "month"))


def moving_averages(metrics: DataFrame, windows=(5, 10, 20, 60)) -> DataFrame:
    """Simple moving averages of forward-adjusted closes by bar count."""
    q = F.col("close") * F.col("hfq_factor") / F.col("latest_hfq")
    df = metrics.select("symbol", "date", q.alias("Q"))
    n = F.row_number().over(_by_symbol())
    cols = [F.when(n >= k, F.avg("Q").over(_run(start=-(k - 1)))).alias(f"ma{k}") for k in windows]
    return df.select("symbol", "date", *cols)


def rolling_volatility(returns: DataFrame, k: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``k`` returns; null before ``k`` exist."""
    n = F.row_number().over(_by_symbol())
    vol = F.when(n >= k, F.stddev_samp("ret").over(_run(start=-(k - 1))))
    return returns.select("symbol", "date", vol.alias(f"vol{k}"))


def max_drawdown(metrics: DataFrame) -> DataFrame:
    """Largest fall of P below its running maximum, with peak and trough dates."""
    whole = Window.partitionBy("symbol")
    p = adjusted_close(metrics)
    p = p.withColumn("peak", F.max("P").over(_run()))
    p = p.withColumn("dd", 1 - safe_div(F.col("P"), F.col("peak")))
    p = p.withColumn("mdd", F.max("dd").over(whole))
    p = p.withColumn("trough_date", F.min(F.when(F.col("dd") == F.col("mdd"), F.col("date"))).over(whole))
    p = p.withColumn("trough_peak", F.max(F.when(F.col("date") == F.col("trough_date"), F.col("peak"))).over(whole))
    at_peak = (F.col("date") <= F.col("trough_date")) & (F.col("P") == F.col("trough_peak"))
    return p.groupBy("symbol").agg(
        F.first("mdd").alias("max_drawdown"),
        F.min(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.first("trough_date").alias("trough_date"),
    )


def period_returns(metrics: DataFrame, periods=(5, 20, 60, 250)) -> DataFrame:
    """Adjusted returns over the last N bars and year to date, as of the last bar."""
    p = adjusted_close(metrics)
    lags = [F.lag("P", k).over(_by_symbol()).alias(f"p{k}") for k in periods]
    p = p.select("*", *lags, F.max("date").over(Window.partitionBy("symbol")).alias("last_date"))
    earlier_year = F.year("date") < F.year("last_date")
    agg = p.groupBy("symbol").agg(
        F.max("last_date").alias("last_date"),
        F.max_by(F.struct("P", *[f"p{k}" for k in periods]), "date").alias("last"),
        F.max_by("P", F.when(earlier_year, F.col("date"))).alias("p_ytd"),
    )
    cols = [(safe_div(F.col("last.P"), F.col(f"last.p{k}")) - 1).alias(f"ret{k}") for k in periods]
    return agg.select("symbol", "last_date", *cols, (safe_div(F.col("last.P"), F.col("p_ytd")) - 1).alias("ret_ytd"))


def latest_quote_board(metrics: DataFrame, names: DataFrame) -> DataFrame:
    """Each stock's and etf's last basics row with its name and forward-adjusted close."""
    last = metrics.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close", "change_pct", "turnover", "floatmv", "totalmv", "hfq_factor",
                          "latest_hfq"), "date").alias("r")
    )
    nm = names.groupBy("symbol").agg(F.min("name").alias("name"))
    cls = symbol_class("symbol")
    qfq = (F.col("r.close") * F.col("r.hfq_factor")) / F.col("r.latest_hfq")
    qfq_close = F.when(cls == "etf", round_half_away(qfq, 3)).otherwise(round_half_away(qfq, 2))
    return last.join(nm, "symbol", "left").select(
        "symbol", "name", F.col("r.date").alias("date"), F.col("r.close").alias("close"),
        qfq_close.alias("qfq_close"), F.col("r.change_pct").alias("change_pct"),
        F.col("r.turnover").alias("turnover"), F.col("r.floatmv").alias("floatmv"),
        F.col("r.totalmv").alias("totalmv"),
    )


def market_breadth(stock_metrics: DataFrame) -> DataFrame:
    """Per date: advancers, decliners, unchanged stocks and total traded value."""
    c = F.col("change_pct")
    return stock_metrics.groupBy("date").agg(
        F.count(F.when(c > 0, 1)).alias("advancers"),
        F.count(F.when(c < 0, 1)).alias("decliners"),
        F.count(F.when(c == 0, 1)).alias("unchanged"),
        F.sum("amount").alias("total_amount"),
    )


def top_turnover(stock_basics: DataFrame, k: int = 10) -> DataFrame:
    """Per date the ``k`` stocks with the highest turnover (ties by symbol).

    ``row_number() <= k`` lets Spark keep only the top rows of each date before
    the shuffle (window group limit), so a date sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("date").orderBy(F.col("turnover").desc(), F.col("symbol"))
    ranked = stock_basics.select("date", "symbol", "turnover", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "symbol", "turnover")


def turnover_anomalies(stock_basics: DataFrame, k: int = 20, threshold: float = 3.0) -> DataFrame:
    """Bars whose turnover is ``threshold`` sample deviations above the previous ``k`` bars."""
    prev = _run(start=-k, end=-1)
    df = stock_basics.select(
        "symbol", "date", "turnover",
        F.count("turnover").over(prev).alias("n"),
        F.avg("turnover").over(prev).alias("m"),
        F.stddev_samp("turnover").over(prev).alias("s"),
    )
    z = F.when((F.col("n") == k) & (F.col("s") > 0), (F.col("turnover") - F.col("m")) / F.col("s"))
    return df.select("symbol", "date", "turnover", z.alias("z")).where(F.col("z") >= threshold)


def block_daily_stats(metrics: DataFrame, members: DataFrame) -> DataFrame:
    """Per block and date: member bars, traded value, mean and float-weighted change.

    Members are a short many-to-many list (blocks x members); AQE broadcasts it
    when its measured size allows. The aggregate on (block, date) is combined
    map-side, so a block with thousands of members is no hot spot.
    """
    m = members.select(F.col("stock_symbol").alias("symbol"), "block_code").distinct()
    j = metrics.select("symbol", "date", "amount", "change_pct", "floatmv").join(m, "symbol", "inner")
    wsum = F.sum(F.col("change_pct") * F.col("floatmv"))
    fsum = F.sum("floatmv")
    return j.groupBy("block_code", "date").agg(
        F.count(F.lit(1)).alias("member_bars"),
        F.sum("amount").alias("total_amount"),
        F.avg("change_pct").alias("mean_change_pct"),
        F.when(fsum != 0, wsum / fsum).alias("weighted_change_pct"),
        fsum.alias("total_floatmv"),
    )


def block_index_series(stats: DataFrame, base: float = 1000.0) -> DataFrame:
    """Chained float-weighted index per block, ``base`` on its first date."""
    w = Window.partitionBy("block_code").orderBy("date")
    first = F.row_number().over(w) == 1
    step = (
        F.when(first, F.lit(base))
        .when(F.col("weighted_change_pct").isNull(), 1.0)
        .otherwise(1 + F.col("weighted_change_pct") / 100)
    )
    return stats.select(
        "block_code", "date", step.alias("step")
    ).select("block_code", "date", F.product("step").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("level"))


def _pair_stats(min_common: int):
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        wide = pdf.pivot_table(index="symbol", columns="date", values="ret", aggfunc="first")
        syms = wide.index.to_numpy()
        blk = pdf.drop_duplicates("symbol").set_index("symbol").loc[syms, "blk"].to_numpy()
        x = wide.to_numpy(dtype=np.float64)
        m = ~np.isnan(x)
        # Centre each series on its own mean first, so that the sums stay small.
        x = x - np.nanmean(x, axis=1, keepdims=True)
        x0 = np.where(m, x, 0.0)
        mf = m.astype(np.float64)
        n = mf @ mf.T
        sx = x0 @ mf.T
        sxx = (x0 * x0) @ mf.T
        sxy = x0 @ x0.T
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sx.T / n
            va = sxx - sx * sx / n
            vb = va.T
            corr = cov / np.sqrt(va * vb)
        # A variance this small may be a rounding error: look at the values that both share.
        const = np.zeros(va.shape, bool)
        doubtful = (n > 0) & (va <= 1e-9 * sxx)
        for i in np.flatnonzero(doubtful.any(axis=1)):
            others = np.flatnonzero(doubtful[i])
            common = m[others] & m[i]
            const[i, others] = np.where(common, x0[i], np.inf).min(axis=1) == np.where(common, x0[i], -np.inf).max(axis=1)
        ia, ib = np.nonzero(n >= min_common)
        # A block pair owns the pairs across its two blocks, or within its block.
        keep = (syms[ia] < syms[ib]) & ((blk[ia] != blk[ib]) if lo != hi else True)
        ia, ib = ia[keep], ib[keep]
        c = corr[ia, ib]
        c = np.where(const[ia, ib] | const[ib, ia] | ~np.isfinite(c), np.nan, np.clip(c, -1.0, 1.0))
        return pd.DataFrame({"symbol_a": syms[ia], "symbol_b": syms[ib], "n": n[ia, ib].astype(np.int64),
                             "corr": c})

    return compute


PAIR_SCHEMA = T.StructType([
    T.StructField("symbol_a", T.StringType()), T.StructField("symbol_b", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("corr", T.DoubleType()),
])


def pairwise_correlations(returns: DataFrame, symbols_per_block: int = 500, min_common: int = 60) -> DataFrame:
    """Pearson correlation of every symbol pair over their common dates.

    Blocked like a distributed matrix product: symbols are hashed into B blocks of
    about ``symbols_per_block``; each return row is sent to the B block pairs its
    block takes part in, and every block pair computes its correlations with
    masked matrix products in NumPy. A task therefore holds two blocks of return
    series (bounded by block size x trading days), never a whole group of pairs,
    and the shuffle grows as B x returns. Only the symbol count, one number,
    reaches the driver to size B.
    """
    returns = _materialized(returns)
    n_sym = returns.select("symbol").distinct().count()
    blocks = max(1, math.ceil(n_sym / symbols_per_block))
    r = returns.select("symbol", F.date_format("date", "yyyy-MM-dd").alias("date"), "ret").withColumn(
        "blk", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    )
    fan = r.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    fan = fan.select(
        "symbol", "date", "ret", "blk",
        F.least("blk", "other").alias("lo"), F.greatest("blk", "other").alias("hi"),
    )
    return fan.groupBy("lo", "hi").applyInPandas(_pair_stats(min_common), PAIR_SCHEMA)


def beta_to_index(stock_returns: DataFrame, index_returns: DataFrame, min_common: int = 60) -> DataFrame:
    """Beta (covariance / index variance, same divisor) and correlation per stock.

    The index series is one symbol's returns over a bounded date range, so it is
    broadcast.
    """
    idx = F.broadcast(index_returns.select("date", F.col("ret").alias("iret")))
    j = stock_returns.join(idx, "date", "inner")
    agg = j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("ret", "iret").alias("cov"),
        F.var_pop("iret").alias("var_i"),
        F.corr("ret", "iret").alias("corr"),
    )
    ok = F.col("var_i") > 0
    return agg.where(F.col("n") >= min_common).select(
        "symbol", "n", F.when(ok, F.col("cov") / F.col("var_i")).alias("beta"), F.when(ok, F.col("corr")).alias("corr")
    )


def cross_sectional_regression(stock_basics: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per date, OLS of change_pct on ln(floatmv) and turnover.

    Solved from per-date central moments (Spark's numerically stable variance
    and covariance aggregates), a 2x2 system per date.
    """
    d = stock_basics.where((F.col("floatmv") > 0) & (F.col("turnover") > 0)).select(
        "date", F.log("floatmv").alias("x1"), F.col("turnover").alias("x2"), F.col("change_pct").alias("y")
    )
    a = d.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.var_pop("x1").alias("v1"), F.var_pop("x2").alias("v2"), F.var_pop("y").alias("vy"),
        F.covar_pop("x1", "x2").alias("c12"), F.covar_pop("x1", "y").alias("c1y"), F.covar_pop("x2", "y").alias("c2y"),
    )
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    full_rank = (F.col("v1") > 0) & (F.col("v2") > 0) & (det > F.lit(1e-12) * F.col("v1") * F.col("v2"))
    b1 = (F.col("v2") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det
    b2 = (F.col("v1") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det
    a = a.where((F.col("n") >= min_rows) & full_rank).select("date", "n", "m1", "m2", "my", "vy", "c1y", "c2y",
                                                             b1.alias("b_size"), b2.alias("b_turnover"))
    intercept = F.col("my") - F.col("b_size") * F.col("m1") - F.col("b_turnover") * F.col("m2")
    explained = F.col("b_size") * F.col("c1y") + F.col("b_turnover") * F.col("c2y")
    r2 = F.when(F.col("vy") > 0, 1 - (F.col("vy") - explained) / F.col("vy"))
    return a.select("date", "n", intercept.alias("intercept"), "b_size", "b_turnover", r2.alias("r2"))


def return_clusters(returns: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cluster symbols by their daily return series with k-means (Spark ML).

    Each symbol becomes one vector indexed by calendar day over the span of
    ``returns`` (0 where it has no return); vectors are assembled per symbol on
    the executors and k-means runs distributed until it converges: a fit that
    reaches ``max_iter`` is repeated with twice the limit. Only the span and the
    symbol count, one summary row, reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    returns = _materialized(returns)
    span = returns.agg(F.min("date").alias("lo"), F.max("date").alias("hi"),
                       F.count_distinct("symbol").alias("n")).first()
    if span is None or span["lo"] is None:
        return returns.sparkSession.createDataFrame([], "symbol string, cluster int, days bigint, mean_ret double")
    n_days = (span["hi"] - span["lo"]).days + 1
    n_sym = span["n"]
    r = returns.withColumn("i", F.datediff("date", F.lit(span["lo"])))
    per = r.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "ret"))).alias("m"),
        F.count(F.lit(1)).alias("days"),
        F.avg("ret").alias("mean_ret"),
    )
    vec = F.transform(F.sequence(F.lit(0), F.lit(n_days - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    feats = per.select("symbol", "days", "mean_ret", array_to_vector(vec).alias("features"))
    limit = max(1, max_iter)
    kmeans = KMeans(k=max(1, min(k, n_sym)), seed=seed, featuresCol="features", predictionCol="cluster")
    while (model := kmeans.setMaxIter(limit).fit(feats)).summary.numIter >= limit:
        limit *= 2
    return model.transform(feats).select("symbol", F.col("cluster").cast("int").alias("cluster"), "days", "mean_ret")


def trailing_dividend_yield(stock_first_bars: DataFrame, aligned: DataFrame) -> DataFrame:
    """Cash dividend per share over the year up to each stock's last bar, over its close."""
    last = stock_first_bars.groupBy("symbol").agg(F.max_by(F.struct("date", "close"), "date").alias("l")).select(
        "symbol", F.col("l.date").alias("last_date"), F.col("l.close").alias("close")
    )
    cash = aligned.where(F.col("category") == 1).select("symbol", "bar_date", (F.col("c1") / 10).alias("cps"))
    j = last.join(cash, "symbol", "left")
    in_year = (F.col("bar_date") > F.date_sub("last_date", 365)) & (F.col("bar_date") <= F.col("last_date"))
    agg = j.groupBy("symbol", "last_date", "close").agg(
        F.coalesce(F.sum(F.when(in_year, F.col("cps"))), F.lit(0.0)).alias("cash_per_share")
    )
    return agg.select("symbol", "last_date", "close", "cash_per_share",
                      safe_div(F.col("cash_per_share"), F.col("close")).alias("dividend_yield"))


def _copies(df: DataFrame) -> list:
    return ["copies"] if "copies" in df.columns else []


def closed_day_bars(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Bars dated on a weekend or a holiday (the holiday list is small; broadcast).

    A ``copies`` column, when present, is carried through for expansion later.
    """
    hol = F.broadcast(holidays.select("date").distinct().withColumn("is_holiday", F.lit(True)))
    j = bars.select("symbol", "date", *_copies(bars)).join(hol, "date", "left")
    return j.select(
        "symbol", "date", is_weekend(F.col("date")).alias("is_weekend"),
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"), *_copies(bars),
    ).where(F.col("is_weekend") | F.col("is_holiday"))


def trading_day_numbers(calendar: DataFrame) -> DataFrame:
    """(date, is_trading_day, ord): ord counts the trading days up to each date.

    Days are numbered within their year by a window partitioned by year, and each
    year is offset by the trading days of the years before it, taken from a
    summary of at most one row per year; no window spans the whole calendar.
    """
    year = F.year("date")
    per_year = calendar.groupBy(year.alias("y")).agg(F.sum(F.col("is_trading_day").cast("int")).alias("n"))
    offsets, total = {}, 0
    for row in sorted(per_year.collect()):
        offsets[row["y"]] = total
        total += row["n"]
    if not offsets:
        return calendar.select("date", "is_trading_day", F.lit(0).cast("bigint").alias("ord"))
    offset_map = F.create_map(*[x for y, o in offsets.items() for x in (F.lit(y), F.lit(o))])
    within = F.sum(F.col("is_trading_day").cast("int")).over(
        Window.partitionBy(year).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return calendar.select("date", "is_trading_day", (offset_map[year] + within).cast("bigint").alias("ord"))


def suspension_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Maximal runs of trading days without a bar, between a symbol's first and last bar.

    ``calendar`` holds every date of the bar history with is_trading_day. Trading
    days are numbered once (see ``trading_day_numbers``); each symbol's boundary
    bars (trading-day bars plus its first and last bar) are then compared with
    the next one, and the trading days strictly between them form a run. The
    numbered calendar is a few thousand rows and is broadcast.
    """
    cal = F.broadcast(trading_day_numbers(calendar))
    days = bars.select("symbol", "date").distinct().join(cal, "date", "inner")
    whole = Window.partitionBy("symbol")
    days = days.withColumn("first", F.min("date").over(whole)).withColumn("last", F.max("date").over(whole))
    bounds = days.where(F.col("is_trading_day") | (F.col("date") == F.col("first")) | (F.col("date") == F.col("last")))
    nxt = Window.partitionBy("symbol").orderBy("date")
    pairs = bounds.select(
        "symbol", "ord",
        F.lead("ord").over(nxt).alias("next_ord"),
        F.lead("is_trading_day").over(nxt).alias("next_trading"),
    ).where(F.col("next_ord").isNotNull())
    count = F.col("next_ord") - F.col("next_trading").cast("int") - F.col("ord")
    runs = pairs.select("symbol", (F.col("ord") + 1).alias("s"), (F.col("ord") + count).alias("e"),
                        count.alias("trading_days")).where(F.col("trading_days") > 0)
    tdays = cal.where("is_trading_day").select("ord", "date")
    return (
        runs.join(tdays.withColumnRenamed("ord", "s").withColumnRenamed("date", "gap_start"), "s")
        .join(tdays.withColumnRenamed("ord", "e").withColumnRenamed("date", "gap_end"), "e")
        .select("symbol", "gap_start", "gap_end", F.col("trading_days").cast("bigint").alias("trading_days"))
    )


QUALITY_RULES = ("high_too_low", "low_too_high", "negative_amount", "nonpositive_price")


def bar_quality(bars: DataFrame) -> DataFrame:
    """Bars breaking an invariant, with the names of the broken rules in order."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    checks = {
        "high_too_low": h < F.greatest(o, c, lo),
        "low_too_high": lo > F.least(o, c),
        "negative_amount": F.col("amount") < 0,
        "nonpositive_price": (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUALITY_RULES]), lambda x: x.isNotNull())
    return bars.select(*[F.col(x) for x in ("symbol", "open", "high", "low", "close", "amount", "volume", "date")],
                       reasons.alias("reasons"), *_copies(bars)).where(F.size("reasons") > 0)


def duplicate_bars(distinct_rows: DataFrame) -> DataFrame:
    """(symbol, date) stored more than once, and whether the copies agree.

    Takes distinct bar rows with their ``copies`` (see ``bars.distinct_bars``),
    so repeats were already combined map-side.
    """
    return distinct_rows.groupBy("symbol", "date").agg(
        F.sum("copies").alias("records"), (F.count(F.lit(1)) == 1).alias("identical")
    ).where(F.col("records") > 1)


# Daily price limits as a fraction of the previous close: main boards 10 %,
# ChiNext (sz300, sz301, sz302) 20 % from 2020-08-24 (10 % before), STAR
# (sh688, sh689) 20 %, Beijing (bj) 30 %. Special-treatment names are not
# distinguished here.
LIMIT_MAIN = 0.10
LIMIT_GROWTH = 0.20
LIMIT_BEIJING = 0.30
CHINEXT_20_PCT_FROM = "2020-08-24"


def limit_fraction(symbol, date) -> F.Column:
    """The price limit of a stock on a date, as a fraction of its previous close."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    d = F.col(date) if isinstance(date, str) else date
    chinext = F.substring(s, 1, 5).isin("sz300", "sz301", "sz302")
    star = F.substring(s, 1, 5).isin("sh688", "sh689")
    return (
        F.when(F.substring(s, 1, 2) == "bj", LIMIT_BEIJING)
        .when(star, LIMIT_GROWTH)
        .when(chinext & (d >= F.lit(CHINEXT_20_PCT_FROM).cast("date")), LIMIT_GROWTH)
        .otherwise(LIMIT_MAIN)
    )


def limit_moves(stock_metrics: DataFrame) -> DataFrame:
    """Stock bars that closed at their board's daily price limit.

    limit_up and limit_down are the previous close (adjusted for actions, in whole
    cents) times 1 plus or minus the board's limit, rounded half up to cents; a bar
    whose close equals one of them hit that limit. Bars without a positive previous
    close have no limit. The narrower limit of stocks under special treatment is not
    applied: their names are known for today only.
    """
    def cents(price: str) -> F.Column:
        return F.round(F.col(price) * 100, 0).cast("bigint")

    percent = F.round(limit_fraction("symbol", "date") * 100, 0).cast("bigint")
    df = stock_metrics.where(F.col("preclose") > 0).withColumns({
        "up": F.floor((cents("preclose") * (100 + percent) + 50) / 100),
        "down": F.floor((cents("preclose") * (100 - percent) + 50) / 100),
    })
    hit = F.when(cents("close") == F.col("up"), "up").when(cents("close") == F.col("down"), "down")
    return df.select(
        "symbol", "date", "preclose", "close", (F.col("up") / 100).alias("limit_up"),
        (F.col("down") / 100).alias("limit_down"), hit.alias("hit"),
    ).where(F.col("hit").isNotNull())
