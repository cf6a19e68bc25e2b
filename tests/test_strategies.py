"""Strategies, forecasts and tick flow against plain loops over the same rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from helpers import assert_multiset_match
from marketbars.operators import order_flow, strategies
from marketbars.operators.bars import of_class
from marketbars.plans import queries as q
from marketbars.plans.landed import Derived, Landed

FIRST = dt.date(2023, 1, 2)


@pytest.fixture(scope="module", params=["made up", "sf0.01"])
def metrics(request, spark, data_dir):
    """(metrics frame, {symbol: its rows in date order})"""
    if request.param == "sf0.01":
        frame = Derived(Landed(spark, str(data_dir / "sf0.01"))).metrics
    else:
        frame = spark.createDataFrame(made_up_bars(), "symbol string, date date, open double, close double, hfq_factor double, floatmv double, cash double")
    frame = frame.select("symbol", "date", "open", "close", "hfq_factor", "floatmv", "cash").checkpoint()
    by_symbol = defaultdict(list)
    for row in frame.orderBy("symbol", "date").collect():
        by_symbol[row["symbol"]].append(row.asDict() | {"P": row["close"] * row["hfq_factor"]})
    return frame, by_symbol


def made_up_bars():
    """Invented stocks: with gaps, delisted, listed late, flat, and one with dividends close together."""
    rng = random.Random(11)
    rows = []
    for number in range(14):
        price = rng.uniform(5, 200)
        for day in range(420):
            date = FIRST + dt.timedelta(days=day)
            gone = number == 1 and day > 250 or number == 2 and day < 200 or number == 3 and 100 < day < 190
            if date.weekday() > 4 or gone or rng.random() < 0.02:
                continue
            price *= 1 if number == 4 else math.exp(rng.gauss(0, 0.03))
            cash = 1.0 if number == 5 and day % 9 == 0 or rng.random() < 0.01 else 0.0
            rows.append((f"sh6000{number:02d}", date, price * rng.uniform(0.98, 1.02), 0.0 if number == 6 and day == 50 else price, 1 + day / 1000, price * 1e6, cash))
    return rows


def stocks(metrics):
    frame, by_symbol = metrics
    own = {row["symbol"] for row in of_class(frame.select("symbol").distinct(), "stock").collect()}
    return of_class(frame, "stock"), {symbol: rows for symbol, rows in by_symbol.items() if symbol in own}


def returns(by_symbol):
    return {
        symbol: [(b["date"], b["P"] / a["P"] - 1 if a["P"] else None) for a, b in zip(rows, rows[1:])]
        for symbol, rows in by_symbol.items()
    }


def found(frame):
    return [row.asDict() for row in frame.collect()]


def test_volatility_forecasts(metrics):
    frame, by_symbol = metrics
    cases = []
    for symbol, rows in returns(by_symbol).items():
        known = [(date, (100 * ret) ** 2) for date, ret in rows if ret is not None]
        v = [value for _, value in known]
        cases += [
            (symbol, known[i + 1][0], [1.0, v[i], np.mean(v[i - 4 : i + 1]), np.mean(v[i - 21 : i + 1])], v[i + 1])
            for i in range(21, len(v) - 1)
        ]
    wanted = []
    for month in sorted({date.replace(day=1) for _, date, _, _ in cases}):
        past = [(x, y) for _, date, x, y in cases if date < month]
        if len(past) < 100:
            continue
        weights, _, rank, _ = np.linalg.lstsq(*map(np.array, zip(*past)), rcond=None)
        if rank == 4:
            wanted += [{"symbol": s, "date": d, "forecast": float(np.dot(weights, x)), "actual": y} for s, d, x, y in cases if d.replace(day=1) == month]
    assert wanted
    out = strategies.volatility_forecasts(q.analytics.daily_returns(frame))
    assert_multiset_match(found(out), wanted, ["symbol", "date", "forecast", "actual"], rel=1e-6)


def month_before(month, months):
    at = month.year * 12 + month.month - 1 - months
    return dt.date(at // 12, at % 12 + 1, 1)


def test_momentum_portfolios(metrics):
    frame, by_symbol = stocks(metrics)
    price = {(s, row["date"].replace(day=1)): row["P"] for s, rows in by_symbol.items() for row in rows}
    months = sorted({month for _, month in price})
    wanted, level = [], defaultdict(lambda: 1.0)
    for month in months[:-1]:
        ranked = sorted(
            (price[s, month] / price[s, month_before(month, 6)], s) for s in by_symbol
            if price.get((s, month), 0) > 0 and price.get((s, month_before(month, 6)), 0) > 0
        )
        after, groups = month_before(month, -1), defaultdict(list)
        for place, (_, s) in enumerate(ranked):
            groups[5 * place // len(ranked) + 1].append(price[s, after] / price[s, month] - 1 if (s, after) in price else 0.0)
        for group, rets in groups.items():
            level[group] *= 1 + np.mean(rets)
            wanted.append({"month": after, "portfolio": group, "stocks": len(rets), "ret": float(np.mean(rets)), "level": level[group]})
    out = strategies.momentum_portfolios(frame)
    assert wanted
    assert_multiset_match(found(out), wanted, out.columns, rel=1e-9)


def test_dividend_event_study(metrics):
    frame, by_symbol = stocks(metrics)
    rets = {s: dict(rows) for s, rows in returns(by_symbol).items()}
    by_date = defaultdict(list)
    for rows in rets.values():
        for date, ret in rows.items():
            if ret is not None:
                by_date[date].append(ret)
    near = defaultdict(list)
    for s, rows in by_symbol.items():
        for at, row in enumerate(rows):
            for offset in range(-10, 11) if row["cash"] > 0 else ():
                date = rows[at + offset]["date"] if 0 <= at + offset < len(rows) else None
                if rets[s].get(date) is not None:
                    near[offset].append(rets[s][date] - np.mean(by_date[date]))
    wanted, total = [], 0.0
    for offset in sorted(near):
        total += np.mean(near[offset])
        wanted.append({"offset": offset, "events": len(near[offset]), "mean_abnormal": float(np.mean(near[offset])), "cumulative": float(total)})
    out = strategies.dividend_event_study(frame)
    assert wanted
    assert_multiset_match(found(out), wanted, out.columns, rel=1e-8)


def test_index_constituent_returns(spark, metrics):
    frame, by_symbol = metrics
    symbols = sorted(by_symbol)
    pairs = [(s, f"b{at % 3}") for at, s in enumerate(symbols)] + [(symbols[0], "b1"), (symbols[0], "b1"), ("sh699999", "b2")]
    dates = sorted({row["date"] for rows in by_symbol.values() for row in rows})
    levels = {("b0", date): 1000.0 + at % 7 for at, date in enumerate(dates)} | {("b1", dates[0]): 0.0, ("b1", dates[1]): 5.0}
    sums = defaultdict(list)
    for s, rows in by_symbol.items():
        for (date, ret), before in zip(returns({s: rows})[s], rows):
            for block in {block for own, block in pairs if own == s} if ret is not None else ():
                sums[block, date].append((ret, before["floatmv"]))
    wanted = []
    for (block, date), values in sums.items():
        ret, weight = map(np.array, zip(*values))
        own = sorted(day for name, day in levels if name == block)
        before = levels[block, own[own.index(date) - 1]] if date in own and own.index(date) else 0
        wanted.append({
            "block_code": block, "date": date, "members": len(values), "equal_return": float(ret.mean()),
            "float_return": float(ret @ weight / weight.sum()) if weight.sum() else None,
            "index_return": levels[block, date] / before - 1 if before else None,
        })
    members = spark.createDataFrame(pairs, "stock_symbol string, block_code string")
    index = spark.createDataFrame([(*key, level) for key, level in levels.items()], "block_code string, date date, level double")
    out = strategies.index_constituent_returns(frame, members, index)
    assert_multiset_match(found(out), wanted, out.columns, rel=1e-8)


def test_trend_following_trades(metrics):
    frame, by_symbol = stocks(metrics)
    wanted = []
    for symbol, rows in by_symbol.items():
        close = [row["P"] for row in rows]
        up = [i >= 59 and np.mean(close[i - 19 : i + 1]) > np.mean(close[i - 59 : i + 1]) * 1.000001 for i in range(len(rows))]
        held = [False, *up][: len(rows)]
        at = 0
        while at < len(rows):
            end = at
            while end < len(rows) and held[end]:
                end += 1
            if end > at:
                paid, sold = rows[at]["open"] * rows[at]["hfq_factor"], rows[end] if end < len(rows) else None
                got = sold["open"] * sold["hfq_factor"] if sold else close[-1]
                wanted.append({"symbol": symbol, "buy_date": rows[at]["date"], "sell_date": sold and sold["date"], "bars": end - at,
                               "ret": got / paid - 1 if paid > 0 else None})
            at = end + 1
    out = strategies.trend_following_trades(frame)
    assert wanted
    assert_multiset_match(found(out), wanted, out.columns, rel=1e-9)


def test_similar_price_patterns(metrics):
    frame, by_symbol = metrics
    pattern = [row["P"] for row in max(by_symbol.values(), key=len)[-20:]]
    best = []
    for symbol, rows in by_symbol.items():
        close = np.array([row["P"] for row in rows])
        own = [
            (round(float(np.corrcoef(close[i : i + 20], pattern)[0, 1]), 9), rows[i + 19]["date"], i)
            for i in range(len(rows) - 39) if np.ptp(close[i : i + 20])
        ]
        if own:
            likeness, end, i = max(own)
            after = close[i + 39] / close[i + 19] - 1 if close[i + 19] else None
            best.append((-likeness, symbol, rows[i]["date"], end, after))
    wanted = [
        {"rank": rank, "symbol": s, "start_date": start, "end_date": end, "likeness": -likeness, "next_ret": after}
        for rank, (likeness, s, start, end, after) in enumerate(sorted(best, key=lambda row: row[:2])[:50], 1)
    ]
    out = strategies.similar_price_patterns(frame, pattern)
    assert wanted
    assert_multiset_match(found(out), wanted, out.columns, rel=1e-8)
    assert strategies.similar_price_patterns(frame, []).isEmpty() and strategies.similar_price_patterns(frame, [2.0] * 20).isEmpty()


def test_price_of_the_last_minutes_decides_the_side(spark):
    """Made-up ticks: a price held over minutes keeps its side; a new day starts unsigned."""
    ticks = [("a", "09:30:01", 1, 10.0), ("a", "09:31:00", 2, 10.0), ("a", "09:31:30", 3, 11.0), ("a", "09:32:00", 4, 11.0),
             ("a", "09:40:00", 5, 11.0), ("a", "09:41:00", 6, 10.5), ("a", "09:41:00", 7, 10.5), ("a", "09:42:59", 8, 10.5)]
    rows = [(s, dt.datetime.fromisoformat(f"2024-12-02 {time}"), seq, price, 10**seq) for s, time, seq, price in ticks]
    rows += [("a", dt.datetime(2024, 12, 3, 9, 30), 9, 12.0, 5), ("a", dt.datetime(2024, 12, 3, 9, 31), 10, None, 5)]
    frame = spark.createDataFrame(rows[::-1] + rows[2:5], "symbol string, ts timestamp_ntz, seq long, price double, volume long")
    out = {r["datetime"].strftime("%d %H:%M"): tuple(r)[2:] for r in order_flow.order_flow_imbalance(frame).collect()}
    assert out == {
        "02 09:31": (0, 0, 10, None), "02 09:32": (1000, 0, 100, 1.0), "02 09:33": (10**4, 0, 0, 1.0), "02 09:41": (10**5, 0, 0, 1.0),
        "02 09:42": (0, 11 * 10**6, 0, -1.0), "02 09:43": (0, 10**8, 0, -1.0), "03 09:31": (0, 0, 5, None),
    }


def test_minute_vwap_bands(spark, sf001):
    bars = q.ticks_to_minute_bars(spark, sf001)
    start = dt.datetime(2024, 12, 2, 9, 30)
    # Made-up bars: a high price with tiny moves, and minutes without volume.
    rows = [("x", 0.0, 0.0, 0.0, 1.0, v * p, v, start + dt.timedelta(minutes=at))
            for at, (v, p) in enumerate([(0, 0.0), (100, 98765.4), (300, 98767.4), (0, 0.0), (200, 98764.4), (50, 98767.9)])]
    bars = bars.unionByName(spark.createDataFrame(rows, bars.schema))
    wanted, days = [], defaultdict(list)
    for row in bars.orderBy("symbol", "datetime").collect():
        day = days[row["symbol"], row["datetime"].date()]
        if row["volume"] > 0:
            day.append((row["volume"], row["amount"]))
        out = {"symbol": row["symbol"], "datetime": row["datetime"], "close": row["close"], **dict.fromkeys(("vwap", "deviation", "lower", "upper"))}
        if day:
            volume, amount = np.array(day, np.longdouble).T
            vwap = amount.sum() / volume.sum()
            deviation = np.sqrt((volume * (amount / volume - vwap) ** 2).sum() / volume.sum())
            deviation = 0 if deviation < vwap / 100000 else deviation
            out |= {name: float(value) for name, value in (("vwap", vwap), ("deviation", deviation), ("lower", vwap - deviation), ("upper", vwap + deviation))}
        wanted.append(out)
    out = order_flow.minute_vwap_bands(bars)
    assert_multiset_match(found(out), wanted, out.columns, rel=1e-7)


def test_one_symbols_basics_and_ordered_holidays(spark, sf001):
    basics = sorted(tuple(row) for row in q.compute_basic_daily(spark, sf001).where("symbol = 'sz302132'").collect())
    assert basics and [tuple(row) for row in q.symbol_basics_history(spark, sf001).collect()] == basics
    assert q.symbol_basics_history(spark, sf001, symbol="SZ302132").isEmpty()
    days = [row["date"] for row in q.load_holidays(spark, sf001).collect()]
    assert [row["date"] for row in q.ordered_holidays(spark, sf001).collect()] == sorted(days)
