"""Research, calendar and report queries against pandas versions of their rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

import brute_force as bf
from helpers import assert_multiset_match, assert_rows_match, day_file_pairs, landed_rows
from marketbars.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def ctx(request, data_dir):
    root = str(data_dir / request.param)
    day = bf.day_bars(day_file_pairs(root))
    snaps = bf.snapshot_bars(landed_rows(root, "snapshot_codes"), landed_rows(root, "snapshot_quotes"))
    stored, appended = bf.stored_bars(day, snaps)
    acts = bf.actions(landed_rows(root, "action_records"))
    metrics = pd.DataFrame(list(bf.basics_and_factors(stored, acts).values()))
    metrics = metrics.sort_values(["symbol", "date"]).reset_index(drop=True)
    metrics["cls"] = metrics["symbol"].map(bf.classify)
    metrics["P"] = metrics["close"] * metrics["hfq_factor"]
    hol = holidays(root)
    return dict(root=root, day=day, stored=stored, acts=acts, m=metrics, holidays=hol)


def holidays(root):
    out = []
    for r in landed_rows(root, "holiday_lines"):
        line = r["line"].strip()
        if not line.startswith("Y") or "=" not in line:
            continue
        items = [x.strip() for x in line.split("=", 1)[1].split(",")]
        items = [x for x in items if x]
        if not items:
            continue
        year = items[0]
        for it in items[1:]:
            if len(it) == 4 and it.isdigit() and year.isdigit() and len(year) == 4:
                try:
                    out.append(dt.date(int(year), int(it[:2]), int(it[2:])))
                except ValueError:
                    pass
    return out


def rows(df):
    return [r.asDict() for r in df.collect()]


def returns_of(m):
    r = m.copy()
    r["ret"] = r.groupby("symbol")["P"].transform(lambda p: p / p.shift(1) - 1)
    return r.dropna(subset=["ret"])


def test_daily_returns(spark, ctx):
    want = returns_of(ctx["m"])[["symbol", "date", "ret"]].to_dict("records")
    assert_rows_match(rows(q.daily_returns(spark, ctx["root"])), want, ("symbol", "date"), ("ret",), rel=1e-9)


def test_moving_averages_and_volatility(spark, ctx):
    m = ctx["m"].copy()
    m["Q"] = m["close"] * m["hfq_factor"] / m["latest_hfq"]
    for k in (5, 10, 20, 60):
        m[f"ma{k}"] = m.groupby("symbol")["Q"].transform(lambda s: s.rolling(k).mean())
    want = [{k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in r.items()}
            for r in m[["symbol", "date", "ma5", "ma10", "ma20", "ma60"]].to_dict("records")]
    assert_rows_match(rows(q.moving_averages(spark, ctx["root"])), want, ("symbol", "date"),
                      ("ma5", "ma10", "ma20", "ma60"), rel=1e-9)
    r = returns_of(ctx["m"])
    r["vol20"] = r.groupby("symbol")["ret"].transform(lambda s: s.rolling(20).std(ddof=1))
    want = [{k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in x.items()}
            for x in r[["symbol", "date", "vol20"]].to_dict("records")]
    assert_rows_match(rows(q.rolling_volatility(spark, ctx["root"])), want, ("symbol", "date"), ("vol20",), rel=1e-6)


def test_drawdown_and_period_returns(spark, ctx):
    want_dd, want_pr = [], []
    for sym, g in ctx["m"].groupby("symbol"):
        p = g["P"].to_numpy()
        d = g["date"].tolist()
        peak = np.maximum.accumulate(p)
        dd = 1 - p / peak
        t = int(np.argmax(dd == dd.max()))
        pk = next(i for i in range(t + 1) if p[i] == peak[t])
        want_dd.append(dict(symbol=sym, max_drawdown=float(dd.max()), peak_date=d[pk], trough_date=d[t]))
        row = dict(symbol=sym, last_date=d[-1])
        for k in (5, 20, 60, 250):
            row[f"ret{k}"] = p[-1] / p[-1 - k] - 1 if len(p) > k else None
        prev = [i for i in range(len(d)) if d[i].year < d[-1].year]
        row["ret_ytd"] = p[-1] / p[prev[-1]] - 1 if prev else None
        want_pr.append(row)
    assert_rows_match(rows(q.max_drawdown(spark, ctx["root"])), want_dd, ("symbol",),
                      ("max_drawdown", "peak_date", "trough_date"), rel=1e-12)
    assert_rows_match(rows(q.period_returns(spark, ctx["root"])), want_pr, ("symbol",),
                      ("last_date", "ret5", "ret20", "ret60", "ret250", "ret_ytd"), rel=1e-9)


def test_weekly_and_monthly_bars(spark, ctx):
    m = ctx["m"].copy()
    m["week_start"] = m["date"].map(lambda d: d - dt.timedelta(days=d.weekday()))
    want = []
    for (sym, wk), g in m.groupby(["symbol", "week_start"]):
        f = g["hfq_factor"]
        want.append(dict(symbol=sym, week_start=wk, open=(g["open"] * f).iloc[0] if "open" in g else None,
                         high=(g["high"] * f).max(), low=(g["low"] * f).min(), close=(g["close"] * f).iloc[-1],
                         volume=int(g["volume"].sum()), amount=g["amount"].sum(), bars=len(g)))
    got = rows(q.weekly_hfq_bars(spark, ctx["root"]))
    assert_rows_match(got, want, ("symbol", "week_start"), ("high", "low", "close", "volume", "amount", "bars"),
                      rel=1e-9)
    first = {}
    for b in sorted(ctx["stored"], key=lambda r: r["load_order"]):
        first.setdefault((b["symbol"], b["date"]), b)
    fb = pd.DataFrame(list(first.values())).sort_values(["symbol", "date"])
    fb["month"] = fb["date"].map(lambda d: d.replace(day=1))
    want = [dict(symbol=s, month=mo, open=g["open"].iloc[0], high=g["high"].max(), low=g["low"].min(),
                 close=g["close"].iloc[-1], volume=int(g["volume"].sum()), amount=g["amount"].sum(), bars=len(g))
            for (s, mo), g in fb.groupby(["symbol", "month"])]
    assert_rows_match(rows(q.monthly_bars(spark, ctx["root"])), want, ("symbol", "month"),
                      ("open", "high", "low", "close", "volume", "amount", "bars"), rel=1e-9)


def test_turnover_reports(spark, ctx):
    st = ctx["m"][ctx["m"]["cls"] == "stock"]
    top = []
    for d, g in st.groupby("date"):
        g = g.sort_values(["turnover", "symbol"], ascending=[False, True]).head(10)
        top += [dict(date=d, rank=i + 1, symbol=s, turnover=t)
                for i, (s, t) in enumerate(zip(g["symbol"], g["turnover"]))]
    assert_rows_match(rows(q.top_turnover_daily(spark, ctx["root"])), top, ("date", "rank"), ("symbol", "turnover"))
    anomalies = []
    for sym, g in st.groupby("symbol"):
        t = g["turnover"].to_numpy()
        for i in range(20, len(t)):
            w = t[i - 20:i]
            s = w.std(ddof=1)
            if s > 0 and (t[i] - w.mean()) / s >= 3:
                anomalies.append(dict(symbol=sym, date=g["date"].iloc[i], turnover=t[i], z=(t[i] - w.mean()) / s))
    got = rows(q.turnover_anomalies(spark, ctx["root"]))
    assert_rows_match(got, anomalies, ("symbol", "date"), ("turnover", "z"), rel=1e-6)
    breadth = [dict(date=d, advancers=int((g["change_pct"] > 0).sum()), decliners=int((g["change_pct"] < 0).sum()),
                    unchanged=int((g["change_pct"] == 0).sum()), total_amount=g["amount"].sum())
               for d, g in st.groupby("date")]
    assert_rows_match(rows(q.market_breadth(spark, ctx["root"])), breadth, ("date",),
                      ("advancers", "decliners", "unchanged", "total_amount"), rel=1e-9)
    for r in rows(q.approx_turnover_quantiles(spark, ctx["root"])):
        vals = np.sort(st[st["date"] == r["date"]]["turnover"].to_numpy())
        n = len(vals)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= tol for k in ranks), (r, col)


def test_correlations_and_beta(spark, ctx):
    r = returns_of(ctx["m"])
    r = r[(r["date"] >= dt.date(2024, 1, 1)) & (r["date"] <= dt.date(2024, 12, 31))]
    wide = r.pivot(index="date", columns="symbol", values="ret")
    want = []
    syms = sorted(wide.columns)
    for i, a in enumerate(syms):
        for b in syms[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) >= 60:
                x, y = both[a].to_numpy(), both[b].to_numpy()
                c = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
                want.append(dict(symbol_a=a, symbol_b=b, n=len(both), corr=c))
    got = rows(q.return_correlations(spark, ctx["root"]))
    assert_rows_match(got, want, ("symbol_a", "symbol_b"), ("n", "corr"), rel=1e-9)
    first = {}
    for b in sorted(ctx["stored"], key=lambda x: x["load_order"]):
        if b["symbol"] == "sh000000":
            first.setdefault(b["date"], b["close"])
    idx = pd.Series(first).sort_index()
    iret = (idx / idx.shift(1) - 1).dropna()
    iret = iret[[dt.date(2024, 1, 1) <= d <= dt.date(2024, 12, 31) for d in iret.index]]
    want = []
    for sym, g in r[r["cls"] == "stock"].groupby("symbol"):
        j = g.set_index("date")["ret"].to_frame().join(iret.rename("i"), how="inner")
        if len(j) >= 60:
            x, y = j["i"].to_numpy(), j["ret"].to_numpy()
            var = x.var()
            beta = None if var == 0 else float(((x - x.mean()) * (y - y.mean())).mean() / var)
            corr = None if var == 0 else float(np.corrcoef(x, y)[0, 1])
            want.append(dict(symbol=sym, n=len(j), beta=beta, corr=corr))
    assert_rows_match(rows(q.beta_to_index(spark, ctx["root"])), want, ("symbol",), ("n", "beta", "corr"), rel=1e-9)


def test_cross_sectional_regression(spark, ctx):
    st = ctx["m"][(ctx["m"]["cls"] == "stock") & (ctx["m"]["floatmv"] > 0) & (ctx["m"]["turnover"] > 0)]
    want = []
    for d, g in st.groupby("date"):
        if len(g) < 10:
            continue
        x = np.column_stack([np.ones(len(g)), np.log(g["floatmv"]), g["turnover"]])
        y = g["change_pct"].to_numpy()
        if np.linalg.matrix_rank(x) < 3:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        tss = ((y - y.mean()) ** 2).sum()
        rss = ((y - x @ beta) ** 2).sum()
        want.append(dict(date=d, n=len(g), intercept=beta[0], b_size=beta[1], b_turnover=beta[2],
                         r2=None if tss == 0 else 1 - rss / tss))
    got = rows(q.cross_sectional_regression(spark, ctx["root"]))
    assert_rows_match(got, want, ("date",), ("n", "intercept", "b_size", "b_turnover", "r2"), rel=1e-6)


def test_factor_reports(spark, ctx):
    m = ctx["m"]
    latest = m.groupby("symbol").tail(1)
    want = [dict(symbol=s, latest_date=d, latest_hfq=h) for s, d, h in
            zip(latest["symbol"], latest["date"], latest["hfq_factor"])]
    assert_rows_match(rows(q.latest_factors(spark, ctx["root"])), want, ("symbol",), ("latest_date", "latest_hfq"))
    gaps = m[(m["landed"] > 0) & (m.groupby("symbol").cumcount() > 0)]
    want = [dict(symbol=r.symbol, date=r.date, prev_close=r.prev_close, preclose=r.preclose,
                 ratio=None if r.preclose == 0 else r.prev_close / r.preclose, hfq_factor=r.hfq_factor)
            for r in gaps.itertuples()]
    assert_rows_match(rows(q.ex_rights_gaps(spark, ctx["root"])), want, ("symbol", "date"),
                      ("prev_close", "preclose", "ratio", "hfq_factor"), rel=1e-12)


def test_calendar_queries(spark, ctx):
    dates = [b["date"] for b in ctx["stored"]]
    hol = set(ctx["holidays"])
    lo, hi = min(dates), max(dates)
    cal = []
    d = lo
    while d <= hi:
        we = d.weekday() >= 5
        cal.append(dict(date=d, is_weekend=we, is_holiday=d in hol, is_trading_day=not we and d not in hol))
        d += dt.timedelta(days=1)
    assert_rows_match(rows(q.trading_calendar(spark, ctx["root"])), cal, ("date",),
                      ("is_weekend", "is_holiday", "is_trading_day"))

    def trading(x):
        return x.weekday() < 5 and x not in hol

    want = []
    d = lo
    while d <= max(hi, dt.date(2025, 1, 31)):
        cands = [d - dt.timedelta(days=k) for k in range(30) if trading(d - dt.timedelta(days=k))]
        want.append(dict(date=d, last_trading_day=cands[0] if cands else d - dt.timedelta(days=30)))
        d += dt.timedelta(days=1)
    assert_rows_match(rows(q.last_trading_day(spark, ctx["root"])), want, ("date",), ("last_trading_day",))
    closed = [dict(symbol=b["symbol"], date=b["date"], is_weekend=b["date"].weekday() >= 5,
                   is_holiday=b["date"] in hol) for b in ctx["stored"]
              if b["date"].weekday() >= 5 or b["date"] in hol]
    assert_multiset_match(rows(q.bars_on_closed_days(spark, ctx["root"])), closed,
                          ("symbol", "date", "is_weekend", "is_holiday"))
    latest = max(b["date"] for b in ctx["day"])
    today = dt.date(2025, 1, 3)
    landed = {r["date"] for r in landed_rows(ctx["root"], "snapshot_codes")}
    pend = []
    d = latest + dt.timedelta(days=1)
    while d <= today:
        st = ("landed" if d in landed else "holiday" if d in hol else "weekend" if d.weekday() >= 5
              else "not_published" if d == today else "missing")
        pend.append(dict(date=d, status=st))
        d += dt.timedelta(days=1)
    assert_rows_match(rows(q.pending_dates(spark, ctx["root"])), pend, ("date",), ("status",))


def test_suspension_gaps(spark, ctx):
    hol = set(ctx["holidays"])
    by = {}
    for b in ctx["stored"]:
        by.setdefault(b["symbol"], set()).add(b["date"])
    want = []
    for sym, days in by.items():
        lo, hi = min(days), max(days)
        run = []
        d = lo + dt.timedelta(days=1)
        while d < hi:
            if d.weekday() < 5 and d not in hol:
                if d in days:
                    if run:
                        want.append(dict(symbol=sym, gap_start=run[0], gap_end=run[-1], trading_days=len(run)))
                    run = []
                else:
                    run.append(d)
            d += dt.timedelta(days=1)
        if run:
            want.append(dict(symbol=sym, gap_start=run[0], gap_end=run[-1], trading_days=len(run)))
    assert_rows_match(rows(q.suspension_gaps(spark, ctx["root"])), want, ("symbol", "gap_start"),
                      ("gap_end", "trading_days"))


def test_bar_reports(spark, ctx):
    want = []
    for b in ctx["stored"]:
        reasons = []
        if b["high"] < max(b["open"], b["close"], b["low"]):
            reasons.append("high_too_low")
        if b["low"] > min(b["open"], b["close"]):
            reasons.append("low_too_high")
        if b["amount"] < 0:
            reasons.append("negative_amount")
        if min(b["open"], b["high"], b["low"], b["close"]) <= 0:
            reasons.append("nonpositive_price")
        if reasons:
            want.append(dict(symbol=b["symbol"], date=b["date"], close=b["close"], reasons=reasons))
    got = [dict(symbol=r["symbol"], date=r["date"], close=r["close"], reasons=list(r["reasons"]))
           for r in rows(q.bar_quality_report(spark, ctx["root"]))]
    assert_multiset_match(got, want, ("symbol", "date", "close", "reasons"))
    groups = {}
    for b in ctx["day"]:
        groups.setdefault((b["symbol"], b["date"]), []).append(
            (b["open"], b["high"], b["low"], b["close"], b["amount"], b["volume"]))
    dup = [dict(symbol=s, date=d, records=len(v), identical=len(set(v)) == 1) for (s, d), v in groups.items()
           if len(v) > 1]
    assert_rows_match(rows(q.duplicate_bar_report(spark, ctx["root"])), dup, ("symbol", "date"),
                      ("records", "identical"))


def test_dividend_yield_and_board(spark, ctx):
    m = ctx["m"]
    aligned = rows(q.align_actions_query(spark, ctx["root"]))
    want = []
    for sym, g in m[m["cls"] == "stock"].groupby("symbol"):
        last, close = g["date"].iloc[-1], g["close"].iloc[-1]
        cps = sum(a["c1"] / 10 for a in aligned if a["symbol"] == sym and a["category"] == 1
                  and last - dt.timedelta(days=365) < a["bar_date"] <= last)
        want.append(dict(symbol=sym, last_date=last, close=close, cash_per_share=float(cps),
                         dividend_yield=cps / close))
    assert_rows_match(rows(q.trailing_dividend_yield(spark, ctx["root"])), want, ("symbol",),
                      ("last_date", "close", "cash_per_share", "dividend_yield"), rel=1e-12)
    names = {}
    for r in rows(q.refresh_symbol_names(spark, ctx["root"])):
        names[r["symbol"]] = min(names.get(r["symbol"], r["name"]), r["name"])
    board = []
    for sym, g in m.groupby("symbol"):
        r = g.iloc[-1]
        places = 3 if r["cls"] == "etf" else 2
        board.append(dict(symbol=sym, name=names.get(sym), date=r["date"], close=r["close"],
                          qfq_close=bf.rnd((r["close"] * r["hfq_factor"]) / r["latest_hfq"], places),
                          change_pct=r["change_pct"], turnover=r["turnover"]))
    assert_rows_match(rows(q.latest_quote_board(spark, ctx["root"])), board, ("symbol",),
                      ("name", "date", "close", "qfq_close", "change_pct", "turnover"))


def test_align_and_merge_actions(spark, ctx):
    m = ctx["m"]
    dates = {s: sorted(g["date"]) for s, g in m.groupby("symbol")}
    want = []
    for a in ctx["acts"]:
        if a["symbol"] in dates and (a["category"] == 1 or (a["category"] == 11 and a["c3"] > 0)):
            nxt = [d for d in dates[a["symbol"]] if d >= a["date"]]
            if nxt:
                want.append(dict(a, bar_date=nxt[0]))
    cols = ("symbol", "date", "category", "c1", "c2", "c3", "c4", "bar_date")
    assert_multiset_match(rows(q.align_actions_query(spark, ctx["root"])), want, cols)
    merged = {}
    for a in sorted(want, key=lambda a: (a["date"], a["category"], a["c1"], a["c2"], a["c3"], a["c4"])):
        r = merged.setdefault((a["symbol"], a["bar_date"]), dict(symbol=a["symbol"], bar_date=a["bar_date"], cash=0.0,
                                                                  bonus=0.0, rights=0.0, rights_price=0.0, split=0.0))
        if a["category"] == 1:
            r["cash"] += a["c1"]
            r["bonus"] += a["c3"]
            r["rights"] += a["c4"]
            if a["c2"] > 0:
                r["rights_price"] = a["c2"]
        else:
            r["split"] = a["c3"] if r["split"] == 0 else r["split"] * a["c3"]
    assert_rows_match(rows(q.merge_actions_query(spark, ctx["root"])), list(merged.values()), ("symbol", "bar_date"),
                      ("cash", "bonus", "rights", "rights_price", "split"), rel=1e-12)


def test_simple_reads(spark, ctx):
    root = ctx["root"]
    got = rows(q.filter_equals(spark, root))
    assert all(r["symbol"] == "sh600000" for r in got)
    assert len(got) == sum(1 for b in ctx["day"] if b["symbol"] == "sh600000")
    assert rows(q.filter_equals(spark, root, {})) and not rows(q.filter_equals(spark, root, {"symbol": "SH600000"}))
    hist = rows(q.bars_for_symbol(spark, root))
    assert [r["date"] for r in hist] == sorted(r["date"] for r in hist)
    assert len(hist) == sum(1 for b in ctx["stored"] if b["symbol"] == "sz302132" and b["date"] >= dt.date(2024, 1, 1))
    syms = [r["symbol"] for r in rows(q.symbols_by_class(spark, root))]
    assert syms == sorted({b["symbol"] for b in ctx["stored"] if bf.classify(b["symbol"]) in ("stock", "etf")})
    assert rows(q.symbols_by_class(spark, root, classes=())) == []
    ordered = rows(q.ordered_actions(spark, root))
    assert [(r["symbol"], r["date"]) for r in ordered] == sorted((a["symbol"], a["date"]) for a in ctx["acts"])
    ext = {r["table_name"]: r for r in rows(q.table_extent(spark, root))}
    assert ext["daily"]["row_count"] == len(ctx["day"]) and ext["actions"]["row_count"] == len(ctx["acts"])
    assert ext["holidays"]["max_date"] == max(ctx["holidays"])
    (fr,) = rows(q.freshness_report(spark, root))
    assert fr["reason"] == "update" and fr["need_daily"] and fr["need_basic"] and fr["need_factor"]


def test_correlation_of_a_constant_series_is_null(spark):
    from marketbars.operators.analytics import pairwise_correlations

    # Made-up returns: "flat" never moves, "a" and "b" move together.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    data = [("flat", d, 0.001) for d in days] + [("a", d, 0.01 * ((i * 7) % 5 - 2)) for i, d in enumerate(days)]
    data += [("b", d, 0.02 * ((i * 7) % 5 - 2) + 0.001) for i, d in enumerate(days)]
    df = spark.createDataFrame(data, "symbol string, date date, ret double")
    got = {(r.symbol_a, r.symbol_b): r.corr for r in pairwise_correlations(df, symbols_per_block=1).collect()}
    assert got[("a", "flat")] is None and got[("b", "flat")] is None
    assert abs(got[("a", "b")] - 1.0) < 1e-12


def test_classes_labels_and_coverage(spark, ctx):
    classes = {r["symbol"]: r["class"] for r in rows(q.build_symbol_class(spark, ctx["root"]))}
    assert classes == {b["symbol"]: bf.classify(b["symbol"]) for b in ctx["stored"]}
    from marketbars.operators.actions import CATEGORY_EVENTS

    for r in rows(q.label_actions_query(spark, ctx["root"])):
        assert r["event"] == CATEGORY_EVENTS.get(r["category"])
        if r["category"] == 1:
            meanings = (r["c1_meaning"], r["c2_meaning"], r["c3_meaning"], r["c4_meaning"])
            assert meanings == ("分红", "配股价", "送转股", "配股")
    names = {r["symbol"]: r["class"] for r in rows(q.refresh_symbol_names(spark, ctx["root"]))}
    want = [dict(symbol=s, in_bars=True, in_names=False, class_=c) for s, c in classes.items() if s not in names]
    want += [dict(symbol=s, in_bars=False, in_names=True, class_=c) for s, c in names.items() if s not in classes]
    got = [dict(symbol=r["symbol"], in_bars=r["in_bars"], in_names=r["in_names"], class_=r["class"])
           for r in rows(q.listing_coverage(spark, ctx["root"]))]
    assert_multiset_match(got, want, ("symbol", "in_bars", "in_names", "class_"))


def test_block_stats_and_index(spark, ctx):
    members = {(r["stock_symbol"], r["block_code"]) for r in rows(q.refresh_block_members(spark, ctx["root"]))}
    m = ctx["m"].set_index("symbol")
    want = {}
    for sym, block in members:
        if sym not in m.index:
            continue
        for r in m.loc[[sym]].itertuples():
            want.setdefault((block, r.date), []).append(r)
    stats = []
    for (block, d), rs in want.items():
        fsum = sum(r.floatmv for r in rs)
        stats.append(dict(block_code=block, date=d, member_bars=len(rs), total_amount=sum(r.amount for r in rs),
                          mean_change_pct=sum(r.change_pct for r in rs) / len(rs),
                          weighted_change_pct=None if fsum == 0 else sum(r.change_pct * r.floatmv for r in rs) / fsum,
                          total_floatmv=fsum))
    got = rows(q.block_daily_stats(spark, ctx["root"]))
    assert_rows_match(got, stats, ("block_code", "date"),
                      ("member_bars", "total_amount", "mean_change_pct", "weighted_change_pct", "total_floatmv"),
                      rel=1e-9)
    levels = []
    by_block = {}
    for s in sorted(stats, key=lambda s: (s["block_code"], s["date"])):
        by_block.setdefault(s["block_code"], []).append(s)
    for block, ss in by_block.items():
        level = None
        for s in ss:
            w = s["weighted_change_pct"]
            level = 1000.0 if level is None else (level if w is None else level * (1 + w / 100))
            levels.append(dict(block_code=block, date=s["date"], level=level))
    assert_rows_match(rows(q.block_index_series(spark, ctx["root"])), levels, ("block_code", "date"), ("level",),
                      rel=1e-9)


def test_return_clusters_cover_every_series(spark, ctx):
    got = rows(q.symbol_return_clusters(spark, ctx["root"]))
    r = returns_of(ctx["m"])
    r = r[(r["date"] >= dt.date(2024, 1, 1)) & (r["date"] <= dt.date(2024, 12, 31))]
    assert sorted(g["symbol"] for g in got) == sorted(r["symbol"].unique())
    assert all(0 <= g["cluster"] < 5 for g in got)
    days = r.groupby("symbol").size().to_dict()
    assert all(g["days"] == days[g["symbol"]] for g in got)


def test_written_day_files_read_back_as_the_appended_bars(spark, ctx):
    from pyspark.sql import functions as F

    from marketbars.sources.bar_files import read_daily_bars

    files = q.write_day_files(spark, ctx["root"]).withColumn("length", F.octet_length("content"))
    back = rows(read_daily_bars(files).drop("record"))
    want = [dict(b, amount=float(np.float32(b["amount"]))) for b in ctx["stored"] if b["load_order"] == 1 << 40]
    cols = ("symbol", "open", "high", "low", "close", "amount", "volume", "date")
    assert_multiset_match(back, want, cols)


def test_limit_moves(spark, ctx):
    st = ctx["m"][(ctx["m"]["cls"] == "stock") & (ctx["m"]["preclose"] > 0)]
    want = []
    for r in st.itertuples():
        if r.symbol.startswith("bj"):
            pct = 0.30
        elif r.symbol[:5] in ("sh688", "sh689") or (r.symbol[:5] in ("sz300", "sz301", "sz302")
                                                   and r.date >= dt.date(2020, 8, 24)):
            pct = 0.20
        else:
            pct = 0.10
        cents, pct = round(bf.rnd(r.preclose, 2) * 100), round(pct * 100)
        up, down = ((cents * (100 + sign * pct) + 50) // 100 / 100 for sign in (1, -1))
        hit = "up" if r.close == up else "down" if r.close == down else None
        if hit:
            want.append(dict(symbol=r.symbol, date=r.date, preclose=r.preclose, close=r.close, limit_up=up,
                             limit_down=down, hit=hit))
    got = rows(q.limit_moves(spark, ctx["root"]))
    assert_rows_match(got, want, ("symbol", "date"), ("preclose", "close", "limit_up", "limit_down", "hit"))


def test_limit_moves_on_made_up_bars(spark):
    from marketbars.operators.analytics import limit_moves

    # Made-up bars at and next to their limits on each board.
    data = [
        ("sh600000", dt.date(2024, 3, 1), 10.00, 11.00),   # main board up 10 %
        ("sh600000", dt.date(2024, 3, 4), 10.00, 9.00),    # main board down 10 %
        ("sh600000", dt.date(2024, 3, 5), 10.00, 10.99),   # below the limit
        ("sz300001", dt.date(2020, 8, 21), 10.00, 11.00),  # ChiNext before the 20 % rule
        ("sz300001", dt.date(2020, 8, 24), 10.00, 12.00),  # ChiNext after it
        ("sh688001", dt.date(2024, 3, 1), 10.05, 12.06),   # STAR: 10.05 * 1.2 = 12.06
        ("bj830001", dt.date(2024, 3, 1), 10.00, 7.00),    # Beijing down 30 %
        ("sh600002", dt.date(2024, 3, 1), 1.15, 1.27),     # 1.265 is half a cent: rounded up
        ("sh600002", dt.date(2024, 3, 4), 1.15, 1.26),     # below the limit
        ("sh600001", dt.date(2024, 3, 1), 0.0, 1.00),      # no previous close
    ]
    df = spark.createDataFrame(data, "symbol string, date date, preclose double, close double")
    got = {(r.symbol, r.date): r.hit for r in limit_moves(df).collect()}
    assert got == {
        ("sh600000", dt.date(2024, 3, 1)): "up", ("sh600000", dt.date(2024, 3, 4)): "down",
        ("sz300001", dt.date(2020, 8, 21)): "up", ("sz300001", dt.date(2020, 8, 24)): "up",
        ("sh688001", dt.date(2024, 3, 1)): "up", ("bj830001", dt.date(2024, 3, 1)): "down",
        ("sh600002", dt.date(2024, 3, 1)): "up",
    }


def test_a_close_of_zero_gives_no_return(spark):
    from marketbars.operators.analytics import daily_returns, max_drawdown, period_returns

    closes = [2.0, 0.0, 3.0, 6.0]  # made-up closes with a bad one
    df = spark.createDataFrame(
        [("sh600000", dt.date(2024, 1, 1 + i), c, 1.0) for i, c in enumerate(closes)],
        "symbol string, date date, close double, hfq_factor double")
    got = {r.date.day: r.ret for r in daily_returns(df).collect()}
    assert got == {2: -1.0, 3: None, 4: 1.0}
    assert period_returns(df, (1, 2)).first()["ret2"] is None
    assert max_drawdown(df).first()["max_drawdown"] == 1.0


def test_series_constant_on_common_dates_have_no_correlation(spark):
    from marketbars.operators.analytics import pairwise_correlations

    # Made-up returns: b is constant on the days it shares with a, but not with c.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rng = np.random.default_rng(5)
    data = [("a", d, float(rng.normal())) for d in days[:20]]
    data += [("b", d, 0.1 if i < 20 else 0.1 * i) for i, d in enumerate(days)]
    data += [("c", d, float(i)) for i, d in enumerate(days)]
    df = spark.createDataFrame(data, "symbol string, date date, ret double")
    got = {(r.symbol_a, r.symbol_b): r["corr"] for r in pairwise_correlations(df, min_common=5).collect()}
    assert got["a", "b"] is None or np.isnan(got["a", "b"])
    assert got["b", "c"] == pytest.approx(np.corrcoef([0.1 if i < 20 else 0.1 * i for i in range(30)], range(30))[0, 1])


def test_return_clusters_recover_planted_groups(spark):
    from marketbars.operators.analytics import return_clusters

    # Made-up returns: three groups of five symbols, each group following its own
    # pattern with a little symbol-specific noise; k-means must recover the groups.
    rng = np.random.default_rng(11)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    base = rng.normal(0, 0.02, size=(3, len(days)))
    data = []
    for g in range(3):
        for j in range(5):
            noise = rng.normal(0, 0.002, size=len(days))
            data += [(f"g{g}s{j}", d, float(base[g, i] + noise[i])) for i, d in enumerate(days)]
    df = spark.createDataFrame(data, "symbol string, date date, ret double")
    got = {r.symbol: r.cluster for r in return_clusters(df, k=3).collect()}
    for g in range(3):
        assert len({got[f"g{g}s{j}"] for j in range(5)}) == 1
    assert len(set(got.values())) == 3


def test_return_clusters_converge_whatever_the_first_limit(spark):
    from marketbars.operators.analytics import return_clusters

    # Made-up returns without groups, which take k-means many iterations.
    points = np.random.default_rng(3).uniform(-1, 1, size=(200, 2))
    data = [(f"s{i}", dt.date(2024, 1, 1 + day), float(ret)) for i, point in enumerate(points) for day, ret in enumerate(point)]
    df = spark.createDataFrame(data, "symbol string, date date, ret double")
    got = {r.symbol: r.cluster for r in return_clusters(df, k=5, max_iter=1).collect()}
    own = np.array([got[f"s{i}"] for i in range(len(points))])
    centres = np.array([points[own == cluster].mean(axis=0) for cluster in range(5)])
    assert (np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1) == own).all()
