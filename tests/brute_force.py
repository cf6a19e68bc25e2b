"""Plain-Python versions of the bar, action and factor rules, row by row.

They loop over records the slow, obvious way so that the Spark plans can be
checked against an independent implementation of the same rules.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import struct
from collections import defaultdict

STOCK_RULES = {
    "sh": {"600": "stock", "601": "stock", "603": "stock", "605": "stock", "688": "stock", "689": "stock",
           "900": "bstock", "000": "index", "880": "block", "881": "block", "50": "etf", "51": "etf",
           "52": "etf", "53": "etf", "56": "etf", "58": "etf"},
    "sz": {"000": "stock", "001": "stock", "002": "stock", "003": "stock", "300": "stock", "301": "stock",
           "302": "stock", "20": "bstock", "399": "index", "15": "etf", "16": "etf", "18": "etf"},
    "bj": {"43": "stock", "83": "stock", "87": "stock", "88": "stock", "920": "stock", "899": "index"},
}


def classify(symbol: str) -> str:
    if len(symbol) < 3:
        return "unknown"
    rules = STOCK_RULES.get(symbol[:2], {})
    best, cls = "", "unknown"
    for prefix, c in rules.items():
        if symbol[2:].startswith(prefix) and len(prefix) > len(best):
            best, cls = prefix, c
    return cls


def divisor(symbol: str) -> float:
    return 1000.0 if classify(symbol) in ("etf", "bstock") else 100.0


def resolve(code: str):
    best, market = "", None
    for m, rules in STOCK_RULES.items():
        for prefix, c in rules.items():
            if c in ("stock", "etf", "bstock") and code.startswith(prefix) and len(prefix) > len(best):
                best, market = prefix, m
    return None if market is None else market + code


def ymd(v: int, min_year=None):
    y, m, d = v // 10000, (v % 10000) // 100, v % 100
    if v == 0 or not (1 <= m <= 12 and 1 <= d <= 31) or (min_year is not None and y < min_year):
        return None
    if y < 1 or y > 9999:
        return None
    return dt.date(y, m, 1) + dt.timedelta(days=d - 1)


def rnd(x: float, n: int) -> float:
    """Scale by 10^n, round half away from zero on the binary value, scale back."""
    s = 10.0 ** n
    v = x * s
    a = abs(v)
    fl = math.floor(a)
    r = fl + 1 if a - fl >= 0.5 else fl
    return math.copysign(r, v) / s


SYMBOL = re.compile(r"^(sh|sz|bj)[0-9]+$")


def day_bars(day_files):
    """Every record of every .day file: (symbol, record, bar dict)."""
    out = []
    for path, content in day_files:
        if not path.endswith(".day"):
            continue
        stem = path.rsplit("/", 1)[-1][: -len(".day")]
        if not SYMBOL.match(stem):
            continue
        assert len(content) % 32 == 0
        div = divisor(stem)
        for i in range(len(content) // 32):
            d, o, h, lo, c, amt, vol, res = struct.unpack_from("<IIIIIfII", content, i * 32)
            date = ymd(d, 1900)
            if date is None:
                continue
            volume = vol if res == 0x10000 else vol * 100 + (res & 0xFF)
            out.append(dict(symbol=stem, open=o / div, high=h / div, low=lo / div, close=c / div,
                            amount=float(amt), volume=volume, date=date, load_order=i))
    return out


def actions(records):
    out = []
    for r in records:
        sym = resolve(r["code"])
        date = ymd(r["date_raw"])
        if sym is None or date is None:
            continue
        out.append(dict(category=r["category"], symbol=sym, date=date,
                        c1=float(r["c1"]), c2=float(r["c2"]), c3=float(r["c3"]), c4=float(r["c4"])))
    return out


def snapshot_bars(codes, quotes):
    qmap = {}
    for q in quotes:
        qmap.setdefault((q["market"], q["date"], q["seq"]), q)
    out = {}
    for c in sorted(codes, key=lambda r: (r["market"], r["date"], r["position"])):
        if c["code"].strip() == "":
            continue
        q = qmap.get((c["market"], c["date"], c["seq"]))
        if q is None:
            continue
        if (q["volume"] == 0 and q["amount"] == 0) or q["open"] <= 0 or q["close"] <= 0:
            continue
        sym = c["market"] + c["code"].rstrip()
        div = divisor(sym)
        key = (sym, c["date"])
        if key in out:
            continue
        out[key] = dict(symbol=sym, open=rnd(q["open"] * div, 0) / div, high=rnd(q["high"] * div, 0) / div,
                        low=rnd(q["low"] * div, 0) / div, close=rnd(q["close"] * div, 0) / div,
                        amount=float(struct.unpack("<f", struct.pack("<f", q["amount"]))[0]),
                        volume=q["volume"], date=c["date"])
    return list(out.values())


def stored_bars(day_rows, snap_rows):
    latest = {}
    for b in day_rows:
        latest[b["symbol"]] = max(latest.get(b["symbol"], b["date"]), b["date"])
    appended = [dict(b, load_order=1 << 40) for b in snap_rows
                if b["symbol"] not in latest or b["date"] > latest[b["symbol"]]]
    return day_rows + appended, appended


def basics_and_factors(bars, acts):
    """Per (symbol, date) of stock/etf bars: dict with preclose, metrics and hfq."""
    by_sym = defaultdict(dict)
    for b in sorted(bars, key=lambda r: r["load_order"]):
        if classify(b["symbol"]) not in ("stock", "etf"):
            continue
        by_sym[b["symbol"]].setdefault(b["date"], b)
    acts_by = defaultdict(list)
    for a in acts:
        acts_by[a["symbol"]].append(a)

    def key(a):
        return (a["date"], a["category"], a["c1"], a["c2"], a["c3"], a["c4"])

    result = {}
    for sym, days in by_sym.items():
        dates = sorted(days)
        sa = sorted(acts_by.get(sym, []), key=key)
        landed = defaultdict(list)
        for a in sa:
            if a["category"] == 1 or (a["category"] == 11 and a["c3"] > 0):
                target = next((d for d in dates if d >= a["date"]), None)
                if target is not None:
                    landed[target].append(a)
        shares = [a for a in sa if a["category"] in (2, 3, 5, 7, 8, 9, 10)]
        if shares and shares[0]["date"] > dates[0]:
            f0 = shares[0]
            if f0["c1"] > 0:
                init = (f0["c1"], f0["c2"])
            else:
                pos = next((a for a in shares if a["c3"] > 0), None)
                init = (pos["c3"], pos["c4"]) if pos else (0.0, 0.0)
        else:
            init = (0.0, 0.0)
        factor = 1.0
        prev_close = None
        latest_rows = []
        for i, d in enumerate(dates):
            b = days[d]
            prev = b["close"] if prev_close is None else prev_close
            lst = landed.get(d, [])
            ex = [a for a in lst if a["category"] == 1]
            sp = [a for a in lst if a["category"] == 11]
            cash = sum(a["c1"] for a in ex)
            bonus = sum(a["c3"] for a in ex)
            rights = sum(a["c4"] for a in ex)
            rp = 0.0
            for a in ex:
                if a["c2"] > 0:
                    rp = a["c2"]
            den = 10 + rights + bonus
            if not lst or den == 0:
                pre = prev
            else:
                p = ((prev * 10 - cash) + rights * rp) / den
                if sp:
                    split = 1.0
                    for a in sp:
                        split *= a["c3"]
                    p = p / split
                pre = p
            cap = init
            for a in shares:
                if a["date"] <= d:
                    cap = (a["c3"], a["c4"])
            flt, tot = cap
            row = dict(symbol=sym, date=d, close=b["close"], high=b["high"], low=b["low"], volume=b["volume"],
                       amount=b["amount"], prev_close=prev, preclose=pre, float_shares=flt, total_shares=tot)
            row["change_pct"] = rnd((b["close"] - pre) / pre * 100, 2) if pre > 0 else 0.0
            row["amplitude"] = rnd((b["high"] - b["low"]) / pre * 100, 2) if pre > 0 else 0.0
            row["turnover"] = rnd(b["volume"] / (flt * 10000), 6) if flt > 0 else 0.0
            row["floatmv"] = rnd(flt * 10000 * b["close"], 2) if flt > 0 else 0.0
            row["totalmv"] = rnd(tot * 10000 * b["close"], 2) if tot > 0 else 0.0
            if i > 0 and pre != 0:
                ratio = prev_close / pre
                if abs(ratio - 1) >= 1e-9:
                    factor = factor * ratio
            row["hfq_factor"] = factor
            row["landed"] = len(lst)
            result[(sym, d)] = row
            latest_rows.append(row)
            prev_close = b["close"]
        for r in latest_rows:
            r["latest_hfq"] = latest_rows[-1]["hfq_factor"]
    return result


def view_rows(bars, metrics, cls, kind):
    out = []
    places = 2 if cls == "stock" else 3
    latest = {}
    for (s, _), r in metrics.items():
        latest[s] = r["latest_hfq"]
    for b in bars:
        if classify(b["symbol"]) != cls:
            continue
        m = metrics.get((b["symbol"], b["date"]))
        f = m["hfq_factor"] if m else 1.0
        L = latest.get(b["symbol"], 1.0)
        row = dict(symbol=b["symbol"], date=b["date"], open=b["open"], high=b["high"], low=b["low"],
                   close=b["close"], preclose=m["preclose"] if m else None, volume=b["volume"], amount=b["amount"])
        for c in ("turnover", "floatmv", "totalmv", "change_pct", "amplitude"):
            row[c] = m[c] if m else None
        if kind != "bfq":
            for c in ("open", "high", "low", "close", "preclose"):
                if row[c] is not None:
                    row[c] = rnd(row[c] * f, places) if kind == "hfq" else rnd((row[c] * f) / L, places)
        if kind in ("bfq", "hfq"):
            row["hfq_factor"] = f
        if kind in ("bfq", "qfq"):
            row["qfq_factor"] = f / L
        out.append(row)
    return out

