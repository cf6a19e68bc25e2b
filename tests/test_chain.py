"""The bar -> actions -> basics -> factors -> views chain against the row-by-row rules."""

from __future__ import annotations

import pytest

import brute_force as bf
from helpers import assert_multiset_match, assert_rows_match, day_file_pairs, landed_rows
from marketbars.plans import queries as q

BASIC_COLS = ("close", "preclose", "change_pct", "amplitude", "turnover", "floatmv", "totalmv")


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.001"])
def case(request, data_dir):
    root = str(data_dir / request.param)
    day = bf.day_bars(day_file_pairs(root))
    snaps = bf.snapshot_bars(landed_rows(root, "snapshot_codes"), landed_rows(root, "snapshot_quotes"))
    stored, appended = bf.stored_bars(day, snaps)
    acts = bf.actions(landed_rows(root, "action_records"))
    metrics = bf.basics_and_factors(stored, acts)
    return dict(root=root, day=day, stored=stored, appended=appended, acts=acts, metrics=metrics)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_init_bars(spark, case):
    got = rows(q.init_bars(spark, case["root"]))
    cols = ("symbol", "open", "high", "low", "close", "amount", "volume", "date")
    assert_multiset_match(got, case["day"], cols)


def test_actions(spark, case):
    got = rows(q.load_corporate_actions(spark, case["root"]))
    assert_multiset_match(got, case["acts"], ("category", "symbol", "date", "c1", "c2", "c3", "c4"))


def test_basics(spark, case):
    got = rows(q.compute_basic_daily(spark, case["root"]))
    expected = list(case["metrics"].values())
    assert_rows_match(got, expected, ("symbol", "date"), BASIC_COLS, rel=1e-12)


def test_share_capital(spark, case):
    got = rows(q.share_capital_by_bar(spark, case["root"]))
    assert_rows_match(got, list(case["metrics"].values()), ("symbol", "date"), ("float_shares", "total_shares"))


def test_factors(spark, case):
    got = rows(q.compute_hfq_factors(spark, case["root"]))
    assert_rows_match(got, list(case["metrics"].values()), ("symbol", "date"), ("hfq_factor",), rel=1e-12)


def test_first_factor_is_one_and_last_qfq_is_one(spark, case):
    fac = rows(q.compute_hfq_factors(spark, case["root"]))
    first = {}
    for r in sorted(fac, key=lambda r: (r["symbol"], r["date"])):
        first.setdefault(r["symbol"], r["hfq_factor"])
    assert all(v == 1.0 for v in first.values())
    view = rows(q.stock_bfq_view(spark, case["root"]))
    last = {}
    for r in sorted(view, key=lambda r: (r["symbol"], r["date"])):
        last[r["symbol"]] = r["qfq_factor"]
    assert all(v == 1.0 for v in last.values())


@pytest.mark.parametrize("cls,kind", [(c, k) for c in ("stock", "etf") for k in ("bfq", "hfq", "qfq")])
def test_views(spark, case, cls, kind):
    got = rows(getattr(q, f"{cls}_{kind}_view")(spark, case["root"]))
    expected = bf.view_rows(case["stored"], case["metrics"], cls, kind)
    cols = [c for c in expected[0]] if expected else []
    assert_multiset_match(got, expected, cols, rel=1e-12)


def test_standalone_steps_agree_with_the_fused_plan(spark, case):
    from marketbars.operators.metrics import attach_share_capital, hfq_factors, initial_share_capital
    from marketbars.plans.landed import Derived, Landed

    d = Derived(Landed(spark, case["root"]))
    basics = q.compute_basic_daily(spark, case["root"])
    got = rows(hfq_factors(basics))
    assert_rows_match(got, list(case["metrics"].values()), ("symbol", "date"), ("hfq_factor",), rel=1e-12)
    cap = rows(attach_share_capital(d.adjustable_bars, d.actions))
    assert_rows_match(cap, list(case["metrics"].values()), ("symbol", "date"), ("float_shares", "total_shares"))
    init = {r["symbol"]: (r["float_shares"], r["total_shares"]) for r in rows(initial_share_capital(d.actions))}
    for sym in init:
        shares = sorted((a for a in case["acts"] if a["symbol"] == sym and a["category"] in (2, 3, 5, 7, 8, 9, 10)),
                        key=lambda a: (a["date"], a["category"], a["c1"], a["c2"], a["c3"], a["c4"]))
        first = shares[0]
        if first["c1"] > 0:
            want = (first["c1"], first["c2"])
        else:
            pos = [a for a in shares if a["c3"] > 0]
            want = (pos[0]["c3"], pos[0]["c4"]) if pos else (0.0, 0.0)
        assert init[sym] == want


@pytest.mark.parametrize("name", ["compute_basic_daily", "compute_hfq_factors", "stock_qfq_view",
                                  "ticks_to_minute_bars", "block_index_series", "return_correlations"])
def test_results_do_not_depend_on_the_partition_count(spark, sf001, name):
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "8", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(q, name)(spark, sf001)
            results.append(sorted(tuple(r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    cols = list(range(len(results[0][0])))
    first = [dict(zip(cols, r)) for r in results[0]]
    for other in results[1:]:
        assert_multiset_match([dict(zip(cols, r)) for r in other], first, cols, rel=1e-12)
