"""Queries against the same rules written in SQL and run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from helpers import assert_multiset_match
from marketbars.operators import actions, listings, order_flow, price_alerts, snapshots, ticks
from marketbars.plans import queries as q
from marketbars.schemas import LANDED
from marketbars.sources import holidays

CASES = {
    "clean_ticks": (q.clean_ticks, ticks.CLEAN_TICKS_SQL),
    "ticks_to_minute_bars": (q.ticks_to_minute_bars, ticks.MINUTE_BARS_SQL),
    "order_flow_imbalance": (q.order_flow_imbalance, order_flow.ORDER_FLOW_SQL),
    "stream_price_alerts": (q.stream_price_alerts, price_alerts.PRICE_ALERTS_SQL),
    "minute_bars_5min": (q.minute_bars_5min, ticks.FIVE_MINUTE_BARS_SQL),
    "tick_daily_vwap": (q.tick_daily_vwap, ticks.TICK_DAILY_VWAP_SQL),
    "intraday_volume_profile": (q.intraday_volume_profile, ticks.INTRADAY_VOLUME_PROFILE_SQL),
    "heavy_hitter_symbols": (q.heavy_hitter_symbols, ticks.HEAVY_HITTERS_SQL),
    "load_holidays": (q.load_holidays, holidays.HOLIDAYS_SQL),
    "tick_snapshot_reconciliation": (q.tick_snapshot_reconciliation, ticks.TICK_SNAPSHOT_RECONCILIATION_SQL),
    "refresh_symbol_names": (q.refresh_symbol_names, listings.SYMBOL_NAMES_SQL),
    "refresh_block_info": (q.refresh_block_info, listings.BLOCK_INFO_SQL),
    "refresh_block_members": (q.refresh_block_members, listings.BLOCK_MEMBERS_SQL),
    "load_corporate_actions": (q.load_corporate_actions, actions.ACTIONS_SQL),
    "label_actions": (q.label_actions_query, actions.LABELLED_ACTIONS_SQL),
    "snapshot_to_bars": (q.snapshot_to_bars, snapshots.SNAPSHOT_BARS_SQL),
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def as_dicts(rel) -> list[dict]:
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    query, sql = CASES[name]
    df = query(spark, root)
    got = [r.asDict() for r in df.collect()]
    want = as_dicts(duck(root).execute(sql))
    for r in want:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.replace(tzinfo=None)
    assert_multiset_match(got, want, df.columns, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_symbols_within_stated_error(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = {r["datetime"]: r["active_symbols"] for r in q.approx_active_symbols(spark, root).collect()}
    exact = {r["datetime"]: r["active_symbols"] for r in as_dicts(duck(root).execute(ticks.ACTIVE_SYMBOLS_SQL))}
    assert set(got) == set(exact)
    for k, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[k] - n) <= allowed, (k, got[k], n)
