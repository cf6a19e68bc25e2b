"""Queries over a folder of landed tables.

Every function takes ``(spark, root)``, where ``root`` holds the landed tables
as ``<name>.parquet``, and returns a DataFrame without collecting it. Each builds
the warehouse tables it needs from the landed inputs in one plan (see
``plans.landed.Derived``), so its work grows with the whole input.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import ntz_literal
from marketbars.operators import analytics, calendar, listings, order_flow, strategies, ticks
from marketbars.operators.actions import align_actions, label_actions, merge_actions, ordered_actions as _ordered
from marketbars.operators.bars import (
    bars_for_symbol as _bars_for_symbol,
    expand_copies,
    filter_equals as _filter_equals,
    first_per_day,
    of_class,
    read_ordered,
    symbols_by_class as _symbols_by_class,
    table_extent as _table_extent,
)
from marketbars.operators.metrics import latest_factors as _latest_factors
from marketbars.plans import jobs
from marketbars.plans.landed import Derived, Landed
from marketbars.session import scratch_path
from marketbars.sinks.day_files import day_file_appends
from marketbars.sinks.warehouse import Warehouse
from marketbars.sources.csv_files import read_table_csv, write_table_csv
from marketbars.streaming.price_alerts import PriceAlertStream
from marketbars.sources.bar_files import scan_bar_files as _scan_bar_files
from marketbars.sources.holidays import parse_holiday_lines

BAR_COLUMNS = ("symbol", "open", "high", "low", "close", "amount", "volume", "date")
YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _derived(spark: SparkSession, root: str) -> Derived:
    return Derived(Landed(spark, root))


def _stored(spark: SparkSession, table: str, rows: DataFrame, warehouse: Warehouse | None,
            keep_if_empty: bool = False) -> DataFrame:
    """Replaces the table in ``warehouse``, by default a new one under the shared folder,
    and returns it as stored."""
    warehouse = warehouse or _fresh_warehouse(spark, table.strip("_").replace("_", "-"))
    warehouse.replace(table, rows, keep_if_empty)
    return warehouse.read(table).select(*rows.columns)


# -- decoding and loading ----------------------------------------------------------

def scan_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed .day files named by a valid symbol."""
    return _scan_bar_files(Landed(spark, root).day_files, ".day")


def init_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every landed .day file as a daily bar (what the full load stores)."""
    return _derived(spark, root).init_bars.select(*BAR_COLUMNS)


def build_symbol_class(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Class of every distinct symbol of the stored bars (unknown kept)."""
    return _stored(spark, "raw_symbol_class", _derived(spark, root).symbol_class, warehouse)


def load_corporate_actions(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Actions table from the clear-text records: codes resolved, bad dates dropped, repeats kept."""
    return _stored(spark, "raw_gbbq", _derived(spark, root).actions, warehouse)


def load_holidays(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Closed days listed in the exchange holiday lines."""
    return _stored(spark, "raw_holidays", _holidays(spark, root), warehouse)


def _holidays(spark: SparkSession, root: str) -> DataFrame:
    return parse_holiday_lines(Landed(spark, root).holiday_lines)


def ordered_holidays(spark: SparkSession, root: str) -> DataFrame:
    """All listed closed days in date order, repeated ones kept."""
    return read_ordered(_holidays(spark, root), ("date",))


def snapshot_to_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every traded symbol's daily bar from the snapshot pairs, prices on the tick."""
    return _derived(spark, root).snapshot_bars.select(*BAR_COLUMNS)


def refresh_symbol_names(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Names of listed stocks, bstocks, etfs and indexes."""
    return _stored(spark, "raw_symbol_name", _symbol_names(spark, root), warehouse)


def _symbol_names(spark: SparkSession, root: str) -> DataFrame:
    return listings.build_symbol_names(Landed(spark, root).symbol_listings)


def refresh_block_info(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per sector, concept, style, region or research block."""
    return _stored(spark, "raw_block_info", listings.build_block_info(Landed(spark, root).block_listings), warehouse)


def refresh_block_members(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct (stock, block) membership pairs."""
    return _stored(spark, "raw_block_members", _block_members(spark, root), warehouse)


def _block_members(spark: SparkSession, root: str) -> DataFrame:
    landed = Landed(spark, root)
    return listings.build_block_members(landed.block_members, landed.block_listings)


# -- reads of the warehouse --------------------------------------------------------

def filter_equals(spark: SparkSession, root: str, conditions=None) -> DataFrame:
    """Full-load bars where every given column equals its value (all rows without conditions)."""
    conditions = {"symbol": "sh600000"} if conditions is None else conditions
    symbol = conditions.get("symbol")
    bars = Derived(_OneSymbol(Landed(spark, root), symbol)).init_bars if symbol else _derived(spark, root).init_bars
    return _filter_equals(bars.select(*BAR_COLUMNS), conditions)


def bars_for_symbol(spark: SparkSession, root: str, symbol: str = "sz302132", start=dt.date(2024, 1, 1),
                    end=None) -> DataFrame:
    """One symbol's stored bars between optional inclusive dates, in date order."""
    bars = Derived(_OneSymbol(Landed(spark, root), symbol)).stored_bars.select(*BAR_COLUMNS)
    return _bars_for_symbol(bars, symbol, start, end)


def symbols_by_class(spark: SparkSession, root: str, classes=("stock", "etf")) -> DataFrame:
    """Sorted symbols of the given classes."""
    return _symbols_by_class(_derived(spark, root).symbol_class, *classes)


def ordered_actions(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """All actions (or one symbol's) in (symbol, date) order."""
    return _ordered(_derived(spark, root).actions, symbol)


def table_extent(spark: SparkSession, root: str) -> DataFrame:
    """Earliest date, latest date and row count of the bar, action and holiday tables."""
    d = _derived(spark, root)
    hol = _holidays(spark, root)
    return (
        _table_extent(d.init_records, "date", "daily")
        .unionByName(_table_extent(d.actions, "date", "actions"))
        .unionByName(_table_extent(hol, "date", "holidays"))
    )


def label_actions_query(spark: SparkSession, root: str) -> DataFrame:
    """Actions with their event name and the meaning of c1..c4."""
    return label_actions(_derived(spark, root).actions)


# -- basics, factors and views -------------------------------------------------------

def align_actions_query(spark: SparkSession, root: str) -> DataFrame:
    """Price actions moved to their symbol's first bar on or after them."""
    d = _derived(spark, root)
    return align_actions(d.first_bars, d.actions)


def merge_actions_query(spark: SparkSession, root: str) -> DataFrame:
    """One merged adjustment per (symbol, bar) with landed price actions."""
    return merge_actions(align_actions_query(spark, root))


def with_preclose(spark: SparkSession, root: str) -> DataFrame:
    """Previous close of each stock and etf bar, adjusted for the actions landing on it."""
    return _derived(spark, root).metrics.select("symbol", "date", "close", "preclose")


def share_capital_by_bar(spark: SparkSession, root: str) -> DataFrame:
    """Float and total share capital in force on each stock and etf bar."""
    return _derived(spark, root).metrics.select("symbol", "date", "float_shares", "total_shares")


def compute_basic_daily(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily basics of every stock and etf bar."""
    return _stored(spark, "raw_basic_daily", _derived(spark, root).basics, warehouse, keep_if_empty=True)


def compute_hfq_factors(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Backward-adjustment factor of every basics row."""
    return _stored(spark, "raw_adjust_factor", _derived(spark, root).factors, warehouse, keep_if_empty=True)


def symbol_basics_history(spark: SparkSession, root: str, symbol: str = "sz302132") -> DataFrame:
    """One symbol's daily basics in date order, from that symbol's inputs alone."""
    return read_ordered(Derived(_OneSymbol(Landed(spark, root), symbol)).basics, ("date",), symbol)


def latest_factors(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's factor on its latest date, the forward-adjustment anchor."""
    return _latest_factors(_derived(spark, root).factors)


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named price view, after a load and update of the tables it reads."""
    landed, warehouse = Landed(spark, root), _fresh_warehouse(spark, "price-views")
    jobs.init_warehouse(spark, landed.day_files, warehouse)
    jobs.append_new_bars(warehouse, Derived(landed).snapshot_bars)
    warehouse.replace("raw_gbbq", Derived(landed).actions)
    jobs.store_basics_and_factors(warehouse)
    jobs.publish_price_views(warehouse)
    return spark.table(name)


def stock_bfq_view(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted stock view with basics and both factors."""
    return _view(spark, root, "v_stock_bfq")


def stock_hfq_view(spark: SparkSession, root: str) -> DataFrame:
    """Backward-adjusted stock view, prices rounded to cents."""
    return _view(spark, root, "v_stock_hfq")


def stock_qfq_view(spark: SparkSession, root: str) -> DataFrame:
    """Forward-adjusted stock view, anchored at each symbol's latest factor."""
    return _view(spark, root, "v_stock_qfq")


def etf_bfq_view(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted etf view with basics and both factors."""
    return _view(spark, root, "v_etf_bfq")


def etf_hfq_view(spark: SparkSession, root: str) -> DataFrame:
    """Backward-adjusted etf view, prices rounded to three places."""
    return _view(spark, root, "v_etf_hfq")


def etf_qfq_view(spark: SparkSession, root: str) -> DataFrame:
    """Forward-adjusted etf view, prices rounded to three places."""
    return _view(spark, root, "v_etf_qfq")


class _OneSymbol(Landed):
    """Landed tables restricted to the rows that can concern one symbol."""

    def __init__(self, landed: Landed, symbol: str):
        super().__init__(landed.spark, landed.root)
        self.symbol = symbol

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        market, code = self.symbol[:2], self.symbol[2:]
        if name == "day_files":
            return df.where(F.col("path").endswith(f"/{self.symbol}.day") | (F.col("path") == f"{self.symbol}.day"))
        if name == "snapshot_codes":
            return df.where((F.col("market") == market) & (F.rtrim(F.col("code")) == code))
        if name == "action_records":
            return df.where(F.col("code") == code)
        return df


# -- analytics over basics -----------------------------------------------------------

def _stock_metrics(d: Derived) -> DataFrame:
    return of_class(d.metrics, "stock")


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily total return of each stock and etf bar from backward-adjusted closes."""
    return analytics.daily_returns(_derived(spark, root).metrics)


def weekly_hfq_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Sunday bars of backward-adjusted prices."""
    return analytics.weekly_hfq_bars(_derived(spark, root).metrics)


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month unadjusted bars of every symbol."""
    bars = first_per_day(_derived(spark, root).stored_rows.select(*BAR_COLUMNS, "load_order"))
    return analytics.monthly_bars(bars)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """5, 10, 20 and 60-bar averages of forward-adjusted closes."""
    return analytics.moving_averages(_derived(spark, root).metrics)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample deviation of the last 20 daily returns."""
    return analytics.rolling_volatility(daily_returns(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall of the backward-adjusted close below its running peak."""
    return analytics.max_drawdown(_derived(spark, root).metrics)


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns over the last 5, 20, 60, 250 bars and year to date."""
    return analytics.period_returns(_derived(spark, root).metrics)


def latest_quote_board(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's and etf's latest basics with its name and forward-adjusted close."""
    d = _derived(spark, root)
    return analytics.latest_quote_board(d.metrics, _symbol_names(spark, root))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per date: stocks up, down and unchanged, and their traded value."""
    return analytics.market_breadth(_stock_metrics(_derived(spark, root)))


def top_turnover_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the ten stocks with the highest turnover."""
    return analytics.top_turnover(_stock_metrics(_derived(spark, root)))


def limit_moves(spark: SparkSession, root: str) -> DataFrame:
    """Stock bars that closed at the daily limit up or limit down of their board."""
    return analytics.limit_moves(_stock_metrics(_derived(spark, root)))


def turnover_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Stock bars whose turnover is three deviations above the previous 20 bars."""
    return analytics.turnover_anomalies(_stock_metrics(_derived(spark, root)))


def approx_turnover_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per date: n and approximate 50/90/99th percentiles of stock turnover.

    ``percentile_approx`` keeps a mergeable sketch per date with rank error at
    most n / accuracy.
    """
    q = F.percentile_approx("turnover", [0.5, 0.9, 0.99], accuracy)
    agg = _stock_metrics(_derived(spark, root)).groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def block_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per block and date: member bars, value, mean and float-weighted change."""
    d = _derived(spark, root)
    return analytics.block_daily_stats(d.metrics, _block_members(spark, root))


def block_index_series(spark: SparkSession, root: str) -> DataFrame:
    """Chained float-weighted index level of each block, 1000 on its first date."""
    return analytics.block_index_series(block_daily_stats(spark, root))


def _returns_in_year(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(spark, root).where(F.col("date").between(YEAR_START, YEAR_END))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns over 2024 for every pair with 60 common dates."""
    return analytics.pairwise_correlations(_returns_in_year(spark, root))


def beta_to_index(spark: SparkSession, root: str, index_symbol: str = "sh000000") -> DataFrame:
    """Each stock's beta and correlation to an index over 2024."""
    d = _derived(spark, root)
    idx = first_per_day(d.stored_rows.where(F.col("symbol") == index_symbol).select(*BAR_COLUMNS, "load_order"))
    w = Window.partitionBy("symbol").orderBy("date")
    iret = idx.select("date", (F.col("close") / F.lag("close").over(w) - 1).alias("ret")).where(
        F.col("ret").isNotNull() & F.col("date").between(YEAR_START, YEAR_END)
    )
    stock_ret = of_class(_returns_in_year(spark, root), "stock")
    return analytics.beta_to_index(stock_ret, iret)


def cross_sectional_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per date, OLS of percent change on log float value and turnover."""
    return analytics.cross_sectional_regression(_stock_metrics(_derived(spark, root)))


def symbol_return_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k-means clusters of stocks and etfs by their 2024 daily returns."""
    return analytics.return_clusters(_returns_in_year(spark, root), k=k)


def trailing_dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    """Cash dividends per share over the year before each stock's last bar, over its close."""
    d = _derived(spark, root)
    stocks = of_class(d.first_bars, "stock")
    return analytics.trailing_dividend_yield(stocks, align_actions(d.first_bars, d.actions))


def ex_rights_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Bars where price actions took effect (not a symbol's first bar): raw and
    adjusted previous close, their ratio and the factor."""
    m = _derived(spark, root).metrics
    ratio = F.when(F.col("preclose") != 0, F.col("prev_close") / F.col("preclose"))
    return m.where((F.col("price_actions") > 0) & ~F.col("first_bar")).select(
        "symbol", "date", "prev_close", "preclose", ratio.alias("ratio"), "hfq_factor"
    )


# -- strategies and studies --------------------------------------------------------------

def volatility_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Next-day squared return of each stock and etf, forecast by monthly refits, and the actual one."""
    return strategies.volatility_forecasts(daily_returns(spark, root))


def momentum_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns of five groups of stocks ranked by six-month return."""
    return strategies.momentum_portfolios(_stock_metrics(_derived(spark, root)))


def dividend_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Mean return beyond the market's around ex-dividend bars."""
    return strategies.dividend_event_study(_stock_metrics(_derived(spark, root)))


def index_constituent_returns(spark: SparkSession, root: str) -> DataFrame:
    """Equal- and float-weighted return of each block's members, beside its index."""
    d, members = _derived(spark, root), _block_members(spark, root)
    index = analytics.block_index_series(analytics.block_daily_stats(d.metrics, members))
    return strategies.index_constituent_returns(d.metrics, members, index)


def trend_following_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades of a 20/60-bar moving-average strategy on every stock."""
    return strategies.trend_following_trades(_stock_metrics(_derived(spark, root)))


def similar_price_patterns(spark: SparkSession, root: str, symbol: str = "sz302132", bars: int = 20) -> DataFrame:
    """The 50 symbols with a stretch most like one symbol's latest bars, and what followed."""
    own = Derived(_OneSymbol(Landed(spark, root), symbol)).metrics.where(F.col("symbol") == symbol)
    latest = own.orderBy(F.desc("date")).limit(bars).select((F.col("close") * F.col("hfq_factor")).alias("P")).collect()
    pattern = [row["P"] for row in reversed(latest)] if len(latest) == bars else []
    return strategies.similar_price_patterns(_derived(spark, root).metrics, pattern)


# -- calendar and quality --------------------------------------------------------------

def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each date of the bar history flagged weekend, holiday or trading day."""
    return calendar.trading_calendar(_derived(spark, root).stored_dates, _holidays(spark, root))


def last_trading_day(spark: SparkSession, root: str, until=dt.date(2025, 1, 31)) -> DataFrame:
    """Latest trading day on or before each date, searching back 29 days."""
    dates = calendar.date_span(_derived(spark, root).stored_dates, extend_to=until)
    return calendar.last_trading_day(dates, _holidays(spark, root))


def pending_dates(spark: SparkSession, root: str, today=dt.date(2025, 1, 3)) -> DataFrame:
    """Status of each date after the stored bars' latest date up to today."""
    d = _derived(spark, root)
    latest = d.init_records.agg(F.max("date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "date date, status string")
    landed = Landed(spark, root).snapshot_codes.select("date")
    return calendar.pending_dates(latest, today, landed, _holidays(spark, root), spark)


def freshness_report(spark: SparkSession, root: str, today=dt.date(2024, 12, 31)) -> DataFrame:
    """Freshness of a warehouse just loaded by the full load: basics and factors empty."""
    d = _derived(spark, root)
    empty = spark.createDataFrame([], "date date")
    return calendar.freshness_report(d.init_records, empty, empty, _holidays(spark, root), today, spark)


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with bars but no name, or a name but no bars."""
    return listings.listing_coverage(_derived(spark, root).symbol_class, _symbol_names(spark, root))


def bars_on_closed_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars dated on a weekend or a holiday."""
    rows = _derived(spark, root).stored_rows
    return expand_copies(analytics.closed_day_bars(rows, _holidays(spark, root)))


def suspension_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading days without a bar inside each symbol's history."""
    d = _derived(spark, root)
    cal = calendar.trading_calendar(d.stored_dates, _holidays(spark, root))
    return analytics.suspension_gaps(d.stored_rows, cal)


def bar_quality_report(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored bars breaking a bar invariant, with the broken rules, as put in quarantine."""
    broken = expand_copies(analytics.bar_quality(_derived(spark, root).stored_rows))
    return _stored(spark, "quarantine_daily", broken, warehouse)


def duplicate_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Full-load days stored more than once, and whether the copies agree."""
    return analytics.duplicate_bars(_derived(spark, root).init_rows)


# -- ticks -------------------------------------------------------------------------------

def _clean_ticks(spark: SparkSession, root: str) -> DataFrame:
    return ticks.clean_ticks(Landed(spark, root).ticks)


def clean_ticks(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Ticks with a price and a volume, once per seq; the others go to the tick quarantine."""
    return jobs.quarantine_ticks(Landed(spark, root).ticks, warehouse or _fresh_warehouse(spark, "clean-ticks"))


def ticks_to_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per symbol, labelled by the minute's end."""
    return ticks.ticks_to_minute_bars(ticks.clean_ticks(Landed(spark, root).ticks, by_minute=True))


def minute_bars_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars resampled from one-minute bars."""
    return ticks.resample_minute_bars(ticks_to_minute_bars(spark, root))


def order_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Bought, sold and unsigned volume per symbol and minute, inferred from price moves."""
    return order_flow.order_flow_imbalance(Landed(spark, root).ticks)


def minute_vwap_bands(spark: SparkSession, root: str) -> DataFrame:
    """The day's average price so far at each minute, and the band of its deviation."""
    return order_flow.minute_vwap_bands(ticks_to_minute_bars(spark, root))


def tick_daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: vwap, volume, tick count, first and last tick."""
    return ticks.tick_daily_vwap(_clean_ticks(spark, root))


def intraday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's share of volume by minute of the day."""
    return ticks.intraday_volume_profile(ticks_to_minute_bars(spark, root))


def tick_snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily tick volume and last price against the day's snapshot bar."""
    return ticks.reconcile_with_snapshots(_clean_ticks(spark, root), _derived(spark, root).snapshot_bars)


def approx_active_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of symbols trading in each minute."""
    return ticks.active_symbols_per_minute(_clean_ticks(spark, root))


def heavy_hitter_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per day, symbols with at least 5 % of the day's ticks."""
    return ticks.heavy_hitters(_clean_ticks(spark, root))


# -- jobs and streams, each on a fresh warehouse under the shared folder ----------------

def _fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the full load into a new warehouse and return its daily bars table."""
    wh = _fresh_warehouse(spark, "init-warehouse")
    jobs.init_warehouse(spark, Landed(spark, root).day_files, wh)
    return wh.read("raw_kline_daily").select(*BAR_COLUMNS)


def _refresh_inputs(landed: Landed):
    return jobs.RefreshInputs(
        snapshot_codes=landed.snapshot_codes, snapshot_quotes=landed.snapshot_quotes,
        action_records=landed.action_records, holiday_lines=landed.holiday_lines,
        symbol_listings=landed.symbol_listings, block_listings=landed.block_listings,
        block_members=landed.block_members,
    )


def daily_refresh(spark: SparkSession, root: str, today=dt.date(2024, 12, 31)) -> DataFrame:
    """Full load, then the daily refresh for ``today``; returns the daily bars table."""
    landed = Landed(spark, root)
    wh = _fresh_warehouse(spark, "daily-refresh")
    jobs.init_warehouse(spark, landed.day_files, wh)
    jobs.daily_refresh(spark, _refresh_inputs(landed), wh, today)
    return wh.read("raw_kline_daily").select(*BAR_COLUMNS)


def nightly_refreshes(
    spark: SparkSession, root: str, evenings=(dt.date(2024, 12, 2), dt.date(2024, 12, 23), dt.date(2024, 12, 31)),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Full load, then a refresh with minute bars on each evening, which sees what had
    landed by then and catches up on the days since the last one; returns the minute bars."""
    landed, warehouse = Landed(spark, root), warehouse or _fresh_warehouse(spark, "nightly-refreshes")
    jobs.init_warehouse(spark, landed.day_files, warehouse)
    for today in evenings:
        jobs.daily_refresh(spark, _landed_by(landed, today), warehouse, today)
    return warehouse.read("raw_kline_1min")


def _landed_by(landed: Landed, today: dt.date) -> jobs.RefreshInputs:
    """Refresh inputs with the snapshots and ticks up to ``today``."""
    by_then = F.col("date") <= F.lit(today)
    return replace(
        _refresh_inputs(landed), snapshot_codes=landed.snapshot_codes.where(by_then),
        snapshot_quotes=landed.snapshot_quotes.where(by_then),
        ticks=landed.ticks.where(F.col("ts") < ntz_literal(dt.datetime.combine(today + dt.timedelta(days=1), dt.time()))),
    )


def update_minute_bars(spark: SparkSession, root: str, today=dt.date(2024, 12, 31)) -> DataFrame:
    """Minute bars appended to an empty minute table for ``today``."""
    wh = _fresh_warehouse(spark, "minute-update")
    jobs.update_minute_bars(Landed(spark, root).ticks, wh, today)
    return wh.read("raw_kline_1min")


def stream_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The tick table as a stream: stretches in which a price moved 3 % within five minutes."""
    wh = _fresh_warehouse(spark, "stream-alerts")
    PriceAlertStream(spark, wh, scratch_path(spark, "stream-alerts-checkpoint")).run(
        root, complete=True, file_filter="ticks.parquet")
    return wh.read("price_alerts")


def write_day_files(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that the daily snapshot update appends to each symbol's .day file."""
    d = _derived(spark, root)
    return day_file_appends(d.appended_bars, d.landed.day_files)


def export_table_csv(spark: SparkSession, root: str) -> DataFrame:
    """The full-load bars written as CSV and read back with the table's schema."""
    folder = scratch_path(spark, "bars-csv")
    write_table_csv(init_bars(spark, root), "raw_kline_daily", folder)
    return read_table_csv(spark, "raw_kline_daily", folder).select(*BAR_COLUMNS)
