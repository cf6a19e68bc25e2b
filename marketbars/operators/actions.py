"""Corporate actions: decoding, routing, labelling and as-of alignment to bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import yyyymmdd_to_date
from marketbars.functions.symbols import resolve_code, resolve_sql

# Category 1 moves the previous close (ex-rights / ex-dividend); category 11 is a
# split or consolidation whose ratio is c3; these change the share capital.
EX_RIGHTS = 1
SPLIT = 11
SHARE_CHANGE_CATEGORIES = (2, 3, 5, 7, 8, 9, 10)

# Order of actions of one symbol and date: the file gives none, so values decide.
ACTION_ORDER = ("date", "category", "c1", "c2", "c3", "c4")

# Event names of the categories of the corporate-action file, 1 to 14.
CATEGORY_EVENTS = {
    1: "除权除息",
    2: "送配股上市",
    3: "非流通股上市",
    4: "未知股本变动",
    5: "股本变化",
    6: "增发新股",
    7: "股份回购",
    8: "增发新股上市",
    9: "转配股上市",
    10: "可转债上市",
    11: "扩缩股",
    12: "非流通股缩股",
    13: "送认购权证",
    14: "送认沽权证",
}

# Meaning of (c1, c2, c3, c4) per category.
_EX_RIGHTS_MEANING = ("分红", "配股价", "送转股", "配股")
_SHARE_MEANING = ("前流通盘", "前总股本", "后流通盘", "后总股本")
CATEGORY_MEANINGS = {
    1: _EX_RIGHTS_MEANING,
    2: _SHARE_MEANING,
    3: _SHARE_MEANING,
    4: ("", "", "", ""),
    5: _SHARE_MEANING,
    6: ("", "增发价", "增发数量", ""),
    7: _SHARE_MEANING,
    8: _SHARE_MEANING,
    9: _SHARE_MEANING,
    10: _SHARE_MEANING,
    11: ("", "", "比例", ""),
    12: ("", "", "比例", ""),
    13: ("行权价", "", "份数", ""),
    14: ("行权价", "", "份数", ""),
}


def decode_action_records(records: DataFrame) -> DataFrame:
    """Clear-text action records to the actions table.

    The symbol comes from the bare code alone (the record's market byte is not
    used); codes that resolve to no stock, etf or bstock and impossible dates
    drop the record. Repeated records are all kept.
    """
    symbol = resolve_code(F.col("code"))
    date = yyyymmdd_to_date(F.col("date_raw"))
    return records.select(
        F.col("category").cast("bigint").alias("category"),
        symbol.alias("symbol"),
        date.alias("date"),
        F.col("c1").cast("double").alias("c1"),
        F.col("c2").cast("double").alias("c2"),
        F.col("c3").cast("double").alias("c3"),
        F.col("c4").cast("double").alias("c4"),
    ).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def is_price_action():
    return (F.col("category") == EX_RIGHTS) | ((F.col("category") == SPLIT) & (F.col("c3") > 0))


def is_share_change():
    return F.col("category").isin(*SHARE_CHANGE_CATEGORIES)


def route_actions(actions: DataFrame) -> DataFrame:
    """Tag each action as ex_rights, split, share_change or ignored."""
    route = (
        F.when(F.col("category") == EX_RIGHTS, "ex_rights")
        .when((F.col("category") == SPLIT) & (F.col("c3") > 0), "split")
        .when(is_share_change(), "share_change")
        .otherwise("ignored")
    )
    return actions.withColumn("route", route)


def label_actions(actions: DataFrame) -> DataFrame:
    """Add the event name and the meaning of c1..c4 from the category dictionary.

    The dictionary has 14 entries, so it is a literal map evaluated in codegen
    rather than a join.
    """
    cat = F.col("category")
    events = F.create_map(*[x for k, v in CATEGORY_EVENTS.items() for x in (F.lit(k), F.lit(v))])
    cols = [F.try_element_at(events, cat).alias("event")]
    for i in range(4):
        meaning = F.create_map(*[x for k, v in CATEGORY_MEANINGS.items() for x in (F.lit(k), F.lit(v[i]))])
        cols.append(F.try_element_at(meaning, cat).alias(f"c{i + 1}_meaning"))
    return actions.select("*", *cols)


def align_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Forward as-of match of price actions to the symbol's first bar on or after them.

    Bars and actions are unioned and scanned per symbol in descending date order,
    bars before actions on a tie, carrying the latest bar date seen: a running
    frame, so the cost is one sort per symbol rather than a range join. Actions
    after the symbol's last bar get no bar and are dropped.
    """
    b = bars.select("symbol", "date").distinct().select(
        "symbol", "date", F.lit(0).alias("kind"), F.col("date").alias("bar_date"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("category", "bigint"), ("c1", "double"), ("c2", "double"), ("c3", "double"), ("c4", "double"))],
        F.lit(0).cast("bigint").alias("copies"),
    )
    # Repeated records are combined map-side and expanded after the scan, so
    # copies of one action never pile up in a symbol's window.
    a = (
        actions.where(is_price_action())
        .groupBy("symbol", "date", "category", "c1", "c2", "c3", "c4")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("symbol", "date", F.lit(1).alias("kind"), F.lit(None).cast("date").alias("bar_date"),
                "category", "c1", "c2", "c3", "c4", "copies")
    )
    w = (
        Window.partitionBy("symbol")
        .orderBy(F.col("date").desc(), F.col("kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        b.unionByName(a)
        .withColumn("bar_date", F.last("bar_date", ignorenulls=True).over(w))
        .where((F.col("kind") == 1) & F.col("bar_date").isNotNull())
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("symbol", "date", "category", "c1", "c2", "c3", "c4", "bar_date")
    )


def merge_actions(aligned: DataFrame) -> DataFrame:
    """One adjustment per (symbol, bar): summed cash, bonus and rights, the last
    positive rights price, and the product of split ratios (0 when none)."""
    ex = F.col("category") == EX_RIGHTS
    sp = (F.col("category") == SPLIT) & (F.col("c3") > 0)
    order = F.struct(*[F.col(c) for c in ACTION_ORDER])
    return aligned.groupBy("symbol", "bar_date").agg(
        F.coalesce(F.sum(F.when(ex, F.col("c1"))), F.lit(0.0)).alias("cash"),
        F.coalesce(F.sum(F.when(ex, F.col("c3"))), F.lit(0.0)).alias("bonus"),
        F.coalesce(F.sum(F.when(ex, F.col("c4"))), F.lit(0.0)).alias("rights"),
        F.coalesce(F.max_by(F.col("c2"), F.when(ex & (F.col("c2") > 0), order)), F.lit(0.0)).alias("rights_price"),
        F.coalesce(F.product(F.when(sp, F.col("c3"))), F.lit(0.0)).alias("split"),
    )


def ordered_actions(actions: DataFrame, symbol: str | None = None) -> DataFrame:
    """All actions, or one symbol's, in (symbol, date) order."""
    df = actions if symbol is None else actions.where(F.col("symbol") == symbol)
    return df.orderBy("symbol", "date", "category", "c1", "c2", "c3", "c4")


# The actions table in SQL for DuckDB, a test of the decoder with an independent engine.
ACTIONS_SQL = (
    "WITH r AS (SELECT category::BIGINT AS category, " + resolve_sql("code") + " AS symbol, "
    "date_raw // 10000 AS y, (date_raw % 10000) // 100 AS m, date_raw % 100 AS d, "
    "c1::DOUBLE AS c1, c2::DOUBLE AS c2, c3::DOUBLE AS c3, c4::DOUBLE AS c4 FROM action_records) "
    "SELECT category, symbol, (make_date(y::BIGINT, m::BIGINT, 1) + to_days((d - 1)::INTEGER))::DATE AS date, "
    "c1, c2, c3, c4 FROM r WHERE symbol IS NOT NULL AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND y >= 1"
)


def _labelled_actions_sql() -> str:
    def case(values: dict) -> str:
        whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in values.items())
        return f"CASE category {whens} END"

    cols = [case(CATEGORY_EVENTS) + " AS event"]
    for i in range(4):
        cols.append(case({k: v[i] for k, v in CATEGORY_MEANINGS.items()}) + f" AS c{i + 1}_meaning")
    return "SELECT *, " + ", ".join(cols) + " FROM (" + ACTIONS_SQL + ")"


# Labelled actions in SQL for DuckDB, to test the dictionary lookups with an independent engine.
LABELLED_ACTIONS_SQL = _labelled_actions_sql()
