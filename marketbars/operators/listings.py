"""Symbol names, block info and block members from landed listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.symbols import class_sql as symbol_class_sql
from marketbars.functions.symbols import market_prefix, symbol_class

NAMED_CLASSES = ("stock", "bstock", "etf", "index")
BLOCK_LIST_TYPES = (3, 4, 5, 7, 8, 9)

# Stored block_type and block_level of each list type: concept, style and region
# lists are level 1; the three research lists are levels 1, 2 and 3.
BLOCK_TYPES = {
    3: ("concept", 1),
    4: ("style", 1),
    5: ("region", 1),
    7: ("tdx_research", 1),
    8: ("tdx_research", 2),
    9: ("tdx_research", 3),
}

# Leading and trailing white space, Unicode separators (U+3000 among them) included.
_EDGE_SPACE = r"^[\s\p{Z}\u0085]+|[\s\p{Z}\u0085]+$"


def trim_text(c) -> F.Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def build_symbol_names(listings: DataFrame) -> DataFrame:
    """(symbol, name, class) of listed stocks, bstocks, etfs and indexes.

    Unknown markets and blank codes are dropped; a row listed twice stays twice.
    """
    prefix = market_prefix("market")
    rows = listings.where(prefix.isNotNull() & (F.trim(F.col("code")) != "")).select(
        F.concat(prefix, F.col("code")).alias("symbol"), trim_text(F.col("name")).alias("name")
    )
    return rows.withColumn("class", symbol_class("symbol")).where(F.col("class").isin(*NAMED_CLASSES))


def _block_type(t):
    names = F.create_map(*[x for k, (name, _) in BLOCK_TYPES.items() for x in (F.lit(k), F.lit(name))])
    return F.coalesce(F.try_element_at(names, t), F.lit("unknown"))


def _block_level(t):
    levels = F.create_map(*[x for k, (_, level) in BLOCK_TYPES.items() for x in (F.lit(k), F.lit(level))])
    return F.coalesce(F.try_element_at(levels, t), F.lit(1)).cast("bigint")


def build_block_info(block_listings: DataFrame) -> DataFrame:
    """One row per block: the listing row first by list type (3, 4, 5, 7, 8, 9)
    then by position. An unknown market is taken as Shanghai."""
    rows = block_listings.where(F.col("list_type").isin(*BLOCK_LIST_TYPES)).select(
        F.concat(market_prefix("market", default="sh"), F.col("code")).alias("block_code"),
        "list_type", "position", "name",
    )
    first = rows.groupBy("block_code").agg(
        F.min_by(F.struct("list_type", "name"), F.struct("list_type", "position")).alias("row")
    )
    t = F.col("row.list_type")
    return first.select(
        _block_type(t).alias("block_type"),
        trim_text(F.col("row.name")).alias("block_name"),
        F.col("block_code").alias("block_symbol"),
        "block_code",
        F.lit("").alias("parent_code"),
        _block_level(t).alias("block_level"),
    )


def build_block_members(members: DataFrame, block_listings: DataFrame) -> DataFrame:
    """Distinct (stock_symbol, block_code) pairs.

    Members of unknown markets are dropped. The block code gets the market of
    its listing row as chosen for the block info table; members of blocks with
    no listing are dropped.
    """
    blocks = block_listings.where(F.col("list_type").isin(*BLOCK_LIST_TYPES)).groupBy("code").agg(
        F.min_by(F.concat(market_prefix("market", default="sh"), F.col("code")), F.struct("list_type", "position"))
        .alias("full_code")
    )
    prefix = market_prefix("market")
    m = members.where(prefix.isNotNull()).select(
        F.concat(prefix, F.col("code")).alias("stock_symbol"), F.col("block_code").alias("code")
    )
    return m.join(blocks, "code", "inner").select("stock_symbol", F.col("full_code").alias("block_code")).distinct()


def listing_coverage(classes: DataFrame, names: DataFrame) -> DataFrame:
    """Symbols with bars but no name, or a name but no bars."""
    b = classes.select("symbol", F.col("class").alias("bar_class"), F.lit(True).alias("in_bars"))
    n = names.groupBy("symbol").agg(F.min("class").alias("name_class")).withColumn("in_names", F.lit(True))
    j = b.join(n, "symbol", "full")
    return j.where(F.col("in_bars").isNull() | F.col("in_names").isNull()).select(
        "symbol",
        F.coalesce("in_bars", F.lit(False)).alias("in_bars"),
        F.coalesce("in_names", F.lit(False)).alias("in_names"),
        F.coalesce("bar_class", "name_class").alias("class"),
    )


# The builders above in SQL for DuckDB, to test them with an independent engine.
_MARKET_SQL = "CASE market WHEN 0 THEN 'sz' WHEN 1 THEN 'sh' WHEN 2 THEN 'bj' END"
_TRIM_SQL = "regexp_replace({0}, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')"

SYMBOL_NAMES_SQL = (
    "WITH r AS (SELECT (" + _MARKET_SQL + ") || code AS symbol, " + _TRIM_SQL.format("name") + " AS name "
    "FROM symbol_listings WHERE market IN (0, 1, 2) AND trim(code) <> '') "
    "SELECT symbol, name, " + symbol_class_sql("symbol") + " AS class FROM r "
    "WHERE " + symbol_class_sql("symbol") + " IN ('stock', 'bstock', 'etf', 'index')"
)

BLOCK_INFO_SQL = (
    "WITH r AS (SELECT coalesce(" + _MARKET_SQL + ", 'sh') || code AS block_code, list_type, position, name "
    "FROM block_listings WHERE list_type IN (3, 4, 5, 7, 8, 9)), "
    "f AS (SELECT DISTINCT ON (block_code) * FROM r ORDER BY block_code, list_type, position) "
    "SELECT CASE list_type WHEN 3 THEN 'concept' WHEN 4 THEN 'style' WHEN 5 THEN 'region' "
    "ELSE 'tdx_research' END AS block_type, " + _TRIM_SQL.format("name") + " AS block_name, "
    "block_code AS block_symbol, block_code, '' AS parent_code, "
    "CASE list_type WHEN 8 THEN 2 WHEN 9 THEN 3 ELSE 1 END::BIGINT AS block_level FROM f"
)

BLOCK_MEMBERS_SQL = (
    "WITH b AS (SELECT DISTINCT ON (code) code, coalesce(" + _MARKET_SQL + ", 'sh') || code AS full_code "
    "FROM block_listings WHERE list_type IN (3, 4, 5, 7, 8, 9) ORDER BY code, list_type, position) "
    "SELECT DISTINCT (" + _MARKET_SQL.replace("CASE market", "CASE m.market") + ") || m.code AS stock_symbol, "
    "b.full_code AS block_code FROM block_members m JOIN b ON b.code = m.block_code "
    "WHERE m.market IN (0, 1, 2)"
)
