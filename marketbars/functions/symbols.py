"""Symbol rules as column expressions.

A symbol is a market prefix (``sh``, ``sz``, ``bj``) followed by digits. Its class
comes from the longest matching (market, digit prefix) rule; the price divisor of
the vendor's integer prices follows from the class. Every rule is compiled into a
literal map lookup, so classification runs inside whole-stage codegen and never
needs a join or a shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

STOCK, BSTOCK, ETF, INDEX, BLOCK, UNKNOWN = "stock", "bstock", "etf", "index", "block", "unknown"

# Class rules: (market, digit prefix, class). The longest matching prefix wins.
CLASS_RULES: tuple[tuple[str, str, str], ...] = (
    ("sh", "600", STOCK), ("sh", "601", STOCK), ("sh", "603", STOCK),
    ("sh", "605", STOCK), ("sh", "688", STOCK), ("sh", "689", STOCK),
    ("sh", "900", BSTOCK),
    ("sh", "000", INDEX),
    ("sh", "880", BLOCK), ("sh", "881", BLOCK),
    ("sh", "50", ETF), ("sh", "51", ETF), ("sh", "52", ETF),
    ("sh", "53", ETF), ("sh", "56", ETF), ("sh", "58", ETF),
    ("sz", "000", STOCK), ("sz", "001", STOCK), ("sz", "002", STOCK),
    ("sz", "003", STOCK), ("sz", "300", STOCK), ("sz", "301", STOCK),
    ("sz", "302", STOCK),
    ("sz", "20", BSTOCK),
    ("sz", "399", INDEX),
    ("sz", "15", ETF), ("sz", "16", ETF), ("sz", "18", ETF),
    ("bj", "43", STOCK), ("bj", "83", STOCK), ("bj", "87", STOCK),
    ("bj", "88", STOCK), ("bj", "920", STOCK),
    ("bj", "899", INDEX),
)

# Classes whose vendor prices are stored in thousandths; all others in hundredths.
THOUSANDTH_CLASSES = (ETF, BSTOCK)

# Market ids of the vendor's listings: 0 Shenzhen, 1 Shanghai, 2 Beijing.
MARKET_IDS = {0: "sz", 1: "sh", 2: "bj"}

SYMBOL_PATTERN = r"^(sh|sz|bj)[0-9]+$"

_PREFIX_LENGTHS = sorted({len(m) + len(p) for m, p, _ in CLASS_RULES}, reverse=True)
_RESOLVE_LENGTHS = sorted({len(p) for _, p, c in CLASS_RULES if c in (STOCK, ETF, BSTOCK)}, reverse=True)


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(pairs.items())))


def symbol_class(symbol: Column | str) -> Column:
    """Class of a full symbol by the longest matching prefix rule, else ``unknown``."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    rules = _literal_map({m + p: c for m, p, c in CLASS_RULES})
    lookups = [F.try_element_at(rules, F.substring(s, 1, n)) for n in _PREFIX_LENGTHS]
    return F.coalesce(*lookups, F.lit(UNKNOWN))


def price_divisor(symbol: Column | str) -> Column:
    """Divisor turning the vendor's integer prices of a symbol into prices."""
    return F.when(symbol_class(symbol).isin(*THOUSANDTH_CLASSES), F.lit(1000.0)).otherwise(F.lit(100.0))


def divisor_of_class(cls: Column | str) -> Column:
    c = F.col(cls) if isinstance(cls, str) else cls
    return F.when(c.isin(*THOUSANDTH_CLASSES), F.lit(1000.0)).otherwise(F.lit(100.0))


def resolve_code(code: Column | str) -> Column:
    """Full symbol of a bare code using only the stock, etf and bstock rules.

    Index and block rules are left out, so ``000...`` always resolves to Shenzhen.
    A code matching no rule gives null.
    """
    c = F.col(code) if isinstance(code, str) else code
    markets = _literal_map({p: m for m, p, cls in CLASS_RULES if cls in (STOCK, ETF, BSTOCK)})
    lookups = [F.try_element_at(markets, F.substring(c, 1, n)) for n in _RESOLVE_LENGTHS]
    market = F.coalesce(*lookups)
    return F.when(market.isNotNull(), F.concat(market, c))


def market_prefix(market_id: Column | str, default: str | None = None) -> Column:
    """Market prefix of a vendor market id; unknown ids give ``default``."""
    m = F.col(market_id) if isinstance(market_id, str) else market_id
    expr = F.when(m == 0, F.lit("sz")).when(m == 1, F.lit("sh")).when(m == 2, F.lit("bj"))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def is_symbol(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(SYMBOL_PATTERN)


def class_sql(symbol_sql: str) -> str:
    """The class rule as a SQL CASE expression (longest prefix first), for test SQL."""
    rules = sorted(((m + p, c) for m, p, c in CLASS_RULES), key=lambda r: -len(r[0]))
    whens = " ".join(f"WHEN starts_with({symbol_sql}, '{pre}') THEN '{c}'" for pre, c in rules)
    return f"(CASE WHEN length({symbol_sql}) < 3 THEN '{UNKNOWN}' {whens} ELSE '{UNKNOWN}' END)"


def resolve_sql(code_sql: str) -> str:
    """Bare code to symbol as a SQL expression (stock, etf and bstock rules only)."""
    rules = sorted(((p, m) for m, p, c in CLASS_RULES if c in (STOCK, ETF, BSTOCK)), key=lambda r: -len(r[0]))
    whens = " ".join(f"WHEN starts_with({code_sql}, '{p}') THEN '{m}' || {code_sql}" for p, m in rules)
    return f"(CASE {whens} END)"
