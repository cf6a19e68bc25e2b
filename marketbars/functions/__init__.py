"""Column-expression rules: symbols, dates and rounding."""

from marketbars.functions.dates import is_weekend, packed_minute_date, yyyymmdd_to_date
from marketbars.functions.numeric import round_half_away, safe_div, to_f32
from marketbars.functions.symbols import (
    CLASS_RULES,
    divisor_of_class,
    is_symbol,
    market_prefix,
    price_divisor,
    resolve_code,
    symbol_class,
)

__all__ = [
    "CLASS_RULES",
    "divisor_of_class",
    "is_symbol",
    "is_weekend",
    "market_prefix",
    "packed_minute_date",
    "price_divisor",
    "resolve_code",
    "round_half_away",
    "safe_div",
    "symbol_class",
    "to_f32",
    "yyyymmdd_to_date",
]
