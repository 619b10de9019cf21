"""Column expressions shared by the operators. All are built-in Spark functions,
so they run inside whole-stage code generation with no Python in the task."""

from ledgermatch.functions.keys import clean_key, exchange_trade_date, timestamp_literal
from ledgermatch.functions.parsing import (
    at_most_four_decimals,
    exact_decimal_comma,
    exact_product,
    fill_ref,
    is_decimal_comma,
    local_midnight_to_utc,
    null_token,
    parse_decimal_comma,
    parse_dmy_date,
    parse_fill_sequence,
)

__all__ = [
    "clean_key",
    "exact_decimal_comma",
    "exact_product",
    "exchange_trade_date",
    "fill_ref",
    "is_decimal_comma",
    "local_midnight_to_utc",
    "null_token",
    "parse_decimal_comma",
    "parse_dmy_date",
    "parse_fill_sequence",
    "timestamp_literal",
]
