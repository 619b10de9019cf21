"""Parsing and validation of the bank's raw fill lines.

A raw line is ten text fields plus where it came from (``file_name``, ``line_no``,
``received_at``). :func:`parse_fill_lines` adds the typed values and a
``reject_reason`` that is NULL exactly for valid lines, so valid and rejected
lines come from one pass and split the input exactly. All parsing is built-in
Spark expressions evaluated inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import (
    at_most_four_decimals,
    exact_decimal_comma,
    exact_product,
    fill_ref,
    local_midnight_to_utc,
    null_token,
    parse_decimal_comma,
    parse_dmy_date,
    parse_fill_sequence,
)
from ledgermatch.schemas import BANK_ZONE, FILL_CSV_FIELDS, MONEY

LINE_ID = ["file_name", "line_no"]


def normalise_null_tokens(raw: DataFrame) -> DataFrame:
    """Each of the ten text fields NULL when it is a missing-value token, otherwise
    unchanged; matching is exact, so ``na`` or `` NA`` stay text."""
    return raw.select(*LINE_ID, *[null_token(f).alias(f) for f in FILL_CSV_FIELDS])


def fill_total_value(price: Column, quantity: Column) -> Column:
    """Price times quantity, both exactly as written, rounded half away from zero to
    4 decimals; NULL when either is missing or the result does not fit."""
    product = exact_product(exact_decimal_comma(price), exact_decimal_comma(quantity))
    both = parse_decimal_comma(price).isNotNull() & parse_decimal_comma(quantity).isNotNull()
    return F.when(both, product)


def parse_fill_lines(raw: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Raw lines with parsed values and a ``reject_reason`` (NULL when valid).

    Adds ``p_*`` columns: the ten fields typed, ``trade_date_utc`` (midnight of the
    trade day in ``zone``, as UTC), ``is_complete`` (price present) and
    ``total_value``. The raw text columns are kept unchanged.

    Parsing runs in three projections - missing-value tokens, typed values, then
    derived values and the reason - so each field is tokenised and matched once
    and every later step reads the result instead of repeating it.
    """
    tokens = raw.select("*", *[null_token(f).alias(f"t_{f}") for f in FILL_CSV_FIELDS])
    typed = tokens.select(
        "*",
        F.col("t_trade_number").alias("p_trade_number"),
        parse_fill_sequence("t_fill_sequence").alias("p_fill_sequence"),
        F.col("t_product").alias("p_product"),
        F.col("t_market").alias("p_market"),
        F.col("t_direction").alias("p_direction"),
        parse_decimal_comma("t_quantity").alias("p_quantity"),
        parse_decimal_comma("t_price").alias("p_price"),
        F.col("t_counterparty").alias("p_counterparty"),
        parse_decimal_comma("t_fee").alias("p_fee"),
        parse_dmy_date("t_trade_date_aest").alias("p_trade_date_aest"),
    )
    both = F.col("p_price").isNotNull() & F.col("p_quantity").isNotNull()
    parsed_whole = at_most_four_decimals("t_price") & at_most_four_decimals("t_quantity")
    # An SQL function of a lambda stays out of the generated code, which the long way would fill.
    texts = F.array(F.struct(F.col("t_price").alias("a"), F.col("t_quantity").alias("b")))
    longer = F.transform(texts, lambda t: exact_product(exact_decimal_comma(t["a"]), exact_decimal_comma(t["b"])))
    short = F.round(F.col("p_price") * F.col("p_quantity"), 4).try_cast(MONEY)
    total = F.when(both, F.when(parsed_whole, short).otherwise(F.get(longer, F.lit(0))))
    derived = typed.select(
        "*",
        local_midnight_to_utc("p_trade_date_aest", zone).alias("p_trade_date_utc"),
        F.col("p_price").isNotNull().alias("p_is_complete"),
        total.alias("p_total_value"),
    )
    t = {f: F.col(f"t_{f}") for f in FILL_CSV_FIELDS}
    reason = (
        F.when(t["trade_number"].isNull(), F.lit("missing trade_number"))
        .when(t["product"].isNull(), F.lit("missing product"))
        .when(t["direction"].isNull(), F.lit("missing direction"))
        .when(t["quantity"].isNull(), F.lit("missing quantity"))
        .when(t["trade_date_aest"].isNull(), F.lit("missing trade_date_aest"))
        .when(F.col("p_trade_date_aest").isNull(), F.lit("invalid trade_date_aest: not an existing day/month/year date"))
        .when(F.col("p_fill_sequence").isNull(), F.lit("invalid fill_sequence: not digits below 2^31"))
        .when(F.col("p_quantity").isNull(), F.lit("invalid quantity: not a decimal-comma number fitting decimal(15,4)"))
        .when(
            t["price"].isNotNull() & F.col("p_price").isNull(),
            F.lit("invalid price: not a decimal-comma number fitting decimal(15,4)"),
        )
        .when(
            t["fee"].isNotNull() & F.col("p_fee").isNull(),
            F.lit("invalid fee: not a decimal-comma number fitting decimal(15,4)"),
        )
        .when(
            F.col("p_price").isNotNull() & F.col("p_total_value").isNull(),
            F.lit("invalid total_value: price times quantity does not fit decimal(15,4)"),
        )
    )
    internal = [f"t_{f}" for f in FILL_CSV_FIELDS]
    return derived.select("*", reason.alias("reject_reason")).drop(*internal)


VALID_FILL_COLUMNS = [
    "trade_number",
    "fill_sequence",
    "product",
    "market",
    "direction",
    "quantity",
    "price",
    "counterparty",
    "fee",
    "trade_date_aest",
    "trade_date_utc",
    "is_complete",
    "total_value",
]


def keep_where(parsed: DataFrame, keep: Column, columns: list) -> DataFrame:
    """The rows of ``parsed`` where ``keep`` holds, projected to ``columns``.

    Written as a generator of zero or one row per line rather than a filter: the
    optimizer pushes a filter below the parsing projections and inlines every
    parser into its condition, which parses each line twice in one oversized
    generated method. A generator is not pushed down, so each line is parsed once.
    """
    return parsed.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def valid_fills(parsed: DataFrame) -> DataFrame:
    """Typed fills of the lines that pass validation, with their line id and arrival."""
    return keep_where(
        parsed,
        F.col("reject_reason").isNull(),
        [*LINE_ID, "received_at", *[F.col(f"p_{c}").alias(c) for c in VALID_FILL_COLUMNS]],
    )


def rejected_fill_lines(parsed: DataFrame) -> DataFrame:
    """Lines that fail validation, raw fields unchanged, with the first failed rule."""
    return keep_where(parsed, F.col("reject_reason").isNotNull(), [*LINE_ID, *FILL_CSV_FIELDS, "reject_reason"])


def incomplete_fills(valid: DataFrame) -> DataFrame:
    """Valid lines without a price, as ``<trade_number>-<fill_sequence>`` references."""
    return valid.where(F.col("price").isNull()).select(
        *LINE_ID, fill_ref("trade_number", "fill_sequence").alias("fill_ref")
    )


def completeness_flags(raw: DataFrame) -> DataFrame:
    """Per line: true when both quantity and price parse as numbers; never NULL."""
    flag = parse_decimal_comma("quantity").isNotNull() & parse_decimal_comma("price").isNotNull()
    return raw.select(*LINE_ID, flag.alias("is_complete"))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Lines and distinct files read, repeated, incomplete and invalid lines included."""
    return raw.agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_distinct("file_name").cast("bigint").alias("files_read")
    )


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def late_fill_lines(valid: DataFrame, days: int = 7) -> DataFrame:
    """Valid lines received more than ``days`` days after Sydney midnight of their
    trade day, with the whole days late."""
    late = _micros_between(F.col("trade_date_utc"), F.col("received_at"))
    return valid.where(late > F.lit(days * MICROS_PER_DAY)).select(
        *LINE_ID,
        "trade_number",
        "fill_sequence",
        "trade_date_aest",
        "received_at",
        F.floor(late / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late"),
    )
