"""The break report: full outer join of the two ledgers' group totals and a status
per group.

Plan shape: one aggregate per ledger, each shuffling on the four match keys, then a
sort-merge full outer join that reuses both shuffles. Keys are compared with
ordinary equality, so a NULL counterparty never pairs - the same trade with no
counterparty on both sides shows as two one-sided rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import exchange_trade_date, timestamp_literal
from ledgermatch.operators.aggregate import bank_totals, exchange_totals
from ledgermatch.schemas import (
    MATCH_KEY,
    MATCHED,
    MISSING_IN_BANK,
    MISSING_IN_EXCHANGE,
    QTY_MISMATCH,
    QTY_SUM,
    QTY_TOLERANCE,
    VALUE_MISMATCH,
    VALUE_OPERAND,
    VALUE_SUM,
    VALUE_TOLERANCE,
)


def decimal_literal(value: Decimal | str | float, scale: int = 8) -> Column:
    """A decimal literal, so tolerance tests never go through floating point."""
    value = Decimal(str(value))
    digits = max(len(value.as_tuple().digits), 1)
    return F.lit(value).cast(f"decimal({min(38, digits + scale)},{scale})")


def value_gap(bank_value: Column | str, exchange_value: Column | str) -> Column:
    """Bank value minus exchange value with all decimals; subtracting the two sums as
    they are would round the result."""
    bank, exchange = (F.col(v) if isinstance(v, str) else v for v in (bank_value, exchange_value))
    return bank.cast(VALUE_OPERAND) - exchange.cast(VALUE_OPERAND)


def recon_status(
    has_bank: Column,
    has_exchange: Column,
    quantity_diff: Column,
    value_diff: Column,
    qty_tolerance: Decimal = QTY_TOLERANCE,
    value_tolerance: Decimal = VALUE_TOLERANCE,
) -> Column:
    """The first rule that holds: missing in bank, missing in exchange, quantity
    difference above ``qty_tolerance``, value difference above ``value_tolerance``,
    else matched. Both tolerances are strict."""
    return (
        F.when(~has_bank, F.lit(MISSING_IN_BANK))
        .when(~has_exchange, F.lit(MISSING_IN_EXCHANGE))
        .when(F.abs(quantity_diff) > decimal_literal(qty_tolerance), F.lit(QTY_MISMATCH))
        .when(F.abs(value_diff) > decimal_literal(value_tolerance), F.lit(VALUE_MISMATCH))
        .otherwise(F.lit(MATCHED))
    )


def pair_groups(bank: DataFrame, exchange: DataFrame) -> DataFrame:
    """Full outer equi-join of bank and exchange groups on the four match keys; the
    key columns come from whichever side is present."""
    return bank.join(exchange, MATCH_KEY, "full")


def reconcile_totals(
    bank: DataFrame,
    exchange: DataFrame,
    qty_tolerance: Decimal = QTY_TOLERANCE,
    value_tolerance: Decimal = VALUE_TOLERANCE,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows from already aggregated sides (see :mod:`.aggregate`)."""
    j = pair_groups(bank, exchange)
    has_bank = F.col("bank_record_count").isNotNull()
    has_exchange = F.col("exch_record_count").isNotNull()
    zero_qty = F.lit(0).cast(QTY_SUM)
    zero_value = F.lit(0).cast(VALUE_SUM)
    bank_quantity = F.coalesce(F.col("bank_qty"), zero_qty)
    exchange_quantity = F.coalesce(F.col("exch_qty"), zero_qty)
    bank_value = F.coalesce(F.col("bank_value").cast(VALUE_SUM), zero_value)
    exchange_value = F.coalesce(F.col("exch_value").cast(VALUE_SUM), zero_value)
    quantity_diff = bank_quantity - exchange_quantity
    value_diff = value_gap(bank_value, exchange_value)
    cols = [
        *MATCH_KEY,
        bank_quantity.alias("bank_quantity"),
        exchange_quantity.alias("exchange_quantity"),
        quantity_diff.alias("quantity_diff"),
        bank_value.alias("bank_value"),
        exchange_value.alias("exchange_value"),
        value_diff.alias("value_diff"),
    ]
    if "bank_refs" in bank.columns and "exch_refs" in exchange.columns:
        cols += ["bank_refs", "exch_refs"]
    cols.append(
        recon_status(has_bank, has_exchange, quantity_diff, value_diff, qty_tolerance, value_tolerance).alias(
            "recon_status"
        )
    )
    cols += list(extra)
    return j.select(*cols)


def reconcile(
    fills: DataFrame,
    trades: DataFrame,
    qty_tolerance: Decimal = QTY_TOLERANCE,
    value_tolerance: Decimal = VALUE_TOLERANCE,
    exchange_tz: str = "UTC",
    with_refs: bool = True,
    with_counts: bool = False,
) -> DataFrame:
    """The break report of a fill ledger against an exchange ledger.

    One row per bank or exchange group of (product, counterparty, trade_date,
    direction): zero-filled totals, bank-minus-exchange differences, sorted refs
    and ``recon_status``. Bank days are ``trade_date_aest``; exchange days are the
    calendar dates of ``trade_date_utc`` under ``exchange_tz``.
    ``with_counts`` adds ``bank_record_count`` and ``exch_record_count`` (0 for an
    absent side).
    """
    bank = bank_totals(fills, with_refs)
    exchange = exchange_totals(trades, exchange_tz, with_refs)
    extra: tuple = ()
    if with_counts:
        extra = (
            F.coalesce(F.col("bank_record_count"), F.lit(0).cast("bigint")).alias("bank_record_count"),
            F.coalesce(F.col("exch_record_count"), F.lit(0).cast("bigint")).alias("exch_record_count"),
        )
    return reconcile_totals(bank, exchange, qty_tolerance, value_tolerance, extra)


def reconcile_day(
    fills: DataFrame,
    trades: DataFrame,
    day: dt.date,
    qty_tolerance: Decimal = QTY_TOLERANCE,
    value_tolerance: Decimal = VALUE_TOLERANCE,
) -> DataFrame:
    """The break report for one trade date, UTC exchange dating.

    Both ledgers are filtered before aggregation - a filter on the merged key
    would not pass below the full outer join - and the exchange filter is a
    half-open range on ``trade_date_utc`` so it reaches the Parquet scan."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    bank_side = fills.where(F.col("trade_date_aest") == F.lit(day))
    exchange_side = trades.where(
        (F.col("trade_date_utc") >= timestamp_literal(start))
        & (F.col("trade_date_utc") < timestamp_literal(end))
    )
    return reconcile(bank_side, exchange_side, qty_tolerance, value_tolerance)


def match_presence(fills: DataFrame, trades: DataFrame, exchange_tz: str = "UTC") -> DataFrame:
    """Which side each match key has: the distinct bank and exchange groups joined
    on equal non-NULL keys, with ``has_bank`` and ``has_exchange``."""
    bank = fills.select(
        "product", "counterparty", F.col("trade_date_aest").alias("trade_date"), "direction"
    ).distinct().withColumn("_bank", F.lit(True))
    exchange = trades.select(
        "product",
        "counterparty",
        exchange_trade_date("trade_date_utc", exchange_tz).alias("trade_date"),
        "direction",
    ).distinct().withColumn("_exchange", F.lit(True))
    j = pair_groups(bank, exchange)
    return j.select(
        *MATCH_KEY,
        F.coalesce(F.col("_bank"), F.lit(False)).alias("has_bank"),
        F.coalesce(F.col("_exchange"), F.lit(False)).alias("has_exchange"),
    )
