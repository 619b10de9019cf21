"""Group totals of each ledger per product, counterparty, trade date and direction.

Both are plain hash aggregates: partial sums and counts are taken in the scan
tasks before the shuffle, so a hot counterparty or product costs one row per
task, not one row per trade. Each output is hash-partitioned on the four keys,
which the break report's join reuses without another shuffle.

The reference lists (``bank_refs`` / ``exch_refs``) are the only part whose size
grows with a group; callers that do not select them pay nothing, since Catalyst
prunes unused aggregate expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import exchange_trade_date, fill_ref


def sorted_refs(ref: Column) -> Column:
    """All refs of the group in code-point order, joined by ``', '``."""
    return F.array_join(F.sort_array(F.collect_list(ref)), ", ")


def bank_totals(fills: DataFrame, with_refs: bool = True) -> DataFrame:
    """Per (product, counterparty, trade_date_aest, direction) of the fill ledger:
    ``bank_qty`` (signs kept), ``bank_value`` (sum of non-NULL total values, NULL when
    all are NULL), ``bank_record_count`` and ``bank_refs``."""
    aggs = [
        F.sum("quantity").alias("bank_qty"),
        F.sum("total_value").alias("bank_value"),
        F.count(F.lit(1)).alias("bank_record_count"),
    ]
    if with_refs:
        aggs.append(sorted_refs(fill_ref("trade_number", "fill_sequence")).alias("bank_refs"))
    return fills.groupBy(
        "product", "counterparty", F.col("trade_date_aest").alias("trade_date"), "direction"
    ).agg(*aggs)


def exchange_totals(trades: DataFrame, exchange_tz: str = "UTC", with_refs: bool = True) -> DataFrame:
    """Per (product, counterparty, exchange trade date, direction) of the exchange
    ledger: ``exch_qty`` = sum of absolute quantities, ``exch_value`` = exact sum of
    price times absolute quantity, ``exch_record_count`` and ``exch_refs``.

    The trade date is the calendar date of ``trade_date_utc`` under ``exchange_tz``
    (see :func:`ledgermatch.functions.exchange_trade_date`)."""
    abs_qty = F.abs("quantity")
    aggs = [
        F.sum(abs_qty).alias("exch_qty"),
        F.sum(F.col("trade_price") * abs_qty).alias("exch_value"),
        F.count(F.lit(1)).alias("exch_record_count"),
    ]
    if with_refs:
        aggs.append(sorted_refs(F.col("unique_id")).alias("exch_refs"))
    return trades.groupBy(
        "product",
        "counterparty",
        exchange_trade_date("trade_date_utc", exchange_tz).alias("trade_date"),
        "direction",
    ).agg(*aggs)
