"""Allocate bank fills to exchange trades within each match group.

Within a group (product, counterparty, day, direction) both sides are laid end to
end in a fixed order - fills by trade and fill number, trades by time and id - so
each fill and each trade covers an interval of the group's cumulative quantity. A
fill and a trade share exactly the overlap of their intervals: first in, first out,
splitting a fill or a trade where a boundary falls inside it.

Of two overlapping intervals one starts inside the other, so one ordered scan over
the starts, carrying the latest interval of each side, finds every pair. No group is
paired all-against-all, and a group holding a third of the rows is spread over many
tasks (see :mod:`.ordered`).

Quantities that find no partner - the excess of the larger side, fills or trades
in groups without a counterparty (such groups never pair) and non-positive bank
quantities - are reported as unallocated rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import exchange_trade_date, fill_ref
from ledgermatch.operators.ordered import scan_in_order
from ledgermatch.schemas import MATCH_KEY

QTY = "decimal(38,4)"
ORDER = ["at", "id", "part", "qty"]


def _entries(fills: DataFrame, trades: DataFrame, exchange_tz: str) -> DataFrame:
    """Fills (side B) and trades (side E) alike: group, reference, order and quantity.
    ``laid`` is the quantity that takes part in the allocation."""
    bank = fills.select(
        "product",
        "counterparty",
        F.col("trade_date_aest").alias("trade_date"),
        "direction",
        F.lit("B").alias("side"),
        fill_ref("trade_number", "fill_sequence").alias("ref"),
        F.lit(None).cast("timestamp_ntz").alias("at"),
        F.col("trade_number").alias("id"),
        F.col("fill_sequence").alias("part"),
        F.col("quantity").cast(QTY).alias("qty"),
    )
    exchange = trades.select(
        "product",
        "counterparty",
        exchange_trade_date("trade_date_utc", exchange_tz).alias("trade_date"),
        "direction",
        F.lit("E").alias("side"),
        F.col("unique_id").alias("ref"),
        F.col("trade_date_utc").alias("at"),
        F.col("unique_id").alias("id"),
        F.lit(0).alias("part"),
        F.abs("quantity").cast(QTY).alias("qty"),
    )
    pairs_up = reduce(and_, [F.col(k).isNotNull() for k in MATCH_KEY]) & (F.col("qty") > 0)
    return bank.unionByName(exchange).withColumn("laid", F.when(pairs_up, F.col("qty")).otherwise(F.lit(0)).cast(QTY))


def _shared_quantities(intervals: DataFrame) -> DataFrame:
    """One row per overlapping fill and trade.

    At equal positions trades come first, so a fill sees a trade that starts with it, and
    a trade only fills that started before it: each pair is found once, at the later start."""
    interval = F.struct("ref", "end")
    starts = intervals.where(F.col("laid") > 0).select(
        *MATCH_KEY,
        "start",
        (F.col("side") == "B").alias("is_fill"),
        F.when(F.col("side") == "B", interval).alias("fill"),
        F.when(F.col("side") == "E", interval).alias("trade"),
    )
    seen = scan_in_order(starts, MATCH_KEY, ["start", "is_fill"], carry=["fill", "trade"])
    shared = F.least("last_fill.end", "last_trade.end") - F.col("start")
    return seen.where(F.col("last_fill").isNotNull() & F.col("last_trade").isNotNull() & (shared > 0)).select(
        *MATCH_KEY,
        F.col("last_fill.ref").alias("fill_ref"),
        F.col("last_trade.ref").alias("unique_id"),
        shared.cast(QTY).alias("allocated_quantity"),
        F.lit("MATCHED").alias("allocation"),
    )


def _left_over(intervals: DataFrame) -> DataFrame:
    """What of each fill or trade lies beyond the other side's total."""
    totals = intervals.where(F.col("laid") > 0).groupBy(*MATCH_KEY).agg(
        F.sum(F.when(F.col("side") == "B", F.col("laid"))).alias("bank_total"),
        F.sum(F.when(F.col("side") == "E", F.col("laid"))).alias("exchange_total"),
    )
    is_fill = F.col("side") == "B"
    other = F.coalesce(F.when(is_fill, F.col("exchange_total")).otherwise(F.col("bank_total")), F.lit(0))
    paired = F.greatest(F.least(F.col("end"), other) - F.col("start"), F.lit(0))
    left = (F.col("qty") - F.when(F.col("laid") > 0, paired).otherwise(F.lit(0))).cast(QTY)
    return (
        intervals.join(totals, MATCH_KEY, "left")
        .where(left != 0)
        .select(
            *MATCH_KEY,
            F.when(is_fill, F.col("ref")).alias("fill_ref"),
            F.when(~is_fill, F.col("ref")).alias("unique_id"),
            left.alias("allocated_quantity"),
            F.when(is_fill, F.lit("BANK ONLY")).otherwise(F.lit("EXCHANGE ONLY")).alias("allocation"),
        )
    )


def allocate_fills(fills: DataFrame, trades: DataFrame, exchange_tz: str = "UTC") -> DataFrame:
    """Allocation rows: ``fill_ref``, ``unique_id`` and ``allocated_quantity`` per
    matched piece, plus unallocated remainders of either side (the other id NULL),
    with the group keys and ``allocation`` = ``MATCHED``, ``BANK ONLY`` or
    ``EXCHANGE ONLY``. The intervals are checkpointed, as three steps read them."""
    laid_out = scan_in_order(
        _entries(fills, trades, exchange_tz), [*MATCH_KEY, "side"], ORDER, value="laid", total_name="end"
    )
    intervals = laid_out.withColumn("start", (F.col("end") - F.col("laid")).cast(QTY)).checkpoint()
    return _shared_quantities(intervals).unionByName(_left_over(intervals))
