"""Pair one-sided breaks across neighbouring days, round after round.

A bank group missing on the exchange and an exchange group missing in the bank
are candidates when product, direction and (non-NULL) counterparty agree, their
days are at most ``max_days`` apart, quantities agree within ``qty_tolerance`` and
values within the larger of ``value_tolerance`` and ``rel_value_tolerance`` of the
larger value. Each round every remaining break names its best candidate (smallest
value difference, then nearest day, then references); pairs that name each other
are matched and leave the pool. Rounds repeat until none forms - the globally best
remaining edge is always mutual, so every round with candidates matches at least
one pair.

Candidates come from an equi-join on (product, counterparty, direction, day) after
listing each bank break's ``2 * max_days`` neighbouring days: each break has at
most that many candidates, because a report holds one group per key and side.
Rounds work on the checkpointed candidate edges, so lineage stays short.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.match import value_gap
from ledgermatch.schemas import MISSING_IN_BANK, MISSING_IN_EXCHANGE


def candidate_edges(
    report: DataFrame,
    max_days: int = 1,
    qty_tolerance: Decimal = Decimal("0.0001"),
    value_tolerance: Decimal = Decimal("0.01"),
    rel_value_tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    side = ["product", "counterparty", "direction"]
    bank = report.where((F.col("recon_status") == MISSING_IN_EXCHANGE) & F.col("counterparty").isNotNull()).select(
        *side,
        F.col("trade_date").alias("bank_date"),
        F.col("bank_quantity").alias("quantity"),
        "bank_value",
        "bank_refs",
    )
    shifts = [d for d in range(-max_days, max_days + 1) if d != 0]
    bank = bank.withColumn(
        "exchange_date", F.explode(F.array(*[F.date_add("bank_date", d) for d in shifts]))
    )
    exch = report.where((F.col("recon_status") == MISSING_IN_BANK) & F.col("counterparty").isNotNull()).select(
        *side,
        F.col("trade_date").alias("exchange_date"),
        F.col("exchange_quantity"),
        "exchange_value",
        "exch_refs",
    )
    e = bank.join(exch, [*side, "exchange_date"])
    value_diff = value_gap("bank_value", "exchange_value")
    limit = F.greatest(
        F.lit(value_tolerance).cast("decimal(38,8)"),
        F.lit(rel_value_tolerance).cast("decimal(10,6)") * F.greatest(F.abs("bank_value"), F.abs("exchange_value")),
    )
    return e.where(
        (F.abs(F.col("quantity") - F.col("exchange_quantity")) <= F.lit(qty_tolerance).cast("decimal(10,4)"))
        & (F.abs(value_diff) <= limit)
    ).select(
        *side,
        "bank_date",
        "exchange_date",
        "quantity",
        "exchange_quantity",
        "bank_value",
        "exchange_value",
        value_diff.cast("decimal(38,8)").alias("value_diff"),
        "bank_refs",
        "exch_refs",
    )


def match_breaks(edges: DataFrame) -> DataFrame:
    """Mutual-best matching over candidate ``edges``, round by round; returns the
    matched edges with their ``round``."""
    score = F.struct(
        F.abs("value_diff").alias("v"),
        F.abs(F.datediff("bank_date", "exchange_date")).alias("d"),
        F.col("bank_refs"),
        F.col("exch_refs"),
    )
    remaining = edges.withColumn("_score", score).checkpoint()
    matched = None
    for rnd in count(1):
        best_b = remaining.groupBy("bank_refs").agg(F.min("_score").alias("_bb"))
        best_e = remaining.groupBy("exch_refs").agg(F.min("_score").alias("_be"))
        pairs = (
            remaining.join(best_b, "bank_refs")
            .join(best_e, "exch_refs")
            .where((F.col("_score") == F.col("_bb")) & (F.col("_score") == F.col("_be")))
            .drop("_bb", "_be")
            .withColumn("round", F.lit(rnd))
            .checkpoint()
        )
        if pairs.isEmpty():
            break
        matched = pairs if matched is None else matched.unionByName(pairs)
        remaining = (
            remaining.join(pairs.select("bank_refs"), "bank_refs", "left_anti")
            .join(pairs.select("exch_refs"), "exch_refs", "left_anti")
            .checkpoint()
        )
    if matched is None:
        return edges.limit(0).withColumn("round", F.lit(0))
    return matched.drop("_score")
