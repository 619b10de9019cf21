"""Analyses built on the break report: outcome counts, dashboards, rankings,
threshold sweeps, explanations of typical breaks, estimates and audit samples.

Each works on the report (one row per match group) or on the ledgers directly.
None sends a whole group through one task: counts and sums are hash aggregates
with partial aggregation, rankings use a bounded top-k, pairings are equi-joins on
the group keys, and the audit sample filters by a per-status threshold before
any sort.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import fill_ref
from ledgermatch.operators.alerts import is_critical
from ledgermatch.operators.match import decimal_literal, value_gap
from ledgermatch.schemas import (
    MATCH_KEY,
    MATCHED,
    MISSING_IN_BANK,
    MISSING_IN_EXCHANGE,
    QTY_MISMATCH,
    QTY_TOLERANCE,
    VALUE_MISMATCH,
    VALUE_SUM,
    VALUE_TOLERANCE,
)

def _zero_value() -> Column:
    return F.lit(0).cast(VALUE_SUM)


def _abs_sum(c: Column) -> Column:
    return F.coalesce(F.sum(F.abs(c)), _zero_value()).cast(VALUE_SUM)


def status_counts(report: DataFrame) -> DataFrame:
    """Rows and total absolute value difference per status that occurs."""
    return report.groupBy("recon_status").agg(
        F.count(F.lit(1)).alias("rows"), _abs_sum(F.col("value_diff")).alias("abs_value_diff")
    )


def breaks_by_product_day(report: DataFrame) -> DataFrame:
    """Outcome counts and absolute value difference per (product, trade_date)."""
    status = F.col("recon_status")
    return report.groupBy("product", "trade_date").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(status == MATCHED).alias("matched"),
        F.count_if(status == QTY_MISMATCH).alias("qty_mismatch"),
        F.count_if(status == VALUE_MISMATCH).alias("value_mismatch"),
        F.count_if(status == MISSING_IN_BANK).alias("missing_in_bank"),
        F.count_if(status == MISSING_IN_EXCHANGE).alias("missing_in_exchange"),
        _abs_sum(F.col("value_diff")).alias("abs_value_diff"),
    )


def top_value_breaks(report: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` groups with the largest absolute value difference, ranked 1..n.

    Ties go by product, counterparty (NULL last), trade_date, direction and status.
    ``orderBy().limit()`` plans as a top-k: every task keeps its own best ``n``
    rows and only those meet in the final merge; the rank is numbered over at
    most ``n`` rows.
    """
    order = [
        F.abs("value_diff").desc(),
        F.col("product").asc(),
        F.col("counterparty").asc_nulls_last(),
        F.col("trade_date").asc(),
        F.col("direction").asc(),
        F.col("recon_status").asc(),
    ]
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product",
        "counterparty",
        "trade_date",
        "direction",
        "value_diff",
        "quantity_diff",
        "recon_status",
    )


def alert_threshold_sweep(report: DataFrame, thresholds: Sequence = (0, 1, 10, 100, 1000, 10000)) -> DataFrame:
    """Alerts and absolute money per candidate threshold, all thresholds in one pass."""
    status = F.col("recon_status")
    diff = F.col("value_diff")
    aggs = []
    for i, t in enumerate(thresholds):
        hit = is_critical(diff, status, t)
        aggs += [
            F.count_if(hit).alias(f"a{i}"),
            F.coalesce(F.sum(F.when(hit, F.abs(diff))), _zero_value()).cast(VALUE_SUM).alias(f"m{i}"),
        ]
    one_row = report.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(Decimal(str(t))).cast("decimal(10,2)").alias("threshold"),
                F.col(f"a{i}").alias("alerts"),
                F.col(f"m{i}").alias("abs_amount"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return one_row.select(F.inline(entries))


def alerts_by_counterparty(alerts: DataFrame) -> DataFrame:
    """Critical alerts per counterparty (NULL is one group), by kind and money."""
    status = F.col("status")
    return alerts.groupBy("counterparty").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(status == MISSING_IN_BANK).alias("missing_in_bank"),
        F.count_if(status == MISSING_IN_EXCHANGE).alias("missing_in_exchange"),
        _abs_sum(F.col("amount_diff")).alias("abs_amount"),
    )


def _one_sided_pairs(broken: DataFrame, keys: Sequence[str], bank: Sequence[str], exchange: Sequence[str]) -> DataFrame:
    """Bank and exchange groups that miss their other side and agree in ``keys``, as one
    row with the ``bank`` and ``exchange`` columns.

    Each side has at most one group for a key, so one aggregate over the report brings
    them together and the report is built once."""
    sides = {MISSING_IN_EXCHANGE: bank, MISSING_IN_BANK: exchange}
    both = broken.where(F.col("recon_status").isin(*sides)).groupBy(*keys).agg(
        *[F.count_if(F.col("recon_status") == status).alias(f"groups {status}") for status in sides],
        *[F.max(F.when(F.col("recon_status") == status, F.col(c))).alias(c) for status, columns in sides.items() for c in columns],
    )
    for status in sides:
        both = both.where(F.col(f"groups {status}") > 0)
    return both.select(*keys, *bank, *exchange)


def _totals_agree(qty_tolerance: Decimal, value_tolerance: Decimal) -> Column:
    return (F.abs(F.col("bank_quantity") - F.col("exchange_quantity")) <= decimal_literal(qty_tolerance)) & (
        F.abs(value_gap("bank_value", "exchange_value")) <= decimal_literal(value_tolerance)
    )


def date_shift_pairs(
    report: DataFrame, qty_tolerance: Decimal = QTY_TOLERANCE, value_tolerance: Decimal = VALUE_TOLERANCE
) -> DataFrame:
    """Pairs of a bank group missing on the exchange and an equal exchange group one
    day earlier, same product, direction and non-NULL counterparty - the signature
    of a trade dated by the UTC day instead of the Sydney day."""
    exchange_date = F.when(F.col("recon_status") == MISSING_IN_EXCHANGE, F.date_sub("trade_date", 1)).otherwise(F.col("trade_date"))
    pairs = _one_sided_pairs(
        report.where(F.col("counterparty").isNotNull()).withColumn("exchange_date", exchange_date),
        ["product", "counterparty", "direction", "exchange_date"],
        ["bank_quantity", "bank_value", "bank_refs"],
        ["exchange_quantity", "exchange_value", "exch_refs"],
    )
    return pairs.where(_totals_agree(qty_tolerance, value_tolerance)).select(
        "product",
        "counterparty",
        "direction",
        F.date_add("exchange_date", 1).alias("bank_date"),
        "exchange_date",
        F.col("bank_quantity").alias("quantity"),
        "bank_refs",
        "exch_refs",
    )


def null_counterparty_pairs(
    report: DataFrame, qty_tolerance: Decimal = QTY_TOLERANCE, value_tolerance: Decimal = VALUE_TOLERANCE
) -> DataFrame:
    """Keys whose bank and exchange groups both lack a counterparty and so never
    pair, with both sides' totals and whether they would match."""
    keys = ["product", "trade_date", "direction"]
    pairs = _one_sided_pairs(
        report.where(F.col("counterparty").isNull()), keys, ["bank_quantity", "bank_value"], ["exchange_quantity", "exchange_value"]
    )
    return pairs.select(
        *keys,
        "bank_quantity",
        "exchange_quantity",
        "bank_value",
        "exchange_value",
        _totals_agree(qty_tolerance, value_tolerance).alias("would_match"),
    )


def price_break_detail(report: DataFrame) -> DataFrame:
    """Average price on each side of a value mismatch and the gap between them."""
    vm = report.where(F.col("recon_status") == VALUE_MISMATCH)
    bank_avg = F.when(
        F.col("bank_quantity") != 0, F.col("bank_value").cast("double") / F.col("bank_quantity").cast("double")
    )
    exch_avg = F.when(
        F.col("exchange_quantity") != 0,
        F.col("exchange_value").cast("double") / F.col("exchange_quantity").cast("double"),
    )
    # The difference of two averages would lose the digits that they share.
    quantity_part = exch_avg * F.col("quantity_diff").cast("double")
    gap = F.when(
        F.col("bank_quantity") != 0,
        (F.col("value_diff").cast("double") - quantity_part) / F.col("bank_quantity").cast("double"),
    )
    return vm.select(
        *MATCH_KEY,
        "bank_quantity",
        "value_diff",
        bank_avg.alias("bank_avg_price"),
        exch_avg.alias("exchange_avg_price"),
        gap.alias("price_gap"),
    )


def approx_break_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: exact count of broken groups and the approximate 50th, 90th and
    99th percentiles of their absolute value differences (rank error at most
    ``1/accuracy`` of the count)."""
    broken = report.where(F.col("recon_status") != MATCHED).select("product", F.abs("value_diff").alias("gap"))
    rough = F.col("gap").cast("double")
    found = broken.groupBy("product").agg(F.percentile_approx(rough, [0.5, 0.9, 0.99], accuracy).alias("q"))
    # The estimates are doubles of values in the report, whose exact digits are looked up.
    exact = [F.min(F.when(rough == F.col("q")[k], F.col("gap"))).cast(VALUE_SUM).alias(p) for k, p in enumerate(("p50", "p90", "p99"))]
    return broken.join(found, "product").groupBy("product").agg(F.count(F.lit(1)).alias("breaks"), *exact)


def approx_distinct_counterparties(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product and calendar month of the exchange ledger: exact trade count and
    a HyperLogLog++ estimate of distinct non-NULL counterparties."""
    month = F.trunc(F.col("trade_date_utc").cast("date"), "month")
    return trades.groupBy("product", month.alias("month")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.approx_count_distinct("counterparty", rsd).alias("counterparties"),
    )


def _uniform(cols: Sequence[str], seed: int) -> Column:
    """A deterministic uniform number in [0, 1) per row from a hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def audit_sample(report: DataFrame, k: int = 25, seed: int | None = None) -> DataFrame:
    """A uniform random sample without replacement of ``min(k, n)`` report rows per
    status, ``n`` being the rows with that status.

    Each row gets a uniform key from a seeded hash of its group key; the sample is the
    ``k`` smallest keys per status. Spark keeps ``k`` rows per status and task before it
    shuffles them.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    w = Window.partitionBy("recon_status").orderBy("_u", *MATCH_KEY)
    keyed = report.withColumn("_u", _uniform(MATCH_KEY + ["recon_status"], seed))
    picked = keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return picked.select(
        *MATCH_KEY,
        "bank_quantity",
        "exchange_quantity",
        "value_diff",
        "bank_refs",
        "exch_refs",
        "recon_status",
    )


def unmatched_bank_fills(fills: DataFrame, report: DataFrame) -> DataFrame:
    """Every stored fill whose bank group did not match, with the group's status.

    Fills with a NULL counterparty never pair, so their group is always missing on
    the exchange; they skip the join. The rest join the report's non-matched bank
    groups on the four keys (adaptive execution splits a hot key's partition)."""
    cols = [
        "trade_number",
        "fill_sequence",
        "product",
        "counterparty",
        F.col("trade_date_aest").alias("trade_date"),
        "direction",
        "quantity",
        "total_value",
    ]
    groups = report.where(
        F.col("recon_status").isin(MISSING_IN_EXCHANGE, QTY_MISMATCH, VALUE_MISMATCH)
        & F.col("counterparty").isNotNull()
    ).select(*MATCH_KEY, "recon_status")
    keyed = fills.where(F.col("counterparty").isNotNull()).select(*cols)
    joined = keyed.join(groups, MATCH_KEY)
    orphans = fills.where(F.col("counterparty").isNull()).select(
        *cols, F.lit(MISSING_IN_EXCHANGE).alias("recon_status")
    )
    out = [
        "trade_number",
        "fill_sequence",
        "product",
        "counterparty",
        "trade_date",
        "direction",
        "quantity",
        "total_value",
        "recon_status",
    ]
    return joined.select(*out).unionByName(orphans.select(*out))


def unmatched_exchange_trades(trades: DataFrame, report: DataFrame) -> DataFrame:
    """Every stored exchange trade whose group did not match, with the group's status
    (UTC calendar dates)."""
    cols = [
        "unique_id",
        "product",
        "counterparty",
        F.col("trade_date_utc").cast("date").alias("trade_date"),
        "direction",
        "quantity",
        "trade_price",
    ]
    groups = report.where(
        F.col("recon_status").isin(MISSING_IN_BANK, QTY_MISMATCH, VALUE_MISMATCH) & F.col("counterparty").isNotNull()
    ).select(*MATCH_KEY, "recon_status")
    keyed = trades.where(F.col("counterparty").isNotNull()).select(*cols)
    joined = keyed.join(groups, MATCH_KEY)
    orphans = trades.where(F.col("counterparty").isNull()).select(*cols, F.lit(MISSING_IN_BANK).alias("recon_status"))
    out = [
        "unique_id",
        "product",
        "counterparty",
        "trade_date",
        "direction",
        "quantity",
        "trade_price",
        "recon_status",
    ]
    return joined.select(*out).unionByName(orphans.select(*out))


def control_totals(fills: DataFrame, trades: DataFrame, report: DataFrame) -> DataFrame:
    """Ledger totals and report totals side by side in one row.

    The three inputs are projected to a common shape and unioned, so one global
    aggregate computes all ten figures; no join is needed."""
    q4, v8 = "decimal(38,4)", VALUE_SUM
    null4, null8 = F.lit(None).cast(q4), F.lit(None).cast(v8)
    names = ["bq", "bv", "eq", "ev", "rbq", "rbv", "req", "rev", "b", "e"]

    def row(**given):
        out = []
        for n in names:
            default = F.lit(0).cast("long") if n in ("b", "e") else (null8 if n.endswith("v") else null4)
            out.append(given.get(n, default).alias(n))
        return out

    abs_q = F.abs("quantity")
    parts = [
        fills.select(*row(bq=F.col("quantity").cast(q4), bv=F.col("total_value").cast(v8), b=F.lit(1).cast("long"))),
        trades.select(
            *row(eq=abs_q.cast(q4), ev=(F.col("trade_price") * abs_q).cast(v8), e=F.lit(1).cast("long"))
        ),
        report.select(
            *row(
                rbq=F.col("bank_quantity").cast(q4),
                rbv=F.col("bank_value").cast(v8),
                req=F.col("exchange_quantity").cast(q4),
                rev=F.col("exchange_value").cast(v8),
            )
        ),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def total(n, t):
        return F.coalesce(F.sum(n), F.lit(0).cast(t)).cast(t)

    return u.agg(
        F.sum("b").cast("bigint").alias("bank_rows"),
        F.sum("e").cast("bigint").alias("exchange_rows"),
        total("bq", q4).alias("ledger_bank_quantity"),
        total("rbq", q4).alias("report_bank_quantity"),
        total("bv", v8).alias("ledger_bank_value"),
        total("rbv", v8).alias("report_bank_value"),
        total("eq", q4).alias("ledger_exchange_quantity"),
        total("req", q4).alias("report_exchange_quantity"),
        total("ev", v8).alias("ledger_exchange_value"),
        total("rev", v8).alias("report_exchange_value"),
    ).select(
        F.coalesce("bank_rows", F.lit(0).cast("bigint")).alias("bank_rows"),
        F.coalesce("exchange_rows", F.lit(0).cast("bigint")).alias("exchange_rows"),
        "ledger_bank_quantity",
        "report_bank_quantity",
        "ledger_bank_value",
        "report_bank_value",
        "ledger_exchange_quantity",
        "report_exchange_quantity",
        "ledger_exchange_value",
        "report_exchange_value",
    )


def quantity_sign_check(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Stored trades whose quantity sign breaks the ledger's convention: bank
    quantities positive; exchange buys positive and sells negative."""
    bank = fills.where(F.col("quantity") <= 0).select(
        F.lit("BANK").alias("side"),
        fill_ref("trade_number", "fill_sequence").alias("ref"),
        "product",
        "direction",
        "quantity",
    )
    q, d = F.col("quantity"), F.col("direction")
    exchange = trades.where((q == 0) | ((d == "SELL") & (q > 0)) | ((d == "BUY") & (q < 0))).select(
        F.lit("EXCHANGE").alias("side"), F.col("unique_id").alias("ref"), "product", "direction", "quantity"
    )
    return bank.unionByName(exchange)


def status_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose statuses differ between two reports (two NULL counterparties count
    as equal). One aggregate over both reports, no join: each side's statuses are
    sorted and joined by ``', '``, NULL when the key is absent on that side."""
    tagged = before.select(*MATCH_KEY, "recon_status", F.lit(True).alias("_before")).unionByName(
        after.select(*MATCH_KEY, "recon_status", F.lit(False).alias("_before"))
    )

    def statuses(flag: Column) -> Column:
        lst = F.sort_array(F.collect_list(F.when(flag, F.col("recon_status"))))
        return F.when(F.size(lst) > 0, F.array_join(lst, ", "))

    g = tagged.groupBy(*MATCH_KEY).agg(
        statuses(F.col("_before")).alias("status_before"), statuses(~F.col("_before")).alias("status_after")
    )
    return g.where(~F.col("status_before").eqNullSafe(F.col("status_after")))


__all__ = [
    "alert_threshold_sweep",
    "alerts_by_counterparty",
    "approx_break_quantiles",
    "approx_distinct_counterparties",
    "audit_sample",
    "breaks_by_product_day",
    "control_totals",
    "date_shift_pairs",
    "null_counterparty_pairs",
    "price_break_detail",
    "quantity_sign_check",
    "status_counts",
    "status_delta",
    "top_value_breaks",
    "unmatched_bank_fills",
    "unmatched_exchange_trades",
]
