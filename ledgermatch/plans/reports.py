"""Break reports of the stored ledgers and the views that explain them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import clean_key
from ledgermatch.operators import analysis
from ledgermatch.operators.aggregate import bank_totals, exchange_totals
from ledgermatch.operators.match import match_presence, reconcile, reconcile_day
from ledgermatch.plans.common import exchange_ledger, fill_ledger, stored_report
from ledgermatch.schemas import REPORT_COLUMNS
from ledgermatch.sources.tables import shared_dir


def register_views(spark: SparkSession, data_dir: str, exchange_tz: str = "UTC") -> None:
    """Register ``fill_ledger``, ``exchange_ledger`` and ``ledger_break_report`` as
    temporary views, so the report can be queried with ``spark.sql``. The report
    view is lazy: every query recomputes it from the current ledgers."""
    fills, trades = fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir)
    fills.createOrReplaceTempView("fill_ledger")
    trades.createOrReplaceTempView("exchange_ledger")
    reconcile(fills, trades, exchange_tz=exchange_tz).select(*REPORT_COLUMNS).createOrReplaceTempView(
        "ledger_break_report"
    )


def ledger_break_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of both stored ledgers per product, counterparty, day and direction,
    compared and classified; exchange trades dated by their UTC day."""
    return stored_report(spark, data_dir).select(*REPORT_COLUMNS)


def ledger_break_report_local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The break report with exchange trades dated by their Sydney day, so trades
    late in the UTC day meet the bank's day."""
    return stored_report(spark, data_dir, exchange_tz="Australia/Sydney").select(*REPORT_COLUMNS)


def ledger_break_report_fixed_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The break report with exchange times shifted by a fixed +10:00 before dating."""
    return stored_report(spark, data_dir, exchange_tz="+10:00").select(*REPORT_COLUMNS)


def daily_ledger_break_report(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """The break report for one trade date, as a daily run would produce it."""
    return reconcile_day(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), day).select(*REPORT_COLUMNS)


def cleaned_keys() -> dict[str, Column]:
    """The text keys trimmed, with single spaces and in upper case."""
    return {
        "product": clean_key("product"),
        "direction": clean_key("direction"),
        "counterparty": clean_key("counterparty", empty_as_null=True),
    }


def normalised_ledger_break_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The break report after cleaning product, counterparty and direction on both
    ledgers (trimmed, single spaces, upper case; an empty counterparty is NULL), so
    case and stray spaces no longer cause breaks."""
    fills = fill_ledger(spark, data_dir).withColumns(cleaned_keys())
    trades = exchange_ledger(spark, data_dir).withColumns(cleaned_keys())
    return reconcile(fills, trades).select(*REPORT_COLUMNS)


def bank_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bank fills totalled per product, counterparty, Sydney day and direction."""
    return bank_totals(fill_ledger(spark, data_dir))


def exchange_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored exchange trades totalled per product, counterparty, UTC day and direction."""
    return exchange_totals(exchange_ledger(spark, data_dir))


def full_outer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side - bank, exchange or both - each match key has."""
    return match_presence(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir))


def exchange_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored exchange trade's UTC calendar date, whatever the session zone."""
    return exchange_ledger(spark, data_dir).select("unique_id", F.col("trade_date_utc").cast("date").alias("trade_date"))


def report_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report group with its number of bank fills and exchange trades."""
    r = stored_report(spark, data_dir, with_refs=False, with_counts=True)
    return r.select(
        "product",
        "counterparty",
        "trade_date",
        "direction",
        "bank_record_count",
        "exch_record_count",
        "quantity_diff",
        "value_diff",
        "recon_status",
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals against report totals, proving the report loses nothing."""
    fills, trades = fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir)
    return analysis.control_totals(fills, trades, reconcile(fills, trades, with_refs=False))


def unmatched_bank_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bank fills behind every non-matched group, with the group's status."""
    fills, trades = fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir)
    return analysis.unmatched_bank_fills(fills, reconcile(fills, trades, with_refs=False))


def unmatched_exchange_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored exchange trades behind every non-matched group, with the group's status."""
    fills, trades = fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir)
    return analysis.unmatched_exchange_trades(trades, reconcile(fills, trades, with_refs=False))


def quantity_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades whose quantity sign breaks their ledger's convention."""
    return analysis.quantity_sign_check(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups and absolute value difference per status."""
    return analysis.status_counts(stored_report(spark, data_dir, with_refs=False))


def breaks_by_product_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per product and trade date, for an operations dashboard."""
    return analysis.breaks_by_product_day(stored_report(spark, data_dir, with_refs=False))


def top_value_breaks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The hundred groups with the largest absolute value difference."""
    return analysis.top_value_breaks(stored_report(spark, data_dir, with_refs=False), n)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and money at stake for each candidate alert threshold."""
    return analysis.alert_threshold_sweep(stored_report(spark, data_dir, with_refs=False))


def date_shift_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks explained by UTC dating: a bank group and an equal exchange group one day earlier."""
    return analysis.date_shift_pairs(stored_report(spark, data_dir))


def null_counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups that fail to pair only because both sides lack a counterparty."""
    return analysis.null_counterparty_pairs(stored_report(spark, data_dir, with_refs=False))


def price_break_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average prices on each side of every value mismatch and their gap."""
    return analysis.price_break_detail(stored_report(spark, data_dir, with_refs=False))


def approx_break_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute value differences of
    broken groups, per product."""
    return analysis.approx_break_quantiles(stored_report(spark, data_dir, with_refs=False))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counterparties per product and month on the exchange ledger."""
    return analysis.approx_distinct_counterparties(exchange_ledger(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, k: int = 25, seed: int | None = None) -> DataFrame:
    """A uniform random sample of up to ``k`` report groups per status for manual review.

    The report is checkpointed to the shared folder first: the sampler reads it
    more than once (status counts, then candidates), and every read must see the
    same rows without recomputing both aggregates."""
    shared_dir(spark)
    report = stored_report(spark, data_dir).checkpoint()
    return analysis.audit_sample(report, k, seed)
