"""Jobs for the people who clear up breaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import fees, followup
from ledgermatch.operators.fills import parse_fill_lines, valid_fills
from ledgermatch.operators.match import reconcile
from ledgermatch.operators.statements import add_to_history
from ledgermatch.plans.common import exchange_ledger, exchange_trades, fill_ledger, fill_rows, stored_report
from ledgermatch.plans.loads import load_ledgers
from ledgermatch.sources.tables import read_table, run_folder, write_table


def position_break_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the two ledgers' running positions differ; a shifted date shows as
    one day, a missing trade as a lasting gap."""
    return followup.position_break_periods(stored_report(spark, data_dir, with_refs=False))


def closed_month_corrections(spark: SparkSession, data_dir: str, close_day: int = 5) -> DataFrame:
    """Closed months whose statements must be sent again, as later lines changed them."""
    valid = valid_fills(parse_fill_lines(fill_rows(spark, data_dir)))
    return followup.closed_month_corrections(fill_ledger(spark, data_dir), valid, close_day)


def break_value_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one or two records that alone account for a mismatch."""
    report = stored_report(spark, data_dir, with_refs=False)
    return followup.break_value_explanations(report, fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir))


def counterparty_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty names that differ by one or two typing errors, with their use."""
    tables = (t(spark, data_dir) for t in (fill_rows, fill_ledger, exchange_ledger, exchange_trades))
    return followup.similar_names(followup.counterparty_uses(*tables))


def nightly_break_alerts(
    spark: SparkSession, data_dir: str, load_date: dt.date = dt.date(2026, 3, 1), threshold: int = 100
) -> DataFrame:
    """Load both feeds, save the report into the break history, and return only the alerts
    that are new or gone since the load before. A second run for a day gives the same."""
    run = run_folder(spark, "nightly_alerts")
    load = load_ledgers(spark, data_dir, run)
    report = write_table(reconcile(load.fills.ledger, load.exchange.ledger), f"{run}/report")
    history = read_table(spark, data_dir, "break_history")
    saved = write_table(add_to_history(history, report, load_date), f"{run}/break_history")
    return write_table(followup.alert_changes(report, saved, load_date, threshold), f"{run}/alerts")


def _fee_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), read_table(spark, data_dir, "exchange_fees")


def fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees that the bank stored and the exchange charged, per group of the break report
    by Sydney days, with charges that look doubled."""
    return fees.fee_report(*_fee_tables(spark, data_dir))


def exchange_fee_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange's charges shared out over the bank fills that they are for."""
    return fees.fee_shares(*_fee_tables(spark, data_dir))
