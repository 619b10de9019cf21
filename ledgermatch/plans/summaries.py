"""Jobs that sum up breaks for the people who follow them up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import statements
from ledgermatch.operators.match import reconcile
from ledgermatch.plans.common import fill_ledger, stored_report
from ledgermatch.plans.loads import load_ledgers
from ledgermatch.plans.reports import cleaned_keys, normalised_ledger_break_report
from ledgermatch.sources.tables import read_table, run_folder, write_table


def market_break_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks and their money per bank market, to spot a venue whose feed lags."""
    return statements.market_breaks(stored_report(spark, data_dir, with_refs=False), fill_ledger(spark, data_dir))


def counterparty_month_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both ledgers say a counterparty bought, sold and owes, per month."""
    return statements.month_statements(stored_report(spark, data_dir, with_refs=False))


def break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open breaks with the number of loads in a row that they have lasted."""
    return statements.break_ages(read_table(spark, data_dir, "break_history"))


def _loaded_report(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    load = load_ledgers(spark, data_dir, run)
    return reconcile(load.fills.ledger, load.exchange.ledger, with_refs=False)


def break_history_update(spark: SparkSession, data_dir: str, load_date: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Load both feeds and save the report as the newest load of the break history, written
    to a run folder. Saving the same day again replaces its rows."""
    run = run_folder(spark, "break_history")
    report = _loaded_report(spark, data_dir, run)
    history = statements.add_to_history(read_table(spark, data_dir, "break_history"), report, load_date)
    return write_table(history, f"{run}/break_history")


def break_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break between the stored ledgers with its likely cause. The stored report is
    written once, as several causes read it."""
    run = run_folder(spark, "break_causes")
    report = write_table(stored_report(spark, data_dir), f"{run}/report")
    return statements.break_causes(
        report,
        _loaded_report(spark, data_dir, run),
        normalised_ledger_break_report(spark, data_dir),
        fill_ledger(spark, data_dir),
        cleaned_keys(),
    )
