"""Alerts, summaries and the alert run on the stored ledgers."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import alerts as A
from ledgermatch.operators import analysis
from ledgermatch.operators.match import reconcile
from ledgermatch.plans.common import ALERT_AS_OF, exchange_ledger, fill_ledger, stored_report
from ledgermatch.schemas import ALERT_THRESHOLD
from ledgermatch.sources.tables import run_folder, write_table


def alert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows shaped as alerts: contract, totals as trade and invoice, status."""
    return A.alert_columns(stored_report(spark, data_dir))


def critical_alerts(spark: SparkSession, data_dir: str, threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """Alert-shaped rows at or above the threshold, or missing on one side."""
    return A.critical_alerts(A.alert_columns(stored_report(spark, data_dir)), threshold)


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report row's business risk: revenue leakage, overpayment or a financial gap."""
    return A.risk_labels(A.alert_columns(stored_report(spark, data_dir)))


def alerts_by_counterparty(spark: SparkSession, data_dir: str, threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """Critical alerts per counterparty, by kind, with the absolute money at stake."""
    report = stored_report(spark, data_dir, with_refs=False)
    alerts = report.select(
        "counterparty",
        report.recon_status.alias("status"),
        report.value_diff.alias("amount_diff"),
    )
    return analysis.alerts_by_counterparty(A.critical_alerts(alerts, threshold))


def summary_stats(spark: SparkSession, data_dir: str, threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """One row summarising the run: groups per outcome, critical alerts, total discrepancy."""
    return A.summary_stats(stored_report(spark, data_dir, with_refs=False), threshold)


def summary_rows(spark: SparkSession, data_dir: str, threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """The run summary as seven labelled lines."""
    return A.summary_rows(summary_stats(spark, data_dir, threshold))


def alert_digest(
    spark: SparkSession, data_dir: str, threshold: Decimal = ALERT_THRESHOLD, as_of: dt.datetime = ALERT_AS_OF
) -> DataFrame:
    """The alert headline, or no row when nothing alerts."""
    return A.alert_digest(summary_stats(spark, data_dir, threshold), as_of)


def alert_feed(spark: SparkSession, data_dir: str, threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """Display records of the critical alerts, published as JSON files in a run folder."""
    feed = A.alert_feed(A.critical_alerts(A.alert_columns(stored_report(spark, data_dir)), threshold))
    out = run_folder(spark, "alert_feed")
    feed.write.json(f"{out}/feed")
    return spark.read.schema(feed.schema).json(f"{out}/feed")


@dataclasses.dataclass
class AlertRun:
    """What one alert run delivers: the published feed, the one-row summary, its
    seven display lines and the headline (empty when nothing alerts)."""

    feed: DataFrame
    summary: DataFrame
    summary_lines: DataFrame
    headline: DataFrame
    folder: str


def run_alerts(
    fills: DataFrame,
    trades: DataFrame,
    out_dir: str,
    threshold: Decimal = ALERT_THRESHOLD,
    as_of: dt.datetime = ALERT_AS_OF,
) -> AlertRun:
    """Reconcile two ledgers and publish the alert feed, summary, summary lines and
    headline under ``out_dir`` as JSON.

    The report is written once as Parquet and every output reads it from there, so
    the two aggregates and the join run once. Errors propagate: a failed run
    raises instead of exiting quietly.
    """
    report = write_table(reconcile(fills, trades), f"{out_dir}/report")
    summary = A.summary_stats(report, threshold)
    feed = A.alert_feed(A.critical_alerts(A.alert_columns(report), threshold))
    outputs = {
        "feed": feed,
        "summary": summary,
        "summary_lines": A.summary_rows(summary),
        "headline": A.alert_digest(summary, as_of),
    }
    spark = report.sparkSession
    read = {}
    for name, df in outputs.items():
        df.write.json(f"{out_dir}/{name}")
        read[name] = spark.read.schema(df.schema).json(f"{out_dir}/{name}")
    return AlertRun(folder=out_dir, **read)


def ledger_break_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert run on the stored ledgers; returns the published alert feed."""
    run = run_alerts(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), run_folder(spark, "alert_run"))
    return run.feed
