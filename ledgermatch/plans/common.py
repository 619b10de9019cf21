"""Shared parameters and table access for the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators.match import reconcile
from ledgermatch.sources import read_table

# Load time stamped on inserted and updated ledger rows.
LOAD_AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)
# Time printed on the alert headline.
ALERT_AS_OF = dt.datetime(2026, 3, 1, 9, 30, 0)


def fill_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fill_ledger")


def exchange_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_ledger")


def fill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fill_rows")


def exchange_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_trades")


def stored_report(spark: SparkSession, data_dir: str, exchange_tz: str = "UTC", **kw) -> DataFrame:
    """The break report of the stored ledgers."""
    return reconcile(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), exchange_tz=exchange_tz, **kw)
