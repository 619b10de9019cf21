"""Jobs that go beyond the group-level report to explain or resolve breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators.allocation import allocate_fills
from ledgermatch.operators.break_matching import candidate_edges, match_breaks
from ledgermatch.operators.match import reconcile
from ledgermatch.operators.names import counterparty_aliases as aliases_of
from ledgermatch.operators.names import names_of, resolve_counterparty
from ledgermatch.plans.common import exchange_ledger, exchange_trades, fill_ledger, fill_rows, stored_report
from ledgermatch.schemas import REPORT_COLUMNS
from ledgermatch.sources.tables import shared_dir


def fill_trade_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bank fills allocated first-in first-out to stored exchange trades
    within each match group, splitting quantities where a boundary falls inside a
    fill or a trade; leftovers of either side are listed as unallocated."""
    shared_dir(spark)
    return allocate_fills(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir))


def date_window_break_matching(spark: SparkSession, data_dir: str, max_days: int = 1) -> DataFrame:
    """One-sided breaks paired across neighbouring days with nearby amounts, round
    by round until no pair forms; each pair carries the round that matched it."""
    shared_dir(spark)
    report = stored_report(spark, data_dir).checkpoint()
    return match_breaks(candidate_edges(report, max_days))


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = [fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), fill_rows(spark, data_dir), exchange_trades(spark, data_dir)]
    return aliases_of(names_of(*sources))


def counterparty_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counterparty spelling seen in the ledgers and feeds with its resolved firm name."""
    return _aliases(spark, data_dir)


def counterparty_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The break report after replacing every counterparty spelling with its
    resolved firm name on both stored ledgers."""
    shared_dir(spark)
    aliases = _aliases(spark, data_dir).checkpoint()
    fills = resolve_counterparty(fill_ledger(spark, data_dir), aliases)
    trades = resolve_counterparty(exchange_ledger(spark, data_dir), aliases)
    return reconcile(fills, trades).select(*REPORT_COLUMNS)
