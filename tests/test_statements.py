"""Follow-up summaries against results worked out by hand."""

import datetime as dt
from decimal import Decimal
from ledgermatch.operators.statements import add_to_history, break_ages, break_causes, market_breaks, month_statements
from ledgermatch.plans import reports, summaries
from ledgermatch.schemas import BREAK_HISTORY

DAY = dt.date(2025, 1, 14)


def _history(spark, rows):
    """Rows of (load day of March 2025, product, counterparty, status, value_diff)."""
    return spark.createDataFrame(
        [(i, dt.date(2025, 3, d), p, c, DAY, "BUY", s, Decimal(v)) for i, (d, p, c, s, v) in enumerate(rows)], BREAK_HISTORY
    )


def test_break_age_counts_loads_not_days(spark):
    rows = [
        (3, "GAS", None, "QTY MISMATCH", 1), (7, "GAS", None, "VALUE MISMATCH", 2), (10, "GAS", None, "MISSING IN BANK", -3),
        (10, "GAS", None, "MISSING IN EXCHANGE", 4), (3, "OIL", "A", "QTY MISMATCH", 1), (7, "OIL", "A", "MATCHED", 0),
        (10, "OIL", "A", "QTY MISMATCH", -5), (3, "TIN", "A", "QTY MISMATCH", 1), (7, "TIN", "A", "QTY MISMATCH", 1),
        (10, "TIN", "A", "MATCHED", 0),
    ]
    got = {r["product"]: (r["loads_broken"], r["broken_since"].day, r["abs_value_diff"]) for r in break_ages(_history(spark, rows)).collect()}
    assert got == {"GAS": (3, 3, 7), "OIL": (1, 10, 5)}


def test_saving_a_load_again_replaces_it(spark):
    history = _history(spark, [(3, "OLD", "A", "QTY MISMATCH", 1), (7, "GAS", "A", "QTY MISMATCH", 1), (9, "TIN", "A", "QTY MISMATCH", 1)])
    report = _history(spark, [(1, "GAS", "A", "MATCHED", 0), (1, "OLD", "A", "MATCHED", 0), (1, "NEW", None, "MISSING IN BANK", 2)])
    once = add_to_history(history, report, dt.date(2025, 3, 9))
    twice = add_to_history(once, report, dt.date(2025, 3, 9))
    for saved in (once, twice):
        rows = saved.collect()
        assert sorted((r["load_date"].day, r["product"]) for r in rows) == [(3, "OLD"), (7, "GAS"), (9, "GAS"), (9, "NEW")]
        assert len({r["entry_id"] for r in rows}) == 4


def test_cause_report_holds_every_break_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    key = ["product", "counterparty", "trade_date", "direction", "recon_status", "value_diff"]
    breaks = reports.ledger_break_report(spark, data_dir).where("recon_status <> 'MATCHED'").select(key)
    causes = summaries.break_cause_report(spark, data_dir).select(key)
    assert breaks.exceptAll(causes).count() == 0 and causes.count() == breaks.count() > 0


def test_daily_report_is_the_days_part_of_the_full_one(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    day = reports.daily_ledger_break_report(spark, data_dir)
    full = reports.ledger_break_report(spark, data_dir).where("trade_date = '2025-01-31'")
    assert day.exceptAll(full).count() == 0 and day.count() == full.count() > 0
