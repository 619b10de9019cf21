"""The report and what is derived from it, against a plain replay of the matching rules."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ledgermatch.operators.match import reconcile_day
from ledgermatch.plans import alerting, reports
from ledgermatch.plans.common import exchange_ledger, fill_ledger


def replay(spark, data_dir):
    """Totals and status of each group, from rows read one by one."""
    groups = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for side, rows in enumerate((fill_ledger(spark, data_dir).collect(), exchange_ledger(spark, data_dir).collect())):
        for r in rows:
            day = r["trade_date_utc"].date() if side else r["trade_date_aest"]
            # Without a counterparty the two sides never meet.
            own = groups[r["product"], r["counterparty"], day, r["direction"], side if r["counterparty"] is None else None]
            quantity = abs(r["quantity"]) if side else r["quantity"]
            value = r["trade_price"] * quantity if side else r["total_value"] or 0
            own[3 * side] += 1
            own[3 * side + 1] += quantity
            own[3 * side + 2] += value
    found = {}
    for key, (fills, bank, paid, trades, exchange, due) in groups.items():
        if not fills:
            status = "MISSING IN BANK"
        elif not trades:
            status = "MISSING IN EXCHANGE"
        elif 10000 * abs(bank - exchange) > 1:
            status = "QTY MISMATCH"
        else:
            status = "VALUE MISMATCH" if 100 * abs(paid - due) > 1 else "MATCHED"
        found[key] = bank, exchange, paid, due, status
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_and_summaries(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = replay(spark, data_dir)
    rows = reports.ledger_break_report(spark, data_dir).collect()
    columns = ["product", "counterparty", "trade_date", "direction", "bank_quantity", "exchange_quantity", "bank_value", "exchange_value", "recon_status"]
    assert Counter(tuple(r[c] for c in columns) for r in rows) == Counter((*k[:4], *v) for k, v in want.items())
    counts = Counter(v[-1] for v in want.values())
    assert {r["recon_status"]: r[1] for r in reports.status_counts(spark, data_dir).collect()} == counts
    summary = alerting.summary_stats(spark, data_dir).first()
    assert summary["total_discrepancy_amount"] == sum(abs(v[2] - v[3]) for v in want.values())


def test_one_day_equals_that_day_of_the_whole_report(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    whole = reports.ledger_break_report(spark, data_dir)
    day = whole.groupBy("trade_date").count().orderBy("count", ascending=False).first()[0]
    assert isinstance(day, dt.date)
    one = reconcile_day(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), day).select(whole.columns)
    want = whole.where(whole["trade_date"] == day).collect()
    assert want and sorted(map(repr, one.collect())) == sorted(map(repr, want))
