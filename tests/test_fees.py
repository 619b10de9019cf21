"""Fees of both sides against plain Python, and cases made up here."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from ledgermatch.functions import exchange_trade_date
from ledgermatch.operators.fees import fee_report, fee_shares
from ledgermatch.plans import followup
from ledgermatch.plans.common import exchange_ledger, fill_ledger
from ledgermatch.sources.tables import read_table

FEES = "fee_id long, unique_id string, fee decimal(15,4), charged_on date"


def shares_of(units, weights):
    """Largest remainders: (weight, id) pairs to whole units."""
    total = sum(w for w, _ in weights)
    weights = weights if total else [(1, i) for _, i in weights]
    total = total or len(weights)
    found = {i: divmod(units * w, total) for w, i in weights}
    spare = units - sum(q for q, _ in found.values())
    first = sorted(found, key=lambda i: (-found[i][1], i))[: int(spare)]
    return {i: q + (i in first) for i, (q, _) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    day = exchange_trade_date("trade_date_utc", "Australia/Sydney")
    group = {r.unique_id: (r.product, r.counterparty, r.day, r.direction) for r in exchange_ledger(spark, data_dir).withColumn("day", day).collect()}
    bank, charged, seen, fills = defaultdict(D), defaultdict(D), Counter(), defaultdict(list)
    twice = defaultdict(D)
    for r in fill_ledger(spark, data_dir).collect():
        key = r.product, r.counterparty, r.trade_date_aest, r.direction
        fills[key].append((int(abs(r.quantity) * 10000), (r.trade_number, r.fill_sequence)))
        if r.fee is not None:
            bank[key] += r.fee
    for r in read_table(spark, data_dir, "exchange_fees").collect():
        key = group.get(r.unique_id, (None,) * 4)
        if r.fee is not None:
            charged[key] += r.fee
            twice[key] += r.fee if seen[r.unique_id, r.charged_on, r.fee] else 0
            seen[r.unique_id, r.charged_on, r.fee] += 1
    got = {tuple(r)[:4]: (r.bank_fee, r.exchange_fee, r.fee_diff, r.charged_twice) for r in followup.fee_reconciliation(spark, data_dir).collect()}
    b, c = (lambda k: bank.get(k, D(0))), (lambda k: charged.get(k, D(0)))
    assert got == {k: (b(k), c(k), b(k) - c(k), twice[k]) for k in {*bank, *charged}}
    want = Counter()
    for key in charged.keys() & fills.keys():
        want.update((*i, D(n) / 10000) for i, n in shares_of(int(charged[key] * 10000), fills[key]).items())
    found = followup.exchange_fee_shares(spark, data_dir).collect()
    if folder != "odd":  # where fill keys repeat, ties have no order
        assert Counter((r.trade_number, r.fill_sequence, r.exchange_fee_share) for r in found) == want
    totals = defaultdict(D)
    for r in found:
        totals[r.product, r.counterparty, r.trade_date, r.direction] += r.exchange_fee_share
    assert totals == {k: charged[k] for k in charged.keys() & fills.keys()}
