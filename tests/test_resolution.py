"""Allocation, cross-day break matching and name resolution, against brute force
or invariants, on rows built here and on the given tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgermatch.operators.break_matching import candidate_edges
from ledgermatch.operators.names import counterparty_aliases
from ledgermatch.operators.ordered import scan_in_order
from ledgermatch.plans import resolution
from ledgermatch.plans.common import stored_report


def test_scan_in_order_spreads_a_hot_key(spark):
    random.seed(1)
    rows = []
    for i in range(400):
        k = "HOT" if random.random() < 0.6 else random.choice(["a", "b", None])
        rows.append((k, i, Decimal(random.randint(1, 9)), random.choice([None, None, f"id{i}"])))
    df = spark.createDataFrame(rows, "k string, o int, q decimal(15,4), c string").repartition(5)
    out = scan_in_order(df, ["k"], ["o"], value="q", carry=["c"]).collect()
    state, want = {}, {}
    for k, o, q, c in sorted(rows, key=lambda r: r[1]):
        s, last = state.get(k, (Decimal(0), None))
        s, last = s + q, (c if c is not None else last)
        state[k] = (s, last)
        want[(k, o)] = (s, last)
    assert len(out) == len(rows)
    assert all(want[(r["k"], r["o"])] == (r["running_total"], r["last_c"]) for r in out)


def _fifo(fills, trades):
    bank, exch = defaultdict(list), defaultdict(list)
    for tn, seq, _, _, q, _, cp, _ in fills:
        bank[cp].append((f"{tn}-{seq}", Decimal(q)))
    for uid, _, _, q, _, cp, ts in trades:
        exch[cp].append((ts, uid, abs(Decimal(q))))
    out = []
    for cp in set(bank) | set(exch):
        bs, es = sorted(bank[cp]), [(u, q) for _, u, q in sorted(exch[cp])]
        if cp is None or not bs or not es:
            out += [(r, None, q, "BANK ONLY") for r, q in bs if q != 0]
            out += [(None, u, q, "EXCHANGE ONLY") for u, q in es if q != 0]
            continue
        b_iv, s = [], Decimal(0)
        for r, q in bs:
            if q > 0:
                b_iv.append((r, s, s + q))
                s += q
        e_iv, s = [], Decimal(0)
        for u, q in es:
            e_iv.append((u, s, s + q))
            s += q
        used_b, used_e = defaultdict(Decimal), defaultdict(Decimal)
        for r, b0, b1 in b_iv:
            for u, e0, e1 in e_iv:
                a = min(b1, e1) - max(b0, e0)
                if a > 0:
                    out.append((r, u, a, "MATCHED"))
                    used_b[r] += a
                    used_e[u] += a
        out += [(r, None, q - used_b[r], "BANK ONLY") for r, q in bs if q - used_b[r] != 0]
        out += [(None, u, q - used_e[u], "EXCHANGE ONLY") for u, q in es if q - used_e[u] != 0]
    return out


def test_allocation_conserves_quantities(spark, data_root):
    data_dir = f"{data_root}/odd"
    alloc = resolution.fill_trade_allocation(spark, data_dir)
    per_fill = alloc.where(F.col("fill_ref").isNotNull()).groupBy("fill_ref").agg(F.sum("allocated_quantity").alias("q"))
    fills = spark.read.parquet(f"{data_dir}/fill_ledger.parquet").select(
        F.concat("trade_number", F.lit("-"), F.col("fill_sequence").cast("string")).alias("fill_ref"), "quantity"
    )
    joined = fills.join(per_fill, "fill_ref", "left").where(F.coalesce("q", F.lit(0)) != F.col("quantity"))
    assert joined.count() == 0
    per_trade = alloc.where(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.sum("allocated_quantity").alias("q"))
    trades = spark.read.parquet(f"{data_dir}/exchange_ledger.parquet").select("unique_id", F.abs("quantity").alias("quantity"))
    assert trades.join(per_trade, "unique_id", "left").where(F.coalesce("q", F.lit(0)) != F.col("quantity")).count() == 0


def test_break_matching_is_a_maximal_matching(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pairs = resolution.date_window_break_matching(spark, data_dir).collect()
    assert pairs
    assert len({p["bank_refs"] for p in pairs}) == len(pairs)
    assert len({p["exch_refs"] for p in pairs}) == len(pairs)
    for p in pairs:
        assert abs((p["bank_date"] - p["exchange_date"]).days) == 1
        assert abs(p["quantity"] - p["exchange_quantity"]) <= Decimal("0.0001")
    edges = candidate_edges(stored_report(spark, data_dir)).collect()
    used_b = {p["bank_refs"] for p in pairs}
    used_e = {p["exch_refs"] for p in pairs}
    assert not [e for e in edges if e["bank_refs"] not in used_b and e["exch_refs"] not in used_e]


def test_name_resolution_keeps_totals(spark, data_root):
    data_dir = f"{data_root}/odd"
    resolved = resolution.counterparty_name_resolution(spark, data_dir)
    plain = stored_report(spark, data_dir, with_refs=False)
    def sums(df):
        return df.agg(F.sum("bank_quantity"), F.sum("exchange_quantity"), F.sum("bank_value"), F.sum("exchange_value")).first()

    assert tuple(sums(resolved)) == tuple(sums(plain))
    assert resolved.count() <= plain.count()
