"""The follow-up jobs against plain Python over all rows of the smallest tables and of the
copy with nulls and repeated rows, and on cases made up here."""

import datetime as dt
import itertools
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import clean_key, exchange_trade_date, null_token
from ledgermatch.operators import followup as O
from ledgermatch.operators.fills import parse_fill_lines, valid_fills
from ledgermatch.plans import followup, loads
from ledgermatch.plans.common import exchange_ledger, exchange_trades, fill_ledger, fill_rows, stored_report
from ledgermatch.sources.tables import read_table

D = Decimal
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@FOLDERS
def test_position_periods(spark, data_root, folder):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in stored_report(spark, f"{data_root}/{folder}", with_refs=False).collect():
        way, day = {"BUY": 1, "SELL": -1}.get(r.direction, 0), days[r.product, r.counterparty][r.trade_date]
        day[0] += way * r.bank_quantity
        day[1] += way * r.exchange_quantity
    want = []
    for key, found in days.items():
        bank = exchange = 0
        day, last, run = min(found), max(found), None
        while day <= last:
            bank, exchange = bank + found[day][0] if day in found else bank, exchange + found[day][1] if day in found else exchange
            if abs(bank - exchange) > D("0.0001"):
                run = [*(run or [*key, day])[:3], day, bank, exchange, bank - exchange]
            elif run:
                want.append(tuple(run))
                run = None
            day += dt.timedelta(1)
        if run:
            want.append((*run[:3], None, *run[4:]))
    got = rows(followup.position_break_periods(spark, f"{data_root}/{folder}"))
    plain = lambda r: tuple(x.normalize() + 0 if isinstance(x, D) else x for x in r)
    assert sorted(map(repr, map(plain, got))) == sorted(map(repr, map(plain, want))) and got


@FOLDERS
def test_closed_months(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stored, lines = fill_ledger(spark, data_dir), fill_rows(spark, data_dir)
    valid = valid_fills(parse_fill_lines(lines)).persist()
    now = loads.load_fill_lines(lines, stored, dt.datetime(2026, 3, 1)).ledger
    days = [r.d for r in now.select(F.trunc("trade_date_aest", "month").alias("d")).distinct().collect()]

    def totals(ledger, months):
        found = defaultdict(lambda: [0, 0])
        for r in ledger.collect():
            month = r.trade_date_aest.replace(day=1)
            if month in months and r.total_value is not None and r.direction in ("BUY", "SELL"):
                found[r.counterparty, month][r.direction == "SELL"] += r.total_value
        return found

    after, before = totals(now, days), {}
    from ledgermatch.operators.upsert import upsert_fills

    for month in days if folder == "odd" else days[:4]:
        close = (month + dt.timedelta(32)).replace(day=5)
        known = valid.where(F.col("received_at") <= F.lit(str(close)).cast("timestamp_ntz"))
        before |= totals(upsert_fills(stored, known, dt.datetime(2026, 3, 1)), [month])
    want = []
    for key in after.keys() | before.keys():
        (b1, s1), (b0, s0) = after.get(key, (0, 0)), before.get(key, (0, 0))
        if (folder == "odd" or key[1] in days[:4]) and (b1, s1) != (b0, s0):
            want.append((key[0], key[1], *map(D, (b0, b1, s0, s1, s1 - b1 - s0 + b0))))
    got = [tuple(r) for r in followup.closed_month_corrections(spark, data_dir).collect() if folder == "odd" or r.month in days[:4]]
    plain = lambda r: repr((*r[:2], *(f"{x:.4f}" for x in r[2:])))
    assert sorted(map(plain, got)) == sorted(map(plain, want)) and got


def explained(report, fills, trades):
    """All sets of one record, or else two, of a side that account for a mismatch."""
    groups = defaultdict(lambda: {"BANK": [], "EXCHANGE": []})
    for r in fills.collect():
        groups[r.product, r.counterparty, r.trade_date_aest, r.direction]["BANK"].append((f"{r.trade_number}-{r.fill_sequence}", r.quantity, r.total_value or 0))
    for r in trades.withColumn("day", exchange_trade_date("trade_date_utc")).collect():
        groups[r.product, r.counterparty, r.day, r.direction]["EXCHANGE"].append((r.unique_id, abs(r.quantity), r.trade_price * abs(r.quantity)))
    for r in report.where("recon_status like '%MISMATCH'").collect():
        key = tuple(r)[:4]
        for size in (1, 2):
            sets = [
                (side, ", ".join(sorted(x[0] for x in some)))
                for side, sign in (("BANK", 1), ("EXCHANGE", -1))
                for some in itertools.combinations(groups[key][side], size)
                if abs(r.quantity_diff - sign * sum(x[1] for x in some)) <= D("0.0001")
                and abs(r.value_diff - sign * sum(x[2] for x in some)) <= D("0.01")
            ]
            if sets:
                side, refs = min(sets)
                yield (*key, r.recon_status, side, size, refs, len(sets))
                break


@FOLDERS
def test_explanations(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    fills, trades = fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir)
    want = sorted(explained(stored_report(spark, data_dir, with_refs=False), fills, trades), key=repr)
    assert rows(followup.break_value_explanation(spark, data_dir)) == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@FOLDERS
def test_similar_names(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    used = defaultdict(lambda: [0, 0])
    for side, table in enumerate([(fill_rows, fill_ledger), (exchange_ledger, exchange_trades)]):
        for read in table:
            column = null_token("counterparty") if read is fill_rows else F.col("counterparty")
            for name, n in read(spark, data_dir).groupBy(clean_key(column, empty_as_null=True).alias("c")).count().collect():
                if name is not None:
                    used[name][side] += n
    near = ((a, b) for a, b in itertools.combinations(sorted(used), 2) if abs(len(a) - len(b)) < 3)
    want = [(a, b, d, *used[a], *used[b]) for a, b in near if (d := distance(a, b)) < 3]
    assert rows(followup.counterparty_typo_candidates(spark, data_dir)) == sorted(want, key=repr)


def test_odd_names(spark):
    names = ["a", "B", "Abc", " ab  c", "ÅB C", "", None, "x" * 120, "x" * 119 + "é", "y" + "x" * 117]
    uses = spark.createDataFrame([(n, "bank") for n in names], "counterparty string, side string")
    got = {(r.name_a, r.name_b): r.edits for r in O.similar_names(uses).collect()}
    clean = ["A", "B", "ABC", "AB C", "ÅB C", "X" * 120, "X" * 119 + "É", "Y" + "X" * 117]
    assert got == {(a, b): d for a, b in itertools.combinations(sorted(clean), 2) if (d := distance(a, b)) < 3}


@FOLDERS
def test_alert_changes(spark, data_root, folder):
    data_dir, load_date = f"{data_root}/{folder}", dt.date(2026, 3, 1)
    now, history = loads.end_to_end_ledger_match(spark, data_dir), read_table(spark, data_dir, "break_history").collect()
    last = max((r.load_date for r in history if r.load_date < load_date), default=None)
    found = defaultdict(lambda: {"NEW": [], "CLEARED": []})
    for change, table in (("NEW", now.collect()), ("CLEARED", [r for r in history if r.load_date == last])):
        for r in table:
            if "MISSING" in r.recon_status or abs(r.value_diff) >= 100:
                found[r.product, r.counterparty, r.trade_date, r.direction][change].append(r)
    want = []
    for key, sides in found.items():
        if not (sides["NEW"] and sides["CLEARED"]):
            change = "NEW" if sides["NEW"] else "CLEARED"
            want.append((*key, change, ", ".join(sorted({r.recon_status for r in sides[change]})), sum(abs(r.value_diff) for r in sides[change])))
    assert rows(followup.nightly_break_alerts(spark, data_dir)) == sorted(want, key=repr)
