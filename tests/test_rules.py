"""Boundary cases of matching, alerting, parsing and loading, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import local_midnight_to_utc, parse_decimal_comma, parse_dmy_date
from ledgermatch.operators import fills as B
from ledgermatch.operators.match import reconcile
from ledgermatch.operators.upsert import upsert_fills
from ledgermatch.plans.loads import load_fill_lines
from tests.helpers import D, exchange_rows, fill_ledger_rows, fill_rows, line

AS_OF = dt.datetime(2026, 3, 1)
T0 = dt.datetime(2025, 2, 1, 9, 0)


def test_parse_decimal_comma(spark):
    cases = {
        "1,76": "1.76", "12": "12", "1,23455": "1.2346", "-1,23455": "-1.2346", "007": "7",
        "1.5": None, "1.234,50": None, "5 MW": None, " 5": None, "NA": None, "": None, "N/A": None,
        "NULL": None, "na": None, "123456789012": None, "99999999999,99995": None, "99999999999,9999": "99999999999.9999",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_decimal_comma("s").alias("v")).collect()}
    assert got == {k: (None if v is None else Decimal(v)) for k, v in cases.items()}


def test_parse_dmy_date_and_sydney_midnight(spark):
    cases = {
        "03/02/2025": dt.date(2025, 2, 3), "3/2/2025": dt.date(2025, 2, 3), "31/02/2025": None,
        "2025-03-14": None, "14.03.2025": None, "003/2/2025": None, "3/2/25": None, "29/02/2024": dt.date(2024, 2, 29),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_dmy_date("s").alias("d")).collect()}
    assert got == cases
    days = ["2025-04-06", "2025-04-07", "2025-10-05", "2025-10-06", "2025-01-14"]
    want = ["2025-04-05 13:00", "2025-04-06 14:00", "2025-10-04 14:00", "2025-10-05 13:00", "2025-01-13 13:00"]
    ddf = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = [r[0] for r in ddf.select(local_midnight_to_utc("d")).collect()]
    assert got == [dt.datetime.fromisoformat(w) for w in want]


def _lines(spark, *rows):
    return fill_rows(spark, [line(f"f{i // 100}.csv", 2 + i % 100, T0 + dt.timedelta(hours=i // 100), *r) for i, r in enumerate(rows)])


def test_rejects_name_one_rule(spark):
    base = ["14/01/2025", "T1", "1", "GAS", "EEX", "BUY", "5", "1,76", "ACME", "1,00"]

    def with_(**kw):
        r = list(base)
        for k, v in kw.items():
            r[["trade_date_aest", "trade_number", "fill_sequence", "product", "market", "direction", "quantity", "price", "counterparty", "fee"].index(k)] = v
        return r

    rows = [
        with_(),
        with_(quantity=None),
        with_(quantity="NA"),
        with_(trade_date_aest="31/02/2025"),
        with_(price="1.5"),
        with_(price="123456789012"),
        with_(fill_sequence="1a"),
        with_(fee="5 MW"),
        with_(price="99999999999", quantity="10"),
        with_(counterparty="NA", market="N/A", price=""),
    ]
    parsed = B.parse_fill_lines(_lines(spark, *rows))
    reasons = [r["reject_reason"] for r in parsed.orderBy("line_no").collect()]
    assert reasons[0] is None and reasons[-1] is None
    assert all(reasons[1:-1]), reasons
    assert "quantity" in reasons[1] and "quantity" in reasons[2] and "trade_date_aest" in reasons[3]
    assert "price" in reasons[4] and "price" in reasons[5] and "fill_sequence" in reasons[6]
    assert "fee" in reasons[7] and "total_value" in reasons[8]
    valid = B.valid_fills(parsed).orderBy("line_no").collect()
    assert len(valid) == 2
    last = valid[-1]
    assert last["counterparty"] is None and last["market"] is None and last["price"] is None
    assert last["is_complete"] is False
    assert B.rejected_fill_lines(parsed).count() == 8


def test_total_value_uses_unrounded_price(spark):
    rows = [["14/01/2025", "T1", "1", "GAS", None, "BUY", "1000", "1,23455", None, None]]
    v = B.valid_fills(B.parse_fill_lines(_lines(spark, *rows))).first()
    assert v["price"] == Decimal("1.2346") and v["total_value"] == Decimal("1234.5500")


def test_correction_updates_price_and_keeps_first_columns(spark):
    rows = [
        ["14/01/2025", "T1", "1", "GAS", "EEX", "BUY", "5", "1,76", "ACME", "1,00"],
        ["14/01/2025", "T1", "1", "GAS", "EEX", "BUY", "6", "1,80", "OTHER", "9,00"],
        ["14/01/2025", "T2", "1", "GAS", "EEX", "BUY", "5", "2", "ACME", "1,00"],
        ["14/01/2025", "T2", "1", "GAS", "EEX", "BUY", "5", "", "ACME", "1,00"],
    ]
    ledger = load_fill_lines(_lines(spark, *rows), None, AS_OF).ledger
    t1 = ledger.where("trade_number = 'T1'").first()
    assert (t1["price"], t1["quantity"], t1["total_value"]) == (Decimal("1.8"), Decimal("6"), Decimal("10.8"))
    assert (t1["counterparty"], t1["fee"]) == ("ACME", Decimal("1"))
    t2 = ledger.where("trade_number = 'T2'").first()
    assert t2["price"] is None and t2["total_value"] is None and t2["is_complete"] is False


def test_ten_identical_lines_read_ten_store_one(spark):
    row = ["14/01/2025", "T1", "1", "GAS", "EEX", "BUY", "5", "1,76", "ACME", "1,00"]
    load = load_fill_lines(_lines(spark, *[row] * 10), None, AS_OF)
    assert load.counts.first()["lines_read"] == 10
    assert load.ledger.count() == 1


def test_reload_changes_only_updated_at(spark):
    rows = [["14/01/2025", f"T{i}", "1", "GAS", "EEX", "BUY", "5", "1,76", "ACME", "1,00"] for i in range(5)]
    lines = _lines(spark, *rows)
    once = upsert_fills(None, B.valid_fills(B.parse_fill_lines(lines)), dt.datetime(2026, 1, 1))
    stored = spark.createDataFrame(once.collect(), once.schema)
    twice = upsert_fills(stored, B.valid_fills(B.parse_fill_lines(lines)), dt.datetime(2026, 2, 1))
    a = {r["trade_number"]: r.asDict() for r in stored.collect()}
    b = {r["trade_number"]: r.asDict() for r in twice.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k]["updated_at"] == dt.datetime(2026, 2, 1)
        assert {c: v for c, v in a[k].items() if c != "updated_at"} == {c: v for c, v in b[k].items() if c != "updated_at"}


def test_batches_give_the_same_ledger(spark):
    rows = [["14/01/2025", f"T{i % 7}", str(1 + i % 2), "GAS", "EEX", "BUY", str(1 + i), f"{i},5", "ACME", None] for i in range(40)]
    lines = _lines(spark, *rows)
    valid = B.valid_fills(B.parse_fill_lines(lines))
    whole = upsert_fills(None, valid, AS_OF)
    cut = dt.datetime(2025, 2, 1, 9, 30)
    part = upsert_fills(None, valid.where(F.col("received_at") < cut), AS_OF)
    part = spark.createDataFrame(part.collect(), part.schema)
    stepped = upsert_fills(part, valid.where(F.col("received_at") >= cut), AS_OF)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, stepped.collect()))


def test_numbers_and_totals_at_the_edges(spark):
    from ledgermatch.functions import parse_decimal_comma, parse_fill_sequence
    from ledgermatch.operators.fills import fill_total_value

    texts = spark.createDataFrame([("12\r",), ("1,76\n",), ("3\n",), ("7",)], "x string")
    got = texts.select(parse_decimal_comma("x"), parse_fill_sequence("x")).collect()
    assert [tuple(r) for r in got] == [(None, None)] * 3 + [(D("7"), 7)]
    # The quantity is too large once rounded, so there is no total.
    row = spark.createDataFrame([("0,0001", "99999999999,99999")], "p string, q string")
    assert row.select(B.fill_total_value(F.col("p"), F.col("q"))).first()[0] is None


def test_value_gap_keeps_all_decimals(spark):
    from ledgermatch.operators.analysis import null_counterparty_pairs

    fills = fill_ledger_rows(spark, [("T1", 1, "TIN", "BUY", "1", "5", None, "2025-02-03")])
    trades = exchange_rows(spark, [("x1", "TIN", "BUY", "1", "5", None, "2025-02-03 01:00:00")])
    report = reconcile(fills, trades)
    near = report.withColumn("bank_value", F.when(F.col("bank_value") > 0, F.lit(D("5.01000004")).cast("decimal(38,8)")).otherwise(F.col("bank_value")))
    assert [r["would_match"] for r in null_counterparty_pairs(near).collect()] == [False]


def test_report_view_answers_sql(spark, data_root):
    from ledgermatch.plans.reports import register_views

    register_views(spark, f"{data_root}/sf0.001")
    n = spark.sql("select count(*) from ledger_break_report").first()[0]
    m = spark.sql("select count(*) from ledger_break_report where recon_status = 'MATCHED'").first()[0]
    assert n > m > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_totals_equal_ledger_totals(spark, data_root, folder):
    from ledgermatch.plans import reports

    row = reports.control_totals(spark, f"{data_root}/{folder}").first()
    assert row["ledger_bank_quantity"] == row["report_bank_quantity"]
    assert row["ledger_bank_value"] == row["report_bank_value"]
    assert row["ledger_exchange_quantity"] == row["report_exchange_quantity"]
    assert row["ledger_exchange_value"] == row["report_exchange_value"]
    counts = reports.status_counts(spark, f"{data_root}/{folder}").agg(F.sum("rows")).first()[0]
    assert counts == reports.ledger_break_report(spark, f"{data_root}/{folder}").count()


def test_hot_key_upsert_matches_replay(spark):
    # One made-up fill key sent 600 times across 24 partitions, plus a few others.
    import random

    random.seed(5)
    rows = []
    for i in range(600):
        price = random.choice([None, f"{random.randint(1, 99)},{random.randint(0, 99):02d}"])
        rows.append(["14/01/2025", "HOT", "1", "GAS", "EEX", "BUY", str(1 + i % 7), price or "", f"CP{i % 3}", None])
    rows += [["15/01/2025", f"T{i}", "1", "OIL", "EEX", "SELL", "2", "3", "ACME", None] for i in range(20)]
    lines = fill_rows(
        spark, [line(f"f{i % 9}.csv", 2 + i, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    ).repartition(24)
    ledger = load_fill_lines(lines, None, AS_OF).ledger
    hot = ledger.where("trade_number = 'HOT'").first()
    last = rows[599]
    first = rows[0]
    assert hot["quantity"] == Decimal(last[6])
    assert hot["price"] == (Decimal(last[7].replace(",", ".")) if last[7] else None)
    assert hot["counterparty"] == first[8]
    assert ledger.count() == 21


@pytest.mark.parametrize(
    ("price", "quantity", "total"),
    [
        ("99999999999", "0,00000000005", "5.0000"),
        ("99999999999", "-0,00000000005", "-5.0000"),
        ("0,00005", "1", "0.0001"),
        ("0,000049999999999999", "1", "0.0000"),
        ("0,000000000000000001", "1", "0.0000"),
        ("12345,123456789", "1000,000000001", "12345123.4568"),
        ("99999999999", "2,000000001", None),
    ],
)
def test_total_value_is_exact_before_it_is_rounded(spark, price, quantity, total):
    row = spark.createDataFrame([(price, quantity)], "p string, q string")
    got = row.select(B.fill_total_value(F.col("p"), F.col("q")).alias("t")).first()["t"]
    assert got == (None if total is None else Decimal(total))


def test_quantiles_keep_every_digit(spark):
    from ledgermatch.operators.analysis import approx_break_quantiles

    gaps = ["1234567890.12345678", "-1234567890.12345678", "0.00000001"]
    report = spark.createDataFrame([("P", "QTY MISMATCH", D(g)) for g in gaps] + [("P", "MATCHED", D(5))], "product string, recon_status string, value_diff decimal(38,8)")
    assert [tuple(r) for r in approx_break_quantiles(report).collect()] == [("P", 3, *[D("1234567890.12345678")] * 3)]


def test_date_shift_pairs_meet_one_day_apart(spark):
    from ledgermatch.operators.analysis import date_shift_pairs

    day = dt.date(2025, 3, 2)
    bank = lambda product, cp, date: (product, cp, "BUY", date, "MISSING IN EXCHANGE", D(5), D(50), "b", None, None, None)
    exchange = lambda product, cp, date, value: (product, cp, "BUY", date, "MISSING IN BANK", None, None, None, D(5), D(value), "e")
    before = day - dt.timedelta(1)
    rows = [
        bank("P", "A", day), exchange("P", "A", before, "50.01"),
        bank("Q", "A", day), exchange("Q", "A", before, "50.02"),
        bank("R", "A", day), exchange("R", "A", day, 50),
        bank("S", None, day), exchange("S", None, before, 50),
        bank("T", "A", day), bank("T", "A", before),
    ]
    schema = (
        "product string, counterparty string, direction string, trade_date date, recon_status string, bank_quantity decimal(38,4), "
        "bank_value decimal(38,8), bank_refs string, exchange_quantity decimal(38,4), exchange_value decimal(38,8), exch_refs string"
    )
    assert [tuple(r) for r in date_shift_pairs(spark.createDataFrame(rows, schema)).collect()] == [("P", "A", "BUY", day, before, D(5), "b", "e")]
