"""The day-partitioned fill store and the append-only exchange store."""

import datetime as dt
import os
from ledgermatch.plans.loads import load_fill_lines
from tests.helpers import  fill_ledger_rows, fill_rows, line

AS_OF = dt.datetime(2026, 3, 1)
T0 = dt.datetime(2025, 2, 1, 9, 0)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def _stored(spark):
    return fill_ledger_rows(
        spark,
        [
            ("T1", 1, "GAS", "BUY", "5", "2", "ACME", "2025-01-14"),
            ("T2", 1, "GAS", "BUY", "3", "2", "ACME", "2025-01-15"),
            ("T3", 1, "OIL", "SELL", "4", "1", "BETA", "2025-03-16"),
        ],
    )


def _lines(spark):
    fields = [
        ["14/01/2025", "T1", "1", "GAS", "EEX", "BUY", "6", "2,5", "ACME", None],
        ["20/01/2025", "T9", "1", "GAS", "EEX", "BUY", "1", "1", "ACME", None],
        # A correction naming another day: the stored first version's day holds.
        ["17/01/2025", "T1", "1", "GAS", "EEX", "BUY", "7", "2,5", "ACME", None],
    ]
    return fill_rows(spark, [line("f.csv", 2 + i, T0, *f) for i, f in enumerate(fields)])


def test_one_shot_csv_load_to_a_table(spark, tmp_path):
    from ledgermatch.plans.loads import ingest_fill_files_to_table
    from tests.helpers import write_csv

    lines = ["14/01/2025;T1;1;GAS;EEX;BUY;5;1,76;ACME;1,00", "31/02/2025;T2;1;GAS;EEX;BUY;5;1,76;ACME;1,00"]
    write_csv(str(tmp_path / "in"), "f.csv", lines, T0)
    ledger = str(tmp_path / "ledger")
    _stored(spark).write.parquet(ledger)
    load = ingest_fill_files_to_table(spark, str(tmp_path / "in"), ledger, str(tmp_path / "out"), AS_OF)
    assert sorted(r["trade_number"] for r in load.ledger.collect()) == ["T1", "T2", "T3"]
    assert [r["trade_number"] for r in load.rejected.collect()] == ["T2"]
