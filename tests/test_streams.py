"""CSV edge cases and the streaming loaders, including a stop and restart."""

import datetime as dt
import os

import pytest
from ledgermatch.plans.loads import ingest_fill_files, load_fill_lines
from tests.helpers import  exchange_rows

AS_OF = dt.datetime(2026, 3, 1)
DAY = dt.datetime(2025, 1, 20, 8, 0)


def _row(tn, seq, qty, price, cp="ACME", day="14/01/2025", product="GAS", direction="BUY", fee="1,00"):
    return ";".join([day, tn, str(seq), product, "EEX", direction, qty, price, cp, fee])


def _files(n=4):
    """Made-up fill files; later files correct earlier lines."""
    files = []
    for i in range(n):
        lines = [_row(f"T{j}", 1 + j % 2, str(2 + i + j), f"{1 + i},{j}5") for j in range(6)]
        lines.append(_row(f"N{i}", 1, "3", ""))
        files.append((f"fills_{i:02d}.csv", lines, DAY + dt.timedelta(hours=i)))
    return files


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_fill_files(spark, str(tmp_path / "nowhere"), str(tmp_path / "store"), str(tmp_path / "out"), AS_OF)


def _message_files(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start):
        path = f"{folder}/part-{i:03d}.parquet"
        staging = f"{folder}-staging/tmp-{i}"
        exchange_rows(spark, rows, start_seq=100 * i).coalesce(1).write.parquet(staging)
        part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
        os.rename(f"{staging}/{part}", path)
        stamp = (dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i)).timestamp()
        os.utime(path, (stamp, stamp))


MSGS = [
    [("x1", "GAS", "BUY", "5", "2", "ACME", "2025-01-14 03:00:00"), ("x2", "GAS", "SELL", "-4", "2", "ACME", "2025-01-14 04:00:00")],
    [("x1", "GAS", "BUY", "5", "9", "ACME", "2025-01-14 03:00:00"), ("x3", None, "BUY", "1", "1", "ACME", "2025-01-14 05:00:00")],
    [("x3", "GAS", "BUY", "1", "1", "ACME", "2025-01-14 05:00:00"), ("x4", "GAS", "BUY", "7", "3", None, "2025-01-15 05:00:00")],
]
