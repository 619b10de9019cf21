"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.schemas import EXCHANGE_LEDGER, EXCHANGE_TRADES, FILL_CSV_FIELDS, FILL_LEDGER, FILL_ROWS

HEADER = ";".join(FILL_CSV_FIELDS)


def write_csv(folder: str, name: str, lines: list[str], received: dt.datetime, header: str = HEADER) -> str:
    """A bank fill file with byte-order mark and CRLF ends, dated ``received`` (UTC)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(("﻿" + "\r\n".join([header, *lines]) + "\r\n").encode("utf-8"))
    stamp = received.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return path


def fill_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw fill lines: (file_name, line_no, received_at, ten text fields)."""
    return spark.createDataFrame(rows, FILL_ROWS)


def line(file_name, line_no, received_at, *fields) -> tuple:
    assert len(fields) == 10
    return (file_name, line_no, received_at, *fields)


def empty_fill_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FILL_LEDGER)


def empty_exchange_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EXCHANGE_LEDGER)


def D(x) -> Decimal:
    return Decimal(str(x))


def exchange_rows(spark: SparkSession, rows: list[tuple], start_seq: int = 0) -> DataFrame:
    """Exchange messages from (unique_id, product, direction, quantity, price,
    counterparty, 'YYYY-MM-DD HH:MM:SS'); trade type FUTURE, arrival in list order."""
    out = []
    for i, (uid, product, direction, qty, price, cp, ts) in enumerate(rows):
        t = dt.datetime.fromisoformat(ts) if ts else None
        out.append(
            (
                uid,
                product,
                "FUTURE",
                direction,
                None if qty is None else D(qty),
                None if price is None else D(price),
                cp,
                t,
                (t or dt.datetime(2025, 1, 1)) + dt.timedelta(minutes=5),
                start_seq + i,
            )
        )
    return spark.createDataFrame(out, EXCHANGE_TRADES)


def fill_ledger_rows(spark: SparkSession, rows: list[tuple], stamp=dt.datetime(2025, 1, 20)) -> DataFrame:
    """Stored fills from (trade_number, fill_sequence, product, direction, quantity,
    price, counterparty, 'YYYY-MM-DD' Sydney day)."""
    from ledgermatch.functions import local_midnight_to_utc

    out = []
    for tn, seq, product, direction, qty, price, cp, day in rows:
        q = D(qty)
        p = None if price is None else D(price)
        total = None if p is None else (p * q).quantize(Decimal("0.0001"))
        out.append(
            (tn, seq, product, "EEX", direction, q, p, cp, None, dt.date.fromisoformat(day), None, p is not None, total, stamp, stamp)
        )
    df = spark.createDataFrame(out, FILL_LEDGER)
    return df.withColumn("trade_date_utc", local_midnight_to_utc("trade_date_aest"))
