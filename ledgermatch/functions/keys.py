"""Matching-key expressions: the exchange trade date under each dating rule, and
cleaned text keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def exchange_trade_date(ts: Column | str, exchange_tz: str = "UTC") -> Column:
    """Calendar date of a zoneless UTC timestamp under a dating rule.

    ``"UTC"`` cuts the timestamp as written. A region such as ``"Australia/Sydney"``
    converts it to that zone's local time first, daylight saving applied. A fixed
    offset such as ``"+10:00"`` shifts it by exactly that much all year.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if exchange_tz.upper() in ("UTC", "Z", "+00:00"):
        return ts.cast("date")
    if exchange_tz[:1] in "+-" and ":" in exchange_tz:
        sign = -1 if exchange_tz[0] == "-" else 1
        hours, minutes = (int(p) for p in exchange_tz[1:].split(":"))
        seconds = sign * (hours * 3600 + minutes * 60)
        return (ts + F.make_dt_interval(secs=F.lit(seconds))).cast("date")
    return F.convert_timezone(F.lit("UTC"), F.lit(exchange_tz), ts).cast("date")


def clean_key(c: Column | str, empty_as_null: bool = False) -> Column:
    """Trim, collapse inner white space to one space and upper-case by Unicode rules."""
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.when(cleaned != "", cleaned) if empty_as_null else cleaned


def timestamp_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal. Built from text, so neither the Python process
    zone nor the session zone can shift it (a Python datetime literal would pass
    through a zoned timestamp)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
