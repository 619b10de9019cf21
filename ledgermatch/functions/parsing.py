"""Parsing of the bank's text fields: missing-value tokens, decimal-comma numbers,
day/month/year dates and fill sequence numbers.

Every parser returns NULL for text it cannot read instead of failing, so one bad
line never aborts a load; validation decides what to do with the NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.schemas import BANK_ZONE, MONEY, NULL_TOKENS

# Optional minus, digits, optionally a comma and more digits. No thousands separator,
# no dot, no spaces, no unit. \z, unlike $, does not allow a line end at the end.
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+(,[0-9]+)?\z"
# Day and month of one or two digits, four-digit year, '/' between.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text is NULL or exactly one of ``tokens``; otherwise unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_decimal_comma(c: Column | str) -> Column:
    """True when the text has the shape of a decimal-comma number."""
    return _col(c).rlike(DECIMAL_COMMA_PATTERN)


def parse_decimal_comma(c: Column | str, precision: int = 15, scale: int = 4) -> Column:
    """Read ``1,76`` as 1.76 rounded half away from zero to ``scale`` decimals.

    NULL for missing tokens, for other shapes (``1.5``, ``1.234,50``, ``5 MW``) and
    for values that do not fit ``decimal(precision, scale)`` after rounding.
    """
    c = null_token(c)
    return F.when(
        is_decimal_comma(c),
        F.replace(c, F.lit(","), F.lit(".")).try_cast(f"decimal({precision},{scale})"),
    )


def at_most_four_decimals(c: Column | str) -> Column:
    """True when a decimal-comma number is written with up to 4 decimals, so that
    :func:`parse_decimal_comma` keeps them all."""
    comma = F.instr(_col(c), ",")
    return (comma == 0) | (F.length(_col(c)) - comma <= 4)


def exact_decimal_comma(c: Column | str) -> Column:
    """The number as written, kept to 18 decimals, for :func:`exact_product`."""
    return parse_decimal_comma(c, 29, 18)


def exact_product(a: Column, b: Column) -> Column:
    """The product of two :func:`exact_decimal_comma` numbers, rounded once, half away
    from zero, to 4 decimals; NULL when it does not fit ``decimal(15,4)``.

    Numbers of up to 7 decimals multiply exactly in 38 digits. For longer ones the whole
    and fractional parts are multiplied apart, and what lies below the fourth decimal is
    added up at 36 decimals before it is rounded.
    """
    short_a, short_b = a.try_cast("decimal(18,7)"), b.try_cast("decimal(18,7)")
    frac_a, frac_b = [(F.abs(x) % F.lit(1)).cast("decimal(18,18)") for x in (a, b)]
    whole_a, whole_b = [F.floor(F.abs(x)).cast("decimal(11,0)") for x in (a, b)]
    upper = (whole_a * whole_b).try_cast("decimal(30,18)") + whole_a * frac_b + whole_b * frac_a
    below = upper % F.lit(Decimal("0.0001"))
    rest = F.round(below.cast("decimal(37,36)") + (frac_a * frac_b).cast("decimal(37,36)"), 4)
    size = (upper - below).try_cast("decimal(20,4)") + rest
    long_product = F.when((a < 0) != (b < 0), -size).otherwise(size)
    is_short = (short_a == a) & (short_b == b)
    return F.when(is_short, F.round(short_a * short_b, 4).try_cast(MONEY)).otherwise(long_product.try_cast(MONEY))


def parse_dmy_date(c: Column | str) -> Column:
    """Read ``3/2/2025`` or ``03/02/2025`` as 3 February 2025.

    NULL for missing tokens, other layouts (``2025-03-14``, ``14.03.2025``) and days
    that do not exist (``31/02/2025``).
    """
    c = null_token(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def local_midnight_to_utc(d: Column | str, zone: str = BANK_ZONE) -> Column:
    """Midnight of date ``d`` in ``zone`` as a zoneless UTC timestamp, daylight saving applied."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(d).cast("timestamp_ntz"))


def parse_fill_sequence(c: Column | str) -> Column:
    """Digits with a value below 2^31 as an int; NULL for anything else."""
    c = null_token(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def fill_ref(trade_number: Column | str, fill_sequence: Column | str) -> Column:
    """A fill's reference, ``<trade_number>-<fill_sequence>``."""
    return F.concat(_col(trade_number), F.lit("-"), _col(fill_sequence).cast("string"))
