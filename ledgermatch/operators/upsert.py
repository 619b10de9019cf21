"""Applying fill lines to the stored fill ledger, and what the load did.

A fill key ``(trade_number, fill_sequence)`` can arrive many times. Versions of a
key are its stored row first, then its valid lines in order of ``received_at``,
``file_name``, ``line_no``. The last version sets price, quantity, completeness
and total value - even to a missing price - and the first version sets every
other column. This is one shuffle on the key: the stored rows and the lines are
unioned and each key reduced with ``min_by``/``max_by`` over an ordering struct.
Both reducers combine map-side, so a key sent a million times costs one row per
task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import timestamp_literal
from ledgermatch.schemas import FILL_FIXED, FILL_KEY, FILL_LEDGER, FILL_MUTABLE

def _no_time() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def _stamp(as_of: dt.datetime) -> Column:
    return timestamp_literal(as_of)


def _order(stored: bool) -> Column:
    """Sort key of a version: stored rows before every line, lines by arrival."""
    if stored:
        return F.struct(
            F.lit(0).alias("src"),
            _no_time().alias("received_at"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
        )
    return F.struct(F.lit(1).alias("src"), F.col("received_at"), F.col("file_name"), F.col("line_no"))


def fill_versions(ledger: DataFrame | None, valid: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored rows and valid lines as versions: key, ``ord``, the ledger columns,
    ``created_at``/``updated_at`` and the line id (NULL for stored rows)."""
    stamp = _stamp(as_of) if as_of is not None else _no_time()
    lines = valid.select(
        *FILL_KEY,
        _order(False).alias("ord"),
        *FILL_FIXED,
        *FILL_MUTABLE,
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
        "file_name",
        "line_no",
    )
    if ledger is None:
        return lines
    stored = ledger.select(
        *FILL_KEY,
        _order(True).alias("ord"),
        *FILL_FIXED,
        *FILL_MUTABLE,
        "created_at",
        "updated_at",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    return stored.unionByName(lines)


def upsert_fills(
    ledger: DataFrame | None, valid: DataFrame, as_of: dt.datetime, loaded: str | None = None
) -> DataFrame:
    """The fill ledger after applying ``valid`` lines on top of ``ledger``.

    Keys with no line keep their stored row unchanged. A key with a line gets
    ``updated_at = as_of``; a new key gets ``created_at = as_of``. The result has
    the ledger's declared column types. A column named ``loaded``, if asked for, tells
    which keys have a line.
    """
    v = fill_versions(ledger, valid, as_of)
    first = F.struct(*FILL_FIXED, "created_at")
    last = F.struct(*FILL_MUTABLE, "updated_at", F.col("ord.src").alias("src"))
    g = v.groupBy(*FILL_KEY).agg(
        F.min_by(first, F.col("ord")).alias("first"), F.max_by(last, F.col("ord")).alias("last")
    )
    cols = []
    for field in FILL_LEDGER.fields:
        name = field.name
        if name in FILL_KEY:
            src = F.col(name)
        elif name in FILL_FIXED or name == "created_at":
            src = F.col(f"first.{name}")
        else:
            src = F.col(f"last.{name}")
        cols.append(src.cast(field.dataType).alias(name))
    if loaded:
        cols.append((F.col("last.src") == 1).alias(loaded))
    return g.select(*cols)


def correction_history(ledger: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Per key with two or more versions: how many, and price and quantity of the
    first and last version."""
    v = fill_versions(ledger, valid)
    o = F.col("ord")
    g = v.groupBy(*FILL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("price", o).alias("first_price"),
        F.max_by("price", o).alias("last_price"),
        F.min_by("quantity", o).alias("first_quantity"),
        F.max_by("quantity", o).alias("last_quantity"),
    )
    return g.where(F.col("versions") >= 2).select(
        *FILL_KEY,
        "versions",
        "first_price",
        "last_price",
        "first_quantity",
        "last_quantity",
        (~F.col("first_price").eqNullSafe(F.col("last_price"))).alias("price_changed"),
    )


KEPT_COLUMNS = ["product", "market", "direction", "counterparty", "fee", "trade_date_aest"]


def key_conflicts(ledger: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Valid lines that are not their key's first version and change a column the
    upsert keeps from the first version; ``changed_columns`` names them."""
    v = fill_versions(ledger, valid)
    first = v.groupBy(*FILL_KEY).agg(F.min_by(F.struct("ord", *KEPT_COLUMNS), F.col("ord")).alias("f"))
    lines = valid.select(*FILL_KEY, _order(False).alias("ord"), *KEPT_COLUMNS, "file_name", "line_no")
    j = lines.join(first, FILL_KEY).where(F.col("ord") != F.col("f.ord"))
    changed = F.concat_ws(
        ",", *[F.when(~F.col(c).eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in KEPT_COLUMNS]
    )
    return (
        j.select("file_name", "line_no", *FILL_KEY, changed.alias("changed_columns"))
        .where(F.col("changed_columns") != "")
    )


def change_log(ledger: DataFrame, valid: DataFrame) -> DataFrame:
    """Per key with a valid line: INSERT or UPDATE, stored and loaded price and
    quantity, and whether the total value changed (always for an insert)."""
    last = valid.groupBy(*FILL_KEY).agg(
        F.max_by(F.struct("price", "quantity", "total_value"), _order(False)).alias("n")
    )
    old = ledger.select(
        *FILL_KEY,
        F.lit(True).alias("_stored"),
        F.col("price").alias("old_price"),
        F.col("quantity").alias("old_quantity"),
        F.col("total_value").alias("old_total"),
    )
    j = last.join(old, FILL_KEY, "left")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    return j.select(
        *FILL_KEY,
        F.when(stored, F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias("action"),
        "old_price",
        F.col("n.price").alias("new_price"),
        "old_quantity",
        F.col("n.quantity").alias("new_quantity"),
        (~stored | ~F.col("n.total_value").eqNullSafe(F.col("old_total"))).alias("value_changed"),
    )


def run_audit(parsed: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Per file: lines read, valid, rejected and incomplete, and the distinct keys it
    inserted (first appearance anywhere) or updated (the key existed before the
    line: stored, from an earlier file, or from an earlier line of the same file).

    One aggregate per (file, fill key) carries everything the three parts need;
    its shuffle is shared by all of them, so the lines are parsed once.
    """
    valid = F.col("reject_reason").isNull()
    per = parsed.groupBy(
        "file_name", F.col("p_trade_number").alias("trade_number"), F.col("p_fill_sequence").alias("fill_sequence")
    ).agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & F.col("p_price").isNull()).alias("incomplete"),
        F.min(F.when(valid, _order(False))).alias("first_ord"),
    )
    files = per.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.sum("lines").alias("lines_read"),
        F.sum("valid").alias("valid_lines"),
        (F.sum("lines") - F.sum("valid")).alias("rejected_lines"),
        F.sum("incomplete").alias("incomplete_lines"),
    )
    touched = per.where(F.col("valid") > 0)
    first_file = touched.groupBy(*FILL_KEY).agg(F.min_by("file_name", F.col("first_ord")).alias("first_file"))
    if ledger is not None:
        stored = ledger.select(*FILL_KEY).distinct().withColumn("_stored", F.lit(True))
        first_file = first_file.join(stored, FILL_KEY, "left").select(
            *FILL_KEY, F.when(F.col("_stored").isNull(), F.col("first_file")).alias("first_file")
        )
    inserted = F.col("file_name").eqNullSafe(F.col("first_file"))
    keys = (
        touched.join(first_file, FILL_KEY)
        .groupBy("file_name")
        .agg(
            F.count_if(inserted).alias("inserted_keys"),
            F.count_if(~inserted | (F.col("valid") >= 2)).alias("updated_keys"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return files.join(keys, "file_name", "left").select(
        "file_name",
        "received_at",
        F.col("lines_read").cast("bigint").alias("lines_read"),
        F.col("valid_lines").cast("bigint").alias("valid_lines"),
        F.col("rejected_lines").cast("bigint").alias("rejected_lines"),
        F.col("incomplete_lines").cast("bigint").alias("incomplete_lines"),
        F.coalesce("inserted_keys", zero).alias("inserted_keys"),
        F.coalesce("updated_keys", zero).alias("updated_keys"),
    )
