"""Summaries of the break report for the people who act on it: per market venue, per
counterparty and month, by how long a break has lasted, and by its likely cause."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.analysis import date_shift_pairs, null_counterparty_pairs
from ledgermatch.operators.match import value_gap
from ledgermatch.schemas import (
    BREAK_HISTORY,
    MATCH_KEY,
    MATCHED,
    MISSING_IN_BANK,
    MISSING_IN_EXCHANGE,
    QTY_MISMATCH,
    VALUE_MISMATCH,
    VALUE_SUM,
)


def _same_group(left: DataFrame, right: DataFrame, suffix: str) -> list[Column]:
    """Equal match keys, two missing counterparties being equal."""
    return [left[k].eqNullSafe(right[k + suffix]) for k in MATCH_KEY]


def _suffixed(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed({k: k + suffix for k in MATCH_KEY})


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(VALUE_SUM)


def market_breaks(report: DataFrame, fills: DataFrame) -> DataFrame:
    """Groups with bank fills, by outcome, and the money in breaks per market.

    A group whose fills span several markets counts once and in full in each, so the
    markets can add up to more than the report. A missing market is one of its own."""
    markets = fills.select(
        "product", "counterparty", F.col("trade_date_aest").alias("trade_date"), "direction", "market"
    ).distinct()
    groups = _suffixed(report.where(F.col("recon_status") != MISSING_IN_BANK), "_r")
    status = F.col("recon_status")
    return (
        markets.join(groups, _same_group(markets, groups, "_r"))
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("group_count"),
            F.count_if(status == MATCHED).alias("matched"),
            F.count_if(status == QTY_MISMATCH).alias("qty_mismatch"),
            F.count_if(status == VALUE_MISMATCH).alias("value_mismatch"),
            F.count_if(status == MISSING_IN_EXCHANGE).alias("missing_in_exchange"),
            _money(F.when(status != MATCHED, F.abs("value_diff"))).alias("abs_value_diff"),
        )
    )


def month_statements(report: DataFrame) -> DataFrame:
    """What bank and exchange each say was bought and sold per counterparty and month,
    and the balance: sold minus bought."""
    sides = [(side, name, way) for side in ("bank", "exchange") for name, way in (("bought", "BUY"), ("sold", "SELL"))]
    totals = report.groupBy("counterparty", F.trunc("trade_date", "month").alias("month")).agg(
        *[_money(F.when(F.col("direction") == way, F.col(f"{side}_value"))).alias(f"{side}_{name}") for side, name, way in sides]
    )
    nets = totals.select(
        "*",
        value_gap(F.col("bank_sold"), F.col("bank_bought")).alias("bank_net"),
        value_gap(F.col("exchange_sold"), F.col("exchange_bought")).alias("exchange_net"),
    )
    return nets.withColumn("net_diff", value_gap(F.col("bank_net"), F.col("exchange_net")))


def break_ages(history: DataFrame) -> DataFrame:
    """For every group broken in the last load: in how many loads in a row, since when,
    and its money in the last load.

    Loads are numbered back from the last one. A group's breaks belong to the current run
    as long as the load's number equals the break's own rank, as the first load without a
    break puts the two apart. The loads' numbering sorts one row per load day."""
    loads = history.select("load_date").distinct()
    loads = loads.select("load_date", F.row_number().over(Window.orderBy(F.desc("load_date"))).alias("back"))
    broken = (
        history.where(F.col("recon_status") != MATCHED)
        .groupBy(*MATCH_KEY, "load_date")
        .agg(_money(F.abs("value_diff")).alias("money"))
        .join(loads, "load_date")
    )
    rank = F.row_number().over(Window.partitionBy(*MATCH_KEY).orderBy("back"))
    return (
        broken.withColumn("rank", rank)
        .where(F.col("rank") == F.col("back"))
        .groupBy(*MATCH_KEY)
        .agg(
            F.count(F.lit(1)).alias("loads_broken"),
            F.min("load_date").alias("broken_since"),
            F.max(F.when(F.col("back") == 1, F.col("money"))).alias("abs_value_diff"),
        )
    )


def add_to_history(history: DataFrame, report: DataFrame, load_date: dt.date) -> DataFrame:
    """The break history with ``report`` saved as the load of ``load_date``, in place of
    any rows that the day already had.

    Saved are all breaks, and matched groups that were broken in the load before. New rows
    are numbered upwards from the largest ``entry_id``, with gaps."""
    kept = history.where(F.col("load_date") != F.lit(load_date))
    earlier = history.where(F.col("load_date") < F.lit(load_date))
    last_load, last_id = earlier.agg(F.max("load_date")).first()[0], history.agg(F.max("entry_id")).first()[0]
    was_broken = earlier.where((F.col("load_date") == F.lit(last_load)) & (F.col("recon_status") != MATCHED))
    was_broken = _suffixed(was_broken.select(*MATCH_KEY).distinct(), "_h")
    rows = report.select(*MATCH_KEY, "recon_status", "value_diff")
    mended = rows.where(F.col("recon_status") == MATCHED)
    mended = mended.join(was_broken, _same_group(mended, was_broken, "_h"), "left_semi")
    saved = rows.where(F.col("recon_status") != MATCHED).unionByName(mended)
    new = saved.select(
        (F.monotonically_increasing_id() + F.lit((last_id or 0) + 1)).alias("entry_id"),
        F.lit(load_date).alias("load_date"),
        "*",
    )
    return kept.unionByName(new).select([F.col(f.name).cast(f.dataType) for f in BREAK_HISTORY.fields])


FEED_NOT_LOADED = "FEED NOT LOADED"
DATE_SHIFT = "DATE SHIFT"
NO_COUNTERPARTY = "NO COUNTERPARTY"
SPELLING = "SPELLING"
NO_PRICE = "NO PRICE"
WRONG_SIGN = "WRONG SIGN"
UNEXPLAINED = "UNEXPLAINED"


def break_causes(
    report: DataFrame, loaded: DataFrame, cleaned: DataFrame, fills: DataFrame, clean: Mapping[str, Column]
) -> DataFrame:
    """Every break of ``report`` with its likely cause, the first that holds of those above.

    ``loaded`` is the report after loading the feeds, ``cleaned`` the one with cleaned
    text keys, and ``clean`` the expressions that clean them. Each cause is a list of group
    keys; the lists are put together to one row per group, so that a break joins once and
    is never repeated."""
    shifts = date_shift_pairs(report)
    shift_days = F.explode(F.array("bank_date", "exchange_date")).alias("trade_date")
    unnamed = null_counterparty_pairs(report).where("would_match").withColumn("counterparty", F.lit(None).cast("string"))
    fill_day = fills.withColumnRenamed("trade_date_aest", "trade_date")

    def because(groups: DataFrame, cause: str) -> DataFrame:
        return groups.select(*MATCH_KEY, F.lit(cause).alias("found"))

    found = [
        because(loaded.where(F.col("recon_status") == MATCHED), FEED_NOT_LOADED),
        because(shifts.select("product", "counterparty", shift_days, "direction"), DATE_SHIFT),
        because(unnamed, NO_COUNTERPARTY),
        because(fill_day.where(F.col("price").isNull()), NO_PRICE),
        because(fill_day.where(F.col("quantity") <= 0), WRONG_SIGN),
    ]
    causes = _suffixed(reduce(DataFrame.unionByName, found).groupBy(*MATCH_KEY).agg(F.collect_set("found").alias("found")), "_c")
    same_text = cleaned.where(F.col("recon_status") == MATCHED).select(*MATCH_KEY, F.lit(True).alias("respelled"))
    same_text = _suffixed(same_text, "_s")

    breaks = report.where(F.col("recon_status") != MATCHED).select(*MATCH_KEY, "recon_status", "value_diff")
    joined = breaks.join(causes, _same_group(breaks, causes, "_c"), "left").join(
        same_text, [clean.get(k, F.col(k)) == F.col(f"{k}_s") for k in MATCH_KEY], "left"
    )

    def has(cause: str) -> Column:
        return F.array_contains("found", cause)

    # A group without a counterparty may be missing on either side; only one has the fills.
    has_fills = F.col("recon_status") != MISSING_IN_BANK
    return joined.select(
        *MATCH_KEY,
        "recon_status",
        "value_diff",
        F.when(has(FEED_NOT_LOADED), FEED_NOT_LOADED)
        .when(has(DATE_SHIFT), DATE_SHIFT)
        .when(has(NO_COUNTERPARTY), NO_COUNTERPARTY)
        .when(F.col("respelled"), SPELLING)
        .when(has_fills & has(NO_PRICE), NO_PRICE)
        .when(has_fills & has(WRONG_SIGN), WRONG_SIGN)
        .otherwise(UNEXPLAINED)
        .alias("cause"),
    )
