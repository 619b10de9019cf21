"""The fees that the exchange charged against those that the bank stored with its fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import exchange_trade_date
from ledgermatch.operators.ordered import scan_in_order
from ledgermatch.schemas import BANK_ZONE, FILL_KEY, MATCH_KEY, MONEY, QTY_SUM

FEES_AGREE, FEES_DIFFER, ONLY_BANK, ONLY_EXCHANGE, UNKNOWN_TRADE = "AGREE", "DIFFER", "ONLY BANK", "ONLY EXCHANGE", "UNKNOWN TRADE"


def _known(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(QTY_SUM))


def charges_by_group(charges: DataFrame, trades: DataFrame, exchange_tz: str = BANK_ZONE) -> DataFrame:
    """Per match group the charges of its trades, their sum, and the sum of those that look
    charged twice: the same amount for a trade on the same day under a further number.
    Charges for trades not in the ledger share one group without keys."""
    again = charges.groupBy("unique_id", "charged_on", "fee").agg(F.count(F.lit(1)).alias("n"))
    per_trade = again.groupBy("unique_id").agg(
        F.sum("n").alias("charges"), F.sum(F.col("fee") * F.col("n")).alias("fee"), F.sum(F.col("fee") * (F.col("n") - 1)).alias("twice")
    )
    day = exchange_trade_date("trade_date_utc", exchange_tz).alias("trade_date")
    found = per_trade.join(trades.select("unique_id", "product", "counterparty", day, "direction"), "unique_id", "left")
    return found.groupBy(*MATCH_KEY).agg(
        F.sum("charges").alias("charges"), F.sum("fee").cast(QTY_SUM).alias("exchange_fee"), F.sum("twice").cast(QTY_SUM).alias("charged_twice")
    )


def fee_report(fills: DataFrame, trades: DataFrame, charges: DataFrame, exchange_tz: str = BANK_ZONE) -> DataFrame:
    """Bank and exchange fees per group, their difference, and a status. Groups without any
    fee are left out; two missing counterparties pair here, as fees are compared in total."""
    bank = fills.where("fee is not null").groupBy("product", "counterparty", F.col("trade_date_aest").alias("trade_date"), "direction").agg(
        F.sum("fee").cast(QTY_SUM).alias("bank_fee")
    )
    both = bank.unionByName(charges_by_group(charges, trades, exchange_tz), allowMissingColumns=True).groupBy(*MATCH_KEY).agg(
        *[F.sum(c).alias(c) for c in ("bank_fee", "exchange_fee", "charges", "charged_twice")]
    )
    gap = _known("bank_fee") - _known("exchange_fee")
    status = (
        F.when(F.col("product").isNull(), UNKNOWN_TRADE)
        .when(F.col("exchange_fee").isNull(), ONLY_BANK)
        .when(F.col("bank_fee").isNull(), ONLY_EXCHANGE)
        .when(gap == 0, FEES_AGREE)
        .otherwise(FEES_DIFFER)
    )
    return both.where("bank_fee is not null or exchange_fee is not null").select(
        *MATCH_KEY, *[_known(c).cast(QTY_SUM).alias(c) for c in ("bank_fee", "exchange_fee")], gap.cast(QTY_SUM).alias("fee_diff"),
        F.coalesce("charges", F.lit(0)).alias("charges"), _known("charged_twice").cast(QTY_SUM).alias("charged_twice"), status.alias("fee_status"),
    )


def fee_shares(fills: DataFrame, trades: DataFrame, charges: DataFrame, exchange_tz: str = BANK_ZONE) -> DataFrame:
    """Each fill's share of what the exchange charged for its group, beside the bank's fee.

    The charge is shared out by quantity, or evenly if there is none, in units of 0.0001.
    Units left over by rounding down go to the fills with the largest remainders, so shares
    add up to the charge exactly, refunds included. The fills are ranked by a running count
    over slices of the sorted rows, so a large group is spread over many tasks."""
    of_group = F.struct(F.col("product"), "counterparty", F.col("trade_date_aest").alias("trade_date"), "direction")
    rows = fills.select(*FILL_KEY, "fee", of_group.alias("group"), (F.abs("quantity") * 10000).cast("decimal(19,0)").alias("weight"))
    groups = charges_by_group(charges, trades, exchange_tz).where("product is not null and exchange_fee is not null")
    groups = groups.select(F.struct(*MATCH_KEY).alias("group"), (F.col("exchange_fee") * 10000).cast("decimal(18,0)").alias("units"))
    sizes = rows.groupBy("group").agg(F.sum("weight").cast("decimal(19,0)").alias("all"), F.count(F.lit(1)).cast("decimal(19,0)").alias("n"))
    sizes = sizes.join(groups, sizes["group"].eqNullSafe(groups["group"])).drop(groups["group"])
    rows = rows.join(sizes.withColumnRenamed("group", "_of"), F.col("group").eqNullSafe(F.col("_of"))).drop("_of")
    weight, total = F.when(F.col("all") > 0, F.col("weight")).otherwise(F.lit(1).cast("decimal(19,0)")), F.when(F.col("all") > 0, F.col("all")).otherwise(F.col("n"))
    rows = rows.select(*FILL_KEY, "fee", "group", "units", (F.col("units") * weight).alias("part"), total.alias("total"))
    rows = rows.withColumn("left", F.pmod("part", "total").cast("decimal(19,0)"))
    rows = rows.withColumn("whole", F.expr("(part - left) div total")).withColumn("one", F.lit(1).cast("decimal(19,0)"))
    # What rounding down leaves of a group is the sum of its remainders over the total.
    spare = rows.groupBy("group").agg((F.sum("left") / F.max("total")).cast("long").alias("spare")).withColumnRenamed("group", "_of")
    rows = rows.withColumn("order", -F.col("left"))
    ranked = scan_in_order(rows, ["group"], ["order", *FILL_KEY], value="one", total_name="rank")
    ranked = ranked.join(spare, F.col("group").eqNullSafe(F.col("_of")))
    share = ((F.col("whole") + (F.col("rank") <= F.col("spare")).cast("long")).cast("decimal(18,0)") / 10000).cast(MONEY)
    return ranked.select(*FILL_KEY, "group.*", F.col("fee").alias("bank_fee"), share.alias("exchange_fee_share"))
