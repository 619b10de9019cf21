"""Parsing, validation and timeliness of the raw bank and exchange feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import local_midnight_to_utc, parse_decimal_comma, parse_dmy_date
from ledgermatch.operators import exchange as X
from ledgermatch.operators import fills as B
from ledgermatch.plans.common import exchange_trades, fill_rows
from ledgermatch.plans.loads import ignored_exchange_resends

LINE_ID = ["file_name", "line_no"]


def null_token_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bank lines with the missing-value tokens turned into NULLs."""
    return B.normalise_null_tokens(fill_rows(spark, data_dir))


def parse_decimal_comma_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, price and fee of each raw line read as decimal-comma numbers."""
    return fill_rows(spark, data_dir).select(
        *LINE_ID,
        parse_decimal_comma("quantity").alias("quantity"),
        parse_decimal_comma("price").alias("price"),
        parse_decimal_comma("fee").alias("fee"),
    )


def parse_dmy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's day/month/year trade date as a date (NULL when impossible)."""
    return fill_rows(spark, data_dir).select(*LINE_ID, parse_dmy_date("trade_date_aest").alias("trade_date"))


def local_midnight_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sydney midnight of each line's trade day, as UTC, for lines with a valid date."""
    d = parse_dmy_date("trade_date_aest")
    return (
        fill_rows(spark, data_dir)
        .select(*LINE_ID, d.alias("trade_date"))
        .where(F.col("trade_date").isNotNull())
        .select(*LINE_ID, "trade_date", local_midnight_to_utc("trade_date").alias("trade_date_utc"))
    )


def completeness_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw line has both price and quantity as numbers."""
    return B.completeness_flags(fill_rows(spark, data_dir))


def fill_total_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's price times quantity at four decimals; the fee never enters."""
    return fill_rows(spark, data_dir).select(
        *LINE_ID, B.fill_total_value(F.col("price"), F.col("quantity")).alias("total_value")
    )


def valid_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bank fills of the lines that pass validation."""
    return B.valid_fills(B.parse_fill_lines(fill_rows(spark, data_dir)))


def rejected_fill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bank lines that fail validation, each with its reason."""
    return B.rejected_fill_lines(B.parse_fill_lines(fill_rows(spark, data_dir)))


def incomplete_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bank lines without a price, as fill references."""
    return B.incomplete_fills(B.valid_fills(B.parse_fill_lines(fill_rows(spark, data_dir))))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and files read by a load."""
    return B.ingest_counts(fill_rows(spark, data_dir))


def late_fill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bank lines that arrived more than a week after their Sydney trade day began."""
    return B.late_fill_lines(B.valid_fills(B.parse_fill_lines(fill_rows(spark, data_dir))))


def late_exchange_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange messages that arrived more than a day after the trade."""
    return X.late_messages(exchange_trades(spark, data_dir))


def rejected_exchange_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange messages lacking a field the transaction table requires."""
    return X.rejected_messages(exchange_trades(spark, data_dir))


def exchange_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid message per exchange trade id."""
    return X.first_messages(X.valid_messages(exchange_trades(spark, data_dir))).select(
        "unique_id",
        "product",
        "trade_type",
        "direction",
        "quantity",
        "trade_price",
        "counterparty",
        "trade_date_utc",
        "received_at",
        "msg_seq",
    )


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality per arrival day: bank lines read, and rejected lines per rule.

    ``rule`` is the reject reason up to its first ':' (for example ``invalid
    price``), so the same failure groups together whatever its detail."""
    parsed = B.parse_fill_lines(fill_rows(spark, data_dir))
    rule = F.when(F.col("reject_reason").isNotNull(), F.split("reject_reason", ":").getItem(0))
    day = F.col("received_at").cast("date").alias("received_date")
    per_day = parsed.groupBy(day).agg(F.count(F.lit(1)).alias("lines_read"))
    per_rule = (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy(day, rule.alias("rule"))
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )
    return per_rule.join(per_day, "received_date").select("received_date", "rule", "rejected_lines", "lines_read")


def exchange_resend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange feed behaviour per arrival day: messages, invalid messages, and valid
    messages the insert-if-absent load ignores - split into exact repeats and
    repeats that would have changed the trade."""
    trades = exchange_trades(spark, data_dir)
    day = F.col("received_at").cast("date").alias("received_date")
    ignored = ignored_exchange_resends(spark, data_dir).select("msg_seq", "differs")
    tagged = trades.select("msg_seq", day, X.is_valid_message().alias("valid")).join(ignored, "msg_seq", "left")
    return tagged.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("differs").isNotNull() & ~F.col("differs")).alias("repeated_unchanged"),
        F.count_if(F.col("differs")).alias("repeated_changed"),
    )
