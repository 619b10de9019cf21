"""Watch both feeds as they stream in for exchange trades that get no bank fill.

A trade is overdue once ``max_wait`` has passed since its message without a fill of its
product, counterparty, direction and Sydney trade day. A later fill clears it. The state
holds only minima - the first message of a trade, the first fill of a group, and the latest
arrival time - so neither the cut of the batches nor a restart changes what is reported.

Three stores keep the state. ``trades`` has every known trade and only grows. ``arrivals``
has the first fill of each group, and a batch rewrites the months it touches. ``watched``
has the trades without a fill in time, which are few, and is written anew with each batch;
its manifest is the batch's commit point and holds the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.functions import exchange_trade_date, timestamp_literal
from ledgermatch.operators.exchange import first_messages, valid_messages
from ledgermatch.plans.loads import parse_lines
from ledgermatch.schemas import BANK_ZONE, EXCHANGE_TRADES, VALUE_SUM
from ledgermatch.sources.ledger_store import SlicedTable, batch_is_new, require_own_store
from ledgermatch.streaming.fills import lines_of_batch
from ledgermatch.streaming.report import BANK, EXCHANGE, feed_stream

MAX_WAIT = dt.timedelta(days=3)
EPOCH = dt.datetime(1970, 1, 1)
GROUP = ["product", "counterparty", "direction", "trade_date"]
_KEY = [T.StructField(c, T.StringType()) for c in GROUP[:3]] + [T.StructField("trade_date", T.DateType())]
ARRIVALS = T.StructType([*_KEY, T.StructField("first_fill", T.TimestampNTZType())])
TRADES = T.StructType([
    T.StructField("unique_id", T.StringType()), *_KEY, T.StructField("trade_value", VALUE_SUM),
    T.StructField("due_at", T.TimestampNTZType()), T.StructField("cleared_at", T.TimestampNTZType()),
])
OVERDUE_COLUMNS = ["unique_id", "product", "counterparty", "trade_date", "direction", "trade_value", "due_at", "cleared_at"]


def _stores(spark: SparkSession, state_dir: str) -> tuple[SlicedTable, SlicedTable, SlicedTable]:
    month = F.trunc("trade_date", "month")
    kinds = (("trades", TRADES), ("arrivals", ARRIVALS), ("watched", TRADES))
    return tuple(SlicedTable(spark, f"{state_dir}/{name}", schema, month) for name, schema in kinds)


def _first_fills(fills: DataFrame, received_at: Column) -> DataFrame:
    """The first arrival per group. A fill without a counterparty never matches a trade."""
    day = F.col("trade_date_aest").alias("trade_date")
    return fills.where("counterparty is not null").groupBy("product", "counterparty", "direction", day).agg(F.min(received_at).alias("first_fill"))


def _arrivals(parsed: DataFrame) -> DataFrame:
    """The first and latest arrival per group of parsed lines. Lines that can't match a trade,
    invalid ones included, form one group of NULLs."""
    matches = F.col("reject_reason").isNull() & F.col("p_counterparty").isNotNull()
    keys = {c: f"p_{c}" for c in GROUP[:3]} | {"trade_date": "p_trade_date_aest"}
    groups = parsed.groupBy(*[F.when(matches, F.col(source)).alias(c) for c, source in keys.items()])
    return groups.agg(F.min("received_at").alias("first_fill"), F.max("received_at").alias("latest"))


def _watched(trades: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``trades`` with a first fill from ``arrivals``, without those filled in time."""
    first = F.least("cleared_at", "first_fill").alias("cleared_at")
    found = trades.join(arrivals, GROUP, "left").select(*[first if f == "cleared_at" else f for f in TRADES.fieldNames()])
    return found.where("cleared_at is null or cleared_at > due_at")


def start_state(spark: SparkSession, state_dir: str, fills: DataFrame, trades: DataFrame) -> None:
    """Version 0 of the stores. Stored fills count as received before both feeds, and
    stored trades aren't watched."""
    trade_t, arrival_t, watch_t = _stores(spark, state_dir)
    if trade_t.version() is None:
        known = {f.name: F.lit(None).cast(f.dataType) for f in TRADES.fields}
        known |= {"unique_id": F.col("unique_id"), "trade_date": exchange_trade_date("trade_date_utc", BANK_ZONE)}
        trade_t.commit(trade_t.write_slices(trades.select(*[c.alias(n) for n, c in known.items()])), True, None)
    if arrival_t.version() is None:
        before = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
        arrival_t.commit(arrival_t.write_slices(_first_fills(fills, before)), True, None)
    if watch_t.version() is None:
        watch_t.commit({}, True, None, notes={"trades": trade_t.version()})


def _new_trades(messages: DataFrame, known: DataFrame, max_wait: dt.timedelta, zone: str) -> DataFrame:
    """The first valid message of each id not yet known, as a trade to watch."""
    first = first_messages(valid_messages(messages)).join(known.select("unique_id"), "unique_id", "left_anti")
    return first.select(
        "unique_id", "product", "counterparty", "direction",
        exchange_trade_date("trade_date_utc", zone).alias("trade_date"),
        (F.col("trade_price") * F.abs("quantity")).cast(VALUE_SUM).alias("trade_value"),
        (F.col("received_at") + F.lit(max_wait)).alias("due_at"),
        F.lit(None).cast("timestamp_ntz").alias("cleared_at"),
    )


def _months(df: DataFrame) -> list[str]:
    return [r[0] for r in df.select(F.trunc("trade_date", "month").cast("string")).distinct().collect()]


def apply_watch_batch(state_dir: str, batch: DataFrame, batch_id: int, max_wait: dt.timedelta = MAX_WAIT, zone: str = BANK_ZONE) -> None:
    spark = batch.sparkSession
    trade_t, arrival_t, watch_t = _stores(spark, state_dir)
    if not batch_is_new(watch_t, batch_id):
        return
    known, this = watch_t.notes(), {"batch": batch_id}
    batch = batch.persist()
    # The lines are parsed once, for the first fills of their groups and for the clock.
    arrivals = _arrivals(parse_lines(lines_of_batch(batch.where(F.col("_kind") == BANK)), zone)).persist()
    try:
        messages = batch.where(F.col("_kind") == EXCHANGE).select(*EXCHANGE_TRADES.fieldNames())
        arrived = arrivals.where("counterparty is not null").drop("latest")
        # A store that has this batch got it from an earlier attempt.
        if batch_is_new(trade_t, batch_id):
            new = _new_trades(messages, trade_t.read(), max_wait, zone)
            trade_t.commit(trade_t.write_slices(new), False, trade_t.version(), notes=this)
        if batch_is_new(arrival_t, batch_id):
            stored = arrival_t.read(_months(arrived))
            merged = stored.unionByName(arrived).groupBy(*GROUP).agg(F.min("first_fill").alias("first_fill"))
            arrival_t.commit(arrival_t.write_slices(merged), True, arrival_t.version(), notes=this)
        before = {p for ps in trade_t.manifest(known["trades"]).values() for p in ps}
        added = {m: [p for p in ps if p not in before] for m, ps in trade_t.manifest().items()}
        added = {m: ps for m, ps in added.items() if ps}
        watched = _watched(watch_t.read(), arrived)
        if added:
            new = spark.read.schema(TRADES).parquet(*[p for ps in added.values() for p in ps])
            watched = watched.unionByName(_watched(new, arrival_t.read(sorted(added))))
        latest = arrivals.select("latest").union(messages.select("received_at"))
        clock = latest.agg(F.max(F.timestamp_diff("MICROSECOND", timestamp_literal(EPOCH), F.col("latest")))).first()[0]
        clock = max(x for x in (clock, known.get("clock"), 0) if x is not None)
        slices = {m: [] for m in watch_t.manifest()} | watch_t.write_slices(watched)
        notes = this | {"trades": trade_t.version(), "clock": clock}
        watch_t.commit(slices, True, watch_t.version(), notes=notes)
    finally:
        arrivals.unpersist()
        batch.unpersist()


def overdue_trades(spark: SparkSession, state_dir: str) -> DataFrame:
    """Trades that are or were overdue at the latest arrival of the last committed batch,
    also while the stream runs. ``cleared_at`` is when a late fill came."""
    watch_t = _stores(spark, state_dir)[2]
    clock = EPOCH + dt.timedelta(microseconds=watch_t.notes().get("clock", 0))
    return watch_t.read().where(F.col("due_at") < timestamp_literal(clock)).select(*OVERDUE_COLUMNS)


def start_overdue_watch(
    spark: SparkSession,
    fill_landing: str,
    message_landing: str,
    stored_fills: DataFrame,
    stored_trades: DataFrame,
    state_dir: str,
    max_wait: dt.timedelta = MAX_WAIT,
    max_files_per_batch: int | None = None,
    max_message_files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the watch; its checkpoint and stores lie in ``state_dir``, so a stopped one
    goes on where it was. Read its findings with :func:`overdue_trades`."""
    start_state(spark, state_dir, stored_fills, stored_trades)
    require_own_store(_stores(spark, state_dir)[2], f"{state_dir}/_checkpoint")
    writer = (
        feed_stream(spark, fill_landing, message_landing, max_files_per_batch, max_message_files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: apply_watch_batch(state_dir, df, batch_id, max_wait))
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
