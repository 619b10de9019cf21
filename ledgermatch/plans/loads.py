"""Loading the raw feeds into the stored ledgers, and what each load changed."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import timestamp_literal
from ledgermatch.operators import exchange as X
from ledgermatch.operators import fills as B
from ledgermatch.operators import upsert as U
from ledgermatch.operators.analysis import status_delta
from ledgermatch.operators.match import reconcile
from ledgermatch.plans.common import LOAD_AS_OF, exchange_ledger, exchange_trades, fill_ledger, fill_rows
from ledgermatch.schemas import BANK_ZONE, EXCHANGE_LEDGER, FILL_LEDGER, REPORT_COLUMNS
from ledgermatch.sources.fill_csv import read_fill_csv
from ledgermatch.sources.ledger_store import (
    append_exchange_messages,
    apply_fill_lines,
    create_fill_store,
    read_exchange_store,
    read_fill_store,
)
from ledgermatch.sources.tables import path_exists, run_folder, write_table


@dataclasses.dataclass
class FillLoad:
    """Outcome of loading bank fill lines: the updated ledger, the quarantined lines,
    the incomplete-fill warnings, the line counts, and the valid and parsed lines."""

    ledger: DataFrame
    rejected: DataFrame
    incomplete: DataFrame
    counts: DataFrame
    valid: DataFrame
    parsed: DataFrame


def parse_lines(lines: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Parsed and validated raw lines; a ``malformed_line`` column, when present,
    rejects the lines it marks."""
    parsed = B.parse_fill_lines(lines, zone)
    if "malformed_line" in lines.columns:
        parsed = parsed.withColumn(
            "reject_reason",
            F.when(F.col("malformed_line").isNotNull(), F.lit("malformed line: field count differs from header"))
            .otherwise(F.col("reject_reason")),
        ).drop("malformed_line")
    return parsed


def load_parsed_lines(parsed: DataFrame, ledger: DataFrame | None, as_of: dt.datetime) -> FillLoad:
    """Upsert the valid ones of already parsed lines onto ``ledger`` (lazy)."""
    valid = B.valid_fills(parsed)
    return FillLoad(
        ledger=U.upsert_fills(ledger, valid, as_of),
        rejected=B.rejected_fill_lines(parsed),
        incomplete=B.incomplete_fills(valid),
        counts=B.ingest_counts(parsed),
        valid=valid,
        parsed=parsed,
    )


def load_fill_lines(
    lines: DataFrame, ledger: DataFrame | None, as_of: dt.datetime, zone: str = BANK_ZONE
) -> FillLoad:
    """Parse, validate and upsert raw fill lines onto ``ledger`` (lazy).

    ``lines`` has ``file_name``, ``line_no``, ``received_at`` and the ten text
    fields. Invalid lines change nothing.
    """
    return load_parsed_lines(parse_lines(lines, zone), ledger, as_of)


class InvalidLinesError(ValueError):
    """A load in ``on_invalid="fail"`` mode met invalid lines; nothing was loaded."""


def write_fill_outputs(
    lines: DataFrame, out_dir: str, zone: str = BANK_ZONE, on_invalid: str = "quarantine"
) -> DataFrame:
    """Parse ``lines`` once and write the parsed lines (the load's audit trail), the
    incomplete-fill warnings, the rejects and the counts under ``out_dir``, before
    any ledger changes. Returns the written parsed lines.

    ``on_invalid="fail"`` refuses the whole batch when any line is invalid:
    :class:`InvalidLinesError` is raised after the audit trail is written and
    before any ledger is touched. The default quarantines invalid lines.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    parsed = write_table(parse_lines(lines, zone), f"{out_dir}/parsed_lines")
    if on_invalid == "fail":
        bad = parsed.where(F.col("reject_reason").isNotNull())
        first = bad.select("file_name", "line_no", "reject_reason").limit(3).collect()
        if first:
            detail = "; ".join(f"{r['file_name']}:{r['line_no']} {r['reject_reason']}" for r in first)
            raise InvalidLinesError(f"{bad.count()} invalid line(s), nothing loaded: {detail}")
    write_table(B.incomplete_fills(B.valid_fills(parsed)), f"{out_dir}/incomplete_fills")
    write_table(B.rejected_fill_lines(parsed), f"{out_dir}/rejected_lines")
    write_table(B.ingest_counts(parsed), f"{out_dir}/ingest_counts")
    return parsed


def load_into_fill_store(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    out_dir: str,
    as_of: dt.datetime,
    zone: str = BANK_ZONE,
    on_invalid: str = "quarantine",
) -> FillLoad:
    """Load fill lines into the fill store at ``store_path``: write the audit
    trail, warnings, rejects and counts under ``out_dir``, then commit a new store
    version that rewrites only the trade months the valid lines touch."""
    parsed = write_fill_outputs(lines, out_dir, zone, on_invalid)
    valid = B.valid_fills(parsed)
    apply_fill_lines(valid, store_path, as_of)
    return FillLoad(
        ledger=read_fill_store(spark, store_path),
        rejected=spark.read.parquet(f"{out_dir}/rejected_lines"),
        incomplete=spark.read.parquet(f"{out_dir}/incomplete_fills"),
        counts=spark.read.parquet(f"{out_dir}/ingest_counts"),
        valid=valid,
        parsed=parsed,
    )


def load_fill_table(
    lines: DataFrame, ledger: DataFrame | None, as_of: dt.datetime, out_dir: str, zone: str = BANK_ZONE
) -> FillLoad:
    """One-shot load: write the audit trail, warnings, rejects and counts, then the
    updated ledger once as a table under ``out_dir``. For a run that starts from a
    given ledger there is nothing to update in place, so one write is cheapest;
    repeated loads of a kept ledger use the fill store instead."""
    spark = lines.sparkSession
    parsed = write_fill_outputs(lines, out_dir, zone)
    valid = B.valid_fills(parsed)
    updated = U.upsert_fills(ledger, valid, as_of)
    typed = updated.select([F.col(f.name).cast(f.dataType) for f in FILL_LEDGER.fields])
    return FillLoad(
        ledger=write_table(typed, f"{out_dir}/fill_ledger"),
        rejected=spark.read.parquet(f"{out_dir}/rejected_lines"),
        incomplete=spark.read.parquet(f"{out_dir}/incomplete_fills"),
        counts=spark.read.parquet(f"{out_dir}/ingest_counts"),
        valid=valid,
        parsed=parsed,
    )


def ingest_fill_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    out_dir: str,
    as_of: dt.datetime,
    zone: str = BANK_ZONE,
    on_invalid: str = "quarantine",
) -> FillLoad:
    """Load the bank's CSV fill files under ``input_path`` into the fill store at
    ``store_path`` and write rejects, warnings and counts under ``out_dir``
    (``on_invalid="fail"`` refuses the whole batch instead of quarantining).

    A missing store starts empty; :func:`ledgermatch.sources.ledger_store.create_fill_store`
    starts one from an existing ledger. Fails with ``FileNotFoundError`` when
    ``input_path`` is missing.
    """
    lines = read_fill_csv(spark, input_path)
    if not path_exists(spark, store_path):
        create_fill_store(spark.createDataFrame([], FILL_LEDGER), store_path)
    return load_into_fill_store(spark, lines, store_path, out_dir, as_of, zone, on_invalid)


def ingest_fill_files_to_table(
    spark: SparkSession,
    input_path: str,
    ledger_path: str | None,
    out_dir: str,
    as_of: dt.datetime,
    zone: str = BANK_ZONE,
    on_invalid: str = "quarantine",
) -> FillLoad:
    """One-shot CSV load: the stored ledger at ``ledger_path`` (a Parquet table;
    None for an empty one) plus the files under ``input_path`` give a new ledger
    table, written once under ``out_dir`` with the rejects, warnings and counts.

    Fails with ``FileNotFoundError`` when ``input_path`` is missing."""
    lines = read_fill_csv(spark, input_path)
    ledger = spark.read.schema(FILL_LEDGER).parquet(ledger_path) if ledger_path else None
    if on_invalid == "fail":
        write_fill_outputs(lines, f"{out_dir}/check", zone, on_invalid)
    return load_fill_table(lines, ledger, as_of, out_dir, zone)


@dataclasses.dataclass
class ExchangeLoad:
    ledger: DataFrame
    rejected: DataFrame


def load_exchange_messages(trades: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> ExchangeLoad:
    """Insert-if-absent of exchange messages into ``ledger`` (lazy)."""
    return ExchangeLoad(ledger=X.insert_if_absent(ledger, trades, as_of), rejected=X.rejected_messages(trades))


def load_exchange_table(messages: DataFrame, ledger: DataFrame, as_of: dt.datetime, out_dir: str) -> ExchangeLoad:
    """One-shot insert-if-absent: quarantine invalid messages, then write the
    updated ledger once as a table under ``out_dir``."""
    rejected = write_table(X.rejected_messages(messages), f"{out_dir}/rejected_messages")
    updated = X.insert_if_absent(ledger, messages, as_of)
    typed = updated.select([F.col(f.name).cast(f.dataType) for f in EXCHANGE_LEDGER.fields])
    return ExchangeLoad(ledger=write_table(typed, f"{out_dir}/exchange_ledger"), rejected=rejected)


def load_into_exchange_store(
    spark: SparkSession, messages: DataFrame, store_path: str, out_dir: str, as_of: dt.datetime
) -> ExchangeLoad:
    """Quarantine invalid messages under ``out_dir``, then append each new id's first
    valid message to the exchange store at ``store_path``."""
    rejected = write_table(X.rejected_messages(messages), f"{out_dir}/rejected_messages")
    append_exchange_messages(messages, store_path, as_of)
    return ExchangeLoad(ledger=read_exchange_store(spark, store_path), rejected=rejected)


def fill_feed_upsert(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """The valid bank feed alone collapsed to one current row per fill key."""
    return load_fill_lines(fill_rows(spark, data_dir), None, as_of).ledger


def fill_ledger_after_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """The stored fill ledger after loading the whole bank feed, written to a run folder."""
    return load_fill_table(fill_rows(spark, data_dir), fill_ledger(spark, data_dir), as_of, run_folder(spark, "fill_load")).ledger


def fill_ledger_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2025, 9, 1),
    as_of: dt.datetime = LOAD_AS_OF,
) -> DataFrame:
    """The fill ledger as it stood after loading only the files received by ``cutoff``."""
    lines = fill_rows(spark, data_dir).where(F.col("received_at") <= timestamp_literal(cutoff))
    return load_fill_lines(lines, fill_ledger(spark, data_dir), as_of).ledger


def exchange_feed_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """The stored exchange ledger after adding the feed's new ids, written to a run folder."""
    run = run_folder(spark, "exchange_load")
    return load_exchange_table(exchange_trades(spark, data_dir), exchange_ledger(spark, data_dir), as_of, run).ledger


def ignored_exchange_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid exchange messages the load ignores, and whether they would have changed the trade."""
    return X.ignored_resends(exchange_trades(spark, data_dir), exchange_ledger(spark, data_dir))


def _valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.valid_fills(B.parse_fill_lines(fill_rows(spark, data_dir)))


def fill_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fill key sent more than once: versions, and first and last price and quantity."""
    return U.correction_history(fill_ledger(spark, data_dir), _valid_lines(spark, data_dir))


def fill_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose changes to first-version columns the upsert silently ignores."""
    return U.key_conflicts(fill_ledger(spark, data_dir), _valid_lines(spark, data_dir))


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fill key touched by the load: inserted or updated, old and new price and quantity."""
    return U.change_log(fill_ledger(spark, data_dir), _valid_lines(spark, data_dir))


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank file: lines read, valid, rejected, incomplete, keys inserted and updated."""
    return U.run_audit(B.parse_fill_lines(fill_rows(spark, data_dir)), fill_ledger(spark, data_dir))


@dataclasses.dataclass
class LedgerLoad:
    fills: FillLoad
    exchange: ExchangeLoad


def load_ledgers(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime = LOAD_AS_OF) -> LedgerLoad:
    """Load both raw feeds onto the stored tables and write the updated ledgers,
    quarantined lines and messages and the warnings under ``out_dir``."""
    fills = load_fill_table(fill_rows(spark, data_dir), fill_ledger(spark, data_dir), as_of, f"{out_dir}/bank")
    exchange = load_exchange_table(
        exchange_trades(spark, data_dir), exchange_ledger(spark, data_dir), as_of, f"{out_dir}/exchange"
    )
    return LedgerLoad(fills=fills, exchange=exchange)


def end_to_end_ledger_match(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """Load both raw feeds, then report group totals and statuses on the updated ledgers."""
    load = load_ledgers(spark, data_dir, run_folder(spark, "end_to_end"), as_of)
    return reconcile(load.fills.ledger, load.exchange.ledger).select(*REPORT_COLUMNS)


def ledger_break_delta(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """Groups whose status changes when the raw feeds are loaded into the stored ledgers."""
    before = reconcile(fill_ledger(spark, data_dir), exchange_ledger(spark, data_dir), with_refs=False)
    fills = load_fill_lines(fill_rows(spark, data_dir), fill_ledger(spark, data_dir), as_of).ledger
    trades = X.insert_if_absent(exchange_ledger(spark, data_dir), exchange_trades(spark, data_dir), as_of)
    after = reconcile(fills, trades, with_refs=False)
    return status_delta(before, after)
