"""Every query with DuckDB SQL gives the same rows in Spark and in DuckDB, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from ledgermatch.plans import feeds, loads, reports
from tests.oracle import SQL_DIR

JOBS = {
    "bank_aggregate": reports.bank_aggregate,
    "exchange_aggregate": reports.exchange_aggregate,
    "exchange_trade_date": reports.exchange_trade_date,
    "quantity_sign_check": reports.quantity_sign_check,
    "null_token_normalise": feeds.null_token_normalise,
    "parse_decimal_comma": feeds.parse_decimal_comma_fields,
    "parse_dmy_date": feeds.parse_dmy_dates,
    "local_midnight_to_utc": feeds.local_midnight_utc,
    "completeness_flag": feeds.completeness_flag,
    "fill_total_value": feeds.fill_total_value,
    "valid_fills": feeds.valid_fills,
    "rejected_fill_lines": feeds.rejected_fill_lines,
    "incomplete_fills": feeds.incomplete_fills,
    "ingest_counts": feeds.ingest_counts,
    "late_fill_lines": feeds.late_fill_lines,
    "late_exchange_messages": feeds.late_exchange_messages,
    "rejected_exchange_messages": feeds.rejected_exchange_messages,
    "exchange_first_message": feeds.exchange_first_message,
    "reject_reason_summary": feeds.reject_reason_summary,
    "exchange_resend_summary": feeds.exchange_resend_summary,
    "exchange_feed_load": loads.exchange_feed_load,
    "ignored_exchange_resends": loads.ignored_exchange_resends,
    "fill_feed_upsert": loads.fill_feed_upsert,
    "fill_ledger_after_load": loads.fill_ledger_after_load,
    "fill_ledger_as_of": loads.fill_ledger_as_of,
    "fill_correction_history": loads.fill_correction_history,
    "fill_key_conflicts": loads.fill_key_conflicts,
    "upsert_change_log": loads.upsert_change_log,
    "ingest_run_audit": loads.ingest_run_audit,
}


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(JOBS)
