"""Readers and writers: stored ledgers, raw feeds, the bank's CSV files and
Parquet tables written by jobs."""

from ledgermatch.sources.tables import read_table, run_folder, write_table

__all__ = ["read_table", "run_folder", "write_table"]
