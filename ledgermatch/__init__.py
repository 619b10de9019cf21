"""ledgermatch: reconcile a bank's trade fills with an exchange's transactions on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``functions`` - column expressions (decimal-comma numbers, day/month/year dates,
  Sydney midnight in UTC, money text, key cleaning).
* ``sources`` - typed readers for the stored ledgers and raw feeds, the bank's CSV
  files, and versioned Parquet tables.
* ``operators`` - validation, upserts, group totals, the break report, alerts and
  the analyses built on them.
* ``plans`` - named jobs of ``(spark, data_dir)`` that read the tables and chain
  operators into one result.
* ``streaming`` - Structured Streaming loaders that apply arriving files and
  messages batch by batch.
"""

__version__ = "0.1.0"
