"""Table schemas, status names and the defaults every job shares."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)
QTY_SUM = T.DecimalType(25, 4)
QTY_DIFF = T.DecimalType(26, 4)
VALUE_SUM = T.DecimalType(38, 8)
# Both value sums are widened to (37,8) before subtracting so the difference keeps
# all 8 decimals as decimal(38,8) instead of losing scale.
VALUE_OPERAND = T.DecimalType(37, 8)

# The ten text fields of a bank fill line, in the order of the bank's CSV header.
FILL_CSV_FIELDS = [
    "trade_date_aest",
    "trade_number",
    "fill_sequence",
    "product",
    "market",
    "direction",
    "quantity",
    "price",
    "counterparty",
    "fee",
]

FILL_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FILL_CSV_FIELDS]
)

FILL_LEDGER = T.StructType(
    [
        T.StructField("trade_number", T.StringType()),
        T.StructField("fill_sequence", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("quantity", MONEY),
        T.StructField("price", MONEY),
        T.StructField("counterparty", T.StringType()),
        T.StructField("fee", MONEY),
        T.StructField("trade_date_aest", T.DateType()),
        T.StructField("trade_date_utc", T.TimestampNTZType()),
        T.StructField("is_complete", T.BooleanType()),
        T.StructField("total_value", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
FILL_KEY = ["trade_number", "fill_sequence"]
# Columns a later version of a fill overwrites; every other column keeps its first value.
FILL_MUTABLE = ["quantity", "price", "is_complete", "total_value"]
FILL_FIXED = [
    "product",
    "market",
    "direction",
    "counterparty",
    "fee",
    "trade_date_aest",
    "trade_date_utc",
]

EXCHANGE_COLUMNS = [
    "unique_id",
    "product",
    "trade_type",
    "direction",
    "quantity",
    "trade_price",
    "counterparty",
    "trade_date_utc",
]
_EXCHANGE_FIELDS = [
    T.StructField("unique_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("trade_price", MONEY),
    T.StructField("counterparty", T.StringType()),
    T.StructField("trade_date_utc", T.TimestampNTZType()),
]
EXCHANGE_TRADES = T.StructType(
    _EXCHANGE_FIELDS
    + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("msg_seq", T.LongType()),
    ]
)
EXCHANGE_LEDGER = T.StructType(
    _EXCHANGE_FIELDS
    + [
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
# Fields an exchange message must carry to be stored.
EXCHANGE_REQUIRED = ["product", "direction", "quantity", "trade_price", "trade_date_utc"]

# Report rows saved load by load, to tell how long a break has lasted.
BREAK_HISTORY = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("direction", T.StringType()),
        T.StructField("recon_status", T.StringType()),
        T.StructField("value_diff", VALUE_SUM),
    ]
)

TABLE_SCHEMAS = {
    "fill_rows": FILL_ROWS,
    "fill_ledger": FILL_LEDGER,
    "exchange_trades": EXCHANGE_TRADES,
    "exchange_ledger": EXCHANGE_LEDGER,
    "break_history": BREAK_HISTORY,
}

MATCH_KEY = ["product", "counterparty", "trade_date", "direction"]

# Report statuses, in the order the rules are tried.
MISSING_IN_BANK = "MISSING IN BANK"
MISSING_IN_EXCHANGE = "MISSING IN EXCHANGE"
QTY_MISMATCH = "QTY MISMATCH"
VALUE_MISMATCH = "VALUE MISMATCH"
MATCHED = "MATCHED"
# A status older alert consumers use for any mismatch; counted with the two above.
DISCREPANCY = "DISCREPANCY"
MISMATCH_STATUSES = [QTY_MISMATCH, VALUE_MISMATCH, DISCREPANCY]
STATUSES = [MISSING_IN_BANK, MISSING_IN_EXCHANGE, QTY_MISMATCH, VALUE_MISMATCH, MATCHED]

REPORT_COLUMNS = [
    "product",
    "counterparty",
    "trade_date",
    "direction",
    "bank_quantity",
    "exchange_quantity",
    "quantity_diff",
    "bank_value",
    "exchange_value",
    "value_diff",
    "bank_refs",
    "exch_refs",
    "recon_status",
]

# Defaults: the bank dates fills by the Sydney day; quantities match within 0.0001,
# values within 0.01 (both strict); alerts fire at an absolute difference of 100.
BANK_ZONE = "Australia/Sydney"
QTY_TOLERANCE = Decimal("0.0001")
VALUE_TOLERANCE = Decimal("0.01")
ALERT_THRESHOLD = Decimal("100")

# Spreadsheet tokens the bank's files use for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "NULL"]

SUMMARY_METRICS = [
    "total_contracts",
    "matched",
    "discrepancies",
    "missing_trades",
    "missing_invoices",
    "critical_alerts",
    "total_discrepancy_amount",
]

# Risk labels attached to alerts.
RISK_REVENUE_LEAKAGE = "Revenue leakage - trade exists but no bank record."
RISK_OVERPAYMENT = "Overpayment - bank record exists without matching trade."
RISK_GAP_PREFIX = "Financial gap of "
DIGEST_PREFIX = "Break Alert: "

REPORT = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("direction", T.StringType()),
        T.StructField("bank_quantity", QTY_SUM),
        T.StructField("exchange_quantity", QTY_SUM),
        T.StructField("quantity_diff", QTY_DIFF),
        T.StructField("bank_value", VALUE_SUM),
        T.StructField("exchange_value", VALUE_SUM),
        T.StructField("value_diff", VALUE_SUM),
        T.StructField("bank_refs", T.StringType()),
        T.StructField("exch_refs", T.StringType()),
        T.StructField("recon_status", T.StringType()),
    ]
)

ALERT_FEED = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "contract",
            "product",
            "counterparty",
            "status",
            "trade_total",
            "invoice_total",
            "amount_diff",
            "risk_label",
        ]
    ]
)
