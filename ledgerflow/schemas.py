"""Entity columns, keys, survivor orders and landing-file schemas."""

from __future__ import annotations

from pyspark.sql import types as T

LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file"]

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "address", "created_at",
    "ingestion_timestamp", "source_file",
]
ACCOUNT_COLUMNS = [
    "account_id", "customer_id", "account_type", "current_balance", "opened_at",
    "ingestion_timestamp", "source_file",
]
TRANSACTION_COLUMNS = [
    "transaction_id", "account_id", "amount", "transaction_type", "transaction_date",
    "ingestion_timestamp", "source_file",
]

# Survivor rules for deduplication: the newest delivery wins; remaining ties are broken on
# the listed columns, each descending with NULL losing, so the choice never depends on row
# order or partitioning. Rows that tie on every column are identical.
CUSTOMER_SURVIVOR_ORDER = [
    "ingestion_timestamp", "created_at", "first_name", "last_name", "email", "address",
    "source_file",
]
ACCOUNT_SURVIVOR_ORDER = [
    "ingestion_timestamp", "customer_id", "account_type", "current_balance", "opened_at",
    "source_file",
]
TRANSACTION_SURVIVOR_ORDER = [
    "ingestion_timestamp", "transaction_date", "amount", "account_id", "transaction_type",
    "source_file",
]

ENTITIES = {
    "customers": {"key": "customer_id", "columns": CUSTOMER_COLUMNS,
                  "order": CUSTOMER_SURVIVOR_ORDER, "raw": "bank_customers"},
    "accounts": {"key": "account_id", "columns": ACCOUNT_COLUMNS,
                 "order": ACCOUNT_SURVIVOR_ORDER, "raw": "bank_accounts"},
    "transactions": {"key": "transaction_id", "columns": TRANSACTION_COLUMNS,
                     "order": TRANSACTION_SURVIVOR_ORDER, "raw": "bank_transactions"},
}

# Landing CSV files carry the data columns only; lineage is added at ingest.
CUSTOMER_LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[:6]]
)
ACCOUNT_LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ACCOUNT_COLUMNS[:5]]
)
TRANSACTION_LANDING_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()),
])
LANDING_SCHEMAS = {
    "customers": CUSTOMER_LANDING_SCHEMA,
    "accounts": ACCOUNT_LANDING_SCHEMA,
    "transactions": TRANSACTION_LANDING_SCHEMA,
}
