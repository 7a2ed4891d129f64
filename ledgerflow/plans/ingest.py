"""Landing and bronze jobs over the raw tables: CSV landing round trip and the
append-only bronze ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas as S
from ledgerflow.session import fresh_work_dir
from ledgerflow.sources import bronze, landing, tables

# Number of daily batches read back from the append-only ledger.
APPEND_READ_BATCHES = 100


def csv_landing_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw customers as one headered CSV per landing file name, read them back."""
    root = f"{fresh_work_dir(spark, 'csv_landing_roundtrip')}/landing"
    raw = tables.bank_customers(spark, data_dir)
    landing.write_landing_files(raw.select(*S.CUSTOMER_COLUMNS[:6], "source_file"), root)
    return landing.read_landing(spark, root, S.CUSTOMER_LANDING_SCHEMA)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each UTC ingestion day of the ledger as a numbered batch, then read the
    first batches back. The append runs twice, as after a restart; the second stores nothing."""
    path = f"{fresh_work_dir(spark, 'bronze_append')}/transactions"
    numbered = bronze.number_by_day(tables.bank_transactions(spark, data_dir))
    rows = numbered.select(*S.TRANSACTION_COLUMNS, "batch_no")
    bronze.append_batches(rows, path)
    if bronze.append_batches(rows, path):
        raise RuntimeError(f"{path} took a stored batch a second time")
    rows = bronze.read_batches(spark, path, up_to=APPEND_READ_BATCHES)
    return rows.select(*S.TRANSACTION_COLUMNS, rows["batch_no"].cast("int").alias("batch_no"))


CSV_LANDING_ROUNDTRIP_SQL = """
SELECT customer_id, first_name, last_name, email, address, created_at FROM bank_customers
"""

BRONZE_APPEND_SQL = """
SELECT * FROM (
  SELECT transaction_id, account_id, amount, transaction_type, transaction_date,
         ingestion_timestamp, source_file,
         dense_rank() OVER (ORDER BY CAST(timezone('UTC', ingestion_timestamp) AS DATE))::INT
           AS batch_no
  FROM bank_transactions) WHERE batch_no <= 100
"""
