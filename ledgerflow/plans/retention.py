"""Care of stored versions: erasure, recovery after crashes, expiry and repair of single columns.

Each job stores the given history as a versioned table first, works on that table, logs what it
did, and returns the rows that remain readable.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.operators import changes, history
from ledgerflow.session import fresh_work_dir
from ledgerflow.sources import tables, versions

log = logging.getLogger(__name__)

RETENTION = dt.timedelta(days=180)
CORRUPTED_EMAIL = "corrupted_value@invalid.example"


def _stored_history(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{fresh_work_dir(spark, name)}/customers"
    versions.import_log(tables.customer_versions(spark, data_dir), path)
    return path


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every customer named in the change feed from all stored versions."""
    path = _stored_history(spark, data_dir, "erase_customers")
    removed = versions.erase(spark, path, "customer_id", tables.customer_changes(spark, data_dir))
    log.info("rows erased per version: %s", removed)
    return versions.read_log(spark, path)


def recover_interrupted_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the leftovers of crashed writes and return the newest complete customer table."""
    path = f"{fresh_work_dir(spark, 'recover_interrupted_writes')}/customers"
    writes = tables.customer_writes(spark, data_dir).withColumnRenamed("started_at", "committed_at")
    versions.import_log(writes, path)
    log.info("interrupted versions: %s", versions.recover(spark, path))
    current = versions.latest_version(spark, path)
    return versions.read_version(spark, path, current).select(
        F.lit(current).cast("long").alias("version"), *S.CUSTOMER_COLUMNS)


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove customer versions that were replaced over 180 days before the newest one."""
    path = _stored_history(spark, data_dir, "expire_old_versions")
    log.info("expired versions: %s", versions.expire(spark, path, RETENTION))
    return versions.read_log(spark, path)


def repair_column(spark: SparkSession, path: str, key: str, column: str, bad: str) -> int:
    """Replace ``bad`` in the current version's ``column`` by the last good value of the same key
    and write the result as a new version. Rows without a good value stay as they are."""
    newest = versions.latest_version(spark, path)
    good = history.last_good_value(versions.read_log(spark, path), key, column, bad, newest)
    current = versions.read_version(spark, path, newest)
    repaired = changes.update_where(
        current.join(good, key, "left"), (F.col(column) == bad) & F.col("good_value").isNotNull(),
        {column: F.col("good_value")})
    return versions.write_version(repaired.select(*current.columns), path, "UPDATE")


def repair_corrupted_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo a faulty email update in the current customers, keeping every later change."""
    path = _stored_history(spark, data_dir, "repair_corrupted_emails")
    repaired = repair_column(spark, path, "customer_id", "email", CORRUPTED_EMAIL)
    return versions.read_version(spark, path, repaired).select(*S.CUSTOMER_COLUMNS)


# Reference SQL (DuckDB dialect) for the jobs above.

_COLUMNS = ", ".join(S.CUSTOMER_COLUMNS)

ERASE_CUSTOMERS_SQL = f"""
SELECT version, committed_at, operation, {_COLUMNS} FROM customer_versions v
WHERE NOT EXISTS (SELECT 1 FROM customer_changes c WHERE c.customer_id = v.customer_id)
"""

RECOVER_INTERRUPTED_WRITES_SQL = f"""
SELECT version, {_COLUMNS} FROM customer_writes
WHERE version = (SELECT max(version) FROM (SELECT version FROM customer_writes
                                           GROUP BY version HAVING bool_and(committed)))
"""

EXPIRE_OLD_VERSIONS_SQL = f"""
WITH commits AS (SELECT DISTINCT version, committed_at FROM customer_versions),
since AS (SELECT max_by(committed_at, version) - INTERVAL 180 DAY AS s FROM commits)
SELECT version, committed_at, operation, {_COLUMNS} FROM customer_versions
WHERE version >= coalesce((SELECT max(version) FROM commits, since WHERE committed_at <= s), 0)
"""

REPAIR_CORRUPTED_EMAILS_SQL = f"""
WITH newest AS (SELECT max(version) AS v FROM customer_versions),
good AS (
  SELECT customer_id, email FROM (
    SELECT customer_id, email, row_number() OVER (PARTITION BY customer_id ORDER BY version DESC, email DESC) AS rn
    FROM customer_versions, newest WHERE version < v AND email <> '{CORRUPTED_EMAIL}' AND customer_id IS NOT NULL)
  WHERE rn = 1)
SELECT c.customer_id, first_name, last_name,
       CASE WHEN c.email = '{CORRUPTED_EMAIL}' THEN coalesce(g.email, c.email) ELSE c.email END AS email,
       address, created_at, ingestion_timestamp, source_file
FROM customer_versions c JOIN newest ON c.version = v LEFT JOIN good g ON g.customer_id = c.customer_id
"""
