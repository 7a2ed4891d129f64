"""Jobs that change or read table versions: silver and gold runs, upserts, updates,
merges, incremental gold refresh, restores and time travel.

Jobs that store tables write under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.text import signed_amount
from ledgerflow.functions.time import date_key, instant, utc_day, utc_day_text
from ledgerflow.operators import activity, changes, cleaning, history, marts, matching
from ledgerflow.plans import gold, jobs
from ledgerflow.plans.gold import (
    CLEAN_ACCOUNTS_SQL as _CA, CLEAN_CUSTOMERS_SQL as _CC, CLEAN_TRANSACTIONS_SQL as _CT,
    clean_accounts_sql, clean_customers_sql, clean_transactions_sql, customer_360_sql,
    daily_movements_sql, DEDUP_BY_KEY_SQL, _PLAIN_NUMBER_SQL, _SURVIVOR_CUSTOMERS_SQL,
)
from ledgerflow.session import fresh_work_dir
from ledgerflow.sources import tables, versions

# Split point between the current silver content and a newly arrived batch.
MERGE_SPLIT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

CUSTOMER_UPDATE_COLUMNS = ["email", "first_name"]
CUSTOMER_INSERT_COLUMNS = ["customer_id", "email", "first_name", "last_name", "created_at"]


def change_order() -> list:
    """Newest change first: latest ``changed_at``, then highest ``change_id``."""
    return [F.col("changed_at").desc_nulls_last(), F.col("change_id").desc_nulls_last()]


def _bronze_paths(data_dir: str) -> dict[str, str]:
    return {e: f"{data_dir.rstrip('/')}/{spec['raw']}.parquet" for e, spec in S.ENTITIES.items()}


def silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three raw tables into versioned silver tables; rows written per table."""
    root = fresh_work_dir(spark, "silver_run")
    report = jobs.run_silver(spark, _bronze_paths(data_dir), f"{root}/silver")
    return report.select("table_name", "row_count")


def gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver job, then the gold job over the silver versions; rows written per gold table."""
    root = fresh_work_dir(spark, "gold_run")
    jobs.run_silver(spark, _bronze_paths(data_dir), f"{root}/silver")
    return jobs.run_gold(spark, f"{root}/silver", f"{root}/gold")


def gold_run_missing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold job, then again while silver accounts are absent: nothing is written, and the tables
    of the first run stay current."""
    root = fresh_work_dir(spark, "gold_run_missing_input")
    jobs.run_silver(spark, _bronze_paths(data_dir), f"{root}/silver")
    jobs.run_gold(spark, f"{root}/silver", f"{root}/gold")
    absent = {"accounts": f"{root}/silver/accounts_not_delivered"}
    second = jobs.run_gold(spark, f"{root}/silver", f"{root}/gold", on_missing="skip", silver_paths=absent)
    current = reduce(DataFrame.union, [
        versions.read_version(spark, f"{root}/gold/{t}").agg(F.lit(t).alias("table_name"), F.count("*").alias("current_rows"))
        for t in ("gold_customer_360", "gold_daily_movements")])
    return second.join(current, "table_name").select(
        "table_name", F.when(F.col("row_count").isNull(), "skipped").otherwise("ok").alias("status"),
        F.lit(", ".join(jobs.missing_silver(spark, absent))).alias("missing_input"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("rows_written"), "current_rows")


def post_ledger(spark: SparkSession, path: str, transactions: DataFrame) -> int:
    """Bring the account table at ``path`` up to date with the ledger, as a new version."""
    accounts = versions.read_version(spark, path)
    posted = matching.posted_balances(accounts, transactions)
    return versions.write_version(changes.upsert(accounts, posted, "account_id", ["current_balance"],
                                                 ["account_id", "current_balance"]), path, "MERGE")


def post_ledger_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accounts with their balances brought up to date by later ledger entries."""
    path = f"{fresh_work_dir(spark, 'post_ledger_to_accounts')}/accounts"
    versions.write_version(gold.clean_accounts(spark, data_dir).filter("account_id IS NOT NULL"), path)
    return versions.read_version(spark, path, post_ledger(spark, path, gold.clean_transactions(spark, data_dir)))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with a narrower schema, survive an interrupted third write, and
    read the newest committed version."""
    path = f"{fresh_work_dir(spark, 'table_overwrite')}/customers"
    clean = gold.clean_customers(spark, data_dir)
    versions.write_version(clean, path)
    narrow = clean.select("customer_id", "first_name", "last_name", "email")
    versions.write_version(narrow, path)
    failing = narrow.withColumn("email", F.raise_error(F.lit("write interrupted")).cast("string"))
    try:
        versions.write_version(failing, path)
    except Exception:
        pass
    return versions.read_version(spark, path)


def _customers_store(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{fresh_work_dir(spark, name)}/customers"
    versions.write_version(gold.clean_customers(spark, data_dir), path)
    return path


def upsert_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one customer change batch: newest row per repeated key, update email and first
    name of known customers, insert new ones, keep everything else."""
    return changes.upsert(current, batch, "customer_id", CUSTOMER_UPDATE_COLUMNS,
                          CUSTOMER_INSERT_COLUMNS, order=change_order())


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change batch 1 upserted into silver customers, as a new version."""
    path = _customers_store(spark, data_dir, "upsert_customers")
    batch = tables.customer_changes(spark, data_dir).filter(F.col("batch_no") == 1)
    merged = upsert_batch(versions.read_version(spark, path), batch)
    v = versions.write_version(merged, path, "MERGE")
    return versions.read_version(spark, path, v)


def upsert_literal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two change rows written in the job itself: a new customer and a new email for
    the customer with the smallest id."""
    path = _customers_store(spark, data_dir, "upsert_literal_rows")
    current = versions.read_version(spark, path)
    first_id = current.agg(F.min("customer_id").alias("id")).collect()[0]["id"]
    new_id = "ffffffff-0000-4000-8000-000000000001"
    rows = [(new_id, "new.customer@example.org", "Nuevo", "Cliente", "2025-01-02"),
            (first_id, "updated.email@example.org", "OldName", "OldLast", "2025-01-02")]
    batch = spark.createDataFrame(
        rows, "customer_id string, email string, first_name string, last_name string, "
              "created_at string")
    merged = changes.upsert(current, batch, "customer_id", CUSTOMER_UPDATE_COLUMNS,
                            CUSTOMER_INSERT_COLUMNS, check_unique=True)
    v = versions.write_version(merged, path, "MERGE")
    return versions.read_version(spark, path, v).filter(F.col("customer_id").isin(new_id, first_id))


def apply_change_batches_to(spark: SparkSession, path: str, change_rows: DataFrame,
                            stop_after: int | None = None) -> list[int]:
    """Apply change batches in ascending ``batch_no``, one committed version per batch.

    Each commit records its batch number, so a rerun after a stop resumes with the first
    unrecorded batch and never applies a batch twice. Every batch starts from the stored
    newest version, which keeps each plan short. Returns the batches applied by this call.
    """
    applied = {c["batch_no"] for c in versions.commits(spark, path) if "batch_no" in c}
    batch_numbers = sorted(r["batch_no"] for r in
                           change_rows.select("batch_no").distinct().collect())
    done_now = []
    for b in batch_numbers:
        if b in applied:
            continue
        if stop_after is not None and b > stop_after:
            break
        current = versions.read_version(spark, path)
        merged = upsert_batch(current, change_rows.filter(F.col("batch_no") == b))
        versions.write_version(merged, path, "MERGE", extra={"batch_no": b})
        done_now.append(b)
    return done_now


def apply_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every customer change batch in order, one version each, with a stop after batch 6 and a resume."""
    path = _customers_store(spark, data_dir, "apply_change_batches")
    change_rows = tables.customer_changes(spark, data_dir)
    apply_change_batches_to(spark, path, change_rows, stop_after=6)
    apply_change_batches_to(spark, path, change_rows)
    return versions.read_version(spark, path)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers created before March 2019 get a replacement email, as a new version."""
    path = _customers_store(spark, data_dir, "update_where")
    current = versions.read_version(spark, path)
    updated = changes.update_where(current, F.col("created_at") < F.lit("2019-03-01"),
                                   {"email": F.lit("corrupted_value@invalid.example")})
    v = versions.write_version(updated, path, "UPDATE")
    return versions.read_version(spark, path, v)


def _split(raw: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    keyed = raw.filter(F.col(key).isNotNull())
    t = instant(MERGE_SPLIT)
    return (keyed.filter(F.col("ingestion_timestamp") < t),
            keyed.filter(F.col("ingestion_timestamp") >= t))


def merge_silver(current: DataFrame, new_rows: DataFrame, entity: str) -> DataFrame:
    """Clean a newly arrived batch alone, then replace matching silver rows and insert
    new keys; silver rows whose key is absent from the batch are kept."""
    spec = S.ENTITIES[entity]
    batch = cleaning.CLEANERS[entity](new_rows)
    return changes.merge_replace(current, batch, spec["key"])


def _silver_merge(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    spec = S.ENTITIES[entity]
    raw = tables.read_table(spark, data_dir, spec["raw"])
    before, after = _split(raw, spec["key"])
    path = f"{fresh_work_dir(spark, 'silver_merge_' + entity)}/{entity}"
    versions.write_version(cleaning.CLEANERS[entity](before), path)
    merged = merge_silver(versions.read_version(spark, path), after, entity)
    v = versions.write_version(merged, path, "MERGE")
    return versions.read_version(spark, path, v)


def silver_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers arriving from July 2025 cleaned and merged into earlier silver customers."""
    return _silver_merge(spark, data_dir, "customers")


def silver_merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts arriving from July 2025 cleaned and merged into earlier silver accounts."""
    return _silver_merge(spark, data_dir, "accounts")


def silver_merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows arriving from July 2025 cleaned and merged into earlier silver transactions."""
    return _silver_merge(spark, data_dir, "transactions")


def refresh_daily(mart: DataFrame, merged_tx: DataFrame, replaced: DataFrame,
                  batch: DataFrame) -> DataFrame:
    """Recompute daily movements only for days touched by a merge; copy the rest.

    A day is touched when a merged-in row or a row it replaced falls on it (NULL dates form
    their own day). Only the touched days' silver rows are re-aggregated.
    """
    day = utc_day_text(F.col("transaction_date")).alias("movement_date")
    touched = replaced.select(day).unionByName(batch.select(day)).distinct()
    on_touched = merged_tx.withColumn("movement_date", utc_day_text(F.col("transaction_date")))
    cond = on_touched["movement_date"].eqNullSafe(touched["movement_date"])
    rebuilt = marts.daily_movements(on_touched.join(touched, cond, "left_semi"), ordered=False)
    keep = mart.join(touched, mart["movement_date"].eqNullSafe(touched["movement_date"]),
                     "left_anti")
    return keep.unionByName(rebuilt)


def gold_refresh_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily movements refreshed for the days a ledger merge touched."""
    raw = tables.bank_transactions(spark, data_dir)
    before, after = _split(raw, "transaction_id")
    root = fresh_work_dir(spark, "gold_refresh_daily")
    silver_path, mart_path = f"{root}/transactions", f"{root}/gold_daily_movements"
    versions.write_version(cleaning.clean_transactions(before), silver_path)
    versions.write_version(marts.daily_movements(versions.read_version(spark, silver_path),
                                                 ordered=False), mart_path)
    target = versions.read_version(spark, silver_path)
    # Cleaned once and stored: the merge and the refresh both read it.
    versions.write_version(cleaning.clean_transactions(after), f"{root}/batch")
    batch = versions.read_version(spark, f"{root}/batch")
    replaced = target.join(batch.select("transaction_id"), "transaction_id", "left_semi")
    versions.write_version(changes.merge_replace(target, batch, "transaction_id"), silver_path,
                           "MERGE")
    merged = versions.read_version(spark, silver_path)
    refreshed = refresh_daily(versions.read_version(spark, mart_path), merged, replaced, batch)
    v = versions.write_version(refreshed, mart_path, "MERGE")
    return versions.read_version(spark, mart_path, v)


def refresh_customer_360(mart: DataFrame, customers: DataFrame, merged_accounts: DataFrame,
                         replaced: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute customer 360 rows only for owners touched by an account merge."""
    touched = (replaced.select("customer_id").unionByName(batch.select("customer_id"))
               .filter(F.col("customer_id").isNotNull()).distinct())
    rebuilt = marts.customer_360(customers.join(touched, "customer_id", "left_semi"),
                                 merged_accounts.join(touched, "customer_id", "left_semi"))
    keep = mart.join(touched, "customer_id", "left_anti").select(*mart.columns)
    return keep.unionByName(rebuilt)


def gold_refresh_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer 360 refreshed for the owners an account merge touched."""
    raw = tables.bank_accounts(spark, data_dir)
    before, after = _split(raw, "account_id")
    root = fresh_work_dir(spark, "gold_refresh_customer_360")
    acc_path, mart_path = f"{root}/accounts", f"{root}/gold_customer_360"
    customers = gold.clean_customers(spark, data_dir)
    versions.write_version(cleaning.clean_accounts(before), acc_path)
    versions.write_version(marts.customer_360(customers, versions.read_version(spark, acc_path)),
                           mart_path)
    target = versions.read_version(spark, acc_path)
    # Cleaned once and stored: the merge and the refresh both read it.
    versions.write_version(cleaning.clean_accounts(after), f"{root}/batch")
    batch = versions.read_version(spark, f"{root}/batch")
    replaced = target.join(batch.select("account_id"), "account_id", "left_semi")
    versions.write_version(changes.merge_replace(target, batch, "account_id"), acc_path, "MERGE")
    merged = versions.read_version(spark, acc_path)
    refreshed = refresh_customer_360(versions.read_version(spark, mart_path), customers, merged,
                                     replaced, batch)
    v = versions.write_version(refreshed, mart_path, "MERGE")
    return versions.read_version(spark, mart_path, v)


def star_schema_tables(customers: DataFrame, accounts: DataFrame,
                       transactions: DataFrame) -> dict[str, DataFrame]:
    """Customer, account and date dimensions and the transaction fact keyed to them."""
    owners = accounts.filter(F.col("account_id").isNotNull()).select("account_id", "customer_id")
    fact = transactions.join(owners, "account_id", "left").select(
        "transaction_id", "account_id", "customer_id",
        date_key(utc_day(F.col("transaction_date"))).alias("date_key"),
        "amount", "transaction_type",
        signed_amount(F.col("amount"), F.col("transaction_type")).alias("signed_amount"))
    return {"dim_customer": customers, "dim_account": accounts,
            "dim_date": activity.dim_date(transactions), "fact_transaction": fact}


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, account and date dimensions and the transaction fact; returns the fact."""
    root = fresh_work_dir(spark, "star_schema")
    built = star_schema_tables(gold.clean_customers(spark, data_dir),
                               gold.clean_accounts(spark, data_dir),
                               gold.clean_transactions(spark, data_dir))
    for name, df in built.items():
        versions.write_version(df, f"{root}/{name}")
    return versions.read_version(spark, f"{root}/fact_transaction")


def enforce_schema_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accounts to one table, rows failing a conversion to a quarantine table."""
    root = fresh_work_dir(spark, "enforce_schema_accounts")
    typed = cleaning.enforce_account_types(tables.bank_accounts(spark, data_dir))
    versions.write_version(typed.filter(F.col("reject_reason").isNull()), f"{root}/accounts")
    versions.write_version(typed.filter(F.col("reject_reason").isNotNull()),
                           f"{root}/accounts_quarantine")
    return (versions.read_version(spark, f"{root}/accounts")
            .unionByName(versions.read_version(spark, f"{root}/accounts_quarantine")))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated raw rows the cleaning rules drop, with table and reason, as a quarantine table."""
    root = fresh_work_dir(spark, "reject_report")
    rejects = cleaning.rejected_survivors(tables.bank_customers(spark, data_dir),
                                          tables.bank_accounts(spark, data_dir),
                                          tables.bank_transactions(spark, data_dir))
    versions.write_version(rejects, f"{root}/quarantine")
    return versions.read_version(spark, f"{root}/quarantine")


# Time travel over the stored versions of silver customers.

def read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers exactly as stored in version 1."""
    return history.read_version(tables.customer_versions(spark, data_dir), 1)


def read_as_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers as committed on 2024-09-01 UTC."""
    moment = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    return history.read_as_of(tables.customer_versions(spark, data_dir), moment)


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer key labelled inserted, updated, deleted or unchanged from version 1 to 2."""
    return history.version_diff(tables.customer_versions(spark, data_dir), 1, 2)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated, deleted and unchanged per stored customer version."""
    return history.change_summary(tables.customer_versions(spark, data_dir))


def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of customer rows with the commit times they were current."""
    return history.scd2_history(tables.customer_versions(spark, data_dir))


def email_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email differs between versions 0 and 1."""
    return history.email_changes(tables.customer_versions(spark, data_dir), 0, 1)


def restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer versions as a versioned table, then restore version 0 as newest."""
    path = f"{fresh_work_dir(spark, 'restore_version')}/customers"
    versions.import_log(tables.customer_versions(spark, data_dir), path)
    v = versions.restore(spark, path, 0)
    rows = versions.read_version(spark, path, v)
    return rows.select(F.lit(v).cast("long").alias("version"), F.lit("RESTORE").alias("operation"),
                       *S.CUSTOMER_COLUMNS)


# Reference SQL (DuckDB dialect) for the jobs above, over the raw tables.


_CUSTOMER_COLS = ("customer_id, first_name, last_name, email, address, created_at, "
                  "ingestion_timestamp, source_file")
_SPLIT = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

SILVER_RUN_SQL = f"""
SELECT 'customers' AS table_name, (SELECT count(*) FROM ({_CC}))::BIGINT AS row_count
UNION ALL SELECT 'accounts', (SELECT count(*) FROM ({_CA}))::BIGINT
UNION ALL SELECT 'transactions', (SELECT count(*) FROM ({_CT}))::BIGINT
"""

GOLD_RUN_SQL = f"""
SELECT 'gold_customer_360' AS table_name, (SELECT count(*) FROM ({_CC}))::BIGINT AS row_count
UNION ALL SELECT 'gold_daily_movements',
  (SELECT count(*) FROM (SELECT DISTINCT CAST(timezone('UTC', transaction_date) AS DATE),
                                transaction_type FROM ({_CT})))::BIGINT
"""

GOLD_RUN_MISSING_INPUT_SQL = f"""
SELECT table_name, 'skipped' AS status, 'accounts' AS missing_input, 0::BIGINT AS rows_written,
       row_count AS current_rows
FROM ({GOLD_RUN_SQL})
"""

_SIGNED = """CASE lower(regexp_replace(t.transaction_type, '^[ \\t]+|[ \\t]+$', '', 'g'))
             WHEN 'credit' THEN t.amount WHEN 'debit' THEN -t.amount ELSE 0 END"""

POST_LEDGER_TO_ACCOUNTS_SQL = f"""
WITH a AS (SELECT * FROM ({_CA}) WHERE account_id IS NOT NULL),
t AS (SELECT * FROM ({_CT}) WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT a.account_id, a.customer_id, a.account_type, a.current_balance + coalesce(
         (SELECT sum({_SIGNED}) FROM t WHERE t.account_id = a.account_id
            AND t.transaction_date > a.ingestion_timestamp), 0) AS current_balance,
       a.opened_at, a.ingestion_timestamp, a.source_file
FROM a
UNION ALL
SELECT t.account_id, NULL, NULL, sum({_SIGNED}), NULL, NULL, NULL
FROM t WHERE t.account_id NOT IN (SELECT account_id FROM a) GROUP BY t.account_id
"""

TABLE_OVERWRITE_SQL = f"SELECT customer_id, first_name, last_name, email FROM ({_CC})"


def _upsert_sql(target: str, batch_no: int) -> str:
    src = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                ORDER BY changed_at DESC, change_id DESC) AS rn
              FROM customer_changes WHERE batch_no = {batch_no})
             WHERE customer_id IS NULL OR rn = 1)"""
    return f"""
SELECT t.customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.first_name ELSE t.first_name END AS first_name,
       t.last_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE t.email END AS email,
       t.address, t.created_at, t.ingestion_timestamp, t.source_file
FROM {target} t LEFT JOIN {src} s ON t.customer_id = s.customer_id
UNION ALL
SELECT s.customer_id, s.first_name, s.last_name, s.email, NULL, s.created_at, NULL, NULL
FROM {src} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.customer_id = s.customer_id)
"""


UPSERT_CUSTOMERS_SQL = _upsert_sql(f"({_CC})", 1)


def _apply_batches_sql(batches: range) -> str:
    steps = [f"s0 AS MATERIALIZED ({_CC})"]
    for b in batches:
        steps.append(f"s{b} AS MATERIALIZED ({_upsert_sql(f's{b - 1}', b)})")
    return f"WITH {', '.join(steps)} SELECT * FROM s{batches[-1]}"


APPLY_CHANGE_BATCHES_SQL = _apply_batches_sql(range(1, 13))

UPDATE_WHERE_SQL = f"""
SELECT customer_id, first_name, last_name,
       CASE WHEN created_at < '2019-03-01' THEN 'corrupted_value@invalid.example' ELSE email END
         AS email,
       address, created_at, ingestion_timestamp, source_file
FROM ({_CC})
"""

UPSERT_LITERAL_ROWS_SQL = f"""
WITH c AS ({_CC}), first_id AS (SELECT min(customer_id) AS id FROM c)
SELECT c.customer_id, 'OldName' AS first_name, c.last_name,
       'updated.email@example.org' AS email, c.address, c.created_at, c.ingestion_timestamp,
       c.source_file
FROM c JOIN first_id ON c.customer_id = first_id.id
UNION ALL
SELECT 'ffffffff-0000-4000-8000-000000000001', 'Nuevo', 'Cliente', 'new.customer@example.org',
       NULL, '2025-01-02', NULL, NULL
"""


def _merge_sql(clean, raw: str, key: str) -> str:
    before = f"(SELECT * FROM {raw} WHERE {key} IS NOT NULL AND ingestion_timestamp < {_SPLIT})"
    after = f"(SELECT * FROM {raw} WHERE {key} IS NOT NULL AND ingestion_timestamp >= {_SPLIT})"
    return f"""
WITH tgt AS ({clean(before)}), b AS ({clean(after)})
SELECT * FROM tgt WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.{key} = tgt.{key})
UNION ALL SELECT * FROM b
"""


SILVER_MERGE_CUSTOMERS_SQL = _merge_sql(clean_customers_sql, "bank_customers", "customer_id")
SILVER_MERGE_ACCOUNTS_SQL = _merge_sql(clean_accounts_sql, "bank_accounts", "account_id")
SILVER_MERGE_TRANSACTIONS_SQL = _merge_sql(clean_transactions_sql, "bank_transactions",
                                           "transaction_id")
GOLD_REFRESH_DAILY_SQL = daily_movements_sql(f"({SILVER_MERGE_TRANSACTIONS_SQL})")
GOLD_REFRESH_CUSTOMER_360_SQL = customer_360_sql(f"({_CC})", f"({SILVER_MERGE_ACCOUNTS_SQL})")

STAR_SCHEMA_SQL = f"""
SELECT t.transaction_id, t.account_id, a.customer_id,
       strftime(CAST(timezone('UTC', t.transaction_date) AS DATE), '%Y%m%d')::INT AS date_key,
       t.amount, t.transaction_type,
       CASE lower(regexp_replace(t.transaction_type, '^[ \\t]+|[ \\t]+$', '', 'g'))
         WHEN 'credit' THEN t.amount WHEN 'debit' THEN -t.amount END AS signed_amount
FROM ({_CT}) t LEFT JOIN ({_CA}) a ON t.account_id = a.account_id
"""

READ_VERSION_SQL = f"SELECT {_CUSTOMER_COLS} FROM customer_versions WHERE version = 1"

READ_AS_OF_TIMESTAMP_SQL = f"""
SELECT {_CUSTOMER_COLS} FROM customer_versions
WHERE version = (SELECT max(version) FROM customer_versions
                 WHERE committed_at <= TIMESTAMPTZ '2024-09-01 00:00:00+00')
"""

RESTORE_VERSION_SQL = f"""
SELECT (SELECT max(version) + 1 FROM customer_versions)::BIGINT AS version,
       'RESTORE' AS operation, {_CUSTOMER_COLS}
FROM customer_versions WHERE version = 0
"""

EMAIL_CHANGES_BETWEEN_VERSIONS_SQL = """
SELECT customer_id, max(email) FILTER (WHERE version = 0) AS email_before,
       max(email) FILTER (WHERE version = 1) AS email_after
FROM customer_versions WHERE version IN (0, 1) AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) FILTER (WHERE version = 0) = 1 AND count(*) FILTER (WHERE version = 1) = 1
   AND (max(email) FILTER (WHERE version = 0)) IS DISTINCT FROM
       (max(email) FILTER (WHERE version = 1))
"""


def _diff_sql(pairs: str) -> str:
    """Per (pair, key) labels; ``pairs`` yields (pair, side, version) rows."""
    cols = _CUSTOMER_COLS
    return f"""
WITH sides AS (SELECT p.pair, p.side, {cols} FROM customer_versions v
               JOIN ({pairs}) p ON v.version = p.version),
r AS (SELECT pair, {cols}, count(*) FILTER (WHERE side = 'a') AS ca,
             count(*) FILTER (WHERE side = 'b') AS cb
      FROM sides GROUP BY ALL),
k AS (SELECT pair, customer_id, sum(ca) AS na, sum(cb) AS nb,
             count(*) FILTER (WHERE ca <> cb) AS differing,
             first(struct_pack(first_name, last_name, email, address, created_at,
                               ingestion_timestamp, source_file)) FILTER (WHERE ca > 0) AS ra,
             first(struct_pack(first_name, last_name, email, address, created_at,
                               ingestion_timestamp, source_file)) FILTER (WHERE cb > 0) AS rb
      FROM r GROUP BY pair, customer_id)
SELECT *, CASE WHEN na = 0 THEN 'inserted' WHEN nb = 0 THEN 'deleted'
               WHEN differing = 0 THEN 'unchanged' ELSE 'updated' END AS change_type
FROM k
"""


_CHANGED_LIST_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN ra.{c} IS DISTINCT FROM rb.{c} THEN '{c}' END"
    for c in ["first_name", "last_name", "email", "address", "created_at",
              "ingestion_timestamp", "source_file"]) + "], lambda x: x IS NOT NULL)"

VERSION_DIFF_SQL = f"""
SELECT customer_id, change_type,
       CASE WHEN change_type = 'updated' AND na = 1 AND nb = 1 THEN {_CHANGED_LIST_SQL}
            ELSE []::VARCHAR[] END AS changed_columns
FROM ({_diff_sql("SELECT 0 AS pair, 'a' AS side, 1 AS version UNION ALL "
                 "SELECT 0, 'b', 2")})
"""

CHANGE_SUMMARY_SQL = f"""
WITH vs AS (SELECT version, min(operation) AS operation, count(*) AS row_count,
                   lag(version) OVER (ORDER BY version) AS prev
            FROM customer_versions GROUP BY version),
d AS ({_diff_sql("SELECT version AS pair, 'b' AS side, version FROM vs WHERE prev IS NOT NULL "
                 "UNION ALL SELECT version, 'a', prev FROM vs WHERE prev IS NOT NULL")})
SELECT vs.version, vs.operation,
       count(*) FILTER (WHERE change_type = 'inserted')::BIGINT AS inserted,
       count(*) FILTER (WHERE change_type = 'updated')::BIGINT AS updated,
       count(*) FILTER (WHERE change_type = 'deleted')::BIGINT AS deleted,
       count(*) FILTER (WHERE change_type = 'unchanged')::BIGINT AS unchanged,
       vs.row_count::BIGINT AS row_count
FROM d JOIN vs ON d.pair = vs.version GROUP BY vs.version, vs.operation, vs.row_count
"""

SCD2_CUSTOMER_HISTORY_SQL = f"""
WITH vs AS (SELECT version, min(committed_at) AS committed_at,
                   row_number() OVER (ORDER BY version) AS idx
            FROM customer_versions GROUP BY version),
p AS (SELECT DISTINCT vs.idx, {', '.join('v.' + c for c in _CUSTOMER_COLS.split(', '))}
      FROM customer_versions v JOIN vs ON v.version = vs.version),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY {_CUSTOMER_COLS} ORDER BY idx) AS run
      FROM p),
runs AS (SELECT {_CUSTOMER_COLS}, min(idx) AS first_idx, max(idx) AS end_idx
         FROM g GROUP BY {_CUSTOMER_COLS}, run)
SELECT {', '.join('runs.' + c for c in _CUSTOMER_COLS.split(', '))},
       s.committed_at AS valid_from, e.committed_at AS valid_to,
       e.committed_at IS NULL AS is_current
FROM runs JOIN vs s ON s.idx = runs.first_idx LEFT JOIN vs e ON e.idx = runs.end_idx + 1
"""

ENFORCE_SCHEMA_ACCOUNTS_SQL = f"""
SELECT account_id, customer_id, account_type, bal AS current_balance, opened AS opened_at,
       ingestion_timestamp, source_file,
       CASE WHEN current_balance IS NOT NULL AND bal IS NULL THEN 'bad_balance'
            WHEN opened_at IS NOT NULL AND opened IS NULL THEN 'bad_opened_at' END
         AS reject_reason
FROM (SELECT *, CASE WHEN regexp_matches(trim(current_balance, ' '), {_PLAIN_NUMBER_SQL})
                     THEN TRY_CAST(trim(current_balance, ' ') AS DOUBLE) END AS bal,
             CASE WHEN regexp_full_match(opened_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN TRY_CAST(opened_at AS DATE) END AS opened
      FROM bank_accounts)
"""

REJECT_REPORT_SQL = f"""
SELECT 'customers' AS table_name, customer_id AS record_id, 'invalid_email' AS reason,
       ingestion_timestamp, source_file
FROM ({_SURVIVOR_CUSTOMERS_SQL})
WHERE NOT coalesce(contains(lower(trim(email, ' ')), '@'), false)
UNION ALL
SELECT 'accounts', account_id,
       CASE WHEN current_balance IS NULL THEN 'missing_balance'
            WHEN bal IS NULL THEN 'unreadable_balance' ELSE 'negative_balance' END,
       ingestion_timestamp, source_file
FROM (SELECT *, CASE WHEN regexp_matches(trim(current_balance, ' '), {_PLAIN_NUMBER_SQL})
                     THEN TRY_CAST(trim(current_balance, ' ') AS DOUBLE) END AS bal,
             row_number() OVER (PARTITION BY account_id ORDER BY
               ingestion_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
               account_type DESC NULLS LAST, current_balance DESC NULLS LAST,
               opened_at DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
      FROM bank_accounts)
WHERE rn = 1 AND (bal IS NULL OR bal < 0)
UNION ALL
SELECT 'transactions', transaction_id,
       CASE WHEN amount IS NULL THEN 'missing_amount'
            WHEN isnan(amount) OR isinf(amount) THEN 'non_finite_amount'
            ELSE 'non_positive_amount' END,
       ingestion_timestamp, source_file
FROM ({DEDUP_BY_KEY_SQL})
WHERE amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0
"""
