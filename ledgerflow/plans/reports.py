"""Analytics and data-quality reports over the raw banking tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import activity, quality
from ledgerflow.plans import gold
from ledgerflow.plans.gold import (
    CLEAN_ACCOUNTS_SQL, CLEAN_CUSTOMERS_SQL, CLEAN_TRANSACTIONS_SQL, CUSTOMER_360_SQL,
    _PLAIN_NUMBER_SQL,
)
from ledgerflow.sources import tables

# Dormancy horizon: 90 days before the end of 2025, in UTC.
DORMANCY_CUTOFF = dt.datetime(2025, 10, 3, tzinfo=dt.timezone.utc)


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: first and last transaction, entries, credit and debit totals, active days."""
    return activity.account_activity_summary(gold.clean_transactions(spark, data_dir))


def balance_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean account's stated balance against the net flow of its transactions."""
    return activity.balance_flow_reconciliation(gold.clean_accounts(spark, data_dir),
                                                gold.clean_transactions(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accounts without a dated transaction in the last 90 days of 2025."""
    return activity.dormant_accounts(gold.clean_accounts(spark, data_dir),
                                     gold.clean_transactions(spark, data_dir), DORMANCY_CUTOFF)


def daily_net_flow_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, debits and net flow for every day of the history, zero rows included."""
    return activity.daily_net_flow_filled(gold.clean_transactions(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over every day of the transaction history."""
    return activity.dim_date(gold.clean_transactions(spark, data_dir))


def hourly_transaction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and totals per one-hour UTC window and direction."""
    return activity.hourly_windows(gold.clean_transactions(spark, data_dir))


def exact_distinct_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active accounts and entries per UTC day."""
    return activity.exact_distinct_accounts_per_day(gold.clean_transactions(spark, data_dir))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its account's running signed total."""
    return activity.account_running_balance(gold.clean_transactions(spark, data_dir))


def rolling_7day_account_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and active day: the day's net flow and the trailing seven-day flow."""
    return activity.rolling_7day_account_flow(gold.clean_transactions(spark, data_dir))


def customer_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and UTC month: credits, debits, net flow and entries."""
    return activity.customer_monthly_cashflow(gold.clean_accounts(spark, data_dir),
                                              gold.clean_transactions(spark, data_dir))


def monthly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three customers with the highest gross volume in each month."""
    return activity.monthly_top_customers(customer_monthly_cashflow(spark, data_dir), k=3)


def top_accounts_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with the most clean transactions."""
    return activity.top_accounts_by_volume(gold.clean_transactions(spark, data_dir), k=10)


def customer_activity_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer 360 extended with transaction counts, totals and latest date."""
    return activity.customer_activity_360(gold.customer_360(spark, data_dir),
                                          gold.clean_accounts(spark, data_dir),
                                          gold.clean_transactions(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, holders, accounts and balance per month-of-creation cohort."""
    return activity.customer_cohorts(gold.customer_360(spark, data_dir))


def account_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, owners and balance statistics per stored account type."""
    return activity.account_type_summary(gold.clean_accounts(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers per email domain."""
    return activity.email_domain_counts(gold.clean_customers(spark, data_dir))


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several customers, with the ids sharing each."""
    return activity.duplicate_customer_candidates(gold.clean_customers(spark, data_dir))


def large_transaction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than ten median absolute deviations from their account's median."""
    return activity.large_transaction_outliers(gold.clean_transactions(spark, data_dir))


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accounts whose owner is not a clean customer."""
    return quality.orphans(gold.clean_accounts(spark, data_dir),
                           gold.clean_customers(spark, data_dir), "customer_id")


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions posted to an account that is not a clean account."""
    return quality.orphans(gold.clean_transactions(spark, data_dir),
                           gold.clean_accounts(spark, data_dir), "account_id")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by several raw rows, with row counts and distinct row versions."""
    return quality.duplicate_key_report(tables.bank_customers(spark, data_dir),
                                        tables.bank_accounts(spark, data_dir),
                                        tables.bank_transactions(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per raw feed and check."""
    return quality.data_quality_summary(tables.bank_customers(spark, data_dir),
                                        tables.bank_accounts(spark, data_dir),
                                        tables.bank_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and distinct counts and min/max text per column of the raw account feed."""
    return quality.column_profile(tables.bank_accounts(spark, data_dir))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file of the ledger: rows, ids, repeats, load time and date range."""
    return quality.file_ingest_audit(tables.bank_transactions(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingestion day: rows, late rows, worst lateness and undated rows."""
    return quality.late_arrival_report(tables.bank_transactions(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monitor for the three raw feeds (see ``quality.feed_freshness``)."""
    return quality.feed_freshness({
        "customers": tables.bank_customers(spark, data_dir),
        "accounts": tables.bank_accounts(spark, data_dir),
        "transactions": tables.bank_transactions(spark, data_dir),
    })


def change_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change row flagged for a missing key, a superseded key or a bad email."""
    return quality.change_batch_issues(tables.customer_changes(spark, data_dir))


# Reference SQL (DuckDB dialect) for the reports above.

_DIR_SQL = ("CASE WHEN lower(regexp_replace(transaction_type, '^[ \\t]+|[ \\t]+$', '', 'g')) "
            "IN ('credit', 'debit') THEN lower(regexp_replace(transaction_type, "
            "'^[ \\t]+|[ \\t]+$', '', 'g')) END")
_DAY_SQL = "CAST(timezone('UTC', transaction_date) AS DATE)"
_CLEAN_TX_DIR_SQL = f"SELECT *, {_DIR_SQL} AS dir FROM ({CLEAN_TRANSACTIONS_SQL})"
_SIGNED_SQL = "CASE dir WHEN 'credit' THEN amount WHEN 'debit' THEN -amount ELSE 0.0 END"

ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
SELECT account_id, min(transaction_date) AS first_transaction,
       max(transaction_date) AS last_transaction, count(*)::BIGINT AS entries,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE dir = 'credit') AS DOUBLE), 0.0) AS credit_total,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE dir = 'debit') AS DOUBLE), 0.0) AS debit_total,
       count(*) FILTER (WHERE dir IS NULL)::BIGINT AS other_entries,
       count(DISTINCT {_DAY_SQL})::BIGINT AS active_days
FROM ({_CLEAN_TX_DIR_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id
"""

BALANCE_FLOW_RECONCILIATION_SQL = f"""
SELECT a.account_id, a.current_balance, coalesce(f.net, 0.0) AS net_flow,
       coalesce(f.entries, 0)::BIGINT AS entries,
       a.current_balance - coalesce(f.net, 0.0) AS difference
FROM ({CLEAN_ACCOUNTS_SQL}) a
LEFT JOIN (SELECT account_id, CAST(sum(CAST({_SIGNED_SQL} AS DECIMAL(38,6))) AS DOUBLE) AS net, count(*) AS entries
           FROM ({_CLEAN_TX_DIR_SQL}) GROUP BY account_id) f ON a.account_id = f.account_id
WHERE a.account_id IS NOT NULL
"""

DORMANT_ACCOUNTS_SQL = f"""
SELECT a.account_id, a.customer_id, a.account_type, f.last_date AS last_transaction_date
FROM ({CLEAN_ACCOUNTS_SQL}) a
LEFT JOIN (SELECT account_id, max(transaction_date) AS last_date
           FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY account_id) f ON a.account_id = f.account_id
WHERE f.last_date IS NULL OR f.last_date < TIMESTAMPTZ '2025-10-03 00:00:00+00'
"""

_CALENDAR_SQL = f"""
SELECT CAST(unnest(generate_series(min({_DAY_SQL})::TIMESTAMP, max({_DAY_SQL})::TIMESTAMP,
                                   INTERVAL 1 DAY)) AS DATE) AS day
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL
"""

DAILY_NET_FLOW_FILLED_SQL = f"""
WITH agg AS (
  SELECT {_DAY_SQL} AS day,
         coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE dir = 'credit') AS DOUBLE), 0.0) AS credits,
         coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE dir = 'debit') AS DOUBLE), 0.0) AS debits,
         count(*) AS entries
  FROM ({_CLEAN_TX_DIR_SQL}) WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT cal.day, coalesce(credits, 0.0) AS credits, coalesce(debits, 0.0) AS debits,
       coalesce(credits, 0.0) - coalesce(debits, 0.0) AS net_flow,
       coalesce(entries, 0)::BIGINT AS entries
FROM ({_CALENDAR_SQL}) cal LEFT JOIN agg ON cal.day = agg.day
"""

DIM_DATE_SQL = f"""
SELECT (year(day) * 10000 + month(day) * 100 + day(day))::INT AS date_key, day AS calendar_date,
       year(day)::INT AS year, month(day)::INT AS month, day(day)::INT AS day_of_month,
       isodow(day)::INT AS day_of_week, isodow(day) >= 6 AS is_weekend,
       strftime(day, '%Y-%m') AS year_month
FROM ({_CALENDAR_SQL})
"""

HOURLY_TRANSACTION_WINDOWS_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_date))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', transaction_date)) + INTERVAL 1 HOUR)
         AS window_end,
       coalesce(dir, 'other') AS direction, count(*)::BIGINT AS entries,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount
FROM ({_CLEAN_TX_DIR_SQL}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3
"""

EXACT_DISTINCT_ACCOUNTS_PER_DAY_SQL = f"""
SELECT {_DAY_SQL} AS day, count(DISTINCT account_id)::BIGINT AS active_accounts,
       count(*)::BIGINT AS entries
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL GROUP BY 1
"""

_SIGNED_ROWS_SQL = f"""
SELECT *, {_SIGNED_SQL} AS signed_amount, {_DAY_SQL} AS day FROM ({_CLEAN_TX_DIR_SQL})
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
"""

ACCOUNT_RUNNING_BALANCE_SQL = f"""
SELECT transaction_id, account_id, transaction_date, signed_amount,
       CAST(sum(CAST(signed_amount AS DECIMAL(38,6))) OVER (PARTITION BY account_id
         ORDER BY transaction_date, transaction_id NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_net
FROM ({_SIGNED_ROWS_SQL})
"""

ROLLING_7DAY_ACCOUNT_FLOW_SQL = f"""
WITH d AS (SELECT account_id, day, CAST(sum(CAST(signed_amount AS DECIMAL(38,6))) AS DOUBLE) AS day_net, count(*) AS n
           FROM ({_SIGNED_ROWS_SQL}) GROUP BY 1, 2)
SELECT account_id, day, day_net,
       CAST(sum(CAST(day_net AS DECIMAL(38,6))) OVER w AS DOUBLE) AS rolling_7d_net,
       (sum(n) OVER w)::BIGINT AS entries_7d
FROM d
WINDOW w AS (PARTITION BY account_id ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

CUSTOMER_MONTHLY_CASHFLOW_SQL = f"""
SELECT a.customer_id, strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS month,
       coalesce(CAST(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (WHERE t.dir = 'credit') AS DOUBLE), 0.0) AS credits,
       coalesce(CAST(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (WHERE t.dir = 'debit') AS DOUBLE), 0.0) AS debits,
       coalesce(CAST(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (WHERE t.dir = 'credit') AS DOUBLE), 0.0)
         - coalesce(CAST(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (WHERE t.dir = 'debit') AS DOUBLE), 0.0) AS net_flow,
       count(*)::BIGINT AS entries
FROM ({_CLEAN_TX_DIR_SQL}) t JOIN ({CLEAN_ACCOUNTS_SQL}) a ON t.account_id = a.account_id
WHERE a.customer_id IS NOT NULL AND t.transaction_date IS NOT NULL AND t.dir IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_TOP_CUSTOMERS_SQL = f"""
SELECT month, rank, customer_id, gross_volume, entries FROM (
  SELECT month, row_number() OVER (PARTITION BY month
           ORDER BY credits + debits DESC, customer_id ASC)::INT AS rank,
         customer_id, credits + debits AS gross_volume, entries
  FROM ({CUSTOMER_MONTHLY_CASHFLOW_SQL})) WHERE rank <= 3
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
SELECT row_number() OVER (ORDER BY entries DESC, account_id)::INT AS rank, account_id, entries,
       total_amount
FROM (SELECT account_id, count(*)::BIGINT AS entries, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount
      FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE account_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

CUSTOMER_ACTIVITY_360_SQL = f"""
SELECT c.customer_id, c.total_balance, c.number_of_accounts,
       coalesce(p.n, 0)::BIGINT AS transaction_count,
       coalesce(p.credits, 0.0) AS credit_total, coalesce(p.debits, 0.0) AS debit_total,
       p.last_date AS last_transaction_date
FROM ({CUSTOMER_360_SQL}) c
LEFT JOIN (SELECT a.customer_id, count(*) AS n,
                  coalesce(CAST(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (WHERE t.dir = 'credit') AS DOUBLE), 0.0) AS credits,
                  coalesce(CAST(sum(CAST(t.amount AS DECIMAL(38,6))) FILTER (WHERE t.dir = 'debit') AS DOUBLE), 0.0) AS debits,
                  max(t.transaction_date) AS last_date
           FROM ({_CLEAN_TX_DIR_SQL}) t JOIN ({CLEAN_ACCOUNTS_SQL}) a
             ON t.account_id = a.account_id
           WHERE a.customer_id IS NOT NULL GROUP BY 1) p ON c.customer_id = p.customer_id
"""

_VALID_DATE_SQL = ("(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "AND TRY_CAST(created_at AS DATE) IS NOT NULL)")

CUSTOMER_COHORTS_SQL = f"""
SELECT CASE WHEN coalesce({_VALID_DATE_SQL}, false) THEN substr(created_at, 1, 7)
            ELSE 'unknown' END AS cohort,
       count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE number_of_accounts > 0)::BIGINT AS customers_with_accounts,
       sum(number_of_accounts)::BIGINT AS accounts, CAST(sum(CAST(total_balance AS DECIMAL(38,6))) AS DOUBLE) AS total_balance
FROM ({CUSTOMER_360_SQL}) GROUP BY 1
"""

ACCOUNT_TYPE_SUMMARY_SQL = f"""
SELECT account_type, count(*)::BIGINT AS accounts,
       count(DISTINCT customer_id)::BIGINT AS customers, CAST(sum(CAST(current_balance AS DECIMAL(38,6))) AS DOUBLE) AS total_balance,
       CAST(sum(CAST(current_balance AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_balance, max(current_balance) AS max_balance
FROM ({CLEAN_ACCOUNTS_SQL}) GROUP BY account_type
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT regexp_extract(email, '@([^@]*)$', 1) AS domain, count(*)::BIGINT AS customers
FROM ({CLEAN_CUSTOMERS_SQL}) GROUP BY 1
"""

DUPLICATE_CUSTOMER_CANDIDATES_SQL = f"""
SELECT email, count(*)::BIGINT AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM ({CLEAN_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL
GROUP BY email HAVING count(*) >= 2
"""

LARGE_TRANSACTION_OUTLIERS_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE account_id IS NOT NULL),
m AS (SELECT account_id, median(amount) AS m FROM t GROUP BY account_id HAVING count(*) >= 20),
d AS (SELECT t.account_id, median(abs(t.amount - m.m)) AS mad
      FROM t JOIN m ON t.account_id = m.account_id GROUP BY t.account_id)
SELECT t.transaction_id, t.account_id, t.amount, m.m AS account_median, d.mad AS account_mad,
       abs(t.amount - m.m) / d.mad AS score
FROM t JOIN m ON t.account_id = m.account_id JOIN d ON t.account_id = d.account_id
WHERE d.mad > 0 AND abs(t.amount - m.m) > 10 * d.mad
"""

ORPHAN_ACCOUNTS_SQL = f"""
SELECT * FROM ({CLEAN_ACCOUNTS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE c.customer_id = a.customer_id)
"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_ACCOUNTS_SQL}) a WHERE a.account_id = t.account_id)
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*)::BIGINT AS row_count,
       count(DISTINCT row(customer_id, first_name, last_name, email, address, created_at))::BIGINT
         AS distinct_rows
FROM bank_customers GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'accounts', account_id, count(*)::BIGINT,
       count(DISTINCT row(account_id, customer_id, account_type, current_balance, opened_at))::BIGINT
FROM bank_accounts GROUP BY account_id HAVING count(*) >= 2
UNION ALL
SELECT 'transactions', transaction_id, count(*)::BIGINT,
       count(DISTINCT row(transaction_id, account_id, amount, transaction_type,
                          transaction_date))::BIGINT
FROM bank_transactions GROUP BY transaction_id HAVING count(*) >= 2
"""

DATA_QUALITY_SUMMARY_SQL = f"""
WITH c AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_key,
             count(customer_id) - count(DISTINCT customer_id) AS repeated_key,
             count(*) FILTER (WHERE NOT coalesce(contains(lower(trim(email, ' ')), '@'), false))
               AS invalid_email
           FROM bank_customers),
a AS (SELECT count(*) AS total,
        count(*) FILTER (WHERE account_id IS NULL) AS null_key,
        count(account_id) - count(DISTINCT account_id) AS repeated_key,
        count(*) FILTER (WHERE current_balance IS NOT NULL AND bal IS NULL) AS unreadable_balance,
        count(*) FILTER (WHERE bal < 0) AS negative_balance,
        count(*) FILTER (WHERE account_type IS NULL
                         OR account_type NOT IN ('Savings', 'Checking', 'Investment'))
          AS unknown_type,
        count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
                         (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL))
          AS orphan_owner
      FROM (SELECT *, CASE WHEN regexp_matches(trim(current_balance, ' '), {_PLAIN_NUMBER_SQL})
                           THEN TRY_CAST(trim(current_balance, ' ') AS DOUBLE) END AS bal
            FROM bank_accounts)),
t AS (SELECT count(*) AS total,
        count(*) FILTER (WHERE transaction_id IS NULL) AS null_key,
        count(transaction_id) - count(DISTINCT transaction_id) AS repeated_key,
        count(*) FILTER (WHERE NOT coalesce(NOT isnan(amount) AND NOT isinf(amount)
                                            AND amount > 0, false)) AS bad_amount,
        count(*) FILTER (WHERE transaction_type IS NULL
                         OR transaction_type NOT IN ('Debit', 'Credit')) AS unknown_type,
        count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN
                         (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL))
          AS unknown_account,
        count(*) FILTER (WHERE transaction_date IS NULL) AS null_date
      FROM bank_transactions)
SELECT 'customers' AS table_name, 'null_key' AS check_name, null_key::BIGINT AS failing,
       total::BIGINT AS total_rows FROM c
UNION ALL SELECT 'customers', 'repeated_key', repeated_key::BIGINT, total::BIGINT FROM c
UNION ALL SELECT 'customers', 'invalid_email', invalid_email::BIGINT, total::BIGINT FROM c
UNION ALL SELECT 'accounts', 'null_key', null_key::BIGINT, total::BIGINT FROM a
UNION ALL SELECT 'accounts', 'repeated_key', repeated_key::BIGINT, total::BIGINT FROM a
UNION ALL SELECT 'accounts', 'unreadable_balance', unreadable_balance::BIGINT, total::BIGINT FROM a
UNION ALL SELECT 'accounts', 'negative_balance', negative_balance::BIGINT, total::BIGINT FROM a
UNION ALL SELECT 'accounts', 'unknown_type', unknown_type::BIGINT, total::BIGINT FROM a
UNION ALL SELECT 'accounts', 'orphan_owner', orphan_owner::BIGINT, total::BIGINT FROM a
UNION ALL SELECT 'transactions', 'null_key', null_key::BIGINT, total::BIGINT FROM t
UNION ALL SELECT 'transactions', 'repeated_key', repeated_key::BIGINT, total::BIGINT FROM t
UNION ALL SELECT 'transactions', 'bad_amount', bad_amount::BIGINT, total::BIGINT FROM t
UNION ALL SELECT 'transactions', 'unknown_type', unknown_type::BIGINT, total::BIGINT FROM t
UNION ALL SELECT 'transactions', 'unknown_account', unknown_account::BIGINT, total::BIGINT FROM t
UNION ALL SELECT 'transactions', 'null_date', null_date::BIGINT, total::BIGINT FROM t
"""


def _profile_sql(column: str, render: str = "{}") -> str:
    lo = render.format(f"min({column})")
    hi = render.format(f"max({column})")
    return (f"SELECT '{column}' AS column_name, count(*)::BIGINT AS row_count, "
            f"(count(*) - count({column}))::BIGINT AS null_count, "
            f"count(DISTINCT {column})::BIGINT AS distinct_count, "
            f"{lo} AS min_value, {hi} AS max_value FROM bank_accounts")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile_sql(c) for c in ["account_id", "customer_id", "account_type", "current_balance",
                               "opened_at"]]
    + [_profile_sql("ingestion_timestamp",
                    "strftime(timezone('UTC', {}), '%Y-%m-%d %H:%M:%S.%f')"),
       _profile_sql("source_file")])

FILE_INGEST_AUDIT_SQL = """
SELECT source_file, count(*)::BIGINT AS row_count,
       count(DISTINCT transaction_id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_ids,
       (count(*) - count(DISTINCT row(transaction_id, account_id, amount, transaction_type,
                                      transaction_date, ingestion_timestamp)))::BIGINT
         AS repeated_rows,
       min(ingestion_timestamp) AS first_ingested,
       min(transaction_date) AS min_transaction_date,
       max(transaction_date) AS max_transaction_date
FROM bank_transactions GROUP BY source_file
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT ingest_day, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE lateness > 1)::BIGINT AS late_rows,
       max(lateness)::INT AS max_lateness_days,
       count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS undated_rows
FROM (SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingest_day, transaction_date,
             CAST(timezone('UTC', ingestion_timestamp) AS DATE)
               - CAST(timezone('UTC', transaction_date) AS DATE) AS lateness
      FROM bank_transactions)
GROUP BY 1
"""

CHANGE_BATCH_VALIDATION_SQL = """
SELECT change_id, batch_no, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_key'
            WHEN row_number() OVER (PARTITION BY batch_no, customer_id
                                    ORDER BY changed_at DESC, change_id DESC) > 1
              THEN 'superseded'
            WHEN NOT coalesce(contains(lower(trim(email, ' ')), '@'), false) THEN 'invalid_email'
       END AS issue
FROM customer_changes
"""


def _freshness_sql(name: str, table: str) -> str:
    day = "CAST(timezone('UTC', ingestion_timestamp) AS DATE)"
    return f"""
SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count,
       min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion,
       count(DISTINCT {day})::BIGINT AS load_days,
       count(*) FILTER (WHERE {day} = (SELECT max({day}) FROM {table}))::BIGINT AS rows_last_day,
       count(DISTINCT source_file) FILTER (WHERE {day} = (SELECT max({day}) FROM {table}))::BIGINT
         AS files_last_day
FROM {table}
"""


FEED_FRESHNESS_SQL = "UNION ALL".join([
    _freshness_sql("customers", "bank_customers"), _freshness_sql("accounts", "bank_accounts"),
    _freshness_sql("transactions", "bank_transactions")])
