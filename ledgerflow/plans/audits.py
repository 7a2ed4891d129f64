"""Reports for auditors and risk teams: restated figures, history as it was known, and entries
that look wrong beside others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import deliveries, matching
from ledgerflow.plans import gold
from ledgerflow.plans.gold import CLEAN_TRANSACTIONS_SQL, _PLAIN_NUMBER_SQL
from ledgerflow.sources import tables


def restated_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's movements as published two days later, beside today's figures."""
    return deliveries.restated_daily_movements(tables.bank_transactions(spark, data_dir))


def monthly_deposit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and total deposits at every month's end, as stated by the feed at the time."""
    return deliveries.monthly_deposit_history(tables.bank_accounts(spark, data_dir))


def payments_above_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits larger than the balance last stated before them."""
    return matching.payments_above_balance(tables.bank_accounts(spark, data_dir),
                                           gold.clean_transactions(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that repeat an account's amount and type within a week under another id."""
    return matching.double_bookings(gold.clean_transactions(spark, data_dir))


def risk_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end features of every account as known at the time, and whether it then went quiet.

    The months leave room for a 90-day window on both sides within the ledger's two years.
    """
    return deliveries.risk_feature_history(tables.bank_accounts(spark, data_dir), tables.bank_transactions(spark, data_dir),
                                           dt.date(2024, 3, 1), dt.date(2025, 9, 1))


# Reference SQL (DuckDB dialect): earlier states are worked out one by one.

_BALANCE = (f"CASE WHEN regexp_matches(trim(current_balance, ' '), {_PLAIN_NUMBER_SQL}) "
            "THEN TRY_CAST(trim(current_balance, ' ') AS DOUBLE) END")

_DAY = "CAST(timezone('UTC', transaction_date) AS DATE)"

RESTATED_DAILY_MOVEMENTS_SQL = f"""
WITH days AS (SELECT DISTINCT {_DAY} AS d FROM bank_transactions WHERE transaction_date IS NOT NULL),
known AS (
  SELECT d, r.*, row_number() OVER (PARTITION BY d, transaction_id ORDER BY
    ingestion_timestamp DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
    account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM days JOIN bank_transactions r ON r.ingestion_timestamp < timezone('UTC', CAST(d + 2 AS TIMESTAMP))),
first AS (
  SELECT d, transaction_type, sum(amount) AS amount, count(transaction_id) AS n
  FROM known WHERE rn = 1 AND {_DAY} = d AND amount > 0 AND NOT isnan(amount) AND NOT isinf(amount)
  GROUP BY ALL),
final AS (
  SELECT {_DAY} AS d, transaction_type, sum(amount) AS amount, count(transaction_id) AS n
  FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL GROUP BY ALL)
SELECT strftime(coalesce(a.d, b.d), '%Y-%m-%d') AS movement_date,
       coalesce(a.transaction_type, b.transaction_type) AS transaction_type,
       coalesce(a.amount, 0.0) AS first_amount, coalesce(a.n, 0)::BIGINT AS first_count,
       coalesce(b.amount, 0.0) AS final_amount, coalesce(b.n, 0)::BIGINT AS final_count
FROM first a FULL JOIN final b
  ON a.d = b.d AND a.transaction_type IS NOT DISTINCT FROM b.transaction_type
"""

MONTHLY_DEPOSIT_HISTORY_SQL = f"""
WITH span AS (SELECT date_trunc('month', timezone('UTC', min(ingestion_timestamp))) AS lo,
                     date_trunc('month', timezone('UTC', max(ingestion_timestamp))) AS hi FROM bank_accounts),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span),
known AS (
  SELECT m, account_id, {_BALANCE} AS balance, row_number() OVER (PARTITION BY m, account_id ORDER BY
    ingestion_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
    current_balance DESC NULLS LAST, opened_at DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM months JOIN bank_accounts ON ingestion_timestamp < timezone('UTC', m + INTERVAL 1 MONTH))
SELECT strftime(m, '%Y-%m') AS month,
       (SELECT count(account_id) FROM known k WHERE k.m = months.m AND rn = 1 AND balance >= 0)::BIGINT AS accounts,
       coalesce((SELECT sum(balance) FROM known k WHERE k.m = months.m AND rn = 1 AND balance >= 0), 0.0)
         AS total_balance
FROM months
"""

PAYMENTS_ABOVE_BALANCE_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount, balance, balance_time, amount - balance AS shortfall
FROM (SELECT t.*, b.balance, b.ingestion_timestamp AS balance_time, row_number() OVER (
        PARTITION BY t.transaction_id ORDER BY b.ingestion_timestamp DESC, b.balance DESC) AS rn
      FROM ({CLEAN_TRANSACTIONS_SQL}) t
      JOIN (SELECT account_id, ingestion_timestamp, {_BALANCE} AS balance FROM bank_accounts) b
        ON b.account_id = t.account_id AND b.ingestion_timestamp <= t.transaction_date
      WHERE b.balance IS NOT NULL
        AND lower(regexp_replace(t.transaction_type, '^[ \\t]+|[ \\t]+$', '', 'g')) = 'debit')
WHERE rn = 1 AND amount > balance
"""

DOUBLE_BOOKINGS_SQL = f"""
SELECT transaction_id, account_id, amount, transaction_date, previous_id, previous_date
FROM (SELECT *, lag(transaction_id) OVER w AS previous_id, lag(transaction_date) OVER w AS previous_date
      FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
      WINDOW w AS (PARTITION BY account_id, amount,
                     lower(regexp_replace(transaction_type, '^[ \\t]+|[ \\t]+$', '', 'g'))
                   ORDER BY transaction_date, transaction_id NULLS FIRST))
WHERE transaction_date <= previous_date + INTERVAL 7 DAY
"""

RISK_FEATURE_HISTORY_SQL = f"""
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, timezone('UTC', m + INTERVAL 1 MONTH) AS t
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH)) AS m)),
accounts AS (
  SELECT month, t, account_id, {_BALANCE} AS balance, row_number() OVER (PARTITION BY month, account_id ORDER BY
    ingestion_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
    current_balance DESC NULLS LAST, opened_at DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM months JOIN bank_accounts ON ingestion_timestamp < t),
ledger AS (
  SELECT month, t, r.*, row_number() OVER (PARTITION BY month, transaction_id ORDER BY
    ingestion_timestamp DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
    account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM months JOIN bank_transactions r ON ingestion_timestamp < t),
activity AS (
  SELECT month, account_id, count(*) AS entries,
         sum(amount) FILTER (WHERE side = 'credit') AS credits, sum(amount) FILTER (WHERE side = 'debit') AS debits
  FROM (SELECT *, lower(regexp_replace(transaction_type, '^[ \\t]+|[ \\t]+$', '', 'g')) AS side FROM ledger
        WHERE rn = 1 AND amount > 0 AND NOT isnan(amount) AND NOT isinf(amount)
          AND transaction_date >= t - INTERVAL 90 DAY AND transaction_date < t)
  GROUP BY ALL),
later AS (
  SELECT DISTINCT month, account_id FROM months JOIN ({CLEAN_TRANSACTIONS_SQL})
    ON transaction_date >= t AND transaction_date < t + INTERVAL 90 DAY)
SELECT a.month, a.account_id, balance, coalesce(entries, 0)::BIGINT AS entries, coalesce(credits, 0.0) AS credits,
       coalesce(debits, 0.0) AS debits, l.account_id IS NULL AS went_quiet
FROM accounts a LEFT JOIN activity USING (month, account_id)
LEFT JOIN later l ON l.month = a.month AND l.account_id = a.account_id
WHERE a.rn = 1 AND balance >= 0 AND a.account_id IS NOT NULL
"""
