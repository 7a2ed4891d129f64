"""Silver and gold queries over the raw banking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, marts
from ledgerflow.session import fresh_work_dir
from ledgerflow.sources import tables, versions


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers: one survivor per id, emails normalised, rows without '@' dropped."""
    return cleaning.clean_customers(tables.bank_customers(spark, data_dir))


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver accounts: one survivor per id, balance text read strictly, missing or negative balances dropped."""
    return cleaning.clean_accounts(tables.bank_accounts(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver ledger: one survivor per id, non-finite, zero and negative amounts dropped."""
    return cleaning.clean_transactions(tables.bank_transactions(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger reduced to one survivor row per transaction id, nothing else filtered."""
    return cleaning.dedup_transactions(tables.bank_transactions(spark, data_dir))


def normalise_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw email with its normalised form and whether it passes the at-sign check."""
    return cleaning.normalised_emails(tables.bank_customers(spark, data_dir))


def money_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw balance text with its strict numeric reading (NULL when unreadable)."""
    return cleaning.money_cast(tables.bank_accounts(spark, data_dir))


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: total balance and number of clean accounts."""
    return marts.account_totals(clean_accounts(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean customer with total balance and number of clean accounts (zeros without)."""
    return marts.customer_360(clean_customers(spark, data_dir), clean_accounts(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest total balance; ties go to the lower id."""
    return marts.top_customers(customer_360(spark, data_dir))


def daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and stored type: total amount and entries of clean transactions."""
    return marts.daily_movements(clean_transactions(spark, data_dir))


def write_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer 360 table as a new version and return what is stored."""
    path = fresh_work_dir(spark, "gold_customer_360")
    versions.write_version(customer_360(spark, data_dir), path)
    return versions.read_version(spark, path)


def write_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily movements table as a new version and return what is stored, by day."""
    path = fresh_work_dir(spark, "gold_daily_movements")
    versions.write_version(daily_movements(spark, data_dir), path)
    return versions.read_version(spark, path).orderBy("movement_date", "transaction_type")


def daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five daily movement rows by day, then type."""
    return marts.daily_preview(marts.daily_movements(clean_transactions(spark, data_dir),
                                                     ordered=False))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers whose first name is exactly 'Zoë', with the precomposed e-diaeresis
    (U+00EB); case, outer spaces and Unicode form all count."""
    return cleaning.clean_customers_where(tables.bank_customers(spark, data_dir),
                                          F.col("first_name") == F.lit("Zoë"))


# Reference SQL (DuckDB dialect) stating what each query returns, over the raw tables
# registered as views under their own names. Tests compare the Spark results with these.

def survivor_customers_sql(source: str = "bank_customers") -> str:
    """SQL: one survivor row per customer id of ``source``."""
    return f"""
SELECT customer_id, first_name, last_name, email, address, created_at, ingestion_timestamp,
       source_file
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        ingestion_timestamp DESC NULLS LAST, created_at DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
        address DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
      FROM {source}) WHERE rn = 1
"""


def clean_customers_sql(source: str = "bank_customers") -> str:
    """SQL: the customer cleaning rules over ``source``."""
    return f"""
SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, address,
       created_at, ingestion_timestamp, source_file
FROM ({survivor_customers_sql(source)})
WHERE contains(lower(trim(email, ' ')), '@')
"""


_PLAIN_NUMBER_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

MONEY_CAST_SQL = f"""
SELECT account_id, current_balance,
       CASE WHEN regexp_matches(trim(current_balance, ' '), {_PLAIN_NUMBER_SQL})
            THEN TRY_CAST(trim(current_balance, ' ') AS DOUBLE) END AS balance_value
FROM bank_accounts
"""


def clean_accounts_sql(source: str = "bank_accounts") -> str:
    """SQL: the account cleaning rules over ``source``."""
    return f"""
SELECT account_id, customer_id, account_type, balance AS current_balance, opened_at,
       ingestion_timestamp, source_file
FROM (SELECT *, CASE WHEN regexp_matches(trim(current_balance, ' '), {_PLAIN_NUMBER_SQL})
                     THEN TRY_CAST(trim(current_balance, ' ') AS DOUBLE) END AS balance,
             row_number() OVER (PARTITION BY account_id ORDER BY
               ingestion_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST,
               account_type DESC NULLS LAST, current_balance DESC NULLS LAST,
               opened_at DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
      FROM {source})
WHERE rn = 1 AND balance >= 0
"""


def dedup_transactions_sql(source: str = "bank_transactions") -> str:
    """SQL: one survivor row per transaction id of ``source``."""
    return f"""
SELECT transaction_id, account_id, amount, transaction_type, transaction_date,
       ingestion_timestamp, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
        ingestion_timestamp DESC NULLS LAST, transaction_date DESC NULLS LAST,
        amount DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST,
        source_file DESC NULLS LAST) AS rn
      FROM {source}) WHERE rn = 1
"""


def clean_transactions_sql(source: str = "bank_transactions") -> str:
    """SQL: the ledger cleaning rules over ``source``."""
    return f"""
SELECT * FROM ({dedup_transactions_sql(source)})
WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
"""


def customer_360_sql(customers: str, accounts: str) -> str:
    """SQL: customer 360 over the given customer and account relations."""
    return f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.address, c.created_at,
       c.ingestion_timestamp, c.source_file,
       coalesce(t.total_balance, 0.0) AS total_balance,
       coalesce(t.number_of_accounts, 0)::BIGINT AS number_of_accounts
FROM {customers} c
LEFT JOIN (SELECT customer_id, CAST(sum(CAST(current_balance AS DECIMAL(38,6))) AS DOUBLE) AS total_balance,
                  count(account_id) AS number_of_accounts
           FROM {accounts} GROUP BY customer_id) t ON c.customer_id = t.customer_id
"""


def daily_movements_sql(transactions: str) -> str:
    """SQL: daily movements over the given transaction relation."""
    return f"""
SELECT strftime(CAST(timezone('UTC', transaction_date) AS DATE), '%Y-%m-%d') AS movement_date,
       transaction_type, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS daily_total_amount,
       count(transaction_id)::BIGINT AS transaction_count
FROM {transactions}
GROUP BY 1, 2 ORDER BY 1
"""


_SURVIVOR_CUSTOMERS_SQL = survivor_customers_sql()
CLEAN_CUSTOMERS_SQL = clean_customers_sql()
CLEAN_ACCOUNTS_SQL = clean_accounts_sql()
DEDUP_BY_KEY_SQL = dedup_transactions_sql()
CLEAN_TRANSACTIONS_SQL = clean_transactions_sql()

NORMALISE_EMAILS_SQL = """
SELECT customer_id, email AS email_raw, lower(trim(email, ' ')) AS email_normalised,
       coalesce(contains(lower(trim(email, ' ')), '@'), false) AS is_valid
FROM bank_customers
"""

ACCOUNT_TOTALS_SQL = f"""
SELECT customer_id, CAST(sum(CAST(current_balance AS DECIMAL(38,6))) AS DOUBLE) AS total_balance,
       count(account_id)::BIGINT AS number_of_accounts
FROM ({CLEAN_ACCOUNTS_SQL}) GROUP BY customer_id
"""

CUSTOMER_360_SQL = customer_360_sql(f"({CLEAN_CUSTOMERS_SQL})", f"({CLEAN_ACCOUNTS_SQL})")

TOP_CUSTOMERS_SQL = f"""
SELECT first_name, last_name, total_balance, number_of_accounts
FROM ({CUSTOMER_360_SQL})
ORDER BY total_balance DESC, customer_id ASC NULLS LAST LIMIT 5
"""

DAILY_MOVEMENTS_SQL = daily_movements_sql(f"({CLEAN_TRANSACTIONS_SQL})")

DAILY_PREVIEW_SQL = f"""
SELECT * FROM ({DAILY_MOVEMENTS_SQL})
ORDER BY movement_date ASC NULLS FIRST, transaction_type ASC NULLS FIRST LIMIT 5
"""

CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM ({CLEAN_CUSTOMERS_SQL}) WHERE first_name = 'Zoë'
"""
