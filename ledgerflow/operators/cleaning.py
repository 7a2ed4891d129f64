"""Silver cleaning rules for the three raw feeds, and the reasons rows are dropped.

Deduplication runs before validation on purpose: when the newest delivery of a key is
invalid, the key disappears rather than falling back to an older, stale delivery. Jobs that clean
stored tables pass ``keep_stored_survivor`` as ``keep``, which shuffles less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.money import is_finite, is_positive_amount, parse_money_text
from ledgerflow.functions.text import has_at_sign, normalise_email
from ledgerflow.functions.time import strict_iso_date
from ledgerflow.operators.dedup import keep_survivor


def dedup_customers(raw: DataFrame, keep=keep_survivor) -> DataFrame:
    return keep(raw.select(*S.CUSTOMER_COLUMNS), "customer_id", S.CUSTOMER_SURVIVOR_ORDER)


def dedup_accounts(raw: DataFrame, keep=keep_survivor) -> DataFrame:
    return keep(raw.select(*S.ACCOUNT_COLUMNS), "account_id", S.ACCOUNT_SURVIVOR_ORDER)


def dedup_transactions(raw: DataFrame, keep=keep_survivor) -> DataFrame:
    return keep(raw.select(*S.TRANSACTION_COLUMNS), "transaction_id",
                S.TRANSACTION_SURVIVOR_ORDER)


def validate_customers(deduped: DataFrame) -> DataFrame:
    """Normalise emails and drop rows whose email is NULL or lacks '@'."""
    return (deduped.withColumn("email", normalise_email(F.col("email")))
                   .filter(F.col("email").contains("@")))


def validate_accounts(deduped: DataFrame) -> DataFrame:
    """Read balances strictly and drop missing, unreadable or negative ones; zero stays."""
    return (deduped.withColumn("current_balance", parse_money_text(F.col("current_balance")))
                   .filter(F.col("current_balance") >= 0))


def validate_transactions(deduped: DataFrame) -> DataFrame:
    """Drop NULL, NaN, infinite, zero and negative amounts; nothing else is filtered."""
    return deduped.filter(is_positive_amount(F.col("amount")))


def clean_customers(raw: DataFrame, keep=keep_survivor) -> DataFrame:
    return validate_customers(dedup_customers(raw, keep))


def clean_accounts(raw: DataFrame, keep=keep_survivor) -> DataFrame:
    return validate_accounts(dedup_accounts(raw, keep))


def clean_transactions(raw: DataFrame, keep=keep_survivor) -> DataFrame:
    return validate_transactions(dedup_transactions(raw, keep))


CLEANERS = {
    "customers": clean_customers,
    "accounts": clean_accounts,
    "transactions": clean_transactions,
}


def normalised_emails(raw_customers: DataFrame) -> DataFrame:
    """Every raw email with its normalised form and whether it passes the at-sign check."""
    norm = normalise_email(F.col("email"))
    return raw_customers.select(
        "customer_id",
        F.col("email").alias("email_raw"),
        norm.alias("email_normalised"),
        has_at_sign(norm).alias("is_valid"),
    )


def money_cast(raw_accounts: DataFrame) -> DataFrame:
    """Every raw balance text with its strict numeric reading (NULL when unreadable)."""
    return raw_accounts.select(
        "account_id", "current_balance",
        parse_money_text(F.col("current_balance")).alias("balance_value"),
    )


def enforce_account_types(raw_accounts: DataFrame) -> DataFrame:
    """Typed accounts with a reject reason for any present value that fails to convert."""
    balance = parse_money_text(F.col("current_balance"))
    opened = strict_iso_date(F.col("opened_at"))
    reason = (F.when(F.col("current_balance").isNotNull() & balance.isNull(), F.lit("bad_balance"))
               .when(F.col("opened_at").isNotNull() & opened.isNull(), F.lit("bad_opened_at")))
    return raw_accounts.select(
        "account_id", "customer_id", "account_type",
        balance.alias("current_balance"), opened.alias("opened_at"),
        "ingestion_timestamp", "source_file", reason.alias("reject_reason"),
    )


def rejected_survivors(raw_customers: DataFrame, raw_accounts: DataFrame,
                       raw_transactions: DataFrame) -> DataFrame:
    """Deduplicated rows the cleaning rules drop, one per key, with table and reason."""
    c = dedup_customers(raw_customers)
    c_reason = F.when(~has_at_sign(normalise_email(F.col("email"))), F.lit("invalid_email"))
    a = dedup_accounts(raw_accounts)
    bal = parse_money_text(F.col("current_balance"))
    a_reason = (F.when(F.col("current_balance").isNull(), F.lit("missing_balance"))
                 .when(bal.isNull(), F.lit("unreadable_balance"))
                 .when(bal < 0, F.lit("negative_balance")))
    t = dedup_transactions(raw_transactions)
    amt = F.col("amount")
    t_reason = (F.when(amt.isNull(), F.lit("missing_amount"))
                 .when(~is_finite(amt), F.lit("non_finite_amount"))
                 .when(amt <= 0, F.lit("non_positive_amount")))

    def rejects(df: DataFrame, table: str, key: str, reason) -> DataFrame:
        return (df.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"),
                          reason.alias("reason"), "ingestion_timestamp", "source_file")
                  .filter(F.col("reason").isNotNull()))

    return (rejects(c, "customers", "customer_id", c_reason)
            .unionByName(rejects(a, "accounts", "account_id", a_reason))
            .unionByName(rejects(t, "transactions", "transaction_id", t_reason)))


def clean_customers_where(raw: DataFrame, condition) -> DataFrame:
    """Clean customers whose survivor satisfies ``condition``, deduplicating only the keys
    that can qualify.

    ``condition`` may only use columns cleaning leaves unchanged (not ``email``). A survivor
    is one of its key's raw rows, so only keys with some raw row meeting the condition can
    qualify: those keys are found by a scan with the condition pushed to Parquet, and only
    their rows are deduplicated. A lookup thus shuffles a handful of rows, not the feed.
    """
    rows = raw.select(*S.CUSTOMER_COLUMNS)
    keys = rows.filter(condition).select(F.col("customer_id").alias("_key")).distinct()
    candidates = rows.join(keys, rows["customer_id"].eqNullSafe(keys["_key"]), "left_semi")
    return clean_customers(candidates).filter(condition)
