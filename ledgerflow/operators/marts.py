"""Gold marts: customer 360, daily movements and the reports read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.money import money_sum
from ledgerflow.functions.time import utc_day_text


def account_totals(clean_accounts: DataFrame) -> DataFrame:
    """Per owner (NULL its own group): balance total and number of accounts with an id.

    A hash aggregate with a map-side partial step, so an owner of millions of accounts
    costs one partial row per input partition.
    """
    return (clean_accounts.groupBy("customer_id")
            .agg(money_sum(F.col("current_balance")).alias("total_balance"),
                 F.count("account_id").alias("number_of_accounts")))


def customer_360(clean_customers: DataFrame, clean_accounts: DataFrame) -> DataFrame:
    """Every clean customer with its balance total and account count (zeros without accounts).

    Accounts are aggregated to one row per owner before the join, so the join sees at most
    one row per customer on each side and no owner can skew it.
    """
    totals = account_totals(clean_accounts.filter(F.col("customer_id").isNotNull()))
    joined = clean_customers.join(totals, on="customer_id", how="left")
    return joined.select(
        *S.CUSTOMER_COLUMNS,
        F.coalesce(F.col("total_balance"), F.lit(0.0)).alias("total_balance"),
        F.coalesce(F.col("number_of_accounts"), F.lit(0)).cast("long").alias("number_of_accounts"),
    )


def daily_movements(clean_transactions: DataFrame, ordered: bool = True) -> DataFrame:
    """Per UTC day and stored type: total amount and entries; debits and credits not netted."""
    out = (clean_transactions
           .groupBy(utc_day_text(F.col("transaction_date")).alias("movement_date"),
                    "transaction_type")
           .agg(money_sum(F.col("amount")).alias("daily_total_amount"),
                F.count("transaction_id").alias("transaction_count")))
    return out.orderBy("movement_date") if ordered else out


def top_customers(c360: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the highest total balance; ties go to the lower id.

    ``orderBy`` + ``limit`` plans as a per-partition top-k (TakeOrderedAndProject), never a
    full sort of the customer table.
    """
    return (c360.orderBy(F.col("total_balance").desc(), F.col("customer_id").asc_nulls_last())
                .limit(k)
                .select("first_name", "last_name", "total_balance", "number_of_accounts"))


def daily_preview(movements: DataFrame, n: int = 5) -> DataFrame:
    """The first n daily rows by day, then type, NULL first."""
    return (movements.orderBy(F.col("movement_date").asc_nulls_first(),
                              F.col("transaction_type").asc_nulls_first())
                     .limit(n))
