"""Matching of ledger entries in time: with the balance stated before them, and with each other.

Accounts are cut into time slices, so the busiest one spreads over many tasks; what a slice
needs from earlier ones is carried over as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_sum, parse_money_text
from ledgerflow.functions.text import direction, signed_amount, type_word
from ledgerflow.functions.time import MICROS_PER_DAY


def payments_above_balance(raw_accounts: DataFrame, clean_tx: DataFrame) -> DataFrame:
    """Debits larger than the account's latest balance stated at or before them.

    An as-of join by merging: balances and debits of an account are ordered by time, and every
    debit looks back to the last balance of its day or, without one, to the balance carried over
    from earlier days. Older deliveries count at their time, negative balances too. Of balances
    stated at the same time the largest counts.
    """
    stated = F.struct(F.col("ingestion_timestamp").alias("time"), F.col("value").alias("balance"))
    balances = (raw_accounts.withColumn("value", parse_money_text(F.col("current_balance")))
                .filter("account_id IS NOT NULL AND value IS NOT NULL AND ingestion_timestamp IS NOT NULL")
                .select("account_id", F.col("ingestion_timestamp").alias("at"), stated.alias("stated"),
                        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("double").alias("amount")))
    debits = clean_tx.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
                             & (direction(F.col("transaction_type")) == "debit")).select(
        "account_id", F.col("transaction_date").alias("at"),
        F.lit(None).cast(balances.schema["stated"].dataType).alias("stated"), "transaction_id", "amount")
    events = balances.union(debits).withColumn("day", F.floor(F.unix_micros("at") / MICROS_PER_DAY))
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("account_id", "day").agg(F.max("stated").alias("last"))
               .select("account_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    so_far = (Window.partitionBy("account_id", "day").orderBy(F.col("at"), F.col("stated").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("today", F.last("stated", ignorenulls=True).over(so_far))
            .filter("amount IS NOT NULL").join(carried, ["account_id", "day"])
            .withColumn("force", F.coalesce("today", "carried")).filter("amount > force.balance")
            .select("transaction_id", "account_id", F.col("at").alias("transaction_date"), "amount",
                    "force.balance", F.col("force.time").alias("balance_time"),
                    (F.col("amount") - F.col("force.balance")).alias("shortfall")))


def double_bookings(clean_tx: DataFrame, days: int = 7) -> DataFrame:
    """Entries with another of the same account, amount and type at most ``days`` before them.

    Each is reported with the entry directly before it. Every entry is dealt to its own time
    slice and, as a mere predecessor, to the next one, so neighbours meet although a group of
    many equal entries is spread over slices. NULL types match each other.
    """
    width = days * MICROS_PER_DAY
    own = F.floor(F.unix_micros("transaction_date") / width)
    dealt = clean_tx.filter("account_id IS NOT NULL AND transaction_date IS NOT NULL").select(
        "transaction_id", "account_id", "amount", "transaction_date",
        type_word(F.col("transaction_type")).alias("word"), own.alias("own"),
        F.explode(F.array(own, own + 1)).alias("slice"))
    before = Window.partitionBy("account_id", "amount", "word", "slice").orderBy(
        "transaction_date", F.col("transaction_id").asc_nulls_first())
    gap = F.unix_micros("transaction_date") - F.unix_micros("previous_date")
    return (dealt.withColumns({"previous_id": F.lag("transaction_id").over(before),
                               "previous_date": F.lag("transaction_date").over(before)})
            .filter((F.col("slice") == F.col("own")) & (gap <= width))
            .select("transaction_id", "account_id", "amount", "transaction_date", "previous_id", "previous_date"))


def posted_balances(accounts: DataFrame, clean_tx: DataFrame) -> DataFrame:
    """``(account_id, current_balance)`` for every account in the ledger.

    A known account's stated balance plus its entries since it was stated; for an unknown one the
    sum of all its entries. Credits count up, debits down, other types not at all.
    """
    stated = accounts.select("account_id", "current_balance", F.col("ingestion_timestamp").alias("stated_at"))
    entry = signed_amount(F.col("amount"), F.col("transaction_type"), F.lit(0.0))
    later = F.col("current_balance").isNull() | (F.col("transaction_date") > F.col("stated_at"))
    return (clean_tx.filter("account_id IS NOT NULL AND transaction_date IS NOT NULL")
            .join(stated, "account_id", "left").groupBy("account_id").agg(
                (F.coalesce(F.max("current_balance"), F.lit(0.0))
                 + F.coalesce(money_sum(F.when(later, entry)), F.lit(0.0))).alias("current_balance")))
