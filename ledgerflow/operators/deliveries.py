"""Figures as they were known at an earlier time.

A feed delivers a key again whenever its record changes. Each delivery was the current one from
its load until the next; with those intervals, any number of earlier states can be summed in one
pass instead of one cleaning run per state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.money import exact_part, is_positive_amount, money_sum, parse_money_text
from ledgerflow.functions.text import direction
from ledgerflow.functions.time import MICROS_PER_DAY, day_text, utc_day
from ledgerflow.operators.dedup import survivor_order


def delivery_intervals(raw: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The deliveries of ``raw`` that were ever current for their key, with ``replaced_at``.

    A delivery was current at every moment after its ``ingestion_timestamp`` up to and including
    ``replaced_at``, the load of the next one (NULL: still current). Of deliveries loaded at the
    same time only the survivor under ``order`` ever was. All NULL keys form one group; it is cut
    down to one row a load before it meets in one task.
    """
    load = Window.partitionBy("ingestion_timestamp").orderBy(*survivor_order(order))
    unnamed = (raw.filter(F.col(key).isNull()).withColumn("_rank", F.row_number().over(load))
               .filter("_rank = 1").drop("_rank"))
    newest_first = Window.partitionBy(key).orderBy(*survivor_order(order))
    return (raw.filter(F.col(key).isNotNull()).unionByName(unnamed)
            .withColumns({"replaced_at": F.lag("ingestion_timestamp").over(newest_first),
                          "_rank": F.row_number().over(newest_first)})
            .filter("_rank = 1 OR replaced_at > ingestion_timestamp")
            .drop("_rank"))


def restated_daily_movements(raw_transactions: DataFrame, settling_days: int = 1) -> DataFrame:
    """Each day's movements as first published and as known today, by day and stored type.

    A day's first figures use what had been loaded ``settling_days`` after it ended; rows without
    a date belong to no day. A side without entries counts as zero.
    """
    known = delivery_intervals(raw_transactions.select(*S.TRANSACTION_COLUMNS), "transaction_id",
                               S.TRANSACTION_SURVIVOR_ORDER)
    day = utc_day(F.col("transaction_date"))
    published = (F.unix_date(day).cast("long") + 1 + settling_days) * MICROS_PER_DAY
    first = ((F.unix_micros("ingestion_timestamp") < published)
             & (F.col("replaced_at").isNull() | (F.unix_micros("replaced_at") >= published)))
    sides = {"first": F.coalesce(first, F.lit(False)), "final": F.col("replaced_at").isNull()}
    rows = known.filter(F.col("transaction_date").isNotNull() & is_positive_amount(F.col("amount"))).select(
        day_text(day).alias("movement_date"), "transaction_type", "transaction_id", "amount",
        *[held.alias(side) for side, held in sides.items()]).filter("first OR final")
    return rows.groupBy("movement_date", "transaction_type").agg(
        *[column for side in sides for column in (
            F.coalesce(money_sum(F.when(F.col(side), F.col("amount"))), F.lit(0.0)).alias(f"{side}_amount"),
            F.count(F.when(F.col(side), F.col("transaction_id"))).alias(f"{side}_count"))])


def monthly_deposit_history(raw_accounts: DataFrame) -> DataFrame:
    """Accounts and total balance at the end of every month, as the feed stated them then.

    Every delivery adds its balance to the month of its load and takes it away in the month of
    the next one, so a running total over months gives each month's end. A delivery with an
    invalid balance adds nothing: the account is out until a valid one arrives.
    """
    known = delivery_intervals(raw_accounts.select(*S.ACCOUNT_COLUMNS), "account_id", S.ACCOUNT_SURVIVOR_ORDER)
    balance = parse_money_text(F.col("current_balance"))

    def month(moment):
        return F.trunc(utc_day(F.col(moment)), "month")

    steps = known.withColumn("balance", balance).filter("balance >= 0").select(
        "account_id", "balance", F.explode(F.array(
            F.struct(month("ingestion_timestamp").alias("month"), F.lit(1).alias("sign")),
            F.struct(month("replaced_at").alias("month"), F.lit(-1).alias("sign")))).alias("step")
    ).select("account_id", "balance", "step.*").filter("month IS NOT NULL")
    exact = exact_part(F.col("balance"))
    changes = steps.groupBy("month").agg(
        F.sum(F.when(F.col("account_id").isNotNull(), F.col("sign"))).alias("accounts"),
        F.sum(exact * F.col("sign")).alias("exact"),
        F.sum((F.col("balance") - F.coalesce(exact.cast("double"), F.lit(0.0))) * F.col("sign")).alias("rest"))
    span = raw_accounts.agg(F.min("ingestion_timestamp").alias("first"), F.max("ingestion_timestamp").alias("last"))
    months = span.filter("first IS NOT NULL").select(
        F.explode(F.sequence(month("first"), month("last"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(changes, "month", "left").select(
        F.substring(day_text(F.col("month")), 1, 7).alias("month"),
        F.coalesce(F.sum("accounts").over(so_far), F.lit(0)).cast("long").alias("accounts"),
        (F.coalesce(F.sum("exact").over(so_far).cast("double"), F.lit(0.0))
         + F.coalesce(F.sum("rest").over(so_far), F.lit(0.0))).alias("total_balance"))


def risk_feature_history(raw_accounts: DataFrame, raw_transactions: DataFrame, first: dt.date, last: dt.date,
                         window_days: int = 90) -> DataFrame:
    """Each account's features at every month's end from ``first`` to ``last``, as known then.

    A month ends at 00:00 UTC on the next month's first day. Balance, entries, credits and debits
    (of the ``window_days`` before) use only what had been loaded by then, so a feature never leaks
    a later correction. ``went_quiet`` is the outcome to learn: no entry in the ``window_days``
    after, by all that is known today.

    One pass sums the ledger for all months: an entry is dealt to the few months whose windows
    hold its date and added up by month and account before anything is shuffled.
    """
    numbers = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    ends = F.array(*[F.lit((dt.date(n // 12, n % 12 + 1, 1) - dt.date(1970, 1, 1)).days * MICROS_PER_DAY) for n in numbers])
    window = window_days * MICROS_PER_DAY

    def held(end: Column) -> Column:
        return (F.unix_micros("ingestion_timestamp") < end) & (
            F.col("replaced_at").isNull() | (F.unix_micros("replaced_at") >= end))

    accounts = delivery_intervals(raw_accounts.select(*S.ACCOUNT_COLUMNS), "account_id", S.ACCOUNT_SURVIVOR_ORDER)
    known = accounts.withColumn("balance", parse_money_text(F.col("current_balance"))).filter(
        "account_id IS NOT NULL AND balance >= 0").select("account_id", "balance", F.explode(F.filter(ends, held)).alias("end"))

    when, current = F.unix_micros("transaction_date"), F.col("replaced_at").isNull()

    def before(end: Column) -> Column:
        return held(end) & (when >= end - window) & (when < end)

    def after(end: Column) -> Column:
        return current & (when >= end) & (when < end + window)

    ledger = delivery_intervals(raw_transactions.select(*S.TRANSACTION_COLUMNS), "transaction_id",
                                S.TRANSACTION_SURVIVOR_ORDER)
    entries = ledger.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
                            & is_positive_amount(F.col("amount")))
    dealt = entries.select("*", F.explode(F.filter(ends, lambda end: before(end) | after(end))).alias("end")).select(
        "account_id", "end", "amount", direction(F.col("transaction_type")).alias("side"), before(F.col("end")).alias("before"),
        after(F.col("end")).alias("after"))
    activity = dealt.groupBy("account_id", "end").agg(
        F.count(F.when(F.col("before"), 1)).alias("entries"),
        *[money_sum(F.when(F.col("before") & (F.col("side") == side), F.col("amount"))).alias(f"{side}s")
          for side in ("credit", "debit")],
        F.max("after").alias("active"))
    month = day_text(F.add_months(F.date_from_unix_date((F.col("end") / MICROS_PER_DAY).cast("int")), -1))
    return known.join(activity, ["account_id", "end"], "left").select(
        F.substring(month, 1, 7).alias("month"), "account_id", "balance",
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("credits", F.lit(0.0)).alias("credits"), F.coalesce("debits", F.lit(0.0)).alias("debits"),
        (~F.coalesce("active", F.lit(False))).alias("went_quiet"))
