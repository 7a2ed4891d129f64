"""Account and customer activity analytics over clean transactions.

Every per-account or per-customer figure is first aggregated per account (a map-side
partial aggregate absorbs the hottest account), and only those small per-account rows are
joined to accounts or customers. Windows run over pre-aggregated (account, day) rows, so a
single account holding a large share of the ledger never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, exact_part, money_sum, money_sum_over
from ledgerflow.functions.text import direction, direction_or_other, signed_amount
from ledgerflow.functions.time import (
    date_key, instant, iso_day_of_week, strict_iso_date, utc_day, utc_month_text,
)


def _credit(amount="amount", ttype="transaction_type"):
    return F.when(direction(F.col(ttype)) == "credit", F.col(amount)).otherwise(F.lit(0.0))


def _debit(amount="amount", ttype="transaction_type"):
    return F.when(direction(F.col(ttype)) == "debit", F.col(amount)).otherwise(F.lit(0.0))


def account_flows(clean_tx: DataFrame) -> DataFrame:
    """Per account: entries, credit and debit totals, signed net flow and latest date."""
    return (clean_tx.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 money_sum(_credit()).alias("credits"),
                 money_sum(_debit()).alias("debits"),
                 money_sum(signed_amount(F.col("amount"), F.col("transaction_type"), F.lit(0.0)))
                 .alias("net_flow"),
                 F.max("transaction_date").alias("last_transaction_date")))


def account_activity_summary(clean_tx: DataFrame) -> DataFrame:
    d = direction(F.col("transaction_type"))
    return (clean_tx.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.min("transaction_date").alias("first_transaction"),
                 F.max("transaction_date").alias("last_transaction"),
                 F.count(F.lit(1)).alias("entries"),
                 money_sum(_credit()).alias("credit_total"),
                 money_sum(_debit()).alias("debit_total"),
                 F.count(F.when(d.isNull(), F.lit(1))).alias("other_entries"),
                 F.countDistinct(utc_day(F.col("transaction_date"))).alias("active_days")))


def balance_flow_reconciliation(clean_accounts: DataFrame, clean_tx: DataFrame) -> DataFrame:
    flows = account_flows(clean_tx.filter(F.col("account_id").isNotNull()))
    a = clean_accounts.filter(F.col("account_id").isNotNull()).select("account_id", "current_balance")
    j = a.join(flows, "account_id", "left")
    net = F.coalesce(F.col("net_flow"), F.lit(0.0))
    return j.select("account_id", "current_balance", net.alias("net_flow"),
                    F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
                    (F.col("current_balance") - net).alias("difference"))


def dormant_accounts(clean_accounts: DataFrame, clean_tx: DataFrame,
                     cutoff: dt.datetime) -> DataFrame:
    """Accounts with no dated transaction at or after ``cutoff``, with their last date."""
    cut = instant(cutoff)
    per_account = (clean_tx.filter(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.max("transaction_date").alias("last_transaction_date")))
    j = clean_accounts.join(per_account, "account_id", "left")
    active = F.coalesce(F.col("last_transaction_date") >= cut, F.lit(False))
    return j.filter(~active).select("account_id", "customer_id", "account_type",
                                    "last_transaction_date")


def calendar(clean_tx: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last dated transaction, as column ``day``.

    The range comes from a single global min/max aggregate; the day list is generated on
    the executors from that one row, so it never depends on data held by the driver.
    """
    bounds = (clean_tx.filter(F.col("transaction_date").isNotNull())
              .agg(F.min(utc_day(F.col("transaction_date"))).alias("lo"),
                   F.max(utc_day(F.col("transaction_date"))).alias("hi")))
    return (bounds.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))


def dim_date(clean_tx: DataFrame) -> DataFrame:
    d = F.col("day")
    dow = iso_day_of_week(d)
    return calendar(clean_tx).select(
        date_key(d).alias("date_key"), d.alias("calendar_date"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"), (dow >= 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"))


def daily_net_flow_filled(clean_tx: DataFrame) -> DataFrame:
    dated = clean_tx.filter(F.col("transaction_date").isNotNull())
    per_day = (dated.groupBy(utc_day(F.col("transaction_date")).alias("day"))
               .agg(money_sum(_credit()).alias("credits"), money_sum(_debit()).alias("debits"),
                    F.count(F.lit(1)).alias("entries")))
    j = calendar(dated).join(per_day, "day", "left")
    c = F.coalesce(F.col("credits"), F.lit(0.0))
    b = F.coalesce(F.col("debits"), F.lit(0.0))
    return j.select("day", c.alias("credits"), b.alias("debits"), (c - b).alias("net_flow"),
                    F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"))


def hourly_windows(clean_tx: DataFrame) -> DataFrame:
    """Tumbling one-hour UTC windows by direction (credit, debit or other)."""
    w = F.window(F.col("transaction_date"), "1 hour")
    return (clean_tx.filter(F.col("transaction_date").isNotNull())
            .groupBy(w.alias("w"), direction_or_other(F.col("transaction_type")).alias("direction"))
            .agg(F.count(F.lit(1)).alias("entries"), money_sum(F.col("amount")).alias("total_amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "direction", "entries", "total_amount"))


def exact_distinct_accounts_per_day(clean_tx: DataFrame) -> DataFrame:
    return (clean_tx.filter(F.col("transaction_date").isNotNull())
            .groupBy(utc_day(F.col("transaction_date")).alias("day"))
            .agg(F.countDistinct("account_id").alias("active_accounts"),
                 F.count(F.lit(1)).alias("entries")))


def _signed(clean_tx: DataFrame) -> DataFrame:
    return (clean_tx.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
            .withColumn("signed_amount",
                        signed_amount(F.col("amount"), F.col("transaction_type"), F.lit(0.0)))
            .withColumn("day", utc_day(F.col("transaction_date"))))


def account_running_balance(clean_tx: DataFrame) -> DataFrame:
    """Each transaction with its account's cumulative signed amount up to and including it.

    A prefix sum in two levels: totals per (account, hour), aggregated before the shuffle, give
    each hour what came before it through a window over hours; rows are then windowed inside
    their hour only.
    """
    rows = _signed(clean_tx)
    # An hour is short enough to spread the busiest account over many tasks. Both levels add up
    # exact decimals and, beside them, what these cannot hold.
    parts = {"exact": exact_part(F.col("signed_amount")),
             "rest": F.col("signed_amount") - F.coalesce(
                 exact_part(F.col("signed_amount")).cast("double"), F.lit(0.0))}
    sliced = rows.withColumn("slice", F.floor(F.unix_seconds("transaction_date") / 3600))
    totals = sliced.groupBy("account_id", "slice").agg(*[F.sum(v).alias(k) for k, v in parts.items()])
    before = Window.partitionBy("account_id").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select("account_id", "slice",
                          *[F.sum(k).over(before).alias("earlier_" + k) for k in parts])
    within = Window.partitionBy("account_id", "slice").orderBy(
        F.col("transaction_date").asc(), F.col("transaction_id").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.coalesce(F.col("earlier_" + k), F.lit(0).cast(MONEY if k == "exact" else "double"))
               + F.coalesce(F.col(k), F.lit(0).cast(MONEY if k == "exact" else "double")) for k in parts]
    return (sliced.withColumns({k: F.sum(v).over(within) for k, v in parts.items()})
            .join(carry, ["account_id", "slice"])
            .select("transaction_id", "account_id", "transaction_date", "signed_amount",
                    (running[0].cast("double") + running[1]).alias("running_net")))


def rolling_7day_account_flow(clean_tx: DataFrame) -> DataFrame:
    days = (_signed(clean_tx).groupBy("account_id", "day")
            .agg(money_sum(F.col("signed_amount")).alias("day_net"), F.count(F.lit(1)).alias("entries")))
    w = (Window.partitionBy("account_id").orderBy(F.unix_date(F.col("day")))
         .rangeBetween(-6, 0))
    return days.select("account_id", "day", "day_net",
                       money_sum_over(F.col("day_net"), w).alias("rolling_7d_net"),
                       F.sum("entries").over(w).cast("long").alias("entries_7d"))


def customer_monthly_cashflow(clean_accounts: DataFrame, clean_tx: DataFrame) -> DataFrame:
    """Per owner and UTC month: credits, debits, net flow and entries.

    Transactions are summed per (account, month) before the join to accounts, so the join
    handles one row per account-month instead of every ledger row.
    """
    d = direction(F.col("transaction_type"))
    per_account = (clean_tx.filter(F.col("account_id").isNotNull()
                                   & F.col("transaction_date").isNotNull() & d.isNotNull())
                   .groupBy("account_id", utc_month_text(F.col("transaction_date")).alias("month"))
                   .agg(money_sum(_credit()).alias("credits"), money_sum(_debit()).alias("debits"),
                        F.count(F.lit(1)).alias("entries")))
    owners = clean_accounts.filter(F.col("account_id").isNotNull()
                                   & F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    return (per_account.join(owners, "account_id")
            .groupBy("customer_id", "month")
            .agg(money_sum(F.col("credits")).alias("credits"), money_sum(F.col("debits")).alias("debits"),
                 F.sum("entries").cast("long").alias("entries"))
            .select("customer_id", "month", "credits", "debits",
                    (F.col("credits") - F.col("debits")).alias("net_flow"), "entries"))


def monthly_top_customers(cashflow: DataFrame, k: int = 3) -> DataFrame:
    """Top k customers per month by gross volume; row_number <= k plans a partial group
    limit before the shuffle, so each month ships at most k rows per input partition."""
    gross = F.col("credits") + F.col("debits")
    w = Window.partitionBy("month").orderBy(gross.desc(), F.col("customer_id").asc())
    return (cashflow.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "customer_id",
                    gross.alias("gross_volume"), "entries"))


def top_accounts_by_volume(clean_tx: DataFrame, k: int = 10) -> DataFrame:
    per = (clean_tx.filter(F.col("account_id").isNotNull()).groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("entries"), money_sum(F.col("amount")).alias("total_amount")))
    order = [F.col("entries").desc(), F.col("account_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "account_id", "entries", "total_amount")


def customer_activity_360(c360: DataFrame, clean_accounts: DataFrame,
                          clean_tx: DataFrame) -> DataFrame:
    flows = account_flows(clean_tx.filter(F.col("account_id").isNotNull()))
    owners = clean_accounts.filter(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    per_customer = (flows.join(owners, "account_id").groupBy("customer_id")
                    .agg(F.sum("entries").alias("transaction_count"),
                         money_sum(F.col("credits")).alias("credit_total"),
                         money_sum(F.col("debits")).alias("debit_total"),
                         F.max("last_transaction_date").alias("last_transaction_date")))
    j = c360.select("customer_id", "total_balance", "number_of_accounts").join(
        per_customer, "customer_id", "left")
    return j.select("customer_id", "total_balance", "number_of_accounts",
                    F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
                    F.coalesce(F.col("credit_total"), F.lit(0.0)).alias("credit_total"),
                    F.coalesce(F.col("debit_total"), F.lit(0.0)).alias("debit_total"),
                    "last_transaction_date")


def customer_cohorts(c360: DataFrame) -> DataFrame:
    valid = strict_iso_date(F.col("created_at"))
    cohort = F.when(valid.isNotNull(), F.substring(F.col("created_at"), 1, 7)).otherwise(F.lit("unknown"))
    return (c360.groupBy(cohort.alias("cohort"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("number_of_accounts") > 0, F.lit(1))).alias("customers_with_accounts"),
                 F.sum("number_of_accounts").cast("long").alias("accounts"),
                 money_sum(F.col("total_balance")).alias("total_balance")))


def account_type_summary(clean_accounts: DataFrame) -> DataFrame:
    return (clean_accounts.groupBy("account_type")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.countDistinct("customer_id").alias("customers"),
                 money_sum(F.col("current_balance")).alias("total_balance"),
                 F.max("current_balance").alias("max_balance"))
            .select("account_type", "accounts", "customers", "total_balance",
                    (F.col("total_balance") / F.col("accounts")).alias("avg_balance"),
                    "max_balance"))


def email_domain_counts(clean_customers: DataFrame) -> DataFrame:
    return (clean_customers.groupBy(F.substring_index(F.col("email"), "@", -1).alias("domain"))
            .agg(F.count(F.lit(1)).alias("customers")))


def duplicate_customer_candidates(clean_customers: DataFrame) -> DataFrame:
    """Emails held by two or more customers, with the sorted ids holding each.

    The id list is the requested output, so a junk email shared by very many customers
    yields one long row; the set is built with partial aggregation on every partition.
    """
    return (clean_customers.filter(F.col("customer_id").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
            .filter(F.col("customers") >= 2))


def large_transaction_outliers(clean_tx: DataFrame, min_rows: int = 20,
                               threshold: float = 10.0) -> DataFrame:
    """Transactions far from their account's median, in units of median absolute deviation.

    Exact medians without gathering an account's rows in one place: amounts are first
    reduced to (account, amount, count) rows, a running count over those rows locates the
    middle positions, and the deviations are handled the same way. Work per account is
    bounded by its number of distinct amounts, not its number of transactions.
    """
    tx = clean_tx.filter(F.col("account_id").isNotNull())
    counts = tx.groupBy("account_id", "amount").agg(F.count(F.lit(1)).alias("c"))
    med = _grouped_median(counts, "amount", "m")
    med = med.filter(F.col("n") >= min_rows)
    dev = (counts.join(med.select("account_id", "m"), "account_id")
           .groupBy("account_id", F.abs(F.col("amount") - F.col("m")).alias("dev"))
           .agg(F.sum("c").alias("c")))
    mad = _grouped_median(dev, "dev", "mad").select("account_id", "mad")
    stats = med.join(mad, "account_id").filter(F.col("mad") > 0)
    dist = F.abs(F.col("amount") - F.col("m"))
    return (tx.join(stats, "account_id")
            .filter(dist > F.lit(threshold) * F.col("mad"))
            .select("transaction_id", "account_id", "amount",
                    F.col("m").alias("account_median"), F.col("mad").alias("account_mad"),
                    (dist / F.col("mad")).alias("score")))


def _grouped_median(counts: DataFrame, value: str, out: str) -> DataFrame:
    """Exact per-account median from (account_id, value, c) rows; mean of the two middles."""
    w = Window.partitionBy("account_id").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    whole = Window.partitionBy("account_id")
    cum = (counts.withColumn("hi_pos", F.sum("c").over(w))
           .withColumn("n", F.sum("c").over(whole))
           .withColumn("lo_pos", F.col("hi_pos") - F.col("c")))
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    picked = cum.filter(((F.col("lo_pos") <= lo) & (lo < F.col("hi_pos")))
                        | ((F.col("lo_pos") <= hi) & (hi < F.col("hi_pos"))))
    take_lo = F.when((F.col("lo_pos") <= lo) & (lo < F.col("hi_pos")), F.col(value))
    take_hi = F.when((F.col("lo_pos") <= hi) & (hi < F.col("hi_pos")), F.col(value))
    return (picked.groupBy("account_id")
            .agg(F.first("n").alias("n"), F.max(take_lo).alias("lo_v"), F.max(take_hi).alias("hi_v"))
            .select("account_id", "n", ((F.col("lo_v") + F.col("hi_v")) / 2).alias(out)))

