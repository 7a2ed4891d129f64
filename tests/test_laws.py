"""Laws the jobs must keep on the real tables, checked on the odd copy (nulls, repeats)."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, history, marts
from ledgerflow.plans import gold, reports, versioning
from tests.conftest import sf_dir

D = "odd"


def _one(df, expr):
    return df.agg(expr).collect()[0][0]


def test_daily_totals_add_up_to_clean_amounts(spark):
    clean = gold.clean_transactions(spark, sf_dir(D))
    daily = marts.daily_movements(clean)
    assert _one(daily, F.sum("daily_total_amount")) == pytest.approx(_one(clean, F.sum("amount")))


def test_customer_360_balance_law(spark):
    d = sf_dir(D)
    c360 = gold.customer_360(spark, d)
    customers = gold.clean_customers(spark, d)
    accounts = gold.clean_accounts(spark, d)
    matched = accounts.join(customers.select("customer_id"), "customer_id", "left_semi")
    assert _one(c360, F.sum("total_balance")) == pytest.approx(_one(matched, F.sum("current_balance")))
    assert c360.count() == customers.count()


def test_rejects_plus_clean_equal_distinct_keys(spark):
    d = sf_dir(D)
    rejects = versioning.reject_report(spark, d)
    for table, raw, clean, key in [
        ("customers", "bank_customers", gold.clean_customers, "customer_id"),
        ("accounts", "bank_accounts", gold.clean_accounts, "account_id"),
        ("transactions", "bank_transactions", gold.clean_transactions, "transaction_id"),
    ]:
        distinct = spark.read.parquet(f"{d}/{raw}.parquet").select(key).distinct().count()
        n_rej = rejects.filter(F.col("table_name") == table).count()
        assert n_rej + clean(spark, d).count() == distinct


def test_orphans_partition_clean_accounts(spark):
    d = sf_dir(D)
    orphans = reports.orphan_accounts(spark, d).count()
    accounts = gold.clean_accounts(spark, d)
    linked = accounts.join(gold.clean_customers(spark, d).select("customer_id"),
                           "customer_id", "left_semi").count()
    assert orphans + linked == accounts.count()


def test_change_summary_law(spark):
    d = sf_dir(D)
    log = spark.read.parquet(f"{d}/customer_versions.parquet")
    summary = history.change_summary(log).collect()
    for r in summary:
        keys = log.filter(F.col("version") == r["version"]).select("customer_id").distinct().count()
        assert r["inserted"] + r["updated"] + r["unchanged"] == keys


def test_scd2_current_rows_equal_newest_version(spark):
    d = sf_dir(D)
    log = spark.read.parquet(f"{d}/customer_versions.parquet")
    cols = history.data_columns(log)
    newest = _one(log, F.max("version"))
    current = history.scd2_history(log).filter("is_current").select(*cols)
    latest = log.filter(F.col("version") == newest).select(*cols).distinct()
    assert current.exceptAll(latest).count() == 0 and latest.exceptAll(current).count() == 0


def test_upsert_twice_equals_once_for_unique_keys(spark):
    d = sf_dir(D)
    target = gold.clean_customers(spark, d)
    batch = (spark.read.parquet(f"{d}/customer_changes.parquet")
             .filter((F.col("batch_no") == 1) & F.col("customer_id").isNotNull()))
    once = versioning.upsert_batch(target, batch)
    twice = versioning.upsert_batch(once, batch)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_of_empty_batch_returns_target(spark):
    d = sf_dir(D)
    raw = spark.read.parquet(f"{d}/bank_accounts.parquet")
    target = cleaning.clean_accounts(raw)
    merged = versioning.merge_silver(target, raw.limit(0), "accounts")
    assert merged.exceptAll(target).count() == 0 and target.exceptAll(merged).count() == 0
