import re

import pytest

from ledgerflow.operators import quality
from ledgerflow.plans import reports as r
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    ("account_activity_summary", r.account_activity_summary, r.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    ("balance_flow_reconciliation", r.balance_flow_reconciliation, r.BALANCE_FLOW_RECONCILIATION_SQL),
    ("dormant_accounts", r.dormant_accounts, r.DORMANT_ACCOUNTS_SQL),
    ("daily_net_flow_filled", r.daily_net_flow_filled, r.DAILY_NET_FLOW_FILLED_SQL),
    ("dim_date", r.dim_date, r.DIM_DATE_SQL),
    ("hourly_transaction_windows", r.hourly_transaction_windows, r.HOURLY_TRANSACTION_WINDOWS_SQL),
    ("exact_distinct_accounts_per_day", r.exact_distinct_accounts_per_day,
     r.EXACT_DISTINCT_ACCOUNTS_PER_DAY_SQL),
    ("account_running_balance", r.account_running_balance, r.ACCOUNT_RUNNING_BALANCE_SQL),
    ("rolling_7day_account_flow", r.rolling_7day_account_flow, r.ROLLING_7DAY_ACCOUNT_FLOW_SQL),
    ("customer_monthly_cashflow", r.customer_monthly_cashflow, r.CUSTOMER_MONTHLY_CASHFLOW_SQL),
    ("monthly_top_customers", r.monthly_top_customers, r.MONTHLY_TOP_CUSTOMERS_SQL),
    ("top_accounts_by_volume", r.top_accounts_by_volume, r.TOP_ACCOUNTS_BY_VOLUME_SQL),
    ("customer_activity_360", r.customer_activity_360, r.CUSTOMER_ACTIVITY_360_SQL),
    ("customer_cohorts", r.customer_cohorts, r.CUSTOMER_COHORTS_SQL),
    ("account_type_summary", r.account_type_summary, r.ACCOUNT_TYPE_SUMMARY_SQL),
    ("email_domain_counts", r.email_domain_counts, r.EMAIL_DOMAIN_COUNTS_SQL),
    ("duplicate_customer_candidates", r.duplicate_customer_candidates,
     r.DUPLICATE_CUSTOMER_CANDIDATES_SQL),
    ("large_transaction_outliers", r.large_transaction_outliers, r.LARGE_TRANSACTION_OUTLIERS_SQL),
    ("orphan_accounts", r.orphan_accounts, r.ORPHAN_ACCOUNTS_SQL),
    ("orphan_transactions", r.orphan_transactions, r.ORPHAN_TRANSACTIONS_SQL),
    ("duplicate_key_report", r.duplicate_key_report, r.DUPLICATE_KEY_REPORT_SQL),
    ("data_quality_summary", r.data_quality_summary, r.DATA_QUALITY_SUMMARY_SQL),
    ("column_profile", r.column_profile, r.COLUMN_PROFILE_SQL),
    ("file_ingest_audit", r.file_ingest_audit, r.FILE_INGEST_AUDIT_SQL),
    ("late_arrival_report", r.late_arrival_report, r.LATE_ARRIVAL_REPORT_SQL),
    ("change_batch_validation", r.change_batch_validation, r.CHANGE_BATCH_VALIDATION_SQL),
    ("feed_freshness", r.feed_freshness, r.FEED_FRESHNESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    d = sf_dir(scale)
    assert_matches(query(spark, d), sql, d)


def test_scorecard_holds_only_keys_by_key(spark):
    customers = spark.createDataFrame([("c1", "a@x.example"), ("c1", "none"), (None, None)], "customer_id string, email string")
    accounts = spark.createDataFrame([("a1", "c1", "5", "Savings"), ("a1", "c9", "?", "S"), (None, None, "-1", None)],
                                     "account_id string, customer_id string, current_balance string, account_type string")
    ledger = spark.createDataFrame([("t1", "a1", 1.0, "Debit", None), ("t1", "a2", -1.0, "Credit", None),
                                    ("t1", None, None, None, None), (None, "a2", 2.0, "debit", None)],
                                   "transaction_id string, account_id string, amount double, transaction_type string, "
                                   "transaction_date timestamp")
    card = quality.data_quality_summary(customers, accounts, ledger)
    got = {(r.table_name, r.check_name): (r.failing, r.total_rows) for r in card.collect()}
    assert got == {
        ("customers", "null_key"): (1, 3), ("customers", "repeated_key"): (1, 3), ("customers", "invalid_email"): (2, 3),
        ("accounts", "null_key"): (1, 3), ("accounts", "repeated_key"): (1, 3), ("accounts", "unreadable_balance"): (1, 3),
        ("accounts", "negative_balance"): (1, 3), ("accounts", "unknown_type"): (2, 3), ("accounts", "orphan_owner"): (2, 3),
        ("transactions", "null_key"): (1, 4), ("transactions", "repeated_key"): (2, 4), ("transactions", "bad_amount"): (2, 4),
        ("transactions", "unknown_type"): (2, 4), ("transactions", "unknown_account"): (3, 4), ("transactions", "null_date"): (4, 4)}
    plan = card._jdf.queryExecution().executedPlan().toString()
    by_key = re.findall(r"HashAggregate\(keys=\[\w+_id#\d+\], functions=\[(.*)\]", plan)
    assert by_key and max(len(re.findall(r"(?:count|sum|min)\(", f)) for f in by_key) <= 2, by_key
