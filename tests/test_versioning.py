import pytest

from ledgerflow.plans import versioning as v
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    ("silver_run", v.silver_run, v.SILVER_RUN_SQL),
    ("gold_run", v.gold_run, v.GOLD_RUN_SQL),
    ("gold_run_missing_input", v.gold_run_missing_input, v.GOLD_RUN_MISSING_INPUT_SQL),
    ("post_ledger_to_accounts", v.post_ledger_to_accounts, v.POST_LEDGER_TO_ACCOUNTS_SQL),
    ("table_overwrite", v.table_overwrite, v.TABLE_OVERWRITE_SQL),
    ("upsert_customers", v.upsert_customers, v.UPSERT_CUSTOMERS_SQL),
    ("upsert_literal_rows", v.upsert_literal_rows, v.UPSERT_LITERAL_ROWS_SQL),
    ("apply_change_batches", v.apply_change_batches, v.APPLY_CHANGE_BATCHES_SQL),
    ("update_where", v.update_where, v.UPDATE_WHERE_SQL),
    ("silver_merge_customers", v.silver_merge_customers, v.SILVER_MERGE_CUSTOMERS_SQL),
    ("silver_merge_accounts", v.silver_merge_accounts, v.SILVER_MERGE_ACCOUNTS_SQL),
    ("silver_merge_transactions", v.silver_merge_transactions, v.SILVER_MERGE_TRANSACTIONS_SQL),
    ("gold_refresh_daily", v.gold_refresh_daily, v.GOLD_REFRESH_DAILY_SQL),
    ("gold_refresh_customer_360", v.gold_refresh_customer_360, v.GOLD_REFRESH_CUSTOMER_360_SQL),
    ("star_schema", v.star_schema, v.STAR_SCHEMA_SQL),
    ("read_version", v.read_version, v.READ_VERSION_SQL),
    ("read_as_of_timestamp", v.read_as_of_timestamp, v.READ_AS_OF_TIMESTAMP_SQL),
    ("restore_version", v.restore_version, v.RESTORE_VERSION_SQL),
    ("email_changes_between_versions", v.email_changes_between_versions,
     v.EMAIL_CHANGES_BETWEEN_VERSIONS_SQL),
    ("version_diff", v.version_diff, v.VERSION_DIFF_SQL),
    ("change_summary", v.change_summary, v.CHANGE_SUMMARY_SQL),
    ("scd2_customer_history", v.scd2_customer_history, v.SCD2_CUSTOMER_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    d = sf_dir(scale)
    assert_matches(query(spark, d), sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", [
    ("enforce_schema_accounts", v.enforce_schema_accounts, v.ENFORCE_SCHEMA_ACCOUNTS_SQL),
    ("reject_report", v.reject_report, v.REJECT_REPORT_SQL),
], ids=["enforce_schema_accounts", "reject_report"])
def test_quarantine_matches_sql(spark, scale, name, query, sql):
    d = sf_dir(scale)
    assert_matches(query(spark, d), sql, d)
