"""Physical-plan checks: no Python in the hot path, pushed-down lookups, partial
aggregation and group limits before shuffles, and top-k without a full sort."""

import pytest

from ledgerflow.plans import gold, reports
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    gold.clean_customers, gold.clean_accounts, gold.clean_transactions, gold.customer_360,
    gold.daily_movements, gold.top_customers, reports.account_running_balance,
    reports.customer_monthly_cashflow, reports.large_transaction_outliers,
    reports.data_quality_summary, reports.column_profile,
])
def test_no_python_in_plan(spark, query):
    p = plan(query(spark, sf_dir()))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_lookup_pushes_filter_to_scan(spark):
    p = plan(gold.customer_lookup(spark, sf_dir()))
    assert "PushedFilters: [IsNotNull(first_name), EqualTo(first_name,Zoë)]" in p


def test_dedup_limits_groups_before_shuffle(spark):
    p = plan(gold.clean_transactions(spark, sf_dir()))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_k_is_not_a_full_sort(spark):
    p = plan(gold.top_customers(spark, sf_dir()))
    assert "TakeOrderedAndProject" in p


def test_aggregates_are_partial_before_exchange(spark):
    p = plan(gold.account_totals(spark, sf_dir()))
    assert "partial_sum" in p and "partial_count" in p


def test_projection_is_pruned(spark):
    p = plan(reports.late_arrival_report(spark, sf_dir()))
    assert "ReadSchema: struct<transaction_date:timestamp,ingestion_timestamp:timestamp>" in p
