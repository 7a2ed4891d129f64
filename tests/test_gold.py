import pytest

from ledgerflow.plans import gold
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    ("clean_customers", gold.clean_customers, gold.CLEAN_CUSTOMERS_SQL, False),
    ("clean_accounts", gold.clean_accounts, gold.CLEAN_ACCOUNTS_SQL, False),
    ("clean_transactions", gold.clean_transactions, gold.CLEAN_TRANSACTIONS_SQL, False),
    ("dedup_by_key", gold.dedup_by_key, gold.DEDUP_BY_KEY_SQL, False),
    ("money_cast", gold.money_cast, gold.MONEY_CAST_SQL, False),
    ("normalise_emails", gold.normalise_emails, gold.NORMALISE_EMAILS_SQL, False),
    ("account_totals", gold.account_totals, gold.ACCOUNT_TOTALS_SQL, False),
    ("customer_360", gold.customer_360, gold.CUSTOMER_360_SQL, False),
    ("top_customers", gold.top_customers, gold.TOP_CUSTOMERS_SQL, True),
    ("daily_movements", gold.daily_movements, gold.DAILY_MOVEMENTS_SQL, False),
    ("daily_preview", gold.daily_preview, gold.DAILY_PREVIEW_SQL, True),
    ("customer_lookup", gold.customer_lookup, gold.CUSTOMER_LOOKUP_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql, ordered):
    d = sf_dir(scale)
    assert_matches(query(spark, d), sql, d, ordered)
