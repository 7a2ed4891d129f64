"""A hot account holding a third of the rows: results must match brute force.
All ids and amounts are made up for the test."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from ledgerflow.operators import activity

UTC = dt.timezone.utc
SCHEMA = ("transaction_id string, account_id string, amount double, transaction_type string, "
          "transaction_date timestamp, ingestion_timestamp timestamp, source_file string")


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(3000):
        acct = "hot" if i % 3 == 0 else f"a{rnd.randrange(200)}"
        when = start + dt.timedelta(minutes=rnd.randrange(60 * 24 * 40))
        amount = round(rnd.lognormvariate(4, 1), 2) if i % 97 else 25000.0
        ttype = rnd.choice(["Credit", "Debit", " credit ", "Reversal"])
        rows.append((f"t{i:05d}", acct, amount, ttype, when, when, "f"))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(6)


def _sign(ttype, amount):
    w = ttype.strip(" \t").lower()
    return amount if w == "credit" else -amount if w == "debit" else 0.0


def test_running_balance_with_hot_account(spark, skewed):
    rows, df = skewed
    got = {r["transaction_id"]: r["running_net"]
           for r in activity.account_running_balance(df).collect()}
    by_acct = defaultdict(list)
    for r in rows:
        by_acct[r[1]].append(r)
    for acct, items in by_acct.items():
        total = 0.0
        for r in sorted(items, key=lambda r: (r[4], r[0])):
            total += _sign(r[3], r[2])
            assert got[r[0]] == pytest.approx(total, abs=1e-6)


def test_outliers_with_hot_account(spark, skewed):
    rows, df = skewed
    got = {r["transaction_id"]: (r["account_median"], r["account_mad"])
           for r in activity.large_transaction_outliers(df).collect()}
    by_acct = defaultdict(list)
    for r in rows:
        by_acct[r[1]].append(r)
    want = {}
    for acct, items in by_acct.items():
        if len(items) < 20:
            continue
        amounts = [r[2] for r in items]
        m = statistics.median(amounts)
        mad = statistics.median([abs(a - m) for a in amounts])
        for r in items:
            if mad > 0 and abs(r[2] - m) > 10 * mad:
                want[r[0]] = (m, mad)
    assert set(got) == set(want)
    for k, (m, mad) in want.items():
        assert got[k] == pytest.approx((m, mad))
