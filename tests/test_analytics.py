"""Checks for queries without an exact SQL statement: error bounds against exact answers,
brute-force connected components, and determinism across partition counts."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import approx, households, synthetic
from ledgerflow.plans import analytics as an
from ledgerflow.plans import gold, reports
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    d = sf_dir(scale)
    exact = {r["day"]: r["active_accounts"]
             for r in reports.exact_distinct_accounts_per_day(spark, d).collect()}
    got = {r["day"]: r["approx_active_accounts"]
           for r in an.approx_distinct_accounts_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, q):
    n = len(values)
    rank = sum(1 for x in values if x <= v)
    return v in values and abs(rank - q * n) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_rank_error(spark, scale):
    d = sf_dir(scale)
    tx = gold.clean_transactions(spark, d)
    from ledgerflow.functions.text import direction_or_other
    rows = tx.select(direction_or_other(F.col("transaction_type")).alias("d"), "amount").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["d"]].append(r["amount"])
    out = an.approx_amount_quantiles(spark, d).collect()
    assert {r["direction"] for r in out} == set(groups)
    for r in out:
        vals = groups[r["direction"]]
        assert r["entries"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[name], q), (r["direction"], name)


def test_balance_percentiles_rank_error(spark):
    d = sf_dir()
    vals = [r[0] for r in gold.customer_360(spark, d).select("total_balance").collect()]
    r = an.approx_customer_balance_percentiles(spark, d).collect()[0]
    assert r["customers"] == len(vals)
    for q in (0.25, 0.5, 0.75, 0.95, 0.99):
        assert _rank_ok(vals, r[f"p{int(q * 100)}"], q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_accounts_bounds(spark, scale):
    d = sf_dir(scale)
    ids = [r[0] for r in gold.clean_transactions(spark, d)
           .filter(F.col("account_id").isNotNull()).select("account_id").collect()]
    n = len(ids)
    exact = Counter(ids)
    got = {r["account_id"]: r["est_entries"] for r in an.approx_heavy_accounts(spark, d).collect()}
    for acc, c in exact.items():
        if c >= 0.01 * n:
            assert acc in got
    for acc, est in got.items():
        assert exact[acc] >= 0.005 * n
        assert exact[acc] - 0.005 * n <= est <= exact[acc]


def test_misra_gries_on_small_rows(spark):
    # made-up keys for the test: one hot key, a few warm keys, many singletons
    keys = ["hot"] * 500 + ["warm1"] * 60 + ["warm2"] * 40 + [f"k{i}" for i in range(400)]
    df = spark.createDataFrame([(k,) for k in keys], "account_id string").repartition(7)
    hh, n = approx.heavy_hitters(df, "account_id", 9)
    est = {r["account_id"]: r["est"] for r in hh.collect()}
    assert n == len(keys)
    truth = Counter(keys)
    assert "hot" in est
    for k, e in est.items():
        assert truth[k] - n / 10 <= e <= truth[k]


def test_audit_sample_properties(spark):
    d = sf_dir()
    s8 = an.audit_sample(spark, d)
    clean = gold.clean_transactions(spark, d)
    assert s8.join(clean, "transaction_id", "left_anti").count() == 0
    assert s8.count() == s8.select("transaction_id").distinct().count()
    s3 = approx.audit_sample(clean.repartition(3), 0.01, 42)
    assert sorted(r[0] for r in s8.select("transaction_id").collect()) == \
        sorted(r[0] for r in s3.select("transaction_id").collect())
    from ledgerflow.functions.time import utc_month_text
    months = dict(clean.groupBy(utc_month_text(F.col("transaction_date")).alias("m"))
                  .count().collect())
    picked = dict(s8.groupBy("month").count().collect())
    for m, total in months.items():
        k = picked.get(m, 0)
        assert abs(k - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1


def _brute_households(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, _, _ in rows:
        parent[cid] = cid
    owner = {}
    for cid, email, address in rows:
        keys = []
        if email is not None:
            keys.append(("e", email))
        if address is not None:
            keys.append(("a", address.strip(" ").lower()))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    out = {}
    for group in members.values():
        head = min(group)
        for cid in group:
            out[cid] = (head, len(group))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_households_match_union_find(spark, scale):
    d = sf_dir(scale)
    clean = gold.clean_customers(spark, d).filter(F.col("customer_id").isNotNull())
    rows = [(r[0], r[1], r[2]) for r in clean.select("customer_id", "email", "address").collect()]
    want = _brute_households(rows)
    got = {r[0]: (r[1], r[2]) for r in an.customer_household_components(spark, d).collect()}
    assert got == want


def test_households_chain(spark):
    # made-up customers linked in a chain through alternating emails and addresses
    rows = [("c5", "x@a", "1 Road"), ("c4", "x@a", None), ("c3", "y@b", " 1 ROAD "),
            ("c2", "y@b", None), ("c1", None, "Elsewhere"), ("c0", "z@c", "elsewhere ")]
    df = spark.createDataFrame(rows, "customer_id string, email string, address string")
    got = {r[0]: (r[1], r[2]) for r in households.connected_components(df).collect()}
    assert got == {"c5": ("c2", 4), "c4": ("c2", 4), "c3": ("c2", 4), "c2": ("c2", 4),
                   "c1": ("c0", 2), "c0": ("c0", 2)}


def test_generators_deterministic_and_in_range(spark):
    ids = spark.createDataFrame([(f"cust-{i:03d}",) for i in range(200)], "customer_id string")
    a1 = synthetic.generate_accounts(ids.repartition(1))
    a7 = synthetic.generate_accounts(ids.repartition(7))
    r1 = sorted(tuple(r) for r in a1.collect())
    assert r1 == sorted(tuple(r) for r in a7.collect())
    per = Counter(r[1] for r in r1)
    assert set(per) == {f"cust-{i:03d}" for i in range(200)}
    assert all(1 <= c <= 3 for c in per.values())
    assert len({r[0] for r in r1}) == len(r1)
    assert all(100.0 <= r[3] <= 50000.0 and round(r[3], 2) == r[3] for r in r1)
    assert {r[2] for r in r1} <= {"Savings", "Checking", "Investment"}
    t = synthetic.generate_transactions(a1.select("account_id"), per_account=20)
    rows = t.collect()
    assert len(rows) == 20 * len(r1)
    assert len({r[0] for r in rows}) == len(rows)
    assert all(5.0 <= r[2] <= 3000.0 for r in rows)


def test_generate_accounts_query(spark):
    d = sf_dir()
    out = an.generate_accounts(spark, d)
    n_cust = (spark.read.parquet(f"{d}/bank_customers.parquet")
              .filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().count())
    assert out.select("customer_id").distinct().count() == n_cust
    assert out.select("account_id").distinct().count() == out.count()
    assert dict(out.dtypes)["opened_at"] == "date"


def test_dormancy_model_beats_floor(spark):
    d = sf_dir("sf0.1")
    from ledgerflow.operators import models
    scores, auc, n_held = models.dormancy_model(
        gold.clean_accounts(spark, d), gold.clean_transactions(spark, d),
        an.FEATURE_END, an.DORMANCY_START)
    assert n_held >= 1000
    assert auc is not None and auc >= 0.62
    s = scores.agg(F.min("dormancy_score"), F.max("dormancy_score"), F.count("*")).collect()[0]
    assert 0.0 <= s[0] <= s[1] <= 1.0


def test_dormancy_model_reads_the_ledger_once(spark):
    from ledgerflow.operators import models
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # made-up accounts; every third has no entry after the features end
    accounts = spark.createDataFrame([(f"a{i}", "Savings", float(i)) for i in range(60)],
                                     "account_id string, account_type string, current_balance double")
    entries = [(f"a{i}", 5.0, "Debit", an.FEATURE_END - dt.timedelta(days=i + 1)) for i in range(60)]
    entries += [(f"a{i}", 5.0, "Credit", an.DORMANCY_START) for i in range(60) if i % 3]
    ledger = spark.createDataFrame(entries, "account_id string, amount double, transaction_type string, transaction_date timestamp")
    scores, _, n_held = models.dormancy_model(accounts, ledger.mapInArrow(counted, ledger.schema),
                                              an.FEATURE_END, an.DORMANCY_START)
    assert scores.count() == 60 and 0 < n_held < 60
    assert read.value == len(entries)


def test_segments_cover_customers(spark):
    d = sf_dir()
    seg = an.customer_segments(spark, d)
    from ledgerflow.operators import models
    c360 = gold.customer_360(spark, d)
    act = reports.customer_activity_360(spark, d)
    silhouette = models.segment_silhouette(models.customer_features(c360, act), seg)
    assert -1.0 <= silhouette <= 1.0
    c = gold.customer_360(spark, d).filter(F.col("customer_id").isNotNull())
    assert seg.count() == c.count()
    assert seg.select("segment").distinct().count() <= 4


def test_generate_customers_keeps_keys(spark):
    d = sf_dir()
    out = an.generate_customers(spark, d)
    raw = (spark.read.parquet(f"{d}/bank_customers.parquet")
           .filter(F.col("customer_id").isNotNull()).select("customer_id").distinct())
    assert out.count() == raw.count()
    assert out.join(raw, "customer_id", "left_anti").count() == 0
    assert out.filter(~F.col("email").contains("@")).count() == 0
    ids = synthetic.customer_ids(spark, 50)
    a = sorted(map(tuple, synthetic.generate_customers(ids.repartition(1)).collect()))
    b = sorted(map(tuple, synthetic.generate_customers(ids.repartition(5)).collect()))
    assert a == b and len({r[0] for r in a}) == 50


def test_households_long_chain_settles(spark):
    # made-up customers c000..c199 chained pairwise through shared emails, ids reversed
    n = 200
    rows = []
    for i in range(n):
        links = [f"m{i}@x"] if i == 0 else [f"m{i - 1}@x", f"m{i}@x"]
        for e in links:
            rows.append((f"c{n - 1 - i:03d}", e, None))
    df = spark.createDataFrame(rows, "customer_id string, email string, address string")
    out = households.connected_components(df, max_rounds=40).collect()
    assert {r[1] for r in out} == {"c000"} and {r[2] for r in out} == {n}
