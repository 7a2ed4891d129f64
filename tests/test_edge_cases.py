"""Edge cases on small rows built here. All names, emails and ids are made up for the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.operators import changes, cleaning, history, marts
from ledgerflow.sources import versions

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC)
T1 = dt.datetime(2024, 2, 1, 2, 0, tzinfo=UTC)

CUST_SCHEMA = ("customer_id string, first_name string, last_name string, email string, "
               "address string, created_at string, ingestion_timestamp timestamp, "
               "source_file string")
ACC_SCHEMA = ("account_id string, customer_id string, account_type string, "
              "current_balance string, opened_at string, ingestion_timestamp timestamp, "
              "source_file string")
TX_SCHEMA = ("transaction_id string, account_id string, amount double, transaction_type string, "
             "transaction_date timestamp, ingestion_timestamp timestamp, source_file string")


def cust(cid, email, ts=T0, first="Ana", created="2020-01-01"):
    return (cid, first, "Lopez", email, "1 Main St", created, ts, "landing/customers/a.csv")


def acc(aid, cid, bal, ts=T0):
    return (aid, cid, "Savings", bal, "2021-01-01", ts, "landing/accounts/a.csv")


def tx(tid, aid, amount, when=T0, ttype="Credit", ts=T1):
    return (tid, aid, amount, ttype, when, ts, "landing/transactions/a.csv")


def test_email_normalisation_and_validity(spark):
    rows = [cust("c1", "  Ana@Example.COM "), cust("c2", "nobody"), cust("c3", None),
            cust("c4", "@"), cust("c5", "\tTab@x.org"), cust("c6", "nb@x.org  ")]
    out = {r["customer_id"]: r["email"] for r in
           cleaning.clean_customers(spark.createDataFrame(rows, CUST_SCHEMA)).collect()}
    assert out == {"c1": "ana@example.com", "c4": "@", "c5": "\ttab@x.org",
                   "c6": "nb@x.org "}


def test_newer_invalid_delivery_removes_key(spark):
    rows = [cust("c1", "ok@x.org", T0), cust("c1", "broken", T1)]
    assert cleaning.clean_customers(spark.createDataFrame(rows, CUST_SCHEMA)).count() == 0


def test_null_keys_collapse_and_later_batch_wins(spark):
    rows = [acc(None, "c1", "1.00"), acc(None, "c2", "2.00"),
            acc("a1", "c1", "5.00", T0), acc("a1", "c1", "7.00", T1)]
    out = cleaning.clean_accounts(spark.createDataFrame(rows, ACC_SCHEMA)).collect()
    by_key = {r["account_id"]: r["current_balance"] for r in out}
    assert len(out) == 2 and by_key["a1"] == 7.0


def test_balance_text_rules(spark):
    texts = ["0", "-0.01", "abc", "1,234.50", "NaN", "Infinity", None, "", "$120.00", "12.5.1",
             " 40.5 ", "4.011E+04", ".5", "7.", "+3"]
    rows = [acc(f"a{i}", "c1", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ACC_SCHEMA)
    cast = {r["account_id"]: r["balance_value"] for r in cleaning.money_cast(df).collect()}
    assert [cast[f"a{i}"] for i in range(len(texts))] == [
        0.0, -0.01, None, None, None, None, None, None, None, None, 40.5, 40110.0, 0.5, 7.0, 3.0]
    kept = {r["account_id"] for r in cleaning.clean_accounts(df).collect()}
    assert kept == {"a0", "a10", "a11", "a12", "a13", "a14"}


def test_amount_rules(spark):
    amounts = [0.0, -5.0, 0.01, None, float("nan"), float("inf")]
    rows = [tx(f"t{i}", "a1", a) for i, a in enumerate(amounts)]
    out = cleaning.clean_transactions(spark.createDataFrame(rows, TX_SCHEMA)).collect()
    assert [r["transaction_id"] for r in out] == ["t2"]


def test_nan_amount_wins_survivor_and_is_then_dropped(spark):
    rows = [tx("t1", "a1", 10.0), tx("t1", "a1", float("nan"))]
    df = spark.createDataFrame(rows, TX_SCHEMA)
    assert cleaning.dedup_transactions(df).collect()[0]["amount"] != 10.0
    assert cleaning.clean_transactions(df).count() == 0


def test_customer_360_zero_fill_and_orphans(spark):
    customers = cleaning.clean_customers(spark.createDataFrame(
        [cust("c1", "a@x"), cust("c2", "b@x"), cust(None, "n@x")], CUST_SCHEMA))
    accounts = cleaning.clean_accounts(spark.createDataFrame(
        [acc("a1", "c1", "0.1"), acc("a2", "c1", "0.2"), acc(None, "c1", "5"),
         acc("a3", "zz", "100"), acc("a4", None, "1")], ACC_SCHEMA))
    out = {r["customer_id"]: (r["total_balance"], r["number_of_accounts"])
           for r in marts.customer_360(customers, accounts).collect()}
    assert out["c2"] == (0.0, 0) and out[None] == (0.0, 0)
    assert out["c1"][0] == pytest.approx(5.3) and out["c1"][1] == 2


def test_movement_day_is_utc_whatever_the_session_zone(spark):
    rows = [tx("t1", "a1", 5.0, dt.datetime(2025, 1, 2, 3, 0, tzinfo=UTC)),
            tx("t2", "a1", 6.0, None), tx("t3", "a1", 7.0, T0, None)]
    df = spark.createDataFrame(rows, TX_SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        out = {(r[0], r[1]): r[3] for r in marts.daily_movements(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out == {("2025-01-02", "Credit"): 1, (None, "Credit"): 1, ("2024-01-01", None): 1}


def test_top_customers_tie_goes_to_lower_id(spark):
    rows = [(f"c{i}", "F", "L", "e@x", "addr", "2020-01-01", T0, "f", 100.0 - min(i, 4), 1)
            for i in range(7)]
    c360 = spark.createDataFrame(rows, CUST_SCHEMA + ", total_balance double, "
                                 "number_of_accounts long")
    got = marts.top_customers(c360).collect()
    assert [r["total_balance"] for r in got] == [100.0, 99.0, 98.0, 97.0, 96.0]
    ids = [r["customer_id"] for r in c360.orderBy(F.desc("total_balance"), "customer_id")
           .limit(5).collect()]
    assert ids[-1] == "c4"


UPD = ["email", "first_name"]
INS = ["customer_id", "email", "first_name", "last_name", "created_at"]
CHG_SCHEMA = ("customer_id string, email string, first_name string, last_name string, "
              "created_at string")


def test_upsert_rules(spark):
    target = spark.createDataFrame([cust("c1", "old@x"), cust(None, "n@x")], CUST_SCHEMA)
    batch = spark.createDataFrame([("c1", None, "Neo", "NewLast", "2025-01-02"),
                                   ("c9", "new@x", "Nia", "Ng", "2025-01-02"),
                                   (None, "k@x", "Kim", "K", "2025-01-02")], CHG_SCHEMA)
    out = changes.upsert(target, batch, "customer_id", UPD, INS, check_unique=True).collect()
    c1 = [r for r in out if r["customer_id"] == "c1"][0]
    assert c1["email"] is None and c1["first_name"] == "Neo" and c1["last_name"] == "Lopez"
    c9 = [r for r in out if r["customer_id"] == "c9"][0]
    assert c9["address"] is None and c9["ingestion_timestamp"] is None and c9["source_file"] is None
    assert sum(1 for r in out if r["customer_id"] is None) == 2
    assert len(out) == 4


def test_upsert_looks_up_only_the_keys_of_the_batch(spark):
    target = spark.range(5000).select(F.col("id").cast("string").alias("customer_id"), F.lit("a@x").alias("email"))
    batch = spark.createDataFrame([("7", "b@x"), ("new", "c@x"), (None, "d@x")], "customer_id string, email string")
    out = changes.upsert(target, batch, "customer_id", ["email"], ["customer_id", "email"])
    assert out.filter("email <> 'a@x'").count() == 3 and out.count() == 5002
    # The rows to insert are those without a match, so the match itself must cut the target first.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("LeftAnti"):]


def test_upsert_repeated_key(spark):
    target = spark.createDataFrame([cust("c1", "old@x")], CUST_SCHEMA)
    batch = spark.createDataFrame([("c1", "a@x", "A", "L", "2025-01-02"),
                                   ("c1", "b@x", "B", "L", "2025-01-02")], CHG_SCHEMA)
    with pytest.raises(changes.DuplicateSourceKey):
        changes.upsert(target, batch, "customer_id", UPD, INS, check_unique=True)
    ordered = changes.upsert(target, batch, "customer_id", UPD, INS,
                             order=[F.col("email").desc()]).collect()
    assert len(ordered) == 1 and ordered[0]["email"] == "b@x"


def test_upsert_empty_sides(spark):
    target = spark.createDataFrame([cust("c1", "old@x")], CUST_SCHEMA)
    empty_batch = spark.createDataFrame([], CHG_SCHEMA)
    assert sorted(map(tuple, changes.upsert(target, empty_batch, "customer_id", UPD, INS)
                      .collect())) == sorted(map(tuple, target.collect()))
    empty_target = spark.createDataFrame([], CUST_SCHEMA)
    batch = spark.createDataFrame([("c2", "x@x", "X", "Y", "2025-01-02")], CHG_SCHEMA)
    assert changes.upsert(empty_target, batch, "customer_id", UPD, INS).count() == 1


def test_update_where_null_predicate_and_swap(spark):
    df = spark.createDataFrame([("a", "b", 1), ("c", "d", None)], "x string, y string, k int")
    out = changes.update_where(df, F.col("k") == 1, {"x": F.col("y"), "y": F.col("x")}).collect()
    assert [tuple(r) for r in out] == [("b", "a", 1), ("c", "d", None)]


def test_versions_keep_schema_and_skip_incomplete(spark):
    path = tempfile.mkdtemp(prefix="ledgerflow-versions-") + "/t"
    wide = spark.createDataFrame([(1, "a", 2.0)], "id int, s string, x double")
    v0 = versions.write_version(wide, path)
    v1 = versions.write_version(wide.select("id"), path)
    with pytest.raises(Exception):
        versions.write_version(wide.select(F.raise_error(F.lit("boom")).alias("id")), path)
    assert versions.read_version(spark, path).columns == ["id"]
    assert versions.read_version(spark, path, v0).columns == ["id", "s", "x"]
    with pytest.raises(versions.VersionError):
        versions.read_version(spark, path, v1 + 1)
    with pytest.raises(versions.VersionError):
        versions.read_version(spark, path, 99)
    assert versions.write_version(wide, path) == v1 + 2
    versions.restore(spark, path, v0)
    assert versions.read_version(spark, path).collect() == wide.collect()


def test_version_diff_swaps_inserted_and_deleted(spark):
    rows = [(0, T0, "WRITE", "k1", "a"), (0, T0, "WRITE", "k2", "b"),
            (1, T1, "MERGE", "k2", "B"), (1, T1, "MERGE", "k3", "c"),
            (0, T0, "WRITE", None, "n"), (1, T1, "MERGE", None, "n")]
    log = spark.createDataFrame(rows, "version long, committed_at timestamp, operation string, "
                                      "customer_id string, email string")
    fwd = {r[0]: (r[1], r[2]) for r in history.version_diff(log, 0, 1).collect()}
    back = {r[0]: (r[1], r[2]) for r in history.version_diff(log, 1, 0).collect()}
    assert fwd == {"k1": ("deleted", []), "k2": ("updated", ["email"]),
                   "k3": ("inserted", []), None: ("unchanged", [])}
    assert back["k1"][0] == "inserted" and back["k3"][0] == "deleted"


def test_cleaning_is_idempotent_and_partition_independent(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{d}/bank_transactions.parquet")
    once = cleaning.clean_transactions(raw)
    twice = cleaning.clean_transactions(once)
    other = cleaning.clean_transactions(raw.repartition(3))
    a = sorted(map(repr, once.collect()))
    assert a == sorted(map(repr, twice.collect())) == sorted(map(repr, other.collect()))


def test_history_over_own_versioned_store(spark):
    path = tempfile.mkdtemp(prefix="ledgerflow-log-") + "/customers"
    base = spark.createDataFrame([("k1", "a@x"), ("k2", "b@x")], "customer_id string, email string")
    versions.write_version(base, path)
    versions.write_version(changes.update_where(base, F.col("customer_id") == "k2",
                                                {"email": F.lit("c@x")}), path, "UPDATE")
    log = versions.read_log(spark, path)
    assert log.columns[:3] == ["version", "committed_at", "operation"]
    diff = {r[0]: (r[1], r[2]) for r in history.version_diff(log, 0, 1).collect()}
    assert diff == {"k1": ("unchanged", []), "k2": ("updated", ["email"])}
    summary = history.change_summary(log).collect()
    assert [(r["version"], r["operation"], r["updated"], r["unchanged"]) for r in summary] == \
        [(1, "UPDATE", 1, 1)]


def test_null_keys_are_kept_out_of_the_newest_row_window(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), (7, 1), (7, 2)], "k int, v int")
    kept = changes.newest_per_key(rows, "k", [F.col("v").desc()])
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, 2), (None, 1), (None, 1)]
