"""Money at the edges of its types, and layers that read what the layer before committed."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.money import money_sum, parse_money_text
from ledgerflow.operators import activity
from ledgerflow.sources import versions


def test_only_plain_finite_numbers_are_money(spark):
    texts = ["12.5", " 12.5 ", "12.5\n", "1e40", "1e999", "-1e999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12.5, 12.5, None, 1e40, None, None]


def test_money_sums_have_no_cap_and_keep_small_digits(spark):
    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e40), ("b", 1.0), ("c", 1e-9), ("d", None)], "k string, x double")
    sums = {r.k: r.s for r in rows.groupBy("k").agg(money_sum(F.col("x")).alias("s")).collect()}
    assert sums == {"a": 0.3, "b": 1e40, "c": 1e-9, "d": None}


def test_running_balance_takes_amounts_of_any_size(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(str(i), "a", x, "Credit", at + dt.timedelta(minutes=25 * i)) for i, x in enumerate([1e40, 2.5, 0.25, 4.0])]
    ledger = spark.createDataFrame(rows, "transaction_id string, account_id string, amount double, transaction_type string, transaction_date timestamp")
    got = activity.account_running_balance(ledger.filter("transaction_id > '0'")).orderBy("transaction_id").collect()
    assert [r.running_net for r in got] == [2.5, 2.75, 6.75]
    assert activity.account_running_balance(ledger).agg(F.max("running_net")).first()[0] == 1e40


def test_imported_commit_times_keep_their_instant(spark, tmp_path):
    path = str(tmp_path / "log")
    log = spark.sql("SELECT 0L AS version, timestamp_micros(1700000000000000) AS committed_at, 'WRITE' AS operation, 1 AS x")
    versions.import_log(log, path)
    assert dt.datetime.fromisoformat(versions.commits(spark, path)[0]["committed_at"]).timestamp() == 1_700_000_000
