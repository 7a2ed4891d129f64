"""Audit reports against SQL, and on small ledgers whose rows are made up for the tests."""

import datetime as dt
import random

import pytest

from ledgerflow.operators import deliveries, matching
from ledgerflow.plans import audits
from tests.conftest import sf_dir
from tests.oracle import assert_matches

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
TX = ("transaction_id string, account_id string, amount double, transaction_type string, "
      "transaction_date timestamp, ingestion_timestamp timestamp, source_file string")
ACCOUNTS = ("account_id string, customer_id string, account_type string, current_balance string, "
            "opened_at string, ingestion_timestamp timestamp, source_file string")


def at(days, hours=0):
    return START + dt.timedelta(days=days, hours=hours)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (audits.restated_daily_movements, audits.RESTATED_DAILY_MOVEMENTS_SQL),
    (audits.monthly_deposit_history, audits.MONTHLY_DEPOSIT_HISTORY_SQL),
    (audits.payments_above_balance, audits.PAYMENTS_ABOVE_BALANCE_SQL),
    (audits.double_bookings, audits.DOUBLE_BOOKINGS_SQL),
    (audits.risk_feature_history, audits.RISK_FEATURE_HISTORY_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, scale, query, sql):
    assert_matches(query(spark, sf_dir(scale)), sql, sf_dir(scale))


def test_corrections_and_late_entries_change_only_final_figures(spark):
    rows = [("a", "x", 10.0, "Debit", at(0, 5), at(1, 2), "f1"),
            ("a", "x", 12.0, "Debit", at(0, 5), at(9), "f2"),      # corrected later
            ("b", "x", 5.0, "Debit", at(0, 6), at(2), "f1"),       # loaded just too late
            ("c", "x", 7.0, "Credit", at(0, 6), at(1), "f1"),
            ("c", "x", -1.0, "Credit", at(0, 6), at(5), "f2"),     # withdrawn by an invalid amount
            ("d", "x", 3.0, None, at(1), at(2), "f1"),
            ("d", "x", 3.0, None, at(4), at(7), "f2"),             # moved to another day
            (None, "x", 1.0, "Debit", at(0), at(1), "f1"), (None, "x", 2.0, "Debit", at(0), at(1), "f1")]
    got = deliveries.restated_daily_movements(spark.createDataFrame(rows, TX)).collect()
    assert {tuple(r) for r in got} == {
        ("2024-01-01", "Debit", 12.0, 1, 19.0, 2), ("2024-01-01", "Credit", 7.0, 1, 0.0, 0),
        ("2024-01-02", None, 3.0, 1, 0.0, 0), ("2024-01-05", None, 0.0, 0, 3.0, 1)}


def test_months_without_deliveries_and_invalid_balances(spark):
    rows = [("a", "c", "S", "10.5", None, at(3), "f"), ("a", "c", "S", "oops", None, at(95), "f"),
            ("a", "c", "S", "2", None, at(130), "f"), ("b", "c", "S", "-1", None, at(5), "f"),
            (None, "c", "S", "4", None, at(35), "f"), ("z", "c", "S", "x", None, at(160), "f")]
    got = deliveries.monthly_deposit_history(spark.createDataFrame(rows, ACCOUNTS)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        ("2024-01", 1, 10.5), ("2024-02", 1, 14.5), ("2024-03", 1, 14.5), ("2024-04", 0, 4.0),
        ("2024-05", 1, 6.0), ("2024-06", 1, 6.0)]


def test_balance_in_force_on_a_busy_account(spark):
    draw = random.Random(5)
    stated = [("hot" if i % 2 else f"a{i % 7}", at(draw.randrange(60), draw.randrange(24)), draw.randrange(-5, 100))
              for i in range(60)]
    stated += [("hot", stated[1][1], 500), ("hot", at(3), 7)]
    debits = [(f"t{i:04d}", "hot" if i % 3 else f"a{i % 7}", float(draw.randrange(1, 90)), draw.choice([" DEBIT", "Credit"]),
               at(draw.randrange(60), draw.randrange(24)), at(90), "f") for i in range(900)]
    accounts = spark.createDataFrame([(a, "c", "S", str(b), None, t, "f") for a, t, b in stated], ACCOUNTS)
    want = {}
    for tid, account, amount, kind, when, *_ in debits:
        known = [(t, b) for a, t, b in stated if a == account and t <= when]
        if known and kind == " DEBIT" and amount > max(known)[1]:
            want[tid] = max(known)[1]
    got = matching.payments_above_balance(accounts, spark.createDataFrame(debits, TX).repartition(4)).collect()
    assert {r.transaction_id: r.balance for r in got} == want and len(got) == len(want) > 50


def test_double_bookings_meet_across_slices(spark):
    draw = random.Random(6)
    rows = [(f"t{i:04d}" if i else None, draw.choice("ab"), float(draw.randrange(3)), draw.choice(["Debit", "debit ", None]),
             at(draw.randrange(400)), at(500), "f") for i in range(300)]
    rows += [("w1", "w", 1.0, "Debit", at(0), at(9), "f"), ("w2", "w", 1.0, "Debit", at(7), at(9), "f"),
             ("w3", "w", 1.0, "Debit", at(14, 1), at(20), "f")]
    groups = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0] or "")):
        groups.setdefault((r[1], r[2], r[3] and "debit"), []).append(r)
    want = {(b[0], a[0]) for g in groups.values() for a, b in zip(g, g[1:]) if b[4] - a[4] <= dt.timedelta(days=7)}
    got = matching.double_bookings(spark.createDataFrame(rows, TX).repartition(4)).collect()
    assert {(r.transaction_id, r.previous_id) for r in got} == want and ("w2", "w1") in want and len(got) == len(want)


def test_risk_features_use_only_what_was_known(spark):
    accounts = [("a", "c", "S", "10", None, at(1), "f"), ("a", "c", "S", "99", None, at(31), "f"),
                ("b", "c", "S", "5", None, at(32), "f"), (None, "c", "S", "5", None, at(1), "f")]
    known = [("t1", "a", 4.0, " Debit ", at(2), at(3), "f"), ("t2", "a", 1.0, "Reversal", at(3), at(4), "f"),
             ("t3", "a", 2.0, "CREDIT", at(-59), at(1), "f"), ("t4", "a", 8.0, "Debit", at(-60), at(1), "f")]
    # Loaded once January is over: a correction, a late entry and one in the months after.
    later = [("t1", "a", 400.0, "Debit", at(2), at(40), "f"), ("t5", "a", 3.0, "Debit", at(5), at(31), "f"),
             ("t6", "a", 3.0, "Debit", at(31 + 89), at(130), "f")]

    def features(ledger, last):
        got = deliveries.risk_feature_history(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(ledger, TX),
                                              dt.date(2024, 1, 1), last)
        return sorted(tuple(r) for r in got.collect())

    january = dt.date(2024, 1, 1)
    assert features(known, january) == [("2024-01", "a", 10.0, 3, 2.0, 4.0, True)]
    assert features(known + later, january) == [("2024-01", "a", 10.0, 3, 2.0, 4.0, False)]
    assert features(known + later, dt.date(2024, 2, 1))[1:] == [
        ("2024-02", "a", 99.0, 3, 0.0, 403.0, False),
        ("2024-02", "b", 5.0, 0, 0.0, 0.0, True)]
