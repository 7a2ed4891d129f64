"""Erasure, recovery, expiry and repair of stored versions. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import retention
from ledgerflow.session import fresh_work_dir
from ledgerflow.sources import fs, versions
from tests.conftest import sf_dir
from tests.oracle import assert_matches

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOG = "version long, committed_at timestamp, operation string, customer_id string, email string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (retention.erase_customers, retention.ERASE_CUSTOMERS_SQL),
    (retention.recover_interrupted_writes, retention.RECOVER_INTERRUPTED_WRITES_SQL),
    (retention.expire_old_versions, retention.EXPIRE_OLD_VERSIONS_SQL),
    (retention.repair_corrupted_emails, retention.REPAIR_CORRUPTED_EMAILS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, scale, query, sql):
    assert_matches(query(spark, sf_dir(scale)), sql, sf_dir(scale))


@pytest.fixture
def table(spark):
    """Four versions, a hundred days apart; the third write was interrupted."""
    rows = [(v, T0 + dt.timedelta(days=100 * v), "WRITE", c, f"{c}{v}@x.org", v != 2)
            for v in range(5) for c in ("a", "b", None) if not (v == 2 and c == "a")]
    path = f"{fresh_work_dir(spark, 'retention-test')}/t"
    versions.import_log(spark.createDataFrame(rows, LOG + ", committed boolean"), path)
    return path


def ids(spark, path, version=None):
    return sorted((r.customer_id for r in versions.read_version(spark, path, version).collect()), key=str)


def every_stored_id(spark, path):
    """Ids in any file below the table, whether a commit names it or not."""
    files = [f for f in fs.list_files(spark, path) if f.endswith(".parquet")]
    return {r.customer_id for r in spark.read.parquet(*files).collect()}


def test_erased_rows_are_in_no_file_and_history_stays(spark, table):
    before = versions.commits(spark, table)
    listed = spark.createDataFrame([("a",), ("a",), (None,), ("nobody",)], "customer_id string")
    assert versions.erase(spark, table, "customer_id", listed) == {0: 1, 1: 1, 3: 1, 4: 1}
    assert every_stored_id(spark, table) == {"b", None}
    assert [(c["version"], c["committed_at"]) for c in versions.commits(spark, table)] == [
        (c["version"], c["committed_at"]) for c in before]
    assert versions.erase(spark, table, "customer_id", listed) == {0: 0, 1: 0, 3: 0, 4: 0}
    assert set(ids(spark, table, versions.restore(spark, table, 0))) == {"b", None}


def test_erasure_resumes_after_a_crash(spark, table, monkeypatch):
    listed = spark.createDataFrame([("a",)], "customer_id string")
    place, calls = versions._place, []

    def crash_on_second(rows, path, commit):
        calls.append(commit)
        if len(calls) == 2:
            raise RuntimeError("executor lost")
        place(rows, path, commit)

    monkeypatch.setattr(versions, "_place", crash_on_second)
    with pytest.raises(RuntimeError):
        versions.erase(spark, table, "customer_id", listed)
    assert "a" in ids(spark, table, 4) and "a" not in ids(spark, table, 0)
    monkeypatch.setattr(versions, "_place", place)
    assert versions.erase(spark, table, "customer_id", listed) == {0: 0, 1: 1, 3: 1, 4: 1}
    assert every_stored_id(spark, table) == {"b", None}


def test_recovery_never_reuses_a_number(spark, table):
    spark.range(3).write.parquet(fs.making(spark, f"{table}/version=5"))  # a write that crashed
    older = ids(spark, table, 3)
    assert versions.recover(spark, table) == [2, 5] and versions.recover(spark, table) == []
    assert not fs.exists(spark, f"{table}/version=5") and ids(spark, table, 3) == older
    for version in (2, 5):
        with pytest.raises(versions.VersionError):
            versions.read_version(spark, table, version)
    assert versions.write_version(spark.range(1), table) == 6


def test_recovery_needs_a_complete_version(spark):
    path = f"{fresh_work_dir(spark, 'retention-test')}/t"
    spark.range(3).write.parquet(f"{path}/version=0")
    with pytest.raises(versions.VersionError):
        versions.recover(spark, path)


def test_folders_of_earlier_runs_are_reported_not_deleted(spark, table):
    spark.range(3).write.parquet(f"{table}/version=7")
    assert versions.clear_leftovers(spark, table) == [f"{table}/version=7"]
    assert fs.exists(spark, f"{table}/version=7")


def test_expiry_keeps_what_was_current(spark, table):
    day = dt.timedelta(days=1)
    assert versions.expire(spark, table, 1000 * day) == []
    since = T0 + 220 * day
    before = versions.read_as_of(spark, table, since).collect()
    assert versions.expire(spark, table, 180 * day) == [0] and versions.expire(spark, table, 180 * day) == []
    assert versions.read_as_of(spark, table, since).collect() == before
    with pytest.raises(versions.VersionError):
        versions.read_version(spark, table, 0)


def test_replayed_version_is_swapped_whole(spark, table):
    held = versions.read_version(spark, table, 4)
    versions.write_version(spark.createDataFrame([("z", "z@x.org")], "customer_id string, email string"), table, version=4)
    assert ids(spark, table, 4) == ["z"] and held.count() == 3


def test_repair_takes_the_last_good_value(spark):
    bad = "bad@x.org"
    history = [(0, "a", "old@x.org"), (0, "b", "b@x.org"), (0, "b", "c@x.org"), (0, "c", None), (0, "d", "d0@x.org"),
               (1, "a", "new@x.org"), (1, "b", bad), (1, "c", bad), (1, "d", None), (1, None, "n@x.org"),
               (2, "a", bad), (2, "b", bad), (2, "b", "kept@x.org"), (2, "c", bad), (2, "d", bad), (2, None, bad)]
    path = f"{fresh_work_dir(spark, 'retention-test')}/t"
    versions.import_log(spark.createDataFrame([(v, T0, "WRITE", c, e) for v, c, e in history], LOG), path)
    want = sorted([("a", "new@x.org"), ("b", "c@x.org"), ("b", "kept@x.org"), ("c", bad), ("d", "d0@x.org"), (None, bad)], key=str)
    for _ in range(2):
        fixed = retention.repair_column(spark, path, "customer_id", "email", bad)
        assert sorted((tuple(r) for r in versions.read_version(spark, path, fixed).collect()), key=str) == want
    assert versions.read_version(spark, path, 2).filter(F.col("email") == bad).count() == 5
