"""Survivors of stored tables; all rows are made up for the test."""

import tempfile

from ledgerflow.operators import dedup


def test_only_repeated_keys_are_compared(spark, monkeypatch):
    rows = [(f"k{n}", n) for n in range(50)] + [("k1", 90), ("k2", 0), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "key string, loaded int")
    want = sorted(dedup.keep_survivor(df, "key", ["loaded"]).collect(), key=repr)
    assert sorted(dedup.keep_stored_survivor(df, "key", ["loaded"]).collect(), key=repr) == want
    repeated = dedup.repeated_keys(df.select("key"))
    assert dedup.among(df, "key", repeated).count() == 6
    monkeypatch.setattr(dedup, "MOST_REPEATED", 2)
    assert dedup.repeated_keys(df.select("key")) is None
    assert sorted(dedup.keep_stored_survivor(df, "key", ["loaded"]).collect(), key=repr) == want
