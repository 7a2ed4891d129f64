"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bank_customers", "bank_accounts", "bank_transactions", "customer_changes",
          "customer_versions", "customer_writes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 4) if math.isfinite(v) else v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y)) + 1e-3
    return a == b


def rows_equal(got, want, ordered: bool = False) -> tuple[bool, str]:
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    if not ordered:
        g.sort(key=repr)
        w.sort(key=repr)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, want, ordered)
    assert ok, msg
