"""Seeded synthetic banking data, generated on the executors.

Every value is a hash of (seed, parent key, position, field), so the same input and seed
give the same rows at any partition count, and generation scales with the input without
any driver-side loop or random state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.time import instant

ACCOUNT_TYPES = ["Savings", "Checking", "Investment"]
TRANSACTION_TYPES = ["Debit", "Credit"]


def _h(seed: int, field: str, *parts: Column) -> Column:
    """A non-negative 63-bit hash of the seed, a field name and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), *parts), F.lit(2**62))


def _uniform_int(seed: int, field: str, lo: int, hi: int, *parts: Column) -> Column:
    """Integer in [lo, hi], inclusive."""
    return (F.lit(lo) + F.pmod(_h(seed, field, *parts), F.lit(hi - lo + 1))).cast("long")


def _uuid(seed: int, field: str, *parts: Column) -> Column:
    """UUID-shaped lower-case hex (8-4-4-4-12) from an MD5 of the seed and parts."""
    h = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), F.lit(field), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_accounts(customer_ids: DataFrame, seed: int = 42,
                      anchor: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """One to three accounts per customer id: type, balance 100.00-50,000.00 in cents,
    opened within the two years ending at ``anchor``."""
    cid = F.col("customer_id")
    n = _uniform_int(seed, "accounts", 1, 3, cid)
    per = customer_ids.select(cid, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("i"))
    i = F.col("i")
    types = F.array(*[F.lit(t) for t in ACCOUNT_TYPES])
    return per.select(
        _uuid(seed, "account_id", cid, i).alias("account_id"),
        cid,
        F.element_at(types, _uniform_int(seed, "type", 1, len(ACCOUNT_TYPES), cid, i).cast("int"))
        .alias("account_type"),
        (_uniform_int(seed, "balance", 10_000, 5_000_000, cid, i) / F.lit(100.0)).alias("current_balance"),
        F.date_sub(F.lit(anchor), _uniform_int(seed, "opened", 0, 729, cid, i).cast("int"))
        .alias("opened_at"),
    )


def generate_transactions(account_ids: DataFrame, per_account: int = 20, seed: int = 42,
                          anchor: dt.datetime = dt.datetime(2025, 12, 31, 23, 59, 59,
                                                            tzinfo=dt.timezone.utc)) -> DataFrame:
    """``per_account`` transactions per account: amount 5.00-3,000.00, Debit or Credit,
    dated within the year ending at ``anchor``."""
    aid = F.col("account_id")
    per = account_ids.select(aid, F.explode(F.sequence(F.lit(1), F.lit(per_account))).alias("i"))
    i = F.col("i")
    types = F.array(*[F.lit(t) for t in TRANSACTION_TYPES])
    year_micros = 365 * 86_400 * 1_000_000
    offset = _uniform_int(seed, "when", 0, year_micros - 1, aid, i)
    return per.select(
        _uuid(seed, "transaction_id", aid, i).alias("transaction_id"),
        aid,
        (_uniform_int(seed, "amount", 500, 300_000, aid, i) / F.lit(100.0)).alias("amount"),
        F.element_at(types, _uniform_int(seed, "type", 1, 2, aid, i).cast("int"))
        .alias("transaction_type"),
        F.timestamp_micros(F.unix_micros(instant(anchor)) - offset).alias("transaction_date"),
    )


def customer_ids(spark, n: int, seed: int = 42) -> DataFrame:
    """``n`` UUID-shaped customer ids, generated on the executors from ``spark.range``."""
    return spark.range(n).select(_uuid(seed, "customer_id", F.col("id")).alias("customer_id"))


# Name parts for synthetic customers, in alphabetical order.
FIRST_NAMES = ["Ana", "Ben", "Chloé", "Dara", "Emil", "Farah", "Goran", "Hana", "Ivo", "Jun"]
LAST_NAMES = ["Alder", "Brook", "Castell", "Dunmore", "Ellery", "Fairweather", "Garrow", "Hale"]
STREETS = ["Birch Rd", "Elm St", "Harbour Way", "Mill Lane", "Station Rd"]


def generate_customers(keys: DataFrame, seed: int = 42,
                       anchor: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """A synthetic customer for each ``customer_id`` in ``keys``: name, email, one-line
    address and a creation date within the two years ending at ``anchor``.

    Keys are kept as given, so generated accounts and ledgers still link to them; every
    other value is a hash of (seed, key, field), never derived from real personal data.
    """
    k = F.col("customer_id")
    first = F.array(*[F.lit(x) for x in FIRST_NAMES])
    last = F.array(*[F.lit(x) for x in LAST_NAMES])
    streets = F.array(*[F.lit(x) for x in STREETS])
    fn = F.element_at(first, _uniform_int(seed, "first", 1, len(FIRST_NAMES), k).cast("int"))
    ln = F.element_at(last, _uniform_int(seed, "last", 1, len(LAST_NAMES), k).cast("int"))
    number = _uniform_int(seed, "mailbox", 1, 9999, k).cast("string")
    return keys.select(
        k, fn.alias("first_name"), ln.alias("last_name"),
        F.lower(F.concat(fn, F.lit("."), ln, number, F.lit("@example.com"))).alias("email"),
        F.concat_ws(", ",
                    F.concat_ws(" ", _uniform_int(seed, "house", 1, 999, k).cast("string"),
                                F.element_at(streets, _uniform_int(seed, "street", 1,
                                                                   len(STREETS), k).cast("int"))),
                    F.lit("Springfield")).alias("address"),
        F.date_sub(F.lit(anchor), _uniform_int(seed, "created", 0, 729, k).cast("int"))
        .alias("created_at"),
    )
