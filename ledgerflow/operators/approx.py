"""Approximate analytics with stated error bounds, and seeded sampling.

All sketches are mergeable: each partition builds a small summary, and only summaries
are shuffled. None of them needs an exact count per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import direction_or_other
from ledgerflow.functions.time import utc_day, utc_month_text


def approx_distinct_per_day(clean_tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct accounts per UTC day from a mergeable HLL sketch (Apache DataSketches).

    Small days are counted exactly (the sketch keeps individual hashes until it fills), and
    large days carry a relative standard error of about 1.04 / sqrt(2 ** lg_config_k),
    0.8% at the default, so a 5% bound is over six standard errors. Each partition builds
    one sketch per day and only sketches are shuffled.
    """
    sketch = F.hll_sketch_agg("account_id", lg_config_k)
    return (clean_tx.filter(F.col("transaction_date").isNotNull() & F.col("account_id").isNotNull())
            .groupBy(utc_day(F.col("transaction_date")).alias("day"))
            .agg(F.hll_sketch_estimate(sketch).alias("approx_active_accounts")))


def amount_quantiles(clean_tx: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per direction: exact entries and approximate quantiles with rank error 1/accuracy."""
    q = F.percentile_approx("amount", list(probabilities), accuracy)
    out = (clean_tx.groupBy(direction_or_other(F.col("transaction_type")).alias("direction"))
           .agg(F.count(F.lit(1)).alias("entries"), q.alias("q")))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return out.select("direction", "entries", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def balance_percentiles(c360: DataFrame, accuracy: int = 10_000) -> DataFrame:
    probs = [0.25, 0.5, 0.75, 0.95, 0.99]
    q = F.percentile_approx("total_balance", probs, accuracy)
    out = c360.agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
    return out.select("customers", *[F.col("q")[i].alias(f"p{int(p * 100)}")
                                     for i, p in enumerate(probs)])


def _misra_gries(counts: dict, k: int) -> dict:
    """Shrink a counter map to at most k entries by subtracting the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summaries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries (at most k rows each) plus, under a NULL key, the
    partition's row count, so the total comes from the same single pass."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for key, c in pdf[column].value_counts(dropna=True).items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _misra_gries(counts, k)
        keys = list(counts.keys()) + [None]
        yield pd.DataFrame({column: keys, "c": list(counts.values()) + [rows]},
                           columns=[column, "c"])

    return (df.select(column).filter(F.col(column).isNotNull())
            .mapInPandas(summarise, f"{column} string, c long"))


def heavy_hitters(df: DataFrame, column: str, k: int) -> tuple[DataFrame, int]:
    """Misra-Gries summary of ``column``: at most k candidates with lower-bound counts, and
    the number of non-NULL rows.

    Every estimate is at most the true count and at least the true count minus n/(k+1).
    Each partition summarises its rows in Arrow batches; summaries are summed by key and
    shrunk once more, which keeps the same bound (mergeable summaries). The data is read
    once; only the summaries are kept, spilling to disk if needed.
    """
    from pyspark import StorageLevel

    summed = (_summaries(df, column, k).groupBy(column).agg(F.sum("c").alias("c"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    n = summed.filter(F.col(column).isNull()).agg(F.sum("c")).collect()[0][0] or 0
    keyed = summed.filter(F.col(column).isNotNull())
    top = keyed.orderBy(F.col("c").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("m"), F.min("c").alias("cut")).collect()[0]
    cut = top["cut"] if top["m"] > k else 0
    return keyed.select(column, (F.col("c") - F.lit(cut)).alias("est")).filter(F.col("est") > 0), n


def heavy_accounts(clean_tx: DataFrame, report_share: float = 0.01,
                   floor_share: float = 0.005) -> DataFrame:
    """Accounts with at least ``report_share`` of the ledger rows, without exact per-account
    counts. With k counters the estimate is at most n/(k+1) low; k is chosen so that
    n/(k+1) is half the gap between the two shares, and the reporting threshold sits in the
    middle, so every heavy account is reported and none below ``floor_share``."""
    gap = report_share - floor_share
    k = int(2 / gap)
    candidates, n = heavy_hitters(clean_tx, "account_id", k)
    threshold = n * (floor_share + gap / 2)
    return (candidates.filter(F.col("est") >= F.lit(threshold))
            .select("account_id", F.col("est").cast("long").alias("est_entries")))


def sampled(key: str, fraction: float, seed: int) -> Column:
    """Whether a seeded hash of ``key`` falls below ``fraction``."""
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale)) / F.lit(float(scale))
    return u < F.lit(fraction)


def seeded_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: a row is kept when a seeded hash of its key falls below ``fraction``.

    The decision depends only on the key and the seed, so the sample is the same at any
    partition count, and every row is decided independently of every other row.
    """
    return df.filter(sampled(key, fraction, seed))


def audit_sample(clean_tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return seeded_sample(clean_tx, "transaction_id", fraction, seed).withColumn(
        "month", utc_month_text(F.col("transaction_date")))
