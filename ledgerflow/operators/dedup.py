"""One row per key by a fixed survivor rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import fresh_work_dir

#: So many repeated keys at most are sent to every task, as 64-bit hashes.
MOST_REPEATED = 5_000_000


def survivor_order(order: Sequence[str]) -> list[Column]:
    """Each column descending with NULL losing; text compares by code point."""
    return [F.col(c).desc_nulls_last() for c in order]


def keep_survivor(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` under ``order``; all NULL keys form one group.

    ``row_number() == 1`` lets Spark run a partial group limit on each input partition
    before the shuffle, so a key repeated millions of times (or the NULL key) ships one
    row per partition instead of all its copies.
    """
    w = Window.partitionBy(key).orderBy(*survivor_order(order))
    return (df.withColumn("_survivor_rank", F.row_number().over(w))
              .filter(F.col("_survivor_rank") == 1)
              .drop("_survivor_rank"))


def first_arrival(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``key`` under an explicit ascending ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_arrival_rank", F.row_number().over(w))
              .filter(F.col("_arrival_rank") == 1)
              .drop("_arrival_rank"))


def repeated_keys(keys: DataFrame) -> DataFrame | None:
    """Hashes of the keys that occur more than once in a one-column frame; None if there are too many.

    Only the hashes are shuffled. Two keys with equal hashes both count as repeated, so nothing
    that depends on a key's other rows may be missed. Runs at once and stores its result.
    """
    spark, path = keys.sparkSession, fresh_work_dir(keys.sparkSession, "repeated_keys")
    (keys.select(F.xxhash64(keys.columns[0]).alias("_hash")).groupBy("_hash").count()
     .filter("count > 1").select("_hash").write.parquet(path))
    found = spark.read.schema("_hash long").parquet(path)
    return found if found.count() <= MOST_REPEATED else None


def among(df: DataFrame, key: str, hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``hashes`` of ``repeated_keys``, or with ``left_anti`` all others."""
    return df.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_hash"), how)


def keep_stored_survivor(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``keep_survivor`` for stored tables in which most keys have a single row.

    Such rows stay where they are; only those of repeated keys are shuffled. ``df`` is read three
    times, and the first of them runs at once.
    """
    repeated = repeated_keys(df.select(key))
    if repeated is None:
        return keep_survivor(df, key, order)
    return among(df, key, repeated, "left_anti").unionByName(keep_survivor(among(df, key, repeated), key, order))
