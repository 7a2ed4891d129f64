"""Row changes as DataFrame operators: upsert, conditional update and merge-by-replace.

Each returns the complete new table, ready to be written as the next table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateSourceKey(ValueError):
    """Two source rows would change the same target row."""


def newest_per_key(source: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per non-NULL key under ``order``; NULL-key rows are all kept."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = source.filter(F.col(key).isNotNull()).withColumn("_change_rank", F.row_number().over(w))
    # NULL keys stay out of the window, where all of them would meet in one task.
    return (ranked.filter(F.col("_change_rank") == 1).drop("_change_rank")
            .union(source.filter(F.col(key).isNull())))


def upsert(target: DataFrame, source: DataFrame, key: str, update_columns: Sequence[str],
           insert_columns: Sequence[str], order: Sequence[Column] | None = None,
           check_unique: bool = False) -> DataFrame:
    """Update ``update_columns`` of matched target rows, insert unmatched source rows.

    Matched rows take the source values even when NULL; a NULL key never matches, so every
    NULL-key source row is inserted. Inserted rows carry ``insert_columns`` from the source
    and NULL elsewhere, cast to the target's types. Nothing is deleted.

    The plan is a left join of the target to the (usually small) change batch plus an anti
    join for the inserts, rather than a full outer join: adaptive execution can then
    broadcast a small batch instead of shuffling the whole target.
    """
    if order is not None:
        source = newest_per_key(source, key, order)
    elif check_unique:
        dup = (source.filter(F.col(key).isNotNull()).groupBy(key).count()
               .filter(F.col("count") > 1).limit(1).collect())
        if dup:
            raise DuplicateSourceKey(f"source repeats {key}={dup[0][key]!r}")
    types = dict(target.dtypes)
    incoming = source.filter(F.col(key).isNotNull()).select(
        F.col(key), F.lit(True).alias("_matched"),
        *[F.col(c).cast(types[c]).alias(f"_new_{c}") for c in update_columns])
    updated = target.join(incoming, key, "left").select(
        *[(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c))
           if c in update_columns else F.col(c)).alias(c) for c in target.columns])
    # Of the target's keys, only those in the source are needed; a large target has many more.
    known = target.select(key).join(incoming.select(key), key, "left_semi")
    new_rows = source.join(known, key, "left_anti")
    inserted = new_rows.select(
        *[(F.col(c) if c in insert_columns else F.lit(None)).cast(types[c]).alias(c)
          for c in target.columns])
    return updated.unionByName(inserted)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is true; a false or NULL predicate keeps the row.

    All new values are computed from the old row, so swapping two columns works.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[(F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments
                        else F.col(c)).alias(c) for c in df.columns])


def merge_replace(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``batch`` by the batch row; insert new keys."""
    keys = batch.select(key).filter(F.col(key).isNotNull())
    kept = target.join(keys, key, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))
