"""Time travel over a version log: a DataFrame of ``version``, ``committed_at``,
``operation`` and the table's columns, one complete copy of the table per version.

All comparisons between versions are distributed: rows are grouped on every column (NULL
equal to NULL) with a count per version, so a key's multiset of rows is compared without
bringing any version to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.time import instant

META = ("version", "committed_at", "operation")


class UnknownVersion(LookupError):
    pass


def data_columns(log: DataFrame) -> list[str]:
    return [c for c in log.columns if c not in META]


def _require_version(log: DataFrame, version: int) -> None:
    if not log.filter(F.col("version") == version).select("version").limit(1).collect():
        raise UnknownVersion(f"no committed version {version}")


def read_version(log: DataFrame, version: int) -> DataFrame:
    _require_version(log, version)
    return log.filter(F.col("version") == version).select(*data_columns(log))


def version_as_of(log: DataFrame, moment: dt.datetime) -> int:
    """The newest version committed at or before ``moment`` (a one-row aggregate)."""
    row = (log.filter(F.col("committed_at") <= instant(moment))
              .agg(F.max("version").alias("v")).collect()[0])
    if row["v"] is None:
        raise UnknownVersion(f"no version committed by {moment.isoformat()}")
    return int(row["v"])


def read_as_of(log: DataFrame, moment: dt.datetime) -> DataFrame:
    return read_version(log, version_as_of(log, moment))


def _compare(sides: DataFrame, group: Sequence[str], key: str, cols: Sequence[str]) -> DataFrame:
    """Per group and key: row counts on each side and the change label.

    ``sides`` has the data columns plus ``_side`` ('a' or 'b') and the ``group`` columns.
    """
    per_row = (sides.groupBy(*group, *cols)
               .agg(F.count(F.when(F.col("_side") == "a", 1)).alias("ca"),
                    F.count(F.when(F.col("_side") == "b", 1)).alias("cb")))
    row = F.struct(*[F.col(c) for c in cols])
    per_key = (per_row.groupBy(*group, key)
               .agg(F.sum("ca").alias("na"), F.sum("cb").alias("nb"),
                    F.count(F.when(F.col("ca") != F.col("cb"), 1)).alias("differing"),
                    F.max(F.when(F.col("ca") > 0, row)).alias("row_a"),
                    F.max(F.when(F.col("cb") > 0, row)).alias("row_b")))
    label = (F.when(F.col("na") == 0, F.lit("inserted"))
              .when(F.col("nb") == 0, F.lit("deleted"))
              .when(F.col("differing") == 0, F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return per_key.withColumn("change_type", label)


def version_diff(log: DataFrame, a: int, b: int, key: str = "customer_id") -> DataFrame:
    """Label each key inserted, updated, deleted or unchanged from version a to b.

    ``changed_columns`` names the differing columns (NULL equal to NULL) when an updated key
    has exactly one row in each version, and is empty otherwise.
    """
    cols = data_columns(log)
    sides = (log.filter(F.col("version").isin(a, b))
             .withColumn("_side", F.when(F.col("version") == a, F.lit("a")).otherwise(F.lit("b"))))
    if a == b:
        sides = sides.withColumn("_side", F.lit("a")).unionByName(
            sides.withColumn("_side", F.lit("b")))
    per_key = _compare(sides, [], key, cols)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"row_a.{c}").eqNullSafe(F.col(f"row_b.{c}")), F.lit(c)) for c in cols]))
    single = (F.col("change_type") == "updated") & (F.col("na") == 1) & (F.col("nb") == 1)
    empty = F.array().cast("array<string>")
    return per_key.select(key, "change_type",
                          F.when(single, changed).otherwise(empty).alias("changed_columns"))


def change_summary(log: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per version above the lowest: keys inserted, updated, deleted and unchanged against
    the version just below it, plus the version's operation and row count.

    Every version's rows join the comparison twice, as the new side of its own pair and as
    the old side of the next one; the version list itself is a tiny table.
    """
    cols = data_columns(log)
    versions = log.groupBy("version").agg(F.min("operation").alias("operation"),
                                          F.count(F.lit(1)).alias("row_count"))
    nxt = versions.select("version", F.lead("version").over(Window.orderBy("version"))
                          .alias("next_version"))
    rows = log.select("version", *cols)
    as_new = rows.withColumn("pair", F.col("version")).withColumn("_side", F.lit("b"))
    as_old = (rows.join(F.broadcast(nxt), "version")
              .filter(F.col("next_version").isNotNull())
              .withColumn("pair", F.col("next_version")).withColumn("_side", F.lit("a"))
              .drop("next_version"))
    sides = as_new.unionByName(as_old)
    per_key = _compare(sides, ["pair"], key, cols)
    counts = (per_key.groupBy("pair")
              .agg(*[F.count(F.when(F.col("change_type") == t, 1)).alias(t)
                     for t in ("inserted", "updated", "deleted", "unchanged")]))
    has_previous = (nxt.filter(F.col("next_version").isNotNull())
                    .select(F.col("next_version").alias("version")))
    return (counts.withColumnRenamed("pair", "version")
            .join(F.broadcast(has_previous), "version")
            .join(versions, "version")
            .select("version", "operation", "inserted", "updated", "deleted", "unchanged",
                    "row_count"))


def scd2_history(log: DataFrame) -> DataFrame:
    """Type-2 history: each distinct row with the commit times it became and stopped being
    current, one output row per unbroken run of versions containing it."""
    cols = data_columns(log)
    versions = (log.groupBy("version").agg(F.min("committed_at").alias("committed_at"))
                .withColumn("idx", F.row_number().over(Window.orderBy("version"))))
    last_idx = versions.agg(F.max("idx").alias("last_idx"))
    present = (log.select("version", *cols).distinct()
               .join(F.broadcast(versions.select("version", "idx")), "version"))
    run_w = Window.partitionBy(*cols).orderBy("idx")
    runs = (present.withColumn("run", F.col("idx") - F.row_number().over(run_w))
            .groupBy(*cols, "run")
            .agg(F.min("idx").alias("first_idx"), F.max("idx").alias("end_idx")))
    start = versions.select(F.col("idx").alias("first_idx"), F.col("committed_at").alias("valid_from"))
    stop = versions.select((F.col("idx") - 1).alias("end_idx"), F.col("committed_at").alias("valid_to"))
    return (runs.join(F.broadcast(start), "first_idx")
            .join(F.broadcast(stop), "end_idx", "left")
            .select(*cols, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def email_changes(log: DataFrame, a: int, b: int, key: str = "customer_id",
                  column: str = "email") -> DataFrame:
    """Keys with exactly one row in each version whose ``column`` differs (NULL equal NULL)."""
    v = log.filter(F.col("version").isin(a, b) & F.col(key).isNotNull())
    per_key = (v.groupBy(key)
               .agg(F.count(F.when(F.col("version") == a, 1)).alias("na"),
                    F.count(F.when(F.col("version") == b, 1)).alias("nb"),
                    F.max(F.when(F.col("version") == a, F.struct(F.col(column).alias("v")))).alias("x"),
                    F.max(F.when(F.col("version") == b, F.struct(F.col(column).alias("v")))).alias("y")))
    return (per_key.filter((F.col("na") == 1) & (F.col("nb") == 1)
                           & ~F.col("x.v").eqNullSafe(F.col("y.v")))
            .select(key, F.col("x.v").alias(f"{column}_before"), F.col("y.v").alias(f"{column}_after")))


def last_good_value(log: DataFrame, key: str, column: str, bad: str, before: int) -> DataFrame:
    """Per non-NULL key, the value of ``column`` in the newest version below ``before`` that has
    one other than NULL and ``bad``; the greatest if that version holds several.

    One aggregate over the log, so older versions are never compared one by one.
    """
    good = log.filter((F.col("version") < before) & (F.col(column) != bad) & F.col(key).isNotNull())
    return good.groupBy(key).agg(F.max(F.struct("version", column))[column].alias("good_value"))
