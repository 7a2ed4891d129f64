"""Bronze layer: raw landing rows plus lineage, written without dropping anything."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas as S
from ledgerflow.sources import fs, landing
from ledgerflow.sources.versions import write_counted, write_version


def ingest_table(spark: SparkSession, source: str, entity: str, table_path: str) -> int:
    """Read an entity's landing files under its declared schema, add lineage, and write
    them as a new version of the bronze table. Returns the rows written."""
    rows = landing.with_lineage(landing.read_landing(spark, source, S.LANDING_SCHEMAS[entity]))
    return write_counted(rows, table_path)[1]


@dataclass(frozen=True)
class Feed:
    """A feed as its owner declares it: table name, key column and schema of its landing files."""
    name: str
    key: str
    schema: T.StructType


def ingest_feed(spark: SparkSession, source: str, feed: Feed, bronze_root: str) -> DataFrame:
    """Load a declared feed's landing folder as the new version of ``<bronze_root>/<name>``.

    No row is dropped, whatever its values. Reports the rows written and how many lack a key.
    """
    if feed.key not in feed.schema.names:
        raise ValueError(f"the key {feed.key} is not a column of {feed.name}")
    seen = Observation(f"ingest_{feed.name}")
    rows = landing.with_lineage(landing.read_landing(spark, source, feed.schema)).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(feed.key).isNull(), 1)).alias("keyless"))
    write_version(rows, f"{bronze_root}/{feed.name}")
    return spark.createDataFrame([(feed.name, int(seen.get["rows"]), int(seen.get["keyless"]))],
                                 "table_name string, row_count long, rows_without_key long")


def ingest_all(spark: SparkSession, sources: dict[str, str], bronze_root: str) -> DataFrame:
    """Ingest each entity's landing folder into ``<bronze_root>/<entity>``.

    A missing or unreadable folder is reported as skipped and does not stop the others.
    """
    report = []
    for entity in ("customers", "accounts", "transactions"):
        src = sources.get(entity)
        if not src or not fs.exists(spark, src):
            report.append((entity, "skipped", None))
            continue
        try:
            landing.read_landing(spark, src, S.LANDING_SCHEMAS[entity]).limit(1).count()
        except PySparkException:
            report.append((entity, "skipped", None))
            continue
        # The source can be read, so whatever fails now is a fault to raise, not to skip.
        report.append((entity, "ok", ingest_table(spark, src, entity, f"{bronze_root}/{entity}")))
    return spark.createDataFrame(report, "table_name string, status string, row_count long")


BATCH_PREFIX = "batch_no="
#: Rows of a batch that one task writes; a larger batch is dealt over several.
TASK_ROWS = 1_000_000


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch numbers committed to an append-only table, from the names of their markers."""
    names = [f.rsplit("/", 1)[-1] for f in fs.list_files(spark, f"{path}/_batches", recursive=False)]
    return sorted(int(n[:-len(".json")]) for n in names if n.endswith(".json") and not n.startswith("_"))


def append_batches(df: DataFrame, path: str, batch_column: str = "batch_no") -> list[int]:
    """Append the batches in ``df`` that the table does not hold yet; return those added.

    Stored batches are never rewritten: rows of already committed batches are filtered out
    before the write, and only the new batches' folders are written (dynamic partition
    overwrite, so a batch left half-written by a failed run is replaced, not doubled).
    Once the data is complete, the new batches are committed one at a time in ascending order,
    so a crash in between leaves the first ones readable and the next run appends the others.
    """
    spark = df.sparkSession
    done = stored_batches(spark, path)
    fresh = df.filter(~F.col(batch_column).isin(done)) if done else df
    sizes = {r[0]: r["count"] for r in fresh.groupBy(batch_column).count().collect()}
    new_batches = sorted(sizes)
    if not new_batches:
        return []
    large = [F.lit(x) for b, n in sizes.items() if n > TASK_ROWS for x in (b, -(-n // TASK_ROWS))]
    shares = F.coalesce(F.create_map(*large)[F.col(batch_column)], F.lit(1)) if large else F.lit(1)
    (fresh.repartition(batch_column, F.pmod(F.xxhash64(*fresh.columns), shares)).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy(batch_column).parquet(path))
    for batch in new_batches:
        fs.write_text(spark, f"{path}/_batches/{batch:09d}.json", json.dumps({"rows": sizes[batch]}))
    return new_batches


def read_batches(spark: SparkSession, path: str, up_to: int | None = None,
                 batch_column: str = "batch_no") -> DataFrame:
    """Rows of the committed batches up to ``up_to``; the filter prunes batch folders."""
    done = [b for b in stored_batches(spark, path) if up_to is None or b <= up_to]
    df = spark.read.parquet(path)
    return df.filter(F.col(batch_column).isin(done)) if done else df.limit(0)


def number_by_day(df: DataFrame, ts_column: str = "ingestion_timestamp",
                  batch_column: str = "batch_no") -> DataFrame:
    """Number each row's UTC day of ``ts_column`` 1, 2, ... in day order.

    The day list is a small aggregate, numbered with a window and broadcast back, so the
    ledger rows themselves are never sorted.
    """
    from pyspark.sql import Window

    from ledgerflow.functions.time import utc_day
    day = utc_day(F.col(ts_column))
    days = (df.select(day.alias("_day")).distinct()
            .withColumn(batch_column, F.row_number().over(Window.orderBy("_day")).cast("int")))
    return (df.withColumn("_day", day).join(F.broadcast(days), "_day").drop("_day"))
