"""Incremental bronze ingest: each landing file is loaded exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerflow import schemas as S
from ledgerflow.sources import landing

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def ingest_landing_stream(spark: SparkSession, landing_glob: str, entity: str,
                          table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Append rows of newly arrived landing CSV files to a bronze Parquet table.

    Progress lives in ``checkpoint``; the Parquet sink keeps its own commit log, so a batch
    read of ``table_path`` sees only committed micro-batches and a restart after a stop or
    a crash neither skips nor repeats a file. ``ingestion_timestamp`` is the micro-batch
    time, equal for all rows of a file.

    The files are found by listing their folders, and a few tasks look up those of a batch: a
    lookup task per file would send Spark's driver a result for each, again on every start.
    """
    reader = (spark.readStream.schema(S.LANDING_SCHEMAS[entity])
              .options(**landing.CSV_OPTIONS)
              .option("nullValue", landing.READ_NULL_MARKER).option("emptyValue", ""))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folders, names = landing_glob.rsplit("/", 1)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 64))
    try:
        rows = landing.with_lineage(reader.option("pathGlobFilter", names).csv(folders))
        query = (rows.writeStream.format("parquet")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(table_path))
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
