"""Referential integrity for streaming silver: entries wait until their account is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas as S
from ledgerflow.sources import versions
from ledgerflow.streaming.ledger import BRONZE_TRANSACTION_SCHEMA, FirstArrivalStream

BRONZE_ACCOUNT_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c == "ingestion_timestamp" else T.StringType()) for c in S.ACCOUNT_COLUMNS])
ACCOUNT_SCHEMA = "account_id string, delivered_at timestamp"
ARRIVED_SCHEMA = T.StructType([*BRONZE_TRANSACTION_SCHEMA.fields, T.StructField("delivered_at", T.TimestampType())])
HELD_SCHEMA = T.StructType([*BRONZE_TRANSACTION_SCHEMA.fields[:5], T.StructField("arrived_at", T.TimestampType())])
POSTED_SCHEMA = T.StructType([*HELD_SCHEMA.fields, T.StructField("posted_at", T.TimestampType())])


class EarlyEntryStream:
    """Post each ledger entry once its account is known; hold it, however long, until then.

    Both feeds run through one query, so a micro-batch carries entries, accounts or both and one
    checkpoint covers them. An account is known from its first delivery; either feed may run
    ahead of the other, as long as each arrives in order of its load time.

    Tables under ``root``, all append-only with one version per micro-batch: ``accounts`` (accounts
    first delivered), ``emitted`` (the first arrival of each entry, with its account's first delivery
    if that was known by then; without one it waits) and ``posted`` (entries posted after waiting).
    An account is first delivered only once, so joining the waiting entries with a batch's new
    accounts posts each of them exactly once, and no batch rewrites what waits. A replayed batch
    rewrites its own versions only.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.arrivals = FirstArrivalStream(self.root)

    def _so_far(self, spark: SparkSession, table: str, schema, before: int = 1 << 62) -> DataFrame:
        path = f"{self.root}/{table}"
        folders = [versions.data_path(path, c) for c in versions.commits(spark, path) if c["version"] < before]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def _add(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        versions.write_version(rows, f"{self.root}/{table}", "APPEND", version=batch_id)
        return versions.read_version(rows.sparkSession, f"{self.root}/{table}", batch_id)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = self._so_far(spark, "accounts", ACCOUNT_SCHEMA, batch_id)
        delivered = (batch.filter("NOT is_entry AND account_id IS NOT NULL").groupBy("account_id")
                     .agg(F.min("ingestion_timestamp").alias("delivered_at"))
                     .join(known, "account_id", "left_anti"))
        new = self._add(delivered, "accounts", batch_id)
        accounts = known.unionByName(new)
        self.arrivals.emit(batch.filter("is_entry"), batch_id, lambda entries: entries.join(accounts, "account_id", "left"))
        waited = self._arrived(spark, batch_id).filter("delivered_at IS NULL").drop("delivered_at").join(new, "account_id")
        self._add(_posted(waited), "posted", batch_id)

    def _arrived(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame:
        return self._so_far(spark, "emitted", ARRIVED_SCHEMA, before).withColumnRenamed("ingestion_timestamp", "arrived_at")

    def run(self, spark: SparkSession, ledger: str, accounts: str, checkpoint: str) -> None:
        """Process all bronze rows that have arrived in the folders of both feeds."""
        entries = spark.readStream.schema(BRONZE_TRANSACTION_SCHEMA).parquet(ledger).withColumn("is_entry", F.lit(True))
        owners = spark.readStream.schema(BRONZE_ACCOUNT_SCHEMA).parquet(accounts).select(
            "account_id", "ingestion_timestamp", F.lit(False).alias("is_entry"))
        (entries.unionByName(owners, allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(self.handle).trigger(availableNow=True).start().awaitTermination())

    def posted(self, spark: SparkSession) -> DataFrame:
        return _posted(self._arrived(spark).filter("delivered_at IS NOT NULL")).unionByName(
            self._so_far(spark, "posted", POSTED_SCHEMA))

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Entries whose account is still unknown, or that name none."""
        return self._arrived(spark).filter("delivered_at IS NULL").join(
            self._so_far(spark, "accounts", ACCOUNT_SCHEMA), "account_id", "left_anti").select(*HELD_SCHEMA.names)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Every entry once, with ``posted_at`` NULL while it waits."""
        return self.posted(spark).unionByName(self.waiting(spark), allowMissingColumns=True)


def _posted(entries: DataFrame) -> DataFrame:
    """Entries with their account's first delivery, as posted at the later of the two arrivals."""
    return entries.select(*HELD_SCHEMA.names, F.greatest("arrived_at", "delivered_at").alias("posted_at"))
