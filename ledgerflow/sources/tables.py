"""Raw tables stored as one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_customers")


def bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts")


def bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions")


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_changes")


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_versions")


def customer_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_writes")
