"""Sketches, sampling, household linking, synthetic data and ML scoring jobs."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import activity, approx, households, models, synthetic
from ledgerflow.plans import gold
from ledgerflow.session import fresh_work_dir
from ledgerflow.sources import fs, landing, tables

log = logging.getLogger(__name__)

# Dormancy model: features end at the start of the second half of 2025; an account is
# dormant when it has no transaction in the last 90 days of 2025.
FEATURE_END = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
DORMANCY_START = dt.datetime(2025, 10, 3, tzinfo=dt.timezone.utc)


def approx_distinct_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct active accounts per UTC day (within 5%)."""
    return approx.approx_distinct_per_day(gold.clean_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per direction (rank error 1%)."""
    return approx.amount_quantiles(gold.clean_transactions(spark, data_dir))


def approx_customer_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of customer total balance (rank error 1%)."""
    return approx.balance_percentiles(gold.customer_360(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts carrying at least 1% of ledger rows, from a Misra-Gries sketch."""
    return approx.heavy_accounts(gold.clean_transactions(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of clean transactions, stable across partitionings."""
    return approx.audit_sample(gold.clean_transactions(spark, data_dir), fraction=0.01, seed=42)


def customer_household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households: customers connected through shared emails or addresses."""
    return households.connected_components(gold.clean_customers(spark, data_dir))


def _write_landing_csv(df: DataFrame, path: str, schema) -> DataFrame:
    df.write.options(**landing.CSV_OPTIONS).option("emptyValue", '""').csv(path)
    return landing.read_landing(df.sparkSession, path, schema)


GENERATED_ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("account_type", T.StringType()), T.StructField("current_balance", T.DoubleType()),
    T.StructField("opened_at", T.DateType())])
GENERATED_TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_date", T.TimestampType())])


GENERATED_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("created_at", T.DateType())])


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic, privacy-safe customer for every customer id in the customer feed, as
    landing CSV: keys kept, names, emails, addresses and dates generated from a seed."""
    ids = (tables.bank_customers(spark, data_dir).select("customer_id")
           .filter(F.col("customer_id").isNotNull()).distinct())
    out = synthetic.generate_customers(ids, seed=42, anchor=dt.date(2025, 12, 31))
    path = f"{fresh_work_dir(spark, 'generate_customers')}/landing/customers"
    return _write_landing_csv(out, path, GENERATED_CUSTOMER_SCHEMA)


def generate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic accounts for every customer id in the customer feed, as landing CSV."""
    ids = (tables.bank_customers(spark, data_dir).select("customer_id")
           .filter(F.col("customer_id").isNotNull()).distinct())
    out = synthetic.generate_accounts(ids, seed=42, anchor=dt.date(2025, 12, 31))
    path = f"{fresh_work_dir(spark, 'generate_accounts')}/landing/accounts"
    return _write_landing_csv(out, path, GENERATED_ACCOUNT_SCHEMA)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty synthetic transactions for every account id in the account feed, as landing CSV."""
    ids = (tables.bank_accounts(spark, data_dir).select("account_id")
           .filter(F.col("account_id").isNotNull()).distinct())
    out = synthetic.generate_transactions(ids, per_account=20, seed=42)
    path = f"{fresh_work_dir(spark, 'generate_transactions')}/landing/transactions"
    return _write_landing_csv(out, path, GENERATED_TRANSACTION_SCHEMA)


def dormancy_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean account's chance of going dormant; the hold-out ROC area is written
    next to the scores and logged."""
    scores, auc, n_held = models.dormancy_model(
        gold.clean_accounts(spark, data_dir), gold.clean_transactions(spark, data_dir),
        FEATURE_END, DORMANCY_START, holdout=0.2, seed=42)
    root = fresh_work_dir(spark, "dormancy_prediction")
    scores.write.parquet(f"{root}/scores")
    fs.write_text(spark, f"{root}/holdout_metrics.json",
                  json.dumps({"holdout_accounts": n_held, "roc_auc": auc}))
    log.info("dormancy model: hold-out accounts=%s ROC AUC=%s", n_held, auc)
    return spark.read.parquet(f"{root}/scores")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of customers by balance and transaction behaviour."""
    c360 = gold.customer_360(spark, data_dir)
    act = activity.customer_activity_360(c360, gold.clean_accounts(spark, data_dir),
                                         gold.clean_transactions(spark, data_dir))
    # Features feed the fit, the assignment and the quality check: computed once.
    features = models.customer_features(c360, act).persist(StorageLevel.MEMORY_AND_DISK)
    root = fresh_work_dir(spark, "customer_segments")
    models.segment_customers(features, k=4, seed=42).write.parquet(f"{root}/segments")
    segments = spark.read.parquet(f"{root}/segments")
    silhouette = models.segment_silhouette(features, segments)
    features.unpersist()
    fs.write_text(spark, f"{root}/quality.json", json.dumps({"silhouette": silhouette, "k": 4}))
    log.info("customer segments: k=4 silhouette=%.3f", silhouette)
    return segments


