"""Data-quality checks on the raw feeds: scorecards, profiles, duplicates and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.money import is_positive_amount, parse_money_text
from ledgerflow.functions.text import has_at_sign, normalise_email
from ledgerflow.functions.time import utc_day, utc_timestamp_text


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` matches no parent row; a NULL key is always an orphan.

    A left anti join on the parent's key column only; adaptive execution broadcasts the key
    set when its measured size is small and otherwise splits skewed child partitions.
    """
    keys = parent.select(key).filter(F.col(key).isNotNull())
    return child.join(keys, on=key, how="left_anti").select(*child.columns)


def duplicate_keys(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """Keys held by two or more rows, with row count and distinct row versions.

    Rows are first grouped on every compared column (NULL equal to NULL), then per key;
    both steps aggregate map-side, so a heavily repeated key costs little shuffle.
    """
    compared = [c for c in columns if c not in S.LINEAGE_COLUMNS]
    versions = df.groupBy(*compared).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(key)
            .agg(F.sum("n").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "row_count", "distinct_rows"))


def duplicate_key_report(customers: DataFrame, accounts: DataFrame,
                         transactions: DataFrame) -> DataFrame:
    return (duplicate_keys(customers, "customers", "customer_id", S.CUSTOMER_COLUMNS)
            .unionByName(duplicate_keys(accounts, "accounts", "account_id", S.ACCOUNT_COLUMNS))
            .unionByName(duplicate_keys(transactions, "transactions", "transaction_id",
                                        S.TRANSACTION_COLUMNS)))


def _scorecard(table: str, df: DataFrame, checks: dict, keyed: dict[str, DataFrame]) -> DataFrame:
    """One row per check; ``keyed`` holds the one-row counts of checks that compare keys."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [expr.cast("long").alias(name) for name, expr in checks.items()]
    wide = df.agg(*aggs)
    for name, count in keyed.items():
        wide = wide.crossJoin(count.toDF(name))
    checks = [*checks, *keyed]
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return wide.selectExpr(f"'{table}' AS table_name",
                           f"stack({len(checks)}, {stack}) AS (check_name, failing)",
                           "total_rows")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _repeats(df: DataFrame, key: str) -> DataFrame:
    """Rows with a key, less the distinct keys."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long"))


def _unmatched(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is NULL or in no parent row, counted key by key."""
    keys = child.select(key, F.lit(1).alias("rows")).unionByName(
        parent.filter(F.col(key).isNotNull()).select(key, F.lit(0).alias("rows")))
    per_key = keys.groupBy(key).agg(F.sum("rows").alias("rows"), F.min("rows").alias("least"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("least") == 1, F.col("rows"))), F.lit(0)).cast("long"))


def data_quality_summary(customers: DataFrame, accounts: DataFrame,
                         transactions: DataFrame) -> DataFrame:
    """Failing rows per table and check; checks are independent of one another.

    Checks that compare keys read the key column alone, so a task holds keys and one count each,
    not every check's count for every key.
    """
    def key_checks(key):
        return {"null_key": _count_if(F.col(key).isNull())}

    c_checks = key_checks("customer_id")
    c_checks["invalid_email"] = _count_if(~has_at_sign(normalise_email(F.col("email"))))

    bal = parse_money_text(F.col("current_balance"))
    a_checks = key_checks("account_id")
    a_checks["unreadable_balance"] = _count_if(F.col("current_balance").isNotNull() & bal.isNull())
    a_checks["negative_balance"] = _count_if(bal < 0)
    a_checks["unknown_type"] = _count_if(
        ~F.coalesce(F.col("account_type").isin("Savings", "Checking", "Investment"), F.lit(False)))

    t_checks = key_checks("transaction_id")
    t_checks["bad_amount"] = _count_if(~is_positive_amount(F.col("amount")))
    t_checks["unknown_type"] = _count_if(
        ~F.coalesce(F.col("transaction_type").isin("Debit", "Credit"), F.lit(False)))
    t_checks["null_date"] = _count_if(F.col("transaction_date").isNull())

    cols = ["table_name", "check_name", "failing", "total_rows"]
    keyed = {"accounts": {"repeated_key": _repeats(accounts, "account_id"),
                          "orphan_owner": _unmatched(accounts, customers, "customer_id")},
             "transactions": {"repeated_key": _repeats(transactions, "transaction_id"),
                              "unknown_account": _unmatched(transactions, accounts, "account_id")}}
    return (_scorecard("customers", customers, c_checks, {"repeated_key": _repeats(customers, "customer_id")}).select(*cols)
            .unionByName(_scorecard("accounts", accounts, a_checks, keyed["accounts"]).select(*cols))
            .unionByName(_scorecard("transactions", transactions, t_checks, keyed["transactions"]).select(*cols)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, and min/max as text.

    One aggregate pass computes every column's figures; the wide row is then unpivoted.
    Timestamps compare in time and render in UTC; strings compare by code point.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    types = dict(df.dtypes)
    for i, c in enumerate(df.columns):
        aggs += [
            _count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.countDistinct(c).alias(f"d{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)

    def text(c, i, side):
        col = F.col(f"{side}{i}")
        return utc_timestamp_text(col) if types[c] == "timestamp" else col.cast("string")

    rows = [F.struct(F.lit(c).alias("column_name"), F.col("row_count").alias("row_count"),
                     F.col(f"n{i}").alias("null_count"), F.col(f"d{i}").alias("distinct_count"),
                     text(c, i, "lo").alias("min_value"), text(c, i, "hi").alias("max_value"))
            for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*rows)))


def file_ingest_audit(raw_tx: DataFrame) -> DataFrame:
    """Per landing file: rows, ids, NULL ids, repeated rows, load time and date range."""
    grouped = raw_tx.groupBy(*S.TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (grouped.groupBy("source_file")
            .agg(F.sum("n").cast("long").alias("row_count"),
                 F.countDistinct("transaction_id").alias("distinct_ids"),
                 F.sum(F.when(F.col("transaction_id").isNull(), F.col("n")).otherwise(0))
                 .cast("long").alias("null_ids"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("ingestion_timestamp").alias("first_ingested"),
                 F.min("transaction_date").alias("min_transaction_date"),
                 F.max("transaction_date").alias("max_transaction_date"))
            .select("source_file", "row_count", "distinct_ids", "null_ids",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                    "first_ingested", "min_transaction_date", "max_transaction_date"))


def late_arrival_report(raw_tx: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows, rows more than one day late, worst lateness, undated rows."""
    lateness = F.datediff(utc_day(F.col("ingestion_timestamp")), utc_day(F.col("transaction_date")))
    return (raw_tx.groupBy(utc_day(F.col("ingestion_timestamp")).alias("ingest_day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 _count_if(lateness > 1).alias("late_rows"),
                 F.max(lateness).cast("int").alias("max_lateness_days"),
                 _count_if(F.col("transaction_date").isNull()).alias("undated_rows")))


def change_batch_issues(changes: DataFrame) -> DataFrame:
    """Flag change rows with a NULL key, a key superseded within its batch, or a bad email."""
    from pyspark.sql import Window
    # NULL keys need no rank; the change id spreads them over all tasks.
    spread = F.when(F.col("customer_id").isNull(), F.col("change_id"))
    w = Window.partitionBy("batch_no", "customer_id", spread).orderBy(
        F.col("changed_at").desc_nulls_last(), F.col("change_id").desc_nulls_last())
    rank = F.row_number().over(w)
    email_ok = has_at_sign(normalise_email(F.col("email")))
    issue = (F.when(F.col("customer_id").isNull(), F.lit("null_key"))
              .when(rank > 1, F.lit("superseded"))
              .when(~email_ok, F.lit("invalid_email")))
    return changes.select("change_id", "batch_no", "customer_id", issue.alias("issue"))


def feed_freshness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed: rows, first and last load time, UTC load days, and the rows and landing
    files of the latest load day, to spot feeds that stopped or shrank.

    Rows are first counted per (load day, file) with a partial aggregate, so the per-feed
    figures come from a table of days x files, never from the raw rows twice.
    """
    out = None
    for name, df in feeds.items():
        day = utc_day(F.col("ingestion_timestamp"))
        per_file = (df.groupBy(day.alias("day"), "source_file")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.min("ingestion_timestamp").alias("lo"),
                         F.max("ingestion_timestamp").alias("hi")))
        per_day = (per_file.groupBy("day")
                   .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"),
                        F.min("lo").alias("lo"), F.max("hi").alias("hi")))
        one = per_day.agg(
            F.sum("n").cast("long").alias("row_count"),
            F.min("lo").alias("first_ingestion"), F.max("hi").alias("last_ingestion"),
            F.count("day").alias("load_days"),
            F.max_by("n", "day").cast("long").alias("rows_last_day"),
            F.max_by("files", "day").cast("long").alias("files_last_day"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out
