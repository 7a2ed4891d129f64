"""Machine-learning jobs on Spark ML: dormancy scoring and customer segmentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import direction
from ledgerflow.functions.time import instant, utc_day
from ledgerflow.session import fresh_work_dir


def dormancy_features(clean_accounts: DataFrame, clean_tx: DataFrame,
                      feature_end: dt.datetime, label_start: dt.datetime) -> DataFrame:
    """Per account, activity features from transactions dated before ``feature_end`` only, and
    the ``label``: 1 if none is dated at or after ``label_start``.

    Both come from one pass over the transactions.
    """
    end = instant(feature_end)
    days_before = F.datediff(utc_day(end), utc_day(F.col("transaction_date")))
    past = F.col("transaction_date") < end
    d = direction(F.col("transaction_type"))
    per = (clean_tx.filter(F.col("account_id").isNotNull()).groupBy("account_id")
           .agg(F.count(F.when(past, 1)).alias("n_all"),
                F.count(F.when(past & (days_before <= 30), 1)).alias("n_30"),
                F.count(F.when(past & (days_before <= 90), 1)).alias("n_90"),
                F.count(F.when(past & (days_before <= 180), 1)).alias("n_180"),
                F.min(F.when(past, days_before)).alias("recency"),
                F.max(F.when(past, days_before)).alias("tenure"),
                F.sum(F.when(past & (d == "credit"), F.col("amount")).otherwise(0.0)).alias("credits"),
                F.sum(F.when(past & (d == "debit"), F.col("amount")).otherwise(0.0)).alias("debits"),
                F.count(F.when(F.col("transaction_date") >= instant(label_start), 1)).alias("n_later")))
    acc = clean_accounts.filter(F.col("account_id").isNotNull()).select(
        "account_id", "account_type", "current_balance")
    j = acc.join(per, "account_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")
    return j.select(
        "account_id",
        F.log1p(z("n_all")).alias("f_n_all"), F.log1p(z("n_30")).alias("f_n_30"),
        F.log1p(z("n_90")).alias("f_n_90"), F.log1p(z("n_180")).alias("f_n_180"),
        F.log1p(F.coalesce(F.col("recency"), F.lit(9999)).cast("double")).alias("f_recency"),
        F.log1p(z("tenure")).alias("f_tenure"),
        F.col("recency").isNull().cast("double").alias("f_never"),
        F.log1p(z("credits")).alias("f_credits"), F.log1p(z("debits")).alias("f_debits"),
        F.log1p(F.greatest(F.col("current_balance"), F.lit(0.0))).alias("f_balance"),
        F.coalesce((F.col("account_type") == "Savings").cast("double"), F.lit(0.0))
        .alias("f_savings"),
        F.coalesce((F.col("account_type") == "Checking").cast("double"), F.lit(0.0))
        .alias("f_checking"),
        (z("n_later") == 0).cast("double").alias("label"),
    )


SEGMENT_FEATURES = ["f_balance", "f_accounts", "f_tx", "f_credits", "f_debits"]

FEATURES = ["f_n_all", "f_n_30", "f_n_90", "f_n_180", "f_recency", "f_tenure", "f_never",
            "f_credits", "f_debits", "f_balance", "f_savings", "f_checking"]


def dormancy_model(clean_accounts: DataFrame, clean_tx: DataFrame, feature_end: dt.datetime,
                   label_start: dt.datetime, holdout: float = 0.2,
                   seed: int = 42) -> tuple[DataFrame, float | None, int]:
    """Train a logistic regression on a seeded 80% of accounts and score every account.

    The label is "no transaction dated at or after ``label_start``". Returns the scores,
    the ROC area on the held-out accounts (None when they hold a single class) and the
    hold-out size. Features and labels are stored once, since fitting reads them many times.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from ledgerflow.operators.approx import sampled

    spark = clean_tx.sparkSession
    path = fresh_work_dir(spark, "dormancy_features")
    dormancy_features(clean_accounts, clean_tx, feature_end, label_start).write.parquet(path)
    data = spark.read.parquet(path)
    is_held = sampled("account_id", holdout, seed)
    train = data.filter(~is_held)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    scaler, lr = model.stages[1], model.stages[2]
    # Score with the fitted weights as a plain column expression: the model is a dozen
    # numbers, so scoring stays in generated code with no vector conversion per row.
    margin = F.lit(float(lr.intercept))
    for name, w, sd in zip(FEATURES, lr.coefficients.toArray(), scaler.std.toArray()):
        if sd > 0:
            margin = margin + F.lit(float(w / sd)) * F.col(name)
    scored = data.select("account_id", (1 / (1 + F.exp(-margin))).alias("dormancy_score"), "label")
    held_scored = scored.filter(is_held)
    n_held = held_scored.count()
    classes = held_scored.select("label").distinct().count()
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="dormancy_score", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held_scored)
    return scored.select("account_id", "dormancy_score"), auc, n_held


def customer_features(c360: DataFrame, activity: DataFrame) -> DataFrame:
    j = c360.select("customer_id", "total_balance", "number_of_accounts").join(
        activity.select("customer_id", "transaction_count", "credit_total", "debit_total"),
        "customer_id", "left")
    return j.select(
        "customer_id", "total_balance", "number_of_accounts",
        F.coalesce(F.col("transaction_count"), F.lit(0)).alias("transaction_count"),
        (F.coalesce(F.col("credit_total"), F.lit(0.0))
         - F.coalesce(F.col("debit_total"), F.lit(0.0))).alias("net_flow"),
        F.log1p(F.greatest(F.col("total_balance"), F.lit(0.0))).alias("f_balance"),
        F.col("number_of_accounts").cast("double").alias("f_accounts"),
        F.log1p(F.coalesce(F.col("transaction_count"), F.lit(0)).cast("double")).alias("f_tx"),
        F.log1p(F.coalesce(F.col("credit_total"), F.lit(0.0))).alias("f_credits"),
        F.log1p(F.coalesce(F.col("debit_total"), F.lit(0.0))).alias("f_debits"),
    )


def segment_customers(features: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means (Spark ML, k-means|| initialisation) on standardised balance and activity."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cols = SEGMENT_FEATURES
    keyed = features.filter(F.col("customer_id").isNotNull())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipe.fit(keyed)
    scaler, km = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    # Nearest centre by squared distance in the standardised space, as column expressions.
    dists = []
    for centre in km.clusterCenters():
        d = F.lit(0.0)
        for name, mu, sd, c in zip(cols, mean, std, centre):
            z = (F.col(name) - F.lit(float(mu))) / F.lit(float(sd)) if sd > 0 else F.lit(0.0)
            d = d + (z - F.lit(float(c))) * (z - F.lit(float(c)))
        dists.append(d)
    nearest = F.array_position(F.array(*dists), F.array_min(F.array(*dists))) - 1
    return keyed.select(
        "customer_id", nearest.cast("int").alias("segment"), "total_balance",
        "number_of_accounts", "transaction_count", "net_flow")


def segment_silhouette(features: DataFrame, segments: DataFrame) -> float:
    """Silhouette (squared Euclidean, standardised features) of an assignment of segments."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = features.join(segments.select("customer_id", "segment"), "customer_id")
    raw = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw").transform(data)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(raw).transform(raw)
    return ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(scaled)
