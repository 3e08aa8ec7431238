"""Learned reports with Spark ML: client segments, revenue forecast, product types.

Features are built with DataFrame aggregations and the estimators are Spark
ML's distributed implementations, so training data never leaves the cluster.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart.operators.sizing import broadcast_if_small
from lexicart.plans.sales_jobs import (
    MAIN_TYPES,
    products,
    transactions,
    typed,
    with_amount,
)
from lexicart.session import RunTables


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no row (reads at most one)."""
    return df.limit(1).count() == 0


def client_features(tx: DataFrame, dim: DataFrame) -> DataFrame:
    """Per client: revenue per main product type, other revenue, orders and lines."""
    lines = with_amount(typed(tx))
    joined = lines.join(
        broadcast_if_small(dim.select("product_id", "product_type")),
        lines["prod_id"] == F.col("product_id"),
        "left",
    )
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    per_type = [
        F.sum(F.when(F.col("product_type") == t, amount).otherwise(0.0)).alias(f"rev_{t.lower()}")
        for t in MAIN_TYPES
    ]
    other = F.sum(
        F.when(F.col("product_type").isin(*MAIN_TYPES), 0.0).otherwise(amount)
    ).alias("rev_other")
    return joined.groupBy("client_id").agg(
        *per_type,
        other,
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(amount).alias("revenue"),
    )


def client_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of clients by spending mix across product types and order frequency.

    Revenue per type enters as a share of the client's revenue (the mix),
    alongside log total revenue and log order count, all standardised.  Each
    input is first held within the range of the middle 98% of clients, so that
    no segment is spent on a single extreme client.
    """
    dim = products(spark, data_dir).groupBy("product_id").agg(F.min("product_type").alias("product_type"))
    feats = client_features(transactions(spark, data_dir), dim)
    total = F.when(F.col("revenue") > 0, F.col("revenue"))
    share_cols = [f"rev_{t.lower()}" for t in MAIN_TYPES] + ["rev_other"]
    prepared = feats.select(
        "client_id",
        "n_orders",
        "revenue",
        *[F.coalesce(F.col(c) / total, F.lit(0.0)).alias(f"share_{c[4:]}") for c in share_cols],
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("n_orders")).alias("log_orders"),
    )
    # Saved once: fitting reads the clients many times, the sales only here.
    prepared = RunTables(spark, "client-segments").save(prepared)
    inputs = [f"share_{c[4:]}" for c in share_cols] + ["log_revenue", "log_orders"]
    out_cols = ["client_id", "segment", "n_orders", "revenue", *[f"share_{t.lower()}" for t in MAIN_TYPES]]
    if is_empty(prepared):
        return prepared.withColumn("segment", F.lit(None).cast("int")).select(*out_cols)
    ranges = prepared.agg(*[F.percentile_approx(c, [0.01, 0.99]).alias(c) for c in inputs]).first()
    held = {f"in_{c}": F.greatest(F.least(c, F.lit(ranges[c][1])), F.lit(ranges[c][0])) for c in inputs}
    prepared = prepared.withColumns(held)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(held), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    ).fit(prepared)
    scored = model.transform(prepared)
    return scored.select(
        "client_id",
        F.col("segment").cast("int").alias("segment"),
        "n_orders",
        "revenue",
        *[F.col(f"share_{t.lower()}") for t in MAIN_TYPES],
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` after the last sale day.

    A linear model on trend (days since 1970), weekday and month, fitted to
    the daily history of lines dated no later than their arrival.  Future
    days are generated from the history's last day with ``sequence``.
    """
    # A sale cannot be loaded before it happened: lines dated after their
    # arrival are typing errors and would move the forecast into their future.
    lines = with_amount(typed(transactions(spark, data_dir))).where(
        F.col("date").isNotNull()
        & (F.unix_date("date").cast("bigint") * 86400 <= F.unix_seconds("ingested_at"))
    )
    days = lines.groupBy(F.col("date").alias("day")).agg(F.sum("amount").cast("double").alias("ventes"))
    return forecast_days(days, horizon_days)


def forecast_days(days: DataFrame, horizon_days: int) -> DataFrame:
    """(day, ventes_forecast) for the ``horizon_days`` after the last day of ``days`` (day, ventes).

    A lasso whose penalty is the largest correlation expected of features
    that are mere noise: trend, weekday and month count where the history
    shows them, and without any the forecast is the mean.
    """
    history = days.where(F.col("ventes").isNotNull())
    last = days.agg(F.max("day").alias("last"))
    future = last.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("day"),
    )

    def features(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.unix_date("day").cast("double")).withColumn(
            "dow", F.dayofweek("day").cast("double")
        ).withColumn("moy", F.month("day").cast("double"))

    size = history.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("ventes").alias("sd")).first()
    if size["n"] == 0:
        return future.select("day", F.lit(None).cast("double").alias("ventes_forecast"))
    penalty = size["sd"] * math.sqrt(2 * math.log(1 + 7 + 12) / size["n"])
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["t", "dow_v", "moy_v"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="ventes", regParam=penalty, elasticNetParam=1.0),
        ]
    )
    model = pipeline.fit(features(history))
    predicted = model.transform(features(future))
    return predicted.select("day", F.col("prediction").alias("ventes_forecast"))


def product_type_model(labelled: DataFrame):
    """Fit a name -> product type classifier (word TF-IDF, softmax)."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="product_type", outputCol="label"),
            RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    ).fit(labelled)


def product_type_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each named product's category from its name.

    Trains on labelled rows (name present, type one of the main six) whose
    product_id is not a multiple of 5; the rest are held out for checking.
    """
    dim = products(spark, data_dir)
    labelled = dim.where(F.col("product_name").isNotNull() & F.col("product_type").isin(*MAIN_TYPES))
    training = labelled.where(F.col("product_id") % 5 != 0)
    named = dim.where(F.col("product_name").isNotNull())
    if is_empty(training):
        return named.select("product_id", "product_name", F.lit(None).cast("string").alias("predicted_type"))
    model = product_type_model(training)
    labels = model.stages[0].labelsArray[0]
    # Without the label indexer, which knows only the types it was fitted on.
    scored = PipelineModel(model.stages[1:]).transform(named)
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return to_type.transform(scored).select("product_id", "product_name", "predicted_type")
