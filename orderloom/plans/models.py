"""Models over the sales history, trained with Spark ML on features built by Spark.

Features are aggregated per customer, order or day with DataFrame operations; the
estimators (k-means, least squares, logistic regression) are Spark ML's distributed
ones, so training data never has to fit on one machine.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions.dates import date_from_parts, timestamp_to_date
from orderloom.operators.cleaning import distinct_rows
from orderloom.plans.dashboards import daily_weather_sales, distinct_orders
from orderloom.session import checkpoint_dir
from orderloom.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 7
# Held-out share of orders for the shipment classifier, drawn by a hash of the id.
TEST_SHARE = 0.2


def _hash_share(col: str, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(col)), F.lit(1000)).cast("double") / 1000.0


# ---------------------------------------------------------------------------
# Customer segments
# ---------------------------------------------------------------------------

def customer_rfm(orders: DataFrame) -> DataFrame:
    """Recency (days from the customer's last order to the last order of all),
    frequency (distinct orders) and spend (sum of TotalDue) per customer. Orders without a
    date count for frequency and spend; a customer of nothing else has a null recency."""
    per_order = orders.groupBy("CustomerID", "SalesOrderID").agg(
        F.max("OrderDate").alias("last"), F.sum("TotalDue").alias("due")
    )
    per_customer = per_order.groupBy("CustomerID").agg(
        F.max("last").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("due"), F.lit(0)).cast("double").alias("monetary"),
    )
    latest = orders.select(F.max("OrderDate"))
    return per_customer.select(
        "CustomerID",
        F.datediff(F.to_date(latest.scalar()), F.to_date("last_order")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_segments(orders: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """k-means segments of customers on standardised recency, log frequency and log
    spend. Segments are numbered 0..k-1 by increasing mean spend. A customer without any
    dated order is taken to be as far back as the longest absent one."""
    checkpoint_dir(orders.sparkSession)
    rfm = customer_rfm(orders).checkpoint()
    longest = rfm.agg(F.max("recency_days")).first()[0] or 0
    feats = rfm.select(
        "*",
        F.coalesce("recency_days", F.lit(longest)).cast("double").alias("f_recency"),
        F.log1p("frequency").alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("f_monetary"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    model = pipeline.fit(feats)
    clustered = model.transform(feats)
    order = clustered.groupBy("cluster").agg(F.avg("monetary").alias("m"))
    by_spend = Window.orderBy(F.col("m").asc(), F.col("cluster").asc())
    ranks = order.select("cluster", (F.rank().over(by_spend) - 1).cast("int").alias("segment"))
    out = clustered.join(ranks, "cluster")
    return out.select("CustomerID", "recency_days", "frequency", "monetary", "segment")


# ---------------------------------------------------------------------------
# Daily revenue against weather
# ---------------------------------------------------------------------------

def revenue_weather_fit(days: DataFrame) -> DataFrame:
    """Ordinary least squares of daily revenue on mean temperature and humidity.

    Returns terms intercept, mean_dry_bulb, mean_humidity, r_squared and days. Fewer than
    three days leave all but the last null, and r_squared is null where revenue never varies.
    """
    train = days.where(
        F.col("revenue").isNotNull() & F.col("mean_dry_bulb").isNotNull() & F.col("mean_humidity").isNotNull()
    ).select(F.col("revenue").cast("double").alias("y"), "mean_dry_bulb", "mean_humidity").persist()  # one row a day
    n = train.count()
    spark = days.sparkSession
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
    if n < 3:
        train.unpersist()
        unknown = [(term, None) for term in ("intercept", "mean_dry_bulb", "mean_humidity", "r_squared")]
        return spark.createDataFrame([*unknown, ("days", float(n))], schema)
    assembled = VectorAssembler(inputCols=["mean_dry_bulb", "mean_humidity"], outputCol="x").transform(train)
    lr = LinearRegression(featuresCol="x", labelCol="y", solver="normal", regParam=0.0,
                          standardization=False, fitIntercept=True)
    model = lr.fit(assembled)
    b1, b2 = model.coefficients.toArray().tolist()
    r2 = float(model.summary.r2)
    train.unpersist()
    rows = [
        ("intercept", float(model.intercept)),
        ("mean_dry_bulb", float(b1)),
        ("mean_humidity", float(b2)),
        ("r_squared", r2 if math.isfinite(r2) else None),
        ("days", float(n)),
    ]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Late shipment classifier
# ---------------------------------------------------------------------------

def shipment_features(orders: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per shipped order with its attributes and ``late`` (shipped after due)."""
    shipped = orders.where(
        (F.col("Status") == 5) & F.col("OrderDate").isNotNull() & F.col("ShipDate").isNotNull()
    )
    per_order = shipped.groupBy("SalesOrderID").agg(
        F.max(F.col("ShipDate") > F.col("DueDate")).cast("double").alias("late"),
        F.max(F.col("OnlineOrderFlag").cast("double")).alias("online"),
        F.max(F.coalesce(F.col("TotalDue"), F.lit(0)).cast("double")).alias("due"),
        F.max(F.coalesce(F.col("TerritoryID"), F.lit(0))).cast("int").alias("territory"),
        F.max("OrderDate").alias("order_date"),
        F.max("CustomerID").alias("CustomerID"),
    )
    per_lines = distinct_rows(lines).groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        F.coalesce(F.sum("OrderQty"), F.lit(0)).cast("double").alias("units"),
    )
    store = accounts.select("CustomerID", F.col("StoreID").isNotNull().cast("double").alias("store"))
    feats = per_order.join(per_lines, "SalesOrderID", "left").join(store, "CustomerID", "left")
    return feats.select(
        "SalesOrderID", "late", "online", F.log1p(F.greatest(F.col("due"), F.lit(0.0))).alias("log_due"),
        "territory", F.coalesce("n_lines", F.lit(0.0)).alias("n_lines"), F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("store", F.lit(0.0)).alias("store"),
        F.month("order_date").cast("int").alias("month"), F.dayofweek("order_date").cast("int").alias("weekday"),
    )


def late_shipment_classifier(feats: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit a logistic regression on 80% of the orders (chosen by a hash of the id) and
    return the held-out orders with label, predicted probability and prediction. The features
    are worked out once, before the fit reads them again and again."""
    checkpoint_dir(feats.sparkSession)
    split = feats.checkpoint().withColumn("__u", _hash_share("SalesOrderID", seed))
    train, test = split.where(F.col("__u") >= TEST_SHARE), split.where(F.col("__u") < TEST_SHARE)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["territory", "month", "weekday"], outputCols=["t_vec", "m_vec", "w_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["online", "log_due", "n_lines", "units", "store", "t_vec", "m_vec", "w_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="late").evaluate(scored)
    log.info("late shipment model: held-out AUC %.3f", auc)
    return scored.select(
        "SalesOrderID", (F.col("late") > 0.5).alias("late"),
        vector_to_array("probability")[1].alias("probability"), (F.col("prediction") > 0.5).alias("predicted_late"),
    )


# ---------------------------------------------------------------------------
# Revenue forecast
# ---------------------------------------------------------------------------

def revenue_forecast(days: DataFrame, weather: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast revenue for the ``horizon`` days after the last order day.

    A least-squares model on trend, weekday and the day's mean temperature is fitted
    to the daily history; future days take the mean temperature that the same calendar
    day had in earlier years.
    """
    dated = weather.withColumn("__day", timestamp_to_date(date_from_parts("Year", "Month", "Day")))
    climate = dated.where(F.col("__day").isNotNull()).groupBy(
        F.month("__day").alias("m"), F.dayofmonth("__day").alias("d")
    ).agg(F.avg("DryBulbCelsius").alias("normal_temp"))
    history = days.where(F.col("revenue").isNotNull()).select("day", F.col("revenue").cast("double").alias("y"),
                                                               "mean_dry_bulb").persist()  # one row a day
    first, last = history.agg(F.min("day"), F.max("day")).first()

    def with_features(df: DataFrame) -> DataFrame:
        joined = df.join(climate, (F.month("day") == F.col("m")) & (F.dayofmonth("day") == F.col("d")), "left")
        return joined.select(
            "*",
            F.datediff("day", F.lit(first)).cast("double").alias("t"),
            F.dayofweek("day").cast("int").alias("weekday"),
            F.coalesce("mean_dry_bulb", "normal_temp", F.lit(0.0)).alias("temp"),
        )

    train = with_features(history)
    future = days.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"),
        F.lit(None).cast("double").alias("mean_dry_bulb"),
    )
    stages = [
        OneHotEncoder(inputCols=["weekday"], outputCols=["w_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["t", "temp", "w_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    history.unpersist()
    scored = model.transform(with_features(future))
    return scored.select("day", F.col("prediction").alias("forecast_revenue"), F.col("temp").alias("expected_temp"))


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments(distinct_orders(spark, folder))


def run_daily_revenue_weather_model(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_weather_fit(daily_weather_sales(distinct_orders(spark, folder), read_table(spark, folder, "weather_daily")))


def run_late_shipment_model(spark: SparkSession, folder: str) -> DataFrame:
    feats = shipment_features(
        distinct_orders(spark, folder), read_table(spark, folder, "order_detail"),
        read_table(spark, folder, "customer_account"),
    )
    return late_shipment_classifier(feats)


def run_daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    weather = read_table(spark, folder, "weather_daily")
    days = daily_weather_sales(distinct_orders(spark, folder), weather)
    return revenue_forecast(days, weather)
