"""Learned views of customers and sales: RFM clusters, lapse risk, customer value and a revenue forecast.

All of them fit Spark ML estimators whose training passes are distributed
aggregations (k-means|| with per-iteration partial sums, logistic regression
and least squares by tree-aggregated gradients or normal equations), so no
training set is gathered on the driver; only the fitted parameters are.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import rounded
from salesmart.plans.rfm import rfm_metrics
from salesmart.storage import checkpoint_root

# ------------------------------------------------------------------ RFM clusters

RFM_FEATURES = ["log_recency", "log_frequency", "log_monetary"]


def rfm_features(metrics: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and spend (all three are heavily right-skewed)."""
    return (metrics
            .withColumn("log_recency", F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")))
            .withColumn("log_frequency", F.log1p(F.col("frequency").cast("double")))
            .withColumn("log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double"))))


def rfm_clusters(orders: DataFrame, k: int = 5, as_of=None, seed: int = 7) -> DataFrame:
    """Each purchasing customer's k-means cluster on standardized log RFM features.

    Clusters are numbered 1..k by the value of their centre, best first: the
    centre's standardized frequency plus spend minus recency. Each row carries
    its cluster's size and mean recency, frequency and spend for profiling.
    """
    checkpoint_root(orders.sparkSession)
    feats = rfm_features(rfm_metrics(orders, as_of)).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=RFM_FEATURES, outputCol="_raw").transform(feats)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster", maxIter=50).fit(scaled)
    # k centres of three values each: a fixed-size result, turned into a rank table.
    value = [(i, float(-c[0] + c[1] + c[2])) for i, c in enumerate(model.clusterCenters())]
    order = {i: rank for rank, (i, _) in enumerate(sorted(value, key=lambda t: -t[1]), start=1)}
    rank = F.create_map(*[x for i, r in order.items() for x in (F.lit(i), F.lit(r))])
    assigned = model.transform(scaled).withColumn("cluster", rank[F.col("_cluster")].cast("int"))
    # One row per cluster (k rows), so joining it back broadcasts a bounded table.
    profile = assigned.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"),
        F.round(F.avg("recency_days"), 2).alias("cluster_avg_recency"),
        F.round(F.avg("frequency"), 2).alias("cluster_avg_frequency"),
        rounded(F.avg("monetary")).alias("cluster_avg_monetary"))
    return (assigned.join(F.broadcast(profile), "cluster")
            .select("customer_id", "recency_days", "frequency", rounded("monetary").alias("monetary"), "cluster",
                    "cluster_size", "cluster_avg_recency", "cluster_avg_frequency", "cluster_avg_monetary")
            .orderBy("cluster", "customer_id"))


# ------------------------------------------------------------------ lapse risk

LAPSE_FEATURES = ["recency_days", "frequency", "log_monetary", "tenure_days", "orders_in_year", "is_store"]


def _ts(day: dt.date):
    return F.lit(day.isoformat()).cast("timestamp_ntz")  # order dates have no time zone


def lapse_features(orders: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Features, as known at the end of ``year``, of customers with an order in ``year``.

    ``label`` is 1 when the customer has no order in the following year, 0 when
    it has one (only meaningful when that year is in the data).
    """
    end, next_end = dt.date(year + 1, 1, 1), dt.date(year + 2, 1, 1)
    start = dt.date(year, 1, 1)
    known = orders.where(F.col("order_date") < _ts(end))
    per = known.groupBy("customer_id").agg(
        F.datediff(F.lit(end), F.to_date(F.max("order_date"))).alias("recency_days"),
        F.count("*").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.sum("total_due"), F.lit(0)).cast("double")).alias("log_monetary"),
        F.datediff(F.lit(end), F.to_date(F.min("order_date"))).alias("tenure_days"),
        F.count_if(F.col("order_date") >= _ts(start)).cast("double").alias("orders_in_year"))
    active = per.where(F.col("orders_in_year") > 0)
    later = (orders.where((F.col("order_date") >= _ts(end)) & (F.col("order_date") < _ts(next_end)))
             .select("customer_id").distinct().withColumn("_back", F.lit(1)))
    stores = accounts.select("customer_id", F.col("store_id").isNotNull().cast("double").alias("is_store"))
    return (active.join(later, "customer_id", "left").join(stores, "customer_id", "left")
            .select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LAPSE_FEATURES],
                    F.when(F.col("_back").isNull(), 1.0).otherwise(0.0).alias("label")))


def fit_lapse_model(train: DataFrame):
    assembler = VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="_raw")
    assembled = assembler.transform(train)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01)
    return assembler, scaler, lr.fit(scaler.transform(assembled))


def score_lapse(fitted, rows: DataFrame) -> DataFrame:
    assembler, scaler, model = fitted
    out = model.transform(scaler.transform(assembler.transform(rows)))
    return out.withColumn("lapse_probability", vector_to_array("probability")[1])


def lapse_risk_model(orders: DataFrame, accounts: DataFrame, train_year: int = 2023,
                     score_year: int = 2024) -> DataFrame:
    """Lapse risk of customers active in ``score_year``.

    The model learns from customers active in ``train_year`` whether they were
    absent the year after; it then scores customers active in ``score_year`` on
    the same features. ``risk_band`` cuts the probability at 0.33 and 0.66.
    """
    checkpoint_root(orders.sparkSession)
    orders = orders.select("customer_id", "order_date", "total_due").checkpoint(eager=True)
    fitted = fit_lapse_model(lapse_features(orders, accounts, train_year))
    scored = score_lapse(fitted, lapse_features(orders, accounts, score_year))
    band = (F.when(F.col("lapse_probability") >= 0.66, "High")
            .when(F.col("lapse_probability") >= 0.33, "Medium").otherwise("Low"))
    return (scored.select("customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("long"),
                          F.col("orders_in_year").cast("long"), F.col("is_store").cast("boolean"),
                          F.round("lapse_probability", 4).alias("lapse_probability"), band.alias("risk_band"))
            .orderBy(F.desc("lapse_probability"), "customer_id"))


# ------------------------------------------------------------------ customer value

VALUE_FEATURES = ["spend", "half_year", "same_season", "year", "orders", "days_since"]


def value_features(orders: DataFrame, day: dt.date) -> DataFrame:
    """What is known of each customer before ``day``, and its ``spend_next`` in the half-year from then on."""
    start = lambda months: _ts(dt.date(day.year + (day.month - 1 - months) // 12, (day.month - 1 - months) % 12 + 1, day.day))
    date, due = F.col("order_date"), F.col("total_due").cast("double")
    within = lambda since, until: F.sum(F.when((date >= since) & (date < until), due).otherwise(0.0))
    return orders.groupBy("customer_id").agg(
        within(_ts(dt.date(1900, 1, 1)), _ts(day)).alias("spend"), within(start(6), _ts(day)).alias("half_year"),
        within(start(12), start(6)).alias("same_season"), within(start(12), _ts(day)).alias("year"),
        F.count_if(date < _ts(day)).cast("double").alias("orders"),
        F.datediff(F.lit(day), F.to_date(F.max(F.when(date < _ts(day), date)))).cast("double").alias("days_since"),
        within(_ts(day), start(-6)).alias("spend_next")).where(F.col("orders") > 0)


def customer_value_forecast(orders: DataFrame, before: dt.date) -> DataFrame:
    """What each customer will spend in the half-year from ``before`` on, learned from the orders before it.

    A linear model learns from the same half-year one year earlier how spending
    follows from the history known then.
    """
    checkpoint_root(orders.sparkSession)
    known = (orders.where(F.col("order_date") < _ts(before)).select("customer_id", "order_date", "total_due")
             .checkpoint(eager=True))
    vectors = VectorAssembler(inputCols=VALUE_FEATURES, outputCol="_features")
    now = vectors.transform(value_features(known, before))
    past = vectors.transform(value_features(known, before.replace(year=before.year - 1)))
    if past.isEmpty():
        expected = F.col("half_year")
    else:
        now = LinearRegression(featuresCol="_features", labelCol="spend_next", predictionCol="_expected",
                               regParam=0.01).fit(past).transform(now)
        expected = F.col("_expected")
    return now.select("customer_id", F.greatest(expected, F.lit(0.0)).alias("expected_revenue"))


# ------------------------------------------------------------------ revenue forecast

def monthly_net_sales(fact: DataFrame) -> DataFrame:
    """Net sales per calendar month, and whether the month is complete.

    The latest month counts as incomplete when its last order day is not the
    month's last day, since a partly loaded month would read as a drop.
    """
    m = (fact.where(F.col("order_date").isNotNull())
         .groupBy(cal.sales_year().alias("sales_year"), cal.sales_month().alias("sales_month"))
         .agg(F.sum("net_revenue").alias("revenue"), F.max(F.to_date("order_date")).alias("_last_day")))
    latest = Window.orderBy(F.desc("sales_year"), F.desc("sales_month"))
    whole = (F.row_number().over(latest) > 1) | (F.col("_last_day") == F.last_day("_last_day"))
    return m.select("sales_year", "sales_month", "revenue", whole.alias("is_complete"))


def _month_index(year, month):
    return (year * 12 + month - 1).cast("double")


def _season_columns(month):
    quarter = F.ceil(month / 3)
    return [F.when(quarter == q, 1.0).otherwise(0.0).alias(f"q{q}") for q in (2, 3, 4)]


def revenue_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Fitted and forecast monthly revenue from exponential growth and quarterly seasonality.

    ``monthly`` holds sales_year, sales_month, revenue and is_complete. Every month
    is in the output; the fit leaves out incomplete months and those without
    positive revenue. The model is least
    squares on log revenue: a linear trend in the month index (constant monthly
    growth) plus one offset per quarter of the year. History rows carry the
    actual and fitted values; the ``horizon`` months after the last one carry the
    forecast. ``monthly_growth_pct`` is the fitted trend, the same on every row.
    """
    fits = F.col("is_complete") & (F.col("revenue") > 0)
    hist = (monthly
            .select("sales_year", "sales_month", "revenue", "is_complete",
                    _month_index(F.col("sales_year"), F.col("sales_month")).alias("t"),
                    *_season_columns(F.col("sales_month")),
                    F.when(fits, F.log(F.col("revenue").cast("double"))).alias("label")))
    # One row per month: materialized once, since the fit and the output both read it.
    checkpoint_root(monthly.sparkSession)
    hist = hist.checkpoint(eager=True)
    cols = ["t", "q2", "q3", "q4"]
    assembler = VectorAssembler(inputCols=cols, outputCol="_features")
    model = LinearRegression(featuresCol="_features", labelCol="label", solver="normal", regParam=0.0,
                             standardization=False).fit(
                                 assembler.transform(hist.where("label IS NOT NULL")))
    growth = (math.exp(model.coefficients[0]) - 1.0) * 100.0
    last = hist.agg(F.max("t").alias("_t"))
    future_t = (last.select(F.explode(F.sequence(F.col("_t").cast("int") + 1,
                                                 F.col("_t").cast("int") + horizon)).alias("_i"))
                .select(F.col("_i").cast("double").alias("t")))
    future = future_t.select(F.floor(F.col("t") / 12).cast("int").alias("sales_year"),
                             (F.col("t") % 12 + 1).cast("int").alias("sales_month"),
                             F.lit(None).cast("double").alias("revenue"), F.lit(None).cast("boolean").alias("is_complete"),
                             F.lit(True).alias("is_forecast"), "t")
    future = future.select("*", *_season_columns(F.col("sales_month")))
    rows = hist.drop("label").withColumn("is_forecast", F.lit(False)).unionByName(future)
    pred = model.transform(assembler.transform(rows))
    return (pred.select(F.col("sales_year").cast("int"), F.col("sales_month").cast("int"),
                        F.round(F.col("revenue").cast("double"), 2).alias("actual_revenue"),
                        F.round(F.exp("prediction"), 2).alias("forecast_revenue"),
                        "is_forecast", F.lit(round(growth, 4)).alias("monthly_growth_pct"), "is_complete")
            .orderBy("sales_year", "sales_month"))
