"""Learned views: planted clusters are recovered, lapse risk beats chance on a held-out year,
and the forecast continues an exact growth-and-season series exactly."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salesmart.plans import learned, model
from salesmart.sources.tables import load_sources


def test_planted_rfm_groups_become_clusters(spark):
    # Made-up orders: three customer groups with far-apart recency, frequency and spend.
    rows = []
    groups = {"best": range(1, 31), "mid": range(101, 131), "gone": range(201, 231)}
    for cid in groups["best"]:
        rows += [(cid * 1000 + i, cid, dt.datetime(2025, 6, 1 + i % 25), 5000.0 + cid) for i in range(40)]
    for cid in groups["mid"]:
        rows += [(cid * 1000 + i, cid, dt.datetime(2024, 6, 1 + i), 400.0 + cid) for i in range(6)]
    for cid in groups["gone"]:
        rows += [(cid * 1000, cid, dt.datetime(2022, 1, 3), 20.0 + cid % 7)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date timestamp_ntz, total_due double")
    orders = orders.withColumn("total_due", F.col("total_due").cast("decimal(19,4)"))
    out = {r.customer_id: r.cluster for r in learned.rfm_clusters(orders, k=3).collect()}
    assert len(out) == 90
    labels = {name: {out[c] for c in ids} for name, ids in groups.items()}
    assert all(len(v) == 1 for v in labels.values()), labels
    assert labels["best"] == {1} and labels["gone"] == {3}


def test_lapse_model_ranks_held_out_year(spark, sf001):
    src = load_sources(spark, sf001)
    orders = model.current_headers(src).select("customer_id", "order_date", "total_due")
    fitted = learned.fit_lapse_model(learned.lapse_features(orders, src.customer_accounts, 2022))
    held_out = learned.score_lapse(fitted, learned.lapse_features(orders, src.customer_accounts, 2023))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.6, auc


def test_lapse_scores_every_active_customer(spark, sf001):
    src = load_sources(spark, sf001)
    orders = model.current_headers(src)
    out = learned.lapse_risk_model(orders, src.customer_accounts)
    active = (orders.where(F.year("order_date") == 2024).select("customer_id").distinct())
    assert out.count() == active.count() == out.select("customer_id").distinct().count()
    assert out.where((F.col("lapse_probability") < 0) | (F.col("lapse_probability") > 1)).count() == 0


def test_forecast_continues_exact_series(spark):
    growth, season = 0.02, {1: 1.0, 2: 1.3, 3: 0.8, 4: 1.6}

    def revenue(t):
        month = t % 12 + 1
        return 1000.0 * (1 + growth) ** t * season[(month - 1) // 3 + 1]

    start = 2022 * 12
    rows = [(t // 12, t % 12 + 1, revenue(t - start), True) for t in range(start, start + 34)]
    rows += [(2024, 11, -5.0, True), (2024, 12, 1.0, False)]  # shown, but not learned from
    monthly = spark.createDataFrame(rows, "sales_year int, sales_month int, revenue double, is_complete boolean")
    out = learned.revenue_forecast(monthly, horizon=6).collect()
    assert len(out) == 42
    future = [r for r in out if r.is_forecast]
    assert [(r.sales_year, r.sales_month) for r in future] == [(2025, m) for m in range(1, 7)]
    for r in future:
        t = r.sales_year * 12 + r.sales_month - 1 - start
        assert abs(r.forecast_revenue - revenue(t)) <= 0.005 + 1e-6 * revenue(t), (r, revenue(t))
    assert math.isclose(out[0].monthly_growth_pct, 2.0, rel_tol=1e-4)


def test_partial_last_month_is_marked(spark):
    fact = spark.createDataFrame(
        [(dt.datetime(2025, 5, 31), 10.0), (dt.datetime(2025, 6, 29), 5.0), (None, 1.0)],
        "order_date timestamp_ntz, net_revenue double")
    got = [(r.sales_month, r.revenue, r.is_complete) for r in learned.monthly_net_sales(fact).collect()]
    assert sorted(got) == [(5, 10.0, True), (6, 5.0, False)]
