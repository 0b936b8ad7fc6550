"""Runnable jobs: each reads the raw tables from a folder and returns its result.

Every function here has the signature ``(spark, location) -> DataFrame``, where
``location`` is a folder holding one ``<table>.parquet`` per raw table. Jobs
with side effects (tables written, views registered) perform them and return a
DataFrame describing or re-reading what they produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.catalog import publish_table, refresh_table
from salesmart.operators.dedup import parts_for
from salesmart.plans import (
    approx,
    baskets,
    buying,
    cube,
    customers,
    duplicates,
    kpis,
    learned,
    model,
    profile,
    publish,
    quality,
    rfm,
    sales,
    warehouse,
)
from salesmart.sources import ingest
from salesmart.sources.tables import load_sources
from salesmart.storage import fresh_folder
from salesmart.streaming.feeds import FeedLog
from salesmart.streaming.lines import LineDedup
from salesmart.streaming.sales import UPSERT_COLUMNS, SalesFeeds


# The day after the last quarter of the order history; recency counts to it.
AS_OF = dt.date(2025, 7, 1)


def _src(spark: SparkSession, location: str):
    return load_sources(spark, location)


def _orders(spark: SparkSession, location: str) -> DataFrame:
    return model.current_headers(_src(spark, location))


# ------------------------------------------------------------------ star schema

def dim_customer(spark, location):
    return model.dim_customer(_src(spark, location))


def dim_product(spark, location):
    return model.dim_product(_src(spark, location))


def dim_territory(spark, location):
    return model.dim_territory(_src(spark, location))


def fact_sales(spark, location):
    return model.fact_sales(_src(spark, location))


def sales_star(spark, location):
    return model.sales_star(_src(spark, location))


def dim_customer_segment(spark, location):
    return rfm.dim_customer_segment(_src(spark, location), AS_OF)


# ------------------------------------------------------------------ sales analyses

def top_customers(spark, location):
    return sales.top_customers(_src(spark, location), n=10)


def subcategory_share(spark, location):
    return sales.subcategory_share(_src(spark, location))


def monthly_trend(spark, location):
    return sales.monthly_trend(_orders(spark, location))


def best_day_per_month(spark, location):
    return sales.best_day_per_month(_orders(spark, location))


def weekday_profile(spark, location):
    return sales.weekday_profile(_orders(spark, location))


def territory_yoy_growth(spark, location):
    return sales.territory_yoy_growth(_src(spark, location))


def category_monthly_trend(spark, location):
    return sales.category_monthly_trend(_src(spark, location))


def top_products_per_category(spark, location):
    return sales.top_products_per_category(_src(spark, location), n=3)


def top_customers_per_territory(spark, location):
    return sales.top_customers_per_territory(_src(spark, location), n=5)


def customer_type_yearly_trend(spark, location):
    return sales.customer_type_yearly_trend(_src(spark, location))


def product_sales_summary(spark, location):
    return sales.product_sales_summary(_src(spark, location))


def star_rollup(spark, location):
    return sales.star_rollup(_src(spark, location))


def discount_effect(spark, location):
    return buying.discount_effect(_src(spark, location))


def gross_margin(spark, location):
    return buying.gross_margin(_src(spark, location))


def purchase_cycle(spark, location):
    return buying.purchase_cycle(_src(spark, location))


def category_cross_sell(spark, location):
    return buying.category_cross_sell(_src(spark, location))


def ship_time_profile(spark, location):
    return buying.ship_time_profile(_src(spark, location))


def revenue_as_known(spark, location):
    return buying.revenue_as_known(_src(spark, location), dt.date(2022, 2, 1), AS_OF)


def order_total_allocation(spark, location):
    return buying.order_total_allocation(_src(spark, location))


def products_bought_together(spark, location):
    return baskets.products_bought_together(_src(spark, location))


# ------------------------------------------------------------------ customers and RFM

def lapsed_customers(spark, location):
    return customers.lapsed_customers(_src(spark, location))


def customer_type_profile(spark, location):
    return customers.customer_type_profile(_src(spark, location))


def customer_profile(spark, location):
    return customers.customer_profile(_src(spark, location), AS_OF)


def new_vs_returning_by_month(spark, location):
    return customers.new_vs_returning_by_month(_orders(spark, location))


def monthly_cohort_retention(spark, location):
    return customers.monthly_cohort_retention(_orders(spark, location))


def customer_revenue_deciles(spark, location):
    return customers.customer_revenue_deciles(_orders(spark, location))


def time_to_lapse(spark, location):
    return customers.time_to_lapse(_src(spark, location), AS_OF)


def duplicate_customers(spark, location):
    return duplicates.duplicate_customers(_src(spark, location))


def rfm_metrics(spark, location):
    return rfm.rfm_metrics(_orders(spark, location), AS_OF)


def rfm_scores(spark, location):
    return rfm.rfm_scores(_orders(spark, location), AS_OF)


def rfm_segments(spark, location):
    return rfm.rfm_segments(_orders(spark, location), AS_OF)


def segment_mix_by_type(spark, location):
    return rfm.segment_mix_by_type(rfm.typed_segments(_src(spark, location), AS_OF))


def segment_by_territory(spark, location):
    return rfm.segment_by_territory(_src(spark, location), AS_OF)


def quarterly_segment_snapshots(spark, location):
    return rfm.quarterly_segment_snapshots(_orders(spark, location), dt.date(2022, 4, 1), AS_OF)


def segment_migration(spark, location):
    return rfm.segment_migration(_orders(spark, location), dt.date(2024, 7, 1), AS_OF)


def segment_transition_revenue(spark, location):
    return rfm.segment_transition_revenue(_orders(spark, location), dt.date(2024, 7, 1), AS_OF)


# ------------------------------------------------------------------ dashboard cards

def total_sales(spark, location):
    return kpis.total_sales(sales.line_revenue(_src(spark, location)))


def total_orders(spark, location):
    return kpis.total_orders(sales.line_revenue(_src(spark, location)))


def total_quantity(spark, location):
    return kpis.total_quantity(sales.line_revenue(_src(spark, location)))


def avg_order_value(spark, location):
    return kpis.avg_order_value(sales.line_revenue(_src(spark, location)))


def yoy_growth(spark, location):
    return kpis.yoy_growth(model.fact_sales(_src(spark, location)))


def quarterly_seasonality(spark, location):
    return kpis.quarterly_seasonality(model.fact_sales(_src(spark, location)))


def quarter_change(spark, location):
    return kpis.quarter_change(model.fact_sales(_src(spark, location)), from_q=3, to_q=4)


def category_share(spark, location):
    return kpis.category_share(_src(spark, location))


def top_products(spark, location):
    return kpis.top_products(_src(spark, location), n=5)


def territory_share(spark, location):
    return kpis.territory_share(_src(spark, location))


def total_customers(spark, location):
    return kpis.total_customers(_src(spark, location))


def avg_customer_spend(spark, location):
    return kpis.avg_customer_spend(_orders(spark, location))


def avg_orders_per_customer(spark, location):
    return kpis.avg_orders_per_customer(_orders(spark, location))


def avg_recency(spark, location):
    return kpis.avg_recency(_orders(spark, location), AS_OF)


def repeat_purchase_rate(spark, location):
    return kpis.repeat_purchase_rate(_orders(spark, location))


def customer_type_share(spark, location):
    return kpis.customer_type_share(rfm.typed_segments(_src(spark, location), AS_OF))


def segment_revenue(spark, location):
    return kpis.segment_revenue(rfm.typed_segments(_src(spark, location), AS_OF))


def reengagement_share(spark, location):
    return kpis.reengagement_share(rfm.typed_segments(_src(spark, location), AS_OF), ("At Risk", "Promising"))


def period_segment_revenue(spark, location):
    src = _src(spark, location)
    return kpis.period_segment_revenue(model.current_headers(src), rfm.typed_segments(src, AS_OF),
                                       dt.date(2024, 1, 1), dt.date(2025, 1, 1))


# ------------------------------------------------------------------ data quality

def profile_sources(spark, location):
    return profile.profile_sources(_src(spark, location))


def orphan_customers(spark, location):
    return quality.orphan_customers(_src(spark, location))


def customers_without_orders(spark, location):
    return quality.customers_without_orders(_src(spark, location), before=None)


def dual_identity_customers(spark, location):
    return quality.dual_identity_customers(_src(spark, location))


def grain_check(spark, location):
    return quality.grain_check(_src(spark, location))


def relationship_check(spark, location):
    return quality.relationship_check(_src(spark, location))


def period_completeness(spark, location):
    return quality.period_completeness(_orders(spark, location))


def kpi_reconciliation(spark, location):
    return quality.kpi_reconciliation(_src(spark, location), AS_OF)


def order_total_reconciliation(spark, location):
    return quality.order_total_reconciliation(_src(spark, location))


def order_restatement(spark, location):
    return quality.order_restatement(_src(spark, location))


def late_arrival_profile(spark, location):
    return quality.late_arrival_profile(_src(spark, location))


# ------------------------------------------------------------------ approximate measures

def approx_distinct_customers_by_month(spark, location):
    return approx.approx_distinct_customers_by_month(_src(spark, location).order_headers)


def approx_monetary_quantiles(spark, location):
    return approx.approx_monetary_quantiles(_orders(spark, location))


def approx_order_value_quantiles(spark, location):
    return approx.approx_order_value_quantiles(_orders(spark, location))


def approx_top_products(spark, location):
    return approx.approx_top_products(_src(spark, location), share=0.01)


def approx_rfm_segments(spark, location):
    return approx.approx_rfm_segments(_orders(spark, location), AS_OF)


# ------------------------------------------------------------------ jobs that write tables
# Tables are readable by name in the session's catalog; their files go to a fresh
# folder under its checkpoint directory.

def rejected_order_lines(spark, location):
    rejected = quality.rejected_order_lines(_src(spark, location))
    return publish_table(rejected, "quality.rejected_order_lines", fresh_folder(spark, "quality"))


def clean_order_lines(spark, location):
    lines = _src(spark, location).order_lines
    return publish_table(model.clean_lines(lines, parts=parts_for(lines)), "quality.clean_order_lines", fresh_folder(spark, "quality"))


def current_order_headers(spark, location):
    log = FeedLog(fresh_folder(spark, "current_order_headers"), "order_headers", model.HEADER_COLUMNS)
    log.append(_src(spark, location).order_headers, 0)
    headers = log.rows(spark)
    return model.current_orders(headers, parts_for(headers))


def order_history(spark, location):
    history = buying.order_history(_src(spark, location))
    return publish_table(history, "quality.order_history", fresh_folder(spark, "quality"))


def executive_dashboard(spark, location):
    cards = kpis.executive_cards(_src(spark, location))
    return publish_table(cards, "dashboards.executive", fresh_folder(spark, "dashboards"))


def customer_dashboard(spark, location):
    src = _src(spark, location)
    cards = kpis.customer_cards(src, rfm.typed_segments(src, AS_OF), AS_OF)
    return publish_table(cards, "dashboards.customer", fresh_folder(spark, "dashboards"))


def publish_views(spark, location):
    return publish.publish_views(spark, _src(spark, location), AS_OF)


def publish_star_schema(spark, location):
    return publish.publish_star_schema(_src(spark, location), fresh_folder(spark, "marts"), "marts", AS_OF)


def incremental_mart_refresh(spark, location):
    root = fresh_folder(spark, "marts")
    database = f"marts_{root.rpartition('/')[2]}"  # a first publication needs a database without tables
    return publish.incremental_refresh(_src(spark, location), dt.date(2025, 4, 1), root, database, AS_OF)


def sales_cube(spark, location):
    cells = publish_table(cube.sales_cells(_src(spark, location)), "marts.sales_cells", fresh_folder(spark, "marts"))
    return cube.all_subtotals(cells)


def refresh_reports(spark, location):
    return publish.refresh_reports(_src(spark, location), fresh_folder(spark, "reports"), "reports", AS_OF)


def ingest_sources(spark, location):
    return ingest.ingest_sources(spark, location, fresh_folder(spark, "ingest"))


def build_warehouse(spark, location):
    return warehouse.build_warehouse(_src(spark, location), fresh_folder(spark, "warehouse"))


# ------------------------------------------------------------------ streaming jobs
# Each run drains the feeds it reads into logs under a fresh folder of the
# checkpoint directory; a deployment passes a fixed root to resume after a stop.

def _feeds(spark, location, *tables):
    feeds = SalesFeeds(fresh_folder(spark, "feeds"))
    feeds.run(spark, location, tables)
    return feeds


def streaming_order_upsert(spark, location):
    return _feeds(spark, location, "order_headers").current_orders(spark).select(*UPSERT_COLUMNS)


def streaming_daily_revenue(spark, location):
    return _feeds(spark, location, "order_headers").daily_revenue(spark)


def streaming_customer_rfm(spark, location):
    return rfm.rfm_metrics(_feeds(spark, location, "order_headers").current_orders(spark), AS_OF)


def streaming_order_line_dedup(spark, location):
    dedup = LineDedup(fresh_folder(spark, "line_stream"))
    dedup.run(spark, location)
    return dedup.lines(spark)


def streaming_rejected_lines(spark, location):
    rejected = _feeds(spark, location, "order_headers", "order_lines").rejected_lines(_src(spark, location).products)
    return publish_table(rejected, "feeds.rejected_lines", fresh_folder(spark, "feeds"))


def streaming_late_shipments(spark, location):
    late = _feeds(spark, location, "order_headers", "shipments").late_shipments(spark, AS_OF)
    return publish_table(late, "feeds.late_shipments", fresh_folder(spark, "feeds"))


def incremental_fact_refresh(spark, location):
    fact = _feeds(spark, location, "order_headers", "order_lines").fact(spark)
    refresh_table(fact, "feeds.fact_sales", fresh_folder(spark, "feeds"), F.year("order_date"))
    return spark.table("feeds.fact_sales")


# ------------------------------------------------------------------ learned views

def rfm_clusters(spark, location):
    return learned.rfm_clusters(_orders(spark, location), as_of=AS_OF)


def lapse_risk_model(spark, location):
    src = _src(spark, location)
    return learned.lapse_risk_model(model.current_headers(src), src.customer_accounts)


def revenue_forecast(spark, location):
    return learned.revenue_forecast(learned.monthly_net_sales(model.fact_sales(_src(spark, location))))


def product_recommendations(spark, location):
    return baskets.product_recommendations(_src(spark, location), dt.date(2025, 1, 1), n=5)


def customer_value_forecast(spark, location):
    return learned.customer_value_forecast(_orders(spark, location), dt.date(2025, 1, 1))
