"""Dashboard measures: executive cards, customer cards and their breakdowns.

Each card is an aggregate ``Column``, so a group of cards runs as one ``agg``
over its input. Executive measures read line-grain net revenue; customer
measures read per-customer order totals (total_due).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import change_percent, percent, ratio, rounded
from salesmart.operators.topn import top_n
from salesmart.plans.model import (
    CLEAN_LINES_SQL,
    CURRENT_HEADERS_SQL,
    FACT_SALES_SQL,
    STAR_CTES,
    current_headers,
    dim_product,
    dim_territory,
    fact_sales,
    sql_ratio,
    sql_round,
    sql_with,
)
from salesmart.plans.rfm import RFM_METRICS_SQL, SEGMENT_CTES, rfm_metrics
from salesmart.plans.sales import line_revenue, prior_year
from salesmart.sources.tables import Sources

# ---------------------------------------------------------------- executive cards


def executive_measures() -> dict[str, Column]:
    """Cards over line revenue: one row per distinct line, headerless lines included."""
    net = F.sum("net_revenue")
    orders = F.count_distinct("order_id")
    return {
        "total_sales": rounded(net),
        "total_orders": orders,
        "total_quantity": F.sum("order_qty").cast("long"),
        "avg_order_value": rounded(ratio(net, orders.cast("decimal(20,0)"))),
    }


def _card(lines: DataFrame, name: str) -> DataFrame:
    return lines.agg(executive_measures()[name].alias(name))


def total_sales(lines: DataFrame) -> DataFrame:
    """Total net revenue over all order lines."""
    return _card(lines, "total_sales")


def total_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders that have lines."""
    return _card(lines, "total_orders")


def total_quantity(lines: DataFrame) -> DataFrame:
    """Units sold."""
    return _card(lines, "total_quantity")


def avg_order_value(lines: DataFrame) -> DataFrame:
    """Net revenue per distinct order."""
    return _card(lines, "avg_order_value")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def yoy_growth(fact: DataFrame) -> DataFrame:
    """Net sales per calendar year and percent change on the year before."""
    years = _dated(fact).groupBy(cal.sales_year().alias("sales_year")).agg(F.sum("net_revenue").alias("_sales"))
    both = prior_year(years, [], "_sales")
    return (both.select(F.col("sales_year").cast("int"), rounded("_sales").alias("sales"),
                        rounded("_prev").alias("prev_year_sales"),
                        rounded(change_percent("_sales", "_prev")).alias("yoy_pct"))
            .orderBy("sales_year"))


def quarterly_seasonality(fact: DataFrame) -> DataFrame:
    """Net sales per year and quarter, with share of and dense rank within the year."""
    q = (_dated(fact).groupBy(cal.sales_year().alias("sales_year"), cal.sales_quarter().alias("sales_quarter"))
         .agg(F.sum("net_revenue").alias("_sales")))
    year = Window.partitionBy("sales_year")
    rank = F.dense_rank().over(year.orderBy(F.desc("_sales")))
    return (q.select(F.col("sales_year").cast("int"), F.col("sales_quarter").cast("int"),
                     rounded("_sales").alias("sales"),
                     rounded(percent("_sales", F.sum("_sales").over(year))).alias("share_of_year"),
                     rank.cast("int").alias("rank_in_year"))
            .orderBy("sales_year", "sales_quarter"))


def quarter_change(fact: DataFrame, from_q: int = 3, to_q: int = 4) -> DataFrame:
    """Percent change from one quarter to another within each year, and its mean."""
    quarter = cal.sales_quarter()
    zero = F.lit(0).cast("decimal(38,8)")
    per_year = (_dated(fact).groupBy(cal.sales_year().alias("sales_year"))
                .agg(F.sum(F.when(quarter == from_q, F.col("net_revenue")).otherwise(zero)).alias("_from"),
                     F.sum(F.when(quarter == to_q, F.col("net_revenue")).otherwise(zero)).alias("_to"),
                     F.count_if(quarter == from_q).alias("_from_rows"),
                     F.count_if(quarter == to_q).alias("_to_rows"))
                .where((F.col("_from_rows") > 0) & (F.col("_to_rows") > 0)))
    # The mean is taken from unrounded percentages.
    change = (F.col("_to") - F.col("_from")).cast("double") * 100 / F.nullif(F.col("_from").cast("double"), F.lit(0))
    mean = F.avg(change).over(Window.partitionBy())
    return (per_year.select(F.col("sales_year").cast("int"), rounded("_from").alias("from_sales"),
                            rounded("_to").alias("to_sales"), rounded(change_percent("_to", "_from")).alias("pct_change"),
                            rounded(mean).alias("mean_pct_change"))
            .orderBy("sales_year"))


def _share(grouped: DataFrame, key: str) -> DataFrame:
    total = F.sum("_sales").over(Window.partitionBy())
    return (grouped.select(key, rounded("_sales").alias("sales"),
                           rounded(percent("_sales", total)).alias("pct_of_total"))
            .orderBy(F.desc("sales"), key))


def category_share(src: Sources) -> DataFrame:
    """Net sales and percent of total per category; uncategorized lines form a null row."""
    per_product = line_revenue(src).groupBy("product_id").agg(F.sum("net_revenue").alias("_sales"))
    cats = dim_product(src).select("product_id", "category_name")
    grouped = (per_product.join(cats, "product_id", "left")
               .groupBy("category_name").agg(F.sum("_sales").alias("_sales")))
    return _share(grouped, "category_name")


def top_products(src: Sources, n: int = 5) -> DataFrame:
    """The n products with the highest net sales (unrounded), ties by product id."""
    per_product = line_revenue(src).groupBy("product_id").agg(F.sum("net_revenue").alias("_sales"))
    best = top_n(per_product, [F.desc("_sales"), F.asc("product_id")], n)
    names = src.products.select("product_id", F.col("name").alias("product_name"))
    return (best.join(names, "product_id", "left")
            .select("product_id", "product_name", rounded("_sales").alias("sales"), "_sales")
            .orderBy(F.desc("_sales"), "product_id").drop("_sales"))


def territory_share(src: Sources) -> DataFrame:
    """Net sales and percent of total per order territory; unknown ones form a null row."""
    per_territory = fact_sales(src).groupBy("territory_id").agg(F.sum("net_revenue").alias("_sales"))
    names = dim_territory(src).select("territory_id", "territory_name")
    grouped = (per_territory.join(names, "territory_id", "left")
               .groupBy("territory_name").agg(F.sum("_sales").alias("_sales")))
    return _share(grouped, "territory_name")


def executive_cards(src: Sources) -> DataFrame:
    """All executive cards as (kpi_name, value) rows; growth is the latest year's."""
    cards = line_revenue(src).agg(*[c.cast("double").alias(k) for k, c in executive_measures().items()])
    rows = cards.unpivot([], list(executive_measures()), "kpi_name", "value")
    growth = (yoy_growth(fact_sales(src)).orderBy(F.desc("sales_year")).limit(1)
              .select(F.lit("yoy_growth").alias("kpi_name"), F.col("yoy_pct").cast("double").alias("value")))
    return rows.unionByName(growth)


# ---------------------------------------------------------------- customer cards


def customer_measures() -> dict[str, Column]:
    """Cards over per-customer metrics (frequency, monetary, recency_days)."""
    customers = F.count("*").cast("decimal(20,0)")
    return {
        "avg_customer_spend": rounded(ratio(F.sum("monetary"), customers)),
        "avg_orders_per_customer": rounded(ratio(F.sum("frequency").cast("decimal(38,0)"), customers)),
        "avg_recency": rounded(ratio(F.sum("recency_days").cast("decimal(38,0)"), customers)),
        "repeat_purchase_rate": rounded(percent(F.count_if(F.col("frequency") > 1), F.count("*"))),
    }


def purchasing_customers(src: Sources) -> DataFrame:
    """Distinct customer ids of current orders that have at least one line.

    The same customers as the non-null customer ids of the sales fact, found with a
    semi join on order ids instead of building the fact.
    """
    with_lines = src.order_lines.select("order_id")
    return (current_headers(src).select("order_id", "customer_id")
            .join(with_lines, "order_id", "left_semi").select("customer_id").distinct())


def total_customers(src: Sources) -> DataFrame:
    """Customers who have purchased, counted from the sales fact."""
    return purchasing_customers(src).agg(F.count("customer_id").alias("total_customers"))


def _metric_card(orders: DataFrame, name: str, as_of) -> DataFrame:
    return rfm_metrics(orders, as_of).agg(customer_measures()[name].alias(name))


def avg_customer_spend(orders: DataFrame, as_of=None) -> DataFrame:
    """Mean lifetime order value per purchasing customer."""
    return _metric_card(orders, "avg_customer_spend", as_of)


def avg_orders_per_customer(orders: DataFrame, as_of=None) -> DataFrame:
    """Plain mean number of orders per purchasing customer."""
    return _metric_card(orders, "avg_orders_per_customer", as_of)


def avg_recency(orders: DataFrame, as_of=None) -> DataFrame:
    """Mean days since the last order over purchasing customers."""
    return _metric_card(orders, "avg_recency", as_of)


def repeat_purchase_rate(orders: DataFrame, as_of=None) -> DataFrame:
    """Percent of purchasing customers with more than one order."""
    return _metric_card(orders, "repeat_purchase_rate", as_of)


def customer_type_share(seg: DataFrame) -> DataFrame:
    """Each type's customers and revenue, as counts and percents of all segmented customers."""
    g = seg.groupBy("customer_type").agg(F.count("*").alias("customers"), F.sum("monetary").alias("_rev"))
    everyone = Window.partitionBy()
    return (g.select("customer_type", "customers",
                     rounded(percent("customers", F.sum("customers").over(everyone))).alias("pct_of_customers"),
                     rounded("_rev").alias("revenue"),
                     rounded(percent("_rev", F.sum("_rev").over(everyone))).alias("pct_of_revenue"))
            .orderBy("customer_type"))


def segment_revenue(seg: DataFrame) -> DataFrame:
    """Customers and lifetime revenue per RFM segment."""
    return (seg.groupBy("rfm_segment")
            .agg(F.count("*").alias("customers"), rounded(F.sum("monetary")).alias("revenue"))
            .orderBy("rfm_segment"))


def reengagement_share(seg: DataFrame, segments=("At Risk", "Promising")) -> DataFrame:
    """Per type, the percent of customers in segments targeted for re-engagement."""
    hit = F.col("rfm_segment").isin(*segments)
    g = seg.groupBy("customer_type").agg(F.count("*").alias("customers"), F.count_if(hit).alias("in_segments"))
    return (g.select("customer_type", "customers", "in_segments",
                     rounded(percent("in_segments", "customers")).alias("pct_in_segments"))
            .orderBy("customer_type"))


def period_segment_revenue(orders: DataFrame, seg: DataFrame, start=dt.date(2024, 1, 1),
                           end=dt.date(2025, 1, 1)) -> DataFrame:
    """Order revenue in [start, end) per segment; segments scored on full history."""
    d = F.col("order_date")
    in_range = orders.where((d >= F.lit(start).cast("timestamp_ntz")) & (d < F.lit(end).cast("timestamp_ntz")))
    per = in_range.groupBy("customer_id").agg(F.count("*").alias("_orders"), F.sum("total_due").alias("_rev"))
    g = (per.join(seg.select("customer_id", "rfm_segment"), "customer_id", "inner")
         .groupBy("rfm_segment").agg(F.sum("_orders").alias("orders"), F.sum("_rev").alias("_rev")))
    return (g.select("rfm_segment", F.col("orders").cast("long"), rounded("_rev").alias("revenue"))
            .orderBy("rfm_segment"))


def customer_cards(src: Sources, seg: DataFrame, as_of=None) -> DataFrame:
    """All customer cards as (kpi_name, value) rows."""
    measures = customer_measures()
    metric_cards = rfm_metrics(current_headers(src), as_of).agg(
        *[c.cast("double").alias(k) for k, c in measures.items()])
    rows = metric_cards.unpivot([], list(measures), "kpi_name", "value")
    customers = total_customers(src).select(F.lit("total_customers").alias("kpi_name"),
                                            F.col("total_customers").cast("double").alias("value"))
    champion = seg.agg(F.coalesce(rounded(F.sum(F.when(F.col("rfm_segment") == "Champion", F.col("monetary")))),
                                  F.lit(0)).cast("double").alias("value")) \
        .select(F.lit("champion_revenue").alias("kpi_name"), "value")
    return customers.unionByName(rows).unionByName(champion)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written in plain form for tests.

FACT_CTES = (CURRENT_HEADERS_SQL, CLEAN_LINES_SQL, FACT_SALES_SQL)

TOTAL_SALES_SQL = sql_with(*FACT_CTES, select=f"SELECT {sql_round('sum(net_revenue)')} AS total_sales FROM fact_sales")
TOTAL_ORDERS_SQL = sql_with(*FACT_CTES, select="SELECT count(DISTINCT order_id) AS total_orders FROM fact_sales")
TOTAL_QUANTITY_SQL = sql_with(*FACT_CTES,
                              select="SELECT CAST(sum(order_qty) AS BIGINT) AS total_quantity FROM fact_sales")
AVG_ORDER_VALUE_SQL = sql_with(*FACT_CTES, select=f"""
SELECT {sql_ratio('sum(net_revenue)', 'count(DISTINCT order_id)', 2)} AS avg_order_value FROM fact_sales""")

YOY_GROWTH_SQL = sql_with(*FACT_CTES, """y AS (
    SELECT year(order_date) AS y, sum(net_revenue) AS s FROM fact_sales
    WHERE order_date IS NOT NULL GROUP BY 1)""", select=f"""
SELECT CAST(y.y AS INTEGER) AS sales_year, {sql_round('y.s')} AS sales, {sql_round('p.s')} AS prev_year_sales,
       {sql_ratio('y.s - p.s', 'p.s', 2, 100)} AS yoy_pct
FROM y LEFT JOIN y p ON p.y = y.y - 1 ORDER BY 1""")

QUARTERLY_SEASONALITY_SQL = sql_with(*FACT_CTES, """q AS (
    SELECT year(order_date) AS y, quarter(order_date) AS q, sum(net_revenue) AS s FROM fact_sales
    WHERE order_date IS NOT NULL GROUP BY 1, 2)""", select=f"""
SELECT CAST(y AS INTEGER) AS sales_year, CAST(q AS INTEGER) AS sales_quarter, {sql_round('s')} AS sales,
       {sql_ratio('s', 'sum(s) OVER (PARTITION BY y)', 2, 100)} AS share_of_year,
       CAST(dense_rank() OVER (PARTITION BY y ORDER BY s DESC) AS INTEGER) AS rank_in_year
FROM q ORDER BY 1, 2""")

QUARTER_CHANGE_SQL = sql_with(*FACT_CTES, """q AS (
    SELECT year(order_date) AS y, quarter(order_date) AS q, sum(net_revenue) AS s FROM fact_sales
    WHERE order_date IS NOT NULL GROUP BY 1, 2)""", """j AS (
    SELECT a.y, a.s AS f, b.s AS t FROM q a JOIN q b ON a.y = b.y AND a.q = 3 AND b.q = 4)""", select=f"""
SELECT CAST(y AS INTEGER) AS sales_year, {sql_round('f')} AS from_sales, {sql_round('t')} AS to_sales,
       {sql_ratio('t - f', 'f', 2, 100)} AS pct_change,
       CAST(round(avg(CAST(t - f AS DOUBLE) * 100 / CAST(NULLIF(f, 0) AS DOUBLE)) OVER (), 2) AS DECIMAL(38,2))
           AS mean_pct_change
FROM j ORDER BY 1""")

CATEGORY_SHARE_SQL = sql_with(*STAR_CTES, select=f"""
SELECT category_name, {sql_round('sum(net_revenue)')} AS sales,
       {sql_ratio('sum(net_revenue)', 'sum(sum(net_revenue)) OVER ()', 2, 100)} AS pct_of_total
FROM sales_star GROUP BY 1 ORDER BY 2 DESC""")

TOP_PRODUCTS_SQL = sql_with(*STAR_CTES, select=f"""
SELECT product_id, product_name, {sql_round('sum(net_revenue)')} AS sales
FROM sales_star GROUP BY 1, 2 ORDER BY sum(net_revenue) DESC, product_id LIMIT 5""")

TERRITORY_SHARE_SQL = sql_with(*STAR_CTES, select=f"""
SELECT territory_name, {sql_round('sum(net_revenue)')} AS sales,
       {sql_ratio('sum(net_revenue)', 'sum(sum(net_revenue)) OVER ()', 2, 100)} AS pct_of_total
FROM sales_star GROUP BY 1 ORDER BY 2 DESC""")

TOTAL_CUSTOMERS_SQL = sql_with(*FACT_CTES,
                               select="SELECT count(DISTINCT customer_id) AS total_customers FROM fact_sales")

AVG_CUSTOMER_SPEND_SQL = sql_with(CURRENT_HEADERS_SQL, RFM_METRICS_SQL, select=f"""
SELECT {sql_ratio('sum(monetary)', 'count(*)', 2)} AS avg_customer_spend FROM rfm_metrics""")
AVG_ORDERS_PER_CUSTOMER_SQL = sql_with(CURRENT_HEADERS_SQL, RFM_METRICS_SQL, select=f"""
SELECT {sql_ratio('sum(frequency)', 'count(*)', 2)} AS avg_orders_per_customer FROM rfm_metrics""")
AVG_RECENCY_SQL = sql_with(CURRENT_HEADERS_SQL, RFM_METRICS_SQL, select=f"""
SELECT {sql_ratio('sum(recency_days)', 'count(*)', 2)} AS avg_recency FROM rfm_metrics""")
REPEAT_PURCHASE_RATE_SQL = sql_with(CURRENT_HEADERS_SQL, RFM_METRICS_SQL, select=f"""
SELECT {sql_ratio('count(*) FILTER (WHERE frequency > 1)', 'count(*)', 2, 100)} AS repeat_purchase_rate
FROM rfm_metrics""")

CUSTOMER_TYPE_SHARE_SQL = sql_with(*SEGMENT_CTES, select=f"""
SELECT customer_type, count(*) AS customers,
       {sql_ratio('count(*)', 'sum(count(*)) OVER ()', 2, 100)} AS pct_of_customers,
       {sql_round('sum(monetary)')} AS revenue,
       {sql_ratio('sum(monetary)', 'sum(sum(monetary)) OVER ()', 2, 100)} AS pct_of_revenue
FROM dim_customer_segment GROUP BY 1 ORDER BY 1""")

SEGMENT_REVENUE_SQL = sql_with(*SEGMENT_CTES, select=f"""
SELECT rfm_segment, count(*) AS customers, {sql_round('sum(monetary)')} AS revenue
FROM dim_customer_segment GROUP BY 1 ORDER BY 1""")

REENGAGEMENT_SHARE_SQL = sql_with(*SEGMENT_CTES, select=f"""
SELECT customer_type, count(*) AS customers,
       count(*) FILTER (WHERE rfm_segment IN ('At Risk', 'Promising')) AS in_segments,
       {sql_ratio("count(*) FILTER (WHERE rfm_segment IN ('At Risk', 'Promising'))", 'count(*)', 2, 100)}
           AS pct_in_segments
FROM dim_customer_segment GROUP BY 1 ORDER BY 1""")

PERIOD_SEGMENT_REVENUE_SQL = sql_with(*SEGMENT_CTES, select=f"""
SELECT s.rfm_segment, count(*) AS orders, {sql_round('sum(h.total_due)')} AS revenue
FROM current_headers h JOIN dim_customer_segment s ON s.customer_id = h.customer_id
WHERE h.order_date >= TIMESTAMP '2024-01-01' AND h.order_date < TIMESTAMP '2025-01-01'
GROUP BY 1 ORDER BY 1""")

EXECUTIVE_DASHBOARD_SQL = sql_with(*FACT_CTES, """y AS (
    SELECT year(order_date) AS y, sum(net_revenue) AS s FROM fact_sales
    WHERE order_date IS NOT NULL GROUP BY 1)""", f"""g AS (
    SELECT {sql_ratio('y.s - p.s', 'p.s', 2, 100)} AS yoy_pct
    FROM y LEFT JOIN y p ON p.y = y.y - 1 ORDER BY y.y DESC LIMIT 1)""", select=f"""
SELECT 'total_sales' AS kpi_name, CAST({sql_round('sum(net_revenue)')} AS DOUBLE) AS value FROM fact_sales
UNION ALL SELECT 'total_orders', CAST(count(DISTINCT order_id) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'total_quantity', CAST(sum(order_qty) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'avg_order_value',
    CAST({sql_ratio('sum(net_revenue)', 'count(DISTINCT order_id)', 2)} AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'yoy_growth', CAST(yoy_pct AS DOUBLE) FROM g""")

CUSTOMER_DASHBOARD_SQL = sql_with(*SEGMENT_CTES, CLEAN_LINES_SQL, FACT_SALES_SQL, select=f"""
SELECT 'total_customers' AS kpi_name, CAST(count(DISTINCT customer_id) AS DOUBLE) AS value FROM fact_sales
UNION ALL SELECT 'avg_customer_spend', CAST({sql_ratio('sum(monetary)', 'count(*)', 2)} AS DOUBLE) FROM rfm_metrics
UNION ALL SELECT 'avg_orders_per_customer', CAST({sql_ratio('sum(frequency)', 'count(*)', 2)} AS DOUBLE)
    FROM rfm_metrics
UNION ALL SELECT 'avg_recency', CAST({sql_ratio('sum(recency_days)', 'count(*)', 2)} AS DOUBLE) FROM rfm_metrics
UNION ALL SELECT 'repeat_purchase_rate',
    CAST({sql_ratio('count(*) FILTER (WHERE frequency > 1)', 'count(*)', 2, 100)} AS DOUBLE) FROM rfm_metrics
UNION ALL SELECT 'champion_revenue',
    CAST(coalesce({sql_round("sum(monetary) FILTER (WHERE rfm_segment = 'Champion')")}, 0) AS DOUBLE)
    FROM dim_customer_segment""")
