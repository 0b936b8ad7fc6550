"""Sales analyses over current orders and the line-grain fact.

Aggregations run before joins wherever the join only adds attributes, so the
large side is reduced on the map side (partial aggregation) before any shuffle.
Windows without a partition key only ever see small aggregates: months, days,
weekdays or catalog groups, bounded by the calendar or the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import change_percent, gross_revenue, net_revenue, percent, ratio, rounded
from salesmart.operators.topn import top_n, top_n_per_group
from salesmart.plans.model import (
    CLEAN_LINES_SQL,
    CURRENT_HEADERS_SQL,
    DIM_CUSTOMER_SQL,
    STAR_CTES,
    clean_lines,
    current_headers,
    account_types,
    dim_product,
    dim_territory,
    fact_lines,
    fact_sales,
    names_for,
    sql_ratio,
    sql_round,
    sql_with,
)
from salesmart.sources.tables import Sources


def line_revenue(src: Sources) -> DataFrame:
    """Clean lines with exact gross and net revenue, without the header join.

    For measures that need nothing from the header this is the whole fact: one row
    per order_line_id, headerless lines included.
    """
    return fact_lines(src).select(
        "order_id", "order_line_id", "product_id", "order_qty",
        gross_revenue().alias("gross_revenue"), net_revenue().alias("net_revenue"))


def top_customers(src: Sources, n: int = 10) -> DataFrame:
    """The n known customers with the highest all-time order value."""
    per_customer = (current_headers(src).groupBy("customer_id")
                    .agg(F.count("*").alias("total_orders"), F.sum("total_due").alias("_revenue")))
    accounts = src.customer_accounts.select("customer_id", "person_id", "store_id")
    known = per_customer.join(accounts, "customer_id", "inner")
    ranked = top_n(known.withColumn("total_revenue", rounded("_revenue")),
                   [F.desc("total_revenue"), F.asc("customer_id")], n)
    named = names_for(ranked, src.persons, src.stores)
    return named.select("customer_id", "customer_name", "total_orders", "total_revenue") \
        .orderBy(F.desc("total_revenue"), F.asc("customer_id"))


def subcategory_share(src: Sources) -> DataFrame:
    """Line revenue per category and subcategory, and its percent of the categorized total."""
    per_product = (clean_lines(src.order_lines.select("order_line_id", "product_id", "line_total"))
                   .groupBy("product_id").agg(F.sum("line_total").alias("_revenue")))
    sub = src.product_subcategories.select("subcategory_id", F.col("name").alias("subcategory"),
                                           F.col("category_id").alias("_category_id"))
    cat = src.product_categories.select(F.col("category_id").alias("_category_id"),
                                        F.col("name").alias("category"))
    catalog = (src.products.select("product_id", "subcategory_id")
               .join(sub, "subcategory_id", "inner").join(cat, "_category_id", "inner"))
    grouped = (per_product.join(catalog, "product_id", "inner")
               .groupBy("category", "subcategory").agg(F.sum("_revenue").alias("_revenue")))
    total = F.sum("_revenue").over(Window.partitionBy())
    return (grouped.select("category", "subcategory", rounded("_revenue").alias("revenue"),
                           rounded(percent("_revenue", total)).alias("pct_of_total"))
            .orderBy(F.desc("revenue"), "category", "subcategory"))


def _monthly(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(cal.sales_year().alias("sales_year"), cal.sales_month().alias("sales_month"))
            .agg(F.sum("total_due").alias("_revenue")))


def monthly_trend(orders: DataFrame, window: int = 3) -> DataFrame:
    """Monthly revenue, previous month's, percent change and a rolling total.

    Months without orders have no row, so "previous" is the previous month that
    has orders, and the rolling total counts rows.
    """
    months = _monthly(orders)
    w = Window.orderBy("sales_year", "sales_month")
    prev = F.lag("_revenue").over(w)
    rolling = F.sum("_revenue").over(w.rowsBetween(-(window - 1), 0))
    return (months.select(
        F.col("sales_year").cast("int"), F.col("sales_month").cast("int"),
        cal.month_name("sales_year", "sales_month").alias("month_name"),
        rounded("_revenue").alias("revenue"), rounded(prev).alias("prev_month_revenue"),
        rounded(change_percent(F.col("_revenue"), prev)).alias("pct_change"),
        rounded(rolling).alias(f"rolling_{window}_month_total"))
        .orderBy("sales_year", "sales_month"))


def best_day_per_month(orders: DataFrame) -> DataFrame:
    """The highest-revenue day of each month; the earliest day on a tie."""
    days = orders.groupBy(F.to_date("order_date").alias("_day")).agg(F.sum("total_due").alias("_revenue"))
    days = days.select(F.year("_day").alias("sales_year"), F.month("_day").alias("sales_month"),
                       F.dayofmonth("_day").alias("sales_day"), "_revenue")
    best = top_n_per_group(days, ["sales_year", "sales_month"],
                           [F.desc("_revenue"), F.asc("sales_day")], 1)
    return (best.select(F.col("sales_year").cast("int"), F.col("sales_month").cast("int"),
                        F.col("sales_day").cast("int"), rounded("_revenue").alias("daily_revenue"))
            .orderBy("sales_year", "sales_month"))


def weekday_profile(orders: DataFrame) -> DataFrame:
    """Orders and revenue per weekday, dense-ranked by order count."""
    days = (orders.groupBy(cal.weekday_number().alias("_weekday"), cal.day_name().alias("day_name"))
            .agg(F.count("*").alias("number_of_orders"), F.sum("total_due").alias("_revenue")))
    rank = F.dense_rank().over(Window.orderBy(F.desc("number_of_orders")))
    return (days.select("_weekday", "day_name", "number_of_orders", rounded("_revenue").alias("revenue"),
                        rank.cast("int").alias("order_rank"))
            .orderBy("_weekday").drop("_weekday"))


def prior_year(grouped: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Attach ``_prev``: the value of the same keys in the previous calendar year (null if absent).

    ``grouped`` holds one row per keys and year, already aggregated, so the
    window over each key's years is small.
    """
    w = Window.partitionBy(*keys).orderBy("sales_year") if keys else Window.orderBy("sales_year")
    follows = F.lag("sales_year").over(w) == F.col("sales_year") - 1
    return grouped.withColumn("_prev", F.when(follows, F.lag(value).over(w)))


def territory_yoy_growth(src: Sources) -> DataFrame:
    """Net sales per territory group and year, with change on the year before."""
    fact = fact_sales(src).where(F.col("order_date").isNotNull())
    per_territory = (fact.groupBy("territory_id", cal.sales_year().alias("sales_year"))
                     .agg(F.sum("net_revenue").alias("_sales")))
    groups = dim_territory(src).select("territory_id", "territory_group")
    grouped = (per_territory.join(groups, "territory_id", "left")
               .groupBy("territory_group", "sales_year").agg(F.sum("_sales").alias("_sales")))
    both = prior_year(grouped, ["territory_group"], "_sales")
    return (both.select("territory_group", F.col("sales_year").cast("int"), rounded("_sales").alias("sales"),
                        rounded("_prev").alias("prev_year_sales"),
                        rounded(change_percent("_sales", "_prev")).alias("yoy_pct"))
            .orderBy("territory_group", "sales_year"))


def category_monthly_trend(src: Sources, window: int = 3) -> DataFrame:
    """Monthly net sales per category with a rolling total over category rows."""
    fact = fact_sales(src).where(F.col("order_date").isNotNull())
    per_product = (fact.groupBy("product_id", cal.sales_year().alias("sales_year"),
                                cal.sales_month().alias("sales_month"))
                   .agg(F.sum("net_revenue").alias("_sales")))
    cats = dim_product(src).select("product_id", "category_name")
    grouped = (per_product.join(cats, "product_id", "left")
               .groupBy("category_name", "sales_year", "sales_month").agg(F.sum("_sales").alias("_sales")))
    w = Window.partitionBy("category_name").orderBy("sales_year", "sales_month") \
        .rowsBetween(-(window - 1), 0)
    return (grouped.select("category_name", F.col("sales_year").cast("int"),
                           F.col("sales_month").cast("int"), rounded("_sales").alias("sales"),
                           rounded(F.sum("_sales").over(w)).alias(f"rolling_{window}_month_sales"))
            .orderBy("category_name", "sales_year", "sales_month"))


def _product_sales(src: Sources) -> DataFrame:
    return line_revenue(src).groupBy("product_id").agg(F.sum("net_revenue").alias("_sales"))


def top_products_per_category(src: Sources, n: int = 3) -> DataFrame:
    """The n best-selling products of each category by net sales."""
    products = dim_product(src).where(F.col("category_name").isNotNull()) \
        .select("product_id", "product_name", "category_name")
    sales = _product_sales(src).join(products, "product_id", "inner") \
        .withColumn("sales", rounded("_sales"))
    ranked = top_n_per_group(sales, ["category_name"], [F.desc("sales"), F.asc("product_id")], n,
                             rank_col="sales_rank")
    return (ranked.select("category_name", F.col("sales_rank").cast("int"), "product_id", "product_name",
                          "sales")
            .orderBy("category_name", "sales_rank"))


def top_customers_per_territory(src: Sources, n: int = 5) -> DataFrame:
    """The n largest known customers by order value within each order territory."""
    orders = current_headers(src).where(F.col("territory_id").isNotNull())
    per = (orders.groupBy("territory_id", "customer_id")
           .agg(F.count("*").alias("orders"), F.sum("total_due").alias("_revenue")))
    accounts = src.customer_accounts.select("customer_id", "person_id", "store_id")
    known = per.join(accounts, "customer_id", "inner").withColumn("revenue", rounded("_revenue"))
    ranked = top_n_per_group(known, ["territory_id"], [F.desc("revenue"), F.asc("customer_id")], n,
                             rank_col="sales_rank")
    named = names_for(ranked, src.persons, src.stores)
    territories = src.territories.select("territory_id", F.col("name").alias("territory_name"))
    return (named.join(territories, "territory_id", "left")
            .select("territory_id", "territory_name", F.col("sales_rank").cast("int"), "customer_id",
                    "customer_name", "orders", "revenue")
            .orderBy("territory_id", "sales_rank"))


def customer_type_yearly_trend(src: Sources) -> DataFrame:
    """Customers, orders, revenue and order value per customer type and year."""
    per = (current_headers(src)
           .groupBy("customer_id", cal.sales_year().alias("sales_year"))
           .agg(F.count("*").alias("_orders"), F.sum("total_due").alias("_revenue")))
    grouped = (per.join(account_types(src), "customer_id", "inner")
               .groupBy("customer_type", "sales_year")
               .agg(F.count("*").alias("customers"), F.sum("_orders").alias("orders"),
                    F.sum("_revenue").alias("_revenue")))
    return (grouped.select("customer_type", F.col("sales_year").cast("int"), "customers",
                           F.col("orders").cast("long"), rounded("_revenue").alias("revenue"),
                           rounded(ratio("_revenue", "orders")).alias("avg_order_value"))
            .orderBy("customer_type", "sales_year"))


def product_sales_summary(src: Sources) -> DataFrame:
    """Per product sold: units, orders, gross and net revenue and the discount given."""
    per = (line_revenue(src).groupBy("product_id")
           .agg(F.sum("order_qty").alias("units"), F.count_distinct("order_id").alias("orders"),
                F.sum("gross_revenue").alias("_gross"), F.sum("net_revenue").alias("_net")))
    products = dim_product(src).select("product_id", "product_name", "category_name")
    return (per.join(products, "product_id", "left")
            .select("product_id", "product_name", "category_name", F.col("units").cast("long"),
                    "orders", rounded("_gross").alias("gross"), rounded("_net").alias("net"),
                    rounded(F.col("_gross") - F.col("_net")).alias("discount_given"))
            .orderBy("product_id"))


def star_rollup(src: Sources) -> DataFrame:
    """Net sales, orders and units by year, territory group and category; no subtotals."""
    fact = fact_sales(src)
    # Territory and category attributes come from small dimensions; order ids must
    # stay distinct across products, so lines are grouped at the final grain.
    groups = dim_territory(src).select("territory_id", "territory_group")
    cats = dim_product(src).select("product_id", "category_name")
    joined = fact.join(groups, "territory_id", "left").join(cats, "product_id", "left")
    grouped = (joined.groupBy(cal.sales_year().alias("sales_year"), "territory_group", "category_name")
               .agg(F.sum("net_revenue").alias("_sales"), F.count_distinct("order_id").alias("orders"),
                    F.sum("order_qty").alias("quantity")))
    return (grouped.select(F.col("sales_year").cast("int"), "territory_group", "category_name",
                           rounded("_sales").alias("sales"), "orders", F.col("quantity").cast("long"))
            .orderBy("sales_year", "territory_group", "category_name"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written in plain form for tests.

TOP_CUSTOMERS_SQL = sql_with(CURRENT_HEADERS_SQL, DIM_CUSTOMER_SQL, select=f"""
SELECT c.customer_id, c.customer_name, count(*) AS total_orders,
       {sql_round('sum(h.total_due)')} AS total_revenue
FROM current_headers h JOIN dim_customer c ON c.customer_id = h.customer_id
GROUP BY c.customer_id, c.customer_name
ORDER BY total_revenue DESC, customer_id
LIMIT 10""")

SUBCATEGORY_SHARE_SQL = sql_with(CLEAN_LINES_SQL, """g AS (
    SELECT c.name AS category, s.name AS subcategory, sum(l.line_total) AS revenue
    FROM clean_lines l
    JOIN products p ON p.product_id = l.product_id
    JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
    JOIN product_categories c ON c.category_id = s.category_id
    GROUP BY c.name, s.name)""", select=f"""
SELECT category, subcategory, {sql_round('revenue')} AS revenue,
       {sql_ratio('revenue', 'sum(revenue) OVER ()', 2, 100)} AS pct_of_total
FROM g ORDER BY revenue DESC""")

MONTHLY_TREND_SQL = sql_with(CURRENT_HEADERS_SQL, """m AS (
    SELECT year(order_date) AS y, month(order_date) AS mo, sum(total_due) AS revenue
    FROM current_headers GROUP BY 1, 2)""", """w AS (
    SELECT y, mo, revenue, lag(revenue) OVER (ORDER BY y, mo) AS prev,
           sum(revenue) OVER (ORDER BY y, mo ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling
    FROM m)""", select=f"""
SELECT CAST(y AS INTEGER) AS sales_year, CAST(mo AS INTEGER) AS sales_month,
       strftime(make_date(y, mo, 1), '%B') AS month_name,
       {sql_round('revenue')} AS revenue, {sql_round('prev')} AS prev_month_revenue,
       {sql_ratio('revenue - prev', 'prev', 2, 100)} AS pct_change,
       {sql_round('rolling')} AS rolling_3_month_total
FROM w ORDER BY y, mo""")

BEST_DAY_PER_MONTH_SQL = sql_with(CURRENT_HEADERS_SQL, """d AS (
    SELECT CAST(order_date AS DATE) AS d, sum(total_due) AS revenue FROM current_headers GROUP BY 1)""",
                                  """r AS (
    SELECT *, row_number() OVER (PARTITION BY year(d), month(d) ORDER BY revenue DESC, d) AS rn FROM d)""",
                                  select=f"""
SELECT CAST(year(d) AS INTEGER) AS sales_year, CAST(month(d) AS INTEGER) AS sales_month,
       CAST(day(d) AS INTEGER) AS sales_day, {sql_round('revenue')} AS daily_revenue
FROM r WHERE rn = 1 ORDER BY 1, 2""")

WEEKDAY_PROFILE_SQL = sql_with(CURRENT_HEADERS_SQL, """w AS (
    SELECT dayofweek(order_date) AS dnum, strftime(order_date, '%A') AS day_name,
           count(*) AS n, sum(total_due) AS revenue
    FROM current_headers GROUP BY 1, 2)""", select=f"""
SELECT day_name, n AS number_of_orders, {sql_round('revenue')} AS revenue,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS order_rank
FROM w ORDER BY dnum""")

TERRITORY_YOY_GROWTH_SQL = sql_with(*STAR_CTES, """g AS (
    SELECT territory_group, year(order_date) AS y, sum(net_revenue) AS sales
    FROM sales_star WHERE order_date IS NOT NULL GROUP BY 1, 2)""", select=f"""
SELECT g.territory_group, CAST(g.y AS INTEGER) AS sales_year, {sql_round('g.sales')} AS sales,
       {sql_round('p.sales')} AS prev_year_sales,
       {sql_ratio('g.sales - p.sales', 'p.sales', 2, 100)} AS yoy_pct
FROM g LEFT JOIN g p ON p.territory_group IS NOT DISTINCT FROM g.territory_group AND p.y = g.y - 1
ORDER BY 1, 2""")

CATEGORY_MONTHLY_TREND_SQL = sql_with(*STAR_CTES, """g AS (
    SELECT category_name, year(order_date) AS y, month(order_date) AS m, sum(net_revenue) AS sales
    FROM sales_star WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)""", select=f"""
SELECT category_name, CAST(y AS INTEGER) AS sales_year, CAST(m AS INTEGER) AS sales_month,
       {sql_round('sales')} AS sales,
       {sql_round('sum(sales) OVER (PARTITION BY category_name ORDER BY y, m '
                  'ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS rolling_3_month_sales
FROM g ORDER BY 1, 2, 3""")

TOP_PRODUCTS_PER_CATEGORY_SQL = sql_with(*STAR_CTES, f"""g AS (
    SELECT category_name, product_id, product_name, {sql_round('sum(net_revenue)')} AS sales
    FROM sales_star WHERE category_name IS NOT NULL GROUP BY 1, 2, 3)""", """r AS (
    SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY sales DESC, product_id) AS rn
    FROM g)""", select="""
SELECT category_name, CAST(rn AS INTEGER) AS sales_rank, product_id, product_name, sales
FROM r WHERE rn <= 3 ORDER BY 1, 2""")

TOP_CUSTOMERS_PER_TERRITORY_SQL = sql_with(CURRENT_HEADERS_SQL, DIM_CUSTOMER_SQL, f"""g AS (
    SELECT territory_id, customer_id, count(*) AS orders, {sql_round('sum(total_due)')} AS revenue
    FROM current_headers
    WHERE territory_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim_customer)
    GROUP BY 1, 2)""", """r AS (
    SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY revenue DESC, customer_id) AS rn
    FROM g)""", select="""
SELECT r.territory_id, t.name AS territory_name, CAST(r.rn AS INTEGER) AS sales_rank, r.customer_id,
       c.customer_name, r.orders, r.revenue
FROM r JOIN dim_customer c ON c.customer_id = r.customer_id
LEFT JOIN territories t ON t.territory_id = r.territory_id
WHERE r.rn <= 5 ORDER BY 1, 3""")

CUSTOMER_TYPE_YEARLY_TREND_SQL = sql_with(CURRENT_HEADERS_SQL, DIM_CUSTOMER_SQL, select=f"""
SELECT c.customer_type, CAST(year(h.order_date) AS INTEGER) AS sales_year,
       count(DISTINCT h.customer_id) AS customers, count(*) AS orders,
       {sql_round('sum(h.total_due)')} AS revenue,
       {sql_ratio('sum(h.total_due)', 'count(*)', 2)} AS avg_order_value
FROM current_headers h JOIN dim_customer c ON c.customer_id = h.customer_id
GROUP BY 1, 2 ORDER BY 1, 2""")

PRODUCT_SALES_SUMMARY_SQL = sql_with(*STAR_CTES, select=f"""
SELECT product_id, product_name, category_name, CAST(sum(order_qty) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, {sql_round('sum(gross_revenue)')} AS gross,
       {sql_round('sum(net_revenue)')} AS net,
       {sql_round('sum(gross_revenue) - sum(net_revenue)')} AS discount_given
FROM sales_star GROUP BY 1, 2, 3 ORDER BY 1""")

STAR_ROLLUP_SQL = sql_with(*STAR_CTES, select=f"""
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, territory_group, category_name,
       {sql_round('sum(net_revenue)')} AS sales, count(DISTINCT order_id) AS orders,
       CAST(sum(order_qty) AS BIGINT) AS quantity
FROM sales_star GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""")
