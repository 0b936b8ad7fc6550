"""Data-quality jobs: orphans, grain, relationships, coverage and reconciliations."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.labels import customer_type
from salesmart.functions.money import rounded
from salesmart.operators.checks import grain_check as grain_of
from salesmart.operators.checks import relationship_check as relationship_of
from salesmart.operators.dedup import distinct_rows
from salesmart.plans.kpis import customer_measures, purchasing_customers
from salesmart.plans.model import (
    CLEAN_LINES_SQL,
    CURRENT_HEADERS_SQL,
    DIM_CUSTOMER_SQL,
    FACT_SALES_SQL,
    clean_lines,
    current_headers,
    sql_ratio,
    sql_round,
    sql_with,
)
from salesmart.plans.rfm import SEGMENT_CTES, rfm_metrics, typed_segments
from salesmart.sources.tables import Sources


def orphan_customers(src: Sources) -> DataFrame:
    """Accounts whose person_id is null or matches no person."""
    accounts = src.customer_accounts.select("customer_id", "person_id", "store_id")
    return accounts.join(src.persons.select("person_id"), "person_id", "left_anti") \
        .select("customer_id", "person_id", "store_id").orderBy("customer_id")


def customers_without_orders(src: Sources, before: dt.date | None = None) -> DataFrame:
    """Accounts with no order row (any revision or status), optionally before a cut-off."""
    orders = src.order_headers.select("customer_id", "order_date")
    if before is not None:
        orders = orders.where(F.col("order_date") < F.lit(before).cast("timestamp_ntz"))
    accounts = src.customer_accounts.select("customer_id", "person_id", "store_id")
    return (accounts.join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", customer_type("store_id", "person_id").alias("customer_type"))
            .orderBy("customer_id"))


def dual_identity_customers(src: Sources) -> DataFrame:
    """Accounts carrying both a person id and a store id."""
    return (src.customer_accounts.where(F.col("person_id").isNotNull() & F.col("store_id").isNotNull())
            .select("customer_id", "person_id", "store_id").orderBy("customer_id"))


GRAIN_PAIRS = (
    ("order_headers", ("order_id",)),
    ("order_headers", ("order_id", "revision_number")),
    ("order_lines", ("order_line_id",)),
    ("order_lines", ("order_id", "order_line_id")),
    ("customer_accounts", ("customer_id",)),
    ("products", ("product_id",)),
    ("persons", ("person_id",)),
    ("stores", ("store_id",)),
)


def grain_check(src: Sources, pairs=GRAIN_PAIRS) -> DataFrame:
    """Grain of each (table, key columns) pair over the table as given."""
    checks = [grain_of(getattr(src, table).select(*keys), keys, table) for table, keys in pairs]
    return reduce(DataFrame.unionByName, checks).orderBy("table_name", "key_columns")


RELATIONSHIPS = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customer_accounts", "customer_id"),
    ("order_headers", "territory_id", "territories", "territory_id"),
    ("customer_accounts", "person_id", "persons", "person_id"),
    ("customer_accounts", "store_id", "stores", "store_id"),
    ("customer_accounts", "territory_id", "territories", "territory_id"),
    ("products", "subcategory_id", "product_subcategories", "subcategory_id"),
    ("product_subcategories", "category_id", "product_categories", "category_id"),
)


def relationship_check(src: Sources, relationships=RELATIONSHIPS) -> DataFrame:
    """Matched, null and dangling foreign keys of every model relationship."""
    checks = [relationship_of(getattr(src, child), column, getattr(src, parent), key,
                              f"{child}.{column}->{parent}")
              for child, column, parent, key in relationships]
    return reduce(DataFrame.unionByName, checks).orderBy("relationship")


def period_completeness(orders: DataFrame) -> DataFrame:
    """Per quarter with orders: first and last order day and days uncovered at each end."""
    q = (orders.groupBy(cal.quarter_start().alias("quarter_start"))
         .agg(F.to_date(F.min("order_date")).alias("first_order_day"),
              F.to_date(F.max("order_date")).alias("last_order_day")))
    quarter_end = F.date_sub(F.add_months("quarter_start", 3), 1)
    return (q.select("quarter_start", "first_order_day", "last_order_day",
                     F.datediff("first_order_day", "quarter_start").alias("days_missing_at_start"),
                     F.datediff(quarter_end, "last_order_day").alias("days_missing_at_end"))
            .orderBy("quarter_start"))


KPI_NAMES = ("total_customers", "avg_customer_spend", "avg_orders_per_customer", "avg_recency",
             "repeat_purchase_rate")


def kpi_reconciliation(src: Sources, as_of=None, tolerance: float = 0.0) -> DataFrame:
    """Five customer KPIs from the published model and from the orders, side by side.

    ``matches`` is true when the two values differ by at most ``tolerance``
    (equal, by default), or are both null.
    """
    measures = customer_measures()
    four = [k for k in KPI_NAMES if k != "total_customers"]
    seg = typed_segments(src, as_of)
    model_cards = seg.agg(*[measures[k].cast("double").alias(k) for k in four]) \
        .unpivot([], four, "kpi_name", "model_value")
    model_customers = purchasing_customers(src).agg(
        F.lit("total_customers").alias("kpi_name"), F.count("*").cast("double").alias("model_value"))
    m = model_customers.unionByName(model_cards)
    source = rfm_metrics(current_headers(src), as_of).agg(
        F.count("*").cast("double").alias("total_customers"),
        *[measures[k].cast("double").alias(k) for k in four])
    s = source.unpivot([], list(KPI_NAMES), "kpi_name", "source_value")
    return (m.join(s, "kpi_name", "inner")
            .withColumn("matches", F.col("model_value").eqNullSafe(F.col("source_value"))
                        | (F.abs(F.col("model_value") - F.col("source_value")) <= F.lit(float(tolerance))))
            .orderBy("kpi_name"))


def order_total_reconciliation(src: Sources) -> DataFrame:
    """Current orders whose stored subtotal differs from the sum of their line totals."""
    lines = (clean_lines(src.order_lines.select("order_id", "order_line_id", "line_total"))
             .groupBy("order_id").agg(F.sum("line_total").alias("_lines"), F.count("*").alias("_count")))
    orders = current_headers(src).select("order_id", "sub_total")
    joined = orders.join(lines, "order_id", "left")
    lines_total = F.coalesce(F.round("_lines", 4), F.lit(0)).cast("decimal(38,4)")
    out = joined.select("order_id", "sub_total", lines_total.alias("lines_total"),
                        F.coalesce("_count", F.lit(0)).alias("line_count"))
    return (out.where(F.col("sub_total") != F.col("lines_total"))
            .withColumn("difference", (F.col("sub_total") - F.col("lines_total")).cast("decimal(38,4)"))
            .orderBy("order_id"))


def rejected_order_lines(src: Sources) -> DataFrame:
    """Lines with no header (any revision counts) or naming a product missing from the catalog."""
    lines = clean_lines(src.order_lines.select("order_line_id", "order_id", "product_id"))
    headers = src.order_headers.select("order_id").distinct().withColumn("_has_header", F.lit(True))
    products = src.products.select("product_id").withColumn("_has_product", F.lit(True))
    joined = lines.join(headers, "order_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("_has_header").isNull(), F.lit("no_header"))
              .when(F.col("_has_product").isNull(), F.lit("unknown_product")))
    return (joined.select("order_line_id", "order_id", "product_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()).orderBy("order_line_id"))


def order_restatement(src: Sources) -> DataFrame:
    """Per order month, revenue as first reported against revenue after revisions."""
    rows = distinct_rows(src.order_headers.select("order_id", "revision_number", "order_date", "total_due"))
    per_order = rows.groupBy("order_id").agg(
        F.min_by("total_due", "revision_number").alias("_first"),
        F.max_by("total_due", "revision_number").alias("_current"),
        F.max_by("order_date", "revision_number").alias("order_date"),
        F.count("*").alias("_versions"))
    g = (per_order.groupBy(cal.sales_year().alias("sales_year"), cal.sales_month().alias("sales_month"))
         .agg(F.count("*").alias("orders"), F.count_if(F.col("_versions") > 1).alias("revised_orders"),
              F.sum("_first").alias("_first"), F.sum("_current").alias("_current")))
    return (g.select("sales_year", "sales_month", "orders", "revised_orders",
                     rounded("_first").alias("first_revenue"), rounded("_current").alias("current_revenue"),
                     rounded(F.col("_current") - F.col("_first")).alias("restatement"))
            .orderBy("sales_year", "sales_month"))


def late_arrival_profile(src: Sources, late_after_days: int = 30) -> DataFrame:
    """Per order month: header rows, late rows and orders, largest delay, late revenue."""
    rows = distinct_rows(src.order_headers.select("order_id", "revision_number", "order_date",
                                                  "modified_date", "total_due"))
    delay = cal.days_between("order_date", "modified_date")
    rows = rows.withColumn("_delay", delay).withColumn("_late", F.col("_delay") > late_after_days)
    g = (rows.groupBy(cal.sales_year().alias("sales_year"), cal.sales_month().alias("sales_month"))
         .agg(F.count("*").alias("header_rows"), F.count_if("_late").alias("late_rows"),
              F.count_distinct(F.when(F.col("_late"), F.col("order_id"))).alias("late_orders"),
              F.max("_delay").alias("max_delay_days"),
              F.sum(F.when(F.col("_late"), F.col("total_due"))).alias("_late_revenue")))
    return (g.select("sales_year", "sales_month", "header_rows", "late_rows", "late_orders",
                     F.col("max_delay_days").cast("int"),
                     rounded(F.coalesce("_late_revenue", F.lit(0))).alias("late_revenue"))
            .orderBy("sales_year", "sales_month"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written in plain form for tests.

ORPHAN_CUSTOMERS_SQL = """
SELECT customer_id, person_id, store_id FROM customer_accounts a
WHERE a.person_id IS NULL OR NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_id = a.person_id)
ORDER BY 1"""

CUSTOMERS_WITHOUT_ORDERS_SQL = sql_with(DIM_CUSTOMER_SQL, select="""
SELECT c.customer_id, c.customer_type FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = c.customer_id) ORDER BY 1""")

DUAL_IDENTITY_CUSTOMERS_SQL = """
SELECT customer_id, person_id, store_id FROM customer_accounts
WHERE person_id IS NOT NULL AND store_id IS NOT NULL ORDER BY 1"""


def _grain_sql(table: str, keys: tuple[str, ...]) -> str:
    cols = ", ".join(keys)
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, '{",".join(keys)}' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) FILTER (WHERE NOT has_null) AS distinct_keys,
       count(*) FILTER (WHERE NOT has_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (WHERE NOT has_null AND n > 1) = 0
           AND coalesce(sum(n) FILTER (WHERE has_null), 0) = 0 AS grain_holds
FROM (SELECT {cols}, count(*) AS n, bool_or({null_test}) AS has_null FROM {table} GROUP BY {cols})"""


GRAIN_CHECK_SQL = "\nUNION ALL".join(_grain_sql(t, k) for t, k in GRAIN_PAIRS) + "\nORDER BY 1, 2"


def _relationship_sql(child: str, column: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}.{column}->{parent}' AS relationship,
       count(*) FILTER (WHERE p.k IS NOT NULL) AS matched,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS dangling
FROM {child} c LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) p ON p.k = c.{column}"""


RELATIONSHIP_CHECK_SQL = "\nUNION ALL".join(_relationship_sql(*r) for r in RELATIONSHIPS) + "\nORDER BY 1"

PERIOD_COMPLETENESS_SQL = sql_with(CURRENT_HEADERS_SQL, """q AS (
    SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS qs, CAST(min(order_date) AS DATE) AS f,
           CAST(max(order_date) AS DATE) AS l
    FROM current_headers GROUP BY 1)""", select="""
SELECT qs AS quarter_start, f AS first_order_day, l AS last_order_day,
       CAST(date_diff('day', qs, f) AS INTEGER) AS days_missing_at_start,
       CAST(date_diff('day', l, CAST(qs + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)) AS INTEGER)
           AS days_missing_at_end
FROM q ORDER BY 1""")

ORDER_TOTAL_RECONCILIATION_SQL = sql_with(CURRENT_HEADERS_SQL, CLEAN_LINES_SQL, """lt AS (
    SELECT order_id, sum(line_total) AS s, count(*) AS n FROM clean_lines GROUP BY 1)""", """r AS (
    SELECT h.order_id, h.sub_total, CAST(round(coalesce(lt.s, 0), 4) AS DECIMAL(38,4)) AS lines_total,
           coalesce(lt.n, 0) AS line_count
    FROM current_headers h LEFT JOIN lt ON lt.order_id = h.order_id)""", select="""
SELECT order_id, sub_total, lines_total, line_count, CAST(sub_total - lines_total AS DECIMAL(38,4)) AS difference
FROM r WHERE sub_total <> lines_total ORDER BY 1""")

REJECTED_ORDER_LINES_SQL = sql_with(CLEAN_LINES_SQL, select="""
SELECT l.order_line_id, l.order_id, l.product_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id) THEN 'no_header'
            ELSE 'unknown_product' END AS reason
FROM clean_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
ORDER BY 1""")

ORDER_RESTATEMENT_SQL = sql_with("""d AS (SELECT DISTINCT * FROM order_headers)""", """v AS (
    SELECT order_id, min(revision_number) AS lo, max(revision_number) AS hi,
           count(DISTINCT revision_number) AS versions
    FROM d GROUP BY 1)""", """per AS (
    SELECT v.order_id, f.total_due AS first_due, c.total_due AS current_due, c.order_date, v.versions
    FROM v JOIN d f ON f.order_id = v.order_id AND f.revision_number = v.lo
           JOIN d c ON c.order_id = v.order_id AND c.revision_number = v.hi)""", select=f"""
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       count(*) AS orders, count(*) FILTER (WHERE versions > 1) AS revised_orders,
       {sql_round('sum(first_due)')} AS first_revenue, {sql_round('sum(current_due)')} AS current_revenue,
       {sql_round('sum(current_due) - sum(first_due)')} AS restatement
FROM per GROUP BY 1, 2 ORDER BY 1, 2""")

LATE_ARRIVAL_PROFILE_SQL = sql_with("""d AS (
    SELECT *, date_diff('day', CAST(order_date AS DATE), CAST(modified_date AS DATE)) AS delay
    FROM (SELECT DISTINCT * FROM order_headers))""", select=f"""
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       count(*) AS header_rows, count(*) FILTER (WHERE delay > 30) AS late_rows,
       count(DISTINCT order_id) FILTER (WHERE delay > 30) AS late_orders,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       {sql_round('coalesce(sum(total_due) FILTER (WHERE delay > 30), 0)')} AS late_revenue
FROM d GROUP BY 1, 2 ORDER BY 1, 2""")

KPI_RECONCILIATION_SQL = sql_with(*SEGMENT_CTES, CLEAN_LINES_SQL, FACT_SALES_SQL, """model AS (
    SELECT 'total_customers' AS kpi_name, CAST(count(DISTINCT customer_id) AS DOUBLE) AS model_value
    FROM fact_sales
    UNION ALL SELECT 'avg_customer_spend', CAST(""" + sql_ratio('sum(monetary)', 'count(*)', 2) + """ AS DOUBLE)
    FROM dim_customer_segment
    UNION ALL SELECT 'avg_orders_per_customer', CAST(""" + sql_ratio('sum(frequency)', 'count(*)', 2) + """ AS DOUBLE)
    FROM dim_customer_segment
    UNION ALL SELECT 'avg_recency', CAST(""" + sql_ratio('sum(recency_days)', 'count(*)', 2) + """ AS DOUBLE)
    FROM dim_customer_segment
    UNION ALL SELECT 'repeat_purchase_rate', CAST(""" + sql_ratio('count(*) FILTER (WHERE frequency > 1)',
                                                                  'count(*)', 2, 100) + """ AS DOUBLE)
    FROM dim_customer_segment)""", """source AS (
    SELECT 'total_customers' AS kpi_name, CAST(count(*) AS DOUBLE) AS source_value FROM rfm_metrics
    UNION ALL SELECT 'avg_customer_spend', CAST(""" + sql_ratio('sum(monetary)', 'count(*)', 2) + """ AS DOUBLE)
    FROM rfm_metrics
    UNION ALL SELECT 'avg_orders_per_customer', CAST(""" + sql_ratio('sum(frequency)', 'count(*)', 2) + """ AS DOUBLE)
    FROM rfm_metrics
    UNION ALL SELECT 'avg_recency', CAST(""" + sql_ratio('sum(recency_days)', 'count(*)', 2) + """ AS DOUBLE)
    FROM rfm_metrics
    UNION ALL SELECT 'repeat_purchase_rate', CAST(""" + sql_ratio('count(*) FILTER (WHERE frequency > 1)',
                                                                  'count(*)', 2, 100) + """ AS DOUBLE)
    FROM rfm_metrics)""", select="""
SELECT m.kpi_name, m.model_value, s.source_value, m.model_value IS NOT DISTINCT FROM s.source_value AS matches
FROM model m JOIN source s ON s.kpi_name = m.kpi_name ORDER BY 1""")
