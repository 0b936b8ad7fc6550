"""The warehouse: source tables in the catalog, and the model as lasting views over them.

Views hold no rows, so whatever is added to a table shows up in them. (A session
that has read a table keeps the list of its files; ``REFRESH TABLE`` renews it when
another session has added some.) A view is stored as SQL, therefore the model relations are written in SQL here; tests hold
them against the DataFrame plans of the same name.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import PERSON, STORE, UNCLASSIFIED
from salesmart.operators.tiles import tile_ctes, tile_of
from salesmart.plans.rfm import DIM_SEGMENT_COLUMNS, SCORES, sql_segment
from salesmart.sources.tables import Sources
from salesmart.storage import run_concurrently

TABLES = {
    "territories": "sales.territories",
    "stores": "sales.stores",
    "customer_accounts": "sales.customer_accounts",
    "order_headers": "sales.order_headers",
    "order_lines": "sales.order_lines",
    "persons": "person.persons",
    "products": "production.products",
    "product_subcategories": "production.product_subcategories",
    "product_categories": "production.product_categories",
}

_CURRENT_ORDERS = """current_orders AS (
    SELECT * FROM (SELECT order_id, territory_id, customer_id, order_date, ship_date, total_due,
                          row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) AS version
                   FROM sales.order_headers)
    WHERE version = 1)"""

_QUANTITY_PRICE = "l.order_qty * l.unit_price"

VIEWS = {
    "dim_territory": """
SELECT territory_id, country_region_code, name AS territory_name, group_name AS territory_group
FROM sales.territories""",

    "dim_product": """
SELECT product_id, p.name AS product_name, product_number, color, size, standard_cost, list_price, make_flag,
       finished_goods_flag, safety_stock_level, reorder_point, discontinued_date,
       s.subcategory_id, s.name AS subcategory_name, c.category_id, c.name AS category_name
FROM production.products p
LEFT JOIN production.product_subcategories s ON p.subcategory_id = s.subcategory_id
LEFT JOIN production.product_categories c ON s.category_id = c.category_id""",

    # An account without an id is joined by a number of its own, so that such accounts don't meet in one task.
    "dim_customer": f"""
SELECT customer_id, a.person_id, a.store_id, territory_id,
       CASE WHEN a.store_id IS NOT NULL THEN s.name
            WHEN a.person_id IS NOT NULL THEN concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))
            ELSE '{UNCLASSIFIED}' END AS customer_name,
       CASE WHEN a.store_id IS NOT NULL THEN '{STORE}' WHEN a.person_id IS NOT NULL THEN '{PERSON}'
            ELSE '{UNCLASSIFIED}' END AS customer_type
FROM sales.customer_accounts a
LEFT JOIN person.persons p ON coalesce(a.person_id, -1 - customer_id) = p.person_id AND a.person_id IS NOT NULL
LEFT JOIN sales.stores s ON coalesce(a.store_id, -1 - customer_id) = s.store_id AND a.store_id IS NOT NULL""",

    "fact_sales": f"""
WITH {_CURRENT_ORDERS},
lines AS (SELECT DISTINCT order_id, order_line_id, product_id, order_qty, unit_price, unit_price_discount
          FROM sales.order_lines)
SELECT l.order_id, order_line_id, product_id, territory_id, customer_id, order_date, ship_date, order_qty, unit_price,
       unit_price_discount, CAST({_QUANTITY_PRICE} AS DECIMAL(38,4)) AS gross_revenue,
       CAST({_QUANTITY_PRICE} - {_QUANTITY_PRICE} * CAST(unit_price_discount AS DECIMAL(5,4)) AS DECIMAL(38,8))
           AS net_revenue
FROM lines l LEFT JOIN current_orders o ON l.order_id = o.order_id""",

    # Recency counts to the day on which the view is read.
    "dim_customer_segment": f"""
WITH {_CURRENT_ORDERS},
metrics AS (
    SELECT customer_id, datediff(current_date(), to_date(max(order_date))) AS recency_days, count(*) AS frequency,
           CAST(sum(total_due) AS DECIMAL(38,4)) AS monetary
    FROM current_orders GROUP BY customer_id),
{tile_ctes("metrics", SCORES, "customer_id")},
scored AS (SELECT *, {", ".join(f"{tile_of(name, by, 'customer_id')} AS {name}" for name, by in SCORES.items())}
           FROM metrics),
labelled AS (SELECT customer_id, r_score, f_score, m_score, r_score + f_score + m_score AS rfm_combined, recency_days,
                    frequency, CAST(round(monetary, 2) AS DECIMAL(38,2)) AS monetary FROM scored)
SELECT {", ".join(DIM_SEGMENT_COLUMNS[:-1])}, {sql_segment("rfm_combined")} AS rfm_segment
FROM labelled JOIN {{database}}.dim_customer USING (customer_id)""",
}


def warehouse_sources(spark: SparkSession) -> Sources:
    """The source tables as the warehouse holds them."""
    return Sources(lambda table: spark.table(TABLES[table]))


def build_warehouse(src: Sources, root: str) -> DataFrame:
    """Load the nine tables and define the five views, replacing earlier ones; one row of counts for each.

    Tables are loaded as they are, with their files under ``root``. Views go to the
    session's current database.
    """
    spark = src.order_headers.sparkSession
    for database in sorted({name.partition(".")[0] for name in TABLES.values()}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def load(table, name):
        return lambda: (getattr(src, table).write.mode("overwrite")
                        .option("path", f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}").saveAsTable(name))

    run_concurrently({table: load(table, name) for table, name in TABLES.items()})
    # Named in full, as a session's own temporary views may bear the same names.
    here = spark.catalog.currentDatabase()
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {here}.{name} AS {query.format(database=here)}")
    kinds = [(name, name, "table") for name in TABLES.values()] + [(name, f"{here}.{name}", "view") for name in VIEWS]
    counts = [spark.table(path).agg(F.lit(name).alias("relation_name"), F.lit(kind).alias("relation_type"),
                                    F.count("*").alias("row_count")) for name, path, kind in kinds]
    return reduce(DataFrame.unionByName, counts).orderBy("relation_type", "relation_name")
