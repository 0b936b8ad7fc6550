"""The star schema: current orders, clean lines, three dimensions and the fact.

Every function takes the ``Sources`` bundle (or DataFrames from it) and returns a
lazy DataFrame. Joins to the catalog tables are left to Spark's size-checked
broadcast choice; joins between tables that grow with the data shuffle on their
keys, and adaptive execution splits a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import customer_name, customer_type, person_name
from salesmart.functions.money import gross_revenue, net_revenue
from salesmart.operators.dedup import distinct_rows, latest_per_key
from salesmart.sources.tables import Sources
from salesmart.storage import checkpoint_root

HEADER_COLUMNS = [
    "order_id", "revision_number", "order_date", "due_date", "ship_date", "status",
    "online_order_flag", "purchase_order_number", "account_number", "customer_id",
    "sales_person_id", "territory_id", "ship_method_id", "sub_total", "tax_amt",
    "freight", "total_due", "comment", "modified_date",
]

LINE_COLUMNS = [
    "order_id", "order_line_id", "carrier_tracking_number", "order_qty", "product_id",
    "special_offer_id", "unit_price", "unit_price_discount", "line_total", "modified_date",
]


def current_orders(headers: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per order_id: its highest revision, any status, all columns unchanged."""
    return latest_per_key(headers, ["order_id"], "revision_number", parts=parts)


def current_headers(src: Sources) -> DataFrame:
    return current_orders(src.order_headers)


def clean_lines(lines: DataFrame, together: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """One row per order_line_id: rows equal in order_line_id are exact copies."""
    return distinct_rows(lines, together, parts)


def customer_names(accounts: DataFrame, persons: DataFrame, stores: DataFrame) -> DataFrame:
    """Name and type for each account row given; the other account columns pass through.

    Store accounts take the store's name (null when the store is unknown); person
    accounts take ``first + ' ' + last`` with missing parts as empty text; accounts
    with neither id are 'Unclassified'. Text is kept byte for byte.
    """
    # A missing id becomes a key of the account's own, so that such accounts don't meet in one task.
    own_key = lambda key: F.coalesce(accounts[key], -1 - accounts["customer_id"])
    people = persons.select(F.col("person_id").alias("_person_id"), F.col("first_name").alias("_first"),
                            F.col("last_name").alias("_last"))
    shops = stores.select(F.col("store_id").alias("_store_id"), F.col("name").alias("_store_name"))
    # The name is built after the join: a dangling person id still gives ' '.
    return (accounts
            .join(people, (own_key("person_id") == people["_person_id"]) & accounts["person_id"].isNotNull(), "left")
            .join(shops, (own_key("store_id") == shops["_store_id"]) & accounts["store_id"].isNotNull(), "left")
            .withColumn("customer_type", customer_type("store_id", "person_id"))
            .withColumn("customer_name", customer_name("customer_type", "_store_name",
                                                       person_name("_first", "_last")))
            .drop("_person_id", "_first", "_last", "_store_id", "_store_name"))


def account_types(src: Sources) -> DataFrame:
    """Type and territory of every account. The ids it carries decide its type, so no name is looked up."""
    return src.customer_accounts.select("customer_id", "territory_id", customer_type().alias("customer_type"))


def names_for(accounts: DataFrame, persons: DataFrame, stores: DataFrame) -> DataFrame:
    """``customer_names`` for a small set of accounts, such as a top-n list.

    The accounts (at most n rows, or n per group) are materialized once, since
    the id lists and the name join all read them. Persons and stores are then
    cut down to the ids the accounts name, with a semi join against that small
    list, so the large tables are streamed once and never shuffled.
    """
    checkpoint_root(accounts.sparkSession)
    accounts = accounts.checkpoint(eager=True)
    persons = persons.join(accounts.select("person_id").where("person_id IS NOT NULL"),
                           "person_id", "left_semi")
    stores = stores.join(accounts.select("store_id").where("store_id IS NOT NULL"),
                         "store_id", "left_semi")
    return customer_names(accounts, persons, stores)


def dim_customer(src: Sources) -> DataFrame:
    """Customer dimension: one row per account with a display name and a type."""
    accounts = src.customer_accounts.select("customer_id", "person_id", "store_id", "territory_id")
    named = customer_names(accounts, src.persons, src.stores)
    return named.select("customer_id", "person_id", "store_id", "territory_id",
                        "customer_name", "customer_type")


def dim_product(src: Sources) -> DataFrame:
    """Product dimension with subcategory and category flattened in.

    Products outside the hierarchy (null or dangling subcategory) keep their row
    with null hierarchy columns; both ids come from the hierarchy tables.
    """
    p = src.products
    sub = src.product_subcategories.select(
        F.col("subcategory_id").alias("_sub_id"), F.col("name").alias("subcategory_name"),
        F.col("category_id").alias("_sub_category_id"))
    cat = src.product_categories.select(F.col("category_id").alias("_cat_id"),
                                        F.col("name").alias("category_name"))
    joined = (p.join(sub, p["subcategory_id"] == sub["_sub_id"], "left")
              .join(cat, F.col("_sub_category_id") == cat["_cat_id"], "left"))
    return joined.select(
        F.col("product_id"), F.col("name").alias("product_name"), "product_number", "color", "size",
        "standard_cost", "list_price", "make_flag", "finished_goods_flag", "safety_stock_level",
        "reorder_point", "discontinued_date", F.col("_sub_id").alias("subcategory_id"),
        "subcategory_name", F.col("_cat_id").alias("category_id"), "category_name")


def dim_territory(src: Sources) -> DataFrame:
    """Territory dimension with renamed columns."""
    return src.territories.select(
        "territory_id", "country_region_code", F.col("name").alias("territory_name"),
        F.col("group_name").alias("territory_group"))


FACT_COLUMNS = [
    "order_id", "order_line_id", "product_id", "territory_id", "customer_id", "order_date",
    "ship_date", "order_qty", "unit_price", "unit_price_discount", "gross_revenue", "net_revenue",
]


def fact_from(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join clean lines to current headers: the line-grain sales fact.

    ``lines`` hold one row per order_line_id and ``headers`` one row per order_id.
    Lines without a header keep null header columns. Gross and net revenue are
    exact decimals, never rounded.
    """
    h = headers.select("order_id", "territory_id", "customer_id", "order_date", "ship_date")
    return (lines.join(h, "order_id", "left")
            .select("order_id", "order_line_id", "product_id", "territory_id", "customer_id",
                    "order_date", "ship_date", "order_qty", "unit_price", "unit_price_discount",
                    gross_revenue().alias("gross_revenue"), net_revenue().alias("net_revenue")))


def fact_lines(src: Sources) -> DataFrame:
    """The line columns the fact needs, one row per order_line_id, dealt out by order to meet their headers."""
    return clean_lines(src.order_lines.select(
        "order_id", "order_line_id", "product_id", "order_qty", "unit_price", "unit_price_discount"), ["order_id"])


def fact_sales(src: Sources) -> DataFrame:
    """Sales fact at order-line grain with header keys, dates and exact revenue."""
    return fact_from(fact_lines(src), current_headers(src))


STAR_COLUMNS = [
    "order_line_id", "order_id", "order_date", "customer_id", "customer_name", "customer_type",
    "product_id", "product_name", "subcategory_name", "category_name", "territory_id",
    "territory_name", "territory_group", "order_qty", "gross_revenue", "net_revenue",
]


def star(src: Sources, customer: bool = True, product: bool = True, territory: bool = True,
         fact: DataFrame | None = None) -> DataFrame:
    """The fact joined to the chosen dimensions (left joins; no row added or lost).

    Analyses that cut by one attribute join only that dimension, so a query by
    category never shuffles the fact against the customer dimension.
    """
    out = fact if fact is not None else fact_sales(src)
    if customer:
        out = out.join(dim_customer(src).select("customer_id", "customer_name", "customer_type"),
                       "customer_id", "left")
    if product:
        out = out.join(dim_product(src).select("product_id", "product_name", "subcategory_name",
                                               "category_name"), "product_id", "left")
    if territory:
        # The territory is the order header's, not the customer's.
        out = out.join(dim_territory(src).select("territory_id", "territory_name", "territory_group"),
                       "territory_id", "left")
    return out


def sales_star(src: Sources) -> DataFrame:
    """The fact with customer, product and territory attributes."""
    return star(src).select(*STAR_COLUMNS)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered under their own
# names. Written in the plain textbook form, independent of the plans above, so
# that tests can compare the two. Fragments are CTEs joined by ``sql_with``.


def sql_with(*ctes: str, select: str) -> str:
    """Assemble ``WITH cte, cte, ... select``."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


def sql_ratio(num: str, den: str, places: int, factor: int = 1) -> str:
    """Exact ``round(num * factor / den, places)``, half away from zero, in DuckDB SQL.

    DuckDB divides decimals as doubles, so both operands are scaled to 128-bit
    integers (8 decimal places) and rounded with integer division. NULL when the
    denominator is null or 0.
    """
    n = f"CAST(CAST(({num}) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    scale = factor * 10 ** places
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs(NULLIF({d}, 0)))))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({places + 1},{places})) AS DECIMAL(38,{places}))"


def sql_round(x: str, places: int = 2) -> str:
    return f"CAST(round({x}, {places}) AS DECIMAL(38,{places}))"


CURRENT_HEADERS_SQL = """current_headers AS (
    SELECT DISTINCT h.*
    FROM order_headers h
    JOIN (SELECT order_id, max(revision_number) AS top_revision
          FROM order_headers GROUP BY order_id) m
      ON h.order_id = m.order_id AND h.revision_number = m.top_revision)"""

CLEAN_LINES_SQL = """clean_lines AS (SELECT DISTINCT * FROM order_lines)"""

DIM_CUSTOMER_SQL = """dim_customer AS (
    SELECT a.customer_id, a.person_id, a.store_id, a.territory_id,
           CASE WHEN a.store_id IS NOT NULL THEN s.name
                WHEN a.person_id IS NOT NULL
                    THEN coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '')
                ELSE 'Unclassified' END AS customer_name,
           CASE WHEN a.store_id IS NOT NULL THEN 'Store'
                WHEN a.person_id IS NOT NULL THEN 'Person'
                ELSE 'Unclassified' END AS customer_type
    FROM customer_accounts a
    LEFT JOIN persons p ON p.person_id = a.person_id
    LEFT JOIN stores s ON s.store_id = a.store_id)"""

DIM_PRODUCT_SQL = """dim_product AS (
    SELECT p.product_id, p.name AS product_name, p.product_number, p.color, p.size,
           p.standard_cost, p.list_price, p.make_flag, p.finished_goods_flag,
           p.safety_stock_level, p.reorder_point, p.discontinued_date,
           s.subcategory_id, s.name AS subcategory_name, c.category_id, c.name AS category_name
    FROM products p
    LEFT JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN product_categories c ON c.category_id = s.category_id)"""

DIM_TERRITORY_SQL = """dim_territory AS (
    SELECT territory_id, country_region_code, name AS territory_name, group_name AS territory_group
    FROM territories)"""

FACT_SALES_SQL = """fact_sales AS (
    SELECT l.order_id, l.order_line_id, l.product_id, h.territory_id, h.customer_id,
           h.order_date, h.ship_date, l.order_qty, l.unit_price, l.unit_price_discount,
           CAST(l.order_qty * l.unit_price AS DECIMAL(38,4)) AS gross_revenue,
           CAST(l.order_qty * l.unit_price - l.order_qty * l.unit_price * l.unit_price_discount
                AS DECIMAL(38,8)) AS net_revenue
    FROM clean_lines l LEFT JOIN current_headers h ON h.order_id = l.order_id)"""

SALES_STAR_SQL = """sales_star AS (
    SELECT f.order_line_id, f.order_id, f.order_date, f.customer_id, c.customer_name, c.customer_type,
           f.product_id, p.product_name, p.subcategory_name, p.category_name, f.territory_id,
           t.territory_name, t.territory_group, f.order_qty, f.gross_revenue, f.net_revenue
    FROM fact_sales f
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN dim_territory t ON t.territory_id = f.territory_id)"""

STAR_CTES = (CURRENT_HEADERS_SQL, CLEAN_LINES_SQL, FACT_SALES_SQL, DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL,
             DIM_TERRITORY_SQL, SALES_STAR_SQL)

DIM_CUSTOMER_QUERY_SQL = sql_with(DIM_CUSTOMER_SQL, select="SELECT * FROM dim_customer")
DIM_PRODUCT_QUERY_SQL = sql_with(DIM_PRODUCT_SQL, select="SELECT * FROM dim_product")
DIM_TERRITORY_QUERY_SQL = sql_with(DIM_TERRITORY_SQL, select="SELECT * FROM dim_territory")
FACT_SALES_QUERY_SQL = sql_with(CURRENT_HEADERS_SQL, CLEAN_LINES_SQL, FACT_SALES_SQL,
                                select="SELECT * FROM fact_sales")
SALES_STAR_QUERY_SQL = sql_with(*STAR_CTES, select="SELECT * FROM sales_star")
CLEAN_ORDER_LINES_QUERY_SQL = sql_with(CLEAN_LINES_SQL, select="SELECT * FROM clean_lines")
CURRENT_ORDER_HEADERS_QUERY_SQL = sql_with(CURRENT_HEADERS_SQL, select="SELECT * FROM current_headers")
