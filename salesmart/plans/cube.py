"""A stored sales cube from which dashboards read any subtotal, customer counts included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import rounded
from salesmart.plans.model import account_types, dim_product, dim_territory, fact_sales
from salesmart.sources.tables import Sources

DIMENSIONS = ["sales_year", "territory_group", "customer_type", "category_name"]
_SKETCH_BITS = 14  # an error of 0.8 % is usual


def sales_cells(src: Sources) -> DataFrame:
    """Sales, units and sketches of the orders and customers behind each combination of the four dimensions.

    Counts of different customers don't add up, but their sketches merge.
    """
    star = (fact_sales(src).select("order_id", "customer_id", "product_id", "territory_id", "order_date", "order_qty",
                                   "net_revenue")
            .join(account_types(src).drop("territory_id"), "customer_id", "left")
            .join(dim_product(src).select("product_id", "category_name"), "product_id", "left")
            .join(dim_territory(src).select("territory_id", "territory_group"), "territory_id", "left"))
    return star.groupBy(cal.sales_year().cast("int").alias("sales_year"), *DIMENSIONS[1:]).agg(
        F.sum("net_revenue").alias("sales"), F.sum("order_qty").alias("units"),
        F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"))


def all_subtotals(cells: DataFrame) -> DataFrame:
    """Every subtotal of ``sales_cells``, from all four dimensions to none, from those cells alone.

    ``dimensions`` names the columns a row is grouped by; the others are null.
    """
    used = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, c) for c in DIMENSIONS]))
    estimate = lambda sketch: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("double")
    return cells.cube(*DIMENSIONS).agg(
        F.array_join(used, ",").alias("dimensions"), rounded(F.sum("sales")).alias("_sales"),
        F.sum("units").alias("_units"), estimate("orders").alias("_orders"), estimate("customers").alias("_customers"),
    ).select("dimensions", *DIMENSIONS, *[F.col(f"_{c}").alias(c) for c in ("sales", "units", "orders", "customers")])
