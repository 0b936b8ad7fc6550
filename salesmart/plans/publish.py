"""Publishing: named views, the dashboard tables, the scheduled report refresh.

Tables are catalog names that any session reads: complete or not at all. The five
dashboard tables are refreshed in parts, and only parts whose rows changed are
written; the fact has one part per order year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.catalog import PartRefresh, publish_table, refresh_table
from salesmart.plans import customers, kpis, model, rfm, sales
from salesmart.sources.tables import Sources
from salesmart.storage import checkpoint_root, run_concurrently

MODEL_RELATIONS = ("dim_customer", "dim_customer_segment", "dim_product", "dim_territory", "fact_sales")


def model_relations(src: Sources, as_of=None) -> dict[str, DataFrame]:
    """The five relations the dashboards read, each as its own query defines it."""
    return {
        "dim_customer": model.dim_customer(src),
        "dim_customer_segment": rfm.dim_customer_segment(src, as_of),
        "dim_product": model.dim_product(src),
        "dim_territory": model.dim_territory(src),
        "fact_sales": model.fact_sales(src),
    }


def _counts(frames: dict[str, DataFrame], name_col: str) -> DataFrame:
    rows = [df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count")) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, rows)


def publish_views(spark: SparkSession, src: Sources, as_of=None) -> DataFrame:
    """Register the five model relations as session views, replacing existing ones."""
    for name, df in model_relations(src, as_of).items():
        df.createOrReplaceTempView(name)
    return _counts({name: spark.table(name) for name in MODEL_RELATIONS}, "view_name").orderBy("view_name")


def refresh_marts(src: Sources, root: str, database: str, as_of=None) -> dict[str, list[PartRefresh]]:
    """Bring the five model tables of ``database`` up to date with ``src``; per table what became of its parts."""
    def task(name, df):
        part = F.year("order_date") if name == "fact_sales" else None
        return lambda: refresh_table(df, f"{database}.{name}", root, part)

    return run_concurrently({name: task(name, df) for name, df in model_relations(src, as_of).items()})


def publish_star_schema(src: Sources, root: str, database: str, as_of=None) -> DataFrame:
    """Write the five model tables of ``database``, with their files under ``root``; returns rows per table."""
    spark = src.order_headers.sparkSession
    refresh_marts(src, root, database, as_of)
    return _counts({name: spark.table(f"{database}.{name}") for name in MODEL_RELATIONS}, "table_name").orderBy("table_name")


def known_before(src: Sources, cut) -> Sources:
    """The sources with only those order headers and lines that were last changed before ``cut``."""
    early = F.col("modified_date") < F.lit(cut).cast("timestamp_ntz")
    return Sources(lambda table: getattr(src, table), order_headers=src.order_headers.where(early),
                   order_lines=src.order_lines.where(early))


def incremental_refresh(src: Sources, cut, root: str, database: str, as_of=None) -> DataFrame:
    """Publish the marts as of ``cut``, refresh them with all rows, and say which parts the refresh wrote."""
    refresh_marts(known_before(src, cut), root, database, as_of)
    parts = refresh_marts(src, root, database, as_of)
    rows = [(name, part.value, part.rows, part.rewritten) for name, own in sorted(parts.items()) for part in own]
    return src.order_headers.sparkSession.createDataFrame(
        rows, "table_name string, sales_year int, row_count long, rewritten boolean")


REPORTS = ("top_customers", "subcategory_share", "monthly_trend", "best_day_per_month", "weekday_profile",
           "lapsed_customers", "rfm_segments", "customer_type_profile", "segment_mix_by_type",
           "executive_dashboard", "customer_dashboard")


def reports(src: Sources, as_of=None) -> dict[str, DataFrame]:
    """The scheduled reports, sharing materialized current orders and segments.

    Current orders feed most reports and RFM segments three of them, so both are
    checkpointed once instead of being recomputed per report.
    """
    checkpoint_root(src.order_headers.sparkSession)
    used = src.order_headers.select("order_id", "revision_number", "order_date", "customer_id", "territory_id",
                                    "ship_date", "total_due")
    orders = model.current_orders(used).checkpoint(eager=True)
    shared = Sources(lambda t: getattr(src, t), order_headers=orders)
    seg_all = rfm.segments(orders, as_of).checkpoint(eager=True)
    seg = seg_all.join(model.account_types(src), "customer_id", "inner")
    return {
        "top_customers": sales.top_customers(shared, 10),
        "subcategory_share": sales.subcategory_share(src),
        "monthly_trend": sales.monthly_trend(orders),
        "best_day_per_month": sales.best_day_per_month(orders),
        "weekday_profile": sales.weekday_profile(orders),
        "lapsed_customers": customers.lapsed_customers(shared),
        "rfm_segments": seg_all.orderBy(F.desc("rfm_combined"), "customer_id"),
        "customer_type_profile": customers.customer_type_profile(shared),
        "segment_mix_by_type": rfm.segment_mix_by_type(seg),
        "executive_dashboard": kpis.executive_cards(shared),
        "customer_dashboard": kpis.customer_cards(shared, seg, as_of),
    }


def refresh_reports(src: Sources, root: str, database: str, as_of=None) -> DataFrame:
    """Rebuild every report from the raw tables and write each as its own table of ``database``."""
    def task(name, df):
        return lambda: publish_table(df, f"{database}.{name}", root)

    written = run_concurrently({name: task(name, df) for name, df in reports(src, as_of).items()})
    return _counts(written, "table_name").orderBy("table_name")
