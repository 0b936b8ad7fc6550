"""What the order, line and shipment feeds amount to so far.

The feeds are kept as logs (``FeedLog``), and every result is worked out from them
when it is asked for. So it depends only on the rows that have arrived: not on
their order, on how they were cut into batches, or on replays after a restart. A
later revision, a late header or a late parcel takes its effect wherever it belongs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import reporting_day
from salesmart.operators.dedup import distinct_rows
from salesmart.plans.model import (
    CURRENT_HEADERS_SQL,
    HEADER_COLUMNS,
    LINE_COLUMNS,
    clean_lines,
    current_orders,
    fact_from,
    sql_with,
)
from salesmart.plans.quality import rejected_order_lines
from salesmart.sources.schemas import SHIPMENTS
from salesmart.sources.tables import Sources
from salesmart.streaming.feeds import FeedLog

UPSERT_COLUMNS = ["order_id", "revision_number", "order_date", "customer_id", "territory_id", "status",
                  "total_due", "modified_date"]
FACT_LINE_COLUMNS = ["order_id", "order_line_id", "product_id", "order_qty", "unit_price", "unit_price_discount"]


class SalesFeeds:
    """Logs of the three feeds under ``root``, and the results drawn from them."""

    def __init__(self, root: str):
        self.headers = FeedLog(root, "order_headers", HEADER_COLUMNS)
        self.lines = FeedLog(root, "order_lines", LINE_COLUMNS)
        self.shipments = FeedLog(root, "shipments", SHIPMENTS.names)

    def run(self, spark: SparkSession, location: str, tables: Iterable[str] = ("order_headers", "order_lines", "shipments"),
            files_per_batch: int | None = None) -> None:
        """Read every file of these feeds that has not been read, then stop."""
        for log in (self.headers, self.lines, self.shipments):
            if log.table in tables:
                log.run(spark, location, files_per_batch)

    def compact(self, spark: SparkSession) -> None:
        """Keep one row per order, line and shipment of what has arrived."""
        self.headers.compact(spark, current_orders)
        self.lines.compact(spark, clean_lines)
        self.shipments.compact(spark, distinct_rows)

    def current_orders(self, spark: SparkSession) -> DataFrame:
        """The highest revision of each order."""
        return current_orders(self.headers.rows(spark))

    def daily_revenue(self, spark: SparkSession) -> DataFrame:
        """Orders and revenue per order day."""
        return (self.current_orders(spark).groupBy(F.to_date("order_date").alias("order_day"))
                .agg(F.count("*").alias("orders"), F.sum("total_due").cast("decimal(38,4)").alias("revenue"))
                .orderBy("order_day"))

    def rejected_lines(self, products: DataFrame) -> DataFrame:
        """Lines whose header has not arrived, or whose product is not among ``products``."""
        spark = products.sparkSession
        return rejected_order_lines(Sources(order_lines=self.lines.rows(spark), order_headers=self.headers.rows(spark),
                                            products=products))

    def fact(self, spark: SparkSession) -> DataFrame:
        """The line-grain sales fact."""
        return fact_from(clean_lines(self.lines.rows(spark).select(*FACT_LINE_COLUMNS)), self.current_orders(spark))

    def late_shipments(self, spark: SparkSession, as_of=None) -> DataFrame:
        """Orders that left the warehouse after the day booked for them, or have not left though it is past.

        Days booked before ``as_of`` (today by default) count. An order leaves the
        list when a revision or an earlier parcel clears it.
        """
        booked = (self.current_orders(spark)
                  .where(F.col("ship_date") < reporting_day(as_of).cast("timestamp_ntz"))
                  .select("order_id", "customer_id", F.to_date("ship_date").alias("booked_date")))
        first = self.shipments.rows(spark).groupBy("order_id").agg(F.min("ship_date").alias("first_shipped"))
        return (booked.join(first, "order_id", "left")
                .where(F.col("first_shipped").isNull() | (F.to_date("first_shipped") > F.col("booked_date")))
                .select("order_id", "customer_id", "booked_date", "first_shipped",
                        F.datediff("first_shipped", "booked_date").alias("days_late")))


# Reference SQL over the raw tables: what each result holds once the feeds are drained.
STREAMING_ORDER_UPSERT_SQL = sql_with(CURRENT_HEADERS_SQL, select=f"""
SELECT {", ".join(UPSERT_COLUMNS)} FROM current_headers""")

STREAMING_DAILY_REVENUE_SQL = sql_with(CURRENT_HEADERS_SQL, select="""
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders, CAST(sum(total_due) AS DECIMAL(38,4)) AS revenue
FROM current_headers GROUP BY 1 ORDER BY 1""")

STREAMING_LATE_SHIPMENTS_SQL = sql_with(CURRENT_HEADERS_SQL, select="""
SELECT h.order_id, h.customer_id, CAST(h.ship_date AS DATE) AS booked_date, s.first_shipped,
       CAST(date_diff('day', CAST(h.ship_date AS DATE), CAST(s.first_shipped AS DATE)) AS INTEGER) AS days_late
FROM current_headers h
LEFT JOIN (SELECT order_id, min(ship_date) AS first_shipped FROM shipments GROUP BY 1) s ON s.order_id = h.order_id
WHERE h.ship_date < TIMESTAMP '2025-07-01'
  AND (s.first_shipped IS NULL OR CAST(s.first_shipped AS DATE) > CAST(h.ship_date AS DATE))""")
