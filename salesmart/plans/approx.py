"""Approximate measures for fast refreshes over very many rows.

They use Spark's mergeable sketches: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Both are
computed as partial aggregates on the map side and merged after the shuffle,
so no group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.labels import rfm_segment
from salesmart.functions.money import rounded
from salesmart.plans.model import clean_lines
from salesmart.plans.rfm import SEGMENT_COLUMNS, rfm_metrics
from salesmart.sources.tables import Sources

QUINTILES = (0.2, 0.4, 0.6, 0.8)
# Rank error of percentile_approx is about 1 / ACCURACY of the row count.
ACCURACY = 10_000


def approx_distinct_customers_by_month(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order month, over the header rows as given."""
    return (headers.groupBy(cal.sales_year().alias("sales_year"), cal.sales_month().alias("sales_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))
            .orderBy("sales_year", "sales_month"))


def approx_monetary_quantiles(orders: DataFrame, quantiles=QUINTILES, as_of=None) -> DataFrame:
    """Spend cut points at the given fractions of purchasing customers."""
    metrics = rfm_metrics(orders, as_of)
    cuts = metrics.agg(F.percentile_approx("monetary", list(quantiles), ACCURACY).alias("_cuts"))
    return (cuts.select(F.posexplode("_cuts").alias("_i", "cut_point"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1)
                    .alias("quantile"), F.col("cut_point").cast("decimal(38,4)"))
            .orderBy("quantile"))


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Order count, and estimated median and 90th percentile order value, per month."""
    g = orders.groupBy(cal.sales_year().alias("sales_year"), cal.sales_month().alias("sales_month")).agg(
        F.count("*").alias("orders"),
        F.percentile_approx("total_due", [0.5, 0.9], ACCURACY).alias("_q"))
    return (g.select("sales_year", "sales_month", "orders",
                     F.col("_q")[0].cast("decimal(19,4)").alias("median_total_due"),
                     F.col("_q")[1].cast("decimal(19,4)").alias("p90_total_due"))
            .orderBy("sales_year", "sales_month"))


def approx_top_products(src: Sources, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of distinct order lines, with their line counts.

    Counting per product is a partial aggregate whose state is one counter per
    product on each task, so it stays small however many lines there are; the
    counts are exact, which the approximate contract also accepts.
    """
    lines = clean_lines(src.order_lines.select("order_line_id", "product_id"))
    from pyspark.sql import Window

    per = lines.groupBy("product_id").agg(F.count("*").alias("_lines"))
    # One row per product: the grand total over them is a window on a small table.
    total = F.sum("_lines").over(Window.partitionBy())
    return (per.withColumn("_n", total)
            .where(F.col("_lines") >= F.col("_n") * F.lit(share))
            .select("product_id", F.col("_lines").cast("double").alias("est_lines"))
            .orderBy(F.desc("est_lines"), "product_id"))


def _score_by_cuts(value: F.Column, cuts) -> F.Column:
    """1 + the number of cut points strictly below ``value``."""
    score = F.lit(1)
    for c in cuts:
        score = score + F.when(value > F.lit(c), 1).otherwise(0)
    return score.cast("int")


def approx_rfm_segments(orders: DataFrame, as_of=None) -> DataFrame:
    """RFM scores from approximate quintile cut points of each metric.

    Cut points are taken on the sort key of each score (recency negated, since
    the most recent customers score 5), so a score is the number of cut points
    the customer's value exceeds, plus one.
    """
    metrics = rfm_metrics(orders, as_of)
    n = metrics.count()
    # Where the first four of five buckets end: the remainder goes to the first ones, one row each.
    ends = [b * (n // 5) + min(b, n % 5) for b in range(1, 5)]
    q = [(end - 0.5) / n for end in ends if end] if n else [0.5]
    # Twelve cut points in all: a fixed-size result, fetched once and used as literals.
    cuts = metrics.agg(
        F.percentile_approx(-F.col("recency_days"), q, ACCURACY).alias("r"),
        F.percentile_approx("frequency", q, ACCURACY).alias("f"),
        F.percentile_approx("monetary", q, ACCURACY).alias("m")).first()
    if cuts is None or cuts["r"] is None:
        cuts = {"r": [], "f": [], "m": []}
    scored = (metrics
              .withColumn("r_score", _score_by_cuts(-F.col("recency_days"), cuts["r"]))
              .withColumn("f_score", _score_by_cuts(F.col("frequency"), cuts["f"]))
              .withColumn("m_score", _score_by_cuts(F.col("monetary"), cuts["m"])))
    combined = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return (scored.withColumn("rfm_combined", combined)
            .withColumn("rfm_segment", rfm_segment("rfm_combined"))
            .withColumn("monetary", rounded("monetary"))
            .select(*SEGMENT_COLUMNS))
