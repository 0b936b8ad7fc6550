"""RFM (recency, frequency, monetary) metrics, quintile scores and segments.

Scores are exact ``NTILE(5)`` over all purchasing customers (``with_tiles``):
rows, not values, are split, and every sort ends with customer_id so the result
is deterministic. The per-customer metrics are checkpointed once before scoring,
because scoring reads them several times. Recency counts to today unless a job
names another day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import reporting_day
from salesmart.functions.labels import SEGMENT_BANDS, rfm_segment
from salesmart.functions.money import percent, ratio, rounded
from salesmart.operators.tiles import with_tiles
from salesmart.plans.model import (
    CURRENT_HEADERS_SQL,
    DIM_CUSTOMER_SQL,
    account_types,
    current_headers,
    dim_customer,
    sql_ratio,
    sql_round,
    sql_with,
)
from salesmart.sources.tables import Sources
from salesmart.storage import checkpoint_root

METRIC_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary"]
SCORE_COLUMNS = METRIC_COLUMNS + ["r_score", "f_score", "m_score"]
SEGMENT_COLUMNS = SCORE_COLUMNS + ["rfm_combined", "rfm_segment"]

# What each score sorts customers by, lowest first.
SCORES = {"r_score": "-recency_days", "f_score": "frequency", "m_score": "monetary"}


def rfm_metrics(orders: DataFrame, as_of=None) -> DataFrame:
    """Per customer with orders: days since the last order, order count, total spend.

    ``orders`` are current headers. Recency counts calendar days from the date of
    the latest order to ``as_of``; monetary is the unrounded sum of total_due.
    """
    return orders.groupBy("customer_id").agg(
        F.datediff(reporting_day(as_of), F.to_date(F.max("order_date"))).alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("total_due").cast("decimal(38,4)").alias("monetary"))


def add_scores(metrics: DataFrame, group: str = "0") -> DataFrame:
    """Add r, f and m quintile scores (5 = most recent, most frequent, highest spend).

    With ``group``, customers are scored separately within each value of that
    column (for example one snapshot date). The input is checkpointed here, since
    scoring reads it several times.
    """
    checkpoint_root(metrics.sparkSession)
    return with_tiles(metrics.checkpoint(eager=True), SCORES, "customer_id", 5, group)


def label_segments(scored: DataFrame) -> DataFrame:
    """Combined score and its band; monetary rounded to 2 places after scoring."""
    combined = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return (scored.withColumn("rfm_combined", combined)
            .withColumn("rfm_segment", rfm_segment("rfm_combined"))
            .withColumn("monetary", rounded("monetary")))


def rfm_scores(orders: DataFrame, as_of=None) -> DataFrame:
    """Metrics plus the three quintile scores."""
    return add_scores(rfm_metrics(orders, as_of)).select(*SCORE_COLUMNS)


def segments(orders: DataFrame, as_of=None) -> DataFrame:
    """Each purchasing customer labelled by the sum of its three scores (unordered)."""
    scored = add_scores(rfm_metrics(orders, as_of))
    return label_segments(scored).select(*SEGMENT_COLUMNS)


def rfm_segments(orders: DataFrame, as_of=None) -> DataFrame:
    """``segments`` ordered by combined score, highest first."""
    return segments(orders, as_of).orderBy(F.desc("rfm_combined"), "customer_id")


def segments_with_customers(src: Sources, as_of=None) -> DataFrame:
    """Segments of customers known to the dimension, with all dimension columns.

    Customers are scored over every purchasing customer id first; ids without an
    account are dropped afterwards and keep having taken a quintile slot.
    """
    seg = segments(current_headers(src), as_of)
    return seg.join(dim_customer(src), "customer_id", "inner")


def typed_segments(src: Sources, as_of=None) -> DataFrame:
    """``segments_with_customers`` without the names: only accounts are joined, neither persons nor stores."""
    return segments(current_headers(src), as_of).join(account_types(src), "customer_id", "inner")


DIM_SEGMENT_COLUMNS = ["customer_id", "customer_name", "customer_type", "r_score", "f_score", "m_score",
                       "rfm_combined", "recency_days", "frequency", "monetary", "rfm_segment"]


def dim_customer_segment(src: Sources, as_of=None) -> DataFrame:
    """RFM segments with customer name and type, for accounts in the dimension."""
    return segments_with_customers(src, as_of).select(*DIM_SEGMENT_COLUMNS)


def segment_mix_by_type(seg: DataFrame) -> DataFrame:
    """Customers per type and segment, and their percent within the type."""
    counts = seg.groupBy("customer_type", "rfm_segment").agg(F.count("*").alias("customer_count"))
    type_total = F.sum("customer_count").over(Window.partitionBy("customer_type"))
    return (counts.select("customer_type", "rfm_segment", "customer_count",
                          rounded(percent("customer_count", type_total), 1).alias("pct_within_type"))
            .orderBy("customer_type", F.desc("customer_count"), "rfm_segment"))


def segment_by_territory(src: Sources, as_of=None) -> DataFrame:
    """Segment mix per territory group of the customer's account."""
    seg = typed_segments(src, as_of)
    groups = src.territories.select("territory_id", F.col("group_name").alias("territory_group"))
    counts = (seg.join(groups, "territory_id", "left")
              .groupBy("territory_group", "rfm_segment")
              .agg(F.count("*").alias("customers"), F.sum("monetary").alias("_monetary")))
    group_total = F.sum("customers").over(Window.partitionBy("territory_group"))
    return (counts.select("territory_group", "rfm_segment", "customers",
                          rounded("_monetary").alias("monetary_total"),
                          rounded(percent("customers", group_total), 1).alias("pct_within_group"))
            .orderBy("territory_group", "rfm_segment"))


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of calendar quarters from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, ((first.month - 1) // 3) * 3 + 1
    while dt.date(y, m, 1) <= last:
        if dt.date(y, m, 1) >= first:
            out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 10 else (y, m + 3)
    return out


def snapshot_metrics(orders: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """RFM metrics as they stood at each snapshot date, from orders before it.

    Orders are added up per customer and the snapshot interval they fall in, and then
    along each customer's intervals. What stands after an interval holds at every
    snapshot until the next one with orders, so rows are copied last, as they leave:
    no task has to hold a customer once per snapshot.
    """
    dates = sorted(snapshots)
    interval = None
    for i, d in enumerate(dates):
        cond = F.col("order_date") < F.lit(d).cast("timestamp_ntz")
        interval = F.when(cond, F.lit(i)) if interval is None else interval.when(cond, F.lit(i))
    partial = (orders.select("customer_id", "order_date", "total_due", interval.alias("_interval"))
               .where(F.col("_interval").isNotNull())
               .groupBy("customer_id", "_interval")
               .agg(F.count("*").alias("_n"), F.sum("total_due").alias("_spend"),
                    F.max("order_date").alias("_last")))
    date_array = F.array(*[F.lit(d).cast("date") for d in dates])
    by_interval = Window.partitionBy("customer_id").orderBy("_interval")
    so_far = by_interval.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.coalesce(F.lead("_interval").over(by_interval), F.lit(len(dates)))
    standing = partial.select(
        "customer_id", "_interval", following.alias("_following"), F.sum("_n").over(so_far).alias("frequency"),
        F.sum("_spend").over(so_far).cast("decimal(38,4)").alias("monetary"), F.max("_last").over(so_far).alias("_last"))
    per = standing.select("customer_id", "frequency", "monetary", "_last",
                          F.explode(F.sequence(F.col("_interval"), F.col("_following") - 1)).alias("_snap"))
    snapshot_date = F.element_at(date_array, F.col("_snap") + 1)
    return per.select(snapshot_date.alias("snapshot_date"), "customer_id",
                      F.datediff(snapshot_date, F.to_date("_last")).alias("recency_days"),
                      "frequency", "monetary")


def snapshot_segments(orders: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """RFM segments at each snapshot date, scored within the snapshot."""
    metrics = snapshot_metrics(orders, snapshots)
    scored = add_scores(metrics, "snapshot_date")
    return label_segments(scored)


def quarterly_segment_snapshots(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Segment sizes at the start of each quarter, rescoring on the history known then."""
    dates = quarter_starts(first, last)
    metrics = snapshot_metrics(orders, dates)
    scored = label_segments(add_scores(metrics.withColumn("_monetary", F.col("monetary")),
                                       "snapshot_date"))
    return (scored.groupBy("snapshot_date", "rfm_segment")
            .agg(F.count("*").alias("customers"), rounded(F.sum("_monetary")).alias("monetary_total"))
            .orderBy("snapshot_date", "rfm_segment"))


def _moved_customers(orders: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """(customer_id, from_segment, to_segment) of every customer with orders.

    The earlier snapshot uses orders before ``earlier``; the later one all orders,
    scored as of ``later``. Customers new since the earlier date come from 'New'.
    """
    before = snapshot_metrics(orders, [earlier]).withColumn("_snapshot", F.lit(0))
    after = rfm_metrics(orders, later).select(F.lit(later).cast("date").alias("snapshot_date"),
                                              *METRIC_COLUMNS).withColumn("_snapshot", F.lit(1))
    scored = label_segments(add_scores(before.unionByName(after), "_snapshot"))
    old = scored.where("_snapshot = 0").select("customer_id", F.col("rfm_segment").alias("from_segment"))
    new = scored.where("_snapshot = 1").select("customer_id", F.col("rfm_segment").alias("to_segment"))
    return new.join(old, "customer_id", "left").fillna({"from_segment": "New"})


def segment_migration(orders: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """How customers moved between segments from one snapshot date to a later one."""
    moved = _moved_customers(orders, earlier, later)
    return (moved.groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers"))
            .orderBy("from_segment", "to_segment"))


def segment_transition_revenue(orders: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Orders and revenue between two snapshot dates per segment before and after, to price a move up."""
    day = F.col("order_date")
    between = (orders.where((day >= F.lit(earlier).cast("timestamp_ntz")) & (day < F.lit(later).cast("timestamp_ntz")))
               .groupBy("customer_id").agg(F.count("*").alias("_orders"), F.sum("total_due").alias("_revenue")))
    revenue = F.coalesce("_revenue", F.lit(0))
    return (_moved_customers(orders, earlier, later).join(between, "customer_id", "left")
            .groupBy("from_segment", "to_segment")
            .agg(F.count("*").alias("customers"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
                 F.sum(revenue).alias("_revenue"))
            .select("from_segment", "to_segment", "customers", "orders", rounded("_revenue").alias("revenue"),
                    rounded(ratio("_revenue", "customers")).alias("revenue_per_customer"))
            .orderBy("from_segment", "to_segment"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written in plain form with NTILE for tests.

def sql_segment(combined: str) -> str:
    """CASE expression giving the segment band of a combined score."""
    whens = " ".join(f"WHEN {combined} BETWEEN {lo} AND {hi} THEN '{label}'"
                     for lo, hi, label in SEGMENT_BANDS)
    return f"CASE {whens} END"


def sql_scored(source: str, partition: str = "") -> str:
    """SELECT adding NTILE(5) r, f and m scores to a metrics relation."""
    part = f"PARTITION BY {partition} " if partition else ""
    return f"""SELECT *,
           CAST(ntile(5) OVER ({part}ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER ({part}ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER ({part}ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM {source}"""


RFM_METRICS_SQL = """rfm_metrics AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-07-01') AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(total_due) AS DECIMAL(38,4)) AS monetary
    FROM current_headers GROUP BY customer_id)"""

RFM_SCORES_SQL = f"""rfm_scores AS ({sql_scored('rfm_metrics')})"""

RFM_SEGMENTS_SQL = f"""rfm_segments AS (
    SELECT customer_id, recency_days, frequency, CAST(round(monetary, 2) AS DECIMAL(38,2)) AS monetary,
           r_score, f_score, m_score, r_score + f_score + m_score AS rfm_combined,
           {sql_segment('r_score + f_score + m_score')} AS rfm_segment
    FROM rfm_scores)"""

DIM_CUSTOMER_SEGMENT_SQL = """dim_customer_segment AS (
    SELECT s.customer_id, c.customer_name, c.customer_type, s.r_score, s.f_score, s.m_score,
           s.rfm_combined, s.recency_days, s.frequency, s.monetary, s.rfm_segment, c.territory_id
    FROM rfm_segments s JOIN dim_customer c ON c.customer_id = s.customer_id)"""

RFM_CTES = (CURRENT_HEADERS_SQL, RFM_METRICS_SQL, RFM_SCORES_SQL, RFM_SEGMENTS_SQL)
SEGMENT_CTES = RFM_CTES + (DIM_CUSTOMER_SQL, DIM_CUSTOMER_SEGMENT_SQL)

RFM_METRICS_QUERY_SQL = sql_with(CURRENT_HEADERS_SQL, RFM_METRICS_SQL, select="SELECT * FROM rfm_metrics")
RFM_SCORES_QUERY_SQL = sql_with(CURRENT_HEADERS_SQL, RFM_METRICS_SQL, RFM_SCORES_SQL,
                                select="SELECT * FROM rfm_scores")
RFM_SEGMENTS_QUERY_SQL = sql_with(*RFM_CTES, select="SELECT * FROM rfm_segments ORDER BY rfm_combined DESC")
DIM_CUSTOMER_SEGMENT_QUERY_SQL = sql_with(*SEGMENT_CTES, select="""
SELECT customer_id, customer_name, customer_type, r_score, f_score, m_score, rfm_combined,
       recency_days, frequency, monetary, rfm_segment
FROM dim_customer_segment""")

SEGMENT_MIX_BY_TYPE_SQL = sql_with(*SEGMENT_CTES, select=f"""
SELECT customer_type, rfm_segment, count(*) AS customer_count,
       {sql_ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY customer_type)', 1, 100)} AS pct_within_type
FROM dim_customer_segment GROUP BY 1, 2 ORDER BY 1, 3 DESC""")

SEGMENT_BY_TERRITORY_SQL = sql_with(*SEGMENT_CTES, select=f"""
SELECT t.group_name AS territory_group, d.rfm_segment, count(*) AS customers,
       {sql_round('sum(d.monetary)')} AS monetary_total,
       {sql_ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY t.group_name)', 1, 100)} AS pct_within_group
FROM dim_customer_segment d LEFT JOIN territories t ON t.territory_id = d.territory_id
GROUP BY 1, 2 ORDER BY 1, 2""")

QUARTERLY_SEGMENT_SNAPSHOTS_SQL = sql_with(CURRENT_HEADERS_SQL, """snaps AS (
    SELECT CAST(s AS DATE) AS snapshot_date
    FROM generate_series(TIMESTAMP '2022-04-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH) t(s))""",
                                           """m AS (
    SELECT s.snapshot_date, h.customer_id,
           date_diff('day', CAST(max(h.order_date) AS DATE), s.snapshot_date) AS recency_days,
           count(*) AS frequency, sum(h.total_due) AS monetary
    FROM snaps s JOIN current_headers h ON h.order_date < s.snapshot_date
    GROUP BY 1, 2)""", f"""sc AS ({sql_scored('m', 'snapshot_date')})""", select=f"""
SELECT snapshot_date, {sql_segment('r_score + f_score + m_score')} AS rfm_segment, count(*) AS customers,
       {sql_round('sum(monetary)')} AS monetary_total
FROM sc GROUP BY 1, 2 ORDER BY 1, 2""")

_EARLIER_CTES = ("""em AS (
    SELECT customer_id,
           date_diff('day', CAST(max(order_date) AS DATE), DATE '2024-07-01') AS recency_days,
           count(*) AS frequency, sum(total_due) AS monetary
    FROM current_headers WHERE order_date < TIMESTAMP '2024-07-01' GROUP BY 1)""", f"""es AS ({sql_scored('em')})""")

SEGMENT_MIGRATION_SQL = sql_with(*RFM_CTES, *_EARLIER_CTES, select=f"""
SELECT coalesce({sql_segment('e.r_score + e.f_score + e.m_score')}, 'New') AS from_segment,
       l.rfm_segment AS to_segment, count(*) AS customers
FROM rfm_segments l LEFT JOIN es e ON e.customer_id = l.customer_id
GROUP BY 1, 2 ORDER BY 1, 2""")

SEGMENT_TRANSITION_REVENUE_SQL = sql_with(*RFM_CTES, *_EARLIER_CTES, """y AS (
    SELECT customer_id, count(*) AS n, sum(total_due) AS revenue FROM current_headers
    WHERE order_date >= TIMESTAMP '2024-07-01' AND order_date < TIMESTAMP '2025-07-01' GROUP BY 1)""", select=f"""
SELECT coalesce({sql_segment('e.r_score + e.f_score + e.m_score')}, 'New') AS from_segment,
       l.rfm_segment AS to_segment, count(*) AS customers, CAST(coalesce(sum(y.n), 0) AS BIGINT) AS orders,
       {sql_round('coalesce(sum(y.revenue), 0)')} AS revenue,
       {sql_ratio('coalesce(sum(y.revenue), 0)', 'count(*)', 2)} AS revenue_per_customer
FROM rfm_segments l LEFT JOIN es e ON e.customer_id = l.customer_id LEFT JOIN y ON y.customer_id = l.customer_id
GROUP BY 1, 2""")
