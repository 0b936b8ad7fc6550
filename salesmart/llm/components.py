"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Every step only keeps or shortens
links, so the table never outgrows the links it started from, and a hub costs a
partial minimum per task instead of a gathered neighbour list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import materialized


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.select("low", "high").union(links.select(F.col("high"), F.col("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    return (both.join(least, F.col("node") == F.col("centre")).where("other > node")
            .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("centre"), "least")
    moved = (links.join(least, F.col("high") == F.col("centre")).where("low > least")
             .select(F.col("least").alias("low"), F.col("low").alias("high")))
    return moved.union(least.select(F.col("least").alias("low"), F.col("centre").alias("high"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest, equal only while nothing changes."""
    digest = F.xxhash64("low", "high").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of two node columns.

    ``component`` is the smallest node reachable. Nodes without a link to
    another node are absent; links with a null end and self links are ignored.
    """
    a, b = links.columns[:2]
    ends = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    current = materialized(ends.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("low") < F.col("high")))
                           .distinct(), "component-links")
    before, now = None, _state(current)
    while now != before:
        current = materialized(_small_star(_large_star(current)), "component-links")
        before, now = now, _state(current)
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
