"""The ``NTILE`` bucket of a row whose place in the order is known."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_of_position(position: Column, rows: Column, buckets: int) -> Column:
    """NTILE bucket (1-based) of the 1-based ``position`` among ``rows`` rows."""
    q = F.floor(rows / F.lit(buckets)).cast("long")
    r = (rows - q * F.lit(buckets)).cast("long")
    big = r * (q + 1)  # rows held by the first r buckets, each of size q + 1
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = r + F.floor((position - 1 - big) / F.nullif(q, F.lit(0))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")
