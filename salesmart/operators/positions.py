"""Every row's exact place in a global order, without sorting all rows in one task.

1. range-partition the rows on the full sort key (Spark samples balanced bounds),
   sort within partitions and number the rows of each partition;
2. write that as a reliable checkpoint, so partition bounds are fixed;
3. count rows per partition and group, and add the counts up to starting offsets:
   one small row per pair, whatever the number of rows;
4. position = offset + number within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.storage import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def with_positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), *, position: str = "_position",
                   rows: str = "_rows", ranges: int | None = None) -> DataFrame:
    """Add each row's 1-based ``position`` under ``order`` within its group, and the group's number of ``rows``.

    ``order`` must be a total order within each group (end it with a unique key),
    which makes the result deterministic. Null group values form groups of their
    own. ``ranges`` fixes the number of range partitions; by default the session's
    shuffle settings size them.
    """
    checkpoint_root(df.sparkSession)
    group = list(group)
    sort_key = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(ranges, *sort_key) if ranges else df.repartitionByRange(*sort_key)
    numbered = (ranged.sortWithinPartitions(*sort_key)
                .withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
                .withColumn("_idx", F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    counts = numbered.groupBy("_part", *group).agg(F.count("*").alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    # The offset table derives from ``numbered`` itself, so its columns get names
    # of their own before it is joined back.
    keys = [f"_group_{i}" for i in range(len(group))]
    offsets = counts.select(
        F.col("_part").alias("_offset_part"), *[F.col(g).alias(k) for g, k in zip(group, keys)],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_n").over(whole).alias("_group_rows"))
    same = [F.col("_part") == F.col("_offset_part"), *[F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]]
    return numbered.join(offsets, same).select(
        *[F.col(c) for c in df.columns], (F.col("_idx") + F.col("_offset") + 1).alias(position),
        F.col("_group_rows").alias(rows))
