"""Generic data-quality checks: a table's grain and a foreign key's integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grain_check(df: DataFrame, keys: Sequence[str], table: str = "") -> DataFrame:
    """One row: rows, distinct non-null keys, keys held by 2+ rows, rows with a null key part.

    Rows are first counted per key with partial aggregation, so a key repeated a
    million times is merged on the map side.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_rows"), F.max(any_null.cast("int")).alias("_null"))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count_if(F.col("_null") == 0).alias("distinct_keys"),
        F.count_if((F.col("_null") == 0) & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_rows"))), F.lit(0)).cast("long")
        .alias("null_key_rows"),
    ).withColumn("grain_holds", (F.col("repeated_keys") == 0) & (F.col("null_key_rows") == 0))


def relationship_check(child: DataFrame, column: str, parent: DataFrame, key: str,
                       name: str = "") -> DataFrame:
    """One row: child rows whose value is matched, null, or dangling in the parent key.

    Child values are counted per value first, so the join sees each distinct value
    once however often it repeats; the parent side is reduced to distinct keys.
    """
    values = child.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_rows"))
    parents = parent.select(F.col(key).alias("_key")).distinct().withColumn("_found", F.lit(True))
    joined = values.join(parents, values["_value"] == parents["_key"], "left")
    return joined.agg(
        F.lit(name).alias("relationship"),
        F.coalesce(F.sum(F.when(F.col("_found"), F.col("_rows"))), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).cast("long")
        .alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_value").isNotNull() & F.col("_found").isNull(), F.col("_rows"))),
                   F.lit(0)).cast("long").alias("dangling"),
    )
