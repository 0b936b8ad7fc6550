"""A first look at the source tables: missing values, distinct values and range of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, TimestampNTZType, TimestampType

from salesmart.sources.tables import Sources


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, exact number of distinct values, lowest and highest value as text.

    The table is read once. Its columns are stacked into (column, value) and equal
    values are counted together before they are shuffled, so neither a wide table
    nor a frequent value costs more than its distinct values.
    """
    kinds = {f.name: f.dataType for f in df.schema}
    text = {c: (F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(kind, (TimestampType, TimestampNTZType))
                else F.col(c).cast("string")) for c, kind in kinds.items()}
    values = df.select(*[value.alias(c) for c, value in text.items()]).unpivot([], list(kinds), "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    numbers = [c for c, kind in kinds.items() if isinstance(kind, NumericType)]
    times = [c for c, kind in kinds.items() if isinstance(kind, (TimestampType, TimestampNTZType))]
    scale = max([kinds[c].scale for c in numbers if isinstance(kinds[c], DecimalType)], default=0)
    number = F.when(F.col("column_name").isin(numbers), F.col("value")).cast(f"decimal(38,{scale})")
    place = F.struct(number.alias("number"), "value")  # text sorts by code point
    shown = lambda end: F.when(F.col("column_name").isin(times), F.substring(end["value"], 1, 10)).otherwise(end["value"])
    known = F.when(F.col("value").isNotNull(), place)
    return (counted.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_values"), F.min(known).alias("_min"), F.max(known).alias("_max"))
        .select(F.lit(table).alias("table_name"), "column_name", "row_count", "null_count", "distinct_values",
                shown(F.col("_min")).alias("min_value"), shown(F.col("_max")).alias("max_value")))


def profile_sources(src: Sources) -> DataFrame:
    """``profile_columns`` of all nine tables as they are. A table without rows gives none."""
    return reduce(DataFrame.unionByName, [profile_columns(df, name) for name, df in src.items()])
