"""Tables that any Spark session can read by name.

The rows of a table lie in plain Parquet folders, and its name is a catalog view
over them. New rows go to new folders. One catalog update then points the name to
them, so a reader sees the old table or the new one, never a part of either, and a
reader of the old one finishes on it. Old folders are left to the deployment to
clear, as only it knows when their last reader is done.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = "table_part"
_PROPERTY = "part."
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null


class Part(NamedTuple):
    """One folder of a table and a digest of its rows, whatever their order."""
    folder: str
    rows: int
    digest: str


class PartRefresh(NamedTuple):
    """What a refresh found: the part's value (null for the rest), its rows, and whether it was written."""
    value: int | None
    rows: int
    rewritten: bool


def _new_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def _point(spark: SparkSession, name: str, schema: StructType, parts: dict[str, Part]) -> None:
    """Make ``name`` show the rows of exactly these folders."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    columns = ", ".join(f"`{c}`" for c in schema.names)
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{part.folder}`" for part in parts.values())
    notes = ", ".join(f"'{_PROPERTY}{key}' = '{json.dumps(part)}'" for key, part in parts.items()) or "'parts' = 'none'"
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({notes}) AS {rows or f'SELECT {no_rows} WHERE false'}")


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as the table ``name`` (``database.table``) with its rows under ``root``, replacing it whole."""
    spark, folder = df.sparkSession, _new_folder(root, name)
    df.write.parquet(folder)
    _point(spark, name, df.schema, {_NO_VALUE: Part(folder, -1, "")})
    return spark.table(name)


def _current_parts(spark: SparkSession, name: str) -> dict[str, Part]:
    if not spark.catalog.tableExists(name):
        return {}
    notes = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key").startswith(_PROPERTY)).collect()
    return {r["key"].removeprefix(_PROPERTY): Part(*json.loads(r["value"])) for r in notes}


def _digests(rows: DataFrame, columns: list[str]) -> dict[str, tuple[int, str]]:
    """Per part its row count and the sums of two hashes of its rows."""
    nulls = [F.col(c).isNull() for c in columns]  # a null leaves a hash as it was
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    found = rows.groupBy(_PART).agg(F.count("*").alias("rows"), F.concat_ws(" ", *sums).alias("digest")).collect()
    return {_NO_VALUE if r[_PART] is None else str(r[_PART]): (r["rows"], r["digest"]) for r in found}


def refresh_table(df: DataFrame, name: str, root: str, part: Column | None = None) -> list[PartRefresh]:
    """Bring the table ``name`` to the rows of ``df``, writing only the parts whose rows changed.

    ``part`` is an integer expression with few values, such as the year; rows with
    an equal value form a part. Without it the table is one part. Parts are
    compared by digest, so the order of rows makes no difference. All changes
    appear at once. Parts that have lost all their rows go. The rows are worked out
    once and kept on disk between the comparison and the writing.
    """
    spark = df.sparkSession
    before = _current_parts(spark, name)
    rows = df.withColumn(_PART, (F.lit(None) if part is None else part).cast("int"))
    folder = _new_folder(root, name)
    if before:
        rows = rows.persist(StorageLevel.DISK_ONLY)
        try:
            now = _digests(rows, df.columns)
            written = [key for key, found in now.items() if key not in before or before[key][1:] != found]
            if written:
                changed = F.coalesce(F.col(_PART).cast("string"), F.lit(_NO_VALUE)).isin(written)
                rows.where(changed).write.partitionBy(_PART).parquet(folder)
        finally:
            rows.unpersist()
    else:
        rows.write.partitionBy(_PART).parquet(folder)
        now = _digests(spark.read.schema(rows.schema).parquet(folder), df.columns)
        written = list(now)
    parts = {key: Part(f"{folder}/{_PART}={key}", *found) if key in written else before[key]
             for key, found in sorted(now.items())}
    if written or parts.keys() != before.keys() or not before:
        _point(spark, name, df.schema, parts)
    return [PartRefresh(None if key == _NO_VALUE else int(key), own.rows, key in written) for key, own in parts.items()]
