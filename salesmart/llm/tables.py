"""Reading the corpus tables and cutting lineage between the steps of a corpus job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.storage import fresh_folder

# Ids sent to every executor at most (8 bytes each); longer lists are joined by shuffle.
BROADCAST_IDS = 1_000_000


def read_corpus(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so neither a repeated use nor a lost
    executor runs the steps before them again.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``ids``; rows with a null key stay.

    The ids are counted first. Only a short list is broadcast, and then the
    texts stay where they are; a long one is joined by shuffle.
    """
    listed = materialized(ids.select(F.col(key).alias("_gone")).distinct(), "dropped-ids")
    if listed.count() <= BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, docs[key] == listed["_gone"], "left_anti")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often and deep ``use`` reads it.

    The optimizer copies a named column into the lambdas that read it, where it
    would be computed again for every element; the variable of a lambda is not.
    """
    return F.transform(F.array(value), use)[0]
