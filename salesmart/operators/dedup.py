"""Collapsing repeated rows: exact copies and successive versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a stored table that one task may hold while it looks for copies or versions.
ROWS_PER_TASK = 500_000


def parts_for(table: DataFrame) -> int | None:
    """Into how many parts to deal out the whole rows of a stored table; None leaves it to the session.

    A session deals any table into the same number of parts, so memory of a task grows
    with the table. Here the number of parts grows instead. Counting the rows of a
    Parquet table reads none of its columns.
    """
    rows = table.count()
    return -(-rows // ROWS_PER_TASK) if rows > ROWS_PER_TASK else None


def _deal_out(df: DataFrame, columns: Sequence[str], parts: int | None) -> DataFrame:
    return df.repartition(parts, *columns) if parts else df.repartition(*columns)


def latest_per_key(df: DataFrame, key: Sequence[str], version: str, keep_first: bool = False,
                   parts: int | None = None) -> DataFrame:
    """One row per ``key``: the row with the highest ``version`` (lowest with ``keep_first``).

    Rows equal in key and version must be copies, so the pick is unique in content.
    Rows are dealt out by key before they are sorted. Nearly every key has a single
    row, so sorting each part of the source first would only hold all of it in memory.
    Columns the caller drops later are pruned at the scan. ``parts`` is how many parts
    to deal out (see ``parts_for``).
    """
    order = F.col(version).asc() if keep_first else F.col(version).desc()
    w = Window.partitionBy(*key).orderBy(order)
    ranked = _deal_out(df, key, parts).withColumn("_version_rank", F.row_number().over(w))
    return ranked.filter("_version_rank = 1").drop("_version_rank")


def distinct_rows(df: DataFrame, together: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Exact copies written once.

    When copies are guaranteed to agree on every column given a key, projecting
    the needed columns (key included) before this keeps the result exact and lets
    the scan read only those columns. Copies are few, so rows are dealt out before
    copies are looked for: no task holds a whole part of the source in memory.
    Hashing on whole rows spreads a hot key over many tasks; with ``together``, rows
    equal in these columns stay in one task, which saves a later join on them a shuffle.
    ``parts`` is how many parts to deal out (see ``parts_for``).
    """
    return _deal_out(df, together or df.columns, parts).distinct()
