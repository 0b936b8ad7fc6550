"""Ingestion: read the raw tables strictly, validate them and write clean copies.

Per table: the files' own schema is checked against the declaration (a missing
column or an unreadable type stops the job); rows with a null in a required
column go to quarantine; exact copies are written once; order headers keep
only their highest revision. Nothing else is changed. Each output replaces an
earlier one whole, so a rerun after a stop gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.catalog import publish_table
from salesmart.operators.dedup import distinct_rows, latest_per_key, parts_for
from salesmart.sources.schemas import SCHEMAS, required_columns
from salesmart.sources.tables import source_scan
from salesmart.storage import run_concurrently


def clean_copy(table: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one raw table."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(SCHEMAS[table])])
    quarantined = raw.where(missing)
    valid, parts = raw.where(~missing), parts_for(raw)
    if table == "order_headers":
        clean = latest_per_key(valid, ["order_id"], "revision_number", parts=parts)
    else:
        clean = distinct_rows(valid, parts=parts)
    return clean, quarantined


def ingest_sources(spark: SparkSession, location: str, root: str, database: str = "clean",
                   fmt: str = "parquet") -> DataFrame:
    """Validate and copy all nine tables; one row of counts per table.

    Clean copies become the tables of ``database``, which ``load_sources`` reads
    with the format ``catalog``; quarantined rows those of ``<database>_quarantine``.
    Their files lie under ``root``.
    """
    # The schema of every table is checked before anything is written.
    raws = {table: source_scan(spark, location, table, fmt, validate=True) for table in SCHEMAS}

    def task(table):
        def run():
            clean, quarantined = clean_copy(table, raws[table])
            return _count_row(table, raws[table], publish_table(clean, f"{database}.{table}", root),
                              publish_table(quarantined, f"{database}_quarantine.{table}", root))
        return run

    counts = run_concurrently({table: task(table) for table in SCHEMAS})
    return reduce(DataFrame.unionByName, counts.values()).orderBy("table_name")


def _count_row(table: str, raw: DataFrame, written: DataFrame, held: DataFrame) -> DataFrame:
    parts = [raw.select(F.lit("read").alias("_what")), written.select(F.lit("written").alias("_what")),
             held.select(F.lit("quarantined").alias("_what"))]
    tagged = reduce(DataFrame.unionByName, parts)
    return tagged.agg(F.lit(table).alias("table_name"),
                      F.count_if(F.col("_what") == "read").alias("rows_read"),
                      F.count_if(F.col("_what") == "written").alias("rows_written"),
                      F.count_if(F.col("_what") == "quarantined").alias("rows_quarantined"))
