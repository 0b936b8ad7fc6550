"""Raw tables read as streams of files, in file order, and kept as logs of their batches.

A table is either one Parquet file ``<table>.parquet`` or a folder of that name
holding part files; new files dropped there are picked up by later batches.

A log is plain Parquet with one folder per batch. A batch only adds its own rows,
whatever they revise, and readers reduce the rows to what is current. Folding old
batches together is an ordinary job (``FeedLog.compact``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources.schemas import ALL_SCHEMAS
from salesmart.sources.tables import table_location
from salesmart.storage import list_folders, path_exists, write_once


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, location: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one raw table with its declared schema (no inference, no footers opened)."""
    path = table_location(location, table)
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path_exists(spark, path) and not _is_dir(spark, path):
        # A single file: stream its folder, keeping only that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(name.removeprefix(prefix)) for name in list_folders(spark, folder) if name.startswith(prefix))


class FeedLog:
    """The ``columns`` of one raw table's feed under ``<root>/<table>``, batch by batch."""

    def __init__(self, root: str, table: str, columns: Sequence[str]):
        self.table, self.columns = table, list(columns)
        self.path = f"{root.rstrip('/')}/{table}"

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch whole. A restarted stream may replay one that is there; it stays as it is."""
        if batch_id not in _numbers(batch.sparkSession, f"{self.path}/rows", "batch="):
            write_once(batch.select(*self.columns), f"{self.path}/rows", f"batch={batch_id}")

    def run(self, spark: SparkSession, location: str, files_per_batch: int | None = None) -> None:
        """Add every file of the feed not yet added, then stop."""
        query = (table_stream(spark, location, self.table, files_per_batch).writeStream.foreachBatch(self.append)
                 .option("checkpointLocation", f"{self.path}/_checkpoint").trigger(availableNow=True).start())
        run_to_end(query)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows added, with those that ``compact`` folded together reduced."""
        schema = ALL_SCHEMAS[self.table]
        fields = type(schema)([schema[c] for c in self.columns])
        folded = _numbers(spark, f"{self.path}/folded", "through=")[-1:]
        later = [n for n in _numbers(spark, f"{self.path}/rows", "batch=") if not folded or n > folded[0]]
        folders = [f"{self.path}/folded/through={n}" for n in folded] + [f"{self.path}/rows/batch={n}" for n in later]
        return spark.read.schema(fields).parquet(*folders) if folders else spark.createDataFrame([], fields)

    def compact(self, spark: SparkSession, reduced: Callable[[DataFrame], DataFrame]) -> None:
        """Fold all batches into one folder holding ``reduced`` of their rows.

        Readers use it from then on. The folders it replaces are left to the
        deployment to clear.
        """
        batches = _numbers(spark, f"{self.path}/rows", "batch=")
        if batches and batches[-1] not in _numbers(spark, f"{self.path}/folded", "through="):
            write_once(reduced(self.rows(spark)), f"{self.path}/folded", f"through={batches[-1]}")
