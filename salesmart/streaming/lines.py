"""The order line feed as a stream that writes each line once.

Structured Streaming's own deduplication remembers every order_line_id seen in the
state store (no watermark, since a copy may arrive at any delay), and the file sink
commits each batch's files exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.model import LINE_COLUMNS
from salesmart.streaming.feeds import run_to_end, table_stream


class LineDedup:
    """Each order line written once to ``<root>/lines``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def run(self, spark: SparkSession, location: str, files_per_batch: int | None = None) -> None:
        lines = table_stream(spark, location, "order_lines", files_per_batch).dropDuplicates(["order_line_id"])
        query = (lines.writeStream.format("parquet").option("path", f"{self.root}/lines")
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        run_to_end(query)

    def lines(self, spark: SparkSession) -> DataFrame:
        # The sink's commit log lists only the files of completed batches.
        return spark.read.parquet(f"{self.root}/lines").select(*LINE_COLUMNS)
