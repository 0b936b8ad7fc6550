"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and writes what it
keeps as Parquet, so a restart or a lost executor never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontamination, language, personal_data, segmentation, simhash
from salesmart.llm.pieces import tokenizer_file
from salesmart.llm.tables import materialized, read_corpus


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return language.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, read_corpus(spark, folder, "benchmark", "item_id", "text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return personal_data.redacted(docs)


def sample_segmentations(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each text as sampled sequences of piece ids, with the text they decode to."""
    return segmentation.segmentations(docs, tokenizer_file(segmentation.MODEL), with_text=True)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data redaction", redact_personal_data),
    ("sampled segmentation", sample_segmentations),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the last stage's rows."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
