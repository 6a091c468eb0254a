"""Prepare a document table for language-model training, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; its result is written
as Parquet before the next one starts. ``folder`` holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import drop_contaminated
from tally.llm.jobs import MIX_WEIGHTS, mix_levels
from tally.llm.near_dedup import drop_near_duplicates
from tally.llm.quality_rules import drop_low_quality
from tally.llm.source_mixing import mix_sources
from tally.llm.storage import stored
from tally.llm.substring_dedup import drop_repeated_paragraphs
from tally.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated paragraphs out of the texts; documents with nothing else are dropped."""
    left = drop_repeated_paragraphs(docs).where(F.expr("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that domains, languages and sources meet their weights."""
    return mix_sources(docs, mix_levels(docs), MIX_WEIGHTS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
