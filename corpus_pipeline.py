"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_folder) and works on everything that the stage before it
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlake.llm.decontamination import without_leaks
from liftlake.llm.line_quality import kept_documents
from liftlake.llm.near_duplicates import without_near_duplicates
from liftlake.llm.sharding import add_shards
from liftlake.llm.source_mixing import mixed_documents
from liftlake.plans.workspace import pin
from liftlake.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and the boilerplate lines of the others."""
    return kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return without_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks, up to twice; a repeat is a row of its own."""
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the training shard of each document; shards have nearly equal bytes."""
    return add_shards(docs, 16)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
