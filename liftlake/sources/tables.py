"""Readers for the raw input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the lake.
RAW_TABLES = [
    "change_records",
    "athletes",
    "recovery_pages",
    "sleep_pages",
    "api_requests",
    "invocations",
    "starter_catalog",
]


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def change_records(spark: SparkSession, root: str) -> DataFrame:
    """The store's change log."""
    return read_table(spark, root, "change_records")
