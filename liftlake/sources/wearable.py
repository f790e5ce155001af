"""Wearable sync pages: flatten landed pages into one row per delivered record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.timefmt import parse_instant


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page's ``records``, with the page's athlete, sync and time.

    Pages with an empty or null list deliver nothing.  Repeats, unscored records and
    naps are kept as delivered.
    """
    return pages.select(
        "athlete_id", "sync_id", "synced_at", "page_id", F.explode("records").alias("_r")
    ).select("athlete_id", "sync_id", "synced_at", "page_id", "_r.*")


def recovery_records(recovery_pages: DataFrame) -> DataFrame:
    """Delivered recovery records."""
    return page_records(recovery_pages)


def sleep_records(sleep_pages: DataFrame) -> DataFrame:
    """Delivered sleep records."""
    return page_records(sleep_pages)


def window_misses(recovery_pages: DataFrame, sleep_pages: DataFrame, hours: int = 24) -> DataFrame:
    """Records that no sync run asked for although runs went on: kind, athlete_id, record_id, created_at and next_run_at.

    A run asks for what was created in the ``hours`` before it.  So a record is missed when the athlete's first run after its creation
    comes later than that.  The first run is looked for in the month of the record, then in the months after it.
    """
    def records(pages: DataFrame, kind: str, id_name: str) -> DataFrame:
        made = parse_instant(F.col("created_at"))
        return page_records(pages).select(F.lit(kind).alias("kind"), "athlete_id", F.col(id_name).cast("string").alias("record_id"), made.alias("created_at"))

    delivered = records(recovery_pages, "recovery", "cycle_id").unionByName(records(sleep_pages, "sleep", "id"))
    made = delivered.filter("record_id IS NOT NULL AND created_at IS NOT NULL").groupBy("kind", "athlete_id", "record_id").agg(
        F.min("created_at").alias("created_at")
    )
    runs = recovery_pages.select("athlete_id", "synced_at").union(sleep_pages.select("athlete_id", "synced_at")).distinct()
    line = made.withColumn("_at", F.col("created_at")).unionByName(
        runs.select("athlete_id", F.col("synced_at").alias("_at"), F.col("synced_at").alias("_run")), allowMissingColumns=True
    ).withColumn("_month", F.trunc("_at", "month"))
    rest_of_month = Window.partitionBy("athlete_id", "_month").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_months = Window.partitionBy("athlete_id").orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    months = line.groupBy("athlete_id", "_month").agg(F.min("_run").alias("_first"))
    months = months.select("athlete_id", "_month", F.min("_first").over(later_months).alias("_later"))
    found = line.withColumn("_next", F.min("_run").over(rest_of_month)).filter("record_id IS NOT NULL").join(months, ["athlete_id", "_month"])
    next_run = F.coalesce("_next", "_later")
    missed = F.unix_micros(next_run) - F.unix_micros("created_at") > hours * 3_600_000_000
    return found.filter(missed).select("kind", "athlete_id", "record_id", "created_at", next_run.alias("next_run_at"))
