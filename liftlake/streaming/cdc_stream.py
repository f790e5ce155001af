"""Continuous landing of the change stream, with quarantine.

Two streaming queries read the same change source, each with its own
checkpoint: one routes and decodes records into bronze (fan-out per entity and
ingest day), the other writes quarantined records to a dead-letter table.  Both
use the file sink, whose commit log makes the output exactly-once across stops
and restarts: a replayed micro-batch never lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftlake.operators import cdc
from liftlake.sources import bronze


def file_stream(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` matching ``file_glob``, oldest first.

    Each micro-batch takes at most ``max_files_per_trigger`` new files, so landing files
    of bounded size bounds a batch.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_bronze_stream(
    changes: DataFrame, bronze_root: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Land good change records in bronze as gzip JSON Lines by entity and ingest day."""
    records = bronze.cdc_records(cdc.landable(changes))
    writer = (
        records.writeStream.format("text")
        .option("path", bronze_root)
        .option("checkpointLocation", checkpoint)
        .option("compression", "gzip")
        .partitionBy("entity", *bronze.PARTITIONS)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def start_dead_letter_stream(
    changes: DataFrame, dead_letter_root: str, checkpoint: str, available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Write malformed and over-age change records, with their reason, to the dead-letter table."""
    writer = (
        cdc.cdc_dead_letter(changes).writeStream.format("parquet")
        .option("path", dead_letter_root)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def run_ingest(changes: DataFrame, root: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries under ``root`` (bronze, dead letter and their checkpoints)."""
    return (
        start_bronze_stream(changes, f"{root}/bronze", f"{root}/checkpoints/bronze", available_now),
        start_dead_letter_stream(changes, f"{root}/dead_letter", f"{root}/checkpoints/dead_letter", available_now),
    )


def landed(spark: SparkSession, root: str) -> DataFrame:
    """Records per entity and ingest day landed by the stream so far."""
    return bronze.landed_counts(spark, f"{root}/bronze")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter rows written by the stream so far."""
    return spark.read.parquet(f"{root}/dead_letter").select(
        "event_id", "athlete_id", "arrived_at", "reason", F.col("age_seconds").cast("double").alias("age_seconds")
    )
