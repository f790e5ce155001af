"""Error and throttle alarms over the function invocation log, in five-minute windows.

Windows are 300-second tumbling intervals of ``started_at`` aligned to the epoch.  Two streams
read the log.  One raises an alarm for every window as it closes, once the log has moved on by the time
that rows are usually late; it keeps only open windows as state.  The other keeps the exact counts: it has no state
and no watermark, each micro-batch writes its own counts under its batch id, and reading adds them up.  So a
log row counts however late it arrives, and a replayed batch replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WINDOW = "5 minutes"
# How late log rows may be and still count in the alarm raised when their window closes.
LATENESS = "10 minutes"
ERROR_OUTCOMES = ["error", "timeout"]
THROTTLE_OUTCOMES = ["throttled"]


def windowed_hits(invocations: DataFrame, outcomes: list[str], by_function: bool, name: str) -> DataFrame:
    """Matching invocations with their window (and function), each counting 1 in the column ``name``."""
    hits = invocations.filter(F.col("outcome").isin(outcomes)).withColumn("window", F.window("started_at", WINDOW))
    return hits.select(
        *(["function_name"] if by_function else []),
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), F.lit(1).cast("long").alias(name),
    )


def add_up(rows: DataFrame) -> DataFrame:
    """Sum the last column per combination of the others."""
    *keys, name = rows.columns
    return rows.groupBy(*keys).agg(F.sum(name).alias(name))


def start_alarm_stream(
    hits: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Write the counts of every micro-batch under its batch id (exactly-once per batch id)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch id is the folder's partition value; a replayed batch overwrites its own folder.
        add_up(batch).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    writer = hits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_breach_stream(
    hits: DataFrame, out_root: str, checkpoint: str, lateness: str = LATENESS, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Append every window with hits once, with its count, as soon as it closes; the file sink keeps this exact across stops."""
    *keys, name = [c for c in hits.columns if c not in ("window_start", "window_end")]
    window = F.window("window_start", WINDOW)
    closed = hits.withWatermark("window_start", lateness).groupBy(*keys, window.alias("window")).agg(F.sum(name).alias(name))
    rows = closed.select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), name)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", out_root).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_alarms(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts of every window over all batches written so far."""
    return add_up(spark.read.parquet(out_root).drop("batch_id"))


def error_alarms(invocations: DataFrame) -> DataFrame:
    """Errors and timeouts per function and five-minute window."""
    return windowed_hits(invocations, ERROR_OUTCOMES, True, "errors")


def throttle_alarms(invocations: DataFrame) -> DataFrame:
    """Throttled calls across all functions per five-minute window."""
    return windowed_hits(invocations, THROTTLE_OUTCOMES, False, "throttles")
