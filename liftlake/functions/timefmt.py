"""Column helpers for the lake's time texts.

Times are stored as ISO-8601 text in UTC.  These helpers assume the session
time zone is UTC (``spark.sql.session.timeZone``), which :func:`use_utc` sets.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every time text of the lake is in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def epoch_to_iso_sql(epoch_seconds: str) -> str:
    """SQL: epoch seconds (double) as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; null stays null.

    Microseconds are the fraction rounded half to even, as a standard-library conversion
    gives them; the fraction is written only when it is not zero.
    """
    e = epoch_seconds
    micros = f"CAST(bround(({e} - floor({e})) * 1000000D, 0) AS BIGINT)"
    return (
        f"CASE WHEN {e} IS NULL THEN NULL ELSE concat("
        f"date_format(timestamp_micros(CAST(floor({e}) AS BIGINT) * 1000000 + {micros}), \"yyyy-MM-dd'T'HH:mm:ss\"), "
        f"CASE WHEN {micros} % 1000000 = 0 THEN '' ELSE concat('.', lpad(CAST({micros} % 1000000 AS STRING), 6, '0')) END, "
        f"'+00:00') END"
    )


def epoch_to_iso(epoch_seconds: str) -> Column:
    """The epoch-seconds column named ``epoch_seconds`` as ISO text (see :func:`epoch_to_iso_sql`)."""
    return F.expr(epoch_to_iso_sql(epoch_seconds))


def timestamp_to_iso(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` (the fraction only when non-zero)."""
    micros = (F.unix_micros(ts) % F.lit(1_000_000)).cast("long")
    base = F.date_format(ts, _SECONDS_FORMAT)
    fraction = F.when(micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(F.concat(base, fraction, F.lit("+00:00")))


def parse_instant(text: Column) -> Column:
    """ISO-8601 text (offset or 'Z') to a timestamp; null when it does not parse."""
    return F.try_to_timestamp(text)


def ymd_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day texts of a UTC timestamp (partition values)."""
    return (
        F.date_format(ts, "yyyy"),
        F.date_format(ts, "MM"),
        F.date_format(ts, "dd"),
    )
