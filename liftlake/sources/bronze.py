"""The bronze layer: append-only gzip JSON Lines, partitioned by ingest day.

Change records land under ``<bronze>/entity=<entity>/year=/month=/day=`` with
their untagged attributes under the original names (keys ``PK`` and ``SK`` upper
case, every value as text, numbers quoted) plus ``athlete_id``,
``_cdc_event_name``, ``_cdc_timestamp`` and ``_cdc_sequence_number``.
Wearable records land under ``<bronze>/<kind>/year=/month=/day=`` with their
nested fields, ``athlete_id`` and ``_sync_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from liftlake.functions.tagged import NUMBER
from liftlake.functions.timefmt import timestamp_to_iso, ymd_parts

PARTITIONS = ["year", "month", "day"]
# Attribute names the bronze record adds beside the item's own attributes.
ENVELOPE = ["athlete_id", "_cdc_event_name", "_cdc_timestamp", "_cdc_sequence_number"]
# Typed attributes of landed sets (all others are text).
SET_INT_FIELDS = ["set_order", "reps", "rir"]
SET_DOUBLE_FIELDS = ["weight_kg", "estimated_1rm"]
SET_BOOL_FIELDS = ["is_weight_pr", "is_e1rm_pr"]
SET_TEXT_FIELDS = ["set_id", "session_id", "exercise_id", "original_exercise_id", "set_type", "timestamp"]


def cdc_records(decoded: DataFrame) -> DataFrame:
    """Decoded changes as bronze JSON lines with their ``entity`` and ingest-day partition values."""
    own = F.map_filter(F.col("fields"), lambda k, _v: ~k.isin(ENVELOPE))
    envelope = F.create_map(
        F.lit("athlete_id"), F.col("athlete_id").cast("string"),
        F.lit("_cdc_event_name"), F.col("event_name"),
        F.lit("_cdc_timestamp"), F.col("cdc_timestamp"),
        F.lit("_cdc_sequence_number"), F.col("cdc_sequence_number"),
    )
    year, month, day = ymd_parts(F.col("arrived_at"))
    return decoded.select(
        "entity", year.alias("year"), month.alias("month"), day.alias("day"),
        F.to_json(F.map_concat(own, envelope)).alias("value"),
    )


def write_cdc(records: DataFrame, bronze_root: str) -> None:
    """Append bronze lines as gzip text, one folder per entity and ingest day.

    A rebalance on the partition columns groups each folder's lines into few tasks
    (few files per folder) while adaptive execution splits a hot day across tasks.
    """
    (
        records.hint("rebalance", "entity", *PARTITIONS).write.mode("append")
        .partitionBy("entity", *PARTITIONS)
        .option("compression", "gzip")
        .text(bronze_root)
    )


def read_lines(spark: SparkSession, bronze_root: str, entities: list[str] | None = None) -> DataFrame:
    """Landed change lines with ``entity`` and ingest-day partition values (zero-padded text).

    The entity filter is on a partition column, so other entities' folders are never listed.
    """
    schema = StructType([StructField(c, StringType()) for c in ["value", "entity", *PARTITIONS]])
    lines = spark.read.schema(schema).text(bronze_root)
    return lines.filter(F.col("entity").isin(entities)) if entities else lines


def read_cdc_decoded(spark: SparkSession, bronze_root: str, entities: list[str] | None = None) -> DataFrame:
    """Landed changes in the decoded shape (``athlete_id, entity, event_name, pk, sk, fields, ...``)."""
    m = F.from_json(F.col("value"), "MAP<STRING, STRING>")
    return read_lines(spark, bronze_root, entities).select("entity", m.alias("_m")).select(
        F.col("_m")["athlete_id"].cast("long").alias("athlete_id"),
        "entity",
        F.col("_m")["_cdc_event_name"].alias("event_name"),
        F.col("_m")["PK"].alias("pk"),
        F.col("_m")["SK"].alias("sk"),
        F.map_filter("_m", lambda k, _v: ~k.isin(ENVELOPE)).alias("fields"),
        F.col("_m")["_cdc_timestamp"].alias("cdc_timestamp"),
        F.col("_m")["_cdc_sequence_number"].alias("cdc_sequence_number"),
    )


def landed_counts(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Records per entity and ingest-day partition, counted from the landed files."""
    return read_lines(spark, bronze_root).groupBy("entity", *PARTITIONS).agg(F.count(F.lit(1)).alias("records"))


def bronze_sets(spark: SparkSession, bronze_root: str, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Landed sets read back under their fixed schema, numbers typed whether quoted or bare.

    ``date_from`` and ``date_to`` bound the ingest day inclusively; the bound is on the
    partition columns only, so whole folders are pruned before any file is read.
    """
    text_fields = ["PK", "SK", *SET_TEXT_FIELDS, *SET_INT_FIELDS, *SET_DOUBLE_FIELDS, *SET_BOOL_FIELDS,
                   "_cdc_event_name", "_cdc_timestamp", "_cdc_sequence_number"]
    schema = StructType([StructField(f, StringType()) for f in text_fields])
    lines = read_lines(spark, bronze_root, ["sets"])
    day = F.concat_ws("-", *PARTITIONS)
    if date_from is not None:
        lines = lines.filter(day >= date_from)
    if date_to is not None:
        lines = lines.filter(day <= date_to)
    rows = lines.select(F.from_json("value", schema).alias("_r"), *PARTITIONS).select("_r.*", *PARTITIONS)
    return rows.select(
        F.col("PK").alias("pk"), F.col("SK").alias("sk"),
        *[F.col(f) for f in SET_TEXT_FIELDS[:5]],
        F.trim(F.col("set_order")).try_cast("int").alias("set_order"),
        F.trim(F.col("weight_kg")).try_cast("double").alias("weight_kg"),
        F.trim(F.col("reps")).try_cast("int").alias("reps"),
        F.trim(F.col("rir")).try_cast("int").alias("rir"),
        F.col("is_weight_pr").try_cast("boolean").alias("is_weight_pr"),
        F.col("is_e1rm_pr").try_cast("boolean").alias("is_e1rm_pr"),
        F.trim(F.col("estimated_1rm")).try_cast("double").alias("estimated_1rm"),
        "timestamp", "_cdc_event_name", "_cdc_timestamp", "_cdc_sequence_number", *PARTITIONS,
    )


def wearable_records(pages: DataFrame, kind: str) -> DataFrame:
    """Delivered wearable records of one kind as bronze rows stamped with the sync time."""
    year, month, day = ymd_parts(F.col("synced_at"))
    return pages.select(
        "athlete_id", "sync_id", "synced_at", F.explode("records").alias("_r"),
    ).select(
        F.lit(kind).alias("kind"), "athlete_id", "sync_id", "synced_at", "_r.*",
        timestamp_to_iso(F.col("synced_at")).alias("_sync_timestamp"),
        year.alias("year"), month.alias("month"), day.alias("day"),
    )


def write_wearable(records: DataFrame, bronze_root: str, kind: str) -> None:
    """Append wearable records of one kind as gzip JSON Lines by sync day (rebalanced as :func:`write_cdc`)."""
    (
        records.drop("kind", "sync_id", "synced_at").hint("rebalance", *PARTITIONS).write.mode("append")
        .partitionBy(*PARTITIONS)
        .option("compression", "gzip")
        .json(f"{bronze_root}/{kind}")
    )


def read_wearable(spark: SparkSession, bronze_root: str, kind: str, element_schema: StructType) -> DataFrame:
    """Landed wearable records of one kind with ``athlete_id`` and ``synced_at``."""
    schema = StructType(
        [StructField("athlete_id", LongType())]
        + list(element_schema.fields)
        + [StructField("_sync_timestamp", StringType())]
        + [StructField(p, StringType()) for p in PARTITIONS]
    )
    rows = spark.read.schema(schema).json(f"{bronze_root}/{kind}")
    return rows.withColumn("synced_at", F.to_timestamp("_sync_timestamp"))


# Attributes of each landed change table.
CHANGE_TABLES = {
    "equipment": [
        "equipment_id", "equipment_type", "name", "weight_kg", "quantity", "settings_schema", "is_archived",
        "created_at", "updated_at",
    ],
    "exercises": [
        "exercise_id", "name", "muscle_group", "default_bar_id", "has_plate_calculator", "is_unilateral", "weak_side",
        "rest_timer_seconds", "machine_settings", "replacement_exercise_ids", "notes", "is_archived", "created_at",
        "updated_at",
    ],
    "plans": ["plan_id", "name", "split_type", "is_active", "created_at", "updated_at"],
    "plan_days": ["day_number", "day_name", "exercises"],
    "sessions": [
        "session_id", "plan_id", "plan_day_number", "date", "status", "started_at", "completed_at", "notes",
        "created_at", "deleted_at",
    ],
    "sets": [*SET_TEXT_FIELDS, *SET_INT_FIELDS, *SET_DOUBLE_FIELDS, *SET_BOOL_FIELDS],
    "session_exercise_notes": ["session_id", "exercise_id", "note_text", "created_at"],
    "corrections": ["correction_id", "set_id", "session_id", "field", "old_value", "new_value", "reason", "created_at"],
}
WEARABLE_TABLES = {
    "recovery": "cycle_id BIGINT, sleep_id STRING, user_id BIGINT, created_at STRING, updated_at STRING, "
    "score_state STRING, score STRUCT<user_calibrating: BOOLEAN, recovery_score: DOUBLE, resting_heart_rate: DOUBLE, "
    "hrv_rmssd_milli: DOUBLE, spo2_percentage: DOUBLE, skin_temp_celsius: DOUBLE>",
    "sleep": "id STRING, cycle_id BIGINT, user_id BIGINT, start STRING, `end` STRING, nap BOOLEAN, score_state STRING, "
    "created_at STRING, updated_at STRING, score STRUCT<stage_summary: STRUCT<total_in_bed_time_milli: BIGINT, "
    "total_awake_time_milli: BIGINT, total_no_data_time_milli: BIGINT, total_light_sleep_time_milli: BIGINT, "
    "total_slow_wave_sleep_time_milli: BIGINT, total_rem_sleep_time_milli: BIGINT, sleep_cycle_count: INT, "
    "disturbance_count: INT>, respiratory_rate: DOUBLE, sleep_performance_percentage: DOUBLE, "
    "sleep_consistency_percentage: DOUBLE, sleep_efficiency_percentage: DOUBLE>",
}

# Types of attributes wherever they occur; flags are recognised by their names, all others are text.
WHOLE_FIELDS = {
    "INT": ["quantity", "rest_timer_seconds", "plan_day_number", "day_number", "set_order", "reps", "rir"],
    "BIGINT": ["cycle_id", "user_id"],
}
DOUBLE_FIELDS = ["weight_kg", "estimated_1rm"]
FLAG_FIELDS = "^(is_.*|has_.*|nap)$"
NESTED_FIELDS = {
    "exercises": "ARRAY<STRUCT<exercise_id: STRING, `order`: INT, target_sets: INT, target_reps: STRING, set_type: STRING>>",
    "replacement_exercise_ids": "ARRAY<STRING>",
    "settings_schema": "MAP<STRING, STRING>",
    "machine_settings": "MAP<STRING, STRING>",
}


def _typed(name: str, value: Column) -> Column:
    """The landed text of an attribute under its type; null where it doesn't read."""
    for dtype, fields in WHOLE_FIELDS.items():
        if name in fields:
            return F.when(value.rlike(r"^[+-]?\d+$"), value.try_cast(dtype))
    if name in DOUBLE_FIELDS:
        return F.when(value.rlike(NUMBER), value.try_cast("double"))
    if name in NESTED_FIELDS:
        return F.from_json(value, NESTED_FIELDS[name])
    return value.try_cast("boolean") if name.startswith(("is_", "has_")) else value


def bronze_table(spark: SparkSession, changes_root: str, wearable_root: str, name: str) -> DataFrame:
    """Any of the ten landed tables by name, typed: lists, settings and scores nested, partition values as text."""
    if name in WEARABLE_TABLES:
        schema = StructType.fromDDL(WEARABLE_TABLES[name])
        return read_wearable(spark, wearable_root, name, schema).drop("synced_at")
    record = F.from_json("value", "MAP<STRING, STRING>").alias("_m")
    value = lambda attribute: F.try_element_at("_m", F.lit(attribute))
    return read_lines(spark, changes_root, [name]).select(record, *PARTITIONS).select(
        value("athlete_id").cast("long").alias("athlete_id"), value("PK").alias("pk"), value("SK").alias("sk"),
        *[_typed(a, value(a)).alias(a) for a in CHANGE_TABLES[name]],
        *[value(a).alias(a) for a in ENVELOPE[1:]], *PARTITIONS,
    )


def _reads() -> Column:
    """Whether the text in ``value`` reads as the type of the attribute ``column_name``."""
    name, value = F.col("column_name"), F.col("value")
    reads = F.when(name.isin(DOUBLE_FIELDS), value.rlike(NUMBER)).when(
        name.rlike(FLAG_FIELDS), value.try_cast("boolean").isNotNull()
    )
    for dtype, fields in WHOLE_FIELDS.items():
        reads = reads.when(name.isin(fields), value.rlike(r"^[+-]?\d+$") & value.try_cast(dtype).isNotNull())
    return reads.otherwise(F.lit(True))


def catalog(spark: SparkSession, changes_root: str, wearable_root: str) -> DataFrame:
    """Per landed table and attribute: its table's records, and the values that read as its type or are lost.

    Attributes are found in the records, so one that no schema names is listed too.  An
    attribute that is null in every record has no row; an empty text is a value.
    """
    lines = read_lines(spark, changes_root).select(F.col("entity").alias("table_name"), "value")
    for kind in WEARABLE_TABLES:
        lines = lines.unionByName(spark.read.text(f"{wearable_root}/{kind}").select(F.lit(kind).alias("table_name"), "value"))
    # Each record also gives one entry without a name, which counts it.
    entries = F.map_entries(F.from_json("value", "MAP<STRING, STRING>"))
    record = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    values = lines.select("table_name", F.inline(F.concat(record, F.coalesce(entries, F.array())))).toDF(
        "table_name", "column_name", "value"
    )
    given = F.col("value").isNotNull()
    counts = values.groupBy("table_name", "column_name").agg(
        F.count("*").alias("n"), F.count_if(given & _reads()).alias("filled"), F.count_if(given & ~_reads()).alias("lost")
    )
    records = F.max(F.when(F.col("column_name").isNull(), F.col("n"))).over(Window.partitionBy("table_name"))
    found = counts.withColumn("records", records).filter("column_name <> 'athlete_id' AND filled + lost > 0")
    return found.select("table_name", "column_name", "records", "filled", "lost")
