"""Silver models: the latest version of every entity, typed.

The six change-log models share one kernel: drop removals, then keep, per
athlete and entity id, the change with the greatest change time compared as
text (nulls lowest), then the greatest sequence number compared as text.
Removals are dropped *before* ranking, so hard-deleted rows live on in silver.
The two wearable models keep scored records from their latest sync.
With ``ordered`` a model keeps the columns that ranked its records, so later ones can be merged in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.tagged import attr


def key_after(text: Column, pattern: str) -> Column:
    """The first group of ``pattern`` in ``text``; null (not empty) when it does not match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


# What decides which of an item's records is the latest: its key, and the columns that order them.
CHANGE_ORDER = ["cdc_timestamp", "cdc_sequence_number"]
SYNC_ORDER = ["synced_at", "updated_at"]
VERSIONED = {
    "stg_equipment": ("equipment_id", CHANGE_ORDER), "stg_exercises": ("exercise_id", CHANGE_ORDER),
    "stg_plans": ("plan_id", CHANGE_ORDER), "stg_sessions": ("session_id", CHANGE_ORDER), "stg_sets": ("set_id", CHANGE_ORDER),
    "stg_corrections": ("correction_id", CHANGE_ORDER), "stg_recovery": ("recovery_id", SYNC_ORDER), "stg_sleep": ("sleep_id", SYNC_ORDER),
}


def latest_per_key(rows: DataFrame, key: str, order: list[str] = CHANGE_ORDER, *ties: Column) -> DataFrame:
    """Latest record per ``(athlete_id, key)`` by the ``order`` columns, nulls lowest; for changes time text, then sequence text."""
    w = Window.partitionBy("athlete_id", key).orderBy(*[F.col(c).desc_nulls_last() for c in order], *ties)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _entity(decoded: DataFrame, entity: str) -> DataFrame:
    return decoded.filter((F.col("entity") == entity) & (F.col("event_name") != "REMOVE"))


def _order_cols() -> list[Column]:
    return [F.col("cdc_timestamp"), F.col("cdc_sequence_number")]


def _silver(decoded: DataFrame, entity: str, key: str, columns: list[Column], ordered: bool) -> DataFrame:
    typed = _entity(decoded, entity).select("athlete_id", *columns, *_order_cols())
    latest = latest_per_key(typed, key)
    return latest if ordered else latest.drop(*CHANGE_ORDER)


def equipment_columns() -> list[Column]:
    """Typed columns of an equipment record from ``pk``, ``sk`` and untagged ``fields``."""
    f = "fields"
    return [
        key_after(F.col("pk"), r"^EQ#(.+)$").alias("equipment_id"),
        attr(f, "name").alias("name"),
        attr(f, "equipment_type").alias("equipment_type"),
        attr(f, "weight_kg", "double").alias("weight_kg"),
        attr(f, "quantity", "int").alias("quantity"),
        attr(f, "settings_schema").alias("settings_schema"),
        attr(f, "is_archived", "boolean").alias("is_archived"),
        attr(f, "created_at").alias("created_at"),
        attr(f, "updated_at").alias("updated_at"),
    ]


def stg_equipment(decoded: DataFrame, ordered: bool = False) -> DataFrame:
    """Latest equipment items with weight, quantity and archive flag typed."""
    return _silver(decoded, "equipment", "equipment_id", equipment_columns(), ordered)


def exercises_columns() -> list[Column]:
    """Typed columns of an exercise record from ``pk``, ``sk`` and untagged ``fields``."""
    f = "fields"
    return [
        key_after(F.col("pk"), r"^EX#(.+)$").alias("exercise_id"),
        attr(f, "name").alias("name"),
        attr(f, "muscle_group").alias("muscle_group"),
        attr(f, "default_bar_id").alias("default_bar_id"),
        attr(f, "has_plate_calculator", "boolean").alias("has_plate_calculator"),
        attr(f, "is_unilateral", "boolean").alias("is_unilateral"),
        attr(f, "weak_side").alias("weak_side"),
        attr(f, "rest_timer_seconds", "int").alias("rest_timer_seconds"),
        attr(f, "machine_settings").alias("machine_settings"),
        F.from_json(attr(f, "replacement_exercise_ids"), "ARRAY<STRING>").alias("replacement_exercise_ids"),
        attr(f, "notes").alias("notes"),
        attr(f, "is_archived", "boolean").alias("is_archived"),
        attr(f, "created_at").alias("created_at"),
        attr(f, "updated_at").alias("updated_at"),
    ]


def stg_exercises(decoded: DataFrame, ordered: bool = False) -> DataFrame:
    """Latest exercises, keeping the replacement list and machine settings."""
    return _silver(decoded, "exercises", "exercise_id", exercises_columns(), ordered)


def plans_columns() -> list[Column]:
    """Typed columns of a plan record from ``pk``, ``sk`` and untagged ``fields``."""
    f = "fields"
    return [
        key_after(F.col("pk"), r"^PLAN#(.+)$").alias("plan_id"),
        attr(f, "name").alias("name"),
        attr(f, "split_type").alias("split_type"),
        attr(f, "is_active", "boolean").alias("is_active"),
        attr(f, "created_at").alias("created_at"),
        attr(f, "updated_at").alias("updated_at"),
    ]


def stg_plans(decoded: DataFrame, ordered: bool = False) -> DataFrame:
    """Latest training plans, active or not."""
    return _silver(decoded, "plans", "plan_id", plans_columns(), ordered)


def sessions_columns() -> list[Column]:
    """Typed columns of a session record from ``pk``, ``sk`` and untagged ``fields``."""
    f = "fields"
    return [
        key_after(F.col("pk"), r"^SESSION#(.+)$").alias("session_id"),
        attr(f, "plan_id").alias("plan_id"),
        attr(f, "plan_day_number", "int").alias("plan_day_number"),
        attr(f, "date").alias("date"),
        attr(f, "status").alias("status"),
        attr(f, "started_at").alias("started_at"),
        attr(f, "completed_at").alias("completed_at"),
        attr(f, "notes").alias("notes"),
        attr(f, "created_at").alias("created_at"),
    ]


def stg_sessions(decoded: DataFrame, ordered: bool = False) -> DataFrame:
    """Latest training sessions; every status, deleted included, stays."""
    return _silver(decoded, "sessions", "session_id", sessions_columns(), ordered)


def sets_columns() -> list[Column]:
    """Typed columns of a set record from ``pk``, ``sk`` and untagged ``fields``."""
    f = "fields"
    return [
        key_after(F.col("sk"), r"^SET#[0-9]+#(.+)$").alias("set_id"),
        key_after(F.col("pk"), r"^SESSION#(.+)$").alias("session_id"),
        attr(f, "exercise_id").alias("exercise_id"),
        attr(f, "original_exercise_id").alias("original_exercise_id"),
        attr(f, "set_type").alias("set_type"),
        attr(f, "set_order", "int").alias("set_order"),
        attr(f, "weight_kg", "double").alias("weight_kg"),
        attr(f, "reps", "int").alias("reps"),
        attr(f, "rir", "int").alias("rir"),
        attr(f, "is_weight_pr", "boolean").alias("is_weight_pr"),
        attr(f, "is_e1rm_pr", "boolean").alias("is_e1rm_pr"),
        attr(f, "estimated_1rm", "double").alias("estimated_1rm"),
        attr(f, "timestamp").alias("timestamp"),
    ]


def stg_sets(decoded: DataFrame, ordered: bool = False) -> DataFrame:
    """Latest logged sets with typed columns; hard deletes are ignored."""
    return _silver(decoded, "sets", "set_id", sets_columns(), ordered)


def corrections_columns() -> list[Column]:
    """Typed columns of a correction record from ``pk``, ``sk`` and untagged ``fields``."""
    f = "fields"
    return [
        key_after(F.col("sk"), r"^CORR#(.+)$").alias("correction_id"),
        key_after(F.col("pk"), r"^CORR#(.+)$").alias("set_id"),
        attr(f, "session_id").alias("session_id"),
        attr(f, "field").alias("field"),
        attr(f, "old_value").alias("old_value"),
        attr(f, "new_value").alias("new_value"),
        attr(f, "reason").alias("reason"),
        attr(f, "created_at").alias("created_at"),
    ]


def stg_corrections(decoded: DataFrame, ordered: bool = False) -> DataFrame:
    """Latest correction audit records, values left as text."""
    return _silver(decoded, "corrections", "correction_id", corrections_columns(), ordered)


def _latest_sync(records: DataFrame, key: str, ordered: bool) -> DataFrame:
    latest = latest_per_key(records, key, SYNC_ORDER)
    return latest if ordered else latest.drop(*SYNC_ORDER)


def stg_recovery(recovery_records: DataFrame, ordered: bool = False) -> DataFrame:
    """One row per scored recovery cycle from its latest sync, five scores flattened, dated by creation.

    Input: one row per delivered recovery record with ``athlete_id``, ``synced_at`` and
    the record's fields (see :func:`liftlake.sources.wearable.recovery_records`).
    """
    scored = recovery_records.filter(F.col("score_state") == "SCORED").select(
        "athlete_id",
        "synced_at",
        "updated_at",
        F.col("cycle_id").cast("string").alias("recovery_id"),
        F.substring("created_at", 1, 10).alias("date"),
        F.col("score.recovery_score").alias("recovery_score"),
        F.col("score.hrv_rmssd_milli").alias("hrv_rmssd"),
        F.col("score.resting_heart_rate").alias("resting_heart_rate"),
        F.col("score.spo2_percentage").alias("spo2"),
        F.col("score.skin_temp_celsius").alias("skin_temp_celsius"),
        "created_at",
    )
    return _latest_sync(scored, "recovery_id", ordered)


def _minutes(milli: Column) -> Column:
    """Whole minutes of a millisecond count, truncated toward zero."""
    return (milli / F.lit(60000)).cast("long").cast("int")


def stg_sleep(sleep_records: DataFrame, ordered: bool = False) -> DataFrame:
    """One row per scored night sleep from its latest sync; stages in whole minutes, efficiency a fraction.

    Each stage is truncated to minutes before the subtraction that gives total sleep.
    """
    stage = "score.stage_summary."
    scored = sleep_records.filter((F.col("score_state") == "SCORED") & (F.col("nap") == F.lit(False))).select(
        "athlete_id",
        "synced_at",
        "updated_at",
        F.col("id").alias("sleep_id"),
        F.substring("start", 1, 10).alias("date"),
        (_minutes(F.col(stage + "total_in_bed_time_milli")) - _minutes(F.col(stage + "total_awake_time_milli")))
        .alias("total_sleep_minutes"),
        _minutes(F.col(stage + "total_rem_sleep_time_milli")).alias("rem_sleep_minutes"),
        _minutes(F.col(stage + "total_slow_wave_sleep_time_milli")).alias("deep_sleep_minutes"),
        _minutes(F.col(stage + "total_light_sleep_time_milli")).alias("light_sleep_minutes"),
        _minutes(F.col(stage + "total_awake_time_milli")).alias("awake_minutes"),
        (F.col("score.sleep_efficiency_percentage") / F.lit(100.0)).alias("sleep_efficiency"),
        F.col("score.respiratory_rate").alias("respiratory_rate"),
        "created_at",
    )
    return _latest_sync(scored, "sleep_id", ordered)
