"""Listings and nested views of the store's current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.timefmt import parse_instant

# Zone in which session start dates are displayed.
DISPLAY_ZONE = "Europe/Lisbon"


def _not_true(col: str):
    return ~F.coalesce(F.col(col), F.lit(False))


def session_notes(notes: DataFrame) -> DataFrame:
    """Current note per session and exercise (a later note replaced the earlier; removed notes are gone)."""
    return notes.select("athlete_id", "session_id", "exercise_id", "note_text", "created_at")


def session_listing(sessions: DataFrame, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Sessions that are not deleted, optionally within inclusive dates, with the start date in the display zone."""
    rows = sessions.filter(~F.coalesce(F.col("status") == "deleted", F.lit(False)))
    if date_from is not None:
        rows = rows.filter(F.col("date") >= date_from)
    if date_to is not None:
        rows = rows.filter(F.col("date") <= date_to)
    local = F.to_date(F.from_utc_timestamp(parse_instant(F.col("started_at")), DISPLAY_ZONE))
    return rows.select(
        "athlete_id", "session_id", "date", "status", "plan_id", "plan_day_number", "started_at", "completed_at",
        local.alias("local_start_date"),
    ).orderBy("athlete_id", "date", "session_id")


def equipment_listing(equipment: DataFrame, equipment_type: str | None = None) -> DataFrame:
    """Equipment that is not archived (a null flag is kept), optionally of one type."""
    rows = equipment.filter(_not_true("is_archived"))
    if equipment_type is not None:
        rows = rows.filter(F.col("equipment_type") == equipment_type)
    return rows.select(
        "athlete_id", "equipment_id", "name", "equipment_type", "weight_kg", "quantity", "is_archived"
    ).orderBy("athlete_id", "equipment_id")


def exercise_listing(exercises: DataFrame, muscle_group: str | None = None) -> DataFrame:
    """Exercises that are not archived (a null flag is kept), optionally of one muscle group."""
    rows = exercises.filter(_not_true("is_archived"))
    if muscle_group is not None:
        rows = rows.filter(F.col("muscle_group") == muscle_group)
    return rows.select(
        "athlete_id", "exercise_id", "name", "muscle_group", "rest_timer_seconds", "is_archived"
    ).orderBy("athlete_id", "exercise_id")


def plan_listing(plans: DataFrame) -> DataFrame:
    """Each athlete's plans numbered from 1: inactive ones first, the active one last, each by id."""
    active = F.coalesce(F.col("is_active"), F.lit(False))
    w = Window.partitionBy("athlete_id").orderBy(active.asc(), F.col("plan_id"))
    return plans.select(
        "athlete_id", "plan_id", F.row_number().over(w).cast("int").alias("position"), "name", "split_type", "is_active"
    )


def correction_listing(corrections: DataFrame) -> DataFrame:
    """Corrections of each session numbered in the order they were made (time text, then id)."""
    w = Window.partitionBy("athlete_id", "session_id").orderBy("created_at", "correction_id")
    return corrections.select(
        "athlete_id", "session_id", F.row_number().over(w).cast("int").alias("position"), "correction_id", "set_id",
        "field", "old_value", "new_value", "reason", "created_at",
    )


SET_ITEM = "STRUCT<set_id: STRING, exercise_id: STRING, set_type: STRING, set_order: INT, weight_kg: DOUBLE, reps: INT, rir: INT, timestamp: STRING>"
NOTE_ITEM = "STRUCT<exercise_id: STRING, note_text: STRING>"


def session_detail(
    sessions: DataFrame, sets: DataFrame, notes: DataFrame, plans: DataFrame, plan_days: DataFrame
) -> DataFrame:
    """One nested row per session (deleted ones too): sets in key order, notes, and a title.

    The title is the plan day's name, else the plan's name.  Child lists are built per
    session, so each list is bounded by one session's sets.
    """
    set_lists = sets.groupBy("athlete_id", "session_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("sk").alias("_k"),
            F.struct("set_id", "exercise_id", "set_type", "set_order", "weight_kg", "reps", "rir", "timestamp")
            .alias("item"),
        ))).alias("_sets")
    )
    note_lists = notes.groupBy("athlete_id", "session_id").agg(
        F.sort_array(F.collect_list(F.struct("exercise_id", "note_text"))).alias("_notes")
    )
    # Two stored days can share a number; the one with the least key names the session.
    day_names = plan_days.groupBy("athlete_id", "plan_id", F.col("day_number").alias("plan_day_number")).agg(
        F.min_by("day_name", "sk").alias("day_name")
    )
    plan_names = plans.select("athlete_id", "plan_id", F.col("name").alias("_plan_name"))
    rows = (
        sessions.join(set_lists, ["athlete_id", "session_id"], "left")
        .join(note_lists, ["athlete_id", "session_id"], "left")
        .join(day_names, ["athlete_id", "plan_id", "plan_day_number"], "left")
        .join(plan_names, ["athlete_id", "plan_id"], "left")
    )
    return rows.select(
        "athlete_id", "session_id", "status", "date",
        F.coalesce("day_name", "_plan_name").alias("title"),
        F.coalesce(F.transform("_sets", lambda x: x["item"]), F.array().cast(f"ARRAY<{SET_ITEM}>")).alias("sets"),
        F.coalesce("_notes", F.array().cast(f"ARRAY<{NOTE_ITEM}>")).alias("notes"),
    )


DAY_ITEM = (
    "STRUCT<day_number: INT, day_name: STRING, exercises: ARRAY<STRUCT<exercise_id: STRING, `order`: INT, "
    "target_sets: INT, target_reps: STRING, set_type: STRING>>>"
)


def plan_detail(plans: DataFrame, plan_days: DataFrame, active_only: bool = False) -> DataFrame:
    """One nested row per plan with its days in key order; days of removed plans are not shown."""
    rows = plans.filter(F.col("is_active") == F.lit(True)) if active_only else plans
    day_lists = plan_days.groupBy("athlete_id", "plan_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("sk").alias("_k"), F.struct("day_number", "day_name", "exercises").alias("item")
        ))).alias("_days")
    )
    joined = rows.join(day_lists, ["athlete_id", "plan_id"], "left")
    return joined.select(
        "athlete_id", "plan_id", "name", "split_type", "is_active",
        F.coalesce(F.transform("_days", lambda x: x["item"]), F.array().cast(f"ARRAY<{DAY_ITEM}>")).alias("days"),
    )
