"""Typed views of the store's current state, one per entity.

Each view takes current-state rows, or decoded change rows together with ``keep``
(the key and ordering columns), so a caller can type the columns before picking
the latest change per key and shuffle typed columns instead of attribute maps.

The input is :func:`liftlake.operators.cdc.current_state` (or a live snapshot):
one row per key with ``athlete_id, entity, pk, sk, fields, cdc_timestamp``.
Attributes are typed the way the silver models type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.tagged import attr
from liftlake.operators import silver

# A plan day's slot list as untagged JSON: a list of maps.
SLOT_TEXT_SCHEMA = "ARRAY<MAP<STRING, STRING>>"


def _of(state: DataFrame, entity: str) -> DataFrame:
    return state.filter(F.col("entity") == entity)


def state_sets(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current sets, typed as the silver sets are, plus their sort key."""
    return _of(state, "sets").select("athlete_id", "sk", *keep, *silver.sets_columns())


def state_sessions(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current sessions, typed as the silver sessions are, plus ``deleted_at``."""
    return _of(state, "sessions").select(
        "athlete_id", *keep, *silver.sessions_columns(), attr("fields", "deleted_at").alias("deleted_at")
    )


def state_exercises(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current exercises, archived ones included."""
    return _of(state, "exercises").select("athlete_id", *keep, *silver.exercises_columns())


def state_equipment(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current equipment, archived items included."""
    return _of(state, "equipment").select("athlete_id", *keep, *silver.equipment_columns())


def state_plans(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current plans."""
    return _of(state, "plans").select("athlete_id", *keep, *silver.plans_columns())


def state_corrections(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current correction audit records."""
    return _of(state, "corrections").select("athlete_id", *keep, *silver.corrections_columns())


def parse_slots(text) -> F.Column:
    """A slot list's untagged JSON text as typed structs (values that do not read become null)."""
    raw = F.from_json(text, SLOT_TEXT_SCHEMA)
    return F.transform(
        raw,
        lambda m: F.struct(
            F.try_element_at(m, F.lit("exercise_id")).alias("exercise_id"),
            F.try_element_at(m, F.lit("order")).try_cast("int").alias("order"),
            F.try_element_at(m, F.lit("target_sets")).try_cast("int").alias("target_sets"),
            F.try_element_at(m, F.lit("target_reps")).alias("target_reps"),
            F.try_element_at(m, F.lit("set_type")).alias("set_type"),
        ),
    )


def state_plan_days(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current plan days with ``plan_id``, ``day_number``, ``day_name`` and the typed slot list."""
    f = "fields"
    return _of(state, "plan_days").select(
        "athlete_id",
        "sk",
        *keep,
        silver.key_after(F.col("pk"), r"^PLAN#(.+)$").alias("plan_id"),
        attr(f, "day_number", "int").alias("day_number"),
        attr(f, "day_name").alias("day_name"),
        parse_slots(attr(f, "exercises")).alias("exercises"),
    )


def state_notes(state: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Current exercise notes of sessions."""
    f = "fields"
    return _of(state, "session_exercise_notes").select(
        "athlete_id",
        *keep,
        silver.key_after(F.col("pk"), r"^SESSION#(.+)$").alias("session_id"),
        silver.key_after(F.col("sk"), r"^EXNOTE#(.+)$").alias("exercise_id"),
        attr(f, "note_text").alias("note_text"),
        attr(f, "created_at").alias("created_at"),
    )
