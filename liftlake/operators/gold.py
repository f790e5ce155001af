"""Gold models: dimensions, facts and aggregates of the star schema.

Dimensions are not broadcast by hint: they grow with the number of athletes,
so the join strategy is left to Spark's size checks and adaptive execution.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.timefmt import parse_instant
from liftlake.functions.training import EFFECTIVE_TYPES

# The weekly progression stated as DuckDB SQL over the raw change log, used to check the Spark plan.
AGG_EXERCISE_PROGRESSION_SQL = (Path(__file__).parent / "sql" / "agg_exercise_progression.sql").read_text()

# Set fields a correction may change.
CORRECTABLE_FIELDS = ["weight_kg", "reps", "rir"]


def dim_equipment(stg_equipment: DataFrame) -> DataFrame:
    """Live equipment: rows whose archive flag is false (a null flag drops out)."""
    return stg_equipment.filter(F.col("is_archived") == F.lit(False)).select(
        "athlete_id", "equipment_id", "name", "equipment_type", "weight_kg", "quantity",
        "is_archived", "created_at", "updated_at",
    )


def dim_exercises(stg_exercises: DataFrame) -> DataFrame:
    """Live exercises with their display attributes (a null archive flag drops out)."""
    return stg_exercises.filter(F.col("is_archived") == F.lit(False)).select(
        "athlete_id", "exercise_id", "name", "muscle_group", "has_plate_calculator", "is_unilateral",
        "weak_side", "rest_timer_seconds", "default_bar_id", "is_archived", "created_at", "updated_at",
    )


def dim_plans(stg_plans: DataFrame) -> DataFrame:
    """Every plan, active or not."""
    return stg_plans.select("athlete_id", "plan_id", "name", "split_type", "is_active", "created_at", "updated_at")


def latest_corrections(stg_corrections: DataFrame) -> DataFrame:
    """Per corrected set, the newest correction of each of weight, reps and RIR, chosen independently.

    Newest is the greatest ``created_at`` text, ties broken by the greatest correction id.
    One grouped pass (with map-side partial aggregation) replaces a ranking per field.
    """
    corr = stg_corrections.filter(F.col("field").isin(CORRECTABLE_FIELDS))

    def newest(field: str):
        candidate = F.when(F.col("field") == field, F.struct("created_at", "correction_id", "new_value"))
        return F.max(candidate).getField("new_value")

    picked = corr.groupBy("athlete_id", "set_id").agg(
        newest("weight_kg").alias("_w"), newest("reps").alias("_r"), newest("rir").alias("_i")
    )
    return picked.select(
        "athlete_id",
        "set_id",
        F.trim(F.col("_w")).try_cast("decimal(38,12)").cast("double").alias("corrected_weight_kg"),
        F.col("_r").try_cast("int").alias("corrected_reps"),
        F.col("_i").try_cast("int").alias("corrected_rir"),
    )


def fact_sets(stg_sets: DataFrame, latest: DataFrame) -> DataFrame:
    """Every silver set with its latest corrections overlaid, its load and its year and month.

    e1RM and record flags pass through unchanged.
    """
    joined = stg_sets.join(latest, ["athlete_id", "set_id"], "left")
    weight = F.coalesce("corrected_weight_kg", "weight_kg")
    reps = F.coalesce("corrected_reps", "reps")
    return joined.select(
        "athlete_id", "set_id", "session_id", "exercise_id", "original_exercise_id", "set_type", "set_order",
        weight.alias("weight_kg"),
        reps.alias("reps"),
        F.coalesce("corrected_rir", "rir").alias("rir"),
        "is_weight_pr", "is_e1rm_pr", "estimated_1rm", "timestamp",
        (weight * reps).alias("total_load"),
        F.substring("timestamp", 1, 4).alias("year"),
        F.substring("timestamp", 6, 2).alias("month"),
    )


def session_totals(fact_sets_df: DataFrame) -> DataFrame:
    """Per session: set count, distinct exercises, load and record counts (warm-ups included)."""
    return fact_sets_df.groupBy("athlete_id", "session_id").agg(
        F.count(F.lit(1)).alias("total_sets"),
        F.count_distinct("exercise_id").alias("exercise_count"),
        F.sum("total_load").alias("session_total_load"),
        F.count_if(F.col("is_weight_pr")).alias("weight_prs"),
        F.count_if(F.col("is_e1rm_pr")).alias("e1rm_prs"),
    )


def fact_sessions(stg_sessions: DataFrame, fact_sets_df: DataFrame) -> DataFrame:
    """Every completed session with totals of its sets and its duration in whole minutes.

    Sets are aggregated per session before the join, so the join sees one row per session.
    """
    done = stg_sessions.filter(F.col("status") == "completed")
    totals = session_totals(fact_sets_df)
    joined = done.join(totals, ["athlete_id", "session_id"], "left")
    duration = F.timestamp_diff("MINUTE", parse_instant(F.col("started_at")), parse_instant(F.col("completed_at")))
    return joined.select(
        "athlete_id", "session_id", "plan_id", "plan_day_number", "date", "status", "started_at",
        "completed_at", "notes",
        F.coalesce("total_sets", F.lit(0).cast("long")).alias("total_sets"),
        F.coalesce("exercise_count", F.lit(0).cast("long")).alias("exercise_count"),
        F.coalesce("session_total_load", F.lit(0.0)).alias("session_total_load"),
        F.coalesce("weight_prs", F.lit(0).cast("long")).alias("weight_prs"),
        F.coalesce("e1rm_prs", F.lit(0).cast("long")).alias("e1rm_prs"),
        duration.cast("long").alias("duration_minutes"),
        F.substring("date", 1, 4).alias("year"),
        F.substring("date", 6, 2).alias("month"),
    )


def fact_recovery(stg_recovery: DataFrame, stg_sleep: DataFrame) -> DataFrame:
    """Each scored recovery with the sleep minutes and efficiency of sleeps on the same date."""
    sleep = stg_sleep.select("athlete_id", "date", "total_sleep_minutes", "sleep_efficiency")
    joined = stg_recovery.join(sleep, ["athlete_id", "date"], "left")
    return joined.select(
        "athlete_id", "recovery_id", "date", "recovery_score", "hrv_rmssd", "resting_heart_rate", "spo2",
        "skin_temp_celsius", "total_sleep_minutes", "sleep_efficiency",
        F.substring("date", 1, 4).alias("year"),
        F.substring("date", 6, 2).alias("month"),
    )


def agg_exercise_progression(fact_sets_df: DataFrame, stg_sessions: DataFrame, dim_exercises_df: DataFrame) -> DataFrame:
    """Effective sets per athlete, exercise and week of the session date (weeks start on Monday).

    Sessions of any status count; archived exercises drop out.  The aggregation runs
    before the dimension join: the dimension is unique per key, so the inner join only
    filters and labels, and it then meets one row per exercise-week instead of one per set.
    """
    sets = fact_sets_df.filter(F.col("set_type").isin(EFFECTIVE_TYPES)).select(
        "athlete_id", "session_id", "exercise_id", "weight_kg", "total_load", "estimated_1rm",
        "is_weight_pr", "is_e1rm_pr",
    )
    sessions = stg_sessions.select("athlete_id", "session_id", "date")
    weekly = (
        sets.join(sessions, ["athlete_id", "session_id"], "inner")
        .withColumn("week_start", F.trunc(F.try_to_date(F.col("date")), "week"))
        .groupBy("athlete_id", "exercise_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("total_sets"),
            F.max("weight_kg").alias("max_weight_kg"),
            F.avg("weight_kg").alias("avg_weight_kg"),
            F.sum("total_load").alias("weekly_total_load"),
            F.max("estimated_1rm").alias("max_estimated_1rm"),
            F.count_if(F.col("is_weight_pr")).alias("weight_prs"),
            F.count_if(F.col("is_e1rm_pr")).alias("e1rm_prs"),
        )
    )
    names = dim_exercises_df.select(
        "athlete_id", "exercise_id", F.col("name").alias("exercise_name"), "muscle_group"
    )
    return weekly.join(names, ["athlete_id", "exercise_id"], "inner").select(
        "athlete_id", "exercise_id", "exercise_name", "muscle_group", "week_start", "total_sets",
        "max_weight_kg", "avg_weight_kg", "weekly_total_load", "max_estimated_1rm", "weight_prs", "e1rm_prs",
        F.date_format("week_start", "yyyy").alias("year"),
        F.date_format("week_start", "MM").alias("month"),
    )


def session_volume_by_muscle_group(weekly: DataFrame) -> DataFrame:
    """Effective sets and load per athlete, muscle group and week, from the weekly progression of its exercises."""
    return weekly.groupBy("athlete_id", "muscle_group", "week_start").agg(
        F.sum("total_sets").alias("total_sets"), F.sum("weekly_total_load").alias("weekly_total_load")
    )


def agg_recovery_performance(fact_sessions_df: DataFrame, fact_recovery_df: DataFrame) -> DataFrame:
    """Each completed session paired with the recovery rows of its date (no aggregation)."""
    rec = fact_recovery_df.select("athlete_id", "date", "recovery_score", "hrv_rmssd", "resting_heart_rate")
    ses = fact_sessions_df.select(
        "athlete_id", "date", "session_total_load", "total_sets", "weight_prs", "duration_minutes", "year", "month"
    )
    return ses.join(rec, ["athlete_id", "date"], "inner").select(
        "athlete_id", "date", "recovery_score", "hrv_rmssd", "resting_heart_rate", "session_total_load",
        "total_sets", "weight_prs", "duration_minutes", "year", "month",
    )

