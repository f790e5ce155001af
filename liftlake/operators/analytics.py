"""Analytics and export queries over the gold models.

Arguments are checked on the driver before any plan is built; a bad argument
raises :class:`ValueError` and produces no rows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exercise ids are lower-case UUID text.
EXERCISE_ID_PATTERN = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
# Date arguments are 'YYYY-MM-DD'.
DATE_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")
# Export windows: default length and the longest allowed range, in days.
EXPORT_DEFAULT_DAYS = 90
EXPORT_MAX_DAYS = 365
# Records shown per athlete in the recent-records list.
RECENT_PRS = 20


def check_exercise_id(exercise_id: str | None) -> None:
    """Refuse an exercise id that is not a lower-case UUID."""
    if exercise_id is not None and not EXERCISE_ID_PATTERN.match(exercise_id):
        raise ValueError(f"exercise_id must be a lower-case UUID, got {exercise_id!r}")


def check_date(name: str, value: str | None) -> None:
    """Refuse a date argument that is not 'YYYY-MM-DD'."""
    if value is not None and not DATE_PATTERN.match(value):
        raise ValueError(f"{name} must be YYYY-MM-DD, got {value!r}")


PROGRESSION_COLUMNS = [
    "athlete_id", "exercise_id", "week_start", "max_weight_kg", "avg_weight_kg", "weekly_total_load",
    "max_estimated_1rm", "total_sets", "weight_prs", "e1rm_prs",
]


def progression(agg: DataFrame, exercise_id: str | None = None) -> DataFrame:
    """Weekly series of one exercise (or all), oldest week first."""
    check_exercise_id(exercise_id)
    rows = agg if exercise_id is None else agg.filter(F.col("exercise_id") == exercise_id)
    return rows.select(*PROGRESSION_COLUMNS).orderBy("athlete_id", "exercise_id", "week_start")


def recovery_correlation(pairs: DataFrame, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Recovery and load pairs between optional inclusive dates, by date; no coefficient."""
    check_date("from", date_from)
    check_date("to", date_to)
    rows = pairs
    if date_from is not None:
        rows = rows.filter(F.col("date") >= date_from)
    if date_to is not None:
        rows = rows.filter(F.col("date") <= date_to)
    return rows.select(
        "athlete_id", "date", "recovery_score", "hrv_rmssd", "resting_heart_rate", "session_total_load",
        "total_sets", "weight_prs", "duration_minutes",
    ).orderBy("athlete_id", "date")


def record_sets(fact_sets: DataFrame, dim_exercises: DataFrame, exercise_id: str | None = None) -> DataFrame:
    """Sets holding a weight or e1RM record, joined to live exercises for name and muscle group."""
    check_exercise_id(exercise_id)
    sets = fact_sets.filter(F.col("is_weight_pr") | F.col("is_e1rm_pr"))
    if exercise_id is not None:
        sets = sets.filter(F.col("exercise_id") == exercise_id)
    names = dim_exercises.select("athlete_id", "exercise_id", F.col("name").alias("exercise_name"), "muscle_group")
    return sets.join(names, ["athlete_id", "exercise_id"], "inner")


TIMELINE_COLUMNS = [
    "athlete_id", "set_id", "timestamp", "exercise_id", "exercise_name", "weight_kg", "estimated_1rm", "reps",
    "is_weight_pr", "is_e1rm_pr",
]


def pr_timeline(fact_sets: DataFrame, dim_exercises: DataFrame, exercise_id: str | None = None) -> DataFrame:
    """Every record-setting set with its exercise name, oldest first."""
    return record_sets(fact_sets, dim_exercises, exercise_id).select(*TIMELINE_COLUMNS).orderBy(
        "athlete_id", "timestamp"
    )


def recent_prs(timeline: DataFrame, n: int = RECENT_PRS) -> DataFrame:
    """The ``n`` most recent record-setting sets per athlete, newest first, dated by timestamp."""
    w = Window.partitionBy("athlete_id").orderBy(F.col("timestamp").desc(), F.col("set_id").desc())
    ranked = timeline.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "athlete_id", "rank", "set_id", F.substring("timestamp", 1, 10).alias("date"), "exercise_id",
        "exercise_name", "weight_kg", "estimated_1rm", "reps", "is_weight_pr", "is_e1rm_pr",
    )


def pr_by_muscle_group(records: DataFrame) -> DataFrame:
    """Record-setting sets per athlete and muscle group, most first (a set with both flags counts once)."""
    return (
        records.groupBy("athlete_id", "muscle_group")
        .agg(F.count(F.lit(1)).alias("pr_sets"))
        .orderBy(F.col("athlete_id"), F.col("pr_sets").desc())
    )


def _zero(col: str, dtype: str = "double") -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(dtype))


def progression_chart_series(progression_rows: DataFrame) -> DataFrame:
    """Chart rows: week as 'MM-DD' and missing measures as zero."""
    return progression_rows.select(
        "athlete_id", "exercise_id", "week_start",
        F.date_format("week_start", "MM-dd").alias("week"),
        _zero("max_weight_kg").alias("max_weight"),
        _zero("max_estimated_1rm").alias("e1rm"),
        _zero("weekly_total_load").alias("volume"),
        _zero("total_sets", "long").alias("sets"),
    )


def recovery_chart_series(correlation_rows: DataFrame) -> DataFrame:
    """Chart rows of recovery against load, missing measures as zero."""
    return correlation_rows.select(
        "athlete_id", "date",
        _zero("recovery_score").alias("recovery"),
        _zero("session_total_load").alias("load"),
        _zero("hrv_rmssd").alias("hrv"),
    )


def export_range(date_from: str | None, date_to: str | None, today: dt.date) -> tuple[str, str]:
    """Resolve and check an export range: defaults of today − 90 days and today, at most 365 days."""
    check_date("from", date_from)
    check_date("to", date_to)
    start = dt.date.fromisoformat(date_from) if date_from else today - dt.timedelta(days=EXPORT_DEFAULT_DAYS)
    end = dt.date.fromisoformat(date_to) if date_to else today
    if end < start:
        raise ValueError("export range ends before it starts")
    if (end - start).days > EXPORT_MAX_DAYS:
        raise ValueError(f"export range is longer than {EXPORT_MAX_DAYS} days")
    return start.isoformat(), end.isoformat()


EXPORT_SESSION_COLUMNS = [
    "session_id", "plan_id", "plan_day_number", "date", "status", "total_sets", "exercise_count",
    "session_total_load", "weight_prs", "e1rm_prs", "duration_minutes",
]
EXPORT_SET_COLUMNS = [
    "set_id", "session_id", "exercise_id", "exercise_name", "weight_kg", "reps", "rir", "set_type",
    "is_weight_pr", "is_e1rm_pr", "estimated_1rm", "total_load", "timestamp",
]


def _sessions_in_range(fact_sessions: DataFrame, start: str, end: str) -> DataFrame:
    # The facts are partitioned by year and month of the date: bound those too, so a
    # published table prunes whole partitions before the date filter runs.
    months = F.concat(F.col("year"), F.lit("-"), F.col("month"))
    return fact_sessions.filter(
        (months >= start[:7]) & (months <= end[:7]) & (F.col("date") >= start) & (F.col("date") <= end)
    )


def sessions_to_export(fact_sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Completed sessions dated within an inclusive, already checked range, in no order."""
    return _sessions_in_range(fact_sessions, start, end).select("athlete_id", *EXPORT_SESSION_COLUMNS)


def export_sessions(fact_sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Completed sessions dated within an inclusive, already checked range, by date."""
    return sessions_to_export(fact_sessions, start, end).orderBy("athlete_id", "date")


def sets_to_export(fact_sets: DataFrame, dim_exercises: DataFrame, fact_sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Sets of completed sessions dated within the range, with exercise names, in no order.

    Only the sessions are bounded by date: a set's own timestamp may fall outside the range.
    """
    sessions = _sessions_in_range(fact_sessions, start, end).select("athlete_id", "session_id")
    names = dim_exercises.select("athlete_id", "exercise_id", F.col("name").alias("exercise_name"))
    kept = fact_sets.join(sessions, ["athlete_id", "session_id"], "left_semi").join(
        names, ["athlete_id", "exercise_id"], "inner"
    )
    return kept.select("athlete_id", *EXPORT_SET_COLUMNS)


def export_sets(fact_sets: DataFrame, dim_exercises: DataFrame, fact_sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Sets of completed sessions dated within the range, with exercise names, by timestamp."""
    return sets_to_export(fact_sets, dim_exercises, fact_sessions, start, end).orderBy("athlete_id", "timestamp")


def _as_text_struct(columns: list[str]) -> Column:
    return F.struct(*[F.col(c).cast("string").alias(c) for c in columns])


def export_json(
    athletes: DataFrame, sessions: DataFrame, sets: DataFrame, start: str, end: str
) -> DataFrame:
    """One export document per athlete: ``{"from", "to", "sessions": [...], "sets": [...]}``.

    Every cell is text or null; arrays keep the export queries' orders.  The arrays are
    bounded by the export range, which is at most a year of one athlete's training.
    """
    ses = sessions.groupBy("athlete_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("date").alias("_k1"), F.col("session_id").alias("_k2"),
            _as_text_struct(EXPORT_SESSION_COLUMNS).alias("row"),
        ))).alias("_s")
    )
    st = sets.groupBy("athlete_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("timestamp").alias("_k1"), F.col("set_id").alias("_k2"),
            _as_text_struct(EXPORT_SET_COLUMNS).alias("row"),
        ))).alias("_t")
    )
    empty_s = F.array().cast(ses.schema["_s"].dataType)
    empty_t = F.array().cast(st.schema["_t"].dataType)
    joined = athletes.select("athlete_id").join(ses, "athlete_id", "left").join(st, "athlete_id", "left")
    doc = F.struct(
        F.lit(start).alias("from"),
        F.lit(end).alias("to"),
        F.transform(F.coalesce("_s", empty_s), lambda x: x["row"]).alias("sessions"),
        F.transform(F.coalesce("_t", empty_t), lambda x: x["row"]).alias("sets"),
    )
    return joined.select("athlete_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


RECOVERY_MEASURES = ["recovery_score", "hrv_rmssd", "resting_heart_rate"]
TRAINING_MEASURES = ["session_total_load", "total_sets", "weight_prs", "duration_minutes"]


def recovery_load_coefficients(pairs: DataFrame) -> DataFrame:
    """Pearson's correlation of each recovery measure with each training measure, for every athlete.

    Only rows with both values count.  The coefficient is null for fewer than two of them and for a measure that never varies.
    """
    both = F.array(*[
        F.struct(F.lit(r).alias("recovery_measure"), F.lit(t).alias("training_measure"), F.col(r).cast("double").alias("x"), F.col(t).cast("double").alias("y"))
        for r in RECOVERY_MEASURES for t in TRAINING_MEASURES
    ])
    x, y = (F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col(c)) for c in "xy")
    varies = (F.max(x) > F.min(x)) & (F.max(y) > F.min(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.select("athlete_id", F.inline(both)).groupBy("athlete_id", "recovery_measure", "training_measure").agg(
        F.count(x).alias("pairs"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))).alias("coefficient")
    )
