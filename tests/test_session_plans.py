"""Recent history, prescriptions, progress and swaps on small made-up training logs."""

from __future__ import annotations

import pytest

from liftlake.operators import training

SETS = (
    "athlete_id BIGINT, set_id STRING, session_id STRING, exercise_id STRING, set_type STRING, weight_kg DOUBLE, "
    "reps INT, rir INT, is_weight_pr BOOLEAN, is_e1rm_pr BOOLEAN, estimated_1rm DOUBLE, timestamp STRING"
)
SESSIONS = (
    "athlete_id BIGINT, session_id STRING, plan_id STRING, plan_day_number INT, status STRING, started_at STRING, deleted_at STRING"
)
DAYS = (
    "athlete_id BIGINT, plan_id STRING, day_number INT, exercises ARRAY<STRUCT<exercise_id: STRING, `order`: INT, "
    "target_sets: INT, target_reps: STRING, set_type: STRING>>"
)
EXERCISES = (
    "athlete_id BIGINT, exercise_id STRING, name STRING, muscle_group STRING, is_unilateral BOOLEAN, weak_side STRING, "
    "has_plate_calculator BOOLEAN, rest_timer_seconds INT, notes STRING, machine_settings STRING, "
    "replacement_exercise_ids ARRAY<STRING>, is_archived BOOLEAN"
)


def _set(set_id, day, session="past", set_type="working", weight=100.0, reps=8):
    return (1, set_id, session, "squat", set_type, weight, reps, 1, False, False, 120.0, f"2026-01-{day:02}T10:00:00+00:00")


@pytest.fixture()
def log(spark):
    """An athlete with one session to prescribe, ``now``, that starts on January 10."""
    sets = [
        _set("first", 1), _set("warm", 5, set_type="warmup_75"), _set("undone", 6, "deleted", weight=300.0),
        _set("at-start", 10, "now", weight=110.0), _set("after", 11, "now", weight=120.0),
    ]
    sessions = [
        (1, "past", "p", 9, "completed", "2026-01-01T09:00:00+00:00", None),
        (1, "deleted", "p", 9, "deleted", "2026-01-06T09:00:00+00:00", "2026-01-20T09:00:00+00:00"),
        (1, "now", "p", 1, "in_progress", "2026-01-10T10:00:00+00:00", None),
    ]
    slots = [("squat", 1, 2, "6-8", "working"), ("new", None, None, None, None)]
    exercises = [
        (1, "squat", "Squat", "legs", None, None, True, None, None, None, ["press", "old", "none"], False),
        (1, "press", "Leg press", "legs", None, None, None, None, None, None, None, None),
        (1, "old", "Hack squat", "legs", None, None, None, None, None, None, None, True),
    ]
    return {
        "sets": spark.createDataFrame(sets, SETS), "sessions": spark.createDataFrame(sessions, SESSIONS),
        "plan_days": spark.createDataFrame([(1, "p", 1, slots)], DAYS), "exercises": spark.createDataFrame(exercises, EXERCISES),
    }


def test_last_working_set_before_the_session(log):
    args = log["sets"], log["sessions"], log["plan_days"]
    found = training.last_working_set_asof(*args).collect()
    assert [(r.session_id, r.exercise_id, r.set_id, r.weight_kg) for r in found] == [("now", "squat", "first", 100.0)]
    # The two newest sets before the start are a warm-up and one of a deleted session.
    assert training.last_working_set_asof(*args, scan=2).count() == 0


def test_last_working_set_looks_at_the_newest_sets_only(log):
    newest = lambda scan: [r.set_id for r in training.last_working_set(log["sets"].filter("set_id NOT IN ('after', 'at-start')"), log["sessions"], scan).collect()]
    assert (newest(3), newest(2), newest(None)) == (["first"], [], ["first"])


def test_history_scans_before_it_drops(log):
    found = training.exercise_history(log["sets"], log["sessions"], scan=4, keep=20).orderBy("rank").collect()
    assert [(r["rank"], r.set_id) for r in found] == [(1, "after"), (2, "at-start")]
    found = training.exercise_history(log["sets"], log["sessions"], scan=5, keep=3).orderBy("rank").collect()
    assert [r.set_id for r in found] == ["after", "at-start", "first"]
    assert training.exercise_history(log["sets"], log["sessions"], scan=5, keep=1).count() == 1


def test_prescriptions_progress_and_swaps(log):
    given = training.session_prescription(log["sessions"], log["plan_days"], log["exercises"], log["sets"])
    squat, new = given.orderBy("position").collect()
    assert (squat.session_id, squat.position, squat.name, squat.rest_timer_seconds) == ("now", 0, "Squat", 120)
    assert (squat.last_working_weight_kg, squat.suggested_weight_kg, squat.suggested_reps) == (100.0, 102.5, "8")
    assert tuple(squat.warmup.warmup_50) == (50.0, "5-7") and tuple(squat.warmup.warmup_75) == (75.0, "3-5")
    assert (new.name, new.order, new.target_sets, new.target_reps, new.set_type) == ("", 0, 0, "", "working")
    assert new.warmup is None and new.suggested_weight_kg is None and new.replacement_exercise_ids == []

    progress = training.session_progress(given, log["sets"]).orderBy("position").collect()
    assert [(r.logged_sets, r.done, r.is_current) for r in progress] == [(2, True, True), (0, True, False)]
    begun = training.session_progress(given.replace(0, 1, "target_sets"), log["sets"]).orderBy("position").collect()
    assert [(r.done, r.is_current) for r in begun] == [(True, False), (False, True)]

    options = training.exercise_swap(given, log["exercises"]).collect()
    assert [(r.position, r.replacement_position, r.replacement_name) for r in options] == [(0, 0, "Leg press")]


def test_restated_records_follow_corrected_weights(log):
    found = {r.set_id: r for r in training.pr_restatement(log["sets"], log["sessions"]).collect()}
    # The deleted session's 300 kg still counted for the sets logged before its deletion.
    assert [found[s].is_weight_pr for s in ("first", "warm", "undone", "at-start", "after")] == [True, False, True, False, False]
    assert found["first"].estimated_1rm == 126.67 and all(r.changed for r in found.values())
