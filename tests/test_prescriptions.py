"""Prescriptions, warm-ups, suggestions, plate loading and set edits on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from liftlake.operators import training

PRESCRIPTION = (
    "athlete_id BIGINT, session_id STRING, position INT, exercise_id STRING, has_plate_calculator BOOLEAN, "
    "suggested_weight_kg DOUBLE, last_working_weight_kg DOUBLE, target_sets INT, replacement_exercise_ids ARRAY<STRING>"
)
EXERCISES = "athlete_id BIGINT, exercise_id STRING, name STRING, muscle_group STRING, default_bar_id STRING, is_archived BOOLEAN"
EQUIPMENT = "athlete_id BIGINT, equipment_id STRING, equipment_type STRING, weight_kg DOUBLE, quantity INT, is_archived BOOLEAN"


def _plates(spark, targets, plates):
    pres = spark.createDataFrame(
        [(1, "s", i, "bench", True, t, None, 3, []) for i, t in enumerate(targets)], PRESCRIPTION
    )
    ex = spark.createDataFrame([(1, "bench", "Bench", "chest", "bar", False)], EXERCISES)
    eq = spark.createDataFrame(
        [(1, "bar", "bar", 20.0, 1, False)]
        + [(1, f"p{w}", "plate", w, q, False) for w, q in plates]
        + [(1, "old", "plate", 50.0, 10, True), (1, "odd", "plate", 1.25, 1, False)],
        EQUIPMENT,
    )
    out = training.plate_loading(pres, ex, eq).orderBy("position").collect()
    return [(r.target_kg, r.per_side, r.total_kg, r.remainder_kg) for r in out]


def test_plate_loading_known_cases(spark):
    ten_each = [(20.0, 10), (15.0, 10), (10.0, 10), (5.0, 10), (2.5, 10)]
    got = _plates(spark, [20.0, 60.0, 85.0, 15.0, 21.0], ten_each)
    assert got == [
        (20.0, [], 20.0, 0.0),
        (60.0, [20.0], 60.0, 0.0),
        (85.0, [20.0, 10.0, 2.5], 85.0, 0.0),
        (15.0, [], 20.0, 0.0),
        (21.0, [], 20.0, 0.5),
    ]
    assert _plates(spark, [100.0], [(20.0, 2)]) == [(100.0, [20.0], 60.0, 20.0)]


def test_plate_total_and_remainder_reconstruct_the_target(spark):
    targets = [20.0 + 1.25 * k for k in range(1, 120)]
    got = _plates(spark, targets, [(25.0, 6), (20.0, 2), (10.0, 4), (5.0, 4), (2.5, 4), (1.25, 2)])
    for target, per_side, total, remainder in got:
        assert per_side == sorted(per_side, reverse=True)
        # The remainder is rounded to 0.01 per side, so the sum is exact to within 0.01.
        assert abs(total + 2 * remainder - target) <= 0.01 + 1e-9


SETS = (
    "athlete_id BIGINT, set_id STRING, session_id STRING, exercise_id STRING, set_type STRING, set_order INT, "
    "weight_kg DOUBLE, reps INT, rir INT, is_weight_pr BOOLEAN, is_e1rm_pr BOOLEAN, estimated_1rm DOUBLE, timestamp STRING"
)
SESSIONS = "athlete_id BIGINT, session_id STRING, status STRING, deleted_at STRING, started_at STRING"


def test_warmups_snap_half_to_even(spark):
    last = spark.createDataFrame([(1, "a", 62.5), (1, "b", 67.5), (1, "c", 0.0)], "athlete_id BIGINT, exercise_id STRING, weight_kg DOUBLE")
    got = {r.exercise_id: (r.warmup_50_kg, r.warmup_75_kg, r.warmup_50_reps) for r in training.warmup_loads(last).collect()}
    assert got == {"a": (30.0, 47.5, "5-7"), "b": (35.0, 50.0, "5-7"), "c": (None, None, None)}


def test_load_suggestion_reads_the_top_of_the_rep_range(spark):
    targets = ["8-10", "8", "AMRAP", "8-", "8+", "", "12"]
    days = spark.createDataFrame(
        [(1, "p", 1, [("e", i + 1, 3, t, "working") for i, t in enumerate(targets)])],
        "athlete_id BIGINT, plan_id STRING, day_number INT, "
        "exercises ARRAY<STRUCT<exercise_id: STRING, `order`: INT, target_sets: INT, target_reps: STRING, set_type: STRING>>",
    )
    last = spark.createDataFrame([(1, "e", 100.0, 10)], "athlete_id BIGINT, exercise_id STRING, weight_kg DOUBLE, reps INT")
    got = {r.target_reps: (r.suggested_weight_kg, r.suggested_reps) for r in training.load_suggestion(days, last).collect()}
    assert got["8-10"] == (102.5, "10") and got["8"] == (102.5, "10")
    assert got["12"] == (100.0, "10")
    assert all(got[t] == (100.0, "10") for t in ["AMRAP", "8-", "8+", ""])


def test_editing_only_rir_of_a_record_set_clears_both_flags(spark):
    sets = spark.createDataFrame([
        (1, "x", "s1", "e", "working", 1, 100.0, 5, 2, True, True, 116.67, "2026-06-20T10:00:00+00:00"),
    ], SETS)
    sessions = spark.createDataFrame([(1, "s1", "in_progress", None, None)], SESSIONS)
    requests = spark.createDataFrame([
        (7, 1, "2026-06-20 11:00:00", "PUT", "/api/sessions/{id}/sets/{sid}", "s1", "x", '{"rir": 1}'),
        (8, 1, "2026-06-20 11:00:00", "PUT", "/api/sessions/{id}/sets/{sid}", "s1", "nope", '{"rir": 1}'),
    ], "request_id BIGINT, athlete_id BIGINT, received_at STRING, http_method STRING, resource STRING, "
       "path_id STRING, path_sid STRING, body STRING").withColumn("received_at", F.to_timestamp("received_at"))
    out = training.set_edit_rescore(requests, sets, sessions).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.request_id, r.rir, r.estimated_1rm, r.is_weight_pr, r.is_e1rm_pr) == (7, 1, 116.67, False, False)


def test_zero_target_sets_plan_no_rows_and_extras_are_listed(spark):
    pres = spark.createDataFrame([(1, "s", 0, "e", False, None, None, 0, []), (1, "s", 1, "f", False, None, None, 2, [])],
                                 PRESCRIPTION)
    sets = spark.createDataFrame([
        (1, "a", "s", "e", "working", 1, 50.0, 5, None, None, None, None, "2026-01-01T10:00:00+00:00"),
        (1, "b", "s", "f", "working", 1, 60.0, 5, None, None, None, None, "2026-01-01T10:05:00+00:00"),
        (1, "c", "s", "f", "working", 1, 60.0, 5, None, None, None, None, "2026-01-01T10:06:00+00:00"),
    ], SETS)
    rows = sorted((r.exercise_id, r.kind, r.set_number, r.set_id) for r in training.planned_vs_logged(pres, sets).collect())
    assert rows == [("e", "extra", 1, "a"), ("f", "extra", 1, "c"), ("f", "planned", 1, "b"), ("f", "planned", 2, None)]
