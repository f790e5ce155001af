"""Tables as they stand after write requests, worked out by hand on small made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changes_fixture import tag
from liftlake.functions import tagged
from liftlake.operators import changes, training
from test_changes import _req

SETS = (
    "athlete_id BIGINT, set_id STRING, session_id STRING, exercise_id STRING, original_exercise_id STRING, "
    "set_type STRING, set_order INT, weight_kg DOUBLE, reps INT, rir INT, is_weight_pr BOOLEAN, is_e1rm_pr BOOLEAN, "
    "estimated_1rm DOUBLE, timestamp STRING"
)
SLOTS = "ARRAY<STRUCT<exercise_id: STRING, `order`: INT, target_sets: INT, target_reps: STRING, set_type: STRING>>"


def _stored(set_id, session, weight, e1rm, set_type="working"):
    return (1, set_id, session, "e", None, set_type, 1, weight, 5, 1, False, False, e1rm, "2026-06-01T10:00:00+00:00")


def test_added_sets_are_scored_against_the_table_of_that_moment(spark):
    sets = spark.createDataFrame([
        _stored("light", "open", 60.0, 70.0), _stored("heavy", "open", 100.0, None),
        _stored("gone", "deleted", 200.0, 230.0), _stored("warm", "open", 150.0, 175.0, "warmup_50"),
    ], SETS)
    sessions = spark.createDataFrame(
        [(1, "open", "in_progress"), (1, "deleted", "deleted"), (1, "done", "completed")],
        "athlete_id BIGINT, session_id STRING, status STRING",
    )

    def add(request, minute, weight, reps, session="open", **more):
        body = {"exercise_id": "e", "set_type": "working", "set_order": 2, "weight_kg": weight, "reps": reps} | more
        return (request, 1, minute, "POST", "/api/sessions/{id}/sets", session, None, body)

    requests = _req(spark, [
        add(1, 0, 80, 5),            # below the heavy set, above every stored e1RM
        (2, 1, 1, "DELETE", "/api/sessions/{id}/sets/{sid}", "open", "heavy", None),
        add(3, 2, 80, 5),            # the heavy set is gone, but request 1 added the same weight
        add(4, 3, 82.5, 1, rir=2),   # heaviest now, with a lower e1RM
        add(5, 4, 300, 5, session="done"),
        add(6, 5, 300, 5, set_type="warmup_75"),
    ])
    rows = changes.sets_after_admission(requests, sets, sessions).collect()
    assert {r.set_id for r in rows if r.request_id is None} == {"light", "gone", "warm"}
    new = {r.request_id: r for r in rows if r.request_id is not None}
    assert {k: (r.is_weight_pr, r.is_e1rm_pr, r.estimated_1rm) for k, r in new.items()} == {
        1: (False, True, 93.33), 3: (False, False, 93.33), 4: (True, False, 85.25), 6: (False, False, 350.0),
    }
    assert (new[4].rir, new[1].rir, new[1].timestamp[:19]) == (2, None, "2026-06-20T10:00:00")
    assert len({r.set_id for r in rows}) == len(rows)


def test_plan_days_follow_creations_replacements_and_deletions(spark):
    plans = spark.createDataFrame([(1, p) for p in ("kept", "emptied", "renewed", "dropped")], "athlete_id BIGINT, plan_id STRING")
    names = ["kept", "emptied", "renewed", "dropped", "orphan"]
    stored = spark.createDataFrame(
        [(1, "DAY#01", p, 1, "Old", [("x", 1, 3, "8", "working")]) for p in names],
        f"athlete_id BIGINT, sk STRING, plan_id STRING, day_number INT, day_name STRING, exercises {SLOTS}",
    )
    slot = {"exercise_id": "y", "target_sets": 2, "target_reps": "5", "set_type": "working"}
    put, delete = ("PUT", "/api/plans/{id}"), ("DELETE", "/api/plans/{id}")
    requests = _req(spark, [
        (1, 1, 0, *put, "emptied", None, {"days": []}),
        (2, 1, 1, *put, "renewed", None, {"days": [{"day_name": "First", "exercises": [slot]}]}),
        (3, 1, 2, *put, "renewed", None, {"days": [{"exercises": [{"exercise_id": ""}, slot]}, {"day_name": "Rest"}]}),
        (4, 1, 3, *put, "renewed", None, {"name": "Only a name"}),
        (5, 1, 4, *delete, "dropped", None, None),
        (6, 1, 5, *put, "dropped", None, {"days": [{"day_name": "Too late"}]}),
        (7, 1, 6, *delete, "orphan", None, None),
        (8, 1, 7, "POST", "/api/plans", None, None, {"name": "New", "days": [{"day_name": "A", "exercises": [slot]}]}),
        (9, 1, 8, "POST", "/api/plans", None, None, {"name": "", "days": [{"day_name": "A"}]}),
    ])
    rows = changes.plan_days_after_requests(requests, plans, stored).collect()
    got = {(r.plan_id if r.plan_id in names else "created", r.day_number, r.request_id, r.day_name, len(r.exercises)) for r in rows}
    assert got == {
        ("kept", 1, None, "Old", 1), ("orphan", 1, None, "Old", 1), ("renewed", 1, 3, "Day 1", 1),
        ("renewed", 2, 3, "Rest", 0), ("created", 1, 8, "A", 1),
    }


def test_swap_keeps_the_slots_targets_and_takes_the_replacements_attributes(spark):
    prescriptions = spark.createDataFrame(
        [(1, "s", 0, "old", "Old", 1, 3, "8-10", "working", None, 50.0, 52.5, "8-10", "{}", ["new", "archived", "none"])],
        "athlete_id BIGINT, session_id STRING, position INT, exercise_id STRING, name STRING, `order` INT, target_sets INT, "
        "target_reps STRING, set_type STRING, warmup STRING, last_working_weight_kg DOUBLE, suggested_weight_kg DOUBLE, "
        "suggested_reps STRING, machine_settings STRING, replacement_exercise_ids ARRAY<STRING>",
    )
    exercises = spark.createDataFrame(
        [(1, "new", "New", None, None, True, None, "", None, None), (1, "archived", "A", None, None, None, 60, "", None, True)],
        "athlete_id BIGINT, exercise_id STRING, name STRING, is_unilateral BOOLEAN, weak_side STRING, "
        "has_plate_calculator BOOLEAN, rest_timer_seconds INT, notes STRING, replacement_exercise_ids ARRAY<STRING>, "
        "is_archived BOOLEAN",
    )
    row, = training.apply_exercise_swaps(prescriptions, exercises).collect()
    assert (row.original_exercise_id, row.exercise_id, row.replacement_position) == ("old", "new", 0)
    assert (row.suggested_weight_kg, row.target_sets, row.rest_timer_seconds, row.notes) == (52.5, 3, 120, None)
    assert (row.is_unilateral, row.has_plate_calculator, row.replacement_exercise_ids) == (False, True, [])


def test_tags_go_at_any_depth_and_attributes_named_like_tags_stay(spark):
    deep = "end"
    for _ in range(14):
        deep = [deep]
    values = [deep, {"N": "5"}, {"M": {"L": [{"S": None}]}, "NULL": True}, {"a{": "}]}", "BOOL": 1.5}, [], {}, [{}, [[]]]]
    rows = [(i, json.dumps({"v": tag(v)})) for i, v in enumerate(values)]
    parsed = spark.createDataFrame(rows, "i INT, text STRING").withColumn("_image", tagged.parse_image(F.col("text")))
    for row in parsed.select("i", tagged.untag_image("_image")["v"].alias("v")).collect():
        assert json.loads(row.v) == values[row.i]


def test_text_after_an_object_is_refused(spark):
    # Deliberately damaged texts, made up for the test.
    good = ['{"a":"1"}', ' {"a":"1"} ', "{}"]
    bad = ['{"a":"1"}x', '{"a":"1"}}', '{"a":"1"}]', '{"a":"1"},{}', '{"a":"1"} {"b":"2"}', '{"a":"1"},0] x', '{"a":"1"}] {}', '{"a":"1"},{"b":"2"}] x', '{"a":"1"', "[]", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "text STRING")
    read = df.select("text", tagged.json_object(F.col("text"), "MAP<STRING, STRING>").alias("m")).collect()
    assert {r.text for r in read if r.m is not None} == set(good)


def test_numbers_sent_as_text_and_values_that_are_no_numbers(spark):
    exercise = {"name": "Row", "muscle_group": "back"}
    requests = _req(spark, [
        (1, 1, 0, "POST", "/api/exercises", None, None, exercise | {"rest_timer_seconds": "60"}),
        (2, 1, 0, "POST", "/api/exercises", None, None, exercise | {"rest_timer_seconds": 60}),
        (3, 1, 0, "POST", "/api/exercises", None, None, exercise),
    ])
    reasons = {r.request_id: r.reason for r in changes.validate_records(requests).collect()}
    assert reasons == {1: "rest_timer_seconds_invalid", 2: None, 3: None}
    sets = spark.createDataFrame([_stored("s1", "open", 60.0, 70.0)], SETS)
    values = ["8d", "NaN", "ten", "", "8.5", "8.0", 9]
    requests = _req(spark, [
        (i, 1, i, "POST", "/api/corrections", None, None,
         {"set_id": "s1", "session_id": "open", "field": "reps", "old_value": 5, "new_value": v})
        for i, v in enumerate(values)
    ])
    got = {r.request_id: (r.outcome, r.reps) for r in changes.apply_corrections(requests, sets).collect()}
    assert got == {i: ("invalid_value", None) for i in range(5)} | {5: ("applied", 8), 6: ("applied", 9)}
