"""Bulk request application on small made-up requests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from liftlake.operators import changes

REQUESTS = (
    "request_id BIGINT, athlete_id BIGINT, received_at TIMESTAMP, http_method STRING, resource STRING, "
    "path_id STRING, path_sid STRING, body STRING"
)
T0 = dt.datetime(2026, 6, 20, 10, 0, 0)


def _req(spark, rows):
    return spark.createDataFrame(
        [(i, a, T0 + dt.timedelta(minutes=m), meth, res, pid, sid, None if body is None else
          (body if isinstance(body, str) else json.dumps(body)))
         for i, a, m, meth, res, pid, sid, body in rows],
        REQUESTS,
    )


def test_validation_gives_the_first_failing_rule(spark):
    # Request bodies are made up for the test; the last one is deliberately cut short.
    rows = [
        (1, 1, 0, "POST", "/api/equipment", None, None, {"name": "Bar", "equipment_type": "bar"}),
        (2, 1, 0, "POST", "/api/equipment", None, None, {"name": "", "equipment_type": "band"}),
        (3, 1, 0, "POST", "/api/equipment", None, None, {"name": "Bar", "equipment_type": "band"}),
        (4, 1, 0, "POST", "/api/exercises", None, None, {"name": "Row", "muscle_group": "glutes"}),
        (5, 1, 0, "POST", "/api/exercises", None, None, {"name": "Row", "muscle_group": "back", "rest_timer_seconds": 90}),
        (6, 1, 0, "POST", "/api/exercises", None, None, {"name": "Row", "muscle_group": "back", "weak_side": None}),
        (7, 1, 0, "POST", "/api/exercises", None, None, {"name": "Row", "muscle_group": "back", "weak_side": "both"}),
        (8, 1, 0, "POST", "/api/plans", None, None, {"name": "P", "days": []}),
        (9, 1, 0, "POST", "/api/sessions", None, None, {"plan_id": "p", "plan_day_number": None}),
        (10, 1, 0, "POST", "/api/sessions/{id}/sets", "s", None,
         {"exercise_id": "e", "set_type": "working", "set_order": 1, "weight_kg": 50, "reps": None}),
        (11, 1, 0, "POST", "/api/corrections", None, None,
         {"set_id": "x", "session_id": "s", "field": "notes", "old_value": 1, "new_value": 2}),
        (12, 1, 0, "POST", "/api/sessions/{id}/notes", "s", None, '{"exercise_id": "e", "note_te'),
    ]
    got = {r.request_id: (r.entity, r.accepted, r.reason) for r in changes.validate_records(_req(spark, rows)).collect()}
    assert got == {
        1: ("equipment", True, None), 2: ("equipment", False, "name_required"),
        3: ("equipment", False, "equipment_type_invalid"), 4: ("exercises", False, "muscle_group_invalid"),
        5: ("exercises", False, "rest_timer_seconds_invalid"), 6: ("exercises", True, None),
        7: ("exercises", False, "weak_side_invalid"), 8: ("plans", False, "days_required"),
        9: ("sessions", False, "plan_day_number_required"), 10: ("sets", False, "reps_required"),
        11: ("corrections", False, "field_invalid"), 12: ("notes", False, "invalid_body"),
    }


SESSIONS = "athlete_id BIGINT, session_id STRING, status STRING, completed_at STRING, deleted_at STRING, notes STRING"


def test_session_commands_apply_in_order(spark):
    sessions = spark.createDataFrame([(1, "s", "deleted", None, "2026-06-01T00:00:00+00:00", None),
                                      (1, "o", "in_progress", None, None, "old")], SESSIONS)
    rows = [
        (1, 1, 0, "PUT", "/api/sessions/{id}/complete", "s", None, None),
        (2, 1, 1, "PUT", "/api/sessions/{id}/complete", "s", None, None),
        (3, 1, 2, "DELETE", "/api/sessions/{id}", "s", None, None),
        (4, 1, 3, "PUT", "/api/sessions/{id}", "o", None, {"notes": "new"}),
        (5, 1, 4, "PUT", "/api/sessions/{id}", "o", None, {"other": 1}),
        (6, 1, 5, "PUT", "/api/sessions/{id}", "s", None, {"notes": "x"}),
        (7, 1, 6, "DELETE", "/api/sessions/{id}", "missing", None, None),
    ]
    got = {r.request_id: (r.outcome, r.status, r.notes) for r in changes.session_transitions(_req(spark, rows), sessions).collect()}
    assert got[1] == ("applied", "completed", None)
    assert got[2] == ("unchanged", "completed", None)
    assert got[3] == ("applied", "deleted", None)
    assert got[4] == ("applied", "in_progress", "new")
    assert got[5] == ("notes_required", "in_progress", "new")
    assert got[6] == ("not_in_progress", "deleted", None)
    assert got[7] == ("not_found", None, None)


PLANS = "athlete_id BIGINT, plan_id STRING, is_active BOOLEAN"


def test_activation_keeps_one_active_plan(spark):
    plans = spark.createDataFrame([(1, "a", True), (1, "b", False), (1, "c", False)], PLANS)
    rows = [
        (1, 1, 0, "PUT", "/api/plans/{id}/activate", "a", None, None),
        (2, 1, 1, "PUT", "/api/plans/{id}/activate", "b", None, None),
        (3, 1, 2, "PUT", "/api/plans/{id}/activate", "zzz", None, None),
        (4, 1, 3, "PUT", "/api/plans/{id}/activate", "c", None, None),
    ]
    got = {r.plan_id: r.is_active for r in changes.activate_plans(_req(spark, rows), plans).collect()}
    assert got == {"a": False, "b": False, "c": True}


EXERCISES = "athlete_id BIGINT, exercise_id STRING, name STRING, is_archived BOOLEAN"


def test_name_conflicts_ignore_case(spark):
    stored = spark.createDataFrame([(1, "e1", "Bench", False), (1, "e2", "Row", True)], EXERCISES)

    def body(name):
        return {"name": name, "muscle_group": "chest"}

    rows = [
        (1, 1, 0, "POST", "/api/exercises", None, None, body("BENCH")),
        (2, 1, 1, "POST", "/api/exercises", None, None, body("row")),
        (3, 1, 2, "POST", "/api/exercises", None, None, body("Fly")),
        (4, 1, 3, "POST", "/api/exercises", None, None, body("fly")),
        (5, 2, 3, "POST", "/api/exercises", None, None, body("fly")),
    ]
    got = {r.request_id: (r.reason, r.existing_exercise_id)
           for r in changes.exercise_name_conflicts(_req(spark, rows), stored).collect()}
    assert got == {1: ("name_exists", "e1"), 2: ("archived_name_exists", "e2"), 4: ("name_in_batch", None)}


def test_onboarding_is_stable_and_resolves_names(spark, sf001):
    catalog = spark.read.parquet(os.path.join(sf001, "starter_catalog.parquet"))
    athletes = spark.createDataFrame([(7,), (8,)], "athlete_id BIGINT")
    equipment = spark.createDataFrame([(8, "x")], "athlete_id BIGINT, equipment_id STRING")
    lo, hi = catalog.agg(F.min("position"), F.max("position")).first()
    items = changes.onboard_athletes(athletes, catalog, equipment, lo, hi)
    assert items.count() == catalog.count()
    assert items.select("athlete_id").distinct().collect()[0][0] == 7
    again = changes.onboard_athletes(athletes, catalog, equipment, lo, hi)
    assert sorted(r.item_id for r in items.collect()) == sorted(r.item_id for r in again.collect())
    new_equipment = items.filter(F.col("kind") == "equipment").select("athlete_id", F.col("item_id").alias("equipment_id"))
    assert changes.onboard_athletes(athletes, catalog, equipment.unionByName(new_equipment), lo, hi).count() == 0
    detail = changes.onboarding_items(items, catalog)
    ids = {r.name: r.item_id for r in items.collect()}
    flat = detail.filter(F.col("name") == "Flat press").first()
    assert flat.default_bar_id == ids["Straight bar"]
    assert flat.replacement_exercise_ids == [ids["Incline press"], ids["Dumbbell fly"]]
    assert detail.filter(F.col("kind") == "plan").first().is_active is True
    day = detail.filter((F.col("kind") == "plan_day") & (F.col("day_number") == 1)).first()
    assert day.name == "Upper 1"
    assert (day.exercises[0].exercise_id, day.exercises[0].order) == (ids["Flat press"], 1)
