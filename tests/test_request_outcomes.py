"""What becomes of patches, archivings, session starts, sets and plan changes, on small made-up requests."""

from __future__ import annotations

from liftlake.operators import changes
from test_changes import _req

SESSIONS = "athlete_id BIGINT, session_id STRING, date STRING, status STRING"
DAYS = "athlete_id BIGINT, plan_id STRING, day_number INT"


def _state(spark):
    rows = [
        (1, "equipment", "EQ#bar", {"name": "Bar", "weight_kg": "20", "updated_at": "x"}),
        (1, "exercises", "EX#row", {"name": "Row"}),
        (1, "plans", "PLAN#p", {"name": "P"}),
    ]
    return spark.createDataFrame(rows, "athlete_id BIGINT, entity STRING, pk STRING, fields MAP<STRING, STRING>")


def test_patches_see_the_ones_before(spark):
    equipment, exercise, plan = "/api/equipment/{id}", "/api/exercises/{id}", "/api/plans/{id}"
    rows = [
        (1, 1, 0, "PUT", equipment, "bar", None, {"name": "Long bar"}),
        (2, 1, 1, "PUT", equipment, "bar", None, {"weight_kg": None}),
        (3, 1, 2, "PUT", equipment, "bar", None, {"colour": "red"}),
        (4, 1, 2, "PUT", equipment, "bar", None, {}),
        (5, 2, 0, "PUT", equipment, "bar", None, {"name": "Not mine"}),
        (6, 1, 0, "PUT", exercise, "row", None, "[1]"),
        (7, 1, 0, "PUT", plan, "p", None, {"days": []}),
    ]
    got = {r.request_id: r for r in changes.apply_patches(_req(spark, rows), _state(spark)).collect()}
    assert {k: r.outcome for k, r in got.items()} == {
        1: "applied", 2: "applied", 3: "unknown_field", 4: "empty_patch", 5: "not_found", 6: "invalid_body", 7: "applied",
    }
    assert got[1].fields == {"name": "Long bar", "weight_kg": "20", "updated_at": "2026-06-20T10:00:00+00:00"}
    assert got[2].fields == {"name": "Long bar", "weight_kg": None, "updated_at": "2026-06-20T10:01:00+00:00"}
    assert got[7].fields["name"] == "P" and "days" not in got[7].fields and got[3].fields is None


def test_archiving_known_and_unknown_items(spark):
    rows = [
        (1, 1, 0, "DELETE", "/api/equipment/{id}", "bar", None, None),
        (2, 1, 5, "DELETE", "/api/equipment/{id}", "bar", None, None),
        (3, 1, 0, "DELETE", "/api/exercises/{id}", "bar", None, None),
        (4, 2, 0, "DELETE", "/api/exercises/{id}", "row", None, None),
    ]
    found = changes.archive_entities(_req(spark, rows), _state(spark)).orderBy("request_id").collect()
    assert [(r.entity, r.outcome, r.updated_at) for r in found] == [
        ("equipment", "archived", "2026-06-20T10:00:00+00:00"), ("equipment", "archived", "2026-06-20T10:05:00+00:00"),
        ("exercises", "not_found", None), ("exercises", "not_found", None),
    ]


def test_one_session_at_a_time(spark):
    sessions = spark.createDataFrame(
        [(1, "done", "2026-06-19", "completed"), (2, "older", "2026-06-01", "in_progress"), (2, "newer", "2026-06-02", "in_progress")]
        + [(3, "forgotten", "2026-01-01", "in_progress")] + [(3, f"s{i}", f"2026-02-{i:02}", "completed") for i in range(1, 11)],
        SESSIONS,
    )
    days = spark.createDataFrame([(a, "p", 1) for a in (1, 2, 3)], DAYS)
    start = lambda n, athlete, minute, body: (n, athlete, minute, "POST", "/api/sessions", None, None, body)
    today = {"plan_id": "p", "plan_day_number": 1}
    rows = [
        start(1, 1, 0, {"plan_id": "p", "plan_day_number": 9}), start(2, 1, 1, today), start(3, 1, 2, today),
        start(4, 2, 0, today), start(5, 3, 0, today), start(6, 1, 3, {"plan_day_number": 1}),
    ]
    found = changes.session_admission(_req(spark, rows), sessions, days).orderBy("request_id").collect()
    assert [(r.accepted, r.reason, r.open_session_id, r.date) for r in found] == [
        (False, "plan_day_not_found", None, None), (True, None, None, "2026-06-20"),
        (False, "session_in_progress", None, None), (False, "session_in_progress", "newer", None),
        (True, None, None, "2026-06-20"), (False, "plan_id_required", None, None),
    ]


def test_sets_are_admitted_to_open_sessions_only(spark):
    sessions = spark.createDataFrame([(1, "open", None, "in_progress"), (1, "done", None, "completed")], SESSIONS)
    sets = spark.createDataFrame([(1, "open", "x"), (1, "done", "y")], "athlete_id BIGINT, session_id STRING, set_id STRING")
    good = {"exercise_id": "e", "set_type": "working", "set_order": 1, "weight_kg": 50, "reps": 5}
    add = lambda n, session, body: (n, 1, n, "POST", "/api/sessions/{id}/sets", session, None, body)
    drop = lambda n, session, item: (n, 1, n, "DELETE", "/api/sessions/{id}/sets/{sid}", session, item, None)
    rows = [
        add(1, "open", good), add(2, "done", good), add(3, "none", good), add(4, "open", good | {"reps": None}),
        drop(5, "open", "x"), drop(6, "open", "y"), drop(7, "done", "y"),
    ]
    found = changes.set_admission(_req(spark, rows), sets, sessions).orderBy("request_id").collect()
    assert [(r.action, r.reason) for r in found] == [
        ("add", None), ("add", "session_not_in_progress"), ("add", "session_not_found"), ("add", "reps_required"),
        ("delete", None), ("delete", "set_not_found"), ("delete", "session_not_in_progress"),
    ]
    assert all(r.accepted == (r.reason is None) for r in found)


def test_the_last_day_list_of_a_plan_wins(spark):
    plans = spark.createDataFrame([(1, "p"), (1, "q")], "athlete_id BIGINT, plan_id STRING")
    slot = {"exercise_id": "e", "order": 7, "target_sets": 3, "target_reps": "8-10", "set_type": "working"}
    put = lambda n, plan, body: (n, 1, n, "PUT", "/api/plans/{id}", plan, None, body)
    rows = [
        put(1, "p", {"days": [{"day_name": "Old"}]}),
        put(2, "p", {"days": [{"exercises": [{"exercise_id": ""}, slot]}, {"day_name": "Pull", "exercises": []}]}),
        put(3, "p", {"name": "Renamed"}), put(4, "q", {"days": [{"day_name": "X"}]}), put(5, "q", {"days": []}),
        put(6, "unknown", {"days": [{"day_name": "X"}]}),
    ]
    found = changes.replace_plan_days(_req(spark, rows), plans).orderBy("day_number").collect()
    assert [(r.plan_id, r.day_number, r.day_name) for r in found] == [("p", 1, "Day 1"), ("p", 2, "Pull")]
    assert [tuple(s) for s in found[0].exercises] == [("e", 1, 3, "8-10", "working")] and found[1].exercises == []


def test_a_plan_is_deleted_once(spark):
    plans = spark.createDataFrame([(1, "p"), (1, "bare")], "athlete_id BIGINT, plan_id STRING")
    days = spark.createDataFrame([(1, "p", 1), (1, "p", 2)], DAYS)
    drop = lambda n, athlete, plan: (n, athlete, n, "DELETE", "/api/plans/{id}", plan, None, None)
    rows = [drop(1, 1, "p"), drop(2, 1, "p"), drop(3, 2, "p"), drop(4, 1, "bare")]
    found = changes.delete_plans(_req(spark, rows), plans, days).orderBy("request_id").collect()
    assert [(r.found, r.days_removed) for r in found] == [(True, 2), (False, 0), (False, 0), (True, 0)]


def test_the_active_plan_carries_over_to_the_next_day(spark):
    plans = spark.createDataFrame(
        [(1, "p", True), (1, "q", None), (1, "r", False)], "athlete_id BIGINT, plan_id STRING, is_active BOOLEAN"
    )
    day = 24 * 60
    put = lambda n, minute, plan: (n, 1, minute, "PUT", "/api/plans/{id}/activate", plan, None, None)
    rows = [put(1, 0, "p"), put(2, 5, "q"), put(3, 3 * day, "q"), put(4, 4 * day, "r"), put(5, 4 * day, "unknown")]
    found = {r.plan_id: r for r in changes.activate_plans(_req(spark, rows), plans).collect()}
    assert {k: r.is_active for k, r in found.items()} == {"p": False, "q": False, "r": True}
    assert found["p"].updated_at.startswith("2026-06-20T10:05") and found["q"].updated_at.startswith("2026-06-24")
