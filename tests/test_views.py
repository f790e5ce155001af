"""Listings and nested views on made-up current-state rows."""

from __future__ import annotations

import datetime as dt

from liftlake.operators import views

SESSIONS = (
    "athlete_id BIGINT, session_id STRING, date STRING, status STRING, plan_id STRING, plan_day_number INT, "
    "started_at STRING, completed_at STRING"
)


def test_session_listing_drops_deleted_and_shows_the_local_start_date(spark):
    rows = [
        (1, "a", "2025-06-30", "completed", "p", 1, "2025-06-30T23:30:00+00:00", None),
        (1, "b", "2025-07-01", "deleted", "p", 1, "2025-07-01T10:00:00+00:00", None),
        (1, "c", "2025-07-02", None, "p", 1, "2025-01-15T23:30:00+00:00", None),
        (2, "d", "2025-08-01", "in_progress", "p", 1, None, None),
    ]
    out = views.session_listing(spark.createDataFrame(rows, SESSIONS), "2025-06-30", "2025-07-31").collect()
    assert [r.session_id for r in out] == ["a", "c"]
    # Lisbon is an hour ahead of UTC in summer and level with it in winter.
    assert out[0].local_start_date == dt.date(2025, 7, 1)
    assert out[1].local_start_date == dt.date(2025, 1, 15)


def test_plan_listing_puts_the_active_plan_last(spark):
    plans = spark.createDataFrame(
        [(1, "z", "Z", None, True), (1, "a", "A", None, None), (1, "m", "M", "full", False)],
        "athlete_id BIGINT, plan_id STRING, name STRING, split_type STRING, is_active BOOLEAN",
    )
    assert [(r.plan_id, r.position) for r in views.plan_listing(plans).orderBy("position").collect()] == [
        ("a", 1), ("m", 2), ("z", 3)
    ]


def test_session_detail_nests_sets_in_key_order_and_titles_from_the_day(spark):
    sessions = spark.createDataFrame([(1, "s", "2025-01-01", "deleted", "p", 2, None, None),
                                      (1, "t", "2025-01-02", "completed", "p", 9, None, None)], SESSIONS)
    sets = spark.createDataFrame(
        [(1, "SET#002#y", "y", "s", "e", "working", 2, 50.0, 5, 1, "2025-01-01T10:05:00+00:00"),
         (1, "SET#001#x", "x", "s", "e", "warmup_50", 1, 25.0, 6, None, "2025-01-01T10:00:00+00:00")],
        "athlete_id BIGINT, sk STRING, set_id STRING, session_id STRING, exercise_id STRING, set_type STRING, "
        "set_order INT, weight_kg DOUBLE, reps INT, rir INT, timestamp STRING",
    )
    notes = spark.createDataFrame([(1, "s", "e", "Felt good")],
                                  "athlete_id BIGINT, session_id STRING, exercise_id STRING, note_text STRING")
    plans = spark.createDataFrame([(1, "p", "Plan P")], "athlete_id BIGINT, plan_id STRING, name STRING")
    days = spark.createDataFrame(
        [(1, "p", "DAY#2", 2, "Push"), (1, "p", "DAY#02", 2, "Pull")],
        "athlete_id BIGINT, plan_id STRING, sk STRING, day_number INT, day_name STRING",
    )
    got = {r.session_id: r for r in views.session_detail(sessions, sets, notes, plans, days).collect()}
    assert [s.set_id for s in got["s"].sets] == ["x", "y"]
    assert got["s"].title == "Pull" and got["t"].title == "Plan P"
    assert got["t"].sets == [] and got["t"].notes == []
    assert got["s"].notes[0].note_text == "Felt good"


def test_listings_hide_archived_items_only(spark):
    items = [(1, "a", "A", "bar", None), (1, "b", "B", "plate", False), (1, "c", "C", "bar", True)]
    equipment = spark.createDataFrame(
        [(*i, 20.0, 1) for i in items],
        "athlete_id BIGINT, equipment_id STRING, name STRING, equipment_type STRING, is_archived BOOLEAN, weight_kg DOUBLE, quantity INT",
    )
    assert [r.name for r in views.equipment_listing(equipment).collect()] == ["A", "B"]
    assert [r.name for r in views.equipment_listing(equipment, "bar").collect()] == ["A"]
    exercises = spark.createDataFrame(
        [(*i, 120) for i in items],
        "athlete_id BIGINT, exercise_id STRING, name STRING, muscle_group STRING, is_archived BOOLEAN, rest_timer_seconds INT",
    )
    assert [r.name for r in views.exercise_listing(exercises).collect()] == ["A", "B"]
    assert [r.name for r in views.exercise_listing(exercises, "plate").collect()] == ["B"]


def test_corrections_are_numbered_per_session(spark):
    rows = [(1, "s", "b", "2"), (1, "s", "a", "2"), (1, "s", "c", "1"), (1, "t", "d", "9")]
    corrections = spark.createDataFrame(
        [(*r, "x", "reps", "5", "6", None) for r in rows],
        "athlete_id BIGINT, session_id STRING, correction_id STRING, created_at STRING, set_id STRING, field STRING, "
        "old_value STRING, new_value STRING, reason STRING",
    )
    found = views.correction_listing(corrections).orderBy("session_id", "position").collect()
    assert [(r.position, r.correction_id) for r in found] == [(1, "c"), (2, "a"), (3, "b"), (1, "d")]


def test_plan_detail_nests_days_in_key_order(spark):
    plans = spark.createDataFrame(
        [(1, "p", "P", "full", True), (1, "q", "Q", None, None)],
        "athlete_id BIGINT, plan_id STRING, name STRING, split_type STRING, is_active BOOLEAN",
    )
    days = spark.createDataFrame(
        [(1, "p", "DAY#02", 2, "Pull", []), (1, "p", "DAY#01", 1, "Push", [("e", 1, 3, "8", "working")]), (1, "gone", "DAY#01", 1, "X", [])],
        "athlete_id BIGINT, plan_id STRING, sk STRING, day_number INT, day_name STRING, exercises ARRAY<STRUCT<"
        "exercise_id: STRING, `order`: INT, target_sets: INT, target_reps: STRING, set_type: STRING>>",
    )
    found = {r.plan_id: r.days for r in views.plan_detail(plans, days).collect()}
    assert [d.day_name for d in found["p"]] == ["Push", "Pull"] and found["q"] == [] and len(found) == 2
    assert found["p"][0].exercises[0].exercise_id == "e"
    assert [r.plan_id for r in views.plan_detail(plans, days, active_only=True).collect()] == ["p"]
