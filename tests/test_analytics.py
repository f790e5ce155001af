"""Analytics and exports: argument checks and an exact round trip of the export documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from liftlake.operators import analytics
from liftlake.plans import jobs
from liftlake.plans.lake import Lake


def test_export_range_refusals_and_defaults():
    today = dt.date(2026, 6, 29)
    with pytest.raises(ValueError):
        analytics.export_range("2023-01-01", "2025-12-31", today)
    with pytest.raises(ValueError):
        analytics.export_range("2025-06-01", "2025-01-01", today)
    with pytest.raises(ValueError):
        analytics.export_range("2025/01/01", None, today)
    assert analytics.export_range(None, None, today) == ("2026-03-31", "2026-06-29")
    assert analytics.export_range("2025-01-01", "2026-01-01", today) == ("2025-01-01", "2026-01-01")


def test_exercise_ids_must_be_lower_case_uuids():
    analytics.check_exercise_id("0b73cfb0-4f07-4fff-905c-000000000004")
    with pytest.raises(ValueError):
        analytics.check_exercise_id("0B73CFB0-4F07-4FFF-905C-000000000004")


def test_progression_of_one_exercise(spark, sf001):
    every = jobs.progression(spark, sf001)
    one = every.first().exercise_id
    rows = jobs.progression(spark, sf001, exercise_id=one).collect()
    assert rows and all(r.exercise_id == one for r in rows)
    weeks = [(r.athlete_id, r.week_start) for r in rows]
    assert weeks == sorted(weeks)


def test_export_documents_round_trip_the_export_rows(spark, sf001):
    lake = Lake(spark, sf001)
    start, end = analytics.export_range("2025-07-01", "2026-06-30", dt.date(2026, 6, 30))
    sessions = analytics.export_sessions(lake.fact_sessions, start, end)
    sets = analytics.export_sets(lake.fact_sets, lake.dim_exercises, lake.fact_sessions, start, end)
    docs = analytics.export_json(lake.table("athletes"), sessions, sets, start, end).collect()
    assert len(docs) == lake.table("athletes").count()

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    by_athlete = {}
    for r in sessions.collect():
        by_athlete.setdefault(r.athlete_id, []).append(
            {c: text(r[c]) for c in analytics.EXPORT_SESSION_COLUMNS})
    checked = 0
    for d in docs:
        doc = json.loads(d.document)
        assert (doc["from"], doc["to"]) == (start, end)
        want = sorted(by_athlete.get(d.athlete_id, []), key=lambda x: (x["date"], x["session_id"]))
        assert doc["sessions"] == want
        checked += len(want)
        assert all(set(s) == set(analytics.EXPORT_SET_COLUMNS) for s in doc["sets"])
    assert checked == sessions.count() > 0


def test_recovery_pairs_between_dates_and_their_chart(spark):
    pairs = spark.createDataFrame(
        [(1, f"2026-01-0{d}", None, 50.0, 60.0, 1000.0 * d, 10, 0, 60) for d in (3, 1, 2)],
        "athlete_id BIGINT, date STRING, recovery_score DOUBLE, hrv_rmssd DOUBLE, resting_heart_rate DOUBLE, "
        "session_total_load DOUBLE, total_sets BIGINT, weight_prs BIGINT, duration_minutes INT",
    )
    found = analytics.recovery_correlation(pairs, "2026-01-02", "2026-01-03")
    assert [r.date for r in found.collect()] == ["2026-01-02", "2026-01-03"]
    assert tuple(analytics.recovery_chart_series(found).first()) == (1, "2026-01-02", 0.0, 2000.0, 50.0)
    with pytest.raises(ValueError):
        analytics.recovery_correlation(pairs, "yesterday")


def test_progression_chart_shows_missing_measures_as_zero(spark):
    weeks = spark.createDataFrame(
        [(1, "e", dt.date(2026, 1, 5), 100.0, None, None, 3)],
        "athlete_id BIGINT, exercise_id STRING, week_start DATE, max_weight_kg DOUBLE, max_estimated_1rm DOUBLE, "
        "weekly_total_load DOUBLE, total_sets BIGINT",
    )
    assert tuple(analytics.progression_chart_series(weeks).first())[3:] == ("01-05", 100.0, 0.0, 0.0, 3)
