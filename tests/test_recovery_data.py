"""Missed wearable records and recovery coefficients against plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from liftlake.operators import analytics, views
from liftlake.plans import jobs
from liftlake.plans.lake import Lake


@pytest.mark.parametrize("hours", [6, 24])
def test_records_created_long_before_the_next_run_are_missed(spark, sf001, hours):
    lake = Lake(spark, sf001)
    runs, made = defaultdict(set), {}
    for kind, table, name in (("recovery", "recovery_pages", "cycle_id"), ("sleep", "sleep_pages", "id")):
        for page in lake.table(table).collect():
            runs[page["athlete_id"]].add(page["synced_at"])
            for r in page["records"] or []:
                if r[name] is not None and r["created_at"]:
                    key = (kind, page["athlete_id"], str(r[name]))
                    at = dt.datetime.fromisoformat(r["created_at"]).astimezone().replace(tzinfo=None)
                    made[key] = min(at, made.get(key, at))
    expected = set()
    for key, at in made.items():
        after = [r for r in runs[key[1]] if r >= at]
        if after and min(after) - at > dt.timedelta(hours=hours):
            expected.add((*key, at, min(after)))
    found = [tuple(r) for r in jobs.wearable_window_misses(spark, sf001, hours).collect()]
    assert len(found) == len(expected) and set(found) == expected != set()


def test_coefficients_of_made_up_pairs(spark):
    rows = [(1, 50.0, 40.0, None, 100.0 * i, 5, i % 2, None) for i in range(4)]
    rows += [(2, float(i), 2.0 * i, 60.0 - i, 10.0 * i, 9 - i, 0, i * i) for i in range(5)] + [(3, 1.0, 1.0, 1.0, 1.0, 1, 1, 1)]
    columns = "athlete_id long, recovery_score double, hrv_rmssd double, resting_heart_rate double, session_total_load double, total_sets long, weight_prs long, duration_minutes long"
    found = {tuple(r)[:3]: (r["pairs"], r["coefficient"]) for r in analytics.recovery_load_coefficients(spark.createDataFrame(rows, columns)).collect()}
    assert len(found) == 36
    assert found[1, "recovery_score", "session_total_load"] == (4, None) and found[1, "resting_heart_rate", "total_sets"] == (0, None)
    assert found[3, "recovery_score", "total_sets"] == (1, None) and found[2, "hrv_rmssd", "weight_prs"] == (5, None)
    assert math.isclose(found[2, "recovery_score", "total_sets"][1], -1) and math.isclose(found[2, "resting_heart_rate", "total_sets"][1], 1)
    assert math.isclose(found[2, "hrv_rmssd", "duration_minutes"][1], (sum((i - 2) * (i * i - 6) for i in range(5)) / math.sqrt(10 * 174)))


def test_session_notes_hold_the_latest_text(spark, sf001):
    lake = Lake(spark, sf001)
    state = {(r.athlete_id, r.pk, r.sk): r.fields["note_text"] for r in lake.current_state("session_exercise_notes").collect()}
    notes = views.session_notes(lake.notes_now).collect()
    assert {(r.athlete_id, f"SESSION#{r.session_id}", f"EXNOTE#{r.exercise_id}"): r.note_text for r in notes} == state != {}
    assert len(notes) == len(state)
