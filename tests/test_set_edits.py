"""Set edits in order against a plain loop over made-up requests."""

from __future__ import annotations

import random

from liftlake.operators import training
from liftlake.plans.workspace import pin
from test_changes import _req
from test_state_after_requests import SETS

EFFECTIVE = {"working", "backoff"}


def e1rm(weight, reps):
    return round(weight * (1 + reps / 30) + 1e-9, 2) if weight and reps and weight > 0 and reps > 0 else 0.0


def test_edits_add_up_and_see_each_other(spark):
    rng = random.Random(4)
    weights, types = [40.0, 50.0, 55.0, 60.0, 62.0], ["working", "backoff", "warmup_50"]
    status = {"a": "in_progress", "b": "in_progress", "c": "completed", "d": "deleted"}
    sets = {}
    for i in range(40):
        w, r = rng.choice(weights), rng.choice([3, 6, 9])
        sets[f"s{i}"] = dict(session=rng.choice("aabbcd"), ex=f"e{i % 4}", weight_kg=w, reps=r, rir=1, set_type=rng.choice(types),
                             e=rng.choice([None, e1rm(w, r)]))
    rows = [(1, k, v["session"], v["ex"], None, v["set_type"], 1, v["weight_kg"], v["reps"], 1, False, False, v["e"], "2026-06-01T10:00:00+00:00")
            for k, v in sets.items()]
    requests = []
    for i in range(150):
        name = rng.choice(list(sets))
        body = {f: v for f, v in (("weight_kg", rng.choice([*weights, 65.0, None])), ("reps", rng.choice([3, 6, 12])), ("rir", 2),
                                  ("set_type", rng.choice(types)), ("mood", "x")) if rng.random() < 0.4}
        # The last body is deliberately followed by other text.
        requests.append((i, 1, i // 3, "PUT", "/api/sessions/{id}/sets/{sid}", rng.choice([sets[name]["session"]] * 5 + ["b"]), name,
                         body if i < 149 else '{"reps": 1} x'))
    expected = {}
    for i, _, _, _, _, session, name, body in requests:
        own = sets[name]
        fields = {k: v for k, v in body.items() if k != "mood"} if isinstance(body, dict) else {}
        if not fields or own["session"] != session or status[session] != "in_progress":
            continue
        rivals = [s for s in sets.values() if s["ex"] == own["ex"] and s["set_type"] in EFFECTIVE and status[s["session"]] != "deleted"]
        top_w = max([0.0, *[s["weight_kg"] or 0.0 for s in rivals]])
        top_e = max([0.0, *[s["e"] or 0.0 for s in rivals]])
        own |= fields
        own["e"] = e1rm(own["weight_kg"], own["reps"])
        counts = own["set_type"] in EFFECTIVE
        expected[name] = (i, own["weight_kg"], own["reps"], own["rir"], own["set_type"], own["e"],
                          counts and (own["weight_kg"] or 0) > top_w, counts and own["e"] > top_e)
    sessions = spark.createDataFrame([(1, k, v) for k, v in status.items()], "athlete_id BIGINT, session_id STRING, status STRING")
    found = training.set_edit_rescore(_req(spark, requests), spark.createDataFrame(rows, SETS), sessions).collect()
    got = {r.set_id: (r.request_id, r.weight_kg, r.reps, r.rir, r.set_type, r.estimated_1rm, r.is_weight_pr, r.is_e1rm_pr) for r in found}
    assert got == expected and len(found) == len(expected)
    assert any(v[6] for v in expected.values()) and any(v[7] for v in expected.values())


def test_stored_sets_are_worked_out_once(spark):
    """Rows are the same with working copies, and sets and sessions are each evaluated a single time."""
    stored = [(1, "s1", "a", "e1", 50.0), (1, "s2", "a", "e1", 60.0), (1, "s3", "a", None, 40.0), (1, "s4", "gone", "e1", 90.0), (2, "s1", "a", "e1", 70.0)]
    rows = [(athlete, k, session, ex, None, "working", 1, w, 3, 1, False, False, e1rm(w, 3), "2026-06-01T10:00:00+00:00")
            for athlete, k, session, ex, w in stored]
    requests = [(i, 1, i, "PUT", "/api/sessions/{id}/sets/{sid}", "a", name, {"weight_kg": w})
                for i, (name, w) in enumerate([("s1", 65.0), ("s3", 45.0), ("s2", 62.0), ("none", 80.0)])]
    evaluated = {"sets": spark.sparkContext.accumulator(0), "sessions": spark.sparkContext.accumulator(0)}

    def counted(name, df):
        seen = evaluated[name]

        def pass_on(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return df.mapInArrow(pass_on, df.schema)

    sets = spark.createDataFrame(rows, SETS)
    sessions = spark.createDataFrame(
        [(1, "a", "in_progress"), (1, "gone", "deleted"), (2, "a", "in_progress")], "athlete_id BIGINT, session_id STRING, status STRING"
    )
    found = training.set_edit_rescore(_req(spark, requests), counted("sets", sets), counted("sessions", sessions), pin).collect()
    assert {name: seen.value for name, seen in evaluated.items()} == {"sets": 5, "sessions": 3}
    assert {(r.set_id, r.weight_kg, r.is_weight_pr) for r in found} == {("s1", 65.0, True), ("s2", 62.0, False), ("s3", 45.0, True)}
    assert sorted(found) == sorted(training.set_edit_rescore(_req(spark, requests), sets, sessions).collect())
