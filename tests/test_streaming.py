"""Streaming jobs: the landed result does not depend on where the stream stops and restarts."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftlake.operators import cdc
from liftlake.plans import refresh
from liftlake.streaming import alarms, cdc_stream, pr_stream


def _as_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_landing_survives_a_restart(spark, sf001, scratch_dir):
    changes = spark.read.parquet(os.path.join(sf001, "change_records.parquet"))
    middle = changes.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5).alias("m")).first()["m"]
    incoming = os.path.join(scratch_dir, "incoming")
    changes.filter(F.unix_micros("arrived_at") < middle).coalesce(1).write.parquet(os.path.join(incoming, "a"))
    run = os.path.join(scratch_dir, "run")
    source_a = cdc_stream.file_stream(spark, os.path.join(incoming, "a"), "*.parquet")
    for q in cdc_stream.run_ingest(source_a, run):
        q.awaitTermination()
    # The second half arrives later in the same folder layout; the same checkpoints resume.
    changes.filter(F.unix_micros("arrived_at") >= middle).coalesce(1).write.parquet(os.path.join(incoming, "b"))
    stream_all = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").parquet(incoming)
    run2 = os.path.join(scratch_dir, "run-whole")
    for q in cdc_stream.run_ingest(stream_all, run2):
        q.awaitTermination()
    # Restart the first stream's queries over the whole folder: only new files are read.
    for q in cdc_stream.run_ingest(stream_all, run):
        q.awaitTermination()
    batch = refresh.ingest_changes(changes, os.path.join(scratch_dir, "batch", "bronze"),
                                   os.path.join(scratch_dir, "batch", "dead"))
    cols = ["entity", "year", "month", "day", "records"]
    assert _as_rows(cdc_stream.landed(spark, run), cols) == _as_rows(batch, cols)
    assert _as_rows(cdc_stream.landed(spark, run2), cols) == _as_rows(batch, cols)
    dead = cdc.cdc_dead_letter(changes)
    assert cdc_stream.quarantined(spark, run).count() == dead.count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_record_stream_does_not_depend_on_stops(spark, data_dir, tables, scratch_dir):
    # The odd tables carry nulls and repeated deliveries of one record.
    changes = spark.read.parquet(os.path.join(data_dir, tables, "change_records.parquet"))
    middle = changes.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5).alias("m")).first()["m"]
    incoming = os.path.join(scratch_dir, "incoming")
    changes.filter(F.unix_micros("arrived_at") < middle).coalesce(1).write.parquet(os.path.join(incoming, "a"))
    source = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").parquet(incoming)
    out, ckpt = os.path.join(scratch_dir, "flags"), os.path.join(scratch_dir, "ckpt")
    pr_stream.start_pr_stream(source, out, ckpt).awaitTermination()
    changes.filter(F.unix_micros("arrived_at") >= middle).coalesce(1).write.parquet(os.path.join(incoming, "b"))
    pr_stream.start_pr_stream(source, out, ckpt).awaitTermination()
    whole_out = os.path.join(scratch_dir, "flags-whole")
    one_go = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").parquet(incoming)
    pr_stream.start_pr_stream(one_go, whole_out, os.path.join(scratch_dir, "ckpt-whole")).awaitTermination()
    cols = ["athlete_id", "set_id", "estimated_1rm", "is_weight_pr", "is_e1rm_pr"]
    restarted = _as_rows(spark.read.parquet(out), cols)
    assert restarted == _as_rows(spark.read.parquet(whole_out), cols)
    assert len(restarted) == len({(r[0], r[1]) for r in restarted})


class _State:
    """The state of one group, as a streaming query hands it to its function."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _flags(rows, batches):
    """Flags of made-up changes of one athlete's exercises, given to the two steps in some batches."""
    arriving, scoring, flags = _State(), _State(), {}
    size = -(-len(rows) // batches)
    for start in range(0, len(rows), size):
        batch = pd.DataFrame(rows[start:start + size], columns=pr_stream.ARRIVAL_COLUMNS)
        new = list(pr_stream.first_arrivals((1, 0), iter([batch]), arriving))
        for out in pr_stream.score_new_sets((1, 0), iter(new), scoring):
            flags |= {r.set_id: (r.exercise_id, r.is_weight_pr, r.is_e1rm_pr) for r in out.itertuples()}
    return flags


def _set(at, set_id, session_id, exercise_id, weight, reps=5, kind="working"):
    return (1, at, f"e{at:06}", "sets", set_id, session_id, exercise_id, kind, weight, reps, None)


def test_records_match_brute_force_when_sessions_are_deleted_and_revived():
    rng, rows, want, deleted, judged = random.Random(5), [], {}, set(), []
    for at in range(3000):
        session = f"s{rng.randrange(40)}"
        if rng.random() < 0.2:
            status = rng.choice(["deleted", "completed", None])
            (deleted.add if status == "deleted" else deleted.discard)(session)
            rows.append((1, at, f"e{at:06}", "sessions", "", session, None, None, None, None, status))
            continue
        # Some sets arrive again, changed or under another exercise.
        set_id, exercise = f"x{rng.randrange(2500)}", rng.choice(["squat", "press", None])
        weight, reps, kind = rng.choice([None, -5.0, 0.0, *range(20, 100 + at)]), rng.choice([None, 1, 5, 8]), rng.choice(["working", "backoff", "warmup_50"])
        rows.append(_set(at, set_id, session, exercise, weight, reps, kind))
        if set_id in want:
            continue
        score, effective = float(pr_stream.e1rm(weight, reps)), kind != "warmup_50"
        live = [(w or 0, e) for x, s, w, e in judged if x == exercise and s not in deleted]
        best_w, best_e = (max([0, *values]) for values in (zip(*live) if live else ((), ())))
        want[set_id] = (exercise, effective and (weight or 0) > best_w, effective and score > best_e)
        if effective:
            judged.append((exercise, session, weight, score))
    assert sum(w for _, w, _ in want.values()) > 20
    assert _flags(rows, 1) == want
    assert _flags(rows, 7) == want


def test_long_history_of_one_exercise_is_scored_in_step_with_its_length():
    # Comparing each set with every earlier session would take hours.
    flags = _flags([_set(at, f"x{at}", f"s{at}", "squat", 20.0 + at % 100) for at in range(100_000)], 2)
    assert sum(weight for _, weight, _ in flags.values()) == 100


def test_error_alarms_count_every_error_once(spark, sf001, scratch_dir):
    invocations = spark.read.parquet(os.path.join(sf001, "invocations.parquet"))
    source = cdc_stream.file_stream(spark, sf001, "invocations.parquet")
    q = alarms.start_alarm_stream(alarms.error_alarms(source), os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "c"))
    q.awaitTermination()
    got = alarms.current_alarms(spark, os.path.join(scratch_dir, "a"))
    errors = invocations.filter(F.col("outcome").isin("error", "timeout")).count()
    assert got.agg(F.sum("errors")).first()[0] == errors
    assert got.filter(F.col("errors") < 1).count() == 0
