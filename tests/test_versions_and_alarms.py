"""Item histories, alarms with late rows, exact e1RM and published tables without rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from liftlake.functions.training import estimated_1rm
from liftlake.operators.cdc import item_versions
from liftlake.plans import jobs, refresh
from liftlake.streaming import alarms, cdc_stream


def test_versions_span_the_time_to_the_next_change(spark):
    """Records made up for the test: a replay, a removal, a revival and a tie in time."""
    rows = [
        ("e1", 1, "sets", "P", "S", "INSERT", {"reps": "5"}, "2025-01-01T00:00:00+00:00", "9"),
        ("e1", 1, "sets", "P", "S", "INSERT", {"reps": "5"}, "2025-01-01T00:00:00+00:00", "9"),
        ("e2", 1, "sets", "P", "S", "MODIFY", {"reps": "6"}, "2025-01-01T00:00:00+00:00", "10"),
        ("e3", 1, "sets", "P", "S", "REMOVE", {"reps": "6"}, "2025-01-02T00:00:00+00:00", "11"),
        ("e4", 1, "sets", "P", "S", "INSERT", {"reps": "7"}, "2025-01-03T00:00:00+00:00", "12"),
    ]
    schema = (
        "event_id string, athlete_id long, entity string, pk string, sk string, event_name string, "
        "fields map<string,string>, cdc_timestamp string, cdc_sequence_number string"
    )
    found = item_versions(spark.createDataFrame(rows, schema)).orderBy("version").collect()
    assert [(r["version"], r["fields"]["reps"], r["valid_from"][:10], (r["valid_to"] or "")[:10], r["is_current"]) for r in found] == [
        (1, "5", "2025-01-01", "2025-01-01", False), (2, "6", "2025-01-01", "2025-01-02", False), (3, "7", "2025-01-03", "", True),
    ]


def test_current_versions_are_the_current_state(spark, sf001):
    current = jobs.item_versions(spark, sf001).filter("is_current").select("athlete_id", "pk", "sk", "valid_from")
    state = jobs.current_state(spark, sf001).select("athlete_id", "pk", "sk", "cdc_timestamp")
    assert sorted(map(tuple, current.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr)


def test_rows_days_late_still_count(spark, scratch_dir):
    start = dt.datetime(2026, 1, 1, 12, 1)
    for name, minutes in (("a", (0, 600, 6000)), ("b", (1, 2))):
        rows = [("sets", start + dt.timedelta(minutes=m), "error") for m in minutes]
        spark.createDataFrame(rows, "function_name string, started_at timestamp, outcome string").write.parquet(f"{scratch_dir}/in/{name}")
    folder = os.path.join(scratch_dir, "log")
    for name in ("a", "b"):
        spark.read.parquet(f"{scratch_dir}/in/{name}").coalesce(1).write.mode("append").parquet(folder)
        hits = alarms.error_alarms(cdc_stream.file_stream(spark, folder, "*.parquet"))
        alarms.start_alarm_stream(hits, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    found = {r["window_start"]: r["errors"] for r in alarms.current_alarms(spark, f"{scratch_dir}/out").collect()}
    assert sorted(found.values()) == [1, 1, 3] and found[min(found)] == 3


def test_breaches_are_raised_while_the_log_goes_on(spark, scratch_dir):
    """A made-up log in four files: errors at noon, later ones, a late row for noon, and the end."""
    start, folder = dt.datetime(2026, 1, 1, 12, 1), os.path.join(scratch_dir, "log")
    seen = []
    for minutes in ((0, 1), (60,), (2,), (180,)):
        rows = [("sets", start + dt.timedelta(minutes=m), "error") for m in minutes]
        spark.createDataFrame(rows, "function_name string, started_at timestamp, outcome string").coalesce(1).write.mode("append").parquet(folder)
        hits = alarms.error_alarms(cdc_stream.file_stream(spark, folder, "*.parquet"))
        alarms.start_breach_stream(hits, f"{scratch_dir}/breaches", f"{scratch_dir}/checkpoint").awaitTermination()
        alarms.start_alarm_stream(hits, f"{scratch_dir}/counts", f"{scratch_dir}/counted").awaitTermination()
        schema = "function_name string, window_start timestamp, window_end timestamp, errors long"
        raised = spark.read.schema(schema).parquet(f"{scratch_dir}/breaches").orderBy("window_start").collect()
        seen.append([r["errors"] for r in raised])
    # Noon's window is raised when the log has moved on, before its late row; the last window is still open.
    assert seen == [[], [2], [2], [2, 1]]
    exact = alarms.current_alarms(spark, f"{scratch_dir}/counts").orderBy("window_start").collect()
    assert [r["errors"] for r in exact] == [3, 1, 1]


def test_weights_off_the_grid_keep_their_precision(spark):
    rows = spark.createDataFrame([(61.235, 5), (100.0, 5), (0.0, 5)], "w double, r int")
    assert [r[0] for r in rows.select(estimated_1rm(F.col("w"), F.col("r"))).collect()] == [71.44, 116.67, 0.0]


def test_published_partitions_keep_their_text_also_without_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "2025", "07")], "athlete_id long, year string, month string")
    for part in (rows, rows.limit(0)):
        back = refresh.write_model(spark, part, "fact_sessions", f"{scratch_dir}/lake")
        assert back.dtypes == rows.dtypes and back.collect() == part.collect()
        assert spark.table("gold.fact_sessions").collect() == part.collect()


def test_volume_sums_the_weekly_progression(spark, sf001):
    volume = jobs.session_volume_by_muscle_group(spark, sf001).agg(F.sum("total_sets"), F.round(F.sum("weekly_total_load"), 2)).first()
    weekly = jobs.agg_exercise_progression(spark, sf001).agg(F.sum("total_sets"), F.round(F.sum("weekly_total_load"), 2)).first()
    assert tuple(volume) == tuple(weekly)


def test_every_applied_correction_leaves_one_audit_row(spark, sf001):
    audit = jobs.correction_audit_rows(spark, sf001).select("request_id", "correction_id").collect()
    applied = jobs.apply_corrections(spark, sf001).filter("outcome = 'applied'").count()
    assert len(audit) == applied == len({r["request_id"] for r in audit}) == len({r["correction_id"] for r in audit})
