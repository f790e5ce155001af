"""The warehouse's data tests on small models with made-up faults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftlake.operators import quality
from liftlake.plans import refresh
from liftlake.plans.workspace import pin
from liftlake.streaming import alarms

FAULTY = {
    "stg_sets": [
        {"athlete_id": 1, "set_id": "a", "set_type": "working"}, {"athlete_id": 1, "set_id": "a", "set_type": "drop"},
        {"athlete_id": 2, "set_id": "a", "set_type": "drop"}, {"athlete_id": 2}, {"athlete_id": 2},
    ],
    "fact_sets": [
        {"athlete_id": 1, "set_id": "a", "session_id": "s", "weight_kg": 500.0, "total_load": 0.0},
        {"athlete_id": 1, "set_id": "b", "session_id": "gone", "weight_kg": 500.5, "total_load": 10.0},
        {"athlete_id": 2, "set_id": "c", "session_id": "s", "weight_kg": -2.5, "total_load": -25.0},
    ],
    "fact_sessions": [{"athlete_id": 1, "session_id": "s", "plan_id": "no-plan"}],
}


@pytest.fixture(scope="module")
def models(spark):
    """All models with the columns that the tests read; only those of FAULTY have rows."""
    columns = {table: set(names) | {quality.UNIQUE_RULES.get(table, names[0])} for table, names in quality.NOT_NULL_RULES.items()}
    for table, column, _ in quality.ACCEPTED_VALUES_RULES:
        columns[table].add(column)
    kind = lambda c: "DOUBLE" if c in ("weight_kg", "total_load") else "STRING"
    return {
        table: spark.createDataFrame(FAULTY.get(table, []), ", ".join(["athlete_id BIGINT", *(f"{c} {kind(c)}" for c in sorted(names))]))
        for table, names in columns.items()
    }


def _rows(found, *columns):
    return sorted(tuple(r) for r in found.select(*columns).collect())


def test_each_kind_of_violation(models):
    nulls = {(r.table_name, r.column_name): r.violations for r in quality.dq_not_null(models).collect()}
    assert len(nulls) == sum(map(len, quality.NOT_NULL_RULES.values()))
    assert nulls["stg_sets", "set_id"] == 2 and nulls["stg_sets", "reps"] == 5 and nulls["dim_plans", "name"] == 0
    assert _rows(quality.dq_unique(models), "table_name", "athlete_id", "key_value", "occurrences") == [("stg_sets", 1, "a", 2)]
    assert _rows(quality.dq_accepted_values(models), "table_name", "value", "rows") == [("stg_sets", "drop", 2)]
    assert _rows(quality.dq_relationships(models), "rule", "severity", "athlete_id", "orphan_value", "rows") == [
        ("fact_sessions.plan_id", "error", 1, "no-plan", 1), ("fact_sets.session_id", "warn", 1, "gone", 1),
        ("fact_sets.session_id", "warn", 2, "s", 1),
    ]
    assert _rows(quality.dq_non_negative_load(models["fact_sets"]), "set_id") == [("c",)]
    assert _rows(quality.dq_weight_range(models["fact_sets"]), "set_id") == [("b",), ("c",)]


def test_report_has_a_line_per_test(models):
    report = {r.rule: r for r in quality.dq_report(models).collect()}
    assert len(report) == 91 and all(r.passed == (r.violations == 0) for r in report.values())
    assert report["unique:stg_sets.set_id"].violations == 1 and report["accepted_values:stg_sets.set_type"].violations == 2
    assert (report["relationships:fact_sets.session_id"].violations, report["relationships:fact_sets.session_id"].severity) == (2, "warn")
    assert report["weight_range"].violations == 2 and report["non_negative_load"].violations == 1
    assert report["unique:dim_plans.plan_id"].passed


def test_throttled_calls_are_counted_over_all_functions(spark):
    rows = [("sets", "12:00:00", "throttled"), ("plans", "12:04:59", "throttled"), ("sets", "12:05:00", "throttled"), ("sets", "12:01:00", "error")]
    calls = spark.createDataFrame(rows, "function_name STRING, at STRING, outcome STRING").withColumn(
        "started_at", F.to_timestamp(F.concat(F.lit("2026-01-01 "), "at"))
    )
    found = alarms.add_up(alarms.throttle_alarms(calls)).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.window_end.minute, r.throttles) for r in found] == [(0, 5, 2), (5, 10, 1)]


def test_reports_count_rows_nulls_and_bounds_in_one_pass(spark, models):
    """Each table is scanned once for these counts, however many reports show them."""
    tables = {name: pin(rows, name) for name, rows in models.items()}
    scans = lambda report: report._jdf.queryExecution().optimizedPlan().toString().count("parquet")
    counts = pin(quality.model_counts(tables), "counts")
    assert scans(quality.model_counts(tables)) == len(tables)
    assert scans(quality.dq_not_null(tables, counts)) == scans(refresh.publish_report(tables, counts)) == 1
    found = {r.table_name: r["rows"] for r in refresh.publish_report(tables, counts).collect()}
    assert found == {name: len(FAULTY.get(name, [])) for name in tables}
    assert _rows(refresh.publish_report(tables, counts), "*") == _rows(refresh.publish_report(tables), "*")
    assert _rows(quality.dq_report(tables, counts), "*") == _rows(quality.dq_report(models), "*")


def test_references_without_an_athlete_or_repeated_parents(spark, models):
    """Null keys refer to nothing, and a parent that is there twice counts as one."""
    rows = [(1, "s"), (1, "s"), (1, "t"), (None, "s"), (1, None)]
    children = spark.createDataFrame(rows, "athlete_id BIGINT, session_id STRING").withColumn("exercise_id", F.lit(None).cast("string"))
    parents = spark.createDataFrame([(1, "s"), (1, "s"), (None, "s")], "athlete_id BIGINT, session_id STRING").withColumn("plan_id", F.lit(None).cast("string"))
    found = quality.dq_relationships({**models, "fact_sets": children, "fact_sessions": parents})
    assert {tuple(r) for r in found.select("athlete_id", "orphan_value", "rows").collect()} == {(1, "t", 1), (None, "s", 1)}
