"""Jobs give the same rows whether the change log is decoded lazily per branch or written once."""

from __future__ import annotations

import os

import pytest

from conftest import as_multiset
from liftlake.plans import jobs, lake, workspace

JOBS = [
    "pr_detection", "pr_restatement", "plate_loading", "planned_vs_logged", "session_detail",
    "agg_exercise_progression", "export_json",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pinned_and_lazy_plans_agree(spark, data_dir, monkeypatch, name, tables):
    root = os.path.join(data_dir, tables)
    job = getattr(jobs, name)
    monkeypatch.setattr(jobs, "_branching_lake", lambda spark, root: lake.Lake(spark, root))
    lazy = job(spark, root)
    monkeypatch.setattr(jobs, "_branching_lake", lambda spark, root: lake.Lake(spark, root, pinned=True))
    monkeypatch.setattr(jobs, "Lake", lambda spark, root: lake.Lake(spark, root, pinned=True))
    pinned = job(spark, root)
    if name != "export_json":
        assert "/liftlake/" not in lazy._jdf.queryExecution().executedPlan().toString()
        assert "/liftlake/" in pinned._jdf.queryExecution().executedPlan().toString()
    assert lazy.columns == pinned.columns
    assert as_multiset(pinned.collect()) == as_multiset(lazy.collect())


@pytest.mark.parametrize("partition_by", [None, "entity"])
def test_pin_keeps_schema_and_rows_including_empty_input(spark, partition_by):
    rows = [("sets", 1, None), ("sessions", 2, "x"), ("sets", 1, None)]
    df = spark.createDataFrame(rows, "entity STRING, n BIGINT, note STRING")
    back = workspace.pin(df, "pin-test", partition_by=partition_by)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    empty = workspace.pin(df.filter("n < 0"), "pin-test", partition_by=partition_by)
    assert empty.schema == df.schema
    assert empty.count() == 0


def test_pinned_tables_go_when_their_block_ends(spark):
    kept = workspace.pin(spark.range(3))
    with workspace.pins_removed_after(spark):
        pinned = workspace.pin(spark.range(5))
        folder = os.path.dirname(pinned.inputFiles()[0].removeprefix("file://"))
        assert pinned.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder) and kept.count() == 3
