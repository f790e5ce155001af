"""Tables refreshed from a batch against tables built from everything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset
from liftlake.plans import incremental
from liftlake.plans.lake import Lake


def _parts(lake: Lake, condition):
    tables = [(lake.changes, "arrived_at"), (lake.table("recovery_pages"), "synced_at"), (lake.table("sleep_pages"), "synced_at")]
    return [rows.filter(condition(F.to_date(at))) for rows, at in tables]


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return Lake(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def whole(spark, lake):
    return incremental.build(spark, *_parts(lake, lambda day: F.lit(True)))


@pytest.mark.parametrize("since", ["2026-06-22", "2025-09-01"])
def test_refreshed_tables_equal_a_full_build(spark, lake, whole, since):
    before = incremental.build(spark, *_parts(lake, lambda day: day < since))
    batch = _parts(lake, lambda day: day >= since)
    after = incremental.refresh(before, *batch)
    for name in incremental.GROUPS:
        assert as_multiset(after.table(name).collect()) == as_multiset(whole.table(name).collect()), name
        assert {m: rows for m, (_, rows) in after.gold[name].items()} == {m: rows for m, (_, rows) in whole.gold[name].items()}
    for name in incremental.silver.VERSIONED:
        assert as_multiset(after.versions(name).collect()) == as_multiset(whole.versions(name).collect()), name
    report = incremental.compare(before, after).collect()
    assert any(r.changed for r in report) and (since == "2025-09-01" or not all(r.changed for r in report))
    again = incremental.refresh(after, *batch)
    assert (again.gold, again.silver) == (after.gold, after.silver)


def test_models_are_the_published_ones(lake, whole):
    for name in incremental.GROUPS:
        assert as_multiset(whole.table(name).collect()) == as_multiset(lake.model(name).collect()), name


def test_some_items_are_looked_up_in_their_latest_version(spark, scratch_dir):
    columns = "athlete_id long, set_id string, weight_kg double, cdc_timestamp string, cdc_sequence_number string"
    batches = [[(1, "a", 50.0, "t1", "1"), (1, "b", 60.0, "t1", "2"), (2, None, 70.0, "t1", "3")], [(1, "a", 55.0, "t2", "4"), (1, "b", 65.0, "t2", "5")]]
    house = incremental.Warehouse(spark)
    for i, rows in enumerate(batches):
        table = spark.createDataFrame(rows, columns)
        table.write.parquet(f"{scratch_dir}/{i}")
        house.silver.setdefault("stg_sets", []).append(f"{scratch_dir}/{i}")
        house.schemas["stg_sets"] = table.schema
    some = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "athlete_id long, set_id string")
    assert as_multiset(house.versions("stg_sets", some).collect()) == as_multiset([batches[1][0], batches[0][2]])
