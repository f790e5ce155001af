"""Landed tables by name, their catalog, and quarantined changes landed late."""

from __future__ import annotations

import datetime as dt
import json

from changes_fixture import change, frame, image
from pyspark.sql import functions as F

from liftlake.operators import cdc
from liftlake.plans import refresh
from liftlake.plans.lake import Lake
from liftlake.sources import bronze

EPOCH = 1_700_000_000.0
LATE = dt.datetime.fromtimestamp(EPOCH + 200_000, dt.timezone.utc).replace(tzinfo=None)


def _equipment(n, epoch=EPOCH, event="INSERT", item="a", arrived=None, **attrs):
    img = image(f"EQ#{item}", f"EQ#{item}", **attrs)
    new, old = (None, img) if event == "REMOVE" else (img, None)
    return change(str(n), 1, event, f"EQ#{item}", f"EQ#{item}", epoch, str(n), new, old, arrived)


def test_catalog_counts_filled_and_lost_values(spark, sf001, scratch_dir):
    # Values that don't read as their type are made up for the test.
    rows = [
        _equipment(1, quantity=4, weight_kg=20.5, is_archived=False, name=""),
        _equipment(1, quantity=4, weight_kg=20.5, is_archived=False, name=""),
        _equipment(2, item="b", quantity="four", weight_kg="heavy", is_archived="maybe", settings_schema={"seat": "N"}),
        _equipment(3, item="c", quantity="2.0", weight_kg=None, name=None),
    ]
    refresh.ingest_changes(frame(spark, rows), f"{scratch_dir}/changes", f"{scratch_dir}/dead")
    lake = Lake(spark, sf001)
    refresh.ingest_wearable(lake.table("recovery_pages"), lake.table("sleep_pages"), f"{scratch_dir}/wearable")
    found = bronze.catalog(spark, f"{scratch_dir}/changes", f"{scratch_dir}/wearable").collect()
    got = {(r.table_name, r.column_name): (r.records, r.filled, r.lost) for r in found}
    assert {k[1]: v for k, v in got.items() if k[0] == "equipment"} == {
        "PK": (4, 4, 0), "SK": (4, 4, 0), "quantity": (4, 2, 2), "weight_kg": (4, 2, 1), "is_archived": (4, 2, 1),
        "name": (4, 2, 0), "settings_schema": (4, 1, 0), "_cdc_event_name": (4, 4, 0), "_cdc_timestamp": (4, 4, 0),
        "_cdc_sequence_number": (4, 4, 0),
    }
    elements = lake.table("sleep_pages").select(F.explode("records").alias("r")).select("r.*")
    scored = elements.filter("score IS NOT NULL").count()
    assert got["sleep", "score"] == (elements.count(), scored, 0) and got["sleep", "_sync_timestamp"][1] == elements.count()
    assert ("sleep", "sync_id") not in got

    table = bronze.bronze_table(spark, f"{scratch_dir}/changes", f"{scratch_dir}/wearable", "equipment")
    typed = {r.pk: r for r in table.collect()}
    assert (typed["EQ#a"].quantity, typed["EQ#a"].weight_kg, typed["EQ#a"].is_archived) == (4, 20.5, False)
    assert typed["EQ#b"].settings_schema == {"seat": "N"} and typed["EQ#b"].quantity is None
    assert (typed["EQ#a"].year, typed["EQ#a"].month) == ("2023", "11")
    sleep = bronze.bronze_table(spark, f"{scratch_dir}/changes", f"{scratch_dir}/wearable", "sleep")
    assert sleep.filter("score.stage_summary.total_rem_sleep_time_milli IS NOT NULL").count() == scored


def test_late_changes_put_right_what_bronze_had_wrong(spark, scratch_dir):
    rows = [
        _equipment(1, item="new", arrived=LATE, name="New"),
        _equipment(2, item="edited", name="Before"),
        _equipment(3, EPOCH + 5, "MODIFY", "edited", LATE, name="After"),
        _equipment(4, item="gone", name="Gone"),
        _equipment(5, EPOCH + 5, "REMOVE", "gone", LATE, name="Gone"),
        _equipment(6, EPOCH + 9, item="same", name="Newest"),
        _equipment(7, EPOCH + 1, "MODIFY", "same", LATE, name="Old"),
        _equipment(7, EPOCH + 1, "MODIFY", "same", LATE, name="Old"),
        change("8", 1, "INSERT", "EQ#bad", "EQ#bad", EPOCH, "8", '{"PK":', arrived=LATE),
    ]
    changes = frame(spark, rows)
    folders = [f"{scratch_dir}/{name}" for name in ("bronze", "dead", "left")]
    refresh.ingest_changes(changes, *folders[:2])
    found = {(r.sk[3:], r.effect) for r in refresh.redrive(changes, *folders).collect()}
    assert found == {("new", "added"), ("edited", "changed"), ("gone", "removed")}
    assert [r.reason for r in spark.read.parquet(folders[2]).collect()] == ["malformed"]

    as_rows = lambda state: sorted((r.pk, json.dumps(r.fields, sort_keys=True), r.cdc_timestamp) for r in state.collect())
    landed = bronze.read_cdc_decoded(spark, folders[0])
    assert as_rows(cdc.current_state(landed)) == as_rows(cdc.current_state(cdc.cdc_decode(changes)))
    again = refresh.redrive(changes, folders[0], folders[2], f"{scratch_dir}/left-2")
    assert again.count() == 0 and bronze.read_lines(spark, folders[0]).count() == landed.count() == 8
