"""Change-log routing, decoding, quarantine, silver dedup and current state."""

from __future__ import annotations

import datetime as dt
import json

from changes_fixture import change, frame, image
from pyspark.sql import functions as F

from liftlake.operators import cdc, silver

EPOCH = 1_700_000_000.0


def test_routing_rules_and_unmatched_keys(spark):
    rows = [
        change("1", 1, "INSERT", "EQ#a", "EQ#a", EPOCH, "1", image("EQ#a", "EQ#a")),
        change("2", 1, "INSERT", "PLAN#p", "META", EPOCH, "2", image("PLAN#p", "META")),
        change("3", 1, "INSERT", "PLAN#p", "DAY#01", EPOCH, "3", image("PLAN#p", "DAY#01")),
        change("4", 1, "INSERT", "PLAN#p", "OTHER", EPOCH, "4", image("PLAN#p", "OTHER")),
        change("5", 1, "INSERT", "SESSION#s", "PROFILE", EPOCH, "5", image("SESSION#s", "PROFILE")),
        change("6", 1, "INSERT", "USER#u", "PROFILE", EPOCH, "6", image("USER#u", "PROFILE")),
        change("7", 1, "INSERT", "SESSION#s", "SET#001#x", EPOCH, "7", image("SESSION#s", "SET#001#x")),
        change("7", 1, "INSERT", "SESSION#s", "SET#001#x", EPOCH, "7", image("SESSION#s", "SET#001#x")),
        change("8", 1, "INSERT", "CORR#x", "CORR#c", EPOCH, "8", image("CORR#x", "CORR#c")),
    ]
    got = {(r.event_id, r.entity) for r in cdc.cdc_route(frame(spark, rows)).collect()}
    assert got == {("1", "equipment"), ("2", "plans"), ("3", "plan_days"), ("7", "sets"), ("8", "corrections")}
    assert cdc.cdc_route(frame(spark, rows)).count() == 6


def test_decode_untags_every_depth_and_formats_time(spark):
    img = image("PLAN#p", "DAY#01", day_number=1, exercises=[{"exercise_id": "e1", "order": 1, "target_reps": "8-10"}],
                flag=True, nothing=None, note='a "quoted" ]} text')
    rows = [change("1", 1, "INSERT", "PLAN#p", "DAY#01", 1700000000.25, "10", img)]
    out = cdc.cdc_decode(frame(spark, rows)).first()
    assert out.cdc_timestamp == "2023-11-14T22:13:20.250000+00:00"
    f = out.fields
    assert f["day_number"] == "1" and f["flag"] == "true" and f["nothing"] is None
    assert f["note"] == 'a "quoted" ]} text'
    assert json.loads(f["exercises"]) == [{"exercise_id": "e1", "order": 1, "target_reps": "8-10"}]


def test_malformed_and_over_age_records_are_quarantined(spark):
    # The cut-short and badly tagged images below are made up for the test.
    late = dt.datetime.fromtimestamp(EPOCH + 90_000, dt.timezone.utc).replace(tzinfo=None)
    rows = [
        change("1", 1, "INSERT", "EQ#a", "EQ#a", EPOCH, "1", '{"PK":{"S":"EQ#a"'),
        change("2", 1, "INSERT", "EQ#a", "EQ#a", EPOCH, "2", '{"PK":{"S":"EQ#a","N":"1"}}'),
        change("3", 1, "REMOVE", "EQ#a", "EQ#a", EPOCH, "3", image("EQ#a", "EQ#a"), None),
        change("4", 1, "INSERT", "EQ#a", "EQ#a", EPOCH, "4", image("EQ#a", "EQ#a"), arrived=late),
        change("5", 1, "INSERT", "EQ#a", "EQ#a", None, "5", image("EQ#a", "EQ#a"), arrived=late),
        change("6", 1, "INSERT", "USER#a", "X", EPOCH, "6", "garbage"),
    ]
    got = {(r.event_id, r.reason) for r in cdc.cdc_dead_letter(frame(spark, rows)).collect()}
    assert got == {("1", "malformed"), ("2", "malformed"), ("3", "malformed"), ("4", "too_old")}
    assert cdc.cdc_decode(frame(spark, rows)).count() == 2


def test_silver_orders_sequence_as_text_and_current_state_as_number(spark):
    rows = [
        change("1", 1, "INSERT", "SESSION#s", "SET#001#x", EPOCH, "9", image("SESSION#s", "SET#001#x", reps=9)),
        change("2", 1, "MODIFY", "SESSION#s", "SET#001#x", EPOCH, "10", image("SESSION#s", "SET#001#x", reps=10)),
    ]
    decoded = cdc.cdc_decode(frame(spark, rows))
    assert silver.stg_sets(decoded).first().reps == 9
    assert cdc.current_state(decoded).first().fields["reps"] == "10"


def test_removed_rows_live_on_in_silver_but_not_in_current_state(spark):
    rows = [
        change("1", 1, "INSERT", "SESSION#s", "SET#001#x", EPOCH, "1", image("SESSION#s", "SET#001#x", reps=5)),
        change("2", 1, "REMOVE", "SESSION#s", "SET#001#x", EPOCH + 5, "2", None, image("SESSION#s", "SET#001#x", reps=5)),
    ]
    decoded = cdc.cdc_decode(frame(spark, rows))
    assert silver.stg_sets(decoded).count() == 1
    assert cdc.current_state(decoded).count() == 0


def test_quoted_numbers_and_bad_casts(spark):
    rows = [change("1", 1, "INSERT", "EQ#a", "EQ#a", EPOCH, "1",
                   json.dumps({"PK": {"S": "EQ#a"}, "SK": {"S": "EQ#a"}, "weight_kg": {"S": "20"},
                               "quantity": {"S": "many"}, "is_archived": {"BOOL": False}}))]
    row = silver.stg_equipment(cdc.cdc_decode(frame(spark, rows))).first()
    assert (row.equipment_id, row.weight_kg, row.quantity, row.is_archived) == ("a", 20.0, None, False)


def test_merge_equals_full_rebuild_for_every_cutoff(spark):
    rows = [
        change("1", 1, "INSERT", "EQ#a", "EQ#a", EPOCH, "1", image("EQ#a", "EQ#a", name="one")),
        change("2", 1, "MODIFY", "EQ#a", "EQ#a", EPOCH + 10, "2", image("EQ#a", "EQ#a", name="two")),
        change("3", 1, "REMOVE", "EQ#b", "EQ#b", EPOCH + 20, "3", None, image("EQ#b", "EQ#b")),
        # A late, older insert of the removed key must not revive it.
        change("4", 1, "INSERT", "EQ#b", "EQ#b", EPOCH + 5, "4", image("EQ#b", "EQ#b"),
               arrived=dt.datetime(2024, 1, 1)),
        change("4", 1, "INSERT", "EQ#b", "EQ#b", EPOCH + 5, "4", image("EQ#b", "EQ#b"),
               arrived=dt.datetime(2024, 1, 1)),
    ]
    decoded = cdc.cdc_decode(frame(spark, rows))
    full = sorted((r.pk, r.fields.get("name")) for r in cdc.current_state(decoded).collect())
    for cutoff in sorted({r.arrived_at for r in decoded.collect()}):
        before = cdc.snapshot(decoded.filter(F.col("arrived_at") < F.lit(cutoff)))
        merged = cdc.live(cdc.merge_snapshot(before, decoded.filter(F.col("arrived_at") >= F.lit(cutoff))))
        assert sorted((r.pk, r.fields.get("name")) for r in merged.collect()) == full
    assert full == [("EQ#a", "two")]
