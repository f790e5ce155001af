"""Landing, publishing and the daily refresh, checked against the same models built without files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from liftlake.operators import cdc
from liftlake.plans import refresh
from liftlake.plans.lake import MODELS, Lake
from liftlake.sources import bronze


class LandableLake(Lake):
    """Models over the change records that pass quarantine, decoded without landing them."""

    def decoded(self, *entities):
        rows = cdc.landable(self.changes)
        return rows.filter(F.col("entity").isin(list(entities))) if entities else rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landed_counts_add_up_and_sets_read_back(spark, sf001, scratch_dir):
    lake = Lake(spark, sf001)
    counts = refresh.ingest_changes(lake.changes, os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "dead"))
    landed = counts.agg(F.sum("records")).first()[0]
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "dead")).count()
    assert landed + quarantined == cdc.cdc_route(lake.changes).count()
    scanned = bronze.bronze_sets(spark, os.path.join(scratch_dir, "bronze"))
    landable_sets = cdc.landable(lake.changes).filter(F.col("entity") == "sets")
    assert scanned.count() == landable_sets.count()
    some_day = scanned.select("year", "month", "day").first()
    day = f"{some_day.year}-{some_day.month}-{some_day.day}"
    one_day = bronze.bronze_sets(spark, os.path.join(scratch_dir, "bronze"), day, day)
    assert one_day.count() == scanned.filter(F.concat_ws("-", "year", "month", "day") == day).count() > 0


def test_wearable_counts_match_delivered_records(spark, sf001, scratch_dir):
    lake = Lake(spark, sf001)
    counts = refresh.ingest_wearable(lake.table("recovery_pages"), lake.table("sleep_pages"), scratch_dir)
    delivered = lake.table("sleep_pages").select(F.size("records").alias("n")).filter("n > 0").agg(F.sum("n")).first()[0]
    assert counts.filter(F.col("kind") == "sleep").agg(F.sum("records")).first()[0] == delivered


def test_refresh_from_bronze_equals_models_from_landable_records(spark, sf001, scratch_dir):
    report = {(r.kind, r.name): r["count"] for r in refresh.refresh(Lake(spark, sf001), scratch_dir).collect()}
    direct = LandableLake(spark, sf001)
    for name in MODELS:
        assert report[("model", name)] == direct.model(name).count(), name
    assert sum(1 for k in report if k[0] == "test") == 91
    assert {"year", "month"} <= set(spark.table("gold.fact_sets").columns)
    got = spark.table("silver.stg_sets")
    assert _rows(got.select(*sorted(got.columns))) == _rows(direct.stg_sets.select(*sorted(got.columns)))


def test_a_failed_write_leaves_the_old_table_readable(spark, scratch_dir):
    old = spark.createDataFrame([(1, "2025", "07"), (2, "2025", "08")], "athlete_id long, year string, month string")
    refresh.write_model(spark, old, "fact_sessions", scratch_dir)
    reader = spark.table("gold.fact_sessions")
    with pytest.raises(Exception, match="made to fail"):
        refresh.write_model(spark, old.withColumn("athlete_id", F.raise_error(F.lit("made to fail")).cast("long")), "fact_sessions", scratch_dir)
    assert _rows(spark.table("gold.fact_sessions")) == _rows(old)
    refresh.write_model(spark, old.limit(1), "fact_sessions", scratch_dir)
    assert spark.table("gold.fact_sessions").count() == 1
    assert _rows(reader) == _rows(old)
