"""Laws of the silver and training jobs: repeats do not matter and athletes do not affect each other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from liftlake.operators import cdc, silver, state, training
from liftlake.plans.lake import Lake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_silver_ignores_repeated_records(spark, sf001):
    changes = spark.read.parquet(os.path.join(sf001, "change_records.parquet"))
    doubled = changes.unionByName(changes.sample(fraction=0.5, seed=3))
    for model in (silver.stg_sets, silver.stg_sessions, silver.stg_exercises):
        assert _rows(model(cdc.cdc_decode(doubled))) == _rows(model(cdc.cdc_decode(changes)))
    assert _rows(cdc.current_state(cdc.cdc_decode(doubled))) == _rows(cdc.current_state(cdc.cdc_decode(changes)))


def test_athletes_do_not_affect_each_other(spark, sf001):
    lake = Lake(spark, sf001)
    one = lake.changes.select("athlete_id").distinct().orderBy("athlete_id").first()[0]
    everyone = training.pr_detection(lake.sets_now, lake.sessions_now).filter(F.col("athlete_id") == one)
    alone_changes = lake.changes.filter(F.col("athlete_id") == one)
    alone_state = cdc.current_state(cdc.cdc_decode(alone_changes))
    alone = training.pr_detection(state.state_sets(alone_state), state.state_sessions(alone_state))
    assert _rows(alone) == _rows(everyone)
    assert len(_rows(alone)) > 0
