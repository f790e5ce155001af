"""The warehouse models against independent statements of them."""

from __future__ import annotations

from conftest import as_multiset, duckdb_rows

from liftlake.operators import gold
from liftlake.plans import jobs

def test_weekly_progression_matches_sql(spark, sf001):
    sql = gold.AGG_EXERCISE_PROGRESSION_SQL
    expected = duckdb_rows(sf001, sql, ["change_records"])
    got = [tuple(r) for r in jobs.agg_exercise_progression(spark, sf001).collect()]
    assert len(got) > 100
    assert as_multiset(got) == as_multiset(expected)


def test_every_model_has_its_columns(spark, sf001):
    from liftlake.plans.lake import MODELS, Lake

    lake = Lake(spark, sf001)
    for name in MODELS:
        cols = lake.model(name).columns
        assert cols[0] == "athlete_id", name
        assert len(set(cols)) == len(cols), name
