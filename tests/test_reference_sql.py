"""Each job against its DuckDB statement over the raw tables (sf0.01)."""

from __future__ import annotations

import pytest
from conftest import as_multiset, duckdb_rows

from liftlake.operators import reference_sql as ref
from liftlake.plans import jobs

RAW = ["change_records", "recovery_pages", "sleep_pages"]

CASES = {
    "cdc_route": ref.CDC_ROUTE_SQL,
    "cdc_dead_letter": ref.CDC_DEAD_LETTER_SQL,
    "stg_sets": ref.STG_SETS_SQL,
    "stg_sessions": ref.STG_SESSIONS_SQL,
    "stg_plans": ref.STG_PLANS_SQL,
    "stg_corrections": ref.STG_CORRECTIONS_SQL,
    "stg_recovery": ref.STG_RECOVERY_SQL,
    "stg_sleep": ref.STG_SLEEP_SQL,
    "dim_plans": ref.DIM_PLANS_SQL,
    "dim_equipment": ref.DIM_EQUIPMENT_SQL,
    "dim_exercises": ref.DIM_EXERCISES_SQL,
    "latest_corrections": ref.LATEST_CORRECTIONS_SQL,
    "fact_sets": ref.FACT_SETS_SQL,
    "fact_sessions": ref.FACT_SESSIONS_SQL,
    "fact_recovery": ref.FACT_RECOVERY_SQL,
    "agg_recovery_performance": ref.AGG_RECOVERY_PERFORMANCE_SQL,
    "pr_timeline": ref.PR_TIMELINE_SQL,
    "recent_prs": ref.RECENT_PRS_SQL,
    "pr_by_muscle_group": ref.PR_BY_MUSCLE_GROUP_SQL,
    "dq_weight_range": ref.DQ_WEIGHT_RANGE_SQL,
    "dq_non_negative_load": ref.DQ_NON_NEGATIVE_LOAD_SQL,
}


def _normalise_time(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, sf001, name):
    expected = _normalise_time(duckdb_rows(sf001, CASES[name], RAW))
    df = getattr(jobs, name)(spark, sf001)
    got = _normalise_time([tuple(r) for r in df.collect()])
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)
