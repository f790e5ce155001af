"""The lake's models stated as DuckDB SQL over the raw tables.

These queries are a second, independent statement of what the Spark jobs
compute, written directly over ``change_records``, ``recovery_pages`` and
``sleep_pages`` (registered as views).  The test suite compares each job with
its statement.  They assume the session time zone is UTC.
"""

from __future__ import annotations


def _text(attr: str) -> str:
    """An attribute's untagged text (string, number or boolean tag)."""
    return (
        f"coalesce(json_extract_string(img, '$.{attr}.S'), json_extract_string(img, '$.{attr}.N'), "
        f"json_extract_string(img, '$.{attr}.BOOL'))"
    )


def _int(attr: str) -> str:
    v = _text(attr)
    return f"(CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN TRY_CAST(trim({v}) AS INTEGER) END)"


def _double(attr: str) -> str:
    return f"TRY_CAST({_text(attr)} AS DOUBLE)"


def _bool(attr: str) -> str:
    return f"TRY_CAST({_text(attr)} AS BOOLEAN)"


# Routed, non-removal changes with a parsable image, their change-time text and sequence number.
CHANGES_CTE = """
routed AS (
    SELECT
        athlete_id, event_id, arrived_at, event_name,
        dynamodb.Keys.PK.S AS pk,
        dynamodb.Keys.SK.S AS sk,
        CASE WHEN event_name = 'REMOVE' THEN dynamodb.OldImage ELSE dynamodb.NewImage END AS img,
        CASE WHEN dynamodb.ApproximateCreationDateTime IS NULL THEN NULL
             ELSE strftime(to_timestamp(dynamodb.ApproximateCreationDateTime), '%Y-%m-%dT%H:%M:%S') || '+00:00'
        END AS ts,
        dynamodb.SequenceNumber AS seq,
        dynamodb.ApproximateCreationDateTime AS act,
        CASE
            WHEN starts_with(dynamodb.Keys.PK.S, 'EQ#') AND starts_with(dynamodb.Keys.SK.S, 'EQ#') THEN 'equipment'
            WHEN starts_with(dynamodb.Keys.PK.S, 'EX#') AND starts_with(dynamodb.Keys.SK.S, 'EX#') THEN 'exercises'
            WHEN starts_with(dynamodb.Keys.PK.S, 'PLAN#') AND dynamodb.Keys.SK.S = 'META' THEN 'plans'
            WHEN starts_with(dynamodb.Keys.PK.S, 'PLAN#') AND starts_with(dynamodb.Keys.SK.S, 'DAY#') THEN 'plan_days'
            WHEN starts_with(dynamodb.Keys.PK.S, 'SESSION#') AND dynamodb.Keys.SK.S = 'META' THEN 'sessions'
            WHEN starts_with(dynamodb.Keys.PK.S, 'SESSION#') AND starts_with(dynamodb.Keys.SK.S, 'SET#') THEN 'sets'
            WHEN starts_with(dynamodb.Keys.PK.S, 'SESSION#') AND starts_with(dynamodb.Keys.SK.S, 'EXNOTE#')
                THEN 'session_exercise_notes'
            WHEN starts_with(dynamodb.Keys.PK.S, 'CORR#') AND starts_with(dynamodb.Keys.SK.S, 'CORR#') THEN 'corrections'
        END AS entity
    FROM change_records
),
live AS (
    SELECT * FROM routed
    WHERE entity IS NOT NULL AND event_name <> 'REMOVE' AND json_valid(img) AND json_type(img) = 'OBJECT'
)"""


def _latest(name: str, entity: str, key_expr: str, columns: list[str]) -> str:
    cols = ",\n            ".join(columns)
    return f"""
{name} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT
            athlete_id,
            {cols},
            row_number() OVER (
                PARTITION BY athlete_id, {key_expr} ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST
            ) AS rn
        FROM live
        WHERE entity = '{entity}'
    ) WHERE rn = 1
)"""


def _key(pattern: str, column: str) -> str:
    return f"nullif(regexp_extract({column}, '{pattern}', 1), '')"


STG_CTES = ",".join([
    _latest("stg_equipment", "equipment", _key("^EQ#(.+)$", "pk"), [
        f"{_key('^EQ#(.+)$', 'pk')} AS equipment_id", f"{_text('name')} AS name",
        f"{_text('equipment_type')} AS equipment_type", f"{_double('weight_kg')} AS weight_kg",
        f"{_int('quantity')} AS quantity", f"{_bool('is_archived')} AS is_archived",
        f"{_text('created_at')} AS created_at", f"{_text('updated_at')} AS updated_at",
    ]),
    _latest("stg_exercises", "exercises", _key("^EX#(.+)$", "pk"), [
        f"{_key('^EX#(.+)$', 'pk')} AS exercise_id", f"{_text('name')} AS name",
        f"{_text('muscle_group')} AS muscle_group", f"{_text('default_bar_id')} AS default_bar_id",
        f"{_bool('has_plate_calculator')} AS has_plate_calculator", f"{_bool('is_unilateral')} AS is_unilateral",
        f"{_text('weak_side')} AS weak_side", f"{_int('rest_timer_seconds')} AS rest_timer_seconds",
        f"{_text('notes')} AS notes", f"{_bool('is_archived')} AS is_archived",
        f"{_text('created_at')} AS created_at", f"{_text('updated_at')} AS updated_at",
    ]),
    _latest("stg_plans", "plans", _key("^PLAN#(.+)$", "pk"), [
        f"{_key('^PLAN#(.+)$', 'pk')} AS plan_id", f"{_text('name')} AS name", f"{_text('split_type')} AS split_type",
        f"{_bool('is_active')} AS is_active", f"{_text('created_at')} AS created_at",
        f"{_text('updated_at')} AS updated_at",
    ]),
    _latest("stg_sessions", "sessions", _key("^SESSION#(.+)$", "pk"), [
        f"{_key('^SESSION#(.+)$', 'pk')} AS session_id", f"{_text('plan_id')} AS plan_id",
        f"{_int('plan_day_number')} AS plan_day_number", f"{_text('date')} AS date", f"{_text('status')} AS status",
        f"{_text('started_at')} AS started_at", f"{_text('completed_at')} AS completed_at",
        f"{_text('notes')} AS notes", f"{_text('created_at')} AS created_at",
    ]),
    _latest("stg_sets", "sets", _key("^SET#[0-9]+#(.+)$", "sk"), [
        f"{_key('^SET#[0-9]+#(.+)$', 'sk')} AS set_id", f"{_key('^SESSION#(.+)$', 'pk')} AS session_id",
        f"{_text('exercise_id')} AS exercise_id", f"{_text('original_exercise_id')} AS original_exercise_id",
        f"{_text('set_type')} AS set_type", f"{_int('set_order')} AS set_order", f"{_double('weight_kg')} AS weight_kg",
        f"{_int('reps')} AS reps", f"{_int('rir')} AS rir", f"{_bool('is_weight_pr')} AS is_weight_pr",
        f"{_bool('is_e1rm_pr')} AS is_e1rm_pr", f"{_double('estimated_1rm')} AS estimated_1rm",
        f"{_text('timestamp')} AS timestamp",
    ]),
    _latest("stg_corrections", "corrections", _key("^CORR#(.+)$", "sk"), [
        f"{_key('^CORR#(.+)$', 'sk')} AS correction_id", f"{_key('^CORR#(.+)$', 'pk')} AS set_id",
        f"{_text('session_id')} AS session_id", f"{_text('field')} AS field", f"{_text('old_value')} AS old_value",
        f"{_text('new_value')} AS new_value", f"{_text('reason')} AS reason", f"{_text('created_at')} AS created_at",
    ]),
])

# Wearable models: scored records from each key's latest sync.
WEARABLE_CTES = """
recovery_elements AS (
    SELECT p.athlete_id, p.synced_at, unnest(p.records) AS r FROM recovery_pages p
),
stg_recovery AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT
            athlete_id,
            CAST(r.cycle_id AS VARCHAR) AS recovery_id,
            substr(r.created_at, 1, 10) AS date,
            r.score.recovery_score AS recovery_score,
            r.score.hrv_rmssd_milli AS hrv_rmssd,
            r.score.resting_heart_rate AS resting_heart_rate,
            r.score.spo2_percentage AS spo2,
            r.score.skin_temp_celsius AS skin_temp_celsius,
            r.created_at AS created_at,
            row_number() OVER (
                PARTITION BY athlete_id, r.cycle_id ORDER BY synced_at DESC, r.updated_at DESC NULLS LAST
            ) AS rn
        FROM recovery_elements
        WHERE r.score_state = 'SCORED'
    ) WHERE rn = 1
),
sleep_elements AS (
    SELECT p.athlete_id, p.synced_at, unnest(p.records) AS r FROM sleep_pages p
),
stg_sleep AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT
            athlete_id,
            r.id AS sleep_id,
            substr(r."start", 1, 10) AS date,
            CAST(trunc(r.score.stage_summary.total_in_bed_time_milli / 60000)
                 - trunc(r.score.stage_summary.total_awake_time_milli / 60000) AS INTEGER) AS total_sleep_minutes,
            CAST(trunc(r.score.stage_summary.total_rem_sleep_time_milli / 60000) AS INTEGER) AS rem_sleep_minutes,
            CAST(trunc(r.score.stage_summary.total_slow_wave_sleep_time_milli / 60000) AS INTEGER) AS deep_sleep_minutes,
            CAST(trunc(r.score.stage_summary.total_light_sleep_time_milli / 60000) AS INTEGER) AS light_sleep_minutes,
            CAST(trunc(r.score.stage_summary.total_awake_time_milli / 60000) AS INTEGER) AS awake_minutes,
            r.score.sleep_efficiency_percentage / 100.0 AS sleep_efficiency,
            r.score.respiratory_rate AS respiratory_rate,
            r.created_at AS created_at,
            row_number() OVER (
                PARTITION BY athlete_id, r.id ORDER BY synced_at DESC, r.updated_at DESC NULLS LAST
            ) AS rn
        FROM sleep_elements
        WHERE r.score_state = 'SCORED' AND r.nap = false
    ) WHERE rn = 1
)"""

GOLD_CTES = """
newest_corrections AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT athlete_id, set_id, field, new_value,
            row_number() OVER (
                PARTITION BY athlete_id, set_id, field ORDER BY created_at DESC NULLS LAST, correction_id DESC
            ) AS rn
        FROM stg_corrections WHERE field IN ('weight_kg', 'reps', 'rir')
    ) WHERE rn = 1
),
latest_corrections AS (
    SELECT athlete_id, set_id,
        max(CASE WHEN field = 'weight_kg' THEN TRY_CAST(trim(new_value) AS DOUBLE) END) AS corrected_weight_kg,
        max(CASE WHEN field = 'reps' AND regexp_full_match(trim(new_value), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(new_value) AS INTEGER) END) AS corrected_reps,
        max(CASE WHEN field = 'rir' AND regexp_full_match(trim(new_value), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(new_value) AS INTEGER) END) AS corrected_rir
    FROM newest_corrections GROUP BY athlete_id, set_id
),
fact_sets AS (
    SELECT s.athlete_id, s.set_id, s.session_id, s.exercise_id, s.original_exercise_id, s.set_type, s.set_order,
        coalesce(c.corrected_weight_kg, s.weight_kg) AS weight_kg,
        coalesce(c.corrected_reps, s.reps) AS reps,
        coalesce(c.corrected_rir, s.rir) AS rir,
        s.is_weight_pr, s.is_e1rm_pr, s.estimated_1rm, s.timestamp,
        coalesce(c.corrected_weight_kg, s.weight_kg) * coalesce(c.corrected_reps, s.reps) AS total_load,
        substr(s.timestamp, 1, 4) AS year, substr(s.timestamp, 6, 2) AS month
    FROM stg_sets s LEFT JOIN latest_corrections c ON s.athlete_id = c.athlete_id AND s.set_id = c.set_id
),
session_totals AS (
    SELECT athlete_id, session_id,
        count(*) AS total_sets, count(DISTINCT exercise_id) AS exercise_count, sum(total_load) AS session_total_load,
        count(*) FILTER (WHERE is_weight_pr) AS weight_prs, count(*) FILTER (WHERE is_e1rm_pr) AS e1rm_prs
    FROM fact_sets GROUP BY athlete_id, session_id
),
fact_sessions AS (
    SELECT s.athlete_id, s.session_id, s.plan_id, s.plan_day_number, s.date, s.status, s.started_at, s.completed_at,
        s.notes,
        CAST(coalesce(t.total_sets, 0) AS BIGINT) AS total_sets,
        CAST(coalesce(t.exercise_count, 0) AS BIGINT) AS exercise_count,
        coalesce(t.session_total_load, 0.0) AS session_total_load,
        CAST(coalesce(t.weight_prs, 0) AS BIGINT) AS weight_prs,
        CAST(coalesce(t.e1rm_prs, 0) AS BIGINT) AS e1rm_prs,
        CAST(trunc(epoch(TRY_CAST(s.completed_at AS TIMESTAMPTZ) - TRY_CAST(s.started_at AS TIMESTAMPTZ)) / 60)
             AS BIGINT) AS duration_minutes,
        substr(s.date, 1, 4) AS year, substr(s.date, 6, 2) AS month
    FROM stg_sessions s LEFT JOIN session_totals t ON s.athlete_id = t.athlete_id AND s.session_id = t.session_id
    WHERE s.status = 'completed'
),
fact_recovery AS (
    SELECT r.athlete_id, r.recovery_id, r.date, r.recovery_score, r.hrv_rmssd, r.resting_heart_rate, r.spo2,
        r.skin_temp_celsius, s.total_sleep_minutes, s.sleep_efficiency,
        substr(r.date, 1, 4) AS year, substr(r.date, 6, 2) AS month
    FROM stg_recovery r LEFT JOIN stg_sleep s ON r.athlete_id = s.athlete_id AND r.date = s.date
),
dim_exercises AS (
    SELECT athlete_id, exercise_id, name, muscle_group, has_plate_calculator, is_unilateral, weak_side,
        rest_timer_seconds, default_bar_id, is_archived, created_at, updated_at
    FROM stg_exercises WHERE is_archived = false
)"""


def _with(select: str, wearable: bool = False, gold: bool = True) -> str:
    parts = [CHANGES_CTE, STG_CTES]
    if wearable or gold:
        parts.append(WEARABLE_CTES)
    if gold:
        parts.append(GOLD_CTES)
    return "WITH " + ",".join(parts) + "\n" + select


CDC_ROUTE_SQL = "WITH " + CHANGES_CTE + "\nSELECT event_id, athlete_id, arrived_at, entity FROM routed WHERE entity IS NOT NULL"

STG_SETS_SQL = _with("SELECT * FROM stg_sets", gold=False)
STG_SESSIONS_SQL = _with("SELECT * FROM stg_sessions", gold=False)
STG_PLANS_SQL = _with("SELECT * FROM stg_plans", gold=False)
STG_CORRECTIONS_SQL = _with("SELECT * FROM stg_corrections", gold=False)
STG_RECOVERY_SQL = "WITH " + WEARABLE_CTES + "\nSELECT * FROM stg_recovery"
STG_SLEEP_SQL = "WITH " + WEARABLE_CTES + "\nSELECT * FROM stg_sleep"
DIM_PLANS_SQL = _with("SELECT * FROM stg_plans", gold=False)
DIM_EQUIPMENT_SQL = _with(
    "SELECT athlete_id, equipment_id, name, equipment_type, weight_kg, quantity, is_archived, created_at, updated_at "
    "FROM stg_equipment WHERE is_archived = false", gold=False,
)
DIM_EXERCISES_SQL = _with("SELECT * FROM dim_exercises")
LATEST_CORRECTIONS_SQL = _with("SELECT * FROM latest_corrections")
FACT_SETS_SQL = _with("SELECT * FROM fact_sets")
FACT_SESSIONS_SQL = _with("SELECT * FROM fact_sessions")
FACT_RECOVERY_SQL = "WITH " + WEARABLE_CTES + """,
fact_recovery AS (
    SELECT r.athlete_id, r.recovery_id, r.date, r.recovery_score, r.hrv_rmssd, r.resting_heart_rate, r.spo2,
        r.skin_temp_celsius, s.total_sleep_minutes, s.sleep_efficiency,
        substr(r.date, 1, 4) AS year, substr(r.date, 6, 2) AS month
    FROM stg_recovery r LEFT JOIN stg_sleep s ON r.athlete_id = s.athlete_id AND r.date = s.date
)
SELECT * FROM fact_recovery"""
AGG_RECOVERY_PERFORMANCE_SQL = _with("""
SELECT s.athlete_id, s.date, r.recovery_score, r.hrv_rmssd, r.resting_heart_rate, s.session_total_load, s.total_sets,
    s.weight_prs, s.duration_minutes, s.year, s.month
FROM fact_sessions s JOIN fact_recovery r ON s.athlete_id = r.athlete_id AND s.date = r.date""")
PR_TIMELINE_SQL = _with("""
SELECT f.athlete_id, f.set_id, f.timestamp, f.exercise_id, d.name AS exercise_name, f.weight_kg, f.estimated_1rm,
    f.reps, f.is_weight_pr, f.is_e1rm_pr
FROM fact_sets f JOIN dim_exercises d ON f.athlete_id = d.athlete_id AND f.exercise_id = d.exercise_id
WHERE f.is_weight_pr OR f.is_e1rm_pr""")
RECENT_PRS_SQL = _with("""
SELECT * EXCLUDE (ts) FROM (
    SELECT f.athlete_id,
        CAST(row_number() OVER (PARTITION BY f.athlete_id ORDER BY f.timestamp DESC, f.set_id DESC) AS INTEGER) AS rank,
        f.set_id, substr(f.timestamp, 1, 10) AS date, f.exercise_id, d.name AS exercise_name, f.weight_kg,
        f.estimated_1rm, f.reps, f.is_weight_pr, f.is_e1rm_pr, f.timestamp AS ts
    FROM fact_sets f JOIN dim_exercises d ON f.athlete_id = d.athlete_id AND f.exercise_id = d.exercise_id
    WHERE f.is_weight_pr OR f.is_e1rm_pr
) WHERE rank <= 20""")
PR_BY_MUSCLE_GROUP_SQL = _with("""
SELECT f.athlete_id, d.muscle_group, count(*) AS pr_sets
FROM fact_sets f JOIN dim_exercises d ON f.athlete_id = d.athlete_id AND f.exercise_id = d.exercise_id
WHERE f.is_weight_pr OR f.is_e1rm_pr
GROUP BY ALL""")
DQ_WEIGHT_RANGE_SQL = _with(
    "SELECT athlete_id, set_id, weight_kg FROM fact_sets WHERE weight_kg < 0 OR weight_kg > 500"
)
DQ_NON_NEGATIVE_LOAD_SQL = _with("SELECT athlete_id, set_id, total_load FROM fact_sets WHERE total_load < 0")
CDC_DEAD_LETTER_SQL = "WITH " + CHANGES_CTE + """
SELECT * FROM (
    SELECT event_id, athlete_id, arrived_at,
        CASE WHEN img IS NULL OR NOT json_valid(img) OR json_type(img) <> 'OBJECT' THEN 'malformed'
             WHEN act IS NOT NULL AND epoch(arrived_at) - act > 86400 THEN 'too_old' END AS reason,
        CASE WHEN act IS NULL THEN NULL ELSE epoch(arrived_at) - act END AS age_seconds
    FROM routed WHERE entity IS NOT NULL
) WHERE reason IS NOT NULL
"""
