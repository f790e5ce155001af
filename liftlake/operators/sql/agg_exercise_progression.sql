-- Weekly progression of effective sets, stated directly over the raw change log
-- (DuckDB dialect, session time zone UTC).  An independent statement of the
-- silver dedup, the correction overlay and the weekly aggregation.
WITH routed AS (
    SELECT
        athlete_id,
        event_name,
        dynamodb.Keys.PK.S AS pk,
        dynamodb.Keys.SK.S AS sk,
        CASE WHEN event_name = 'REMOVE' THEN dynamodb.OldImage ELSE dynamodb.NewImage END AS img,
        CASE WHEN dynamodb.ApproximateCreationDateTime IS NULL THEN NULL
             ELSE strftime(to_timestamp(dynamodb.ApproximateCreationDateTime), '%Y-%m-%dT%H:%M:%S') || '+00:00'
        END AS ts,
        dynamodb.SequenceNumber AS seq
    FROM change_records
    WHERE event_name <> 'REMOVE'
),
valid AS (
    SELECT * FROM routed WHERE json_valid(img) AND json_type(img) = 'OBJECT'
),
sets AS (
    SELECT * FROM (
        SELECT
            athlete_id,
            regexp_extract(sk, '^SET#[0-9]+#(.+)$', 1) AS set_id,
            regexp_extract(pk, '^SESSION#(.+)$', 1) AS session_id,
            json_extract_string(img, '$.exercise_id.S') AS exercise_id,
            json_extract_string(img, '$.set_type.S') AS set_type,
            TRY_CAST(json_extract_string(img, '$.weight_kg.N') AS DOUBLE) AS weight_kg,
            TRY_CAST(json_extract_string(img, '$.reps.N') AS INTEGER) AS reps,
            TRY_CAST(json_extract_string(img, '$.estimated_1rm.N') AS DOUBLE) AS estimated_1rm,
            TRY_CAST(json_extract_string(img, '$.is_weight_pr.BOOL') AS BOOLEAN) AS is_weight_pr,
            TRY_CAST(json_extract_string(img, '$.is_e1rm_pr.BOOL') AS BOOLEAN) AS is_e1rm_pr,
            row_number() OVER (
                PARTITION BY athlete_id, regexp_extract(sk, '^SET#[0-9]+#(.+)$', 1)
                ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST
            ) AS rn
        FROM valid
        WHERE starts_with(pk, 'SESSION#') AND starts_with(sk, 'SET#')
    ) WHERE rn = 1
),
sessions AS (
    SELECT * FROM (
        SELECT
            athlete_id,
            regexp_extract(pk, '^SESSION#(.+)$', 1) AS session_id,
            json_extract_string(img, '$.date.S') AS date,
            row_number() OVER (
                PARTITION BY athlete_id, regexp_extract(pk, '^SESSION#(.+)$', 1)
                ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST
            ) AS rn
        FROM valid
        WHERE starts_with(pk, 'SESSION#') AND sk = 'META'
    ) WHERE rn = 1
),
exercises AS (
    SELECT * FROM (
        SELECT
            athlete_id,
            regexp_extract(pk, '^EX#(.+)$', 1) AS exercise_id,
            json_extract_string(img, '$.name.S') AS name,
            json_extract_string(img, '$.muscle_group.S') AS muscle_group,
            TRY_CAST(json_extract_string(img, '$.is_archived.BOOL') AS BOOLEAN) AS is_archived,
            row_number() OVER (
                PARTITION BY athlete_id, regexp_extract(pk, '^EX#(.+)$', 1)
                ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST
            ) AS rn
        FROM valid
        WHERE starts_with(pk, 'EX#') AND starts_with(sk, 'EX#')
    ) WHERE rn = 1 AND is_archived = false
),
corrections AS (
    SELECT * FROM (
        SELECT
            athlete_id,
            regexp_extract(sk, '^CORR#(.+)$', 1) AS correction_id,
            regexp_extract(pk, '^CORR#(.+)$', 1) AS set_id,
            json_extract_string(img, '$.field.S') AS field,
            json_extract_string(img, '$.new_value.S') AS new_value,
            json_extract_string(img, '$.created_at.S') AS created_at,
            row_number() OVER (
                PARTITION BY athlete_id, regexp_extract(sk, '^CORR#(.+)$', 1)
                ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST
            ) AS rn
        FROM valid
        WHERE starts_with(pk, 'CORR#') AND starts_with(sk, 'CORR#')
    ) WHERE rn = 1
),
newest AS (
    SELECT * FROM (
        SELECT
            athlete_id, set_id, field, new_value,
            row_number() OVER (
                PARTITION BY athlete_id, set_id, field ORDER BY created_at DESC NULLS LAST, correction_id DESC
            ) AS rn
        FROM corrections
        WHERE field IN ('weight_kg', 'reps', 'rir')
    ) WHERE rn = 1
),
latest AS (
    SELECT
        athlete_id, set_id,
        max(CASE WHEN field = 'weight_kg' THEN TRY_CAST(trim(new_value) AS DOUBLE) END) AS cw,
        max(CASE WHEN field = 'reps' AND regexp_full_match(trim(new_value), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(new_value) AS INTEGER) END) AS cr
    FROM newest
    GROUP BY athlete_id, set_id
),
facts AS (
    SELECT
        s.athlete_id, s.session_id, s.exercise_id, s.set_type,
        coalesce(l.cw, s.weight_kg) AS weight_kg,
        coalesce(l.cw, s.weight_kg) * coalesce(l.cr, s.reps) AS total_load,
        s.estimated_1rm, s.is_weight_pr, s.is_e1rm_pr
    FROM sets s LEFT JOIN latest l ON s.athlete_id = l.athlete_id AND s.set_id = l.set_id
)
SELECT
    f.athlete_id,
    f.exercise_id,
    e.name AS exercise_name,
    e.muscle_group,
    CAST(date_trunc('week', TRY_CAST(ss.date AS DATE)) AS DATE) AS week_start,
    CAST(count(*) AS BIGINT) AS total_sets,
    max(f.weight_kg) AS max_weight_kg,
    avg(f.weight_kg) AS avg_weight_kg,
    sum(f.total_load) AS weekly_total_load,
    max(f.estimated_1rm) AS max_estimated_1rm,
    CAST(count(*) FILTER (WHERE f.is_weight_pr) AS BIGINT) AS weight_prs,
    CAST(count(*) FILTER (WHERE f.is_e1rm_pr) AS BIGINT) AS e1rm_prs,
    strftime(date_trunc('week', TRY_CAST(ss.date AS DATE)), '%Y') AS year,
    strftime(date_trunc('week', TRY_CAST(ss.date AS DATE)), '%m') AS month
FROM facts f
JOIN sessions ss ON f.athlete_id = ss.athlete_id AND f.session_id = ss.session_id
JOIN exercises e ON f.athlete_id = e.athlete_id AND f.exercise_id = e.exercise_id
WHERE f.set_type IN ('working', 'backoff')
GROUP BY ALL
