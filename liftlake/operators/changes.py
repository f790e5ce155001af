"""Bulk application of write requests against the store's current state.

The app applies one request at a time.  Here a whole table of requests is
handled at once: each athlete's requests are ordered by ``(received_at,
request_id)``, sequential effects are expressed with ordered windows over the
requests of one item (few rows each), and every request ends either applied or
refused with a reason.  Ids and clocks are input columns, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.tagged import NUMBER, json_object
from liftlake.functions.timefmt import timestamp_to_iso
from liftlake.functions.training import EFFECTIVE_TYPES, WARMUP_TYPES, estimated_1rm

BODY = "MAP<STRING, STRING>"

# Allowed values of the request fields.
EQUIPMENT_TYPES = ["bar", "plate", "machine"]
MUSCLE_GROUPS = ["chest", "back", "legs", "shoulders", "arms", "core", "full_body"]
REST_SECONDS = ["60", "120", "180"]
WEAK_SIDES = ["left", "right"]
SET_TYPES = WARMUP_TYPES + EFFECTIVE_TYPES
CORRECTION_FIELDS = ["weight_kg", "reps", "rir"]

# Create routes and the entity each one creates.
CREATE_ROUTES = {
    "/api/equipment": "equipment",
    "/api/exercises": "exercises",
    "/api/plans": "plans",
    "/api/sessions": "sessions",
    "/api/sessions/{id}/sets": "sets",
    "/api/sessions/{id}/notes": "notes",
    "/api/corrections": "corrections",
}

# Attributes a partial update may change, per entity.
EQUIPMENT_PATCHABLE = ["name", "equipment_type", "weight_kg", "quantity", "settings_schema"]
EXERCISE_PATCHABLE = [
    "name", "muscle_group", "default_bar_id", "has_plate_calculator", "is_unilateral", "weak_side",
    "rest_timer_seconds", "machine_settings", "replacement_exercise_ids", "notes",
]
PLAN_PATCHABLE = ["name", "split_type"]
PATCH_ROUTES = {
    "/api/equipment/{id}": ("equipment", "EQ#", EQUIPMENT_PATCHABLE, []),
    "/api/exercises/{id}": ("exercises", "EX#", EXERCISE_PATCHABLE, []),
    "/api/plans/{id}": ("plans", "PLAN#", PLAN_PATCHABLE, ["days"]),
}
# Sessions the admission check looks at: the athlete's newest ones.
RECENT_SESSIONS = 10


def request_order() -> list[Column]:
    return [F.col("received_at"), F.col("request_id")]


def body_map() -> Column:
    """The request body as ``MAP<key, raw text>``; null when it is not a JSON object."""
    return json_object(F.col("body"), BODY)


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, key), F.lit(False))


def _val(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _nonempty(m: Column, key: str) -> Column:
    v = _val(m, key)
    return v.isNotNull() & (F.length(v) > 0)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check (each check is 'passes' → reason), null when all pass."""
    expr = None
    for passes, reason in checks:
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr


def validation_reason(entity: Column, m: Column) -> Column:
    """First failing create rule of an entity's body, null when the body is acceptable."""
    def required(key: str) -> tuple[Column, str]:
        return _nonempty(m, key), f"{key}_required"

    def not_null(key: str) -> tuple[Column, str]:
        return _val(m, key).isNotNull(), f"{key}_required"

    def one_of(key: str, values: list[str], absent_ok: bool = False, null_ok: bool = False) -> tuple[Column, str]:
        ok = _val(m, key).isin(values)
        if absent_ok:
            ok = ok | ~_has(m, key)
        if null_ok:
            ok = ok | (_has(m, key) & _val(m, key).isNull())
        return ok, f"{key}_invalid"

    days = F.from_json(_val(m, "days"), "ARRAY<STRING>")
    # A rest time sent as text is refused: the typed read gives null for it.
    rest_is_number = F.from_json(F.col("body"), "rest_timer_seconds DOUBLE")["rest_timer_seconds"].isNotNull()
    rules = {
        "equipment": [required("name"), one_of("equipment_type", EQUIPMENT_TYPES)],
        "exercises": [
            required("name"), one_of("muscle_group", MUSCLE_GROUPS),
            one_of("rest_timer_seconds", REST_SECONDS, absent_ok=True),
            (rest_is_number | ~_has(m, "rest_timer_seconds"), "rest_timer_seconds_invalid"),
            one_of("weak_side", WEAK_SIDES, absent_ok=True, null_ok=True),
        ],
        "plans": [required("name"), (F.coalesce(F.size(days), F.lit(0)) > 0, "days_required")],
        "sessions": [required("plan_id"), not_null("plan_day_number")],
        "sets": [
            required("exercise_id"), not_null("set_type"), not_null("set_order"), not_null("weight_kg"),
            not_null("reps"), one_of("set_type", SET_TYPES),
        ],
        "notes": [required("exercise_id"), required("note_text")],
        "corrections": [
            required("set_id"), required("session_id"), not_null("field"), not_null("old_value"),
            not_null("new_value"), one_of("field", CORRECTION_FIELDS),
        ],
    }
    expr = F.when(m.isNull(), F.lit("invalid_body"))
    for name, checks in rules.items():
        expr = expr.when(entity == name, _first_failure(checks))
    return expr


def validate_records(requests: DataFrame) -> DataFrame:
    """Every create request checked against its entity's rules; ``reason`` is the first failure."""
    route = F.col("resource")
    entity = None
    for path, name in CREATE_ROUTES.items():
        entity = F.when(route == path, F.lit(name)) if entity is None else entity.when(route == path, F.lit(name))
    creates = requests.filter((F.col("http_method") == "POST") & route.isin(list(CREATE_ROUTES)))
    with_entity = creates.withColumn("entity", entity).withColumn("_m", body_map())
    reason = validation_reason(F.col("entity"), F.col("_m"))
    return with_entity.select(
        "request_id", "athlete_id", "entity", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def _accepted_creates(requests: DataFrame, resource: str) -> DataFrame:
    checked = validate_records(requests.filter(F.col("resource") == resource)).select("request_id", "accepted", "reason")
    return requests.filter((F.col("http_method") == "POST") & (F.col("resource") == resource)).join(
        checked, "request_id"
    )


def exercise_name_conflicts(requests: DataFrame, exercises: DataFrame) -> DataFrame:
    """New exercises whose name matches an existing one of the athlete, ignoring case.

    Live matches give ``name_exists``, archived-only matches ``archived_name_exists``;
    a name already used by an earlier conflict-free request of the batch gives ``name_in_batch``.
    """
    creates = _accepted_creates(requests, "/api/exercises").filter("accepted").select(
        "request_id", "athlete_id", "received_at", F.get_json_object("body", "$.name").alias("name")
    ).withColumn("_lname", F.lower("name"))
    stored = exercises.select(
        "athlete_id", F.lower("name").alias("_lname"), "exercise_id",
        F.coalesce(F.col("is_archived"), F.lit(False)).alias("_archived"),
    ).groupBy("athlete_id", "_lname").agg(
        F.min(F.when(~F.col("_archived"), F.col("exercise_id"))).alias("_live_id"),
        F.min(F.when(F.col("_archived"), F.col("exercise_id"))).alias("_archived_id"),
    )
    joined = creates.join(stored, ["athlete_id", "_lname"], "left")
    fresh = F.col("_live_id").isNull() & F.col("_archived_id").isNull()
    w = Window.partitionBy("athlete_id", "_lname", fresh).orderBy(*request_order())
    ranked = joined.withColumn("_n", F.row_number().over(w))
    reason = (
        F.when(F.col("_live_id").isNotNull(), F.lit("name_exists"))
        .when(F.col("_archived_id").isNotNull(), F.lit("archived_name_exists"))
        .when(F.col("_n") > 1, F.lit("name_in_batch"))
    )
    existing = F.when(F.col("_live_id").isNotNull(), F.col("_live_id")).otherwise(F.col("_archived_id"))
    return ranked.filter(reason.isNotNull()).select(
        "request_id", "athlete_id", "name", reason.alias("reason"), existing.alias("existing_exercise_id")
    )


def _targets(state: DataFrame, entity: str, prefix: str) -> DataFrame:
    return state.filter(F.col("entity") == entity).select(
        "athlete_id", F.regexp_extract("pk", f"^{prefix}(.+)$", 1).alias("target_id"), F.col("fields").alias("_stored")
    )


def _override(base: Column, patch: Column) -> Column:
    """``base`` with every key of ``patch`` set to the patch's value (explicit nulls included)."""
    kept = F.map_filter(base, lambda k, _v: ~F.array_contains(F.map_keys(patch), k))
    return F.map_concat(kept, patch)


def apply_patches(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Partial updates of equipment, exercises and plans, applied per item in request order.

    Outcome: ``not_found``, ``invalid_body``, ``unknown_field``, ``empty_patch`` (plans
    exempt) or ``applied``; ``fields`` is the item after the request when applied.
    """
    frames = []
    for route, (entity, prefix, patchable, ignored) in PATCH_ROUTES.items():
        reqs = requests.filter((F.col("http_method") == "PUT") & (F.col("resource") == route)).select(
            "request_id", "athlete_id", "received_at", F.col("path_id").alias("target_id"), body_map().alias("_m")
        )
        joined = reqs.join(_targets(state, entity, prefix), ["athlete_id", "target_id"], "left")
        keys = F.map_keys(F.col("_m"))
        unknown = F.exists(keys, lambda k: ~k.isin(patchable + ignored))
        useful = F.exists(keys, lambda k: k.isin(patchable))
        outcome = (
            F.when(F.col("_stored").isNull(), F.lit("not_found"))
            .when(F.col("_m").isNull(), F.lit("invalid_body"))
            .when(unknown, F.lit("unknown_field"))
        )
        if entity != "plans":
            outcome = outcome.when(~useful, F.lit("empty_patch"))
        outcome = outcome.otherwise(F.lit("applied"))
        rows = joined.withColumn("outcome", outcome)
        per_item = Window.partitionBy("athlete_id", "target_id").orderBy(*request_order()).rowsBetween(
            Window.unboundedPreceding, 0
        )
        # The last value sent for each field so far; a field that was never sent has no entry.
        sent = [
            F.last(F.when(
                (F.col("outcome") == "applied") & F.map_contains_key("_m", field),
                F.struct(F.lit(field).alias("key"), _val(F.col("_m"), field).alias("value")),
            ), ignorenulls=True).over(per_item)
            for field in patchable
        ]
        stamp = F.struct(F.lit("updated_at").alias("key"), timestamp_to_iso(F.col("received_at")).alias("value"))
        rows = rows.withColumn("_sent", F.filter(F.array(*sent, stamp), lambda entry: entry.isNotNull()))
        after = _override(F.col("_stored"), F.map_from_entries("_sent"))
        frames.append(rows.select(
            "request_id", "athlete_id", F.lit(entity).alias("entity"), "target_id", "outcome",
            F.when(F.col("outcome") == "applied", after).alias("fields"),
        ))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def archive_entities(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Archive requests for equipment and exercises; unknown targets are ``not_found``."""
    frames = []
    for route, entity, prefix in (("/api/equipment/{id}", "equipment", "EQ#"), ("/api/exercises/{id}", "exercises", "EX#")):
        reqs = requests.filter((F.col("http_method") == "DELETE") & (F.col("resource") == route)).select(
            "request_id", "athlete_id", "received_at", F.col("path_id").alias("target_id")
        )
        known = _targets(state, entity, prefix).select("athlete_id", "target_id", F.lit(True).alias("_known"))
        joined = reqs.join(known, ["athlete_id", "target_id"], "left")
        found = F.coalesce(F.col("_known"), F.lit(False))
        frames.append(joined.select(
            "request_id", "athlete_id", F.lit(entity).alias("entity"), "target_id",
            F.when(found, F.lit("archived")).otherwise(F.lit("not_found")).alias("outcome"),
            F.when(found, timestamp_to_iso(F.col("received_at"))).alias("updated_at"),
        ))
    return frames[0].unionByName(frames[1])


def session_admission(requests: DataFrame, sessions: DataFrame, plan_days: DataFrame) -> DataFrame:
    """Session starts: refused while one of the athlete's 10 newest sessions is in progress
    (naming the newest such), or when the plan day is missing; otherwise opened today.

    A session opened by an earlier request of the batch counts for later ones when it
    ranks among the 10 newest; its id is left open.
    """
    starts = _accepted_creates(requests, "/api/sessions").select(
        "request_id", "athlete_id", "received_at", "reason",
        F.get_json_object("body", "$.plan_id").alias("plan_id"),
        F.get_json_object("body", "$.plan_day_number").try_cast("int").alias("day_number"),
        F.to_date("received_at").alias("_day"),
    )
    newest = Window.partitionBy("athlete_id").orderBy(F.col("date").desc_nulls_last(), F.col("session_id").desc())
    recent = sessions.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= RECENT_SESSIONS)
    open_stored = recent.groupBy("athlete_id").agg(
        F.min(F.when(F.col("status") == "in_progress", F.col("_r"))).alias("_best")
    ).join(recent.select("athlete_id", F.col("_r").alias("_best"), F.col("session_id").alias("_open_id")),
           ["athlete_id", "_best"], "left")
    days = plan_days.select("athlete_id", "plan_id", "day_number", F.lit(True).alias("_day_found")).dropDuplicates(
        ["athlete_id", "plan_id", "day_number"]
    )
    checked = (
        starts.join(open_stored.select("athlete_id", "_best", "_open_id"), "athlete_id", "left")
        .join(days, ["athlete_id", "plan_id", "day_number"], "left")
    )
    base_reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_best").isNotNull(), F.lit("session_in_progress"))
        .when(F.col("_day_found").isNull(), F.lit("plan_day_not_found"))
    )
    checked = checked.withColumn("_base", base_reason)
    # A session opened on day d ranks among the newest ten unless ten stored sessions are
    # dated after d, i.e. unless the tenth newest stored date is after d.
    tenth = recent.filter(F.col("_r") == RECENT_SESSIONS).select("athlete_id", F.col("date").alias("_tenth"))
    checked = checked.join(tenth, "athlete_id", "left").withColumn(
        "_newer", F.when(F.col("_tenth") > F.date_format("_day", "yyyy-MM-dd"), F.lit(RECENT_SESSIONS)).otherwise(F.lit(0))
    )
    # One row per athlete: the first request that opens a session which blocks those after it.
    place = F.struct("received_at", "request_id")
    opened = checked.filter(F.col("_base").isNull() & (F.col("_newer") < RECENT_SESSIONS))
    checked = checked.join(opened.groupBy("athlete_id").agg(F.min(place).alias("_opened")), "athlete_id", "left")
    blocked = F.coalesce(place > F.col("_opened"), F.lit(False))
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_best").isNotNull(), F.lit("session_in_progress"))
        .when(blocked, F.lit("session_in_progress"))
        .when(F.col("_day_found").isNull(), F.lit("plan_day_not_found"))
    )
    out = checked.withColumn("_reason", reason)
    return out.select(
        "request_id", "athlete_id", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"),
        F.when(F.col("_reason") == "session_in_progress", F.col("_open_id")).alias("open_session_id"),
        F.when(F.col("_reason").isNull(), F.date_format("_day", "yyyy-MM-dd")).alias("date"),
    )


def session_transitions(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Complete, delete and note commands applied per session in request order.

    Status after a command is the status set by the last complete or delete so far; a
    complete of a completed session (or delete of a deleted one) is ``unchanged`` and
    keeps its time stamp; notes change only while the session is in progress.
    """
    kind = (
        F.when((F.col("http_method") == "PUT") & (F.col("resource") == "/api/sessions/{id}/complete"), F.lit("complete"))
        .when((F.col("http_method") == "DELETE") & (F.col("resource") == "/api/sessions/{id}"), F.lit("delete"))
        .when((F.col("http_method") == "PUT") & (F.col("resource") == "/api/sessions/{id}"), F.lit("notes"))
    )
    cmds = requests.withColumn("_kind", kind).filter(F.col("_kind").isNotNull()).select(
        "request_id", "athlete_id", "received_at", F.col("path_id").alias("session_id"), "_kind",
        timestamp_to_iso(F.col("received_at")).alias("_at"),
        body_map().alias("_m"),
    )
    stored = sessions.select(
        "athlete_id", "session_id", F.lit(True).alias("_found"), F.col("status").alias("_s0"),
        F.col("completed_at").alias("_c0"), F.col("deleted_at").alias("_d0"), F.col("notes").alias("_n0"),
    )
    rows = cmds.join(stored, ["athlete_id", "session_id"], "left")
    w = Window.partitionBy("athlete_id", "session_id").orderBy(*request_order())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    set_status = F.when(F.col("_kind") == "complete", F.lit("completed")).when(F.col("_kind") == "delete", F.lit("deleted"))
    status_before = F.coalesce(F.last(set_status, ignorenulls=True).over(before), F.col("_s0"))
    rows = rows.withColumn("_before", status_before)
    completes = (F.col("_kind") == "complete") & ~F.coalesce(F.col("_before") == "completed", F.lit(False))
    deletes = (F.col("_kind") == "delete") & ~F.coalesce(F.col("_before") == "deleted", F.lit(False))
    has_notes = _val(F.col("_m"), "notes").isNotNull()
    open_now = F.coalesce(F.col("_before") == "in_progress", F.lit(False))
    notes_ok = (F.col("_kind") == "notes") & open_now & has_notes
    outcome = (
        F.when(F.col("_found").isNull(), F.lit("not_found"))
        .when((F.col("_kind") == "complete") & ~completes, F.lit("unchanged"))
        .when((F.col("_kind") == "delete") & ~deletes, F.lit("unchanged"))
        .when((F.col("_kind") == "notes") & ~open_now, F.lit("not_in_progress"))
        .when((F.col("_kind") == "notes") & ~has_notes, F.lit("notes_required"))
        .otherwise(F.lit("applied"))
    )
    rows = rows.withColumn("_completes", completes).withColumn("_deletes", deletes).withColumn("_notes_ok", notes_ok)
    found = F.col("_found").isNotNull()
    status = F.coalesce(F.last(set_status, ignorenulls=True).over(upto), F.col("_s0"))
    completed_at = F.coalesce(F.last(F.when(F.col("_completes"), F.col("_at")), ignorenulls=True).over(upto), F.col("_c0"))
    deleted_at = F.coalesce(F.last(F.when(F.col("_deletes"), F.col("_at")), ignorenulls=True).over(upto), F.col("_d0"))
    notes = F.coalesce(
        F.last(F.when(F.col("_notes_ok"), _val(F.col("_m"), "notes")), ignorenulls=True).over(upto), F.col("_n0")
    )
    return rows.select(
        "request_id", "athlete_id", "session_id", outcome.alias("outcome"),
        F.when(found, status).alias("status"), F.when(found, completed_at).alias("completed_at"),
        F.when(found, deleted_at).alias("deleted_at"), F.when(found, notes).alias("notes"),
    )


def set_admission(requests: DataFrame, sets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Set additions and hard deletions, admitted only for existing sessions in progress."""
    action = (
        F.when((F.col("http_method") == "POST") & (F.col("resource") == "/api/sessions/{id}/sets"), F.lit("add"))
        .when((F.col("http_method") == "DELETE") & (F.col("resource") == "/api/sessions/{id}/sets/{sid}"), F.lit("delete"))
    )
    reqs = requests.withColumn("action", action).filter(F.col("action").isNotNull()).select(
        "request_id", "athlete_id", "action", F.col("path_id").alias("session_id"), F.col("path_sid").alias("set_id"),
        validation_reason(F.lit("sets"), body_map()).alias("_invalid"),
    )
    ses = sessions.select("athlete_id", "session_id", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    known_sets = sets.select("athlete_id", "session_id", "set_id", F.lit(True).alias("_set_found"))
    rows = reqs.join(ses, ["athlete_id", "session_id"], "left").join(
        known_sets, ["athlete_id", "session_id", "set_id"], "left"
    )
    reason = (
        F.when(F.col("_found").isNull(), F.lit("session_not_found"))
        .when(~F.coalesce(F.col("_status") == "in_progress", F.lit(False)), F.lit("session_not_in_progress"))
        .when(F.col("action") == "add", F.col("_invalid"))
        .when(F.col("_set_found").isNull(), F.lit("set_not_found"))
    )
    return rows.select("request_id", "athlete_id", "action", reason.isNull().alias("accepted"), reason.alias("reason"))


def apply_corrections(requests: DataFrame, sets: DataFrame) -> DataFrame:
    """Corrections applied per set in request order; e1RM recomputed after weight or reps changes.

    Record flags never change.  A value must be a number (reps and RIR whole numbers).
    """
    creates = _accepted_creates(requests, "/api/corrections").filter("accepted").select(
        "request_id", "athlete_id", "received_at", body_map().alias("_m"),
    ).select(
        "request_id", "athlete_id", "received_at",
        _val(F.col("_m"), "set_id").alias("set_id"), _val(F.col("_m"), "session_id").alias("session_id"),
        _val(F.col("_m"), "field").alias("field"), _val(F.col("_m"), "new_value").alias("_new"),
    )
    stored = sets.select(
        "athlete_id", "session_id", "set_id", F.col("weight_kg").alias("_w0"), F.col("reps").alias("_r0"),
        F.col("rir").alias("_i0"), F.col("estimated_1rm").alias("_e0"), F.lit(True).alias("_found"),
    )
    rows = creates.join(stored, ["athlete_id", "session_id", "set_id"], "left")
    number = F.when(F.col("_new").rlike(NUMBER), F.col("_new").try_cast("double"))
    whole = number.isNotNull() & (number == F.floor(number))
    valid = F.when(F.col("field") == "weight_kg", number.isNotNull()).otherwise(whole)
    outcome = (
        F.when(F.col("_found").isNull(), F.lit("set_not_found"))
        .when(~valid, F.lit("invalid_value"))
        .otherwise(F.lit("applied"))
    )
    rows = rows.withColumn("outcome", outcome).withColumn("_num", number)
    applied = F.col("outcome") == "applied"
    per_set = Window.partitionBy("athlete_id", "set_id").orderBy(*request_order()).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def latest(field: str) -> Column:
        return F.last(F.when(applied & (F.col("field") == field), F.col("_num")), ignorenulls=True).over(per_set)

    weight = F.coalesce(latest("weight_kg"), F.col("_w0"))
    reps = F.coalesce(latest("reps").cast("int"), F.col("_r0"))
    rir = F.coalesce(latest("rir").cast("int"), F.col("_i0"))
    load_changed = F.max(applied & F.col("field").isin("weight_kg", "reps")).over(per_set)
    rows = rows.select("*", weight.alias("_w"), reps.alias("_r"), rir.alias("_i"), load_changed.alias("_lc"))
    e1rm = F.when(F.col("_lc"), estimated_1rm(F.col("_w"), F.col("_r"))).otherwise(F.col("_e0"))
    return rows.select(
        "request_id", "athlete_id", "set_id", "field", "outcome",
        F.when(applied, F.col("_w")).alias("weight_kg"), F.when(applied, F.col("_r")).alias("reps"),
        F.when(applied, F.col("_i")).alias("rir"), F.when(applied, e1rm).alias("estimated_1rm"),
    )


SLOT_BODY = "ARRAY<MAP<STRING, STRING>>"
SLOTS = "ARRAY<STRUCT<exercise_id: STRING, `order`: INT, target_sets: INT, target_reps: STRING, set_type: STRING>>"


DAY_COLUMNS = ["athlete_id", "plan_id", "day_number", "request_id", "day_name", "exercises"]


def _with_days(requests: DataFrame) -> DataFrame:
    """Requests with their body's list of plan days in ``_days`` (null when there is none)."""
    return requests.withColumn("_days", F.from_json(F.get_json_object("body", "$.days"), SLOT_BODY))


def _day_rows(plans: DataFrame) -> DataFrame:
    """One row per day in ``_days``: numbered by position, slots without an exercise dropped."""
    days = plans.select("athlete_id", "plan_id", "request_id", F.posexplode("_days").alias("_pos", "_day"))
    slots = F.filter(
        F.from_json(_val(F.col("_day"), "exercises"), SLOT_BODY),
        lambda s: F.coalesce(F.length(_val(s, "exercise_id")) > 0, F.lit(False)),
    )
    numbered = F.transform(slots, lambda s, i: F.struct(
        _val(s, "exercise_id").alias("exercise_id"),
        (i + 1).cast("int").alias("order"),
        _val(s, "target_sets").try_cast("int").alias("target_sets"),
        _val(s, "target_reps").alias("target_reps"),
        _val(s, "set_type").alias("set_type"),
    ))
    n = (F.col("_pos") + 1).cast("int")
    return days.select(
        "athlete_id", "plan_id", n.alias("day_number"), "request_id",
        F.coalesce(_val(F.col("_day"), "day_name"), F.concat(F.lit("Day "), n.cast("string"))).alias("day_name"),
        F.coalesce(numbered, F.array().cast(SLOTS)).alias("exercises"),
    )


def _last_day_lists(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """The last update request of every known plan that carries a days list, an empty one included."""
    updates = requests.filter((F.col("http_method") == "PUT") & (F.col("resource") == "/api/plans/{id}"))
    updates = _with_days(updates.withColumn("plan_id", F.col("path_id"))).filter(F.col("_days").isNotNull())
    updates = updates.join(plans.select("athlete_id", "plan_id"), ["athlete_id", "plan_id"], "left_semi")
    last = Window.partitionBy("athlete_id", "plan_id").orderBy(F.col("received_at").desc(), F.col("request_id").desc())
    return updates.withColumn("_n", F.row_number().over(last)).filter(F.col("_n") == 1)


def replace_plan_days(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """The complete new day list of every plan whose last update request carries a days list."""
    return _day_rows(_last_day_lists(requests, plans)).drop("request_id")


def plan_days_after_requests(requests: DataFrame, plans: DataFrame, plan_days: DataFrame) -> DataFrame:
    """All plan days after plans are created, given new days or deleted on request.

    A deleted plan loses its days whatever else was asked for it; another plan that got a days
    list has the last one, which may be empty; all other stored days stay as they are.
    ``request_id`` is the request that wrote the day, null for stored days.
    """
    deletes = requests.filter((F.col("http_method") == "DELETE") & (F.col("resource") == "/api/plans/{id}"))
    deleted = deletes.select("athlete_id", F.col("path_id").alias("plan_id")).distinct().join(
        plans.select("athlete_id", "plan_id"), ["athlete_id", "plan_id"], "left_semi"
    )
    replaced = _last_day_lists(requests, plans)
    touched = deleted.unionByName(replaced.select("athlete_id", "plan_id"))
    kept = plan_days.join(touched, ["athlete_id", "plan_id"], "left_anti").select(
        "athlete_id", "plan_id", F.regexp_extract("sk", r"^DAY#(\d+)$", 1).try_cast("int").alias("day_number"),
        F.lit(None).cast("long").alias("request_id"), "day_name",
        F.coalesce("exercises", F.array().cast(SLOTS)).alias("exercises"),
    )
    created = _with_days(_accepted_creates(requests, "/api/plans").filter("accepted")).withColumn(
        "plan_id", stable_id("plan", F.col("request_id"))
    )
    written = _day_rows(replaced.join(deleted, ["athlete_id", "plan_id"], "left_anti")).unionByName(_day_rows(created))
    return kept.unionByName(written).select(*DAY_COLUMNS)


def delete_plans(requests: DataFrame, plans: DataFrame, plan_days: DataFrame) -> DataFrame:
    """Plan deletions: the first request for an existing plan removes it and its days."""
    reqs = requests.filter((F.col("http_method") == "DELETE") & (F.col("resource") == "/api/plans/{id}")).select(
        "request_id", "athlete_id", "received_at", F.col("path_id").alias("plan_id")
    )
    counts = plan_days.groupBy("athlete_id", "plan_id").agg(F.count(F.lit(1)).cast("int").alias("_days"))
    known = plans.select("athlete_id", "plan_id", F.lit(True).alias("_known")).join(
        counts, ["athlete_id", "plan_id"], "left"
    )
    rows = reqs.join(known, ["athlete_id", "plan_id"], "left")
    first = Window.partitionBy("athlete_id", "plan_id").orderBy(*request_order())
    found = F.coalesce(F.col("_known"), F.lit(False)) & (F.row_number().over(first) == 1)
    rows = rows.withColumn("found", found)
    return rows.select(
        "request_id", "athlete_id", "plan_id", "found",
        F.when(F.col("found"), F.coalesce(F.col("_days"), F.lit(0))).otherwise(F.lit(0)).alias("days_removed"),
    )


def activate_plans(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """Switch active plans in request order, keeping at most one active per athlete.

    The plan active before a request is the target of the athlete's previous request for
    a known plan (else the stored active one); activating it again changes nothing.
    """
    known = plans.select("athlete_id", "plan_id", F.coalesce("is_active", F.lit(False)).alias("_active0"))
    reqs = requests.filter((F.col("http_method") == "PUT") & (F.col("resource") == "/api/plans/{id}/activate")).select(
        "request_id", "athlete_id", "received_at", F.col("path_id").alias("plan_id")
    ).join(known, ["athlete_id", "plan_id"], "inner")
    # An athlete's requests are ordered within days; each day starts from the last target of the days before.
    reqs = reqs.withColumn("_day", F.to_date("received_at")).withColumn("_at", timestamp_to_iso(F.col("received_at")))
    of_day = Window.partitionBy("athlete_id", "_day").orderBy(*request_order())
    last = reqs.groupBy("athlete_id", "_day").agg(F.max_by("plan_id", F.struct("received_at", "request_id")).alias("_last"))
    days = Window.partitionBy("athlete_id").orderBy("_day")
    before = last.select("athlete_id", "_day", F.lag("_last").over(days).alias("_before"))
    reqs = reqs.withColumn("_prev", F.lag("plan_id").over(of_day)).join(before, ["athlete_id", "_day"])
    reqs = reqs.withColumn("_prev", F.coalesce("_prev", "_before"))
    stored_active = known.filter("_active0").select("athlete_id", F.col("plan_id").alias("_sa"))
    # Effective requests: the target differs from the plan active before it.
    effective = reqs.filter(
        F.when(F.col("_prev").isNull(), ~F.col("_active0")).otherwise(F.col("_prev") != F.col("plan_id"))
    )
    turned_on = effective.select("athlete_id", "plan_id", "received_at", "request_id", "_at", F.lit(True).alias("is_active"))
    off_prev = effective.filter(F.col("_prev").isNotNull()).select(
        "athlete_id", F.col("_prev").alias("plan_id"), "received_at", "request_id", "_at", F.lit(False).alias("is_active")
    )
    off_stored = effective.filter(F.col("_prev").isNull()).join(stored_active, "athlete_id").filter(
        F.col("_sa") != F.col("plan_id")
    ).select("athlete_id", F.col("_sa").alias("plan_id"), "received_at", "request_id", "_at", F.lit(False).alias("is_active"))
    changes = turned_on.unionByName(off_prev).unionByName(off_stored)
    last = Window.partitionBy("athlete_id", "plan_id").orderBy(F.col("received_at").desc(), F.col("request_id").desc())
    final = changes.withColumn("_n", F.row_number().over(last)).filter(F.col("_n") == 1)
    return final.select("athlete_id", "plan_id", "is_active", F.col("_at").alias("updated_at"))


def onboard_athletes(
    athletes: DataFrame, catalog: DataFrame, equipment: DataFrame, first_position: int, last_position: int
) -> DataFrame:
    """Starter catalog items for every athlete without equipment, with stable new ids.

    Each athlete is expanded to the catalog's positions and joined to the catalog on
    position, an equi-join whose output is exactly the new items.  Item ids are a hash
    of athlete and template, so a rerun makes the same ids, and an athlete who has
    equipment (for instance from an earlier run) gets nothing.
    """
    fresh = athletes.select("athlete_id").join(equipment.select("athlete_id").distinct(), "athlete_id", "left_anti")
    slots = fresh.select(
        "athlete_id", F.explode(F.sequence(F.lit(first_position), F.lit(last_position))).alias("position")
    )
    items = slots.join(catalog.select("template_id", "kind", "name", "position"), "position")
    item_id = stable_id("starter", F.col("athlete_id"), F.col("template_id"))
    return items.select("athlete_id", "template_id", "kind", "name", item_id.alias("item_id"))


def stable_id(kind: str, *parts: Column) -> Column:
    """A UUID-shaped id derived from a kind and input columns, so reruns make the same ids."""
    digest = F.sha2(F.concat_ws("/", F.lit(kind), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


SET_COLUMNS = [
    "athlete_id", "set_id", "request_id", "session_id", "exercise_id", "original_exercise_id", "set_type", "set_order",
    "weight_kg", "reps", "rir", "is_weight_pr", "is_e1rm_pr", "estimated_1rm", "timestamp",
]


def sets_after_admission(requests: DataFrame, sets: DataFrame, sessions: DataFrame) -> DataFrame:
    """The whole set table after accepted additions and hard deletions, added sets scored and stamped.

    An added working or back-off set is a record when it beats every such set of its exercise
    that the table holds at that moment, sessions deleted meanwhile left out.  Those sets are:
    the stored ones that no request deletes (one maximum per exercise), the stored ones deleted
    only later, and the sets added earlier (two running maxima over the requests alone).
    ``request_id`` is the adding request, null for stored sets.
    """
    report = set_admission(requests, sets, sessions).filter("accepted").select("request_id", "action")
    accepted = requests.join(report, "request_id").withColumn("_at", F.struct("received_at", "request_id"))
    removed = accepted.filter(F.col("action") == "delete").groupBy(
        "athlete_id", F.col("path_id").alias("session_id"), F.col("path_sid").alias("set_id")
    ).agg(F.min("_at").alias("_at"))
    m = F.col("_m")
    added = accepted.filter(F.col("action") == "add").withColumn("_m", body_map()).select(
        "athlete_id", stable_id("set", F.col("request_id")).alias("set_id"), "request_id",
        F.col("path_id").alias("session_id"), _val(m, "exercise_id").alias("exercise_id"),
        _val(m, "original_exercise_id").alias("original_exercise_id"), _val(m, "set_type").alias("set_type"),
        _val(m, "set_order").try_cast("int").alias("set_order"),
        _val(m, "weight_kg").try_cast("double").alias("weight_kg"),
        _val(m, "reps").try_cast("int").alias("reps"), _val(m, "rir").try_cast("int").alias("rir"),
        timestamp_to_iso(F.col("received_at")).alias("timestamp"), "_at",
    ).withColumn("estimated_1rm", estimated_1rm(F.col("weight_kg"), F.col("reps")))

    key = ["athlete_id", "exercise_id"]
    effective = F.col("set_type").isin(EFFECTIVE_TYPES)
    stored = sets.join(removed, ["athlete_id", "session_id", "set_id"], "left")
    gone = sessions.filter(F.col("status") == "deleted").select("athlete_id", "session_id")
    rivals = stored.filter(effective).join(gone, ["athlete_id", "session_id"], "left_anti").select(
        *key, "_at", F.col("weight_kg").alias("_w"), F.coalesce("estimated_1rm", F.lit(0.0)).alias("_e")
    )
    lasting = rivals.filter(F.col("_at").isNull()).groupBy(*key).agg(F.max("_w").alias("_w"), F.max("_e").alias("_e"))
    line = added.select(
        *key, "_at", "set_id", F.when(effective, F.col("weight_kg")).alias("_new_w"),
        F.when(effective, F.col("estimated_1rm")).alias("_new_e"),
    ).unionByName(rivals.filter(F.col("_at").isNotNull()).select(
        *key, "_at", F.col("_w").alias("_old_w"), F.col("_e").alias("_old_e")
    ), allowMissingColumns=True)
    earlier = Window.partitionBy(*key).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*key).orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    moments = line.select(
        "athlete_id", "set_id",
        F.greatest(F.max("_new_w").over(earlier), F.max("_old_w").over(later)).alias("_then_w"),
        F.greatest(F.max("_new_e").over(earlier), F.max("_old_e").over(later)).alias("_then_e"),
    ).filter(F.col("set_id").isNotNull())
    scored = added.join(moments, ["athlete_id", "set_id"]).join(lasting, key, "left")

    def beats(value: str, *others: str) -> Column:
        record = effective & (F.col(value) > F.greatest(F.lit(0.0), *others))
        return F.coalesce(record, F.lit(False))

    scored = scored.withColumn("is_weight_pr", beats("weight_kg", "_w", "_then_w")).withColumn(
        "is_e1rm_pr", beats("estimated_1rm", "_e", "_then_e")
    )
    kept = stored.filter(F.col("_at").isNull()).withColumn("request_id", F.lit(None).cast("long"))
    return kept.select(*SET_COLUMNS).unionByName(scored.select(*SET_COLUMNS))


def correction_audit(requests: DataFrame, report: DataFrame) -> DataFrame:
    """One audit record per applied correction, values as sent, stamped with the request time."""
    applied = report.filter(F.col("outcome") == "applied").select("request_id")
    m = body_map()
    return requests.join(applied, "request_id").select(
        "request_id", "athlete_id",
        stable_id("correction", F.col("request_id")).alias("correction_id"),
        _val(m, "set_id").alias("set_id"), _val(m, "session_id").alias("session_id"),
        _val(m, "field").alias("field"), _val(m, "old_value").alias("old_value"),
        _val(m, "new_value").alias("new_value"), _val(m, "reason").alias("reason"),
        timestamp_to_iso(F.col("received_at")).alias("created_at"),
    )


def _template_named(catalog: DataFrame, kind: str, target: str) -> DataFrame:
    """The template each name of a kind stands for; of equal names the last position counts."""
    return catalog.filter(F.col("kind") == kind).groupBy(F.col("name").alias("_ref")).agg(
        F.max_by("template_id", "position").alias(target)
    )


def _starter_items(catalog: DataFrame) -> DataFrame:
    """The catalog's items and plan days with typed attributes, names resolved to template ids."""
    def body(name: str) -> Column:
        return F.get_json_object("body", f"$.{name}")

    exercise = _template_named(catalog, "exercise", "_template")
    replacements = catalog.filter(F.col("kind") == "exercise").select(
        "template_id", F.posexplode(F.from_json(body("replacements"), "ARRAY<STRING>")).alias("_pos", "_ref")
    ).join(exercise, "_ref", "left").groupBy("template_id").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_template"))).alias("_replacements")
    )
    bars = _template_named(catalog, "equipment", "_bar")
    is_exercise, is_plan = F.col("kind") == "exercise", F.col("kind") == "plan"

    def flag(name: str) -> Column:
        return F.coalesce(body(name).try_cast("boolean"), F.when(is_exercise, F.lit(False)))

    items = catalog.withColumn("_ref", F.when(is_exercise, body("default_bar"))).join(bars, "_ref", "left").join(
        replacements, "template_id", "left"
    ).select(
        "template_id", "kind", F.lit(0).alias("day_number"), "name", body("equipment_type").alias("equipment_type"),
        body("weight_kg").try_cast("double").alias("weight_kg"), body("quantity").try_cast("int").alias("quantity"),
        body("settings_schema").alias("settings_schema"), body("muscle_group").alias("muscle_group"), "_bar",
        flag("has_plate_calculator").alias("has_plate_calculator"), flag("is_unilateral").alias("is_unilateral"),
        body("weak_side").alias("weak_side"), body("rest_timer_seconds").try_cast("int").alias("rest_timer_seconds"),
        F.when(is_exercise, F.coalesce(
            F.transform("_replacements", lambda r: r["_template"]), F.array().cast("array<string>")
        )).alias("_replacements"),
        body("split_type").alias("split_type"), F.when(is_plan, F.lit(True)).alias("is_active"),
        F.when(~is_plan, F.lit(False)).alias("is_archived"),
    )
    days = catalog.filter(is_plan).select(
        "template_id", F.posexplode(F.from_json(body("days"), SLOT_BODY)).alias("_day_pos", "_day")
    ).select(
        "template_id", (F.col("_day_pos") + 1).cast("int").alias("day_number"), _val(F.col("_day"), "day_name").alias("name"),
        F.posexplode_outer(F.from_json(_val(F.col("_day"), "exercises"), SLOT_BODY)).alias("_pos", "_slot"),
    ).withColumn("_ref", _val(F.col("_slot"), "exercise")).join(exercise, "_ref", "left")
    slot = F.struct(
        (F.col("_pos") + 1).cast("int").alias("order"), F.col("_template").alias("template_id"),
        _val(F.col("_slot"), "target_sets").try_cast("int").alias("target_sets"),
        _val(F.col("_slot"), "target_reps").alias("target_reps"),
        F.coalesce(_val(F.col("_slot"), "set_type"), F.lit("working")).alias("set_type"),
    )
    day_items = days.groupBy("template_id", "day_number", "name").agg(
        F.sort_array(F.collect_list(F.when(F.col("_pos").isNotNull(), slot))).alias("_slots")
    ).withColumn("kind", F.lit("plan_day"))
    return items.unionByName(day_items, allowMissingColumns=True)


def onboarding_items(served: DataFrame, catalog: DataFrame) -> DataFrame:
    """The complete items and plan days that onboarding writes for the athletes it serves.

    An exercise's default bar and replacements and a day's slots name other templates.  Names are
    resolved once, within the small catalog; each athlete's ids follow from the template ids.
    """
    def own(template: Column) -> Column:
        return F.when(template.isNotNull(), stable_id("starter", F.col("athlete_id"), template))

    rows = served.select("athlete_id", "template_id", "item_id").join(_starter_items(catalog), "template_id")
    return rows.select(
        "athlete_id", "template_id", "kind", "day_number", "item_id", "name", "equipment_type", "weight_kg", "quantity",
        "settings_schema", "muscle_group", own(F.col("_bar")).alias("default_bar_id"), "has_plate_calculator",
        "is_unilateral", "weak_side", "rest_timer_seconds",
        F.transform("_replacements", own).alias("replacement_exercise_ids"), "split_type", "is_active", "is_archived",
        F.transform("_slots", lambda s: F.struct(
            own(s["template_id"]).alias("exercise_id"), s["order"].alias("order"), s["target_sets"].alias("target_sets"),
            s["target_reps"].alias("target_reps"), s["set_type"].alias("set_type"),
        )).alias("exercises"),
    )
