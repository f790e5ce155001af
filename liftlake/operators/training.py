"""Training logic as jobs over whole tables: records, recent history, prescriptions, plate loading.

Inputs are the typed current-state views of :mod:`liftlake.operators.state`
(or the gold facts for restatement).  Every per-exercise history scan is a
window partitioned by athlete and exercise; the long running scans are split
into monthly chunks and combined with a small prefix over chunk summaries, so
one athlete holding a large share of all sets never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.tagged import json_object
from liftlake.functions.timefmt import parse_instant
from liftlake.functions.training import (
    SNAP_KG,
    WARMUP_TYPES,
    estimated_1rm,
    is_effective,
    rep_target,
    scaled,
    snap,
)

# How many of an exercise's newest sets the last-working-set lookup scans.
LAST_SET_SCAN = 20
# History lookups: newest sets scanned, and rows kept after filtering.
HISTORY_SCAN = 50
HISTORY_KEEP = 20
# Warm-up prescriptions: (share of the working weight, rep range).
WARMUP_50 = (0.5, "5-7")
WARMUP_75 = (0.75, "3-5")
# Defaults of a prescription slot and of a missing exercise.
DEFAULT_REST_SECONDS = 120

_UNBOUNDED_BEFORE = (Window.unboundedPreceding, -1)


def _not_deleted(status: Column) -> Column:
    """True unless the session's status is exactly 'deleted' (missing sessions count as live)."""
    return ~F.coalesce(status == "deleted", F.lit(False))


def _with_session(sets: DataFrame, sessions: DataFrame) -> DataFrame:
    ses = sessions.select(
        "athlete_id", "session_id", F.col("status").alias("_status"),
        parse_instant(F.col("deleted_at")).alias("_deleted_at"),
    )
    return sets.join(ses, ["athlete_id", "session_id"], "left")


def _prefix_max(rows: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add, per row, the maximum of each value over strictly earlier rows of its key (exclusive prefix).

    Two-level scan: a running max inside each monthly chunk of the key, plus the max of
    all earlier chunks from a small window over per-chunk summaries.  ``_chunk`` must
    be monotone in ``order``.
    """
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(*_UNBOUNDED_BEFORE)
    out = rows
    for name, value in values.items():
        out = out.withColumn(f"_in_{name}", F.max(value).over(within))
    summary = rows.groupBy(*keys, "_chunk").agg(*[F.max(v).alias(f"_c_{n}") for n, v in values.items()])
    earlier = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc_nulls_first()).rowsBetween(*_UNBOUNDED_BEFORE)
    summary = summary.select(
        *keys, "_chunk", *[F.max(f"_c_{n}").over(earlier).alias(f"_before_{n}") for n in values]
    )
    out = out.join(summary, [*keys, "_chunk"], "left")
    for name in values:
        out = out.withColumn(f"prior_{name}", F.greatest(f"_in_{name}", f"_before_{name}")).drop(
            f"_in_{name}", f"_before_{name}"
        )
    return out


# Levels of the day blocks that cover a span of days: blocks of 1, 2, 4, ... 2^20 days.
BLOCK_LEVELS = 21


def _covering_blocks(first: Column, end: Column, levels: int = BLOCK_LEVELS) -> Column:
    """The few aligned blocks (level, block number) that together cover the days ``first`` to ``end - 1``."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        lo, hi = F.ceil(first / size).cast("int"), F.floor(end / size).cast("int")
        left = F.when((lo < hi) & (lo.bitwiseAND(1) == 1), lo)
        right = F.when((lo < hi) & (hi.bitwiseAND(1) == 1), hi - 1)
        return F.transform(F.array(left, right), lambda b: F.struct(level.alias("_level"), b.alias("_block")))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), at)), lambda b: b["_block"].isNotNull())


def _deleted_history(scored: DataFrame) -> DataFrame:
    """Best weight and e1RM per set from effective sets of sessions deleted *after* it was logged.

    A set of a deleted session counts for every later set logged before the deletion.  That
    span of time is cut at midnights, so that no set is paired with all sets deleted later:

    * the rest of its own day: a running maximum over the day's sets;
    * the whole days between: the span's few covering blocks, kept as one maximum per block,
      which each day with sets looks up;
    * the day of the deletion: a running maximum over the day's deletions, backwards;
    * logged and deleted on one day: compared one by one, within that day only.
    """
    key = ["athlete_id", "exercise_id"]
    day_key = [*key, "_day"]
    sets = scored.filter(F.col("_eff") & F.col("_ts").isNotNull()).select(
        *key, "set_id", "_ts", F.unix_date(F.to_date("_ts")).alias("_day"), F.col("weight_kg").alias("_w"),
        F.col("_e1rm").alias("_e"), F.when(F.col("_status") == "deleted", F.col("_deleted_at")).alias("_gone"),
    ).withColumn("_gone_day", F.unix_date(F.to_date("_gone")))
    best = [F.max("_w").alias("_w"), F.max("_e").alias("_e")]
    gone_later = sets.filter(F.col("_gone_day") > F.col("_day"))

    # The set's own day and the day of the deletion: sets and deletions of a day on one time line.
    outlives = F.col("_gone_day") > F.col("_day")
    deletions = gone_later.groupBy(*key, F.col("_gone_day").alias("_day"), F.col("_gone").alias("_at")).agg(*best)
    line = sets.select(
        *day_key, "set_id", F.col("_ts").alias("_at"), F.lit(0).alias("_deletion"),
        F.when(outlives, F.col("_w")).alias("_own_w"), F.when(outlives, F.col("_e")).alias("_own_e"),
    ).unionByName(deletions.select(
        *day_key, "_at", F.lit(1).alias("_deletion"), F.col("_w").alias("_del_w"), F.col("_e").alias("_del_e"),
    ), allowMissingColumns=True)
    before = Window.partitionBy(*day_key).orderBy("_at", "set_id").rowsBetween(*_UNBOUNDED_BEFORE)
    after = Window.partitionBy(*day_key).orderBy(F.col("_at").desc(), "_deletion").rowsBetween(*_UNBOUNDED_BEFORE)
    near = line.select(
        *day_key, "set_id", "_deletion",
        F.greatest(F.max("_own_w").over(before), F.max("_del_w").over(after)).alias("_w"),
        F.greatest(F.max("_own_e").over(before), F.max("_del_e").over(after)).alias("_e"),
    ).filter("_deletion = 0").drop("_deletion")

    # The whole days between.
    blocks = gone_later.groupBy(*day_key, "_gone_day").agg(*best).select(
        *key, "_w", "_e", F.inline(_covering_blocks(F.col("_day") + 1, F.col("_gone_day")))
    ).groupBy(*key, "_level", "_block").agg(*best)
    days = sets.select(*day_key).distinct().select(
        *day_key, F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1))).alias("_level")
    ).withColumn("_block", F.expr("shiftright(_day, _level)"))
    between = days.join(blocks, [*key, "_level", "_block"]).groupBy(*day_key).agg(
        F.max("_w").alias("_between_w"), F.max("_e").alias("_between_e")
    )

    # Logged and deleted on one day.
    brief = sets.filter(F.col("_gone_day") == F.col("_day")).select(
        *day_key, F.col("set_id").alias("_other"), F.col("_ts").alias("_from"), F.col("_gone").alias("_until"), "_w", "_e"
    )
    within = sets.select(*day_key, "set_id", "_ts").join(brief, day_key).filter(
        (F.col("_until") > F.col("_ts"))
        & ((F.col("_from") < F.col("_ts")) | ((F.col("_from") == F.col("_ts")) & (F.col("_other") < F.col("set_id"))))
    ).select("athlete_id", "set_id", "_w", "_e")

    found = near.join(between, day_key, "left").select(
        "athlete_id", "set_id", F.greatest("_w", "_between_w").alias("_w"), F.greatest("_e", "_between_e").alias("_e")
    ).filter("_w IS NOT NULL OR _e IS NOT NULL")
    return found.unionByName(within).groupBy("athlete_id", "set_id").agg(
        F.max("_w").alias("_del_w"), F.max("_e").alias("_del_e")
    )


def score_records(sets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sets with e1RM and the two record flags as of when each was logged.

    ``sets``: athlete_id, set_id, session_id, exercise_id, set_type, weight_kg, reps, timestamp.
    ``sessions``: athlete_id, session_id, status, deleted_at.
    A set is a weight (e1RM) record when it is effective, above 0 and above every
    earlier effective set of its exercise whose session is not deleted, or was deleted
    only after the set was logged.
    """
    scored = _with_session(sets, sessions).select(
        "*",
        parse_instant(F.col("timestamp")).alias("_ts"),
        estimated_1rm(F.col("weight_kg"), F.col("reps")).alias("_e1rm"),
        is_effective(F.col("set_type")).alias("_eff"),
    ).withColumn("_chunk", F.date_trunc("month", F.col("_ts")))
    counts = F.col("_eff") & _not_deleted(F.col("_status"))
    keys = ["athlete_id", "exercise_id"]
    order = [F.col("_ts").asc_nulls_first(), F.col("set_id")]
    prefixed = _prefix_max(scored, keys, order, {
        "w": F.when(counts, F.col("weight_kg")),
        "e": F.when(counts, F.col("_e1rm")),
    })
    deleted = _deleted_history(scored)
    full = prefixed.join(deleted, ["athlete_id", "set_id"], "left")
    prior_w = F.greatest("prior_w", "_del_w")
    prior_e = F.greatest("prior_e", "_del_e")
    weight_pr = F.col("_eff") & (F.col("weight_kg") > 0) & (prior_w.isNull() | (F.col("weight_kg") > prior_w))
    e1rm_pr = F.col("_eff") & (F.col("_e1rm") > 0) & (prior_e.isNull() | (F.col("_e1rm") > prior_e))
    return full.select(
        *[c for c in sets.columns],
        F.col("_e1rm").alias("new_estimated_1rm"),
        F.coalesce(weight_pr, F.lit(False)).alias("new_is_weight_pr"),
        F.coalesce(e1rm_pr, F.lit(False)).alias("new_is_e1rm_pr"),
    )


def pr_detection(sets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every set's e1RM and whether it set a weight or e1RM record when it was logged."""
    scored = score_records(
        sets.select("athlete_id", "set_id", "session_id", "exercise_id", "set_type", "weight_kg", "reps", "timestamp"),
        sessions,
    )
    return scored.select(
        "athlete_id", "set_id", "exercise_id",
        F.col("new_estimated_1rm").alias("estimated_1rm"),
        F.col("new_is_weight_pr").alias("is_weight_pr"),
        F.col("new_is_e1rm_pr").alias("is_e1rm_pr"),
    )


def _differs(a: Column, b: Column) -> Column:
    return ~F.coalesce(a == b, F.lit(False))


def pr_restatement(fact_sets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Restate e1RM and record flags of every gold set from its corrected weight and reps.

    ``changed`` marks rows where any of the three differs from the stored value (null differs).
    """
    stored = fact_sets.select(
        "athlete_id", "set_id", "session_id", "exercise_id", "set_type", "weight_kg", "reps", "timestamp",
        F.col("estimated_1rm").alias("old_e1rm"), F.col("is_weight_pr").alias("old_wpr"),
        F.col("is_e1rm_pr").alias("old_epr"),
    )
    scored = score_records(stored, sessions)
    changed = (
        _differs(F.col("new_estimated_1rm"), F.col("old_e1rm"))
        | _differs(F.col("new_is_weight_pr"), F.col("old_wpr"))
        | _differs(F.col("new_is_e1rm_pr"), F.col("old_epr"))
    )
    return scored.select(
        "athlete_id", "set_id", "exercise_id",
        F.col("new_estimated_1rm").alias("estimated_1rm"),
        F.col("new_is_weight_pr").alias("is_weight_pr"),
        F.col("new_is_e1rm_pr").alias("is_e1rm_pr"),
        changed.alias("changed"),
    )


def _newest_first() -> list[Column]:
    return [F.col("_ts").desc_nulls_last(), F.col("set_id").desc()]


def _newest_sets(sets: DataFrame, scan: int | None) -> DataFrame:
    """The ``scan`` newest sets of every exercise (all for None), with their instant in ``_ts``.

    The rank filter lets Spark keep only the top rows of each key before the shuffle.
    """
    rows = sets.withColumn("_ts", parse_instant(F.col("timestamp")))
    if scan is None:
        return rows
    w = Window.partitionBy("athlete_id", "exercise_id").orderBy(*_newest_first())
    return rows.withColumn("_scan", F.row_number().over(w)).filter(F.col("_scan") <= scan)


def last_working_set(sets: DataFrame, sessions: DataFrame, scan: int | None = LAST_SET_SCAN) -> DataFrame:
    """Per exercise, the newest effective set outside deleted sessions among its ``scan`` newest sets.

    Newer warm-ups count towards the scan, so enough of them hide a working set;
    ``scan=None`` lifts the limit.  Only the sets within the scan are joined to their sessions.
    """
    effective = is_effective(F.col("set_type"))
    rows = _newest_sets(sets, scan).filter(effective)
    eligible = _with_session(rows, sessions).filter(_not_deleted(F.col("_status")))
    w2 = Window.partitionBy("athlete_id", "exercise_id").orderBy(*_newest_first())
    return eligible.withColumn("_pick", F.row_number().over(w2)).filter(F.col("_pick") == 1).select(
        "athlete_id", "exercise_id", "set_id", "session_id", "weight_kg", "reps", "timestamp"
    )


def session_slots(sessions: DataFrame, plan_days: DataFrame) -> DataFrame:
    """One row per session and slot of its plan day, with the slot's 0-based ``position``."""
    days = plan_days.select(
        "athlete_id", "plan_id", F.col("day_number").alias("plan_day_number"), "exercises"
    )
    joined = sessions.join(days, ["athlete_id", "plan_id", "plan_day_number"], "inner")
    return joined.select(
        *[c for c in sessions.columns], F.posexplode("exercises").alias("position", "slot")
    )


def last_working_set_asof(
    sets: DataFrame, sessions: DataFrame, plan_days: DataFrame, scan: int = LAST_SET_SCAN
) -> DataFrame:
    """For every session and exercise of its plan day, the last working set as of the session's start.

    An as-of lookup without pairing sessions with sets: session starts are merged into
    each exercise's set stream as probes.  A probe takes the last eligible set before it
    (``last(ignorenulls)``) and the running count of sets tells whether that set is among
    the ``scan`` newest before the start.  Both scans run per monthly chunk plus a small
    prefix over chunk summaries.  Session status is taken as it is now.
    """
    probes = (
        session_slots(sessions.select("athlete_id", "session_id", "plan_id", "plan_day_number", "started_at"),
                      plan_days)
        .select("athlete_id", "session_id", F.col("slot.exercise_id").alias("exercise_id"),
                parse_instant(F.col("started_at")).alias("_ts"))
        .filter(F.col("_ts").isNotNull() & F.col("exercise_id").isNotNull())
        .distinct()
    )
    stream = _with_session(sets, sessions).select(
        "athlete_id", "exercise_id", "set_id", "session_id", "weight_kg", "reps", "timestamp",
        parse_instant(F.col("timestamp")).alias("_ts"),
        (is_effective(F.col("set_type")) & _not_deleted(F.col("_status"))).alias("_ok"),
    ).filter(F.col("_ts").isNotNull())
    hit = F.struct("set_id", "session_id", "weight_kg", "reps", "timestamp")
    set_rows = stream.select(
        "athlete_id", "exercise_id", "_ts", F.lit(1).alias("_kind"), "set_id",
        F.lit(None).cast("string").alias("_probe"), F.when(F.col("_ok"), hit).alias("_hit"),
    )
    probe_rows = probes.select(
        "athlete_id", "exercise_id", "_ts", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("set_id"),
        F.col("session_id").alias("_probe"), F.lit(None).cast(set_rows.schema["_hit"].dataType).alias("_hit"),
    )
    both = set_rows.unionByName(probe_rows)
    # Probes sort before sets of the same instant, so only strictly earlier sets count.
    both = both.withColumn("_chunk", F.date_trunc("month", F.col("_ts")))
    keys = ["athlete_id", "exercise_id"]
    order = [F.col("_ts"), F.col("_kind"), F.col("set_id")]
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    is_set = F.col("_kind") == 1
    counted = (
        both.withColumn("_n", F.sum(is_set.cast("long")).over(within))
        .withColumn("_hit_n", F.when(F.col("_hit").isNotNull(), F.col("_n")))
        .withColumn("_last", F.last(F.when(F.col("_hit").isNotNull(),
                                           F.struct(F.col("_hit_n").alias("n"), F.col("_hit").alias("hit"))),
                                    ignorenulls=True).over(within))
    )
    chunks = counted.groupBy(*keys, "_chunk").agg(
        F.sum(is_set.cast("long")).alias("_cn"),
        F.max_by(F.struct(F.col("_hit_n").alias("n"), F.col("_hit").alias("hit")),
                 F.when(F.col("_hit").isNotNull(), F.col("_hit_n"))).alias("_clast"),
    )
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*_UNBOUNDED_BEFORE)
    chunks = chunks.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_offset"),
        F.last(F.when(F.col("_clast.hit").isNotNull(), F.struct(
            F.col("_clast.n").alias("n"), F.col("_clast.hit").alias("hit"), F.col("_chunk").alias("chunk"),
        )), ignorenulls=True).over(earlier).alias("_prev"),
    )
    # The running count of an earlier chunk's hit needs that chunk's own offset.
    offsets = chunks.select(*keys, F.col("_chunk").alias("_pchunk"), F.col("_offset").alias("_poffset"))
    at_probe = (
        counted.filter(F.col("_kind") == 0)
        .join(chunks, [*keys, "_chunk"], "left")
        .withColumn("_pchunk", F.col("_prev.chunk"))
        .join(offsets, [*keys, "_pchunk"], "left")
    )
    mine = F.col("_last")
    prev = F.col("_prev")
    global_n_probe = F.col("_offset") + F.coalesce(F.col("_n"), F.lit(0))
    pick = F.when(mine.isNotNull(), F.struct(
        (F.col("_offset") + mine["n"]).alias("gn"), mine["hit"].alias("hit")
    )).otherwise(F.when(prev.isNotNull(), F.struct(
        (F.col("_poffset") + prev["n"]).alias("gn"), prev["hit"].alias("hit")
    )))
    result = at_probe.select(*keys, F.col("_probe").alias("session_id"), pick.alias("_p"), global_n_probe.alias("_gp"))
    within_scan = (F.col("_gp") - F.col("_p.gn")) < scan
    return result.filter(F.col("_p").isNotNull() & within_scan).select(
        "athlete_id", "session_id", "exercise_id",
        F.col("_p.hit.set_id").alias("set_id"),
        F.col("_p.hit.weight_kg").alias("weight_kg"),
        F.col("_p.hit.reps").alias("reps"),
        F.col("_p.hit.timestamp").alias("timestamp"),
    )


def exercise_history(sets: DataFrame, sessions: DataFrame, scan: int = HISTORY_SCAN, keep: int = HISTORY_KEEP) -> DataFrame:
    """Recent history per exercise: of its ``scan`` newest sets, drop warm-ups and deleted sessions, keep ``keep``."""
    working = ~F.coalesce(F.col("set_type").isin(WARMUP_TYPES), F.lit(False))
    top = _newest_sets(sets, scan).filter(working)
    kept = _with_session(top, sessions).filter(_not_deleted(F.col("_status")))
    w = Window.partitionBy("athlete_id", "exercise_id").orderBy(*_newest_first())
    ranked = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= keep)
    return ranked.select(
        "athlete_id", "exercise_id", F.col("rank").cast("int").alias("rank"), "set_id", "session_id", "weight_kg",
        "reps", "rir", "set_type", "is_weight_pr", "is_e1rm_pr", "estimated_1rm", "timestamp",
    )


def _warmup(weight: Column, share_reps: tuple[float, str]) -> tuple[Column, Column]:
    share, reps = share_reps
    ok = weight.isNotNull() & (weight > 0)
    return (
        F.when(ok, snap(scaled(weight, share))),
        F.when(ok, F.lit(reps)),
    )


def warmup_loads(last_sets: DataFrame) -> DataFrame:
    """Warm-up weights from the last working weight: 50 % for 5-7 reps and 75 % for 3-5, snapped to 2.5 kg."""
    w = F.col("weight_kg")
    w50, r50 = _warmup(w, WARMUP_50)
    w75, r75 = _warmup(w, WARMUP_75)
    return last_sets.select(
        "athlete_id", "exercise_id", w.alias("last_weight_kg"),
        w50.alias("warmup_50_kg"), r50.alias("warmup_50_reps"), w75.alias("warmup_75_kg"), r75.alias("warmup_75_reps"),
    )


def suggestion(weight: Column, reps: Column, target_reps: Column) -> tuple[Column, Column]:
    """Suggested weight and reps from a last set and a slot's rep range.

    Add 2.5 kg (snapped) when the last set reached the top of the range, else repeat
    the last weight unsnapped.  Suggested reps are the last reps as text, null for 0.
    """
    target = rep_target(target_reps)
    reached = (reps != 0) & (target != 0) & (reps >= target)
    grow = F.coalesce(reached, F.lit(False))
    w = F.when(grow, snap(weight.cast("decimal(20,6)") + F.lit(SNAP_KG).cast("decimal(20,6)"))).otherwise(weight)
    r = F.when(reps != 0, reps.cast("string"))
    return w, r


def plan_slots(plan_days: DataFrame) -> DataFrame:
    """Every exercise entry of every plan day."""
    return plan_days.select(
        "athlete_id", "plan_id", "day_number", F.posexplode("exercises").alias("position", "slot")
    ).select(
        "athlete_id", "plan_id", "day_number", "position",
        F.col("slot.order").alias("slot_order"), F.col("slot.exercise_id").alias("exercise_id"),
        F.col("slot.target_reps").alias("target_reps"),
    )


def load_suggestion(plan_days: DataFrame, last_sets: DataFrame) -> DataFrame:
    """Next-session load per plan slot from the exercise's last working set."""
    slots = plan_slots(plan_days)
    last = last_sets.select("athlete_id", "exercise_id", F.col("weight_kg").alias("_w"), F.col("reps").alias("_r"))
    joined = slots.join(last, ["athlete_id", "exercise_id"], "left")
    w, r = suggestion(F.col("_w"), F.col("_r"), F.col("target_reps"))
    return joined.select(
        "athlete_id", "plan_id", "day_number", "slot_order", "exercise_id", "target_reps",
        w.alias("suggested_weight_kg"), r.alias("suggested_reps"),
    )


def session_prescription(
    sessions: DataFrame, plan_days: DataFrame, exercises: DataFrame, sets: DataFrame
) -> DataFrame:
    """One prescription per session and slot of its plan day: targets, exercise attributes,
    last working weight as of the session's start, warm-ups and suggested load."""
    slots = session_slots(sessions.select("athlete_id", "session_id", "plan_id", "plan_day_number"), plan_days)
    slots = slots.select(
        "athlete_id", "session_id", F.col("position").cast("int").alias("position"),
        F.col("slot.exercise_id").alias("exercise_id"),
        F.coalesce(F.col("slot.order"), F.lit(0)).alias("order"),
        F.coalesce(F.col("slot.target_sets"), F.lit(0)).alias("target_sets"),
        F.coalesce(F.col("slot.target_reps"), F.lit("")).alias("target_reps"),
        F.coalesce(F.col("slot.set_type"), F.lit("working")).alias("set_type"),
    )
    ex = exercises.select(
        "athlete_id", "exercise_id", "name", "is_unilateral", "weak_side", "has_plate_calculator",
        "rest_timer_seconds", "notes", "machine_settings", "replacement_exercise_ids",
    )
    asof = last_working_set_asof(sets, sessions, plan_days).select(
        "athlete_id", "session_id", "exercise_id", F.col("weight_kg").alias("_w"), F.col("reps").alias("_r")
    )
    joined = slots.join(ex, ["athlete_id", "exercise_id"], "left").join(
        asof, ["athlete_id", "session_id", "exercise_id"], "left"
    )
    w50, r50 = _warmup(F.col("_w"), WARMUP_50)
    w75, r75 = _warmup(F.col("_w"), WARMUP_75)
    warm = F.when(
        F.col("_w").isNotNull() & (F.col("_w") > 0),
        F.struct(
            F.struct(w50.alias("weight_kg"), r50.alias("reps")).alias("warmup_50"),
            F.struct(w75.alias("weight_kg"), r75.alias("reps")).alias("warmup_75"),
        ),
    )
    sw, sr = suggestion(F.col("_w"), F.col("_r"), F.col("target_reps"))
    return joined.select(
        "athlete_id", "session_id", "position", "exercise_id",
        F.coalesce("name", F.lit("")).alias("name"),
        "order", "target_sets", "target_reps", "set_type",
        F.coalesce("is_unilateral", F.lit(False)).alias("is_unilateral"),
        "weak_side",
        F.coalesce("has_plate_calculator", F.lit(False)).alias("has_plate_calculator"),
        F.coalesce("rest_timer_seconds", F.lit(DEFAULT_REST_SECONDS)).alias("rest_timer_seconds"),
        "notes",
        warm.alias("warmup"),
        F.col("_w").alias("last_working_weight_kg"),
        sw.alias("suggested_weight_kg"),
        sr.alias("suggested_reps"),
        "machine_settings",
        F.coalesce("replacement_exercise_ids", F.array().cast("array<string>")).alias("replacement_exercise_ids"),
    )


_KG = "decimal(20,4)"


def plate_loading(prescriptions: DataFrame, exercises: DataFrame, equipment: DataFrame) -> DataFrame:
    """Plates per side for every barbell prescription, greedily from the athlete's own plates.

    The inventory is one sorted array per athlete (bounded by the athlete's equipment
    list); the greedy fill is an ``aggregate`` fold in exact decimal arithmetic.
    """
    live = equipment.filter(~F.coalesce(F.col("is_archived"), F.lit(False)))
    bars = live.filter(F.col("weight_kg").isNotNull()).select(
        "athlete_id", F.col("equipment_id").alias("default_bar_id"), F.col("weight_kg").alias("bar_kg")
    )
    plates = (
        live.filter((F.col("equipment_type") == "plate") & (F.col("weight_kg") > 0) & (F.col("quantity") >= 2))
        .groupBy("athlete_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            (-F.col("weight_kg").cast(_KG)).alias("neg"), F.floor(F.col("quantity") / 2).cast("int").alias("pairs"),
        ))).alias("_inv"))
    )
    ex = exercises.select("athlete_id", "exercise_id", "default_bar_id")
    rows = (
        prescriptions.filter(F.col("has_plate_calculator") == F.lit(True))
        .join(ex, ["athlete_id", "exercise_id"], "inner")
        .join(bars, ["athlete_id", "default_bar_id"], "inner")
        .join(plates, "athlete_id", "left")
    )
    target = F.coalesce("suggested_weight_kg", "last_working_weight_kg", F.lit(0.0))
    need = ((target.cast(_KG) - F.col("bar_kg").cast(_KG)) / F.lit(2)).cast(_KG)
    zero = F.lit(0).cast(_KG)
    start = F.struct(need.alias("left"), F.array().cast("array<double>").alias("taken"))

    def take(acc, plate):
        w = (-plate["neg"]).cast(_KG)
        fits = F.floor(acc["left"] / w).cast("int")
        k = F.greatest(F.least(plate["pairs"], fits), F.lit(0))
        return F.struct(
            (acc["left"] - w * k).cast(_KG).alias("left"),
            F.concat(acc["taken"], F.array_repeat(w.cast("double"), k)).alias("taken"),
        )

    inventory = F.coalesce(F.col("_inv"), F.array().cast(plates.schema["_inv"].dataType))
    filled = F.aggregate(inventory, start, take)
    positive = need > zero
    per_side = F.when(positive, filled["taken"]).otherwise(F.array().cast("array<double>"))
    load = F.aggregate(per_side, F.lit(0.0).cast(_KG), lambda a, p: (a + p.cast(_KG)).cast(_KG))
    remainder = F.when(positive, F.round(need - load, 2)).otherwise(zero)
    return rows.select(
        "athlete_id", "session_id", "position", "bar_kg",
        target.alias("target_kg"),
        per_side.alias("per_side"),
        (F.col("bar_kg").cast(_KG) + load * 2).cast("double").alias("total_kg"),
        remainder.cast("double").alias("remainder_kg"),
    )


def planned_vs_logged(prescriptions: DataFrame, sets: DataFrame) -> DataFrame:
    """Planned set numbers of each prescription matched to logged sets; unmatched logged sets are extras.

    Planned row ``n`` of the k-th slot (by position) of an exercise in a session that
    plans an ``n``-th set takes the k-th logged set with ``set_order = n`` (by timestamp,
    then id), so every logged set is used at most once.
    """
    planned = prescriptions.select(
        "athlete_id", "session_id", "exercise_id", "position",
        F.explode(F.when(F.col("target_sets") > 0, F.sequence(F.lit(1), F.col("target_sets")))
                  .otherwise(F.array().cast("array<int>"))).alias("set_number"),
    )
    k = Window.partitionBy("athlete_id", "session_id", "exercise_id", "set_number").orderBy("position")
    planned = planned.withColumn("_k", F.row_number().over(k))
    wanted = prescriptions.select("athlete_id", "session_id", "exercise_id").distinct()
    logged = sets.join(wanted, ["athlete_id", "session_id", "exercise_id"], "left_semi").select(
        "athlete_id", "session_id", "exercise_id", "set_id", "set_order", "weight_kg", "reps",
        parse_instant(F.col("timestamp")).alias("_ts"),
    )
    j = Window.partitionBy("athlete_id", "session_id", "exercise_id", "set_order").orderBy(
        F.col("_ts").asc_nulls_last(), "set_id"
    )
    logged = logged.withColumn("_k", F.row_number().over(j)).withColumnRenamed("set_order", "set_number")
    matched = planned.join(logged, ["athlete_id", "session_id", "exercise_id", "set_number", "_k"], "full")
    kind = F.when(F.col("position").isNotNull(), F.lit("planned")).otherwise(F.lit("extra"))
    return matched.select(
        "athlete_id", "session_id", "exercise_id", kind.alias("kind"),
        F.col("set_number").cast("int").alias("set_number"), "set_id", "weight_kg", "reps",
    )


def session_progress(prescriptions: DataFrame, sets: DataFrame) -> DataFrame:
    """Logged against target sets per slot (warm-ups counted), marking the slot the athlete is on."""
    logged = sets.groupBy("athlete_id", "session_id", "exercise_id").agg(F.count(F.lit(1)).alias("logged_sets"))
    rows = prescriptions.select("athlete_id", "session_id", "position", "exercise_id", "target_sets").join(
        logged, ["athlete_id", "session_id", "exercise_id"], "left"
    ).withColumn("logged_sets", F.coalesce("logged_sets", F.lit(0).cast("long")))
    rows = rows.withColumn("done", F.col("logged_sets") >= F.col("target_sets"))
    per_session = Window.partitionBy("athlete_id", "session_id")
    first_open = F.min(F.when(~F.col("done"), F.col("position"))).over(per_session)
    first = F.min("position").over(per_session)
    current = F.col("position") == F.coalesce(first_open, first)
    return rows.select(
        "athlete_id", "session_id", "position", "exercise_id", "target_sets", "logged_sets", "done",
        current.alias("is_current"),
    )


def exercise_swap(prescriptions: DataFrame, exercises: DataFrame) -> DataFrame:
    """Each slot's replacement exercises that exist, unarchived, in the athlete's catalog, in listed order."""
    options = prescriptions.select(
        "athlete_id", "session_id", "position",
        F.posexplode("replacement_exercise_ids").alias("replacement_position", "replacement_exercise_id"),
    )
    live = exercises.filter(~F.coalesce(F.col("is_archived"), F.lit(False))).select(
        "athlete_id", F.col("exercise_id").alias("replacement_exercise_id"),
        F.col("name").alias("replacement_name"), "muscle_group",
    )
    return options.join(live, ["athlete_id", "replacement_exercise_id"], "inner").select(
        "athlete_id", "session_id", "position", F.col("replacement_position").cast("int").alias("replacement_position"),
        "replacement_exercise_id", "replacement_name", "muscle_group",
    )


def apply_exercise_swaps(prescriptions: DataFrame, exercises: DataFrame) -> DataFrame:
    """Each available replacement put into its prescription slot, one row per slot and replacement.

    The exercise's own attributes come from the replacement; targets, warm-up, suggested load and
    machine settings stay the slot's.
    """
    slots = prescriptions.select(
        "athlete_id", "session_id", "position", F.col("exercise_id").alias("original_exercise_id"), "order",
        "target_sets", "target_reps", "set_type", "warmup", "last_working_weight_kg", "suggested_weight_kg",
        "suggested_reps", "machine_settings",
        F.posexplode("replacement_exercise_ids").alias("replacement_position", "exercise_id"),
    )
    live = exercises.filter(~F.coalesce(F.col("is_archived"), F.lit(False))).select(
        "athlete_id", "exercise_id", F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("is_unilateral", F.lit(False)).alias("is_unilateral"), "weak_side",
        F.coalesce("has_plate_calculator", F.lit(False)).alias("has_plate_calculator"),
        F.coalesce("rest_timer_seconds", F.lit(DEFAULT_REST_SECONDS)).alias("rest_timer_seconds"),
        F.when(F.col("notes") != "", F.col("notes")).alias("notes"),
        F.coalesce("replacement_exercise_ids", F.array().cast("array<string>")).alias("replacement_exercise_ids"),
    )
    return slots.join(live, ["athlete_id", "exercise_id"]).select(
        "athlete_id", "session_id", "position", "replacement_position", "original_exercise_id", "exercise_id", "name",
        "order", "target_sets", "target_reps", "set_type", "is_unilateral", "weak_side", "has_plate_calculator",
        "rest_timer_seconds", "notes", "warmup", "last_working_weight_kg", "suggested_weight_kg", "suggested_reps",
        "machine_settings", "replacement_exercise_ids",
    )


def number_requests(requests: DataFrame) -> DataFrame:
    """Number each athlete's requests from 0 in the order they apply (column ``seq``).

    Requests are numbered within days, and the days before are added up, so that a busy athlete is spread over tasks.
    """
    order = Window.partitionBy("athlete_id", "_day").orderBy("received_at", "request_id")
    days = requests.groupBy("athlete_id", F.to_date("received_at").alias("_day")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("athlete_id").orderBy("_day").rowsBetween(*_UNBOUNDED_BEFORE)
    days = days.select("athlete_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = requests.withColumn("_day", F.to_date("received_at")).join(days, ["athlete_id", "_day"])
    return numbered.withColumn("seq", (F.row_number().over(order) - 1 + F.col("_before")).cast("int")).drop("_day", "_before")


EDITABLE_FIELDS = {"weight_kg": "double", "reps": "int", "rir": "int", "set_type": "string"}
# Moments are the numbers of an athlete's requests; none reaches the last.
QUEUE_LEVELS = 31
END_OF_QUEUE = (1 << (QUEUE_LEVELS - 1)) - 1


def set_versions(events: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets after each event that changes their values, in ``seq`` order, each event seeing those before it.

    ``events``: athlete_id, set_id, seq and ``changed``, the new field values as text; a field that is there with
    null becomes null.  A changed weight or repetition count, and any edit (``is_edit``), computes e1RM anew.
    """
    own = Window.partitionBy("athlete_id", "set_id").orderBy("seq")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    rows = events.join(sets.select(
        "athlete_id", "set_id", "session_id", "exercise_id", "estimated_1rm", *EDITABLE_FIELDS
    ), ["athlete_id", "set_id"])

    def now(field: str, dtype: str) -> Column:
        sent = F.struct(F.try_element_at("changed", F.lit(field)).try_cast(dtype).alias("value"))
        last = F.last(F.when(F.map_contains_key("changed", field), sent), ignorenulls=True).over(so_far)
        return F.coalesce(last, F.struct(F.col(field).alias("value")))["value"].alias(field)

    reloads = F.col("is_edit") | F.map_contains_key("changed", "weight_kg") | F.map_contains_key("changed", "reps")
    after = rows.select(
        *events.columns, "session_id", "exercise_id", F.col("estimated_1rm").alias("_stored_e1rm"),
        *[now(f, t) for f, t in EDITABLE_FIELDS.items()],
        F.max(reloads).over(so_far).alias("_reloaded"), F.lead("seq").over(own).alias("next_seq"),
    )
    e1rm = F.when(F.col("_reloaded"), estimated_1rm(F.col("weight_kg"), F.col("reps"))).otherwise(F.col("_stored_e1rm"))
    return after.withColumn("estimated_1rm", e1rm).drop("_reloaded", "_stored_e1rm", "changed")


def flag_records(points: DataFrame, spans: DataFrame, lasting: DataFrame) -> DataFrame:
    """Whether each scored set beats every effective set of its exercise that counts at that moment.

    ``points`` have athlete_id, exercise_id, seq, set_type, weight_kg and estimated_1rm.  Values that count only for a while are in
    ``spans`` (athlete_id, exercise_id, first, end, weight_kg, estimated_1rm): for the moments ``first`` to ``end - 1``.
    Values that always count are in ``lasting``, which has one maximum for each exercise.  A span is kept
    as one maximum for each of the few blocks that cover it, so moments and spans never meet in pairs.
    """
    key = ["athlete_id", "exercise_id"]
    best = [F.max("_w").alias("_w"), F.max("_e").alias("_e")]
    blocks = spans.filter("first < end").select(
        *key, F.col("weight_kg").alias("_w"), F.col("estimated_1rm").alias("_e"), 
        F.inline(_covering_blocks(F.col("first"), F.col("end"), QUEUE_LEVELS)),
    ).groupBy(*key, "_level", "_block").agg(*best)
    asked = points.select(*key, "seq", F.explode(F.sequence(F.lit(0), F.lit(QUEUE_LEVELS - 1))).alias("_level"))
    passing = asked.withColumn("_block", F.expr("shiftright(seq, _level)")).join(blocks, [*key, "_level", "_block"])
    passing = passing.groupBy(*key, "seq").agg(*best)
    always = lasting.select(*key, F.col("weight_kg").alias("_always_w"), F.col("estimated_1rm").alias("_always_e"))
    rows = points.join(passing, [*key, "seq"], "left").join(always, key, "left")

    def beats(value: str, *others: str) -> Column:
        return F.coalesce(is_effective(F.col("set_type")) & (F.col(value) > F.greatest(F.lit(0.0), *others)), F.lit(False))

    return rows.select(
        *points.columns, beats("weight_kg", "_w", "_always_w").alias("is_weight_pr"),
        beats("estimated_1rm", "_e", "_always_e").alias("is_e1rm_pr"),
    )


def standing_spans(versions: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When the values of effective sets count: spans of those that change, and the lasting maxima of all others.

    ``sets`` have ``until``, the request that removes the set (null for none), and ``passing``, true for sets to be listed
    among the spans in any case.  A request sees the values before it.  So a version that starts with one request and ends
    with another counts from the next request on, up to and with the other.
    """
    value = ["athlete_id", "session_id", "exercise_id", "weight_kg", "estimated_1rm"]
    first = versions.groupBy("athlete_id", "set_id").agg(F.min("seq").alias("_first"))
    stored = sets.filter(is_effective(F.col("set_type"))).join(first, ["athlete_id", "set_id"], "left")
    stored = stored.withColumn("_end", F.least("_first", "until"))
    lasting = stored.filter("_end IS NULL AND NOT passing").groupBy("athlete_id", "exercise_id").agg(
        F.max("weight_kg").alias("weight_kg"), F.max("estimated_1rm").alias("estimated_1rm")
    )
    end = lambda seq: F.coalesce(seq + 1, F.lit(END_OF_QUEUE)).alias("end")
    before = stored.filter("_end IS NOT NULL OR passing").select(*value, F.lit(0).alias("first"), end(F.col("_end")))
    later = versions.filter(is_effective(F.col("set_type"))).join(
        sets.select("athlete_id", "set_id", "until"), ["athlete_id", "set_id"]
    ).select(*value, (F.col("seq") + 1).alias("first"), end(F.least("next_seq", "until")))
    return before.unionByName(later), lasting


def set_edits(requests: DataFrame) -> DataFrame:
    """Numbered edit requests of sets whose body is an object with a field that can be edited, as events."""
    changed = F.map_filter(json_object(F.col("body"), "MAP<STRING, STRING>"), lambda k, _v: k.isin(list(EDITABLE_FIELDS)))
    edits = requests.filter((F.col("http_method") == "PUT") & (F.col("resource") == "/api/sessions/{id}/sets/{sid}"))
    return edits.select(
        "request_id", "athlete_id", "seq", F.col("path_id").alias("session_id"), F.col("path_sid").alias("set_id"),
        changed.alias("changed"), F.lit(True).alias("is_edit"),
    ).filter(F.size("changed") > 0)


def set_edit_rescore(
    requests: DataFrame, sets: DataFrame, sessions: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda rows, _name: rows
) -> DataFrame:
    """Sets of open sessions as edit requests leave them, scored against the exercise's history at that moment.

    Requests are ``PUT /api/sessions/{id}/sets/{sid}`` with a JSON object that has any of the editable fields; the set must
    be in that session and the session in progress.  An athlete's requests apply in order, each seeing all sets as earlier ones
    left them.  A flag needs the new value above every effective set of the exercise in sessions that are not
    deleted, later sets and the set itself before the edit included.  One row per edited set, from its last request.
    ``keep`` may write a table that is read in several places, under a name, and return it read back.
    """
    sets = keep(sets.select("athlete_id", "session_id", "set_id", "exercise_id", "estimated_1rm", *EDITABLE_FIELDS), "sets")
    sessions = keep(sessions.select("athlete_id", "session_id", "status"), "sessions")
    open_sessions = sessions.filter(F.col("status") == "in_progress").select("athlete_id", "session_id")
    edits = keep(set_edits(number_requests(requests)).join(open_sessions, ["athlete_id", "session_id"], "left_semi"), "edits")
    edited = keep(sets.join(edits.select("athlete_id", "set_id"), ["athlete_id", "set_id"], "left_semi"), "edited_sets")
    edits = edits.join(edited.select("athlete_id", "session_id", "set_id"), ["athlete_id", "session_id", "set_id"], "left_semi")
    versions = keep(set_versions(edits.drop("session_id"), edited), "set_versions")
    gone = sessions.filter(F.col("status") == "deleted").select("athlete_id", "session_id")

    def counting(rows: DataFrame) -> DataFrame:
        return rows.join(gone, ["athlete_id", "session_id"], "left_anti").select(
            "*", F.lit(None).cast("int").alias("until"), F.lit(False).alias("passing")
        )

    # Only edited sets have values that pass; lasting ones matter for the exercises of edited sets alone.
    rivals = sets.join(versions.select("athlete_id", "exercise_id"), ["athlete_id", "exercise_id"], "left_semi")
    spans, _ = standing_spans(versions, counting(edited))
    _, lasting = standing_spans(versions, counting(rivals))
    last = versions.filter("next_seq IS NULL")
    return flag_records(last, spans, lasting).select(
        "athlete_id", "set_id", "request_id", "weight_kg", "reps", "rir", "set_type", "estimated_1rm", "is_weight_pr", "is_e1rm_pr"
    )
