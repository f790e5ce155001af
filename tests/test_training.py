"""Training logic: e1RM arithmetic, record detection and the history lookups."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from liftlake.functions.training import estimated_1rm, rep_target, snap
from liftlake.operators import training

SETS_SCHEMA = (
    "athlete_id BIGINT, set_id STRING, session_id STRING, exercise_id STRING, set_type STRING, "
    "set_order INT, weight_kg DOUBLE, reps INT, rir INT, is_weight_pr BOOLEAN, is_e1rm_pr BOOLEAN, "
    "estimated_1rm DOUBLE, timestamp STRING"
)
SESSIONS_SCHEMA = "athlete_id BIGINT, session_id STRING, status STRING, deleted_at STRING, started_at STRING"


def decimal_e1rm(weight: float, reps: int) -> float:
    """e1RM with 28-digit decimal arithmetic, rounded half to even to 0.01."""
    if weight <= 0 or reps <= 0:
        return 0.0
    value = Decimal(str(weight)) * (1 + Decimal(reps) / 30)
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_e1rm_matches_decimal_arithmetic_on_a_grid(spark):
    weights = [x / 4 for x in range(0, 2001)] + [62.25, 101.25, 61.3, 0.01, 499.99]
    grid = [(w, r) for w in weights for r in range(0, 31)]
    df = spark.createDataFrame(grid, "w DOUBLE, r INT").select("w", "r", estimated_1rm(F.col("w"), F.col("r")).alias("e"))
    got = {(row.w, row.r): row.e for row in df.collect()}
    bad = [(w, r, got[(w, r)], decimal_e1rm(w, r)) for w, r in grid if got[(w, r)] != decimal_e1rm(w, r)]
    assert not bad[:10]


def test_e1rm_known_values(spark):
    rows = [(100.0, 5, 116.67), (62.25, 5, 72.63), (62.25, 7, 76.77), (101.25, 5, 118.12), (105.0, 2, 112.0),
            (0.0, 5, 0.0), (100.0, 0, 0.0), (None, 5, 0.0), (-2.5, 5, 0.0)]
    df = spark.createDataFrame(rows, "w DOUBLE, r INT, want DOUBLE")
    out = df.select(estimated_1rm(F.col("w"), F.col("r")).alias("e"), "want").collect()
    assert [r.e for r in out] == [r.want for r in out]


def test_snap_rounds_half_to_even(spark):
    df = spark.createDataFrame([(31.25,), (46.875,), (33.75,), (52.5,), (50.625,)], "x DOUBLE")
    assert [r.s for r in df.select(snap(F.col("x")).alias("s")).collect()] == [30.0, 47.5, 35.0, 52.5, 50.0]


def test_rep_target(spark):
    texts = ["8-10", "8", "AMRAP", "8-", "8+", "", " 6 - 8 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r.v for r in df.select(rep_target(F.col("t")).alias("v")).collect()] == [10, 8, None, None, None, None, 8, None]


def _set(sid, session, ts, weight, reps, set_type="working", exercise="ex1", athlete=1):
    return (athlete, sid, session, exercise, set_type, 1, weight, reps, None, None, None, None, ts)


def _flags(spark, sets, sessions):
    s = spark.createDataFrame(sets, SETS_SCHEMA)
    ses = spark.createDataFrame(sessions, SESSIONS_SCHEMA)
    out = training.pr_detection(s, ses).collect()
    return {r.set_id: (r.estimated_1rm, r.is_weight_pr, r.is_e1rm_pr) for r in out}


T = "2025-03-01T10:00:{:02d}+00:00"


@pytest.mark.parametrize(
    "first, second, want",
    [
        ((100.0, 5), (105.0, 2), (112.0, True, False)),
        ((100.0, 5), (100.0, 8), (126.67, False, True)),
        ((100.0, 5), (110.0, 6), (132.0, True, True)),
        ((100.0, 5), (90.0, 4), (102.0, False, False)),
    ],
)
def test_record_flags_against_one_earlier_set(spark, first, second, want):
    sets = [_set("a", "s1", T.format(1), *first), _set("b", "s1", T.format(2), *second)]
    flags = _flags(spark, sets, [(1, "s1", "completed", None, None)])
    assert flags["a"] == (116.67, True, True)
    assert flags["b"] == want


def test_warmups_get_e1rm_but_no_flag_and_are_no_history(spark):
    sets = [_set("w", "s1", T.format(1), 200.0, 10, "warmup_50"), _set("a", "s1", T.format(2), 100.0, 5)]
    flags = _flags(spark, sets, [(1, "s1", "completed", None, None)])
    assert flags["w"] == (266.67, False, False)
    assert flags["a"] == (116.67, True, True)


def test_deleted_session_counts_until_its_deletion(spark):
    # 120 kg in A; 110 kg in B; A deleted; 115 kg in B: 110 is no record, 115 is.
    sets = [
        _set("a1", "A", "2025-03-01T10:00:00+00:00", 120.0, 5),
        _set("b1", "B", "2025-03-03T10:00:00+00:00", 110.0, 5),
        _set("b2", "B", "2025-03-05T10:00:00+00:00", 115.0, 5),
    ]
    sessions = [(1, "A", "deleted", "2025-03-04T00:00:00+00:00", None), (1, "B", "completed", None, None)]
    flags = _flags(spark, sets, sessions)
    assert flags["b1"][1] is False
    assert flags["b2"][1] is True


def test_deleted_session_without_time_never_counts(spark):
    sets = [_set("a1", "A", T.format(1), 120.0, 5), _set("b1", "B", T.format(2), 110.0, 5)]
    flags = _flags(spark, sets, [(1, "A", "deleted", None, None), (1, "B", "completed", None, None)])
    assert flags["b1"][1] is True


def test_first_set_at_zero_is_no_record(spark):
    flags = _flags(spark, [_set("a", "s", T.format(1), 0.0, 5)], [(1, "s", "completed", None, None)])
    assert flags["a"] == (0.0, False, False)


def brute_force_flags(sets, sessions):
    """Record flags straight from the definition, pairwise (small inputs only)."""
    ses = {(r[0], r[1]): r for r in sessions}

    def parse(t):
        return dt.datetime.fromisoformat(t) if t else None

    out = {}
    for s in sets:
        e = decimal_e1rm(s[6] or 0, s[7] or 0) if s[6] is not None and s[7] is not None else 0.0
        eff = s[4] in ("working", "backoff")
        if not eff:
            out[s[1]] = (e, False, False)
            continue
        ts = parse(s[12])
        hw, he = [], []
        for h in sets:
            if h[0] != s[0] or h[3] != s[3] or h[4] not in ("working", "backoff"):
                continue
            if not ((parse(h[12]), h[1]) < (ts, s[1])):
                continue
            sess = ses.get((h[0], h[2]))
            status = sess[2] if sess else None
            if status == "deleted":
                deleted_at = parse(sess[3]) if sess[3] else None
                if deleted_at is None or not deleted_at > ts:
                    continue
            if h[6] is not None:
                hw.append(h[6])
            he.append(decimal_e1rm(h[6] or 0, h[7] or 0) if h[6] is not None and h[7] is not None else 0.0)
        w = s[6]
        out[s[1]] = (e, w is not None and w > 0 and all(w > x for x in hw), e > 0 and all(e > x for x in he))
    return out


def test_record_flags_match_brute_force_on_random_history(spark):
    import random

    rnd = random.Random(7)
    sets, sessions = [], []
    for k in range(12):
        status = rnd.choice(["completed", "completed", "deleted", "in_progress"])
        day = 1 + k * 2
        deleted_at = f"2025-03-{min(day + rnd.choice([0, 1, 3, 9]), 28):02d}T12:00:00+00:00" if status == "deleted" else None
        sessions.append((1, f"s{k}", status, rnd.choice([deleted_at, deleted_at, None]), None))
        for j in range(5):
            ts = f"2025-03-{day:02d}T10:{rnd.choice([0, 1, 2, 5]):02d}:00+00:00"
            sets.append(_set(f"x{k}_{j}", f"s{k}", ts, rnd.choice([60.0, 62.5, 70.0, 80.0, None, 0.0]),
                             rnd.choice([1, 5, 8, 0]), rnd.choice(["working", "backoff", "warmup_50"]),
                             rnd.choice(["e1", "e2"])))
    assert _flags(spark, sets, sessions) == brute_force_flags(sets, sessions)


def test_record_flags_match_brute_force_when_many_sessions_go_on_one_day(spark):
    import random

    rnd = random.Random(11)
    sets, sessions = [], []
    for k in range(40):
        gone = rnd.choice(["2025-07-01T18:00:00+00:00", "2025-07-01T18:30:00+00:00", "2025-05-20T10:05:00+00:00", None])
        sessions.append((1, f"s{k}", "deleted" if gone else "completed", gone, None))
        day = dt.date(2025, 3, 1) + dt.timedelta(days=rnd.randrange(123))
        for j in range(3):
            ts = f"{day}T{rnd.choice([10, 18])}:{rnd.choice([0, 5, 20, 40]):02d}:00+00:00"
            sets.append(_set(f"x{k}_{j}", f"s{k}", ts, rnd.choice([60.0, 70.0, 80.0, 90.0]), rnd.choice([1, 5, 8])))
    for j, minute in enumerate([0, 15, 30, 45]):
        sets.append(_set(f"y{j}", "s0", f"2025-07-01T18:{minute:02d}:00+00:00", 85.0 + j, 5))
    assert _flags(spark, sets, sessions) == brute_force_flags(sets, sessions)


def test_last_working_set_is_hidden_by_twenty_newer_warmups(spark):
    sets = [_set("w0", "s1", "2025-03-01T09:00:00+00:00", 100.0, 5)]
    sets += [_set(f"u{i}", "s1", f"2025-03-01T10:{i:02d}:00+00:00", 40.0, 5, "warmup_50") for i in range(20)]
    s = spark.createDataFrame(sets, SETS_SCHEMA)
    ses = spark.createDataFrame([(1, "s1", "completed", None, None)], SESSIONS_SCHEMA)
    assert training.last_working_set(s, ses).count() == 0
    assert training.last_working_set(s, ses, scan=21).first().set_id == "w0"
