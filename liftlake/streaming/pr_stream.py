"""Record detection as sets arrive, the way the app decided them when they were logged.

Changes are processed in ``(arrived_at, event_id)`` order by two streaming queries with a table between them.  The
first lets through each set once, at its first arrival, and each deletion or revival of a session.  The second judges
sets.  It keeps the best weight and e1RM per exercise and session, so a session deleted later can be withdrawn from
comparisons.  Both deal an athlete's changes to several groups, the first by set or session, the second by exercise,
so that the history of a very active athlete is no single task.  State lives in the checkpoints and survives restarts.
"""

from __future__ import annotations

import heapq
import json
import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from liftlake.functions.tagged import attr
from liftlake.functions.training import EFFECTIVE_TYPES
from liftlake.operators import cdc

ARRIVAL_SCHEMA = (
    "athlete_id LONG, at LONG, event_id STRING, entity STRING, set_id STRING, session_id STRING, exercise_id STRING, "
    "set_type STRING, weight_kg DOUBLE, reps INT, status STRING"
)
ARRIVAL_COLUMNS = [column.split()[0] for column in ARRIVAL_SCHEMA.split(", ")]
OUTPUT_SCHEMA = (
    "athlete_id LONG, set_id STRING, exercise_id STRING, estimated_1rm DOUBLE, is_weight_pr BOOLEAN, "
    "is_e1rm_pr BOOLEAN"
)
STATE_SCHEMA = "state STRING"
CENT = Decimal("0.01")
# Groups that each athlete's changes are dealt to.  Fixed for the life of a checkpoint.
SHARES = 8


def e1rm(weight: float | None, reps: float | None) -> Decimal:
    """Epley e1RM in 28-digit decimal arithmetic, to 0.01 half to even; 0 when an input is missing or ≤ 0."""
    if weight is None or reps is None or pd.isna(weight) or pd.isna(reps) or weight <= 0 or reps <= 0:
        return Decimal(0)
    try:
        value = Decimal(str(weight)) * (1 + Decimal(int(reps)) / 30)
    except (InvalidOperation, ValueError):
        return Decimal(0)
    return value.quantize(CENT, rounding=ROUND_HALF_EVEN)


def stream_rows(changes: DataFrame) -> DataFrame:
    """Set inserts and session changes of the change stream, decoded, in a flat shape."""
    decoded = cdc.cdc_decode(changes, ["sets", "sessions"])
    f = "fields"
    return decoded.select(
        "athlete_id", F.unix_micros("arrived_at").alias("at"), "event_id", "entity", "event_name",
        F.regexp_extract("sk", r"^SET#[0-9]+#(.+)$", 1).alias("set_id"),
        F.regexp_extract("pk", r"^SESSION#(.+)$", 1).alias("session_id"),
        attr(f, "exercise_id").alias("exercise_id"),
        attr(f, "set_type").alias("set_type"),
        attr(f, "weight_kg", "double").alias("weight_kg"),
        attr(f, "reps", "int").alias("reps"),
        attr(f, "status").alias("status"),
    ).filter(
        ((F.col("entity") == "sets") & (F.col("event_name") == "INSERT"))
        | ((F.col("entity") == "sessions") & (F.col("event_name") != "REMOVE"))
    )


def in_order(batches: Iterator[pd.DataFrame]) -> list[tuple]:
    """The rows of a group in order of arrival, as tuples of ``ARRIVAL_COLUMNS``."""
    rows = [row for batch in batches for row in zip(*(batch[c].tolist() for c in ARRIVAL_COLUMNS))]
    return sorted(rows, key=lambda row: row[1:3])


def first_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Each set the first time it arrives, and each session change that deletes or revives its session."""
    seen, deleted = map(set, json.loads(state.get[0])) if state.exists else (set(), set())
    out = []
    for row in in_order(batches):
        entity, set_id, session_id, status = row[3], row[4], row[5], row[10]
        if entity == "sets":
            if set_id not in seen:
                seen.add(set_id)
                out.append(row)
        elif (status == "deleted") != (session_id in deleted):
            deleted ^= {session_id}
            out.append(row)
    if out:
        state.update((json.dumps([sorted(seen), sorted(deleted)]),))
        yield pd.DataFrame(out, columns=ARRIVAL_COLUMNS)


def best_live(ranked: list[tuple[float, str]], deleted: set[str]) -> float:
    """The greatest value of a heap of (negated value, session) outside deleted sessions, whose entries on top are dropped; else 0."""
    while ranked and ranked[0][1] in deleted:
        heapq.heappop(ranked)
    return -ranked[0][0] if ranked else 0.0


def score_new_sets(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Score newly arrived sets of some of an athlete's exercises against the state of these exercises.

    Each exercise has two heaps, of weights and of e1RMs, with an entry whenever a session betters its own best.
    A revived session enters its bests again, as its entries may have been dropped.
    """
    gone, held = json.loads(state.get[0]) if state.exists else ([], [])
    deleted, best, heaps = set(gone), {}, {}
    for exercise_id, session_id, *tops in held:
        best.setdefault(exercise_id, {})[session_id] = tops
    for exercise_id, sessions in best.items():
        heaps[exercise_id] = [[(-tops[i], s) for s, tops in sessions.items() if tops[i] > 0] for i in (0, 1)]
        for ranked in heaps[exercise_id]:
            heapq.heapify(ranked)
    out = []
    for athlete_id, _, _, entity, set_id, session_id, exercise_id, set_type, weight_kg, reps, status in in_order(batches):
        if entity == "sessions":
            if status == "deleted":
                deleted.add(session_id)
                continue
            deleted.discard(session_id)
            for exercise, sessions in best.items():
                for ranked, top in zip(heaps[exercise], sessions.get(session_id, ())):
                    heapq.heappush(ranked, (-top, session_id))
            continue
        score = float(e1rm(weight_kg, reps))
        records = [False, False]
        if set_type in EFFECTIVE_TYPES:
            tops = best.setdefault(exercise_id, {}).setdefault(session_id, [0.0, 0.0])
            for i, (ranked, value) in enumerate(zip(heaps.setdefault(exercise_id, [[], []]), (weight_kg, score))):
                # Missing values compare as false, so they are no record and no best.
                value = 0.0 if value is None else value
                records[i] = value > best_live(ranked, deleted)
                if value > tops[i]:
                    tops[i] = value
                    heapq.heappush(ranked, (-value, session_id))
        out.append((athlete_id, set_id, exercise_id, score, *records))
    held = [(exercise_id, session_id, *tops) for exercise_id, sessions in best.items() for session_id, tops in sessions.items()]
    state.update((json.dumps([sorted(deleted), held]),))
    if out:
        yield pd.DataFrame(out, columns=["athlete_id", "set_id", "exercise_id", "estimated_1rm", "is_weight_pr", "is_e1rm_pr"])


def share_of(item: Column) -> Column:
    """The group, of those of its athlete, that an item is dealt to."""
    return F.pmod(F.xxhash64(item), F.lit(SHARES))


def arrivals(changes: DataFrame) -> DataFrame:
    """The first streaming plan: new sets, and deleted and revived sessions, each once."""
    item = F.when(F.col("entity") == "sets", F.col("set_id")).otherwise(F.col("session_id"))
    return stream_rows(changes).withColumn("share", share_of(item)).groupBy("athlete_id", "share").applyInPandasWithState(
        first_arrivals, ARRIVAL_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def record_flags(arrived: DataFrame) -> DataFrame:
    """The second streaming plan: one output row per newly scored set.  A deleted or revived session goes to all groups of its athlete."""
    every = F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))
    shares = F.when(F.col("entity") == "sets", F.array(share_of(F.col("exercise_id")))).otherwise(every)
    return arrived.withColumn("share", F.explode(shares)).groupBy("athlete_id", "share").applyInPandasWithState(
        score_new_sets, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_pr_stream(
    changes: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Write scored sets to a Parquet table (file sink, exactly-once across restarts); returns the query that scores them.

    The table of arrivals lies in the checkpoint folder.  With ``available_now`` it is complete before scoring starts.
    The functions are shipped to the executors by value, so they need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = changes.sparkSession

    def start(rows: DataFrame, path: str, step: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{step}")
        writer = writer.outputMode("append")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    table = f"{checkpoint}/arrivals"
    folder = spark._jvm.org.apache.hadoop.fs.Path(table)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    arriving = start(arrivals(changes), table, "arriving")
    if available_now:
        arriving.awaitTermination()
    return start(record_flags(spark.readStream.schema(ARRIVAL_SCHEMA).parquet(table)), out_root, "scoring")
