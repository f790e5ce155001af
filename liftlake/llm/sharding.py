"""Deal documents into shards of nearly equal bytes, copies together."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import apart
from liftlake.llm.numbering import number_rows
from liftlake.plans.workspace import pin

#: Groups of equal texts that one task balances at a time.
GROUPS_PER_TASK = 50_000


def balance(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Karmarkar-Karp differencing: the shard of each size, with the shards' sums nearly equal.

    Every row of ``sizes`` holds the sums of a partial partition (a single item is one
    with a single sum above zero).  The two partitions with the largest spread are joined, the
    largest part of one with the smallest of the other, until one is left.  Returns,
    for each row and each of its parts, the shard that the part goes to.
    """
    n = len(sizes)
    if not n:
        return np.zeros((0, shards), np.int64)
    order = np.argsort(-sizes, axis=1, kind="stable")
    parts = dict(enumerate(np.take_along_axis(sizes, order, 1).tolist()))
    heap = [(p[-1] - p[0], i) for i, p in parts.items()]
    heapq.heapify(heap)
    joined: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = [x + y for x, y in zip(parts.pop(a), reversed(parts.pop(b)))]
        rank = sorted(range(shards), key=lambda k: -total[k])
        node = n + len(joined)
        joined.append((a, b, rank))
        parts[node] = [total[k] for k in rank]
        heapq.heappush(heap, (parts[node][-1] - parts[node][0], node))
    # Walk back down: to[k] is the shard of a partition's k-th largest part.
    to = {heap[0][1]: list(range(shards))}
    for node in range(n + len(joined) - 1, n - 1, -1):
        a, b, rank = joined[node - n]
        own, at = to.pop(node), [0] * shards
        for k, slot in enumerate(rank):
            at[slot] = own[k]
        to[a], to[b] = at, at[::-1]
    result = np.empty((n, shards), np.int64)
    np.put_along_axis(result, order, np.array([to[i] for i in range(n)]), 1)
    return result


def text_key(text: str = "text") -> list:
    """Columns that are equal for equal texts: two hashes and the size in bytes plus one."""
    return [
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"),
        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
    ]


KEY = ["text_hash", "text_crc32", "size"]


def shard_of_texts(keys: DataFrame, shards: int) -> DataFrame:
    """The shard of each distinct text, from one row of ``text_key`` columns per document.

    Equal texts are one indivisible group, summed before anything is balanced.  Tasks balance
    up to about ``GROUPS_PER_TASK`` groups each into partial partitions; these, a few
    sums per task, are then differenced in the same way.
    """
    groups = pin(keys.groupBy(*KEY).agg((F.count("*") * F.col("size")).alias("bytes")), "text-groups")
    tasks = max(1, groups.count() // GROUPS_PER_TASK)
    groups = groups.withColumn("task", F.pmod(F.xxhash64("text_crc32", "text_hash"), F.lit(tasks)))

    def partial(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", *KEY], ascending=False, ignore_index=True)
        sizes = np.zeros((len(rows), shards), np.int64)
        sizes[:, 0] = rows["bytes"]
        return rows.assign(part=balance(sizes, shards)[:, 0])

    def final(rows: pd.DataFrame) -> pd.DataFrame:
        sums = rows.pivot_table(index="task", columns="part", values="bytes", aggfunc="sum", fill_value=0)
        sums = sums.reindex(columns=range(shards), fill_value=0).sort_index()
        to = balance(sums.to_numpy(np.int64), shards)
        tasks, parts = np.indices(to.shape)
        return pd.DataFrame({"task": sums.index.to_numpy()[tasks.ravel()], "part": parts.ravel(), "shard": to.ravel()})

    dealt = pin(
        groups.groupBy("task").applyInPandas(partial, "text_hash long, text_crc32 long, size long, bytes long, task long, part int"),
        "partial-shards",
    )
    sums = dealt.groupBy("task", "part").agg(F.sum("bytes").alias("bytes"))
    shards_of_parts = sums.groupBy(F.lit(0).alias("all")).applyInPandas(
        lambda rows: final(rows), "task long, part int, shard int"
    )
    return dealt.join(shards_of_parts, ["task", "part"]).select(*KEY, "shard")


def shard_by_bytes(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard and its place in it, without moving the texts.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; 1 for null), text_crc32, shard
    (from 0) and slot (from 0 without gaps in each shard).  Documents with equal texts,
    null or empty ones too, share a shard.  Repeated rows are documents of their own.
    An empty table gives no rows.
    """
    keys = documents.select("doc_id", *text_key())
    placed = keys.join(shard_of_texts(keys.select(*KEY), shards), KEY).select("doc_id", "size", "text_crc32", "shard")
    return number_rows(placed, ["shard"], F.xxhash64("doc_id", "text_crc32"), "slot")


@apart("text")
def add_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """The documents with the column ``shard`` added (an own column of this name is replaced)."""
    keyed = documents.select("*", F.struct(*text_key()).alias("_key"))
    to = shard_of_texts(documents.select(*text_key()), shards)
    return keyed.join(to.select(F.struct(*KEY).alias("_key"), "shard"), "_key").select(*documents.columns, "shard")
