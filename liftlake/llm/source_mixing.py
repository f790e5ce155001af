"""Mix the sources of a corpus to target weights, counted in words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.llm.columns import apart
from liftlake.llm.numbering import number_rows
from liftlake.plans.workspace import pin

#: A run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, repeats: int) -> DataFrame:
    """The words each source should give: source, source_size and target.

    ``weights`` go round the sources in code point order, null last.  All targets sum to
    ``share`` of all words, but none exceeds ``repeats`` times its source: what a source
    can't give is shared among the others by weight.  Sources fill up in order of size per
    weight, so the common level is the first at which the next source still has room.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / rest
    levels = totals.withColumn("weight", weight).withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "level")))
    target = F.least(F.coalesce(open_level.over(everything)["level"] * F.col("weight"), limit.cast("double")), limit)
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words sum to ``budget`` or just below.

    Every length first gives its proportional number, rounded down, so the choice keeps the
    mix of lengths.  Further documents follow in seeded order until what is left is a few documents' worth.  A bounded
    knapsack over the remaining counts fills that rest as far as whole documents can.
    """
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    take = np.floor(counts * (budget / total)).astype(np.int64)
    rest = budget - int((take * lengths).sum())
    order = np.random.default_rng(seed).permutation(len(lengths))
    room = int(4 * lengths.max())
    for i in order:
        if rest > room and take[i] < counts[i]:
            take[i] += 1
            rest -= int(lengths[i])
    # by[s]: the item whose copies first reached the sum s; sums below s were reached by earlier items or copies.
    by = np.full(rest + 1, -1, np.int64)
    copies = np.zeros(rest + 1, np.int64)
    by[0], reached = len(order), np.zeros(rest + 1, bool)
    reached[0] = True
    for i in order:
        length, left = int(lengths[i]), int(counts[i] - take[i])
        if reached[rest] or not 0 < length <= rest:
            continue
        front = np.flatnonzero(reached)
        for k in range(1, min(left, rest // length) + 1):
            front = front[front + length <= rest] + length
            front = front[~reached[front]]
            if not len(front):
                break
            reached[front], by[front], copies[front] = True, i, k
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, k = by[at], copies[at]
        take[i] += k
        at -= int(k * lengths[i])
    return take


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document, so that every source's words come near its target.

    Documents are counted by source and exact length.  A source whose target exceeds its
    size is taken whole as often as it fits; for the rest, a subset-sum fit decides how many documents of each length
    to take, and a seeded hash decides which.  Returns the columns of ``documents`` but
    the text, with size, source_size, target, copies (0 to ``repeats``) and taken
    (``copies * size``).  A null text has no words; null is a source like any other; repeated rows are
    documents of their own.  An empty table gives no rows.
    """
    columns = [c for c in ("doc_id", "source", "text_hash") if c in documents.columns or c == "text_hash"]
    sized = documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash"))
    sized = pin(sized, "document-sizes")
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    targets = source_targets(sized.select("source", "size"), list(weights), share, repeats)
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    wanted = lengths.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        """One row per distinct length: a source of n words has at most about the square root of 2n."""
        rows = rows.sort_values("size", ignore_index=True)
        size, target = int(rows["source_size"][0]), float(rows["target"][0])
        whole = int(target // size) if size else 0
        more = fit_budget(rows["size"].to_numpy(), rows["documents"].to_numpy(), round(target - whole * size), seed)
        return rows.assign(whole=whole, more=more)

    schema = "source string, size long, documents long, source_size long, target double, whole int, more long"
    plan = wanted.groupBy("source").applyInPandas(fit, schema).select(
        F.col("source").alias("of"), F.col("size").alias("length"), "source_size", "target", "whole", "more"
    )
    numbered = number_rows(sized, ["source", "size"], F.xxhash64(F.lit(seed), "doc_id", "text_hash"), "number")
    copies = F.col("whole") + F.when(F.col("number") < F.col("more"), 1).otherwise(0)
    return (
        numbered.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
        .withColumn("copies", copies)
        .select(*columns, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


@apart("doc_id", "text", "source")
def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as ``mix_sources`` takes it, perhaps never."""
    taken = mix_sources(documents, **options).groupBy(F.struct("doc_id", "source", "text_hash").alias("_key"))
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    once = Window.partitionBy("_key").orderBy(F.lit(0))
    copies = taken.agg(F.sum("copies").cast("int").alias("_copies")).filter("_copies > 0")
    return (
        documents.withColumn("_key", key)
        .join(copies, "_key")
        .withColumn("_row", F.row_number().over(once))
        .filter("_row = 1")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*documents.columns)
    )
