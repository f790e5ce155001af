"""Hard negatives by exact integer scores, read from tables of the anchors' subset sums.

A score is the inner product of two integer vectors.  For every eight dimensions of an anchor a table holds the sums of all
256 subsets of its components.  A candidate's components are cut into bit planes, whose bits for eight dimensions form a
byte: the table entry of that byte is what these dimensions add to the plane's sum, and shifting and adding the planes'
sums gives the whole score without a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.plans.workspace import pin

#: Components are whole numbers below this size, so that scores fit a long.
LARGEST = 1 << 26
#: Anchors searched for in one pass over the rows; more anchors take more passes.
ANCHORS = 16_384
#: Rows and anchors scored at a time.
ROW_BLOCK, ANCHOR_BLOCK = 512, 256

LOWEST = np.iinfo(np.int64).min


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """The usable rows with whole components ``floor(scale * x)``: vec_id, label and vector.

    Rows with a null id, label or vector, or with a component that is null, not finite or too large for exact scores, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of integers as rows of equal length: shorter ones are filled up with zeros, longer ones cut, as the anchors have nothing there."""
    sizes = np.asarray(vectors.value_lengths()).astype(np.int64)
    values = np.asarray(vectors.flatten())
    if len(sizes) and (sizes == dimensions).all():
        return values.reshape(-1, dimensions)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = np.zeros((len(sizes), dimensions), np.int32)
    inside = place < dimensions
    held[np.repeat(np.arange(len(sizes)), sizes)[inside], place[inside]] = values[inside]
    return held


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each of their 256 subsets, the sum of every anchor's components in it."""
    parts = anchors.T.astype(np.int64).reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums.astype(np.int32) if np.abs(sums).max(initial=0) < 2**24 else sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows' bits in two's complement, lowest plane first, eight dimensions to a byte; the last plane holds the signs."""
    planes = int(max(rows.max(initial=0), ~rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits(((rows >> k) & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(planes)])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of every row, given by its bit planes, and every anchor, given by its subset sums."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64 if len(planes) > 12 else sums.dtype)
    held = np.empty(total.shape, sums.dtype)
    for k in range(len(planes) - 1, -1, -1):
        if k < len(planes) - 1:
            total += total
        for part in range(len(sums)):
            np.take(sums[part], planes[k, :, part], axis=0, out=held, mode="clip")
            if k == len(planes) - 1:
                total -= held
            else:
                total += held
    return total


class Best:
    """The first rows of several lists: highest score first, ties by the smaller id.  Rows come in the order of their ids."""

    def __init__(self, lists: int, keep: int):
        self.keep = keep
        self.lists, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        #: What a further row must exceed to get into each list.
        self.floors = np.full(lists, LOWEST)

    def add(self, lists: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        lists, found, ids = (np.concatenate(x) for x in ((self.lists, lists), (self.scores, found), (self.ids, ids)))
        order = np.lexsort((ids, -found, lists))
        lists, found, ids = lists[order], found[order], ids[order]
        heads = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]][: len(lists)])
        place = np.arange(len(lists)) - np.repeat(heads, np.diff(np.r_[heads, len(lists)]))
        full = place == self.keep - 1
        self.floors[lists[full]] = found[full]
        kept = place < self.keep
        self.lists, self.scores, self.ids = lists[kept], found[kept], ids[kept]


class Anchors:
    """A bounded number of anchors, ordered by label."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("label", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        self.ids, self.labels = (np.asarray(rows[c]).astype(np.int64) for c in ("vec_id", "label"))
        vectors = rows["vector"].combine_chunks() if isinstance(rows["vector"], pa.ChunkedArray) else rows["vector"]
        longest = max(np.asarray(vectors.value_lengths()).tolist(), default=0)
        self.dimensions = -(-longest // 8) * 8
        self.vectors = as_matrix(vectors, self.dimensions)


def scored(planes: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The scores of many rows and a block of anchors, some rows at a time; the anchors' sums are made once."""
    sums = subset_sums(anchors)
    for at in range(0, planes.shape[1], ROW_BLOCK):
        part = slice(at, at + ROW_BLOCK)
        yield part, scores(planes[:, part], sums)


def _in_order(rows: DataFrame) -> DataFrame:
    """A row that ties with a full list can never enter it when each task meets its rows in the order of their ids."""
    return rows.sortWithinPartitions("vec_id")


def _listed(best: Best, **columns: np.ndarray) -> pa.RecordBatch:
    named = {name: values[best.lists] for name, values in columns.items()}
    return pa.RecordBatch.from_pydict(named | {"found_id": best.ids, "score": best.scores})


def positives_of(rows: DataFrame, anchors: Anchors, keep: int) -> DataFrame:
    """The anchors' best rows of their own label: anchor_id, found_id, score and place, from 1."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.ids), keep)
        for batch in batches:
            ids, labels, vectors = np.asarray(batch["vec_id"]), np.asarray(batch["label"]), as_matrix(batch["vector"], anchors.dimensions)
            for label in np.intersect1d(labels, anchors.labels).tolist():
                own = np.flatnonzero(labels == label)
                first, last = np.searchsorted(anchors.labels, [label, label + 1]).tolist()
                planes, own_ids = bit_planes(vectors[own]), ids[own]
                for at in range(first, last, ANCHOR_BLOCK):
                    end = min(last, at + ANCHOR_BLOCK)
                    for part, found in scored(planes, anchors.vectors[at:end]):
                        near = own_ids[part]
                        row, anchor = np.nonzero((found > best.floors[at:end]) & (near[:, None] != anchors.ids[at:end]))
                        best.add(anchor + at, found[row, anchor].astype(np.int64), near[row])
        yield _listed(best, anchor_id=anchors.ids)

    found = _in_order(rows).mapInArrow(search, "anchor_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)


def negatives_of(rows: DataFrame, anchors: Anchors, positives: pa.Table, keep: int, least_percent: int) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score between a share of the positive's score and all of it."""
    slot = np.argsort(anchors.ids, kind="stable")
    slot = slot[np.searchsorted(anchors.ids[slot], np.asarray(positives["anchor_id"]))]
    order = np.lexsort((np.asarray(positives["place"]), slot))
    slot = slot[order]
    pair_anchor, pair_positive, most = (np.asarray(positives[c]).astype(np.int64)[order] for c in ("anchor_id", "found_id", "score"))
    least = -((-least_percent * most) // 100)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(slot), keep)
        for batch in batches:
            ids, labels, planes = np.asarray(batch["vec_id"]), np.asarray(batch["label"]), bit_planes(as_matrix(batch["vector"], anchors.dimensions))
            for at in range(0, len(anchors.ids), ANCHOR_BLOCK):
                end = at + ANCHOR_BLOCK
                first, last = np.searchsorted(slot, [at, end]).tolist()
                if first == last:
                    continue
                for part, found in scored(planes, anchors.vectors[at:end]):
                    same = labels[part, None] == anchors.labels[at:end]
                    found[same] = np.iinfo(found.dtype).min
                    for pairs in _one_for_each_anchor(slot[first:last]):
                        pairs = pairs + first
                        mine = found[:, slot[pairs] - at]
                        row, pair = np.nonzero((mine <= most[pairs]) & (mine >= np.maximum(least[pairs], best.floors[pairs] + 1)))
                        best.add(pairs[pair], mine[row, pair].astype(np.int64), ids[part][row])
        yield _listed(best, anchor_id=pair_anchor, positive_id=pair_positive, positive_score=most)

    schema = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    found = _in_order(rows).mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _one_for_each_anchor(slot: np.ndarray) -> list[np.ndarray]:
    """The places of a sorted array dealt so that no part holds a value twice."""
    heads = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    place = np.arange(len(slot)) - np.repeat(heads, np.diff(np.r_[heads, len(slot)]))
    return [np.flatnonzero(place == k) for k in range(int(place.max()) + 1)]


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    ``vectors`` holds vec_id, label and embedding.  Anchors are the rows whose vec_id is divisible by ``anchor_every``; an anchor's
    positives are its best rows of the same label, itself left out.  A negative scores at least ``least_percent`` of the positive's score
    and at most all of it.  Equal scores are ordered by vec_id.  Unusable rows take no part (see ``quantized``), a shorter vector counts as
    filled up with zeros.  Rows that share a vec_id count each, but never for an anchor of that vec_id, which is one of them.

    Every row is scored with every anchor.  Anchors go to the tasks in groups of at most 16,384, one pass over the rows for each
    group; what a task sends back is bounded by the anchors, not by its rows.
    """
    rows = pin(quantized(vectors), "quantized")
    chosen = rows.filter(F.col("vec_id") % anchor_every == 0).dropDuplicates(["vec_id"])
    groups = max(1, -(-chosen.count() // ANCHORS))
    found = None
    for group in range(groups):
        held = Anchors(chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow())
        best = pin(positives_of(rows, held, positives), "positives").toArrow()
        part = negatives_of(rows, held, best, negatives, least_percent)
        found = part if found is None else found.unionByName(part)
    return found
