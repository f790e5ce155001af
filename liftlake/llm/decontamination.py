"""Find passages of benchmarks in documents, also with a few edits."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.alignment import Postings, align, dense_bands
from liftlake.llm.columns import apart
from liftlake.llm.textarrays import IS_MARK, chunks, mix, text_bytes

#: Bytes of benchmark text that are searched for at once; a larger benchmark takes more passes over the documents.
BLOCK_BYTES = 2 << 20
Q = 12
#: Long items are searched in passages of this many bytes, one beginning every STEP bytes.  So every verbatim stretch of
#: PASSAGE + STEP - 1 bytes holds a whole passage.
PASSAGE, STEP = 80, 20


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    held = np.ascontiguousarray(data)
    eight = np.ndarray((n + Q - 8,), "<u8", held, 0, (1,))
    return mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8 :])


class Passages:
    """The letters and digits of benchmark items, cut into passages, with an index of their q-grams."""

    def __init__(self, items: list[int], texts: list[str], max_edits: float, min_bytes: int):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        self.items, self.letters = [], []
        for i, item in enumerate(items):
            letters = data[offsets[i] : offsets[i + 1]]
            letters = letters[~IS_MARK[letters]]
            if len(letters) < Q:
                continue
            for at in range(0, max(1, len(letters) - PASSAGE + STEP), STEP):
                at = max(0, min(at, len(letters) - PASSAGE))
                self.items.append(item)
                self.letters.append(letters[at : at + PASSAGE])
        sizes = np.array([len(x) for x in self.letters], np.int64)
        self.budgets = np.where(sizes < min_bytes, 0, sizes * max_edits).astype(np.int64)
        # One edit spoils at most Q of the q-grams that a passage shares with its copy.
        self.least = np.maximum(1, sizes - Q + 1 - self.budgets * Q)
        held = [grams(x) for x in self.letters]
        self.index = Postings(
            np.concatenate([np.zeros(0, np.uint64), *held]),
            np.repeat(np.arange(len(held)), [len(x) for x in held]),
            np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in held]]),
        )

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """Text, item and edits of the passages found in some lower-case texts, the closest for each item."""
        kept = ~IS_MARK[data]
        letters = data[kept]
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        positions, passages, places = self.index.lookup(grams(letters))
        texts = np.searchsorted(offsets, positions, "right") - 1
        whole = positions + Q <= offsets[texts + 1]
        found: dict[tuple[int, int], int] = {}
        steps = self.budgets + 1
        regions = dense_bands(texts[whole], positions[whole], passages[whole], places[whole], steps, self.least)
        for text, passage, start in zip(*(x.tolist() for x in regions)):
            key = (text, self.items[passage])
            if found.get(key) == 0:
                continue
            own = letters[offsets[text] : offsets[text + 1]]
            budget, start = int(self.budgets[passage]), start - int(offsets[text])
            near = own[max(0, start) : max(0, start + 2 * budget + 2 + len(self.letters[passage]))]
            if self.letters[passage].tobytes() in near.tobytes():
                found[key] = 0
                continue
            edits = align(self.letters[passage], own, start, 2 * budget + 1).edits
            if edits <= budget:
                found[key] = min(edits, found.get(key, edits))
        return [(text, item, edits) for (text, item), edits in found.items()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.05, min_bytes: int = 40) -> DataFrame:
    """Add the column ``leaks`` to the documents: benchmark items found in the text, with their edits.

    Only letters and digits count, in lower case.  An item is found if a passage of it, 80 bytes long or the whole item if that is
    shorter, lies in the text with at most ``max_edits`` edits a byte.  So every verbatim excerpt of 99 bytes is found.  The
    q-gram lemma picks the regions worth aligning and misses none.  Items under ``min_bytes`` bytes must match without an
    edit, and those under 12 bytes are too short to tell from chance and are never found; null texts match nothing; an empty
    benchmark leaves every list empty.  Repeated items and documents are reported each.  The benchmark is searched in blocks of
    bounded size.
    """
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))

    def leaks(block: int):
        rows = items.filter(F.col("block") == block).orderBy("item_id", "text").collect()
        known = Passages([r["item_id"] for r in rows], [r["text"] for r in rows], max_edits, min_bytes)

        @F.arrow_udf("array<struct<item_id: bigint, edits: int>>")
        def search(texts: pa.Array) -> pa.Array:
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for chunk in chunks(texts):
                for text, item, edits in known.search(chunk.data, chunk.offsets):
                    found[chunk.first + text].append({"item_id": item, "edits": edits})
            return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

        return search(F.lower("text"))

    found = [leaks(block) for block in range(blocks)]
    return documents.withColumn("leaks", F.concat(*found) if blocks > 1 else found[0])


def leaked_items(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """A row for each document and benchmark item found in it: doc_id, item_id and edits."""
    found = benchmark_matches(documents.select("doc_id", "text"), benchmark, **options)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


@apart("doc_id", "text")
def without_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns only."""
    return benchmark_matches(documents, benchmark, **options).filter(F.size("leaks") == 0).drop("leaks")
