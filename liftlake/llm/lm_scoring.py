"""Score documents with an n-gram language model of the other documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.source_mixing import word_count
from liftlake.llm.textarrays import chunks, mix, windows

#: Text that one task holds at a time, in bytes.
PART_BYTES = 8 << 20
#: n-grams are told apart by 56 bits of their hash.
KEPT_BITS = 56


def pack(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, so that unused high bytes compress to nothing."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def ngrams(chunk, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, the n-grams of a chunk and the index of each one's first word."""
    words = chunk.word_hashes()
    found = [(words, np.arange(len(words)))] + [windows(words, chunk.word_offsets, n) for n in range(2, order + 1)]
    return [(mix(values + np.uint64(n)) >> np.uint64(64 - KEPT_BITS), first) for n, (values, first) in enumerate(found, 1)]


def own_counts(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    _, inverse, counts = np.unique(mix(values + mix(texts.astype(np.uint64))), return_inverse=True, return_counts=True)
    return counts[inverse]


def log_scores(chunk, order: int, backoff: float, others, corpus_words: int) -> np.ndarray:
    """Summed log scores of a chunk's texts; ``others(values)`` counts n-grams in the whole corpus."""
    word_texts = chunk.word_texts
    seen, places = [], []
    for values, first in ngrams(chunk, order):
        seen.append(others(values) - own_counts(values, word_texts[first]))
        places.append(first)
    rest = np.maximum(1, corpus_words - chunk.counts)[word_texts]
    # A word that no other text has scores like one that was seen less than once.
    score = np.log(np.maximum(seen[0], backoff) / rest)
    for n in range(2, order + 1):
        first, count = places[n - 1], seen[n - 1]
        last = first + n - 1
        history = np.zeros(len(word_texts), np.int64)
        history[places[n - 2]] = seen[n - 2]
        known = count > 0
        score[last] += np.log(backoff)
        score[last[known]] = np.log(count[known] / history[first[known]])
    total = np.concatenate([[0.0], np.cumsum(score)])
    return total[chunk.word_offsets[1:]] - total[chunk.word_offsets[:-1]]


def stupid_backoff(documents: DataFrame, order: int = 2, backoff: float = 0.4) -> DataFrame:
    """Score every document by the n-grams of all other documents: doc_id, n_words, log_score and mean_log_score.

    A word scores the share of its history's occurrences that it follows; if no other document has
    the n-gram, the score of the shorter one times ``backoff``, and at last its share of all words.  A document's own n-grams don't count
    for it, its copies' do.  The natural logarithms are summed over the words.  Texts without words, null too, have a
    log_score of 0 and no mean; repeated rows count as documents of their own.

    Documents are dealt into parts of bounded size.  Each sends its distinct n-grams, packed by range of hash, to the count
    tables; there the counts of all parts are added and joined to the n-grams that asked, and go back to the part.
    A frequent n-gram costs one entry a part, however often it occurs.
    """
    totals = documents.agg(F.sum(word_count()).alias("words"), F.sum(F.octet_length("text")).alias("bytes")).first()
    corpus_words, parts = totals["words"] or 0, (totals["bytes"] or 0) // PART_BYTES + 1
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part")
    texts = documents.select(part, "doc_id", "text")

    def distinct(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All n-grams of a part's texts with their number, in order of their hash."""
        held = [np.unique(np.concatenate([v for v, _ in ngrams(c, order)]), return_counts=True) for c in chunks(column)]
        values = np.concatenate([v for v, _ in held] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([n for _, n in held] or [np.zeros(0, np.int64)])
        return add_up(values, counts)

    def add_up(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_value = np.argsort(values)
        values, counts = values[by_value], counts[by_value]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
        return values[first], np.add.reduceat(counts, first) if len(first) else counts

    def ask(rows: pa.Table) -> pa.Table:
        values, counts = distinct(rows["text"])
        ranges = ((values >> np.uint64(KEPT_BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]][: len(values)])
        ends = np.r_[first[1:], len(values)]
        return pa.table(
            {
                "range": pa.array(ranges[first].astype(np.int64)),
                "part": pa.array(np.full(len(first), rows["part"][0].as_py(), np.int64)),
                "ngrams": pa.array([pack(np.diff(values[a:b], prepend=np.uint64(0))) for a, b in zip(first, ends)], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for a, b in zip(first, ends)], pa.binary()),
            }
        )

    def answer(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpack(x), dtype=np.uint64) for x in rows["ngrams"].to_pylist()]
        counts = np.concatenate([unpack(x) for x in rows["counts"].to_pylist()]).astype(np.int64)
        values, total = add_up(np.concatenate(asked), counts)
        found = [pack(total[np.searchsorted(values, x)]) for x in asked]
        return pa.table({"part": rows["part"], "range": rows["range"], "totals": pa.array(found, pa.binary())})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        values, _ = distinct(rows["text"])
        held = sorted(zip(answers["range"].to_pylist(), answers["totals"].to_pylist()))
        totals = np.concatenate([np.zeros(0, np.uint64), *[unpack(x) for _, x in held]]).astype(np.int64)
        others = lambda asked: totals[np.searchsorted(values, asked)]
        scored = [(c.counts, log_scores(c, order, backoff, others, corpus_words)) for c in chunks(rows["text"])]
        counts, scores = (np.concatenate(x) for x in zip(*scored))
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(counts.astype(np.int64)), "log_score": pa.array(scores)})

    asked = texts.groupBy("part").applyInArrow(ask, "range long, part long, ngrams binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(answer, "part long, range long, totals binary")
    scored = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.greatest("n_words", F.lit(1))))
