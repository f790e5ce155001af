"""Quality rules: lines that many documents of a host share, repetition and length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from liftlake.llm.columns import apart
from liftlake.llm.textarrays import Chunk, chunks, mix, sums, windows
from liftlake.plans.workspace import pin

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 8
#: Parts into which the documents of one host are dealt when they meet its frequent lines.
SALTS = 64

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_text(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Values that are equal only where both the value and its text are."""
    return mix(values + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def duplicate_lines(chunk: Chunk, hashes) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier one."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.concatenate([chunk.offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, chunk.offsets[1:]])
    starts, ends = np.sort(starts), np.sort(ends)
    filled = np.searchsorted(chunk.starts, starts) < np.searchsorted(chunk.starts, ends)
    starts, ends = starts[filled], ends[filled]
    texts = np.searchsorted(chunk.offsets, starts, "right") - 1
    keys = by_text(hashes(starts, ends), texts)
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(texts, minlength=chunk.texts) - np.bincount(texts[first], minlength=chunk.texts)


def measure(chunk: Chunk) -> list[np.ndarray]:
    """The columns COUNTS of a chunk's texts."""
    hashes = chunk.hasher()
    words = hashes(chunk.starts, chunk.ends)
    letters = chunk.inside & ((chunk.data & 0xC0) != 0x80)
    symbols = np.flatnonzero(SYMBOLS[chunk.data])
    runs, first = windows(words, chunk.word_offsets, WINDOW)
    texts = np.searchsorted(chunk.word_offsets, first, "right") - 1
    again = first[repeated(by_text(runs, texts))]
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + WINDOW, -1)
    covered = np.cumsum(steps)[:-1] > 0
    return [
        chunk.counts,
        sums(letters, chunk.offsets),
        np.diff(np.searchsorted(symbols, chunk.offsets)),
        duplicate_lines(chunk, hashes),
        sums(covered, chunk.word_offsets),
    ]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Length, symbol and repetition counts of whole texts; null counts as empty."""
    parts = [measure(c) for c in chunks(texts)] or [[np.zeros(0, np.int64)] * len(COUNTS)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)], COUNTS)


def line_key(line: Column) -> Column:
    """Equal for lines that differ only in case, outer space and the digits of numbers."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def frequent_lines(measured: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """Per host, the keys of the lines found in too many of its distinct documents: _host and _frequent.

    ``measured`` has a row per document with _host, _content and _lines.  Exact copies count as one
    document, so the lines of a document copied many times don't look like boilerplate.  Texts that differ at all
    count each: pages that consist mostly of shared lines are nearly alike, and they are what the rule is for.  A
    line counts once per document.  The keys of a host number at most its lines per document divided by
    ``max_share``, whatever its size.
    """
    filled = F.filter("_lines", lambda x: x["chars"] > 0)
    lines = measured.select("_host", "_content", F.explode(F.array_distinct(F.transform(filled, lambda x: x["key"]))).alias("line"))
    seen = lines.distinct().groupBy("_host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents)
    sizes = measured.select("_host", "_content").distinct().groupBy("_host").agg(F.count("*").alias("of"))
    above = seen.join(sizes, "_host").filter(F.col("n") > F.col("of") * max_share)
    return above.groupBy("_host").agg(F.collect_list("line").alias("_frequent"))


@apart("doc_id", "text", "source")
def judge_documents(
    documents: DataFrame, max_share: float = 0.05, min_documents: int = 10, max_removed: float = 0.7, clean: bool = False
) -> DataFrame:
    """Count words, symbols and repetition of every document and say whether it is kept.

    A line is removed if at least ``min_documents`` different documents of the host, and more than
    ``max_share`` of them, have it.  A document fails with fewer than 20 words, with over 30% of
    its words in repeated 8-word windows, or if over ``max_removed`` of its characters were in removed lines.
    Returns the documents' columns but the text with the counts, base_failed, removed_chars and
    kept; with ``clean``, the text stays, without the removed lines.  A null text counts as
    empty and fails; null is a host of its own; repeated rows stay.
    """
    own = [c for c in documents.columns if c != "text"]
    line = F.split("text", "\n")
    salt = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS)).cast("int")
    measured = documents.select(
        *own, *(["text"] if clean else []), F.xxhash64("source").alias("_host"), salt.alias("_salt"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_content"), text_counts("text").alias("_counts"),
        F.transform(line, lambda x: F.struct(line_key(x).alias("key"), F.length(F.trim(x)).alias("chars"))).alias("_lines"),
    )
    measured = pin(measured, "measured")
    frequent = frequent_lines(measured, max_share, min_documents).select(
        "_host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), "_frequent"
    )
    met = measured.join(frequent, ["_host", "_salt"], "left")
    is_frequent = lambda key: F.coalesce(F.array_contains("_frequent", key), F.lit(False))
    chars = lambda lines: F.coalesce(F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["chars"]), F.lit(0))
    removed = chars(F.filter("_lines", lambda x: is_frequent(x["key"])))
    judged = met.select(*[c for c in met.columns if c not in ("_counts", *COUNTS)], "_counts.*", removed.alias("removed_chars"), chars(F.col("_lines")).alias("_chars"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    kept = ~failed & (F.col("removed_chars") <= max_removed * F.col("_chars"))
    left = F.array_join(F.filter(line, lambda x: ~is_frequent(line_key(x))), "\n")
    text = [F.when(F.col("removed_chars") > 0, left).otherwise(F.col("text")).alias("text")] if clean else []
    return judged.select(*own, *text, *COUNTS, "base_failed", "removed_chars", kept.alias("kept"))


@apart("doc_id", "text", "source", "n_chars")
def kept_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that the rules keep, without the lines that many others share; ``n_chars``, if there, follows the text."""
    kept = judge_documents(documents, clean=True, **options).filter("kept")
    if "n_chars" in documents.columns:
        length = F.when(F.col("removed_chars") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast(documents.schema["n_chars"].dataType))
    return kept.select(*documents.columns)
