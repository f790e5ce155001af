"""Group the spelling variants of a corpus's words: count all words, find those one letter apart, follow each to its usual form.

Words one letter apart are found with bitsets over many words at once.  A position index holds, for each position and letter, the
set of words with that letter there.  Reading a word letter by letter, four sets are kept by bitwise operations: the words that
agree so far, and those that agree but for one replaced, one added or one missing letter, which look up the position itself,
the next and the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.textarrays import Chunk, chunks, spans
from liftlake.plans.workspace import pin

#: Letters of the words in one index; words that share a half and have more are searched in blocks, each against each.
LETTERS = 1 << 16
#: Words looked up at a time.
ASKED = 512


def letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in which all but the letters A-Z, a-z and U+00C0 to U+00FF is a space, and A-Z are lower case."""
    wide = data == 0xC3
    wide[1:] |= wide[:-1]
    small = np.where((data >= 65) & (data <= 90), data | 32, data)
    return np.where(wide | ((small >= 97) & (small <= 122)), small, 32).astype(np.uint8)


def count_words(texts: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """All words of the column ``text`` with at least so many letters and occurrences: word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                words = Chunk(0, letters_only(chunk.data), chunk.offsets)
                letters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                long = letters[words.ends] - letters[words.starts] >= min_letters
                starts, ends = words.starts[long], words.ends[long]
                _, first, counts = np.unique(words.hasher()(starts, ends), return_index=True, return_counts=True)
                sizes = (ends - starts)[first]
                held = pa.py_buffer(words.data[spans(starts[first], sizes)])
                offsets = pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(len(first), offsets, held), pa.array(counts)], ["word", "n"])

    found = texts.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class PositionIndex:
    """For each position and letter, the set of words with that letter there, one bit a word."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words])
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        places = np.arange(len(self.points)) - np.repeat(self.begins, self.sizes)
        codes, row = np.unique(places << 21 | self.points, return_inverse=True)
        self.codes = np.append(codes, np.int64(2**63 - 1))
        member = np.zeros((len(self.codes), -(-len(words) // 64) * 64), bool)
        member[row, np.repeat(np.arange(len(words)), self.sizes)] = True
        self.sets = self._packed(member)

    @staticmethod
    def _packed(member: np.ndarray) -> np.ndarray:
        return np.packbits(member, axis=1, bitorder="little").view(np.uint64)

    def of_size(self, size: int) -> np.ndarray:
        member = np.zeros((1, self.sets.shape[1] * 64), bool)
        member[0, : len(self.sizes)] = self.sizes == size
        return self._packed(member)[0]

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each of some letters, the set of words with it at ``place``."""
        code = place << 21 | letters
        at = np.searchsorted(self.codes, code)
        return self.sets[np.where(self.codes[at] == code, at, len(self.codes) - 1)]

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked word and a word one letter apart from it, as places in the index."""
        pairs = [np.zeros((2, 0), np.int64)]
        for size in np.unique(self.sizes[asked]).tolist():
            longer, same, shorter = (self.of_size(size + k) for k in (1, 0, -1))
            of_size = asked[self.sizes[asked] == size]
            for at in range(0, len(of_size), ASKED):
                words = of_size[at : at + ASKED]
                found = self._one_apart(words, size, longer, same, shorter)
                row, part = np.nonzero(found)
                hit, bit = np.nonzero(np.unpackbits(found[row, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                pairs.append(np.stack([words[row[hit]], part[hit] * 64 + bit]))
        return tuple(np.concatenate(pairs, axis=1))

    def _one_apart(self, words: np.ndarray, size: int, longer: np.ndarray, same: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        shape = len(words), self.sets.shape[1]
        agree = np.full(shape, np.uint64(2**64 - 1))
        replaced, added, missing = (np.zeros(shape, np.uint64) for _ in range(3))
        for place in range(size):
            letters = self.points[self.begins[words] + place]
            here = self.having(place, letters)
            replaced = (replaced & here) | (agree & ~here)
            added = (added | agree) & self.having(place + 1, letters)
            missing = (missing & self.having(place - 1, letters)) | agree
            agree &= here
        return (replaced & same) | ((added | agree) & longer) | (missing & shorter)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by cell, some whole cells at a time."""

    def cut(rows: pa.RecordBatch, heads: np.ndarray) -> Iterator[pa.RecordBatch]:
        letters = np.r_[0, np.cumsum(np.asarray(rows["letters"]))]
        starts = heads[np.flatnonzero(np.diff(letters[heads] // LETTERS, prepend=-1))]
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
            yield rows.slice(start, end - start)

    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        cells = np.asarray(rows["cell"])
        heads = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][: len(cells)])
        if len(heads):
            yield from cut(rows.slice(0, heads[-1]), heads[:-1])
            held = rows.slice(heads[-1])
    if held is not None:
        yield held


def _pairs_in(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs that the cells of some rows answer for; cells with one word have none."""
    cells = np.asarray(rows["cell"])
    same = cells[1:] == cells[:-1]
    rows = rows.filter(pa.array(np.r_[False, same][: len(cells)] | np.r_[same, False][: len(cells)]))
    words, counts = rows["word"].to_pylist(), np.asarray(rows["n"])
    cells, short, side = (np.asarray(rows[c]) for c in ("cell", "short", "side"))
    known, asked = (np.asarray(rows[c].cast(pa.int8())).astype(bool) for c in ("known", "asked"))
    if not words:
        a = b = np.zeros(0, np.int64)
    else:
        index = PositionIndex(words)
        a, b = index.near(np.flatnonzero(asked))
        fits = (cells[a] == cells[b]) & known[b] & (np.minimum(index.sizes[a], index.sizes[b]) == short[a])
        a, b = a[fits], b[fits]
        # Words that share both halves are reported for the first.
        once = [not s or words[x][: k // 2] != words[y][: k // 2] for s, k, x, y in zip(*(v.tolist() for v in (side[a], short[a], a, b)))]
        a, b = a[once], b[once]
    texts = rows["word"]
    return pa.RecordBatch.from_pydict({"word": texts.take(pa.array(a)), "n": counts[a], "near": texts.take(pa.array(b)), "near_n": counts[b]})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways: word, n, near and near_n.

    One edit leaves the first or the second half of a word as it is, so only words that share a half are compared; the
    length of the shorter word says where the halves meet.  Words that share a half and are too many for one index
    are dealt into blocks, and each two blocks meet in a cell of their own.
    """
    halves = F.expr(
        "flatten(transform(array(length(word) - 1, length(word)), short -> array("
        "named_struct('short', short, 'side', 0, 'half', left(word, cast(short div 2 as int))), "
        "named_struct('short', short, 'side', 1, 'half', right(word, short - cast(short div 2 as int))))))"
    )
    rows = words.select("word", "n", F.inline(halves)).withColumn("half", F.xxhash64("half", "short", "side"))
    crowded = rows.groupBy("half").agg(F.count("*").alias("words"), F.sum(F.length("word")).alias("letters"))
    crowded = crowded.filter(F.col("letters") > LETTERS).select("half", F.least("words", F.ceil(F.col("letters") / LETTERS)).alias("blocks"))
    cells = F.expr(
        "flatten(transform(sequence(0L, blocks - 1), other -> CASE WHEN other = own "
        "THEN array(named_struct('row', own, 'col', own, 'known', true, 'asked', true)) "
        "ELSE array(named_struct('row', own, 'col', other, 'known', true, 'asked', false), "
        "named_struct('row', other, 'col', own, 'known', false, 'asked', true)) END))"
    )
    dealt = rows.join(crowded, "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "blocks")).select("word", "n", "half", "short", "side", F.inline(cells))
    dealt = dealt.select(
        F.xxhash64("half", "row", "col").alias("cell"), "short", "side", "word", "n", "known", "asked", F.length("word").alias("letters")
    )
    ordered = dealt.repartition("cell").sortWithinPartitions("short", "cell")
    return ordered.mapInArrow(lambda batches: map(_pairs_in, _packs(batches)), "word string, n long, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """Where each word of ``forms`` (word, form) ends when forms are followed to the last: word and root.

    Each step doubles the links that a word has followed.
    """
    found = pin(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not found.filter("moved").isEmpty():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        found = pin(found, "roots")
    return found.select("word", "root")


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The words of a corpus with their usual spelling: word, form, root, n, n_near and form_n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in the column ``text``, with A-Z in lower case.  Those with at
    least ``min_letters`` letters and ``min_count`` occurrences (n) count.  n_near is the number of words one letter apart.
    The most frequent of these, of equal ones the first by code points, is the word's ``form`` if it occurs at least ``times`` times as
    often; else the form is null.  ``root`` is the last word that forms lead to, the word itself if it has none.  Null and
    empty texts hold no words, and repeated rows count each.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant, or forms could lead in a circle")
    words = pin(count_words(documents, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.n") >= F.col("n") * times, F.col("best.form"))
    judged = pin(found.select("word", "n_near", form.alias("form"), F.when(form.isNotNull(), -F.col("best.n")).alias("form_n")), "forms")
    ends = roots(judged.filter("form IS NOT NULL"))
    return words.join(judged, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
