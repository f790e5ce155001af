"""Words of Arrow text columns as flat numpy arrays.

Row functions of this package run inside Arrow batches.  They look at the UTF-8
bytes of many texts at once, so the cost per word is a few array operations and
no Python object is made for a word.  Work goes chunk by chunk to bound memory;
a text is never cut, so a chunk is larger than asked only when one text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64 from 0 to at least ``size``."""
    if len(_powers[base]) <= size:
        steps = np.full(max(size, CHUNK_BYTES * 2) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets at which its texts begin; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def range_hasher(data: np.ndarray):
    """A function that hashes the byte ranges ``(starts, ends)`` of ``data``; equal bytes get equal values."""
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=total[1:])
    inverse = _power_table(_INVERSE, len(data))
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i]`` to ``starts[i] + sizes[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


#: Everything but ASCII digits, lower-case ASCII letters and the bytes of other characters.
IS_MARK = np.ones(256, bool)
IS_MARK[ord("0") : ord("9") + 1] = IS_MARK[ord("a") : ord("z") + 1] = IS_MARK[128:] = False


class Chunk:
    """Some consecutive texts of a column with the byte ranges of their words, which bytes in ``breaks`` end."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE):
        self.first, self.data, self.offsets = first, data, offsets
        self.texts = len(offsets) - 1
        inside = ~breaks[data]
        begins, ends = inside.copy(), inside.copy()
        if len(data):
            begins[1:] &= ~inside[:-1]
            ends[:-1] &= ~inside[1:]
            filled = offsets[1:] > offsets[:-1]
            heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
            begins[heads] = inside[heads]
            ends[tails] = inside[tails]
        self.inside = inside
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        #: Text i has the words word_offsets[i] to word_offsets[i + 1].
        self.word_offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.word_offsets)

    @property
    def word_texts(self) -> np.ndarray:
        """The text that each word belongs to, counted from the start of the chunk."""
        return np.repeat(np.arange(self.texts), self.counts)

    def hasher(self):
        """A function that hashes the byte ranges ``(starts, ends)`` of the chunk; equal bytes get equal values."""
        return range_hasher(self.data)

    def word_hashes(self) -> np.ndarray:
        return self.hasher()(self.starts, self.ends)


def slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in parts of about ``size`` bytes of whole texts: the first row, the bytes and the offsets of each."""
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = min(rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def chunks(texts: pa.Array, size: int = CHUNK_BYTES, breaks: np.ndarray = IS_SPACE) -> Iterator[Chunk]:
    """The column in chunks of about ``size`` bytes of whole texts."""
    for row, data, offsets in slices(texts, size):
        yield Chunk(row, data, offsets, breaks)


def windows(hashes: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words inside one text; returns the values and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = hashes[:n].copy()
    for k in range(1, size):
        values *= _ODD
        values += hashes[k : n + k]
    whole = np.ones(len(hashes), bool)
    for k in range(1, size):  # runs that begin in the last words of a text would cross its end
        at = word_offsets[1:] - k
        whole[at[at >= word_offsets[:-1]]] = False
    first = np.flatnonzero(whole[:n])
    return mix(values[first]), first


def shingles(hashes: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words with the text of each; a shorter text with words counts as one run of all its words."""
    values, first = windows(hashes, word_offsets, size)
    texts = np.searchsorted(word_offsets, first, "right") - 1
    counts = np.diff(word_offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            total[has] = total[has] * _ODD + hashes[word_offsets[short[has]] + k]
        values = np.concatenate([values, mix(total + counts[short].astype(np.uint64))])
        texts = np.concatenate([texts, short])
        order = np.argsort(texts, kind="stable")
        values, texts = values[order], texts[order]
    return values, texts


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``flags`` between consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
