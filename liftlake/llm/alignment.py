"""Find known passages in texts: shared fingerprints by diagonal, then banded alignment."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from liftlake.llm.textarrays import mix


class Postings:
    """Inverted index of fingerprints: the passages that have each, and where."""

    def __init__(self, values: np.ndarray, passages: np.ndarray, places: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.passages, self.places = passages[order], places[order]
        self.values, self.first, self.counts = np.unique(values[order], return_index=True, return_counts=True)
        bits = max(20, int(16 * len(self.values)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[mix(self.values) >> self.shift] = True

    def lookup(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of an equal value and posting: the value's index, the passage and the place in it."""
        if not len(self.values):
            return (np.zeros(0, np.int64),) * 3
        likely = np.flatnonzero(self.maybe[mix(values) >> self.shift])
        at = np.minimum(np.searchsorted(self.values, values[likely]), len(self.values) - 1)
        equal = self.values[at] == values[likely]
        likely, at = likely[equal], at[equal]
        counts = self.counts[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting = np.repeat(self.first[at], counts) + within
        return np.repeat(likely, counts), self.passages[posting], self.places[posting]


class Regions(NamedTuple):
    """Places where a passage may lie: it begins between ``start`` and ``start`` plus twice the band's step."""

    texts: np.ndarray
    passages: np.ndarray
    starts: np.ndarray


def dense_bands(texts, positions, passages, places, steps: np.ndarray, least: np.ndarray) -> Regions:
    """Bands of diagonals in which a text and a passage share at least ``least[passage]`` fingerprints.

    Neighbouring bands overlap by half, so an alignment that drifts by up to ``steps[passage]``
    diagonals lies inside one of them whole.
    """
    step = steps[passages]
    band = (positions - places) // step
    texts, passages, band = np.tile(texts, 2), np.tile(passages, 2), np.concatenate([band, band - 1])
    key = mix(band.astype(np.uint64) + mix(passages.astype(np.uint64) + mix(texts.astype(np.uint64))))
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    first = first[counts >= least[passages[first]]]
    first = first[np.lexsort((band[first], passages[first], texts[first]))]
    return Regions(texts[first], passages[first], band[first] * steps[passages[first]])


class Alignment(NamedTuple):
    edits: int
    matched: int
    start: int
    end: int


def align(passage: np.ndarray, text: np.ndarray, start: int, width: int) -> Alignment:
    """Fit the whole ``passage`` into ``text`` with the fewest edits, on the diagonals from ``start`` to ``start + width``.

    Returns the edits, how many elements are equal, and the matched range of ``text``.
    """
    n, places = len(passage), np.arange(width + 1)
    costs = np.zeros((n + 1, width + 1), np.int32)
    inside = np.arange(n + width) + start
    near = text[np.clip(inside, 0, len(text) - 1)]
    known = (inside >= 0) & (inside < len(text))
    for i in range(n):
        row = costs[i] + ~((near[i : i + width + 1] == passage[i]) & known[i : i + width + 1])
        row[:-1] = np.minimum(row[:-1], costs[i, 1:] + 1)
        costs[i + 1] = np.minimum.accumulate(row - places) + places
    d = int(np.argmin(costs[n]))
    edits, i, matched, first, last = int(costs[n, d]), n, 0, None, None
    while i:
        same = bool(near[i - 1 + d] == passage[i - 1] and known[i - 1 + d])
        if costs[i, d] == costs[i - 1, d] + (not same):
            if same:
                matched, first = matched + 1, start + i - 1 + d
                last = first if last is None else last
            i -= 1
        elif d < width and costs[i, d] == costs[i - 1, d + 1] + 1:
            i, d = i - 1, d + 1
        else:
            d -= 1
    return Alignment(edits, matched, first or 0, 0 if last is None else last + 1)
