"""Exact comparison of blocks of texts, against a plain loop."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from liftlake.llm.near_duplicates import BUCKET_BITS, connected


def test_blocks_connect_the_texts_that_a_loop_over_pairs_connects():
    """Edited copies of one list of shingles, some with repeated shingles, one of them empty."""
    rng = random.Random(1)
    base, sets = [rng.getrandbits(32) for _ in range(150)], [[]]
    for i in range(150):
        values = list(base) + base[:9] * (2 * (i % 5 == 0))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(146)
            values[at : at + 5] = [rng.getrandbits(32) for _ in range(5)]
        sets.append(values)
    near = np.array([rng.random() < 0.5 for _ in sets])
    counts, first = [Counter(s) for s in sets], list(range(len(sets)))
    for i in range(1, len(sets)):
        for j in range(1, i):
            shared = (counts[i] & counts[j]).total()
            if (near[i] or near[j]) and shared >= 0.8 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    features = [np.sort(np.array(s, np.uint32)).tobytes() for s in sets]
    found = connected(features, near, np.ones(1 << BUCKET_BITS, np.float32), 0.8)
    assert found.tolist() == first and 1 < len(set(first)) < len(sets)
