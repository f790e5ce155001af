"""Hard negatives against plain sorting of all scores."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from liftlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain(rows, every, positives, negatives, least):
    """The same result from every pair's own product."""
    whole = [
        (i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, label, a in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in whole if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and least * -positive <= 100 * -n <= 100 * -positive]
            found |= {(anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)}
    return found


def table(seed: int, size: int):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 0.2, (4, 12))
    rows = [(i, int(rng.integers(0, 4)), (centers[rng.integers(0, 4)] + rng.normal(0, 0.1, 12)).astype(np.float32).tolist()) for i in range(size)]
    same = rows[5][2]
    rows = [(i, label, same if i % 3 == 0 else v) for i, label, v in rows]
    odd = [(None, 1, same), (1001, None, same), (1002, 1, None), (1003, 1, [None] + same[1:]), (1004, 1, [math.nan] + same[1:]),
           (1005, 2, [math.inf] + same[1:]), (1010, 3, [5.0, -70.0]), (1020, 3, [])]
    random.Random(seed).shuffle(rows)
    return rows + odd


@pytest.mark.parametrize("group", [mining.ANCHORS, 7])
def test_same_rows_as_from_all_products(spark, monkeypatch, group):
    monkeypatch.setattr(mining, "ANCHORS", group)
    rows = table(1, 400)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), anchor_every=10, positives=4, negatives=3)
    got = [tuple(r) for r in found.collect()]
    assert len(set(got)) == len(got) and set(got) == plain(rows, 10, 4, 3, 80) != set()


def test_scores_are_exact_for_large_components():
    rng = np.random.default_rng(2)
    anchors, rows = (rng.integers(-mining.LARGEST, mining.LARGEST, (n, 16), np.int32) for n in (5, 9))
    expected = rows.astype(object) @ anchors.T.astype(object)
    assert (mining.scores(mining.bit_planes(rows), mining.subset_sums(anchors)) == expected).all()


def test_repeated_rows_and_empty_tables(spark):
    one = [1.0] * 8
    rows = [(0, 0, one), (0, 0, one), (1, 0, one), (1, 0, one), (2, 1, one), (2, 1, one)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r)[:4] for r in mining.hard_negatives(vectors).collect())
    assert found and {f[0] for f in found} == {0} and {f[1] for f in found} == {1} and {f[3] for f in found} == {2}
    assert mining.hard_negatives(vectors.limit(0)).count() == 0
    assert mining.hard_negatives(vectors.filter("vec_id <> 0")).count() == 0
