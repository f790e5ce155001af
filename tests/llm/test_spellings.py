"""Spelling variants against plain comparison of all words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftlake.llm import spellings


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, min_letters, min_count, times):
    lower = lambda run: "".join(c.lower() if c < "\x80" else c for c in run)
    counts = Counter(lower(r) for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((-m, x) for x, m in words.items() if one_apart(w, x)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= times * n else None for w, n in words.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def corpus(seed: int, size: int) -> list[str | None]:
    """Words made up from few letters, so that many are one apart."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÀÿ÷", k=rng.randint(2, 8))) for _ in range(size)]
    words += ["abcde" * 40, "abcde" * 40 + "x", "aaaaa", "aaaaaa", "aaaaaaa"]
    drawn = rng.choices(words, [1 / (1 + i) for i in range(len(words))], k=size * 8) + words * 2
    texts = [" ".join(drawn[i : i + 50]) for i in range(0, len(drawn), 50)]
    return texts + [None, "", "1234 -- \U0001f600 Ă漢", "AAAAA AaAaA aaaaa", texts[0]]


@pytest.mark.parametrize("letters", [spellings.LETTERS, 300])
def test_same_groups_as_from_all_pairs(spark, monkeypatch, letters):
    """Also with tiny indexes, so that words sharing a half are dealt into blocks."""
    monkeypatch.setattr(spellings, "LETTERS", letters)
    texts = corpus(3, 600)
    rows = spark.createDataFrame([(t, "own", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = [tuple(r) for r in spellings.spelling_variants(rows, 4, 2).collect()]
    expected = plain(texts, 4, 2, 2)
    assert len(found) == len(expected) and set(found) == expected
    assert any(f[1] != f[2] for f in found if f[1])


def test_no_words(spark):
    rows = spark.createDataFrame([(None,), ("",), ("rare words here",)], "text string")
    assert spellings.spelling_variants(rows).count() == 0
    assert spellings.spelling_variants(rows.limit(0)).count() == 0


def test_very_long_words(spark):
    long = "y" * 20_000
    rows = spark.createDataFrame([(long,), (long + "y",), (long,)], "text string").withColumn("text", F.concat_ws(" ", "text", "text"))
    found = {len(r["word"]): (r["n"], r["n_near"], r["form_n"]) for r in spellings.spelling_variants(rows, min_count=1).collect()}
    assert found == {20_000: (4, 1, None), 20_001: (2, 1, 4)}
