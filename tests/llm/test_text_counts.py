"""Words, repetition counts, shared lines, n-gram scores and languages against plain models."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftlake.llm.language_id import fit_language_model, marginals, predict_languages
from liftlake.llm.line_quality import judge_documents
from liftlake.llm.lm_scoring import pack, stupid_backoff, unpack
from liftlake.llm.textarrays import chunks, shingles, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}" for i in range(60_000))
#: Made up for the test: nulls, empty and very long texts, repeats, ties and characters of several bytes.
TEXTS = [
    None, "", "  \n\t ", "one", "one", "é è ü x\x0by", "a b c\n\na b c\r\nA b c\n# * & <x>|", LONG,
    " ".join("p q r s t u v w x".split() * 4), "one two three four five six seven eight nine\n" * 3, "12 34\n12 34", "$$$ %%%",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 3 else 2, t, "en", None if i % 3 else "h", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, part string")


def test_words_are_found_whatever_the_chunk_size():
    for size in (1, 7, 1 << 20):
        found = []
        for chunk in chunks(pa.array(TEXTS), size):
            spans = zip(chunk.word_texts.tolist(), chunk.starts, chunk.ends)
            words = [[] for _ in range(chunk.texts)]
            for text, a, b in spans:
                words[text].append(bytes(chunk.data[a:b]).decode())
            found += words
        assert found == [WORD.findall(t or "") for t in TEXTS]


def test_windows_never_cross_texts_and_short_texts_are_one_shingle():
    chunk = next(chunks(pa.array(["a b c d", "b c", "", "b c d"])))
    hashes = chunk.word_hashes()
    values, first = windows(hashes, chunk.word_offsets, 3)
    assert first.tolist() == [0, 1, 6] and values[1] == values[2]
    assert shingles(hashes, chunk.word_offsets, 3)[1].tolist() == [0, 0, 1, 3]


def counts_of(text):
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = set()
    for i in range(len(words) - 7):
        if runs[tuple(words[i : i + 8])] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_quality_counts_match_a_plain_model(documents):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge_documents(documents).collect()
    assert Counter((r["doc_id"], *[r[n] for n in names]) for r in found) == Counter(
        (r["doc_id"], *counts_of(r["text"])) for r in documents.collect()
    )
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert judge_documents(documents.limit(0)).count() == 0


def test_shared_lines_are_removed_but_copies_are_not_boilerplate(spark):
    def body(i, lines):
        words = np.random.default_rng(i).choice(list("abcdefghijklmnop"), (lines, 12, 6))
        return "\n".join(" ".join("".join(word) for word in line) for line in words)

    notice = "Subscribe to our newsletter 42 times for more stories like this one"
    rows = [(i, f"{notice}\n{body(i, 3)}", "news") for i in range(40)]
    rows += [(100 + i, body(999, 4), "news") for i in range(30)]  # copies of one document
    rows += [(200, f"{notice}\n{notice.upper()}\n{notice.replace('42', '7')}", "news"), (201, f"{notice}\n{body(3000, 2)}", "blog")]
    found = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), clean=True).collect()}
    assert found[0]["kept"] and notice not in found[0]["text"] and body(0, 3) == found[0]["text"]
    assert all(found[100 + i]["kept"] and found[100 + i]["text"] == body(999, 4) for i in range(30))
    assert not found[200]["kept"]
    assert notice in found[201]["text"]  # few documents of this host have it


def test_pages_made_of_shared_lines_count_each(spark):
    line = lambda seed: " ".join("".join(w) for w in np.random.default_rng(seed).choice(list("abcdefghijklmnop"), (12, 6)))
    shared = "\n".join(line(i) for i in range(18))
    rows = [(i, f"{shared}\n{line(100 + i)}\n{line(200 + i)}", "news") for i in range(40)]
    rows += [(1000 + i, "\n".join(line(1000 + 5 * i + k) for k in range(5)), "news") for i in range(160)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == set(range(40))
    assert all(r["removed_chars"] == len(shared.replace("\n", "")) for r in found if r["doc_id"] < 40)


def test_language_model_scores_match_a_plain_model(documents):
    rows = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in documents.collect()]
    for order in (1, 2, 3):
        grams = lambda words: Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
        total = sum((grams(w) for _, w in rows), Counter())
        size = sum(len(w) for _, w in rows)

        def score(words):
            own, result = grams(words), 0.0
            rest = lambda g: total[g] - own[g]
            for i in range(len(words)):
                value = max(rest((words[i],)), 0.4) / max(1, size - len(words))
                for n in range(2, min(order, i + 1) + 1):
                    gram = tuple(words[i - n + 1 : i + 1])
                    value = rest(gram) / rest(gram[:-1]) if rest(gram) else 0.4 * value
                result += math.log(value)
            return result

        found = Counter((r["doc_id"], r["n_words"], round(r["log_score"], 4)) for r in stupid_backoff(documents, order).collect())
        assert found == Counter((i, len(w), round(score(w), 4)) for i, w in rows)
    assert stupid_backoff(documents.limit(0)).count() == 0


def test_packed_integers_come_back():
    values = np.array([0, 1, 255, 256, 2**56 - 1], np.uint64)
    assert unpack(pack(values)).tolist() == values.tolist() and unpack(pack(values[:0])).tolist() == []


def test_marginals_match_the_sum_over_all_labelings():
    rng = np.random.default_rng(3)
    scores, transitions = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    found, _ = marginals(scores, np.array([4, 2]), transitions)
    for chain, length in enumerate((4, 2)):
        want = np.zeros((length, 3))
        for labels in np.ndindex(*[3] * length):
            weight = math.exp(sum(scores[chain, i, k] for i, k in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            for i, k in enumerate(labels):
                want[i, k] += weight
        assert np.allclose(found[chain, :length], want / want.sum(1, keepdims=True))


def test_languages_of_held_out_documents(spark, sf001, documents):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_language_model(rows.filter(~held_out))
    found = predict_languages(rows.filter(held_out), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    french, english = ([r["text"] for r in found if r["lang"] == k and len(r["text"]) > 400][0] for k in ("fr", "en"))
    mixed = spark.createDataFrame([(f"{french[:300]} {english[:300]}",), (english[:300],)], "text string")
    both, one = [r["score"] for r in predict_languages(mixed, model).collect()]
    assert both < 0.8 < one
    odd = {r["text"]: r for r in predict_languages(documents.select("text"), model).collect()}
    for text in (None, "", "12 34\n12 34", "$$$ %%%"):
        assert (odd[text]["lang_pred"], odd[text]["score"]) == ("und", 0.0)
    unseen = fit_language_model(rows.limit(0))
    assert {r["lang_pred"] for r in predict_languages(documents.select("text"), unseen).collect()} == {"und"}
