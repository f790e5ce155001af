"""Every operator over empty tables, null cells, empty and very long texts, repeated rows and clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftlake.llm import decontamination, language_id, license_scan, line_quality, lm_scoring, near_duplicates, sharding, source_mixing, warc

PASSAGE = "the quick brown fox jumps over the lazy dog and runs from the slow red cat"
ROWS = [
    (1, PASSAGE, "en", "a", 5), (1, PASSAGE, "en", "a", 5), (2, None, None, None, None), (None, None, None, None, None),
    (None, "hello world", "en", None, 1), (3, "", "en", "a", 0), (4, "word " * 200_000, "en", "b", 9), (5, "\n\n \t", "de", "b", 2),
    (6, " ".join(f"wort{i}" for i in range(40)), "de", "b", 2), (7, "12345 !!!", None, "c", 1), (8, "\x00\U0001f600 x", "en", "c", 3),
]
#: Names that the operators give to columns of their own.
CLASHING = ["_bucket", "_copies", "_counts", "_found", "_host", "_key", "_n", "_row", "kept", "leaks", "n_words", "node", "own_0", "part", "size", "text_hash"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE), (2, None), (3, ""), (None, "a b c")], "item_id long, text string")


ONE_ROW_EACH = {
    "mixing": source_mixing.mix_sources,
    "sharding": sharding.shard_by_bytes,
    "added shards": sharding.add_shards,
    "quality": line_quality.judge_documents,
    "licenses": license_scan.license_notices,
    "near duplicates": near_duplicates.duplicate_groups,
    "language": lambda docs: language_id.predict_languages(docs, language_id.fit_language_model(docs)),
    "language model": lm_scoring.stupid_backoff,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_every_document(documents, name):
    operator = ONE_ROW_EACH[name]
    clashing = documents.select("*", *[F.lit("own").alias(c) for c in CLASHING])
    for table in (documents, clashing):
        found = operator(table)
        assert len(set(found.columns)) == len(found.columns)
        assert Counter(r["doc_id"] for r in found.collect()) == Counter(r[0] for r in ROWS)
    assert operator(documents.limit(0)).count() == 0


def test_filters_return_the_table_as_it_was(documents, benchmark):
    table = documents.select("*", *[F.lit("own").alias(c) for c in CLASHING])
    filters = {
        "quality": (line_quality.kept_documents, {6: 1}),
        "near duplicates": (near_duplicates.without_near_duplicates, Counter(r[0] for r in ROWS) - Counter([1])),
        "leaks": (lambda docs: decontamination.without_leaks(docs, benchmark), Counter(r[0] for r in ROWS) - Counter([1, 1])),
        "mixing": (source_mixing.mixed_documents, None),
    }
    for name, (operator, expected) in filters.items():
        found = operator(table)
        assert found.dtypes == table.dtypes, name
        rows = found.collect()
        assert rows and all(r[c] == "own" for r in rows for c in CLASHING), name
        assert expected is None or Counter(r["doc_id"] for r in rows) == expected, name
        assert operator(table.limit(0)).count() == 0, name
    assert decontamination.without_leaks(documents, benchmark.limit(0)).count() == len(ROWS)


def test_odd_pages_come_back_from_archives(spark, scratch_dir):
    rows = [(1, "http://a", "<p>x"), (1, "http://a", "<p>x"), (2, None, None), (3, "http://b", ""), (4, "u", "<p>x"), (5, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("own"))
    for part, expected in ((pages, rows), (pages.limit(0), [])):
        folder = f"{scratch_dir}/{len(expected)}"
        warc.write_archives(part, folder)
        found = warc.read_archives(spark, folder).collect()
        assert sorted((r["page_id"], r["payload_bytes"]) for r in found) == sorted((r[0], len(r[2] or "")) for r in expected)
