"""Copies, passages, archives, lists, mixing and sharding against plain models."""

import datetime as dt
import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlake.llm import license_scan, warc
from liftlake.llm.components import components
from liftlake.llm.decontamination import leaked_items, without_leaks
from liftlake.llm.license_scan import license_notices
from liftlake.llm.near_duplicates import duplicate_groups, without_near_duplicates
from liftlake.llm.sharding import add_shards, balance, shard_by_bytes
from liftlake.llm.source_mixing import fit_budget, mix_sources, mixed_documents
from liftlake.llm.url_filters import filter_captures

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents of their own, edited and exact copies, and odd rows; extra columns clash with names the operators use."""
    texts = {i: " ".join(prose(i, 60 + i)) for i in range(40)}
    for copy in range(12):
        words = prose(0, 200)
        words[5 + 15 * copy] = f"edit{copy}"
        texts[100 + copy] = " ".join(words)
    texts |= {200: texts[1], 201: texts[1], 300: None, 301: None, 302: "", 303: "two words", 304: "two words"}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", 5) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[3:4], DOCUMENTS)


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(50)] + [(7, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    for a, b in itertools.combinations(sorted(found), 2):
        assert (found[a] == found[b]) == (root(a) == root(b))
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_share_a_group(documents):
    found = duplicate_groups(documents).collect()
    assert len(found) == documents.count()
    groups = defaultdict(set)
    for r in found:
        groups[r["group_id"]].add(r["doc_id"])
    copies = {frozenset(g) for g in groups.values() if len(g) > 1}
    assert copies == {frozenset(range(100, 112)), frozenset({1, 200, 201}), frozenset({303, 304})}
    kept = Counter(r["doc_id"] for r in without_near_duplicates(documents).collect())
    assert kept == Counter({i: 1 for i in {r["doc_id"] for r in found} - set(range(101, 112)) - {200, 201, 304}})
    assert duplicate_groups(documents.limit(0)).count() == 0 == without_near_duplicates(documents.limit(0)).count()


def test_copies_are_found_among_pages_of_one_template(spark):
    """Pages of a template are less alike than copies are, but may look closer by their sketches."""
    template, texts = prose(1, 350), {}
    for i in range(300):
        own = prose(100 + i, 50)
        texts[i] = template + own
        if i < 60:
            texts[1000 + i] = template + own[:28] + prose(5000 + i, 22)
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in duplicate_groups(rows).collect()}
    assert groups == {i: i % 1000 for i in texts}


def test_benchmark_passages_are_found_through_edits(spark):
    items = [(i, "  ".join(prose(5000 + i, 20 + 10 * i))) for i in range(5)] + [(9, None), (10, "short"), (11, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hidden = lambda text: " ".join(prose(1, 30)) + " " + text + " " + " ".join(prose(2, 30))
    edited = items[2][1][:60] + "XY" + items[2][1][62:]
    texts = [
        hidden(items[0][1].upper().replace("  ", ", ")), hidden(edited), hidden(" ".join(prose(77, 50))), None, "", items[1][1],
        hidden(items[4][1]) * 50, hidden(" ".join(reversed(items[3][1].split()))), "short",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("leaks", F.lit("own"))
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in leaked_items(rows, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 2), (5, 1), (6, 4)} and found[0, 0] == 0
    clean = without_leaks(rows, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {2, 3, 4, 7, 8} and clean.columns == rows.columns
    assert without_leaks(rows, benchmark.limit(0)).count() == len(texts)


def test_excerpts_and_short_items_are_found(spark):
    """Every verbatim stretch of 99 letters of a long item, and whole items too short for edits."""
    long, short = "".join(prose(900, 90)), "what is the answer to it"
    benchmark = spark.createDataFrame([(1, long), (2, short), (3, "tiny")], "item_id long, text string")
    around = lambda text: " ".join(prose(1, 30)) + " " + text + " " + " ".join(prose(2, 30))
    texts = [around(long[at : at + 99]) for at in range(0, len(long) - 99, 7)]
    plain = [around(t) for t in ("What is the answer, to it?", "what is the answer to us", "tiny", long[:50])]
    rows = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(rows, benchmark).collect()}
    assert found == {(i, 1) for i in range(len(texts))} | {(len(texts), 2)}


def test_copies_without_ids_and_shared_ids(spark):
    a, b = (" ".join(prose(s, 60)) for s in (1, 2))
    rows = [(7, a), (7, b), (None, a), (8, a), (None, "words of its own"), (None, "words of its own")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, a), (7, b), (None, "words of its own")], key=str)


def test_license_notices_with_their_place(spark):
    texts = [
        "some words first. Licensed under the Apache License, Version 2.0. More words", "Released, under THE MIT license!", None, "",
        "licensed under the terms of a friendly handshake", "x " * 9 + "This work is licensed under the GNU General Public License, version 3",
        "Licensed under CC BY-NC 4.0\nLicensed under CC BY-NC 4.0",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(x["license"], x["first_word"], x["last_word"], x["coverage"]) for x in r["licenses"]] for r in license_notices(rows).collect()}
    assert found[0] == [("Apache-2.0", 3, 10, 1.0)]
    assert found[1] == [("MIT", 0, 4, 1.0)]
    assert found[2] == found[3] == found[4] == []
    assert found[5] == [("GPL-3.0-only", 9, 20, 1.0)]
    assert sorted(x[:3] for x in found[6]) == [("CC-BY-NC-4.0", 0, 6), ("CC-BY-NC-4.0", 7, 13)]


def test_similar_licenses_are_told_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
    later = "either version {} of the License, or (at your option) any later version."
    notices = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License v3.0": "GPL-3.0-only",
        header.format("program", "General Public License") + later.format(2): "GPL-2.0-or-later",
        header.format("program", "General Public License") + "version 2 of the License.": "GPL-2.0-only",
        header.format("library", "Lesser General Public License") + later.format("2.1"): "LGPL-2.1-or-later",
        header.format("program", "Affero General Public License") + later.format(3): "AGPL-3.0-or-later",
        header.format("program", "General Public License") + later.format(3): "GPL-3.0-or-later",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0", "Licensed under CC0 1.0": "CC0-1.0",
        license_scan._BSD + "3. " + license_scan._BSD_NAMES: "BSD-3-Clause", license_scan._BSD: "BSD-2-Clause",
    }
    rows = spark.createDataFrame([(f"some words. {text} More words",) for text in notices], "text string")
    found = {r["text"][12:-11]: [x["license"] for x in r["licenses"]] for r in license_notices(rows).collect()}
    assert found == {text: [name] for text, name in notices.items()}


def test_archives_come_back_exactly(spark, scratch_dir):
    pages = [(1, "http://a/", "<p>x</p>"), (2, "http://b/\r\nX: y", "<p>x</p>"), (3, None, None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\0"), (None, "n", "<p>x</p>"), (5, "u", "é\r\n\r\nWARC/1.1\0")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    warc.write_archives(table, f"{scratch_dir}/archives")
    found = warc.read_archives(spark, f"{scratch_dir}/archives", payloads=True).collect()
    assert all(r["verified"] for r in found)
    facts = lambda html: (len((html or "").encode()), warc.base32_sha1((html or "").encode()))
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in found) == Counter((i, *facts(h)) for i, _, h in pages)
    refers = {r["page_id"]: r["refers_to"] for r in found}
    assert refers == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: 2}
    stored = {r["page_id"]: bytes(r["payload"]) for r in found if r["record_type"] == "response"}
    assert stored == {2: b"<p>x</p>", 4: b"", 5: "é\r\n\r\nWARC/1.1\0".encode()}


def test_long_records_and_damaged_archives():
    long = warc.record(1, "u", b"x" * (17 << 20), None, "1970-01-01T00:00:00Z")
    short = warc.record(2, "u", b"y", None, "1970-01-01T00:00:00Z")
    archive = warc.gzip_member(long, 1) + warc.gzip_member(short, 1)
    assert archive[-1] == 0 == warc.gzip_member(long, 1)[-1]
    assert [hashlib.md5(x).digest() for x in warc.members(memoryview(archive))] == [hashlib.md5(x).digest() for x in (long, short)]
    with pytest.raises(ValueError):
        list(warc.members(memoryview(archive[:-9])))
    with pytest.raises(ValueError):
        warc.parse(short + b"more")


def test_lists_apply_as_of_the_fetch(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=rng.randrange(0, 2000, 20))
    domains = ["bad.example", "x.bad.example", "fine.example", "example", "y.x.bad.example"]
    entries = [(rng.choice(domains), moment(), rng.choice(["add", "remove"])) for _ in range(60)] + [(None, start, "add"), ("example", None, "add")]
    captures = [(i, f"https://u@{rng.choice(domains).upper()}.:80/p?q#f", moment()) for i in range(200)]
    captures += [(900, None, start), (901, "not a url", start), (902, "http://bad.example/", None), (0, *captures[0][1:])]
    found = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, listed_at timestamp, action string"),
    ).collect()
    assert len(found) == len(set(captures))

    def active(domain, at):
        past = [(t, action == "add") for d, t, action in entries if d == domain and t and t <= at]
        return max(past)[1] if past else False

    for r in found:
        parts = r["host"].split(".")
        listed = [d for d in (".".join(parts[i:]) for i in range(len(parts))) if r["fetched_at"] and active(d, r["fetched_at"])]
        assert (r["blocked"], r["listed_domain"]) == (bool(listed), listed[0] if listed else None)


def test_budgets_are_met_as_closely_as_whole_documents_can():
    rng = np.random.default_rng(5)
    for _ in range(40):
        lengths = np.sort(rng.choice(np.arange(2, 40), 4, replace=False))
        counts = rng.integers(1, 4, 4)
        budget = int(rng.integers(0, lengths @ counts + 5))
        take = fit_budget(lengths, counts, budget)
        assert (0 <= take).all() and (take <= counts).all() and take @ lengths <= budget
        floor = np.floor(counts * min(1, budget / (lengths @ counts))).astype(int)
        sums = {int(np.dot(t, lengths)) for t in itertools.product(*[range(f, c + 1) for f, c in zip(floor, counts)])}
        assert take @ lengths == max(s for s in sums if s <= budget)


def test_sources_come_near_their_targets(documents):
    found = mix_sources(documents).collect()
    assert len(found) == documents.count()
    sources = sorted({r["source"] for r in found}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in sources}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    budget, targets, open_sources = 1.5 * sum(sizes.values()), {}, set(sources)
    while open_sources:
        level = (budget - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if full else level * weights[s] for s in full or open_sources}
        open_sources = open_sources - full if full else set()
    for s in sources:
        rows = [r for r in found if r["source"] == s]
        assert all(r["target"] == pytest.approx(targets[s]) and r["source_size"] == sizes[s] for r in rows)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
        assert abs(sum(r["taken"] for r in rows) - targets[s]) <= 60
    again = Counter((r["doc_id"], r["copies"]) for r in mix_sources(documents).collect())
    assert again == Counter((r["doc_id"], r["copies"]) for r in found)
    taken = Counter()
    for r in found:
        taken[r["doc_id"]] += r["copies"]
    mixed = mixed_documents(documents)
    assert Counter(r["doc_id"] for r in mixed.collect()) == +taken and mixed.columns == documents.columns
    assert mixed_documents(documents.limit(0)).count() == 0


def test_shards_have_nearly_equal_bytes_and_keep_copies_together(documents):
    found = shard_by_bytes(documents, 4).collect()
    assert len(found) == documents.count()
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        texts[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    sharded = add_shards(documents, 4)
    assert sharded.columns == [c for c in documents.columns if c != "shard"] + ["shard"]
    assert Counter((r["doc_id"], r["shard"]) for r in sharded.collect()) == Counter((r["doc_id"], r["shard"]) for r in found)
    assert shard_by_bytes(documents.limit(0)).count() == 0


def test_differencing_beats_filling_the_smallest_shard():
    rng = np.random.default_rng(6)
    items = rng.lognormal(8, 1, 400).astype(int)
    sizes = np.zeros((len(items), 8), int)
    sizes[:, 0] = items
    to = balance(sizes, 8)
    assert all(sorted(row) == list(range(8)) for row in to.tolist())
    spread = np.ptp(np.bincount(to[:, 0], items))
    greedy = np.zeros(8, int)
    for item in sorted(items, reverse=True):
        greedy[np.argmin(greedy)] += item
    assert spread <= np.ptp(greedy)
