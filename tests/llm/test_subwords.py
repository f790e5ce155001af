"""Piece ids and decoded texts against the model's own library."""

import os
import random
from pathlib import Path

import pytest

from liftlake.llm.subwords import add_decoded, add_pieces, piece_model


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    letters = ["a", "e", "t", "h", "i", "n", "s", " ", " ", "▁", "\n", "é", "漢", "字", "1", "0", ".", ",", "ß", "\U0001f469", "‍", "X", "-", "="]
    texts = ["".join(rng.choices(letters[: rng.randint(1, len(letters))], k=rng.randint(0, 80))) for _ in range(3000)]
    return texts + [
        None, "", " ", "   ", "a" * 5000, " " * 3000, "aab" * 3000, "</s><0x41><unk>", "▁a▁▁b", "\x00\x01", "ab" * 999 + " ",
        "\n\n\n\t\t  x", "他们在哪里" * 500, "the quick brown fox " * 20_000,
    ]


def test_same_ids_and_texts_as_the_library(spark, model):
    library, texts = piece_model(model).library, odd_texts()
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:2], "doc_id int, text string, decoded string").repartition(3)
    found = add_decoded(add_pieces(table, model), model).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        expected = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["pieces"] == expected
        assert row["decoded"] == library.decode(expected)
    assert add_decoded(add_pieces(table.limit(0), model), model).count() == 0


def test_ids_from_elsewhere(spark, model):
    """Bytes that make no character, control ids and ids that don't exist."""
    library, rng = piece_model(model).library, random.Random(6)
    lists = [[rng.randrange(3, 259) if rng.random() < 0.5 else rng.randrange(32_000) for _ in range(rng.randint(0, 12))] for _ in range(2000)]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, pieces array<int>")
    assert {r["i"]: r["decoded"] for r in add_decoded(table, model).collect()} == {i: library.decode(x) for i, x in enumerate(lists)}
    strange = spark.createDataFrame([(None,), ([None, -5, 99_999],)], "pieces array<int>")
    assert [r["decoded"] for r in add_decoded(strange, model).collect()] == ["", ""]
