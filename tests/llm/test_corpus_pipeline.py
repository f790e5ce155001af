"""The corpus pipeline over small tables with planted faults."""

import random
from collections import Counter

import corpus_pipeline


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


def test_every_stage_works_on_what_the_one_before_kept(spark, scratch_dir):
    leak = prose(9000, 30)
    texts = {i: prose(i) for i in range(60)} | {100: prose(1), 101: prose(1) + " end", 200: prose(300) + " " + leak, 300: "short", 301: None}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "extra") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, note string")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        kept.append(Counter(r["doc_id"] for r in docs.collect()))
        assert docs.columns[:6] == documents.columns
    clean = Counter(range(60))
    assert kept[0] == clean + Counter([100, 101, 200])
    assert kept[1] == clean + Counter([200])
    assert kept[2] == clean
    assert set(kept[3]) <= set(clean) and max(kept[3].values()) <= 2
    assert kept[4] == kept[3]

    result = corpus_pipeline.run(spark, scratch_dir)
    assert Counter(r["doc_id"] for r in result.collect()) == kept[4]


def test_an_empty_table_passes_through(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
