"""The package's operators over whole tables: each query takes (spark, tables_folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.llm import decontamination, language_id, license_scan, line_quality, lm_scoring, near_duplicates, sharding, source_mixing, subwords, warc
from liftlake.plans.workspace import new_run_folder
from liftlake.sources.tables import read_table


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The words a training mix takes of every document; sources weigh 3, 1, 2 in turn and none repeats over twice."""
    mix = source_mixing.mix_sources(read_table(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def byte_balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of all documents with nearly equal bytes, copies together."""
    placed = sharding.shard_by_bytes(read_table(spark, tables, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC and list the records found when the archives are read back."""
    archives = new_run_folder(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), archives)
    found = warc.read_archives(spark, archives)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "verified")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Length, symbol and repetition counts of every document and whether the quality rules keep it."""
    judged = line_quality.judge_documents(read_table(spark, tables, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the edits between them."""
    return decontamination.leaked_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices of every document, with their coverage and place; an empty list where there are none."""
    return license_scan.license_notices(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its least doc_id."""
    return near_duplicates.duplicate_groups(read_table(spark, tables, "documents")).drop("text_hash")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document's text, from a model that never sees a quarter of them (held_out)."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    marked = documents.withColumn("held_out", held_out)
    model = language_id.fit_language_model(marked.filter("NOT held_out").select("text", "lang"))
    return language_id.predict_languages(marked.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under the n-grams of all others."""
    return lm_scoring.stupid_backoff(read_table(spark, tables, "documents"))


def piece_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    The model ``piece_bpe_32k.model`` lies in the folder ``tokenizers``, by default the one that TOKENIZER_DIR names.
    """
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoded = subwords.add_pieces(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    decoded = subwords.add_decoded(encoded.drop("text"), model)
    ids = F.array_join(F.col("pieces").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
