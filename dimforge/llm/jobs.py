"""Runnable jobs over ``<data_dir>/<table>.parquet``, each ``(spark, data_dir)`` -> DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.contamination import find_items
from dimforge.llm.language import fit, with_language
from dimforge.llm.licences import find_licences
from dimforge.llm.near_duplicates import near_duplicates
from dimforge.llm.neighbours import nearest
from dimforge.llm.packing import pack
from dimforge.llm.personal_data import all_spans, find_personal_data, written_spans
from dimforge.llm.repeated_passages import repeated_passages
from dimforge.llm.token_codec import with_decoded, with_token_ids
from dimforge.llm.token_counts import with_token_counts
from dimforge.session import read_table, run_folder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside a ten-word passage of a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_words", "longest_start", "longest_item")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose two-word shingles overlap by 80 hundredths or more, as groups with one kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), run_folder(spark, "near_duplicates"),
                            shingle=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(docs, tokenizer_definition(tokenizers))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Fingerprints of every document's token ids and of the text that they give back."""
    ranks = (Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_text(encoding="ascii")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = with_decoded(with_token_ids(docs, ranks).drop("text"), ranks)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens laid out in training sequences of at most 1024."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizers), run_folder(spark, "packing"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit(docs, ~held_out)
    found = with_language(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)
    return found.drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20, factor=1.5)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.col("phrases.start")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    covered = F.coalesce(F.array_max("licences.covered"), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(F.col("phrases.label")).alias("base_labels"),
                        joined(F.concat("phrases.label", "licences.label")).alias("labels"),
                        F.when(F.size("phrases") > 0, 1.0).otherwise(covered).alias("score"), "licences")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by fixed format and by learned context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, run_folder(spark, "personal_data"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(written_spans(F.col("base_spans")), 256).alias("base_sha256"),
                        written_spans(all_spans("base_spans", "more_spans")).alias("spans"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"), run_folder(spark, "repeated_passages"), words=50)
