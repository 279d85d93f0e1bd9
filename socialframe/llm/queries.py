"""Ready-made runs of the text operators over a dataset folder.

Every function takes a session and a folder with one Parquet table per source
(``documents``, ``pages``, ``benchmark``, ``conversations``) and runs one
operator with production settings over a whole table. Tokenizer files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from socialframe.llm import (chat_format, decontaminate, html_text, quality_rules, sentencepiece_codec, simhash_dedup,
                             substring_dedup, token_counts, token_shards, toxicity, warc)
from socialframe.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", F.col("text").alias("original"))
    encoded = sentencepiece_codec.encode(docs, model, text_col="original")
    decoded = sentencepiece_codec.decode(encoded, model)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                          F.col("text").eqNullSafe(F.col("original")).alias("round_trip"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of the base and the current policy."""
    ledger = quality_rules.evaluate(_table(spark, folder, "documents"))
    passed = quality_rules.passes
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passed("base")).alias("base_failed"), (passed("base") & passed("v1")).alias("kept"), "failed_bits")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of the words left once repeated passages are gone."""
    cleaned = substring_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), quality_rules.SPACE), "")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and place."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others are held out."""
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out("doc_id"))
    scored = toxicity.score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.col("neighbours.doc_id").alias("evidence"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2048 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page under the shared folder and list what the archives hold."""
    warc.register(spark)
    path = scratch_path(spark, "warc")
    warc.archive_records(_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").option("payload", "false").load(path)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return chat_format.render_chats(_table(spark, folder, "conversations"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token shards under the shared folder and list where each sequence lies."""
    return token_shards.write_shards(_table(spark, folder, "documents"), scratch_path(spark, "token-shards"),
                                     tokenizer_file("byte_bpe_50k.tiktoken"))
