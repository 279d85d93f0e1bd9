"""From raw documents to token ids, in five stages.

Each stage is a function of the session, the documents kept so far and the
dataset folder. Its result is written as Parquet and read back before the next
one starts, so a lost executor costs at most one stage, and each stage can be
run again from its stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from socialframe.llm import decontaminate, quality_rules, sentencepiece_codec, simhash_dedup, substring_dedup
from socialframe.llm.queries import tokenizer_file
from socialframe.session import SavedTable


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document already has."""
    cleaned = substring_dedup.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids."""
    return sentencepiece_codec.encode(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "piece_ids")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = SavedTable(stage(spark, docs, sf_dir), f"pipeline-{name}").df
    return docs
