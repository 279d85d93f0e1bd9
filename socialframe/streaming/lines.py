"""Streaming jobs over line files (reviews and businesses) arriving as new files.

A line whose exact text was seen before anywhere in the stream is ignored.
The stream keeps the SHA-256 digest of each distinct text in its state store
rather than the text itself, which keeps the state a fixed 32 bytes per
line. Each batch updates a stored table with one row per key (see
``sources.stored``); unusable lines go to a quarantine log with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.functions.text import category_pieces, split_parts
from socialframe.sources.reviews import QUARANTINE, parse_review_lines, review_lines_rejects, usable_reviews
from socialframe.sources.stored import StoredTable
from socialframe.streaming.feed import parquet_stream
from socialframe.streaming.runs import run_available, run_updates

LINES_SCHEMA = "line_no bigint, value string"
REVIEW_TOTALS = StoredTable("business_id string, sum_stars double, n_reviews bigint", ("business_id",),
                            {"sum_stars": "sum", "n_reviews": "sum"})
CATEGORY_COUNTS = StoredTable("category string, n bigint", ("category",), {"n": "sum"})


def distinct_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New line texts only: repeats of an earlier text, in any batch, are dropped."""
    lines = parquet_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    return (lines.withColumn("_digest", F.sha2("value", 256)).dropDuplicates(["_digest"]).drop("_digest"))


def average_reviews(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Keep per-business rating totals up to date as review lines arrive."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Two tables are written from the batch, whose deduplication should run once.
        batch.persist()
        totals = usable_reviews(parse_review_lines(batch)).groupBy("business_id").agg(
            F.sum("stars").alias("sum_stars"), F.count(F.lit(1)).alias("n_reviews"))
        REVIEW_TOTALS.upsert(totals, table, batch_id)
        QUARANTINE.upsert(review_lines_rejects(batch), quarantine, batch_id)
        batch.unpersist()
        REVIEW_TOTALS.compact(spark, table)
        QUARANTINE.compact(spark, quarantine)

    run_available(distinct_line_stream(spark, source, max_files_per_trigger), handle, checkpoint)


def read_review_averages(spark: SparkSession, table: str) -> DataFrame:
    """``business_id, avg_stars, n_reviews`` from the stored totals."""
    totals = REVIEW_TOTALS.read(spark, table)
    return totals.select("business_id", (F.col("sum_stars") / F.col("n_reviews")).alias("avg_stars"), "n_reviews")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return QUARANTINE.read(spark, quarantine)


def count_categories(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Keep category occurrence counts up to date as business lines arrive."""
    def count(batch: DataFrame) -> DataFrame:
        parts = batch.select(split_parts("value", "::").alias("p")).where(F.size("p") >= 3)
        pieces = parts.select(F.explode(category_pieces(F.get("p", 2))).alias("category"))
        return pieces.groupBy("category").agg(F.count(F.lit(1)).alias("n"))

    run_updates(distinct_line_stream(spark, source, max_files_per_trigger), CATEGORY_COUNTS, count, table, checkpoint)


def read_category_counts(spark: SparkSession, table: str) -> DataFrame:
    return CATEGORY_COUNTS.read(spark, table)
