"""The review file: ``review_id::reviewer_id::business_id::stars``.

Exact repeated lines count once (``3`` and ``3.0`` are different lines). A
line is usable with at least four ``::`` parts and a rating made of digits
with an optional decimal part; extra parts are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.functions.text import is_decimal_text, split_parts
from socialframe.sources.stored import StoredTable

REVIEW_TABLE = StoredTable(
    "review_id string, latest struct<delivery: bigint, line_no: bigint, reviewer_id: string, business_id: string, stars: double>",
    ("review_id",), {"latest": "max"})
QUARANTINE = StoredTable("line_no bigint, value string, reason string", ("line_no", "value", "reason"))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``line_no, value, n_parts, review_id, reviewer_id, business_id, stars_text, stars``."""
    p = split_parts("value", "::")
    stars_text = F.get(p, 3)
    return lines.select(
        "line_no", "value", F.size(p).alias("n_parts"),
        F.get(p, 0).alias("review_id"), F.get(p, 1).alias("reviewer_id"),
        F.get(p, 2).alias("business_id"), stars_text.alias("stars_text"),
        F.when(is_decimal_text(stars_text), stars_text.try_cast("double")).alias("stars"))


def usable_reviews(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("n_parts") >= 4) & F.col("stars").isNotNull())


def read_reviews(lines: DataFrame) -> DataFrame:
    """Typed reviews from distinct usable lines: ``review_id, reviewer_id, business_id, stars``.

    Deduplication hashes the whole line, which spreads a very popular
    business across all partitions instead of gathering it in one.
    """
    distinct = lines.select("value").distinct().withColumn("line_no", F.lit(0).cast("bigint"))
    return usable_reviews(parse_review_lines(distinct)).select("review_id", "reviewer_id", "business_id", "stars")


def review_lines_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine every copy of an unusable line: ``field_count`` or ``bad_stars``."""
    parsed = parse_review_lines(lines)
    reason = (F.when(F.col("n_parts") < 4, F.lit("field_count"))
              .when(F.col("stars").isNull(), F.lit("bad_stars")))
    return parsed.select("line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def merge_reviews(lines: DataFrame, table: str, quarantine: str) -> None:
    """Merge a delivery of lines into a stored review table, where a later line replaces an earlier one.

    All lines of a delivery are later than those of the deliveries before it,
    whatever their numbers. Unusable lines are added to the quarantine table.
    Merging the same lines again leaves both tables as they are.
    """
    delivery = REVIEW_TABLE.next_batch(lines.sparkSession, table)
    latest = F.struct(F.lit(delivery).cast("bigint").alias("delivery"), "line_no", "reviewer_id", "business_id", "stars")
    REVIEW_TABLE.upsert(usable_reviews(parse_review_lines(lines)).select("review_id", latest.alias("latest")), table, delivery)
    QUARANTINE.upsert(review_lines_rejects(lines), quarantine, delivery)
    for stored, path in ((REVIEW_TABLE, table), (QUARANTINE, quarantine)):
        stored.compact(lines.sparkSession, path)


def read_review_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored reviews: ``review_id, reviewer_id, business_id, stars, last_line_no``."""
    return REVIEW_TABLE.read(spark, table).select(
        "review_id", "latest.reviewer_id", "latest.business_id", "latest.stars",
        F.col("latest.line_no").alias("last_line_no"))
