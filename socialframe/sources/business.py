"""The business file: ``business_id::address::List(category, ...)``.

Exact repeated lines count once; the text is deduplicated before it is
parsed, never by id, so one id on two different lines gives two business
rows. Lines with fewer than three ``::`` parts are skipped; parts after the
third are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions.text import split_parts

BUSINESS_SCHEMA = "business_id string, address string, categories_raw string"


def business_rows(lines: DataFrame) -> DataFrame:
    """Distinct usable lines as ``row_id, business_id, address, categories_raw``.

    ``row_id`` (the first ``line_no`` of the text) tells apart two rows whose
    three fields are equal but whose lines differ in an ignored extra field.
    """
    distinct = lines.groupBy("value").agg(F.min("line_no").alias("row_id"))
    parts = distinct.select("row_id", split_parts("value", "::").alias("p"))
    return (parts.where(F.size("p") >= 3)
            .select("row_id",
                    F.get("p", 0).alias("business_id"),
                    F.get("p", 1).alias("address"),
                    F.get("p", 2).alias("categories_raw")))


def read_businesses(lines: DataFrame) -> DataFrame:
    """Typed business rows: ``business_id, address, categories_raw``."""
    return business_rows(lines).drop("row_id")


def business_lines_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine every copy of a line with fewer than three parts (``field_count``) or a category
    field without the ``List(...)`` wrapper (``bad_categories``; such lines are still used)."""
    p = split_parts("value", "::")
    cats = F.get(p, 2)
    reason = (F.when(F.size(p) < 3, F.lit("field_count"))
              .when(~(cats.startswith("List(") & cats.endswith(")")), F.lit("bad_categories")))
    return lines.select("line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
