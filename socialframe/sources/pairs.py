"""Saved mutual-friend lists (``user_a,user_b<TAB>id,id,...``) and pair request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions.text import after_first, before_first, parse_bigint

PAIR_LISTS_SCHEMA = "user_a bigint, user_b bigint, mutual array<bigint>"


def read_pair_lists(lines: DataFrame) -> DataFrame:
    """One row per pair as written: ``user_a, user_b, mutual`` (ascending union of its lines' ids).

    A line is used when it has a tab and the key before it is two integers
    separated by one comma. A pair written in several part files is merged.
    """
    key = F.split(before_first("value", "\t"), ",", -1)
    parsed = lines.where(F.instr("value", "\t") > 0).select(
        F.when(F.size(key) == 2, parse_bigint(F.get(key, 0))).alias("user_a"),
        F.when(F.size(key) == 2, parse_bigint(F.get(key, 1))).alias("user_b"),
        F.split(after_first("value", "\t"), ",", -1).alias("tokens"))
    exploded = (parsed.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
                .select("user_a", "user_b", F.explode_outer("tokens").alias("token")))
    return (exploded.select("user_a", "user_b", parse_bigint("token").alias("id"))
            .groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_set("id")).alias("mutual")))


def pair_lines_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: ``no_tab``, or ``bad_pair`` where the text before the tab is not two integer ids."""
    key = F.split(before_first("value", "\t"), ",", -1)
    good = (F.size(key) == 2) & parse_bigint(F.get(key, 0)).isNotNull() & parse_bigint(F.get(key, 1)).isNotNull()
    reason = F.when(F.instr("value", "\t") == 0, F.lit("no_tab")).when(~good, F.lit("bad_pair"))
    return lines.select("line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct requested pairs in the order requested; requests with a NULL id are ignored."""
    return (requests.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
            .select("user_a", "user_b").distinct())


def canonical_requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct requested pairs with the smaller id first; NULL ids are ignored."""
    return (requests.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
            .select(F.least("user_a", "user_b").alias("user_a"),
                    F.greatest("user_a", "user_b").alias("user_b"))
            .distinct())
