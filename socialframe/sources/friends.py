"""The adjacency file: ``user_id<TAB>friend_id,friend_id,...``.

A line is usable when it has a tab and the text before the first tab is an
integer id. Tokens after the tab are comma-separated; each is trimmed and kept
only if it is an integer, so junk, empty tokens, trailing commas and carriage
returns never stop ingestion. A user's lines are merged into one set of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions.text import after_first, before_first, is_bad_token, parse_bigint

FRIEND_LISTS_SCHEMA = "user_id bigint, friends array<bigint>"


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``line_no, value, has_tab, user_id`` (NULL if unreadable) and raw ``tokens``."""
    value = F.col("value")
    return lines.select(
        "line_no", "value",
        (F.instr(value, "\t") > 0).alias("has_tab"),
        parse_bigint(before_first(value, "\t")).alias("user_id"),
        F.split(after_first(value, "\t"), ",", -1).alias("tokens"))


def _valid_lines(lines: DataFrame) -> DataFrame:
    return parse_friend_lines(lines).where(F.col("has_tab") & F.col("user_id").isNotNull())


def read_friend_lists(lines: DataFrame) -> DataFrame:
    """One row per user with a usable line: ``user_id, friends`` (ascending distinct ids, [] if none)."""
    exploded = _valid_lines(lines).select(
        "user_id", F.explode_outer("tokens").alias("token"))
    return (exploded.select("user_id", parse_bigint("token").alias("friend"))
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_set("friend")).alias("friends")))


def friend_lines_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: ``line_no, value, reason`` for unusable lines and usable lines with junk tokens.

    Reasons, first match wins: ``no_tab``, ``bad_user_id``, ``bad_token``.
    Lines with junk tokens are still ingested; only the junk tokens are dropped.
    """
    parsed = parse_friend_lines(lines)
    reason = (F.when(~F.col("has_tab"), F.lit("no_tab"))
              .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
              .when(F.exists("tokens", is_bad_token), F.lit("bad_token")))
    return (parsed.select("line_no", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
