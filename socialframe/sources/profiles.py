"""The user data file: ten comma-separated fields per line.

Fields are ``user_id,first_name,last_name,street,city,state,zip,country,username,dob``.
Trailing empty fields are dropped before counting, as Java's ``String.split``
does. Only lines with exactly ten fields and an integer id are usable; the
latest usable line of a user (largest ``line_no``) is that user's profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialframe.functions.text import mdy_date, parse_bigint, split_fields_dropping_trailing_empty

PROFILE_FIELDS = 10
PROFILES_SCHEMA = "user_id bigint, name string, dob string, birth_date date"


def _place(c: Column) -> Column:
    """A city or state compared without case or surrounding spaces; NULL when empty."""
    t = F.lower(F.trim(c))
    return F.when(t != "", t)


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``line_no, value, n_fields, user_id, name, dob, birth_date, city, state``."""
    fields = split_fields_dropping_trailing_empty("value", ",")
    parsed = lines.select("line_no", "value", fields.alias("f"))
    return parsed.select(
        "line_no", "value",
        F.size("f").alias("n_fields"),
        parse_bigint(F.get("f", 0)).alias("user_id"),
        F.get("f", 1).alias("name"),
        F.get("f", PROFILE_FIELDS - 1).alias("dob"),
        mdy_date(F.get("f", PROFILE_FIELDS - 1)).alias("birth_date"),
        _place(F.get("f", 4)).alias("city"),
        _place(F.get("f", 5)).alias("state"))


def valid_profile_lines(lines: DataFrame) -> DataFrame:
    """Usable profile lines, every version of a user included."""
    return (parse_profile_lines(lines)
            .where((F.col("n_fields") == PROFILE_FIELDS) & F.col("user_id").isNotNull()))


def read_profiles(lines: DataFrame) -> DataFrame:
    """One current profile per user: ``user_id, name, dob, birth_date``; the latest line wins."""
    latest = F.max_by(F.struct("name", "dob", "birth_date"), F.col("line_no"))
    return (valid_profile_lines(lines).groupBy("user_id").agg(latest.alias("p"))
            .select("user_id", "p.name", "p.dob", "p.birth_date"))


def profile_locations(lines: DataFrame) -> DataFrame:
    """Current place of each user: ``user_id, city, state`` (lower-cased, trimmed, NULL when
    empty), from the same latest usable line that gives the profile."""
    latest = F.max_by(F.struct("city", "state"), F.col("line_no"))
    return (valid_profile_lines(lines).groupBy("user_id").agg(latest.alias("p"))
            .select("user_id", "p.city", "p.state"))


def profile_states(lines: DataFrame) -> DataFrame:
    """State of each user as written, trimmed: ``user_id, state``, from the latest usable line."""
    state = F.regexp_replace(F.get(split_fields_dropping_trailing_empty("value", ","), 5), r"^\s+|\s+$", "")
    return (valid_profile_lines(lines).select("user_id", "line_no", state.alias("state"))
            .groupBy("user_id").agg(F.max_by("state", "line_no").alias("state")))


def profile_lines_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: ``field_count`` or ``bad_user_id`` for unusable lines, ``bad_date`` for usable
    lines whose birth date cannot be read (superseded versions included)."""
    parsed = parse_profile_lines(lines)
    reason = (F.when(F.col("n_fields") != PROFILE_FIELDS, F.lit("field_count"))
              .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
              .when(F.col("birth_date").isNull(), F.lit("bad_date")))
    return parsed.select("line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def profile_updates(lines: DataFrame) -> DataFrame:
    """Users with two or more usable lines: ``user_id, n_lines, current_line_no, changed``."""
    return (valid_profile_lines(lines).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.max("line_no").alias("current_line_no"),
                 (F.count_distinct(F.struct("name", "dob")) > 1).alias("changed"))
            .where(F.col("n_lines") >= 2))
