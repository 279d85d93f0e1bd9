"""Erasing users from every table that names them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.operators.graph import friend_edges
from socialframe.operators.joins import spread

COUNTS = ("n_profile_lines", "n_listed", "n_listing", "n_pair_lists", "n_requests", "n_events", "n_new")


def erased_users(requests: DataFrame) -> DataFrame:
    """The distinct users named in erasure requests: ``user_id``."""
    return requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def erasure_report(erased: DataFrame, profile_versions: DataFrame, lists: DataFrame, pair_lists: DataFrame,
                   requests: DataFrame, events: DataFrame, new_friendships: DataFrame) -> DataFrame:
    """What each table holds about each erased user: ``user_id`` and the counts named in ``COUNTS``.

    ``profile_versions`` has every usable profile line. A row that names a user twice
    counts once, and copies of an event count once.
    """
    def named(df: DataFrame, *ids: str) -> DataFrame:
        return df.select(F.explode(F.array_distinct(F.array(*ids))).alias("user_id"))

    in_lists = F.array_union(F.array("user_a", "user_b"), F.col("mutual"))
    mentions = {
        "n_profile_lines": profile_versions.select("user_id"),
        "n_listing": friend_edges(lists).where("src <> dst").select(F.col("dst").alias("user_id")),
        "n_pair_lists": pair_lists.select(F.explode(in_lists).alias("user_id")),
        "n_requests": named(requests, "user_a", "user_b"),
        "n_events": named(events.dropDuplicates(["event_id"]), "user_id", "friend_id"),
        "n_new": named(new_friendships, "user_id", "friend_id")}
    rows = [df.select("user_id", F.lit(name).alias("kind"), F.lit(1).alias("n")) for name, df in mentions.items()]
    rows.append(lists.select("user_id", F.lit("n_listed").alias("kind"), F.size("friends").alias("n")))
    # Erased users stand in a row of their own, so that those whom no table names are reported too.
    rows.append(erased.select("user_id", F.lit("").alias("kind"), F.lit(0).alias("n")))
    counts = reduce(DataFrame.unionByName, rows).groupBy("user_id").agg(
        F.max(F.col("kind") == "").alias("erased"),
        *(F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in COUNTS))
    return counts.where("erased").drop("erased")


def without_rows_of(df: DataFrame, erased: DataFrame, *ids: str) -> DataFrame:
    """The rows in which none of the ``ids`` columns names an erased user; null ids name nobody."""
    for name in ids:
        df = df.join(spread(erased.select(F.col("user_id").alias(name))), name, "left_anti").select(df.columns)
    return df


def without_listed(df: DataFrame, erased: DataFrame, keys: list[str], items: str) -> DataFrame:
    """``df`` without erased users in the array ``items``; only lists that hold one are touched."""
    gone = (df.select(*keys, F.explode(items).alias("item"))
            .join(spread(erased.select(F.col("user_id").alias("item"))), "item", "left_semi")
            .groupBy(*keys).agg(F.collect_list("item").alias("gone")))
    left = F.when(F.col("gone").isNull(), F.col(items)).otherwise(F.array_except(items, "gone"))
    return df.join(gone, keys, "left").withColumn(items, left).select(df.columns)
