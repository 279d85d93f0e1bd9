"""Typed tables of a dataset folder.

A dataset folder holds one Parquet table per source: the five line tables
(``friend_lines``, ``profile_lines``, ``business_lines``, ``review_lines``,
``mutual_lines``) and the typed ``pair_requests`` and ``friend_events``.
Each function reads one source lazily and applies its reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialframe.operators import review_times
from socialframe.sources.business import read_businesses
from socialframe.sources.events import read_friend_events, read_pair_requests
from socialframe.sources.friends import read_friend_lists
from socialframe.sources.lines import read_lines
from socialframe.sources.pairs import read_pair_lists
from socialframe.sources.profiles import profile_locations, read_profiles
from socialframe.sources.reviews import read_reviews


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_lines(spark, table_path(folder, table))


def friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_friend_lists(lines(spark, folder, "friend_lines"))


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_profiles(lines(spark, folder, "profile_lines"))


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return profile_locations(lines(spark, folder, "profile_lines"))


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return read_businesses(lines(spark, folder, "business_lines"))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_reviews(lines(spark, folder, "review_lines"))


def pair_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_pair_lists(lines(spark, folder, "mutual_lines"))


def pair_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_pair_requests(spark, table_path(folder, "pair_requests"))


def friend_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_friend_events(spark, table_path(folder, "friend_events"))


def dated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return review_times.dated_reviews(reviews(spark, folder), spark.read.parquet(table_path(folder, "review_times")))
