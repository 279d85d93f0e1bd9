"""The friendship change feed and the tables the datasets ship as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRIEND_EVENTS_SCHEMA = ("event_id bigint, user_id bigint, friend_id bigint, action string, "
                        "event_time timestamp, ingest_time timestamp")
PAIR_REQUESTS_SCHEMA = "request_id bigint, user_a bigint, user_b bigint"


def read_friend_events(spark: SparkSession, path: str) -> DataFrame:
    """The change feed as a bounded table."""
    return spark.read.schema(FRIEND_EVENTS_SCHEMA).parquet(path)


def read_pair_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requested user pairs: ``request_id, user_a, user_b`` (``user_b`` may be NULL)."""
    return spark.read.schema(PAIR_REQUESTS_SCHEMA).parquet(path)
