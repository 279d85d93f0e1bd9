"""Joins on a key that most rows share: their final plans split its partition, and results stay right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from socialframe.operators import business, components, graph, profiles

USERS = 40_000
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def small_skew_limits(spark):
    """Limits so low that a few thousand rows count as a skewed partition, and no broadcasts."""
    before = {key: spark.conf.get(key, None) for key in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def star(spark):
    """A made-up graph in which everybody lists user 0 and the next user."""
    return (spark.range(1, USERS, 1, 4).groupBy(F.col("id").alias("user_id"))
            .agg(F.array(F.lit(0), F.max("id") + 1).alias("friends")))


@pytest.fixture
def people(spark):
    return (spark.range(0, USERS + 1, 1, 4).groupBy(F.col("id").alias("user_id")).agg(
        F.first(F.lit("Ann")).alias("name"), F.first(F.lit("1/2/1990")).alias("dob"),
        F.make_date(F.when(F.max("id") == 0, 1950).otherwise(1990), F.lit(1), F.lit(2)).alias("birth_date")))


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_ages_of_a_friend_whom_all_list(small_skew_limits, star, people):
    oldest = profiles.max_friend_age(star, people, 2024)
    assert "skew=true" in final_plan(oldest)
    assert {r.max_friend_age for r in oldest.collect()} == {74}


def test_details_of_a_friend_whom_all_list(small_skew_limits, star, people):
    oldest = profiles.oldest_friend_details(star, people)
    assert "skew=true" in final_plan(oldest)
    assert {r.friend_id for r in oldest.collect()} == {0}


def test_one_way_edges_to_a_user_whom_all_list(small_skew_limits, star):
    edges = graph.one_way_edges(star)
    assert "skew=true" in final_plan(edges)
    assert edges.where("dst = 0 AND NOT target_has_list").count() == USERS - 1


def test_smallest_neighbour_of_a_node_with_most_edges(small_skew_limits, spark):
    edges = spark.range(1, USERS, 1, 4).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    stars = components._large_star(edges)
    assert "skew=true" in final_plan(stars)
    assert stars.count() == USERS - 1


def test_pairs_through_a_business_that_all_review(small_skew_limits, spark):
    """Everybody reviewed business b0 and one that nobody else did; two reviewers share two more."""
    each = spark.range(0, USERS, 1, 4).select(
        F.col("id").cast("string").alias("reviewer_id"), F.explode(F.array(F.lit("b0"), F.concat(F.lit("c"), "id"))).alias("business_id"))
    extra = spark.createDataFrame([(r, b) for r in ("1", "2") for b in ("x", "y")], each.schema)
    pairs = business.co_reviewed_businesses(each.union(extra), 2)
    assert "skew=true" in final_plan(pairs)
    assert sorted(map(tuple, pairs.collect())) == [("b0", "x", 2), ("b0", "y", 2), ("x", "y", 2)]
