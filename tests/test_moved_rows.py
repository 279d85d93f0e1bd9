"""How much queries shuffle and store: it follows the input, not the number of comparisons or rounds."""

from __future__ import annotations

import pytest

from socialframe.operators import graph


def shuffled_rows(df) -> int:
    """Run ``df`` and add up the rows that its shuffles wrote."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind, metrics = node.getClass().getSimpleName(), node.metrics()
        if metrics.contains("shuffleRecordsWritten"):
            total += metrics.apply("shuffleRecordsWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return total


@pytest.fixture
def ring(spark):
    """A made-up ring of 400 users who each list the 20 on either side; no table is small enough to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    rows = [(u, sorted((u + step) % 400 for step in range(-20, 21) if step)) for u in range(400)]
    yield spark.createDataFrame(rows, "user_id long, friends array<long>"), {u: set(f) for u, f in rows}
    spark.conf.set(name, before)


def test_common_friends_are_counted_without_a_row_per_candidate(ring):
    lists, friends = ring
    counts = graph.mutual_friend_counts(lists)
    # Each of the 8000 pairs has 40 candidates; about 14 common friends are found for every pair.
    assert shuffled_rows(counts) < 8000 * 40 * 3 / 4
    got = {(r.user_a, r.user_b): r.n_mutual for r in counts.collect()}
    assert got == {(a, b): len(friends[a] & friends[b]) for a in friends for b in friends[a] if a < b}


def test_the_top_pairs_take_no_more_than_the_counts(ring):
    lists, friends = ring
    counts = graph.mutual_friend_counts(lists)
    top = graph.max_mutual_pairs(counts)
    assert shuffled_rows(top) < 8000 * 40 * 3 / 4
    assert {(r.user_a, r.user_b) for r in top.collect()} == {(a, b) for a in friends for b in friends[a] if a < b and (b - a) % 400 in (1, 399)}


def test_a_popular_user_adds_no_row_per_fan_and_friend(ring, spark):
    """The made-up ring, with a user 1000 whom everybody lists and who lists everybody."""
    lists, friends = ring
    star = lists.selectExpr("user_id", "concat(friends, array(1000L)) AS friends").union(
        spark.createDataFrame([(1000, sorted(friends))], lists.schema))
    counts = graph.mutual_friend_counts(star)
    assert shuffled_rows(counts) < 8400 * 41 * 3 / 4
    assert {r.n_mutual for r in counts.where("user_b = 1000").collect()} == {40}


def test_one_way_friends_and_users_who_list_themselves_can_be_shared(spark):
    """Made-up lists: 1 and 2 list each other, 1 also lists themself, and 9 lists only 1."""
    friends = {1: [1, 2, 3, 9], 2: [1, 3, 9], 3: [2], 9: [1]}
    lists = spark.createDataFrame(list(friends.items()), "user_id long, friends array<long>")
    got = {(r.user_a, r.user_b): r.mutual for r in graph.mutual_friends_all_edges(lists).collect()}
    assert got == {(1, 2): [1, 3, 9], (1, 3): [], (1, 9): [1], (2, 3): [], (2, 9): []}
    alike = {(r.user_a, r.user_b): r.similarity for r in graph.friend_similarity(lists).collect()}
    assert alike == {(1, 2): 3 / 4, (1, 9): 1 / 4, (2, 3): 0.0}
