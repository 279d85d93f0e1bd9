"""Streams end where the same computation over the whole input ends.

Each stream is run over a dataset and compared with reference SQL over the
whole table. The restart tests feed a stream in two installments, the second
repeating rows of the first, and restart it from its checkpoint in between.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_bag, duckdb_connection, first_difference, spark_bag
from socialframe.plans import queries as q
from socialframe.sources.reviews import merge_reviews, read_review_table
from socialframe.sources.stored import StoredTable
from socialframe.streaming import feed, feed_sql
from socialframe.streaming import lines as line_streams

CASES = {
    "friend_events_dedup": (q.friend_events_dedup, feed_sql.FRIEND_EVENTS_DEDUP_SQL),
    "current_friend_edges": (q.current_friend_edges, feed_sql.CURRENT_FRIEND_EDGES_SQL),
    "daily_friendship_changes": (q.daily_friendship_changes, feed_sql.DAILY_FRIENDSHIP_CHANGES_SQL),
    "late_event_report": (q.late_event_report, feed_sql.LATE_EVENT_REPORT_SQL),
    "user_change_activity": (q.user_change_activity, feed_sql.USER_CHANGE_ACTIVITY_SQL),
    "streaming_mutual_counts": (q.streaming_mutual_counts, feed_sql.STREAMING_MUTUAL_COUNTS_SQL),
    "adjacency_apply_events": (q.adjacency_apply_events, feed_sql.ADJACENCY_APPLY_EVENTS_SQL),
    "streaming_review_averages": (q.streaming_review_averages, feed_sql.STREAMING_REVIEW_AVERAGES_SQL),
    "streaming_category_counts": (q.streaming_category_counts, feed_sql.STREAMING_CATEGORY_COUNTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"dataset {request.param} is not present")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_whole_table(spark, folder, name):
    fn, sql = CASES[name]
    con = duckdb_connection(folder)
    want = duckdb_bag(con, sql)
    got = spark_bag(fn(spark, str(folder)))
    assert got == want, f"{name} on {folder.name}:\n{first_difference(got, want)}"


def _two_installments(spark, source_path, key, first_dir, second_dir):
    """Split a table into two files by ``key`` parity; the second also repeats part of the first."""
    table = spark.read.parquet(source_path)
    first = table.where(F.col(key) % 2 == 0)
    second = table.where(F.col(key) % 2 == 1).unionByName(first.where(F.col(key) % 3 == 0))
    first.coalesce(1).write.parquet(first_dir)
    second.coalesce(1).write.parquet(second_dir)


def _copy_into(spark, src_dir, dst_dir, schema):
    spark.read.schema(schema).parquet(src_dir).coalesce(1).write.mode("append").parquet(dst_dir)


def test_daily_counts_survive_restart(spark, data_root):
    folder = data_root / "sf0.01"
    work = tempfile.mkdtemp(prefix="stream-restart-")
    _two_installments(spark, str(folder / "friend_events.parquet"), "event_id", f"{work}/a", f"{work}/b")
    inbox, table, checkpoint = f"{work}/inbox", f"{work}/table", f"{work}/checkpoint"
    schema = "event_id bigint, user_id bigint, friend_id bigint, action string, event_time timestamp, ingest_time timestamp"
    _copy_into(spark, f"{work}/a", inbox, schema)
    feed.count_daily_changes(spark, inbox, table, checkpoint)
    _copy_into(spark, f"{work}/b", inbox, schema)
    feed.count_daily_changes(spark, inbox, table, checkpoint)
    feed.count_daily_changes(spark, inbox, table, checkpoint)
    got = spark_bag(feed.read_daily_changes(spark, table))
    want = duckdb_bag(duckdb_connection(folder), feed_sql.DAILY_FRIENDSHIP_CHANGES_SQL)
    assert got == want


def test_review_averages_survive_restart(spark, data_root):
    folder = data_root / "sf0.01"
    work = tempfile.mkdtemp(prefix="stream-restart-")
    _two_installments(spark, str(folder / "review_lines.parquet"), "line_no", f"{work}/a", f"{work}/b")
    inbox, table, checkpoint = f"{work}/inbox", f"{work}/table", f"{work}/checkpoint"
    _copy_into(spark, f"{work}/a", inbox, line_streams.LINES_SCHEMA)
    line_streams.average_reviews(spark, inbox, table, f"{work}/rejects", checkpoint)
    _copy_into(spark, f"{work}/b", inbox, line_streams.LINES_SCHEMA)
    line_streams.average_reviews(spark, inbox, table, f"{work}/rejects", checkpoint)
    got = spark_bag(line_streams.read_review_averages(spark, table))
    want = duckdb_bag(duckdb_connection(folder), feed_sql.STREAMING_REVIEW_AVERAGES_SQL)
    assert got == want
    rejects = line_streams.read_quarantine(spark, f"{work}/rejects")
    assert rejects.count() == rejects.select("value").distinct().count() > 0


def test_mutual_counts_follow_edges_over_batches(spark, tmp_path):
    """Made-up feed: pairs appear, gain and lose common friends, end, and come back by a late event."""
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    batches = [
        [(1, 2, "add", 1), (2, 1, "add", 1), (1, 3, "add", 1), (2, 3, "add", 1), (1, 1, "add", 1)],
        [(3, 1, "add", 2), (3, 2, "add", 2), (2, 3, "remove", 5)],
        [(2, 3, "add", 4), (2, 1, "remove", 3), (9, 8, "add", 1)],
        [(2, 1, "add", 6), (1, 3, "remove", 6), (2, 3, "add", 7)]]
    inbox, table, checkpoint = (str(tmp_path / name) for name in ("inbox", "table", "checkpoint"))
    friends: dict[tuple[int, int], tuple[int, bool]] = {}
    for k, batch in enumerate(batches):
        rows = [(10 * k + i, a, b, action, at(hour), at(hour)) for i, (a, b, action, hour) in enumerate(batch)]
        spark.createDataFrame(rows, feed.FRIEND_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        feed.track_mutual_counts(spark, inbox, table, checkpoint)
        for a, b, action, hour in batch:
            friends[a, b] = max(friends.get((a, b), (0, False)), (hour, action == "remove"))
        listed = {edge for edge, (_, removed) in friends.items() if not removed}
        lists = {a: {y for x, y in listed if x == a} for a, _ in listed}
        want = {(a, b, len(lists[a] & lists[b])) for a, b in listed if a < b and (b, a) in listed}
        assert {tuple(r) for r in feed.read_mutual_counts(spark, table).collect()} == want


def test_stored_table_reads_the_same_before_and_after_compaction(spark, tmp_path):
    table = str(tmp_path / "totals")
    stored = StoredTable("k bigint, n bigint", ("k",), {"n": "sum"})
    for batch in range(3):
        stored.upsert(spark.createDataFrame([(1, batch), (batch, 1)], stored.schema), table, batch)
    stored.upsert(spark.createDataFrame([(1, 2), (2, 1)], stored.schema), table, 2)
    want = {(0, 1), (1, 4), (2, 1)}
    assert {tuple(r) for r in stored.read(spark, table).collect()} == want
    stored.compact(spark, table, every=1)
    assert {tuple(r) for r in stored.read(spark, table).collect()} == want
    assert {tuple(r) for r in stored.read(spark, table, up_to=0).collect()} == {(0, 1), (1, 0)}
    assert len(list((tmp_path / "totals").glob("base-*"))) == 1


def test_merging_the_same_input_twice_changes_nothing(spark, data_root, tmp_path):
    lines = spark.read.parquet(str(data_root / "odd" / "review_lines.parquet"))
    events = spark.read.parquet(str(data_root / "odd" / "friend_events.parquet"))
    lists = q.read_friend_lists(spark, str(data_root / "odd"))
    reviews, rejects, adjacency = (str(tmp_path / name) for name in ("reviews", "rejects", "adjacency"))
    feed.store_friend_lists(lists, adjacency)
    seen = []
    for _ in range(2):
        merge_reviews(lines, reviews, rejects)
        feed.apply_events(events, adjacency)
        seen.append((spark_bag(read_review_table(spark, reviews)), spark_bag(line_streams.read_quarantine(spark, rejects)),
                     spark_bag(feed.read_friend_table(spark, adjacency))))
    assert seen[0] == seen[1] and all(seen[0])


def test_a_later_delivery_updates_reviews_whatever_its_line_numbers(spark, tmp_path):
    """Made-up deliveries, each numbered from 0: one review changes its rating, one is new, one line is bad twice."""
    reviews, rejects = str(tmp_path / "reviews"), str(tmp_path / "rejects")
    for values in (["r9::ann::b1::2", "r1::ann::b1::1", "bad"], ["r1::ann::b1::5", "r2::bob::b1::3", "bad"]):
        merge_reviews(spark.createDataFrame(list(enumerate(values)), "line_no long, value string"), reviews, rejects)
    assert sorted((r.review_id, r.stars, r.last_line_no) for r in read_review_table(spark, reviews).collect()) == [
        ("r1", 5.0, 0), ("r2", 3.0, 1), ("r9", 2.0, 0)]
    assert [r.value for r in line_streams.read_quarantine(spark, rejects).collect()] == ["bad"]


def test_folders_stay_few_over_many_batches(spark, tmp_path):
    """A hundred batches, each of them replayed once; what an earlier run left is not touched."""
    stored, folder = StoredTable("k bigint, n bigint", ("k",), {"n": "sum"}), tmp_path / "totals"
    earlier = folder / "batch-000000000000"
    spark.createDataFrame([(0, 1)], stored.schema).write.parquet(str(earlier))
    most = 0
    for batch in range(1, 100):
        for _ in range(2):
            stored.upsert(spark.createDataFrame([(batch % 3, 1)], stored.schema).coalesce(1), str(folder), batch)
            stored.compact(spark, str(folder), every=5)
        most = max(most, len(list(folder.glob("*-*"))))
    assert most <= 14 and earlier.exists()
    assert {tuple(r) for r in stored.read(spark, str(folder)).collect()} == {(0, 34), (1, 33), (2, 33)}


EVENT = feed.FRIEND_EVENTS_SCHEMA


def _deliver(spark, inbox, events):
    """Append made-up adds, each ``(event id, hour, minute)``, as one file."""
    rows = [(i, i, 1, "add", at, at) for i, at in
            ((i, dt.datetime(2024, 1, 1, hour, minute, tzinfo=dt.timezone.utc)) for i, hour, minute in events)]
    spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(inbox)


def test_hours_are_final_once_the_watermark_has_passed_them(spark, tmp_path):
    inbox, table, checkpoint = (str(tmp_path / name) for name in ("inbox", "table", "checkpoint"))
    hours = lambda: sorted(map(tuple, feed.read_hourly_adds(spark, table).select(
        F.hour("hour_start"), F.hour("hour_end"), "n_add").collect()))
    _deliver(spark, inbox, [(1, 10, 10), (2, 10, 50), (2, 10, 50), (3, 13, 30)])
    feed.count_hourly_adds(spark, inbox, table, checkpoint)
    assert hours() == [(10, 11, 2)]
    # Event 4 belongs to an hour that is final already; event 3 comes again within the bound.
    _deliver(spark, inbox, [(4, 10, 20), (5, 13, 45), (3, 13, 30), (6, 16, 5)])
    feed.count_hourly_adds(spark, inbox, table, checkpoint)
    assert hours() == [(10, 11, 2), (13, 14, 2)]


def test_events_are_stored_once_across_restarts(spark, data_root, tmp_path):
    folder = data_root / "sf0.01"
    first, second, inbox, table, checkpoint = (str(tmp_path / name) for name in ("a", "b", "inbox", "table", "checkpoint"))
    _two_installments(spark, str(folder / "friend_events.parquet"), "event_id", first, second)
    for part in (first, second):
        _copy_into(spark, part, inbox, EVENT)
        feed.dedup_events(spark, inbox, table, checkpoint)
    feed.dedup_events(spark, inbox, table, checkpoint)
    want = duckdb_bag(duckdb_connection(folder), feed_sql.FRIEND_EVENTS_DEDUP_SQL)
    assert spark_bag(feed.read_dedup_events(spark, table)) == want
