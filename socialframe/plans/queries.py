"""Every analysis as a function of ``(spark, folder)`` over a dataset folder.

Each function reads the tables it needs from the folder (see ``tables``),
applies the library's operators with their default parameters and returns
the lazy result. Nothing is collected; the caller decides how to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialframe.operators import adjusted
from socialframe.operators import business as biz
from socialframe.operators import graph
from socialframe.operators import profiles as prof
from socialframe.operators import review_times
from socialframe.plans import jobs
from socialframe.plans import tables as t
from socialframe.sources import business as business_src
from socialframe.sources import friends as friends_src
from socialframe.sources import profiles as profiles_src
from socialframe.sources import reviews as reviews_src
from socialframe.session import scratch_path
from socialframe.streaming import feed
from socialframe.streaming import lines as line_streams

# Readers and quarantine tables

def read_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return t.friend_lists(spark, folder)


def friend_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return friends_src.friend_lines_rejects(t.lines(spark, folder, "friend_lines"))


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return t.profiles(spark, folder)


def profile_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return profiles_src.profile_lines_rejects(t.lines(spark, folder, "profile_lines"))


def profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    return profiles_src.profile_updates(t.lines(spark, folder, "profile_lines"))


def read_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return t.businesses(spark, folder)


def business_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return business_src.business_lines_rejects(t.lines(spark, folder, "business_lines"))


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return t.reviews(spark, folder)


def review_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return reviews_src.review_lines_rejects(t.lines(spark, folder, "review_lines"))


def review_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_path(spark, "reviews")
    reviews_src.merge_reviews(t.lines(spark, folder, "review_lines"), table, f"{table}-rejects")
    return reviews_src.read_review_table(spark, table)


def read_pair_lists(spark: SparkSession, folder: str) -> DataFrame:
    return t.pair_lists(spark, folder)


def load_files_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("friend_lines", "profile_lines", "business_lines", "review_lines", "mutual_lines")
    return jobs.load_files_job(spark, *(t.table_path(folder, name) for name in names), scratch_path(spark, "loaded"))


def export_friend_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_friend_lists_job(spark, t.table_path(folder, "friend_lines"), scratch_path(spark, "adjacency-text"))


# Friendship graph

def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.friend_edges(t.friend_lists(spark, folder))


def canonical_friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.canonical_friend_pairs(t.friend_lists(spark, folder))


def reciprocal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocal_pairs(t.friend_lists(spark, folder))


def connected_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_pairs(t.friend_lists(spark, folder), t.pair_requests(spark, folder))


def pair_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pair_friend_lists(t.friend_lists(spark, folder), t.pair_requests(spark, folder))


def mutual_friends_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_friends(t.friend_lists(spark, folder), t.pair_requests(spark, folder))


def mutual_friends_all_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_friends_all_edges(t.friend_lists(spark, folder))


def top_mutual_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_mutual_pair(t.pair_lists(spark, folder))


def mutual_friends_then_top_pair(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_mutual_pair(
        graph.mutual_friends(t.friend_lists(spark, folder), t.pair_requests(spark, folder)))


def pair_list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pair_list_sizes(t.pair_lists(spark, folder))


def mutual_friend_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_friend_counts(t.friend_lists(spark, folder))


def max_mutual_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.max_mutual_pairs(graph.mutual_friend_counts(t.friend_lists(spark, folder)))


def pair_request_status(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pair_request_status(t.friend_lists(spark, folder), t.pair_requests(spark, folder))


def friend_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.friend_degrees(t.friend_lists(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_histogram(t.friend_lists(spark, folder))


def one_way_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.one_way_edges(t.friend_lists(spark, folder))


def user_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    return graph.user_reciprocity(t.friend_lists(spark, folder))


def users_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    return graph.users_without_profile(t.friend_lists(spark, folder), t.profiles(spark, folder))


# Profiles attached to the graph

def user_ages(spark: SparkSession, folder: str) -> DataFrame:
    return prof.user_ages(t.profiles(spark, folder))


def user_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prof.user_labels(t.profiles(spark, folder))


def max_friend_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.max_friend_age(t.friend_lists(spark, folder), t.profiles(spark, folder))


def friend_age_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.friend_age_summary(t.friend_lists(spark, folder), t.profiles(spark, folder))


def oldest_friend_details(spark: SparkSession, folder: str) -> DataFrame:
    return prof.oldest_friend_details(t.friend_lists(spark, folder), t.profiles(spark, folder))


def friend_locality(spark: SparkSession, folder: str) -> DataFrame:
    return prof.friend_locality(t.friend_lists(spark, folder), t.locations(spark, folder))


def state_friend_flows(spark: SparkSession, folder: str) -> DataFrame:
    return prof.state_friend_flows(t.friend_lists(spark, folder),
                                   profiles_src.profile_states(t.lines(spark, folder, "profile_lines")))


def age_gap_of_friends(spark: SparkSession, folder: str) -> DataFrame:
    return prof.age_gap_of_friends(t.friend_lists(spark, folder), t.profiles(spark, folder))


def mutual_friend_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.mutual_friend_details(t.friend_lists(spark, folder), t.profiles(spark, folder),
                                      t.pair_requests(spark, folder))


# Businesses and reviews

def ratings_by_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return biz.ratings_by_address(t.businesses(spark, folder), t.reviews(spark, folder))


def top_businesses_job(spark: SparkSession, folder: str) -> DataFrame:
    return biz.top_businesses(t.businesses(spark, folder), t.reviews(spark, folder))


def category_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_counts(t.businesses(spark, folder))


def top_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return biz.top_categories(t.businesses(spark, folder))


def average_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return biz.average_ratings(t.reviews(spark, folder))


def business_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return biz.business_reviews(t.businesses(spark, folder), t.reviews(spark, folder))


def business_categories(spark: SparkSession, folder: str) -> DataFrame:
    return biz.business_categories(t.businesses(spark, folder))


def business_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return biz.business_rating_summary(t.businesses(spark, folder), t.reviews(spark, folder))


def top_businesses_min_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return biz.top_businesses_min_reviews(t.businesses(spark, folder), t.reviews(spark, folder))


def top_businesses_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return biz.top_businesses_per_category(t.businesses(spark, folder), t.reviews(spark, folder))


def category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_ratings(t.businesses(spark, folder), t.reviews(spark, folder))


def category_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_rating_spread(t.businesses(spark, folder), t.reviews(spark, folder))


def ratings_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return biz.ratings_by_state(t.businesses(spark, folder), t.reviews(spark, folder))


def reviewer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return biz.reviewer_stats(t.reviews(spark, folder))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return biz.orphan_reviews(t.businesses(spark, folder), t.reviews(spark, folder))


def unreviewed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return biz.unreviewed_businesses(t.businesses(spark, folder), t.reviews(spark, folder))


def duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return biz.duplicate_reviews(t.reviews(spark, folder))


def business_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return biz.business_id_conflicts(t.businesses(spark, folder))


def category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_pairs(t.businesses(spark, folder))


def co_reviewed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return biz.co_reviewed_businesses(t.reviews(spark, folder))


def reviewer_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return biz.reviewer_similarity(t.reviews(spark, folder))


def business_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return biz.business_recommendations(t.reviews(spark, folder))


def review_sample_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return biz.review_sample_per_business(t.reviews(spark, folder))


# Iterative graph algorithms


# Streams over the change feed and the line files. Each run uses fresh
# result and checkpoint folders under the session's shared checkpoint folder.

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def friendship_periods(spark: SparkSession, folder: str) -> DataFrame:
    return graph.friendship_periods(t.friend_events(spark, folder))


def friend_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "friend_events_dedup")
    feed.dedup_events(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_dedup_events(spark, table)


def current_friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "current_friend_edges")
    feed.track_edges(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_current_edges(spark, table)


def streaming_mutual_counts(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "streaming_mutual_counts")
    feed.track_mutual_counts(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_mutual_counts(spark, table)


def adjacency_apply_events(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_path(spark, "adjacency")
    feed.store_friend_lists(t.friend_lists(spark, folder), table)
    feed.apply_events(t.friend_events(spark, folder), table)
    return feed.read_friend_table(spark, table)


def daily_friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "daily_friendship_changes")
    feed.count_daily_changes(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_daily_changes(spark, table)


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "late_event_report")
    feed.count_late_events(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_late_events(spark, table)


def user_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "user_change_activity")
    feed.count_user_changes(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_user_changes(spark, table)


def hourly_adds_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "hourly_adds_watermarked")
    feed.count_hourly_adds(spark, t.table_path(folder, "friend_events"), table, checkpoint)
    return feed.read_hourly_adds(spark, table)


def streaming_review_averages(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "streaming_review_averages")
    line_streams.average_reviews(spark, t.table_path(folder, "review_lines"), table, f"{table}_rejects", checkpoint)
    return line_streams.read_review_averages(spark, table)


def streaming_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "streaming_category_counts")
    line_streams.count_categories(spark, t.table_path(folder, "business_lines"), table, checkpoint)
    return line_streams.read_category_counts(spark, table)


# Estimates


# Learned models


# Reviews over time, and how well recommendations would have done

def business_rating_trends(spark: SparkSession, folder: str) -> DataFrame:
    return review_times.business_rating_trends(t.dated_reviews(spark, folder))


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return review_times.review_bursts(t.dated_reviews(spark, folder))


def reviewer_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted.reviewer_adjusted_ratings(t.reviews(spark, folder))


def recommendation_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.recommendation_backtest_job(spark, t.table_path(folder, "review_lines"), t.table_path(folder, "review_times"),
                                            scratch_path(spark, "recommendation-backtest"))


# Work on the users of the network

def birthday_reminders_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.birthday_reminders(t.friend_lists(spark, folder), t.profiles(spark, folder))


def erase_users_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("erasure_requests", "friend_lines", "profile_lines", "mutual_lines", "pair_requests", "friend_events",
             "new_friendships")
    return jobs.erase_users_job(spark, *(t.table_path(folder, name) for name in names), scratch_path(spark, "erased"))
