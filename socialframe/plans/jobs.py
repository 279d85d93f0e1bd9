"""Batch jobs: read input files, compute one result, save it as text.

Each job takes its input paths, an output folder and its parameters, and
returns the result DataFrame it saved. Line inputs may be Parquet line tables
or folders of text part files. Jobs that replace earlier output use save mode
``overwrite``; the others fail when the output folder already exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.operators import algorithms, backtests, erasure
from socialframe.operators import business as biz
from socialframe.operators import graph
from socialframe.operators import profiles as prof
from socialframe.operators.ranking import positions_within
from socialframe.operators.review_times import dated_reviews
from socialframe.session import SavedTable
from socialframe.sources.business import business_lines_rejects, read_businesses
from socialframe.sources.events import read_friend_events, read_pair_requests
from socialframe.sources.friends import friend_lines_rejects, read_friend_lists
from socialframe.sources.lines import read_lines
from socialframe.sources.pairs import pair_lines_rejects, read_pair_lists
from socialframe.sources.profiles import profile_lines_rejects, read_profiles, valid_profile_lines
from socialframe.sources.reviews import merge_reviews, read_review_table, read_reviews, review_lines_rejects
from socialframe.sources.writers import keyed_text_lines, write_keyed_text, write_tsv

PAIR_KEY = ["user_a", "user_b"]


def mutual_friends_job(spark: SparkSession, friend_lines: str, pair_requests: str, output: str) -> DataFrame:
    """Common friends of requested pairs joined by an edge, saved as ``a,b<TAB>id,id,...``."""
    lists = read_friend_lists(read_lines(spark, friend_lines))
    result = graph.mutual_friends(lists, read_pair_requests(spark, pair_requests))
    write_keyed_text(result, output, PAIR_KEY, "mutual", mode="overwrite")
    return result


def mutual_friends_all_edges_job(spark: SparkSession, friend_lines: str, output: str) -> DataFrame:
    """Common friends of every pair joined by an edge, saved as ``a,b<TAB>id,id,...``."""
    result = graph.mutual_friends_all_edges(read_friend_lists(read_lines(spark, friend_lines)))
    write_keyed_text(result, output, PAIR_KEY, "mutual", mode="overwrite")
    return result


def quarantine_job(spark: SparkSession, output: str, friend_lines: str | None = None, profile_lines: str | None = None,
                   business_lines: str | None = None, review_lines: str | None = None) -> DataFrame:
    """Save the unusable lines of the given inputs as one Parquet table, a partition per ``source``."""
    readers = ((friend_lines, friend_lines_rejects, "friend_lines"), (profile_lines, profile_lines_rejects, "profile_lines"),
               (business_lines, business_lines_rejects, "business_lines"), (review_lines, review_lines_rejects, "review_lines"))
    tables = [find(read_lines(spark, path)).select("line_no", "value", "reason", F.lit(name).alias("source"))
              for path, find, name in readers if path]
    if not tables:
        raise ValueError("name at least one input")
    result = reduce(DataFrame.unionByName, tables)
    result.write.mode("overwrite").partitionBy("source").parquet(output)
    return result


def top_mutual_pair_job(spark: SparkSession, mutual_lines: str, output: str) -> DataFrame:
    """The pair with the longest saved list, read from every part file, saved as ``a,b<TAB>n``."""
    result = graph.top_mutual_pair(read_pair_lists(read_lines(spark, mutual_lines)))
    write_keyed_text(result, output, PAIR_KEY, "n_mutual", mode="overwrite")
    return result


def mutual_friends_then_top_pair(spark: SparkSession, friend_lines: str, pair_requests: str,
                                 lists_output: str, output: str) -> DataFrame:
    """Both stages chained: save the mutual lists, then read all of them back and pick the top pair."""
    mutual_friends_job(spark, friend_lines, pair_requests, lists_output)
    return top_mutual_pair_job(spark, lists_output, output)


def mutual_friend_details_job(spark: SparkSession, friend_lines: str, profile_lines: str,
                              pair_requests: str, output: str) -> DataFrame:
    """Labels of common friends, saved as ``a b<TAB>`` followed by the labels with no separator."""
    lists = read_friend_lists(read_lines(spark, friend_lines))
    users = read_profiles(read_lines(spark, profile_lines))
    result = prof.mutual_friend_details(lists, users, read_pair_requests(spark, pair_requests))
    write_keyed_text(result, output, PAIR_KEY, "details", key_sep=" ", item_sep="", mode="overwrite")
    return result


def max_friend_age_job(spark: SparkSession, friend_lines: str, profile_lines: str, output: str,
                       as_of_year: int | None = None) -> DataFrame:
    """Age of each user's oldest friend, saved as ``user_id<TAB>age``."""
    lists = read_friend_lists(read_lines(spark, friend_lines))
    users = read_profiles(read_lines(spark, profile_lines))
    result = prof.max_friend_age(lists, users, as_of_year)
    write_keyed_text(result, output, ["user_id"], "max_friend_age", mode="overwrite")
    return result


def mutual_friend_counts_job(spark: SparkSession, friend_lines: str, output: str) -> DataFrame:
    """Common-friend counts of reciprocal pairs, saved as ``a,b<TAB>n``; fails if the output exists."""
    result = graph.mutual_friend_counts(read_friend_lists(read_lines(spark, friend_lines)))
    write_keyed_text(result, output, PAIR_KEY, "n_mutual")
    return result


def max_mutual_pairs_job(spark: SparkSession, friend_lines: str, output: str) -> DataFrame:
    """Reciprocal pairs tied for the most common friends, saved as ``a,b<TAB>n``."""
    counts = graph.mutual_friend_counts(read_friend_lists(read_lines(spark, friend_lines)))
    result = graph.max_mutual_pairs(counts)
    write_keyed_text(result, output, PAIR_KEY, "n_mutual")
    return result


def ratings_by_address_job(spark: SparkSession, business_lines: str, review_lines: str, output: str,
                           needle: str = "Stanford") -> DataFrame:
    """Reviewer and rating of reviews of businesses whose address contains ``needle``, tab-separated."""
    result = biz.ratings_by_address(read_businesses(read_lines(spark, business_lines)),
                                    read_reviews(read_lines(spark, review_lines)), needle)
    write_tsv(result, output)
    return result


def top_businesses_job(spark: SparkSession, business_lines: str, review_lines: str, output: str,
                       k: int = 10) -> DataFrame:
    """The ``k`` best-rated business rows, saved as ``id<TAB>address<TAB>categories<TAB>avg``."""
    result = biz.top_businesses(read_businesses(read_lines(spark, business_lines)),
                                read_reviews(read_lines(spark, review_lines)), k)
    write_tsv(result, output)
    return result


def category_counts_job(spark: SparkSession, business_lines: str, output: str) -> DataFrame:
    """Occurrences of each category, saved as ``category<TAB>n``."""
    result = biz.category_counts(read_businesses(read_lines(spark, business_lines)))
    write_tsv(result, output)
    return result


def top_categories_job(spark: SparkSession, business_lines: str, output: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent categories, saved as ``category<TAB>n``."""
    result = biz.top_categories(read_businesses(read_lines(spark, business_lines)), k)
    write_tsv(result, output)
    return result


def review_upsert_job(spark: SparkSession, review_lines: str, table: str, quarantine: str) -> DataFrame:
    """Merge review lines into a stored review table, where later lines win, and quarantine unusable ones."""
    merge_reviews(read_lines(spark, review_lines), table, quarantine)
    return read_review_table(spark, table)


def load_files_job(spark: SparkSession, friend_lines: str, profile_lines: str, business_lines: str,
                   review_lines: str, mutual_lines: str, output: str) -> DataFrame:
    """Load all text files into typed tables under ``output`` and count their lines by ``file, reason``.

    Lines with a reason are also saved unchanged in the table ``quarantine``; the
    reason is ``''`` for lines without one. A rerun replaces earlier tables.
    """
    files = {
        "friend_lines": (friend_lines, "friend_lists", read_friend_lists, friend_lines_rejects),
        "profile_lines": (profile_lines, "profiles", read_profiles, profile_lines_rejects),
        "business_lines": (business_lines, "businesses", read_businesses, business_lines_rejects),
        "review_lines": (review_lines, "reviews", read_reviews, review_lines_rejects),
        "mutual_lines": (mutual_lines, "pair_lists", read_pair_lists, pair_lines_rejects)}
    rejects, totals = [], []
    for file, (path, table, read, find_rejects) in files.items():
        lines = read_lines(spark, path)
        read(lines).write.mode("overwrite").parquet(f"{output}/{table}")
        rejects.append(find_rejects(lines).select(F.lit(file).alias("file"), "line_no", "value", "reason"))
        totals.append(lines.agg(F.count(F.lit(1)).alias("n")).select(F.lit(file).alias("file"), F.lit("").alias("reason"), "n"))
    reduce(DataFrame.unionByName, rejects).write.mode("overwrite").parquet(f"{output}/quarantine")
    found = (spark.read.parquet(f"{output}/quarantine").groupBy("file", "reason").agg(F.count(F.lit(1)).alias("n")))
    # Lines without a reason are those that the quarantine table leaves over.
    counts = reduce(DataFrame.unionByName, [*totals, found, found.select("file", F.lit("").alias("reason"), (-F.col("n")).alias("n"))])
    return counts.groupBy("file", "reason").agg(F.sum("n").alias("n_lines")).where("n_lines > 0")


def export_friend_lists_job(spark: SparkSession, friend_lines: str, output: str) -> DataFrame:
    """Save the cleaned friend lists as ``user_id<TAB>id,id,...`` lines, sorted by the text of the id over all files.

    Returns ``position, user_id, line``, positions counted from 0 in that order.
    """
    lists = read_friend_lists(read_lines(spark, friend_lines))
    texts = lists.select("user_id", F.col("user_id").cast("string").alias("key"), F.lit(0).alias("file_set"))
    places = positions_within(texts, "file_set", "key").select(
        F.col("key").cast("bigint").alias("user_id"), (F.col("rn") - 1).cast("bigint").alias("position"))
    lines = keyed_text_lines(lists, ["user_id"], "friends").withColumnRenamed("value", "line").select(
        F.substring_index("line", "\t", 1).cast("bigint").alias("user_id"), "line")
    result = lines.join(places, "user_id").select("position", "user_id", "line")
    result.orderBy("position").select("line").write.mode("overwrite").text(output)
    return result


def birthday_reminders_job(spark: SparkSession, friend_lines: str, profile_lines: str, output: str,
                           first_day: str = "2025-02-25", days: int = 7) -> DataFrame:
    """Birthdays of listed friends in the coming days, saved as ``user<TAB>friend<TAB>name<TAB>birthday<TAB>age``."""
    result = prof.birthday_reminders(read_friend_lists(read_lines(spark, friend_lines)),
                                     read_profiles(read_lines(spark, profile_lines)), first_day, days)
    write_tsv(result, output, mode="overwrite")
    return result


def campaign_seeds_job(spark: SparkSession, friend_lines: str, output: str, k: int = 20) -> DataFrame:
    """The ``k`` users who together reach the most people, saved as ``rank<TAB>user<TAB>new<TAB>reached``."""
    result = algorithms.campaign_seeds(read_friend_lists(read_lines(spark, friend_lines)), k)
    write_tsv(result, output, mode="overwrite")
    return result


def recommendation_backtest_job(spark: SparkSession, review_lines: str, review_times: str, output: str,
                                split_time: str = "2024-10-01 00:00:00+00:00", k: int = 10, n_related: int = 20,
                                liked: float = 4.0) -> DataFrame:
    """Recommend businesses from the reviews before ``split_time`` and count what the later ones confirm.

    The two parts are saved as tables ``earlier`` and ``later`` under ``output``, the counts
    per reviewer as text in ``hits``. A rerun replaces them.
    """
    dated = SavedTable(dated_reviews(read_reviews(read_lines(spark, review_lines)), spark.read.parquet(review_times)), "dated-reviews")
    is_earlier = F.col("posted_at") < F.to_timestamp(F.lit(split_time))
    for part, rows in (("earlier", dated.df.where(is_earlier)), ("later", dated.df.where(~is_earlier))):
        rows.write.mode("overwrite").parquet(f"{output}/{part}")
    dated.remove()
    # Stored once, so that saving the text and reading the result do not recommend twice.
    result = SavedTable(backtests.recommendation_hits(*(spark.read.schema(dated.df.schema).parquet(f"{output}/{part}")
                                                        for part in ("earlier", "later")), k, n_related, liked), "recommendation-hits").df
    write_tsv(result, f"{output}/hits", mode="overwrite")
    return result


def friend_suggestion_backtest_job(spark: SparkSession, friend_lines: str, new_friendships: str, output: str,
                                   k: int = 10) -> DataFrame:
    """How many friend suggestions of each rank became friendships, saved as text."""
    result = backtests.friend_suggestion_hits(read_friend_lists(read_lines(spark, friend_lines)),
                                              spark.read.parquet(new_friendships), k)
    write_tsv(result, output, mode="overwrite")
    return result


def erase_users_job(spark: SparkSession, erasure_requests: str, friend_lines: str, profile_lines: str, mutual_lines: str,
                    pair_requests: str, friend_events: str, new_friendships: str, output: str) -> DataFrame:
    """Write every table without the users who asked to be erased, and count what each of them had.

    The tables ``friend_lists``, ``profiles``, ``pair_lists``, ``pair_requests``, ``friend_events``
    and ``new_friendships`` go under ``output``, with the counts in ``report``. A rerun replaces them.
    """
    erased = erasure.erased_users(spark.read.parquet(erasure_requests))
    profiles, lists = read_lines(spark, profile_lines), read_friend_lists(read_lines(spark, friend_lines))
    pairs, requests = read_pair_lists(read_lines(spark, mutual_lines)), read_pair_requests(spark, pair_requests)
    events, added = read_friend_events(spark, friend_events), spark.read.parquet(new_friendships)
    report = erasure.erasure_report(erased, valid_profile_lines(profiles), lists, pairs, requests, events, added)
    tables = {
        "friend_lists": erasure.without_listed(erasure.without_rows_of(lists, erased, "user_id"), erased, ["user_id"], "friends"),
        "profiles": erasure.without_rows_of(read_profiles(profiles), erased, "user_id"),
        "pair_lists": erasure.without_listed(erasure.without_rows_of(pairs, erased, *PAIR_KEY), erased, PAIR_KEY, "mutual"),
        "pair_requests": erasure.without_rows_of(requests, erased, *PAIR_KEY),
        "friend_events": erasure.without_rows_of(events, erased, "user_id", "friend_id"),
        "new_friendships": erasure.without_rows_of(added, erased, "user_id", "friend_id"),
        "report": report}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output}/{name}")
    return report
