"""Business and review operators.

``business`` is the table of business rows (one per distinct business line,
so an id may repeat) and ``reviews`` the table of reviews (one per distinct
review line). Reviews are the fact table and are heavily skewed towards a
few businesses, so every query that only needs per-business totals first
aggregates reviews by ``business_id`` (partial aggregation runs before the
shuffle) and joins the small per-business result to the business rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from socialframe.functions.text import address_state, category_pieces
from socialframe.operators.joins import dealt, spread
from socialframe.operators.ranking import dense_ids
from socialframe.session import SavedTable

def _row_order() -> list:
    """Tie-break of business rows: id, address, categories, ascending by code point."""
    return [F.asc("business_id"), F.asc("address"), F.asc("categories_raw")]


def average_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating and review count of every reviewed business id: ``business_id, avg_stars, n_reviews``."""
    return reviews.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"),
                                              F.count(F.lit(1)).alias("n_reviews"))


def _rating_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("business_id").agg(F.sum("stars").alias("sum_stars"),
                                              F.count(F.lit(1)).alias("n_reviews"))


def business_reviews(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business rows joined to their reviews; one row per (business row, review) pair."""
    return (business.join(reviews, "business_id")
            .select("business_id", "address", "categories_raw", "review_id", "reviewer_id", "stars"))


def ratings_by_address(business: DataFrame, reviews: DataFrame, needle: str = "Stanford") -> DataFrame:
    """Reviewer and rating of every review of a business whose address contains ``needle``.

    The match is literal and case-sensitive anywhere in the address. Equal
    output rows are kept, and an id on two matching rows yields its reviews twice.
    """
    matching = business.where(F.col("address").contains(needle)).select("business_id")
    # The semi-join moves below the step that drops repeated reviews, which then sees only these.
    wanted = reviews.join(matching, "business_id", "left_semi")
    return matching.join(wanted, "business_id").select("reviewer_id", "stars")


def rated_businesses(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business rows with the mean rating and review count of their id (reviewed ids only)."""
    return business.join(average_ratings(reviews), "business_id")


def top_businesses(business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` business rows with the best mean rating (ties by id, address, categories)."""
    return (rated_businesses(business, reviews)
            .orderBy(F.desc("avg_stars"), *_row_order()).limit(k)
            .select("business_id", "address", "categories_raw", "avg_stars"))


def top_businesses_min_reviews(business: DataFrame, reviews: DataFrame, k: int = 10,
                               min_reviews: int = 20) -> DataFrame:
    """As ``top_businesses`` among ids with at least ``min_reviews`` reviews, with ``n_reviews``."""
    rated = average_ratings(reviews).where(F.col("n_reviews") >= min_reviews)
    return (business.join(rated, "business_id")
            .orderBy(F.desc("avg_stars"), *_row_order()).limit(k)
            .select("business_id", "address", "categories_raw", "avg_stars", "n_reviews"))


def business_categories(business: DataFrame) -> DataFrame:
    """One row per category occurrence of each business row: ``business_id, category``."""
    return business.select("business_id", F.explode(category_pieces("categories_raw")).alias("category"))


def _carried_categories(business: DataFrame) -> DataFrame:
    """Business rows with each of their categories once."""
    return business.select("business_id", "address", "categories_raw",
                           F.explode(F.array_distinct(category_pieces("categories_raw"))).alias("category"))


def category_counts(business: DataFrame) -> DataFrame:
    """Occurrences of each category across business rows: ``category, n``."""
    return business_categories(business).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def top_categories(business: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent categories, ties by category."""
    return category_counts(business).orderBy(F.desc("n"), F.asc("category")).limit(k)


def top_businesses_per_category(business: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """For every category, its ``k`` best-rated carrying rows with ``rank`` 1..k.

    The rank filter becomes a per-category limit that also runs before the
    shuffle, so a category carried by most businesses sends at most ``k``
    rows per task.
    """
    rated = _carried_categories(business).join(average_ratings(reviews).drop("n_reviews"), "business_id")
    w = Window.partitionBy("category").orderBy(F.desc("avg_stars"), *_row_order())
    return (rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "business_id", "address", "categories_raw", "avg_stars"))


def category_ratings(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category, reviews of its carrying rows: ``category, n_reviews, avg_stars``."""
    carried = _carried_categories(business).select("business_id", "category")
    joined = carried.join(_rating_totals(reviews), "business_id")
    return (joined.groupBy("category")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("sum_stars").alias("s"))
            .select("category", "n_reviews", (F.col("s") / F.col("n_reviews")).alias("avg_stars")))


def category_rating_spread(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category, how far apart the mean ratings of its reviewed businesses lie: ``category,
    n_businesses, min_avg, max_avg, stddev_avg, share_above``.

    Every business weighs the same. ``share_above`` is the share of them above
    the mean of all reviews; a difference of up to 1e-9 is not above.
    """
    overall = reviews.agg(F.coalesce(F.avg("stars"), F.lit(0.0))).first()[0]
    rated = business_categories(business).distinct().join(average_ratings(reviews), "business_id")
    return rated.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.min("avg_stars").alias("min_avg"), F.max("avg_stars").alias("max_avg"),
        F.stddev_pop("avg_stars").alias("stddev_avg"),
        F.avg((F.col("avg_stars") - F.lit(overall) > 1e-9).cast("double")).alias("share_above"))


def ratings_by_state(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per state written at the end of the address: ``state, n_reviews, avg_stars``."""
    states = business.select("business_id", address_state("address").alias("state"))
    joined = states.join(_rating_totals(reviews), "business_id")
    return (joined.groupBy("state")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("sum_stars").alias("s"))
            .select("state", "n_reviews", (F.col("s") / F.col("n_reviews")).alias("avg_stars")))


def business_rating_summary(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed id: count, mean, extremes, per-star counts and whether a business row exists."""
    def stars_equal(v: float):
        return F.count(F.when(F.col("stars") == v, F.lit(1))).alias(f"n_{int(v)}")

    summary = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"),
        F.min("stars").alias("min_stars"), F.max("stars").alias("max_stars"),
        *[stars_equal(float(v)) for v in range(1, 6)])
    known = business.select("business_id").distinct().withColumn("known", F.lit(True))
    return (summary.join(known, "business_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def reviewer_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewer: ``n_reviews``, distinct ``n_businesses`` and ``avg_stars``."""
    return reviews.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("avg_stars"))


def orphan_reviews(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed ids with no business row: ``business_id, n_reviews``."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.join(business.select("business_id"), "business_id", "left_anti")


def unreviewed_businesses(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ids with a business row but no review: ``business_id, n_rows``."""
    rows = business.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(reviews.select("business_id").distinct(), "business_id", "left_anti")


def business_id_conflicts(business: DataFrame) -> DataFrame:
    """Ids on two or more distinct business rows: ``business_id, n_rows, n_addresses``."""
    return (business.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("address").alias("n_addresses"))
            .where(F.col("n_rows") >= 2))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Same reviewer, business and stars under two or more review ids."""
    return (reviews.groupBy("reviewer_id", "business_id", "stars")
            .agg(F.array_sort(F.collect_set("review_id")).alias("review_ids"))
            .select("reviewer_id", "business_id", "stars", F.size("review_ids").cast("bigint").alias("n_ids"),
                    "review_ids")
            .where(F.col("n_ids") >= 2))


def category_pairs(business: DataFrame) -> DataFrame:
    """Business rows listing both of two distinct categories: ``category_a < category_b, n``.

    Pairs are formed inside one row's own category list, which is bounded by
    the length of a line.
    """
    cats = F.array_sort(F.array_distinct(F.filter(category_pieces("categories_raw"), lambda c: c != "")))
    rows = business.select(cats.alias("c"))
    pairs = F.flatten(F.transform(
        "c", lambda x, i: F.transform(F.slice("c", i + 2, F.greatest(F.size("c") - i - 1, F.lit(0))),
                                      lambda y: F.struct(x.alias("category_a"), y.alias("category_b")))))
    return (rows.select(F.explode(pairs).alias("p"))
            .groupBy("p.category_a", "p.category_b").agg(F.count(F.lit(1)).alias("n")))


def co_reviewed_businesses(reviews: DataFrame, min_common: int = 2) -> DataFrame:
    """Business pairs ``business_a < business_b`` reviewed by at least ``min_common`` same reviewers.

    Each reviewer's distinct businesses are paired through a join on the
    reviewer, and the pair counts are combined before the shuffle.
    """
    distinct = reviews.select("reviewer_id", "business_id").distinct()
    # A business with fewer reviewers than that cannot share enough of them with any other.
    enough = (distinct.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviewers"))
              .where(F.col("n_reviewers") >= min_common))
    rb = distinct.join(spread(enough.select("business_id")), "business_id", "left_semi")
    a = rb.select("reviewer_id", F.col("business_id").alias("business_a"))
    b = rb.select("reviewer_id", F.col("business_id").alias("business_b"))
    return (a.join(b, "reviewer_id").where(F.col("business_a") < F.col("business_b"))
            .groupBy("business_a", "business_b").agg(F.count(F.lit(1)).alias("n_common"))
            .where(F.col("n_common") >= min_common))


def review_sample_per_business(reviews: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``n`` reviews per business, a uniform random subset drawn with ``seed``.

    Each review gets a seeded 64-bit hash as its random key and the ``n``
    smallest keys of a business are kept. The per-business limit also runs
    before the shuffle, so the popular business sends at most ``n`` rows per task.
    """
    key = F.xxhash64(F.lit(int(seed)), "review_id", "reviewer_id", "business_id", "stars")
    w = Window.partitionBy("business_id").orderBy("_key", "review_id", "reviewer_id", "stars")
    return (reviews.withColumn("_key", key).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).select("review_id", "reviewer_id", "business_id", "stars"))


def _numbered(pairs: DataFrame, label: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One row per reviewer and business, with the numbers ``reviewer`` and ``business`` in place of the ids.

    Also returns the ids of both numbers. Numbers ascend like the ids, so ties break alike,
    and pairs of numbers take a fraction of the room that pairs of ids need.
    """
    named = SavedTable(pairs, label)
    reviewers, businesses = (dense_ids(named.df, f"{side}_id", side) for side in ("reviewer", "business"))
    rows = named.df.join(businesses, "business_id").join(reviewers, "reviewer_id").drop("business_id", "reviewer_id")
    numbered = SavedTable(rows, label).df
    named.remove()
    return numbered, reviewers, businesses


def reviewer_similarity(reviews: DataFrame, min_common: int = 3, max_gap: float = 0.5) -> DataFrame:
    """Reviewers who rate alike: ``reviewer_a < reviewer_b, n_common, mean_gap``.

    A pair needs ``min_common`` businesses in common, over which their mean
    ratings differ by ``max_gap`` on average at most. Such a pair also shares two
    businesses outside the ``min_common - 2`` most reviewed ones of either list,
    so only reviewers with two of the others in common are paired up. Few are, even
    among those of a popular business. What they really have in common is then
    counted in full, from the shorter list.
    """
    ratings, reviewers, _ = _numbered(
        reviews.groupBy("reviewer_id", "business_id").agg(F.avg("stars").alias("rating")), "reviewer-ratings")
    reach = ratings.groupBy("business").agg(F.count(F.lit(1)).alias("n_reviewers"))
    lists = Window.partitionBy("reviewer")
    rarer = (ratings.join(spread(reach.where("n_reviewers > 1")), "business")
             .withColumn("place", F.row_number().over(lists.orderBy(F.desc("n_reviewers"), "business")))
             .withColumn("size", F.count(F.lit(1)).over(lists)).where(F.col("place") >= min_common - 1))
    rarer = SavedTable(rarer.select("reviewer", "size", "business"), "reviewer-rarer").df
    # With a single business to share, it stands for both.
    two = F.col("business") < F.col("second") if min_common > 1 else F.col("business") == F.col("second")
    shared = rarer.join(rarer.select("reviewer", F.col("business").alias("second")), "reviewer").where(two)
    a, b = (shared.select("business", "second", F.col("reviewer").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    candidates = a.join(b, ["business", "second"]).where("a < b").select("a", "b", "size_a", "size_b").distinct()
    shorter = F.col("size_a") <= F.col("size_b")
    probes = candidates.select("a", "b", F.when(shorter, F.col("a")).otherwise(F.col("b")).alias("reviewer"),
                               F.when(shorter, F.col("b")).otherwise(F.col("a")).alias("other"))
    alike = (probes.join(ratings, "reviewer")
             .join(ratings.select(F.col("reviewer").alias("other"), "business", F.col("rating").alias("other_rating")),
                   ["other", "business"])
             .groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("n_common"), F.avg(F.abs(F.col("rating") - F.col("other_rating"))).alias("mean_gap"))
             .where((F.col("n_common") >= min_common) & (F.col("mean_gap") <= max_gap + 1e-9)))
    names_a, names_b = (reviewers.select(F.col("reviewer").alias(x), F.col("reviewer_id").alias(f"reviewer_{x}")) for x in "ab")
    return alike.join(names_a, "a").join(names_b, "b").select("reviewer_a", "reviewer_b", "n_common", "mean_gap")


def business_recommendations(reviews: DataFrame, k: int = 10, n_related: int = 20, liked: float = 4.0) -> DataFrame:
    """Businesses for each reviewer to try: ``reviewer_id, business_id, n_links, similarity, rank``.

    Two businesses are as similar as the share of the reviewers liking either
    who like both. A reviewer is offered what is among the ``n_related`` most
    similar ones of a business they like and what they have not reviewed; ``n_links``
    counts the businesses that lead there. Each pair of businesses is counted once,
    and offers travel once, to where the reviewer's own reviews are.
    """
    reviewed, reviewers, businesses = _numbered(
        reviews.groupBy("reviewer_id", "business_id").agg((F.max("stars") >= liked).alias("likes")), "reviewed")
    likes = reviewed.where("likes").select("reviewer", "business")
    fans = likes.groupBy("business").agg(F.count(F.lit(1)).alias("fans"))
    likes = SavedTable(likes.join(spread(fans), "business"), "likes").df
    others = likes.select("reviewer", F.col("business").alias("related"), F.col("fans").alias("related_fans"))
    both = (likes.join(others, "reviewer").where("business < related")
            .groupBy("business", "related", "fans", "related_fans").agg(F.count(F.lit(1)).alias("both")))
    similarity = F.col("both") / (F.col("fans") + F.col("related_fans") - F.col("both"))
    ways = F.array(F.struct("business", "related"),
                   F.struct(F.col("related").alias("business"), F.col("business").alias("related")))
    nearest = Window.partitionBy("business").orderBy(F.desc("similarity"), "related")
    related = (both.select(similarity.alias("similarity"), F.explode(ways).alias("way"))
               .select("way.business", "way.related", "similarity")
               .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= n_related))
    related = related.groupBy("business").agg(F.collect_list(F.struct(F.col("related").alias("business"), "similarity")).alias("offers"))
    offers = likes.join(spread(related), "business").select("reviewer", "offers")
    # What the reviewer knows joins the offers without a similarity, and takes them out.
    known = reviewed.select("reviewer", F.array(F.struct("business", F.lit(None).cast("double").alias("similarity"))).alias("offers"))
    new = (dealt(offers.unionByName(known), "reviewer", n_related * likes.count()).select("reviewer", F.inline("offers"))
           .groupBy("reviewer", "business")
           .agg(F.count("similarity").alias("n_links"), F.max("similarity").alias("similarity"), F.count(F.lit(1)).alias("n"))
           .where("n = n_links"))
    best = Window.partitionBy("reviewer").orderBy(F.desc("n_links"), F.desc("similarity"), "business")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(reviewers, "reviewer").join(businesses, "business")
            .select("reviewer_id", "business_id", "n_links", "similarity", "rank"))
