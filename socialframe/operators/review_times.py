"""Reviews over time: monthly trends and bursts of reviews.

Reviews are dated by the log of posted reviews. A popular business may have a
large share of all reviews, so windows run over its days or months and never
over all of its reviews in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialframe.functions.text import utc_day
from socialframe.operators.joins import one_row, spread

DAY_MICROS = 86_400 * 1_000_000


def dated_reviews(reviews: DataFrame, review_times: DataFrame) -> DataFrame:
    """Reviews with the earliest time that the log has for their id, as ``posted_at``; those without one are left out."""
    first = (review_times.where(F.col("posted_at").isNotNull()).groupBy("review_id")
             .agg(F.min("posted_at").alias("posted_at")))
    return reviews.join(first, "review_id")


def business_rating_trends(dated: DataFrame) -> DataFrame:
    """Ratings of each business by calendar month (UTC) in which it was reviewed.

    Returns ``business_id, month, n_reviews, avg_stars, previous_avg, avg_to_date``:
    the mean of the month, of the last month with a review before it, and of all
    reviews up to its end.
    """
    months = (dated.groupBy("business_id", F.trunc(utc_day("posted_at"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("total")))
    in_order = Window.partitionBy("business_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    average = F.col("total") / F.col("n_reviews")
    return months.select("business_id", "month", "n_reviews", average.alias("avg_stars"),
                         F.lag(average).over(in_order).alias("previous_avg"),
                         (F.sum("total").over(so_far) / F.sum("n_reviews").over(so_far)).alias("avg_to_date"))


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last)).alias("day")


def review_bursts(dated: DataFrame, min_reviews: int = 5, factor: float = 10) -> DataFrame:
    """Stretches in which a business got far more reviews than usual.

    The reviews of a business within 24 hours from one of them are a crowd if they are
    at least ``min_reviews`` and ``factor`` times its daily average over the whole
    period of the log. Crowds that share a review make one burst. Returns
    ``business_id, started_at, ended_at, n_reviews, avg_stars, other_avg``, the last
    being the mean of the business's reviews outside the burst.
    """
    reviews = dated.select("business_id", "posted_at", "stars", F.unix_micros("posted_at").alias("at"),
                           utc_day("posted_at").alias("day"))
    period = one_row(reviews.agg((F.date_diff(F.max("day"), F.min("day")) + 1).alias("n_days")))
    totals = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_all"), F.sum("stars").alias("stars_all"))

    # A day's reviews are counted together with the next day's, which is as far as 24 hours reach.
    around = reviews.select("business_id", "at", F.col("day").alias("own_day"), _days(F.date_sub("day", 1), F.col("day")))
    ahead = Window.partitionBy("business_id", "day").orderBy("at").rangeBetween(0, DAY_MICROS - 1)
    following = around.withColumn("n", F.count(F.lit(1)).over(ahead)).where(
        (F.col("day") == F.col("own_day")) & (F.col("n") >= min_reviews))
    crowds = (following.join(spread(totals), "business_id").crossJoin(period)
              .where(F.col("n") * F.col("n_days") >= F.lit(factor) * F.col("n_all")))

    # Crowds that begin on the same day share a review, so a burst is a chain of days.
    days = crowds.groupBy("business_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("business_id").orderBy("day")
    fresh = F.coalesce((F.col("first") - F.lag("last").over(in_order) >= DAY_MICROS).cast("int"), F.lit(1))
    spans = (days.withColumn("fresh", fresh).withColumn("burst", F.sum("fresh").over(in_order))
             .groupBy("business_id", "burst").agg(F.min("first").alias("first"), (F.max("last") + DAY_MICROS).alias("end")))
    reach = spans.select("business_id", "burst", "first", "end",
                         _days(utc_day(F.timestamp_micros("first")), utc_day(F.timestamp_micros("end"))))
    found = (reviews.join(spread(reach), ["business_id", "day"]).where((F.col("at") >= F.col("first")) & (F.col("at") < F.col("end")))
             .groupBy("business_id", "burst")
             .agg(F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("total")))
    others = F.col("n_all") - F.col("n_reviews")
    return found.join(totals, "business_id").select(
        "business_id", "started_at", "ended_at", "n_reviews", (F.col("total") / F.col("n_reviews")).alias("avg_stars"),
        F.when(others > 0, (F.col("stars_all") - F.col("total")) / others).alias("other_avg"))
