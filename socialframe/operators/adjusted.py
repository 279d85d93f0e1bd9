"""Business ratings that allow for how strict or generous each reviewer is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.operators.business import _numbered
from socialframe.operators.joins import broadcast_if_small
from socialframe.session import SavedTable


def reviewer_adjusted_ratings(reviews: DataFrame, damping: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """``business_id, n_reviews, avg_stars, adjusted_stars``.

    A rating is taken as the overall mean plus an offset of the reviewer, an offset of
    the business and chance. The offsets minimise the squared errors plus ``damping``
    times the squared offsets. They are found by turns, reviewers given businesses and
    the other way round; each turn averages what the other side leaves unexplained.
    Rounds end when no business moves by more than ``tolerance``, measured against how
    fast the moves shrink. They work on numbers in place of the long ids.
    """
    pairs, _, names = _numbered(reviews.groupBy("reviewer_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")), "adjusted-pairs")
    mean = reviews.agg(F.avg("stars")).first()[0] or 0.0

    def offsets(side: str, other: str, known: DataFrame | None) -> DataFrame:
        rows = pairs if known is None else pairs.join(broadcast_if_small(known.select(other, "offset")), other)
        left = F.col("total") - F.col("n") * (F.lit(mean) + (F.lit(0.0) if known is None else F.col("offset")))
        return rows.groupBy(side).agg((F.sum(left) / (F.sum("n") + damping)).alias("offset"))

    # Saved after every half round, so joins see plain tables and can split a popular business.
    businesses = SavedTable(offsets("business", "reviewer", None), "adjusted-businesses")
    last_move = None
    while True:
        reviewers = SavedTable(offsets("reviewer", "business", businesses.df), "adjusted-reviewers")
        new = SavedTable(offsets("business", "reviewer", reviewers.df), "adjusted-businesses")
        move = new.df.join(businesses.df.withColumnRenamed("offset", "old"), "business").agg(
            F.max(F.abs(F.col("offset") - F.col("old")))).first()[0] or 0.0
        reviewers.remove()
        businesses.remove()
        businesses = new
        # Moves shrink by a steady factor, so the rest of the way is the sum of a geometric series.
        factor = move / last_move if last_move else 0.99
        if move == 0 or (factor < 1 and move * factor / (1 - factor) < tolerance):
            break
        last_move = move
    means = pairs.groupBy("business").agg(F.sum("n").alias("n_reviews"), (F.sum("total") / F.sum("n")).alias("avg_stars"))
    return means.join(businesses.df, "business").join(names, "business").select(
        "business_id", "n_reviews", "avg_stars", (F.lit(mean) + F.col("offset")).alias("adjusted_stars"))
