"""Review samples are complete, bounded and uniform."""

from __future__ import annotations

from collections import Counter

from socialframe.operators.business import review_sample_per_business


def test_every_review_is_drawn_equally_often(spark):
    """400 made-up businesses with 6 reviews each; 12 seeds draw 2 of them, so each place comes up 1600 times."""
    rows = [(f"r{b}-{k}", f"u{k}", f"b{b}", float(k % 5 + 1)) for b in range(400) for k in range(6)]
    reviews = spark.createDataFrame(rows, "review_id string, reviewer_id string, business_id string, stars double").cache()
    drawn = Counter()
    for seed in range(12):
        sample = [r.review_id for r in review_sample_per_business(reviews, 2, seed).collect()]
        assert Counter(i.split("-")[0] for i in sample) == {f"r{b}": 2 for b in range(400)}
        drawn.update(i.split("-")[1] for i in sample)
    reviews.unpersist()
    # Six standard deviations of a binomial count are about 196.
    assert all(abs(n - 1600) < 196 for n in drawn.values()) and len(drawn) == 6
    whole = review_sample_per_business(reviews, 10, 0)
    assert whole.count() == len(rows)
