"""Similar reviewers and recommended businesses: what is shuffled stays small, with results by brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from socialframe.operators.business import business_recommendations, reviewer_similarity
from helpers import shuffled_bytes

REVIEWS = "review_id string, reviewer_id string, business_id string, stars double"


def reviews_of(spark, pairs):
    rows = [(str(i), reviewer, business, stars) for i, (reviewer, business, stars) in enumerate(pairs)]
    return spark.createDataFrame(rows, REVIEWS)


def test_reviewers_who_share_one_known_business_are_not_paired_up(spark):
    """Made-up reviews: everybody reviewed b0 and two less known places, and two people agree."""
    crowd = [(f"r{i:04}", business, 4.0) for i in range(900)
             for business in ("b0", f"c{i % 30}", f"d{i // 30}", f"own{i}")]
    crowd += [(reviewer, business, 3.0) for reviewer in ("r0001", "r0032") for business in ("x", "y")]
    similar = reviewer_similarity(reviews_of(spark, crowd))
    assert shuffled_bytes(similar) < 9_000_000
    assert [tuple(r) for r in similar.collect()] == [("r0001", "r0032", 3, 0.0)]


@pytest.mark.parametrize("min_common", [1, 2, 3, 4])
def test_similar_reviewers_by_brute_force(spark, min_common):
    """Made-up ratings of 12 businesses by 40 people."""
    rated = {(f"r{i:02}", f"b{j}"): float((i * j) % 5 + 1) for i in range(40) for j in range(12) if (i * 7 + j * j) % 5 < 2}
    lists = defaultdict(dict)
    for (reviewer, business), stars in rated.items():
        lists[reviewer][business] = stars
    expected = set()
    for a, b in combinations(sorted(lists), 2):
        gaps = [abs(lists[a][x] - lists[b][x]) for x in lists[a].keys() & lists[b].keys()]
        if len(gaps) >= min_common and sum(gaps) / len(gaps) <= 1.0:
            expected.add((a, b, len(gaps), round(sum(gaps) / len(gaps), 9)))
    got = reviewer_similarity(reviews_of(spark, [(*k, v) for k, v in rated.items()]), min_common, 1.0).collect()
    assert expected and Counter((*r[:3], round(r[3], 9)) for r in got) == Counter(expected)


def test_recommendations_shuffle_numbers_and_each_pair_once(spark):
    """Made-up likes: 60 people who each like 40 of 600 businesses with long ids."""
    liked = [(f"reviewer-with-a-long-id-{i}", f"business-with-a-long-id-{(i * 37 + j * (i % 7 + 1)) % 600}", 5.0)
             for i in range(60) for j in range(40)]
    assert shuffled_bytes(business_recommendations(reviews_of(spark, liked))) < 16_000_000
