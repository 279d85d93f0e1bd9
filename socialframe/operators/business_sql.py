"""Reference SQL (DuckDB dialect) for the business and review operators."""

from __future__ import annotations

from socialframe.sources.parsing_sql import BUSINESS_CTES, REVIEWS_CTES, category_pieces_sql

_B = f"WITH {BUSINESS_CTES},"
_R = f"WITH {REVIEWS_CTES},"
_BR = f"WITH {BUSINESS_CTES}, {REVIEWS_CTES},"

_CARRIED = f"""
carried AS (
  SELECT business_id, address, categories_raw,
         unnest(list_distinct({category_pieces_sql("categories_raw")})) AS category
  FROM business)"""

_PIECES = f"""
pieces AS (SELECT business_id, unnest({category_pieces_sql("categories_raw")}) AS category FROM business)"""

_AVG = """
averages AS (SELECT business_id, avg(stars) AS avg_stars, count(*) AS n_reviews FROM reviews GROUP BY business_id)"""

RATINGS_BY_ADDRESS_SQL = f"""WITH {BUSINESS_CTES}, {REVIEWS_CTES}
SELECT r.reviewer_id, r.stars FROM business b JOIN reviews r ON r.business_id = b.business_id
WHERE contains(b.address, 'Stanford')"""

AVERAGE_RATINGS_SQL = f"{_R} {_AVG} SELECT business_id, avg_stars, n_reviews FROM averages"

TOP_BUSINESSES_SQL = f"""{_BR} {_AVG}
SELECT b.business_id, b.address, b.categories_raw, a.avg_stars
FROM business b JOIN averages a ON a.business_id = b.business_id
ORDER BY a.avg_stars DESC, b.business_id, b.address, b.categories_raw LIMIT 10"""

TOP_BUSINESSES_MIN_REVIEWS_SQL = f"""{_BR} {_AVG}
SELECT b.business_id, b.address, b.categories_raw, a.avg_stars, a.n_reviews
FROM business b JOIN averages a ON a.business_id = b.business_id
WHERE a.n_reviews >= 20
ORDER BY a.avg_stars DESC, b.business_id, b.address, b.categories_raw LIMIT 10"""

CATEGORY_COUNTS_SQL = f"{_B} {_PIECES} SELECT category, count(*) AS n FROM pieces GROUP BY category"

TOP_CATEGORIES_SQL = f"""{_B} {_PIECES}
SELECT category, count(*) AS n FROM pieces GROUP BY category ORDER BY n DESC, category LIMIT 10"""

BUSINESS_CATEGORIES_SQL = f"{_B} {_PIECES} SELECT business_id, category FROM pieces"

BUSINESS_REVIEWS_SQL = f"""WITH {BUSINESS_CTES}, {REVIEWS_CTES}
SELECT b.business_id, b.address, b.categories_raw, r.review_id, r.reviewer_id, r.stars
FROM business b JOIN reviews r ON r.business_id = b.business_id"""

BUSINESS_RATING_SUMMARY_SQL = f"""WITH {BUSINESS_CTES}, {REVIEWS_CTES}
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars, min(stars) AS min_stars,
       max(stars) AS max_stars,
       count(*) FILTER (WHERE stars = 1.0) AS n_1, count(*) FILTER (WHERE stars = 2.0) AS n_2,
       count(*) FILTER (WHERE stars = 3.0) AS n_3, count(*) FILTER (WHERE stars = 4.0) AS n_4,
       count(*) FILTER (WHERE stars = 5.0) AS n_5,
       business_id IN (SELECT business_id FROM business) AS known
FROM reviews GROUP BY business_id"""

TOP_BUSINESSES_PER_CATEGORY_SQL = f"""{_BR} {_CARRIED}, {_AVG.strip()}
SELECT category, CAST(rank AS INT) AS rank, business_id, address, categories_raw, avg_stars FROM (
  SELECT c.category, c.business_id, c.address, c.categories_raw, a.avg_stars,
         row_number() OVER (PARTITION BY c.category
                            ORDER BY a.avg_stars DESC, c.business_id, c.address, c.categories_raw) AS rank
  FROM carried c JOIN averages a ON a.business_id = c.business_id)
WHERE rank <= 3"""

CATEGORY_RATINGS_SQL = f"""{_BR} {_CARRIED}
SELECT c.category, count(*) AS n_reviews, avg(r.stars) AS avg_stars
FROM carried c JOIN reviews r ON r.business_id = c.business_id GROUP BY c.category"""

CATEGORY_RATING_SPREAD_SQL = f"""{_BR} {_CARRIED},
means AS (SELECT business_id, avg(stars) AS m FROM reviews GROUP BY 1),
rated AS (SELECT DISTINCT c.category, c.business_id, m FROM carried c JOIN means USING (business_id))
SELECT category, count(*), min(m), max(m), stddev_pop(m),
       avg(CASE WHEN m - (SELECT avg(stars) FROM reviews) > 1e-9 THEN 1.0 ELSE 0.0 END)
FROM rated GROUP BY category"""

RATINGS_BY_STATE_SQL = f"""WITH {BUSINESS_CTES}, {REVIEWS_CTES}
SELECT CASE WHEN strpos(b.address, ',') > 0
            THEN regexp_replace(split_part(b.address, ',', -1), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')
            ELSE '' END AS state,
       count(*) AS n_reviews, avg(r.stars) AS avg_stars
FROM business b JOIN reviews r ON r.business_id = b.business_id GROUP BY 1"""

REVIEWER_STATS_SQL = f"""WITH {REVIEWS_CTES}
SELECT reviewer_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM reviews GROUP BY reviewer_id"""

ORPHAN_REVIEWS_SQL = f"""WITH {BUSINESS_CTES}, {REVIEWS_CTES}
SELECT business_id, count(*) AS n_reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM business) GROUP BY business_id"""

UNREVIEWED_BUSINESSES_SQL = f"""WITH {BUSINESS_CTES}, {REVIEWS_CTES}
SELECT business_id, count(*) AS n_rows FROM business
WHERE business_id NOT IN (SELECT business_id FROM reviews) GROUP BY business_id"""

DUPLICATE_REVIEWS_SQL = f"""WITH {REVIEWS_CTES}
SELECT reviewer_id, business_id, stars, count(DISTINCT review_id) AS n_ids,
       list_sort(list_distinct(list(review_id))) AS review_ids
FROM reviews GROUP BY reviewer_id, business_id, stars HAVING count(DISTINCT review_id) >= 2"""

BUSINESS_ID_CONFLICTS_SQL = f"""WITH {BUSINESS_CTES}
SELECT business_id, count(*) AS n_rows, count(DISTINCT address) AS n_addresses
FROM business GROUP BY business_id HAVING count(*) >= 2"""

CATEGORY_PAIRS_SQL = f"""{_B}
row_cats AS (
  SELECT row_number() OVER () AS row_id,
         list_distinct(list_filter({category_pieces_sql("categories_raw")}, lambda c: c <> '')) AS cats
  FROM business),
one AS (SELECT row_id, unnest(cats) AS c FROM row_cats)
SELECT x.c AS category_a, y.c AS category_b, count(*) AS n
FROM one x JOIN one y ON x.row_id = y.row_id AND x.c < y.c GROUP BY 1, 2"""

CO_REVIEWED_BUSINESSES_SQL = f"""WITH {REVIEWS_CTES},
rb AS (SELECT DISTINCT reviewer_id, business_id FROM reviews)
SELECT x.business_id AS business_a, y.business_id AS business_b, count(*) AS n_common
FROM rb x JOIN rb y ON x.reviewer_id = y.reviewer_id AND x.business_id < y.business_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

REVIEWER_SIMILARITY_SQL = f"""{_R}
rated AS (SELECT reviewer_id, business_id, avg(stars) AS rating FROM reviews GROUP BY ALL)
SELECT a.reviewer_id AS reviewer_a, b.reviewer_id AS reviewer_b, count(*) AS n_common,
       avg(abs(a.rating - b.rating)) AS mean_gap
FROM rated a JOIN rated b ON a.business_id = b.business_id AND a.reviewer_id < b.reviewer_id
GROUP BY ALL HAVING count(*) >= 3 AND avg(abs(a.rating - b.rating)) <= 0.5 + 1e-9"""

BUSINESS_RECOMMENDATIONS_SQL = f"""{_R}
likes AS (SELECT DISTINCT reviewer_id, business_id FROM reviews WHERE stars >= 4),
fans AS (SELECT business_id, list(reviewer_id) AS who FROM likes GROUP BY business_id),
alike AS (
  SELECT a.business_id, b.business_id AS related_id, len(list_intersect(a.who, b.who)) AS n_both,
         n_both / (len(a.who) + len(b.who) - n_both) AS similarity
  FROM (SELECT DISTINCT x.business_id AS p, y.business_id AS q FROM likes x JOIN likes y USING (reviewer_id)
        WHERE x.business_id <> y.business_id)
  JOIN fans a ON a.business_id = p JOIN fans b ON b.business_id = q),
related AS (
  SELECT * FROM alike
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, related_id) <= 20),
offers AS (
  SELECT l.reviewer_id, r.related_id AS business_id, count(*) AS n_links, max(r.similarity) AS similarity
  FROM likes l JOIN related r ON r.business_id = l.business_id
  WHERE (l.reviewer_id, r.related_id) NOT IN (SELECT (reviewer_id, business_id) FROM reviews)
  GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY reviewer_id ORDER BY n_links DESC, similarity DESC, business_id) AS rank
FROM offers QUALIFY rank <= 10"""
