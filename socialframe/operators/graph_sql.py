"""Reference SQL (DuckDB dialect) for the friendship graph operators.

Each statement computes the same result as its operator in ``graph`` by the
most direct route (whole-list intersections, correlated lookups), which makes
it an independent check of the edge-based Spark plans.
"""

from __future__ import annotations

from socialframe.sources.parsing_sql import FRIEND_LISTS_CTES, PAIR_LISTS_CTES, PROFILES_CTES

_W = f"WITH {FRIEND_LISTS_CTES},"

_PAIR_DIRECTIONS = """
pair_dirs AS (
  SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, count(*) AS n_dir
  FROM edges WHERE src <> dst GROUP BY 1, 2)"""

_REQUESTED = """
requested AS (
  SELECT DISTINCT least(user_a, user_b) AS a, greatest(user_a, user_b) AS b FROM pair_requests
  WHERE user_a IS NOT NULL AND user_b IS NOT NULL),
flags AS (
  SELECT a, b,
         EXISTS (SELECT 1 FROM edges WHERE src = a AND dst = b) AS ab,
         EXISTS (SELECT 1 FROM edges WHERE src = b AND dst = a) AS ba
  FROM requested)"""

FRIEND_EDGES_SQL = f"WITH {FRIEND_LISTS_CTES} SELECT src, dst FROM edges"

CANONICAL_FRIEND_PAIRS_SQL = f"{_W} {_PAIR_DIRECTIONS} SELECT user_a, user_b, n_dir = 2 AS reciprocal FROM pair_dirs"

RECIPROCAL_PAIRS_SQL = f"{_W} {_PAIR_DIRECTIONS} SELECT user_a, user_b FROM pair_dirs WHERE n_dir = 2"

MUTUAL_FRIEND_COUNTS_SQL = f"""{_W} {_PAIR_DIRECTIONS}
SELECT p.user_a, p.user_b, CAST(len(list_intersect(la.friends, lb.friends)) AS BIGINT) AS n_mutual
FROM pair_dirs p JOIN friend_lists la ON la.user_id = p.user_a JOIN friend_lists lb ON lb.user_id = p.user_b
WHERE p.n_dir = 2"""

MAX_MUTUAL_PAIRS_SQL = f"""WITH counts AS ({MUTUAL_FRIEND_COUNTS_SQL})
SELECT user_a, user_b, n_mutual FROM counts WHERE n_mutual = (SELECT max(n_mutual) FROM counts)"""

MUTUAL_FRIENDS_SQL = f"""{_W} {_REQUESTED}
SELECT a AS user_a, b AS user_b,
       CASE WHEN a <> b AND ab AND ba THEN list_sort(list_intersect(la.friends, lb.friends))
            ELSE []::BIGINT[] END AS mutual
FROM flags LEFT JOIN friend_lists la ON la.user_id = a LEFT JOIN friend_lists lb ON lb.user_id = b
WHERE ab OR ba"""

MUTUAL_FRIENDS_ALL_EDGES_SQL = f"""{_W} {_PAIR_DIRECTIONS}
SELECT p.user_a, p.user_b,
       CASE WHEN p.n_dir = 2 THEN list_sort(list_intersect(la.friends, lb.friends)) ELSE []::BIGINT[] END AS mutual
FROM pair_dirs p LEFT JOIN friend_lists la ON la.user_id = p.user_a
LEFT JOIN friend_lists lb ON lb.user_id = p.user_b"""

TOP_MUTUAL_PAIR_SQL = f"""WITH {PAIR_LISTS_CTES}
SELECT user_a, user_b, CAST(len(mutual) AS BIGINT) AS n_mutual FROM pair_lists WHERE len(mutual) > 0
ORDER BY n_mutual DESC, user_a, user_b LIMIT 1"""

MUTUAL_FRIENDS_THEN_TOP_PAIR_SQL = f"""WITH m AS ({MUTUAL_FRIENDS_SQL})
SELECT user_a, user_b, CAST(len(mutual) AS BIGINT) AS n_mutual FROM m WHERE len(mutual) > 0
ORDER BY n_mutual DESC, user_a, user_b LIMIT 1"""

PAIR_LIST_SIZES_SQL = f"""WITH {PAIR_LISTS_CTES}
SELECT user_a, user_b, CAST(len(mutual) AS BIGINT) AS n_mutual FROM pair_lists WHERE len(mutual) > 0"""

CONNECTED_PAIRS_SQL = f"""{_W} {_REQUESTED}
SELECT a AS user_a, b AS user_b,
       CAST(CASE WHEN a = b THEN CAST(ab AS INT) ELSE CAST(ab AS INT) + CAST(ba AS INT) END AS INT) AS edges
FROM flags WHERE ab OR ba"""

PAIR_FRIEND_LISTS_SQL = f"""{_W}
requested AS (SELECT DISTINCT user_a, user_b FROM pair_requests WHERE user_a IS NOT NULL AND user_b IS NOT NULL)
SELECT r.user_a, r.user_b, coalesce(la.friends, []::BIGINT[]) AS friends_a, coalesce(lb.friends, []::BIGINT[]) AS friends_b
FROM requested r LEFT JOIN friend_lists la ON la.user_id = r.user_a LEFT JOIN friend_lists lb ON lb.user_id = r.user_b"""

PAIR_REQUEST_STATUS_SQL = f"""{_W}
req AS (
  SELECT request_id, user_a, user_b,
         EXISTS (SELECT 1 FROM edges WHERE src = user_a AND dst = user_b) AS ab,
         EXISTS (SELECT 1 FROM edges WHERE src = user_b AND dst = user_a) AS ba
  FROM pair_requests)
SELECT request_id, r.user_a, r.user_b,
       CASE WHEN r.user_a IS NULL OR r.user_b IS NULL OR r.user_a = r.user_b THEN 'invalid'
            WHEN ab AND ba THEN 'mutual' WHEN ab OR ba THEN 'one_way' ELSE 'none' END AS status,
       CASE WHEN r.user_a IS NULL OR r.user_b IS NULL OR r.user_a = r.user_b THEN NULL
            ELSE CAST(len(list_intersect(coalesce(la.friends, []::BIGINT[]), coalesce(lb.friends, []::BIGINT[])))
                      AS BIGINT) END AS n_common
FROM req r LEFT JOIN friend_lists la ON la.user_id = r.user_a LEFT JOIN friend_lists lb ON lb.user_id = r.user_b"""

FRIEND_DEGREES_SQL = f"""{_W} {_PAIR_DIRECTIONS},
nodes AS (SELECT user_id FROM friend_lists UNION SELECT dst FROM edges)
SELECT n.user_id,
       CAST(coalesce((SELECT len(friends) FROM friend_lists l WHERE l.user_id = n.user_id), 0) AS BIGINT) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dst = n.user_id) AS in_degree,
       (SELECT count(*) FROM pair_dirs p WHERE p.n_dir = 2 AND (p.user_a = n.user_id OR p.user_b = n.user_id))
         AS mutual_degree
FROM nodes n"""

DEGREE_HISTOGRAM_SQL = f"""WITH {FRIEND_LISTS_CTES}
SELECT CAST(len(friends) AS BIGINT) AS out_degree, count(*) AS n_users FROM friend_lists GROUP BY 1"""

ONE_WAY_EDGES_SQL = f"""WITH {FRIEND_LISTS_CTES}
SELECT e.src, e.dst, e.dst IN (SELECT user_id FROM friend_lists) AS target_has_list
FROM edges e
WHERE e.src <> e.dst AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.src = e.dst AND r.dst = e.src)"""

USER_RECIPROCITY_SQL = f"""{_W}
per_user AS (
  SELECT l.user_id,
         CAST(len(list_filter(l.friends, lambda f: f <> l.user_id)) AS BIGINT) AS n_listed,
         (SELECT count(*) FROM edges e WHERE e.src = l.user_id AND e.dst <> l.user_id
            AND EXISTS (SELECT 1 FROM edges r WHERE r.src = e.dst AND r.dst = e.src)) AS n_returned
  FROM friend_lists l)
SELECT user_id, n_listed, n_returned, n_returned / n_listed AS ratio FROM per_user WHERE n_listed >= 1"""

USERS_WITHOUT_PROFILE_SQL = f"""{_W} {PROFILES_CTES},
nodes AS (SELECT user_id FROM friend_lists UNION SELECT dst FROM edges)
SELECT n.user_id, (SELECT count(*) FROM edges e WHERE e.dst = n.user_id) AS n_listing,
       n.user_id IN (SELECT user_id FROM friend_lists) AS owns_list
FROM nodes n WHERE n.user_id NOT IN (SELECT user_id FROM profiles)"""

FRIEND_RECOMMENDATIONS_SQL = f"""{_W}
shared AS (
  SELECT a.src AS user_id, b.src AS candidate, count(*) AS common
  FROM edges a JOIN edges b ON a.dst = b.dst AND a.src <> b.src
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = a.src AND e.dst = b.src)
  GROUP BY 1, 2),
ranked AS (
  SELECT user_id, candidate, common,
         row_number() OVER (PARTITION BY user_id ORDER BY common DESC, candidate) AS rank
  FROM shared)
SELECT user_id, candidate, CAST(common AS BIGINT) AS common, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10"""
