"""Reference SQL (DuckDB dialect) for the profile operators; ages use the current year."""

from __future__ import annotations

from socialframe.sources.parsing_sql import FRIEND_LISTS_CTES, PROFILES_CTES, _bigint

_W = f"WITH {FRIEND_LISTS_CTES}, {PROFILES_CTES},"

_AGES = """
ages AS (SELECT user_id, CAST(year(current_date) - year(birth_date) AS BIGINT) AS age FROM profiles)"""

USER_AGES_SQL = f"{_W} {_AGES} SELECT user_id, age FROM ages"

USER_LABELS_SQL = f"WITH {PROFILES_CTES} SELECT user_id, name || ':' || dob AS label FROM profiles"

MAX_FRIEND_AGE_SQL = f"""{_W} {_AGES}
SELECT e.src AS user_id, CAST(greatest(0, coalesce(max(a.age), 0)) AS BIGINT) AS max_friend_age
FROM edges e LEFT JOIN ages a ON a.user_id = e.dst GROUP BY e.src"""

FRIEND_AGE_SUMMARY_SQL = f"""{_W} {_AGES}
SELECT e.src AS user_id, count(*) AS n_known, min(a.age) AS min_age, max(a.age) AS max_age,
       avg(a.age) AS avg_age
FROM edges e JOIN ages a ON a.user_id = e.dst WHERE a.age IS NOT NULL GROUP BY e.src"""

OLDEST_FRIEND_DETAILS_SQL = f"""{_W}
born AS (SELECT e.src, e.dst, p.name, p.birth_date FROM edges e JOIN profiles p ON p.user_id = e.dst
         WHERE p.birth_date IS NOT NULL)
SELECT src AS user_id, dst AS friend_id, name AS friend_name, birth_date FROM born
QUALIFY row_number() OVER (PARTITION BY src ORDER BY birth_date, dst) = 1"""

MUTUAL_FRIEND_DETAILS_SQL = f"""{_W}
requested AS (SELECT DISTINCT user_a, user_b FROM pair_requests WHERE user_a IS NOT NULL AND user_b IS NOT NULL),
kept AS (
  SELECT r.user_a, r.user_b, coalesce(la.friends, []::BIGINT[]) AS fa, coalesce(lb.friends, []::BIGINT[]) AS fb
  FROM requested r LEFT JOIN friend_lists la ON la.user_id = r.user_a LEFT JOIN friend_lists lb ON lb.user_id = r.user_b
  WHERE len(coalesce(la.friends, []::BIGINT[])) > 0 OR len(coalesce(lb.friends, []::BIGINT[])) > 0),
common AS (
  SELECT user_a, user_b, unnest(list_intersect(fa, fb)) AS friend_id FROM kept WHERE user_a <> user_b),
labelled AS (
  SELECT c.user_a, c.user_b, list(p.name || ':' || p.dob ORDER BY c.friend_id) AS details
  FROM common c LEFT JOIN profiles p ON p.user_id = c.friend_id GROUP BY c.user_a, c.user_b)
SELECT k.user_a, k.user_b,
       CASE WHEN k.user_a = k.user_b THEN []::VARCHAR[] ELSE coalesce(l.details, []::VARCHAR[]) END AS details
FROM kept k LEFT JOIN labelled l ON l.user_a = k.user_a AND l.user_b = k.user_b"""

FRIEND_LOCALITY_SQL = f"""WITH {FRIEND_LISTS_CTES},
fields AS (
  SELECT line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines),
places AS (
  SELECT {_bigint("f[1]")} AS user_id, line_no,
         nullif(lower(trim(f[5])), '') AS city, nullif(lower(trim(f[6])), '') AS state
  FROM fields WHERE len(f) = 10 AND {_bigint("f[1]")} IS NOT NULL),
located AS (
  SELECT user_id, city, state FROM places
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
known AS (SELECT * FROM located WHERE city IS NOT NULL AND state IS NOT NULL)
SELECT e.src AS user_id, count(*) AS n_located,
       count(*) FILTER (WHERE a.state = b.state AND a.city = b.city) AS n_same_city,
       count(*) FILTER (WHERE a.state = b.state) AS n_same_state,
       count(*) FILTER (WHERE a.state = b.state AND a.city = b.city) / count(*) AS same_city_share,
       count(*) FILTER (WHERE a.state = b.state) / count(*) AS same_state_share
FROM edges e JOIN known a ON a.user_id = e.src JOIN known b ON b.user_id = e.dst
WHERE e.src <> e.dst
GROUP BY e.src"""

AGE_GAP_OF_FRIENDS_SQL = f"""{_W}
mutual AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst
           GROUP BY 1, 2 HAVING count(*) = 2)
SELECT CAST(abs(year(pa.birth_date) - year(pb.birth_date)) AS BIGINT) AS year_gap, count(*) AS n_pairs
FROM mutual m JOIN profiles pa ON pa.user_id = m.a JOIN profiles pb ON pb.user_id = m.b
WHERE pa.birth_date IS NOT NULL AND pb.birth_date IS NOT NULL
GROUP BY 1"""

STATE_FRIEND_FLOWS_SQL = f"""{_W}
states AS (
  SELECT v.user_id, trim(string_split(v.value, ',')[6]) AS state FROM profile_valid v
  QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY v.line_no DESC) = 1),
pairs AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n FROM edges WHERE src <> dst GROUP BY ALL),
placed AS (
  SELECT coalesce(x.state, '') AS s, coalesce(y.state, '') AS t, n
  FROM pairs LEFT JOIN states x ON x.user_id = a LEFT JOIN states y ON y.user_id = b)
SELECT least(s, t) AS state_a, greatest(s, t) AS state_b, count(*) AS n_friendships,
       count(*) FILTER (WHERE n = 2) AS n_mutual
FROM placed GROUP BY ALL"""
