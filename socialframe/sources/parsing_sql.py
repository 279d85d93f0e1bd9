"""Reference SQL (DuckDB dialect) for the readers and quarantine tables.

These statements restate the parsing rules in plain SQL over the raw line
tables (``friend_lines``, ``profile_lines``, ``business_lines``,
``review_lines``, ``mutual_lines``) so tests can compare the Spark readers
with an independent implementation. The ``*_CTES`` constants are ``WITH``
clause bodies that other reference statements build on.
"""

from __future__ import annotations

# ASCII white space trimmed around ids and tokens.
_ASCII_WS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"


def _bigint(expr: str) -> str:
    trimmed = f"trim({expr}, {_ASCII_WS})"
    return f"(CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END)"


def _strip_unicode(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\p{{Z}}\x{{85}}\x{{0B}}]+|[\s\p{{Z}}\x{{85}}\x{{0B}}]+$', '', 'g')"


def category_pieces_sql(expr: str) -> str:
    """SQL for the category pieces of a raw category field."""
    inner = f"(CASE WHEN length({expr}) > 6 THEN substr({expr}, 6, length({expr}) - 6) ELSE '' END)"
    return f"list_transform(string_split({inner}, ','), lambda x: {_strip_unicode('x')})"


FRIEND_LISTS_CTES = f"""
friend_parsed AS (
  SELECT line_no, value, strpos(value, chr(9)) > 0 AS has_tab,
         {_bigint("split_part(value, chr(9), 1)")} AS user_id,
         string_split(substr(value, strpos(value, chr(9)) + 1), ',') AS tokens
  FROM friend_lines),
friend_lists AS (
  SELECT user_id, list_sort(list_distinct(flatten(list(ids)))) AS friends
  FROM (SELECT user_id, list_filter(list_transform(tokens, lambda x: {_bigint("x")}), lambda x: x IS NOT NULL) AS ids
        FROM friend_parsed WHERE has_tab AND user_id IS NOT NULL)
  GROUP BY user_id),
edges AS (SELECT user_id AS src, unnest(friends) AS dst FROM friend_lists)"""

PROFILES_CTES = f"""
profile_parsed AS (
  SELECT line_no, value, len(f) AS n_fields, {_bigint("f[1]")} AS user_id, f[2] AS name, f[10] AS dob,
         CASE WHEN regexp_full_match(f[10], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN TRY_CAST(printf('%s-%s-%s', split_part(f[10], '/', 3), lpad(split_part(f[10], '/', 1), 2, '0'),
                                   lpad(split_part(f[10], '/', 2), 2, '0')) AS DATE) END AS birth_date
  FROM (SELECT line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines)),
profile_valid AS (SELECT * FROM profile_parsed WHERE n_fields = 10 AND user_id IS NOT NULL),
profiles AS (
  SELECT user_id, name, dob, birth_date FROM profile_valid
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)"""

BUSINESS_CTES = """
business AS (
  SELECT p[1] AS business_id, p[2] AS address, p[3] AS categories_raw
  FROM (SELECT string_split(value, '::') AS p FROM (SELECT DISTINCT value FROM business_lines))
  WHERE len(p) >= 3)"""

REVIEWS_CTES = """
reviews AS (
  SELECT p[1] AS review_id, p[2] AS reviewer_id, p[3] AS business_id, CAST(p[4] AS DOUBLE) AS stars
  FROM (SELECT string_split(value, '::') AS p FROM (SELECT DISTINCT value FROM review_lines))
  WHERE len(p) >= 4 AND regexp_full_match(p[4], '[0-9]+([.][0-9]+)?'))"""

PAIR_LISTS_CTES = f"""
pair_lists AS (
  SELECT user_a, user_b, list_sort(list_distinct(flatten(list(ids)))) AS mutual
  FROM (SELECT CASE WHEN len(k) = 2 THEN {_bigint("k[1]")} END AS user_a,
               CASE WHEN len(k) = 2 THEN {_bigint("k[2]")} END AS user_b,
               list_filter(list_transform(string_split(substr(value, strpos(value, chr(9)) + 1), ','),
                                          lambda x: {_bigint("x")}), lambda x: x IS NOT NULL) AS ids
        FROM (SELECT value, string_split(split_part(value, chr(9), 1), ',') AS k FROM mutual_lines
              WHERE strpos(value, chr(9)) > 0))
  WHERE user_a IS NOT NULL AND user_b IS NOT NULL
  GROUP BY user_a, user_b)"""

READ_FRIEND_LISTS_SQL = f"WITH {FRIEND_LISTS_CTES} SELECT user_id, friends FROM friend_lists"

FRIEND_LINES_REJECTS_SQL = f"""WITH {FRIEND_LISTS_CTES}
SELECT line_no, value,
       CASE WHEN NOT has_tab THEN 'no_tab'
            WHEN user_id IS NULL THEN 'bad_user_id'
            ELSE 'bad_token' END AS reason
FROM friend_parsed
WHERE NOT has_tab OR user_id IS NULL
   OR len(list_filter(tokens, lambda x: length(trim(x, {_ASCII_WS})) > 0 AND {_bigint("x")} IS NULL)) > 0"""

READ_PROFILES_SQL = f"WITH {PROFILES_CTES} SELECT user_id, name, dob, birth_date FROM profiles"

PROFILE_LINES_REJECTS_SQL = f"""WITH {PROFILES_CTES}
SELECT line_no, value,
       CASE WHEN n_fields <> 10 THEN 'field_count' WHEN user_id IS NULL THEN 'bad_user_id' ELSE 'bad_date' END AS reason
FROM profile_parsed
WHERE n_fields <> 10 OR user_id IS NULL OR birth_date IS NULL"""

PROFILE_UPDATES_SQL = f"""WITH {PROFILES_CTES}
SELECT user_id, count(*) AS n_lines, max(line_no) AS current_line_no,
       count(DISTINCT (name, dob)) > 1 AS changed
FROM profile_valid GROUP BY user_id HAVING count(*) >= 2"""

READ_BUSINESSES_SQL = f"WITH {BUSINESS_CTES} SELECT business_id, address, categories_raw FROM business"

BUSINESS_LINES_REJECTS_SQL = """
SELECT line_no, value,
       CASE WHEN len(string_split(value, '::')) < 3 THEN 'field_count' ELSE 'bad_categories' END AS reason
FROM business_lines
WHERE len(string_split(value, '::')) < 3
   OR NOT (starts_with(string_split(value, '::')[3], 'List(') AND ends_with(string_split(value, '::')[3], ')'))"""

READ_REVIEWS_SQL = f"WITH {REVIEWS_CTES} SELECT review_id, reviewer_id, business_id, stars FROM reviews"

REVIEW_LINES_REJECTS_SQL = """
SELECT line_no, value,
       CASE WHEN len(string_split(value, '::')) < 4 THEN 'field_count' ELSE 'bad_stars' END AS reason
FROM review_lines
WHERE len(string_split(value, '::')) < 4
   OR NOT regexp_full_match(string_split(value, '::')[4], '[0-9]+([.][0-9]+)?')"""

REVIEW_UPSERT_SQL = """
SELECT review_id, reviewer_id, business_id, stars, line_no AS last_line_no
FROM (SELECT line_no, p[1] AS review_id, p[2] AS reviewer_id, p[3] AS business_id, CAST(p[4] AS DOUBLE) AS stars
      FROM (SELECT line_no, string_split(value, '::') AS p FROM review_lines)
      WHERE len(p) >= 4 AND regexp_full_match(p[4], '[0-9]+([.][0-9]+)?'))
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1"""

READ_PAIR_LISTS_SQL = f"WITH {PAIR_LISTS_CTES} SELECT user_a, user_b, mutual FROM pair_lists"

_REASONS = {"friend_lines": FRIEND_LINES_REJECTS_SQL, "profile_lines": PROFILE_LINES_REJECTS_SQL,
            "business_lines": BUSINESS_LINES_REJECTS_SQL, "review_lines": REVIEW_LINES_REJECTS_SQL,
            "mutual_lines": f"""
SELECT line_no, value, CASE WHEN strpos(value, chr(9)) = 0 THEN 'no_tab' ELSE 'bad_pair' END AS reason
FROM (SELECT *, string_split(split_part(value, chr(9), 1), ',') AS k FROM mutual_lines)
WHERE strpos(value, chr(9)) = 0 OR len(k) <> 2 OR {_bigint("k[1]")} IS NULL OR {_bigint("k[2]")} IS NULL"""}

LOADED_LINES_SQL = " UNION ALL ".join(f"""
SELECT '{file}' AS file, coalesce(r.reason, '') AS reason, count(*) AS n_lines
FROM {file} l LEFT JOIN ({rejects}) r ON r.line_no = l.line_no GROUP BY ALL""" for file, rejects in _REASONS.items())

EXPORTED_FRIEND_LISTS_SQL = f"""WITH {FRIEND_LISTS_CTES}
SELECT row_number() OVER (ORDER BY CAST(user_id AS VARCHAR)) - 1 AS position, user_id,
       user_id || chr(9) || coalesce(array_to_string(friends, ','), '') AS line
FROM friend_lists"""
