"""Reference SQL (DuckDB dialect) for the change-feed streams, stated over the whole feed.

A stream's final result must equal these batch statements however the feed
was split into micro-batches, redelivered or restarted.
"""

from __future__ import annotations

from socialframe.sources.parsing_sql import BUSINESS_CTES, FRIEND_LISTS_CTES, REVIEWS_CTES, category_pieces_sql

_EVENTS = "events AS (SELECT DISTINCT * FROM friend_events)"
_UTC_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
_DECISIONS = """
decisions AS (
  SELECT user_id, friend_id, event_time, action FROM friend_events
  QUALIFY row_number() OVER (PARTITION BY user_id, friend_id
                             ORDER BY event_time DESC, (action = 'remove') DESC) = 1)"""

FRIEND_EVENTS_DEDUP_SQL = "SELECT DISTINCT * FROM friend_events"

CURRENT_FRIEND_EDGES_SQL = f"""WITH {_DECISIONS}
SELECT user_id, friend_id, event_time AS since FROM decisions WHERE action = 'add'"""

DAILY_FRIENDSHIP_CHANGES_SQL = f"""WITH {_EVENTS}
SELECT {_UTC_DAY} AS day, count(*) FILTER (WHERE action = 'add') AS n_add,
       count(*) FILTER (WHERE action = 'remove') AS n_remove
FROM events GROUP BY 1"""

LATE_EVENT_REPORT_SQL = f"""WITH {_EVENTS},
delays AS (SELECT {_UTC_DAY} AS day, epoch_us(ingest_time) - epoch_us(event_time) AS us FROM events)
SELECT day, count(*) AS n_late, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays WHERE us > 3600000000 GROUP BY day"""

USER_CHANGE_ACTIVITY_SQL = f"""WITH {_EVENTS}
SELECT user_id, count(*) FILTER (WHERE action = 'add') AS n_add,
       count(*) FILTER (WHERE action = 'remove') AS n_remove, max(event_time) AS last_change
FROM events GROUP BY user_id"""

STREAMING_MUTUAL_COUNTS_SQL = f"""WITH {_DECISIONS},
cur AS (SELECT user_id, friend_id FROM decisions WHERE action = 'add'),
lists AS (SELECT user_id, list(friend_id) AS friends FROM cur GROUP BY user_id),
pairs AS (SELECT a.user_id AS user_a, a.friend_id AS user_b FROM cur a
          JOIN cur b ON a.user_id = b.friend_id AND a.friend_id = b.user_id WHERE a.user_id < a.friend_id)
SELECT p.user_a, p.user_b, CAST(len(list_intersect(la.friends, lb.friends)) AS BIGINT) AS n_mutual
FROM pairs p JOIN lists la ON la.user_id = p.user_a JOIN lists lb ON lb.user_id = p.user_b"""

ADJACENCY_APPLY_EVENTS_SQL = f"""WITH {FRIEND_LISTS_CTES}, {_DECISIONS},
present AS (
  SELECT src AS user_id, dst AS friend_id FROM edges e
  WHERE NOT EXISTS (SELECT 1 FROM decisions d WHERE d.user_id = e.src AND d.friend_id = e.dst)
  UNION ALL SELECT user_id, friend_id FROM decisions WHERE action = 'add'),
owners AS (SELECT user_id FROM friend_lists UNION SELECT user_id FROM present),
grouped AS (SELECT user_id, list_sort(list(friend_id)) AS friends FROM present GROUP BY user_id)
SELECT o.user_id, coalesce(g.friends, []::BIGINT[]) AS friends
FROM owners o LEFT JOIN grouped g ON g.user_id = o.user_id"""

STREAMING_REVIEW_AVERAGES_SQL = f"""WITH {REVIEWS_CTES}
SELECT business_id, avg(stars) AS avg_stars, count(*) AS n_reviews FROM reviews GROUP BY business_id"""

STREAMING_CATEGORY_COUNTS_SQL = f"""WITH {BUSINESS_CTES}
SELECT category, count(*) AS n
FROM (SELECT unnest({category_pieces_sql("categories_raw")}) AS category FROM business) GROUP BY category"""

FRIENDSHIP_PERIODS_SQL = """WITH moments AS (
  SELECT user_id, friend_id, event_time, bool_and(action = 'add') AS listed FROM friend_events GROUP BY ALL),
starts AS (
  SELECT * FROM moments m WHERE listed AND NOT coalesce((
    SELECT arg_max(p.listed, p.event_time) FROM moments p
    WHERE p.user_id = m.user_id AND p.friend_id = m.friend_id AND p.event_time < m.event_time), false))
SELECT s.user_id, s.friend_id, s.event_time, (
  SELECT min(e.event_time) FROM moments e
  WHERE e.user_id = s.user_id AND e.friend_id = s.friend_id AND e.event_time > s.event_time AND NOT e.listed)
FROM starts s"""
