"""Reference SQL (DuckDB dialect) for reviews over time, reminders, backtests and the erasure report."""

from __future__ import annotations

from socialframe.operators.graph_sql import FRIEND_RECOMMENDATIONS_SQL
from socialframe.sources.parsing_sql import FRIEND_LISTS_CTES, PAIR_LISTS_CTES, PROFILES_CTES, REVIEWS_CTES

_DATED = f"""WITH {REVIEWS_CTES},
dated AS (
  SELECT r.*, t.posted_at FROM reviews r
  JOIN (SELECT review_id, min(posted_at) AS posted_at FROM review_times GROUP BY review_id) t
    ON t.review_id = r.review_id AND t.posted_at IS NOT NULL)"""

BUSINESS_RATING_TRENDS_SQL = f"""{_DATED},
months AS (SELECT DISTINCT business_id, date_trunc('month', posted_at)::DATE AS month FROM dated)
SELECT m.business_id, m.month,
       count(*) FILTER (date_trunc('month', d.posted_at)::DATE = m.month) AS n_reviews,
       avg(d.stars) FILTER (date_trunc('month', d.posted_at)::DATE = m.month) AS avg_stars,
       (SELECT avg(p.stars) FROM dated p WHERE p.business_id = m.business_id AND date_trunc('month', p.posted_at)::DATE =
          (SELECT max(o.month) FROM months o WHERE o.business_id = m.business_id AND o.month < m.month)) AS previous_avg,
       avg(d.stars) AS avg_to_date
FROM months m JOIN dated d ON d.business_id = m.business_id AND date_trunc('month', d.posted_at)::DATE <= m.month
GROUP BY m.business_id, m.month"""

REVIEW_BURSTS_SQL = f"""{_DATED},
period AS (SELECT max(posted_at)::DATE - min(posted_at)::DATE + 1 AS n_days FROM dated),
totals AS (SELECT business_id, count(*) AS n, sum(stars) AS stars FROM dated GROUP BY business_id),
crowds AS (
  SELECT a.business_id, a.posted_at AS t
  FROM (SELECT DISTINCT business_id, posted_at FROM dated) a
  JOIN dated b ON b.business_id = a.business_id AND b.posted_at >= a.posted_at AND b.posted_at < a.posted_at + INTERVAL 24 HOUR
  JOIN totals c ON c.business_id = a.business_id CROSS JOIN period
  GROUP BY a.business_id, a.posted_at, n, n_days
  HAVING count(*) >= 5 AND count(*) >= 10.0 * n / n_days),
chained AS (
  SELECT *, t - lag(t) OVER (PARTITION BY business_id ORDER BY t) < INTERVAL 24 HOUR AS joined FROM crowds),
numbered AS (
  SELECT *, count(*) FILTER (joined IS NOT TRUE) OVER (PARTITION BY business_id ORDER BY t) AS burst FROM chained),
spans AS (SELECT business_id, burst, min(t) AS first, max(t) + INTERVAL 24 HOUR AS stop FROM numbered GROUP BY business_id, burst)
SELECT s.business_id, min(posted_at), max(posted_at), count(*), avg(d.stars),
       CASE WHEN n > count(*) THEN (totals.stars - sum(d.stars)) / (n - count(*)) END
FROM spans s JOIN dated d ON d.business_id = s.business_id AND posted_at >= first AND posted_at < stop
JOIN totals ON totals.business_id = s.business_id
GROUP BY s.business_id, burst, n, totals.stars"""

BIRTHDAY_REMINDERS_SQL = f"""WITH {FRIEND_LISTS_CTES}, {PROFILES_CTES},
days AS (SELECT unnest(generate_series(DATE '2025-02-25', DATE '2025-03-03', INTERVAL 1 DAY))::DATE AS day),
born AS (
  SELECT user_id, name, day, year(day) - year(birth_date) AS turns
  FROM profiles JOIN days ON strftime(birth_date, '%m-%d') = strftime(day, '%m-%d')
    OR (strftime(birth_date, '%m-%d') = '02-29' AND strftime(day, '%m-%d') = '02-28' AND month(day + 1) = 3))
SELECT src, dst, name, day, turns FROM edges JOIN born ON user_id = dst WHERE src <> dst AND turns > 0"""

FRIEND_SUGGESTION_HITS_SQL = f"""WITH suggested AS ({FRIEND_RECOMMENDATIONS_SQL}),
made AS (
  SELECT DISTINCT n.user_id, n.friend_id FROM new_friendships n
  WHERE n.user_id <> n.friend_id AND NOT EXISTS (
    SELECT 1 FROM (WITH {FRIEND_LISTS_CTES} SELECT src, dst FROM edges) WHERE src = n.user_id AND dst = n.friend_id)),
hits AS (
  SELECT s.rank, s.user_id, m.friend_id FROM suggested s
  LEFT JOIN made m ON m.user_id = s.user_id AND m.friend_id = s.candidate)
SELECT rank, count(*), count(friend_id),
       (SELECT count(h.friend_id) FROM hits h WHERE h.rank <= hits.rank) / greatest((SELECT count(*) FROM made), 1)
FROM hits GROUP BY rank"""

ERASURE_REPORT_SQL = f"""WITH {FRIEND_LISTS_CTES}, {PROFILES_CTES}, {PAIR_LISTS_CTES},
erased AS (SELECT DISTINCT user_id AS u FROM erasure_requests WHERE user_id IS NOT NULL)
SELECT u, (SELECT count(*) FROM profile_valid WHERE user_id = u),
       coalesce((SELECT len(friends) FROM friend_lists WHERE user_id = u), 0),
       (SELECT count(*) FROM edges WHERE dst = u AND src <> u),
       (SELECT count(*) FROM pair_lists WHERE user_a = u OR user_b = u OR list_contains(mutual, u)),
       (SELECT count(*) FROM pair_requests WHERE user_a = u OR user_b = u),
       (SELECT count(DISTINCT event_id) FROM friend_events WHERE user_id = u OR friend_id = u),
       (SELECT count(*) FROM new_friendships WHERE user_id = u OR friend_id = u)
FROM erased"""
