"""Plain-SQL (DuckDB) restatements of the journey queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.mart_sql import CLEAN_TABLES_CTE
from tripweave.plans.sql_text import label_sql
from tripweave.plans.staging_sql import SEARCH_TYPED_SQL

_PLACEHOLDER = "'00000000-0000-0000-0000-000000000000'"

RECOVER_BOOKING_LINKS_SQL = CLEAN_TABLES_CTE + f"""
, every_search AS ({SEARCH_TYPED_SQL})
, lost AS (
  SELECT * FROM b WHERE request_id IS NULL OR {label_sql('request_id')} = {_PLACEHOLDER}
    OR NOT EXISTS (SELECT 1 FROM every_search e WHERE {label_sql('e.request_id')} = {label_sql('b.request_id')}))
, ranked AS (
  SELECT l.booking_id, e.created_at AS search_created_at, e.session_id, e.user_id, e.market,
    count(e.created_at) OVER (PARTITION BY l.booking_id) AS candidates,
    row_number() OVER (PARTITION BY l.booking_id ORDER BY e.created_at DESC NULLS LAST, e.session_id DESC NULLS LAST,
      e.user_id DESC NULLS LAST, e.market DESC NULLS LAST) AS place
  FROM lost l LEFT JOIN every_search e ON l.origin = e.origin AND l.destination = e.destination
    AND l.departure_date = e.departure_date AND e.created_at BETWEEN l.created_at - INTERVAL 24 HOUR AND l.created_at)
SELECT booking_id, candidates, search_created_at, session_id, user_id, market FROM ranked WHERE place = 1
"""

SEARCH_PATH_TO_BOOKING_SQL = CLEAN_TABLES_CTE + f"""
, booked AS (
  SELECT b.booking_id, b.created_at, s.user_id FROM b JOIN s ON b.request_id = s.request_id
  WHERE b.request_id <> {_PLACEHOLDER} AND b.created_at IS NOT NULL AND s.user_id IS NOT NULL)
SELECT booked.booking_id, booked.user_id, count(s.created_at) AS searches, count(DISTINCT s.session_id) AS sessions,
  count(DISTINCT CASE WHEN s.created_at IS NOT NULL
    THEN coalesce('<' || s.origin || '>', '-') || coalesce('<' || s.destination || '>', '-') END) AS routes,
  min(s.created_at) AS first_search_at
FROM booked LEFT JOIN s ON s.user_id = booked.user_id
  AND s.created_at BETWEEN booked.created_at - INTERVAL 720 HOUR AND booked.created_at
GROUP BY ALL
"""

RELATED_DESTINATIONS_SQL = CLEAN_TABLES_CTE + """
, seen AS (SELECT DISTINCT user_id, destination FROM s WHERE user_id IS NOT NULL AND destination <> '')
, users AS (SELECT destination, count(*) AS n FROM seen GROUP BY destination)
, common AS (
  SELECT x.destination, y.destination AS related_destination, count(*) AS common_users
  FROM seen x JOIN seen y ON x.user_id = y.user_id AND x.destination <> y.destination GROUP BY ALL)
, scored AS (
  SELECT common.*, common_users / (u.n + v.n - common_users) AS similarity
  FROM common JOIN users u ON u.destination = common.destination JOIN users v ON v.destination = related_destination)
SELECT destination,
  CAST(row_number() OVER (PARTITION BY destination ORDER BY similarity DESC, related_destination) AS INT) AS rank,
  related_destination, common_users, similarity
FROM scored QUALIFY rank <= 10
"""
