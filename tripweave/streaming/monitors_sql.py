"""Plain-SQL (DuckDB) statements of the monitors' final results, used as test oracles."""

from __future__ import annotations

from tripweave.plans.sql_text import code_sql, nanos_ts_sql
from tripweave.plans.staging_sql import BOOKING_TYPED_SQL, SEARCH_TYPED_SQL

SEARCH_VOLUME_HOURLY_SQL = f"""
SELECT make_timestamp(epoch_us({nanos_ts_sql('created_at')}) // 3600000000 * 3600000000) AS window_start,
  {code_sql('market')} AS market, count(*) AS searches
FROM flight_search WHERE created_at IS NOT NULL GROUP BY ALL
"""

REJECT_MONITOR_SQL = f"""
SELECT table_name, make_timestamp(epoch_us(created_at) // 900000000 * 900000000) AS window_start,
  quality_reason AS reason, count(*) AS row_count
FROM (
  SELECT 'booking' AS table_name, created_at, quality_reason FROM ({BOOKING_TYPED_SQL}) b
  UNION ALL SELECT 'search', created_at, quality_reason FROM ({SEARCH_TYPED_SQL}) s) x
WHERE quality_reason IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

USER_SESSION_WINDOWS_SQL = f"""
WITH p AS (SELECT user_id, created_at FROM ({SEARCH_TYPED_SQL}) t
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(created_at) - epoch_us(lag(created_at) OVER w) <= 1800000000
                     THEN 0 ELSE 1 END AS new_session
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS searches
FROM s GROUP BY user_id, sid
"""
