"""Plain-SQL (DuckDB) restatements of the restatement queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.staging_sql import BOOKING_LATEST_SQL, BOOKING_TYPED_SQL

# Ranks the bookings anew for every month, over the rows known when it closed.
REVENUE_RESTATEMENT_SQL = f"""
WITH typed AS ({BOOKING_TYPED_SQL})
, months AS (SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS month FROM typed WHERE created_at IS NOT NULL)
, known AS (
  SELECT 'closing' AS side, m.month, t.* FROM months m JOIN typed t
    ON coalesce(t.updated_at, t.created_at, TIMESTAMP '0001-01-01') < m.month + INTERVAL 1 MONTH
  UNION ALL
  SELECT 'current', m.month, t.* FROM months m CROSS JOIN typed t)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY side, month, booking_id ORDER BY updated_at DESC NULLS LAST,
    created_at DESC NULLS LAST, request_id DESC NULLS LAST, provider_id DESC NULLS LAST,
    origin DESC NULLS LAST, destination DESC NULLS LAST, departure_date DESC NULLS LAST,
    return_date DESC NULLS LAST, direction_type DESC NULLS LAST, direction_type_from_flag DESC NULLS LAST,
    currency DESC NULLS LAST, total DESC NULLS LAST, is_one_way DESC NULLS LAST, status_code DESC NULLS LAST) AS place
  FROM known)
SELECT month, currency,
  count(*) FILTER (WHERE side = 'closing') AS closing_bookings,
  coalesce(sum(total) FILTER (WHERE side = 'closing' AND NOT isnan(total)), 0) AS closing_revenue,
  count(*) FILTER (WHERE side = 'current') AS current_bookings,
  coalesce(sum(total) FILTER (WHERE side = 'current' AND NOT isnan(total)), 0) AS current_revenue
FROM ranked
WHERE place = 1 AND quality_reason IS NULL AND CAST(date_trunc('month', created_at) AS DATE) = month
GROUP BY month, currency
"""

STALE_MART_BOOKINGS_SQL = f"""
WITH newest AS ({BOOKING_LATEST_SQL})
SELECT m.booking_id, count(*) AS mart_rows, CASE WHEN n.booking_id IS NULL THEN 'gone' ELSE 'rejected' END AS cause,
  n.quality_reason AS reason
FROM mart_prior m LEFT JOIN newest n ON m.booking_id = n.booking_id
WHERE m.booking_id IS NOT NULL AND (n.booking_id IS NULL OR n.quality_reason IS NOT NULL)
GROUP BY ALL
"""
