"""Plain-SQL (DuckDB) restatements of the exact analytics queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.mart_sql import CLEAN_TABLES_CTE, MART_CTE
from tripweave.plans.sql_text import code_sql

_PRICED = "cheapest_price IS NOT NULL AND NOT isnan(cheapest_price)"

CONVERSION_BY_MARKET_DAY_SQL = CLEAN_TABLES_CTE + """
SELECT market, CAST(created_at AS DATE) AS search_date, count(*) AS searches,
  count(*) FILTER (WHERE request_id IN (SELECT request_id FROM b WHERE request_id IS NOT NULL)) AS booked_searches,
  count(*) FILTER (WHERE request_id IN (SELECT request_id FROM b WHERE request_id IS NOT NULL)) / count(*) AS conversion_rate
FROM s WHERE created_at IS NOT NULL GROUP BY ALL
"""

PROVIDER_SHARE_SQL = CLEAN_TABLES_CTE + """
SELECT b.provider_id,
  (SELECT min(provider_name) FROM p WHERE p.provider_id = b.provider_id) AS provider_name,
  count(*) AS bookings, count(*) / (SELECT count(*) FROM b) AS share,
  count(DISTINCT currency) AS currencies
FROM b GROUP BY b.provider_id
"""

ROUTE_SEARCH_DEMAND_DAILY_SQL = CLEAN_TABLES_CTE + """
SELECT origin, destination, CAST(created_at AS DATE) AS search_date, count(*) AS searches,
  count(DISTINCT user_id) AS distinct_users,
  min(cheapest_price) FILTER (WHERE NOT isnan(cheapest_price)) AS min_cheapest_price
FROM s WHERE created_at IS NOT NULL GROUP BY ALL
"""

ROUTE_PRICE_SUMMARY_SQL = CLEAN_TABLES_CTE + f"""
SELECT origin, destination, price_currency, count(*) AS offers, min(cheapest_price) AS min_price,
  avg(cheapest_price) AS avg_price, max(cheapest_price) AS max_price
FROM s WHERE {_PRICED} GROUP BY ALL
"""

BOOKING_LEAD_TIME_SQL = CLEAN_TABLES_CTE + """
SELECT bucket, count(*) AS bookings, avg(lead_days) AS avg_lead_days FROM (
  SELECT departure_date - CAST(created_at AS DATE) AS lead_days,
    CASE WHEN departure_date - CAST(created_at AS DATE) < 0 THEN '<0'
         WHEN departure_date - CAST(created_at AS DATE) <= 6 THEN '0-6'
         WHEN departure_date - CAST(created_at AS DATE) <= 29 THEN '7-29'
         WHEN departure_date - CAST(created_at AS DATE) <= 89 THEN '30-89' ELSE '90+' END AS bucket
  FROM b WHERE departure_date IS NOT NULL AND created_at IS NOT NULL) l
GROUP BY bucket
"""

PRICE_GAP_BOOKING_VS_SEARCH_SQL = MART_CTE + """
SELECT provider_id, count(*) AS compared, avg(total - search_cheapest_price) AS avg_gap,
  count(*) FILTER (WHERE total < search_cheapest_price) AS below_search
FROM m WHERE currency = selected_currency AND total IS NOT NULL AND NOT isnan(total)
  AND search_cheapest_price IS NOT NULL AND NOT isnan(search_cheapest_price)
GROUP BY provider_id
"""

PASSENGER_MIX_BY_MARKET_SQL = CLEAN_TABLES_CTE + """
SELECT market, count(*) AS searches, sum(passenger_adult) AS adults, sum(passenger_child) AS children,
  sum(passenger_infant) AS infants, avg(passenger_adult + passenger_child + passenger_infant) AS avg_party
FROM s GROUP BY market
"""

TOP_ROUTES_PER_MARKET_SQL = CLEAN_TABLES_CTE + """
SELECT market, CAST(route_rank AS INTEGER) AS route_rank, origin, destination, searches FROM (
  SELECT market, origin, destination, count(*) AS searches,
    row_number() OVER (PARTITION BY market ORDER BY count(*) DESC, origin ASC NULLS LAST,
                       destination ASC NULLS LAST) AS route_rank
  FROM s GROUP BY market, origin, destination) r
WHERE route_rank <= 5
"""

ROUNDTRIP_SHARE_BY_MARKET_SQL = MART_CTE + """
, sm AS (SELECT market, count(*) AS n, count(*) FILTER (WHERE direction_type = 'roundtrip') AS rt FROM s GROUP BY market),
bm AS (SELECT market, count(*) AS n, count(*) FILTER (WHERE direction_type = 'roundtrip') AS rt FROM m GROUP BY market),
k AS (SELECT market FROM sm UNION SELECT market FROM bm)
SELECT k.market, coalesce(sm.n, 0) AS searches, sm.rt / sm.n AS search_roundtrip_share,
  coalesce(bm.n, 0) AS bookings, bm.rt / bm.n AS booking_roundtrip_share
FROM k LEFT JOIN sm ON k.market IS NOT DISTINCT FROM sm.market
LEFT JOIN bm ON k.market IS NOT DISTINCT FROM bm.market
"""

SESSION_SUMMARY_SQL = CLEAN_TABLES_CTE + """
SELECT session_id, count(*) AS searches, count(DISTINCT (origin, destination)) AS distinct_routes,
  min(created_at) AS first_search_at, max(created_at) AS last_search_at,
  bool_or(request_id IN (SELECT request_id FROM b WHERE request_id IS NOT NULL)) AS booked
FROM s WHERE session_id IS NOT NULL GROUP BY session_id
"""

USER_DAILY_ACTIVITY_SQL = CLEAN_TABLES_CTE + """
SELECT CAST(created_at AS DATE) AS search_date, count(*) AS searches, count(DISTINCT user_id) AS active_users,
  count(*) FILTER (WHERE user_id IS NULL) AS anonymous_searches
FROM s WHERE created_at IS NOT NULL GROUP BY 1
"""

HEAVY_HITTER_ROUTES_SQL = f"""
SELECT origin, destination, count(*) AS approx_searches FROM (
  SELECT {code_sql('origin')} AS origin, {code_sql('destination')} AS destination FROM flight_search) r
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
HAVING count(*) >= 0.01 * (SELECT count(*) FROM flight_search)
"""

PRICE_ANOMALY_FLAGS_SQL = CLEAN_TABLES_CTE + f"""
, priced AS (SELECT request_id, origin, destination, price_currency, cheapest_price FROM s WHERE {_PRICED}),
med AS (SELECT origin, destination, price_currency, median(cheapest_price) AS route_median
        FROM priced GROUP BY ALL HAVING count(*) >= 20),
dev AS (SELECT p.*, m.route_median FROM priced p JOIN med m
        ON p.origin IS NOT DISTINCT FROM m.origin AND p.destination IS NOT DISTINCT FROM m.destination
       AND p.price_currency IS NOT DISTINCT FROM m.price_currency),
mad AS (SELECT origin, destination, price_currency, median(abs(cheapest_price - route_median)) AS mad
        FROM dev GROUP BY ALL HAVING median(abs(cheapest_price - route_median)) > 0)
SELECT d.request_id, d.origin, d.destination, d.price_currency, d.cheapest_price, d.route_median,
  abs(d.cheapest_price - d.route_median) / (1.4826 * mad.mad) AS score
FROM dev d JOIN mad ON d.origin IS NOT DISTINCT FROM mad.origin AND d.destination IS NOT DISTINCT FROM mad.destination
  AND d.price_currency IS NOT DISTINCT FROM mad.price_currency
WHERE abs(d.cheapest_price - d.route_median) / (1.4826 * mad.mad) > 3.5
"""

ROUTE_CONVERSION_FUNNEL_SQL = CLEAN_TABLES_CTE + f"""
, f AS (
  SELECT {code_sql('origin')} AS origin, {code_sql('destination')} AS destination,
    1 AS raw_searches, 0 AS clean_searches, 0 AS booked_searches, 0 AS clean_bookings FROM flight_search
  UNION ALL
  SELECT origin, destination, 0, 1,
    CASE WHEN request_id IN (SELECT request_id FROM b WHERE request_id IS NOT NULL) THEN 1 ELSE 0 END, 0 FROM s
  UNION ALL
  SELECT origin, destination, 0, 0, 0, 1 FROM b)
SELECT origin, destination, CAST(sum(raw_searches) AS BIGINT) AS raw_searches,
  CAST(sum(clean_searches) AS BIGINT) AS clean_searches, CAST(sum(booked_searches) AS BIGINT) AS booked_searches,
  CAST(sum(clean_bookings) AS BIGINT) AS clean_bookings,
  CASE WHEN sum(clean_searches) > 0 THEN sum(booked_searches) / sum(clean_searches) END AS search_to_booking_rate
FROM f GROUP BY origin, destination
"""

PROVIDER_REVENUE_DAILY_SQL = CLEAN_TABLES_CTE + """
SELECT provider_id, currency, CAST(created_at AS DATE) AS booking_date, count(*) AS bookings,
  count(*) FILTER (WHERE total IS NULL OR isnan(total)) AS unpriced,
  coalesce(sum(total) FILTER (WHERE total IS NOT NULL AND NOT isnan(total)), 0) AS revenue
FROM b GROUP BY ALL
"""

SEARCHER_RETENTION_WEEKLY_SQL = CLEAN_TABLES_CTE + """
, w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week
  FROM s WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id)
, n AS (SELECT cohort_week, count(*) AS users FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INT) AS weeks_later,
  count(*) AS active_users, count(*) / max(n.users) AS retention
FROM w JOIN c ON w.user_id = c.user_id JOIN n ON n.cohort_week = c.cohort_week GROUP BY ALL
"""
