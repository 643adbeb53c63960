"""Plain-SQL (DuckDB) restatements of the report queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.mart_sql import CLEAN_TABLES_CTE, MART_CTE
from tripweave.plans.sql_text import WHITESPACE_SQL, code_sql, trim_sql
from tripweave.plans.staging_sql import (
    BOOKING_CLEAN_SQL,
    BOOKING_RANKED_SQL,
    BOOKING_TYPED_SQL,
    SEARCH_RANKED_SQL,
    SEARCH_TYPED_SQL,
)

_OUTCOME = (
    "CASE WHEN version_rank > 1 THEN 'duplicate_not_latest' "
    "WHEN quality_reason IS NULL THEN 'clean' ELSE quality_reason END"
)

# Every raw row's outcome: clean, superseded or its own reason.
_OUTCOMES_CTE = f"""
WITH o AS (
  SELECT 'booking' AS table_name, created_at, {_OUTCOME} AS reason FROM ({BOOKING_RANKED_SQL}) rb
  UNION ALL
  SELECT 'search' AS table_name, created_at, {_OUTCOME} AS reason FROM ({SEARCH_RANKED_SQL}) rs)
"""

REJECT_REASON_COUNTS_SQL = _OUTCOMES_CTE + """
SELECT table_name, reason, count(*) AS row_count,
  count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM o GROUP BY table_name, reason
"""

REJECT_RATE_DAILY_SQL = _OUTCOMES_CTE + """
SELECT table_name, CAST(created_at AS DATE) AS event_date, reason, count(*) AS row_count
FROM o GROUP BY ALL
"""

ENVIRONMENT_TRAFFIC_SQL = f"""
SELECT CAST(created_at AS DATE) AS search_date, environment, count(*) AS searches,
  count(*) FILTER (WHERE version_rank = 1 AND quality_reason IS NULL) AS clean
FROM ({SEARCH_RANKED_SQL}) r GROUP BY ALL
"""


def _duplicate_keys(table_name: str, raw: str, key: str) -> str:
    per_key = f"(SELECT CAST({key} AS VARCHAR) AS k, count(*) AS n FROM {raw} GROUP BY 1)"
    return f"""
SELECT '{table_name}' AS table_name, row_count, distinct_keys, repeated_keys,
  row_count - distinct_keys AS surplus_rows,
  row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM {raw}) d) AS exact_repeat_rows,
  (SELECT k FROM {per_key} t ORDER BY n DESC, k ASC NULLS LAST LIMIT 1) AS top_key,
  top_key_rows
FROM (
  SELECT CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS top_key_rows
  FROM {per_key} per_key) s
"""


DUPLICATE_KEY_REPORT_SQL = (
    _duplicate_keys("booking", "booking", "id") + "UNION ALL" + _duplicate_keys("search", "flight_search", "request_id")
)

HOT_KEY_REPORT_SQL = """
WITH k AS (
  SELECT 'booking' AS t, 'id' AS c, CAST(id AS VARCHAR) AS v, count(*) AS n FROM booking GROUP BY 3
  UNION ALL SELECT 'booking', 'request_id', request_id, count(*) FROM booking GROUP BY 3
  UNION ALL SELECT 'search', 'request_id', request_id, count(*) FROM flight_search GROUP BY 3
  UNION ALL SELECT 'search', 'user_id', user_id, count(*) FROM flight_search GROUP BY 3
  UNION ALL SELECT 'search', 'session_id', session_id, count(*) FROM flight_search GROUP BY 3),
tot AS (
  SELECT 'booking' AS t, count(*) AS table_rows FROM booking
  UNION ALL SELECT 'search', count(*) FROM flight_search),
r AS (SELECT *, row_number() OVER (PARTITION BY t, c ORDER BY n DESC, v ASC NULLS LAST) AS rk FROM k)
SELECT r.t AS table_name, c AS key_column, CAST(rk AS INTEGER) AS key_rank, v AS key_value, n AS rows,
  n / table_rows AS share
FROM r JOIN tot ON r.t = tot.t WHERE rk <= 10
"""


def _date_class(x: str) -> str:
    t = trim_sql(x)
    shape = f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    real = f"(TRY_CAST({t} AS DATE) IS NOT NULL AND {t} NOT LIKE '0000%')"
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
        f"WHEN {shape} AND {real} AND regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'padded' "
        f"WHEN {shape} AND {real} THEN 'unpadded' WHEN {shape} THEN 'impossible' ELSE 'other' END"
    )


DATE_PARSE_REPORT_SQL = f"""
SELECT source_column, date_class, count(*) AS row_count FROM (
  SELECT 'booking.departure_date' AS source_column, {_date_class('departure_date')} AS date_class FROM booking
  UNION ALL SELECT 'booking.return_date', {_date_class('return_date')} FROM booking
  UNION ALL SELECT 'flight_search.departure_date', {_date_class('departure_date')} FROM flight_search
  UNION ALL SELECT 'flight_search.return_date', {_date_class('return_date')} FROM flight_search) c
GROUP BY ALL
"""

CURRENCY_CODE_REPORT_SQL = f"""
SELECT source_column, currency, count(*) AS row_count,
  CASE WHEN currency IS NULL THEN NULL ELSE regexp_full_match(currency, '[A-Z]{{3}}') END AS valid
FROM (
  SELECT 'booking.currency' AS source_column, {code_sql('currency')} AS currency FROM booking
  UNION ALL SELECT 'flight_search.selected_currency', {code_sql('selected_currency')} FROM flight_search
  UNION ALL SELECT 'flight_search.price_detay.currency', {code_sql('price_detay.currency')} FROM flight_search) c
GROUP BY source_column, currency
"""

DIRECTION_CONSISTENCY_REPORT_SQL = f"""
SELECT table_name, derived_direction, stated_direction, return_parsed, count(*) AS row_count FROM (
  SELECT 'booking' AS table_name, direction_type AS derived_direction,
    direction_type_from_flag AS stated_direction, return_date IS NOT NULL AS return_parsed
  FROM ({BOOKING_TYPED_SQL}) b
  UNION ALL
  SELECT 'search', direction_type_expected, direction_type, return_date IS NOT NULL
  FROM ({SEARCH_TYPED_SQL}) s) d
GROUP BY ALL
"""

# Source columns by table: (column, kind) with kind s = string, d = double, o = other.
_PROFILE_COLUMNS = {
    "airport_reference": [("airport_code", "s"), ("city", "s"), ("country_code", "s"), ("timezone", "s")],
    "provider": [("id", "o"), ("name", "s"), ("slug", "s"), ("is_active", "o")],
    "booking": [
        ("id", "o"), ("request_id", "s"), ("provider_id", "o"), ("origin", "s"), ("destination", "s"),
        ("departure_date", "s"), ("return_date", "s"), ("currency", "s"), ("total", "d"),
        ("created_at", "o"), ("updated_at", "o"), ("is_one_way", "o"), ("status_code", "o"),
    ],
    "flight_search": [
        ("request_id", "s"), ("environment", "s"), ("origin", "s"), ("destination", "s"),
        ("departure_date", "s"), ("return_date", "s"), ("direction_type", "s"), ("locale", "s"),
        ("market", "s"), ("selected_currency", "s"), ("session_id", "s"), ("user_id", "s"),
        ("created_at", "o"), ("passenger_types", "o"), ("passenger_types.adult", "o"),
        ("passenger_types.child", "o"), ("passenger_types.infant", "o"), ("price_detay", "o"),
        ("price_detay.cheapest_price", "d"), ("price_detay.flight_count", "o"),
        ("price_detay.currency", "s"),
    ],
}


def _profile(table: str) -> str:
    parts = []
    for col, kind in _PROFILE_COLUMNS[table]:
        blank = f"count(*) FILTER (WHERE {trim_sql(col)} = '')" if kind == "s" else "0"
        nan = f"count(*) FILTER (WHERE isnan({col}))" if kind == "d" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
            f"CAST({nan} AS BIGINT) AS nan_count FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


NULL_BLANK_PROFILE_SQL = "\nUNION ALL ".join(_profile(t) for t in _PROFILE_COLUMNS)

RETURN_BEFORE_DEPARTURE_SQL = CLEAN_TABLES_CTE + """
SELECT 'booking' AS table_name,
  count(*) FILTER (WHERE return_date IS NOT NULL AND departure_date IS NOT NULL) AS rows_with_both,
  count(*) FILTER (WHERE return_date < departure_date) AS return_before,
  count(*) FILTER (WHERE return_date = departure_date) AS same_day FROM b
UNION ALL
SELECT 'search', count(*) FILTER (WHERE return_date IS NOT NULL AND departure_date IS NOT NULL),
  count(*) FILTER (WHERE return_date < departure_date),
  count(*) FILTER (WHERE return_date = departure_date) FROM s
"""

CURRENCY_MISMATCH_REPORT_SQL = CLEAN_TABLES_CTE + """
SELECT selected_currency, price_currency, count(*) AS searches FROM s
WHERE selected_currency IS NOT NULL AND price_currency IS NOT NULL AND selected_currency <> price_currency
GROUP BY ALL
"""

BOOKING_VERSION_HISTORY_SQL = f"""
WITH t AS ({BOOKING_TYPED_SQL}),
     c AS ({BOOKING_CLEAN_SQL}),
     d AS (SELECT CAST(id AS VARCHAR) AS booking_id, count(*) AS distinct_versions
           FROM (SELECT DISTINCT * FROM booking) x WHERE id IS NOT NULL GROUP BY 1)
SELECT t.booking_id, count(*) AS versions, any_value(d.distinct_versions) AS distinct_versions,
  count(DISTINCT status_code) AS distinct_statuses, min(created_at) AS first_created_at,
  max(updated_at) AS last_updated_at,
  bool_or(t.booking_id IN (SELECT booking_id FROM c WHERE booking_id IS NOT NULL)) AS is_clean
FROM t JOIN d ON t.booking_id = d.booking_id
WHERE t.booking_id IS NOT NULL
GROUP BY t.booking_id
"""

SEARCH_BOOKING_LINK_REPORT_SQL = CLEAN_TABLES_CTE + f"""
SELECT link_status, count(*) AS booking_count FROM (
  SELECT CASE
    WHEN b.request_id IS NULL THEN 'null_request_id'
    WHEN EXISTS (SELECT 1 FROM s WHERE s.request_id = b.request_id) THEN 'matched'
    WHEN EXISTS (SELECT 1 FROM flight_search f WHERE f.request_id = b.request_id) THEN 'search_rejected'
    WHEN EXISTS (SELECT 1 FROM flight_search f
                 WHERE lower(trim(f.request_id, {WHITESPACE_SQL})) = lower(trim(b.request_id, {WHITESPACE_SQL})))
      THEN 'case_or_space_only'
    ELSE 'no_search' END AS link_status
  FROM b) x
GROUP BY link_status
"""

DIMENSION_FANOUT_REPORT_SQL = CLEAN_TABLES_CTE + """
, refs AS (
  SELECT code, count(*) AS n FROM (
    SELECT DISTINCT rowid_, code FROM (
      SELECT row_number() OVER () AS rowid_, origin, destination FROM b) x,
      LATERAL (SELECT unnest([origin, destination]) AS code) u) y
  WHERE code IS NOT NULL GROUP BY code)
SELECT 'provider' AS dimension, CAST(provider_id AS VARCHAR) AS key_value, count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM p p2 WHERE p2.provider_id = p.provider_id) d) AS distinct_rows,
  CAST((SELECT count(*) FROM b WHERE b.provider_id = p.provider_id) AS BIGINT) AS booking_refs
FROM p WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1
UNION ALL
SELECT 'airport', airport_code, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM a a2 WHERE a2.airport_code = a.airport_code) d),
  CAST(coalesce((SELECT n FROM refs WHERE refs.code = a.airport_code), 0) AS BIGINT)
FROM a WHERE airport_code IS NOT NULL GROUP BY airport_code HAVING count(*) > 1
"""

ORPHAN_REFERENCE_REPORT_SQL = CLEAN_TABLES_CTE + """
SELECT kind, value, count(*) AS booking_count FROM (
  SELECT 'provider' AS kind, CAST(provider_id AS VARCHAR) AS value FROM b
  WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM p WHERE provider_id IS NOT NULL)
  UNION ALL
  SELECT 'origin', origin FROM b
  WHERE origin IS NOT NULL AND origin <> '' AND origin NOT IN (SELECT airport_code FROM a WHERE airport_code IS NOT NULL)
  UNION ALL
  SELECT 'destination', destination FROM b
  WHERE destination IS NOT NULL AND destination <> ''
    AND destination NOT IN (SELECT airport_code FROM a WHERE airport_code IS NOT NULL)) o
GROUP BY kind, value
"""

MART_DUPLICATE_BOOKINGS_SQL = MART_CTE + """
, per_booking AS (
  SELECT b.booking_id, count(*) AS clean_rows,
    CAST(sum((SELECT count(*) FROM s WHERE s.request_id = b.request_id)) AS BIGINT) AS search_rows,
    CAST(sum((SELECT count(*) FROM p WHERE p.provider_id = b.provider_id)) AS BIGINT) AS provider_rows,
    CAST(sum((SELECT count(*) FROM a WHERE a.airport_code = b.origin)) AS BIGINT) AS origin_rows,
    CAST(sum((SELECT count(*) FROM a WHERE a.airport_code = b.destination)) AS BIGINT) AS destination_rows
  FROM b GROUP BY b.booking_id)
SELECT d.booking_id, d.mart_rows, coalesce(clean_rows, 0) AS clean_rows, coalesce(search_rows, 0) AS search_rows,
  coalesce(provider_rows, 0) AS provider_rows, coalesce(origin_rows, 0) AS origin_rows,
  coalesce(destination_rows, 0) AS destination_rows
FROM (SELECT booking_id, count(*) AS mart_rows FROM m GROUP BY booking_id HAVING count(*) > 1) d
LEFT JOIN per_booking pb ON d.booking_id IS NOT DISTINCT FROM pb.booking_id
"""
