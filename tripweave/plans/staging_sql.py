"""Plain-SQL (DuckDB) restatements of the staging queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.sql_text import (
    bad_code_sql,
    code_sql,
    date_sql,
    direction_sql,
    label_sql,
    nanos_ts_sql,
)

BOOKING_COLUMNS_SQL = (
    "booking_id, request_id, provider_id, origin, destination, departure_date, return_date, "
    "direction_type, direction_type_from_flag, currency, total, created_at, updated_at, "
    "is_one_way, status_code"
)
SEARCH_COLUMNS_SQL = (
    "environment, origin, destination, departure_date, return_date, direction_type, "
    "direction_type_expected, locale, market, selected_currency, request_id, session_id, "
    "user_id, created_at, passenger_adult, passenger_child, passenger_infant, cheapest_price, "
    "flight_count, price_currency"
)

# Every raw booking typed and judged by the first failing rule.
BOOKING_TYPED_SQL = f"""
SELECT *,
  CASE WHEN origin = destination THEN 'origin_equals_destination'
       WHEN {bad_code_sql('currency')} THEN 'invalid_currency'
       WHEN total < 0 THEN 'negative_total'
       WHEN direction_type <> direction_type_from_flag THEN 'direction_flag_mismatch'
       WHEN departure_date IS NULL THEN 'invalid_departure_date' END AS quality_reason
FROM (
  SELECT CAST(id AS VARCHAR) AS booking_id, CAST(request_id AS VARCHAR) AS request_id,
    CAST(provider_id AS BIGINT) AS provider_id,
    {code_sql('origin')} AS origin, {code_sql('destination')} AS destination,
    {date_sql('departure_date')} AS departure_date, {date_sql('return_date')} AS return_date,
    {direction_sql('return_date')} AS direction_type,
    CASE WHEN is_one_way = 1 THEN 'oneway' ELSE 'roundtrip' END AS direction_type_from_flag,
    {code_sql('currency')} AS currency, CAST(total AS DOUBLE) AS total,
    {nanos_ts_sql('created_at')} AS created_at, {nanos_ts_sql('updated_at')} AS updated_at,
    CAST(is_one_way AS BIGINT) AS is_one_way, CAST(status_code AS BIGINT) AS status_code
  FROM booking) typed
"""

# Typed bookings ranked newest first within booking_id, content breaking ties.
BOOKING_RANKED_SQL = f"""
SELECT *,
  ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
    created_at DESC NULLS LAST, request_id DESC NULLS LAST, provider_id DESC NULLS LAST,
    origin DESC NULLS LAST, destination DESC NULLS LAST, departure_date DESC NULLS LAST,
    return_date DESC NULLS LAST, direction_type DESC NULLS LAST,
    direction_type_from_flag DESC NULLS LAST, currency DESC NULLS LAST, total DESC NULLS LAST,
    is_one_way DESC NULLS LAST, status_code DESC NULLS LAST) AS version_rank,
  COUNT(*) OVER (PARTITION BY booking_id) AS version_count
FROM ({BOOKING_TYPED_SQL}) t
"""

BOOKING_CLEAN_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL} FROM ({BOOKING_RANKED_SQL}) r
WHERE version_rank = 1 AND quality_reason IS NULL
"""

BOOKING_ANNOTATED_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL}, quality_reason, version_rank FROM ({BOOKING_RANKED_SQL}) r
"""

BOOKING_LATEST_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL}, quality_reason, version_count FROM ({BOOKING_RANKED_SQL}) r
WHERE version_rank = 1
"""

# Reject rows without the run's clock reading.
BOOKING_REJECT_REASONS_SQL = f"""
SELECT {BOOKING_COLUMNS_SQL},
  CASE WHEN version_rank > 1 THEN 'duplicate_not_latest' ELSE quality_reason END AS reject_reason
FROM ({BOOKING_RANKED_SQL}) r
WHERE version_rank > 1 OR quality_reason IS NOT NULL
"""

# Every raw search typed, flattened and judged by the first failing rule.
SEARCH_TYPED_SQL = f"""
SELECT *,
  CASE WHEN origin = destination THEN 'origin_equals_destination'
       WHEN direction_type IS NOT NULL AND direction_type <> direction_type_expected
         THEN 'direction_return_date_mismatch'
       WHEN {bad_code_sql('selected_currency')} THEN 'invalid_selected_currency'
       WHEN {bad_code_sql('price_currency')} THEN 'invalid_price_currency'
       WHEN cheapest_price < 0 THEN 'negative_cheapest_price'
       WHEN departure_date IS NULL THEN 'invalid_departure_date' END AS quality_reason
FROM (
  SELECT CAST(environment AS VARCHAR) AS environment,
    {code_sql('origin')} AS origin, {code_sql('destination')} AS destination,
    {date_sql('departure_date')} AS departure_date, {date_sql('return_date')} AS return_date,
    {label_sql('direction_type')} AS direction_type,
    {direction_sql('return_date')} AS direction_type_expected,
    CAST(locale AS VARCHAR) AS locale, {code_sql('market')} AS market,
    {code_sql('selected_currency')} AS selected_currency,
    CAST(request_id AS VARCHAR) AS request_id, CAST(session_id AS VARCHAR) AS session_id,
    CAST(user_id AS VARCHAR) AS user_id, {nanos_ts_sql('created_at')} AS created_at,
    CAST(passenger_types.adult AS BIGINT) AS passenger_adult,
    CAST(passenger_types.child AS BIGINT) AS passenger_child,
    CAST(passenger_types.infant AS BIGINT) AS passenger_infant,
    CAST(price_detay.cheapest_price AS DOUBLE) AS cheapest_price,
    CAST(price_detay.flight_count AS BIGINT) AS flight_count,
    {code_sql('price_detay.currency')} AS price_currency
  FROM flight_search) typed
"""

# Typed searches ranked newest first within request_id, session id as text next.
SEARCH_RANKED_SQL = f"""
SELECT *,
  ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST,
    session_id DESC NULLS LAST, environment DESC NULLS LAST, origin DESC NULLS LAST,
    destination DESC NULLS LAST, departure_date DESC NULLS LAST, return_date DESC NULLS LAST,
    direction_type DESC NULLS LAST, direction_type_expected DESC NULLS LAST,
    locale DESC NULLS LAST, market DESC NULLS LAST, selected_currency DESC NULLS LAST,
    user_id DESC NULLS LAST, passenger_adult DESC NULLS LAST, passenger_child DESC NULLS LAST,
    passenger_infant DESC NULLS LAST, cheapest_price DESC NULLS LAST,
    flight_count DESC NULLS LAST, price_currency DESC NULLS LAST) AS version_rank,
  COUNT(*) OVER (PARTITION BY request_id) AS version_count
FROM ({SEARCH_TYPED_SQL}) t
"""

SEARCH_CLEAN_SQL = f"""
SELECT {SEARCH_COLUMNS_SQL} FROM ({SEARCH_RANKED_SQL}) r
WHERE version_rank = 1 AND quality_reason IS NULL
"""

SEARCH_ANNOTATED_SQL = f"""
SELECT {SEARCH_COLUMNS_SQL}, quality_reason, version_rank FROM ({SEARCH_RANKED_SQL}) r
"""

SEARCH_LATEST_SQL = f"""
SELECT {SEARCH_COLUMNS_SQL}, quality_reason, version_count FROM ({SEARCH_RANKED_SQL}) r
WHERE version_rank = 1
"""

SEARCH_REJECT_REASONS_SQL = f"""
SELECT {SEARCH_COLUMNS_SQL},
  CASE WHEN version_rank > 1 THEN 'duplicate_not_latest' ELSE quality_reason END AS reject_reason
FROM ({SEARCH_RANKED_SQL}) r
WHERE version_rank > 1 OR quality_reason IS NOT NULL
"""

PROVIDER_CLEAN_SQL = """
SELECT CAST(id AS BIGINT) AS provider_id, CAST(name AS VARCHAR) AS provider_name,
  CAST(slug AS VARCHAR) AS provider_slug, CAST(is_active AS BIGINT) AS is_active
FROM provider
"""

AIRPORT_REFERENCE_CLEAN_SQL = f"""
SELECT {code_sql('airport_code')} AS airport_code, CAST(city AS VARCHAR) AS city,
  {code_sql('country_code')} AS country_code, CAST(timezone AS VARCHAR) AS timezone
FROM airport_reference
"""
