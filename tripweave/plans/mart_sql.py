"""Plain-SQL (DuckDB) restatements of the mart queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.staging_sql import (
    AIRPORT_REFERENCE_CLEAN_SQL,
    BOOKING_CLEAN_SQL,
    PROVIDER_CLEAN_SQL,
    SEARCH_CLEAN_SQL,
)

# The four clean tables as common table expressions b, s, p and a.
CLEAN_TABLES_CTE = f"""
WITH b AS ({BOOKING_CLEAN_SQL}),
     s AS ({SEARCH_CLEAN_SQL}),
     p AS ({PROVIDER_CLEAN_SQL}),
     a AS ({AIRPORT_REFERENCE_CLEAN_SQL})
"""

# The 35-column mart over the clean tables.
BOOKING_ENRICHED_SELECT = """
SELECT b.booking_id, b.request_id, b.provider_id, p.provider_name, p.provider_slug,
  p.is_active AS provider_is_active,
  b.origin AS origin_airport_code, o.city AS origin_city, o.country_code AS origin_country_code,
  o.timezone AS origin_timezone,
  b.destination AS destination_airport_code, d.city AS destination_city,
  d.country_code AS destination_country_code, d.timezone AS destination_timezone,
  b.departure_date, b.return_date, b.direction_type, b.direction_type_from_flag, b.currency, b.total,
  s.market, s.locale, s.environment, s.session_id, s.user_id, s.selected_currency,
  s.price_currency AS search_price_currency, s.cheapest_price AS search_cheapest_price,
  s.flight_count AS search_flight_count, s.passenger_adult, s.passenger_child, s.passenger_infant,
  b.created_at AS booking_created_at, b.updated_at AS booking_updated_at,
  s.created_at AS search_created_at
FROM b
LEFT JOIN s ON b.request_id = s.request_id
LEFT JOIN p ON b.provider_id = p.provider_id
LEFT JOIN a o ON b.origin = o.airport_code
LEFT JOIN a d ON b.destination = d.airport_code
"""

BOOKING_ENRICHED_SQL = CLEAN_TABLES_CTE + BOOKING_ENRICHED_SELECT

# The mart as a common table expression m, after the clean tables.
MART_CTE = CLEAN_TABLES_CTE + f", m AS ({BOOKING_ENRICHED_SELECT})\n"
