"""Plain-SQL (DuckDB) restatements of the check queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.mart_sql import MART_CTE
from tripweave.plans.staging_sql import BOOKING_TYPED_SQL, SEARCH_TYPED_SQL

_DIRECTION_MISMATCH = (
    "(return_date IS NULL AND direction_type <> 'oneway') "
    "OR (return_date IS NOT NULL AND direction_type <> 'roundtrip')"
)

# (check name, table alias, predicate or None for a grain check, key column)
_CHECKS = (
    ("booking_origin_destination_not_equal", "b", "origin = destination", "booking_id"),
    ("search_origin_destination_not_equal", "s", "origin = destination", "request_id"),
    ("booking_direction_consistency", "b", _DIRECTION_MISMATCH, "booking_id"),
    ("search_direction_consistency", "s", _DIRECTION_MISMATCH, "request_id"),
    ("booking_created_at_timestamp_compatibility", "b", "created_at IS NULL", "booking_id"),
    ("search_created_at_timestamp_compatibility", "s", "created_at IS NULL", "request_id"),
    ("booking_negative_total_absent", "b", "total < 0", "booking_id"),
    ("search_negative_price_absent", "s", "cheapest_price < 0", "request_id"),
    ("booking_clean_duplicate_grain_zero", "b", None, "booking_id"),
    ("search_clean_duplicate_grain_zero", "s", None, "request_id"),
    ("mart_booking_enriched_duplicate_grain_zero", "m", None, "booking_id"),
)


def _metric_union(checks) -> str:
    parts = []
    for name, alias, predicate, key in checks:
        if predicate:
            metric = f"(SELECT count(*) FROM {alias} WHERE {predicate})"
        else:
            metric = f"(SELECT count(*) FROM (SELECT {key} FROM {alias} GROUP BY {key} HAVING count(*) > 1) g)"
        parts.append(f"SELECT '{name}' AS name, CAST({metric} AS BIGINT) AS metric_value")
    return "\nUNION ALL ".join(parts)


def _violation_union(checks) -> str:
    parts = []
    for name, alias, predicate, key in checks:
        if predicate:
            parts.append(
                f"SELECT '{name}' AS check_name, CAST({key} AS VARCHAR) AS record_key, CAST(1 AS BIGINT) AS row_count "
                f"FROM {alias} WHERE {predicate}"
            )
        else:
            parts.append(
                f"SELECT '{name}' AS check_name, CAST({key} AS VARCHAR) AS record_key, CAST(count(*) AS BIGINT) AS row_count "
                f"FROM {alias} GROUP BY {key} HAVING count(*) > 1"
            )
    return "\nUNION ALL ".join(parts)


CHECK_SUITE_SQL = (
    MART_CTE
    + "SELECT name, metric_value, CASE WHEN metric_value = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + _metric_union(_CHECKS)
    + ") metrics"
)

GATE_VIOLATION_ROWS_SQL = MART_CTE + _violation_union(_CHECKS)

CHECK_SUITE_PREVALIDATION_SQL = (
    f"WITH b AS ({BOOKING_TYPED_SQL}), s AS ({SEARCH_TYPED_SQL})\n"
    + "SELECT name, metric_value, CASE WHEN metric_value = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + _metric_union(_CHECKS[:-1])
    + ") metrics"
)
