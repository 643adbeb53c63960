"""Plain-SQL (DuckDB) restatements of the mart change queries, used as test oracles."""

from __future__ import annotations

from tripweave.plans.mart import MART_COLUMNS
from tripweave.plans.mart_sql import MART_CTE

_VALUE_COLUMNS = [c for c in MART_COLUMNS if c != "booking_id"]

# Per non-NULL booking id: rows on each side, and the two rows where each side has one.
_SIDES_CTE = MART_CTE + """
, sc AS (SELECT booking_id, count(*) AS n FROM m WHERE booking_id IS NOT NULL GROUP BY booking_id),
tc AS (SELECT booking_id, count(*) AS n FROM mart_prior WHERE booking_id IS NOT NULL GROUP BY booking_id),
k AS (SELECT booking_id FROM sc UNION SELECT booking_id FROM tc),
pairs AS (
  SELECT k.booking_id, coalesce(sc.n, 0) AS source_rows, coalesce(tc.n, 0) AS target_rows
  FROM k LEFT JOIN sc ON k.booking_id = sc.booking_id LEFT JOIN tc ON k.booking_id = tc.booking_id),
singles AS (
  SELECT s.*, """ + ", ".join(f"t.{c} AS t_{c}" for c in _VALUE_COLUMNS) + """
  FROM m s JOIN mart_prior t ON s.booking_id = t.booking_id
  JOIN pairs p ON p.booking_id = s.booking_id WHERE p.source_rows = 1 AND p.target_rows = 1)
"""

_CHANGED = " + ".join(f"CAST({c} IS DISTINCT FROM t_{c} AS BIGINT)" for c in _VALUE_COLUMNS)

UPSERT_PREVIEW_SQL = _SIDES_CTE + f"""
SELECT p.booking_id,
  CASE WHEN source_rows > 0 AND target_rows > 0 THEN 'update' WHEN source_rows > 0 THEN 'insert' ELSE 'keep' END AS action,
  source_rows, target_rows,
  (SELECT {_CHANGED} FROM singles WHERE singles.booking_id = p.booking_id) AS changed_columns
FROM pairs p
"""

MART_DIFF_SQL = _SIDES_CTE + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM singles) AS compared, "
    f"(SELECT count(*) FROM singles WHERE {c} IS DISTINCT FROM t_{c}) AS changed"
    for c in _VALUE_COLUMNS
)
