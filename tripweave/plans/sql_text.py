"""Building blocks for the DuckDB statements that restate queries in plain SQL.

The statements in the ``*_sql`` modules are independent restatements of what
each query returns, over views named after the source tables. Tests run them
in DuckDB and compare the rows with the Spark result. These helpers spell the
normalisation rules once, in SQL, so the statements stay readable.
"""

from __future__ import annotations

from tripweave.functions.text import UNICODE_WHITESPACE

WHITESPACE_SQL = "(" + "||".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE) + ")"


def trim_sql(x: str) -> str:
    return f"trim({x}, {WHITESPACE_SQL})"


def code_sql(x: str) -> str:
    return f"upper({trim_sql(x)})"


def label_sql(x: str) -> str:
    return f"lower({trim_sql(x)})"


def date_sql(x: str) -> str:
    t = trim_sql(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND {t} NOT LIKE '0000%' THEN TRY_CAST({t} AS DATE) END"
    )


def nanos_ts_sql(x: str) -> str:
    return f"make_timestamp({x} // 1000 + CASE WHEN {x} % 1000 >= 500 THEN 1 ELSE 0 END)"


def direction_sql(x: str) -> str:
    return f"CASE WHEN coalesce({trim_sql(x)}, '') = '' THEN 'oneway' ELSE 'roundtrip' END"


def bad_code_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT regexp_full_match({x}, '[A-Z]{{3}}'))"


def utc_day_sql(ts: str) -> str:
    return f"CAST({ts} AS DATE)"
