"""Plain-SQL (DuckDB) restatements of the ledger audits, used as test oracles."""

from __future__ import annotations

_ID_STEPS = "('extract-upload', 'load-raw', 'run-all')"

_RUN_FACTS_CTE = f"""
WITH d AS (SELECT DISTINCT * FROM run_ledger),
r AS (
  SELECT run_key, coalesce(bool_or(scope = 'landing'), false) AS landing,
    coalesce(bool_or(step = 'profile' AND report_ok), false) AS profile_summary_exists,
    coalesce(bool_or(step = 'extract-upload' AND report_ok), false) AS extract_upload_manifest_exists,
    coalesce(bool_or(step = 'run-all' AND report_ok), false) AS run_all_report_exists,
    coalesce(bool_or(step = 'load-raw' AND report_ok), false) AS load_raw_report_exists,
    coalesce(bool_or(step = 'transform' AND report_ok), false) AS transform_report_exists,
    coalesce(bool_or(step = 'dq' AND report_ok), false) AS dq_report_exists,
    bool_or(step = 'run-all') AS has_run_all,
    any_value(executed_order) FILTER (WHERE step = 'run-all') AS executed,
    coalesce(list(step ORDER BY seq, step) FILTER (WHERE step <> 'run-all'), []) AS steps,
    count(*) FILTER (WHERE step IN {_ID_STEPS}) AS id_rows,
    count(*) FILTER (WHERE step IN {_ID_STEPS} AND run_id IS NOT NULL AND run_id <> '') AS id_present,
    min(run_id) FILTER (WHERE step IN {_ID_STEPS}) AS id_min,
    max(run_id) FILTER (WHERE step IN {_ID_STEPS}) AS id_max,
    coalesce(bool_or(step = 'load-raw' AND reported_count IS NOT NULL AND item_count IS NOT NULL
      AND reported_count = item_count), false) AS load_raw_step_count_consistency,
    coalesce(bool_or(step = 'transform' AND reported_count IS NOT NULL AND item_count IS NOT NULL
      AND reported_count = item_count), false) AS transform_step_count_consistency,
    coalesce(bool_or(step = 'dq' AND report_ok AND status = 'ok'), false) AS dq_overall_status_pass
  FROM d GROUP BY run_key),
f AS (
  SELECT *,
    coalesce(has_run_all AND executed IS NOT NULL AND executed = steps
      AND executed = list_slice(['profile', 'extract-upload', 'load-raw', 'transform', 'dq'], 1, len(executed)),
      false) AS run_all_step_order_consistency,
    coalesce(id_rows = 3 AND id_present = 3 AND id_min = id_max, false) AS run_id_consistency_across_reports
  FROM r)
"""

AUDIT_RUNS_SQL = _RUN_FACTS_CTE + """
SELECT run_key, check_name,
  CASE WHEN landing AND check_name IN ('load_raw_report_exists', 'transform_report_exists', 'dq_report_exists',
         'run_id_consistency_across_reports', 'load_raw_step_count_consistency',
         'transform_step_count_consistency', 'dq_overall_status_pass') THEN 'pending'
       WHEN ok THEN 'pass' ELSE 'fail' END AS status
FROM f, LATERAL (VALUES
  ('profile_summary_exists', profile_summary_exists),
  ('extract_upload_manifest_exists', extract_upload_manifest_exists),
  ('run_all_report_exists', run_all_report_exists),
  ('load_raw_report_exists', load_raw_report_exists),
  ('transform_report_exists', transform_report_exists),
  ('dq_report_exists', dq_report_exists),
  ('run_all_step_order_consistency', run_all_step_order_consistency),
  ('run_id_consistency_across_reports', run_id_consistency_across_reports),
  ('load_raw_step_count_consistency', load_raw_step_count_consistency),
  ('transform_step_count_consistency', transform_step_count_consistency),
  ('dq_overall_status_pass', dq_overall_status_pass)) v(check_name, ok)
"""

AUDIT_SUMMARY_SQL = f"""
SELECT run_key, count(*) FILTER (WHERE status = 'pass') AS pass_count,
  count(*) FILTER (WHERE status = 'fail') AS fail_count,
  count(*) FILTER (WHERE status = 'pending') AS pending_count,
  CASE WHEN count(*) FILTER (WHERE status = 'fail') > 0 THEN 'fail'
       WHEN count(*) FILTER (WHERE status = 'pending') > 0 THEN 'pending' ELSE 'pass' END AS overall_status
FROM ({AUDIT_RUNS_SQL}) a GROUP BY run_key
"""

_OK_FLAGS = """
    coalesce(bool_or(step = 'profile' AND status = 'ok'), false) AS ok1,
    coalesce(bool_or(step = 'extract-upload' AND status = 'ok'), false) AS ok2,
    coalesce(bool_or(step = 'load-raw' AND status = 'ok'), false) AS ok3,
    coalesce(bool_or(step = 'transform' AND status = 'ok'), false) AS ok4,
    coalesce(bool_or(step = 'dq' AND status = 'ok'), false) AS ok5"""

RUNS_TO_RESUME_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM run_ledger),
r AS (SELECT run_key, max(scope) AS scope, {_OK_FLAGS} FROM d GROUP BY run_key),
x AS (
  SELECT run_key, scope,
    CASE WHEN NOT ok1 THEN 1 WHEN NOT ok2 THEN 2 WHEN scope = 'landing' THEN NULL
         WHEN NOT ok3 THEN 3 WHEN NOT ok4 THEN 4 WHEN NOT ok5 THEN 5 END AS resume_seq
  FROM r)
SELECT run_key, scope,
  (['profile', 'extract-upload', 'load-raw', 'transform', 'dq'])[resume_seq] AS resume_step,
  CAST(resume_seq AS INTEGER) AS resume_seq
FROM x WHERE resume_seq IS NOT NULL
"""

QUALITY_GATE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM run_ledger),
r AS (
  SELECT run_key,
    max(CASE WHEN step = 'run-all' AND regexp_matches(run_id, '^[0-9]{{8}}')
             THEN CAST(TRY_STRPTIME(substr(run_id, 1, 8), '%Y%m%d') AS DATE) END) AS run_date,
    bool_or(step = 'run-all') AS has_run_all, max(scope) AS scope,
    coalesce(bool_or(step = 'dq' AND status = 'failed'), false) AS dq_failed,
    coalesce(bool_or(step = 'dq'), false) AS has_dq,
    {_OK_FLAGS}
  FROM d GROUP BY run_key)
SELECT run_date, count(*) AS runs, count(*) FILTER (WHERE scope = 'full') AS full_runs,
  count(*) FILTER (WHERE scope = 'full' AND dq_failed) AS dq_failed,
  count(*) FILTER (WHERE scope = 'full' AND NOT has_dq) AS stopped_early,
  count(*) FILTER (WHERE scope = 'full' AND ok1 AND ok2 AND ok3 AND ok4 AND ok5) AS passed
FROM r WHERE has_run_all AND run_date IS NOT NULL GROUP BY run_date
"""


def _audit_group_sql(*names: str) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return f"SELECT * FROM ({AUDIT_RUNS_SQL}) a WHERE check_name IN ({listed})"


REPORTS_PRESENT_SQL = _audit_group_sql(
    "profile_summary_exists", "extract_upload_manifest_exists", "run_all_report_exists",
    "load_raw_report_exists", "transform_report_exists", "dq_report_exists",
)
STEP_ORDER_SQL = _audit_group_sql("run_all_step_order_consistency")
RUN_ID_CONSISTENCY_SQL = _audit_group_sql("run_id_consistency_across_reports")
STEP_COUNT_CONSISTENCY_SQL = _audit_group_sql("load_raw_step_count_consistency", "transform_step_count_consistency")
QUALITY_STATUS_SQL = _audit_group_sql("dq_overall_status_pass")
