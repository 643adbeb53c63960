"""Audits of the run ledger: one row per run and step, plus a ``run-all`` row.

Every audit is a single grouped aggregate per ``run_key`` over the
deduplicated ledger (a run has a handful of rows, so collecting its step list
is bounded), followed by an unpivot into check rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.plans.steps import RUN_ALL_STEP, STEP_ORDER
from tripweave.sources.catalog import read_table

PASS, FAIL, PENDING = "pass", "fail", "pending"

# Report checks in audit order: (check name, step whose report it needs).
REPORT_CHECKS = (
    ("profile_summary_exists", "profile"),
    ("extract_upload_manifest_exists", "extract-upload"),
    ("run_all_report_exists", "run-all"),
    ("load_raw_report_exists", "load-raw"),
    ("transform_report_exists", "transform"),
    ("dq_report_exists", "dq"),
)
CONSISTENCY_CHECKS = (
    "run_all_step_order_consistency",
    "run_id_consistency_across_reports",
    "load_raw_step_count_consistency",
    "transform_step_count_consistency",
    "dq_overall_status_pass",
)
# Checks that need the load, transform and quality steps, which a
# landing-only run never asked for; such runs get 'pending' for them.
PENDING_WHEN_LANDING = {
    "load_raw_report_exists", "transform_report_exists", "dq_report_exists",
    "run_id_consistency_across_reports", "load_raw_step_count_consistency",
    "transform_step_count_consistency", "dq_overall_status_pass",
}
CHECK_NAMES = tuple(n for n, _ in REPORT_CHECKS) + CONSISTENCY_CHECKS


def _is(step: str) -> Column:
    return F.col("step") == step


def _any(cond: Column) -> Column:
    return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False))


def _count_consistent(step: str) -> Column:
    return _any(
        _is(step)
        & F.col("reported_count").isNotNull()
        & F.col("item_count").isNotNull()
        & (F.col("reported_count") == F.col("item_count"))
    )


def run_facts(ledger: DataFrame) -> DataFrame:
    """Per run: each check's outcome as a boolean, and whether the run's scope is landing only."""
    distinct = ledger.distinct()
    id_steps = F.col("step").isin("extract-upload", "load-raw", RUN_ALL_STEP)
    id_of = F.when(id_steps, F.col("run_id"))
    steps_by_seq = F.array_sort(
        F.collect_list(F.when(~_is(RUN_ALL_STEP), F.struct(F.col("seq"), F.col("step"))))
    )
    per_run = distinct.groupBy("run_key").agg(
        F.max(F.col("scope") == "landing").alias("landing_only"),
        *[_any(_is(step) & F.col("report_ok")).alias(name) for name, step in REPORT_CHECKS],
        F.first(F.when(_is(RUN_ALL_STEP), F.col("executed_order")), ignorenulls=True).alias("_executed"),
        _any(_is(RUN_ALL_STEP)).alias("_has_run_all"),
        F.transform(steps_by_seq, lambda s: s.getField("step")).alias("_steps"),
        F.count_if(id_steps).alias("_id_rows"),
        F.count_if(id_steps & F.col("run_id").isNotNull() & (F.col("run_id") != "")).alias("_id_present"),
        F.min(id_of).alias("_id_min"),
        F.max(id_of).alias("_id_max"),
        _count_consistent("load-raw").alias("load_raw_step_count_consistency"),
        _count_consistent("transform").alias("transform_step_count_consistency"),
        _any(_is("dq") & F.col("report_ok") & (F.col("status") == "ok")).alias("dq_overall_status_pass"),
    )
    order = F.array(*[F.lit(s) for s in STEP_ORDER])
    executed = F.col("_executed")
    return per_run.select(
        "run_key",
        "landing_only",
        *[n for n, _ in REPORT_CHECKS],
        F.coalesce(
            F.col("_has_run_all")
            & executed.isNotNull()
            & (executed == F.col("_steps"))
            & (executed == F.slice(order, 1, F.size(executed))),
            F.lit(False),
        ).alias("run_all_step_order_consistency"),
        F.coalesce(
            (F.col("_id_rows") == 3) & (F.col("_id_present") == 3) & (F.col("_id_min") == F.col("_id_max")),
            F.lit(False),
        ).alias("run_id_consistency_across_reports"),
        "load_raw_step_count_consistency",
        "transform_step_count_consistency",
        "dq_overall_status_pass",
    )


def audit_runs(ledger: DataFrame) -> DataFrame:
    """``run_key, check_name, status`` for the eleven audit checks of every run."""
    facts = run_facts(ledger)
    statuses = [
        F.struct(
            F.lit(name).alias("check_name"),
            (
                F.when(F.col("landing_only") & F.lit(name in PENDING_WHEN_LANDING), F.lit(PENDING))
                .when(F.col(name), F.lit(PASS))
                .otherwise(F.lit(FAIL))
            ).alias("status"),
        )
        for name in CHECK_NAMES
    ]
    return facts.select("run_key", F.explode(F.array(*statuses)).alias("c")).select(
        "run_key", "c.check_name", "c.status"
    )


def audit_summary(ledger: DataFrame) -> DataFrame:
    """Per run: pass, fail and pending totals and the overall status (fail beats pending beats pass)."""
    return (
        audit_runs(ledger)
        .groupBy("run_key")
        .agg(
            F.count_if(F.col("status") == PASS).alias("pass_count"),
            F.count_if(F.col("status") == FAIL).alias("fail_count"),
            F.count_if(F.col("status") == PENDING).alias("pending_count"),
        )
        .withColumn(
            "overall_status",
            F.when(F.col("fail_count") > 0, F.lit(FAIL))
            .when(F.col("pending_count") > 0, F.lit(PENDING))
            .otherwise(F.lit(PASS)),
        )
    )


def runs_to_resume(ledger: DataFrame) -> DataFrame:
    """Runs with a step of their scope lacking an ``ok`` row, and the first such step."""
    per_run = ledger.distinct().groupBy("run_key").agg(
        F.max("scope").alias("scope"),
        *[_any(_is(step) & (F.col("status") == "ok")).alias(f"_ok{i}") for i, step in enumerate(STEP_ORDER)],
    )
    steps_in_scope = F.when(F.col("scope") == "landing", F.lit(2)).otherwise(F.lit(len(STEP_ORDER)))
    resume = None
    for i, step in reversed(list(enumerate(STEP_ORDER))):
        pick = F.when((F.lit(i) < steps_in_scope) & ~F.col(f"_ok{i}"), F.struct(F.lit(step).alias("step"), F.lit(i + 1).alias("seq")))
        resume = pick if resume is None else pick.otherwise(resume)
    return (
        per_run.select("run_key", "scope", resume.alias("_resume"))
        .where(F.col("_resume").isNotNull())
        .select("run_key", "scope", F.col("_resume.step").alias("resume_step"), F.col("_resume.seq").cast("int").alias("resume_seq"))
    )


def quality_gate_history(ledger: DataFrame) -> DataFrame:
    """Per UTC run day: runs, full runs, failed gates, runs stopped before the gate, and passed runs."""
    run_day = F.when(
        F.col("run_id").rlike(r"\A[0-9]{8}"),
        F.try_to_timestamp(F.substring("run_id", 1, 8), F.lit("yyyyMMdd")).cast("date"),
    )
    per_run = ledger.distinct().groupBy("run_key").agg(
        F.first(F.when(_is(RUN_ALL_STEP), run_day), ignorenulls=True).alias("run_date"),
        _any(_is(RUN_ALL_STEP)).alias("_has_run_all"),
        F.max("scope").alias("scope"),
        _any(_is("dq") & (F.col("status") == "failed")).alias("_dq_failed"),
        _any(_is("dq")).alias("_has_dq"),
        *[_any(_is(step) & (F.col("status") == "ok")).alias(f"_ok{i}") for i, step in enumerate(STEP_ORDER)],
    )
    full = F.col("scope") == "full"
    all_ok = F.lit(True)
    for i in range(len(STEP_ORDER)):
        all_ok = all_ok & F.col(f"_ok{i}")
    return (
        per_run.where(F.col("_has_run_all") & F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(full).alias("full_runs"),
            F.count_if(full & F.col("_dq_failed")).alias("dq_failed"),
            F.count_if(full & ~F.col("_has_dq")).alias("stopped_early"),
            F.count_if(full & all_ok).alias("passed"),
        )
    )


# Audit checks grouped by the question they answer.
AUDIT_GROUPS = {
    "reports_present": tuple(n for n, _ in REPORT_CHECKS),
    "step_order": ("run_all_step_order_consistency",),
    "run_id_consistency": ("run_id_consistency_across_reports",),
    "step_count_consistency": ("load_raw_step_count_consistency", "transform_step_count_consistency"),
    "quality_status": ("dq_overall_status_pass",),
}


def audit_group(ledger: DataFrame, group: str) -> DataFrame:
    """The audit rows of one group of checks, for every run."""
    return audit_runs(ledger).where(F.col("check_name").isin(*AUDIT_GROUPS[group]))


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "run_ledger")


def audit_runs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eleven audit checks for every recorded run."""
    return audit_runs(read_ledger(spark, source_dir))


def audit_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit totals and overall status per run."""
    return audit_summary(read_ledger(spark, source_dir))


def runs_to_resume_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that stopped early and where each must resume."""
    return runs_to_resume(read_ledger(spark, source_dir))


def quality_gate_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of completed, stopped and gate-failed runs."""
    return quality_gate_history(read_ledger(spark, source_dir))


def reports_present_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each run left its profile, landing, load, transform, quality and whole-run reports."""
    return audit_group(read_ledger(spark, source_dir), "reports_present")


def step_order_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each run executed its steps in the declared order."""
    return audit_group(read_ledger(spark, source_dir), "step_order")


def run_id_consistency_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each run's landing, load and whole-run reports saw one run id."""
    return audit_group(read_ledger(spark, source_dir), "run_id_consistency")


def step_count_consistency_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each run's load and transform listed as many tables as they claimed."""
    return audit_group(read_ledger(spark, source_dir), "step_count_consistency")


def quality_status_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each run's quality report exists and passed."""
    return audit_group(read_ledger(spark, source_dir), "quality_status")
