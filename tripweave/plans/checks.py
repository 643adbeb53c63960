"""The eleven mandatory quality checks of the travel model and the quality gate.

The checks run on the published tables (``booking_clean``, ``search_clean`` and
``booking_enriched``); every metric must be 0. The gate writes its report and
only then fails, naming every failed check.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.tables import read_json, write_json
from tripweave.operators.quality import GrainCheck, RowCheck, evaluate_checks, check_metrics, violation_rows, with_status
from tripweave.plans import mart, staging
from tripweave.session import fresh_workspace
from tripweave.sources.catalog import read_source


class QualityGateError(RuntimeError):
    """The quality gate failed; the message names every failed check."""


def _direction_mismatch():
    return (F.col("return_date").isNull() & (F.col("direction_type") != "oneway")) | (
        F.col("return_date").isNotNull() & (F.col("direction_type") != "roundtrip")
    )


# Check names, as the run reports print them.
MANDATORY_CHECKS = (
    RowCheck(
        "booking_origin_destination_not_equal", "booking_clean",
        lambda: F.col("origin") == F.col("destination"), "booking_id",
    ),
    RowCheck(
        "search_origin_destination_not_equal", "search_clean",
        lambda: F.col("origin") == F.col("destination"), "request_id",
    ),
    RowCheck(
        "booking_direction_consistency", "booking_clean",
        _direction_mismatch, "booking_id",
    ),
    RowCheck(
        "search_direction_consistency", "search_clean",
        _direction_mismatch, "request_id",
    ),
    RowCheck(
        "booking_created_at_timestamp_compatibility", "booking_clean",
        lambda: F.col("created_at").isNull(), "booking_id",
    ),
    RowCheck(
        "search_created_at_timestamp_compatibility", "search_clean",
        lambda: F.col("created_at").isNull(), "request_id",
    ),
    RowCheck(
        "booking_negative_total_absent", "booking_clean",
        lambda: F.col("total") < 0, "booking_id",
    ),
    RowCheck(
        "search_negative_price_absent", "search_clean",
        lambda: F.col("cheapest_price") < 0, "request_id",
    ),
    GrainCheck(
        "booking_clean_duplicate_grain_zero", "booking_clean",
        "booking_id",
    ),
    GrainCheck(
        "search_clean_duplicate_grain_zero", "search_clean",
        "request_id",
    ),
    GrainCheck(
        "mart_booking_enriched_duplicate_grain_zero", "booking_enriched",
        "booking_id",
    ),
)
# Stands for all checks in the report of a gate that could not run them.
SKIPPED_CHECKS = "mandatory_business_rules"
CHECKED_TABLES = ("booking_clean", "search_clean", "booking_enriched")
STAGING_CHECKS = tuple(c for c in MANDATORY_CHECKS if c.table != "booking_enriched")


def checked_tables_from_source(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = mart.clean_inputs(spark, source_dir)
    return {
        "booking_clean": tables["booking_clean"],
        "search_clean": tables["search_clean"],
        "booking_enriched": mart.booking_enriched_from(tables),
    }


def check_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """``name, metric_value, status`` for the eleven checks over the given tables."""
    return with_status(check_metrics(tables, MANDATORY_CHECKS)).select("name", "metric_value", "status")


def quality_gate(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    report_dir: str,
    raise_on_failure: bool = True,
    row_counts: dict[str, int] | None = None,
    observed: dict[str, int] | None = None,
) -> DataFrame:
    """Evaluate the checks, write the report, then fail if any check failed.

    Returns ``name, status, message, metric_value, expected_value``. The report
    (``dq_report``) holds the same rows plus the overall status. When a table is
    missing, one failed row without a metric stands for all checks. With
    ``row_counts`` of stored tables, repeated keys of large ones are found with
    a small shuffle. ``observed`` metrics, taken while the tables were written,
    aren't counted again.
    """
    missing = sorted(t for t in CHECKED_TABLES if tables.get(t) is None)
    if missing:
        row = {
            "name": SKIPPED_CHECKS, "status": "fail", "message": "not counted, missing: " + ", ".join(missing),
            "metric_value": None, "expected_value": 0,
        }
        write_report(spark, report_dir, "dq_report", {"status": "fail", "failed_checks": [SKIPPED_CHECKS], "checks": [row]})
        raise QualityGateError("quality gate skipped, tables missing: " + ", ".join(missing))
    results = evaluate_checks(spark, tables, MANDATORY_CHECKS, row_counts, observed=observed)
    rows = results.collect()
    failed = [r["name"] for r in rows if r["status"] != "pass"]
    overall = "fail" if failed else "pass"
    write_report(spark, report_dir, "dq_report", {"status": overall, "failed_checks": failed, "checks": [r.asDict() for r in rows]})
    if failed and raise_on_failure:
        raise QualityGateError("quality gate failed: " + ", ".join(failed))
    return results.select("name", "status", "message", "metric_value", "expected_value")


def write_report(spark: SparkSession, report_dir: str, name: str, report: dict) -> str:
    """Store one small JSON report as ``<report_dir>/<name>.json``."""
    path = posixpath.join(report_dir, f"{name}.json")
    write_json(spark, path, report)
    return path


def read_report(spark: SparkSession, report_dir: str, name: str) -> dict:
    return read_json(spark, posixpath.join(report_dir, f"{name}.json"))


# -------------------------------------------------------------- query jobs


def check_suite_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven check metrics over tables built from the source folder."""
    return check_suite(checked_tables_from_source(spark, source_dir))


def dq_gate_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the gate over tables built from the source folder and return its report rows.

    The report is written to a fresh workspace folder; the gate outcome is in
    the rows rather than raised, so the caller can inspect every check.
    """
    tables = checked_tables_from_source(spark, source_dir)
    return quality_gate(spark, tables, fresh_workspace(spark, "dq"), raise_on_failure=False)


def gate_violation_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and rows behind every failing check."""
    return violation_rows(checked_tables_from_source(spark, source_dir), MANDATORY_CHECKS)


def check_suite_prevalidation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten staging checks over every typed raw row, before dedup and the split."""
    tables = {
        "booking_clean": staging.annotate_booking(read_source(spark, source_dir, "booking")),
        "search_clean": staging.annotate_search(read_source(spark, source_dir, "search")),
    }
    return with_status(check_metrics(tables, STAGING_CHECKS)).select("name", "metric_value", "status")
