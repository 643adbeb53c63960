import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripweave.operators.quality import GrainCheck, RowCheck, evaluate_checks, row_metric
from tripweave.operators.tables import TableStore
from tripweave.plans import checks, checks_sql, staging
from tripweave.sources.catalog import read_source


@pytest.mark.parametrize(
    "query,sql",
    [
        (checks.check_suite_query, checks_sql.CHECK_SUITE_SQL),
        (checks.gate_violation_rows_query, checks_sql.GATE_VIOLATION_ROWS_SQL),
        (checks.check_suite_prevalidation_query, checks_sql.CHECK_SUITE_PREVALIDATION_SQL),
    ],
    ids=["check_suite", "gate_violation_rows", "prevalidation"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_violation_rows_add_up_to_metrics(spark, odd):
    metrics = {r["name"]: r["metric_value"] for r in checks.check_suite_query(spark, odd).collect()}
    rows = checks.gate_violation_rows_query(spark, odd).groupBy("check_name").count().collect()
    per_check = {r["check_name"]: r["count"] for r in rows}
    for name, value in metrics.items():
        assert per_check.get(name, 0) == value


def test_empty_tables_give_zero_metrics(spark):
    empty = spark.createDataFrame([], "booking_id string, origin string, destination string, total double")
    result = evaluate_checks(
        spark,
        {"t": empty},
        [
            RowCheck("same", "t", lambda: F.col("origin") == F.col("destination")),
            GrainCheck("grain", "t", "booking_id"),
        ],
    ).collect()
    assert [(r["name"], r["metric_value"], r["status"]) for r in result] == [("same", 0, "pass"), ("grain", 0, "pass")]


def test_broken_check_fails_alone(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", -1.0)], "k string, x double")
    result = evaluate_checks(
        spark,
        {"t": df},
        [
            RowCheck("negative", "t", lambda: F.col("x") < 0),
            RowCheck("broken", "t", lambda: F.col("missing_column") > 0),
            GrainCheck("grain", "t", "k"),
        ],
    ).collect()
    by_name = {r["name"]: r for r in result}
    assert by_name["negative"]["metric_value"] == 1 and by_name["negative"]["status"] == "fail"
    assert by_name["broken"]["metric_value"] is None and by_name["broken"]["status"] == "fail"
    assert by_name["broken"]["message"] == "t: unknown number of rows at fault"
    assert by_name["grain"]["metric_value"] == 1


def test_gate_writes_report_before_failing(spark, odd, scratch_dir):
    tables = checks.checked_tables_from_source(spark, odd)
    with pytest.raises(checks.QualityGateError) as err:
        checks.quality_gate(spark, tables, scratch_dir)
    report = checks.read_report(spark, scratch_dir, "dq_report")
    assert report["status"] == "fail"
    for name in report["failed_checks"]:
        assert name in str(err.value)
    assert len(report["checks"]) == 11


def test_gate_refuses_missing_tables(spark, scratch_dir):
    with pytest.raises(checks.QualityGateError, match="booking_enriched"):
        checks.quality_gate(spark, {"booking_clean": None, "search_clean": None}, scratch_dir)


def test_gate_reports_missing_tables_before_it_fails(spark, scratch_dir):
    from tripweave.plans.checks import QualityGateError, quality_gate, read_report

    with pytest.raises(QualityGateError):
        quality_gate(spark, {"booking_clean": spark.range(1)}, scratch_dir)
    report = read_report(spark, scratch_dir, "dq_report")
    assert report["status"] == "fail"
    assert [(c["name"], c["status"], c["metric_value"]) for c in report["checks"]] == [("mandatory_business_rules", "fail", None)]
    assert "booking_enriched, search_clean" in report["checks"][0]["message"]


def test_metrics_taken_while_writing_equal_those_of_the_stored_table(spark, scratch_dir, odd):
    raw = staging.annotate_search(read_source(spark, odd, "search"))
    table_checks = [c for c in checks.STAGING_CHECKS if c.table == "search_clean"]
    row_checks = [c for c in table_checks if isinstance(c, RowCheck)]
    store = TableStore(spark, scratch_dir)
    observed = store.replace_observed("staging", "search_clean", raw, *[row_metric(c) for c in row_checks])
    assert observed.pop("rows") == raw.count()
    stored = {"search_clean": store.read("staging", "search_clean")}
    plain = evaluate_checks(spark, stored, table_checks).collect()
    assert sum(r["metric_value"] > 0 for r in plain) > 1
    assert evaluate_checks(spark, stored, table_checks, observed=observed).collect() == plain


def test_observed_checks_read_no_rows_again(spark):
    """The column that the row check needs is gone, so only a second count could fail."""
    tables = {"t": spark.createDataFrame([(1,), (1,)], "key long")}
    pair = [RowCheck("negative", "t", lambda: F.col("total") < 0), GrainCheck("grain", "t", "key")]
    got = evaluate_checks(spark, tables, pair, observed={"negative": 4}).collect()
    assert [(r["name"], r["metric_value"], r["error"]) for r in got] == [("negative", 4, None), ("grain", 1, None)]
