import pytest

from tests.oracle import assert_matches_sql
from tripweave.plans import reports, reports_sql

CASES = [
    (reports.reject_reason_counts_query, reports_sql.REJECT_REASON_COUNTS_SQL),
    (reports.reject_rate_daily_query, reports_sql.REJECT_RATE_DAILY_SQL),
    (reports.environment_traffic_query, reports_sql.ENVIRONMENT_TRAFFIC_SQL),
    (reports.duplicate_key_report_query, reports_sql.DUPLICATE_KEY_REPORT_SQL),
    (reports.hot_key_report_query, reports_sql.HOT_KEY_REPORT_SQL),
    (reports.date_parse_report_query, reports_sql.DATE_PARSE_REPORT_SQL),
    (reports.currency_code_report_query, reports_sql.CURRENCY_CODE_REPORT_SQL),
    (reports.direction_consistency_report_query, reports_sql.DIRECTION_CONSISTENCY_REPORT_SQL),
    (reports.null_blank_profile_query, reports_sql.NULL_BLANK_PROFILE_SQL),
    (reports.return_before_departure_query, reports_sql.RETURN_BEFORE_DEPARTURE_SQL),
    (reports.currency_mismatch_report_query, reports_sql.CURRENCY_MISMATCH_REPORT_SQL),
    (reports.booking_version_history_query, reports_sql.BOOKING_VERSION_HISTORY_SQL),
    (reports.search_booking_link_report_query, reports_sql.SEARCH_BOOKING_LINK_REPORT_SQL),
    (reports.dimension_fanout_report_query, reports_sql.DIMENSION_FANOUT_REPORT_SQL),
    (reports.orphan_reference_report_query, reports_sql.ORPHAN_REFERENCE_REPORT_SQL),
    (reports.mart_duplicate_bookings_query, reports_sql.MART_DUPLICATE_BOOKINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_reason_counts_sum_to_raw(spark, odd):
    rows = reports.reject_reason_counts_query(spark, odd).collect()
    raw = {"booking": spark.read.parquet(f"{odd}/booking.parquet").count(),
           "search": spark.read.parquet(f"{odd}/flight_search.parquet").count()}
    for table, n in raw.items():
        assert sum(r["row_count"] for r in rows if r["table_name"] == table) == n
        assert abs(sum(r["share"] for r in rows if r["table_name"] == table) - 1) < 1e-9


def test_schema_conformance_reports_every_expected_column(spark, odd):
    rows = reports.schema_conformance_query(spark, odd).collect()
    statuses = {(r["table_name"], r["column_name"]): r["status"] for r in rows}
    for table, cols in reports.EXPECTED_SOURCE_COLUMNS.items():
        for c in cols:
            assert statuses[(table, c)] == "present"


def test_hot_key_plan_limits_before_shuffle(spark, sf001):
    plan = reports.hot_key_report_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hot_keys_are_taken_without_sorting_all_keys(spark, sf001):
    plan = reports.hot_key_report_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == len(reports.HOT_KEY_COLUMNS)


def test_feed_lateness_quantiles(spark, sf001):
    from tripweave.plans.reports import feed_lateness_report_query

    groups = {}
    for feed, created, received in spark.read.parquet(f"{sf001}/feed_arrival.parquet").select("feed", "created_at", "received_at").collect():
        groups.setdefault((feed, received // 86_400_000_000_000), []).append(None if created is None else received - created)
    got = feed_lateness_report_query(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        rows = groups[(r["feed"], r["received_date"].toordinal() - 719163)]
        late = sorted(x for x in rows if x is not None)
        at = lambda per_mille: late[-(-len(late) * per_mille // 1000) - 1] / 1e9 if late else None
        assert (r["arrivals"], r["undated"]) == (len(rows), len(rows) - len(late))
        assert [r["median_lateness"], r["p99_lateness"], r["p999_lateness"], r["max_lateness"]] == [at(500), at(990), at(999), at(1000)]


def test_feed_lateness_of_one_busy_day(spark):
    """Ties, rows received before their creation, undated rows, a feed without a name and one without dated rows."""
    noon = 20_000 * 86_400_000_000_000 + 43_200_000_000_000
    late = [(i * 7_919_000_003) % 40_000_000_000 - 5_000_000_000 for i in range(3_000)] + [1] * 2_000 + [-3] * 10
    rows = [(None, noon - x, noon) for x in late] + [("f", None, noon)] * 3
    arrivals = spark.createDataFrame(rows, "feed string, created_at long, received_at long")
    report = reports.feed_lateness_report(arrivals)
    got = {r["feed"]: r for r in report.collect()}
    ranked = sorted(late)
    at = lambda per_mille: ranked[-(-len(ranked) * per_mille // 1000) - 1] / 1e9
    assert tuple(got[None])[2:] == (len(late), 0, at(500), at(990), at(999), at(1000))
    assert tuple(got["f"])[2:] == (3, 3, None, None, None, None)
    assert reports.feed_lateness_report(arrivals.limit(0)).count() == 0
