import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duckdb_rows
from tripweave.plans import analytics, analytics_sql
from tripweave.plans.mart_sql import CLEAN_TABLES_CTE

CASES = [
    (analytics.provider_revenue_daily_query, analytics_sql.PROVIDER_REVENUE_DAILY_SQL),
    (analytics.searcher_retention_weekly_query, analytics_sql.SEARCHER_RETENTION_WEEKLY_SQL),
    (analytics.conversion_by_market_day_query, analytics_sql.CONVERSION_BY_MARKET_DAY_SQL),
    (analytics.provider_share_query, analytics_sql.PROVIDER_SHARE_SQL),
    (analytics.route_search_demand_daily_query, analytics_sql.ROUTE_SEARCH_DEMAND_DAILY_SQL),
    (analytics.route_price_summary_query, analytics_sql.ROUTE_PRICE_SUMMARY_SQL),
    (analytics.booking_lead_time_query, analytics_sql.BOOKING_LEAD_TIME_SQL),
    (analytics.price_gap_booking_vs_search_query, analytics_sql.PRICE_GAP_BOOKING_VS_SEARCH_SQL),
    (analytics.passenger_mix_by_market_query, analytics_sql.PASSENGER_MIX_BY_MARKET_SQL),
    (analytics.top_routes_per_market_query, analytics_sql.TOP_ROUTES_PER_MARKET_SQL),
    (analytics.roundtrip_share_by_market_query, analytics_sql.ROUNDTRIP_SHARE_BY_MARKET_SQL),
    (analytics.session_summary_query, analytics_sql.SESSION_SUMMARY_SQL),
    (analytics.user_daily_activity_query, analytics_sql.USER_DAILY_ACTIVITY_SQL),
    (analytics.heavy_hitter_routes_query, analytics_sql.HEAVY_HITTER_ROUTES_SQL),
    (analytics.price_anomaly_flags_query, analytics_sql.PRICE_ANOMALY_FLAGS_SQL),
    (analytics.route_conversion_funnel_query, analytics_sql.ROUTE_CONVERSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_users_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["market"]: r["approx_users"] for r in analytics.approx_distinct_users_by_market_query(spark, data_dir).collect()}
    _, exact = duckdb_rows(CLEAN_TABLES_CTE + "SELECT market, count(DISTINCT user_id) FROM s GROUP BY market", data_dir)
    exact = dict(exact)
    assert set(got) == set(exact)
    for market, n in exact.items():
        assert abs(got[market] - n) <= 0.05 * n + 2


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_price_quantiles_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r["origin"], r["destination"]): r for r in analytics.approx_price_quantiles_by_route_query(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        CLEAN_TABLES_CTE
        + "SELECT origin, destination, list(cheapest_price ORDER BY cheapest_price) FROM s "
        "WHERE cheapest_price IS NOT NULL AND NOT isnan(cheapest_price) GROUP BY ALL",
        data_dir,
    )
    assert len(got) == len(rows)
    for origin, destination, prices in rows:
        r = got[(origin, destination)]
        n = len(prices)
        assert r["offers"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, p in enumerate(prices) if p == value]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_sampled_rejects_are_real_rejects_with_fixed_group_sizes(spark, odd):
    from tripweave.plans import staging

    sample = analytics.sampled_rejects_query(spark, odd)
    sizes = Counter((r["table_name"], r["reject_reason"]) for r in sample.collect())
    for spec in (staging.BOOKING, staging.SEARCH):
        rejects = staging.reject_table(staging.read_source(spark, odd, spec.name), spec)
        per_reason = {r["reject_reason"]: r["count"] for r in rejects.groupBy("reject_reason").count().collect()}
        for reason, n in per_reason.items():
            assert sizes[(spec.name, reason)] == min(50, n)
        drawn = sample.where(F.col("table_name") == spec.name).select(
            "reject_reason", "record_key", "created_at"
        )
        real = rejects.select("reject_reason", F.col(spec.key).alias("record_key"), "created_at")
        assert drawn.exceptAll(real).count() == 0


@pytest.mark.parametrize("query", [analytics.sampled_rejects_query, analytics.top_routes_per_market_query])
def test_top_k_plans_limit_before_the_shuffle(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # One limit per partition before the exchange, one after it.
    assert plan.count("WindowGroupLimit") >= 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_market_with_only_null_directions_has_share_zero(spark):
    from tripweave.plans.analytics import roundtrip_share_by_market

    searches = spark.createDataFrame([("TR", None)], "market string, direction_type string")
    row = roundtrip_share_by_market(searches, searches.limit(0)).first()
    assert row["search_roundtrip_share"] == 0 and row["booking_roundtrip_share"] is None


def test_group_medians_of_even_odd_and_repeated_values(spark):
    groups = {"a": [3.0], "b": [4.0, 1.0], "c": [5.0, 5.0, 1.0, 9.0], None: [1.0, 2.0, 2.0, 7.0, 8.0], "d": [1.0, 1.0, 2.0, 2.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r["k"]: (r["rows"], r["m"]) for r in analytics.group_medians(rows, ["k"], "v", "m").collect()}
    assert got == {"a": (1, 3.0), "b": (2, 2.5), "c": (4, 5.0), None: (5, 2.0), "d": (4, 1.5)}
