import pytest

from tests.oracle import assert_matches_sql
from tripweave.plans import mart, mart_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_booking_enriched_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(mart.booking_enriched_query(spark, data_dir), mart_sql.BOOKING_ENRICHED_SQL, data_dir)


def test_mart_plan_broadcasts_dimensions_and_uses_no_python(spark, sf001):
    plan = mart.booking_enriched_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_both_sides_of_the_search_join_are_shuffled_for_it(spark, sf001):
    # Adaptive execution splits a hot key only between two shuffles made for the join.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mart.booking_enriched_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(_search_request_id" in plan and "hashpartitioning(request_id" in plan
