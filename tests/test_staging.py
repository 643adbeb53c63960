import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripweave.operators.curate import rank_versions_by_slice
from tripweave.plans import staging, staging_sql

CASES = [
    (staging.booking_clean_query, staging_sql.BOOKING_CLEAN_SQL),
    (staging.booking_annotated_query, staging_sql.BOOKING_ANNOTATED_SQL),
    (staging.booking_latest_query, staging_sql.BOOKING_LATEST_SQL),
    (staging.search_clean_query, staging_sql.SEARCH_CLEAN_SQL),
    (staging.search_annotated_query, staging_sql.SEARCH_ANNOTATED_SQL),
    (staging.search_latest_query, staging_sql.SEARCH_LATEST_SQL),
    (staging.provider_clean_query, staging_sql.PROVIDER_CLEAN_SQL),
    (staging.airport_reference_clean_query, staging_sql.AIRPORT_REFERENCE_CLEAN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staging_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "query,sql",
    [
        (staging.booking_reject_query, staging_sql.BOOKING_REJECT_REASONS_SQL),
        (staging.search_reject_query, staging_sql.SEARCH_REJECT_REASONS_SQL),
    ],
)
def test_rejects_match_sql_and_share_one_clock(spark, odd, query, sql):
    rejects = query(spark, odd)
    assert rejects.select(F.countDistinct("rejected_at_utc")).first()[0] == 1
    assert_matches_sql(rejects.drop("rejected_at_utc"), sql, odd)


@pytest.mark.parametrize("spec", [staging.BOOKING, staging.SEARCH], ids=lambda s: s.name)
def test_clean_plus_reject_is_raw(spark, sf01, spec):
    raw = staging.read_source(spark, sf01, spec.name)
    flagged = staging.flagged_table(raw, spec)
    clean = staging.split_clean(flagged, spec)
    reject = staging.split_reject(flagged, spec)
    assert clean.count() + reject.count() == raw.count()
    assert clean.groupBy(spec.key).count().where("count > 1").count() == 0
    # The split agrees with the aggregate-only clean table.
    standalone = staging.clean_table(raw, spec)
    assert clean.exceptAll(standalone).count() == 0 and standalone.exceptAll(clean).count() == 0


def test_rebalanced_inputs_give_the_same_tables(spark, sf01, monkeypatch):
    from tripweave.sources import catalog

    # Force the rebalancing shuffle, which small test tables never trigger.
    monkeypatch.setattr(catalog, "MIN_SPREAD_BYTES", 0)
    for spec, clean_sql in ((staging.BOOKING, staging_sql.BOOKING_CLEAN_SQL), (staging.SEARCH, staging_sql.SEARCH_CLEAN_SQL)):
        raw = staging.read_source(spark, sf01, spec.name)
        assert catalog.spread(raw).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        flagged = staging.flagged_table(raw, spec)
        clean = staging.split_clean(flagged, spec)
        assert clean.count() + staging.split_reject(flagged, spec).count() == raw.count()
        assert_matches_sql(clean, clean_sql, sf01)
        assert_matches_sql(staging.clean_table(raw, spec), clean_sql, sf01)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_versions_of_one_huge_key_get_every_rank_once(spark, sf01, adaptive):
    # Made for the test: every search of the table ten times, all under the placeholder id.
    raw = staging.read_source(spark, sf01, "search").withColumn("request_id", F.lit("00000000-0000-0000-0000-000000000000"))
    raw = raw.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("copy")
    path = tempfile.mkdtemp(prefix="tripweave-hot-") + "/search"
    raw.write.parquet(path)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        ranks = staging.annotated_table(spark.read.parquet(path), staging.SEARCH).select("version_rank")
        n = spark.read.parquet(path).count()
        assert n >= 150_000
        got = ranks.agg(F.count("*"), F.countDistinct("version_rank"), F.min("version_rank"), F.max("version_rank")).first()
        assert tuple(got) == (n, n, 1, n)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_ranks_add_up_over_slices_and_null_times(spark):
    rows = [("hot", i, i) for i in range(500)] + [("hot", None, 7), ("cold", 1, 0), ("cold", 2, 1), (None, 5, 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "k string, t long, rid long").repartition(7)
    ranked = rank_versions_by_slice(df, "k", ["t"], F.floor(F.col("t") / 100), tiebreak=["rid"])
    got = {(r["k"], r["t"]): r["version_rank"] for r in ranked.collect()}
    assert all(got[("hot", i)] == 500 - i for i in range(500)) and got[("hot", None)] == 501
    assert (got[("cold", 2)], got[("cold", 1)], got[(None, 5)], got[(None, None)]) == (1, 2, 1, 2)


@settings(max_examples=5, deadline=None)
@given(st_partitions=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=1000))
def test_results_do_not_depend_on_partitioning(spark, st_partitions, seed):
    import os

    odd_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = staging.read_source(spark, odd_dir, "booking")
    shuffled = raw.withColumn("_r", F.rand(seed)).repartition(st_partitions, "_r").drop("_r")
    base = staging.clean_table(raw, staging.BOOKING)
    other = staging.split_clean(staging.flagged_table(shuffled, staging.BOOKING), staging.BOOKING)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
