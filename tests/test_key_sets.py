"""Key sets must find every row whose key they hold, and few others."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripweave.operators.key_sets import KeySet, flag_repeated
from tripweave.operators.tables import TableStore
from tripweave.plans import mart, mart_sql, pipeline, staging, staging_sql
from tripweave.sources.ingest import scan_sources


def keys(spark, start, end):
    return spark.range(start, end).select(F.concat(F.lit("k"), "id").alias("key"))


def test_key_set_finds_all_its_keys_and_few_others(spark):
    held = keys(spark, 0, 5_000).unionByName(spark.createDataFrame([(None,)], "key string"))
    found = KeySet.of(held, 5_001).likely(held.unionByName(keys(spark, 5_000, 105_000)), "key")
    assert found.join(held, found["key"].eqNullSafe(held["key"]), "left_semi").count() == 5_001
    assert found.count() < 5_001 + 10_000


def test_flag_repeated_marks_all_rows_of_repeated_keys_and_few_others(spark, scratch_dir):
    rows = keys(spark, 0, 100_000).unionByName(keys(spark, 0, 1_000)).unionByName(spark.createDataFrame([(None,), (None,)], "key string"))
    rows.write.parquet(f"{scratch_dir}/rows")
    flagged = flag_repeated(spark.read.parquet(f"{scratch_dir}/rows"), F.col("key"), 101_002, "shared").where("shared")
    assert flagged.groupBy("key").count().where("count > 1").count() == 1_001
    assert flagged.count() < 2_002 + 10_000


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_transform_of_many_rows_shuffles_few_and_keeps_its_results(spark, tables, request, scratch_dir, monkeypatch):
    source_dir = request.getfixturevalue(tables)
    monkeypatch.setattr(staging, "MANY_ROWS", 1)
    ranked = []
    monkeypatch.setattr(staging, "flag_annotated", lambda df, spec, flag=staging.flag_annotated: ranked.append(df) or flag(df, spec))
    store = TableStore(spark, scratch_dir)
    sources = scan_sources(spark, source_dir)
    pipeline.transform(spark, sources, store)
    assert_matches_sql(store.read("staging", "search_clean"), staging_sql.SEARCH_CLEAN_SQL, source_dir)
    assert_matches_sql(store.read("staging", "booking_clean"), staging_sql.BOOKING_CLEAN_SQL, source_dir)
    assert_matches_sql(store.read("mart", "booking_enriched"), mart_sql.BOOKING_ENRICHED_SQL, source_dir)
    kept = sum(store.read("staging", f"{feed}_{half}").count() for feed in ("booking", "search") for half in ("clean", "reject"))
    assert kept == sources["booking"].count() + sources["search"].count()
    if tables == "sf001":
        assert sum(df.count() for df in ranked) < kept / 2


def test_mart_of_many_searches_is_joined_to_few_of_them(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(staging, "MANY_ROWS", 1)
    joined = []
    monkeypatch.setattr(mart, "booking_enriched_from", lambda clean, build=mart.booking_enriched_from: joined.append(clean) or build(clean))
    store = TableStore(spark, scratch_dir)
    pipeline.transform(spark, scan_sources(spark, sf001), store)
    assert joined[0]["search_clean"].count() < store.read("staging", "search_clean").count() / 2
