import pytest
from pyspark.sql import functions as F

from tripweave.operators import repeats
from tripweave.operators.quality import GrainCheck, RowCheck, evaluate_checks


def keyed(spark):
    """30,000 single keys, 50 held twice, one held by 5,000 rows and 2 rows without a key."""
    single = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    twice = spark.range(50).select(F.concat(F.lit("k"), "id").alias("key"))
    hot = spark.range(5_000).select(F.lit("hot").alias("key"))
    return single.union(twice).union(hot).union(spark.createDataFrame([(None,), (None,)], "key string")).repartition(7)


@pytest.mark.parametrize("rows,broadcast", [(35_000, 1_000_000), (10_000_000, 1_000_000), (35_000, 3)])
def test_repeated_keys_are_counted_exactly(spark, rows, broadcast):
    assert repeats.repeated_key_count(keyed(spark), "key", rows, broadcast) == 52


def test_tables_without_rows_or_repeats_have_no_repeated_keys(spark):
    assert repeats.repeated_key_count(keyed(spark).limit(0), "key", 0) == 0
    assert repeats.repeated_key_count(spark.range(1_000), "id", 1_000) == 0


def test_repeated_hashes_equal_plain_grouping(spark):
    df = keyed(spark)
    hashed = F.pmod(F.xxhash64("key"), F.lit(3 << repeats.LOW_BITS))
    plain = df.groupBy(hashed.alias("hash")).count().where("count > 1").select("hash")
    assert sorted(repeats.repeated_hashes(df, hashed).collect()) == sorted(plain.collect())


def test_packed_hashes_take_about_three_bytes(spark):
    packed = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(2 << repeats.LOW_BITS)).alias("hash"))
    size = packed.coalesce(1).mapInArrow(repeats._pack, "range long, slots binary").agg(F.sum(F.length("slots"))).first()[0]
    assert size <= 200_000 * 3 * 1.01


def test_checks_of_large_tables_give_the_same_results(spark):
    tables = {"t": keyed(spark), "u": spark.range(100).select(F.col("id").alias("key"))}
    checks = [RowCheck("hot", "t", lambda: F.col("key") == "hot"), GrainCheck("t_grain", "t", "key"), GrainCheck("u_grain", "u", "key")]
    plain = evaluate_checks(spark, tables, checks).collect()
    assert [r["metric_value"] for r in plain] == [5_000, 52, 0]
    assert evaluate_checks(spark, tables, checks, {"t": 35_002, "u": 100}, large_rows=1_000).collect() == plain
