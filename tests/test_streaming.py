"""Streams must end where the batch queries end, whatever the arrival order."""

import os
import posixpath
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripweave.plans import  staging, staging_sql
from tripweave.sources.catalog import REQUIRED_SOURCES
from tripweave.streaming import clean


def shuffled_feed(spark, source_dir, target, parts=4, seed=7):
    """Copy the sources, splitting each fact table into files in random order.

    The split spreads rows across files at random, so late, older versions
    arrive after newer ones in some files.
    """
    for s in REQUIRED_SOURCES:
        df = spark.read.parquet(posixpath.join(source_dir, s.file_name))
        if s.domain == "fact":
            rows = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
            folder = posixpath.join(target, s.file_name)
            order = list(range(parts))
            random.Random(seed).shuffle(order)
            for i, p in enumerate(order):
                rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(posixpath.join(folder, f"_t{i}"))
                # Move the part file up into the feed folder, in arrival order.
                src = [f for f in os.listdir(posixpath.join(folder, f"_t{i}")) if f.endswith(".parquet")][0]
                os.rename(posixpath.join(folder, f"_t{i}", src), posixpath.join(folder, f"part-{i:03d}.parquet"))
        else:
            df.write.parquet(posixpath.join(target, s.file_name))
    return target


@pytest.fixture(scope="module")
def feed_dir(spark, sf001):
    import tempfile

    return shuffled_feed(spark, sf001, tempfile.mkdtemp(prefix="tripweave-feed-"))


@pytest.fixture(scope="module")
def odd_feed_dir(spark, odd):
    import tempfile

    return shuffled_feed(spark, odd, tempfile.mkdtemp(prefix="tripweave-odd-feed-"), parts=3, seed=3)


@pytest.mark.parametrize("spec,ddl,sql", [
    (staging.SEARCH, clean.SEARCH_CLEAN_DDL, staging_sql.SEARCH_CLEAN_SQL),
    (staging.BOOKING, clean.BOOKING_CLEAN_DDL, staging_sql.BOOKING_CLEAN_SQL),
], ids=["search", "booking"])
def test_clean_stream_handles_null_keys_and_repeats(spark, odd_feed_dir, odd, scratch_dir, spec, ddl, sql):
    result = clean.clean_stream_job(spark, odd_feed_dir, spec, ddl, scratch_dir)
    assert_matches_sql(result, sql, odd)


@pytest.mark.parametrize("spec,ddl,sql", [
    (staging.SEARCH, clean.SEARCH_CLEAN_DDL, staging_sql.SEARCH_CLEAN_SQL),
    (staging.BOOKING, clean.BOOKING_CLEAN_DDL, staging_sql.BOOKING_CLEAN_SQL),
], ids=["search", "booking"])
def test_clean_stream_ends_at_batch_clean_table(spark, feed_dir, sf001, scratch_dir, spec, ddl, sql):
    result = clean.clean_stream_job(spark, feed_dir, spec, ddl, scratch_dir)
    assert_matches_sql(result, sql, sf001)
