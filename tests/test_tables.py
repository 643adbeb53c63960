from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripweave.operators.tables import (
    TableStore,
    UpsertConflictError,
    column_diff,
    merge_by_key,
    upsert,
    upsert_preview,
)

SCHEMA = "k string, v double, note string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_keeps_old_version_readable_and_reads_newest(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("mart", "t")
    store.replace("mart", "t", spark.createDataFrame([("a", 1.0, "x")], SCHEMA))
    first = store.current_path("mart", "t")
    # A new version can be written from a plan that reads the current one.
    store.replace("mart", "t", store.read("mart", "t").withColumn("v", F.col("v") + 1))
    assert store.current_path("mart", "t") != first
    assert rows(store.read("mart", "t")) == [("a", 2.0, "x")]
    assert rows(spark.read.parquet(first)) == [("a", 1.0, "x")]


def test_ensure_creates_only_when_absent(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    schema = spark.createDataFrame([], SCHEMA).schema
    empty = store.ensure("mart", "t", schema)
    assert empty.count() == 0 and empty.schema == schema
    store.replace("mart", "t", spark.createDataFrame([("a", 1.0, None)], SCHEMA))
    again = store.ensure("mart", "t", spark.createDataFrame([], "other int").schema)
    assert rows(again) == [("a", 1.0, None)]


def test_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame(
        [("a", 1.0, "old"), ("b", 2.0, "keep"), (None, 3.0, "null key"), ("d", 4.0, "dup"), ("d", 5.0, "dup")], SCHEMA
    )
    source = spark.createDataFrame(
        [("a", None, "new"), ("c", 7.0, "insert"), ("c", 8.0, "insert twice"), (None, 9.0, "null source"), ("d", 6.0, "one")],
        SCHEMA,
    )
    merged = Counter(tuple(r) for r in merge_by_key(target, source, "k").collect())
    assert merged == Counter(
        [
            ("a", None, "new"),  # matched: every column from the source, NULL included
            ("b", 2.0, "keep"),
            (None, 3.0, "null key"),  # NULL keys never match
            ("d", 6.0, "one"),  # both target copies are updated
            ("d", 6.0, "one"),
            ("c", 7.0, "insert"),
            ("c", 8.0, "insert twice"),
            (None, 9.0, "null source"),
        ]
    )


def test_upsert_refuses_a_target_row_matching_two_source_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    schema = spark.createDataFrame([], SCHEMA).schema
    store.replace("mart", "t", spark.createDataFrame([("a", 1.0, "x")], SCHEMA))
    before = store.current_path("mart", "t")
    source = spark.createDataFrame([("a", 2.0, "y"), ("a", 3.0, "z")], SCHEMA)
    with pytest.raises(UpsertConflictError):
        upsert(store, "mart", "t", source, "k", schema)
    assert store.current_path("mart", "t") == before


def test_upsert_is_idempotent_on_non_null_keys(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    schema = spark.createDataFrame([], SCHEMA).schema
    source = spark.createDataFrame([("a", 1.0, "x"), ("b", float("nan"), None), (None, 2.0, "n")], SCHEMA)
    upsert(store, "mart", "t", source, "k", schema)
    upsert(store, "mart", "t", source, "k", schema)
    result = store.read("mart", "t")
    assert result.where("k is not null").count() == 2
    assert result.where("k is null").count() == 2  # NULL-key rows are inserted again


def test_preview_and_diff(spark):
    target = spark.createDataFrame([("a", 1.0, "x"), ("b", float("nan"), None), ("k", 0.0, "keep")], SCHEMA)
    source = spark.createDataFrame([("a", 1.0, "y"), ("b", float("nan"), None), ("n", -0.0, "new")], SCHEMA)
    preview = {r["k"]: (r["action"], r["source_rows"], r["target_rows"], r["changed_columns"]) for r in upsert_preview(target, source, "k").collect()}
    assert preview == {"a": ("update", 1, 1, 1), "b": ("update", 1, 1, 0), "k": ("keep", 0, 1, None), "n": ("insert", 1, 0, None)}
    diff = {r["column_name"]: (r["compared"], r["changed"]) for r in column_diff(target, source, "k").collect()}
    assert diff == {"v": (2, 0), "note": (2, 1)}


def test_a_merge_writes_only_the_buckets_of_its_keys(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    schema = spark.createDataFrame([], SCHEMA).schema
    start = [(f"k{i}", float(i), "old") for i in range(400)] + [(None, 0.5, "no key")] * 3
    upsert(store, "mart", "t", spark.createDataFrame(start, SCHEMA), "k", schema, bucket_rows=20)
    upsert(store, "mart", "t", spark.createDataFrame([("k0", 0.0, "old")], SCHEMA), "k", schema, bucket_rows=20)
    before, old = store.layout("mart", "t"), store.current_path("mart", "t")
    assert before.buckets >= 16 and before.rows == 403
    changes = [("k7", -1.0, "new"), ("k8", None, "new"), ("fresh", 1.0, "new"), (None, 9.0, "no key")]
    assert upsert(store, "mart", "t", spark.createDataFrame(changes, SCHEMA), "k", schema, bucket_rows=20) == 405
    after = store.layout("mart", "t")
    written = set(after.parts) - set(before.parts)
    assert 2 <= len(written) <= 4 and len(set(before.parts) & set(after.parts)) >= len(before.parts) - 3
    expected = {k: (v, note) for k, v, note in start + changes if k}
    assert {r["k"]: (r["v"], r["note"]) for r in store.read("mart", "t").where("k IS NOT NULL").collect()} == expected
    assert sorted(r["v"] for r in store.read("mart", "t").where("k IS NULL").collect()) == [0.5, 0.5, 0.5, 9.0]
    # The version before is still whole for those who read it.
    reader = TableStore(spark, scratch_dir, pins={"mart.t": old.rpartition("/")[2]})
    assert reader.read("mart", "t").where("note = 'new'").count() == 0 and reader.read("mart", "t").count() == 403


def test_an_unfinished_version_is_not_read(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("mart", "t", spark.createDataFrame([("a", 1.0, "x")], SCHEMA))
    layout, _ = store.stage("mart", "t", spark.createDataFrame([("b", 2.0, "y"), ("c", 2.0, "y")], SCHEMA))
    assert rows(store.read("mart", "t")) == [("a", 1.0, "x")]
    store.publish("mart", "t", layout)
    assert [r[0] for r in rows(store.read("mart", "t"))] == ["b", "c"]


def test_pinned_versions_stay_and_can_become_the_newest_again(spark, scratch_dir):
    own, other = TableStore(spark, scratch_dir, pins={}), TableStore(spark, scratch_dir)
    own.replace("raw", "t", spark.createDataFrame([("a", 1.0, "own")], SCHEMA))
    other.replace("raw", "t", spark.createDataFrame([("b", 1.0, "other")], SCHEMA))
    assert own.read("raw", "t").first()["note"] == "own" and other.read("raw", "t").first()["note"] == "other"
    own.publish_again("raw", "t")
    own.publish_again("raw", "t")
    assert other.read("raw", "t").first()["note"] == "own"
