"""Stored tables on plain Parquet: replace, create-if-absent and keyed upsert.

Each table is a folder ``<root>/<layer>/<table>/`` with one sub-folder per written
version (``v=<utc time>-<id>``). A version holds either the rows themselves or a
list of parts, folders that several versions can share. It counts once it is
committed: Spark has left its ``_SUCCESS`` marker, or the list of parts is there.
The newest committed version is the table. Readers therefore see the old or the
new rows of a table, never a mix, also when a job fails part way, and a job may
read a table and write its next version in one plan. Paths go through Hadoop's
``FileSystem``, so the same code works on local disk, HDFS or object stores.

The keyed upsert has MERGE semantics: a matched target row takes every
column from its source row, unmatched source rows are inserted (NULL keys
never match), and target-only rows stay. Merged tables keep their rows in buckets
of keys, so a merge rewrites only the buckets that hold one of its keys.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripweave.session import fresh_workspace

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v="
PARTS_FILE = "parts.json"

# A merged table gets twice as many buckets once they hold more than twice this many rows on average.
BUCKET_ROWS = 1_000_000
BUCKET = "__bucket"
# Rows without a key match nothing. They are only ever added, in parts of their own.
KEYLESS = -1


class TableMissingError(RuntimeError):
    """A table was read before any version of it was written."""


class UpsertConflictError(RuntimeError):
    """A target row matches several source rows; nothing was written."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def byte_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Store a small JSON file, which the driver writes without a Spark job."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(json.dumps(value, default=str, sort_keys=True).encode("utf-8")))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def write_observed(df: DataFrame, path: str, *metrics: Column) -> dict:
    """Write ``df`` as Parquet and return its ``rows`` and the given metrics, all taken during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics).write.parquet(path)
    return obs.get


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write."""
    return int(write_observed(df, path)["rows"])


def stored_once(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written in the workspace and read back, for rows that a job needs more than once."""
    path = fresh_workspace(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Part:
    """Rows of a version: a folder inside the table's folder and the bucket of keys it holds, if any."""

    folder: str
    rows: int
    bucket: int | None = None


@dataclass(frozen=True)
class Layout:
    """What a version in parts consists of; ``key`` and ``buckets`` say how its rows are dealt to them."""

    schema: StructType
    parts: tuple[Part, ...]
    key: str | None = None
    buckets: int = 1

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    def as_json(self) -> dict:
        parts = [[p.folder, p.rows, p.bucket] for p in self.parts]
        return {"schema": self.schema.jsonValue(), "key": self.key, "buckets": self.buckets, "parts": parts}

    @staticmethod
    def from_json(value: dict) -> Layout:
        parts = tuple(Part(*p) for p in value["parts"])
        return Layout(StructType.fromJson(value["schema"]), parts, value["key"], value["buckets"])


class TableStore:
    """Versioned Parquet tables under one root folder.

    With ``pins``, a mapping of ``layer.table`` to a version's name, those
    versions are read instead of the newest ones, and whatever this store writes
    is pinned too. A job that keeps its pins reads its own tables to the end,
    whatever others write meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str, pins: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pins = pins

    def table_dir(self, layer: str, table: str) -> str:
        return posixpath.join(self.root, layer, table)

    def newest(self, layer: str, table: str) -> str | None:
        """Name of the newest committed version, whatever is pinned."""
        folder = self.table_dir(layer, table)
        for name in reversed(list_names(self.spark, folder)):
            if name.startswith(VERSION_PREFIX) and any(
                path_exists(self.spark, posixpath.join(folder, name, marker)) for marker in (SUCCESS_MARKER, PARTS_FILE)
            ):
                return name
        return None

    def current_path(self, layer: str, table: str) -> str | None:
        version = (self.pins or {}).get(f"{layer}.{table}") or self.newest(layer, table)
        return version and posixpath.join(self.table_dir(layer, table), version)

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def layout(self, layer: str, table: str) -> Layout | None:
        """The parts of the table's version; None if it has none or holds its rows itself."""
        path = self.current_path(layer, table)
        parts = path and posixpath.join(path, PARTS_FILE)
        return Layout.from_json(read_json(self.spark, parts)) if parts and path_exists(self.spark, parts) else None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise TableMissingError(f"{layer}.{table} does not exist")
        layout = self.layout(layer, table)
        return self.spark.read.parquet(path) if layout is None else self.read_parts(layer, table, layout)

    def read_parts(self, layer: str, table: str, layout: Layout) -> DataFrame:
        """The rows in the parts of ``layout``, which may be some of a version's parts."""
        if not layout.parts:
            return self.spark.createDataFrame([], layout.schema)
        folders = [posixpath.join(self.table_dir(layer, table), part.folder) for part in layout.parts]
        return self.spark.read.schema(layout.schema).parquet(*folders)

    def _new_name(self, prefix: str) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{prefix}{stamp}-{uuid.uuid4().hex[:8]}"

    def _written(self, layer: str, table: str, version: str) -> None:
        if self.pins is not None:
            self.pins[f"{layer}.{table}"] = version

    def replace(self, layer: str, table: str, df: DataFrame) -> int:
        """Store ``df`` as the table's new version, replacing rows and schema; returns its row count."""
        return int(self.replace_observed(layer, table, df)["rows"])

    def replace_observed(self, layer: str, table: str, df: DataFrame, *metrics: Column) -> dict:
        """``replace`` that returns ``rows`` and the given metrics of the rows, taken while they are written."""
        version = self._new_name(VERSION_PREFIX)
        observed = write_observed(df, posixpath.join(self.table_dir(layer, table), version), *metrics)
        self._written(layer, table, version)
        return observed

    def stage(self, layer: str, table: str, df: DataFrame, *metrics: Column) -> tuple[Layout, dict]:
        """Write ``df`` beside the table's versions for a later ``publish``; returns its layout and metrics."""
        folder = self._new_name("data=")
        observed = write_observed(df, posixpath.join(self.table_dir(layer, table), folder), *metrics)
        return Layout(df.schema, (Part(folder, int(observed["rows"])),)), observed

    def publish(self, layer: str, table: str, layout: Layout) -> None:
        """Make the parts of ``layout`` the table's new version; no rows are written."""
        version = self._new_name(VERSION_PREFIX)
        path = posixpath.join(self.table_dir(layer, table), version, PARTS_FILE)
        write_json(self.spark, path + ".unfinished", layout.as_json())
        fs, unfinished = _hadoop_path(self.spark, path + ".unfinished")
        if not fs.rename(unfinished, _hadoop_path(self.spark, path)[1]):
            raise OSError(f"cannot write {path}")
        self._written(layer, table, version)

    def publish_again(self, layer: str, table: str) -> None:
        """Make the pinned version the newest one again if another has replaced it."""
        pinned = self.pins[f"{layer}.{table}"]
        if self.newest(layer, table) != pinned:
            df = self.read(layer, table)
            self.publish(layer, table, self.layout(layer, table) or Layout(df.schema, (Part(pinned, df.count()),)))

    def write_buckets(self, layer: str, table: str, df: DataFrame, key: str, buckets: int) -> tuple[Part, ...]:
        """Write ``df`` in one part per bucket of keys, beside the table's versions."""
        folder = self._new_name("data=")
        path = posixpath.join(self.table_dir(layer, table), folder)
        # Rebalancing gives a bucket few files, and a large one several.
        df.withColumn(BUCKET, bucket_of(df[key], buckets)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        if not any(name.startswith(BUCKET) for name in list_names(self.spark, path)):
            return ()
        sizes = self.spark.read.parquet(path).groupBy(BUCKET).count().collect()  # one row per bucket
        return tuple(Part(f"{folder}/{BUCKET}={r[BUCKET]}", r["count"], r[BUCKET]) for r in sorted(sizes))

    def ensure(self, layer: str, table: str, schema: StructType) -> DataFrame:
        """The table, created empty with ``schema`` only if it does not exist yet."""
        if not self.exists(layer, table):
            self.replace(layer, table, self.spark.createDataFrame([], schema))
        return self.read(layer, table)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.when(key.isNull(), F.lit(KEYLESS)).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def matched_conflicts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source keys that match a target row and occur more than once in the source."""
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``key`` (update matched, insert new, keep the rest).

    Columns come out in ``target`` order. The caller must first make sure no
    target row matches several source rows (see ``matched_conflicts``).
    """
    columns = target.columns
    src = source.select(
        F.col(key).alias("__src_key"), *[F.col(c).alias(f"__src_{c}") for c in columns], F.lit(True).alias("__from_source")
    )
    # NULL keys match nothing, so such rows of either side come out as they are.
    return target.join(src, target[key] == src["__src_key"], "full").select(
        *[F.when(F.col("__from_source"), F.col(f"__src_{c}")).otherwise(target[c]).alias(c) for c in columns]
    )


def upsert(
    store: TableStore, layer: str, table: str, source: DataFrame, key: str, schema: StructType, bucket_rows: int = BUCKET_ROWS
) -> int:
    """Merge ``source`` into the stored table as its new version and return the merged row count.

    Reads and writes the buckets that hold a key of ``source`` and shares all
    others with the version before. A table that isn't in buckets of ``key`` yet,
    or has outgrown them, is written whole once. Creates the table empty first if
    absent. Fails before writing when a target row matches several source rows.
    """
    target = store.ensure(layer, table, schema)
    layout = store.layout(layer, table)
    if layout is None or layout.key != key or layout.rows > 2 * bucket_rows * layout.buckets:
        rows = target.count() if layout is None else layout.rows
        layout = Layout(target.schema, (), key, 1 << (rows // bucket_rows).bit_length())
    touched: set[int] = set()
    # The source is usually a whole pipeline; keep it for the conflict
    # check and the merge instead of computing it for each.
    source = source.persist()
    try:
        if layout.parts:
            buckets = source.where(F.col(key).isNotNull()).select(bucket_of(F.col(key), layout.buckets)).distinct().collect()
            touched = {r[0] for r in buckets}
            target = store.read_parts(layer, table, replace(layout, parts=tuple(p for p in layout.parts if p.bucket in touched)))
        conflicts = matched_conflicts(target, source, key).limit(20).collect()
        if conflicts:
            keys = ", ".join(str(r[key]) for r in conflicts)
            raise UpsertConflictError(f"{layer}.{table}: target rows match several source rows for {key} {keys}")
        written = store.write_buckets(layer, table, merge_by_key(target, source, key), key, layout.buckets)
    finally:
        source.unpersist()
    merged = replace(layout, parts=tuple(p for p in layout.parts if p.bucket not in touched) + written)
    store.publish(layer, table, merged)
    return merged.rows


def side_by_side(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per non-NULL key: row counts on each side and, where each side has one row, both rows.

    One grouped aggregate over the union of both sides, so each key is
    shuffled once however the sides are distributed.
    """
    side = "__side"
    both = target.where(F.col(key).isNotNull()).select(key, *columns, F.lit("t").alias(side)).unionByName(
        source.where(F.col(key).isNotNull()).select(key, *columns, F.lit("s").alias(side))
    )
    row = F.struct(*[F.col(c) for c in columns])
    return both.groupBy(key).agg(
        F.count_if(F.col(side) == "s").alias("source_rows"),
        F.count_if(F.col(side) == "t").alias("target_rows"),
        F.first(F.when(F.col(side) == "s", row), ignorenulls=True).alias("__s"),
        F.first(F.when(F.col(side) == "t", row), ignorenulls=True).alias("__t"),
    )


def differs(a, b):
    """True when two values differ: NULL equals NULL, NaN equals NaN, -0.0 equals 0.0."""
    return ~a.eqNullSafe(b)


def upsert_preview(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: update, insert or keep, the rows on each side and the changed columns."""
    columns = [c for c in target.columns if c != key]
    pairs = side_by_side(target, source, key, columns)
    changed = sum(
        F.when(differs(F.col("__s").getField(c), F.col("__t").getField(c)), F.lit(1)).otherwise(F.lit(0))
        for c in columns
    )
    single = (F.col("source_rows") == 1) & (F.col("target_rows") == 1)
    return pairs.select(
        key,
        F.when((F.col("source_rows") > 0) & (F.col("target_rows") > 0), F.lit("update"))
        .when(F.col("source_rows") > 0, F.lit("insert"))
        .otherwise(F.lit("keep"))
        .alias("action"),
        F.col("source_rows").cast("long"),
        F.col("target_rows").cast("long"),
        F.when(single, changed).cast("long").alias("changed_columns"),
    )


def column_diff(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Per non-key column: keys with one row on each side, and how many of them changed."""
    columns = [c for c in target.columns if c != key]
    pairs = side_by_side(target, source, key, columns).where(
        (F.col("source_rows") == 1) & (F.col("target_rows") == 1)
    )
    totals = pairs.agg(
        F.count(F.lit(1)).alias("__compared"),
        *[F.count_if(differs(F.col("__s").getField(c), F.col("__t").getField(c))).alias(f"__c{i}") for i, c in enumerate(columns)],
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col("__compared").alias("compared"), F.col(f"__c{i}").alias("changed"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("d")
    ).select("d.column_name", F.col("d.compared").cast("long").alias("compared"), F.col("d.changed").cast("long").alias("changed"))
