"""Ingestion: check, classify, profile, land and load the source datasets.

* ``scan_sources`` reads the four required datasets and fails once, naming
  every missing or unreadable file.
* ``classify_sources`` maps the files of a folder to dataset names and domains.
* ``profile_sources`` counts rows and lists the Parquet leaf columns.
* ``land_run`` snapshots every dataset under ``<landing root>/<run_id>/``.
* ``load_raw`` replaces the raw tables with exactly the landed rows.
* ``verify_copies`` compares landed or loaded rows with those of the source.

Row counts and checksums are taken with aggregates or observed during writes; only
one small row per dataset ever reaches the driver. A checksum adds up two hashes of
every row, so it doesn't depend on the order of rows or how they are filed, but on
each value and on how often a row occurs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from tripweave.operators.enrich import guarded_broadcast
from tripweave.operators.tables import TableStore, byte_size, list_names, path_exists, write_observed
from tripweave.session import run_concurrently
from tripweave.sources.catalog import REQUIRED_SOURCES, UNKNOWN_DOMAIN, SourceDataset, source_path

RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"
RAW_LAYER = "raw"


class MissingSourcesError(FileNotFoundError):
    """Required source files are missing or unreadable; the message lists them all, sorted."""


class LandingError(RuntimeError):
    """A run directory exists already, or a landed dataset is missing."""


def new_run_id(now: datetime | None = None) -> str:
    """UTC start time of a run as ``YYYYMMDDTHHMMSSZ``."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime(RUN_ID_FORMAT)


def scan_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four required datasets by dataset name; fails once naming every missing file."""
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for source in REQUIRED_SOURCES:
        try:
            frames[source.dataset] = spark.read.parquet(source_path(source_dir, source.file_name))
        except Exception:
            missing.append(source.file_name)
    if missing:
        raise MissingSourcesError("missing source files: " + ", ".join(sorted(missing)))
    return frames


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row with the number of rows stored in Parquet under ``path``, added up from the files' footers.

    Only Spark's newer Parquet reader answers counts from footers. It is chosen by
    settings, so a session of its own asks for it and the caller's stays as it is.
    """
    counting = spark.newSession()
    older = counting.conf.get("spark.sql.sources.useV1SourceList").split(",")
    counting.conf.set("spark.sql.sources.useV1SourceList", ",".join(s for s in older if s.strip() != "parquet"))
    counting.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return counting.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count"))


def _row_counts(spark: SparkSession, source_dir: str, frames: dict[str, DataFrame]) -> dict[str, int]:
    def count(s: SourceDataset) -> int:
        return stored_rows(spark, source_path(source_dir, s.file_name), frames[s.dataset].schema).first()[0]

    return run_concurrently({s.dataset: (lambda s=s: count(s)) for s in REQUIRED_SOURCES})


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file_name, dataset, row_count`` for the four required files."""
    counts = _row_counts(spark, source_dir, scan_sources(spark, source_dir))
    rows = [(s.file_name, s.dataset, counts[s.dataset]) for s in REQUIRED_SOURCES]
    return spark.createDataFrame(rows, "file_name string, dataset string, row_count long")


def classify_files(file_names: DataFrame) -> DataFrame:
    """Dataset and domain of each ``file_name``: known files from the fixed list, others by stem."""
    known = guarded_broadcast(
        file_names.sparkSession.createDataFrame(
            [(s.file_name, s.dataset, s.domain) for s in REQUIRED_SOURCES],
            "_known string, _dataset string, _domain string",
        )
    )
    stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    return file_names.join(known, F.col("file_name") == F.col("_known"), "left").select(
        "file_name",
        F.coalesce(F.col("_dataset"), stem).alias("dataset"),
        F.coalesce(F.col("_domain"), F.lit(UNKNOWN_DOMAIN)).alias("domain"),
    )


def classify_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each Parquet file (or Parquet folder) directly in ``source_dir`` with its dataset and domain."""
    names = [n for n in list_names(spark, source_dir) if n.endswith(".parquet")]
    return classify_files(spark.createDataFrame([(n,) for n in names], "file_name string"))


def leaf_columns(schema: StructType) -> list[str]:
    """Parquet leaf column names in schema order; nested fields are named without their parent."""
    out: list[str] = []
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            out.extend(leaf_columns(field.dataType))
        else:
            out.append(field.name)
    return out


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per required dataset: file, dataset, domain, rows, leaf column count and names, sorted by file name."""
    frames = scan_sources(spark, source_dir)
    counts = _row_counts(spark, source_dir, frames)
    leaves = {name: leaf_columns(df.schema) for name, df in frames.items()}
    rows = [
        (s.file_name, s.dataset, s.domain, counts[s.dataset], len(leaves[s.dataset]), leaves[s.dataset])
        for s in sorted(REQUIRED_SOURCES, key=lambda s: s.file_name)
    ]
    return spark.createDataFrame(
        rows, "file_name string, dataset string, domain string, row_count long, column_count long, columns array<string>"
    )


def row_values(fields: Iterable[StructField], parent: str = "") -> list[Column]:
    """Values that are equal for two rows only if all columns are.

    A flag tells NULL from any value, also for a struct and its fields. Numbers
    with fractions count as text, which tells 0.0 from -0.0.
    """
    out = []
    for field in fields:
        name = f"{parent}`{field.name}`"
        value = F.col(name)
        out.append(value.isNull())
        if isinstance(field.dataType, StructType):
            out += row_values(field.dataType.fields, f"{name}.")
        else:
            out.append(value.cast("string") if isinstance(field.dataType, FractionalType) else value)
    return out


def checksum_metrics(df: DataFrame) -> list[Column]:
    values = row_values(df.schema.fields)
    return [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")).alias(f"hashes_{i}") for i in range(2)]


def checksum_of(metrics: Mapping) -> str:
    """Number of rows and both sums of hashes, as observed or aggregated."""
    return ":".join(str(metrics[name] or 0) for name in ("rows", "hashes_0", "hashes_1"))


def land_run(
    spark: SparkSession, source_dir: str, landing_root: str, run_id: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write every dataset, rows unchanged, to ``<landing_root>/<folder>/<dataset>/<file_name>``.

    The folder is named after the run unless given. Refuses one that already exists. Returns the landing manifest:
    the profile columns plus ``run_id``, the landing path relative to the root, the copy's ``byte_size`` and the
    ``checksum`` of the source rows.
    """
    frames = scan_sources(spark, source_dir)
    run_id = run_id or new_run_id()
    folder = folder or run_id
    run_dir = posixpath.join(landing_root.rstrip("/"), folder)
    if path_exists(spark, run_dir):
        raise LandingError(f"run directory exists already: {run_dir}")

    def land(s: SourceDataset) -> tuple:
        relative = posixpath.join(folder, s.dataset, s.file_name)
        path = posixpath.join(landing_root.rstrip("/"), relative)
        landed = write_observed(frames[s.dataset], path, *checksum_metrics(frames[s.dataset]))
        leaves = leaf_columns(frames[s.dataset].schema)
        return (
            s.file_name, s.dataset, s.domain, landed["rows"], len(leaves), leaves, run_id, relative, byte_size(spark, path), checksum_of(landed)
        )

    landed = run_concurrently({s.dataset: (lambda s=s: land(s)) for s in REQUIRED_SOURCES})
    rows = [landed[s.dataset] for s in REQUIRED_SOURCES]
    manifest = spark.createDataFrame(
        rows,
        "file_name string, dataset string, domain string, row_count long, column_count long, "
        "columns array<string>, run_id string, landing_path string, byte_size long, checksum string",
    )
    return manifest.orderBy("file_name")


def load_raw(spark: SparkSession, manifest: list[dict], landing_root: str, store: TableStore) -> DataFrame:
    """Replace ``raw.<dataset>`` with the landed rows of one run, unchanged.

    Fails before replacing any table when the manifest is empty, a landed path
    is missing, or landed rows differ from those of the source by their checksum,
    which is taken while they are written. Returns ``dataset, rows_loaded, run_id``.
    """
    if not manifest:
        raise LandingError("the landing manifest is empty")
    paths = {m["dataset"]: posixpath.join(landing_root.rstrip("/"), m["landing_path"]) for m in manifest}
    absent = sorted(p for p in paths.values() if not path_exists(spark, p))
    if absent:
        raise LandingError("landed paths missing: " + ", ".join(absent))

    def stage(dataset: str) -> tuple:
        landed = spark.read.parquet(paths[dataset])
        return store.stage(RAW_LAYER, dataset, landed, *checksum_metrics(landed))

    staged = run_concurrently({m["dataset"]: (lambda m=m: stage(m["dataset"])) for m in manifest})
    differing = sorted(m["dataset"] for m in manifest if checksum_of(staged[m["dataset"]][1]) != m["checksum"])
    if differing:
        raise LandingError("landed rows differ from the source: " + ", ".join(differing))
    for dataset, (layout, _) in staged.items():
        store.publish(RAW_LAYER, dataset, layout)
    rows = [(m["dataset"], staged[m["dataset"]][0].rows, m["run_id"]) for m in manifest]
    return spark.createDataFrame(rows, "dataset string, rows_loaded long, run_id string")


def row_differences(source: DataFrame, copy: DataFrame) -> tuple[int, int]:
    """How many rows of ``source`` lack a counterpart in ``copy``, and the reverse; equal rows pair up one by one."""
    sides = [df.select(F.struct(*row_values(df.schema.fields)).alias("row"), F.lit(sign).alias("sign")) for df, sign in ((source, 1), (copy, -1))]
    left = sides[0].union(sides[1]).groupBy("row").agg(F.sum("sign").alias("left"))
    missing, extra = left.agg(F.sum(F.greatest("left", F.lit(0))), F.sum(F.greatest(-F.col("left"), F.lit(0)))).first()
    return missing or 0, extra or 0


def verify_copies(sources: Mapping[str, DataFrame], manifest: list[dict], layer: str, copies: Mapping[str, DataFrame]) -> list[dict]:
    """``layer, dataset, row_count, missing_rows, extra_rows, status`` of each copy of a landed dataset.

    Copies whose checksum is that of the source are equal. Only others are
    compared row by row.
    """

    def verify(m: dict) -> dict:
        source, copy = sources[m["dataset"]], copies[m["dataset"]]
        found = copy.agg(F.count(F.lit(1)).alias("rows"), *checksum_metrics(copy)).first()
        missing, extra = (0, 0) if checksum_of(found) == m["checksum"] else row_differences(source, copy)
        return {
            "layer": layer, "dataset": m["dataset"], "row_count": found["rows"], "missing_rows": missing, "extra_rows": extra,
            "status": "failed" if missing or extra else "ok",
        }

    return list(run_concurrently({m["dataset"]: (lambda m=m: verify(m)) for m in manifest}).values())
