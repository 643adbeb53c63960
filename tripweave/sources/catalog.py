"""The source datasets of the travel feed and how to read them.

A source folder holds one Parquet file (or directory) per dataset. Library
code always receives the folder as an argument.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SourceDataset:
    file_name: str
    dataset: str
    domain: str


# The four required source files with their dataset names and domains.
REQUIRED_SOURCES = (
    SourceDataset("airport_reference.parquet", "airport_reference", "reference"),
    SourceDataset("provider.parquet", "provider", "reference"),
    SourceDataset("booking.parquet", "booking", "fact"),
    SourceDataset("flight_search.parquet", "search", "fact"),
)

UNKNOWN_DOMAIN = "unknown"

SOURCE_BY_DATASET = {s.dataset: s for s in REQUIRED_SOURCES}


def source_path(source_dir: str, file_name: str) -> str:
    return posixpath.join(source_dir.rstrip("/"), file_name)


# A fact table arriving in fewer read splits than the cluster has task slots
# (a few large files with few row groups) is spread round-robin before the
# per-row typing work, if it is at least this large. A table with enough
# splits, the normal case for large inputs, is left as read.
MIN_SPREAD_BYTES = 4 * 1024 * 1024


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` spread over all task slots when it is large but read in too few splits.

    With ``by`` (a unique id taken on the scan) rows are hash-partitioned on
    it, so a recomputed partition receives exactly the same rows. Without it
    they are dealt round-robin, which Spark keeps repeatable by sorting each
    input partition first.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= slots:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size < MIN_SPREAD_BYTES:
        return df
    return df.repartition(slots, F.col(by)) if by else df.repartition(slots)


def read_source(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """Read one of the four source datasets by its dataset name (``search`` is ``flight_search.parquet``)."""
    return spark.read.parquet(source_path(source_dir, SOURCE_BY_DATASET[dataset].file_name))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(source_path(source_dir, f"{name}.parquet"))
