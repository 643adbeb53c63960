"""Jobs that publish the mart into one that an earlier run left behind.

The earlier mart, ``mart_prior`` in the source folder, becomes the first version
of the stored mart in a fresh workspace; the job then works on that store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators.tables import TableStore
from tripweave.plans.mart import MART_COLUMNS
from tripweave.plans.mart_sql import MART_CTE
from tripweave.plans import mart_changes, pipeline
from tripweave.session import fresh_workspace
from tripweave.sources.catalog import read_table
from tripweave.sources.ingest import scan_sources


def seeded_store(spark: SparkSession, sf_dir: str) -> TableStore:
    store = TableStore(spark, fresh_workspace(spark, "mart-target"))
    store.replace(pipeline.MART, pipeline.MART_TABLE, read_table(spark, sf_dir, "mart_prior"))
    return store


def ensure_mart_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_changes.ensure_mart_table(spark, seeded_store(spark, sf_dir))


def booking_enriched_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = seeded_store(spark, sf_dir)
    return mart_changes.upsert_mart(spark, store, mart_changes.fresh_mart(spark, sf_dir))


def transform_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = seeded_store(spark, sf_dir)
    return pipeline.transform(spark, scan_sources(spark, sf_dir), store, pipeline.UPSERT)


# The target holds mart_prior: every stored row, unchanged.
ENSURE_MART_TABLE_SQL = "SELECT * FROM mart_prior"

# The merged mart: matched target rows take the source row, new source rows are added.
BOOKING_ENRICHED_UPSERT_SQL = MART_CTE + """
SELECT """ + ", ".join(
    f"CASE WHEN s.booking_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in MART_COLUMNS
) + """
FROM mart_prior t LEFT JOIN m s ON t.booking_id = s.booking_id
UNION ALL
SELECT * FROM m
WHERE booking_id IS NULL OR booking_id NOT IN (SELECT booking_id FROM mart_prior WHERE booking_id IS NOT NULL)
"""
