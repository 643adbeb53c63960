"""Keyed changes between the stored booking mart and a freshly built one.

The stored mart is the target of the keyed upsert; these queries show what a
merge would do before it runs, and how much the matched rows changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators.tables import TableStore, column_diff, upsert, upsert_preview
from tripweave.plans import mart
from tripweave.plans.pipeline import MART, MART_TABLE, mart_schema
from tripweave.sources.catalog import read_table


def fresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.booking_enriched_query(spark, source_dir)


def upsert_preview_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update, insert or keep for every booking id of the existing (``mart_prior``) and fresh marts."""
    return upsert_preview(read_table(spark, source_dir, "mart_prior"), fresh_mart(spark, source_dir), mart.MART_KEY)


def mart_diff_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart column, how many matched bookings changed between the existing and fresh marts."""
    return column_diff(read_table(spark, source_dir, "mart_prior"), fresh_mart(spark, source_dir), mart.MART_KEY)


def ensure_mart_table(spark: SparkSession, store: TableStore) -> DataFrame:
    """The stored mart, created empty with the 35-column schema only if absent."""
    return store.ensure(MART, MART_TABLE, mart_schema(spark))


def upsert_mart(spark: SparkSession, store: TableStore, source: DataFrame) -> DataFrame:
    """Merge ``source`` into the stored mart, write it as a new version and return it."""
    upsert(store, MART, MART_TABLE, source, mart.MART_KEY, mart_schema(spark))
    return store.read(MART, MART_TABLE)
