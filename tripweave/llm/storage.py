"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.session import fresh_workspace


def materialized(df: DataFrame, kind: str, **options: str) -> DataFrame:
    """``df`` written once to the shared workspace and read back.

    Later steps read the table instead of running its plan again, also after
    an executor is lost, and see the same rows each time.
    """
    path = fresh_workspace(df.sparkSession, kind)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Together these name one row of a stored table, whatever its own columns hold.
ROW_ID = ["row_file", "row_index"]


def with_row_ids(df: DataFrame, kind: str) -> DataFrame:
    """A stored table with ``ROW_ID``: each row's file and place in it, the same in every read.

    Rows that do not come from files are stored first.
    """
    place = dict(zip(ROW_ID, [F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")]))
    try:
        return df.withColumns(place)
    except AnalysisException:
        return materialized(df, kind).withColumns(place)


def one_row_a_task(df: DataFrame, key: str) -> DataFrame:
    """A small table of large pieces of work, such as files, with about one row in each partition.

    Spark would merge such a table into one partition for its few bytes. It
    keeps a number of partitions that is given, and ranges deal unique keys evenly.
    """
    return df.repartitionByRange(max(df.count(), 1), key)
