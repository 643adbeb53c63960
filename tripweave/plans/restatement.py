"""What later versions of bookings changed in results that were already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import utc_date
from tripweave.operators.curate import latest_per_key
from tripweave.plans import staging
from tripweave.sources.catalog import read_source, read_table


def _month(at: str | Column) -> Column:
    return F.trunc(utc_date(at), "month")


def revenue_restatement(bookings: DataFrame) -> DataFrame:
    """Per month and currency, bookings and revenue as known when the month closed and as known now.

    ``bookings`` are typed rows with their ``quality_reason``. A row is known
    from its last update, or else its creation. Of each booking only the newest
    version that became known in each month is kept, which leaves at most one
    row per month of its history; the version that was current when a month
    closed is one of them.
    """
    spec = staging.BOOKING
    key, order = spec.key, [*spec.order, *spec.tiebreak[:-1]]
    known = F.coalesce(_month(F.coalesce(*spec.order)), F.lit("0001-01-01").cast("date"))
    rows = bookings.select(*spec.columns, staging.QUALITY_REASON).withColumn("_known", known)
    newest = latest_per_key(rows, [key, "_known"], spec.order, spec.tiebreak[:-1])
    version = F.struct(
        F.struct(*order).alias("order"), F.col("_known").alias("known"), _month("created_at").alias("month"),
        "currency", F.when(~F.isnan("total"), F.col("total")).alias("total"), staging.QUALITY_REASON,
    )
    history = newest.groupBy(key).agg(F.collect_list(version).alias("versions"))
    counted = history.select("versions", F.explode("versions").alias("v")).where(
        F.col("v.month").isNotNull() & F.col(f"v.{staging.QUALITY_REASON}").isNull()
    )
    newer = lambda x: x["order"] > F.col("v.order")
    closing = (F.col("v.known") <= F.col("v.month")) & ~F.exists("versions", lambda x: newer(x) & (x["known"] <= F.col("v.month")))
    current = ~F.exists("versions", newer)
    sides = counted.select("v.month", "v.currency", "v.total", closing.alias("closing"), current.alias("current"))
    sums = []
    for side in ("closing", "current"):
        sums.append(F.count_if(side).alias(f"{side}_bookings"))
        sums.append(F.coalesce(F.sum(F.when(F.col(side), F.col("total"))), F.lit(0.0)).alias(f"{side}_revenue"))
    return sides.where("closing OR current").groupBy("month", "currency").agg(*sums)


def stale_mart_bookings(mart: DataFrame, newest_bookings: DataFrame) -> DataFrame:
    """Bookings of a stored mart that are no longer clean, and why.

    ``newest_bookings`` has the newest version of every booking with its
    ``quality_reason``. An upsert only adds and updates, so it leaves these rows.
    """
    stored = mart.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.count(F.lit(1)).alias("mart_rows"))
    newest = newest_bookings.select(F.col("booking_id").alias("_id"), F.col(staging.QUALITY_REASON).alias("reason"))
    return (
        stored.join(newest, F.col("booking_id") == F.col("_id"), "left")
        .where(F.col("_id").isNull() | F.col("reason").isNotNull())
        .select("booking_id", "mart_rows", F.when(F.col("_id").isNull(), F.lit("gone")).otherwise(F.lit("rejected")).alias("cause"), "reason")
    )


# -------------------------------------------------------------- query jobs


def revenue_restatement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's booking revenue changed after the month closed."""
    return revenue_restatement(staging.annotate_booking(read_source(spark, source_dir, "booking")))


def stale_mart_bookings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings that the earlier mart still shows although the feed no longer backs them."""
    return stale_mart_bookings(read_table(spark, source_dir, "mart_prior"), staging.booking_latest_query(spark, source_dir))
