"""Clean tables kept current as feed rows stream in.

Per key, Spark's state store keeps the newest version seen so far
(``max_by`` over the feed's version order, content breaking ties), whatever
order rows arrive in. Every micro-batch emits the keys whose newest version
changed; the sink publishes a key while its newest version breaks no rule and
withdraws it when a newer invalid version arrives. After the whole feed has
arrived the table equals the batch clean table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.curate import newest_first_key
from tripweave.plans import staging
from tripweave.plans.staging import QUALITY_REASON, FeedSpec
from tripweave.session import fresh_workspace
from tripweave.streaming.feeds import ChangelogSink, feed_stream, run_to_end

BOOKING_CLEAN_DDL = (
    "booking_id string, request_id string, provider_id bigint, origin string, destination string, "
    "departure_date date, return_date date, direction_type string, direction_type_from_flag string, "
    "currency string, total double, created_at timestamp, updated_at timestamp, is_one_way bigint, "
    "status_code bigint"
)
SEARCH_CLEAN_DDL = (
    "environment string, origin string, destination string, departure_date date, return_date date, "
    "direction_type string, direction_type_expected string, locale string, market string, "
    "selected_currency string, request_id string, session_id string, user_id string, created_at timestamp, "
    "passenger_adult bigint, passenger_child bigint, passenger_infant bigint, cheapest_price double, "
    "flight_count bigint, price_currency string"
)


def latest_versions(annotated: DataFrame, spec: FeedSpec) -> DataFrame:
    """Streaming (or batch) newest version per key, with its rule outcome."""
    payload = [c for c in (*spec.columns, QUALITY_REASON) if c != spec.key]
    order = newest_first_key(spec.order, spec.tiebreak[:-1])
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_winner")
    return annotated.groupBy(spec.key).agg(winner).select(
        spec.key, *[F.col("_winner").getField(c).alias(c) for c in payload]
    )


def start_clean_stream(feed: DataFrame, spec: FeedSpec, sink: ChangelogSink, checkpoint: str, once: bool = True):
    """Start the stream that keeps ``spec``'s clean table current in ``sink``."""
    changes = latest_versions(spec.annotate(feed), spec)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.select(*spec.columns, QUALITY_REASON), batch_id, F.col(QUALITY_REASON).isNotNull())

    writer = changes.writeStream.outputMode("update").foreachBatch(publish)
    if once:
        return run_to_end(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def clean_stream_job(spark: SparkSession, source_dir: str, spec: FeedSpec, ddl: str, root: str | None = None) -> DataFrame:
    root = root or fresh_workspace(spark, f"{spec.name}-clean-stream")
    sink = ChangelogSink(posixpath.join(root, "table"), [spec.key])
    start_clean_stream(feed_stream(spark, source_dir, spec.name), spec, sink, posixpath.join(root, "checkpoint"))
    return sink.current(spark, ddl)


def search_clean_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the search feed into a continuously maintained clean search table."""
    return clean_stream_job(spark, source_dir, staging.SEARCH, SEARCH_CLEAN_DDL)


def booking_clean_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the booking feed into a continuously maintained clean booking table."""
    return clean_stream_job(spark, source_dir, staging.BOOKING, BOOKING_CLEAN_DDL)
