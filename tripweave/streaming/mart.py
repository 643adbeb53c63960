"""The booking mart kept current as bookings and searches stream in.

Both feeds arrive in one query as a tagged union. Every micro-batch:

1. adds its rows, as they are, to the stored versions of bookings and searches;
2. finds the affected bookings: those with a new version, and those whose
   request id got a new search version;
3. rebuilds the mart rows of exactly those bookings from the newest of all stored
   versions (a late, older version never wins) and the static dimensions, and
   publishes them keyed by booking id. A booking that is no longer clean is
   withdrawn.

A batch thus writes and shuffles about as much as it brings, however many versions
are stored. Now and then some batches' versions are folded into the newest per key.

A replayed batch recomputes the same result: versions that are stored twice
change nothing, and the batch's changes overwrite their own sink folder.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.curate import latest_per_key
from tripweave.operators.key_sets import KeySet
from tripweave.operators.tables import Layout, TableStore, stored_once
from tripweave.plans import mart, staging
from tripweave.plans.staging import QUALITY_REASON, FeedSpec
from tripweave.session import fresh_workspace
from tripweave.sources.catalog import read_source
from tripweave.streaming.feeds import ChangelogSink, feed_stream, run_to_end

STATE = "state"
VERSIONS = "versions"
# Batches whose versions are stored apart.
MAX_PARTS = 32


def _tagged(feed: DataFrame, spec: FeedSpec, own: str, other_ddl: str) -> DataFrame:
    annotated = spec.annotate(feed)
    row = F.struct(*[F.col(c) for c in (*spec.columns, QUALITY_REASON)])
    other = F.lit(None).cast(f"struct<{other_ddl}>")
    if own == "booking":
        return annotated.select(F.lit(own).alias("kind"), row.alias("booking"), other.alias("search"))
    return annotated.select(F.lit(own).alias("kind"), other.alias("booking"), row.alias("search"))


def _struct_ddl(spark: SparkSession, spec: FeedSpec, sample: DataFrame) -> str:
    typed = spec.annotate(sample.limit(0))
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in typed.schema.fields)


def _versions(rows: DataFrame, kind: str) -> DataFrame:
    return rows.where(F.col("kind") == kind).select(f"{kind}.*")


def _newest(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    return latest_per_key(rows, [spec.key], spec.order, tiebreak=spec.tiebreak[:-1])


def _fold(store: TableStore, layout: Layout) -> Layout:
    """Replace the latest parts of ``layout`` by one with the newest version per key, if there are too many.

    At least half of them are folded, and older ones as long as they aren't larger
    than all that follow, so a version is rewritten a few times at most.
    """
    parts = layout.parts
    if len(parts) <= MAX_PARTS:
        return layout
    start = len(parts) - MAX_PARTS // 2
    while start and parts[start - 1].rows <= sum(p.rows for p in parts[start:]):
        start -= 1
    rows = store.read_parts(STATE, VERSIONS, replace(layout, parts=parts[start:]))
    bookings = _newest(_versions(rows, "booking"), staging.BOOKING)
    searches = _newest(_versions(rows, "search"), staging.SEARCH)
    tagged = [df.select(F.lit(kind).alias("kind"), F.struct(*df.columns).alias(kind)) for kind, df in (("booking", bookings), ("search", searches))]
    added, _ = store.stage(STATE, VERSIONS, tagged[0].unionByName(tagged[1], allowMissingColumns=True))
    return replace(layout, parts=parts[:start] + added.parts)


def add_versions(store: TableStore, batch: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Store the rows of ``batch``; returns them, those stored before (None: none) and the number of new ones."""
    before = store.layout(STATE, VERSIONS)
    added, _ = store.stage(STATE, VERSIONS, batch)
    after = _fold(store, added if before is None else replace(before, parts=before.parts + added.parts))
    store.publish(STATE, VERSIONS, after)
    earlier = None if before is None else store.read_parts(STATE, VERSIONS, before)
    return store.read_parts(STATE, VERSIONS, added), earlier, added.rows


def affected_versions(added: DataFrame, earlier: DataFrame | None, rows: int) -> DataFrame:
    """All versions of the bookings that ``added`` may change, by a version of their own or of their search."""
    bookings = _versions(added, "booking")
    if earlier is None:
        return bookings
    earlier_bookings = _versions(earlier, "booking")
    requests = _versions(added, "search").select("request_id").where(F.col("request_id").isNotNull())
    searched = KeySet.of(requests, rows).likely(earlier_bookings, "request_id").join(requests, "request_id", "left_semi")
    keys = stored_once(bookings.unionByName(searched).select(F.col(mart.MART_KEY).alias("_key")).distinct(), "affected-bookings")
    likely = KeySet.of(keys, keys.count()).likely(bookings.unionByName(earlier_bookings), mart.MART_KEY)
    return likely.join(keys, F.col(mart.MART_KEY).eqNullSafe(F.col("_key")), "left_semi")


def start_mart_stream(
    spark: SparkSession,
    booking_feed: DataFrame,
    search_feed: DataFrame,
    provider_clean: DataFrame,
    airport_clean: DataFrame,
    root: str,
):
    booking_ddl = _struct_ddl(spark, staging.BOOKING, booking_feed)
    search_ddl = _struct_ddl(spark, staging.SEARCH, search_feed)
    tagged = _tagged(booking_feed, staging.BOOKING, "booking", search_ddl).unionByName(
        _tagged(search_feed, staging.SEARCH, "search", booking_ddl)
    )
    store = TableStore(spark, posixpath.join(root, "state"))
    sink = ChangelogSink(posixpath.join(root, "table"), [mart.MART_KEY])

    def process(batch: DataFrame, batch_id: int) -> None:
        added, earlier, rows = add_versions(store, batch)
        bookings = _newest(affected_versions(added, earlier, rows), staging.BOOKING).persist()
        searches = _versions(added if earlier is None else added.unionByName(earlier), "search")
        clean_bookings = bookings.where(F.col(QUALITY_REASON).isNull()).select(*staging.BOOKING.columns)
        requested = KeySet.of(clean_bookings.select("request_id").where(F.col("request_id").isNotNull()), bookings.count())
        clean_searches = _newest(requested.likely(searches, "request_id"), staging.SEARCH).where(F.col(QUALITY_REASON).isNull())
        changes = mart.booking_enriched(
            clean_bookings, clean_searches.select(*staging.SEARCH.columns), provider_clean, airport_clean
        ).withColumn("_gone", F.lit(False))
        gone = bookings.where(F.col(QUALITY_REASON).isNotNull()).select(
            *[(F.col(c) if c == mart.MART_KEY else F.lit(None)).cast(changes.schema[c].dataType).alias(c) for c in mart.MART_COLUMNS],
            F.lit(True).alias("_gone"),
        )
        sink.write_batch(changes.unionByName(gone), batch_id, F.col("_gone"))
        bookings.unpersist()

    writer = tagged.writeStream.outputMode("append").foreachBatch(process)
    run_to_end(writer, posixpath.join(root, "checkpoint"))
    return sink


def booking_mart_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the booking mart current from the live booking and search feeds and static dimensions."""
    root = fresh_workspace(spark, "mart-stream")
    sink = start_mart_stream(
        spark,
        feed_stream(spark, source_dir, "booking"),
        feed_stream(spark, source_dir, "search"),
        staging.provider_clean(read_source(spark, source_dir, "provider")),
        staging.airport_reference_clean(read_source(spark, source_dir, "airport_reference")),
        root,
    )
    return sink.current(spark, mart.MART_DDL)
