"""Staging tables of the travel feed: typing, rules and the clean/reject split.

Each raw fact table goes through the same stages:

1. ``type_*``: one narrow projection that casts, trims, upper-cases, parses
   dates strictly and converts nanosecond instants. Unlisted raw columns
   are dropped, so column pruning reaches the Parquet scan.
2. ``annotate_*``: the first failing row rule as ``quality_reason``.
3. ranking per key, newest first (see ``tripweave.operators.curate``).
4. the split: a key's newest row is clean when it breaks no rule; every
   other row is a reject with one reason. Dedup comes before validation,
   so an older valid version is never promoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tripweave.functions import (
    direction_from_flag,
    direction_from_return,
    epoch_nanos_to_timestamp,
    first_failed_rule,
    invalid_code,
    normalize_code,
    normalize_label,
    safe_date,
)
from tripweave.functions.rules import Rule
from tripweave.operators.curate import (
    IS_LATEST,
    ROW_ID,
    clean_rows,
    flag_latest,
    latest_per_key,
    rank_versions_by_slice,
    reject_rows,
    with_row_id,
)
from tripweave.operators.key_sets import flag_repeated
from tripweave.sources.catalog import read_source, spread

QUALITY_REASON = "quality_reason"
REJECT_REASON = "reject_reason"
REJECTED_AT = "rejected_at_utc"
SUPERSEDED = "duplicate_not_latest"

# From so many rows on, finding the keys that occur once costs less than shuffling their rows.
MANY_ROWS = 1_000_000

BOOKING_KEY = "booking_id"
BOOKING_ORDER = ("updated_at", "created_at")
SEARCH_KEY = "request_id"
SEARCH_ORDER = ("created_at", "session_id")

BOOKING_COLUMNS = (
    "booking_id", "request_id", "provider_id", "origin", "destination", "departure_date",
    "return_date", "direction_type", "direction_type_from_flag", "currency", "total",
    "created_at", "updated_at", "is_one_way", "status_code",
)
SEARCH_COLUMNS = (
    "environment", "origin", "destination", "departure_date", "return_date", "direction_type",
    "direction_type_expected", "locale", "market", "selected_currency", "request_id",
    "session_id", "user_id", "created_at", "passenger_adult", "passenger_child",
    "passenger_infant", "cheapest_price", "flight_count", "price_currency",
)


def instant(df: DataFrame, name: str) -> Column:
    """A raw instant column as a timestamp: epoch nanoseconds are converted, timestamps pass."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return F.col(name).cast("timestamp")
    return epoch_nanos_to_timestamp(name)


def _carried(raw: DataFrame) -> list[Column]:
    """The row id, when the caller attached one, rides along with the typed columns."""
    return [F.col(ROW_ID)] if ROW_ID in raw.columns else []


# ---------------------------------------------------------------- dimensions


def provider_clean(raw: DataFrame) -> DataFrame:
    """Cast and rename the provider dimension; no trimming, filtering or dedup."""
    return raw.select(
        F.col("id").cast("long").alias("provider_id"),
        F.col("name").cast("string").alias("provider_name"),
        F.col("slug").cast("string").alias("provider_slug"),
        F.col("is_active").cast("long").alias("is_active"),
    )


def airport_reference_clean(raw: DataFrame) -> DataFrame:
    """Normalise the airport and country codes; every row stays, repeats included."""
    return raw.select(
        normalize_code("airport_code").alias("airport_code"),
        F.col("city").cast("string").alias("city"),
        normalize_code("country_code").alias("country_code"),
        F.col("timezone").cast("string").alias("timezone"),
    )


# ------------------------------------------------------------------ bookings


def type_booking(raw: DataFrame) -> DataFrame:
    """The fifteen typed and normalised booking columns."""
    return raw.select(
        F.col("id").cast("string").alias("booking_id"),
        F.col("request_id").cast("string").alias("request_id"),
        F.col("provider_id").cast("long").alias("provider_id"),
        normalize_code("origin").alias("origin"),
        normalize_code("destination").alias("destination"),
        safe_date("departure_date").alias("departure_date"),
        safe_date("return_date").alias("return_date"),
        direction_from_return("return_date").alias("direction_type"),
        direction_from_flag("is_one_way").alias("direction_type_from_flag"),
        normalize_code("currency").alias("currency"),
        F.col("total").cast("double").alias("total"),
        instant(raw, "created_at").alias("created_at"),
        instant(raw, "updated_at").alias("updated_at"),
        F.col("is_one_way").cast("long").alias("is_one_way"),
        F.col("status_code").cast("long").alias("status_code"),
        *_carried(raw),
    )


def booking_rules() -> list[Rule]:
    """Booking rules in precedence order, over typed columns."""
    return [
        ("origin_equals_destination", F.col("origin") == F.col("destination")),
        ("invalid_currency", invalid_code("currency")),
        ("negative_total", F.col("total") < 0),
        ("direction_flag_mismatch", F.col("direction_type") != F.col("direction_type_from_flag")),
        ("invalid_departure_date", F.col("departure_date").isNull()),
    ]


def annotate_booking(raw: DataFrame) -> DataFrame:
    """Typed bookings with the first failing rule as ``quality_reason``, judged row by row."""
    return type_booking(raw).withColumn(QUALITY_REASON, first_failed_rule(booking_rules()))


# ------------------------------------------------------------------ searches


def type_search(raw: DataFrame) -> DataFrame:
    """The twenty typed, flattened and normalised search columns."""
    passengers = F.col("passenger_types")
    price = F.col("price_detay")
    return raw.select(
        F.col("environment").cast("string").alias("environment"),
        normalize_code("origin").alias("origin"),
        normalize_code("destination").alias("destination"),
        safe_date("departure_date").alias("departure_date"),
        safe_date("return_date").alias("return_date"),
        normalize_label("direction_type").alias("direction_type"),
        direction_from_return("return_date").alias("direction_type_expected"),
        F.col("locale").cast("string").alias("locale"),
        normalize_code("market").alias("market"),
        normalize_code("selected_currency").alias("selected_currency"),
        F.col("request_id").cast("string").alias("request_id"),
        F.col("session_id").cast("string").alias("session_id"),
        F.col("user_id").cast("string").alias("user_id"),
        instant(raw, "created_at").alias("created_at"),
        passengers.getField("adult").cast("long").alias("passenger_adult"),
        passengers.getField("child").cast("long").alias("passenger_child"),
        passengers.getField("infant").cast("long").alias("passenger_infant"),
        price.getField("cheapest_price").cast("double").alias("cheapest_price"),
        price.getField("flight_count").cast("long").alias("flight_count"),
        normalize_code(price.getField("currency")).alias("price_currency"),
        *_carried(raw),
    )


def search_rules() -> list[Rule]:
    """Search rules in precedence order, over typed columns."""
    direction = F.col("direction_type")
    return [
        ("origin_equals_destination", F.col("origin") == F.col("destination")),
        ("direction_return_date_mismatch", direction.isNotNull() & (direction != F.col("direction_type_expected"))),
        ("invalid_selected_currency", invalid_code("selected_currency")),
        ("invalid_price_currency", invalid_code("price_currency")),
        ("negative_cheapest_price", F.col("cheapest_price") < 0),
        ("invalid_departure_date", F.col("departure_date").isNull()),
    ]


def annotate_search(raw: DataFrame) -> DataFrame:
    """Typed searches with the first failing rule as ``quality_reason``, judged row by row."""
    return type_search(raw).withColumn(QUALITY_REASON, first_failed_rule(search_rules()))


# ---------------------------------------------------------- table builders


class FeedSpec:
    """Key (typed and as the raw column), version order, typed columns and annotation of one fact feed."""

    def __init__(self, name, key, raw_key, order, columns, annotate):
        self.name = name
        self.key = key
        self.raw_key = raw_key
        self.order = tuple(order)
        self.columns = tuple(columns)
        self.annotate = annotate

    @property
    def tiebreak(self) -> tuple[str, ...]:
        """Columns that settle rows tied on the version order, then the row id.

        Breaking ties on content first makes the choice among differing tied
        rows reproducible; the row id then only separates identical rows.
        """
        rest = tuple(c for c in self.columns if c != self.key and c not in self.order)
        return (*rest, ROW_ID)


BOOKING = FeedSpec("booking", BOOKING_KEY, "id", BOOKING_ORDER, BOOKING_COLUMNS, annotate_booking)
SEARCH = FeedSpec("search", SEARCH_KEY, "request_id", SEARCH_ORDER, SEARCH_COLUMNS, annotate_search)


def annotated_with_ids(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed, annotated rows carrying a row id.

    The id is taken on the scan itself, before any rebalancing shuffle, so a
    recomputed partition always hands out the same ids.
    """
    return spec.annotate(spread(with_row_id(raw), ROW_ID))


def annotated_table(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every raw row typed, with ``quality_reason`` and ``version_rank`` (1 = newest)."""
    hour = F.date_trunc("hour", spec.order[0])
    ranked = rank_versions_by_slice(annotated_with_ids(raw, spec), spec.key, spec.order, hour, tiebreak=spec.tiebreak)
    return ranked.select(*spec.columns, QUALITY_REASON, "version_rank")


def latest_table(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per key (NULL is one key): the newest version, its fault and its version count.

    Rows tied on every column are interchangeable here, so no row id is needed.
    """
    annotated = spec.annotate(spread(raw)).select(*spec.columns, QUALITY_REASON)
    latest = latest_per_key(annotated, [spec.key], spec.order, tiebreak=spec.tiebreak[:-1], count_as="version_count")
    return latest.select(*spec.columns, QUALITY_REASON, "version_count")


def clean_table(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The newest version of each key, if it breaks no rule (one aggregate, no join)."""
    annotated = spec.annotate(spread(raw)).select(*spec.columns, QUALITY_REASON)
    latest = latest_per_key(annotated, [spec.key], spec.order, tiebreak=spec.tiebreak[:-1])
    return latest.where(F.col(QUALITY_REASON).isNull()).select(*spec.columns)


def flag_annotated(annotated: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of ``annotated_with_ids`` flagged as their key's newest version or not."""
    return flag_latest(annotated, [spec.key], spec.order, spec.tiebreak[:-1])


def flagged_table(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every typed row with its rule and whether it is its key's newest version.

    Both halves of the split come from this one ranking. In a table of at least
    ``MANY_ROWS`` rows, only those that may share their key are shuffled to be
    ranked. The others are the newest of their keys as they are.
    """
    rows = raw.count()
    if rows < MANY_ROWS:
        return flag_annotated(annotated_with_ids(raw, spec), spec)
    marked = flag_repeated(spread(with_row_id(raw), ROW_ID), F.col(spec.raw_key).cast("string"), rows, "_shared")
    single = spec.annotate(marked.where(~F.col("_shared"))).withColumn(IS_LATEST, F.lit(True))
    return single.unionByName(flag_annotated(spec.annotate(marked.where("_shared")), spec))


def split_clean(flagged: DataFrame, spec: FeedSpec) -> DataFrame:
    return clean_rows(flagged, QUALITY_REASON, IS_LATEST).select(*spec.columns)


def split_reject(flagged: DataFrame, spec: FeedSpec, rejected_at: Column | None = None) -> DataFrame:
    stamp = rejected_at if rejected_at is not None else F.current_timestamp()
    rejects = reject_rows(flagged, QUALITY_REASON, REJECT_REASON, SUPERSEDED, IS_LATEST)
    return rejects.select(*spec.columns, REJECT_REASON, stamp.cast("timestamp").alias(REJECTED_AT))


def reject_table(raw: DataFrame, spec: FeedSpec, rejected_at: Column | None = None) -> DataFrame:
    """Every raw row not kept as clean, with one reason and one clock reading of the run."""
    return split_reject(flagged_table(raw, spec), spec, rejected_at)


# -------------------------------------------------------------- query jobs


def booking_clean_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current, valid version of every booking."""
    return clean_table(read_source(spark, source_dir, "booking"), BOOKING)


def booking_reject_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking row not kept as clean, with its reason."""
    return reject_table(read_source(spark, source_dir, "booking"), BOOKING)


def booking_annotated_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking row typed, ranked and judged, before the split."""
    return annotated_table(read_source(spark, source_dir, "booking"), BOOKING)


def booking_latest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of every booking, valid or not, with fault and version count."""
    return latest_table(read_source(spark, source_dir, "booking"), BOOKING)


def search_clean_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current, valid version of every search request."""
    return clean_table(read_source(spark, source_dir, "search"), SEARCH)


def search_reject_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every search row not kept as clean, with its reason."""
    return reject_table(read_source(spark, source_dir, "search"), SEARCH)


def search_annotated_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every search row typed, flattened, ranked and judged."""
    return annotated_table(read_source(spark, source_dir, "search"), SEARCH)


def search_latest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of every search request, with fault and version count."""
    return latest_table(read_source(spark, source_dir, "search"), SEARCH)


def provider_clean_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed provider dimension."""
    return provider_clean(read_source(spark, source_dir, "provider"))


def airport_reference_clean_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension with normalised codes."""
    return airport_reference_clean(read_source(spark, source_dir, "airport_reference"))
