"""The booking mart: each clean booking joined to its search, provider and airports.

The search join is fact-to-fact and shuffles both sides on the request id, so
that adaptive execution can split the bookings of a hot id. The provider
and airport dimensions are broadcast after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.enrich import has_at_most, lookup, DEFAULT_MAX_BROADCAST_ROWS
from tripweave.plans import staging
from tripweave.sources.catalog import read_source

MART_COLUMNS = (
    "booking_id", "request_id", "provider_id", "provider_name", "provider_slug",
    "provider_is_active", "origin_airport_code", "origin_city", "origin_country_code",
    "origin_timezone", "destination_airport_code", "destination_city",
    "destination_country_code", "destination_timezone", "departure_date", "return_date",
    "direction_type", "direction_type_from_flag", "currency", "total", "market", "locale",
    "environment", "session_id", "user_id", "selected_currency", "search_price_currency",
    "search_cheapest_price", "search_flight_count", "passenger_adult", "passenger_child",
    "passenger_infant", "booking_created_at", "booking_updated_at", "search_created_at",
)
MART_KEY = "booking_id"

MART_DDL = (
    "booking_id string, request_id string, provider_id bigint, provider_name string, "
    "provider_slug string, provider_is_active bigint, origin_airport_code string, "
    "origin_city string, origin_country_code string, origin_timezone string, "
    "destination_airport_code string, destination_city string, "
    "destination_country_code string, destination_timezone string, departure_date date, "
    "return_date date, direction_type string, direction_type_from_flag string, "
    "currency string, total double, market string, locale string, environment string, "
    "session_id string, user_id string, selected_currency string, "
    "search_price_currency string, search_cheapest_price double, search_flight_count bigint, "
    "passenger_adult bigint, passenger_child bigint, passenger_infant bigint, "
    "booking_created_at timestamp, booking_updated_at timestamp, search_created_at timestamp"
)

# Search columns carried into the mart, search name -> mart name.
SEARCH_MART_COLUMNS = {
    "market": "market",
    "locale": "locale",
    "environment": "environment",
    "session_id": "session_id",
    "user_id": "user_id",
    "selected_currency": "selected_currency",
    "price_currency": "search_price_currency",
    "cheapest_price": "search_cheapest_price",
    "flight_count": "search_flight_count",
    "passenger_adult": "passenger_adult",
    "passenger_child": "passenger_child",
    "passenger_infant": "passenger_infant",
    "created_at": "search_created_at",
}
PROVIDER_MART_COLUMNS = {
    "provider_name": "provider_name",
    "provider_slug": "provider_slug",
    "is_active": "provider_is_active",
}


def airport_columns(prefix: str) -> dict[str, str]:
    return {
        "city": f"{prefix}_city",
        "country_code": f"{prefix}_country_code",
        "timezone": f"{prefix}_timezone",
    }


def booking_enriched(
    booking_clean: DataFrame,
    search_clean: DataFrame,
    provider_clean: DataFrame,
    airport_reference_clean: DataFrame,
) -> DataFrame:
    """The 35-column mart. Every clean booking stays; a missing match gives NULLs."""
    # The clean searches come out of an aggregate that is already partitioned by
    # request_id. As an expression, the key gets a shuffle of its own, without
    # which adaptive execution does not split skewed partitions.
    searches = search_clean.select(
        F.concat("request_id", F.lit("")).alias("_search_request_id"),
        *[F.col(src).alias(dst) for src, dst in SEARCH_MART_COLUMNS.items()],
    )
    bookings = booking_clean.withColumnRenamed("created_at", "booking_created_at").withColumnRenamed(
        "updated_at", "booking_updated_at"
    )
    joined = bookings.join(searches, bookings["request_id"] == searches["_search_request_id"], "left")
    provider_small = has_at_most(provider_clean, DEFAULT_MAX_BROADCAST_ROWS)
    airport_small = has_at_most(airport_reference_clean, DEFAULT_MAX_BROADCAST_ROWS)
    joined = lookup(joined, provider_clean, "provider_id", "provider_id", PROVIDER_MART_COLUMNS, small=provider_small)
    joined = lookup(joined, airport_reference_clean, "origin", "airport_code", airport_columns("origin"), small=airport_small)
    joined = lookup(
        joined, airport_reference_clean, "destination", "airport_code", airport_columns("destination"), small=airport_small
    )
    joined = joined.withColumn("origin_airport_code", F.col("origin")).withColumn(
        "destination_airport_code", F.col("destination")
    )
    return joined.select(*MART_COLUMNS)


def clean_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four clean tables the mart is built from, straight from the source folder."""
    return {
        "booking_clean": staging.clean_table(read_source(spark, source_dir, "booking"), staging.BOOKING),
        "search_clean": staging.clean_table(read_source(spark, source_dir, "search"), staging.SEARCH),
        "provider_clean": staging.provider_clean(read_source(spark, source_dir, "provider")),
        "airport_reference_clean": staging.airport_reference_clean(
            read_source(spark, source_dir, "airport_reference")
        ),
    }


def booking_enriched_from(tables: dict[str, DataFrame]) -> DataFrame:
    return booking_enriched(
        tables["booking_clean"], tables["search_clean"], tables["provider_clean"], tables["airport_reference_clean"]
    )


def booking_enriched_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking mart built from the raw source tables."""
    return booking_enriched_from(clean_inputs(spark, source_dir))
