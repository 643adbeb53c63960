"""Data-quality reports over the raw feeds and the staging split.

Each report is one or two grouped aggregates; rows are never pulled to the
driver. Reports that need the outcome of every raw row (clean, superseded or
rejected) reuse the one ranking of ``staging.flagged_table``; reports that only
need counts per key use the aggregate-only ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from tripweave.functions import date_text_class, normalize_code, trim_whitespace, utc_date
from tripweave.functions.rules import CURRENCY_CODE_SHAPE
from tripweave.operators.curate import IS_LATEST
from tripweave.operators.enrich import guarded_broadcast
from tripweave.plans import mart, staging
from tripweave.plans.staging import BOOKING, QUALITY_REASON, SEARCH, SUPERSEDED
from tripweave.sources.catalog import REQUIRED_SOURCES, read_source, read_table

CLEAN = "clean"
FEEDS = (BOOKING, SEARCH)


def row_outcome(flagged: DataFrame) -> Column:
    """``clean``, ``duplicate_not_latest`` or the row's own reason code."""
    return (
        F.when(~F.col(IS_LATEST), F.lit(SUPERSEDED))
        .when(F.col(QUALITY_REASON).isNull(), F.lit(CLEAN))
        .otherwise(F.col(QUALITY_REASON))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ split outcomes


def reject_reason_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and outcome, with their share of the raw rows.

    Computed from the newest version of each key alone: every key contributes
    its newest row's outcome once and ``version_count - 1`` superseded rows.
    """
    parts = []
    for spec in FEEDS:
        latest = staging.latest_table(raws[spec.name], spec)
        per_outcome = latest.groupBy(F.coalesce(F.col(QUALITY_REASON), F.lit(CLEAN)).alias("outcome")).agg(
            F.count(F.lit(1)).alias("keys"), F.sum(F.col("version_count") - 1).alias("superseded")
        )
        pairs = per_outcome.select(
            F.explode(
                F.array(
                    F.struct(F.col("outcome").alias("reason"), F.col("keys").alias("n")),
                    F.struct(F.lit(SUPERSEDED).alias("reason"), F.col("superseded").alias("n")),
                )
            ).alias("p")
        )
        parts.append(
            pairs.groupBy(F.col("p.reason").alias("reason"))
            .agg(F.sum("p.n").cast("long").alias("row_count"))
            .where(F.col("row_count") > 0)
            .withColumn("table_name", F.lit(spec.name))
        )
    counts = _union(parts)
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return counts.select(
        "table_name", "reason", F.col("row_count").cast("long"), (F.col("row_count") / total).alias("share")
    )


def reject_rate_daily(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, UTC day of the typed ``created_at`` and outcome."""
    parts = []
    for spec in FEEDS:
        flagged = staging.flagged_table(raws[spec.name], spec)
        parts.append(
            flagged.groupBy(
                F.lit(spec.name).alias("table_name"),
                utc_date("created_at").alias("event_date"),
                row_outcome(flagged).alias("reason"),
            ).agg(F.count(F.lit(1)).alias("row_count"))
        )
    return _union(parts)


def environment_traffic(raw_search: DataFrame) -> DataFrame:
    """Raw searches per UTC day and stored environment, and how many of them are kept clean."""
    flagged = staging.flagged_table(raw_search, SEARCH)
    return flagged.groupBy(
        utc_date("created_at").alias("search_date"), F.col("environment")
    ).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col(IS_LATEST) & F.col(QUALITY_REASON).isNull()).alias("clean"),
    )


# ------------------------------------------------------------- raw profiles


def duplicate_key_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys, superseded versions and exact repeats per raw fact table."""
    parts = []
    for spec, key in ((BOOKING, "id"), (SEARCH, "request_id")):
        raw = raws[spec.name]
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = per_row.groupBy(F.col(key).cast("string").alias("key_text")).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.agg(
                F.sum("rows").cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("rows") > 1).alias("repeated_keys"),
                F.sum("distinct_rows").cast("long").alias("distinct_row_count"),
                F.min_by(
                    F.col("key_text"),
                    F.struct(-F.col("rows"), F.col("key_text").isNull(), F.col("key_text")),
                ).alias("top_key"),
                F.max("rows").cast("long").alias("top_key_rows"),
            ).select(
                F.lit(spec.name).alias("table_name"),
                "row_count",
                "distinct_keys",
                "repeated_keys",
                (F.col("row_count") - F.col("distinct_keys")).alias("surplus_rows"),
                (F.col("row_count") - F.col("distinct_row_count")).alias("exact_repeat_rows"),
                "top_key",
                "top_key_rows",
            )
        )
    return _union(parts)


HOT_KEY_COLUMNS = (("booking", "id"), ("booking", "request_id"), ("search", "request_id"), ("search", "user_id"), ("search", "session_id"))


def hot_key_report(raws: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The ``top`` values with most rows for each key column of the raw fact tables.

    Each column's top rows are taken with a limit, for which a task keeps only
    ``top`` rows at a time; ranking all keys would make it sort every key it counted.
    """
    order = [F.col("rows").desc(), F.col("key_value").asc_nulls_last()]
    parts = []
    for table, column in HOT_KEY_COLUMNS:
        per_key = raws[table].groupBy(F.col(column).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        # Dealing out the few rows keeps one task from counting the keys of several columns.
        hottest = per_key.orderBy(*order).limit(top).repartition("key_value")
        parts.append(hottest.select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "rows"))
    ranked = _union(parts).withColumn("key_rank", F.row_number().over(Window.partitionBy("table_name", "key_column").orderBy(*order)))
    totals = _union(
        [raws[t].agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(t).alias("table_name"), "table_rows") for t in ("booking", "search")]
    )
    return (
        ranked.where(F.col("key_rank") <= top)
        .join(totals, "table_name")
        .select(
            "table_name",
            "key_column",
            F.col("key_rank").cast("int"),
            "key_value",
            "rows",
            (F.col("rows") / F.col("table_rows")).alias("share"),
        )
    )


DATE_COLUMNS = (("booking", "departure_date"), ("booking", "return_date"), ("search", "departure_date"), ("search", "return_date"))


def date_parse_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw date texts per column, classed by whether and how they parse."""
    table_names = {"booking": "booking", "search": "flight_search"}
    parts = [
        raws[t].select(F.lit(f"{table_names[t]}.{c}").alias("source_column"), date_text_class(c).alias("date_class"))
        for t, c in DATE_COLUMNS
    ]
    return _union(parts).groupBy("source_column", "date_class").agg(F.count(F.lit(1)).alias("row_count"))


def currency_code_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Normalised currency values per source column and whether they pass the code rule."""
    parts = [
        raws["booking"].select(F.lit("booking.currency").alias("source_column"), normalize_code("currency").alias("currency")),
        raws["search"].select(
            F.lit("flight_search.selected_currency").alias("source_column"),
            normalize_code("selected_currency").alias("currency"),
        ),
        raws["search"].select(
            F.lit("flight_search.price_detay.currency").alias("source_column"),
            normalize_code(F.col("price_detay").getField("currency")).alias("currency"),
        ),
    ]
    return (
        _union(parts)
        .groupBy("source_column", "currency")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("valid", F.col("currency").rlike(CURRENCY_CODE_SHAPE))
    )


def direction_consistency_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Derived versus stated trip direction over every typed raw row."""
    bookings = staging.type_booking(raws["booking"]).select(
        F.lit("booking").alias("table_name"),
        F.col("direction_type").alias("derived_direction"),
        F.col("direction_type_from_flag").alias("stated_direction"),
        F.col("return_date").isNotNull().alias("return_parsed"),
    )
    searches = staging.type_search(raws["search"]).select(
        F.lit("search").alias("table_name"),
        F.col("direction_type_expected").alias("derived_direction"),
        F.col("direction_type").alias("stated_direction"),
        F.col("return_date").isNotNull().alias("return_parsed"),
    )
    return (
        bookings.unionByName(searches)
        .groupBy("table_name", "derived_direction", "stated_direction", "return_parsed")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _leaf_columns(schema: StructType, prefix: str = "") -> list[tuple[str, object]]:
    out = []
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        if isinstance(field.dataType, StructType):
            out.extend(_leaf_columns(field.dataType, f"{name}."))
        else:
            out.append((name, field.dataType))
    return out


def null_blank_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Missing, blank and NaN values for every column and struct field of the sources.

    One aggregate per table computes all counts in a single scan.
    """
    parts = []
    for source in REQUIRED_SOURCES:
        raw = raws[source.dataset]
        table = source.file_name[: -len(".parquet")]
        columns: list[tuple[str, object]] = []
        for field in raw.schema.fields:
            columns.append((field.name, field.dataType))
            if isinstance(field.dataType, StructType):
                columns.extend(_leaf_columns(field.dataType, f"{field.name}."))
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, (name, dtype) in enumerate(columns):
            col = F.col(name) if "." not in name else F.col(name.split(".")[0]).getField(name.split(".", 1)[1])
            aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
            blank = F.count_if(trim_whitespace(col) == "") if isinstance(dtype, StringType) else F.lit(0).cast("long")
            nan = F.count_if(F.isnan(col)) if isinstance(dtype, (DoubleType, FloatType)) else F.lit(0).cast("long")
            aggs.extend([blank.alias(f"b{i}"), nan.alias(f"x{i}")])
        totals = raw.agg(*aggs)
        parts.append(
            totals.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("column_name"),
                                F.col(f"n{i}").cast("long").alias("null_count"),
                                F.col(f"b{i}").cast("long").alias("blank_count"),
                                F.col(f"x{i}").cast("long").alias("nan_count"),
                            )
                            for i, (name, _) in enumerate(columns)
                        ]
                    )
                ).alias("c"),
                F.col("__rows").alias("row_count"),
            ).select(
                F.lit(table).alias("table_name"),
                "c.column_name",
                "row_count",
                "c.null_count",
                "c.blank_count",
                "c.nan_count",
            )
        )
    return _union(parts)


# Columns each staging job reads from its source, struct fields as parent.field.
EXPECTED_SOURCE_COLUMNS = {
    "provider": ("id", "name", "slug", "is_active"),
    "airport_reference": ("airport_code", "city", "country_code", "timezone"),
    "booking": (
        "id", "request_id", "provider_id", "origin", "destination", "departure_date", "return_date",
        "currency", "total", "created_at", "updated_at", "is_one_way", "status_code",
    ),
    "flight_search": (
        "environment", "origin", "destination", "departure_date", "return_date", "direction_type",
        "locale", "market", "selected_currency", "request_id", "session_id", "user_id", "created_at",
        "passenger_types.adult", "passenger_types.child", "passenger_types.infant",
        "price_detay.cheapest_price", "price_detay.flight_count", "price_detay.currency",
    ),
}


def schema_conformance(spark: SparkSession, raws: dict[str, DataFrame]) -> DataFrame:
    """Stored versus expected source columns: present, missing or extra, with the stored type."""
    rows = []
    for source in REQUIRED_SOURCES:
        table = source.file_name[: -len(".parquet")]
        stored = {name: dtype.simpleString() for name, dtype in _leaf_columns(raws[source.dataset].schema)}
        expected = EXPECTED_SOURCE_COLUMNS[table]
        for name in expected:
            rows.append((table, name, "present" if name in stored else "missing", stored.get(name)))
        for name, dtype in stored.items():
            if name not in expected:
                rows.append((table, name, "extra", dtype))
    return spark.createDataFrame(rows, "table_name string, column_name string, status string, stored_type string")


# ------------------------------------------------------------ clean tables


def return_before_departure(booking_clean: DataFrame, search_clean: DataFrame) -> DataFrame:
    """Clean trips whose return date is before or on the departure date."""
    parts = []
    for name, df in (("booking", booking_clean), ("search", search_clean)):
        both = F.col("return_date").isNotNull() & F.col("departure_date").isNotNull()
        parts.append(
            df.agg(
                F.count_if(both).alias("rows_with_both"),
                F.count_if(F.col("return_date") < F.col("departure_date")).alias("return_before"),
                F.count_if(F.col("return_date") == F.col("departure_date")).alias("same_day"),
            ).select(F.lit(name).alias("table_name"), "rows_with_both", "return_before", "same_day")
        )
    return _union(parts)


def currency_mismatch_report(search_clean: DataFrame) -> DataFrame:
    """Clean searches whose selected currency differs from the shown price's currency."""
    return (
        search_clean.where(
            F.col("selected_currency").isNotNull()
            & F.col("price_currency").isNotNull()
            & (F.col("selected_currency") != F.col("price_currency"))
        )
        .groupBy("selected_currency", "price_currency")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def booking_version_history(raw_booking: DataFrame) -> DataFrame:
    """Per booking id: versions, distinct versions and statuses, time span and clean status."""
    per_row = raw_booking.where(F.col("id").isNotNull()).groupBy(*raw_booking.columns).agg(
        F.count(F.lit(1)).alias("copies")
    )
    typed = per_row.select(
        F.col("id").cast("string").alias("booking_id"),
        F.col("copies"),
        F.col("status_code"),
        staging.instant(raw_booking, "created_at").alias("created_at"),
        staging.instant(raw_booking, "updated_at").alias("updated_at"),
    )
    history = typed.groupBy("booking_id").agg(
        F.sum("copies").cast("long").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.count_distinct("status_code").alias("distinct_statuses"),
        F.min("created_at").alias("first_created_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    clean_ids = staging.clean_table(raw_booking, BOOKING).select("booking_id", F.lit(True).alias("_clean"))
    return history.join(clean_ids, "booking_id", "left").select(
        "booking_id",
        "versions",
        "distinct_versions",
        "distinct_statuses",
        "first_created_at",
        "last_updated_at",
        F.coalesce(F.col("_clean"), F.lit(False)).alias("is_clean"),
    )


def search_booking_link_report(booking_clean: DataFrame, search_clean: DataFrame, raw_search: DataFrame) -> DataFrame:
    """Why each clean booking does or does not find its clean search."""
    clean_ids = search_clean.select(F.col("request_id").alias("_clean_id")).distinct()
    raw_ids = raw_search.select(F.col("request_id").alias("_raw_id")).distinct()
    loose_ids = raw_search.select(F.lower(trim_whitespace("request_id")).alias("_loose_id")).distinct()
    linked = (
        booking_clean.select("request_id")
        .join(clean_ids, F.col("request_id") == F.col("_clean_id"), "left")
        .join(raw_ids, F.col("request_id") == F.col("_raw_id"), "left")
        .join(loose_ids, F.lower(trim_whitespace("request_id")) == F.col("_loose_id"), "left")
    )
    status = (
        F.when(F.col("request_id").isNull(), F.lit("null_request_id"))
        .when(F.col("_clean_id").isNotNull(), F.lit("matched"))
        .when(F.col("_raw_id").isNotNull(), F.lit("search_rejected"))
        .when(F.col("_loose_id").isNotNull(), F.lit("case_or_space_only"))
        .otherwise(F.lit("no_search"))
    )
    return linked.groupBy(status.alias("link_status")).agg(F.count(F.lit(1)).alias("booking_count"))


def _booking_airport_refs(booking_clean: DataFrame) -> DataFrame:
    """Clean bookings per airport code, a booking counted once even if it starts and ends there."""
    return (
        booking_clean.select(F.explode(F.array_distinct(F.array("origin", "destination"))).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("booking_refs"))
    )


def dimension_fanout_report(
    booking_clean: DataFrame, provider_clean: DataFrame, airport_clean: DataFrame
) -> DataFrame:
    """Dimension keys with several rows and the clean bookings that use them."""

    def fanout(dim: DataFrame, key: str, name: str, refs: DataFrame) -> DataFrame:
        rows = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        distinct = dim.where(F.col(key).isNotNull()).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        keys = rows.where(F.col("row_count") > 1).join(distinct, key)
        return keys.join(refs, keys[key] == refs["code"], "left").select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
            F.coalesce(F.col("booking_refs"), F.lit(0)).cast("long").alias("booking_refs"),
        )

    provider_refs = (
        booking_clean.where(F.col("provider_id").isNotNull())
        .groupBy(F.col("provider_id").alias("code"))
        .agg(F.count(F.lit(1)).alias("booking_refs"))
    )
    return fanout(provider_clean, "provider_id", "provider", provider_refs).unionByName(
        fanout(airport_clean, "airport_code", "airport", _booking_airport_refs(booking_clean))
    )


def orphan_reference_report(
    booking_clean: DataFrame, provider_clean: DataFrame, airport_clean: DataFrame
) -> DataFrame:
    """Provider ids and airport codes of clean bookings that the dimensions lack."""
    providers = guarded_broadcast(provider_clean.select(F.col("provider_id").alias("_known")).distinct())
    airports = guarded_broadcast(airport_clean.select(F.col("airport_code").alias("_known")).distinct())
    parts = [
        booking_clean.where(F.col("provider_id").isNotNull())
        .join(providers, F.col("provider_id") == F.col("_known"), "left_anti")
        .select(F.lit("provider").alias("kind"), F.col("provider_id").cast("string").alias("value"))
    ]
    for kind in ("origin", "destination"):
        parts.append(
            booking_clean.where(F.col(kind).isNotNull() & (F.col(kind) != ""))
            .join(airports, F.col(kind) == F.col("_known"), "left_anti")
            .select(F.lit(kind).alias("kind"), F.col(kind).alias("value"))
        )
    return _union(parts).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("booking_count"))


def mart_duplicate_bookings(tables: dict[str, DataFrame], booking_enriched: DataFrame) -> DataFrame:
    """Mart bookings with several rows, explained by the matches of each join."""
    b = tables["booking_clean"]

    def matches(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{alias}_key")).agg(
            F.count(F.lit(1)).alias(alias)
        )

    searches = matches(tables["search_clean"], "request_id", "search_rows")
    providers = guarded_broadcast(matches(tables["provider_clean"], "provider_id", "provider_rows"))
    airports = guarded_broadcast(matches(tables["airport_reference_clean"], "airport_code", "airport_rows"))
    origin = airports.select(F.col("_airport_rows_key").alias("_o"), F.col("airport_rows").alias("origin_rows"))
    dest = airports.select(F.col("_airport_rows_key").alias("_d"), F.col("airport_rows").alias("destination_rows"))
    per_booking = (
        b.join(searches, b["request_id"] == searches["_search_rows_key"], "left")
        .join(providers, F.col("provider_id") == F.col("_provider_rows_key"), "left")
        .join(origin, F.col("origin") == F.col("_o"), "left")
        .join(dest, F.col("destination") == F.col("_d"), "left")
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            *[
                F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                for c in ("search_rows", "provider_rows", "origin_rows", "destination_rows")
            ],
        )
    )
    repeated = (
        booking_enriched.groupBy(F.col("booking_id").alias("_mart_id"))
        .agg(F.count(F.lit(1)).alias("mart_rows"))
        .where(F.col("mart_rows") > 1)
    )
    return repeated.join(per_booking, repeated["_mart_id"].eqNullSafe(per_booking["booking_id"]), "left").select(
        F.col("_mart_id").alias("booking_id"),
        "mart_rows",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("search_rows", "provider_rows", "origin_rows", "destination_rows")
        ],
    )


# -------------------------------------------------------------- query jobs


def _raw_facts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"booking": read_source(spark, source_dir, "booking"), "search": read_source(spark, source_dir, "search")}


def _raw_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {s.dataset: read_source(spark, source_dir, s.dataset) for s in REQUIRED_SOURCES}


def reject_reason_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and rejected rows per table and reason."""
    return reject_reason_counts(_raw_facts(spark, source_dir))


def reject_rate_daily_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and rejected rows per table, day and reason."""
    return reject_rate_daily(_raw_facts(spark, source_dir))


def environment_traffic_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily raw and clean searches per stored environment."""
    return environment_traffic(read_source(spark, source_dir, "search"))


def duplicate_key_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys and exact repeats in the raw fact tables."""
    return duplicate_key_report(_raw_facts(spark, source_dir))


def hot_key_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten heaviest values of each raw key column."""
    return hot_key_report(_raw_facts(spark, source_dir))


def date_parse_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every raw date text parses."""
    return date_parse_report(_raw_facts(spark, source_dir))


def currency_code_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised currency values and their validity."""
    return currency_code_report(_raw_facts(spark, source_dir))


def direction_consistency_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived versus stated direction over all typed rows."""
    return direction_consistency_report(_raw_facts(spark, source_dir))


def null_blank_profile_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and blank values per source column."""
    return null_blank_profile(_raw_sources(spark, source_dir))


def schema_conformance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored source columns against the columns the staging jobs read."""
    return schema_conformance(spark, _raw_sources(spark, source_dir))


def return_before_departure_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips returning before or on the departure day."""
    tables = mart.clean_inputs(spark, source_dir)
    return return_before_departure(tables["booking_clean"], tables["search_clean"])


def currency_mismatch_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches priced in another currency than the one selected."""
    return currency_mismatch_report(staging.search_clean_query(spark, source_dir))


def booking_version_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history of every booking id."""
    return booking_version_history(read_source(spark, source_dir, "booking"))


def search_booking_link_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How clean bookings link to clean searches."""
    raw_search = read_source(spark, source_dir, "search")
    return search_booking_link_report(
        staging.booking_clean_query(spark, source_dir), staging.clean_table(raw_search, SEARCH), raw_search
    )


def dimension_fanout_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys with several rows and their clean bookings."""
    tables = mart.clean_inputs(spark, source_dir)
    return dimension_fanout_report(tables["booking_clean"], tables["provider_clean"], tables["airport_reference_clean"])


def orphan_reference_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider ids and airport codes missing from the dimensions."""
    tables = mart.clean_inputs(spark, source_dir)
    return orphan_reference_report(tables["booking_clean"], tables["provider_clean"], tables["airport_reference_clean"])


def mart_duplicate_bookings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart bookings repeated by the joins, with the matches that caused it."""
    tables = mart.clean_inputs(spark, source_dir)
    return mart_duplicate_bookings(tables, mart.booking_enriched_from(tables))


# Per mille of a day's dated rows that each quantile column covers.
LATENESS_QUANTILES = {"median_lateness": 500, "p99_lateness": 990, "p999_lateness": 999}
# Widths in nanoseconds of the spans that a quantile is narrowed down to: 10 s, 0.1 ms, one value.
LATENESS_SPANS = (10_000_000_000, 100_000, 1)


def feed_lateness_report(arrivals: DataFrame) -> DataFrame:
    """How many seconds after their creation rows arrive, per feed and UTC day of receipt.

    Quantiles are exact. Rows are counted by spans of lateness, and the running
    count gives the span that holds each quantile; the next pass counts only the
    rows in that span, by narrower ones. So a task ranks the counts of up to
    100,000 spans (in the first pass one per 10 s between the least and the
    greatest lateness), however many rows arrive in a day. The spans found are
    broadcast: at most three per feed and day.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("received_at") / F.lit(86_400_000_000_000)).cast("int"))
    late = F.col("received_at") - F.col("created_at")
    rows = arrivals.select(F.struct("feed", day.alias("received_date")).alias("day"), late.alias("late"))
    totals = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("late").isNull()).alias("undated"),
        (F.max("late") / 1e9).alias("max_lateness"),
    )
    dated = F.col("arrivals") - F.col("undated")
    # The rank of a quantile among the rows of its span, which at first is the whole day.
    wanted = [F.struct(F.lit(q).alias("quantile"), F.expr(f"((arrivals - undated) * {q} + 999) div 1000").alias("rank")) for q in LATENESS_QUANTILES.values()]
    found = totals.where(dated > 0).select("day", F.lit(0).cast("long").alias("span"), F.array(*wanted).alias("wanted"))
    span = F.lit(0).cast("long")
    for width in LATENESS_SPANS:
        inside = rows.where(F.col("late").isNotNull()).withColumn("span", span).join(F.broadcast(found), ["day", "span"])
        span = F.col("late") - F.pmod("late", F.lit(width))
        counted = inside.groupBy("day", "span", span.alias("narrower")).agg(F.count(F.lit(1)).alias("n"), F.first("wanted").alias("wanted"))
        up_to = F.sum("n").over(Window.partitionBy("day", "span").orderBy("narrower"))
        found = (
            counted.withColumn("before", up_to - F.col("n"))
            .select("day", F.col("narrower").alias("span"), "n", "before", F.explode("wanted").alias("w"))
            .where((F.col("w.rank") > F.col("before")) & (F.col("w.rank") <= F.col("before") + F.col("n")))
            .groupBy("day", "span")
            .agg(F.collect_list(F.struct("w.quantile", (F.col("w.rank") - F.col("before")).alias("rank"))).alias("wanted"))
        )
    quantiles = found.select("day", "span", F.explode("wanted.quantile").alias("quantile")).groupBy("day").agg(
        *[(F.max(F.when(F.col("quantile") == q, F.col("span"))) / 1e9).alias(name) for name, q in LATENESS_QUANTILES.items()]
    )
    return totals.join(quantiles, "day", "left").select("day.*", "arrivals", "undated", *LATENESS_QUANTILES, "max_lateness")


def feed_lateness_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of the search and booking feeds per day, to size how long streaming state is kept."""
    return feed_lateness_report(read_table(spark, source_dir, "feed_arrival"))
