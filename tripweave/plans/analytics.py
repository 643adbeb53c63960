"""Business analytics over the clean tables and the mart.

All are grouped aggregates with map-side partial aggregation. Per-route
statistics that must be joined back to rows (the price anomaly flags) are one
row per route, so they are broadcast after a size check. Top-k per group
uses ``row_number() <= k`` so Spark keeps only each partition's top rows
before the ranking shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.functions import normalize_code, utc_date
from tripweave.operators.enrich import guarded_broadcast
from tripweave.plans import mart, staging
from tripweave.plans.reports import FEEDS
from tripweave.session import fresh_workspace
from tripweave.sources.catalog import read_source


def _booked_request_ids(booking_clean: DataFrame) -> DataFrame:
    return booking_clean.where(F.col("request_id").isNotNull()).select(
        F.col("request_id").alias("_booked_id"), F.lit(True).alias("_booked")
    ).distinct()


def with_booked_flag(search_clean: DataFrame, booking_clean: DataFrame) -> DataFrame:
    """Clean searches with ``_booked``: a clean booking carries exactly this request id."""
    booked = _booked_request_ids(booking_clean)
    return search_clean.join(booked, F.col("request_id") == F.col("_booked_id"), "left").withColumn(
        "_booked", F.coalesce(F.col("_booked"), F.lit(False))
    )


def conversion_by_market_day(search_clean: DataFrame, booking_clean: DataFrame) -> DataFrame:
    """Clean searches and booked searches per market and UTC search day."""
    flagged = with_booked_flag(search_clean.where(F.col("created_at").isNotNull()), booking_clean)
    return (
        flagged.groupBy("market", utc_date("created_at").alias("search_date"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if("_booked").alias("booked_searches"))
        .withColumn("conversion_rate", F.col("booked_searches") / F.col("searches"))
    )


def provider_share(booking_clean: DataFrame, provider_clean: DataFrame) -> DataFrame:
    """Clean bookings, market share and distinct currencies per provider id."""
    names = guarded_broadcast(
        provider_clean.where(F.col("provider_name").isNotNull())
        .groupBy(F.col("provider_id").alias("_pid"))
        .agg(F.min("provider_name").alias("provider_name"))
    )
    per_provider = booking_clean.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("currency").alias("currencies")
    )
    # One row per provider: the share's denominator is a sum over a small result.
    total = F.sum("bookings").over(Window.partitionBy())
    return per_provider.join(names, F.col("provider_id") == F.col("_pid"), "left").select(
        "provider_id", "provider_name", "bookings", (F.col("bookings") / total).alias("share"), "currencies"
    )


def _price_present():
    return F.col("cheapest_price").isNotNull() & ~F.isnan("cheapest_price")


def route_search_demand_daily(search_clean: DataFrame) -> DataFrame:
    """Clean searches, distinct users and lowest price per route and UTC day."""
    price = F.when(~F.isnan("cheapest_price"), F.col("cheapest_price"))
    return search_clean.where(F.col("created_at").isNotNull()).groupBy(
        "origin", "destination", utc_date("created_at").alias("search_date")
    ).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min(price).alias("min_cheapest_price"),
    )


def route_price_summary(search_clean: DataFrame) -> DataFrame:
    """Offer count and min, mean and max price per route and price currency."""
    return search_clean.where(_price_present()).groupBy("origin", "destination", "price_currency").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("cheapest_price").alias("min_price"),
        F.avg("cheapest_price").alias("avg_price"),
        F.max("cheapest_price").alias("max_price"),
    )


# Lead-time buckets: (label, lowest day, highest day), inclusive.
LEAD_TIME_BUCKETS = (("<0", None, -1), ("0-6", 0, 6), ("7-29", 7, 29), ("30-89", 30, 89), ("90+", 90, None))


def booking_lead_time(booking_clean: DataFrame) -> DataFrame:
    """Clean bookings per lead-time bucket, with the mean lead in days."""
    lead = F.datediff(F.col("departure_date"), utc_date("created_at"))
    bucket = None
    for label, low, high in LEAD_TIME_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lead >= low)
        if high is not None:
            cond = cond & (lead <= high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (
        booking_clean.where(F.col("departure_date").isNotNull() & F.col("created_at").isNotNull())
        .select(bucket.alias("bucket"), lead.alias("lead_days"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("bookings"), F.avg("lead_days").alias("avg_lead_days"))
    )


def price_gap_booking_vs_search(booking_enriched: DataFrame) -> DataFrame:
    """Booked total against the search's cheapest price, per provider, same currency only."""
    usable = (
        (F.col("currency") == F.col("selected_currency"))
        & F.col("total").isNotNull()
        & ~F.isnan("total")
        & F.col("search_cheapest_price").isNotNull()
        & ~F.isnan("search_cheapest_price")
    )
    return booking_enriched.where(usable).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("compared"),
        F.avg(F.col("total") - F.col("search_cheapest_price")).alias("avg_gap"),
        F.count_if(F.col("total") < F.col("search_cheapest_price")).alias("below_search"),
    )


def passenger_mix_by_market(search_clean: DataFrame) -> DataFrame:
    """Travellers per age band and mean party size per market."""
    party = F.col("passenger_adult") + F.col("passenger_child") + F.col("passenger_infant")
    return search_clean.groupBy("market").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum("passenger_adult").alias("adults"),
        F.sum("passenger_child").alias("children"),
        F.sum("passenger_infant").alias("infants"),
        F.avg(party).alias("avg_party"),
    )


def top_routes_per_market(search_clean: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most searched routes of each market."""
    per_route = search_clean.groupBy("market", "origin", "destination").agg(F.count(F.lit(1)).alias("searches"))
    rank = F.row_number().over(
        Window.partitionBy("market").orderBy(
            F.col("searches").desc(), F.col("origin").asc_nulls_last(), F.col("destination").asc_nulls_last()
        )
    )
    return (
        per_route.withColumn("route_rank", rank)
        .where(F.col("route_rank") <= top)
        .select("market", F.col("route_rank").cast("int"), "origin", "destination", "searches")
    )


def roundtrip_share_by_market(search_clean: DataFrame, booking_enriched: DataFrame) -> DataFrame:
    """Round-trip share of clean searches and of mart bookings per market."""
    roundtrip = F.coalesce((F.col("direction_type") == "roundtrip").cast("long"), F.lit(0))
    searches = search_clean.select(
        "market", F.lit(1).alias("s"), roundtrip.alias("s_rt"), F.lit(0).alias("b"), F.lit(0).cast("long").alias("b_rt")
    )
    bookings = booking_enriched.select(
        "market", F.lit(0).alias("s"), F.lit(0).cast("long").alias("s_rt"), F.lit(1).alias("b"), roundtrip.alias("b_rt")
    )
    per_market = searches.unionByName(bookings).groupBy("market").agg(
        F.sum("s").cast("long").alias("searches"),
        F.sum("s_rt").alias("s_rt"),
        F.sum("b").cast("long").alias("bookings"),
        F.sum("b_rt").alias("b_rt"),
    )
    return per_market.select(
        "market",
        "searches",
        F.when(F.col("searches") > 0, F.col("s_rt") / F.col("searches")).alias("search_roundtrip_share"),
        "bookings",
        F.when(F.col("bookings") > 0, F.col("b_rt") / F.col("bookings")).alias("booking_roundtrip_share"),
    )


def session_summary(search_clean: DataFrame, booking_clean: DataFrame) -> DataFrame:
    """Per search session: size, distinct routes, time span and whether it led to a booking."""
    flagged = with_booked_flag(search_clean.where(F.col("session_id").isNotNull()), booking_clean)
    return flagged.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct(F.struct("origin", "destination")).alias("distinct_routes"),
        F.min("created_at").alias("first_search_at"),
        F.max("created_at").alias("last_search_at"),
        F.bool_or("_booked").alias("booked"),
    )


def user_daily_activity(search_clean: DataFrame) -> DataFrame:
    """Clean searches, distinct searching users and anonymous searches per UTC day."""
    return search_clean.where(F.col("created_at").isNotNull()).groupBy(utc_date("created_at").alias("search_date")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_searches"),
    )


# Relative standard deviation of the distinct-user sketch (HyperLogLog++).
DISTINCT_USERS_RSD = 0.01


def approx_distinct_users_by_market(search_clean: DataFrame) -> DataFrame:
    """Estimated distinct searching users per market, from a mergeable HyperLogLog++ sketch."""
    return search_clean.groupBy("market").agg(
        F.approx_count_distinct("user_id", DISTINCT_USERS_RSD).alias("approx_users")
    )


# Accuracy of the quantile sketch: rank error at most offers / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles_by_route(search_clean: DataFrame) -> DataFrame:
    """Exact offer count and estimated median and 90th percentile price per route."""
    quantiles = F.percentile_approx("cheapest_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        search_clean.where(_price_present())
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("offers"), quantiles.alias("_q"))
        .select("origin", "destination", "offers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_routes(raw_search: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Routes holding at least ``share`` of all raw search rows.

    The table size is one cheap count; route counts are a partially aggregated
    group-by, so no route's rows ever meet in one task.
    """
    total = raw_search.count()
    routes = raw_search.select(normalize_code("origin").alias("origin"), normalize_code("destination").alias("destination"))
    return (
        routes.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("approx_searches"))
        .where(F.col("approx_searches") >= F.lit(share * total))
    )


SAMPLE_PER_REASON = 50


def sampled_rejects(raws: dict[str, DataFrame], per_group: int = SAMPLE_PER_REASON, seed: int = 17) -> DataFrame:
    """A uniform sample without replacement of ``per_group`` reject rows per table and reason.

    Each row gets a uniform random key; the ``per_group`` smallest keys of a
    group are a uniform sample. The rank filter is applied map-side first.
    """
    parts = []
    for spec in FEEDS:
        rejects = staging.split_reject(staging.flagged_table(raws[spec.name], spec), spec)
        parts.append(
            rejects.select(
                F.lit(spec.name).alias("table_name"),
                "reject_reason",
                F.col(spec.key).alias("record_key"),
                "created_at",
            )
        )
    rows = parts[0].unionByName(parts[1]).withColumn("_draw", F.rand(seed))
    pick = F.row_number().over(Window.partitionBy("table_name", "reject_reason").orderBy("_draw"))
    return rows.withColumn("_pick", pick).where(F.col("_pick") <= per_group).drop("_pick", "_draw")


# Robust z-score parameters: minimum route size, MAD scale for a normal
# distribution, and the flag threshold.
ANOMALY_MIN_ROUTE_ROWS = 20
MAD_SCALE = 1.4826
ANOMALY_THRESHOLD = 3.5


def group_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys, rows, <name>``: the exact median of ``value`` per group (NULL keys form groups).

    Works on counts per distinct value, so repeated values are combined before
    the shuffle and no group is held in memory. Values must not be NULL or NaN.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy(*keys).orderBy(value)
    upto = F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    every = F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = counts.withColumns({"_upto": upto, "_every": every})
    # The two middle values; they are the same one when the count is odd.
    low = F.min(F.when(2 * F.col("_upto") >= F.col("_every"), F.col(value)))
    high = F.min(F.when(2 * F.col("_upto") > F.col("_every"), F.col(value)))
    return placed.groupBy(*keys).agg(F.sum("_n").alias("rows"), (low * 0.5 + high * 0.5).alias(name))


def price_anomaly_flags(search_clean: DataFrame) -> DataFrame:
    """Clean searches whose price is far from their route's median, by the MAD score."""
    route = ["origin", "destination", "price_currency"]
    priced = search_clean.where(_price_present()).select("request_id", *route, "cheapest_price")
    stats = (
        group_medians(priced, route, "cheapest_price", "route_median")
        .where(F.col("rows") >= ANOMALY_MIN_ROUTE_ROWS)
        .select(*[F.col(c).alias(f"_m_{c}") for c in route], "route_median")
    )
    deviation = F.abs(F.col("cheapest_price") - F.col("route_median"))
    with_median = priced.join(guarded_broadcast(stats), _route_join(route, "_m_"), "inner").drop(
        *[f"_m_{c}" for c in route]
    ).withColumn("_deviation", deviation)
    mad = (
        group_medians(with_median, route, "_deviation", "_mad")
        .where(F.col("_mad") > 0)
        .select(*[F.col(c).alias(f"_d_{c}") for c in route], "_mad")
    )
    scored = with_median.join(guarded_broadcast(mad), _route_join(route, "_d_"), "inner")
    return scored.withColumn("score", F.col("_deviation") / (F.lit(MAD_SCALE) * F.col("_mad"))).where(
        F.col("score") > ANOMALY_THRESHOLD
    ).select("request_id", *route, "cheapest_price", "route_median", "score")


def _route_join(route: list[str], prefix: str):
    """NULL-safe equality of the route columns with their ``prefix``-renamed copies."""
    cond = None
    for c in route:
        eq = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def route_conversion_funnel(raw_search: DataFrame, search_clean: DataFrame, booking_clean: DataFrame) -> DataFrame:
    """Per route: raw searches, clean searches, clean searches that led to a booking, clean bookings.

    Each source contributes partial counts to one grouped aggregate, so the
    route key is never joined and a busy route is pre-aggregated map-side.
    """
    zero = F.lit(0).cast("long")
    raw = raw_search.select(
        normalize_code("origin").alias("origin"), normalize_code("destination").alias("destination"),
        F.lit(1).cast("long").alias("raw_searches"), zero.alias("clean_searches"), zero.alias("booked_searches"),
        zero.alias("clean_bookings"),
    )
    clean = with_booked_flag(search_clean, booking_clean).select(
        "origin", "destination", zero.alias("raw_searches"), F.lit(1).cast("long").alias("clean_searches"),
        F.col("_booked").cast("long").alias("booked_searches"), zero.alias("clean_bookings"),
    )
    bookings = booking_clean.select(
        "origin", "destination", zero.alias("raw_searches"), zero.alias("clean_searches"),
        zero.alias("booked_searches"), F.lit(1).cast("long").alias("clean_bookings"),
    )
    counts = ("raw_searches", "clean_searches", "booked_searches", "clean_bookings")
    funnel = raw.unionByName(clean).unionByName(bookings).groupBy("origin", "destination").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts]
    )
    return funnel.withColumn(
        "search_to_booking_rate",
        F.when(F.col("clean_searches") > 0, F.col("booked_searches") / F.col("clean_searches")),
    )


# -------------------------------------------------------------- query jobs


def _clean(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return mart.clean_inputs(spark, source_dir)


def conversion_by_market_day_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily search-to-booking conversion per market."""
    t = _clean(spark, source_dir)
    return conversion_by_market_day(t["search_clean"], t["booking_clean"])


def provider_share_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and market share per provider."""
    t = _clean(spark, source_dir)
    return provider_share(t["booking_clean"], t["provider_clean"])


def route_search_demand_daily_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand and lowest offer per route."""
    return route_search_demand_daily(staging.search_clean_query(spark, source_dir))


def route_price_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer price statistics per route and currency."""
    return route_price_summary(staging.search_clean_query(spark, source_dir))


def booking_lead_time_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between booking and departure."""
    return booking_lead_time(staging.booking_clean_query(spark, source_dir))


def price_gap_booking_vs_search_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked total against the search's cheapest price per provider."""
    return price_gap_booking_vs_search(mart.booking_enriched_query(spark, source_dir))


def passenger_mix_by_market_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traveller mix per market."""
    return passenger_mix_by_market(staging.search_clean_query(spark, source_dir))


def top_routes_per_market_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most searched routes of each market."""
    return top_routes_per_market(staging.search_clean_query(spark, source_dir))


def roundtrip_share_by_market_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip share of searches and bookings per market."""
    t = _clean(spark, source_dir)
    return roundtrip_share_by_market(t["search_clean"], mart.booking_enriched_from(t))


def session_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, span, routes and booking outcome of each search session."""
    t = _clean(spark, source_dir)
    return session_summary(t["search_clean"], t["booking_clean"])


def user_daily_activity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active searchers and anonymous traffic."""
    return user_daily_activity(staging.search_clean_query(spark, source_dir))


def approx_distinct_users_by_market_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct searching users per market."""
    return approx_distinct_users_by_market(staging.search_clean_query(spark, source_dir))


def approx_price_quantiles_by_route_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile offer price per route."""
    return approx_price_quantiles_by_route(staging.search_clean_query(spark, source_dir))


def heavy_hitter_routes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes carrying at least one percent of raw search traffic."""
    return heavy_hitter_routes(read_source(spark, source_dir, "search"))


def sampled_rejects_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty random reject rows per table and reason."""
    raws = {"booking": read_source(spark, source_dir, "booking"), "search": read_source(spark, source_dir, "search")}
    return sampled_rejects(raws)


def price_anomaly_flags_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches priced far from their route's median.

    The clean searches are stored first, as they are read once for each median and once for the flags.
    """
    path = fresh_workspace(spark, "offers")
    staging.search_clean_query(spark, source_dir).select(
        "request_id", "origin", "destination", "price_currency", "cheapest_price"
    ).write.parquet(path)
    return price_anomaly_flags(spark.read.parquet(path))


def route_conversion_funnel_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route, how raw searches thin out to clean searches, booked searches and clean bookings."""
    raw_search = read_source(spark, source_dir, "search")
    t = _clean(spark, source_dir)
    return route_conversion_funnel(raw_search, t["search_clean"], t["booking_clean"])


def provider_revenue_daily(booking_clean: DataFrame) -> DataFrame:
    """Bookings, those without a usable total, and the sum of the others per provider, currency and UTC day."""
    priced = F.col("total").isNotNull() & ~F.isnan("total")
    return booking_clean.groupBy("provider_id", "currency", utc_date("created_at").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(~priced).alias("unpriced"),
        F.coalesce(F.sum(F.when(priced, F.col("total"))), F.lit(0.0)).alias("revenue"),
    )


def provider_revenue_daily_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily clean booking totals per provider and currency, for finance reconciliation."""
    return provider_revenue_daily(staging.booking_clean_query(spark, source_dir))


def searcher_retention_weekly(search_clean: DataFrame) -> DataFrame:
    """Share of the users who first searched in a week that searched again in each later week."""
    monday = F.date_sub(utc_date("created_at"), F.weekday(utc_date("created_at")))
    weeks = (
        search_clean.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", monday.alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort = Window.partitionBy("cohort_week")
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(cohort)
    return later.agg(F.count(F.lit(1)).alias("active_users")).withColumn("retention", F.col("active_users") / everyone)


def searcher_retention_weekly_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of searching users by the week of their first search."""
    return searcher_retention_weekly(staging.search_clean_query(spark, source_dir))
