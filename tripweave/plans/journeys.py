"""How searches lead to bookings, and which destinations the same people look at.

Searches of a booking's trip are found with an equality join: time is cut into
slots as long as the wanted stretch, and a booking meets the searches of its own
slot and the one before. The exact times are compared on those rows only. What only
has to be counted, such as all searches of a month, is summed up over time instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.functions import normalize_label
from tripweave.functions.temporal import MICROS_PER_DAY, MICROS_PER_HOUR
from tripweave.operators.tables import stored_once
from tripweave.plans import staging
from tripweave.sources.catalog import read_source

# Written by the booking feed when it does not know the search; shared by unrelated rows.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"

RECOVERY_DAYS = 1
PATH_DAYS = 30
RELATED = 10


def with_earlier_searches(bookings: DataFrame, searches: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """``bookings`` left-joined to the searches with equal ``keys`` made at ``created_at`` or up to ``days`` days before.

    The columns of ``searches`` other than ``keys`` need names of their own;
    ``searched_at`` is the time of the search. NULL keys and times match nothing.
    """
    length = days * MICROS_PER_DAY
    slot = lambda at: F.floor(F.unix_micros(at) / F.lit(length))
    right = searches.withColumn("_slot", slot("searched_at")).withColumnsRenamed({k: f"_{k}" for k in keys})
    left = bookings.withColumn("_booked_slot", F.explode(F.array(slot("created_at"), slot("created_at") - 1)))
    age = F.unix_micros("created_at") - F.unix_micros("searched_at")
    match = (F.col("_booked_slot") == F.col("_slot")) & age.between(0, length)
    for k in keys:
        match = match & (F.col(k) == F.col(f"_{k}"))
    return left.join(right, match, "left")


def recover_booking_links(booking_clean: DataFrame, searches: DataFrame) -> DataFrame:
    """Bookings without a usable search id, with the latest search of the same trip in the day before.

    ``searches`` are all typed search rows. An id is usable if a search row has
    it, apart from case and outer white space, and it is not the placeholder.
    """
    trip = ["origin", "destination", "departure_date"]
    usable = F.coalesce(normalize_label("request_id") != PLACEHOLDER_ID, F.lit(False))
    known = searches.where(usable).select(normalize_label("request_id").alias("_id"), F.lit(True).alias("_usable")).distinct()
    # Rows without an id are spread by their booking id instead of meeting in one task.
    lost = (
        booking_clean.select("booking_id", *trip, "created_at", usable.alias("_has_id"), normalize_label("request_id").alias("_request"))
        .withColumn("_request", F.when(F.col("_has_id"), F.col("_request")).otherwise(F.col("booking_id")))
        .join(known, (F.col("_request") == F.col("_id")) & (F.col("_has_id") == F.col("_usable")), "left_anti")
    )
    found = ["searched_at", "session_id", "user_id", "market"]
    candidates = with_earlier_searches(lost, searches.withColumnRenamed("created_at", "searched_at").select(*trip, *found), trip, RECOVERY_DAYS)
    return candidates.groupBy("booking_id").agg(
        F.count("searched_at").alias("candidates"), F.max(F.struct(*found)).alias("_latest")
    ).select(
        "booking_id", "candidates", F.col("_latest.searched_at").alias("search_created_at"),
        "_latest.session_id", "_latest.user_id", "_latest.market",
    )


def path_changes(searches: DataFrame, days: int) -> DataFrame:
    """How the number of searches, sessions and routes within the last ``days`` days changes, per user and moment.

    ``user_id, at, turn, measure, change``: at ``at`` microseconds, before bookings of
    the same moment (``turn`` 0) or after them (2). A search counts from its own time to
    ``days`` days later. A session or route counts without a break while its searches
    are at most that far apart, so of each stretch only the first and last one matter.
    """
    length = days * MICROS_PER_DAY
    kinds = {"made": "long", "session_id": "string", "origin": "string", "destination": "string"}

    def item(measure: str, *names: str) -> Column:
        values = [(F.col(n) if n in names else F.lit(None)).cast(kind).alias(n) for n, kind in kinds.items()]
        return F.struct(F.lit(measure).alias("measure"), *values)

    items = F.array(item("searches", "made"), item("sessions", "session_id"), item("routes", "origin", "destination"))
    stretches = (
        searches.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("made", F.unix_micros("created_at"))
        .select("user_id", "made", F.explode(items).alias("item"))
        .where((F.col("item.measure") != "sessions") | F.col("item.session_id").isNotNull())
        .groupBy("user_id", "item", F.floor(F.col("made") / F.lit(length)).alias("stretch"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("made").alias("first"), F.max("made").alias("last"))
    )
    of_item = Window.partitionBy("user_id", "item").orderBy("stretch")
    joins = F.coalesce(F.col("first") - F.lag("last").over(of_item) > length, F.lit(True))
    leaves = F.coalesce(F.lead("first").over(of_item) - F.col("last") > length, F.lit(True))
    change = F.when(F.col("item.measure") == "searches", F.col("n")).otherwise(F.lit(1))
    changes = F.array(
        F.when(F.col("joins"), F.struct(F.col("first").alias("at"), F.lit(0).alias("turn"), change.alias("change"))),
        F.when(F.col("leaves"), F.struct((F.col("last") + length).alias("at"), F.lit(2).alias("turn"), (-change).alias("change"))),
    )
    return (
        stretches.withColumns({"joins": joins, "leaves": leaves})
        .select("user_id", "item.measure", F.explode(changes).alias("c"))
        .where(F.col("c").isNotNull())
        .select("user_id", "c.at", "c.turn", "measure", "c.change")
    )


def search_path_to_booking(booking_clean: DataFrame, search_clean: DataFrame, days: int = PATH_DAYS) -> DataFrame:
    """Searches, sessions and routes of a booking's user in the ``days`` days before the booking.

    The counts at a booking are the sums of all changes before it. Whole hours of a
    user are summed first; single changes are read only in the hours with a booking. The
    work thus follows the number of searches and bookings, however many of both a user has.
    Only searches of users with a booking can be on a path, so the others are left out first.
    """
    linked = booking_clean.where((F.col("request_id") != PLACEHOLDER_ID) & F.col("created_at").isNotNull())
    known = search_clean.where(F.col("user_id").isNotNull())
    known = stored_once(known.select("request_id", "user_id", "session_id", "created_at", "origin", "destination"), "known-searches")
    booked = linked.join(known.select("request_id", "user_id"), "request_id").select(
        "user_id", F.unix_micros("created_at").alias("at"), F.lit(1).alias("turn"), "booking_id"
    )
    booked = stored_once(booked, "booked-searches")
    searches = known.join(booked.select("user_id").distinct(), "user_id", "left_semi")
    rows = path_changes(searches, days).unionByName(booked, allowMissingColumns=True)
    rows = stored_once(rows.withColumn("hour", F.floor(F.col("at") / F.lit(MICROS_PER_HOUR))), "search-paths")

    measures = ("searches", "sessions", "routes")
    changed = {m: F.sum(F.when(F.col("measure") == m, F.col("change"))) for m in measures}
    # The next search to leave the path is the earliest one on it.
    leaving = F.min(F.when((F.col("measure") == "searches") & (F.col("turn") == 2), F.col("at")))
    hours = rows.groupBy("user_id", "hour").agg(
        *[total.alias(m) for m, total in changed.items()], leaving.alias("leaving"), F.max(F.col("turn") == 1).alias("booked")
    )
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "user_id", "hour", "booked", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_before") for m in measures],
        F.min("leaving").over(later).alias("leaving_later"),
    ).where("booked").drop("booked")

    of_hour = Window.partitionBy("user_id", "hour")
    until = of_hour.orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = of_hour.orderBy(F.desc("at"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_left = F.coalesce(leaving.over(after), F.col("leaving_later"))
    return (
        rows.join(hours, ["user_id", "hour"])
        .select("booking_id", "user_id", "turn", *[(F.col(f"{m}_before") + F.coalesce(c.over(until), F.lit(0))).alias(m) for m, c in changed.items()], first_left.alias("left"))
        .where("turn = 1")
        .select(
            "booking_id", "user_id", *measures,
            F.when(F.col("searches") > 0, F.timestamp_micros(F.col("left") - days * MICROS_PER_DAY)).alias("first_search_at"),
        )
    )


def related_destinations(search_clean: DataFrame, k: int = RELATED) -> DataFrame:
    """Per destination, the ``k`` others whose searching users overlap most with its own.

    Users who looked at the same set of destinations are counted together, so
    pairs are formed once per set. A set is at most as long as the list of airports.
    """
    seen = search_clean.where(F.col("user_id").isNotNull() & (F.col("destination") != ""))
    sets = seen.groupBy("user_id").agg(F.array_sort(F.collect_set("destination")).alias("seen"))
    sets = sets.groupBy("seen").agg(F.count(F.lit(1)).alias("n"))
    # A destination paired with itself counts all of its users.
    pairs = sets.select("n", "seen", F.explode("seen").alias("destination")).select("n", "destination", F.explode("seen").alias("related_destination"))
    common = pairs.groupBy("destination", "related_destination").agg(F.sum("n").alias("common_users"))
    users = common.where("destination = related_destination").select("destination", F.col("common_users").alias("_users"))
    similarity = F.col("common_users") / (F.col("_users") + F.col("_related_users") - F.col("common_users"))
    order = Window.partitionBy("destination").orderBy(F.desc("similarity"), "related_destination")
    return (
        common.where("destination <> related_destination")
        .join(users, "destination")
        .join(users.select(F.col("destination").alias("related_destination"), F.col("_users").alias("_related_users")), "related_destination")
        .withColumn("similarity", similarity)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("destination", "rank", "related_destination", "common_users", "similarity")
    )


# -------------------------------------------------------------- query jobs


def recover_booking_links_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely search of every booking that names none, to recover its market and user."""
    searches = staging.type_search(read_source(spark, source_dir, "search"))
    return recover_booking_links(staging.booking_clean_query(spark, source_dir), searches)


def search_path_to_booking_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each booking's user searched in the month before it."""
    return search_path_to_booking(staging.booking_clean_query(spark, source_dir), staging.search_clean_query(spark, source_dir))


def related_destinations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten alternatives for every destination, by the users they share."""
    return related_destinations(staging.search_clean_query(spark, source_dir))
