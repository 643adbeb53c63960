"""Journey and restatement queries against SQL, and the cases that the tables hold too rarely."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripweave.plans import journeys, journeys_sql, restatement, restatement_sql

CASES = [
    (journeys.recover_booking_links_query, journeys_sql.RECOVER_BOOKING_LINKS_SQL),
    (journeys.search_path_to_booking_query, journeys_sql.SEARCH_PATH_TO_BOOKING_SQL),
    (journeys.related_destinations_query, journeys_sql.RELATED_DESTINATIONS_SQL),
    (restatement.revenue_restatement_query, restatement_sql.REVENUE_RESTATEMENT_SQL),
    (restatement.stale_mart_bookings_query, restatement_sql.STALE_MART_BOOKINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_searches_are_found_up_to_the_edges_of_the_stretch(spark):
    bookings = spark.sql("SELECT 'b' AS booking_id, 'u' AS k, TIMESTAMP '2026-03-02 00:00:00' AS created_at UNION ALL SELECT 'c', NULL, NULL")
    searches = spark.sql(
        "SELECT 'u' AS k, explode(array(TIMESTAMP '2026-02-28 23:59:59.999999', TIMESTAMP '2026-03-01 00:00:00', "
        "TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-02 00:00:00.000001')) AS searched_at"
    )
    rows = journeys.with_earlier_searches(bookings, searches, ["k"], 1).groupBy("booking_id").agg({"searched_at": "count"}).collect()
    assert {r[0]: r[1] for r in rows} == {"b": 2, "c": 0}


def test_counts_of_a_path_equal_looking_at_every_search(spark):
    # Made-up searches of a busy user and a quiet one, with times at and around the edges of two days.
    rng = random.Random(3)
    start, day = datetime(2026, 3, 1, tzinfo=timezone.utc), timedelta(days=1)
    tick = timedelta(microseconds=1)
    times = [start + rng.randrange(40) * day / 4 + rng.choice([-1, 0, 0, 1]) * tick for _ in range(300)]
    searches = [
        (f"r{i}", "busy" if i % 10 else "quiet", at, rng.choice(["s1", "s2", "s3", None]), rng.choice(["A", "B", None]), rng.choice(["C", None]))
        for i, at in enumerate(times)
    ] + [("r-unknown", None, start, "s1", "A", "C"), ("r-untimed", "quiet", None, "s9", "Z", "Z")]
    bookings = [(f"b{i}", f"r{i}", start + rng.randrange(-4, 60) * day / 4) for i in range(80)]
    bookings += [("b-late", "r1", start + 99 * day), ("b-unknown", "r-unknown", start), ("b-untimed", "r1", None), ("b-quiet", "r-untimed", start)]
    got = journeys.search_path_to_booking(
        spark.createDataFrame(bookings, "booking_id string, request_id string, created_at timestamp"),
        spark.createDataFrame(searches, "request_id string, user_id string, created_at timestamp, session_id string, origin string, destination string"),
        days=2,
    ).withColumn("first_search_at", F.unix_micros("first_search_at")).collect()

    user_of = {s[0]: s[1] for s in searches}
    expected = {}
    for booking, request, at in bookings:
        if at is None or user_of[request] is None:
            continue
        path = [s for s in searches if s[1] == user_of[request] and s[2] is not None and at - 2 * day <= s[2] <= at]
        first = (min(s[2] for s in path) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // tick if path else None
        expected[booking] = (user_of[request], len(path), len({s[3] for s in path} - {None}), len({s[4:] for s in path}), first)
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_only_searches_of_users_with_bookings_are_followed(spark, monkeypatch):
    followed = []
    changes = journeys.path_changes
    monkeypatch.setattr(journeys, "path_changes", lambda searches, days: followed.extend(searches.collect()) or changes(searches, days))
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    searches = [(f"r{i}", f"u{i % 5}", at, "s", "A", "B") for i in range(20)]
    got = journeys.search_path_to_booking(
        spark.createDataFrame([("b", "r3", at)], "booking_id string, request_id string, created_at timestamp"),
        spark.createDataFrame(searches, "request_id string, user_id string, created_at timestamp, session_id string, origin string, destination string"),
    ).collect()
    assert {r["user_id"] for r in followed} == {"u3"}
    assert [(r["booking_id"], r["searches"]) for r in got] == [("b", 4)]
