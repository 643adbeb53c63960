"""Edge rows for the column functions, built by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripweave.functions import (
    date_text_class,
    direction_from_flag,
    direction_from_return,
    epoch_nanos_to_timestamp,
    first_failed_rule,
    invalid_code,
    nanos_to_micros,
    normalize_code,
    safe_date,
    utc_date,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_codes_lose_unicode_padding_and_get_upper_case(spark):
    values = [" ist ", "\tesb ", "　Ayt ", "", "   ", None]
    assert one_column(spark, values, "string", normalize_code) == ["IST", "ESB", "AYT", "", "", None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-07", dt.date(2026, 3, 7)),
        ("2026-3-7", dt.date(2026, 3, 7)),
        (" 2026-03-07\t", dt.date(2026, 3, 7)),
        ("2026-02-30", None),
        ("0000-01-01", None),
        ("2026/03/01", None),
        ("2026-03-01 10:00", None),
        ("2026-6", None),
        ("2026", None),
        ("", None),
        (None, None),
    ],
)
def test_dates_parse_only_real_year_month_day(spark, text, expected):
    assert one_column(spark, [text], "string", safe_date) == [expected]


def test_date_classes(spark):
    values = [None, " ", "2026-03-07", "2026-3-7", "2026-02-30", "0000-01-01", "TBD"]
    assert one_column(spark, values, "string", date_text_class) == [
        "null", "blank", "padded", "unpadded", "impossible", "impossible", "other",
    ]


def test_nanoseconds_round_half_away_from_zero_exactly(spark):
    values = [1_767_225_600_000_000_499, 1_767_225_600_000_000_500, 1_767_225_600_000_001_501, -1_500, -1_499, -2_500, 0, None]
    assert one_column(spark, values, "bigint", nanos_to_micros) == [
        1_767_225_600_000_000, 1_767_225_600_000_001, 1_767_225_600_000_002, -2, -1, -3, 0, None,
    ]


def test_utc_date_ignores_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        # 2026-01-01T23:30:00Z is already 2 January in the session zone.
        nanos = 1_767_310_200_000_000_000
        got = one_column(spark, [nanos], "bigint", lambda c: utc_date(epoch_nanos_to_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.date(2026, 1, 1)]


def test_currency_rule_rejects_present_non_codes_only(spark):
    values = ["EUR", "EURO", "US", "T L", "", "X1", None, "eur"]
    assert one_column(spark, values, "string", invalid_code) == [False, True, True, True, True, True, False, True]


def test_directions(spark):
    assert one_column(spark, [None, "", " \t", "garbage", "2026-05-01"], "string", direction_from_return) == [
        "oneway", "oneway", "oneway", "roundtrip", "roundtrip",
    ]
    assert one_column(spark, [1, 0, 2, None], "bigint", direction_from_flag) == ["oneway", "roundtrip", "roundtrip", "roundtrip"]


def test_first_failed_rule_takes_precedence_and_null_passes(spark):
    df = spark.createDataFrame([(1, 1), (None, 1), (None, None), (0, 0)], "a int, b int")
    rule = first_failed_rule([("a_is_one", F.col("a") == 1), ("b_is_one", F.col("b") == 1)])
    assert [r[0] for r in df.select(rule).collect()] == ["a_is_one", "b_is_one", None, None]
