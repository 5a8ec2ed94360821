"""Time conversion against exact integer arithmetic and the IANA zone rules."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from ticklens.functions.timeconv import (
    bar_start,
    epoch_seconds,
    floor_div,
    hour_from_datetime_string,
    hour_of_day,
    local_date,
    local_datetime_string,
    sale_time,
)

EDGE_NANOS = [
    None,
    0,
    -1,
    1,
    -999_999_999,
    -1_000_000_000,
    -1_000_000_001,
    1723629600000000000,
    1723633199999999999,  # last nanosecond of 10:59:59 UTC
    1723633200000000000,
    1_723_629_600_000_000,  # a time delivered in microseconds: lands in January 1970
    9_223_372_036_854_775_807,
    -9_223_372_036_854_775_807,
    # Sydney daylight saving ends 2024-04-07 03:00 local (16:00 UTC the day before)
    1712415600000000000,
    1712419200000000000,
    # New York daylight saving ends 2024-11-03 02:00 local
    1730613600000000000,
    1730617200000000000,
    # London daylight saving starts 2024-03-31 01:00 UTC
    1711846799999999999,
    1711846800000000000,
]

ZONES = ["UTC", "Australia/Sydney", "America/New_York", "Europe/London"]


def wall(ns: int, zone: str) -> dt.datetime:
    seconds = ns // 1_000_000_000
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)).astimezone(ZoneInfo(zone))


@pytest.fixture(scope="module")
def nanos(spark):
    return spark.createDataFrame([(v,) for v in EDGE_NANOS], "ns long")


def test_floor_div_is_exact_and_floors(nanos):
    rows = nanos.select("ns", floor_div("ns", 1_000_000_000).alias("s"), floor_div("ns", 1000).alias("us")).collect()
    for r in rows:
        if r.ns is None:
            assert r.s is None
        else:
            assert r.s == r.ns // 1_000_000_000
            assert r.us == r.ns // 1000


@pytest.mark.parametrize("zone", ZONES)
def test_hour_date_and_text_follow_zone_rules(spark, nanos, zone):
    bounded = nanos.where(F.col("ns").isNull() | (F.abs("ns") < F.lit(9_000_000_000_000_000_000)))
    rows = bounded.select(
        "ns",
        hour_of_day("ns", zone).alias("h"),
        local_date("ns", zone).alias("d"),
        local_datetime_string("ns", zone).alias("s"),
    ).collect()
    for r in rows:
        if r.ns is None:
            assert (r.h, r.d, r.s) == (None, None, None)
            continue
        w = wall(r.ns, zone)
        assert r.h == w.hour, (r.ns, zone)
        assert r.d == w.date()
        assert r.s == w.strftime("%Y-%m-%d %H:%M:%S")


def test_results_ignore_the_session_zone(spark, nanos):
    expr = [hour_of_day("ns", "America/New_York").alias("h"), local_datetime_string("ns", "Europe/London").alias("s")]
    before = nanos.select("ns", *expr).collect()
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        after = nanos.select("ns", *expr).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_known_values(spark):
    row = spark.createDataFrame([(1723633199999999999, -1)], "a long, b long").select(
        hour_of_day("a").alias("ha"),
        local_datetime_string("a").alias("sa"),
        local_datetime_string("b").alias("sb"),
        local_datetime_string(F.lit(1723629600000000000), "Australia/Sydney").alias("syd"),
        epoch_seconds("b").alias("eb"),
        sale_time("a").alias("ta"),
        bar_start("a").alias("bar"),
    ).first()
    assert row.ha == 10
    assert row.sa == "2024-08-14 10:59:59"
    assert row.sb == "1969-12-31 23:59:59"
    assert row.syd == "2024-08-14 20:00:00"
    assert row.eb == -1
    assert row.ta == dt.datetime(2024, 8, 14, 10, 59, 59, 999999)
    assert row.bar == dt.datetime(2024, 8, 14, 10, 0, 0)


def test_hour_from_text_never_raises(spark):
    texts = [
        ("2024-08-14 09:15:00", 9),
        ("2024-08-15 23:59:59", 23),
        ("2024-10-06 02:30:00", 2),  # inside Sydney's spring-forward gap; keeps its written hour
        ("2024-8-14 09:15:00", None),
        ("2024-13-01 00:00:00", None),
        ("2024-08-14 24:00:00", None),
        ("garbage", None),
        ("", None),
        (None, None),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.createDataFrame(texts, "s string, expected int")
        got = df.select("expected", hour_from_datetime_string("s").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r.h == r.expected for r in got), got
