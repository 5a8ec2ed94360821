"""Offset lookup arrays agree with the zone rules applied row by row."""

import random

import pytest
from pyspark.sql import functions as F

from ticklens.functions.timeconv import hour_of_day, local_date
from ticklens.functions.zones import _rules_offset, offset_seconds, offset_table

AWKWARD_ZONES = [
    "Australia/Sydney",
    "America/New_York",
    "Europe/London",
    "Asia/Kolkata",  # +05:30
    "Australia/Lord_Howe",  # half-hour daylight saving
    "Pacific/Chatham",  # +12:45
    "Europe/Dublin",  # negative daylight saving in the rules
    "Africa/Casablanca",  # several transitions a year
    "America/St_Johns",
    "Asia/Kathmandu",
]


@pytest.fixture(scope="module")
def instants(spark):
    rng = random.Random(17)
    values = [rng.randrange(-9_223_372_036, 9_223_372_036) for _ in range(3000)]
    values += [rng.randrange(946_684_800, 4_102_444_800) for _ in range(3000)]  # 2000-2100
    return spark.createDataFrame([(v,) for v in values], "s long")


@pytest.mark.parametrize("zone", AWKWARD_ZONES)
def test_lookup_equals_rules(spark, instants, zone):
    s = F.col("s")
    bad = instants.where(offset_seconds(s, zone) != _rules_offset(s, zone))
    assert bad.count() == 0, bad.limit(5).collect()


def test_transition_instants_exactly(spark):
    base, times, offsets = offset_table("America/New_York")
    edges = sorted({t for row in times for t in row if t < (1 << 62)})[:400]
    rows = [(t + d,) for t in edges for d in (-1, 0, 1)]
    df = spark.createDataFrame(rows, "s long")
    s = F.col("s")
    assert df.where(offset_seconds(s, "America/New_York") != _rules_offset(s, "America/New_York")).count() == 0


def test_column_zones_with_fallback(spark, instants):
    zones = ["Australia/Sydney", "Europe/London", "Asia/Tokyo"]
    rng = random.Random(3)
    rows = [(r.s, rng.choice(zones)) for r in instants.limit(2000).collect()]
    df = spark.createDataFrame(rows, "s long, z string")
    s, z = F.col("s"), F.col("z")
    fast = offset_seconds(s, z, zones[:2])  # Tokyo is left to the fallback
    assert df.where(fast != _rules_offset(s, z)).count() == 0


def test_hour_and_date_from_column_zone(spark):
    ns = 1723633199999999999  # 10:59:59 UTC
    df = spark.createDataFrame([(ns, "Australia/Sydney"), (ns, "America/New_York"), (ns, "UTC")], "t long, z string")
    got = df.select(hour_of_day("t", F.col("z"), ["Australia/Sydney", "America/New_York"]).alias("h"), local_date("t", F.col("z")).alias("d")).collect()
    assert [r.h for r in got] == [20, 6, 10]
    assert [str(r.d) for r in got] == ["2024-08-14"] * 3


def test_unknown_zone_names_do_not_break_the_plan(spark):
    df = spark.createDataFrame([(1723633199999999999, "Australia/Sydney")], "t long, z string")
    got = df.select(hour_of_day("t", F.col("z"), ["Australia/Sydney", "Not/AZone"]).alias("h")).first()
    assert got.h == 20
