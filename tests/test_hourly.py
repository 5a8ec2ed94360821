"""The hour-of-day summary on small hand-built ticks."""

import pytest
from pyspark.sql import functions as F

from ticklens.operators.hourly import group_by_hour, with_grand_total, within_local_dates

TEXT_TICKS = [
    ("2024-08-14 09:15:00", 25.50, 100.0, 2550.0),
    ("2024-08-14 09:45:00", 26.00, 200.0, 5200.0),
    ("2024-08-14 10:20:00", 26.50, 150.0, 3975.0),
    ("2024-08-14 10:45:00", 27.00, 300.0, 8100.0),
    ("2024-08-15 09:30:00", 27.50, 250.0, 6875.0),
]
TEXT_SCHEMA = "SaleDateTime string, Price double, Quantity double, SaleValue double"
RAW_SCHEMA = "SaleDateTime long, Price double, Quantity double, SaleValue double"


def by_hour(df):
    return {r.HourOfDay: r for r in df.collect()}


def test_converted_text_ticks_pool_dates(spark):
    rows = by_hour(group_by_hour(spark.createDataFrame(TEXT_TICKS, TEXT_SCHEMA)))
    assert set(rows) == {9, 10}
    assert (rows[9].TotalSaleValue, rows[9].TotalQuantity, rows[9].MaxPrice, rows[9].MinPrice) == (
        14625.0,
        550.0,
        27.5,
        25.5,
    )
    assert (rows[10].TotalSaleValue, rows[10].TotalQuantity, rows[10].MaxPrice, rows[10].MinPrice) == (
        12075.0,
        450.0,
        27.0,
        26.5,
    )


def test_raw_nanos_same_as_text(spark):
    raw = [
        (1723626900000000000, 25.50, 100.0, 2550.0),
        (1723628700000000000, 26.00, 200.0, 5200.0),
        (1723630800000000000, 26.50, 150.0, 3975.0),
        (1723632300000000000, 27.00, 300.0, 8100.0),
        (1723714200000000000, 27.50, 250.0, 6875.0),
    ]
    a = sorted(group_by_hour(spark.createDataFrame(raw, RAW_SCHEMA)).collect())
    b = sorted(group_by_hour(spark.createDataFrame(TEXT_TICKS, TEXT_SCHEMA)).collect())
    assert a == b


def test_null_times_and_null_prices(spark):
    rows = [
        (None, 10.0, 1.0, 10.0),
        (None, None, 2.0, None),
        (1723633199999999999, None, 5.0, 50.0),  # hour 10, last nanosecond
        (1723633199999999999, None, None, None),
        (-1, 1.0, 1.0, 1.0),  # 1969-12-31 23:59:59
        (0, 0.0, -3.0, 0.0),
    ]
    got = by_hour(group_by_hour(spark.createDataFrame(rows, RAW_SCHEMA)))
    assert set(got) == {None, 10, 23, 0}
    assert got[None].TotalSaleValue == 10.0 and got[None].TotalQuantity == 3.0
    assert got[10].MaxPrice is None and got[10].MinPrice is None and got[10].TotalSaleValue == 50.0
    assert got[23].TotalQuantity == 1.0
    assert got[0].TotalQuantity == -3.0 and got[0].MinPrice == 0.0


def test_invalid_text_gives_null_hour(spark):
    rows = [("2024-08-14 09:15:00", 1.0, 1.0, 1.0), ("not a time", 2.0, 2.0, 2.0), (None, 3.0, 3.0, 3.0)]
    got = by_hour(group_by_hour(spark.createDataFrame(rows, TEXT_SCHEMA)))
    assert got[9].TotalSaleValue == 1.0
    assert got[None].TotalSaleValue == 5.0


def test_daylight_saving_repeat_shares_hour(spark):
    # New York 2024-11-03: 01:30 EDT (05:30 UTC) and 01:30 EST (06:30 UTC) are both hour 1.
    rows = [(1730611800000000000, 1.0, 1.0, 1.0), (1730615400000000000, 2.0, 2.0, 2.0)]
    got = by_hour(group_by_hour(spark.createDataFrame(rows, RAW_SCHEMA), "America/New_York"))
    assert list(got) == [1] and got[1].TotalQuantity == 3.0


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert group_by_hour(empty).count() == 0
    assert with_grand_total(group_by_hour(empty)).count() == 0


def test_grand_total_row(spark):
    rows = [(1723626900000000000, 2.0, 1.0, 10.0), (1723630800000000000, 3.0, 2.0, 20.0), (None, 9.0, 4.0, 5.0)]
    out = with_grand_total(group_by_hour(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    totals = [r for r in out if r.IsTotal]
    assert len(totals) == 1 and totals[0].HourOfDay is None
    assert (totals[0].TotalSaleValue, totals[0].TotalQuantity, totals[0].MaxPrice, totals[0].MinPrice) == (
        35.0,
        7.0,
        9.0,
        2.0,
    )
    assert sorted((r.HourOfDay is None, r.HourOfDay or 0) for r in out if not r.IsTotal) == [(False, 9), (False, 10), (True, 0)]


def test_grand_total_shares_one_exchange(spark, sf0001):
    from ticklens.plans.hourly import hourly_summary_with_total

    df = hourly_summary_with_total(spark, sf0001)
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final_plan, final_plan


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney"])
def test_date_range_keeps_whole_local_dates(spark, zone):
    # 2024-06-30 23:30 and 2024-07-01 00:30 in the zone; the range is 2024-07-01 only.
    from ticklens.functions.timeconv import local_date

    base = spark.createDataFrame([(1719704000000000000 + i * 900_000_000_000,) for i in range(200)], "SaleDateTime long")
    kept = within_local_dates(base, "2024-07-01", "2024-07-01", zone)
    dates = {r[0] for r in kept.select(local_date("SaleDateTime", zone)).distinct().collect()}
    all_dates = base.select(local_date("SaleDateTime", zone).alias("d"))
    assert dates == {__import__("datetime").date(2024, 7, 1)}
    assert kept.count() == all_dates.where(F.col("d") == F.lit("2024-07-01").cast("date")).count()


def test_date_range_filter_reaches_the_scan(spark, sf0001):
    from ticklens.plans.hourly import hourly_summary_date_range

    plan = hourly_summary_date_range(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(SaleDateTime), GreaterThanOrEqual(SaleDateTime," in plan, plan


def test_instants_take_their_hour_in_the_zone(spark):
    import datetime as dt

    # 2024-08-14 10:59:59.999999 UTC and a pre-1970 instant with a fraction.
    rows = [(dt.datetime(2024, 8, 14, 10, 59, 59, 999999, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc), 2.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "SaleDateTime timestamp, Price double, Quantity double, SaleValue double")
    assert sorted(r.HourOfDay for r in group_by_hour(df).collect()) == [10, 23]
    assert sorted(r.HourOfDay for r in group_by_hour(df, "Australia/Sydney").collect()) == [9, 20]
