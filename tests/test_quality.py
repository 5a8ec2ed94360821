"""Validation order, profiles and latest-message selection on hand-built and odd rows."""

from pyspark.sql import functions as F

from ticklens.operators.quality import latest_per_trade, quality_profile, validate_ticks
from ticklens.sources.ticks import read_trades

SCHEMA = "SaleDateTime long, Price double, Quantity double, SaleValue double, Symbol string"
GOOD = 1723629600000000000


def test_first_failed_rule_in_order(spark):
    rows = [
        ((None, None, None, None, None), "missing_time"),
        ((0, None, None, None, None), "bad_time"),
        ((1_723_629_600_000_000, 1.0, 1.0, 1.0, "A"), "bad_time"),  # microseconds by mistake
        ((GOOD, None, -1.0, None, None), "missing_price"),
        ((GOOD, 0.0, None, None, None), "bad_price"),
        ((GOOD, 1.0, None, None, None), "missing_quantity"),
        ((GOOD, 1.0, -5.0, None, None), "bad_quantity"),
        ((GOOD, 1.0, 1.0, None, None), "missing_value"),
        ((GOOD, 1.0, 1.0, 99.0, None), "missing_symbol"),
        ((GOOD, 1.0, 1.0, 99.0, "A"), None),  # value not compared with price x quantity
    ]
    df = spark.createDataFrame([r for r, _ in rows], SCHEMA)
    got = [(r.Reason, r.IsValid) for r in validate_ticks(df).collect()]
    assert got == [(reason, reason is None) for _, reason in rows]


def test_profile_counts(spark):
    rows = [
        (GOOD, 1.0, 1.0, 1.0, "A"),
        (GOOD, 1.0, 1.0, 1.0, "A"),  # exact repeat
        (None, None, 0.0, None, None),
        (-1, -2.0, None, 3.0, "B"),
        (GOOD + 1500, 2.0, 2.0, 2.0, "C"),
    ]
    r = quality_profile(spark.createDataFrame(rows, SCHEMA), "t").first()
    assert (r.RowCount, r.DistinctRows, r.NullTime, r.BadTime) == (5, 4, 1, 1)
    assert (r.NullPrice, r.NonPositivePrice, r.NullQuantity, r.NonPositiveQuantity, r.NullSaleValue) == (1, 1, 1, 1, 1)
    assert str(r.MinSaleTime) == "2024-08-14 10:00:00" and str(r.MaxSaleTime) == "2024-08-14 10:00:00.000001"


def test_empty_profile(spark):
    r = quality_profile(spark.createDataFrame([], SCHEMA), "t").first()
    assert (r.RowCount, r.DistinctRows, r.MinSaleTime) == (0, 0, None)


def test_latest_per_trade_on_odd_rows(spark, odd):
    trades = read_trades(spark, odd)
    latest = latest_per_trade(trades)
    assert latest.count() == trades.select("TradeId").distinct().count()
    # Every kept row is an input row carrying its trade's greatest receive time.
    top = trades.groupBy("TradeId").agg(F.max("ReceivedAt").alias("m"))
    assert latest.join(top, "TradeId").where(F.col("ReceivedAt") != F.col("m")).count() == 0
    assert latest.select(*trades.columns).exceptAll(trades).count() == 0


def test_clean_and_quarantine_tables(spark, scratch):
    from ticklens.plans.quality import read_clean_ticks, read_quarantined_ticks, validate_and_store

    rows = [(GOOD, 1.0, 1.0, 1.0, "A"), (GOOD, 1.0, None, 1.0, "A"), (None, 1.0, 1.0, 1.0, "B")]
    stored = validate_and_store(spark.createDataFrame(rows, SCHEMA), f"{scratch}/checked")
    assert stored.count() == 3
    clean = read_clean_ticks(spark, f"{scratch}/checked")
    bad = read_quarantined_ticks(spark, f"{scratch}/checked")
    assert clean.count() == 1 and "Reason" not in clean.columns
    assert sorted(r.Reason for r in bad.collect()) == ["missing_quantity", "missing_time"]
