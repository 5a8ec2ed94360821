"""Tables kept current by batches: batches count once, in any order, however often they run."""

import random

import pytest
from pyspark.sql import functions as F

from ticklens.operators.hourly import group_by_hour
from ticklens.operators.quality import latest_per_trade
from ticklens.plans import incremental
from ticklens.sources.ticks import read_tick_folder, read_trades


def totals(df):
    return {r.HourOfDay: pytest.approx(tuple(r)[1:]) for r in df.collect()}


def test_summary_counts_each_batch_once(spark, sf001, scratch):
    ticks = read_tick_folder(spark, sf001).select("SaleDateTime", "Price", "Quantity", "SaleValue")
    parts = ticks.randomSplit([1.0, 1.0, 1.0], seed=3)
    assert incremental.read_summary(spark, f"{scratch}/summary").count() == 0
    for i in (0, 0, 1, 2, 1):  # two batches run again
        incremental.add_ticks_to_summary(spark, f"{scratch}/summary", f"b{i}", parts[i])
    want = totals(group_by_hour(ticks))
    assert {r.HourOfDay: tuple(r)[1:] for r in incremental.read_summary(spark, f"{scratch}/summary").collect()} == want
    # The summary is also written out after each batch.
    assert {r.HourOfDay: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/summary/summary").collect()} == want


def test_trades_do_not_depend_on_the_order_of_batches(spark, sf001, scratch):
    trades = read_trades(spark, sf001)
    parts = trades.randomSplit([1.0] * 4, seed=9)
    order = [*range(4), 2]
    random.Random(2).shuffle(order)
    for i in order:
        incremental.add_trades(f"{scratch}/trades", f"b{i}", parts[i])
    stored = incremental.read_trades_stored(spark, f"{scratch}/trades")
    expected = latest_per_trade(trades).select(stored.columns)
    assert stored.count() == expected.count() == trades.select("TradeId").distinct().count()
    assert stored.exceptAll(expected).count() == 0


def test_an_earlier_message_does_not_replace_a_later_one(spark, sf0001, scratch):
    trades = read_trades(spark, sf0001).where("TradeId IS NOT NULL").limit(5).cache()
    later = trades.withColumn("ReceivedAt", F.expr("ReceivedAt + INTERVAL 1 DAY")).withColumn("Quantity", F.lit(12345.0))
    incremental.add_trades(f"{scratch}/trades", "late", later)
    incremental.add_trades(f"{scratch}/trades", "early", trades)
    assert {r.Quantity for r in incremental.read_trades_stored(spark, f"{scratch}/trades").collect()} == {12345.0}
