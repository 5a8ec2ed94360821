"""Bars, gaps and rankings on hand-built rows, checked against direct computation."""

import datetime as dt
import random

from ticklens.operators.bars import ohlc_bars, top_symbols_by_value, trading_gaps

TICKS = "Symbol string, SaleDateTime long, TradeId long, Price double, Quantity double, SaleValue double"
INSTRUMENTS = "Symbol string, TimeZone string"
SEC = 1_000_000_000


def test_gaps_across_bucket_boundaries(spark):
    rng = random.Random(5)
    t0 = 1_720_051_200 * SEC  # 2024-07-04 00:00 UTC
    times = sorted({t0 + rng.randrange(0, 30 * 3600) * SEC for _ in range(150)})
    rows = [("A", t, i, 1.0, 1.0, 1.0) for i, t in enumerate(times)] + [("A", times[3], 999, 1.0, 1.0, 1.0)]
    trades = spark.createDataFrame(rows, TICKS)
    instruments = spark.createDataFrame([("A", "America/New_York")], INSTRUMENTS)
    got = sorted(
        (r.GapStart, r.GapEnd, r.GapSeconds) for r in trading_gaps(trades, instruments, gap_minutes=20).collect()
    )
    ny = __import__("zoneinfo").ZoneInfo("America/New_York")

    def day(t):
        return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=t // SEC)).astimezone(ny).date()

    expected = sorted(
        (
            dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=a // 1000),
            dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=b // 1000),
            (b - a) / 1e9,
        )
        for a, b in zip(times, times[1:])
        if day(a) == day(b) and b - a > 20 * 60 * SEC
    )
    assert got == expected


def test_ohlc_ties_break_on_trade_id(spark):
    t = 1_720_051_200 * SEC
    rows = [
        ("A", t + 5, 2, 10.0, 1.0, 1.0),
        ("A", t + 5, 1, 11.0, 1.0, 1.0),  # same time, smaller id: the open
        ("A", t + 9, 3, 12.0, 2.0, 1.0),
        ("A", t + 9, 4, 9.0, None, 1.0),  # same time, larger id: the close
        ("A", t + 3600 * SEC, 5, 0.0, 1.0, 1.0),  # next hour, zero price counts
    ]
    bars = {r.BarStart: r for r in ohlc_bars(spark.createDataFrame(rows, TICKS)).collect()}
    first = bars[dt.datetime(2024, 7, 4, 0, 0)]
    assert (first.Open, first.High, first.Low, first.Close, first.Volume, first.TradeCount) == (11.0, 12.0, 9.0, 9.0, 4.0, 4)
    assert bars[dt.datetime(2024, 7, 4, 1, 0)].Open == 0.0


def test_top_symbols_ties_by_symbol(spark):
    rows = [("B", 1, 1, 1.0, 1.0, 5.0), ("A", 1, 2, 1.0, 1.0, 5.0), ("C", 1, 3, 1.0, 1.0, 7.0), ("D", 1, 4, 1.0, 1.0, None)]
    got = [tuple(r) for r in top_symbols_by_value(spark.createDataFrame(rows, TICKS), k=2).collect()]
    assert got == [(1, "C", 7.0, 1), (2, "A", 5.0, 1)]
