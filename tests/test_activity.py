"""Value bars, bursts, odd prices and activity levels on small made-up trades, against plain loops."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from ticklens.operators import activity

SCHEMA = "TradeId long, Symbol string, SaleDateTime long, Price double, Quantity double, SaleValue double, ReceivedAt timestamp"
START = 1_720_000_000_000_000_000
DAY = 86_400_000_000_000


@pytest.fixture(scope="module")
def rows():
    """One busy and two quiet instruments, with trades at one time, exact gaps, large trades and a corrected message."""
    rng, out, received = random.Random(4), [], dt.datetime(2024, 7, 5)
    for symbol, n in (("HOT", 900), ("B", 60), ("C", 5)):
        at = START
        for _ in range(n):
            at += rng.choice([0, 1_000, 10**9, 30 * 10**9, 30 * 10**9 + 1_000, 900 * 10**9])
            price = round(100 + rng.random(), 2) * (10 if rng.random() < 0.03 else 1)
            value = rng.choice([0.1, 250_000.0, 999_999.99, 3_500_000.0])
            out.append((len(out), symbol, at, price, 1.0, value, received))
    return out


@pytest.fixture(scope="module")
def trades(spark, rows):
    earlier = [(*row[:3], 5.0, *row[4:6], row[6] - dt.timedelta(hours=1)) for row in rows[::7]]
    bad = [(9_000, None, START, 1.0, 1.0, 1.0, None), (9_001, "B", START, -1.0, 1.0, 1.0, None), (9_002, "B", None, 1.0, 1.0, 1.0, None)]
    return spark.createDataFrame([*rows, *earlier, *bad], SCHEMA).repartition(5).cache()


def by_symbol(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        found.setdefault(row[1], []).append(row)
    return found


def test_value_bars(trades, rows):
    want = {}
    for symbol, own in by_symbol(rows).items():
        cents = 0
        for row in own:
            want.setdefault((symbol, cents // 100_000_000), []).append(row[3])
            cents += round(row[5] * 100)
    got = {(r.Symbol, r.BarNo): (r.Open, r.High, r.Low, r.Close, r.TradeCount) for r in activity.value_bars(trades).collect()}
    assert got == {key: (p[0], max(p), min(p), p[-1], len(p)) for key, p in want.items()}


def test_bursts(trades, rows):
    want = set()
    for symbol, own in by_symbol(rows).items():
        run = []
        for row in [*own, (0, symbol, 1 << 62)]:
            if run and row[2] // 1000 - run[-1] > 30_000_000:
                if len(run) >= 3:
                    want.add((symbol, run[0], run[-1], len(run)))
                run = []
            run.append(row[2] // 1000)
    found = activity.bursts(trades).selectExpr("Symbol", "unix_micros(BurstStart)", "unix_micros(BurstEnd)", "TradeCount")
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 20


@pytest.mark.parametrize("block", [10, 37, 20_000])
def test_odd_prices(spark, trades, rows, block):
    want = {}
    for own in by_symbol(rows).values():
        for i, row in enumerate(own):
            near = [r[3] for r in own[max(0, i - 10) : i] + own[i + 1 : i + 11]]
            if len(near) >= 10:
                middle = statistics.median(near)
                scale = max(1.4826 * statistics.median(abs(p - middle) for p in near), 0.01 if row[1] == "HOT" else 0)
                if abs(row[3] - middle) - 5 * scale > 1e-9:
                    want[row[0]] = pytest.approx((middle, scale))
    instruments = spark.createDataFrame([("HOT", 0.01), ("X", 1.0)], "Symbol string, TickSize double")
    found = activity.odd_prices(trades, instruments, block=block).collect()
    assert {r.TradeId: (r.MedianPrice, r.Scale) for r in found} == want and len(found) == len(want) > 5


def test_shifts_are_found_and_steady_series_stay_whole():
    rng = np.random.default_rng(1)
    shifted = np.concatenate([rng.poisson(10, 60), rng.poisson(40, 50), rng.poisson(5, 40)])
    found = activity.stretches(shifted)
    assert [stop for _, stop in found] == pytest.approx([60, 110, 150], abs=1)
    assert activity.stretches(np.full(100, 7)) == [(0, 100)]
    assert activity.stretches(np.array([0] * 9 + [9] * 10)) == [(0, 19)]  # too short to cut
    assert sum(len(activity.stretches(rng.poisson(20, 170))) > 1 for _ in range(200)) < 10


def test_activity_levels_count_dates_without_trades(spark):
    days = lambda symbol, chosen: [(symbol, START + d * DAY + i) for d in chosen for i in range(2)]
    rows = days("A", range(40)) + days("B", range(20, 40)) + days("GONE", [50])
    trades = spark.createDataFrame([(i, s, at, 1.0, 1.0, 1.0, None) for i, (s, at) in enumerate(rows)], SCHEMA)
    instruments = spark.createDataFrame([(s, "X", "UTC") for s in "AB"], "Symbol string, Exchange string, TimeZone string")
    got = sorted((r.Symbol, r.Dates, r.MeanTrades) for r in activity.activity_levels(trades, instruments).collect())
    assert got == [("A", 40, 2.0), ("B", 20, 0.0), ("B", 20, 2.0)]
