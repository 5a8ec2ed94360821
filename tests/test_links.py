"""Price steps that overlap, spanning forests and stored price sketches, against plain loops."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from ticklens.operators import links
from ticklens.sources.price_sketches import price_ranges, store_price_sketches

SCHEMA = "TradeId long, Symbol string, SaleDateTime long, Price double, Quantity double, SaleValue double, ReceivedAt timestamp"
START = 1_720_000_000_000_000_000  # 2024-07-03 09:46:40 UTC
DAY = 86_400 * 10**9
RECEIVED = dt.datetime(2024, 7, 9)


@pytest.fixture(scope="module")
def instruments(spark):
    rows = [("A", "X", "UTC"), ("B", "X", "UTC"), ("C", "X", "UTC"), ("D", "Y", "UTC"), ("E", None, "UTC")]
    return spark.createDataFrame(rows, "Symbol string, Sector string, TimeZone string")


@pytest.mark.parametrize("block_seconds", [600, 21_600])
def test_lead_lag_equals_a_loop_over_all_steps(spark, instruments, block_seconds):
    rng, rows = random.Random(2), []
    for symbol in "ABCDE":
        for day in range(3):
            at = START + day * DAY
            for _ in range(40):
                at += rng.choice([0, 60, 60, 240, 1_500]) * 10**9  # shared times, equal ends, long steps
                rows.append((len(rows), symbol, at, 100 + rng.random(), 1.0, 1.0, RECEIVED))
    steps = {s: [] for s in "ABC"}
    for symbol, own in steps.items():
        prices = {r[2]: r[3] for r in rows if r[1] == symbol}
        times = sorted(prices)
        own += [(s, e, math.log(prices[e] / prices[s])) for s, e in zip(times, times[1:]) if s // DAY == e // DAY]
    want = {}
    for a, b in ("AB", "AC", "BC"):
        scale = math.sqrt(sum(r * r for *_, r in steps[a]) * sum(r * r for *_, r in steps[b]))

        def together(seconds):
            lag = seconds * 10**9
            return [r * q for s, e, r in steps[a] for t, f, q in steps[b] if s < f - lag and t - lag < e]

        first, second = (sum((sum(together(g * sign)) / scale) ** 2 for g in links.LAGS) for sign in (1, -1))
        want[a, b] = pytest.approx((len(together(0)), sum(together(0)) / scale, first, second))
    found = links.lead_lag(spark.createDataFrame(rows, SCHEMA), instruments, block_seconds=block_seconds).collect()
    assert {(r.SymbolA, r.SymbolB): (r.Overlaps, r.Correlation, r.AFirst, r.BFirst) for r in found} == want


def test_forest_keeps_the_strongest_links_of_each_group(spark):
    rng = random.Random(3)
    groups = [[f"s{i}" for i in range(30)], ["é", "z", "Z"], ["p", "q"]]
    rows = [(*sorted(p), rng.choice([-0.5, 0.1, round(rng.random(), 3)])) for g in groups for i, a in enumerate(g) for p in [(a, b) for b in g[:i]]]
    rows.append(("p", "s1", None))
    group, want = {s: {s} for g in groups for s in g}, []
    for a, b, value in sorted((r for r in rows if r[2] is not None), key=lambda r: (-r[2], r[0], r[1])):
        if group[a] is not group[b]:
            want.append((a, b, value))
            group[a] |= group[b]
            for s in group[b]:
                group[s] = group[a]
    pairs = spark.createDataFrame(rows, "SymbolA string, SymbolB string, Correlation double").repartition(4)
    found = links.correlation_forest(pairs, parts=(7, 1)).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, v, min(group[a])) for a, b, v in want)
    assert len(found) == 29 + 2 + 1
    assert links.correlation_forest(pairs.limit(0)).count() == 0


def test_ranges_are_answered_from_sketches_that_can_be_replaced_by_date(spark, instruments, scratch):
    rng = np.random.default_rng(5)
    prices = np.round(rng.lognormal(3, 1, 30_000), 2)
    rows = [(i, "A", START + i % 4 * DAY, float(p), 1.0, 1.0, RECEIVED) for i, p in enumerate(prices)]
    rows += [(40_000, "B", START, 5.0, 1.0, 1.0, RECEIVED), (40_001, "NEW", START + DAY, 7.0, 1.0, 1.0, RECEIVED)]
    trades = spark.createDataFrame(rows, SCHEMA)
    store = f"{scratch}/sketches"
    store_price_sketches(trades, instruments, store)
    ranges = [("2024-07-03", "2024-07-04"), ("2024-07-04", "2024-07-31")]
    found = {(r.RangeStart.day, r.Symbol): r for r in price_ranges(spark, store, ranges).collect()}
    assert sorted(found) == [(3, "A"), (3, "B"), (3, "NEW"), (4, "A"), (4, "NEW")]
    for day, kept in ((3, [0, 1]), (4, [1, 2, 3])):
        row, own = found[day, "A"], np.sort(np.concatenate([prices[k::4] for k in kept]))
        assert row.TradeCount == len(own)
        assert abs(row.DistinctPrices - len(set(own))) <= 0.05 * len(set(own))
        for q, value in ((0.05, row.P05), (0.5, row.P50), (0.95, row.P95)):
            low, high = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            assert low <= high and low - 0.02 * len(own) - 1 <= q * len(own) <= high + 0.02 * len(own) + 1
    assert tuple(found[3, "B"])[3:] == (1, 5.0, 5.0, 5.0, 1)

    # Corrected trades: one date changes, one has no trades left, and the others aren't touched.
    store_price_sketches(trades.where("Symbol = 'B'"), instruments, store, dates=["2024-07-03", "2024-07-04"])
    counts = {(r.RangeStart.day, r.Symbol): r.TradeCount for r in price_ranges(spark, store, ranges).collect()}
    assert counts == {(3, "B"): 1, (4, "A"): 15_000}
