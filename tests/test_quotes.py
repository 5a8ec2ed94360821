"""As-of quotes, positions against the bid and ask, and spreads on hand-built rows."""

import random

import pytest

from ticklens.functions.trades import bidask_position
from ticklens.operators.quotes import asof_quotes, effective_spread_by_symbol

TRADE_SCHEMA = "TradeId long, Symbol string, SaleDateTime long, Price double"
QUOTE_SCHEMA = "QuoteDateTime long, Symbol string, Venue string, BidPrice double, BidSize double, AskPrice double, AskSize double"
HOUR = 3_600_000_000_000


def brute_force(trades, quotes):
    out = []
    for tid, sym, t, price in trades:
        best = None
        if sym is not None and t is not None:
            for q in quotes:
                if q[0] is not None and q[1] == sym and q[0] <= t and (best is None or q[0] > best[0]):
                    best = q
        out.append((tid, sym, t, price, *((best[0], best[3], best[5]) if best else (None, None, None))))
    return sorted(out, key=repr)


def run(spark, trades, quotes, bucket_seconds=60):
    got = asof_quotes(
        spark.createDataFrame(trades, TRADE_SCHEMA),
        spark.createDataFrame(quotes, QUOTE_SCHEMA),
        trade_cols=["TradeId", "Symbol", "SaleDateTime", "Price"],
        bucket_seconds=bucket_seconds,
    )
    return sorted((tuple(r) for r in got.collect()), key=repr)


def test_edges(spark):
    t0 = 1_720_000_000_000_000_000
    quotes = [
        (t0, "A", "X", 10.0, 1.0, 10.5, 1.0),
        (t0 + 5, "A", "Y", 10.1, 1.0, None, None),  # one-sided
        (t0 + 3 * HOUR, "B", "X", 20.0, 1.0, 20.2, 1.0),
        (None, "A", "X", 99.0, 1.0, 99.0, 1.0),  # no time: never matches
    ]
    trades = [
        (1, "A", t0 - 1, 9.0),  # before any quote
        (2, "A", t0, 10.2),  # same nanosecond as a quote
        (3, "A", t0 + 5, 10.2),
        (4, "A", t0 + 7 * HOUR, 10.3),  # quote six empty hours back
        (5, "B", t0 + 3 * HOUR - 1, 20.1),
        (6, None, t0 + 10, 1.0),
        (7, "A", None, 1.0),
        (8, "C", t0 + 10, 1.0),  # no quotes for the symbol
        (8, "C", t0 + 10, 1.0),  # repeat keeps its own row
    ]
    assert run(spark, trades, quotes) == brute_force(trades, quotes)


def test_random_against_brute_force(spark):
    rng = random.Random(11)
    t0 = 1_720_000_000_000_000_000
    symbols = ["A", "B", "C", "HOT"]
    quotes = [
        (t0 + rng.randrange(0, 30 * HOUR), rng.choice(symbols), "X", float(i), 1.0, float(i) + 0.5, 1.0)
        for i in range(300)
    ]
    trades = [
        (i, rng.choice(symbols + [None]), rng.choice([None] + [t0 + rng.randrange(-HOUR, 32 * HOUR)] * 20), 1.0)
        for i in range(600)
    ]
    for bucket in (600, 3600, 86400):
        assert run(spark, trades, quotes, bucket) == brute_force(trades, quotes)
