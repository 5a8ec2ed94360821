"""Approximate statistics stay within their stated error of the exact values."""

import pandas as pd

from ticklens.plans.approx import approx_distinct_symbols_by_hour, approx_price_quantiles_by_hour
from ticklens.sources.ticks import read_tick_folder, read_trades
from ticklens.functions.timeconv import hour_of_day


def test_quantiles_are_observed_prices_within_rank_error(spark, sf001):
    got = {r.HourOfDay: r for r in approx_price_quantiles_by_hour(spark, sf001).collect()}
    ticks = read_tick_folder(spark, sf001).where("Price IS NOT NULL")
    exact = ticks.select(hour_of_day("SaleDateTime").alias("h"), "Price").toPandas()
    for h, group in exact.groupby("h", dropna=False):
        key = None if pd.isna(h) else int(h)
        prices = sorted(group["Price"])
        n = len(prices)
        row = got[key]
        assert row.PriceCount == n
        assert row.P05 <= row.P50 <= row.P95
        for q, v in ((0.05, row.P05), (0.50, row.P50), (0.95, row.P95)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, (h, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_symbols_within_five_percent(spark, sf001):
    got = {r.HourOfDay: r for r in approx_distinct_symbols_by_hour(spark, sf001).collect()}
    trades = read_trades(spark, sf001).where("Symbol IS NOT NULL")
    exact = trades.select(hour_of_day("SaleDateTime").alias("h"), "Symbol").toPandas()
    for h, group in exact.groupby("h", dropna=False):
        key = None if pd.isna(h) else int(h)
        d = group["Symbol"].nunique()
        assert got[key].TradeCount == len(group)
        assert abs(got[key].DistinctSymbols - d) <= max(1, 0.05 * d)
