"""Approximate hour-of-day queries: price percentiles and distinct instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.approx import distinct_symbols_by_hour, price_quantiles_by_hour
from ticklens.sources.ticks import read_tick_folder, read_trades


def approx_price_quantiles_by_hour(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Approximate 5th, 50th and 95th percentile trade price by hour of day, both layouts."""
    ticks = read_tick_folder(spark, folder).select("SaleDateTime", "Price")
    return price_quantiles_by_hour(ticks, zone)


def approx_distinct_symbols_by_hour(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Approximate number of distinct instruments traded in each hour of day."""
    return distinct_symbols_by_hour(read_trades(spark, folder), zone)
