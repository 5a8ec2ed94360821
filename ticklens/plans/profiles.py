"""Intraday shape queries: instrument clusters by value profile, hourly value forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.operators.bars import instrument_zones, with_instrument_zone
from ticklens.operators.profiles import cluster_value_profiles, forecast_hourly_value, hourly_value_shares
from ticklens.sources.ticks import read_instruments, read_tick_folder, read_trades


def volume_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Instruments grouped into ``k`` clusters by the shape of their intraday value profile.

    Hours are taken in each instrument's home-exchange zone, so the clusters
    reflect trading patterns (open-heavy, close-heavy, flat) rather than
    which exchange an instrument lists on.
    """
    instruments = read_instruments(spark, folder)
    trades = with_instrument_zone(read_trades(spark, folder), instruments)
    shares = hourly_value_shares(trades, F.col("TimeZone"), instrument_zones(instruments))
    return cluster_value_profiles(shares, k)


def hourly_value_forecast(spark: SparkSession, folder: str, zone: str = "UTC", alpha: float = 0.2) -> DataFrame:
    """Next-trading-day traded value per hour of day, smoothed over past hourly totals."""
    return forecast_hourly_value(read_tick_folder(spark, folder), zone, alpha)
