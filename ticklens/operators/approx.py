"""Approximate hour-of-day statistics with bounded memory per group.

``percentile_approx`` keeps a Greenwald-Khanna style summary and
``approx_count_distinct`` a HyperLogLog++ sketch per group; both merge
map-side, so an hour holding a third of all trades costs one small sketch per
task rather than a sort of its prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.functions.timeconv import ZoneArg, hour_of_day

# Quantile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def price_quantiles_by_hour(
    ticks: DataFrame,
    zone: ZoneArg = "UTC",
    quantiles: tuple[float, float, float] = (0.05, 0.50, 0.95),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price (each an observed price) per hour of day."""
    q = (
        ticks.where(F.col("Price").isNotNull())
        .withColumn("HourOfDay", hour_of_day("SaleDateTime", zone))
        .groupBy("HourOfDay")
        .agg(
            F.count(F.lit(1)).alias("PriceCount"),
            F.percentile_approx("Price", list(quantiles), accuracy).alias("_q"),
        )
    )
    return q.select(
        "HourOfDay",
        "PriceCount",
        F.col("_q")[0].alias("P05"),
        F.col("_q")[1].alias("P50"),
        F.col("_q")[2].alias("P95"),
    )


def distinct_symbols_by_hour(trades: DataFrame, zone: ZoneArg = "UTC", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact trade count and approximate number of distinct instruments per hour of day."""
    return (
        trades.where(F.col("Symbol").isNotNull())
        .withColumn("HourOfDay", hour_of_day("SaleDateTime", zone))
        .groupBy("HourOfDay")
        .agg(
            F.count(F.lit(1)).alias("TradeCount"),
            F.approx_count_distinct("Symbol", rsd).alias("DistinctSymbols"),
        )
    )
