"""Queries on how trading runs over an instrument's history: value bars, bursts, odd prices, shifts of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.activity import activity_levels, bursts, odd_prices, value_bars
from ticklens.plans.quality import TICK_VALIDATION_QUARANTINE_SQL
from ticklens.sources.ticks import read_instruments, read_trades

FINAL_TRADES_SQL = f"""
SELECT * FROM ({TICK_VALIDATION_QUARANTINE_SQL}) WHERE IsValid
QUALIFY row_number() OVER (PARTITION BY TradeId ORDER BY ReceivedAt DESC, SaleDateTime DESC) = 1
"""

DOLLAR_BARS_SQL = f"""
WITH t AS (
  SELECT *, coalesce(sum(CAST(SaleValue AS DECIMAL(20, 2))) OVER (
      PARTITION BY Symbol ORDER BY SaleDateTime, TradeId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM ({FINAL_TRADES_SQL}) WHERE SaleValue > 0)
SELECT Symbol, CAST((before - before % 1000000) / 1000000 AS BIGINT) AS BarNo, min(SaleDateTime) AS FirstSaleDateTime,
       max(SaleDateTime) AS LastSaleDateTime, first(Price ORDER BY SaleDateTime, TradeId) AS Open, max(Price) AS High,
       min(Price) AS Low, last(Price ORDER BY SaleDateTime, TradeId) AS Close, sum(SaleValue) AS TotalSaleValue,
       sum(Quantity) AS TotalQuantity, count(*) AS TradeCount
FROM t GROUP BY 1, 2
"""


def dollar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Price bars that close each time a million has traded, so busy and quiet periods carry equal weight."""
    return value_bars(read_trades(spark, folder))


TRADING_BURSTS_SQL = f"""
WITH t AS (SELECT *, make_timestamp(SaleDateTime // 1000) AS traded FROM ({FINAL_TRADES_SQL})),
marked AS (
  SELECT *, coalesce(traded > lag(traded) OVER (PARTITION BY Symbol ORDER BY traded) + INTERVAL 30 SECONDS, true) AS fresh FROM t),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY Symbol ORDER BY traded) AS run FROM marked)
SELECT Symbol, min(traded) AS BurstStart, max(traded) AS BurstEnd, count(*) AS TradeCount, sum(SaleValue) AS TotalSaleValue,
       sum(Quantity) AS TotalQuantity, max(Price) AS High, min(Price) AS Low
FROM numbered GROUP BY Symbol, run HAVING count(*) >= 3
"""


def trading_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three trades or more in an instrument that follow each other within 30 seconds."""
    return bursts(read_trades(spark, folder))


OUTLIER_TRADES_SQL = f"""
WITH near AS (
  SELECT *, list(Price) OVER (PARTITION BY Symbol ORDER BY SaleDateTime, TradeId
                              ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS others
  FROM ({FINAL_TRADES_SQL})),
middle AS (SELECT *, list_median(others) AS MedianPrice FROM near WHERE len(others) >= 10),
judged AS (
  SELECT m.*, greatest(1.4826 * list_median(list_transform(others, lambda p: abs(p - MedianPrice))), coalesce(TickSize, 0)) AS Scale
  FROM middle m LEFT JOIN instruments USING (Symbol))
SELECT TradeId, Symbol, SaleDateTime, Price, MedianPrice, Scale
FROM judged WHERE abs(Price - MedianPrice) - 5 * Scale > 1e-9
"""


def outlier_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades priced far from the ten before and the ten after them, which are likely errors."""
    return odd_prices(read_trades(spark, folder), read_instruments(spark, folder))


def activity_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of dates between shifts in an instrument's number of trades a day."""
    return activity_levels(read_trades(spark, folder), read_instruments(spark, folder))
