"""Per-instrument queries: bars, VWAP, daily summaries and returns, gaps, profiles, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.bars import (
    daily_returns,
    daily_summary,
    intraday_value_profile,
    ohlc_bars,
    top_symbols_by_value,
    trading_gaps,
    vwap_by_hour,
)
from ticklens.plans.sqlparts import SECONDS_EXPR, UTC_HOUR_EXPR
from ticklens.sources.ticks import read_instruments, read_trades

# Local date of SaleDateTime in the instrument's zone (UTC when unlisted), joined as i.
_LOCAL_DATE_SQL = f"CAST(timezone(coalesce(i.TimeZone, 'UTC'), to_timestamp({SECONDS_EXPR})) AS DATE)"

HOURLY_OHLC_BARS_BY_SYMBOL_SQL = """
SELECT Symbol,
       make_timestamp(((SaleDateTime - ((SaleDateTime % 3600000000000) + 3600000000000) % 3600000000000)
                       // 3600000000000) * 3600000000) AS BarStart,
       first(Price ORDER BY SaleDateTime ASC, TradeId ASC) AS Open,
       max(Price) AS High, min(Price) AS Low,
       first(Price ORDER BY SaleDateTime DESC, TradeId DESC) AS Close,
       sum(Quantity) AS Volume, count(*) AS TradeCount
FROM tick_sales
WHERE Symbol IS NOT NULL AND SaleDateTime IS NOT NULL AND Price IS NOT NULL
GROUP BY 1, 2
"""


def hourly_ohlc_bars_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low, close, volume and trade count per instrument and UTC clock hour."""
    return ohlc_bars(read_trades(spark, folder), 3600)


HOURLY_VWAP_BY_SYMBOL_SQL = f"""
SELECT Symbol, {UTC_HOUR_EXPR} AS HourOfDay, sum(Quantity) AS Volume,
       sum(Price * Quantity) / sum(Quantity) AS Vwap, sum(SaleValue) AS ReportedValue
FROM tick_sales
WHERE Symbol IS NOT NULL AND SaleDateTime IS NOT NULL AND Price > 0 AND Quantity > 0
GROUP BY 1, 2
"""


def hourly_vwap_by_symbol(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Volume-weighted average price per instrument and hour of day."""
    return vwap_by_hour(read_trades(spark, folder), zone)


DAILY_SUMMARY_BY_SYMBOL_SQL = f"""
SELECT t.Symbol, {_LOCAL_DATE_SQL.replace('SaleDateTime', 't.SaleDateTime')} AS TradeDate,
       count(*) AS TradeCount, sum(t.SaleValue) AS TotalSaleValue, sum(t.Quantity) AS TotalQuantity,
       max(t.Price) AS High, min(t.Price) AS Low
FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
WHERE t.Symbol IS NOT NULL AND t.SaleDateTime IS NOT NULL
GROUP BY 1, 2
"""


def daily_summary_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and exchange-local trade date: trade count, value, quantity, high, low."""
    return daily_summary(read_trades(spark, folder), read_instruments(spark, folder))


DAILY_RETURNS_BY_SYMBOL_SQL = f"""
WITH closes AS (
  SELECT t.Symbol, {_LOCAL_DATE_SQL.replace('SaleDateTime', 't.SaleDateTime')} AS TradeDate,
         first(t.Price ORDER BY t.SaleDateTime DESC, t.TradeId DESC) AS ClosePrice
  FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
  WHERE t.Symbol IS NOT NULL AND t.Price > 0 AND t.SaleDateTime >= 946684800000000000
  GROUP BY 1, 2)
SELECT Symbol, TradeDate, ClosePrice,
       lag(ClosePrice) OVER (PARTITION BY Symbol ORDER BY TradeDate) AS PrevClose,
       ClosePrice / lag(ClosePrice) OVER (PARTITION BY Symbol ORDER BY TradeDate) - 1 AS DailyReturn
FROM closes
"""


def daily_returns_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Closing price per instrument and local trade date, with the return on the previous close."""
    return daily_returns(read_trades(spark, folder), read_instruments(spark, folder))


TRADING_GAP_REPORT_SQL = f"""
WITH times AS (
  SELECT DISTINCT t.Symbol, {_LOCAL_DATE_SQL.replace('SaleDateTime', 't.SaleDateTime')} AS TradeDate,
         t.SaleDateTime AS ts
  FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
  WHERE t.Symbol IS NOT NULL AND t.SaleDateTime >= 946684800000000000),
pairs AS (
  SELECT Symbol, TradeDate, lag(ts) OVER (PARTITION BY Symbol, TradeDate ORDER BY ts) AS s, ts AS e FROM times)
SELECT Symbol, TradeDate, make_timestamp(s // 1000) AS GapStart, make_timestamp(e // 1000) AS GapEnd,
       (e - s) / 1e9 AS GapSeconds
FROM pairs WHERE e - s > 1800000000000
"""


def trading_gap_report(spark: SparkSession, folder: str, gap_minutes: float = 30.0) -> DataFrame:
    """Intraday stretches longer than ``gap_minutes`` with no trading in an instrument."""
    return trading_gaps(read_trades(spark, folder), read_instruments(spark, folder), gap_minutes)


INTRADAY_VALUE_PROFILE_SQL = f"""
WITH h AS (
  SELECT Symbol, {UTC_HOUR_EXPR} AS HourOfDay, sum(SaleValue) AS HourValue
  FROM tick_sales
  WHERE Symbol IS NOT NULL AND SaleDateTime IS NOT NULL AND SaleValue IS NOT NULL
  GROUP BY 1, 2)
SELECT Symbol, HourOfDay, HourValue,
       CASE WHEN sum(HourValue) OVER (PARTITION BY Symbol) <> 0
            THEN HourValue / sum(HourValue) OVER (PARTITION BY Symbol) END AS ValueShare
FROM h
"""


def intraday_value_profile_by_symbol(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Each instrument's share of its traded value falling in each hour of the day."""
    return intraday_value_profile(read_trades(spark, folder), zone)


TOP_SYMBOLS_BY_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalSaleValue DESC, Symbol ASC) AS INTEGER) AS Rank,
       Symbol, TotalSaleValue, TradeCount
FROM (SELECT Symbol, sum(SaleValue) AS TotalSaleValue, count(*) AS TradeCount
      FROM tick_sales WHERE Symbol IS NOT NULL GROUP BY Symbol HAVING sum(SaleValue) IS NOT NULL)
QUALIFY Rank <= 20
"""


def top_symbols(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` instruments with the largest total traded value."""
    return top_symbols_by_value(read_trades(spark, folder), k)


VENUE_VALUE_SHARE_SQL = """
SELECT Symbol, Venue, count(*) AS TradeCount, sum(SaleValue) AS TotalSaleValue,
       CASE WHEN sum(sum(SaleValue)) OVER (PARTITION BY Symbol) <> 0
            THEN sum(SaleValue) / sum(sum(SaleValue)) OVER (PARTITION BY Symbol) END AS ValueShare
FROM tick_sales WHERE Symbol IS NOT NULL
GROUP BY Symbol, Venue
"""


def venue_value_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument's traded value split by venue (home exchange, alternative venues, dark pools)."""
    from ticklens.operators.bars import venue_shares

    return venue_shares(read_trades(spark, folder))


REALIZED_VOLATILITY_BY_SYMBOL_SQL = f"""
WITH slots AS (
  SELECT t.Symbol, {_LOCAL_DATE_SQL.replace('SaleDateTime', 't.SaleDateTime')} AS TradeDate,
         t.SaleDateTime // 300000000000 AS slot,
         first(t.Price ORDER BY t.SaleDateTime DESC, t.TradeId DESC) AS price
  FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
  WHERE t.Symbol IS NOT NULL AND t.Price > 0 AND t.SaleDateTime >= 946684800000000000
  GROUP BY 1, 2, 3),
r AS (
  SELECT Symbol, TradeDate,
         ln(price / lag(price) OVER (PARTITION BY Symbol, TradeDate ORDER BY slot)) AS ret
  FROM slots)
SELECT Symbol, TradeDate, count(ret) AS ReturnCount, sum(ret * ret) AS RealizedVariance,
       sqrt(sum(ret * ret)) AS RealizedVolatility
FROM r GROUP BY 1, 2
"""


def realized_volatility_by_symbol(spark: SparkSession, folder: str, interval_seconds: int = 300) -> DataFrame:
    """Daily realized volatility per instrument from five-minute last-trade returns."""
    from ticklens.operators.bars import realized_volatility

    return realized_volatility(read_trades(spark, folder), read_instruments(spark, folder), interval_seconds)


TRADE_SIZE_DISTRIBUTION_SQL = f"""
SELECT Symbol, {UTC_HOUR_EXPR} AS HourOfDay,
       CASE WHEN Quantity >= 1 THEN pow(10.0, floor(log10(Quantity))) END AS SizeBucket,
       count(*) AS TradeCount, sum(Quantity) AS TotalQuantity, sum(SaleValue) AS TotalSaleValue
FROM tick_sales WHERE Symbol IS NOT NULL
GROUP BY 1, 2, 3
"""


def trade_size_distribution(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Trade counts and value per instrument, hour of day and power-of-ten size bucket."""
    from ticklens.operators.bars import trade_size_buckets

    return trade_size_buckets(read_trades(spark, folder), zone)
