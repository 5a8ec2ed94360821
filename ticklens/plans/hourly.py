"""Hour-of-day summary queries over a tick data folder.

All of them share :func:`ticklens.operators.hourly.group_by_hour`; they differ
in the rows fed in (which tables, which dates, which trade versions) and the
keys the summary is split by.  ``zone`` is an IANA zone name, UTC by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.timeconv import hour_of_day
from ticklens.operators.bars import instrument_zones
from ticklens.operators.hourly import (
    group_by_hour,
    with_grand_total,
    with_trade_date_hour,
    within_local_dates,
)
from ticklens.operators.quality import latest_per_trade
from ticklens.plans.sqlparts import ALL_TICKS_SQL, SUMMARY_SELECT, UTC_HOUR_EXPR, UTC_WALL_EXPR
from ticklens.sources.ticks import read_instruments, read_tick_folder, read_trades

HOURLY_SUMMARY_SQL = f"""
SELECT {UTC_HOUR_EXPR} AS HourOfDay, {SUMMARY_SELECT}
FROM ({ALL_TICKS_SQL}) GROUP BY 1
"""


def hourly_summary(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Value, quantity and price range per hour of day over both tick layouts."""
    return group_by_hour(read_tick_folder(spark, folder), zone)


HOURLY_SUMMARY_BY_SYMBOL_SQL = f"""
SELECT Symbol, {UTC_HOUR_EXPR} AS HourOfDay, count(*) AS TradeCount, {SUMMARY_SELECT}
FROM tick_sales GROUP BY 1, 2
"""


def hourly_summary_by_symbol(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The hour-of-day summary per instrument, with a trade count."""
    return group_by_hour(read_trades(spark, folder), zone, keys=["Symbol"], with_count=True)


HOURLY_SUMMARY_BY_VENUE_SQL = f"""
SELECT Venue, {UTC_HOUR_EXPR} AS HourOfDay, count(*) AS TradeCount, {SUMMARY_SELECT}
FROM tick_sales GROUP BY 1, 2
"""


def hourly_summary_by_venue(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The hour-of-day summary per trading venue (home exchange, alternative or dark pool)."""
    return group_by_hour(read_trades(spark, folder), zone, keys=["Venue"], with_count=True)


HOURLY_SUMMARY_BY_TRADE_DATE_SQL = f"""
SELECT CAST({UTC_WALL_EXPR} AS DATE) AS TradeDate, {UTC_HOUR_EXPR} AS HourOfDay,
       count(*) AS TradeCount, {SUMMARY_SELECT}
FROM ({ALL_TICKS_SQL}) GROUP BY 1, 2
"""


def hourly_summary_by_trade_date(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Summary per calendar hour (local date and hour), not pooled across dates.

    At a daylight-saving fall-back both passes of the repeated hour share one
    (date, hour) group, since the group key is the wall time.
    """
    ticks = with_trade_date_hour(read_tick_folder(spark, folder), zone)
    return ticks.groupBy("TradeDate", "HourOfDay").agg(
        F.count(F.lit(1)).alias("TradeCount"),
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.max("Price").alias("MaxPrice"),
        F.min("Price").alias("MinPrice"),
    )


HOURLY_SUMMARY_DATE_RANGE_SQL = f"""
SELECT {UTC_HOUR_EXPR} AS HourOfDay, {SUMMARY_SELECT}
FROM ({ALL_TICKS_SQL})
WHERE CAST({UTC_WALL_EXPR} AS DATE) BETWEEN DATE '2024-06-24' AND DATE '2024-07-05'
GROUP BY 1
"""


def hourly_summary_date_range(
    spark: SparkSession,
    folder: str,
    start: str = "2024-06-24",
    end: str = "2024-07-05",
    zone: str = "UTC",
) -> DataFrame:
    """The hour-of-day summary of trades whose local date lies in [start, end]."""
    ticks = within_local_dates(read_tick_folder(spark, folder), start, end, zone)
    return group_by_hour(ticks, zone)


HOURLY_SUMMARY_WITH_TOTAL_SQL = f"""
SELECT {UTC_HOUR_EXPR} AS HourOfDay, false AS IsTotal, {SUMMARY_SELECT}
FROM ({ALL_TICKS_SQL}) GROUP BY 1
UNION ALL
SELECT NULL AS HourOfDay, true AS IsTotal, {SUMMARY_SELECT}
FROM ({ALL_TICKS_SQL}) HAVING count(*) > 0
"""


def hourly_summary_with_total(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The hour-of-day summary plus one grand-total row (IsTotal true, HourOfDay null)."""
    return with_grand_total(group_by_hour(read_tick_folder(spark, folder), zone))


HOURLY_SUMMARY_EXCHANGE_LOCAL_SQL = """
SELECT i.Exchange,
       CAST(hour(timezone(coalesce(i.TimeZone, 'UTC'),
            to_timestamp((t.SaleDateTime - ((t.SaleDateTime % 1000000000) + 1000000000) % 1000000000)
                          // 1000000000))) AS INTEGER) AS HourOfDay,
       count(*) AS TradeCount, sum(t.SaleValue) AS TotalSaleValue, sum(t.Quantity) AS TotalQuantity,
       max(t.Price) AS MaxPrice, min(t.Price) AS MinPrice
FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
GROUP BY 1, 2
"""


def hourly_summary_exchange_local(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day summary per home exchange, each trade's hour in its exchange's zone.

    The instrument list supplies Exchange and TimeZone; trades of unknown
    instruments get a null Exchange and their hour in UTC.  The list is joined
    by Symbol; being one row per listed instrument, it is small enough for the
    planner's size-checked broadcast, so the trades are not shuffled for it.
    """
    trades = read_trades(spark, folder)
    instruments = read_instruments(spark, folder).select("Symbol", "Exchange", "TimeZone")
    joined = trades.join(instruments, "Symbol", "left")
    zone = F.coalesce(F.col("TimeZone"), F.lit("UTC"))
    tagged = joined.withColumn("HourOfDay", hour_of_day("SaleDateTime", zone, instrument_zones(instruments)))
    return tagged.groupBy("Exchange", "HourOfDay").agg(
        F.count(F.lit(1)).alias("TradeCount"),
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.max("Price").alias("MaxPrice"),
        F.min("Price").alias("MinPrice"),
    )


HOURLY_SUMMARY_LATEST_TRADES_SQL = f"""
SELECT {UTC_HOUR_EXPR} AS HourOfDay, count(*) AS TradeCount, {SUMMARY_SELECT}
FROM (SELECT * FROM tick_sales QUALIFY row_number() OVER (PARTITION BY TradeId ORDER BY ReceivedAt DESC) = 1)
GROUP BY 1
"""


def hourly_summary_latest_trades(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The hour-of-day summary over cleaned trades: one row per trade id, its latest message."""
    return group_by_hour(latest_per_trade(read_trades(spark, folder)), zone, with_count=True)


HOURLY_SUMMARY_BY_SECTOR_SQL = f"""
SELECT i.Sector, {UTC_HOUR_EXPR.replace('SaleDateTime', 't.SaleDateTime')} AS HourOfDay, count(*) AS TradeCount,
       sum(t.SaleValue) AS TotalSaleValue, sum(t.Quantity) AS TotalQuantity,
       max(t.Price) AS MaxPrice, min(t.Price) AS MinPrice
FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
GROUP BY 1, 2
"""


def hourly_summary_by_sector(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The hour-of-day summary per instrument sector.

    Sector comes from the instrument list (exact Symbol match); trades of
    unlisted instruments and instruments without a sector share the null
    sector group.  The list is joined before aggregating, through the
    planner's size-checked broadcast, and the summary is combined map-side.
    """
    sectors = read_instruments(spark, folder).select("Symbol", "Sector")
    trades = read_trades(spark, folder).join(sectors, "Symbol", "left")
    return group_by_hour(trades, zone, keys=["Sector"], with_count=True)
