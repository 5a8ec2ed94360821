"""Trade-versus-quote queries: positions against the bid and ask, as-of quotes, spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.timeconv import hour_of_day
from ticklens.functions.trades import bidask_position
from ticklens.operators.quotes import asof_quotes, effective_spread_by_symbol, quoted_spread_by_hour
from ticklens.plans.sqlparts import UTC_HOUR_EXPR
from ticklens.sources.ticks import read_quotes, read_trades

_POSITION_SQL = """CASE
    WHEN Price IS NULL OR BidPrice IS NULL OR AskPrice IS NULL OR BidPrice > AskPrice THEN 'unknown'
    WHEN Price > AskPrice THEN 'above_ask'
    WHEN Price = AskPrice THEN 'at_ask'
    WHEN Price < BidPrice THEN 'below_bid'
    WHEN Price = BidPrice THEN 'at_bid'
    ELSE 'inside' END"""

SALE_VS_BIDASK_CLASSIFICATION_SQL = f"""
SELECT TradeId, Symbol, Price, BidPrice, AskPrice, {_POSITION_SQL} AS Position FROM tick_sales
"""


def sale_vs_bidask_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade placed against the bid and ask carried on its own message."""
    trades = read_trades(spark, folder).select("TradeId", "Symbol", "Price", "BidPrice", "AskPrice")
    return trades.withColumn("Position", bidask_position())


SALE_VS_BIDASK_HOURLY_SQL = f"""
SELECT {UTC_HOUR_EXPR} AS HourOfDay, {_POSITION_SQL} AS Position, count(*) AS TradeCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity
FROM tick_sales GROUP BY 1, 2
"""


def sale_vs_bidask_hourly(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Hour-of-day trade count, value and quantity split by position against the bid and ask."""
    trades = read_trades(spark, folder)
    tagged = trades.select(
        hour_of_day("SaleDateTime", zone).alias("HourOfDay"),
        bidask_position().alias("Position"),
        "SaleValue",
        "Quantity",
    )
    return tagged.groupBy("HourOfDay", "Position").agg(
        F.count(F.lit(1)).alias("TradeCount"),
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
    )


TRADE_QUOTE_ASOF_SQL = """
SELECT t.TradeId, t.Symbol, t.SaleDateTime, t.Price, q.QuoteDateTime,
       q.BidPrice AS QuoteBid, q.AskPrice AS QuoteAsk
FROM tick_sales t
ASOF LEFT JOIN (SELECT * FROM bidask_quotes WHERE QuoteDateTime IS NOT NULL) q
  ON t.Symbol = q.Symbol AND t.SaleDateTime >= q.QuoteDateTime
"""


def trade_quote_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with the latest quote for its instrument at or before the trade time."""
    return asof_quotes(
        read_trades(spark, folder),
        read_quotes(spark, folder),
        trade_cols=["TradeId", "Symbol", "SaleDateTime", "Price"],
    )


QUOTED_SPREAD_BY_HOUR_SQL = """
SELECT CAST(hour(make_timestamp(((QuoteDateTime - ((QuoteDateTime % 1000000000) + 1000000000) % 1000000000)
            // 1000000000) * 1000000)) AS INTEGER) AS HourOfDay,
       count(*) AS QuoteCount, avg(AskPrice - BidPrice) AS AvgSpread,
       avg(10000 * (AskPrice - BidPrice) / ((AskPrice + BidPrice) / 2)) AS AvgSpreadBps
FROM bidask_quotes
WHERE BidPrice IS NOT NULL AND AskPrice IS NOT NULL AND BidPrice > 0 AND AskPrice >= BidPrice
GROUP BY 1
"""


def quoted_spread(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Average quoted bid-ask spread by hour of day."""
    return quoted_spread_by_hour(read_quotes(spark, folder), zone)


EFFECTIVE_SPREAD_BY_SYMBOL_SQL = f"""
SELECT Symbol, count(*) AS TradeCount,
       avg(10000 * 2 * abs(Price - (QuoteBid + QuoteAsk) / 2) / ((QuoteBid + QuoteAsk) / 2)) AS AvgEffectiveSpreadBps
FROM ({TRADE_QUOTE_ASOF_SQL})
WHERE Price > 0 AND QuoteBid > 0 AND QuoteAsk >= QuoteBid AND QuoteBid IS NOT NULL AND QuoteAsk IS NOT NULL
GROUP BY Symbol
"""


def effective_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Average effective spread paid per instrument against the prevailing quote midpoint."""
    return effective_spread_by_symbol(trade_quote_asof(spark, folder))


def quote_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument, how stale the prevailing quote is when its trades print."""
    from ticklens.operators.quotes import quote_age_at_trade

    return quote_age_at_trade(trade_quote_asof(spark, folder))
