"""Queries across venues, sessions and instruments: auctions, best quotes, impact, momentum, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.markets import auction_bursts, consolidated_quotes, price_impact
from ticklens.operators.returns import momentum_returns, return_correlations
from ticklens.plans.bars import DAILY_RETURNS_BY_SYMBOL_SQL, daily_returns_by_symbol
from ticklens.plans.sqlparts import SECONDS_EXPR
from ticklens.sources.ticks import read_instruments, read_quotes, read_table, read_trades

AUCTION_BURST_REPORT_SQL = f"""
WITH placed AS (
  SELECT s.*, t.SaleValue, timezone(s.TimeZone, to_timestamp({SECONDS_EXPR})) AS wall,
         date_diff('second', date_trunc('day', wall), wall) AS clock,
         clock >= AuctionOpen AND clock < AuctionClose AS auction,
         NOT auction AND clock >= SessionOpen AND clock < SessionClose AS continuous
  FROM tick_sales t JOIN instruments i USING (Symbol) JOIN exchange_sessions s ON s.Exchange = i.Exchange
  WHERE SaleDateTime >= 946684800000000000)
SELECT Exchange, CAST(wall AS DATE) AS TradeDate,
       count(*) FILTER (auction) AS AuctionTrades, coalesce(sum(SaleValue) FILTER (auction), 0) AS AuctionValue,
       count(*) FILTER (continuous) AS ContinuousTrades,
       coalesce(sum(SaleValue) FILTER (continuous), 0) AS ContinuousValue,
       coalesce(sum(SaleValue) FILTER (auction), 0) / nullif(coalesce(sum(SaleValue), 0), 0) AS AuctionShare
FROM placed WHERE auction OR continuous
GROUP BY 1, 2
"""


def auction_burst_report(spark: SparkSession, folder: str) -> DataFrame:
    """Value traded in each exchange's closing auction against its continuous session, per trade date."""
    sessions = read_table(spark, folder, "exchange_sessions")
    return auction_bursts(read_trades(spark, folder), read_instruments(spark, folder), sessions)


CONSOLIDATED_BEST_QUOTES_SQL = f"""
WITH q AS (
  SELECT b.*, CAST(timezone(coalesce(i.TimeZone, 'UTC'),
                            to_timestamp({SECONDS_EXPR.replace('SaleDateTime', 'QuoteDateTime')})) AS DATE) AS TradeDate
  FROM bidask_quotes b LEFT JOIN instruments i USING (Symbol) WHERE QuoteDateTime IS NOT NULL),
seen AS (
  SELECT * FROM (SELECT DISTINCT Symbol, TradeDate, QuoteDateTime FROM q)
  JOIN (SELECT DISTINCT Symbol, TradeDate, Venue FROM q) USING (Symbol, TradeDate)),
best AS (
  SELECT s.Symbol, s.QuoteDateTime, s.TradeDate,
         max(q.BidPrice) FILTER (q.BidPrice > 0 AND q.BidSize > 0) AS BestBid,
         min(q.AskPrice) FILTER (q.AskPrice > 0 AND q.AskSize > 0) AS BestAsk
  FROM seen s ASOF LEFT JOIN q
    ON s.Symbol = q.Symbol AND s.TradeDate = q.TradeDate AND s.Venue = q.Venue AND s.QuoteDateTime >= q.QuoteDateTime
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN BestBid IS NULL OR BestAsk IS NULL THEN 'incomplete' WHEN BestBid > BestAsk THEN 'crossed'
               WHEN BestBid = BestAsk THEN 'locked' ELSE 'normal' END AS MarketState
FROM best
"""


def consolidated_best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument's best bid and ask over all venues, whenever one of them quoted."""
    return consolidated_quotes(read_quotes(spark, folder), read_instruments(spark, folder))


PRICE_IMPACT_BY_SYMBOL_SQL = """
WITH q AS (SELECT *, (BidPrice + AskPrice) / 2 AS mid, BidPrice > 0 AND AskPrice >= BidPrice AS sound
           FROM bidask_quotes WHERE QuoteDateTime IS NOT NULL),
first AS (SELECT t.Symbol, t.Price, t.SaleDateTime + 300000000000 AS later, q.mid AS m0
          FROM tick_sales t ASOF JOIN q ON t.Symbol = q.Symbol AND t.SaleDateTime >= q.QuoteDateTime
          WHERE t.Price > 0 AND q.sound AND abs(t.Price - q.mid) > 1e-9 * q.mid)
SELECT f.Symbol, count(*) AS TradeCount,
       avg(20000 * sign(Price - m0) * (q.mid - m0) / m0) AS AvgImpactBps,
       avg(20000 * sign(Price - m0) * (Price - q.mid) / m0) AS AvgRealizedSpreadBps
FROM first f ASOF JOIN q ON f.Symbol = q.Symbol AND f.later >= q.QuoteDateTime
WHERE q.sound
GROUP BY 1
"""


def price_impact_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """How far quotes follow each instrument's trades within five minutes, and the spread that remains."""
    return price_impact(read_trades(spark, folder), read_quotes(spark, folder))


MOMENTUM_BACKTEST_SQL = f"""
WITH signals AS (
  SELECT r.*, i.Exchange, lag(ClosePrice, 1) OVER w / lag(ClosePrice, 21) OVER w AS signal
  FROM ({DAILY_RETURNS_BY_SYMBOL_SQL}) r JOIN instruments i USING (Symbol)
  WINDOW w AS (PARTITION BY Symbol ORDER BY TradeDate)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Exchange, TradeDate ORDER BY signal DESC, Symbol)
            <= ceil(count(*) OVER (PARTITION BY Exchange, TradeDate) / 10) AS held
  FROM signals WHERE signal IS NOT NULL),
days AS (
  SELECT Exchange, TradeDate, count(*) AS Candidates, count(*) FILTER (held) AS Held,
         avg(DailyReturn) FILTER (held) AS StrategyReturn, avg(DailyReturn) AS MarketReturn
  FROM ranked GROUP BY 1, 2)
SELECT *, product(1 + StrategyReturn) OVER (PARTITION BY Exchange ORDER BY TradeDate) AS Growth FROM days
"""


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What holding each exchange's best performers of the last 20 trading days would have returned."""
    return momentum_returns(daily_returns_by_symbol(spark, folder), read_instruments(spark, folder))


RETURN_CORRELATION_PAIRS_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_RETURNS_BY_SYMBOL_SQL}) WHERE DailyReturn IS NOT NULL)
SELECT a.Symbol AS SymbolA, b.Symbol AS SymbolB, count(*) AS CommonDates,
       CASE WHEN min(a.DailyReturn) < max(a.DailyReturn) AND min(b.DailyReturn) < max(b.DailyReturn)
            THEN corr(a.DailyReturn, b.DailyReturn) END AS Correlation
FROM r a JOIN r b ON a.TradeDate = b.TradeDate AND a.Symbol < b.Symbol
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def return_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily returns for every two instruments that share 20 trade dates or more."""
    return return_correlations(daily_returns_by_symbol(spark, folder))
