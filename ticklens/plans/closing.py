"""Queries on trading dates: official closing prices, restated totals, and a replay of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.closing import closing_prices, replayed_orders, restated_totals
from ticklens.operators.quality import validate_ticks
from ticklens.plans.activity import FINAL_TRADES_SQL
from ticklens.plans.quality import TICK_VALIDATION_QUARANTINE_SQL
from ticklens.plans.sqlparts import SECONDS_EXPR
from ticklens.sources import fs
from ticklens.sources.sinks import write_parquet
from ticklens.sources.ticks import read_instruments, read_table, read_trades

PRICE_LIST_SCHEMA = (
    "Symbol string, TradeDate date, Exchange string, ClosePrice double, CloseSource string, "
    "TradeCount long, TotalQuantity double, TotalSaleValue double"
)

TRADES_IN_HOURS_SQL = f"""
SELECT * FROM (
  SELECT t.*, i.Exchange, timezone(s.TimeZone, to_timestamp({SECONDS_EXPR})) AS wall, CAST(wall AS DATE) AS TradeDate,
         date_diff('second', date_trunc('day', wall), wall) AS clock,
         CASE WHEN clock >= AuctionOpen AND clock < AuctionClose THEN true
              WHEN clock >= SessionOpen AND clock < SessionClose THEN false END AS InAuction
  FROM ({FINAL_TRADES_SQL}) t JOIN instruments i USING (Symbol) JOIN exchange_sessions s ON s.Exchange = i.Exchange)
WHERE InAuction IS NOT NULL
"""

END_OF_DAY_PRICES_SQL = f"""
WITH t AS ({TRADES_IN_HOURS_SQL}),
own AS (
  SELECT Symbol, TradeDate, last(Price ORDER BY InAuction, SaleDateTime, TradeId) AS price, bool_or(InAuction) AS auction,
         count(*) AS n, sum(Quantity) AS quantity, sum(SaleValue) AS paid
  FROM t GROUP BY 1, 2),
listed AS (SELECT i.Symbol, i.Exchange, d.TradeDate
           FROM instruments i JOIN (SELECT DISTINCT Exchange, TradeDate FROM t) d ON i.Exchange = d.Exchange)
SELECT Symbol, TradeDate, Exchange,
       last_value(price IGNORE NULLS) OVER (PARTITION BY Symbol ORDER BY TradeDate) AS ClosePrice,
       CASE WHEN auction THEN 'auction' WHEN n > 0 THEN 'session' WHEN ClosePrice IS NOT NULL THEN 'carried' ELSE 'none' END AS CloseSource,
       coalesce(n, 0) AS TradeCount, coalesce(quantity, 0) AS TotalQuantity, coalesce(paid, 0) AS TotalSaleValue
FROM listed LEFT JOIN own USING (Symbol, TradeDate)
"""


def publish_closing_prices(trades: DataFrame, instruments: DataFrame, sessions: DataFrame, output: str) -> DataFrame:
    """Write the price list by trade date, and the messages that failed a check with their reason.

    Every date is worked out anew, so a late correction also reaches the later
    dates that carry its price.  The list is worked out in a folder of its own
    and then put in place date by date, each as a whole; after a stop, running
    again completes it.  Returns the stored list.
    """
    spark = trades.sparkSession
    write_parquet(validate_ticks(trades).where("NOT IsValid").drop("IsValid"), f"{output}/quarantine")
    table, draft = f"{output}/prices", fs.new_work_folder(spark, "price_list_draft")
    columns = [part.split()[0] for part in PRICE_LIST_SCHEMA.split(", ")]
    try:
        write_parquet(closing_prices(trades, instruments, sessions), draft)
        prices = spark.read.schema(PRICE_LIST_SCHEMA).parquet(fs.qualify(spark, draft))
        write_parquet(prices.hint("rebalance", "TradeDate"), table, partition_by=["TradeDate"], replace_partitions_only=True)
        # Corrections can leave a date without any trade; its earlier list goes.
        stored = spark.read.schema(PRICE_LIST_SCHEMA).parquet(fs.qualify(spark, table)).select("TradeDate").distinct()
        for row in stored.join(prices, "TradeDate", "left_anti").collect():
            write_parquet(prices.drop("TradeDate").limit(0), f"{table}/TradeDate={row.TradeDate.isoformat()}")
    finally:
        fs.delete_created(spark, draft)
    return spark.read.schema(PRICE_LIST_SCHEMA).parquet(fs.qualify(spark, table)).select(*columns)


def end_of_day_prices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The official price list: one closing price per instrument and date, carried forward when nothing traded."""
    output = output or fs.new_work_folder(spark, "price_list")
    sessions = read_table(spark, folder, "exchange_sessions")
    return publish_closing_prices(read_trades(spark, folder), read_instruments(spark, folder), sessions, output)


RESTATED_DAILY_TOTALS_SQL = f"""
WITH m AS (
  SELECT t.*, Exchange, TimeZone, CAST(timezone(TimeZone, to_timestamp({SECONDS_EXPR})) AS DATE) AS TradeDate
  FROM ({TICK_VALIDATION_QUARANTINE_SQL}) t JOIN instruments USING (Symbol) WHERE IsValid),
evenings AS (
  SELECT *, timezone(TimeZone, CAST(TradeDate + 1 + DaysAfter AS TIMESTAMP)) AS cutoff
  FROM (SELECT DISTINCT TimeZone, TradeDate FROM m), (SELECT unnest(range(6))::INTEGER AS DaysAfter)),
known AS (
  SELECT e.TradeDate AS evening, e.DaysAfter, m.*
  FROM m JOIN evenings e ON m.TimeZone = e.TimeZone AND m.ReceivedAt < e.cutoff
   AND m.TradeDate BETWEEN e.TradeDate - 8 AND e.TradeDate + 8
  QUALIFY row_number() OVER (PARTITION BY e.TimeZone, e.TradeDate, DaysAfter, TradeId ORDER BY ReceivedAt DESC, SaleDateTime DESC) = 1)
SELECT Exchange, TradeDate, DaysAfter, count(*) AS TradeCount, sum(Quantity) AS TotalQuantity, sum(SaleValue) AS TotalSaleValue
FROM known WHERE TradeDate = evening GROUP BY 1, 2, 3
"""


def restated_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade date's totals as known on its own evening and on the five after it."""
    return restated_totals(read_trades(spark, folder), read_instruments(spark, folder))


ORDER_EXECUTION_BACKTEST_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER w AS place, coalesce(sum(Quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM ({TRADES_IN_HOURS_SQL}) WHERE NOT InAuction WINDOW w AS (PARTITION BY Symbol, TradeDate ORDER BY SaleDateTime, TradeId)),
days AS (
  SELECT Symbol, TradeDate, 0.05 * lag(sum(Quantity)) OVER (PARTITION BY Symbol ORDER BY TradeDate) AS OrderQuantity,
         any_value(Price) FILTER (place = 1) AS ArrivalPrice, any_value(Quantity) FILTER (place = 1) AS first
  FROM t GROUP BY 1, 2),
fills AS (
  SELECT d.*, Price, CASE WHEN place > 1 THEN least(0.1 * Quantity, greatest(OrderQuantity - 0.1 * (before - first), 0)) ELSE 0 END AS fill
  FROM days d JOIN t USING (Symbol, TradeDate) WHERE OrderQuantity IS NOT NULL)
SELECT Symbol, TradeDate, any_value(OrderQuantity) AS OrderQuantity, any_value(ArrivalPrice) AS ArrivalPrice, sum(fill) AS FilledQuantity,
       CASE WHEN sum(fill) > 0 THEN sum(fill * Price) / sum(fill) END AS AvgFillPrice,
       round(10000 * (AvgFillPrice / any_value(ArrivalPrice) - 1), 6) AS CostBps
FROM fills GROUP BY 1, 2
"""


def order_execution_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How much of a standard buy order would have filled on each date, and at what cost."""
    sessions = read_table(spark, folder, "exchange_sessions")
    return replayed_orders(read_trades(spark, folder), read_instruments(spark, folder), sessions)
