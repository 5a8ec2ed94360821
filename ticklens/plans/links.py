"""Queries on links between instruments, and on prices over ranges of dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.links import correlation_forest, lead_lag
from ticklens.plans.activity import FINAL_TRADES_SQL
from ticklens.plans.markets import return_correlation_pairs
from ticklens.plans.sqlparts import SECONDS_EXPR
from ticklens.sources import fs
from ticklens.sources.price_sketches import price_ranges, store_price_sketches
from ticklens.sources.ticks import read_instruments, read_trades

LEAD_LAG_PAIRS_SQL = f"""
WITH times AS (
  SELECT Sector, Symbol, CAST(timezone(TimeZone, to_timestamp({SECONDS_EXPR})) AS DATE) AS day, SaleDateTime AS traded, arg_max(Price, TradeId) AS price
  FROM ({FINAL_TRADES_SQL}) JOIN instruments USING (Symbol) WHERE Sector IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT Sector, Symbol, day, lag(traded) OVER w AS s, traded AS e, ln(price / lag(price) OVER w) AS r
  FROM times WINDOW w AS (PARTITION BY Symbol, day ORDER BY traded) QUALIFY s IS NOT NULL),
size AS (SELECT Symbol, sum(r * r) AS total FROM steps GROUP BY 1),
moved AS (SELECT *, s - g * 1000000000::BIGINT AS ms, e - g * 1000000000::BIGINT AS me FROM steps, (SELECT unnest([0, 60, 120, 300, -60, -120, -300]) AS g)),
sums AS (
  SELECT a.Symbol AS SymbolA, b.Symbol AS SymbolB, a.Sector, g, count(*) AS n, sum(a.r * b.r) AS c
  FROM steps a JOIN moved b ON a.Sector = b.Sector AND b.day BETWEEN a.day - 1 AND a.day + 1
   AND a.Symbol < b.Symbol AND a.s < b.me AND b.ms < a.e
  GROUP BY ALL)
SELECT SymbolA, SymbolB, Sector, CAST(sum(n) FILTER (g = 0) AS BIGINT) AS Overlaps,
       round(sum(c) FILTER (g = 0) / sqrt(any_value(x.total * y.total)), 12) AS Correlation,
       coalesce(sum(c * c) FILTER (g > 0), 0) / any_value(x.total * y.total) AS AFirst,
       coalesce(sum(c * c) FILTER (g < 0), 0) / any_value(x.total * y.total) AS BFirst
FROM sums JOIN size x ON x.Symbol = SymbolA JOIN size y ON y.Symbol = SymbolB
WHERE x.total > 0 AND y.total > 0
GROUP BY 1, 2, 3 HAVING sum(n) FILTER (g = 0) >= 20
"""


def lead_lag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which of two instruments in a sector tends to move first, from every trade of both."""
    return lead_lag(read_trades(spark, folder), read_instruments(spark, folder))


def correlation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest links that hold each group of instruments with correlated returns together."""
    return correlation_forest(return_correlation_pairs(spark, folder))


DATE_RANGES = (("2024-07-01", "2024-09-30"), ("2024-08-15", "2024-11-29"))


def price_sketch_store(
    spark: SparkSession, folder: str, output: str | None = None, ranges: Sequence[tuple[str, str]] = DATE_RANGES
) -> DataFrame:
    """Price quantiles and distinct price counts for ranges of dates, from stored daily summaries."""
    output = output or fs.new_work_folder(spark, "price_sketches")
    store_price_sketches(read_trades(spark, folder), read_instruments(spark, folder), output)
    return price_ranges(spark, output, ranges)
