"""Stored price summaries, one per instrument and trade date, that answer any range of dates.

A summary holds the number of trades, a quantile sketch and a distinct-count
sketch of their prices.  Sketches of several dates merge into one, so a range is
answered without its trades.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.timeconv import local_date
from ticklens.operators.activity import final_trades
from ticklens.operators.bars import instrument_zones, with_instrument_zone
from ticklens.sources import fs
from ticklens.sources.sinks import write_parquet

SKETCH_SCHEMA = "Symbol string, TradeCount long, Prices binary, Distinct binary, TradeDate date"
#: Quantile sketches of this size misplace a price by about 0.4% of the trades, and are exact for fewer trades.
QUANTILE_SIZE = 800
#: Base-2 logarithm of a distinct-count sketch's size; the usual error is 0.8%.
DISTINCT_SIZE = 14


def store_price_sketches(
    trades: DataFrame, instruments: DataFrame, output: str, dates: Sequence[str] | None = None
) -> None:
    """Summarise prices per instrument and local trade date, and store them partitioned by date.

    With ``dates`` only their summaries are replaced, and removed where no trades
    are left; the others stay as they were.
    """
    spark = trades.sparkSession
    day = local_date("SaleDateTime", F.col("TimeZone"), instrument_zones(instruments))
    dated = with_instrument_zone(final_trades(trades), instruments).withColumn("TradeDate", day)
    wanted = None if dates is None else {date.fromisoformat(d) for d in dates}
    if wanted is not None:
        dated = dated.where(F.col("TradeDate").isin(wanted))
    sketches = dated.groupBy("Symbol", "TradeDate").agg(
        F.count("*").alias("TradeCount"),
        F.kll_sketch_agg_double("Price", QUANTILE_SIZE).alias("Prices"),
        F.hll_sketch_agg(F.col("Price").cast("string"), DISTINCT_SIZE).alias("Distinct"),
    )
    by_date = sketches.hint("rebalance", "TradeDate")
    write_parquet(by_date, output, partition_by=["TradeDate"], replace_partitions_only=wanted is not None)
    if wanted:
        left = {r[0] for r in dated.select("TradeDate").distinct().collect()}
        for gone in wanted - left:
            write_parquet(sketches.drop("TradeDate").limit(0), f"{output}/TradeDate={gone.isoformat()}")


def price_ranges(spark: SparkSession, store: str, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Trade count, price quantiles and number of distinct prices per instrument in each range of dates, ends included."""
    stored = spark.read.schema(SKETCH_SCHEMA).parquet(fs.qualify(spark, store))
    parts = []
    for start, end in ranges:
        first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
        within = stored.where(F.col("TradeDate").between(first, last))
        parts.append(within.select(first.alias("RangeStart"), last.alias("RangeEnd"), "*"))
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.unionByName(part)
    merged = chosen.groupBy("RangeStart", "RangeEnd", "Symbol").agg(
        F.sum("TradeCount").alias("TradeCount"),
        F.kll_merge_agg_double("Prices", QUANTILE_SIZE).alias("_prices"),
        F.hll_sketch_estimate(F.hll_union_agg("Distinct")).alias("DistinctPrices"),
    )
    quantiles = {"P05": 0.05, "P50": 0.5, "P95": 0.95}
    return merged.select(
        "RangeStart",
        "RangeEnd",
        "Symbol",
        "TradeCount",
        *[F.kll_sketch_get_quantile_double("_prices", F.lit(q)).alias(name) for name, q in quantiles.items()],
        "DistinctPrices",
    )
