"""Stored results kept current by adding new batches of tick files exactly once.

Two tables are maintained this way:

* an hour-of-day summary: each batch is summarised on its own, so its cost
  does not grow with the history, and the sums of all batches (at most 25 rows
  each) are combined on reading;
* a table of trades: each batch keeps the latest message of each of its trades,
  and reading takes the latest over all batches.

A batch is a partition of its table.  Running it again, also after a stop half
way, replaces that partition and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.operators.hourly import group_by_hour
from ticklens.operators.quality import latest_per_trade
from ticklens.plans.jobs import SUMMARY_SCHEMA
from ticklens.sources.batches import read_batches, write_batch
from ticklens.sources.sinks import write_parquet
from ticklens.sources.ticks import TICK_SCHEMA

# The trade table, TradeId first.
TRADE_STORE_SCHEMA = T.StructType(
    [TICK_SCHEMA["TradeId"], *[f for f in TICK_SCHEMA.fields if f.name != "TradeId"]]
)


def add_ticks_to_summary(spark: SparkSession, store: str, batch: str, ticks: DataFrame, zone: str = "UTC") -> None:
    """Add one batch of ticks to the stored hour-of-day summary, and write the new summary to ``<store>/summary``."""
    write_batch(group_by_hour(ticks, zone).select(SUMMARY_SCHEMA.names), f"{store}/batches", batch)
    write_parquet(read_summary(spark, store).repartition(1), f"{store}/summary")


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The hour-of-day summary of all batches: sums add up, extremes combine, nulls are skipped."""
    sums = [F.sum(c).alias(c) for c in ("TotalSaleValue", "TotalQuantity")]
    extremes = [F.max("MaxPrice").alias("MaxPrice"), F.min("MinPrice").alias("MinPrice")]
    return read_batches(spark, f"{store}/batches", SUMMARY_SCHEMA).groupBy("HourOfDay").agg(*sums, *extremes)


def add_trades(store: str, batch: str, messages: DataFrame) -> None:
    """Add one batch of trade messages to the table of trades."""
    write_batch(latest_per_trade(messages).select(TRADE_STORE_SCHEMA.names), store, batch)


def read_trades_stored(spark: SparkSession, store: str) -> DataFrame:
    """One row per TradeId: the message received last, in whatever order and batches messages came."""
    return latest_per_trade(read_batches(spark, store, TRADE_STORE_SCHEMA)).select(TRADE_STORE_SCHEMA.names)
