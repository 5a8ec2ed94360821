"""Per-instrument clock-hour bars from the trade stream, emitted once each hour is closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklens.functions.timeconv import VALID_TIME_FLOOR_NANOS, sale_time
from ticklens.sources import fs
from ticklens.streaming.common import read_tick_stream, start

# The feed delivers trades up to three days late.
LATENESS = "4 days"


def hourly_bars(trades: DataFrame, lateness: str = LATENESS, bar: str = "1 hour") -> DataFrame:
    """Event-time bars per Symbol over SaleTime with a watermark of ``lateness``.

    A bar is emitted once the watermark (latest trade time seen minus
    ``lateness``) passes its end; trades arriving after that are too late for
    it and are dropped by the stream.  Open and close are ordered by
    (time, TradeId); rows missing symbol, price or a valid time are skipped.
    """
    ok = (
        F.col("Symbol").isNotNull()
        & F.col("Price").isNotNull()
        & (F.col("SaleDateTime") >= F.lit(VALID_TIME_FLOOR_NANOS))
    )
    order_key = F.struct(F.col("SaleDateTime"), F.col("TradeId"))
    return (
        trades.where(ok)
        .withColumn("SaleTime", sale_time("SaleDateTime"))
        .withWatermark("SaleTime", lateness)
        .groupBy("Symbol", F.window("SaleTime", bar).alias("Bar"))
        .agg(
            F.min_by("Price", order_key).alias("Open"),
            F.max("Price").alias("High"),
            F.min("Price").alias("Low"),
            F.max_by("Price", order_key).alias("Close"),
            F.sum("Quantity").alias("Volume"),
            F.count(F.lit(1)).alias("TradeCount"),
        )
        .select(
            "Symbol",
            F.col("Bar.start").alias("BarStart"),
            F.col("Bar.end").alias("BarEnd"),
            "Open",
            "High",
            "Low",
            "Close",
            "Volume",
            "TradeCount",
        )
    )


def hourly_bars_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append closed hourly bars to a Parquet folder (exactly once through the file sink log)."""
    bars = hourly_bars(read_tick_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), lateness)
    writer = bars.writeStream.outputMode("append").format("parquet").option("path", fs.qualify(spark, output_dir))
    return start(writer, spark, checkpoint_dir, available_now, state_partitions)


def read_bars(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(fs.qualify(spark, output_dir))


def too_late_trades_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every trade received more than ``lateness`` after it was made to a Parquet table.

    Run it beside the bar stream with the same lateness.  If files arrive in
    order of receipt, the table holds all trades that the bar stream drops, and
    may hold some that still reached an open bar.
    """
    trades = read_tick_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    too_late = trades.where(
        (F.col("SaleDateTime") >= F.lit(VALID_TIME_FLOOR_NANOS))
        & (F.col("ReceivedAt") > sale_time("SaleDateTime") + F.expr(f"INTERVAL {lateness}"))
    )
    writer = too_late.writeStream.outputMode("append").format("parquet").option("path", fs.qualify(spark, output_dir))
    return start(writer, spark, checkpoint_dir, available_now)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late input the bar stream discarded, over the progress it still reports.

    Bars are final once emitted, so trades arriving after their bar closed
    are dropped.  Spark counts them at the state operator after map-side
    combining: one row per late (Symbol, bar) and task, not one per trade.
    A count above zero means the allowed lateness is shorter than the feed's
    delays for some bars.
    """
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total
