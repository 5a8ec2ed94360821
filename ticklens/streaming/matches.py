"""Live trades matched with the quotes of the seconds before them, while both feeds keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklens.functions.timeconv import NANOS_PER_SECOND, VALID_TIME_FLOOR_NANOS, floor_div, sale_time
from ticklens.sources import fs
from ticklens.sources.ticks import QUOTE_SCHEMA
from ticklens.streaming.common import read_tick_stream, start


def match_quotes(trades: DataFrame, quotes: DataFrame, seconds: int = 10, late_days: int = 7) -> DataFrame:
    """Every pair of a trade and a quote of its instrument at most ``seconds`` older.  Works on streams and on tables.

    Time is cut into pieces of ``seconds``.  A trade belongs to one piece, and a
    quote to its own and the next.  So rows meet by instrument and piece, and a
    busy instrument's rows are spread over all tasks.  Quotes are the smaller
    feed, so a stream keeps fewer rows than if trades looked in two pieces.  It
    forgets rows once both feeds are ``late_days`` past the time at which they
    could match.
    """
    width = seconds * NANOS_PER_SECOND
    traded = trades.where((F.col("SaleDateTime") >= VALID_TIME_FLOOR_NANOS) & F.col("Symbol").isNotNull())
    traded = traded.select(
        "TradeId",
        "Symbol",
        "SaleDateTime",
        "Price",
        sale_time("SaleDateTime").alias("_traded"),
        floor_div("SaleDateTime", width).alias("_piece"),
    ).withWatermark("_traded", f"{late_days} days")
    # No trade can match a quote from before the first valid time and its reach.
    quoted = quotes.where(F.col("QuoteDateTime") >= VALID_TIME_FLOOR_NANOS - width).select(
        F.col("Symbol").alias("_symbol"),
        "QuoteDateTime",
        F.col("Venue").alias("QuoteVenue"),
        F.col("BidPrice").alias("QuoteBid"),
        F.col("AskPrice").alias("QuoteAsk"),
        sale_time("QuoteDateTime").alias("_quoted"),
        floor_div("QuoteDateTime", width).alias("_own"),
    )
    quoted = quoted.withWatermark("_quoted", f"{late_days} days")
    quoted = quoted.withColumn("_quote_piece", F.explode(F.array("_own", F.col("_own") + 1))).drop("_own")
    same = F.expr("Symbol = _symbol AND _piece = _quote_piece")
    exact = F.expr(f"SaleDateTime >= QuoteDateTime AND SaleDateTime - QuoteDateTime <= {width}")
    # The same condition on the watermarked times tells Spark which rows it can forget.
    bounds = F.expr(f"_traded >= _quoted AND _traded <= _quoted + INTERVAL {seconds} SECONDS")
    return traded.join(quoted, same & exact & bounds).select(
        "TradeId", "Symbol", "SaleDateTime", "Price", "QuoteDateTime", "QuoteVenue", "QuoteBid", "QuoteAsk"
    )


def trade_quote_stream(
    spark: SparkSession,
    trade_dir: str,
    quote_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append matches to a Parquet table as trades and quotes arrive in their folders.

    The checkpoint holds the rows that can still match, and the table's log lists
    finished batches only, so a restart neither loses nor repeats matches.
    """
    trades = read_tick_stream(spark, trade_dir, max_files_per_trigger=max_files_per_trigger)
    quotes = read_tick_stream(spark, quote_dir, QUOTE_SCHEMA, max_files_per_trigger)
    writer = match_quotes(trades, quotes).writeStream.outputMode("append").format("parquet")
    return start(writer.option("path", fs.qualify(spark, output_dir)), spark, checkpoint_dir, available_now, state_partitions)


def read_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """All matches of finished batches."""
    return spark.read.parquet(fs.qualify(spark, output_dir))
