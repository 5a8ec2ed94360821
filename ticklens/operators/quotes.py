"""Joining trades to quotes and measuring spreads.

Spark has no as-of join, so :func:`asof_quotes` builds one from an equi-keyed
window: trades and quotes of an instrument are put in one time-ordered
stream and each trade takes the last quote seen before it.  To keep a hot
instrument from landing in one task, the stream is split into (Symbol, time
bucket) groups; a trade with no earlier quote in its own bucket takes the
last quote of the latest earlier bucket, found on a small per-bucket table.
The result is exact, with no look-back limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.functions.timeconv import NANOS_PER_SECOND, ZoneArg, floor_div, hour_of_day

_QUOTE_TYPE = T.StructType(
    [
        T.StructField("QuoteDateTime", T.LongType()),
        T.StructField("QuoteBid", T.DoubleType()),
        T.StructField("QuoteAsk", T.DoubleType()),
    ]
)


def asof_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    trade_cols: Sequence[str] | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Attach to each trade the latest quote of its Symbol at or before its time.

    Times are compared as exact epoch nanoseconds; a quote at the trade's own
    nanosecond counts.  Output: ``trade_cols`` then QuoteDateTime, QuoteBid,
    QuoteAsk, one row per input trade (repeats kept).  Trades with a null
    Symbol or time, or with no earlier quote, get nulls.  When several quotes
    share the matching time, any one of them is used.

    ``bucket_seconds`` bounds the group one task sorts: one instrument's trades
    and quotes within one bucket.  Plan: one shuffle of trades plus quotes on
    (Symbol, bucket) for the window, and a join of a small table with the last
    quote before each bucket, which is combined map-side.
    """
    trade_cols = list(trade_cols or trades.columns)
    trade_type = trades.select(F.struct(*trade_cols).alias("_trade")).schema["_trade"].dataType
    bucket_nanos = bucket_seconds * NANOS_PER_SECOND

    usable = F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull()
    # Trades that cannot match (no symbol or time) travel in the same stream
    # under a null symbol, spread over buckets by hash, where no quote lives.
    spread = F.pmod(F.xxhash64(*trade_cols), F.lit(1 << 16))
    quote_rows = quotes.where(F.col("QuoteDateTime").isNotNull() & F.col("Symbol").isNotNull()).select(
        "Symbol",
        F.col("QuoteDateTime").alias("_t"),
        F.lit(0).alias("_kind"),
        floor_div("QuoteDateTime", bucket_nanos).alias("_bucket"),
        F.struct(
            F.col("QuoteDateTime").alias("QuoteDateTime"),
            F.col("BidPrice").alias("QuoteBid"),
            F.col("AskPrice").alias("QuoteAsk"),
        ).alias("_quote"),
        F.lit(None).cast(trade_type).alias("_trade"),
    )
    trade_rows = trades.select(
        F.when(usable, F.col("Symbol")).alias("Symbol"),
        F.col("SaleDateTime").alias("_t"),
        F.lit(1).alias("_kind"),
        F.when(usable, floor_div("SaleDateTime", bucket_nanos)).otherwise(spread).alias("_bucket"),
        F.lit(None).cast(_QUOTE_TYPE).alias("_quote"),
        F.struct(*trade_cols).alias("_trade"),
    )

    # Last quote of each bucket, and the buckets holding trades, folded into
    # one small table; each bucket then takes the last quote of any earlier one.
    # The three max_by aggregates keep fixed-width buffers (hash aggregation,
    # combined map-side) and, scanning the same rows with the same strict
    # comparison, all take their value from one quote.
    qt = F.col("_quote.QuoteDateTime")
    bucket_last = (
        quote_rows.select("Symbol", "_bucket", "_quote")
        .unionByName(trade_rows.where(F.col("Symbol").isNotNull()).select("Symbol", "_bucket", "_quote"))
        .groupBy("Symbol", "_bucket")
        .agg(
            F.max(qt).alias("_lt"),
            F.max_by(F.col("_quote.QuoteBid"), qt).alias("_lb"),
            F.max_by(F.col("_quote.QuoteAsk"), qt).alias("_la"),
        )
        .select(
            "Symbol",
            "_bucket",
            F.when(
                F.col("_lt").isNotNull(),
                F.struct(
                    F.col("_lt").alias("QuoteDateTime"), F.col("_lb").alias("QuoteBid"), F.col("_la").alias("QuoteAsk")
                ),
            ).alias("_last"),
        )
    )
    earlier = Window.partitionBy("Symbol").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.select("Symbol", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))

    # Quotes sort before trades at the same nanosecond, so they count as "at or before".
    so_far = (
        Window.partitionBy("Symbol", "_bucket")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = (
        quote_rows.unionByName(trade_rows)
        .withColumn("_in", F.last("_quote", ignorenulls=True).over(so_far))
        .where(F.col("_kind") == 1)
    )
    matched = in_bucket.join(carry, ["Symbol", "_bucket"], "left").withColumn(
        "_q", F.coalesce(F.col("_in"), F.col("_carry"))
    )
    quote_cols = [F.col(f"_q.{f.name}").alias(f.name) for f in _QUOTE_TYPE.fields]
    return matched.select(*[F.col(f"_trade.{c}").alias(c) for c in trade_cols], *quote_cols)


def quoted_spread_by_hour(quotes: DataFrame, zone: ZoneArg = "UTC") -> DataFrame:
    """Average quoted spread, absolute and in basis points of the mid, per hour of day.

    One-sided, crossed and zero-bid quotes are left out.
    """
    bid, ask = F.col("BidPrice"), F.col("AskPrice")
    ok = bid.isNotNull() & ask.isNotNull() & (bid > 0) & (ask >= bid)
    return (
        quotes.where(ok)
        .withColumn("HourOfDay", hour_of_day("QuoteDateTime", zone))
        .groupBy("HourOfDay")
        .agg(
            F.count(F.lit(1)).alias("QuoteCount"),
            F.avg(ask - bid).alias("AvgSpread"),
            F.avg(F.lit(10000.0) * (ask - bid) / ((ask + bid) / 2)).alias("AvgSpreadBps"),
        )
    )


def effective_spread_by_symbol(matched: DataFrame) -> DataFrame:
    """Mean effective spread per instrument: 2 |price - mid| / mid, in basis points.

    ``matched`` is the output of :func:`asof_quotes`.  Only trades with a
    positive price and a sound prevailing quote (positive bid, ask not below
    bid) count.
    """
    bid, ask, price = F.col("QuoteBid"), F.col("QuoteAsk"), F.col("Price")
    ok = bid.isNotNull() & ask.isNotNull() & (price > 0) & (bid > 0) & (ask >= bid)
    mid = (bid + ask) / 2
    return (
        matched.where(ok)
        .groupBy("Symbol")
        .agg(
            F.count(F.lit(1)).alias("TradeCount"),
            F.avg(F.lit(10000.0) * 2 * F.abs(price - mid) / mid).alias("AvgEffectiveSpreadBps"),
        )
    )


def quote_age_at_trade(matched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How old the prevailing quote is when each trade prints, per instrument.

    ``matched`` is the output of :func:`asof_quotes`.  For trades that found a
    quote: TradesWithQuote, the median and 95th percentile quote age in
    seconds (approximate, each an observed age) and the largest age;
    TradesWithoutQuote counts trades with a symbol and time but no earlier
    quote.  A long tail means the as-of quote is often stale.
    """
    has_time = F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull()
    age = (F.col("SaleDateTime") - F.col("QuoteDateTime")) / F.lit(1e9)
    rows = matched.where(has_time).withColumn("_age", age)
    return rows.groupBy("Symbol").agg(
        F.count("_age").alias("TradesWithQuote"),
        F.count_if(F.col("_age").isNull()).alias("TradesWithoutQuote"),
        F.percentile_approx("_age", [0.5, 0.95], accuracy).alias("_q"),
        F.max("_age").alias("MaxAgeSeconds"),
    ).select(
        "Symbol",
        "TradesWithQuote",
        "TradesWithoutQuote",
        F.col("_q")[0].alias("MedianAgeSeconds"),
        F.col("_q")[1].alias("P95AgeSeconds"),
        "MaxAgeSeconds",
    )
