"""Per-instrument bars, daily summaries, returns, gaps and rankings.

Open and close prices are ``min_by`` / ``max_by`` over (time, trade id):
declarative aggregates that Spark combines map-side, so a hot instrument's
bar is folded inside each task before the shuffle instead of being sorted in
one.  Windows only ever run over already-aggregated daily or hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import (
    NANOS_PER_SECOND,
    VALID_TIME_FLOOR_NANOS,
    ZoneArg,
    bar_start,
    floor_div,
    hour_of_day,
    local_date,
    sale_time,
)


def _order_key() -> F.Column:
    return F.struct(F.col("SaleDateTime"), F.col("TradeId"))


def ohlc_bars(trades: DataFrame, bar_seconds: int = 3600) -> DataFrame:
    """Open, high, low, close, volume and trade count per instrument and clock bar.

    BarStart is the UTC instant starting the bar.  Open is the price of the
    earliest trade (ties: smallest TradeId), Close of the latest (ties:
    largest TradeId).  Zero prices count; rows missing symbol, time or price
    are left out.
    """
    rows = trades.where(
        F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull() & F.col("Price").isNotNull()
    )
    return (
        rows.withColumn("BarStart", bar_start("SaleDateTime", bar_seconds))
        .groupBy("Symbol", "BarStart")
        .agg(
            F.min_by("Price", _order_key()).alias("Open"),
            F.max("Price").alias("High"),
            F.min("Price").alias("Low"),
            F.max_by("Price", _order_key()).alias("Close"),
            F.sum("Quantity").alias("Volume"),
            F.count(F.lit(1)).alias("TradeCount"),
        )
    )


def vwap_by_hour(trades: DataFrame, zone: ZoneArg = "UTC") -> DataFrame:
    """Volume-weighted average price per instrument and hour of day.

    Only rows with symbol, time, a positive price and a positive quantity
    count.  ReportedValue sums the feed's own SaleValue over the same rows.
    """
    ok = (
        F.col("Symbol").isNotNull()
        & F.col("SaleDateTime").isNotNull()
        & (F.col("Price") > 0)
        & (F.col("Quantity") > 0)
    )
    return (
        trades.where(ok)
        .withColumn("HourOfDay", hour_of_day("SaleDateTime", zone))
        .groupBy("Symbol", "HourOfDay")
        .agg(
            F.sum("Quantity").alias("Volume"),
            F.sum(F.col("Price") * F.col("Quantity")).alias("_pq"),
            F.sum("SaleValue").alias("ReportedValue"),
        )
        .select("Symbol", "HourOfDay", "Volume", (F.col("_pq") / F.col("Volume")).alias("Vwap"), "ReportedValue")
    )


def instrument_zones(instruments: DataFrame) -> list[str]:
    """The distinct zone names of an instrument list, plus UTC for unlisted instruments.

    A handful of names (one per home exchange); they select the fast offset
    lookup for per-row zones.
    """
    names = {r[0] for r in instruments.select("TimeZone").distinct().collect() if r[0] is not None}
    return sorted(names | {"UTC"})


def with_instrument_zone(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add TimeZone, the home-exchange zone of each trade's instrument (UTC when unlisted).

    The instrument list is one row per listed instrument; the planner
    broadcasts it when its size estimate is under the broadcast threshold and
    otherwise shuffles both sides, with AQE splitting a hot instrument.
    """
    zones = instruments.select("Symbol", F.col("TimeZone").alias("_zone"))
    return trades.join(zones, "Symbol", "left").withColumn("TimeZone", F.coalesce(F.col("_zone"), F.lit("UTC"))).drop(
        "_zone"
    )


def daily_summary(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per instrument and exchange-local trade date: count, value, quantity, high and low."""
    rows = trades.where(F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull())
    zoned = with_instrument_zone(rows, instruments)
    zones = instrument_zones(instruments)
    return (
        zoned.withColumn("TradeDate", local_date("SaleDateTime", F.col("TimeZone"), zones))
        .groupBy("Symbol", "TradeDate")
        .agg(
            F.count(F.lit(1)).alias("TradeCount"),
            F.sum("SaleValue").alias("TotalSaleValue"),
            F.sum("Quantity").alias("TotalQuantity"),
            F.max("Price").alias("High"),
            F.min("Price").alias("Low"),
        )
    )


def daily_returns(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Closing price per instrument and local trade date, and the return on the previous close.

    The close is the price of the last trade of the date (ties: largest
    TradeId).  The previous close comes from a window over the per-date rows,
    a few hundred per instrument a year.
    """
    ok = (
        F.col("Symbol").isNotNull()
        & (F.col("Price") > 0)
        & (F.col("SaleDateTime") >= F.lit(VALID_TIME_FLOOR_NANOS))
    )
    zoned = with_instrument_zone(trades.where(ok), instruments)
    zones = instrument_zones(instruments)
    closes = (
        zoned.withColumn("TradeDate", local_date("SaleDateTime", F.col("TimeZone"), zones))
        .groupBy("Symbol", "TradeDate")
        .agg(F.max_by("Price", _order_key()).alias("ClosePrice"))
    )
    prev = Window.partitionBy("Symbol").orderBy("TradeDate")
    return (
        closes.withColumn("PrevClose", F.lag("ClosePrice").over(prev))
        .withColumn("DailyReturn", F.col("ClosePrice") / F.col("PrevClose") - 1)
        .select("Symbol", "TradeDate", "ClosePrice", "PrevClose", "DailyReturn")
    )


def trading_gaps(
    trades: DataFrame,
    instruments: DataFrame,
    gap_minutes: float = 30.0,
) -> DataFrame:
    """Intraday stretches with no trading in an instrument longer than ``gap_minutes``.

    Consecutive trade times of an instrument on the same local trade date are
    compared.  No such gap fits into a time bucket as wide as the threshold, so
    the first and last time of each bucket are enough: they are combined
    map-side, and only that small table is put in order.
    """
    threshold = int(round(gap_minutes * 60 * NANOS_PER_SECOND))
    ok = F.col("Symbol").isNotNull() & (F.col("SaleDateTime") >= F.lit(VALID_TIME_FLOOR_NANOS))
    zoned = with_instrument_zone(trades.where(ok).select("Symbol", "SaleDateTime"), instruments)
    day = local_date("SaleDateTime", F.col("TimeZone"), instrument_zones(instruments))
    bucket = floor_div("SaleDateTime", max(threshold, 1))
    spans = zoned.groupBy("Symbol", day.alias("TradeDate"), bucket.alias("_bucket")).agg(
        F.min("SaleDateTime").alias("_end"), F.max("SaleDateTime").alias("_last")
    )
    across = Window.partitionBy("Symbol", "TradeDate").orderBy("_bucket")
    pairs = spans.withColumn("_start", F.lag("_last").over(across)).where(F.col("_end") - F.col("_start") > threshold)
    return pairs.select(
        "Symbol",
        "TradeDate",
        sale_time("_start").alias("GapStart"),
        sale_time("_end").alias("GapEnd"),
        ((F.col("_end") - F.col("_start")) / F.lit(float(NANOS_PER_SECOND))).alias("GapSeconds"),
    )


def intraday_value_profile(trades: DataFrame, zone: ZoneArg = "UTC") -> DataFrame:
    """Each instrument's share of its traded value in each hour of the day.

    Shares come from a window over the (at most 24) hour rows per instrument;
    a share is null when the instrument's total value is 0.
    """
    ok = F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull() & F.col("SaleValue").isNotNull()
    hours = (
        trades.where(ok)
        .withColumn("HourOfDay", hour_of_day("SaleDateTime", zone))
        .groupBy("Symbol", "HourOfDay")
        .agg(F.sum("SaleValue").alias("HourValue"))
    )
    total = F.sum("HourValue").over(Window.partitionBy("Symbol"))
    return hours.withColumn(
        "ValueShare", F.when(total != 0, F.col("HourValue") / total)
    ).select("Symbol", "HourOfDay", "HourValue", "ValueShare")


def top_symbols_by_value(trades: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` instruments with the largest total traded value, ranked 1..k.

    Ties rank by Symbol in byte order.  Per-symbol totals are aggregated
    map-side; the top k are then taken with a bounded sort (each task keeps k
    rows), and only those k rows are numbered.
    """
    totals = (
        trades.where(F.col("Symbol").isNotNull())
        .groupBy("Symbol")
        .agg(F.sum("SaleValue").alias("TotalSaleValue"), F.count(F.lit(1)).alias("TradeCount"))
        .where(F.col("TotalSaleValue").isNotNull())
    )
    top = totals.orderBy(F.col("TotalSaleValue").desc(), F.col("Symbol").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("TotalSaleValue").desc(), F.col("Symbol").asc()))
    return top.select(rank.cast("int").alias("Rank"), "Symbol", "TotalSaleValue", "TradeCount")


def venue_shares(trades: DataFrame) -> DataFrame:
    """Per instrument and venue: trade count, traded value and share of the instrument's value.

    Rows without a symbol are left out; a null venue is its own group.  The
    share is null when the instrument's total value is 0 or null.  The
    window runs over an instrument's few venue rows after aggregation.
    """
    per_venue = (
        trades.where(F.col("Symbol").isNotNull())
        .groupBy("Symbol", "Venue")
        .agg(F.count(F.lit(1)).alias("TradeCount"), F.sum("SaleValue").alias("TotalSaleValue"))
    )
    total = F.sum("TotalSaleValue").over(Window.partitionBy("Symbol"))
    return per_venue.withColumn("ValueShare", F.when(total != 0, F.col("TotalSaleValue") / total))


def realized_volatility(
    trades: DataFrame, instruments: DataFrame, interval_seconds: int = 300
) -> DataFrame:
    """Daily realized volatility per instrument from last-trade prices of fixed intervals.

    Each exchange-local trade date is cut into ``interval_seconds`` intervals
    (UTC-aligned); an interval's price is that of its last trade (ties: largest
    TradeId).  Log returns between consecutive intervals that traded on the
    same date are squared and summed: RealizedVariance, and its square root
    RealizedVolatility.  Only positive prices with valid times count.
    Intervals: per-interval rows are aggregated map-side first, and the
    window runs over one instrument's intervals of one date (at most
    86400 / interval_seconds rows).
    """
    ok = (
        F.col("Symbol").isNotNull()
        & (F.col("Price") > 0)
        & (F.col("SaleDateTime") >= F.lit(VALID_TIME_FLOOR_NANOS))
    )
    zones = instrument_zones(instruments)
    zoned = with_instrument_zone(trades.where(ok), instruments)
    last = (
        zoned.select(
            "Symbol",
            local_date("SaleDateTime", F.col("TimeZone"), zones).alias("TradeDate"),
            floor_div("SaleDateTime", interval_seconds * NANOS_PER_SECOND).alias("_slot"),
            "Price",
            "SaleDateTime",
            "TradeId",
        )
        .groupBy("Symbol", "TradeDate", "_slot")
        .agg(F.max_by("Price", _order_key()).alias("_price"))
    )
    previous = F.lag("_price").over(Window.partitionBy("Symbol", "TradeDate").orderBy("_slot"))
    returns = last.withColumn("_r", F.log(F.col("_price") / previous))
    return (
        returns.groupBy("Symbol", "TradeDate")
        .agg(
            F.count("_r").alias("ReturnCount"),
            F.sum(F.col("_r") * F.col("_r")).alias("RealizedVariance"),
        )
        .withColumn("RealizedVolatility", F.sqrt("RealizedVariance"))
    )


def trade_size_buckets(trades: DataFrame, zone: ZoneArg = "UTC") -> DataFrame:
    """Trade counts, quantity and value per instrument, hour of day and size bucket.

    SizeBucket is the power of ten below a positive quantity (1 for 1-9, 10
    for 10-99, ...); zero, negative and missing quantities get a null bucket.
    Separates block trades from small orders.
    """
    q = F.col("Quantity")
    bucket = F.when(q >= 1, F.pow(F.lit(10.0), F.floor(F.log10(q))))
    return (
        trades.where(F.col("Symbol").isNotNull())
        .select(
            "Symbol",
            hour_of_day("SaleDateTime", zone).alias("HourOfDay"),
            bucket.alias("SizeBucket"),
            "Quantity",
            "SaleValue",
        )
        .groupBy("Symbol", "HourOfDay", "SizeBucket")
        .agg(
            F.count(F.lit(1)).alias("TradeCount"),
            F.sum("Quantity").alias("TotalQuantity"),
            F.sum("SaleValue").alias("TotalSaleValue"),
        )
    )
