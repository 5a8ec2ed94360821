"""Daily figures from session and auction trades: closing prices, restated totals, and replayed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import NANOS_PER_SECOND, floor_div, local_date, local_seconds
from ticklens.operators.activity import final_trades
from ticklens.operators.bars import instrument_zones
from ticklens.operators.quality import first_failed_rule


def trades_in_hours(trades: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Final trades of listed instruments within their exchange's hours, with TradeDate and InAuction.

    ``sessions`` gives the hours in seconds after local midnight.  A window
    includes its first second and excludes its last, and the auction wins where
    it overlaps the session.
    """
    hours = instruments.select("Symbol", "Exchange").join(sessions, "Exchange")
    local = local_seconds("SaleDateTime", F.col("TimeZone"), instrument_zones(sessions))
    placed = final_trades(trades).join(hours, "Symbol").withColumn("_local", local)

    def in_auction(clock: F.Column) -> F.Column:
        auction = (clock >= F.col("AuctionOpen")) & (clock < F.col("AuctionClose"))
        session = (clock >= F.col("SessionOpen")) & (clock < F.col("SessionClose"))
        return F.when(auction, True).when(session, False)

    return placed.select(
        "Symbol", "Exchange", "TradeId", "SaleDateTime", "Price", "Quantity", "SaleValue",
        F.date_from_unix_date(floor_div("_local", 86_400).cast("int")).alias("TradeDate"),
        # Through an array, the long expression for local time is compiled once instead of once per comparison.
        F.transform(F.array(F.pmod("_local", F.lit(86_400))), in_auction)[0].alias("InAuction"),
    ).where("InAuction IS NOT NULL")


def closing_prices(trades: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """One closing price per listed instrument and date on which its exchange traded.

    The last auction trade sets the price, or else the last session trade, or
    else the price is carried from the instrument's date before.
    """
    last = F.max_by(F.struct("Price", "InAuction"), F.struct("InAuction", "SaleDateTime", "TradeId"))
    traded = trades_in_hours(trades, instruments, sessions).groupBy("Exchange", "Symbol", "TradeDate").agg(
        last.alias("_last"),
        F.count("*").alias("TradeCount"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.sum("SaleValue").alias("TotalSaleValue"),
    )
    dates = traded.select("Exchange", "TradeDate").distinct()
    listed = instruments.select("Symbol", "Exchange").join(dates, "Exchange")
    rows = listed.join(traded, ["Exchange", "Symbol", "TradeDate"], "left")
    so_far = Window.partitionBy("Symbol").orderBy("TradeDate")
    price = F.last("_last.Price", ignorenulls=True).over(so_far)
    source = F.when(F.col("_last.InAuction"), "auction").when(F.col("_last").isNotNull(), "session")
    return rows.withColumn("ClosePrice", price).select(
        "Symbol",
        "TradeDate",
        "Exchange",
        "ClosePrice",
        source.when(F.col("ClosePrice").isNotNull(), "carried").otherwise("none").alias("CloseSource"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("TradeCount", "TotalQuantity", "TotalSaleValue")],
    )


def restated_totals(trades: DataFrame, instruments: DataFrame, days: int = 5) -> DataFrame:
    """Totals per exchange and trade date as they were known at its end and on each of the next ``days`` evenings.

    A message counts from the evening after it came in until the evening before
    the next message of its trade.  So each one is compared with its successor
    only, and never with all evenings' states of the trade.
    """
    zones, zone = instrument_zones(instruments), F.col("TimeZone")
    listed = instruments.select("Symbol", "Exchange", "TimeZone")
    valid = trades.where(first_failed_rule().isNull()).join(listed, "Symbol")
    by_arrival = Window.partitionBy("TradeId").orderBy("ReceivedAt", "SaleDateTime")
    followed = valid.withColumns({
        "_came": F.unix_micros("ReceivedAt") * 1000,
        "_replaced": F.lead(F.unix_micros("ReceivedAt") * 1000).over(by_arrival),
        "TradeDate": local_date("SaleDateTime", zone, zones),
    })
    first = F.greatest(F.datediff(local_date("_came", zone, zones), "TradeDate"), F.lit(0))
    until = F.datediff(local_date("_replaced", zone, zones), "TradeDate")
    counted = followed.withColumns({"_first": first, "_last": F.least(until - 1, F.lit(days))}).where("_first <= _last")
    evenings = counted.withColumn("DaysAfter", F.explode(F.sequence("_first", "_last")))
    return evenings.groupBy("Exchange", "TradeDate", "DaysAfter").agg(
        F.count("*").alias("TradeCount"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.sum("SaleValue").alias("TotalSaleValue"),
    )


def replayed_orders(
    trades: DataFrame, instruments: DataFrame, sessions: DataFrame, size: float = 0.05, share: float = 0.1
) -> DataFrame:
    """What an order to buy ``size`` of the previous date's volume would have filled and cost, per instrument and date.

    The order arrives with the date's first session trade and takes ``share`` of
    each later one until it is filled.  Volumes are summed by minute first, which
    tells each minute what has traded before it, so no task has to read all
    trades of a busy instrument in order.
    """
    session = trades_in_hours(trades, instruments, sessions).where("NOT InAuction")
    session = session.withColumn("_minute", floor_div("SaleDateTime", 60 * NANOS_PER_SECOND))
    day = ["Symbol", "TradeDate"]
    first = F.min(F.struct("SaleDateTime", "TradeId", "Price", "Quantity"))
    minutes = session.groupBy(*day, "_minute").agg(F.sum("Quantity").alias("_volume"), first.alias("_first"))
    volume_before = F.lag("_volume").over(Window.partitionBy("Symbol").orderBy("TradeDate"))
    orders = minutes.groupBy(*day).agg(F.sum("_volume").alias("_volume"), F.min("_first").alias("_first"))
    orders = orders.select(*day, "_first", (size * volume_before).alias("OrderQuantity")).where("OrderQuantity IS NOT NULL")
    earlier = Window.partitionBy(*day).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = minutes.select(*day, "_minute", F.coalesce(F.sum("_volume").over(earlier), F.lit(0.0)).alias("_start"))
    within = Window.partitionBy(*day, "_minute").orderBy("SaleDateTime", "TradeId").rowsBetween(Window.unboundedPreceding, -1)
    placed = session.withColumn("_within", F.coalesce(F.sum("Quantity").over(within), F.lit(0.0)))
    placed = placed.join(starts, [*day, "_minute"]).join(orders, day)
    # The first trade only brings the order, so its quantity is not on offer.
    taken = share * (F.col("_start") + F.col("_within") - F.col("_first.Quantity"))
    fill = F.least(share * F.col("Quantity"), F.greatest(F.col("OrderQuantity") - taken, F.lit(0.0)))
    filled = placed.withColumn("_fill", F.when(F.col("TradeId") == F.col("_first.TradeId"), 0.0).otherwise(fill))
    done = filled.groupBy(*day).agg(
        F.first("OrderQuantity").alias("OrderQuantity"),
        F.first("_first.Price").alias("ArrivalPrice"),
        F.sum("_fill").alias("FilledQuantity"),
        F.sum(F.col("_fill") * F.col("Price")).alias("_paid"),
    )
    done = done.withColumn("AvgFillPrice", F.when(F.col("FilledQuantity") > 0, F.col("_paid") / F.col("FilledQuantity")))
    cost = F.round(10_000 * (F.col("AvgFillPrice") / F.col("ArrivalPrice") - 1), 6)
    return done.drop("_paid").withColumn("CostBps", cost)
