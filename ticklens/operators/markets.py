"""Views across venues and sessions: closing auctions, consolidated best quotes, price impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import (
    NANOS_PER_SECOND,
    VALID_TIME_FLOOR_NANOS,
    floor_div,
    local_date,
    local_seconds,
)
from ticklens.operators.bars import instrument_zones, with_instrument_zone
from ticklens.operators.quotes import asof_quotes


def auction_bursts(trades: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Value traded in the closing auction against the continuous session, per exchange and local date.

    ``sessions`` gives each exchange's hours in seconds after local midnight; a
    window includes its first second and excludes its last.  Trades outside both
    windows, without a valid time or of unlisted instruments are left out.
    Missing values count as trades of no value.  AuctionShare is null if nothing
    of value was traded.
    """
    hours = instruments.select("Symbol", "Exchange").join(sessions, "Exchange")
    timed = trades.where(F.col("SaleDateTime") >= VALID_TIME_FLOOR_NANOS).select("Symbol", "SaleDateTime", "SaleValue")
    local = local_seconds("SaleDateTime", F.col("TimeZone"), instrument_zones(sessions))
    placed = timed.join(hours, "Symbol").withColumn("_local", local)
    clock = F.pmod("_local", F.lit(86_400))
    auction = (clock >= F.col("AuctionOpen")) & (clock < F.col("AuctionClose"))
    continuous = (clock >= F.col("SessionOpen")) & (clock < F.col("SessionClose"))
    in_auction = F.when(auction, True).when(continuous, False)
    rows = placed.select(
        "Exchange",
        F.date_from_unix_date(floor_div("_local", 86_400).cast("int")).alias("TradeDate"),
        in_auction.alias("_auction"),
        "SaleValue",
    ).where(F.col("_auction").isNotNull())

    def value(part: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(part, F.col("SaleValue"))), F.lit(0.0))

    total = F.col("AuctionValue") + F.col("ContinuousValue")
    return (
        rows.groupBy("Exchange", "TradeDate")
        .agg(
            F.count_if("_auction").alias("AuctionTrades"),
            value(F.col("_auction")).alias("AuctionValue"),
            F.count_if(~F.col("_auction")).alias("ContinuousTrades"),
            value(~F.col("_auction")).alias("ContinuousValue"),
        )
        .withColumn("AuctionShare", F.when(total != 0, F.col("AuctionValue") / total))
    )


def consolidated_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Best bid and ask over all venues at each time an instrument was quoted, and the state of its market.

    A venue's quote stands until its next one for the instrument, at most to the
    end of the local trade date.  A side counts only if its price and size are
    above 0.  If a venue has different quotes at one nanosecond, any of them stands.

    As in :func:`~ticklens.operators.quotes.asof_quotes`, one task orders an
    instrument's quotes of one minute.  What each venue offered before that minute
    comes from a small table with its last quote per minute.  Zone offsets are
    whole minutes, so no minute belongs to two dates.
    """
    venues = sorted(r[0] for r in quotes.where("Venue IS NOT NULL").select("Venue").distinct().toLocalIterator())
    timed = quotes.where(F.col("QuoteDateTime").isNotNull() & F.col("Symbol").isNotNull())
    zoned = with_instrument_zone(timed, instruments)

    # 0 stands for a side that is not offered, so that a newer quote without it replaces an older one with it.
    def offered(side: str) -> F.Column:
        price = F.col(f"{side}Price")
        return F.when((price > 0) & (F.col(f"{side}Size") > 0), price).otherwise(0.0)

    rows = zoned.select(
        "Symbol",
        "QuoteDateTime",
        local_date("QuoteDateTime", F.col("TimeZone"), instrument_zones(instruments)).alias("TradeDate"),
        floor_div("QuoteDateTime", 60 * NANOS_PER_SECOND).alias("_minute"),
        "Venue",
        offered("Bid").alias("_bid"),
        offered("Ask").alias("_ask"),
    )
    sides = [(side, i, venue) for side in ("_bid", "_ask") for i, venue in enumerate(venues)]
    minutes = rows.groupBy("Symbol", "TradeDate", "_minute").agg(
        *[
            F.max_by(side, F.when(F.col("Venue") == venue, F.col("QuoteDateTime"))).alias(f"{side}{i}")
            for side, i, venue in sides
        ]
    )
    earlier = Window.partitionBy("Symbol", "TradeDate").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select(
        "Symbol",
        "_minute",
        *[F.last(f"{side}{i}", ignorenulls=True).over(earlier).alias(f"_before{side}{i}") for side, i, _ in sides],
    )

    in_minute = Window.partitionBy("Symbol", "_minute").orderBy("QuoteDateTime")
    so_far = in_minute.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    standing = rows.select(
        "Symbol",
        "QuoteDateTime",
        "TradeDate",
        "_minute",
        F.row_number().over(in_minute).alias("_row"),
        F.min("QuoteDateTime").over(in_minute.rowsBetween(-1, -1)).alias("_previous"),
        *[
            F.last(F.when(F.col("Venue") == venue, F.col(side)), ignorenulls=True).over(so_far).alias(f"{side}{i}")
            for side, i, venue in sides
        ],
    ).where((F.col("_row") == 1) | (F.col("_previous") != F.col("QuoteDateTime")))

    def best(pick, side: str) -> F.Column:
        now = [F.coalesce(f"{side}{i}", f"_before{side}{i}") for i in range(len(venues))]
        none = F.lit(None).cast("double")
        return pick(none, none, *[F.when(price > 0, price) for price in now])

    bid, ask = F.col("BestBid"), F.col("BestAsk")
    state = (
        F.when(bid.isNull() | ask.isNull(), "incomplete")
        .when(bid > ask, "crossed")
        .when(bid == ask, "locked")
        .otherwise("normal")
    )
    return (
        standing.join(carried, ["Symbol", "_minute"])
        .select(
            "Symbol",
            "QuoteDateTime",
            "TradeDate",
            best(F.greatest, "_bid").alias("BestBid"),
            best(F.least, "_ask").alias("BestAsk"),
        )
        .withColumn("MarketState", state)
    )


def price_impact(trades: DataFrame, quotes: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """Each instrument's trading cost, split into lasting price impact and the spread that the other side kept.

    The quote midpoint at a trade is compared with the one ``horizon_seconds``
    later.  Trades count if both midpoints come from sound quotes (positive bid,
    ask not below it) and the price lies off the first one, which tells buys
    from sells.  Both results are means in basis points of the first midpoint,
    doubled to compare with a full spread.
    """
    sound = (F.col("QuoteBid") > 0) & (F.col("QuoteAsk") >= F.col("QuoteBid"))
    middle = (F.col("QuoteBid") + F.col("QuoteAsk")) / 2
    priced = trades.where((F.col("Price") > 0) & F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull())
    at_trade = asof_quotes(priced, quotes, ["Symbol", "SaleDateTime", "Price"]).where(sound)
    later = at_trade.select(
        "Symbol",
        (F.col("SaleDateTime") + horizon_seconds * NANOS_PER_SECOND).alias("SaleDateTime"),
        "Price",
        middle.alias("Before"),
    ).where(F.abs(F.col("Price") - F.col("Before")) > 1e-9 * F.col("Before"))
    both = asof_quotes(later, quotes, ["Symbol", "Price", "Before"]).where(sound).withColumn("After", middle)
    scale = F.when(F.col("Price") > F.col("Before"), 20_000.0).otherwise(-20_000.0) / F.col("Before")
    return both.groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("TradeCount"),
        F.avg(scale * (F.col("After") - F.col("Before"))).alias("AvgImpactBps"),
        F.avg(scale * (F.col("Price") - F.col("After"))).alias("AvgRealizedSpreadBps"),
    )
