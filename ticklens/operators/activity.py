"""How trading runs over an instrument's whole history: value bars, bursts, odd prices, and shifts of activity.

An instrument's trades are split by hour or by number, so one that holds much of
the market is worked on by many tasks.  What has to pass between the parts (sums
so far, trades next to a border) is computed once per part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import floor_div, local_date, sale_time
from ticklens.operators.bars import instrument_zones
from ticklens.operators.quality import first_failed_rule

HOUR_NANOS = 3_600_000_000_000
#: Of the steady series, about one in a hundred strays this far, in standard deviations of its sum.
STRAY = 1.63


def final_trades(trades: DataFrame) -> DataFrame:
    """Each trade's latest valid message, as received and then by time of trade."""
    newest = Window.partitionBy("TradeId").orderBy(F.desc("ReceivedAt"), F.desc("SaleDateTime"))
    valid = trades.where(first_failed_rule().isNull()).withColumn("_rank", F.row_number().over(newest))
    return valid.where("_rank = 1").drop("_rank")


def value_bars(trades: DataFrame, value: int = 1_000_000) -> DataFrame:
    """Price bars per instrument that each close when ``value`` more has traded.

    A bar's number tells how often ``value`` had been reached before it, over
    the whole history.  The trade that reaches it ends the bar; what it trades
    beyond counts for later bars, and bars that it skips have no row.  Trades are
    summed within hours first, and the hours' totals give each hour its start.
    """
    paid = final_trades(trades).where("SaleValue > 0").withColumn("_hour", floor_div("SaleDateTime", HOUR_NANOS))
    paid = paid.withColumn("_value", F.col("SaleValue").cast("decimal(20, 2)"))
    earlier = Window.partitionBy("Symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = paid.groupBy("Symbol", "_hour").agg(F.sum("_value").alias("_total"))
    hours = hours.select("Symbol", "_hour", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("Symbol", "_hour").orderBy("SaleDateTime", "TradeId").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0))
    placed = paid.join(hours, ["Symbol", "_hour"]).withColumn("_before", so_far)
    order = F.struct("SaleDateTime", "TradeId")
    return placed.groupBy("Symbol", F.expr(f"_before div {value}").alias("BarNo")).agg(
        F.min("SaleDateTime").alias("FirstSaleDateTime"),
        F.max("SaleDateTime").alias("LastSaleDateTime"),
        F.min_by("Price", order).alias("Open"),
        F.max("Price").alias("High"),
        F.min("Price").alias("Low"),
        F.max_by("Price", order).alias("Close"),
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.count("*").alias("TradeCount"),
    )


def joined_runs(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join rows, each a run of trades, whose start is at most ``gap_seconds`` after the end of the one before."""
    order = Window.partitionBy(*keys).orderBy("BurstStart", "BurstEnd")
    late = F.col("BurstStart") > F.lag("BurstEnd").over(order) + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    marked = rows.withColumn("_fresh", F.coalesce(late, F.lit(True)).cast("long"))
    numbered = marked.withColumn("_number", F.sum("_fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = [F.min("BurstStart").alias("BurstStart"), F.max("BurstEnd").alias("BurstEnd")]
    sums = [F.sum(c).alias(c) for c in ("TradeCount", "TotalSaleValue", "TotalQuantity")]
    prices = [F.max("High").alias("High"), F.min("Low").alias("Low")]
    return numbered.groupBy(*keys, "_number").agg(*ends, *sums, *prices).drop("_number")


def bursts(trades: DataFrame, gap_seconds: int = 30, least_trades: int = 3) -> DataFrame:
    """Runs of an instrument's trades in which each comes at most ``gap_seconds`` after the one before.

    Runs are found within each hour.  Only those that start or end near a full
    hour can go on in the next, and are joined to their neighbours.  (Spark's
    session windows leave it open whether a trade exactly at the gap belongs.)
    """
    time = sale_time("SaleDateTime")
    single = final_trades(trades).select(
        "Symbol", F.date_trunc("hour", time).alias("_hour"), time.alias("BurstStart"), time.alias("BurstEnd"),
        F.lit(1).alias("TradeCount"), F.col("SaleValue").alias("TotalSaleValue"), F.col("Quantity").alias("TotalQuantity"),
        F.col("Price").alias("High"), F.col("Price").alias("Low"),
    )
    runs = joined_runs(single, ["Symbol", "_hour"], gap_seconds)
    gap = f"INTERVAL {gap_seconds} SECONDS"
    near = F.expr(f"BurstStart <= _hour + {gap} OR BurstEnd >= _hour + INTERVAL 1 HOUR - {gap}")
    over_hours = joined_runs(runs.where(near), ["Symbol"], gap_seconds)
    return runs.where(~near).drop("_hour").unionByName(over_hours).where(F.col("TradeCount") >= least_trades)


def median(values: str) -> str:
    """SQL for the median of an array; of an even number of values, the mean of the middle two."""
    middle = f"element_at(array_sort({values}), cast((size({values}) + {{}}) div 2 AS int))"
    return f"({middle.format(1)} + {middle.format(2)}) / 2"


def odd_prices(trades: DataFrame, instruments: DataFrame, neighbours: int = 10, factor: float = 5.0, block: int = 20_000) -> DataFrame:
    """Trades priced far from the median of the ``neighbours`` trades before and after them.

    Far is more than ``factor`` times the neighbours' usual distance from their
    median, or the instrument's price step if that is larger.  Trades are
    numbered over the whole history and cut into blocks of equal length that
    overlap by the neighbours needed, so the result doesn't depend on the cuts.
    Trades with too few neighbours are not judged.
    """
    chosen = final_trades(trades).select("TradeId", "Symbol", "SaleDateTime", "Price", floor_div("SaleDateTime", HOUR_NANOS).alias("_hour"))
    earlier = Window.partitionBy("Symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = chosen.groupBy("Symbol", "_hour").agg(F.count("*").alias("_n"))
    hours = hours.select("Symbol", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("Symbol", "_hour").orderBy("SaleDateTime", "TradeId")
    numbered = chosen.join(hours, ["Symbol", "_hour"]).withColumn("_at", F.col("_start") + F.row_number().over(within) - 1)
    # Each trade goes to its own block, and to the next one too if it is a neighbour there.
    blocks = F.expr(f"array_distinct(transform(array(0, -{neighbours}, {neighbours}), d -> greatest(_at + d, 0L) div {block}))")
    spread = numbered.withColumn("_block", F.explode(blocks))
    near = Window.partitionBy("Symbol", "_block").orderBy("_at")
    around = [F.collect_list("Price").over(near.rowsBetween(*ends)) for ends in ((-neighbours, -1), (1, neighbours))]
    found = spread.withColumn("_near", F.concat(*around)).where(f"_block = _at div {block} AND size(_near) >= {neighbours}")
    found = found.withColumn("MedianPrice", F.expr(median("_near")))
    found = found.withColumn("_far", F.expr("transform(_near, p -> abs(p - MedianPrice))"))
    found = found.join(instruments.select("Symbol", "TickSize"), "Symbol", "left")
    found = found.withColumn("Scale", F.expr(f"greatest(1.4826D * ({median('_far')}), coalesce(TickSize, 0D))"))
    far = F.abs(F.col("Price") - F.col("MedianPrice")) - factor * F.col("Scale") > 1e-9
    return found.where(far).select("TradeId", "Symbol", "SaleDateTime", "Price", "MedianPrice", "Scale")


def stretches(counts: np.ndarray, least: int = 20) -> list[tuple[int, int]]:
    """Cut a series where its running sum strays most from a steady rise, until no part strays far."""
    done, open_parts = [], [(0, len(counts))]
    while open_parts:
        start, stop = open_parts.pop()
        part, n = counts[start:stop], stop - start
        if n >= least:
            # In whole numbers, n times the distance, so that ties are exact.
            away = np.abs(n * np.cumsum(part)[:-1] - np.arange(1, n) * part.sum())
            k = int(away.argmax()) + 1
            if away[k - 1] / n > STRAY * part.std() * np.sqrt(n):
                open_parts += [(start, start + k), (start + k, stop)]
                continue
        done.append((start, stop))
    return sorted(done)


def activity_levels(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stretches of dates over which an instrument's number of trades a day stayed level.

    Dates are local to the instrument's exchange, and those on which the
    exchange traded but the instrument didn't count as 0.  Only the daily counts
    of one instrument meet in a task.
    """
    listed = instruments.select("Symbol", "Exchange", "TimeZone")
    date = local_date("SaleDateTime", F.col("TimeZone"), instrument_zones(instruments))
    daily = final_trades(trades).join(listed, "Symbol").groupBy("Exchange", "Symbol", date.alias("TradeDate")).agg(F.count("*").alias("n"))
    dates = daily.groupBy("Exchange").agg(F.array_sort(F.collect_set("TradeDate")).alias("dates"))
    own = daily.groupBy("Exchange", "Symbol").agg(F.map_from_entries(F.collect_list(F.struct("TradeDate", "n"))).alias("counts"))
    series = own.join(dates, "Exchange").select("Symbol", "dates", F.expr("transform(dates, d -> coalesce(counts[d], 0L))").alias("counts"))

    def cut(frames):
        for frame in frames:
            rows = []
            for symbol, days, counts in frame.itertuples(index=False):
                for start, stop in stretches(np.asarray(counts)):
                    rows.append((symbol, days[start], days[stop - 1], stop - start, float(np.mean(counts[start:stop]))))
            yield pd.DataFrame(rows, columns=["Symbol", "FirstDate", "LastDate", "Dates", "MeanTrades"])

    return series.mapInPandas(cut, "Symbol string, FirstDate date, LastDate date, Dates long, MeanTrades double")
