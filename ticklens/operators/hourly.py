"""Hour-of-day summaries of trades.

The central question: for each hour of the day, what were the total traded
value, total quantity, highest and lowest price?  Hours are hours *of day*:
09:15 on one date and 09:30 on another share hour 9, and the two passes of a
clock hour repeated at a daylight-saving change share one group.  A null
trade time forms its own null-hour group; aggregates skip nulls, so a group
whose prices are all null has null extremes.  Empty input gives no rows.

There are at most 25 groups per key, so Spark's partial aggregation reduces
every task's rows to a handful before the shuffle: the exchange carries a few
rows per task whatever the input size, and a hot symbol or hour cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.functions.timeconv import ZoneArg, hour_of, hour_of_day, local_date

SUMMARY_COLUMNS = ["TotalSaleValue", "TotalQuantity", "MaxPrice", "MinPrice"]


def summary_aggregations(with_count: bool = False) -> list[Column]:
    """Traded value, quantity and price range; optionally a row count first."""
    aggs = [F.count(F.lit(1)).alias("TradeCount")] if with_count else []
    return aggs + [
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.max("Price").alias("MaxPrice"),
        F.min("Price").alias("MinPrice"),
    ]


def with_hour_of_day(
    df: DataFrame, zone: ZoneArg = "UTC", time_col: str = "SaleDateTime", out: str = "HourOfDay"
) -> DataFrame:
    """Add the hour of day of each tick.

    The time column may be epoch nanoseconds (the raw feed), a converted
    'yyyy-MM-dd HH:mm:ss' string (invalid text gives a null hour, never an
    error), a wall time (TIMESTAMP_NTZ) or an instant read in ``zone``.
    """
    data_type = df.schema[time_col].dataType.simpleString()
    return df.withColumn(out, hour_of(time_col, data_type, zone))


def group_by_hour(
    df: DataFrame,
    zone: ZoneArg = "UTC",
    keys: Sequence[str | Column] = (),
    with_count: bool = False,
    time_col: str = "SaleDateTime",
) -> DataFrame:
    """Summarise ticks per hour of day, optionally split by further keys.

    Columns: keys..., HourOfDay, [TradeCount], TotalSaleValue, TotalQuantity,
    MaxPrice, MinPrice.  Output order is unspecified.
    """
    tagged = with_hour_of_day(df, zone, time_col)
    return tagged.groupBy(*keys, "HourOfDay").agg(*summary_aggregations(with_count))


def with_grand_total(hourly: DataFrame) -> DataFrame:
    """Append one IsTotal row (HourOfDay null) combining all hour rows.

    The total is folded from the (at most 25) hour rows rather than from the
    input, and both branches share one aggregation exchange, so the input is
    scanned and shuffled once.  No hour rows means no total row either.
    """
    hours = hourly.withColumn("IsTotal", F.lit(False))
    total = (
        hourly.agg(
            F.count(F.lit(1)).alias("_groups"),
            F.sum("TotalSaleValue").alias("TotalSaleValue"),
            F.sum("TotalQuantity").alias("TotalQuantity"),
            F.max("MaxPrice").alias("MaxPrice"),
            F.min("MinPrice").alias("MinPrice"),
        )
        .where(F.col("_groups") > 0)
        .select(
            F.lit(None).cast("int").alias("HourOfDay"),
            F.lit(True).alias("IsTotal"),
            *SUMMARY_COLUMNS,
        )
    )
    return hours.select("HourOfDay", "IsTotal", *SUMMARY_COLUMNS).unionByName(total)


def within_local_dates(
    df: DataFrame, start: date | str, end: date | str, zone: ZoneArg = "UTC", time_col: str = "SaleDateTime"
) -> DataFrame:
    """Keep ticks whose local date in ``zone`` lies in [start, end]; null times never do.

    The bounds are also pushed to the Parquet scan as a padded nanosecond range
    (a day either side covers every zone offset), so row groups outside the
    range are skipped before the exact local-date test runs.
    """
    d1 = F.lit(str(start)).cast("date")
    d2 = F.lit(str(end)).cast("date")
    nanos_per_day = 86_400 * 1_000_000_000
    lo = (F.unix_date(d1).cast("long") - 1) * nanos_per_day
    hi = (F.unix_date(d2).cast("long") + 2) * nanos_per_day
    t = F.col(time_col)
    coarse = (t >= lo) & (t < hi)
    day = local_date(time_col, zone)
    return df.where(coarse & day.between(d1, d2))


def with_trade_date_hour(df: DataFrame, zone: ZoneArg = "UTC", time_col: str = "SaleDateTime") -> DataFrame:
    """Add TradeDate and HourOfDay of the local wall time (both null for a null time)."""
    return df.withColumn("TradeDate", local_date(time_col, zone)).withColumn("HourOfDay", hour_of_day(time_col, zone))
