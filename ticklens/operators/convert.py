"""Converting raw tick times.

Raw files carry epoch nanoseconds.  These operators replace or extend that
column with a local date-time string, an hour of day, a microsecond instant
or a local trade date, all in exact integer arithmetic (see
:mod:`ticklens.functions.timeconv`).  They are narrow projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.functions.timeconv import ZoneArg, hour_of_day, local_date, local_datetime_string, sale_time


def convert_sale_datetime(df: DataFrame, zone: ZoneArg = "UTC", time_col: str = "SaleDateTime") -> DataFrame:
    """Replace epoch nanoseconds with the 'yyyy-MM-dd HH:mm:ss' wall time in ``zone``.

    Fractions of a second are dropped, never rounded; null stays null.  A
    column that is already text is left as it is, so converted ticks can be
    passed through again.
    """
    if df.schema[time_col].dataType.simpleString() == "string":
        return df
    return df.withColumn(time_col, local_datetime_string(time_col, zone))


def tag_hour_of_day(df: DataFrame, zone: ZoneArg = "UTC", time_col: str = "SaleDateTime") -> DataFrame:
    """Add HourOfDay (0-23) of each tick's wall time in ``zone``."""
    return df.withColumn("HourOfDay", hour_of_day(time_col, zone))


def with_sale_time(df: DataFrame, time_col: str = "SaleDateTime") -> DataFrame:
    """Add SaleTime, the UTC instant of the trade floored to the microsecond, after the raw time."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == time_col:
            cols.append(sale_time(time_col).alias("SaleTime"))
    return df.select(*cols)


def with_trade_date(df: DataFrame, zone: ZoneArg = "UTC", time_col: str = "SaleDateTime") -> DataFrame:
    """Add TradeDate, the calendar date of the wall time in ``zone`` (null for a null time)."""
    return df.withColumn("TradeDate", local_date(time_col, zone))
