"""Reading and converting tick files: scans, conversions and the preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.convert import convert_sale_datetime, tag_hour_of_day
from ticklens.operators.hourly import group_by_hour
from ticklens.plans.sqlparts import UTC_HOUR_EXPR, UTC_WALL_EXPR
from ticklens.sources.layouts import schema_drift
from ticklens.sources.ticks import read_tick_folder, read_trades, table_path

MERGED_TICK_SCAN_SQL = """
SELECT SaleDateTime, Price, Quantity, SaleValue, Symbol, TradeId, Venue, BidPrice, AskPrice,
       Conditions, ReceivedAt, Remarks
FROM (SELECT * FROM tick_sales UNION ALL BY NAME SELECT * FROM tick_sales_legacy)
"""


def merged_tick_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Both tick layouts as one table: file schemas merged by name, times kept as exact longs."""
    return read_tick_folder(spark, folder, merge_footers=True)


NANOS_TO_LOCAL_DATETIME_SQL = f"""
SELECT strftime({UTC_WALL_EXPR}, '%Y-%m-%d %H:%M:%S') AS SaleDateTime, Price, Quantity, SaleValue
FROM (SELECT SaleDateTime, Price, Quantity, SaleValue FROM tick_sales
      UNION ALL SELECT SaleDateTime, Price, Quantity, SaleValue FROM tick_sales_legacy)
"""


def nanos_to_local_datetime(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Each tick with its time replaced by the whole-second local date-time string in ``zone``."""
    ticks = read_tick_folder(spark, folder).select("SaleDateTime", "Price", "Quantity", "SaleValue")
    return convert_sale_datetime(ticks, zone)


TICK_HOUR_OF_DAY_SQL = f"""
SELECT TradeId, SaleDateTime, {UTC_HOUR_EXPR} AS HourOfDay FROM tick_sales
"""


def tick_hour_of_day(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Every trade tagged with the hour of day of its time in ``zone``."""
    trades = read_trades(spark, folder).select("TradeId", "SaleDateTime")
    return tag_hour_of_day(trades, zone)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the current and legacy layouts side by side, from footers only.

    Raises before any data is read if a column is typed differently in the two.
    """
    return schema_drift(
        spark, table_path(folder, "tick_sales"), table_path(folder, "tick_sales_legacy"), fail_on_conflict=True
    )


def preview_ticks(df: DataFrame, rows: int = 5, summary_rows: int = 24, zone: str = "UTC") -> DataFrame:
    """Print the schema and a few rows before and after time conversion, then the summary.

    An opt-in inspection before a full run: it prints the merged schema and
    ``rows`` raw ticks, the converted schema and ``rows`` converted ticks, and
    up to ``summary_rows`` rows of the hour-of-day summary.  Returns the
    converted sample.
    """
    print("Tick schema as read:")
    print(df.schema.treeString())
    df.show(rows)
    converted = convert_sale_datetime(df, zone)
    print("Tick schema after time conversion:")
    print(converted.schema.treeString())
    sample = converted.limit(rows)
    sample.show(rows, truncate=False)
    print("Hour-of-day summary:")
    group_by_hour(df, zone).orderBy("HourOfDay").show(summary_rows, truncate=False)
    return sample


def tick_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview of both tick layouts: schemas, five converted ticks and the hour summary."""
    ticks = read_tick_folder(spark, folder, merge_footers=True)
    sample = preview_ticks(ticks)
    return sample.select("SaleDateTime", "Price", "Quantity", "SaleValue")
