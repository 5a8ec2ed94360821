"""Batch jobs that read tick files and write results: CSV exports and Parquet stores.

``run_hourly_job`` is the whole hour-of-day job (read every tick file with a
merged schema, optionally preview, summarise, write one CSV file or folder).
The other jobs rewrite raw ticks as typed Parquet tables.  Every job returns
what it wrote, read back, so callers see exactly the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.operators.convert import with_sale_time, with_trade_date
from ticklens.operators.hourly import group_by_hour
from ticklens.plans.scans import preview_ticks
from ticklens.plans.sqlparts import ALL_TICKS_SQL, SUMMARY_SELECT, UTC_HOUR_EXPR
from ticklens.sources import fs
from ticklens.sources.sinks import write_csv_file, write_csv_folder, write_parquet
from ticklens.sources.ticks import TICK_SCHEMA, read_ticks, table_path

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("HourOfDay", T.IntegerType()),
        T.StructField("TotalSaleValue", T.DoubleType()),
        T.StructField("TotalQuantity", T.DoubleType()),
        T.StructField("MaxPrice", T.DoubleType()),
        T.StructField("MinPrice", T.DoubleType()),
    ]
)

HOURLY_TICK_SUMMARY_SQL = f"""
SELECT {UTC_HOUR_EXPR} AS HourOfDay, {SUMMARY_SELECT}
FROM ({ALL_TICKS_SQL}) GROUP BY 1
"""


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an hour-of-day summary CSV (file or folder) back with its declared types."""
    return spark.read.schema(SUMMARY_SCHEMA).option("header", "true").csv(fs.qualify(spark, path))


def run_hourly_job(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    zone: str = "UTC",
    preview: bool = False,
    as_folder: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read tick files, summarise per hour of day and write the summary as CSV.

    Every input path (file or folder, any layout) is read with a merged
    schema; missing columns are null and nanosecond times stay exact longs.
    The summary is written ordered by hour with the header HourOfDay,
    TotalSaleValue, TotalQuantity, MaxPrice, MinPrice: as exactly one file at
    ``output_path`` (parents created, earlier output replaced) or,
    with ``as_folder``, as a folder holding one part file.  Empty input writes
    a header only.  Errors propagate to the caller.  With ``schema`` the
    files are read with those columns instead of merging their footers.
    """
    ticks = read_ticks(spark, *input_paths, schema=schema)
    if preview:
        preview_ticks(ticks, zone=zone)
    summary = group_by_hour(ticks, zone).select(*[f.name for f in SUMMARY_SCHEMA.fields])
    if as_folder:
        written = write_csv_folder(summary, output_path, order_by=["HourOfDay"])
    else:
        written = write_csv_file(summary, output_path, order_by=["HourOfDay"])
    return read_summary_csv(spark, written)


def _tick_inputs(folder: str) -> list[str]:
    return [table_path(folder, "tick_sales"), table_path(folder, "tick_sales_legacy")]


def hourly_tick_summary_csv_file(
    spark: SparkSession, folder: str, output_path: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """The whole job over both tick layouts, written as one CSV file; returns the file's rows."""
    output_path = output_path or f"{fs.new_work_folder(spark, 'hourly_summary')}/hourly_summary.csv"
    return run_hourly_job(spark, _tick_inputs(folder), output_path, zone)


def hourly_tick_summary_csv_folder(
    spark: SparkSession, folder: str, output_path: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """The whole job written as a folder with one CSV part file; returns the folder's rows."""
    output_path = output_path or fs.new_work_folder(spark, "hourly_summary_folder")
    return run_hourly_job(spark, _tick_inputs(folder), output_path, zone, as_folder=True)


NORMALIZED_SCHEMA = T.StructType(
    [TICK_SCHEMA.fields[0], T.StructField("SaleTime", T.TimestampType()), *TICK_SCHEMA.fields[1:]]
)

STORE_SCHEMA = T.StructType([T.StructField("TradeDate", T.DateType()), *NORMALIZED_SCHEMA.fields])


def normalize_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks of any layout with the full current column set plus SaleTime (UTC, microseconds)."""
    missing = [f for f in TICK_SCHEMA.fields if f.name not in ticks.columns]
    full = ticks
    for f in missing:
        full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    full = full.select(*[f.name for f in TICK_SCHEMA.fields])
    return with_sale_time(full)


def write_normalized(ticks: DataFrame, output: str) -> DataFrame:
    """Rewrite raw ticks as one Parquet table with SaleTime beside the raw nanoseconds.

    The target folder's earlier content is replaced.  Returns the stored rows.
    """
    # Rows sorted within each task (no shuffle) give row groups tight
    # Symbol and time ranges, so later filters on them skip most groups.
    write_parquet(normalize_ticks(ticks).sortWithinPartitions("Symbol", "SaleDateTime"), output)
    return ticks.sparkSession.read.schema(NORMALIZED_SCHEMA).parquet(output)


def tick_normalize_parquet(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Both tick layouts rewritten as one typed Parquet table; returns the table read back."""
    output = output or fs.new_work_folder(spark, "normalized_ticks")
    return write_normalized(read_ticks(spark, *_tick_inputs(folder)), output)


def store_by_trade_date(
    ticks: DataFrame, output: str, zone: str = "UTC", dates: Sequence[str] | None = None
) -> DataFrame:
    """Store normalised ticks partitioned by local TradeDate.

    Rows with a null time go to the null-date partition.  Without ``dates`` the
    whole table is replaced.  With ``dates``, which can include None for the
    null date, only their partitions are replaced, and emptied where no ticks
    are left; other dates stay as they were.  Rows are gathered by date before
    they are written, so a date gets few files.  Returns the whole stored table.
    """
    rows = with_trade_date(normalize_ticks(ticks), zone)
    if dates is not None:
        wanted = {None if d is None else date.fromisoformat(str(d)) for d in dates}
        chosen = F.col("TradeDate").isin([d for d in wanted if d is not None])
        rows = rows.where(chosen | F.col("TradeDate").isNull() if None in wanted else chosen)
    # The writer sorts each task's rows by TradeDate anyway; extending that
    # local sort to Symbol and time keeps row-group statistics selective.
    rows = rows.select(*[f.name for f in STORE_SCHEMA.fields])
    ordered = rows.hint("rebalance", "TradeDate").sortWithinPartitions("TradeDate", "Symbol", "SaleDateTime")
    write_parquet(ordered, output, partition_by=["TradeDate"], replace_partitions_only=dates is not None)
    if dates is not None:
        for day in wanted - {r[0] for r in rows.select("TradeDate").distinct().collect()}:
            name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
            write_parquet(rows.limit(0).drop("TradeDate"), f"{output}/TradeDate={name}")
    stored = ticks.sparkSession.read.schema(STORE_SCHEMA).parquet(output)
    return stored.select(*[f.name for f in STORE_SCHEMA.fields])


def partitioned_tick_store(spark: SparkSession, folder: str, output: str | None = None, zone: str = "UTC") -> DataFrame:
    """Both tick layouts stored partitioned by trade date; returns the whole stored table."""
    output = output or fs.new_work_folder(spark, "tick_store_by_date")
    return store_by_trade_date(read_ticks(spark, *_tick_inputs(folder)), output, zone)


TICK_NORMALIZE_PARQUET_SQL = """
SELECT SaleDateTime,
       make_timestamp((SaleDateTime - ((SaleDateTime % 1000) + 1000) % 1000) // 1000) AS SaleTime,
       Price, Quantity, SaleValue, Symbol, TradeId, Venue, BidPrice, AskPrice, Conditions, ReceivedAt, Remarks
FROM (SELECT * FROM tick_sales UNION ALL BY NAME SELECT * FROM tick_sales_legacy)
"""

PARTITIONED_TICK_STORE_SQL = """
SELECT CAST(make_timestamp(((SaleDateTime - ((SaleDateTime % 1000000000) + 1000000000) % 1000000000)
            // 1000000000) * 1000000) AS DATE) AS TradeDate,
       SaleDateTime,
       make_timestamp((SaleDateTime - ((SaleDateTime % 1000) + 1000) % 1000) // 1000) AS SaleTime,
       Price, Quantity, SaleValue, Symbol, TradeId, Venue, BidPrice, AskPrice, Conditions, ReceivedAt, Remarks
FROM (SELECT * FROM tick_sales UNION ALL BY NAME SELECT * FROM tick_sales_legacy)
"""


def read_store_dates(spark: SparkSession, store: str, start: str, end: str) -> DataFrame:
    """Rows of a date-partitioned tick store whose stored TradeDate is within a day of [start, end].

    The condition is on the partition column, so Spark lists and scans only
    those partitions.  The day of padding either side covers local dates in
    another zone than the store's; callers apply their exact local-date test.
    """
    lo = F.date_sub(F.lit(start).cast("date"), 1)
    hi = F.date_add(F.lit(end).cast("date"), 1)
    stored = spark.read.schema(STORE_SCHEMA).parquet(fs.qualify(spark, store))
    return stored.where(F.col("TradeDate").between(lo, hi))


def hourly_summary_from_store(
    spark: SparkSession, store: str, start: str, end: str, zone: str = "UTC"
) -> DataFrame:
    """The hour-of-day summary of stored ticks on local dates in [start, end], reading only those dates."""
    from ticklens.operators.hourly import within_local_dates

    ticks = within_local_dates(read_store_dates(spark, store, start, end), start, end, zone)
    return group_by_hour(ticks, zone)
