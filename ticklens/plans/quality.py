"""Data-quality queries over the trade tables: repeats, rules, profiles, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.operators.quality import (
    condition_code_summary as summarise_conditions,
)
from ticklens.operators.quality import (
    drop_exact_repeats,
    late_ticks,
    quality_profile,
    unlisted_symbols,
    validate_ticks,
)
from ticklens.sources import fs
from ticklens.sources.sinks import write_parquet
from ticklens.sources.ticks import TICK_SCHEMA, read_instruments, read_table, read_trades

TICK_DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM tick_sales"


def tick_dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages with resent copies removed: each distinct row once."""
    return drop_exact_repeats(read_trades(spark, folder))


VALIDATED_SCHEMA = T.StructType([*TICK_SCHEMA.fields]).add("Reason", "string").add("IsValid", "boolean")

VALIDATION_COLUMNS = ["TradeId", "SaleDateTime", "Symbol", "Price", "Quantity", "SaleValue", "ReceivedAt"]

TICK_VALIDATION_QUARANTINE_SQL = """
SELECT TradeId, SaleDateTime, Symbol, Price, Quantity, SaleValue, ReceivedAt,
       Reason IS NULL AS IsValid, Reason
FROM (SELECT *, CASE
        WHEN SaleDateTime IS NULL THEN 'missing_time'
        WHEN SaleDateTime < 946684800000000000 THEN 'bad_time'
        WHEN Price IS NULL THEN 'missing_price'
        WHEN Price <= 0 THEN 'bad_price'
        WHEN Quantity IS NULL THEN 'missing_quantity'
        WHEN Quantity <= 0 THEN 'bad_quantity'
        WHEN SaleValue IS NULL THEN 'missing_value'
        WHEN Symbol IS NULL THEN 'missing_symbol'
      END AS Reason FROM tick_sales)
"""


def validate_and_store(trades: DataFrame, output: str) -> DataFrame:
    """Check every trade and store it as clean (IsValid=true) or quarantined (IsValid=false).

    One pass over the input writes both tables as partitions of ``output``:
    ``IsValid=true`` holds the clean ticks, ``IsValid=false`` the failed rows
    with their Reason.  Returns the stored rows, read back.
    """
    checked = validate_ticks(trades)
    write_parquet(checked, output, partition_by=["IsValid"])
    return read_validated_ticks(trades.sparkSession, output)


def read_validated_ticks(spark: SparkSession, output: str) -> DataFrame:
    """All rows written by :func:`validate_and_store`, with IsValid and Reason."""
    return spark.read.schema(VALIDATED_SCHEMA).parquet(fs.qualify(spark, output))


def tick_validation_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every trade with IsValid and the first failed rule; clean and quarantined rows stored apart."""
    output = output or fs.new_work_folder(spark, "validated_ticks")
    stored = validate_and_store(read_trades(spark, folder), output)
    return stored.select(*VALIDATION_COLUMNS, "IsValid", "Reason")


def _profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS TableName, count(*) AS RowCount,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS DistinctRows,
       count(*) FILTER (WHERE SaleDateTime IS NULL) AS NullTime,
       count(*) FILTER (WHERE SaleDateTime < 946684800000000000) AS BadTime,
       count(*) FILTER (WHERE Price IS NULL) AS NullPrice,
       count(*) FILTER (WHERE Price <= 0) AS NonPositivePrice,
       count(*) FILTER (WHERE Quantity IS NULL) AS NullQuantity,
       count(*) FILTER (WHERE Quantity <= 0) AS NonPositiveQuantity,
       count(*) FILTER (WHERE SaleValue IS NULL) AS NullSaleValue,
       make_timestamp(min(SaleDateTime) FILTER (WHERE SaleDateTime >= 946684800000000000) // 1000) AS MinSaleTime,
       make_timestamp(max(SaleDateTime) FILTER (WHERE SaleDateTime >= 946684800000000000) // 1000) AS MaxSaleTime
FROM {table}"""


TICK_QUALITY_PROFILE_SQL = _profile_sql("tick_sales") + "\nUNION ALL" + _profile_sql("tick_sales_legacy")


def tick_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One quality row per tick source: row, repeat, null and bad-value counts, valid time span."""
    profiles = [quality_profile(read_table(spark, folder, t), t) for t in ("tick_sales", "tick_sales_legacy")]
    return profiles[0].unionByName(profiles[1])


LATE_TICK_REPORT_SQL = """
SELECT TradeId, Symbol, make_timestamp(SaleDateTime // 1000) AS SaleTime, ReceivedAt,
       (epoch_us(ReceivedAt) - SaleDateTime // 1000) / 1e6 AS DelaySeconds
FROM tick_sales
WHERE SaleDateTime >= 946684800000000000
  AND (epoch_us(ReceivedAt) - SaleDateTime // 1000) / 1e6 > 60
"""


def late_tick_report(spark: SparkSession, folder: str, max_delay_seconds: float = 60.0) -> DataFrame:
    """Trade messages that reached us more than ``max_delay_seconds`` after the trade."""
    return late_ticks(read_trades(spark, folder), max_delay_seconds)


UNLISTED_SYMBOL_REPORT_SQL = """
SELECT t.Symbol, i.Status, count(*) AS TradeCount, sum(t.SaleValue) AS TotalSaleValue,
       min(t.SaleDateTime) AS FirstSaleDateTime, max(t.SaleDateTime) AS LastSaleDateTime
FROM tick_sales t LEFT JOIN instruments i ON t.Symbol = i.Symbol
WHERE t.Symbol IS NOT NULL AND (i.Status IS NULL OR i.Status <> 'active')
GROUP BY t.Symbol, i.Status
"""


def unlisted_symbol_report(spark: SparkSession, folder: str) -> DataFrame:
    """Traded symbols missing from the instrument list or not active, with trade counts."""
    return unlisted_symbols(read_trades(spark, folder), read_instruments(spark, folder))


CONDITION_CODE_SUMMARY_SQL = """
SELECT Code, count(*) AS TradeCount, sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity
FROM (
  SELECT unnest(list_distinct(Conditions)) AS Code, SaleValue, Quantity
  FROM tick_sales WHERE len(Conditions) > 0
  UNION ALL
  SELECT NULL AS Code, SaleValue, Quantity
  FROM tick_sales WHERE Conditions IS NULL OR len(Conditions) = 0
) GROUP BY Code
"""


def condition_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trade counts and traded value per condition code (null code for none)."""
    return summarise_conditions(read_trades(spark, folder))


def read_clean_ticks(spark: SparkSession, output: str) -> DataFrame:
    """The clean tick table written by :func:`validate_and_store` (rows that passed every rule)."""
    return read_validated_ticks(spark, output).where("IsValid").drop("Reason", "IsValid")


def read_quarantined_ticks(spark: SparkSession, output: str) -> DataFrame:
    """The quarantine table written by :func:`validate_and_store`: failed rows with their Reason."""
    return read_validated_ticks(spark, output).where("NOT IsValid").drop("IsValid")
