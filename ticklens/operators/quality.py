"""Cleaning and checking raw trade messages.

The feed resends messages (exact repeats), corrects trades by sending a new
message with the same TradeId and a later ReceivedAt, delivers some times as
0, -1 or microseconds, and lets prices, quantities and symbols be null.  These
operators find, count and remove such rows; none of them drops a row silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import VALID_TIME_FLOOR_NANOS, sale_time


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Keep one copy of every distinct row (all columns equal, null equal to null).

    A hash aggregate on the whole row: map-side combining removes repeats
    inside each task before the shuffle, and groups are as small as the
    number of copies of one message.
    """
    return df.dropDuplicates()


def latest_per_trade(df: DataFrame, key: str = "TradeId", version: str = "ReceivedAt") -> DataFrame:
    """One row per trade id: the message with the greatest receive time.

    A ``row_number`` over each trade id's messages, newest first, keeping the
    first.  Spark turns the rank filter into a group limit that also runs
    before the shuffle, so resent copies inside a task are dropped early.
    Groups are as small as a trade's message count.  Exact repeats collapse;
    when different rows tie on the greatest receive time, any one is kept.
    """
    newest = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


# Validation rules in the order they are tested: (name, failing condition).
def validation_rules() -> list[tuple[str, Column]]:
    t, p, q = F.col("SaleDateTime"), F.col("Price"), F.col("Quantity")
    return [
        ("missing_time", t.isNull()),
        ("bad_time", t < F.lit(VALID_TIME_FLOOR_NANOS)),
        ("missing_price", p.isNull()),
        ("bad_price", p <= 0),
        ("missing_quantity", q.isNull()),
        ("bad_quantity", q <= 0),
        ("missing_value", F.col("SaleValue").isNull()),
        ("missing_symbol", F.col("Symbol").isNull()),
    ]


def first_failed_rule(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first failing rule, or null when every rule passes."""
    rules = rules if rules is not None else validation_rules()
    reason = F.lit(None).cast("string")
    for name, failing in reversed(rules):
        reason = F.when(failing, F.lit(name)).otherwise(reason)
    return reason


def validate_ticks(df: DataFrame) -> DataFrame:
    """Tag each row with Reason (first failed rule or null) and IsValid.

    SaleValue is not compared with Price x Quantity: the feed reports it
    rounded, and that is not an error.
    """
    return df.withColumn("Reason", first_failed_rule()).withColumn("IsValid", F.col("Reason").isNull())


def quality_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One data-quality row for a tick source.

    A single shuffle: rows are grouped by their whole value (counting copies,
    combined map-side), then one global aggregate folds the copy counts into
    row, distinct-row, null and bad-value counts and the valid time span.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def count_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    t = F.col("SaleDateTime")
    valid_t = F.when(t >= F.lit(VALID_TIME_FLOOR_NANOS), t)
    return copies.agg(
        F.lit(table_name).alias("TableName"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("RowCount"),
        F.count(F.lit(1)).cast("long").alias("DistinctRows"),
        count_where(t.isNull()).alias("NullTime"),
        count_where(t < F.lit(VALID_TIME_FLOOR_NANOS)).alias("BadTime"),
        count_where(F.col("Price").isNull()).alias("NullPrice"),
        count_where(F.col("Price") <= 0).alias("NonPositivePrice"),
        count_where(F.col("Quantity").isNull()).alias("NullQuantity"),
        count_where(F.col("Quantity") <= 0).alias("NonPositiveQuantity"),
        count_where(F.col("SaleValue").isNull()).alias("NullSaleValue"),
        sale_time(F.min(valid_t)).alias("MinSaleTime"),
        sale_time(F.max(valid_t)).alias("MaxSaleTime"),
    )


def late_ticks(df: DataFrame, max_delay_seconds: float = 60.0) -> DataFrame:
    """Messages received more than ``max_delay_seconds`` after the trade.

    Placeholder and pre-2000 times are skipped.  A narrow filter: no shuffle.
    """
    t = F.col("SaleDateTime")
    st = sale_time(t)
    delay = (F.unix_micros(F.col("ReceivedAt")) - F.unix_micros(st)) / F.lit(1_000_000.0)
    return (
        df.where(t >= F.lit(VALID_TIME_FLOOR_NANOS))
        .select("TradeId", "Symbol", st.alias("SaleTime"), "ReceivedAt", delay.alias("DelaySeconds"))
        .where(F.col("DelaySeconds") > F.lit(float(max_delay_seconds)))
    )


def unlisted_symbols(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Traded symbols absent from the instrument list or listed as not active.

    Trades are aggregated per symbol first (partial aggregation, so a hot
    symbol costs one row per task), then the small per-symbol table is joined
    to the instrument list.
    """
    per_symbol = (
        trades.where(F.col("Symbol").isNotNull())
        .groupBy("Symbol")
        .agg(
            F.count(F.lit(1)).alias("TradeCount"),
            F.sum("SaleValue").alias("TotalSaleValue"),
            F.min("SaleDateTime").alias("FirstSaleDateTime"),
            F.max("SaleDateTime").alias("LastSaleDateTime"),
        )
    )
    status = instruments.select("Symbol", "Status")
    return (
        per_symbol.join(status, "Symbol", "left")
        .where(F.col("Status").isNull() | (F.col("Status") != F.lit("active")))
        .select("Symbol", "Status", "TradeCount", "TotalSaleValue", "FirstSaleDateTime", "LastSaleDateTime")
    )


def condition_code_summary(df: DataFrame) -> DataFrame:
    """Trade count, value and quantity per trade condition code.

    A row counts once under each distinct code it carries; rows with no codes
    (null or empty list) count under a null code.
    """
    exploded = df.select(
        F.explode_outer(F.array_distinct("Conditions")).alias("Code"), "SaleValue", "Quantity"
    )
    return exploded.groupBy("Code").agg(
        F.count(F.lit(1)).alias("TradeCount"),
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
    )
