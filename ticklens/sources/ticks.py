"""Reading tick files of every layout the feed has used.

The feed started with four columns (time, price, quantity, value) and later
added instrument, venue, quote and message columns.  Folders of both layouts
are read as one table whose columns are merged by name: missing columns are
null.  Trade times stay epoch nanoseconds in 64-bit integers; Parquet
TIMESTAMP(NANOS) columns are read as longs too, since Spark timestamps would
drop the last three digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the current trade layout, in file order.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("SaleDateTime", T.LongType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Quantity", T.DoubleType()),
        T.StructField("SaleValue", T.DoubleType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("TradeId", T.LongType()),
        T.StructField("Venue", T.StringType()),
        T.StructField("BidPrice", T.DoubleType()),
        T.StructField("AskPrice", T.DoubleType()),
        T.StructField("Conditions", T.ArrayType(T.StringType())),
        T.StructField("ReceivedAt", T.TimestampType()),
        T.StructField("Remarks", T.StringType()),
    ]
)

# The original four-column layout.
LEGACY_TICK_SCHEMA = T.StructType(TICK_SCHEMA.fields[:4])

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("QuoteDateTime", T.LongType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Venue", T.StringType()),
        T.StructField("BidPrice", T.DoubleType()),
        T.StructField("BidSize", T.DoubleType()),
        T.StructField("AskPrice", T.DoubleType()),
        T.StructField("AskSize", T.DoubleType()),
    ]
)

# Declared columns of the feed's tables.
TABLE_SCHEMAS = {"tick_sales": TICK_SCHEMA, "tick_sales_legacy": LEGACY_TICK_SCHEMA, "bidask_quotes": QUOTE_SCHEMA}

TICK_COLUMNS = [f.name for f in TICK_SCHEMA.fields]

# Table names of a tick data folder.
TICK_TABLES = ("tick_sales", "tick_sales_legacy")


def enable_nanos_as_long(spark: SparkSession) -> None:
    """Make Parquet TIMESTAMP(NANOS) columns scan as exact epoch-nanosecond longs.

    A runtime SQL setting consulted when a scan is planned; it changes nothing
    for files whose times are already plain INT64.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def _ordered(df: DataFrame, preferred: Iterable[str]) -> DataFrame:
    preferred = [c for c in preferred if c in df.columns]
    rest = [c for c in df.columns if c not in preferred]
    return df.select(*preferred, *rest)


def read_ticks(
    spark: SparkSession,
    *paths: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read tick Parquet files or folders of any layout as one DataFrame.

    Without ``schema`` the file footers are merged by column name
    (``mergeSchema``), so a column missing from some files is null for their
    rows and unknown extra columns are kept.  Conflicting types fail the read.
    With ``schema`` no footer is merged: the declared columns are read and any
    the files lack come back null, which saves a footer pass over very many
    files.  Known columns come first, in the current layout's order.
    """
    if not paths:
        raise ValueError("read_ticks needs at least one path")
    enable_nanos_as_long(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return _ordered(reader.parquet(*paths), TICK_COLUMNS)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder.

    Tables of the feed are read with their declared columns, which are null
    where a file lacks them; others with the columns of all their files.
    """
    enable_nanos_as_long(spark)
    declared = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared else spark.read.option("mergeSchema", "true")
    return reader.parquet(table_path(folder, name))


def read_tick_folder(
    spark: SparkSession, folder: str, tables: Iterable[str] = TICK_TABLES, merge_footers: bool = False
) -> DataFrame:
    """Read the tick tables of a data folder as one table (bag union, columns by name).

    By default the current layout's declared columns are read from every
    file, the legacy files giving null for the columns they lack, so no job
    opens every footer first.  ``merge_footers`` merges the files' own
    schemas instead, keeping columns the declaration does not know.
    """
    paths = [table_path(folder, t) for t in tables]
    return read_ticks(spark, *paths, schema=None if merge_footers else TICK_SCHEMA)


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The current-layout trade table of a data folder."""
    return read_table(spark, folder, "tick_sales")


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The top-of-book quote table of a data folder."""
    return read_table(spark, folder, "bidask_quotes")


def read_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The instrument list of a data folder (one row per Symbol)."""
    return read_table(spark, folder, "instruments")
