"""Parquet tables that grow by batches: each batch is a partition, so running it again replaces it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.sources import fs
from ticklens.sources.sinks import write_parquet

BATCH = "Batch"


def write_batch(rows: DataFrame, table: str, batch: str) -> None:
    """Store ``rows`` as the named batch of a table, in place of what an earlier run stored for it."""
    write_parquet(rows.withColumn(BATCH, F.lit(batch)), table, [BATCH], replace_partitions_only=True)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches; none before the first."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    return spark.read.schema(stored).parquet(fs.qualify(spark, table)).drop(BATCH)
