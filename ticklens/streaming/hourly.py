"""The hour-of-day summary kept current while tick files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklens.operators.hourly import group_by_hour
from ticklens.plans.jobs import SUMMARY_SCHEMA
from ticklens.sources import fs
from ticklens.sources.sinks import write_parquet
from ticklens.streaming.common import read_tick_stream, start


def hourly_summary_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint_dir: str,
    zone: str = "UTC",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the hour-of-day summary of arriving ticks in the Parquet table ``store``.

    Every row counts however late it arrives (the aggregate has no
    watermark; its state is at most 25 groups).  Each micro-batch writes the
    complete summary anew, so a batch replayed after a restart, or a new
    checkpoint that starts over with all files, leads to the same summary.
    """
    summary = group_by_hour(read_tick_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), zone)

    def publish(batch: DataFrame, number: int) -> None:
        write_parquet(batch.select(SUMMARY_SCHEMA.names).repartition(1), store)

    writer = summary.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, spark, checkpoint_dir, available_now, state_partitions)


def read_streamed_summary(spark: SparkSession, store: str) -> DataFrame:
    """The latest hour-of-day summary."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(fs.qualify(spark, store))
