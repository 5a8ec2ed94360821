"""Stream sources and shared settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklens.sources import fs
from ticklens.sources.sinks import session_setting
from ticklens.sources.ticks import TICK_SCHEMA


def read_tick_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType = TICK_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tick files arriving in ``source_dir`` as a stream, with the declared tick schema.

    Files are taken in order of arrival, from subfolders too; ``max_files_per_trigger`` bounds how
    many one micro-batch reads.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(fs.qualify(spark, source_dir))


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream with its checkpoint folder.

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the query keeps running with micro-batches
    as files arrive.  ``state_partitions`` sets the number of state-store
    partitions of a new checkpoint (it is fixed by the checkpoint afterwards).
    """
    writer = writer.option("checkpointLocation", fs.qualify(spark, checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_partitions:
        with session_setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
            return writer.start()
    return writer.start()
