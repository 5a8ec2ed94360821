"""Alerts for trade messages that arrive long after the trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklens.operators.quality import late_ticks
from ticklens.sources import fs
from ticklens.streaming.common import read_tick_stream, start


def late_tick_alert_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_delay_seconds: float = 60.0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert row for every arriving message received over ``max_delay_seconds`` late.

    A stateless filter written with Spark's Parquet file sink, whose log makes
    each micro-batch's files visible exactly once, also across restarts.
    """
    alerts = late_ticks(
        read_tick_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), max_delay_seconds
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", fs.qualify(spark, output_dir))
    return start(writer, spark, checkpoint_dir, available_now)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts committed so far (the file sink log hides uncommitted files)."""
    return spark.read.parquet(fs.qualify(spark, output_dir))
