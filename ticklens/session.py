"""Building a Spark session suited to the tick jobs.

Library functions never depend on session settings for their results (time
conversion ignores the session zone), so any session works; this one turns
on adaptive execution (runtime partition coalescing and skew-join
splitting), reads Parquet TIMESTAMP(NANOS) as exact longs and writes Parquet
timestamps as microseconds.  On a cluster, leave ``master`` unset and let
``spark-submit`` choose it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "ticklens", master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tick jobs' defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
