"""Writing results: one CSV file, a CSV folder, Parquet tables.

Summaries are small (at most 25 rows for an hour-of-day summary), so they are
gathered into one partition only after aggregating; the big input never
passes through a single task.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.sources import fs


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime SQL setting for the duration of a write, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _sorted_single(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    # A one-partition exchange after the aggregate: the final aggregation keeps
    # its parallelism and only the few result rows move to the writing task.
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by])
    return one


def write_csv_folder(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> str:
    """Replace ``path`` with a folder holding one CSV part file with a header.

    Meant for small results: the rows are gathered into one partition.  Spark's
    file committer publishes the part file only when the write succeeds; an
    interrupted run is repaired by running it again.
    """
    target = fs.qualify(df.sparkSession, path)
    _sorted_single(df, order_by).write.mode("overwrite").option("header", "true").csv(target)
    return target


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> str:
    """Write a small result as exactly one CSV file with a header at ``path``.

    Missing parent folders are created and a bare file name lands in the
    working folder.  The file is written into a staging folder beside the
    target and then renamed over it.  Where the file system renames in one step,
    as HDFS and local disks do, the target always holds the old or the new file
    as a whole; an object store may have neither for a moment.
    """
    spark = df.sparkSession
    target = fs.qualify(spark, path)
    folder = fs.parent(target)
    fs.mkdirs(spark, folder)
    staging = f"{folder}/.{fs.basename(target)}.staging-{uuid.uuid4().hex}"
    try:
        write_csv_folder(df, staging, order_by)
        parts = [n for n in fs.list_names(spark, staging) if n.startswith("part-") and n.endswith(".csv")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
        fs.rename_replacing(spark, f"{staging}/{parts[0]}", target)
    finally:
        fs.delete_created(spark, staging)
    return target


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
) -> str:
    """Write Parquet with microsecond timestamps, replacing earlier content.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite) and the rest of the table stays.
    """
    spark = df.sparkSession
    target = fs.qualify(spark, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with session_setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        writer.parquet(target)
    return target
