"""Comparing tick file layouts from their Parquet footers.

Before files of two layouts are read together, their columns are compared by
name and type.  Only footers are read (Spark infers a schema from metadata),
so the check costs the same for a kilobyte or a petabyte of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklens.sources.ticks import enable_nanos_as_long

DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("ColumnName", T.StringType()),
        T.StructField("CurrentType", T.StringType()),
        T.StructField("LegacyType", T.StringType()),
        T.StructField("Conflict", T.BooleanType()),
    ]
)


class SchemaConflictError(ValueError):
    """Two layouts give one column different types."""


def footer_schema(spark: SparkSession, path: str) -> T.StructType:
    """Columns of a Parquet file or of all files in a folder, taken from footers only."""
    enable_nanos_as_long(spark)
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def compare_layouts(current: T.StructType, legacy: T.StructType) -> list[tuple]:
    """One (name, current type, legacy type, conflict) row per column name."""
    cur = {f.name: f.dataType.simpleString() for f in current.fields}
    old = {f.name: f.dataType.simpleString() for f in legacy.fields}
    names = list(cur) + [n for n in old if n not in cur]
    rows = []
    for name in names:
        a, b = cur.get(name), old.get(name)
        rows.append((name, a, b, a is not None and b is not None and a != b))
    return rows


def schema_drift(
    spark: SparkSession, current_path: str, legacy_path: str, fail_on_conflict: bool = False
) -> DataFrame:
    """Column-by-column comparison of two tick layouts, without reading data.

    With ``fail_on_conflict`` a column typed differently in the two layouts
    raises :class:`SchemaConflictError` before any data is scanned.
    """
    rows = compare_layouts(footer_schema(spark, current_path), footer_schema(spark, legacy_path))
    conflicts = [r[0] for r in rows if r[3]]
    if fail_on_conflict and conflicts:
        raise SchemaConflictError(f"columns typed differently across layouts: {', '.join(conflicts)}")
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
