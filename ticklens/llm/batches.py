"""Arrow batches of text: bounded slices, appended columns, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ticklens.sources import fs

SLICE_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that no later step recomputes it."""
    path = fs.new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``most`` bytes of text, each of one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + most
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def return_memory() -> None:
    """Give freed memory back to the system; Arrow and the C library keep it otherwise, for as long as a worker runs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    return [field.type for field in to_arrow_schema(schema)]


def add_columns(
    df: DataFrame, text: str, ddl: str, prepare: Callable[[], Callable], leave_out: tuple[str, ...] = ()
) -> DataFrame:
    """Append columns computed from bounded slices of rows.

    ``prepare`` runs once per task and returns the function that turns a slice
    (an Arrow batch) into one sequence of values per new column.  Other columns
    pass through, but for those in ``leave_out``; a column that already has a
    new column's name is replaced.
    """
    new = T.StructType.fromDDL(ddl)
    gone = {name.lower() for name in (*new.names, *leave_out)}
    kept = [field for field in df.schema.fields if field.name.lower() not in gone]
    names = [field.name for field in kept]
    types = arrow_types(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                values = zip(compute(part), types, strict=True)
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in values]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *made], names=[*names, *new.names])

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def raw(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a text column as UTF-8 bytes, one at a time."""
    for value in column.cast(pa.binary()):
        yield value.as_py()
