"""Concatenate tokenised documents and cut them into training sequences of one length.

Each task numbers its own tokens from zero while it encodes; the totals of all
tasks, summed in order, then give every document its place in the one long
stream, which is cut at multiples of the sequence length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.llm.batches import arrow_types, read, slices, staged
from ticklens.llm.tokens import as_bytes, known_words, vocabulary

SEQUENCE = 4096
END_ID = 2
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encoded(docs: DataFrame, path: str, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """Each row's id and tokens, with its task and the number of tokens before it in that task.

    The vocabulary must drop white space and mark the ends of words, so that words are encoded by themselves.
    """
    sent = vocabulary(docs.sparkSession, path)
    chosen = docs.select(F.col("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([chosen.schema["doc_id"], *T.StructType.fromDDL("ids binary, before long").fields])
    types = arrow_types(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before, end = known_words(sent.value[1]), 0, as_bytes([end_id])
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [own + end for own in known.tokens_of_all([text or "" for text in part.column("text").to_pylist()])]
                places = []
                for own in ids:
                    places.append(before)
                    before += len(own) // 4
                columns = [part.column("doc_id"), pa.array(ids, types[1]), pa.array(places, types[2])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return chosen.mapInArrow(run, schema).withColumn("task", F.spark_partition_id())


def pack(docs: DataFrame, path: str, length: int = SEQUENCE, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """Pieces of documents, each with its place in a training sequence of ``length`` tokens.

    A document is its tokens and ``end_id``; a null text is empty, and repeated
    rows are documents of their own.  Only the last sequence can have room
    left.  ``ids`` holds a piece's tokens as little-endian unsigned 32-bit
    numbers, ``start`` its place in its document, ``sequence_id`` and
    ``offset`` its place in the output.  Tokens are written to the work folder
    once, so the order they are counted in is the order they are cut in.
    Other columns of ``docs`` are left out.
    """
    tokens = staged(encoded(docs, path, end_id, text), "tokens")
    size = (F.octet_length("ids") / 4).cast("long")
    totals = tokens.groupBy("task").agg(F.sum(size).alias("total"))
    # One row per task: small enough for a single running sum.
    ahead = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("task", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("base"))
    # Written first, so that Spark knows how small it is and joins without a shuffle of the tokens.
    placed = tokens.join(staged(bases, "bases"), "task").select("doc_id", "ids", (F.col("base") + F.col("before")).alias("at"))
    schema = T.StructType([placed.schema["doc_id"], *T.StructType.fromDDL(PIECES).fields])
    types = arrow_types(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                rows = []
                for doc, ids, at in zip(*(part.column(c) for c in ("doc_id", "ids", "at")), strict=True):
                    doc, ids, at = doc.as_py(), ids.as_py(), at.as_py()
                    total, start = len(ids) // 4, 0
                    while start < total:
                        sequence, offset = divmod(at + start, length)
                        n = min(length - offset, total - start)
                        rows.append((doc, start, n, ids[4 * start : 4 * (start + n)], total, sequence, offset))
                        start += n
                columns = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return placed.mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: one row per piece, with a checksum of its tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read(spark, folder, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
