"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Repeats are found by the hashes of blocks and windows, not by a Lempel-Ziv parse
of each document against all others, whose work would grow with the square of
the corpus.  A window of twenty words belongs to the block named by the smallest
hash among its runs of eight words, so equal windows fall into blocks of the same
name wherever they stand.  Blocks that are copies of earlier ones are taken as a
whole; those that agree with an earlier block only in part are compared window by
window to find where the repeat ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, raw, read, slices, staged
from ticklens.llm.hashing import lowest, mixed, run_hashes, word_hashes

WINDOW = 20
GRAM = 8
RESULT = "n_words long, factors array<struct<first:long,last:long>>, kept string"


class Parsed:
    """Words of a text, and the hash and block name of each window of twenty words."""

    def __init__(self, text: bytes | None):
        self.words = (text or b"").split()
        hashes = word_hashes(self.words)
        self.windows = run_hashes(hashes, WINDOW).view(np.int64)
        grams = run_hashes(hashes, GRAM)
        self.blocks = (lowest(grams, WINDOW - GRAM + 1) if len(self.windows) else self.windows).view(np.int64)

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        """Names of the text's distinct blocks, and a hash of the windows in each."""
        if not len(self.blocks):
            return self.blocks, self.blocks
        starts = np.flatnonzero(np.diff(self.blocks, prepend=~self.blocks[0]))
        contents = np.add.reduceat(mixed(self.windows.view(np.uint64)), starts).view(np.int64)
        return tuple(np.unique(np.stack([self.blocks[starts], contents]), axis=1))

    def factors(self, copied: np.ndarray, repeated: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of words (end exclusive) under windows that came before, here or in an earlier document."""
        if not len(self.windows):
            return []
        first = np.zeros(len(self.windows), bool)
        first[np.unique(self.windows, return_index=True)[1]] = True
        before = np.flatnonzero(~first | np.isin(self.blocks, copied) | np.isin(self.windows, repeated))
        if not len(before):
            return []
        breaks = np.flatnonzero(np.diff(before) > WINDOW)
        starts, ends = before[np.r_[0, breaks + 1]], before[np.r_[breaks, len(before) - 1]] + WINDOW
        return list(zip(starts.tolist(), ends.tolist(), strict=True))

    def without(self, factors: list[tuple[int, int]]) -> bytes:
        """All words outside the factors, joined by single spaces."""
        edges = [0, *(edge for factor in factors for edge in factor), len(self.words)]
        return b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in self.words[a:b])


def keyed_hashes(docs: DataFrame, names: tuple[str, str], hashes) -> DataFrame:
    """A row (``id`` and two hashes) for each pair of hashes that ``hashes`` gives for a row of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [hashes(row) for row in part.to_pylist()]
                ids = np.repeat(part.column("id").to_numpy(), [len(pair[0]) for pair in found])
                columns = [pa.array(ids), *(pa.array(np.concatenate([pair[i] for pair in found])) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *names])

    return docs.mapInArrow(run, f"id long, {names[0]} long, {names[1]} long")


def doubtful_windows(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Block names and hashes of the distinct windows in blocks that agree with others only in part."""
    parsed = Parsed(row["text"])
    own = np.isin(parsed.blocks, np.array(row["partial"], np.int64))
    return tuple(np.unique(np.stack([parsed.blocks[own], parsed.windows[own]]), axis=1))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents without the passages of twenty words or more that came before.

    Returns ``doc_id``, the number of words ``n_words``, the removed ``factors``
    as ranges of words (``first`` to ``last``, end exclusive), and the ``kept``
    words joined by single spaces.  Words are separated by ASCII white space and
    compared unchanged.  Documents are ordered by ``doc_id``, which must be an
    integer; rows without one come last, and rows that share an id don't count
    as earlier than each other.  Null texts have no words.  Other columns of
    ``docs`` are left out.

    Texts cross the network once.  Everything else that does is a pair of hashes
    per block, or per window of blocks that agree in part.
    """
    last = (1 << 63) - 1
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(last)).alias("id"), F.col(text).cast("binary").alias("text"))
    blocks = keyed_hashes(texts.select("id", "text"), ("block", "content"), lambda row: Parsed(row["text"]).contents())
    shared = blocks.groupBy("block").agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        (F.min("content") != F.max("content")).alias("partial"),
    )
    known = blocks.join(shared.where("first < last"), "block").where("partial OR first < id")
    found = known.groupBy("id").agg(
        F.collect_set(F.when(~F.col("partial"), F.col("block"))).alias("copied"),
        F.collect_set(F.when(F.col("partial"), F.col("block"))).alias("partial"),
    )
    parsed = texts.join(staged(found, "blocks"), "id", "left")
    doubtful = parsed.where(F.size("partial") > 0).select("id", "text", "partial")
    windows = staged(keyed_hashes(doubtful, ("block", "window"), doubtful_windows), "windows")
    firsts = windows.groupBy("block", "window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = windows.join(firsts.where("first < last"), ["block", "window"]).where("first < id")
    repeated = later.groupBy("id").agg(F.collect_set("window").alias("repeated"))

    def compute(part):
        counts, removed, kept = [], [], []
        lists = ([np.array(v or [], np.int64) for v in part.column(c).to_pylist()] for c in ("copied", "repeated"))
        for value, copied, windows in zip(raw(part.column("text")), *lists, strict=True):
            document = Parsed(value)
            factors = document.factors(copied, windows)
            counts.append(len(document.words))
            removed.append([{"first": a, "last": b} for a, b in factors])
            kept.append(document.without(factors).decode())
        return counts, removed, kept

    whole = parsed.join(repeated, "id", "left").select("doc_id", "text", "copied", "repeated")
    return add_columns(whole, "text", RESULT, lambda: compute, ("text", "copied", "repeated"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a checksum of the words that are left."""
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda n, f: n + f["last"] - f["first"])
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
