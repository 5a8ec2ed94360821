"""The tree of shared conversation openings: every distinct run of first turns is a node.

Conversations are sorted by their turns, so those with a common opening stand
side by side, and neighbours show how many turns they share.  Joining neighbours
from the longest shared opening to the shortest builds the tree from its leaves;
every join makes a node where conversations part.  Blocks of sorted
conversations are joined apart from each other, and the nodes on their edges,
which can go on in the next block, are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.llm.batches import arrow_types, staged

#: Bytes that stand for an opening.
KEY = 16
#: A block ends after about so many turns.
BLOCK_TURNS = 200_000
#: Digest of no ids at all.
NO_IDS = hashlib.sha256(b"").hexdigest()

CHUNKS = "last binary, first long, ids string, n long, path binary, sizes binary"
SEQUENCES = "path binary, sizes binary, n long, least long, ends string"
BLOCKS = (
    "part int, before int, after int, first binary, final binary, "
    "paths array<binary>, sizes array<binary>, n array<long>, least array<long>, ends array<string>"
)
NODES = (
    "key binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, open boolean"
)


def table(rows: list[tuple], schema: T.StructType, types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types, strict=True)], names=schema.names)


def mapped(df: DataFrame, run, ddl: str) -> DataFrame:
    """Rows made by ``run`` from the batches of each task; it yields lists of tuples."""
    schema = T.StructType.fromDDL(ddl)
    types = arrow_types(schema)
    return df.mapInArrow(lambda batches: (table(rows, schema, types) for rows in run(batches)), schema)


def columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Conversations as chains of keys, each for all turns so far; equal ones of a batch share a row with their ids."""
    for batch in batches:
        alike = {}
        for conv_id, turns in columns(batch):
            key, path = b"", []
            for turn in turns:
                key = xxhash.xxh3_128_digest(key + turn["digest"])
                path.append(key)
            if key not in alike:
                alike[key] = ([], b"".join(path), np.array([turn["size"] for turn in turns], np.int64).tobytes())
            alike[key][0].append(conv_id)
        yield [(key, ids[0], ",".join(map(str, ids)), len(ids), *rest) for key, (ids, *rest) in alike.items()]


def merged_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Distinct conversations with the number, the smallest and a digest of their ids, from rows sorted by key and id."""
    current, digest, held = None, None, None
    for batch in batches:
        done = []
        for key, first, ids, n, path, sizes in columns(batch):
            if key == current:
                digest.update(b"," + ids.encode())
                held[2] += n
                continue
            if held:
                done.append((*held, digest.hexdigest()))
            current, digest, held = key, hashlib.sha256(ids.encode()), [path, sizes, n, first]
        yield done
    if held:
        yield [(*held, digest.hexdigest())]


def shared(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share; a key stands for all turns before it, so halving finds it."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        if a[KEY * (middle - 1) : KEY * middle] == b[KEY * (middle - 1) : KEY * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blocks(batches: Iterator[pa.RecordBatch], part: int, most: int) -> Iterator[list[tuple]]:
    """Sorted conversations in blocks, with what a block shares with its neighbours in the same task (else null)."""
    rows, turns, before = [], 0, None
    for batch in batches:
        for row in columns(batch):
            if turns >= most:
                after = shared(rows[-1][0], row[0])
                yield [(part, before, after, rows[0][0], rows[-1][0], *map(list, zip(*rows, strict=True)))]
                rows, turns, before = [], 0, after
            rows.append(row)
            turns += len(row[0]) // KEY + 1
    if rows:
        yield [(part, before, None, rows[0][0], rows[-1][0], *map(list, zip(*rows, strict=True)))]


@dataclass(slots=True)
class Top:
    """The highest node so far of joined neighbours, who are ``low`` to ``high`` in their block."""

    depth: int
    low: int
    high: int
    n: int
    least: int
    leaves: int
    ends: str | None = None
    children: int = 0
    saved: int = 0


def joined(a: Top, b: Top) -> Top:
    """The node that two neighbouring components have in common at its depth."""
    ids = (a.n + b.n, min(a.least, b.least), a.leaves + b.leaves, a.ends or b.ends)
    return Top(a.depth, a.low, b.high, *ids, a.children + b.children, a.saved + b.saved)


class Forest:
    """The tree over one block of sorted distinct conversations.

    ``before`` and ``after`` are the turns shared with the neighbouring blocks,
    -1 if there is none.  A node that an earlier block has too is ``known``
    there: it isn't counted again, neither as a child nor as a text to be kept.
    """

    def __init__(self, paths, sizes, n, least, ends, before: int, after: int):
        self.paths, self.before, self.after = paths, before, after
        self.sizes = [np.frombuffer(s, np.int64).tolist() for s in sizes]
        self.common = np.array([shared(a, b) for a, b in zip(paths, paths[1:])] + [after])
        depths = [len(path) // KEY for path in paths]
        self.tops = [
            Top(depth, i, i, *own, int(common < depth), end)
            for i, (depth, common, end, *own) in enumerate(zip(depths, self.common.tolist(), ends, n, least, strict=True))
        ]
        self.rows: list[list] = []

    def raised(self, top: Top, depth: int) -> Top:
        """Write down the nodes of a component that are deeper than ``depth``, and return the one there."""
        path, sizes = self.paths[top.low], self.sizes[top.low]
        while top.depth > depth:
            known = self.write(top, path, sizes[top.depth - 1])
            top = Top(top.depth - 1, top.low, top.high, top.n, top.least, top.leaves, None, int(not known), top.saved)
        return top

    def write(self, top: Top, path: bytes, size: int) -> bool:
        """Write down a node that no further neighbour of the block can join."""
        known = top.low == 0 and top.depth <= self.before
        top.saved += size * (top.n if known else top.n - 1)
        at = KEY * top.depth
        parent = path[max(0, at - 2 * KEY) : at - KEY] if at else None
        goes_on = known or (top.high == len(self.paths) - 1 and top.depth <= self.after)
        counts = (top.n, top.children, top.leaves, top.saved, top.ends)
        self.rows.append([path[max(0, at - KEY) : at], parent, top.depth, top.least, None, *counts, goes_on])
        return known

    def nodes(self) -> list[tuple]:
        """All nodes; those that are ``open`` can have more conversations in other blocks."""
        leader = list(range(len(self.tops)))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = leader[leader[i]]
                i = leader[i]
            return i

        for i in np.argsort(-self.common[:-1], kind="stable").tolist():
            depth = int(self.common[i])
            a, b = find(i), find(i + 1)
            one, other = self.raised(self.tops[a], depth), self.raised(self.tops[b], depth)
            leader[b] = a
            self.tops[a] = joined(one, other)
        self.write(self.raised(self.tops[find(0)], 0), b"", 0)
        own = {row[0]: row for row in self.rows}
        for row in self.rows:
            above = own.get(row[1])
            if above and not above[-1]:
                row[4], row[1] = above[3], None
        return [tuple(row) for row in self.rows]


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct conversations, with how many there are of each, their smallest id, and a digest of all their ids."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    # Ranges of ids, so that the ids of copies come in runs that can be joined in order.
    ranged = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
    whole = ranged.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).sortWithinPartitions("conv_id")
    chunks = mapped(whole, chains, CHUNKS).repartition("last").sortWithinPartitions("last", "first")
    return mapped(chunks, merged_chunks, SEQUENCES)


def edges(found: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task that wrote blocks, the turns its conversations share with those of the tasks before and after."""
    ends = found.groupBy("part").agg(F.min("first").alias("first"), F.max("final").alias("final"))
    # One row per task, of which only a number goes to the driver.
    pairs = ends.select("part", "first", F.lag("final").over(Window.orderBy("part")).alias("earlier"))

    def compare(batches):
        for batch in batches:
            yield [(part, -1 if earlier is None else shared(first, earlier)) for part, first, earlier in columns(batch)]

    rows = sorted(map(tuple, mapped(pairs, compare, "part int, common int").collect()))
    common = [c for _, c in rows] + [-1]
    return {part: (common[i], common[i + 1]) for i, (part, _) in enumerate(rows)}


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """A row for each distinct run of first turns, from the root, which has none.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text``; the latter count as empty if null.  ``conversations`` can name
    further ``conv_id`` that may have no turns.  Rows without a ``conv_id`` and
    other columns are ignored, and repeated rows are turns of their own.  Without
    any conversation there is no root.

    ``conv_id`` is a node's smallest member and ``parent_conv_id`` that of its
    parent; ``n_convs`` counts members, ``n_children`` longer openings by one
    turn, ``n_leaves`` the openings below that no conversation goes on from.
    ``saved_tokens`` are the characters that needn't be kept again if every
    opening below is kept once.  ``ends_sha256`` is a digest of the ids that end
    here, in order and joined by commas.  A task holds the turns of one
    conversation at a time, at 30 bytes each.
    """
    rows = staged(sequences(turns, conversations), "sequences")

    def cut(batches):
        from pyspark import TaskContext

        yield from blocks(batches, TaskContext.get().partitionId(), block_turns)

    found = staged(mapped(rows.repartitionByRange("path").sortWithinPartitions("path"), cut, BLOCKS), "blocks")
    around = edges(found)

    def join(batches):
        for batch in batches:
            for part, before, after, _, _, *block in columns(batch):
                outer = around[part]
                yield Forest(*block, outer[0] if before is None else before, outer[1] if after is None else after).nodes()

    nodes = staged(mapped(found, join, NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    least, none = F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id")
    over_edges = nodes.where("open").groupBy("key", "parent", "depth").agg(least, *sums, F.max("ends_sha256").alias("ends_sha256"))
    over_edges = staged(over_edges.select("key", "parent", "depth", "conv_id", none, *(c for c in nodes.columns[5:-1])), "nodes")
    every = nodes.where("NOT open").drop("open").union(over_edges)
    above = over_edges.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    below = every.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    both = every.where("parent IS NULL").unionByName(below.drop("above"))
    return both.drop("key", "parent").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS)))
