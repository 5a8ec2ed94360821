"""Group documents that are copies or near copies of each other.

A document is the multiset of its runs of five words.  BagMinHash signatures
agree in a share of their values that estimates how much two multisets overlap.
Documents that agree in a band of values are compared with the first document
of that band, and a link stands only if the multisets themselves overlap enough.
Documents that share a first document but are still in different groups are then
compared with each other, wherever they have one of their rarest runs in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, read, staged
from ticklens.llm.hashing import BASE, mixed, run_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
VALUES = 120
#: Values in a band.  Longer bands, from the same starts, part texts that only have a passage in common.
BAND = 5
LONGER_BANDS = (8, 12)
#: A pair is compared in full if its signatures agree this much; chance keeps similar pairs well above.
PROMISING = 0.6
#: Runs are counted by hash in so many buckets, to tell rare ones from common ones.
BUCKETS = 1 << 20


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all distinct runs of five words, and how often each occurs; A-Z are lower-cased.

    A text of fewer words is one run, and one without words has none.
    """
    hashes = word_hashes(text.lower().split())
    return np.unique(run_hashes(hashes, min(SHINGLE, max(1, len(hashes)))), return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: common occurrences as a share of all."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / max(1, a[1].sum() + b[1].sum() - common))


def bag_minhash(bags: list[tuple[np.ndarray, np.ndarray]], size: int = VALUES) -> np.ndarray:
    """Signatures of non-empty multisets, a row of 32-bit values each.

    The weights an element can have are split into the intervals [0, 1), [1, 2),
    [2, 4), [4, 8) and so on.  Each interval of each element has a Poisson
    process of its own, seeded by both, with a rate in proportion to its length;
    every point falls on a random value of the signature and a random weight.
    Points above an element's weight don't count, and each value is given by the
    first point that does.  A process ends when it is past all values found.
    """
    owners = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    elements, weights = np.concatenate([b[0] for b in bags]), np.concatenate([b[1] for b in bags]).astype(np.uint64)
    parts, low, length = [], 0, 1
    while (heavy := np.flatnonzero(weights > low)).size:
        key = mixed(mixed(elements[heavy]) + np.uint64(low))
        parts.append((owners[heavy], weights[heavy], key, np.full(heavy.size, low, np.uint64), np.full(heavy.size, length, np.uint64)))
        low += length
        length = low
    owner, weight, key, low, length = (np.concatenate(column) for column in zip(*parts, strict=True))
    time, first = np.zeros(len(owner)), np.full((len(bags), size), np.inf)
    half, lower = np.uint64(32), np.uint64((1 << 32) - 1)
    while len(owner):
        key = key + np.uint64(BASE)
        chance = mixed(key)
        time = time - np.log(((chance >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / length
        chance = mixed(chance)
        counts = low + ((chance >> half) * length >> half) < weight
        value = ((chance & lower) * np.uint64(size) >> half).astype(np.int64)
        np.minimum.at(first.reshape(-1), owner[counts] * size + value[counts], time[counts])
        going = time < first.max(axis=1)[owner]
        owner, weight, key, low, length, time = (c[going] for c in (owner, weight, key, low, length, time))
    return (mixed(first.view(np.uint64)) >> half).astype(np.uint32).view(np.int32)


def signed(docs: DataFrame, text: str) -> DataFrame:
    """Id, a hash of all words, and the signature of each row; both null without words."""

    def compute(part):
        texts = [(value.as_py() or "").encode() for value in part.column(text)]
        bags = [shingles(t) for t in texts]
        full = [i for i, bag in enumerate(bags) if len(bag[0])]
        copies, signatures = [None] * len(texts), [None] * len(texts)
        if full:
            for i, signature in zip(full, bag_minhash([bags[i] for i in full]), strict=True):
                copies[i] = xxhash.xxh3_128_hexdigest(b" ".join(texts[i].lower().split()))
                signatures[i] = signature
        return copies, signatures

    return add_columns(docs.select("doc_id", text), text, "copy string, signature array<int>", lambda: compute, (text,))


def candidates(texts: DataFrame, length: int) -> DataFrame:
    """Each text (``id``) with the first text (``leader``) of every band that it shares."""
    values = F.concat("signature", "signature")
    starts = F.explode(F.sequence(F.lit(1), F.lit(VALUES), F.lit(BAND)))
    bands = texts.select("id", values.alias("signature"), starts.alias("start"))
    bands = bands.select("id", F.xxhash64("start", F.slice("signature", F.col("start"), F.lit(length))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    return bands.join(shared.where("leader < last"), "band").where("leader < id").select("id", "leader").distinct()


def promising(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose signatures agree enough."""
    signatures = texts.select("id", "signature")
    alike = F.aggregate(F.zip_with("signature", "leading", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    both = pairs.join(signatures, "id").join(signatures.toDF("leader", "leading"), "leader")
    return staged(both.where(alike >= PROMISING * VALUES).select("id", "leader"), "pairs")


def verified(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The pairs whose texts' multisets overlap enough."""
    texts = docs.select(F.col("doc_id").alias("id"), F.col(text).alias("text"))
    leaders = texts.toDF("leader", "leading")
    both = pairs.join(texts, "id").join(leaders, "leader")

    def run(batches):
        before, leading = None, None
        for batch in batches:
            similar = []
            for value, other, leader in zip(*(batch.column(c) for c in ("text", "leading", "leader")), strict=True):
                if leader != before:
                    before, leading = leader, shingles((other.as_py() or "").encode())
                similar.append(overlap(shingles((value.as_py() or "").encode()), leading) >= SIMILARITY)
            yield batch.select(["id", "leader"]).filter(pa.array(similar, pa.bool_()))

    return both.select("id", "leader", "text", "leading").mapInArrow(run, "id long, leader long")


def crowded(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts (``id``, ``class_id``) that share a leader with texts of another class."""
    own = F.coalesce("class_id", "id").alias("class_id")
    members = pairs.join(classes, "id", "left").select("id", "leader", own)
    mixed_up = members.groupBy("leader").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    return members.join(mixed_up.where("least < most"), "leader", "left_semi").select("id", "class_id").distinct()


def occurrences(text: bytes) -> np.ndarray:
    """A hash for each run of five words; if a run is repeated, each time has a hash of its own."""
    hashes, counts = shingles(text)
    earlier = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mixed(np.repeat(hashes, counts) + earlier.astype(np.uint64))


def rarest_runs(texts: DataFrame) -> DataFrame:
    """The rarest runs of each text with their places, as many as it takes for near copies to have one in common.

    All texts order their runs alike, rare ones first.  Near copies share at
    least SIMILARITY of the larger text's runs, so the first run they share is
    among its first 1 - SIMILARITY.
    """

    def count(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column("text"):
                np.add.at(counts, occurrences((value.as_py() or "").encode()) % np.uint64(BUCKETS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()
    common = np.zeros(BUCKETS, np.int64)
    common[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def choose(part):
        sizes, runs = [], []
        for value in part.column("text"):
            found = occurrences((value.as_py() or "").encode())
            found = found[np.lexsort((found, shared.value[found % np.uint64(BUCKETS)]))]
            sizes.append(len(found))
            runs.append(found[: int((1 - SIMILARITY) * len(found) + 1e-6) + 1].view(np.int64))
        return sizes, runs

    chosen = add_columns(texts, "text", "size long, runs array<long>", lambda: choose, ("text",))
    return chosen.select("id", "class_id", "size", F.posexplode("runs").alias("place", "run"))


def possible_pairs(texts: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that can be near copies, by their sizes and rarest runs.

    From the first run that two near copies share, each must have as many runs
    left as they need in common.  The smaller text has fewer to spare, so only
    its very first runs are looked up.
    """
    runs = staged(rarest_runs(texts), "runs")
    # No pair lies within a class, so of each run's largest class only pairs with other classes are formed.
    classes = runs.groupBy("run", "class_id").agg(F.count("*").alias("n")).groupBy("run")
    largest = classes.agg(F.max(F.struct("n", "class_id")).alias("most"), F.count("*").alias("classes"))
    runs = runs.join(largest.where("classes > 1").select("run", F.col("most.class_id").alias("largest")), "run")
    share = SIMILARITY / (1 + SIMILARITY)
    smaller = runs.where(F.col("size") - F.col("place") >= 2 * share * F.col("size") - 1e-6)
    smaller = smaller.select("run", *(F.col(c).alias(f"other_{c}") for c in ("id", "class_id", "size", "place", "largest")))
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = left >= share * (F.col("size") + F.col("other_size")) - 1e-6
    outside = runs.join(smaller.where("other_class_id != other_largest"), "run")
    inside = runs.where("class_id != largest").join(smaller.where("other_class_id = other_largest"), "run")
    pairs = outside.union(inside).where(enough & F.expr("other_size <= size AND class_id != other_class_id"))
    return pairs.select(F.greatest("id", "other_id").alias("id"), F.least("id", "other_id").alias("leader")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``class_id``) that each linked ``id`` can reach over links (``id``, ``leader``).

    In turns, every node links its larger neighbours, and then itself and its
    smaller ones, to the smallest; in the end each component is a star.
    """
    edges, state = staged(links.select("id", F.col("leader").alias("class_id")), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "class_id"))).first()
        if now == state:
            return edges
        state = now
        both = edges.toDF("id", "other").union(edges.select("class_id", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("class_id"))
        larger = both.join(least, "id").where("other > id").select(F.col("other").alias("id"), "class_id").distinct()
        least = larger.groupBy("id").agg(F.min("class_id").alias("least"))
        smaller = larger.join(least, "id").where("class_id > least").select("class_id", "least")
        edges = staged(smaller.union(least).distinct().toDF("id", "class_id"), "links")


def group_near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, and as ``class_id`` the smallest id among its copies and near copies.

    Texts are near copies if their runs of five words, counted with repeats,
    overlap by 0.8 or more; groups are connected over such links.  Texts that
    are equal up to case of A-Z and white space are compared only once.  Rows
    that share an id share a group.  Null and wordless texts and rows without an
    id belong to no group and are their own class.  Ids must be integers.  Other
    columns of ``docs`` are left out.
    """
    rows = staged(signed(docs, text), "signatures")
    known = rows.where("copy IS NOT NULL AND doc_id IS NOT NULL")
    texts = staged(known.groupBy("copy").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "texts")
    first = staged(candidates(texts, BAND), "pairs")
    paired = texts.join(first.select("id").union(first.select("leader")).distinct(), "id", "left_semi")
    pairs = first
    for length in LONGER_BANDS:
        pairs = pairs.union(candidates(paired, length))
    links = verified(promising(pairs.distinct(), texts), docs, text)
    classes = components(links)
    bodies = docs.select(F.col("doc_id").alias("id"), F.col(text).alias("text"))
    crowd = staged(bodies.join(crowded(first, classes), "id"), "crowd")
    links = verified(promising(possible_pairs(crowd), texts), docs, text)
    classes = components(classes.toDF("id", "leader").union(links))
    members = texts.select("copy", "id").join(classes, "id", "left")
    members = members.select("copy", F.coalesce("class_id", "id").alias("class_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return rows.join(members, "copy", "left").select("doc_id", own.alias("class_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return group_near_copies(read(spark, folder, "documents"))
