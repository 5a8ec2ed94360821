"""Allow or block pages by lists of hosts and paths, with a cascade of Bloom filters.

A listed key is a host and the start of a path, such as ``example.com/en/``.
The first filter of a cascade holds the listed keys, the second those other
keys of the corpus that the first takes for listed, the third the listed ones
that the second takes for unlisted, and so on until none is mistaken.  For
every key of the corpus the cascade then answers exactly, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, read, staged
from ticklens.llm.bits import bit_array

BITS_PER_KEY = 8
#: Filters never take more.  Very long lists get fewer bits a key: their cascades have more levels, not more mistakes.
MOST_BYTES = 256 << 20

#: Keys and what becomes of pages under them.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


@dataclass
class Bloom:
    """A bit array in which each key sets some bits, at places that depend on the filter's depth in its cascade."""

    depth: int
    hashes: int
    size: int
    bits: np.ndarray | None = None

    def places(self, key: str) -> Iterator[int]:
        both = xxhash.xxh3_64_intdigest(key.encode(), seed=self.depth)
        return ((both + i * ((both >> 32) | 1)) % self.size for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in self.places(key))


@dataclass
class Cascade:
    """Bloom filters of which each corrects the one before; right for all keys that the cascade was built over."""

    levels: list[Bloom] = field(default_factory=list)

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def bloom_filter(keys: DataFrame, depth: int) -> Bloom:
    """A filter with all values of ``key``."""
    n = max(1, keys.count())
    size = min(8 * MOST_BYTES, max(512, n * BITS_PER_KEY))
    made = Bloom(depth, max(1, round(math.log(2) * min(BITS_PER_KEY, size / n))), size)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for key in batch.column("key").to_pylist() for p in made.places(key)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["position"])

    return replace(made, bits=bit_array(keys.mapInArrow(positions, "position long"), size))


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """A cascade that knows, for each ``key`` of ``corpus``, whether it is in ``listed``."""
    cascade = Cascade()
    inside, outside = listed, corpus.join(listed, "key", "left_anti")
    while not cascade.levels or not inside.isEmpty():
        level = bloom_filter(inside, len(cascade.levels))
        cascade.levels.append(level)

        def passes(batches, level=level):
            for batch in batches:
                yield batch.filter(pa.array([key in level for key in batch.column("key").to_pylist()], pa.bool_()))

        inside, outside = staged(outside.mapInArrow(passes, "key string"), "keys"), inside
    return cascade


def keys_of(host: str, path: str, lengths: list[int]) -> list[str]:
    """All keys that could cover a page, longest first: its host and every domain above it, with starts of its path."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return sorted((h + path[:n] for h in hosts for n in lengths if n <= len(path)), key=len, reverse=True)


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, and the path after it.

    Both are empty for a null URL and for one without ``://``.
    """
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, form, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Pages with ``host``, ``path``, the longest ``rule`` that covers them, and their ``verdict``.

    ``rules`` has the columns ``key`` (a host, and a path's start or nothing)
    and ``action`` (allow or block).  A rule covers its host and all hosts
    below it, where the path starts with the rule's.  A page without a rule has
    a null rule and is allowed, as no list names it.  Of repeated rules with
    different actions, block wins.  Columns of ``pages`` stay, except any named
    like a result.
    """
    rules = rules.where("key IS NOT NULL").groupBy("key").agg(F.max("action").alias("action"))
    start = F.length(F.regexp_extract("key", r"(?s)^[^/]*(.*)$", 1))
    lengths = sorted(r[0] for r in rules.select(start).distinct().toLocalIterator())
    host, path = host_and_path(url)
    pages = pages.withColumns({"host": host, "path": path})
    places_seen = pages.select("host", "path").distinct()

    def all_keys(batches):
        for batch in batches:
            rows = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            own = {key for h, p in rows for key in keys_of(h, p, lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string())], names=["key"])

    corpus = staged(places_seen.mapInArrow(all_keys, "key string").distinct(), "keys")
    listed = build_cascade(rules.select("key"), corpus)
    blocked = build_cascade(rules.where("action = 'block'").select("key"), corpus)
    sent = pages.sparkSession.sparkContext.broadcast((listed, blocked))

    def prepare():
        listed, blocked = sent.value

        def compute(part):
            found, verdicts = [], []
            for h, p in zip(*(part.column(c).to_pylist() for c in ("host", "path")), strict=True):
                rule = next((k for k in keys_of(h, p, lengths) if k in listed), None)
                found.append(rule)
                verdicts.append("block" if rule is not None and rule in blocked else "allow")
            return found, verdicts

        return compute

    return add_columns(pages, "path", "rule string, verdict string", prepare)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule for them, and whether the page may be used."""
    rules = spark.createDataFrame(list(RULES.items()), "key string, action string")
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
