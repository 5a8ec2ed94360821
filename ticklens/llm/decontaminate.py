"""Find passages of benchmark questions and answers inside documents.

Texts are compared as words: A-Z are lower-cased, and a word is a run of
digits, letters and non-ASCII characters.  Every run of ten consecutive words
of a benchmark item is a pattern of one Aho-Corasick automaton over word
numbers, so a single scan of a document finds all patterns of all items.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, raw, read

WINDOW = 10
BLOCK_BYTES = 4 << 20
CHUNK = 4 << 20
COLUMNS = "n_words long, passages array<struct<first:long,last:long,start:long,end:long>>, items array<string>"

#: Each byte lower-cased, or a space where it is part of no word.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Patterns:
    """The automaton over the windows of some benchmark items, and the scan of one text with it."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            words = (text or "").encode().translate(WORD_BYTES).split()
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(ids[i : i + window], set()).add(item)
        self.owners = list(owners.values())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for number, key in enumerate(owners):
            self.automaton.add_word(key, (number, len(key)))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged word ranges covered by patterns (end exclusive), and the items found."""
        clean, ids, at = text.translate(WORD_BYTES), [], 0
        while at < len(clean):
            end = clean.find(b" ", at + CHUNK)
            end = len(clean) if end < 0 else end
            ids.extend(map(self.numbers.get, clean[at:end].split(), repeat(0)))
            at = end
        if not ids or not self.owners:
            return len(ids), [], set()
        found, seen = [], set()
        for last, (number, length) in self.automaton.iter(tuple(ids)):
            seen.add(number)
            found.append((last + 1 - length, last + 1))
        return len(ids), merged(found), {item for n in seen for item in self.owners[n] if item is not None}


def merged(ranges: Iterable[tuple]) -> list[tuple]:
    """Overlapping or touching ranges joined; a second pair of ends in the tuples is joined alike."""
    out: list[tuple] = []
    for r in sorted(ranges):
        if out and r[0] <= out[-1][1]:
            out[-1] = tuple(pick(a, b) for pick, a, b in zip((min, max, min, max), out[-1], r))
        else:
            out.append(r)
    return out


def located(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Word ranges with the positions of their first and last characters in the original text."""
    if not ranges:
        return []
    words = np.array([m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))])
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(a, b, int(chars[words[a, 0]]), int(chars[words[b - 1, 1]])) for a, b in ranges]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Documents with their word count, the benchmark passages in them, and the items these come from.

    ``passages`` lists merged ranges of words (``first`` to ``last``, end
    exclusive) with their character positions in the original text; ``items``
    the distinct ids of the items, sorted.  An item shorter than a window is
    one pattern as a whole.  Null or wordless texts have no words and no
    passages; an item without an id marks passages but isn't listed; repeated
    items count once.  Columns of ``docs`` stay, except any named like a result.

    Automata are built in the tasks from at most about ``block_bytes`` of item
    text at a time; a larger benchmark is split by hash into that many blocks,
    and the documents pass through one after the other.
    """
    chosen = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        docs = _scanned(docs, text, [tuple(r) for r in own.toLocalIterator()], window, later=block > 0)
    return docs


def _scanned(docs: DataFrame, text: str, items: list[tuple], window: int, later: bool) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)
    before = ["passages", "items"] if later else []
    if later:
        docs = docs.withColumnsRenamed({name: f"{name} before" for name in before})

    def prepare():
        patterns = Patterns(sent.value, window)

        def compute(part):
            counts, passages, found = [], [], []
            earlier = [part.column(f"{name} before").to_pylist() for name in before] or [[[]] * part.num_rows] * 2
            for value, old, old_items in zip(raw(part.column(text)), *earlier, strict=True):
                n, ranges, ids = patterns.scan(value or b"")
                spans = located(value or b"", ranges)
                spans = merged([*spans, *(tuple(p.values()) for p in old)])
                counts.append(n)
                passages.append([dict(zip(("first", "last", "start", "end"), s, strict=True)) for s in spans])
                found.append(sorted(ids.union(old_items)))
            return counts, passages, found

        return compute

    return add_columns(docs, text, COLUMNS, prepare).drop(*(f"{name} before" for name in before))


def n_hit() -> F.Column:
    """Number of words inside passages."""
    return F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, how many words of them, and from which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return find_passages(docs, read(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        "passages",
    )
