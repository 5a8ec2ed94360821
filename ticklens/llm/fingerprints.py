"""Fingerprints of texts by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost where several are equal.  Two texts
that share GRAM + WINDOW - 1 characters in a row therefore share a hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns
from ticklens.llm.hashing import lowest, mixed, run_hashes

GRAM = 12
WINDOW = 32
KIND = "array<struct<hash:long,position:long>>"
PLACE = np.uint64((1 << 24) - 1)


def winnowed(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text, 32 bits each, and the positions of their characters."""
    codes = mixed(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64))
    hashes = run_hashes(codes, min(gram, len(codes))) if len(codes) else codes
    if not len(hashes):
        return hashes, hashes
    # Rank by hash first and by place from the right second, both in one number.
    places = np.arange(len(hashes), dtype=np.uint64)
    ranks = (hashes & ~PLACE) | (PLACE - (places & PLACE))
    least = lowest(ranks, min(window, len(ranks)))
    starts = places[: len(least)]
    kept = starts + (((PLACE - (least & PLACE)) - starts) & PLACE)
    kept = np.unique(kept)
    return hashes[kept] >> np.uint64(32), kept


def add_fingerprints(df: DataFrame, names: dict[str, str], leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Append a fingerprint for each text column: its kept hashes with their character positions.

    ``names`` maps text columns to the names of their fingerprints.  A null text
    counts as empty and has an empty fingerprint; a text shorter than a run of
    characters has one hash, of all of it.  Equal texts have equal
    fingerprints.  Other columns stay, except any named like a result or in
    ``leave_out``.
    """

    def listed(column: pa.Array) -> pa.Array:
        kept = [winnowed(value.as_py() or "") for value in column]
        ends = np.cumsum([0, *(len(places) for _, places in kept)])
        hashes, places = (np.concatenate([k[i] for k in kept]).astype(np.int64) for i in (0, 1))
        rows = pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], names=["hash", "position"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    ddl = ", ".join(f"`{name}` {KIND}" for name in names.values())
    first = next(iter(names))
    return add_columns(df, first, ddl, lambda: lambda part: [listed(part.column(c)) for c in names], leave_out)


def likeness(a: str, b: str) -> F.Column:
    """Share of two fingerprints' distinct hashes that both have: 0 to 1, and 1 for two empty ones."""
    one, other = F.array_distinct(F.col(a)["hash"]), F.array_distinct(F.col(b)["hash"])
    size = F.size(one) + F.size(other)
    return F.when(size == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / F.greatest(size, F.lit(1)))


def as_text(fingerprint: str) -> F.Column:
    """A fingerprint's hashes as one string, eight hexadecimal digits each."""
    return F.concat_ws("", F.transform(F.col(fingerprint)["hash"], lambda h: F.lpad(F.hex(h), 8, "0")))


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited text, and how alike they and the next document are.

    Takes the columns ``doc_id``, ``text``, ``edited`` and ``next``.
    """
    known = texts.select(
        "doc_id",
        "text",
        "edited",
        "next",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
    )
    names = {"text": "own", "edited": "changed", "next": "following"}
    return add_fingerprints(known, names, leave_out=tuple(names)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
