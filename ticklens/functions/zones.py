"""UTC offsets of IANA zones as fast column expressions.

``convert_timezone`` resolves a zone's rules for every row through the Java
time API, several microseconds a row.  A zone's offset only changes at its
transitions, so for each zone the transitions are read once, on the driver,
from the JVM's own zone rules (the same tz database Spark's executors use)
and laid out as small literal arrays indexed by a fixed-width time bucket:

    bucket  = floor(seconds / 2**24)            (about 194 days)
    offset  = O_k[bucket] for the last transition T_k[bucket] <= seconds,
              else BASE[bucket] (the offset in force at the bucket's start)

A bucket holds at most a few transitions, so a row costs one bucket index,
array lookups and comparisons, all inside whole-stage code generation, and
the result is exactly the offset the zone rules give.  The arrays cover the
years 1900 to 2099; the rare instant outside them is resolved through the
zone rules row by row, so every result stays exact.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 24
BUCKET_SECONDS = 1 << BUCKET_BITS

# Span covered by the arrays: 1900-01-01 to 2100-01-01 UTC, widened to whole
# buckets.  Instants outside it take the zone rules row by row.
FIRST_BUCKET = -2_208_988_800 >> BUCKET_BITS
LAST_BUCKET = 4_102_444_800 >> BUCKET_BITS
MIN_SECOND = FIRST_BUCKET << BUCKET_BITS
MAX_SECOND = ((LAST_BUCKET + 1) << BUCKET_BITS) - 1

# Placeholder for "no further transition in this bucket".
NO_TRANSITION = (1 << 63) - 1


@functools.lru_cache(maxsize=256)
def offset_table(zone: str) -> tuple[list[int], list[list[int]], list[list[int]]]:
    """(BASE, [T_1..T_k], [O_1..O_k]) arrays of one zone, one entry per bucket."""
    sc = SparkContext._active_spark_context
    if sc is None:
        raise RuntimeError("zone offsets need an active Spark session")
    jvm = sc._jvm
    rules = jvm.java.time.ZoneId.of(zone).getRules()
    instant = jvm.java.time.Instant.ofEpochSecond(MIN_SECOND)
    first_offset = rules.getOffset(instant).getTotalSeconds()
    transitions: list[tuple[int, int]] = []
    while True:
        tr = rules.nextTransition(instant)
        if tr is None:
            break
        second = tr.toEpochSecond()
        if second > MAX_SECOND:
            break
        transitions.append((second, tr.getOffsetAfter().getTotalSeconds()))
        instant = tr.getInstant()

    buckets = range(FIRST_BUCKET, LAST_BUCKET + 1)
    base, inside = [], []
    i, current = 0, first_offset
    for b in buckets:
        start, end = b << BUCKET_BITS, (b + 1) << BUCKET_BITS
        while i < len(transitions) and transitions[i][0] <= start:
            current = transitions[i][1]
            i += 1
        base.append(current)
        j, within = i, []
        while j < len(transitions) and transitions[j][0] < end:
            within.append(transitions[j])
            j += 1
        inside.append(within)
    depth = max((len(w) for w in inside), default=0)
    times = [[w[k][0] if k < len(w) else NO_TRANSITION for w in inside] for k in range(depth)]
    offsets = [[w[k][1] if k < len(w) else 0 for w in inside] for k in range(depth)]
    return base, times, offsets


def known_zone(zone: str) -> bool:
    """Whether the JVM's zone rules know ``zone``."""
    try:
        offset_table(zone)
    except Exception:
        return False
    return True


def _array(values: list[int], element_type: str = "int") -> Column:
    # One string literal per array, split and cast: a three-node expression
    # that the optimizer folds into a single array literal.
    return F.split(F.lit(",".join(str(v) for v in values)), ",").cast(f"array<{element_type}>")


def _literal_offset(seconds: Column, zone: str) -> Column:
    base, times, offsets = offset_table(zone)
    index = (F.shiftright(seconds, BUCKET_BITS) - F.lit(FIRST_BUCKET)).cast("int")
    offset = F.get(_array(base), index)
    for t, o in zip(times, offsets):
        offset = F.when(seconds >= F.get(_array(t, "bigint"), index), F.get(_array(o), index)).otherwise(offset)
    inside = (seconds >= F.lit(MIN_SECOND)) & (seconds <= F.lit(MAX_SECOND))
    return F.when(inside, offset).otherwise(_rules_offset(seconds, zone))


def _rules_offset(seconds: Column, zone: Column | str) -> Column:
    """Offset through ``convert_timezone``: exact for any zone, but slow per row."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", seconds, epoch)
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.timestamp_diff("SECOND", utc, F.convert_timezone(F.lit("UTC"), zone_col, utc))


def offset_seconds(seconds: Column, zone: str | Column, zones: Sequence[str] | None = None) -> Column:
    """UTC offset in seconds, at the instant ``seconds``, of ``zone``.

    ``zone`` is a zone name or a string column.  For a column, ``zones`` lists
    the names it may hold; those get the array lookup and any other value
    falls back to the zone rules per row.  Without an active session the
    rules are used throughout.
    """
    if SparkContext._active_spark_context is None:
        return _rules_offset(seconds, zone)
    if isinstance(zone, str):
        return _literal_offset(seconds, zone)
    expr = None
    for name in zones or ():
        if not known_zone(name):
            continue  # rows naming it take the per-row rules below
        branch = _literal_offset(seconds, name)
        expr = F.when(zone == F.lit(name), branch) if expr is None else expr.when(zone == F.lit(name), branch)
    fallback = _rules_offset(seconds, zone)
    return fallback if expr is None else expr.otherwise(fallback)
