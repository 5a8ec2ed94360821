"""Epoch-nanosecond time conversion as built-in Spark expressions.

Tick files carry trade times as 64-bit epoch nanoseconds.  Spark timestamps
hold microseconds, and dividing a long by a number goes through a double
(256 ns steps at today's epoch), so every conversion here stays in exact
integer arithmetic: ``floor_div`` floors toward negative infinity, which maps
-1 ns to 1969-12-31 23:59:59 rather than to 1970-01-01 00:00:00, and keeps
1723633199999999999 ns inside 10:59:59.

Wall times are the floored epoch second plus the zone's UTC offset at that
instant, looked up in per-zone transition arrays built from the JVM's zone
rules (:mod:`ticklens.functions.zones`).  Nothing reads
``spark.sql.session.timeZone``, so results do not depend on the session or
machine zone, and daylight-saving rules are applied per instant.  Everything
is a JVM-side expression that joins whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklens.functions.zones import offset_seconds

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_MICRO = 1_000
SECONDS_PER_HOUR = 3_600

# 2000-01-01 00:00:00 UTC in epoch nanoseconds.  Earlier trade times are
# placeholders (0, -1) or values delivered in microseconds by mistake.
VALID_TIME_FLOOR_NANOS = 946_684_800_000_000_000

# Text form of a whole-second local date-time.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_UTC_NAMES = frozenset({"UTC", "Etc/UTC", "Z", "GMT", "+00:00"})

ZoneArg = str | Column


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(zone: ZoneArg) -> bool:
    return isinstance(zone, str) and zone in _UTC_NAMES


def floor_div(value: Column | str, divisor: int | Column) -> Column:
    """Exact floor division of a long column by a positive integer (constant or column).

    ``div`` truncates toward zero; for a negative value the floor is
    ``-(~v div d) - 1``, where ``~v = -v - 1`` cannot overflow.  The value is
    referenced three times, so pass a column or another cheap expression.
    """
    v = _col(value)
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    below_zero = -F.call_function("div", F.bitwise_not(v), d) - 1
    return F.when(v < 0, below_zero).otherwise(F.call_function("div", v, d))


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


# Local seconds stay within about +-9.3e9 (the reach of 64-bit nanoseconds),
# so adding this many whole days makes them positive without overflow and
# lets a floor by days be a plain ``div`` that references its input once.
_DAY_SHIFT = 1 << 27


def epoch_seconds(nanos: Column | str) -> Column:
    """Whole epoch seconds of an epoch-nanosecond value, floored."""
    return floor_div(nanos, NANOS_PER_SECOND)


def sale_time(nanos: Column | str) -> Column:
    """The UTC instant of an epoch-nanosecond value, floored to the microsecond."""
    return F.timestamp_micros(floor_div(nanos, NANOS_PER_MICRO))


def bar_start(nanos: Column | str, seconds: int = SECONDS_PER_HOUR) -> Column:
    """The UTC instant that starts the clock bar of ``seconds`` holding the time."""
    return F.timestamp_seconds(floor_div(nanos, NANOS_PER_SECOND * seconds) * seconds)


def utc_wall_time(nanos: Column | str) -> Column:
    """Whole-second UTC wall time (TIMESTAMP_NTZ) of an epoch-nanosecond value."""
    return _wall_from_seconds(epoch_seconds(nanos))


def _wall_from_seconds(local_seconds: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", local_seconds, epoch)


def local_seconds(nanos: Column | str, zone: ZoneArg = "UTC", zones: Sequence[str] | None = None) -> Column:
    """Whole seconds of the wall time in ``zone``, counted from 1970-01-01 00:00:00.

    That is the floored epoch second plus the zone's UTC offset at that
    instant (see :mod:`ticklens.functions.zones`).  ``zone`` is an IANA name
    or a string column of them; for a column, ``zones`` names the values it
    may hold so they take the fast offset lookup.
    """
    return _local_from_epoch_seconds(epoch_seconds(nanos), zone, zones)


def _local_from_epoch_seconds(seconds: Column, zone: ZoneArg, zones: Sequence[str] | None = None) -> Column:
    if _is_utc(zone):
        return seconds
    return seconds + offset_seconds(seconds, zone, zones)


def _hour_from_local_seconds(local: Column) -> Column:
    return _div(F.pmod(local, F.lit(86_400)), SECONDS_PER_HOUR).cast("int")


def local_wall_time(nanos: Column | str, zone: ZoneArg = "UTC", zones: Sequence[str] | None = None) -> Column:
    """Whole-second wall time (TIMESTAMP_NTZ) in ``zone`` of an epoch-nanosecond value."""
    return _wall_from_seconds(local_seconds(nanos, zone, zones))


def hour_of_day(nanos: Column | str, zone: ZoneArg = "UTC", zones: Sequence[str] | None = None) -> Column:
    """Hour (0-23, INT) of the wall time in ``zone``; null for a null time.

    Integer arithmetic on the local seconds: their position within the day,
    in whole hours.
    """
    return _hour_from_local_seconds(local_seconds(nanos, zone, zones))


def local_date(nanos: Column | str, zone: ZoneArg = "UTC", zones: Sequence[str] | None = None) -> Column:
    """Calendar date (DATE) of the wall time in ``zone``."""
    shifted = local_seconds(nanos, zone, zones) + F.lit(_DAY_SHIFT * 86_400)
    days = _div(shifted, 86_400) - F.lit(_DAY_SHIFT)
    return F.date_from_unix_date(days.cast("int"))


def local_datetime_string(nanos: Column | str, zone: ZoneArg = "UTC") -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of the whole-second wall time in ``zone``.

    A TIMESTAMP_NTZ with no fraction casts to exactly this form, with no zone
    lookup that could shift a wall time falling in a daylight-saving gap.
    """
    return local_wall_time(nanos, zone).cast("string")


def hour_from_datetime_string(text: Column | str) -> Column:
    """Hour field of a 'yyyy-MM-dd HH:mm:ss' string; null when not a valid date-time.

    Validity is checked by a strict parse that never raises; the hour is
    taken from the text itself, so a wall time that does not exist in the
    session zone (a daylight-saving gap) keeps its written hour.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(DATETIME_PATTERN))
    hh = F.substring(t, 12, 2).cast("int")
    return F.when(parsed.isNotNull(), hh).cast("int")


def hour_of(value: Column | str, data_type: str, zone: ZoneArg = "UTC") -> Column:
    """Hour of day of a tick time column of any supported type.

    ``bigint`` is epoch nanoseconds; ``string`` is a converted local date-time;
    ``timestamp_ntz`` is a wall time; ``timestamp`` is an instant read in ``zone``.
    """
    if data_type in ("bigint", "int", "long"):
        return hour_of_day(value, zone)
    if data_type == "string":
        return hour_from_datetime_string(value)
    if data_type == "timestamp_ntz":
        return F.hour(_col(value))
    if data_type == "timestamp":
        seconds = floor_div(F.unix_micros(_col(value)), 1_000_000)
        return _hour_from_local_seconds(_local_from_epoch_seconds(seconds, zone))
    raise TypeError(f"cannot take an hour of day from a {data_type} column")
