"""Time expressions on BIGINT nanoseconds since 1970-01-01 UTC.

``time_ns`` is the authoritative time; ``time`` (TIMESTAMP, microseconds) is
derived from it by flooring.  Every expression here is independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flashgrid.functions.numeric import idiv

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_SECOND = 1_000_000_000
NS_PER_MINUTE = 60 * NS_PER_SECOND
NS_PER_HOUR = 60 * NS_PER_MINUTE
NS_PER_DAY = 24 * NS_PER_HOUR

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ns(c: Column | str, step_ns: int) -> Column:
    """Floor a nanosecond time to a multiple of ``step_ns``."""
    c = _col(c)
    return c - F.pmod(c, F.lit(step_ns))


def ns_to_timestamp(c: Column | str) -> Column:
    """TIMESTAMP from nanoseconds, floored to the microsecond."""
    return F.timestamp_micros(idiv(_col(c), NS_PER_US))


def timestamp_to_ns(c: Column | str) -> Column:
    """Nanoseconds from a TIMESTAMP (an instant, so no time zone is involved)."""
    return F.unix_micros(_col(c)) * F.lit(NS_PER_US)


def date_of_ns(c: Column | str) -> Column:
    """UTC calendar date of a nanosecond time."""
    return F.date_from_unix_date(idiv(_col(c), NS_PER_DAY).cast("int"))


def hour_of_ns(c: Column | str) -> Column:
    """UTC hour of day, 0..23."""
    return F.call_function("div", F.pmod(_col(c), F.lit(NS_PER_DAY)), F.lit(NS_PER_HOUR)).cast("int")


def period_key(c: Column | str) -> Column:
    """The ``yyyyMMdd`` UTC day key of a nanosecond time, used as the store partition."""
    return F.date_format(date_of_ns(c), "yyyyMMdd")


def parse_stamp(c: Column | str, digits: int = 14) -> Column:
    """Read a ``yyyyMMddHHmmss`` prefix (8, 10, 12 or 14 digits) as a UTC TIMESTAMP.

    Returns NULL for text that is not a real time; no exception under ANSI mode.
    """
    pattern = "yyyyMMddHHmmss"[: {8: 8, 10: 10, 12: 12, 14: 14}[digits]]
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(pattern + "X"))
