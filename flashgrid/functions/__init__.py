"""Column expressions shared by the operators.

All expressions are built-in Spark SQL functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from flashgrid.functions.numeric import finite, holds, idiv
from flashgrid.functions.times import (
    NS_PER_DAY,
    NS_PER_HOUR,
    NS_PER_MINUTE,
    NS_PER_MS,
    NS_PER_SECOND,
    NS_PER_US,
    date_of_ns,
    floor_ns,
    hour_of_ns,
    ns_to_timestamp,
    parse_stamp,
    period_key,
    timestamp_to_ns,
)

__all__ = [
    "NS_PER_DAY",
    "NS_PER_HOUR",
    "NS_PER_MINUTE",
    "NS_PER_MS",
    "NS_PER_SECOND",
    "NS_PER_US",
    "date_of_ns",
    "finite",
    "holds",
    "floor_ns",
    "hour_of_ns",
    "idiv",
    "ns_to_timestamp",
    "parse_stamp",
    "period_key",
    "timestamp_to_ns",
]
