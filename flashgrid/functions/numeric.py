"""Numeric helpers that respect Spark's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NaN or infinite.

    Decoded products mark missing geolocation and missing look-up values with NaN.
    Spark orders NaN above every number and ANSI casts of NaN fail, so missing values
    are turned into NULL on input.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(
        c.cast("double")
    )


def idiv(c: Column | str, d: int | Column) -> Column:
    """Floor division of integers, exact for any BIGINT (never routed through a double)."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.lit(d) if isinstance(d, int) else d
    return F.call_function("div", c - F.pmod(c, d), d)


def holds(cond: Column) -> Column:
    """True where ``cond`` is true; false where it is false or unknown (NULL).

    Filtering with this form keeps the same rows as ``cond`` but stops the optimizer
    from deriving not-NULL predicates for every column ``cond`` depends on and
    copying them, with the expressions behind those columns, down to the scan.
    Use it for tests on columns computed through joins, such as corrected values.
    """
    return F.coalesce(cond, F.lit(False))
