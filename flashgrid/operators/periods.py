"""Processing periods: parsing request strings and tagging rows with the periods that hold them.

A token of 8, 10, 12 or 14 ASCII digits names a UTC day, hour, minute or second;
``a..b`` runs from the start of ``a`` to the start of ``b``.  Malformed requests
are marked invalid instead of failing, and many periods are applied in one job
by an interval join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import NS_PER_DAY, NS_PER_HOUR, NS_PER_MINUTE, NS_PER_SECOND, date_of_ns, holds, idiv, parse_stamp

TOKEN = r"^([0-9]{8}|[0-9]{10}|[0-9]{12}|[0-9]{14})$"
_STEP_US = {8: NS_PER_DAY // 1000, 10: NS_PER_HOUR // 1000, 12: NS_PER_MINUTE // 1000, 14: NS_PER_SECOND // 1000}


def _token_time(tok: Column) -> Column:
    return F.when(tok.rlike(TOKEN), parse_stamp(F.rpad(tok, 14, "0")))


def _token_step_us(tok: Column) -> Column:
    expr = None
    for k, us in _STEP_US.items():
        expr = (F.when(F.length(tok) == k, F.lit(us)) if expr is None else expr.when(F.length(tok) == k, F.lit(us)))
    return expr


def parse_periods(requests: DataFrame, period_col: str = "period") -> DataFrame:
    """Add ``valid``, ``start`` and ``end`` (UTC TIMESTAMPs) for each request string.

    Text is not trimmed.  A range must split into exactly two tokens; ``end <= start``
    is kept and simply matches nothing.  NULL, empty and malformed text give
    ``valid = false`` with NULL bounds.
    """
    # Each step has its own column, so the generated code holds every expression once.
    parts, first, last = F.col("_parts"), F.col("_first"), F.col("_last")
    out = requests.withColumn("_parts", F.split(F.col(period_col), r"\.\.", -1))
    out = out.withColumns({"_first": _token_time(F.get(parts, 0)), "_last": _token_time(F.get(parts, 1))})
    single_end = F.timestamp_micros(F.unix_micros(first) + _token_step_us(F.get(parts, 0)))
    out = out.withColumn("_last", F.when(F.size(parts) == 1, single_end).when(F.size(parts) == 2, last))
    valid = first.isNotNull() & last.isNotNull()
    return out.withColumns({
        "valid": valid,
        "start": F.when(valid, first),
        "end": F.when(valid, last),
    }).drop("_parts", "_first", "_last")


#: Times from 1933 to 2189, whose differences fit a BIGINT of nanoseconds; periods are cut to them.
_TIMES = (-(2**60), 6 * 2**60)


def _cut(periods: DataFrame, within: tuple[int, int], *columns: str) -> DataFrame:
    """``columns, _ps, _pe`` of the valid periods that reach into ``within``, as nanoseconds."""
    low, high = F.lit(within[0] // 1000), F.lit(within[1] // 1000 + 1)

    def cut(bound: str) -> Column:
        return F.greatest(low, F.least(high, F.unix_micros(bound))) * F.lit(1000)

    return periods.where("valid").select(*columns, cut("start").alias("_ps"), cut("end").alias("_pe")).where("_pe > _ps")


def period_days(periods: DataFrame, within: tuple[int, int]) -> DataFrame:
    """``date``: the UTC days between the times ``within`` that a valid period touches."""
    days = F.sequence(idiv("_ps", NS_PER_DAY), idiv(F.col("_pe") - 1, NS_PER_DAY))
    return _cut(periods, within).select(F.explode(days).alias("day")).distinct().select(date_of_ns(F.col("day") * F.lit(NS_PER_DAY)).alias("date"))


def join_periods(df: DataFrame, periods: DataFrame, time: Column, *columns: str, before_ns: int = 0, after_ns: int = 0) -> DataFrame:
    """Pair each row with the valid periods that hold its ``time``, with their ``columns`` and bounds ``_ps`` and ``_pe``.

    Time is cut into buckets of ``2**k`` nanoseconds, with ``k`` from a period's own length,
    so a period covers at most two of its buckets whether it lasts a second or a year.  Rows
    take one bucket for each length in use and join by equality; only periods about as near as they
    are long are then tested.  ``before_ns`` and ``after_ns`` are added to the bounds.
    """
    first, last = F.col("_ps") + F.lit(before_ns), F.col("_pe") + F.lit(after_ns - 1)
    own = _cut(periods, (_TIMES[0] + abs(before_ns), _TIMES[1] - abs(after_ns)), *columns)
    own = own.withColumn("_k", F.length(F.bin(last - first))).withColumn(
        "_bucket", F.explode(F.array_distinct(F.array(F.call_function("shiftright", first, F.col("_k")), F.call_function("shiftright", last, F.col("_k"))))))
    # At most one row for each power of two.
    lengths = [row[0] for row in own.select("_k").distinct().collect()]
    buckets = F.array(*[F.struct(F.lit(k).alias("_k"), F.shiftright("_t", k).alias("_bucket")) for k in lengths]) if lengths else F.expr(
        "cast(array() as array<struct<_k: int, _bucket: bigint>>)")
    rows = df.withColumn("_t", time).withColumn("_b", F.explode(buckets)).select("*", "_b.*").drop("_b")
    held = holds((F.col("_t") >= first) & (F.col("_t") <= last))
    return rows.join(own, ["_k", "_bucket"]).where(held).drop("_k", "_bucket", "_t")


def slice_by_periods(
    df: DataFrame,
    periods: DataFrame,
    time_col: str = "time_ns",
    id_col: str = "request_id",
) -> DataFrame:
    """Pair each row with every valid period ``[start, end)`` holding its time.

    Rows in no period drop out and rows in overlapping periods repeat.
    """
    return join_periods(df, periods, F.col(time_col), id_col).drop("_ps", "_pe")
