"""Monthly look-up tables (LUTs): month brackets, per-source shifts and blending.

Each monthly LUT holds, for points of the satellite's pixel grid, the position
corrected for an ice-cloud top and the light travel time to the satellite.  A
month's table is representative of its 15th; any other date blends the two
surrounding months linearly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import finite

SHIFT_COLUMNS = ("dlat", "dlon", "dtime_ms")
MONTHS = tuple(range(1, 13))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bracket_columns(date: Column | str, year_wrap: str = "calendar") -> dict[str, Column]:
    """Expressions for the two mid-month anchors around ``date``.

    Returns ``month1``, ``month2``, ``elapsed_days``, ``span_days`` and ``weight``.
    On the 15th both months are the date's month and elapsed, span and weight are 0.
    ``year_wrap="calendar"`` crosses the year boundary for December and January;
    ``year_wrap="legacy"`` keeps both anchors in the date's year, which extrapolates
    for 1-14 January and 16-31 December (kept to reproduce older outputs).
    """
    if year_wrap not in ("calendar", "legacy"):
        raise ValueError("year_wrap must be 'calendar' or 'legacy'")
    d = _col(date)
    y, m, day = F.year(d), F.month(d), F.dayofmonth(d)
    this_mid = F.make_date(y, m, F.lit(15))
    if year_wrap == "calendar":
        prev_mid = F.add_months(this_mid, -1)
        next_mid = F.add_months(this_mid, 1)
    else:
        prev_mid = F.make_date(y, F.when(m == 1, F.lit(12)).otherwise(m - 1), F.lit(15))
        next_mid = F.make_date(y, F.when(m == 12, F.lit(1)).otherwise(m + 1), F.lit(15))
    anchor1 = F.when(day < 15, prev_mid).otherwise(this_mid)
    anchor2 = F.when(day < 15, this_mid).when(day > 15, next_mid).otherwise(this_mid)
    elapsed = F.datediff(d, anchor1)
    span = F.datediff(anchor2, anchor1)
    weight = F.when(span == 0, F.lit(0.0)).otherwise(elapsed.cast("double") / span)
    return {
        "month1": F.month(anchor1),
        "month2": F.month(anchor2),
        "elapsed_days": elapsed,
        "span_days": span,
        "weight": weight,
    }


def month_bracket(df: DataFrame, date_col: str = "date", year_wrap: str = "calendar") -> DataFrame:
    """Add the month-bracket columns for the DATE column ``date_col``."""
    return df.withColumns(month_bracket_columns(date_col, year_wrap))


def months_for_dates(dates: list[dt.date]) -> list[int]:
    """The LUT months that the blend of each date needs (one on a 15th, else two)."""
    out: set[int] = set()
    for d in dates:
        other = d.month if d.day == 15 else d.month - 1 if d.day < 15 else d.month + 1
        # Both ways to cross the year's end take the same two months.
        out |= {d.month, (other - 1) % 12 + 1}
    return sorted(out)


def blend(v1: Column, v2: Column, elapsed: Column, span: Column) -> Column:
    """Linear blend of two monthly values: ``v1 + (v2 - v1) * elapsed / span``; ``v1`` on a 15th."""
    return F.when(span == 0, v1).otherwise(v1 + (v2 - v1) * elapsed / span)


def lut_shifts(lut: DataFrame) -> DataFrame:
    """Per month and source point: ``dlat``, ``dlon`` (degrees) and ``dtime_ms``.

    ``dlat = new_lat_ice - lat``, ``dlon = new_lon_ice - lon``, ``dtime_ms =
    temporal_shift``; NaN inputs become NULL.
    """
    lat, lon = finite("lat"), finite("lon")
    return lut.select(
        F.col("month").cast("int").alias("month"),
        F.col("source_id").cast("long").alias("source_id"),
        lat.alias("lat"),
        lon.alias("lon"),
        (finite("new_lat_ice") - lat).alias("dlat"),
        (finite("new_lon_ice") - lon).alias("dlon"),
        finite("temporal_shift").alias("dtime_ms"),
    )


def source_month_arrays(shifts: DataFrame, with_checks: bool = False, months: Sequence[int] = MONTHS) -> DataFrame:
    """One row per source: position and 12-element arrays of each shift by month.

    Copies of a (month, source) row agree, so any of them gives the value.  A month
    without the source gives a NULL element.  The result has one row per source
    point: its size is that of one monthly LUT, whatever the observation volume.
    ``with_checks`` adds ``same_geometry``: the source sits at one finite position
    in all ``months``, once per month.
    """
    aggs = [F.min("lat").alias("lat"), F.min("lon").alias("lon")]
    if with_checks:
        same = (
            (F.count(F.lit(1)) == len(months)) & (F.countDistinct("month") == len(months))
            & (F.count("lat") == len(months)) & (F.count("lon") == len(months))
            & (F.min("lat") == F.max("lat")) & (F.min("lon") == F.max("lon"))
        )
        aggs.append(same.alias("same_geometry"))
    for name in SHIFT_COLUMNS:
        aggs.append(
            F.array(*[F.max(F.when(F.col("month") == m, F.col(name))) for m in MONTHS]).alias(f"{name}_by_month")
        )
    return shifts.groupBy("source_id").agg(*aggs)


def geometry_check(lut: DataFrame) -> DataFrame:
    """Per source: months holding it, rows, distinct positions and whether all agree.

    A NULL or NaN coordinate counts as one more position variant.  ``same`` is true
    when the source sits at one position in all twelve months, exactly once each.
    """
    pos = F.struct(
        F.when(F.isnan("lat"), F.lit("NaN")).otherwise(F.col("lat").cast("string")).alias("lat"),
        F.when(F.isnan("lon"), F.lit("NaN")).otherwise(F.col("lon").cast("string")).alias("lon"),
    )
    per_source = lut.groupBy("source_id").agg(
        F.countDistinct("month").cast("int").alias("months"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(pos).cast("int").alias("position_variants"),
    )
    return per_source.withColumn(
        "same", (F.col("months") == 12) & (F.col("n_rows") == 12) & (F.col("position_variants") == 1)
    )


def shared_geometry(lut: DataFrame) -> bool:
    """True when every source point has one finite position in every month, once per month.

    One partial/final aggregation over the LUT, then a single global reduction.
    """
    lat, lon = finite("lat"), finite("lon")
    per_source = lut.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("month").alias("m"),
        F.count(lat).alias("nlat"),
        F.count(lon).alias("nlon"),
        F.min(lat).alias("lat0"), F.max(lat).alias("lat1"),
        F.min(lon).alias("lon0"), F.max(lon).alias("lon1"),
    )
    ok = (
        (F.col("n") == 12) & (F.col("m") == 12) & (F.col("nlat") == 12) & (F.col("nlon") == 12)
        & (F.col("lat0") == F.col("lat1")) & (F.col("lon0") == F.col("lon1"))
    )
    row = per_source.agg(F.min(ok.cast("int")).alias("ok"), F.count(F.lit(1)).alias("sources")).first()
    return row["sources"] > 0 and row["ok"] == 1


def interpolate_lut(lut: DataFrame, date: dt.date, year_wrap: str = "calendar") -> DataFrame:
    """Blend the two monthly LUTs around ``date`` at every source point of the first month.

    One row per source of ``month1``: ``source_id, lat, lon, dlat, dlon, dtime_ms``.
    A value missing in either month, or a source absent from the second month, gives
    NULL.  On the 15th only that month is read.
    """
    b = lut.sparkSession.range(1).select(
        *[c.alias(n) for n, c in month_bracket_columns(F.lit(date), year_wrap).items()]
    ).first()
    m1, m2, elapsed, span = b["month1"], b["month2"], b["elapsed_days"], b["span_days"]
    shifts = lut_shifts(lut)
    first = shifts.where(F.col("month") == m1).dropDuplicates(["source_id"]).alias("a")
    if span == 0:
        return first.select("source_id", "lat", "lon", *SHIFT_COLUMNS)
    second = shifts.where(F.col("month") == m2).dropDuplicates(["source_id"]).alias("b")
    joined = first.join(second, "source_id", "left")
    e, s = F.lit(elapsed), F.lit(span)
    return joined.select(
        "source_id",
        F.col("a.lat").alias("lat"),
        F.col("a.lon").alias("lon"),
        *[blend(F.col(f"a.{n}"), F.col(f"b.{n}"), e, s).alias(n) for n in SHIFT_COLUMNS],
    )


def travel_time_bounds_ms(lut: DataFrame, year_wrap: str = "calendar") -> tuple[float, float]:
    """Smallest and largest time shift any row can receive, in ms (uncovered cells shift by 0).

    Used to pre-filter raw times before correction; it reads one aggregate of the LUT.
    ``year_wrap="legacy"`` extrapolates around the year's end, by less than a tenth of the
    difference between two months.
    """
    row = lut.select(finite("temporal_shift").alias("t")).agg(F.min("t"), F.max("t")).first()
    lo = 0.0 if row[0] is None else min(0.0, float(row[0]))
    hi = 0.0 if row[1] is None else max(0.0, float(row[1]))
    beyond = (row[1] - row[0]) / 10 if year_wrap == "legacy" and row[1] is not None else 0.0
    return lo - beyond, hi + beyond
