"""Parallax and light-travel-time correction.

A correction model holds small tables derived from the monthly LUTs:

* ``cells``   - covered grid cell ``(iy, ix)`` -> nearest LUT ``source_id``
                (at most ``ny * nx`` rows, fixed by the grid, not by the data)
* ``rows``    - the same map stored densely in blocks: one row per grid row ``iy``
                and block ``ib = ix div 64`` with an array of 64 source ids (NULL
                where uncovered); this is what a lookup broadcasts, a fixed number
                of small rows whatever the data volume
* ``sources`` - ``source_id`` -> 12-element arrays of ``dlat``, ``dlon``, ``dtime_ms``
                (one row per LUT point)

Nearest regridding only selects values, so regridding once and blending the two
months of each row afterwards equals blending first and regridding for the date,
provided all months share one geometry; the model checks that on build.  A row is
corrected with two hash joins on small, size-bounded tables and pure expressions:
no shuffle of the observations, no Python, and one lazy plan whatever the period.

A LUT of millions of points is too large to broadcast by source.  Then the model has
``tiles``: the blocks of ``rows`` with the shifts of their own cells, for the model's months
alone.  Their size follows from the grid, not from the LUT.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import NS_PER_MS, date_of_ns, finite, ns_to_timestamp
from flashgrid.operators.lut import (
    MONTHS,
    SHIFT_COLUMNS,
    lut_shifts,
    month_bracket_columns,
    source_month_arrays,
    travel_time_bounds_ms,
)
from flashgrid.operators.regrid import (
    BROADCAST_LIMIT_BYTES,
    DEFAULT_RADIUS_M,
    EARTH_RADIUS_M,
    GridSpec,
    nearest_source_map,
)

SOURCE_BYTES = 400  # one LUT point with 36 doubles
_P = "_fg_"  # prefix of helper columns, dropped before returning
# Source id of the zero-shift row that uncovered cells point to.
UNCOVERED = -(2 ** 63)


@dataclass
class CorrectionModel:
    """Everything a correction needs, built once from the LUT and reused by every product."""

    cells: DataFrame
    rows: DataFrame
    sources: DataFrame
    spec: GridSpec
    n_sources: int
    year_wrap: str = "calendar"
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
    travel_bounds_ms: tuple[float, float] = (0.0, 0.0)
    months: Sequence[int] = MONTHS
    tiles: DataFrame | None = None

    def _rows_side(self) -> DataFrame:
        # ny * nx longs in blocks of BLOCK; bounded by the grid size.
        if self.spec.cells * 12 <= self.broadcast_limit_bytes:
            return F.broadcast(self.rows)
        return self.rows

    def cells_side(self) -> DataFrame:
        """The covered cells, marked for broadcasting if the whole grid would fit."""
        return F.broadcast(self.cells) if self.spec.cells * 32 <= self.broadcast_limit_bytes else self.cells

    def sources_side(self) -> DataFrame:
        """The monthly shifts of each source, marked for broadcasting if they fit."""
        if self.n_sources * SOURCE_BYTES <= self.broadcast_limit_bytes:
            return F.broadcast(self.sources)
        return self.sources


def build_correction_model(
    lut: DataFrame,
    spec: GridSpec = GridSpec(),
    radius_m: float = DEFAULT_RADIUS_M,
    earth_radius_m: float = EARTH_RADIUS_M,
    year_wrap: str = "calendar",
    materialize: bool = True,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    months: Sequence[int] | None = None,
    cell_maps: dict | None = None,
) -> CorrectionModel:
    """Regrid the LUT geometry once and gather per-source monthly shifts.

    Raises ``ValueError`` when the months do not share one set of source positions,
    since per-row blending after regridding would then be wrong.  With
    ``materialize`` the tables are checkpointed into the session's checkpoint
    folder, so several products reuse them without recomputation.  With ``months``, the
    ones that ``lut`` holds, the model serves only dates that need no other.  ``cell_maps``
    keeps the regridded geometries, so further months of the same points aren't searched again.
    """
    spark = lut.sparkSession
    if materialize:
        from flashgrid.session import checkpoint_root

        checkpoint_root(spark)
    # One aggregation over the LUT gives the per-source arrays and the geometry check.
    sources = source_month_arrays(lut_shifts(lut), with_checks=True, months=months or MONTHS)
    if materialize:
        sources = sources.checkpoint(eager=True)
    check = sources.agg(
        F.min(F.col("same_geometry").cast("int")).alias("ok"), F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("source_id", "lat", "lon")).alias("points"),
    ).first()
    if not check["n"] or check["ok"] != 1:
        raise ValueError("monthly look-up tables do not share source positions; regrid each month separately")
    sources = sources.drop("same_geometry")
    maps = {} if cell_maps is None else cell_maps
    key = (check["points"], check["n"], spec, radius_m, earth_radius_m)
    if key not in maps:
        nearest = nearest_source_map(
            sources.select("source_id", "lat", "lon"), spec, radius_m, earth_radius_m,
            include_uncovered=True, broadcast_limit_bytes=broadcast_limit_bytes,
        )
        maps[key] = dense_rows(nearest, spec)
        if materialize:
            maps[key] = maps[key].checkpoint(eager=True)
    rows = maps[key]
    zero = F.array_repeat(F.lit(0.0), 12)
    sentinel = spark.range(1).select(
        F.lit(UNCOVERED).cast("long").alias("source_id"), F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"), *[zero.alias(f"{n}_by_month") for n in SHIFT_COLUMNS],
    )
    sources = sources.unionByName(sentinel)
    if materialize:
        sources = sources.checkpoint(eager=True)
    months, tiles, n_sources = tuple(months or MONTHS), None, check["n"] + 1
    # A cell of a tile has its source and three shifts a month.
    if n_sources * SOURCE_BYTES > broadcast_limit_bytes >= spec.cells * 8 * (1 + 3 * len(months)):
        tiles = shift_tiles(rows, sources, months)
        tiles = tiles.checkpoint(eager=True) if materialize else tiles
    bounds = travel_time_bounds_ms(lut, year_wrap)
    return CorrectionModel(cells_from_rows(rows), rows, sources, spec, n_sources, year_wrap, broadcast_limit_bytes, bounds, months, tiles)


def shift_tiles(rows: DataFrame, sources: DataFrame, months: Sequence[int]) -> DataFrame:
    """The blocks ``iy, ib, sources`` with the shifts of each cell: for each of ``months`` an array by cell."""
    cells = rows.select("iy", "ib", F.posexplode("sources").alias("pos", "source_id"))
    values = [f"{n}_by_month" for n in SHIFT_COLUMNS]
    tiles = cells.join(sources.select("source_id", *values), "source_id").groupBy("iy", "ib").agg(
        F.array_sort(F.collect_list(F.struct("pos", "source_id", *values))).alias("e"))

    def by_cell(name: str, month: int) -> Column:
        return F.transform("e", lambda cell: F.element_at(cell[name], month))

    return tiles.select("iy", "ib", F.col("e")["source_id"].alias("sources"), *[F.array(*[by_cell(n, m) for m in months]).alias(n) for n in values])


BLOCK = 64  # grid cells per dense block row


def dense_rows(nearest: DataFrame, spec: GridSpec, block: int = BLOCK) -> DataFrame:
    """The cell map in dense blocks: ``iy, ib, sources`` with the source ids of cells
    ``ib * block .. ib * block + block - 1`` of grid row ``iy`` (``UNCOVERED`` if no
    LUT point lies within the radius).

    ``nearest`` holds every cell of the grid (``source_id`` NULL when uncovered), so
    each group holds at most ``block`` entries; sorting them by ``ix`` puts cell
    ``ix`` at position ``ix % block``.  A lookup joins one small block per observation.
    """
    ib = F.call_function("div", F.col("ix"), F.lit(block)).cast("int")
    by_block = nearest.groupBy("iy", ib.alias("ib")).agg(
        F.array_sort(F.collect_list(F.struct("ix", "source_id"))).alias("e")
    )
    ids = F.transform("e", lambda x: F.coalesce(x["source_id"], F.lit(UNCOVERED).cast("long")))
    return by_block.select("iy", "ib", ids.alias("sources"))


def cells_from_rows(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """The covered cells in long form, ``iy, ix, source_id``, unpacked from the dense blocks."""
    cells = rows.select("iy", "ib", F.posexplode("sources").alias("pos", "source_id"))
    return cells.where(F.col("source_id") != F.lit(UNCOVERED)).select(
        "iy", (F.col("ib") * block + F.col("pos")).cast("int").alias("ix"), "source_id"
    )


def lookup_shifts(
    df: DataFrame,
    model: CorrectionModel,
    lat: str = "latitude",
    lon: str = "longitude",
    time_ns: str | Column = "time_ns",
    lut_date: dt.date | Column | None = None,
) -> DataFrame:
    """Attach ``iy, ix, covered, dlat, dlon, dtime_ms`` of the label nearest each raw position.

    The grid is blended for the UTC date of the row's raw time (or ``lut_date`` for
    every row).  Missing (NULL or NaN) positions give NULL cell, coverage and shifts;
    uncovered cells shift by 0; a covered cell passes its source's NULLs through.
    """
    staged = _stage_lookup(df, model, time_ns, lut_date, lat, lon)
    return staged.withColumns(_shift_columns()).drop(*[f"{_P}{k}" for k in _HELPERS])


_HELPERS = ("raw", "la", "lo", "d", "iy", "ix", "m1", "m2", "el", "sp", "src", *SHIFT_COLUMNS)


def _stage_lookup(df: DataFrame, model: CorrectionModel, time_ns: str | Column,
                  lut_date: dt.date | Column | None, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add cell key and month bracket, join the grid row and the per-source arrays, blend the shifts.

    Intermediate values are staged as columns (finite position, date, bracket,
    coverage) so each is computed once per row instead of being repeated inside
    every expression that uses it.
    """
    spec = model.spec
    time_col = F.col(time_ns) if isinstance(time_ns, str) else time_ns
    if lut_date is None:
        date = date_of_ns(time_col)
    elif isinstance(lut_date, Column):
        date = lut_date
    else:
        date = F.lit(lut_date)
    staged = df.withColumns({f"{_P}la": finite(lat), f"{_P}lo": finite(lon), f"{_P}d": date})
    iy, ix = spec.nearest_label(F.col(f"{_P}la"), F.col(f"{_P}lo"))
    bracket = month_bracket_columns(F.col(f"{_P}d"), model.year_wrap)
    staged = staged.withColumns({
        f"{_P}iy": iy,
        f"{_P}ix": ix,
        f"{_P}m1": bracket["month1"],
        f"{_P}m2": bracket["month2"],
        f"{_P}el": bracket["elapsed_days"],
        f"{_P}sp": F.when(bracket["span_days"] == 0, F.lit(1)).otherwise(bracket["span_days"]),
    })
    staged = staged.withColumn(f"{_P}ib", F.call_function("div", F.col(f"{_P}ix"), F.lit(BLOCK)).cast("int"))
    pos = F.pmod(F.col(f"{_P}ix"), F.lit(BLOCK)) + 1
    values = {n: F.col(f"{n}_by_month").alias(f"{_P}{n}") for n in SHIFT_COLUMNS}
    block = [F.col("iy").alias(f"{_P}iy"), F.col("ib").alias(f"{_P}ib"), F.col("sources").alias(f"{_P}row")]
    if model.tiles is None:
        with_row = staged.join(model._rows_side().select(*block), [f"{_P}iy", f"{_P}ib"], "left")
        with_src = with_row.withColumn(f"{_P}src", F.element_at(F.col(f"{_P}row"), pos))
        joined = with_src.join(model.sources_side().select(F.col("source_id").alias(f"{_P}src"), *values.values()), f"{_P}src", "left")

        def shift(n: str, month: Column) -> Column:
            return F.element_at(F.col(f"{_P}{n}"), month)
    else:
        joined = staged.join(F.broadcast(model.tiles.select(*block, *values.values())), [f"{_P}iy", f"{_P}ib"], "left")
        joined = joined.withColumn(f"{_P}src", F.element_at(F.col(f"{_P}row"), pos))
        places = F.array(*[F.lit(m) for m in model.months])

        def shift(n: str, month: Column) -> Column:
            # A month that the model doesn't have is at place 0, which no array has.
            place = F.nullif(F.array_position(places, month).cast("int"), F.lit(0))
            return F.element_at(F.element_at(F.col(f"{_P}{n}"), place), pos)

    joined = joined.drop(f"{_P}row", f"{_P}ib")
    m1, m2, el, sp = (F.col(f"{_P}{k}") for k in ("m1", "m2", "el", "sp"))
    # Uncovered cells have zero shifts, missing positions join nothing (NULL shifts).
    # On a 15th elapsed is 0 and the span is taken as 1, giving the month's own value.
    return joined.withColumns({f"{_P}{n}": shift(n, m1) + (shift(n, m2) - shift(n, m1)) * el / sp for n in SHIFT_COLUMNS})


def _shift_columns() -> dict[str, Column]:
    covered = F.when(F.col(f"{_P}iy").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col(f"{_P}src") != F.lit(UNCOVERED)
    )
    out = {"iy": F.col(f"{_P}iy"), "ix": F.col(f"{_P}ix"), "covered": covered}
    for n in SHIFT_COLUMNS:
        out[n] = F.col(f"{_P}{n}")
    return out


def travel_time_ns(dtime_ms: Column) -> Column:
    """The travel time in whole nanoseconds, truncated toward zero."""
    return (dtime_ms * F.lit(float(NS_PER_MS))).cast("long")


def correct(
    df: DataFrame,
    model: CorrectionModel,
    raw_time: str | Column,
    lat: str = "latitude",
    lon: str = "longitude",
    lut_date: dt.date | Column | None = None,
    keep_shifts: bool = False,
) -> DataFrame:
    """Correct positions for parallax and times for light travel; every row stays.

    Adds ``time_ns`` (corrected) and ``time`` (microseconds); overwrites ``lat`` and
    ``lon`` with corrected values.  All shifts are looked up at the raw position.
    """
    raw = F.col(raw_time) if isinstance(raw_time, str) else raw_time
    staged = _stage_lookup(df.withColumn(f"{_P}raw", raw), model, f"{_P}raw", lut_date, lat, lon)
    staged = staged.withColumns({
        lat: F.col(f"{_P}la") + F.col(f"{_P}dlat"),
        lon: F.col(f"{_P}lo") + F.col(f"{_P}dlon"),
        "time_ns": F.col(f"{_P}raw") - travel_time_ns(F.col(f"{_P}dtime_ms")),
    })
    out = {"time": ns_to_timestamp("time_ns")}
    if keep_shifts:
        out.update(_shift_columns())
    return staged.withColumns(out).drop(*[f"{_P}{k}" for k in _HELPERS])
