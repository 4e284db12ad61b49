"""Regular correction grids and regridding of irregular look-up points.

The correction grid is a regular latitude/longitude grid.  Cell ``(iy, ix)`` is
labelled by its north-west corner ``(north - res*iy, west + res*ix)`` and sampled
at its centre, half a cell south-east of the label.

Nearest regridding gives every cell the values of the nearest irregular point
within a radius.  Spark has no spatial index, so the search is an equi-join on
cubes of a 3-D grid over the Earth's surface: a point lies within ``r`` of a cell
centre only if it sits in one of the 27 cubes of edge ``r`` around the centre's
cube.  Points are replicated into those 27 cubes (the point side is one monthly
LUT, not observation data), each cell probes only its own cube, and the nearest
candidate per cell wins, ties going to the smaller ``source_id``.  The search is
exact: no candidate is capped or sampled, and poles and the date line need no
special case.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashgrid.functions import finite

EARTH_RADIUS_M = 6_370_997.0
DEFAULT_RADIUS_M = 50_000.0
# A broadcast side must be provably below this many bytes; above it joins shuffle.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class GridSpec:
    """A regular grid: ``ny`` rows from ``north`` downwards, ``nx`` columns from ``west`` eastwards."""

    res: float = 0.125
    ny: int = 1440
    nx: int = 1440
    north: float = 90.0
    west: float = -90.0

    @property
    def cells(self) -> int:
        return self.ny * self.nx

    def label_lat(self, iy: Column) -> Column:
        return F.lit(self.north) - F.lit(self.res) * iy

    def label_lon(self, ix: Column) -> Column:
        return F.lit(self.west) + F.lit(self.res) * ix

    def centre_lat(self, iy: Column) -> Column:
        return self.label_lat(iy) - F.lit(self.res / 2)

    def centre_lon(self, ix: Column) -> Column:
        return self.label_lon(ix) + F.lit(self.res / 2)

    def nearest_label(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """``(iy, ix)`` of the label nearest a position, clamped to the grid; NULL if missing.

        Ties between two labels go to the larger coordinate.  Positions beyond the
        grid take the edge cell.
        """
        lat, lon = finite(lat), finite(lon)
        missing = lat.isNull() | lon.isNull()
        ix = F.floor((lon - F.lit(self.west)) / F.lit(self.res) + F.lit(0.5))
        iy = F.ceil((F.lit(self.north) - lat) / F.lit(self.res) - F.lit(0.5))
        ix = F.least(F.greatest(ix, F.lit(0)), F.lit(self.nx - 1)).cast("int")
        iy = F.least(F.greatest(iy, F.lit(0)), F.lit(self.ny - 1)).cast("int")
        null = F.lit(None).cast("int")
        return F.when(missing, null).otherwise(iy), F.when(missing, null).otherwise(ix)

    def containing_cell(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """``(iy, ix)`` of the cell whose north-west label is the point's corner; unclamped."""
        lat, lon = finite(lat), finite(lon)
        ix = F.floor((lon - F.lit(self.west)) / F.lit(self.res))
        iy = F.floor((F.lit(self.north) - lat) / F.lit(self.res))
        return iy, ix


def regular_grid(spark: SparkSession, spec: GridSpec = GridSpec()) -> DataFrame:
    """All cells of ``spec``: ``iy, ix, lat, lon`` (labels), generated by Spark, no input read."""
    ids = spark.range(spec.cells)
    iy = F.call_function("div", F.col("id"), F.lit(spec.nx)).cast("int")
    ix = F.pmod(F.col("id"), F.lit(spec.nx)).cast("int")
    return ids.select(iy.alias("iy"), ix.alias("ix")).withColumns(
        {"lat": spec.label_lat(F.col("iy")), "lon": spec.label_lon(F.col("ix"))}
    )


def _xyz(lat: Column, lon: Column, radius: float) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(radius)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)


_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _cube_search(
    src: DataFrame, cells: DataFrame, radius_m: float, earth_radius_m: float, n_points: int,
    broadcast_limit_bytes: int, keep_unmatched: bool = False,
) -> DataFrame:
    """Nearest point within ``radius_m`` for each cell of ``cells`` (``iy, ix``).

    Covered cells only, unless ``keep_unmatched`` (then the others have NULLs).
    """
    edge = float(radius_m)
    located = src.withColumns({
        "bx": F.floor(F.col("sx") / edge), "by": F.floor(F.col("sy") / edge), "bz": F.floor(F.col("sz") / edge),
    })
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    replicated = located.select(
        "source_id", "sx", "sy", "sz", "bx", "by", "bz", F.explode(offsets).alias("o")
    ).select(
        "source_id", "sx", "sy", "sz",
        (F.col("bx") + F.col("o.a")).alias("kx"),
        (F.col("by") + F.col("o.b")).alias("ky"),
        (F.col("bz") + F.col("o.c")).alias("kz"),
    )
    # 27 copies of (id, 3 doubles, 3 longs) per point; the LUT is a bounded input.
    if n_points * len(_OFFSETS) * 64 <= broadcast_limit_bytes:
        replicated = F.broadcast(replicated)
    probes = cells.withColumns({
        "kx": F.floor(F.col("cx") / edge), "ky": F.floor(F.col("cy") / edge), "kz": F.floor(F.col("cz") / edge),
    })
    cand = probes.join(replicated, ["kx", "ky", "kz"], "left" if keep_unmatched else "inner")
    d2 = (F.col("cx") - F.col("sx")) ** 2 + (F.col("cy") - F.col("sy")) ** 2 + (F.col("cz") - F.col("sz")) ** 2
    within = d2 <= F.lit(radius_m * radius_m)
    if keep_unmatched:
        # Cells without a candidate in range keep one row whose struct is NULL.
        cand = cand.select("iy", "ix", F.when(within, F.struct(d2.alias("d2"), F.col("source_id"))).alias("best"))
    else:
        cand = cand.where(within).select("iy", "ix", F.struct(d2.alias("d2"), F.col("source_id")).alias("best"))
    best = cand.groupBy("iy", "ix").agg(F.min("best").alias("best"))
    return best.select("iy", "ix", F.col("best.source_id").alias("source_id"), F.col("best.d2").alias("d2"))


# Area of the Earth a geostationary imager sees, as a share of the whole sphere.
_DISK_SHARE = 0.42


def search_radii(n_points: int, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> tuple[float, ...]:
    """Radii for the exact nearest search: a first pass sized to the point spacing, then ``radius_m``.

    With sparse points (spacing above the radius) one pass at ``radius_m`` is best;
    with dense points most cells find a point within a couple of spacings, and only
    the rest are searched again at the full radius, which keeps candidates per cell
    small.
    """
    if n_points <= 0:
        return (radius_m,)
    spacing = math.sqrt(4 * math.pi * earth_radius_m ** 2 * _DISK_SHARE / n_points)
    first = 2.0 * spacing
    return (first, radius_m) if first < radius_m / 2 else (radius_m,)


def nearest_source_map(
    points: DataFrame,
    spec: GridSpec = GridSpec(),
    radius_m: float = DEFAULT_RADIUS_M,
    earth_radius_m: float = EARTH_RADIUS_M,
    include_uncovered: bool = False,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    radii: tuple[float, ...] | None = None,
) -> DataFrame:
    """For each grid cell, the nearest point of ``points`` within ``radius_m`` of its centre.

    ``points`` needs ``source_id, lat, lon``.  Returns ``iy, ix, source_id, d2`` with
    ``d2`` the squared chord distance in metres; only covered cells unless
    ``include_uncovered`` (then ``source_id`` is NULL for the others).  The search
    runs with increasing ``radii`` (default from :func:`search_radii`); a cell
    matched within a smaller radius keeps that match, which is its nearest point
    overall, and only unmatched cells go on to the next radius, so the result is
    exact whatever the radii.
    """
    spark = points.sparkSession
    px, py, pz = _xyz(F.col("lat"), F.col("lon"), earth_radius_m)
    src = (
        points.select("source_id", finite("lat").alias("lat"), finite("lon").alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("source_id", px.alias("sx"), py.alias("sy"), pz.alias("sz"))
    )
    n_points = points.count()
    radii = tuple(r for r in (radii or search_radii(n_points, radius_m)) if r < radius_m) + (radius_m,)
    cx, cy, cz = _xyz(spec.centre_lat(F.col("iy")), spec.centre_lon(F.col("ix")), earth_radius_m)
    cells = regular_grid(spark, spec).select("iy", "ix", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
    found = None
    remaining = cells
    for r in radii:
        last = r == radii[-1]
        hit = _cube_search(src, remaining, r, earth_radius_m, n_points, broadcast_limit_bytes,
                           keep_unmatched=last and include_uncovered)
        found = hit if found is None else found.unionByName(hit)
        if not last:
            remaining = remaining.join(hit.select("iy", "ix"), ["iy", "ix"], "left_anti")
    return found


def regrid_nearest(
    points: DataFrame,
    value_cols: list[str],
    spec: GridSpec = GridSpec(),
    radius_m: float = DEFAULT_RADIUS_M,
    fill: float = 0.0,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Every grid cell with the values of the nearest point within ``radius_m`` of its centre.

    ``points`` needs ``source_id, lat, lon`` and the value columns.  Output:
    ``iy, ix, lat, lon`` (labels), ``covered`` and the values; uncovered cells get
    ``fill``, while a covered cell keeps its point's NULLs.
    """
    near = nearest_source_map(points.select("source_id", "lat", "lon"), spec, radius_m, earth_radius_m)
    values = points.select("source_id", *value_cols)
    grid = regular_grid(points.sparkSession, spec)
    # Both joined tables are bounded by the grid and by the point set.
    g = grid.join(near.select("iy", "ix", "source_id"), ["iy", "ix"], "left").join(values, "source_id", "left")
    covered = F.col("source_id").isNotNull()
    return g.select(
        "iy", "ix", "lat", "lon", covered.alias("covered"),
        *[F.when(covered, F.col(c)).otherwise(F.lit(fill)).alias(c) for c in value_cols],
    )


def regrid_average(
    points: DataFrame,
    value_cols: list[str],
    spec: GridSpec = GridSpec(),
) -> DataFrame:
    """Average the points falling in each cell of the full grid (cell = north-west label corner).

    ``points`` needs ``lat, lon`` and the value columns.  Points outside the grid
    are dropped.  Missing values are skipped; a cell without any value for a field
    gets NULL, and empty cells have ``n_points`` 0.
    """
    spark = points.sparkSession
    iy, ix = spec.containing_cell(F.col("lat"), F.col("lon"))
    inside = iy.between(0, spec.ny - 1) & ix.between(0, spec.nx - 1)
    binned = points.select(
        iy.alias("iy"), ix.alias("ix"), *[finite(c).alias(c) for c in value_cols]
    ).where(inside)
    sums = binned.groupBy(F.col("iy").cast("int").alias("iy"), F.col("ix").cast("int").alias("ix")).agg(
        F.count(F.lit(1)).alias("n_points"), *[F.avg(c).alias(c) for c in value_cols]
    )
    return regular_grid(spark, spec).join(sums, ["iy", "ix"], "left").select(
        "iy", "ix", "lat", "lon",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        *value_cols,
    )
