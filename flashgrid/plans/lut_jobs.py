"""Jobs on the monthly look-up tables: blending, regridding, coverage and geometry checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashgrid.functions import finite
from flashgrid.operators.lut import (
    SHIFT_COLUMNS,
    blend,
    geometry_check,
    interpolate_lut,
    lut_shifts,
    month_bracket_columns,
    shared_geometry,
)
from flashgrid.operators.regrid import GridSpec, nearest_source_map, regrid_average, regular_grid
from flashgrid.plans.pipeline import correction_model
from flashgrid.session import job_folder
from flashgrid.sources import tables as T

GRID_DATE = dt.date(2025, 7, 18)


def interpolate_lut_for_date(spark: SparkSession, root: str, date: dt.date = GRID_DATE) -> DataFrame:
    """Per source point, the three shifts blended between the two months around ``date``."""
    return interpolate_lut(T.read_table(spark, root, T.LUT_POINTS), date)


def shifts_for_dates(spark: SparkSession, luts: str, dates: DataFrame) -> DataFrame:
    """The monthly shifts that the days in ``dates`` (one DATE column) need, from the store ``luts`` of monthly parts.

    One row per month and source point, neither blended nor regridded.  Other months' parts
    aren't opened.
    """
    both = month_bracket_columns(F.col(dates.columns[0]))
    months = dates.select(F.explode(F.array(both["month1"], both["month2"])).alias("month")).where("month IS NOT NULL").distinct()
    table = T.scan_luts(spark, luts, sorted(row.month for row in months.collect()) or [0])
    return table.select(
        "month", "source_id", "lat", "lon", (finite("new_lat_ice") - finite("lat")).alias("dlat"),
        (finite("new_lon_ice") - finite("lon")).alias("dlon"), finite("temporal_shift").alias("dtime_ms"))


def _grid_with_sources(spark: SparkSession, root: str, spec: GridSpec) -> DataFrame:
    """Every grid cell with its nearest source's monthly arrays (NULL source when uncovered)."""
    model = correction_model(spark, root, spec)
    grid = regular_grid(spark, spec)
    cells = grid.join(model.cells_side(), ["iy", "ix"], "left")
    return cells.join(model.sources_side().drop("lat", "lon"), "source_id", "left")


def correction_grid_for_date(
    spark: SparkSession, root: str, date: dt.date = GRID_DATE, spec: GridSpec = GridSpec(), year_wrap: str = "calendar"
) -> DataFrame:
    """The regular correction grid blended for ``date``: every cell, covered or filled with 0."""
    b = month_bracket_columns(F.lit(date), year_wrap)
    g = _grid_with_sources(spark, root, spec)
    covered = F.col("source_id").isNotNull()
    out = {"covered": covered}
    for n in SHIFT_COLUMNS:
        arr = F.col(f"{n}_by_month")
        v = blend(F.element_at(arr, b["month1"]), F.element_at(arr, b["month2"]), b["elapsed_days"], b["span_days"])
        out[n] = F.when(covered, v).otherwise(F.lit(0.0))
    return g.withColumns(out).select("iy", "ix", "lat", "lon", "covered", *SHIFT_COLUMNS)


def monthly_grids(spark: SparkSession, root: str, spec: GridSpec = GridSpec()) -> DataFrame:
    """All twelve monthly grids with unblended values: one row per month and cell."""
    lut = T.read_table(spark, root, T.LUT_POINTS)
    if shared_geometry(lut):
        g = _grid_with_sources(spark, root, spec)
        covered = F.col("source_id").isNotNull()
        zipped = F.arrays_zip(*[F.col(f"{n}_by_month").alias(n) for n in SHIFT_COLUMNS])
        g = g.select(
            "iy", "ix", "lat", "lon", covered.alias("covered"),
            F.posexplode(F.when(covered, zipped).otherwise(F.array_repeat(F.struct(*[F.lit(0.0).alias(n) for n in SHIFT_COLUMNS]), 12))).alias("pos", "v"),
        )
        return g.select(
            (F.col("pos") + 1).cast("int").alias("month"), "iy", "ix", "lat", "lon", "covered",
            *[F.col(f"v.{n}").alias(n) for n in SHIFT_COLUMNS],
        )
    # Months differ in geometry: search each month's own points.
    shifts = lut_shifts(lut)
    months = []
    for m in range(1, 13):
        pts = shifts.where(F.col("month") == m).dropDuplicates(["source_id"])
        near = nearest_source_map(pts.select("source_id", "lat", "lon"), spec)
        g = regular_grid(spark, spec).join(near, ["iy", "ix"], "left").join(
            pts.drop("lat", "lon", "month"), "source_id", "left"
        )
        covered = F.col("d2").isNotNull()
        months.append(g.select(
            F.lit(m).alias("month"), "iy", "ix", "lat", "lon", covered.alias("covered"),
            *[F.when(covered, F.col(n)).otherwise(F.lit(0.0)).alias(n) for n in SHIFT_COLUMNS],
        ))
    out = months[0]
    for g in months[1:]:
        out = out.unionByName(g)
    return out


def build_monthly_correction_grids(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Regrid all twelve monthly LUTs once and store them as Parquet partitioned by month."""
    store = store_root or job_folder(spark, "monthly-grids")
    monthly_grids(spark, root).write.mode("overwrite").partitionBy("month").parquet(store)
    return spark.read.parquet(store).select(
        F.col("month").cast("int").alias("month"), "iy", "ix", "lat", "lon", "covered", *SHIFT_COLUMNS
    )


def lut_coverage_by_month(spark: SparkSession, root: str, spec: GridSpec = GridSpec()) -> DataFrame:
    """Per month: cells, covered cells, covered cells with missing position or time shifts, uncovered."""
    model = correction_model(spark, root, spec)
    per_source = model.cells.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_cells"))
    zipped = F.arrays_zip(*[F.col(f"{n}_by_month").alias(n) for n in SHIFT_COLUMNS])
    vals = model.sources.select("source_id", F.posexplode(zipped).alias("pos", "v")).select(
        "source_id", (F.col("pos") + 1).cast("int").alias("month"), "v.*"
    )
    j = per_source.join(vals, "source_id")
    agg = j.groupBy("month").agg(
        F.sum("n_cells").alias("covered"),
        F.sum(F.when(F.col("dlat").isNull() | F.col("dlon").isNull(), F.col("n_cells")).otherwise(0)).alias(
            "missing_position_shift"
        ),
        F.sum(F.when(F.col("dtime_ms").isNull(), F.col("n_cells")).otherwise(0)).alias("missing_time_shift"),
    )
    cells = F.lit(spec.cells).cast("long")
    return agg.select(
        "month", cells.alias("cells"), F.col("covered").cast("long").alias("covered"),
        F.col("missing_position_shift").cast("long").alias("missing_position_shift"),
        F.col("missing_time_shift").cast("long").alias("missing_time_shift"),
        (cells - F.col("covered")).cast("long").alias("uncovered"),
    )


def lut_month_geometry_check(spark: SparkSession, root: str) -> DataFrame:
    """Per source point: months, rows, position variants and whether all twelve months agree."""
    return geometry_check(T.read_table(spark, root, T.LUT_POINTS))


def regrid_average_lut(spark: SparkSession, root: str, month: int = 7, spec: GridSpec = GridSpec()) -> DataFrame:
    """Average of the LUT points falling in each 0.125-degree cell for one month (all cells)."""
    shifts = lut_shifts(T.read_table(spark, root, T.LUT_POINTS)).where(F.col("month") == month)
    return regrid_average(shifts, list(SHIFT_COLUMNS), spec)
