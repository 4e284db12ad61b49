"""Gridded totals and summaries.

Binning is arithmetic on each row, so every aggregation is one partial (map-side)
and one final hash aggregation keyed by a small cell key; dense outputs join the
counts to a generated grid whose size is fixed by the bin parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashgrid.functions import hour_of_ns


@dataclass(frozen=True)
class Bins:
    """Bins of width ``reso`` from ``lo``; the last bin is closed and may overshoot ``hi``.

    Edges are ``lo + i * step`` with ``step = (lo + reso) - lo`` and as many edges as
    an evenly spaced range from ``lo`` to ``hi + reso`` holds, so the bins are
    exactly those of a histogram over such a range, rounding included.
    """

    lo: float
    hi: float
    reso: float

    @property
    def step(self) -> float:
        return (self.lo + self.reso) - self.lo

    @property
    def n(self) -> int:
        return int(math.ceil((self.hi + self.reso - self.lo) / self.reso)) - 1

    @property
    def top(self) -> float:
        return self.lo + self.n * self.step

    def edge(self, k: Column) -> Column:
        return F.lit(self.lo) + k.cast("double") * F.lit(self.step)

    def index(self, x: Column) -> Column:
        """Bin index of ``x``, or NULL when missing or outside ``[lo, top]``.

        ``floor`` of the scaled value is off by at most one near an edge, so one
        comparison with each neighbouring edge settles it.  NaN compares above every
        number in Spark, so it fails the range test like NULL does.
        """
        k0 = F.floor((x - F.lit(self.lo)) / F.lit(self.step))
        k = k0 - (self.edge(k0) > x).cast("long") + (self.edge(k0 + 1) <= x).cast("long")
        inside = (x >= F.lit(self.lo)) & (x <= F.lit(self.top))
        return F.when(inside, F.least(k, F.lit(self.n - 1)).cast("int"))

    def centre(self, k: Column) -> Column:
        return F.lit(self.lo) + (k.cast("double") + F.lit(0.5)) * F.lit(self.reso)


DEFAULT_LAT_BINS = Bins(-85.0, 85.0, 1.0)
DEFAULT_LON_BINS = Bins(-85.0, 85.0, 1.0)


def grid_totals(
    df: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    lat_bins: Bins = DEFAULT_LAT_BINS,
    lon_bins: Bins = DEFAULT_LON_BINS,
    dense: bool = True,
    by: list[str] | None = None,
) -> DataFrame:
    """Count rows per cell, labelled by cell centre: ``[*by], latitude, longitude, total``.

    Rows with a missing position or outside the bins are not counted.  ``dense``
    includes empty cells (only without ``by``); the dense grid is generated by Spark
    with ``n_lat * n_lon`` rows.
    """
    by = by or []
    keyed = df.select(*by, lat_bins.index(F.col(lat)).alias("ky"), lon_bins.index(F.col(lon)).alias("kx"))
    # Rows outside the bins fall in NULL groups, dropped after the (map-side combined)
    # aggregation; filtering first would repeat the bin expressions in the filter.
    counts = keyed.groupBy(*by, "ky", "kx").agg(F.count(F.lit(1)).alias("total")).where(
        F.col("ky").isNotNull() & F.col("kx").isNotNull()
    )
    if dense and not by:
        spark: SparkSession = df.sparkSession
        cells = spark.range(lat_bins.n * lon_bins.n).select(
            F.call_function("div", F.col("id"), F.lit(lon_bins.n)).cast("int").alias("ky"),
            F.pmod(F.col("id"), F.lit(lon_bins.n)).cast("int").alias("kx"),
        )
        # Both sides hold at most n_lat * n_lon rows.
        counts = cells.join(F.broadcast(counts), ["ky", "kx"], "left").withColumn(
            "total", F.coalesce(F.col("total"), F.lit(0)).cast("long")
        )
    return counts.select(
        *by,
        lat_bins.centre(F.col("ky")).alias("latitude"),
        lon_bins.centre(F.col("kx")).alias("longitude"),
        F.col("total").cast("long").alias("total"),
    )


def observation_summary(df: DataFrame, keys: list[str] | None = None, time_col: str = "time_ns") -> DataFrame:
    """Row count with first and last time, overall or per key: ``n_rows, first_time_ns, last_time_ns``."""
    keys = keys or []
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(time_col).alias("first_time_ns"),
        F.max(time_col).alias("last_time_ns"),
    )


def with_hour(df: DataFrame, time_col: str = "time_ns", name: str = "hour") -> DataFrame:
    """Add the UTC hour of day (0..23) of a nanosecond time."""
    return df.withColumn(name, hour_of_ns(time_col))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Haversine great-circle distance in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlam / 2) ** 2
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
