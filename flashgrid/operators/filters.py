"""Row filters on corrected observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import finite, holds
from flashgrid.operators.products import SECTORS


def filter_period(df: DataFrame, start_ns: int, end_ns: int, time_col: str = "time_ns") -> DataFrame:
    """Keep ``start <= time < end`` (half-open); a NULL time fails.

    The test is wrapped in ``holds`` (same rows) so the optimizer does not derive
    not-NULL predicates for every column the time depends on and copy them,
    expanded, into the scan.
    """
    t = F.col(time_col)
    return df.where(holds((t >= F.lit(start_ns)) & (t < F.lit(end_ns))))


def filter_latlon_box(
    df: DataFrame, box: tuple[float, float, float, float], lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Keep positions inside ``[north, south, west, east]``, edges included.

    Missing (NULL or NaN) coordinates fail; ``west > east`` keeps nothing.
    """
    north, south, west, east = box
    la, lo = finite(lat), finite(lon)
    return df.where(holds(la.between(south, north) & lo.between(west, east)))


def filter_detector_box(
    df: DataFrame,
    box: tuple[int, int, int, int],
    row: str = "central_pixel_detector_row",
    col: str = "central_pixel_detector_column",
) -> DataFrame:
    """Keep events whose central detector pixel lies in ``[row_min, row_max, col_min, col_max]``."""
    r0, r1, c0, c1 = box
    return df.where(holds(F.col(row).between(r0, r1) & F.col(col).between(c0, c1)))


def filter_sectors(df: DataFrame, sectors: tuple[str, ...] = SECTORS, col: str = "sector") -> DataFrame:
    """Keep the chosen cameras."""
    return df.where(F.col(col).isin(list(sectors)))
