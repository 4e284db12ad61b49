"""Flattening decoded granules into one row per observation, and per-product time rules.

Raw event chunks (L0 and L1B) arrive as one row per granule with, for each of the
four cameras, equal-length arrays named ``<variable>_<camera>_sector``, plus
per-frame arrays that are not per event.  ``explode_event_chunks`` turns them
into one row per event and camera.  Each camera is one branch of a union that
reads only that camera's columns, so selecting cameras prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import NS_PER_MS

SECTORS = ("west", "north", "east", "south")

# Per-event variables of raw event chunks, in output order.
EVENT_VARIABLES = (
    "integration_start_time",
    "integration_frame_index",
    "event_chunk_id",
    "local_frame_index",
    "latitude",
    "longitude",
    "radiance",
    "central_pixel_detector_row",
    "central_pixel_detector_column",
    "preprocessing_filter_probability",
    "rts_noise_filter_probability",
    "ghost_noise_filter_probability",
    "hybrid_filter_probability",
    "jitter_noise_filter_probability",
    "stc_filter_probability",
    "pixel_radiance",
    "pixel_background_radiance",
)

# Per-frame variables: one value per integration frame, not per event.
FRAME_VARIABLES = ("frame_start_time",)

# The six noise-filter probabilities of the L1B quality filter (0 = passed).
FILTER_NAMES = ("preprocessing", "rts_noise", "ghost_noise", "hybrid", "jitter_noise", "stc")
FILTER_COLUMNS = tuple(f"{f}_filter_probability" for f in FILTER_NAMES)

# Time helpers that are redundant once the event time is derived.
FRAME_TIME_HELPERS = ("event_chunk_id", "integration_frame_index", "integration_start_time", "local_frame_index")
OFFSET_TIME_HELPERS = ("epoch_time", "time_offset")


def sector_column(variable: str, sector: str) -> str:
    return f"{variable}_{sector}_sector"


def event_time_from_frames(start_ns: Column | str = "integration_start_time",
                           frame_index: Column | str = "integration_frame_index") -> Column:
    """Frame-end time of an L0/L1B event: ``start + (index + 1)`` milliseconds."""
    start = F.col(start_ns) if isinstance(start_ns, str) else start_ns
    index = F.col(frame_index) if isinstance(frame_index, str) else frame_index
    return start + (index.cast("long") + F.lit(1)) * F.lit(NS_PER_MS)


def event_time_from_offset(epoch: Column | str = "epoch_time", offset: Column | str = "time_offset") -> Column:
    """Time of an event in a flash: ``epoch_time + time_offset``."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    o = F.col(offset) if isinstance(offset, str) else offset
    return e + o


def unpivot_sectors(
    granules: DataFrame,
    variables: tuple[str, ...],
    sectors: tuple[str, ...] = SECTORS,
    keys: tuple[str, ...] = ("granule_name",),
) -> DataFrame:
    """Per-camera variables ``<var>_<camera>_sector`` to long form: one row per granule and camera.

    Output: ``keys``, ``sector`` and one array column per variable (suffix stripped).
    Each camera is a union branch reading only its own columns, so asking for fewer
    cameras prunes the scan.  A missing array becomes an empty one.
    """
    types = {f.name: f.dataType for f in granules.schema.fields}
    branches = []
    for s in sectors:
        cols = [
            F.coalesce(F.col(sector_column(v, s)), F.array().cast(types[sector_column(v, s)])).alias(v)
            for v in variables
        ]
        branches.append(granules.select(*keys, F.lit(s).alias("sector"), *cols))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def explode_event_chunks(
    chunks: DataFrame,
    sectors: tuple[str, ...] = SECTORS,
    variables: tuple[str, ...] | None = None,
    with_time: bool = True,
) -> DataFrame:
    """One row per event: ``granule_name, sector, position``, then the per-event variables.

    ``variables`` defaults to every per-event variable present in ``chunks``.  The
    i-th elements of a camera's arrays form event i; a camera whose arrays are all
    NULL gives no rows; values are not filtered or reordered.  ``time_ns``
    (frame-end time) is added after ``position`` when the frame variables are
    present and ``with_time``.
    """
    present = set(chunks.columns)
    if variables is None:
        variables = tuple(v for v in EVENT_VARIABLES if sector_column(v, sectors[0]) in present)
    # A camera whose arrays are all NULL gives no rows; a single NULL array among
    # present ones gives NULL for that variable.
    long = unpivot_sectors(chunks, variables, sectors)
    zipped = F.arrays_zip(*[F.col(v) for v in variables])
    out = long.select("granule_name", "sector", F.posexplode(zipped).alias("position", "ev"))
    cols = ["granule_name", "sector", F.col("position").cast("int").alias("position")]
    if with_time and "integration_start_time" in variables and "integration_frame_index" in variables:
        cols.append(event_time_from_frames("ev.integration_start_time", "ev.integration_frame_index").alias("time_ns"))
    cols += [F.col(f"ev.{v}").alias(v) for v in variables]
    return out.select(*cols)


def center_radiance(df: DataFrame, columns: tuple[str, ...] = ("pixel_radiance", "pixel_background_radiance")) -> DataFrame:
    """Replace each 3 x 3 radiance window by its centre element ``[1][1]`` (NULL if absent)."""
    return df.withColumns({c: F.get(F.get(F.col(c), 1), 1) for c in columns if c in df.columns})


def drop_filter_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name contains ``filter``."""
    return df.drop(*[c for c in df.columns if "filter" in c])


def drop_time_helpers(df: DataFrame, product: str) -> DataFrame:
    """Drop the time helper variables once the event time exists."""
    if product in ("l0le", "l1ble"):
        return df.drop(*FRAME_TIME_HELPERS)
    if product == "l2lef":
        return df.drop(*OFFSET_TIME_HELPERS)
    return df


def passes_quality(columns: tuple[str, ...] = FILTER_COLUMNS) -> Column:
    """True when every filter probability is exactly 0; NULL or NaN fails."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) == F.lit(0.0), F.lit(False))
    return cond


def filter_quality(df: DataFrame, columns: tuple[str, ...] = FILTER_COLUMNS) -> DataFrame:
    """Keep events that pass all six noise filters."""
    return df.where(passes_quality(columns))
