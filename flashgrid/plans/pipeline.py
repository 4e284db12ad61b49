"""Read, correct and shape each product as one lazy plan.

Order matters and follows the product definitions: flatten and derive raw time,
apply the quality filter (L1B) before its columns are dropped, look all shifts up
at the raw position, correct, then filter the period on corrected time.  Granule
files are selected by raw time, so the selection is widened by the largest time
shift a row can receive; the exact period test runs after correction.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashgrid.functions import NS_PER_MS, parse_stamp, period_key
from flashgrid.operators.correction import CorrectionModel, build_correction_model, correct
from flashgrid.operators.filters import filter_detector_box, filter_latlon_box, filter_period, filter_sectors
from flashgrid.operators.lut import months_for_dates
from flashgrid.operators.products import (
    FILTER_COLUMNS,
    SECTORS,
    center_radiance,
    drop_filter_columns,
    drop_time_helpers,
    event_time_from_offset,
    explode_event_chunks,
    filter_quality,
)
from flashgrid.operators.regrid import GridSpec
from flashgrid.sources import tables as T
from flashgrid.sources.catalog import granule_catalog, require_granules, select_granules, stamps
from flashgrid.sources.granules import scan_granules
from flashgrid.sources.store import stored_columns

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Product:
    key: str            # product key in the store (partition value)
    table: str          # input table of decoded rows
    pattern: str        # substring of its granule file names
    columns: tuple      # output columns after product and period


RAW_EVENT_COLUMNS = stored_columns("l0le")

PRODUCTS = {
    "l2lfl": Product("l2lfl", T.FLASHES, "LI-2-LFL-", stored_columns("l2lfl")),
    "l2lgr": Product("l2lgr", T.GROUPS, "LI-2-LGR-", stored_columns("l2lgr")),
    "l2lef": Product("l2lef", T.FLASH_EVENTS, "LI-2-LEF-", stored_columns("l2lef")),
    "l1ble": Product("l1ble", T.EVENT_CHUNKS, "LI-1B-LE-", RAW_EVENT_COLUMNS),
    "l0le": Product("l0le", T.EVENT_CHUNKS, "LI-1B-LE-", RAW_EVENT_COLUMNS),
}

STORE_PREFIX = ("product", "period")


def utc(y: int, m: int, d: int, hh: int = 0, mm: int = 0, ss: int = 0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def to_ns(t: dt.datetime) -> int:
    t = t if t.tzinfo else t.replace(tzinfo=UTC)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1_000


def prepare_rows(df: DataFrame, product: str, sectors: tuple[str, ...] = SECTORS, keep_filters: bool = False,
                 keep_windows: bool = False) -> tuple[DataFrame, Column]:
    """Shape decoded input rows (a table or a stream) of a product and return their raw-time expression.

    Flashes and groups carry their own time; events in flashes add epoch and
    offset; raw event chunks are flattened per camera.  L1B keeps only events that
    pass the six noise filters, before any filter column is dropped.  ``keep_filters``
    keeps the filter columns of raw events, ``keep_windows`` their 3 x 3 windows.
    """
    if product == "l2lfl":
        return df, F.col("flash_time")
    if product == "l2lgr":
        return df, F.col("group_time")
    if product == "l2lef":
        df = filter_sectors(df, sectors).withColumn("_raw_time", event_time_from_offset())
        return drop_time_helpers(df, "l2lef"), F.col("_raw_time")
    if product in ("l1ble", "l0le"):
        ev = explode_event_chunks(df, sectors).drop("position").withColumnRenamed("time_ns", "_raw_time")
        if product == "l1ble":
            ev = filter_quality(ev)
        ev = ev if keep_filters else drop_filter_columns(ev)
        ev = ev if keep_windows else center_radiance(ev)
        return drop_time_helpers(ev, product), F.col("_raw_time")
    raise ValueError(f"unknown product {product!r}")


def raw_rows(spark: SparkSession, root: str, product: str, sectors: tuple[str, ...] = SECTORS) -> tuple[DataFrame, Column]:
    """Decoded rows of a product's input table below ``root`` with their raw-time expression."""
    if product not in PRODUCTS:
        raise ValueError(f"unknown product {product!r}")
    return prepare_rows(T.read_table(spark, root, PRODUCTS[product].table), product, sectors)


def store_rows(df: DataFrame, raw: Column, product: str, model: CorrectionModel,
               start: dt.datetime | None = None, end: dt.datetime | None = None,
               lut_date: dt.date | None = None, keep_shifts: bool = False) -> DataFrame:
    """Correct prepared rows and shape them as store rows: ``product, period`` then the product's columns.

    With a period, only rows whose corrected time lies in ``[start, end)`` remain.
    Works on tables and streams alike (the correction is stateless).
    """
    out = correct(df, model, raw, lut_date=lut_date, keep_shifts=keep_shifts)
    if start is not None and end is not None:
        out = filter_period(out, to_ns(start), to_ns(end))
    extra = ["iy", "ix", "covered", "dlat", "dlon", "dtime_ms"] if keep_shifts else []
    return out.select(
        F.lit(product).alias("product"), period_key("time_ns").alias("period"),
        *PRODUCTS[product].columns, *extra,
    )


def selected_granule_rows(
    spark: SparkSession, root: str, product: str, df: DataFrame, start: dt.datetime, end: dt.datetime, pad_ms: tuple[float, float]
) -> DataFrame:
    """Keep rows of the local BODY granules overlapping the period widened by the time shifts."""
    listing = T.read_table(spark, root, T.FILE_LISTING)
    lo = start + dt.timedelta(milliseconds=pad_ms[0])
    hi = end + dt.timedelta(milliseconds=pad_ms[1])
    selected = select_granules(granule_catalog(listing), PRODUCTS[product].pattern, lo, hi, ordered=False)
    # The key is a computed copy of the name, so the optimizer does not infer the
    # listing's parsing predicates (regular expressions, stamp parsing) onto the
    # observation side and evaluate them for every row.  Spark broadcasts the small
    # selection when its size estimate allows.
    names = selected.select(F.concat(F.col("file_name"), F.lit("")).alias("_granule"))
    return df.join(names, df["granule_name"] == names["_granule"], "left_semi")


def corrected_product(
    spark: SparkSession,
    root: str,
    product: str,
    model: CorrectionModel,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    sectors: tuple[str, ...] = SECTORS,
    select_files: bool = True,
    granules_until: dt.datetime | None = None,
    lut_date: dt.date | None = None,
    keep_shifts: bool = False,
    granules: str | None = None,
) -> DataFrame:
    """Corrected rows of ``product`` whose corrected time lies in ``[start, end)``.

    Without a period every row is returned (NULL times included).  Output columns:
    ``product, period`` then the product's columns (and the shifts if asked).  With
    ``granules``, a folder of granule files, only the period's files are opened; otherwise
    the rows come from the product's table, and the file listing says which to take.
    """
    lo_ms, hi_ms = model.travel_bounds_ms
    if granules:
        if start is None or end is None:
            raise ValueError("reading granule files needs a period")
        until = (granules_until or end) + dt.timedelta(milliseconds=hi_ms)
        files = scan_granules(spark, granules, PRODUCTS[product].pattern, start + dt.timedelta(milliseconds=lo_ms), until)
        df, raw = prepare_rows(files, product, sectors)
    else:
        df, raw = raw_rows(spark, root, product, sectors)
    if start is not None and end is not None:
        if select_files and not granules:
            # Rows can be older than the granule that carries them; a caller who wants all of
            # them selects granules beyond the period's end.
            df = selected_granule_rows(spark, root, product, df, start, granules_until or end, (lo_ms, hi_ms))
        # Raw-time pre-filter: corrected = raw - shift with shift in [lo, hi] ms.
        s_ns, e_ns = to_ns(start), to_ns(end)
        df = df.where((raw >= F.lit(s_ns + int(lo_ms * NS_PER_MS) - 1)) & (raw < F.lit(e_ns + int(hi_ms * NS_PER_MS) + 1)))
    return store_rows(df, raw, product, model, start, end, lut_date, keep_shifts)


_MODELS: dict[tuple, CorrectionModel] = {}
_CELL_MAPS: dict[int, dict] = {}


def raw_dates(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """The UTC dates of the raw times that correction moves into ``[start, end)``."""
    # Light travels for less than a second, so raw times end that much later.
    last = (end + dt.timedelta(seconds=1)).date()
    return [start.date() + dt.timedelta(days=k) for k in range((last - start.date()).days + 1)]


def correction_model(spark: SparkSession, root: str, spec: GridSpec = GridSpec(), dates: list[dt.date] | None = None,
                     luts: str | None = None, **kw) -> CorrectionModel:
    """The correction model of the LUT table below ``root``, built once per session.

    Building regrids the LUT geometry (one pass over the grid) and checkpoints the
    two small result tables into the session's checkpoint folder; later jobs of the
    same session and LUT files reuse them, as stored correction grids would be.
    With ``dates`` it serves these dates alone and reads only the months that they need;
    ``luts`` is a store of monthly parts (see ``write_luts``) to read instead of the table.
    """
    months = months_for_dates(dates) if dates else None
    source = luts or T.table_path(root, T.LUT_POINTS)
    files = () if luts else tuple(sorted(spark.read.parquet(source).inputFiles()))
    key = (id(spark._jsparkSession), source, files, spec, tuple(months or ()), tuple(sorted(kw.items())))
    # A model of all months, if there is one already, serves any dates.
    model = _MODELS.get(key) or _MODELS.get((*key[:4], (), key[5]))
    if model is None:
        maps = _CELL_MAPS.setdefault(key[0], {})
        model = build_correction_model(T.scan_luts(spark, source, months), spec, months=months, cell_maps=maps, **kw)
        _MODELS[key] = model
    return model


def clear_model_cache() -> None:
    """Forget session-level correction models (the checkpointed files stay in place)."""
    _MODELS.clear()
    _CELL_MAPS.clear()


def load_raw_events(
    spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime, product: str = "l0le",
    sectors: tuple[str, ...] = SECTORS, detector_box: tuple[int, int, int, int] | None = None,
    latlon_box: tuple[float, float, float, float] | None = None, keep_filters: bool = False, keep_windows: bool = False,
    lut_date: dt.date | None = None, luts: str | None = None,
) -> DataFrame:
    """Corrected raw events of ``[start, end)`` in time order, whichever granule carries them.

    ``detector_box`` is ``[row_min, row_max, col_min, col_max]``, ``latlon_box`` is
    ``[north, south, west, east]`` on corrected positions.  With ``lut_date`` one grid serves
    all rows.  Only the look-up months that ``lut_date`` or the period's days need are read, from
    the monthly store ``luts`` if given.  Granules that ended before the period are not
    flattened; without any granule in the period this is a ``FileNotFoundError``.
    """
    model = correction_model(spark, root, dates=[lut_date] if lut_date else raw_dates(start, end), luts=luts)
    low, high = model.travel_bounds_ms
    found = stamps(F.col("granule_name"))
    first, last = (parse_stamp(F.get(found, k)) for k in (1, 2))
    reaches = last >= F.lit(start + dt.timedelta(milliseconds=low))
    chunks = T.read_table(spark, root, PRODUCTS[product].table)
    require_granules(chunks.select("granule_name").where(reaches & (first < F.lit(end))), f"{start} to {end}")
    # A name without stamps says nothing about its events, so these are read.
    df, raw = prepare_rows(chunks.where(F.coalesce(reaches, F.lit(True))), product, sectors, keep_filters, keep_windows)
    df = df.where((raw >= to_ns(start) + int(low * NS_PER_MS) - 1) & (raw < to_ns(end) + int(high * NS_PER_MS) + 1))
    if detector_box:
        df = filter_detector_box(df, detector_box)
    out = filter_period(correct(df, model, raw, lut_date=lut_date), to_ns(start), to_ns(end))
    if latlon_box:
        out = filter_latlon_box(out, latlon_box)
    columns = list(RAW_EVENT_COLUMNS)
    if keep_filters:
        at = columns.index("pixel_radiance")
        columns[at:at] = FILTER_COLUMNS
    return out.select(*columns).orderBy("time_ns")
