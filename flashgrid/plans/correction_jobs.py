"""Jobs on corrected observations: stores, maps, summaries and correction diagnostics.

Every job reads the input tables below ``root`` and returns a DataFrame.  The
observation period is the seven-day campaign ``[2025-07-14, 2025-07-21)`` UTC
unless a caller passes another one.  Maps and summaries also take the root of a saved
daily store, and then correct nothing again.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashgrid.functions import NS_PER_MINUTE, date_of_ns, finite, holds, hour_of_ns, idiv, ns_to_timestamp
from flashgrid.operators.aggregate import Bins, grid_totals, great_circle_km, observation_summary, with_hour
from flashgrid.operators.correction import lookup_shifts
from flashgrid.operators.filters import filter_detector_box, filter_latlon_box, filter_period
from flashgrid.operators.periods import join_periods, parse_periods, slice_by_periods
from flashgrid.plans.pipeline import PRODUCTS, correction_model, corrected_product, raw_dates, raw_rows, to_ns, utc
from flashgrid.session import job_folder
from flashgrid.sources import tables as T
from flashgrid.sources.store import SLICE_HOURS, partitions_between, read_corrected, with_period, write_corrected

SPAN = (utc(2025, 7, 14), utc(2025, 7, 21))


def corrected_rows(spark: SparkSession, root: str, product: str = "l2lfl", span=SPAN, store: str | None = None,
                   granules: str | None = None) -> DataFrame:
    """Corrected rows of ``product`` over ``span``: from a saved daily ``store``, or corrected now.

    They are corrected from the product's table, or from the folder ``granules`` of its files.
    """
    if store:
        last = span[1] - dt.timedelta(microseconds=1)
        rows = read_corrected(spark, store, [product]).where(F.col("period").between(f"{span[0]:%Y%m%d}", f"{last:%Y%m%d}"))
        return filter_period(rows, to_ns(span[0]), to_ns(span[1])).select("product", "period", *PRODUCTS[product].columns)
    model = correction_model(spark, root, dates=raw_dates(*span))
    return corrected_product(spark, root, product, model, span[0], span[1], granules=granules)


def correct_to_store(spark: SparkSession, root: str, product: str, store_root: str | None = None, span=SPAN,
                     granularity: str = "day", granules: str | None = None) -> DataFrame:
    """Correct one product over ``span``, save it partitioned by product and period, read it back.

    ``span`` should cover whole periods (days, or hours or minutes by ``granularity``):
    those it touches are replaced in an existing store.
    """
    store = store_root or job_folder(spark, "corrected-store")
    rows = with_period(corrected_rows(spark, root, product, span, granules=granules), granularity)
    replaced = partitions_between(spark, store, product, *span, granularity)
    write_corrected(rows, store, replaces=replaced, span=span, slice_hours=SLICE_HOURS.get(product, 1))
    cols = ["product", "period", *PRODUCTS[product].columns]
    return read_corrected(spark, store, [product]).select(*cols)


def correct_flashes_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Corrected flashes (l2lfl) of the campaign, saved to a partitioned store and reloaded."""
    return correct_to_store(spark, root, "l2lfl")


def correct_groups_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Corrected groups (l2lgr) of the campaign, saved and reloaded."""
    return correct_to_store(spark, root, "l2lgr")


def correct_flash_events_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Corrected events in flashes (l2lef) from all four cameras, saved and reloaded."""
    return correct_to_store(spark, root, "l2lef")


def correct_l1b_events_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Raw events passing the six noise filters (l1ble), corrected, saved and reloaded."""
    return correct_to_store(spark, root, "l1ble")


def correct_l0_events_to_store(spark: SparkSession, root: str) -> DataFrame:
    """All raw events (l0le) without noise filtering, corrected, saved and reloaded."""
    return correct_to_store(spark, root, "l0le")


def corrected_store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, first and last corrected time per product, from a store holding all five products."""
    store = job_folder(spark, "corrected-store")
    for product in ("l2lfl", "l2lgr", "l2lef", "l1ble", "l0le"):
        write_corrected(corrected_rows(spark, root, product), store)
    return observation_summary(read_corrected(spark, store, columns=["product", "time_ns"]), ["product"])


def accumulation_map_totals(spark: SparkSession, root: str, span=SPAN, store: str | None = None) -> DataFrame:
    """Corrected flashes per 1-degree cell over +/-85 degrees, empty cells included (28,900 rows)."""
    return grid_totals(corrected_rows(spark, root, span=span, store=store), dense=True)


def approx_distinct_flashes_per_cell(spark: SparkSession, root: str, rsd: float = 0.01, span=SPAN, store: str | None = None) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct flash ids per non-empty 1-degree cell."""
    lat_bins = lon_bins = Bins(-85.0, 85.0, 1.0)
    df = corrected_rows(spark, root, span=span, store=store).select(
        lat_bins.index(F.col("latitude")).alias("ky"), lon_bins.index(F.col("longitude")).alias("kx"), "flash_id"
    )
    agg = df.groupBy("ky", "kx").agg(
        F.count(F.lit(1)).alias("total"), F.approx_count_distinct("flash_id", rsd).alias("distinct_flashes")
    ).where(F.col("ky").isNotNull() & F.col("kx").isNotNull())
    return agg.select(
        lat_bins.centre(F.col("ky")).alias("latitude"), lon_bins.centre(F.col("kx")).alias("longitude"),
        "total", F.col("distinct_flashes").cast("long").alias("distinct_flashes"),
    )


def daily_flash_totals_grid(spark: SparkSession, root: str, span=SPAN, store: str | None = None) -> DataFrame:
    """Corrected flashes per UTC day and 1-degree cell, non-empty cells only."""
    df = corrected_rows(spark, root, span=span, store=store).withColumn("day", date_of_ns("time_ns"))
    return grid_totals(df, dense=False, by=["day"])


def flash_density_per_km2(spark: SparkSession, root: str, radius_km: float = 6371.0, span=SPAN, store: str | None = None) -> DataFrame:
    """Mean daily corrected flashes per square kilometre in each non-empty 1-degree cell."""
    t = grid_totals(corrected_rows(spark, root, span=span, store=store), dense=False)
    north = F.radians(F.col("latitude") + 0.5)
    south = F.radians(F.col("latitude") - 0.5)
    area = F.lit(radius_km * radius_km * math.pi / 180.0) * F.abs(F.sin(north) - F.sin(south))
    return t.withColumn("area_km2", area).withColumn(
        "density", F.col("total") / F.col("area_km2") / F.lit((span[1] - span[0]) / dt.timedelta(days=1))
    )


def diurnal_cycle_by_cell(spark: SparkSession, root: str, span=SPAN, store: str | None = None) -> DataFrame:
    """Corrected flashes per 5-degree cell and UTC hour of day."""
    bins = Bins(-85.0, 85.0, 5.0)
    df = corrected_rows(spark, root, span=span, store=store).withColumn("hour", hour_of_ns("time_ns"))
    t = grid_totals(df, lat_bins=bins, lon_bins=bins, dense=False, by=["hour"])
    return t.select("latitude", "longitude", "hour", "total")


def top_flash_cells(spark: SparkSession, root: str, k: int = 20, size: float = 0.25, span=SPAN, store: str | None = None) -> DataFrame:
    """The ``k`` 0.25-degree cells with most corrected flashes: ``rank, south, west, total``."""
    df = corrected_rows(spark, root, span=span, store=store).where(holds(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    cells = df.groupBy(
        F.floor(F.col("latitude") / size).alias("cy"), F.floor(F.col("longitude") / size).alias("cx")
    ).agg(F.count(F.lit(1)).alias("total"))
    top = cells.orderBy(F.desc("total"), F.asc("cy"), F.asc("cx")).limit(k)
    w = Window.orderBy(F.desc("total"), F.asc("cy"), F.asc("cx"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        (F.col("cy") * size).alias("south"),
        (F.col("cx") * size).alias("west"),
        "total",
    )


def hourly_location_map(spark: SparkSession, root: str, span=SPAN, store: str | None = None) -> DataFrame:
    """Every corrected flash with its UTC hour, the data behind an hour-coloured map."""
    return with_hour(corrected_rows(spark, root, span=span, store=store)).select("flash_id", "time_ns", "latitude", "longitude", "hour")


def observation_summary_by_hour(spark: SparkSession, root: str, span=SPAN, store: str | None = None) -> DataFrame:
    """Rows, first and last corrected time per product (flashes, groups, events) and UTC hour."""
    parts = [corrected_rows(spark, root, p, span=span, store=store).select("product", "time_ns") for p in ("l2lfl", "l2lgr", "l2lef")]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("hour", hour_of_ns("time_ns"))
    return observation_summary(df, ["product", "hour"])


def filter_latlon_box_flashes(spark: SparkSession, root: str, box=(20.0, 5.0, 0.0, 15.0), span=SPAN, store: str | None = None) -> DataFrame:
    """Corrected flashes whose corrected position lies in ``[north, south, west, east]``."""
    return filter_latlon_box(corrected_rows(spark, root, span=span, store=store), box)


def filter_detector_box_events(spark: SparkSession, root: str, box=(600, 620, 400, 430), span=SPAN, store: str | None = None) -> DataFrame:
    """Corrected events in flashes whose central detector pixel lies in the row/column box."""
    return filter_detector_box(corrected_rows(spark, root, "l2lef", span=span, store=store), box)


def _looked_up(spark: SparkSession, root: str, product: str) -> DataFrame:
    """Every row of ``product`` with the shifts of its raw position and raw date; no period filter."""
    model = correction_model(spark, root)
    df, raw = raw_rows(spark, root, product)
    return lookup_shifts(df.withColumn("raw_time_ns", raw), model, time_ns="raw_time_ns")


def lookup_shifts_flashes(spark: SparkSession, root: str) -> DataFrame:
    """Each flash with the cell and the three shifts of the grid for its raw date."""
    df = _looked_up(spark, root, "l2lfl")
    return df.select(
        "flash_id", "flash_time", finite("latitude").alias("latitude"), finite("longitude").alias("longitude"),
        "iy", "ix", "covered", "dlat", "dlon", "dtime_ms",
    )


def correction_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per product: rows without position, in uncovered cells, meeting missing shifts, corrected."""
    parts = []
    for p in ("l2lfl", "l2lgr", "l2lef"):
        df = _looked_up(spark, root, p)
        missing = F.col("dlat").isNull() | F.col("dlon").isNull() | F.col("dtime_ms").isNull()
        parts.append(df.select(
            F.lit(p).alias("product"),
            F.col("iy").isNull().alias("no_pos"),
            (F.col("covered") == F.lit(False)).alias("unc"),
            (F.col("covered") & missing).alias("miss"),
        ))
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def n(c):
        return F.sum(F.coalesce(c, F.lit(False)).cast("long"))

    out = df.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("no_pos")).alias("no_position"),
        n(F.col("unc")).alias("uncovered"),
        n(F.col("miss")).alias("missing_shift"),
    )
    return out.withColumn(
        "corrected", F.col("n_rows") - F.col("no_position") - F.col("uncovered") - F.col("missing_shift")
    )


def _corrected_all(spark: SparkSession, root: str, product: str = "l2lfl") -> DataFrame:
    """Every row corrected (no period filter), keeping raw position and shifts."""
    model = correction_model(spark, root)
    df, raw = raw_rows(spark, root, product)
    df = df.withColumns({
        "raw_latitude": finite("latitude"), "raw_longitude": finite("longitude"), "raw_time_ns": raw,
    })
    from flashgrid.operators.correction import correct

    return correct(df, model, F.col("raw_time_ns"), keep_shifts=True)



def parallax_displacement_stats(spark: SparkSession, root: str, radius_km: float = 6371.0) -> DataFrame:
    """Great-circle displacement by parallax correction per 10-degree band of raw latitude."""
    df = _corrected_all(spark, root).where(holds(
        F.col("raw_latitude").isNotNull() & F.col("raw_longitude").isNotNull()
        & F.col("dlat").isNotNull() & F.col("dlon").isNotNull()
    ))
    d = great_circle_km(F.col("raw_latitude"), F.col("raw_longitude"), F.col("latitude"), F.col("longitude"), radius_km)
    df = df.select((F.floor(F.col("raw_latitude") / 10) * 10).cast("int").alias("band"), d.alias("km"))
    return df.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("km").alias("mean_km"), F.max("km").alias("max_km")
    )


def raw_vs_corrected_cell_migration(spark: SparkSession, root: str) -> DataFrame:
    """Per raw 1-degree cell, rows and how many the correction moves into another cell."""
    df = _corrected_all(spark, root).where(holds(
        F.col("raw_latitude").isNotNull() & F.col("raw_longitude").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ))
    rc = (F.floor("raw_latitude"), F.floor("raw_longitude"))
    cc = (F.floor("latitude"), F.floor("longitude"))
    moved = ((rc[0] != cc[0]) | (rc[1] != cc[1])).cast("long")
    return df.groupBy(rc[0].cast("int").alias("lat_cell"), rc[1].cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(moved).alias("moved")
    )


def day_boundary_shifted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flashes the travel-time correction moves into the previous UTC day."""
    df = _corrected_all(spark, root)
    df = df.withColumns({"raw_day": date_of_ns("raw_time_ns"), "day": date_of_ns("time_ns")})
    return df.where(holds(F.col("day") < F.col("raw_day"))).select(
        "flash_id", "granule_name", F.col("raw_time_ns"), "time_ns", "raw_day", "day"
    )


def travel_time_stats_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Light travel time removed from events in flashes, per camera (covered cells only)."""
    df = _looked_up(spark, root, "l2lef").where(holds(F.col("covered") & F.col("dtime_ms").isNotNull()))
    return df.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("dtime_ms").alias("min_ms"),
        F.avg("dtime_ms").alias("mean_ms"), F.max("dtime_ms").alias("max_ms"),
    )


def lightning_jump_cells(
    spark: SparkSession, root: str, min_flashes: int = 10, factor: float = 3.0, history: int = 3, span=SPAN,
    store: str | None = None,
) -> DataFrame:
    """1-degree cells whose flash count in a 10-minute cycle jumps above the previous half hour.

    Counts are aggregated per (cell, cycle) first, so the window runs over at most one
    row per cycle of the span for each cell, however hot the cell is.
    """
    cycle_ns = 10 * NS_PER_MINUTE
    df = corrected_rows(spark, root, span=span, store=store).where(holds(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    counts = df.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"),
        F.floor("longitude").cast("int").alias("lon_cell"),
        idiv(F.col("time_ns"), cycle_ns).alias("cycle"),
    ).agg(F.count(F.lit(1)).alias("flashes"))
    w = Window.partitionBy("lat_cell", "lon_cell").orderBy("cycle").rangeBetween(-history, -1)
    prev = counts.withColumn("previous_mean", F.coalesce(F.sum("flashes").over(w), F.lit(0)) / F.lit(float(history)))
    jumps = prev.where((F.col("flashes") >= min_flashes) & (F.col("flashes") >= F.lit(factor) * F.col("previous_mean")))
    return jumps.select(
        "lat_cell", "lon_cell", ns_to_timestamp(F.col("cycle") * F.lit(cycle_ns)).alias("cycle_start"),
        "flashes", "previous_mean",
    )



def _valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_periods(T.read_table(spark, root, T.PERIOD_REQUESTS))


def slice_by_periods_job(spark: SparkSession, root: str, span=SPAN, store: str | None = None) -> DataFrame:
    """Corrected flashes tagged with every valid requested period holding their corrected time."""
    rows = corrected_rows(spark, root, span=span, store=store).select("flash_id", "granule_name", "time_ns")
    tagged = slice_by_periods(rows, _valid_requests(spark, root))
    return tagged.select("request_id", "flash_id", "granule_name", "time_ns")


def batch_correct_by_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Correct flashes once per valid request in one job, each with the grid of its start date.

    Rows are joined to the requests whose period, widened by the largest travel-time
    shift, holds their raw time; after the exact corrected-time test, each request's rows
    are written below ``out_root`` in a folder named by the request's period.
    """
    from flashgrid.functions import NS_PER_DAY, NS_PER_MS
    from flashgrid.operators.correction import correct

    model = correction_model(spark, root)
    lo_ms, hi_ms = model.travel_bounds_ms
    df, raw = raw_rows(spark, root, "l2lfl")
    # A request's grid is that of its own start, also where the data begin later.
    start_day = F.date_from_unix_date(idiv(F.unix_micros("start"), NS_PER_DAY // 1000).cast("int"))
    req = _valid_requests(spark, root).withColumns({"request_period": F.col("period"), "_date": start_day})
    j = join_periods(df.withColumn("_raw", raw), req, F.col("_raw"), "request_id", "request_period", "_date",
                     before_ns=int(lo_ms * NS_PER_MS) - 1, after_ns=int(hi_ms * NS_PER_MS) + 1)
    out = correct(j, model, F.col("_raw"), lut_date=F.col("_date"))
    out = out.where(holds((F.col("time_ns") >= F.col("_ps")) & (F.col("time_ns") < F.col("_pe"))))
    cols = ["request_id", *PRODUCTS["l2lfl"].columns]
    target = out_root or job_folder(spark, "requests")
    out.select("request_period", *cols).write.mode("overwrite").partitionBy("request_period").parquet(target)
    return spark.read.parquet(target).select(*cols)
