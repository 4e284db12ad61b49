"""Audits of the decoded products: copies, late rows, orphans, consistency and distributions.

These jobs read the raw (uncorrected) tables below ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashgrid.functions import date_of_ns, finite, idiv
from flashgrid.operators.lut import month_bracket_columns
from flashgrid.operators.products import event_time_from_offset
from flashgrid.operators.quality import declared_vs_found, duplicate_granules, late_rows
from flashgrid.sources import tables as T


def _tables(spark: SparkSession, root: str):
    return (
        T.read_table(spark, root, T.FLASHES),
        T.read_table(spark, root, T.GROUPS),
        T.read_table(spark, root, T.FLASH_EVENTS),
    )


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Granules whose rows were delivered more than once, per product table."""
    fl, gr, ev = _tables(spark, root)
    return duplicate_granules(fl, T.FLASHES).unionByName(duplicate_granules(gr, T.GROUPS)).unionByName(
        duplicate_granules(ev, T.FLASH_EVENTS)
    )


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows observed before the start of the granule that carried them, per table and granule."""
    fl, gr, ev = _tables(spark, root)
    return late_rows(fl, F.col("flash_time"), T.FLASHES).unionByName(
        late_rows(gr, F.col("group_time"), T.GROUPS)
    ).unionByName(late_rows(ev, event_time_from_offset(), T.FLASH_EVENTS))


def events_per_flash_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many flashes have each number of distinct delivered events."""
    ev = T.read_table(spark, root, T.FLASH_EVENTS)
    per_flash = ev.select("flash_id", "event_id").distinct().groupBy("flash_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    return per_flash.groupBy("events").agg(F.count(F.lit(1)).alias("flashes"))


def events_seen_by_two_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose events were recorded by more than one camera."""
    ev = T.read_table(spark, root, T.FLASH_EVENTS)
    per_group = ev.groupBy("group_id").agg(
        F.countDistinct("sector").cast("int").alias("sectors"), F.countDistinct("event_id").alias("events")
    )
    return per_group.where(F.col("sectors") > 1)


def flash_duration_histogram(spark: SparkSession, root: str, width_ms: int = 50, cap_ms: int = 1000) -> DataFrame:
    """Distinct flashes per 50 ms duration bucket; durations of a second or more share the top bucket."""
    fl = T.read_table(spark, root, T.FLASHES).select("flash_id", "flash_duration").dropDuplicates(["flash_id"])
    bucket = F.when(F.col("flash_duration") >= cap_ms, F.lit(cap_ms)).otherwise(
        idiv(F.col("flash_duration"), width_ms) * F.lit(width_ms)
    ).cast("int")
    return fl.groupBy(bucket.alias("bucket_ms")).agg(F.count(F.lit(1)).alias("flashes"))


def flash_extent_from_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per flash: distinct groups, time span and raw bounding box of its delivered groups."""
    gr = T.read_table(spark, root, T.GROUPS)
    lat, lon = finite("latitude"), finite("longitude")
    return gr.groupBy("flash_id").agg(
        F.countDistinct("group_id").alias("groups"),
        F.min("group_time").alias("first_time_ns"),
        F.max("group_time").alias("last_time_ns"),
        F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
    )


def flash_group_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Flashes whose declared number of groups differs from the distinct groups delivered."""
    fl, gr, _ = _tables(spark, root)
    return declared_vs_found(fl, gr, "flash_id", "number_of_groups", "group_id")


def group_event_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose declared number of events differs from the distinct events delivered."""
    _, gr, ev = _tables(spark, root)
    return declared_vs_found(gr, ev, "group_id", "number_of_events", "event_id")


def flash_group_time_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Flashes whose time differs from the time of their earliest delivered group."""
    fl, gr, _ = _tables(spark, root)
    first = gr.groupBy("flash_id").agg(F.min("group_time").alias("first_group_time"))
    flashes = fl.groupBy("flash_id").agg(F.first("flash_time").alias("flash_time"))
    j = flashes.join(first, "flash_id", "inner").where(F.col("flash_time") != F.col("first_group_time"))
    return j.select(
        "flash_id", "flash_time", "first_group_time",
        (F.col("flash_time") - F.col("first_group_time")).alias("difference_ns"),
    )


def flash_radiance_check(spark: SparkSession, root: str, tolerance: float = 0.001) -> DataFrame:
    """Flashes whose radiance disagrees with the summed radiance of their distinct groups."""
    fl, gr, _ = _tables(spark, root)
    groups = gr.dropDuplicates(["group_id"]).groupBy("flash_id").agg(
        F.sum("radiance").alias("group_sum"), F.count(F.lit(1)).alias("groups_found")
    )
    flashes = fl.where(F.col("radiance").isNotNull()).groupBy("flash_id").agg(F.first("radiance").alias("radiance"))
    j = flashes.join(groups, "flash_id", "inner")
    bad = F.abs(F.col("radiance") - F.col("group_sum")) > F.lit(tolerance) * F.greatest(
        F.abs(F.col("group_sum")), F.lit(1.0)
    )
    return j.where(bad).select("flash_id", "radiance", "group_sum", "groups_found")


def orphan_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups pointing to a flash absent from the flash product."""
    fl, gr, _ = _tables(spark, root)
    ids = fl.select("flash_id").distinct()
    orphans = gr.join(ids, "flash_id", "left_anti")
    return orphans.groupBy("group_id").agg(
        F.first("flash_id").alias("flash_id"), F.first("granule_name").alias("granule_name")
    )


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Events in flashes pointing to a group or flash absent from those products."""
    fl, gr, ev = _tables(spark, root)
    groups = gr.select("group_id").distinct().withColumn("_g", F.lit(True))
    flashes = fl.select("flash_id").distinct().withColumn("_f", F.lit(True))
    e = ev.select("event_id", "group_id", "flash_id").distinct()
    j = e.join(groups, "group_id", "left").join(flashes, "flash_id", "left")
    j = j.select(
        "event_id", "group_id", "flash_id",
        F.col("_g").isNull().alias("missing_group"), F.col("_f").isNull().alias("missing_flash"),
    ).where(F.col("missing_group") | F.col("missing_flash"))
    return j.groupBy("event_id").agg(
        F.first("group_id").alias("group_id"), F.first("flash_id").alias("flash_id"),
        F.max("missing_group").alias("missing_group"), F.max("missing_flash").alias("missing_flash"),
    )


def sector_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: rows, distinct events, raw time range and distinct detector pixels."""
    ev = T.read_table(spark, root, T.FLASH_EVENTS).withColumn("_t", event_time_from_offset())
    return ev.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("event_id").alias("events"),
        F.min("_t").alias("first_time_ns"),
        F.max("_t").alias("last_time_ns"),
        F.countDistinct("central_pixel_detector_row", "central_pixel_detector_column").alias("pixels"),
    )


def radiance_quantiles_by_product(
    spark: SparkSession, root: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate radiance quantiles per product table (rank error about 1/accuracy)."""
    fl, gr, ev = _tables(spark, root)
    parts = []
    for name, df in ((T.FLASHES, fl), (T.GROUPS, gr), (T.FLASH_EVENTS, ev)):
        r = finite("radiance")
        agg = df.select(r.alias("r")).where(F.col("r").isNotNull()).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("r", list(quantiles), accuracy).alias("v")
        )
        parts.append(agg.select(
            F.lit(name).alias("source_table"),
            F.posexplode("v").alias("i", "value"), "n",
        ).select(
            "source_table",
            F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
            "n", "value",
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_top_pixels(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Detector pixels holding at least ``share`` of all events-in-flashes rows.

    Pixel counts come from a partial/final aggregation (a hot pixel is combined
    map-side), so the counts are exact and the threshold needs one global total.
    """
    ev = T.read_table(spark, root, T.FLASH_EVENTS)
    counts = ev.groupBy(
        "sector",
        F.col("central_pixel_detector_row").alias("row"),
        F.col("central_pixel_detector_column").alias("col"),
    ).agg(F.count(F.lit(1)).alias("approx_rows"))
    n = ev.count()
    return counts.where(F.col("approx_rows") >= F.lit(share * n)).select("sector", "row", "col", "approx_rows")


def month_bracket_dates(spark: SparkSession, root: str, year_wrap: str = "calendar") -> DataFrame:
    """For each raw UTC date holding flashes: the two mid-month anchors, elapsed and span days, weight."""
    fl = T.read_table(spark, root, T.FLASHES)
    dates = fl.select(date_of_ns("flash_time").alias("date")).distinct()
    cols = month_bracket_columns("date", year_wrap)
    return dates.select("date", *[cols[k].alias(k) for k in ("month1", "month2", "elapsed_days", "span_days", "weight")])
