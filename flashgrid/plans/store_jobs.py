"""Maintenance of the corrected store: reprocessing a day and merging late granules.

Both jobs recompute only the rows concerned and replace only the store
partitions concerned, whether batch jobs or streams wrote them.  A stream must have
taken in the files that a maintenance job reads, or it adds their rows again.  The replacement rows
are checkpointed first, so the write never reads from the partitions it replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashgrid.functions import holds, timestamp_to_ns
from flashgrid.plans.pipeline import PRODUCTS, correction_model, corrected_product, raw_dates, utc
from flashgrid.session import checkpoint_root
from flashgrid.sources import tables as T
from flashgrid.sources.catalog import granule_catalog
from flashgrid.sources.store import SLICE_HOURS, partitions_between, read_corrected, stored_partitions, write_corrected


def reprocess_day(spark: SparkSession, root: str, store_root: str, day: dt.date, product: str = "l2lfl") -> DataFrame:
    """Recompute one UTC day of a product and replace only that day's partition.

    The day holds every row whose corrected time falls on it, including rows
    recorded just after the next midnight and late rows, whichever later granule carries
    them.  A day without rows is emptied.  Returns the rows written.
    """
    start = utc(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    model = correction_model(spark, root, dates=raw_dates(start, end))
    rows = corrected_product(spark, root, product, model, start, end, granules_until=utc(9999, 1, 1))
    checkpoint_root(spark)
    rows = rows.checkpoint()
    write_corrected(rows, store_root, replaces=partitions_between(spark, store_root, product, start, end).checkpoint(),
                    span=(start, end), slice_hours=SLICE_HOURS.get(product, 1))
    return rows


def late_granules(spark: SparkSession, root: str, pattern: str = "LI-2-LFL-", delay_hours: float = 1.0) -> DataFrame:
    """Local data granules whose created stamp is more than ``delay_hours`` after their end."""
    cat = granule_catalog(T.read_table(spark, root, T.FILE_LISTING))
    late = cat.where(
        F.col("valid") & (F.col("store") == "local") & (F.col("kind") == "BODY") & F.col("file_name").contains(pattern)
        & (timestamp_to_ns("created") > timestamp_to_ns("end") + F.lit(int(delay_hours * 3600e9)))
    )
    return late.select(F.col("file_name").alias("granule_name")).distinct()


def merge_granules(
    spark: SparkSession, root: str, store_root: str, granules: DataFrame, product: str = "l2lfl",
    span: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """Replace all stored rows of the given granules by their freshly corrected rows.

    Only partitions that receive new rows or hold old rows of those granules are
    rewritten; running the merge again changes nothing.  Returns the merged rows.
    """
    model = correction_model(spark, root)
    names = granules.select("granule_name").distinct()
    start, end = span if span else (None, None)
    new = corrected_product(spark, root, product, model, start, end).join(names, "granule_name", "left_semi")
    if span is None:
        new = new.where(holds(F.col("time_ns").isNotNull()))
    cols = ["product", "period", *PRODUCTS[product].columns]
    new = new.select(*cols)
    stored = read_corrected(spark, store_root, [product]).select(*cols)
    touched = (
        new.select("product", "period")
        .unionByName(stored.join(names, "granule_name", "left_semi").select("product", "period"))
        .distinct()
    )
    checkpoint_root(spark)
    replaced = stored_partitions(spark, store_root).join(touched, ["product", "period"], "left_semi").checkpoint()
    kept = stored.join(touched, ["product", "period"], "left_semi").join(names, "granule_name", "left_anti").select(*cols)
    merged = kept.unionByName(new).checkpoint()
    write_corrected(merged, store_root, replaces=replaced)
    return merged
