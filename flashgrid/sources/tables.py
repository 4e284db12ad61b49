"""Readers for the decoded product tables and their companions.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return the
raw rows; NaN handling, time derivation and correction are separate operators so
they can be composed and tested on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLASHES = "flashes"
GROUPS = "lightning_groups"
FLASH_EVENTS = "flash_events"
EVENT_CHUNKS = "le_chunks"
FILE_LISTING = "li_files"
ARCHIVES = "li_archives"
LUT_POINTS = "lut_points"
PERIOD_REQUESTS = "period_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root``."""
    return spark.read.parquet(table_path(root, name))


#: The look-up tables' columns.
LUT_COLUMNS = "month int, source_id bigint, lat double, lon double, new_lat_ice double, new_lon_ice double, temporal_shift double"


def write_luts(lut: DataFrame, path: str) -> None:
    """Save look-up tables as a store with one part for each month; months that exist are replaced."""
    names = [c.split()[0] for c in LUT_COLUMNS.split(", ")]
    lut.select(*names).repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def scan_luts(spark: SparkSession, path: str, months: list[int] | None = None) -> DataFrame:
    """Read the monthly look-up tables, only the ``months`` asked for.

    ``path`` is one table, or a store of monthly parts.  Parts of other months aren't
    opened, so these can be damaged or missing.
    """
    df = spark.read.schema(LUT_COLUMNS).parquet(path)
    return df.where(F.col("month").isin(months)) if months else df
