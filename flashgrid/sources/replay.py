"""Reading a corrected store in time order without sorting it as a whole.

The stored rows are cut into short ranges of time with about equal numbers of rows, and
partition ``k`` of the result reads range ``k`` of all products.  Files of the store are
sorted by time, so a task skips what lies outside its range and sorts only its own rows.
Nothing is shuffled.  On a store in any other order the result is the same, but slower.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashgrid.functions import ns_to_timestamp
from flashgrid.sources.granules import arrow_type
from flashgrid.sources.store import PARTITION_COLUMNS, read_corrected, stored_partitions


def time_ranges(rows: DataFrame, rows_per_range: int) -> list[tuple[int, int]]:
    """Ranges ``[low, high)`` of ``time_ns`` that hold all rows with a time, about equally many each."""
    count, first, last = rows.agg(F.count("time_ns"), F.min("time_ns"), F.max("time_ns")).first()
    if not count:
        return []
    parts = -(-count // rows_per_range)
    shares = [k / parts for k in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("time_ns", shares, 10 * parts)).first()[0] if shares else []
    return list(pairwise(sorted({first, *cuts, last + 1})))


def read_in_time_order(spark: SparkSession, store_root: str, products: list[str], rows_per_range: int = 500_000) -> DataFrame:
    """The saved rows of several products as one table in ascending ``time_ns``, repeated rows kept.

    It has every column of any of the products; those that a row's product doesn't have are
    NULL.  Rows without a time come first.  Rows of equal time share a task, whatever their
    number.  The order holds when the rows are collected or written, and until a shuffle.
    """
    stored = read_corrected(spark, store_root, products)
    ranges = time_ranges(stored, rows_per_range)
    untimed = stored.where("time_ns IS NULL")
    if not ranges:
        return untimed
    files, root = fs.FileSystem.from_uri(store_root)
    current = {f"product={p.product}/period={p.period}/part={p.part}" for p in stored_partitions(spark, store_root).collect() if p.product in products}
    paths = [fs.FileSystem.from_uri(uri)[1] for uri in stored.inputFiles() if "/".join(uri.split("/")[-4:-1]) in current]
    # The time as a timestamp follows from time_ns, so it isn't read.
    fields = [f for f in stored.schema if f.name != "time"]
    schema = pa.schema([(f.name, arrow_type(f.dataType)) for f in fields])
    layout = ds.partitioning(pa.schema([(c, pa.string()) for c in PARTITION_COLUMNS]), flavor="hive")
    # The paths are what Spark's own scan of the store sends to its tasks, too.
    shared = spark.sparkContext.broadcast((files, root, paths, ranges))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root, paths, ranges = shared.value
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            low, high = ranges[number]
            time = ds.field("time_ns")
            rows = ds.dataset(paths, schema, "parquet", files, layout, root).to_table(filter=(time >= low) & (time < high))
            yield from rows.sort_by("time_ns").to_batches(max_chunksize=10_000)

    ordered = spark.range(0, len(ranges), 1, len(ranges)).mapInArrow(read, T.StructType(fields))
    return untimed.unionByName(ordered.withColumn("time", ns_to_timestamp("time_ns")))
