"""The corrected store: Parquet partitioned by ``product``, ``period`` (UTC day ``yyyyMMdd``) and ``part``.

``part`` is ``base`` for batch jobs and names the micro-batch for streams, so a repeated
micro-batch replaces its own files.  Writes replace only the partitions they contain
(dynamic partition overwrite) and those named to be replaced, so reprocessing one day
leaves every other day's files untouched.  Spark can't write an empty partition: one that
is replaced gets a placeholder, a row without a time, which ``read_corrected`` leaves out.

The many small parts of a stream are merged into one for each period (``merge_parts``).  A
merge first writes a new part, which nobody reads yet, and then adds one file to the log
``_merges``, which names the parts that the new one stands for.  From that moment readers
take the new part instead, so they find each row once, before, during and after.  Files
that were replaced stay, for readers that still have them open; ``replaced_parts`` lists them.

A batch job that knows its period deals the rows to tasks by slices of time, so the files of
a partition follow each other in time and don't overlap; no task holds a whole day of events.
Row groups are small: whoever wants a few minutes of a day skips the rest of the file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashgrid.functions import NS_PER_HOUR, NS_PER_MINUTE, hour_of_ns, idiv, period_key

#: What each product's rows hold in the store, beside the partition columns.
STORED_COLUMNS = {
    "l2lfl": """flash_id bigint, granule_name string, time_ns bigint, time timestamp, latitude double, longitude double, radiance double,
        flash_duration int, flash_footprint double, number_of_groups int, number_of_events int, flash_filter_confidence double""",
    "l2lgr": """group_id bigint, flash_id bigint, granule_name string, time_ns bigint, time timestamp, latitude double, longitude double,
        radiance double, number_of_events int, group_filter_confidence double""",
    "l2lef": """event_id bigint, granule_name string, sector string, time_ns bigint, time timestamp, latitude double, longitude double,
        radiance double, central_pixel_detector_row int, central_pixel_detector_column int, group_id bigint, flash_id bigint""",
}
STORED_COLUMNS["l1ble"] = STORED_COLUMNS["l0le"] = """granule_name string, sector string, time_ns bigint, time timestamp, latitude double,
    longitude double, radiance double, central_pixel_detector_row int, central_pixel_detector_column int, pixel_radiance double,
    pixel_background_radiance double"""

#: Hours of one slice, by how many rows a product has in a day: millions of flashes, tens of millions of groups, more events.
SLICE_HOURS = {"l2lfl": 24, "l2lgr": 4}
ROW_GROUP_BYTES = 16 << 20


def stored_columns(product: str) -> tuple[str, ...]:
    """The names of a product's columns in the store."""
    return tuple(column.split()[0] for column in STORED_COLUMNS[product].split(","))

PARTITION_COLUMNS = ("product", "period", "part")

# Store period keys: a whole UTC day, hour or minute per partition.
PERIOD_FORMATS = {"day": "yyyyMMdd", "hour": "yyyyMMddHH", "minute": "yyyyMMddHHmm"}


def with_period(df: DataFrame, granularity: str = "day", time_col: str = "time_ns") -> DataFrame:
    """Set ``period`` to the UTC day, hour or minute of the corrected time (``yyyyMMdd[HH[mm]]``).

    Ranges and seconds are rejected: one store partition holds a whole day, hour or
    minute of one product.
    """
    if granularity not in PERIOD_FORMATS:
        raise ValueError(f"store periods are whole days, hours or minutes, not {granularity!r}")
    t = F.col(time_col)
    key = period_key(t)
    if granularity in ("hour", "minute"):
        key = F.concat(key, F.lpad(hour_of_ns(t).cast("string"), 2, "0"))
    if granularity == "minute":
        minute = F.call_function("div", F.pmod(t, F.lit(NS_PER_HOUR)), F.lit(NS_PER_MINUTE))
        key = F.concat(key, F.lpad(minute.cast("string"), 2, "0"))
    return df.withColumn("period", key)


MERGED = "merged-"
_MERGE_LOG = "product string, period string, part string, replaces array<string>"


def _if_stored(spark: SparkSession, read, schema: str) -> DataFrame:
    """What ``read`` returns, or an empty table if its path doesn't exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _merges(spark: SparkSession, store_root: str) -> list:
    """All entries of the merge log; one for each period and merge."""
    return _if_stored(spark, lambda: spark.read.schema(_MERGE_LOG).json(f"{store_root}/_merges"), _MERGE_LOG).collect()


def _current(merges: list) -> Column:
    """Whether a partition is to be read: not replaced, and not of a merge that never finished."""
    key = F.concat_ws("/", F.coalesce("product", F.lit("")), F.coalesce("period", F.lit("")), F.col("part"))

    def names(parts) -> list[str]:
        return [f"{m.product or ''}/{m.period or ''}/{part}" for m in merges for part in parts(m)]

    finished = key.isin(names(lambda m: [m.part])) if merges else F.lit(False)
    replaced = key.isin(names(lambda m: m.replaces)) if merges else F.lit(False)
    return ~replaced & (finished | ~F.col("part").startswith(MERGED))


def stored_partitions(spark: SparkSession, store_root: str) -> DataFrame:
    """``product, period, part`` of every partition that readers take; none if there is no store yet."""
    schema, merges = "product string, period string, part string", _merges(spark, store_root)
    return _if_stored(spark, lambda: spark.read.schema(schema).parquet(store_root).distinct(), schema).where(_current(merges))


def replaced_parts(spark: SparkSession, store_root: str) -> DataFrame:
    """``product, period, part`` of partitions that merges have replaced; their folders may be deleted once no reader has them open."""
    schema, merges = "product string, period string, part string", _merges(spark, store_root)
    return _if_stored(spark, lambda: spark.read.schema(schema).parquet(store_root).distinct(), schema).where(~_current(merges))


def merge_parts(spark: SparkSession, store_root: str, product: str, unfinished: str | None = None) -> None:
    """Merge the parts of each period of a product that has several into a single one.

    Readers and a stream's ingest can go on meanwhile.  ``unfinished`` is the part that a
    stream is writing or may write again; it stays apart.  A merge that stops part way
    changes nothing and can be run again.  Maintenance jobs must wait for it.
    """
    parts = stored_partitions(spark, store_root).where((F.col("product") == product) & F.col("part").isNotNull())
    if unfinished:
        parts = parts.where(F.col("part") != unfinished)
    crowded = parts.groupBy("product", "period").agg(F.sort_array(F.collect_list("part")).alias("replaces")).where("size(replaces) > 1").collect()
    if not crowded:
        return
    name = MERGED + uuid.uuid4().hex
    wanted = [f"{row.period or ''}/{part}" for row in crowded for part in row.replaces]
    schema = T.StructType.fromDDL(f"product string, period string, part string, {STORED_COLUMNS[product]}")
    rows = spark.read.schema(schema).parquet(store_root).where(
        (F.col("product") == product) & F.concat_ws("/", F.coalesce("period", F.lit("")), F.col("part")).isin(wanted))
    write_corrected(rows, store_root, "append", part=name)
    log = [(row.product, row.period, name, row.replaces) for row in crowded]
    # One file, so the merge counts for all its periods at once.
    spark.createDataFrame(log, _MERGE_LOG).coalesce(1).write.mode("append").json(f"{store_root}/_merges")


def partitions_between(spark: SparkSession, store_root: str, product: str, start: dt.datetime, end: dt.datetime,
                       granularity: str = "day") -> DataFrame:
    """The stored partitions of a product that hold times in ``[start, end)`` (UTC)."""
    form = {"day": "%Y%m%d", "hour": "%Y%m%d%H", "minute": "%Y%m%d%H%M"}[granularity]
    last = end - dt.timedelta(microseconds=1)
    return stored_partitions(spark, store_root).where(
        (F.col("product") == product) & F.col("period").between(start.strftime(form), last.strftime(form))
    )


def _in_slices(df: DataFrame, span: tuple[dt.datetime, dt.datetime], hours: int) -> DataFrame:
    """Deal the rows to tasks by slices of the period, in time order."""
    start, end = (round(t.timestamp()) * 10**9 for t in span)
    slices = max(1, -(-(end - start) // (hours * NS_PER_HOUR)))
    tasks = min(slices, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = F.greatest(F.lit(0), F.least(F.lit(slices - 1), idiv(F.col("time_ns") - start, hours * NS_PER_HOUR)))
    return df.repartitionById(tasks, F.call_function("div", place * tasks, F.lit(slices)).cast("int"))


def write_corrected(df: DataFrame, store_root: str, mode: str = "overwrite", keep_arrays: bool = False,
                    replaces: DataFrame | None = None, part: str | None = None, span: tuple[dt.datetime, dt.datetime] | None = None,
                    slice_hours: int = 1) -> None:
    """Save corrected rows below ``store_root`` partitioned by product, period and part.

    ``mode="overwrite"`` replaces the partitions present in ``df`` and all those in
    ``replaces`` (rows of ``stored_partitions``), also where ``df`` has no rows for them;
    ``mode="append"`` adds files.  Array columns are dropped unless ``keep_arrays``.  With
    ``span``, the whole hours that the rows cover, files don't overlap in time; without it,
    as for the small batches of a stream, only the rows of each file are in time order.
    Batch jobs leave ``part`` out.  In a store with merged parts they must name what they
    replace.
    """
    if part is None:
        # A part that a merge has replaced isn't read any more, so after each merge there is a new name.
        merges = len({m.part for m in _merges(df.sparkSession, store_root)})
        part = f"base-{merges}" if merges else "base"
    df = df.withColumn("part", F.lit(part))
    if replaces is not None:
        df = df.unionByName(replaces, allowMissingColumns=True)
    if not keep_arrays:
        df = df.drop(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)])
    if span:
        dealt = _in_slices(df, span, slice_hours)
    else:
        # Rows of one partition meet in few tasks, and adaptive execution splits what is too much for one.
        cycle = idiv(F.col("time_ns"), 10 * NS_PER_MINUTE)
        dealt = df.withColumn("_cycle", cycle).hint("rebalance", *PARTITION_COLUMNS, "_cycle").drop("_cycle")
    (
        dealt.sortWithinPartitions(*PARTITION_COLUMNS, "time_ns").write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(store_root)
    )


def read_corrected(
    spark: SparkSession,
    store_root: str,
    products: list[str] | None = None,
    periods: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Load saved outputs as one table; partition filters prune directories, duplicates stay.

    The columns are those of ``products`` (of all products, if none are named), without
    opening a file; a column that a row's product doesn't have is NULL.  ``period`` is a string.
    """
    fields = {f.name: f for p in products or STORED_COLUMNS for f in T.StructType.fromDDL(STORED_COLUMNS[p])}
    # With a schema, partition values stay strings: a period such as 20250714 is not read as a number.
    schema = T.StructType([*(T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS), *fields.values()])
    # The log is read before the files are listed, so parts merged in between are still read singly.
    merged = _current(_merges(spark, store_root))
    df = spark.read.schema(schema).parquet(store_root)
    # Rows without a time have no period, so a row with a period alone is a placeholder.
    df = df.where(merged & (F.col("time_ns").isNotNull() | F.col("period").isNull())).drop("part")
    if products:
        df = df.where(F.col("product").isin(products))
    if periods is not None:
        df = df.where(F.col("period").isin(periods))
    if columns:
        df = df.select(*columns)
    return df
