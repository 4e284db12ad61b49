"""Granule files of a data folder as a Spark data source that opens only the files of a period.

A granule's name says which time it covers, so the files are picked by name when Spark
plans the scan.  Damaged or missing files outside the period don't matter.  Granules are
read as Parquet; for another format, subclass ``GranuleSource`` and override ``variables``
and ``batches``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from flashgrid.sources.catalog import COUNTER_CHUNK, STAMP_RUN

STAMP = "%Y%m%d%H%M%S"


def granule_times(name: str) -> tuple[str, str] | None:
    """First and last time of a data granule as 14-digit stamps; None if the name isn't a valid one.

    The rules are those of ``granule_catalog`` for BODY files.
    """
    found = re.findall(STAMP_RUN, name)[:3]
    if "--" not in name or "BODY" not in name or len(found) < 3 or not re.search(COUNTER_CHUNK, name):
        return None
    try:
        for stamp in found:
            dt.datetime.strptime(stamp, STAMP)
    except ValueError:
        return None
    return found[1], found[2]


def spark_type(kind: pa.DataType) -> str:
    """The Spark type, as DDL, of a variable in a granule."""
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"array<{spark_type(kind.value_type)}>"
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz else "timestamp_ntz"
    names = {"int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint", "bool": "boolean", "large_string": "string", "halffloat": "float"}
    return names.get(str(kind), str(kind))


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of a Spark type: numbers, text, binary, times and arrays of these."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    names = {"tinyint": "int8", "smallint": "int16", "int": "int32", "bigint": "int64", "boolean": "bool", "timestamp_ntz": "timestamp[us]"}
    name = kind.simpleString()
    return pa.timestamp("us", "UTC") if name == "timestamp" else pa.type_for_alias(names.get(name, name))


@dataclass
class Files(InputPartition):
    """Granule files that one task reads."""

    paths: list[str]


class GranuleSource(DataSource):
    """``format("granules")``: options ``path``, ``pattern``, ``start`` and ``end`` (14-digit UTC stamps, both included).

    ``pattern`` is a part of the product's file names.  ``partition_bytes`` is about what one
    task reads.  The columns are the variables of the latest picked file, unless the reader
    is given a schema; files without one of them give NULL.
    """

    @classmethod
    def name(cls) -> str:
        return "granules"

    def picked(self) -> list[tuple[str, str, int]]:
        """``name, path, bytes`` of the files that the period needs, by name; none is an error."""
        files, folder = fs.FileSystem.from_uri(self.options["path"])
        found = []
        for info in files.get_file_info(fs.FileSelector(folder, recursive=True)):
            times = granule_times(info.base_name) if info.is_file and self.options["pattern"] in info.base_name else None
            if times and times[0] <= self.options["end"] and times[1] >= self.options["start"]:
                found.append((info.base_name, info.path, info.size))
        if not found:
            raise FileNotFoundError("no granule of {pattern} from {start} to {end} in {path}".format(**self.options))
        return sorted(found)

    def schema(self) -> str:
        filled = [path for _, path, size in self.picked() if size]
        if not filled:
            raise ValueError("all granules of the period are empty files, so a schema is needed")
        with self.open(filled[-1]) as file:
            return ", ".join(f"`{v.name}` {spark_type(v.type)}" for v in self.variables(file))

    def reader(self, schema) -> DataSourceReader:
        return GranuleReader(self, pa.schema([(f.name, arrow_type(f.dataType)) for f in schema]))

    def open(self, path: str) -> pa.NativeFile:
        return fs.FileSystem.from_uri(self.options["path"])[0].open_input_file(path)

    def variables(self, file: pa.NativeFile) -> pa.Schema:
        """The variables of a granule."""
        return pq.read_schema(file)

    def batches(self, file: pa.NativeFile, columns: list[str]) -> Iterator[pa.RecordBatch]:
        """The rows of a granule with those of the columns that it has."""
        yield from pq.ParquetFile(file).iter_batches(columns=columns)


class GranuleReader(DataSourceReader):
    def __init__(self, source: GranuleSource, schema: pa.Schema):
        self._source, self._schema = source, schema

    def partitions(self) -> list[Files]:
        """Neighbouring files together, up to the wanted size; files of no bytes have no rows."""
        limit = int(self._source.options.get("partition_bytes", 64 << 20))
        parts, size = [Files([])], 0
        for _, path, more in self._source.picked():
            if more and size and size + more > limit:
                parts.append(Files([]))
                size = 0
            if more:
                parts[-1].paths.append(path)
                size += more
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        for path in partition.paths:
            with self._source.open(path) as file:
                for batch in self._source.batches(file, self._schema.names):
                    own = [batch.column(v.name).cast(v.type) if v.name in batch.schema.names else pa.nulls(len(batch), v.type) for v in self._schema]
                    yield pa.RecordBatch.from_arrays(own, schema=self._schema)


def scan_granules(
    spark: SparkSession, folder: str, pattern: str, start: dt.datetime, end: dt.datetime, source: type[GranuleSource] = GranuleSource, schema=None,
) -> DataFrame:
    """All variables of one product's granules in ``folder`` that overlap ``[start, end]`` (UTC, both included).

    Rows aren't filtered: a picked granule gives all of them.  No granule is an error.
    """
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).options(pattern=pattern, start=start.strftime(STAMP), end=end.strftime(STAMP))
    return (reader.schema(schema) if schema else reader).load(folder)
