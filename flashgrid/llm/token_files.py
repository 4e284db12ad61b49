"""Token ids in binary files, compressed by a range asymmetric numeral system.

All blocks share one static frequency table over the vocabulary.  A block holds the ids
of consecutive documents and is coded on its own, by many interleaved coders, with
checkpoints from which decoding can start and a checksum.

A data file is a run of blocks.  A block is a header (``HEADER``), the document ids, the
number of ids of each document, the checkpoints and the coded words, and ends with a line
feed; all numbers are little-endian.  Spark's text writer puts the blocks into files, so
the format works on any store that Spark writes to.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

LANES = 2048
#: Frequencies sum to 2 ** SCALE.
SCALE = 20
#: Steps of all lanes between checkpoints.
EVERY = 256
_LEAST = np.uint64(1 << 31)
_LOW = np.uint64(0xFFFFFFFF)
#: Magic, checksum of the rest, documents, ids, checkpoints, words, null document ids.
HEADER = struct.Struct("<4sIIQIQI")
_MAGIC = b"rANS"
#: Ids of a block, if one document doesn't have more.
BLOCK_IDS = 1 << 20


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies that sum to ``2 ** SCALE``, at least 1 for every id of the vocabulary."""
    if len(counts) > 1 << (SCALE - 1):
        raise ValueError("the vocabulary is too large for the scale")
    total, room = max(1, int(counts.sum())), (1 << SCALE) - len(counts)
    share = counts.astype(np.float64) * room / total
    table = np.floor(share).astype(np.int64) + 1
    table[np.argmax(table)] += (1 << SCALE) - table.sum()
    return table.astype(np.uint32)


class Coder:
    """Encodes and decodes arrays of ids with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.size = table.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.most = self.size << np.uint64(63 - SCALE)
        self._symbol = None

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Checkpointed states, the number of words before each checkpoint, and the words."""
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, _LEAST)
        words, states = [], []
        for step in range(steps - 1, -1, -1):
            symbols = ids[step * LANES : (step + 1) * LANES].astype(np.int64)
            own = state[: len(symbols)]
            size = self.size[symbols]
            full = own >= self.most[symbols]
            words.append((own[full] & _LOW).astype(np.uint32))
            own = np.where(full, own >> np.uint64(32), own)
            whole = own // size
            state[: len(symbols)] = (whole << np.uint64(SCALE)) + (own - whole * size) + self.start[symbols]
            if step % EVERY == 0:
                states.append(state.copy())
        words.reverse()
        before = np.cumsum([0, *map(len, words)])[:-1:EVERY]
        return np.array(states[::-1], np.uint64).reshape(-1, LANES), before.astype(np.uint64), np.concatenate(words or [np.zeros(0, np.uint32)])

    def decode(self, state: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids from a checkpoint's states and the words after it."""
        if self._symbol is None:
            self._symbol = np.repeat(np.arange(len(self.size)), self.size.astype(np.int64))
        out, state, at = np.empty(count, np.uint32), state.copy(), 0
        mask = np.uint64((1 << SCALE) - 1)
        for first in range(0, count, LANES):
            own = state[: min(LANES, count - first)]
            slot = own & mask
            symbols = self._symbol[slot]
            out[first : first + len(own)] = symbols
            own = self.size[symbols] * (own >> np.uint64(SCALE)) + slot - self.start[symbols]
            low = np.flatnonzero(own < _LEAST)
            own[low] = own[low] << np.uint64(32) | words[at : at + len(low)]
            at += len(low)
            state[: len(own)] = own
        return out


def pack_block(coder: Coder, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A block with the ids of some documents; null document ids must come first."""
    flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.uint32)
    states, before, words = coder.encode(flat)
    nulls = sum(d is None for d in doc_ids)
    body = b"".join([
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array([len(i) for i in ids], "<u4").tobytes(),
        before.astype("<u8").tobytes(), states.astype("<u8").tobytes(), words.astype("<u4").tobytes(),
    ])
    return HEADER.pack(_MAGIC, zlib.crc32(body), len(ids), len(flat), len(states), len(words), nulls) + body


def unpack_blocks(coder: Coder, data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """``document ids, bounds, ids`` of each block in a file; a damaged block is a ValueError."""
    at = 0
    while at < len(data):
        magic, check, docs, count, points, size, nulls = HEADER.unpack_from(data, at)
        at += HEADER.size
        length = docs * 12 + points * 8 * (1 + LANES) + size * 4
        body = memoryview(data)[at : at + length]
        if magic != _MAGIC or zlib.crc32(body) != check:
            raise ValueError(f"damaged block before byte {at}")
        at += length + 1
        doc_ids = np.frombuffer(body, "<i8", docs).tolist()
        doc_ids[:nulls] = [None] * nulls
        sizes = np.frombuffer(body, "<u4", docs, docs * 8)
        before = np.frombuffer(body, "<u8", points, docs * 12).astype(np.int64)
        states = np.frombuffer(body, "<u8", points * LANES, docs * 12 + points * 8).reshape(points, LANES)
        words = np.frombuffer(body, "<u4", size, docs * 12 + points * 8 * (1 + LANES))
        each = EVERY * LANES
        ids = [coder.decode(states[k], words[before[k] :], min(each, count - k * each)) for k in range(points)]
        yield doc_ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), np.concatenate([*ids, np.zeros(0, np.uint32)])


def count_ids(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in ``tokens.ids`` (binary, unsigned 16- or 32-bit)."""
    kind = id_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            ids = b"".join(batch.column(0).drop_null().to_pylist())
            total += np.bincount(np.frombuffer(ids, kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    counts = np.zeros(vocabulary, np.int64)
    for token, n in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def id_type(vocabulary: int) -> str:
    """The narrowest type for the ids of a vocabulary."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def write_files(tokens: DataFrame, vocabulary: int, path: str) -> np.ndarray:
    """Write ``doc_id, ids`` in ascending order of ``doc_id`` below ``path``; returns the table.

    Null ids come first, and rows that repeat a ``doc_id`` keep one order.  Files are
    numbered in the order of their documents.  The table is stored as ``table`` (Parquet),
    the blocks below ``blocks``.
    """
    spark, kind = tokens.sparkSession, id_type(vocabulary)
    table = frequency_table(count_ids(tokens, vocabulary))
    spark.createDataFrame([(bytearray(table.astype("<u4").tobytes()),)], "sizes binary").coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, docs, rows, size = Coder(shared.value), [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append(doc)
                rows.append(np.frombuffer(ids.as_buffer() or b"", kind))
                size += len(rows[-1])
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pydict({"block": [pack_block(coder, docs, rows)]})
                    docs, rows, size = [], [], 0
        if docs:
            yield pa.RecordBatch.from_pydict({"block": [pack_block(coder, docs, rows)]})

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("ids"), "ids").select("doc_id", "ids")
    blocks = ordered.mapInArrow(encode, "block binary").select(F.col("block").cast("string").alias("value"))
    blocks.write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(f"{path}/blocks")
    return table


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, doc_id, first, ids`` of every document: its file, the number of ids before it
    in that file, and its ids as unsigned 32-bit integers."""
    table = np.frombuffer(bytes(spark.read.parquet(f"{path}/table").first()[0]), "<u4")
    shared = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for docs, bounds, ids in unpack_blocks(coder, data.as_buffer()):
                    values = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([file.rsplit("/", 1)[-1]] * len(docs), pa.string()), "doc_id": pa.array(docs, pa.int64()),
                        "first": bounds[:-1] + before, "ids": pa.array(values, pa.binary()),
                    })
                    before += int(bounds[-1])

    files = spark.read.format("binaryFile").load(f"{path}/blocks").select("path", "content")
    return files.mapInArrow(decode, "file string, doc_id long, first long, ids binary")


def with_starts(rows: DataFrame) -> DataFrame:
    """Replace ``file`` and ``first`` by ``start``, the number of ids in all documents before.

    ``rows`` needs ``file, first, n_tokens``; the files' totals are a row for each file.
    """
    totals = rows.groupBy("file").agg(F.max(F.col("first") + F.col("n_tokens")).alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(totals.select("file", before.alias("before")), "file").withColumn("start", F.col("first") + F.col("before")).drop("file", "first", "before")
