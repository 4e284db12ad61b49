"""Web archives: writing, normalising and reading WARC files.

Spark's text writer makes whole-file gzip streams, whose records can't be reached one by
one.  The normaliser inflates each stream once, rewrites every record as a gzip member of
its own, and writes an index of the members' offsets beside the archives.  Everything
goes through Spark's file sources, so archives can be on any store that Spark reads.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, functions as F

_END = b"\r\n\r\n"
_CHUNK = 1 << 20
#: Members are compressed for speed.
_LEVEL = 3
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record(page: int | None, url: str | None, payload: bytes, refers: int | None, date: str) -> bytes:
    """A record without its two closing line ends."""
    body = _HTTP if refers is not None else _HTTP + payload
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "urn:unknown")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>"]
    head += [f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: application/http;msgtype=response"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}", f"Payload-Length: {len(payload)}"]
    if refers is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(body)}"]).encode() + _END + body


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``page_id, url, html`` as whole-file gzip streams.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the smallest
    ``page_id`` is a response and the others revisit it.  A null ``html`` is an empty
    payload.  Rows without a ``page_id`` are responses, and rows that repeat a response's
    ``page_id`` are too.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("print", F.when(F.octet_length("html") >= revisit_bytes, F.sha2("html", 256)))
    firsts = rows.where("print is not null").groupBy("print").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    rows = rows.join(firsts.where("first < last").select("print", "first"), "print", "left")
    rows = rows.withColumn("refers", F.when(F.col("first") < F.col("page_id"), F.col("first")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                records = [_record(p, u, h.as_buffer().to_pybytes(), r, date) for p, u, h, r in zip(*(part.column(k).to_pylist() if k != 2 else part.column(k) for k in range(4)))]
                yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})

    records = rows.select("page_id", "url", "html", "refers").mapInArrow(build, "record binary")
    writer = records.select(F.col("record").cast("string")).write.option("lineSep", _END.decode()).option("maxRecordsPerFile", 0)
    writer.option("compression", "gzip").text(path)


def _inflated(data: memoryview) -> Iterator[bytes]:
    """The contents of a gzip file, piece by piece, whether it has one member or many."""
    while len(data):
        stream = zlib.decompressobj(31)
        at = 0
        while not stream.eof:
            if at >= len(data):
                raise ValueError("the gzip stream is cut off")
            yield stream.decompress(data[at : at + _CHUNK])
            at += _CHUNK
        data = data[min(at, len(data)) - len(stream.unused_data) :]
        while len(data) and data[0] == 0:  # padding
            data = data[1:]


def _batches(rows: Iterator[dict], schema: pa.Schema, large: str) -> Iterator[pa.RecordBatch]:
    """Batches of up to a thousand rows, closed earlier when their ``large`` values reach 4 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[large] or b"")
        if size >= 1 << 22 or len(held) == 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def records(data: memoryview) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Headers (lower-case names), the whole record, and where its content starts."""
    held, pieces = bytearray(), _inflated(data)

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        while (start := held.find(_END)) < 0:
            if not fill(len(held) + 1):
                raise ValueError("a record has no end of headers")
        lines = held[:start].decode("utf-8", "replace").split("\r\n")
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start += len(_END)
        size = start + int(head["content-length"])
        if not fill(size + len(_END)):
            raise ValueError("a record is cut off")
        yield head, bytes(held[: size + len(_END)]), start
        del held[: size + len(_END)]


def normalise(spark: SparkSession, source: str, path: str) -> None:
    """Rewrite the archives at ``source`` with a gzip member for each record.

    Below ``path``, ``kind=archive`` has the archives and ``kind=index`` a file for each of
    them with ``offset, length, id, type`` of every record (JSON, parted by zero bytes).
    A zero byte also ends every member: its last one, which is a size's highest byte, or
    padding after a record of 16 MB or more.  Damaged archives raise an error.
    """

    schema = pa.schema([("kind", pa.string()), ("nth", pa.int64()), ("value", pa.binary())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(members(batches), schema, "value")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        nth = offset = 0
        for batch in batches:
            for content in batch.column(0):
                for head, record, _ in records(memoryview(content.as_buffer())):
                    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    row = {"offset": offset, "length": len(member), "id": head.get("warc-record-id"), "type": head.get("warc-type")}
                    member = member.removesuffix(b"\0")
                    offset += len(member) + 1
                    yield {"kind": "archive", "nth": nth, "value": member}
                    yield {"kind": "index", "nth": nth, "value": json.dumps(row).encode()}
                    nth += 1

    files = spark.read.format("binaryFile").load(source).select("content")
    rows = files.mapInArrow(rewrite, "kind string, nth long, value binary").sortWithinPartitions("kind", "nth")
    rows = rows.select("kind", F.col("value").cast("string").alias("value"))
    rows.write.partitionBy("kind").option("lineSep", "\0").option("maxRecordsPerFile", 0).text(path)


def _task_of(path: str):
    """What the names of an archive and its index have in common."""
    return F.regexp_extract(path, r"(part-\d+-[0-9a-f-]+)[^/]*$", 1)


def _part(reader: DataFrameReader, path: str, kind: str, schema: str) -> DataFrame:
    """The files of one kind below a normalised ``path``; without any record there are none."""
    try:
        return reader.load(f"{path}/kind={kind}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The folder itself must be there.
        return reader.load(path).sparkSession.createDataFrame([], schema)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, length, id, type`` of every record below a normalised ``path``."""
    lines = _part(spark.read.option("lineSep", "\0").format("text"), path, "index", "value string").select("value", _task_of(F.input_file_name()).alias("file"))
    return lines.select("file", F.from_json("value", "offset long, length long, id string, type string").alias("r")).select("file", "r.*")


def read_records(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """``page_id, record_type, refers_to, payload_bytes, payload_digest, payload`` of records.

    ``index`` has the rows of ``read_index`` to read, by default all.  Only their members
    are inflated.  A revisit has no payload (null) but the size and digest of the one it
    refers to.
    """
    index = read_index(spark, path) if index is None else index
    wanted = index.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("members"))
    files = _part(spark.read.format("binaryFile"), path, "archive", "path string, content binary").select(_task_of("path").alias("file"), "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(found(batches), schema, "payload")

    def number(urn: str | None) -> int | None:
        return int(urn[10:-1]) if urn and len(urn) > 11 else None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content, members in zip(batch.column("content"), batch.column("members")):
                data = memoryview(content.as_buffer())
                for member in members.as_py():
                    head, record, start = next(records(data[member["offset"] : member["offset"] + member["length"]]))
                    response = head["warc-type"] == "response"
                    payload = record[record.index(_END, start) + 4 : -4] if response else None
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else head["warc-payload-digest"][5:]
                    yield {
                        "page_id": number(head["warc-record-id"]), "record_type": head["warc-type"], "refers_to": number(head.get("warc-refers-to")),
                        "payload_bytes": len(payload) if response else int(head["payload-length"]), "payload_digest": digest, "payload": payload,
                    }

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    kind = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return files.join(wanted, "file").select("content", "members").mapInArrow(read, kind)
