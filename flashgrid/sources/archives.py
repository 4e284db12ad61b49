"""Downloaded zip archives: member inventory and extraction of data bodies.

Archives arrive as rows of a binary-file scan (``path, content``).  Expanding
them is per-row byte work that Spark's built-in expressions cannot do, so it runs
in ``mapInArrow`` over Arrow batches: each task opens only the archives of its
own partition with the standard ``zipfile`` module.  Unreadable archives are
reported with a reason instead of failing the job.
"""

from __future__ import annotations

import io
import os
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashgrid.session import checkpoint_root
from flashgrid.sources.catalog import local_match_keys, remote_offers

MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _open(content: bytes | None) -> tuple[zipfile.ZipFile | None, str | None]:
    if not content:
        return None, "empty file"
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError) as e:
        return None, f"{type(e).__name__}: {e}"
    if bad is not None:
        return None, f"bad CRC in member {bad}"
    return zf, None


def _expand(with_content: bool, body_only: bool):
    schema = pa.schema([
        ("path", pa.string()), ("readable", pa.bool_()), ("member", pa.string()),
        ("size", pa.int64()), ("content", pa.binary()), ("error", pa.string()),
    ])

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({f.name: [v] for f, v in zip(schema, values)}, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One member at a time, so a task holds one archive and one expanded member.
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                zf, error = _open(content.as_py())
                if zf is None:
                    yield row(path, False, None, None, None, error)
                    continue
                with zf:
                    for info in zf.infolist():
                        name = info.filename
                        if info.is_dir() or body_only and ("BODY" not in name or "/" in name):
                            continue
                        yield row(path, True, name, info.file_size, zf.read(info) if with_content else None, None)
    return run


def expand_archives(archives: DataFrame, with_content: bool = True, body_only: bool = False) -> DataFrame:
    """One row per member of each readable archive, one row per unreadable archive.

    Columns: ``path, readable, member, size, content, error``.  ``body_only`` keeps
    top-level members whose name contains ``BODY``.
    """
    src = archives.select("path", "content")
    return src.mapInArrow(_expand(with_content, body_only), MEMBER_SCHEMA)


def archive_members(archives: DataFrame) -> DataFrame:
    """Inventory: every member with size, top-level and body flags; unreadable archives with NULLs."""
    m = expand_archives(archives, with_content=False)
    member = F.col("member")
    return m.select(
        "path", "readable", "member", "size",
        F.when(member.isNotNull(), ~member.contains("/")).alias("top_level"),
        F.when(member.isNotNull(), member.contains("BODY")).alias("is_body"),
    )


def unpack_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Top-level data body members of readable archives, and the unreadable archives with reasons.

    Every archive is expanded once; both tables come from the stored result.
    """
    checkpoint_root(archives.sparkSession)
    m = expand_archives(archives, with_content=True, body_only=True).checkpoint()
    kept = m.where("readable").select("path", "member", "size", "content")
    bad = m.where(~F.col("readable")).select("path", "error")
    return kept, bad


def download_new(archives: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """One download run: keep the data files of products not held yet; ``path, product, status, new_files`` for each archive.

    ``archives`` are the products on offer (``path, content``), ``listing`` the files held so far (as
    in ``missing_granules``).  The status is ``invalid`` for names that can't be matched,
    ``present`` for products held before the run, ``unreadable`` for damaged archives and
    ``saved`` for the others, whose data files are written to ``folder``.  If several archives
    have a file of one name, that of the greatest path stays; other files aren't touched.
    """
    product = F.regexp_replace(F.substring_index("path", "/", -1), r"\.zip$", "")
    offered = archives.select("path", product.alias("file_name"), F.lit("remote").alias("store"))
    keys = ["prefix", "start_date", "counter"]
    named = remote_offers(offered, keep=("path",)).join(local_match_keys(listing).withColumn("held", F.lit(True)), keys, "left")
    named = named.select("path", F.col("file_name").alias("product"), F.when(~F.col("valid"), "invalid").when(F.col("held"), "present").alias("status"))
    kept, bad = unpack_archives(archives.join(named.where("status IS NULL"), "path", "left_semi"))
    last = kept.groupBy("member").agg(F.max("path").alias("path"))
    write_members(kept.join(last, ["path", "member"], "left_semi").dropDuplicates(["path", "member"]), folder).count()
    files = kept.groupBy("path").agg(F.count_distinct("member").alias("n"))
    out = named.join(files, "path", "left").join(bad.select("path", F.lit("unreadable").alias("bad")), "path", "left")
    return out.select("path", "product", F.coalesce("status", "bad", F.lit("saved")).alias("status"), F.coalesce("n", F.lit(0)).cast("long").alias("new_files"))


def _write_members(out_dir: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(out_dir, exist_ok=True)
        for batch in batches:
            names, sizes = [], []
            for member, content in zip(batch.column("member").to_pylist(), batch.column("content").to_pylist()):
                target = os.path.join(out_dir, os.path.basename(member))
                tmp = f"{target}.part-{os.getpid()}"
                with open(tmp, "wb") as fh:
                    fh.write(content)
                os.replace(tmp, target)
                names.append(target)
                sizes.append(len(content))
            yield pa.RecordBatch.from_pydict({"file": names, "bytes": sizes},
                                             schema=pa.schema([("file", pa.string()), ("bytes", pa.int64())]))
    return run


def write_members(members: DataFrame, out_dir: str) -> DataFrame:
    """Write each member as a file named by the member into ``out_dir`` (a folder every executor sees).

    Each file is written under a temporary name and renamed into place, so a retried
    task never leaves a partial file.  Returns the lazily written ``file, bytes`` rows.
    """
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("bytes", T.LongType())])
    return members.select("member", "content").mapInArrow(_write_members(out_dir), schema)
