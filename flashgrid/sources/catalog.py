"""Granule catalogs built from file listings.

Product file names look like
``<prefix>--<...>-BODY_<created>_<start>_<end>_<cycle>_<chunk>.nc`` with 14-digit
UTC stamps ``yyyyMMddHHmmss``.  Listings are plain tables, so parsing is a column
expression per name and planning downloads is an anti join; malformed names are
flagged, never raised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import parse_stamp

STAMP_RUN = r"(?<![0-9])[0-9]{14}(?![0-9])"
COUNTER_CHUNK = r"_([0-9]{4})_([0-9]{4})(\.nc)?$"
REMOTE_TAIL = r"_([0-9]{4})_0000$"

# Product codes, their table of decoded rows and their product key.
PRODUCT_CODES = {
    "LI-2-LFL": ("flashes", "l2lfl"),
    "LI-2-LGR": ("lightning_groups", "l2lgr"),
    "LI-2-LEF": ("flash_events", "l2lef"),
    "LI-1B-LE": ("le_chunks", "l1ble"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_prefix(name: Column | str) -> Column:
    """Text up to and including the first ``--``, else NULL."""
    n = _col(name)
    pos = F.instr(n, "--")
    return F.when(pos > 0, F.substring(n, F.lit(1), pos + 1))


def product_code(name: Column | str) -> Column:
    """Text between the first ``+`` and the first ``--`` (e.g. ``LI-2-LFL``), else NULL."""
    return F.regexp_extract(_col(name), r"^[^+]*\+(.*?)--", 1).alias("product_code")


def stamps(name: Column | str) -> Column:
    """The non-overlapping runs of exactly 14 digits, in order."""
    return F.regexp_extract_all(_col(name), F.lit(STAMP_RUN), 0)


def granule_catalog(listing: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Parse every listing row: ``prefix, kind, created, start, end, counter, chunk, valid``.

    Names are used exactly as given (no trimming, case-sensitive); repeats are kept.
    """
    n = F.col(name_col)
    st = stamps(n)
    counter = F.regexp_extract(n, COUNTER_CHUNK, 1)
    chunk = F.regexp_extract(n, COUNTER_CHUNK, 2)
    has_tail = n.rlike(COUNTER_CHUNK)
    kind = (
        F.when(n.contains("BODY"), F.lit("BODY"))
        .when(n.contains("TRAIL"), F.lit("TRAIL"))
        .when(n.contains("ARC"), F.lit("ARC"))
    )
    out = listing.withColumns({
        "prefix": name_prefix(n),
        "kind": kind,
        "created": parse_stamp(F.get(st, 0)),
        "start": parse_stamp(F.get(st, 1)),
        "end": parse_stamp(F.get(st, 2)),
        "counter": F.when(has_tail, counter.cast("int")),
        "chunk": F.when(has_tail, chunk.cast("int")),
    })
    valid = F.lit(True)
    for c in ("prefix", "created", "start", "end", "counter", "kind"):
        valid = valid & F.col(c).isNotNull()
    return out.withColumn("valid", valid)


def select_granules(
    catalog: DataFrame,
    pattern: str,
    start: dt.datetime,
    end: dt.datetime,
    store: str = "local",
    kind: str = "BODY",
    name_col: str = "file_name",
    ordered: bool = True,
) -> DataFrame:
    """Valid granules of one product overlapping ``[start, end]``, both ends inclusive.

    ``pattern`` is a substring of the names (``LI-2-LFL-`` for flashes).  Returns
    ``file_name, start, end`` per distinct name, ordered by name.  Callers who pad
    the period for later time corrections pass the padded bounds.  ``ordered=False``
    skips the final sort when the selection only feeds a join.
    """
    rows = catalog.where(
        F.col("valid")
        & (F.col("store") == store)
        & (F.col("kind") == kind)
        & F.col(name_col).contains(pattern)
        & (F.col("start") <= F.lit(end))
        & (F.col("end") >= F.lit(start))
    )
    out = rows.select(F.col(name_col).alias("file_name"), "start", "end").dropDuplicates(["file_name"])
    return out.orderBy("file_name") if ordered else out


def require_granules(selected: DataFrame, what: str) -> DataFrame:
    """Fail with a clear error when a selection is empty; otherwise return it unchanged."""
    if selected.limit(1).count() == 0:
        raise FileNotFoundError(f"no granule matches {what}")
    return selected


def remote_offers(listing: DataFrame, name_col: str = "file_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Remote listing rows parsed for download planning: ``file_name, valid, prefix, start_date, counter``.

    A remote name is valid when it contains ``--``, holds at least two 14-digit
    runs and ends with ``_dddd_0000``.  ``keep`` names further columns to return.
    """
    n = F.col(name_col)
    st = stamps(n)
    valid = n.contains("--") & (F.size(st) >= 2) & n.rlike(REMOTE_TAIL)
    return listing.where(F.col("store") == "remote").select(
        n.alias("file_name"),
        valid.alias("valid"),
        F.when(valid, name_prefix(n)).alias("prefix"),
        F.when(valid, F.substring(F.get(st, 1), 1, 8)).alias("start_date"),
        F.when(valid, F.regexp_extract(n, REMOTE_TAIL, 1)).alias("counter"), *keep,
    )


def local_match_keys(listing: DataFrame, name_col: str = "file_name", dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ``(prefix, start_date, counter)`` key a local name can satisfy.

    A local name satisfies a key when it reads: prefix, any text, the 8-digit date,
    any text, counter, ``_``, any 4 characters, ``.nc``.  The date may sit in any
    stamp, so each 8-digit window of the middle part yields one key.  ``keep`` names further
    columns to return.
    """
    n = F.col(name_col)
    pre = name_prefix(n)
    length = F.length(n)
    shaped = pre.isNotNull() & n.endswith(".nc") & (F.substring(n, -8, 1) == "_") & (
        length >= F.length(pre) + 8 + 4 + 8
    )
    middle = F.substring(n, F.length(pre) + 1, length - F.length(pre) - 12)
    counter = F.substring(n, -12, 4)
    windows = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(middle) - 7, F.lit(1))), lambda i: F.substring(middle, i, 8)),
        lambda w: w.rlike("^[0-9]{8}$"),
    )
    keys = listing.where((F.col("store") == "local") & shaped).select(
        pre.alias("prefix"), counter.alias("counter"), F.explode(F.array_distinct(windows)).alias("start_date"), *keep,
    )
    return keys.distinct() if dedupe else keys


def missing_granules(listing: DataFrame) -> DataFrame:
    """Offered remote products without a local file of the same prefix, start date and counter.

    One row per distinct valid remote name: ``file_name, prefix, start_date, counter``.
    """
    offers = remote_offers(listing).where("valid").drop("valid").distinct()
    return offers.join(local_match_keys(listing), ["prefix", "start_date", "counter"], "left_anti").select(
        "file_name", "prefix", "start_date", "counter"
    )


def invalid_remote_names(listing: DataFrame) -> DataFrame:
    """Remote names that cannot be planned, reported instead of failing."""
    return remote_offers(listing).where(~F.col("valid")).select("file_name").distinct()
