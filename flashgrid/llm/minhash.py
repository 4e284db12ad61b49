"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of minhash keys are computed for every document, and each table
key is a pair of one key from either collection: ``keys ** 2`` tables for the price of
``2 * keys`` minhash keys.  Documents that share a table are candidates, and candidates
are compared on their full shingle sets before they count as links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from flashgrid.llm.words import mix, shingles, slices, word_hashes
from flashgrid.operators.components import connected_components
from flashgrid.session import checkpoint_root


#: Rows of a few numbers each that every executor may hold at once.
_BROADCAST_ROWS = 500_000
#: Shingles are counted in a table of so many places (4 MB), whatever the number of texts.
_PLACE_BITS = 20


def _few(rows: DataFrame) -> DataFrame:
    """Stored rows, marked for broadcasting if there are few, so that texts joined with them stay in place."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


@dataclass(frozen=True)
class NearCopies:
    """What counts as a near copy, and how thoroughly candidates are searched.

    With the defaults a pair of just 80% similarity shares a table with a probability of
    0.998, a pair of 90% always but for one in ten million.
    """

    words: int = 5
    percent: int = 80
    keys: int = 10
    width: int = 3
    #: Shingles compared in one task; larger groups are compared in blocks.
    block: int = 2_000_000
    #: Sketches compared in one task; tables with more of them are compared in blocks.
    sketches: int = 16_384
    #: Unlike documents of a table that are all compared; those of fuller tables meet by rare shingles.
    crowd: int = 1024

    @property
    def agreement(self) -> float:
        """The least share of equal minhashes of a pair whose full sets are compared.

        Sketches that agree in far fewer places than the least similar link only met by chance.
        """
        return self.percent / 100 - 0.35


_SKETCH = "n long, print binary, left array<long>, right array<long>, sketch binary"


def _sketches(options: NearCopies):
    n, width = options.keys, options.width
    factors = mix(np.arange(1, 2 * n * width + 1, dtype=np.uint64)) | np.uint64(1)

    @arrow_udf(_SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_sketch(part) for part in slices(texts)] or [_sketch(texts)])

    def _sketch(texts: pa.Array) -> pa.Array:
        sets, bounds = shingles(*word_hashes(texts), options.words)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        least = np.zeros((len(factors), len(full)), np.uint64)
        # A few thousand shingles at a time stay in the processor's cache.
        groups = np.searchsorted(bounds[full], np.arange(0, len(sets) + 1, 1 << 16))
        for a, b in zip(groups, [*groups[1:], len(full)]):
            if a == b:
                continue
            part = sets[bounds[full[a]] : bounds[full[b - 1] + 1]]
            starts = bounds[full[a:b]] - bounds[full[a]]
            for k, factor in enumerate(factors):
                least[k, a:b] = np.minimum.reduceat(part * factor, starts)
        keys = np.zeros((2 * n, len(full)), np.uint64)
        for k in range(width):
            keys = mix(keys + least[k::width])
        sums = np.zeros((2, len(full)), np.uint64)
        if len(full):
            sums[0] = np.add.reduceat(mix(sets), bounds[full])
            sums[1] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), bounds[full])
        row = np.full(len(texts), -1, np.int64)
        row[full] = np.arange(len(full))
        index = pa.array(row, mask=row < 0)

        def blobs(values: np.ndarray) -> pa.Array:
            wide = np.ascontiguousarray(values.T)
            return pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(wide.shape[1] * wide.itemsize), len(wide), [None, pa.py_buffer(wide)]
            ).cast(pa.binary()).take(index)

        def lists(values: np.ndarray) -> pa.Array:
            flat = pa.array(np.ascontiguousarray(values.T).view(np.int64).ravel())
            return pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * n, flat).take(index)

        sketches = (least >> np.uint64(56)).astype(np.uint8)
        columns = [pa.array(sizes), blobs(sums), lists(keys[:n]), lists(keys[n:]), blobs(sketches)]
        return pa.StructArray.from_arrays(columns, ["n", "print", "left", "right", "sketch"])

    return sketch


@arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal minhashes of two sketches."""
    if not len(a):
        return pa.array([], pa.float64())
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(len(v), -1) for v in (a, b))
    return pa.array((x == y).mean(axis=1))


def linked_sketches(sketches: np.ndarray, label: np.ndarray, least: float) -> np.ndarray:
    """Labels of the classes that links of sketches with ``least`` agreement or more make.

    ``sketches`` has a column for each document; documents with one ``label`` are linked
    already.  Every document is compared with all later ones of other classes.
    """
    label, kind = label.copy(), np.min_scalar_type(len(sketches))
    for k in range(len(label) - 1):
        other = np.flatnonzero(label != label[k])
        if not len(other):
            break
        later = other[np.searchsorted(other, k) :]
        rest = sketches[:, k + 1 :] if 2 * len(later) > len(label) - k else sketches[:, later]
        equal = np.add.reduce((rest == sketches[:, k : k + 1]).view(np.uint8), axis=0, dtype=kind)
        near = np.flatnonzero(equal >= least * len(sketches))
        if len(near):
            near = near + k + 1 if rest.shape[1] == len(label) - k - 1 else later[near]
            label[np.isin(label, label[near])] = label[k]
    return label


def _rare_shingles(texts: DataFrame, options: NearCopies) -> DataFrame:
    """``key, id`` of the rarest shingles of each of ``id, text``; two near copies always share one.

    If all sets are put in one order, two that are ``percent`` similar share a shingle among
    their first ``100 - percent`` percent and one more.  In the order of how common shingles
    are, a passage that many texts hold comes last and brings none of them together.
    Shingles are counted in a table of fixed size; those that share a place in it only look
    more common than they are, which changes the order and loses nothing.
    """
    rest = np.uint64(64 - _PLACE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _PLACE_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                sets = shingles(*word_hashes(part), options.words)[0]
                counts += np.bincount((sets >> rest).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})

    counted = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << _PLACE_BITS, np.uint32)
    common[counted["place"].to_numpy()] = np.minimum(counted["n"].to_numpy(), 2**32 - 1)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for part in slices(batch.column(1)):
                sets, bounds = shingles(*word_hashes(part), options.words)
                sizes = np.diff(bounds)
                row, seen = np.repeat(np.arange(len(part)), sizes), common[sets >> rest]
                order = np.lexsort((sets, seen, row))
                wanted = sizes + (-options.percent * sizes) // 100 + 1
                order = order[np.arange(len(sets)) - np.repeat(bounds[:-1], sizes) < np.repeat(wanted, sizes)]
                # A shingle of one text only can't be shared.
                order = order[seen[order] > 1]
                yield pa.RecordBatch.from_pydict({"key": sets[order].view(np.int64), "id": ids[at + row[order]]})
                at += len(part)

    return texts.select("id", "text").mapInArrow(rarest, "key long, id long")


def _remaining_links(rest: DataFrame, prints: DataFrame, texts: DataFrame, options: NearCopies) -> DataFrame:
    """Links ``a, b`` among the members of tables whose centre resembles only some of them.

    ``rest`` has ``key, id, linked``: the members of each table but its centre and those
    nearly equal to it, and whether a link to the centre was found.  Comparing all members of
    a crowded table would take time in proportion to its square; they meet in tables of the
    rare shingles they share instead.
    """
    tables = rest.groupBy("key").agg(F.count("id").alias("n"), F.min("linked").alias("all"))
    rest = rest.join(tables.where("n > 1 and not all").select("key", "n"), "key").checkpoint()
    crowded = rest.where(F.col("n") > options.crowd).select("id").distinct()
    links = _links_in_tables(rest.where(F.col("n") <= options.crowd), prints, options)
    if crowded.isEmpty():
        return links
    rare = _rare_shingles(texts.join(_few(crowded), "id"), options).withColumn("linked", F.lit(False)).checkpoint()
    shared = rare.groupBy("key").agg(F.count("id").alias("n")).where("n > 1")
    return links.union(_links_in_tables(rare.join(shared, "key").checkpoint(), prints, options))


def _links_in_tables(rest: DataFrame, prints: DataFrame, options: NearCopies) -> DataFrame:
    """Links ``a, b`` of members ``key, id, linked, n`` of tables; ``n`` is the size of a member's table."""
    # Each two parts of a large table meet in one task; small tables share tasks.
    rest = rest.withColumn("parts", F.ceil(F.col("n") / options.sketches))
    part, parts = F.pmod(F.xxhash64("id"), F.col("parts")), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    meet = F.transform(parts, lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    rest = rest.select("id", "linked", F.explode(meet).alias("place"))
    tasks = rest.count() // options.sketches + 1
    rest = rest.join(prints, "id").withColumn("task", F.pmod("place", F.lit(tasks)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        ids, places = (table.column(name).to_numpy() for name in ("id", "place"))
        linked = table.column("linked").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        cuts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1], [True]]))
        found = np.arange(len(ids))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 1:
                label = np.where(linked[a:b], -1, np.arange(b - a))
                label = linked_sketches(np.ascontiguousarray(sketches[a:b].T), label, options.agreement)
                _, first, of = np.unique(label, return_index=True, return_inverse=True)
                found[a:b] = a + first[of]
        links = np.flatnonzero(found != np.arange(len(ids)))
        return pa.table({"a": ids[links], "b": ids[found[links]]})

    return rest.groupBy("task").applyInArrow(compare, "a long, b long").distinct()


def linked_sets(sets: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first set of its class, by links of ``percent`` or more.

    Classes grow from one set at a time, which is compared only with sets that have no
    class yet: all links within a class needn't be found, and no link between two is lost.
    """
    count = len(bounds) - 1
    sizes = np.diff(bounds)
    ids = np.unique(sets, return_inverse=True)[1]
    known = np.zeros(ids.max() + 1 if len(ids) else 0, bool)
    label = np.full(count, -1, np.int64)
    left = np.flatnonzero(sizes > 0)
    values, starts = ids, bounds[left]
    for seed in range(count):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        front = [seed] if sizes[seed] else []
        while front:
            near = front.pop()
            known[ids[bounds[near] : bounds[near + 1]]] = True
            free = label[left] < 0
            if free.sum() * 2 < len(left):
                # Compared sets are dropped once they are half of those kept together.
                left = left[free]
                keep = np.repeat(label < 0, sizes)
                values = ids[keep]
                starts = np.concatenate([[0], np.cumsum(sizes[left])])[:-1].astype(np.int64)
                free = np.ones(len(left), bool)
            if not len(left):
                return label
            both = np.add.reduceat(known[values].astype(np.int32), starts)
            known[ids[bounds[near] : bounds[near + 1]]] = False
            union = sizes[near] + sizes[left] - both
            found = left[free & (100 * both.astype(np.int64) >= percent * union)]
            label[found] = seed
            front.extend(found.tolist())
    return label


def _compare(members: DataFrame, options: NearCopies) -> DataFrame:
    """Links ``a, b`` that hold each class together, from rows of ``grp, part, id, text``."""

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        label = linked_sets(*shingles(*word_hashes(texts), options.words), options.percent)
        ids = table.column("id").to_numpy()
        return pa.table({"a": ids, "b": ids[label]})

    return members.groupBy("grp", "part").applyInArrow(compare, "a long, b long")


def near_copy_classes(docs: DataFrame, options: NearCopies = NearCopies()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Documents
    are linked when their sets of ``words``-word shingles are at least ``percent`` similar;
    ``component_id`` is the smallest ``doc_id`` reachable by links and ``kept`` marks it.
    Null, empty and blank texts have no shingles and link with nothing.  Rows without a
    ``doc_id`` stand alone with a null class and are kept; rows that repeat a ``doc_id``
    share its class.

    Equal sets are compared once.  Candidates that share a table form groups: sketches of
    all members are compared with a pseudo-randomly chosen centre of the table, and those
    that don't resemble it with one another, in crowded tables only where they share a rare
    shingle.  Each group is compared on full sets in one
    task or, when it is large, in blocks.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _sketches(options)("text").alias("s"))
    rows = rows.select("doc_id", "s.*").checkpoint()
    named = rows.where("doc_id is not null and n > 0")
    firsts = named.groupBy("print").agg(F.min("doc_id").alias("id"))
    same = named.select("doc_id", "print").join(firsts, "print").where("doc_id <> id")
    sets = named.join(firsts, "print").where("doc_id = id").select("id", "left", "right", "sketch")

    # Only documents that share a key in both collections can share a table.
    for side in ("left", "right"):
        each = sets.select("id", F.posexplode(side).alias("k", "key"))
        shared = each.groupBy("k", "key").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x <> y")
        sets = sets.join(each.join(shared, ["k", "key"], "left_semi").select("id").distinct(), "id", "left_semi")
    sets = sets.checkpoint()
    pairs = sets.select("id", F.posexplode("left").alias("i", "x"), "right")
    tables = pairs.select("id", "i", "x", F.posexplode("right").alias("j", "y"))
    tables = tables.select("id", F.xxhash64("i", "x", "j", "y").alias("key"))
    centres = tables.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "id"), "id")).alias("c"), F.count("id").alias("n"))
    near = tables.join(centres.where("n > 1").select("key", F.col("c.id").alias("c")), "key").where("id <> c")
    near = near.groupBy("id", "c").agg(F.collect_list("key").alias("keys"))
    prints = sets.select("id", "sketch")
    near = near.join(prints, "id").join(prints.toDF("c", "other"), "c")
    near = near.select("id", "c", "keys", _agreement("sketch", "other").alias("agreement"))
    # What resembles a document that is nearly equal to the centre also resembles the centre.
    near = near.withColumn("keys", F.when(F.col("agreement") < 0.8, F.col("keys"))).checkpoint()
    linked = F.col("agreement") >= options.agreement
    rest = near.select(F.explode("keys").alias("key"), "id", linked.alias("linked"))
    near = near.where(linked).select(F.col("id").alias("a"), F.col("c").alias("b"))
    groups = connected_components(near.union(_remaining_links(rest, prints, texts, options)))
    sizes = rows.select("doc_id", "n").groupBy("doc_id").agg(F.max("n").alias("n"))
    groups = groups.join(sizes, groups["node"] == sizes["doc_id"]).select(F.col("node").alias("id"), F.col("component").alias("grp"), "n")
    totals = groups.groupBy("grp").agg(F.sum("n").alias("total"), F.count("id").alias("members"))
    groups = groups.join(totals, "grp").withColumn("parts", F.ceil(F.col("total") / options.block))
    groups = groups.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).checkpoint()

    # A few hubs of each large group go to all its parts, so that parts meet in them.
    hub = F.pmod(F.xxhash64("id", F.lit(7)), F.col("members")) < 16
    part = F.when((F.col("parts") > 1) & hub, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    placed = _few(groups.select("id", "grp", F.explode(part).alias("part")))
    links = _compare(texts.join(placed, "id"), options).where("a <> b").checkpoint()
    if not groups.where("parts > 1").isEmpty():
        links = links.union(_across_parts(texts, groups.where("parts > 1"), links, options))
    links = links.union(same.select("doc_id", "id"))
    classes = connected_components(links)
    out = rows.select("doc_id", F.col("n").alias("n_shingles")).join(classes, F.col("doc_id") == F.col("node"), "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _across_parts(texts: DataFrame, groups: DataFrame, links: DataFrame, options: NearCopies) -> DataFrame:
    """Links between parts of large groups: documents outside a group's largest class meet every part."""
    classes = connected_components(links)
    found = groups.join(classes, F.col("id") == F.col("node"), "left")
    found = found.withColumn("class", F.coalesce("component", "id")).drop("node", "component")
    sizes = found.groupBy("grp", "class").count()
    main = sizes.groupBy("grp").agg(F.max_by("class", F.struct("count", "class")).alias("main"))
    found = found.join(main, "grp").checkpoint()
    rest = found.where("class <> main")
    chunks = rest.groupBy("grp").agg(F.ceil(F.sum("n") / options.block).alias("chunks"))
    rest = rest.join(chunks, "grp").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(3)), F.col("chunks")))
    rest = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = found.join(chunks, "grp").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    place = F.struct("part", "chunk").alias("part")
    both = rest.select("id", "grp", place).union(members.select("id", "grp", place)).distinct()
    return _compare(texts.join(both, "id"), options).where("a <> b")


def keep_one_of_each(docs: DataFrame, options: NearCopies = NearCopies()) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest ``doc_id`` of each class stays.

    Of rows that repeat a kept ``doc_id`` one stays; rows without a ``doc_id`` all stay.
    """
    copies = _few(near_copy_classes(docs, options).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct())
    left = docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
    counts = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("copy_id")).count()
    repeated = _few(counts.where("count > 1").select("copy_id"))
    if repeated.isEmpty():
        return left
    place = "_place"
    while place in docs.columns:
        place += "_"
    order = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    same = left["doc_id"] == repeated["copy_id"]
    firsts = left.join(repeated, same, "left_semi").withColumn(place, order).where(F.col(place) == 1).drop(place)
    return left.join(repeated, same, "left_anti").unionByName(firsts)
