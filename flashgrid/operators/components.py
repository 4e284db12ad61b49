"""Connected components: of a table of links, and of boxes in space and time that touch.

Boxes are dealt to tiles of a fixed number of boxes, so a tile's work is bounded however many
observations its boxes hold.  Each task joins the boxes of one tile and of a margin of
one box around it.  A box that several tiles have seen ties their components together; only
these few ties go through the rounds of the general search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashgrid.functions import idiv
from flashgrid.session import checkpoint_root

#: Half of the 26 neighbours of a box; the others are theirs.
FORWARD = [(a, b, c) for a in (0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if (a, b, c) > (0, 0, 0)]


#: Links that one task joins by itself, in about 100 MB; rounds over so few only cost time.
LAST_LINKS = 1_000_000


def _joined_in_one_task(links: DataFrame) -> DataFrame:
    """The components of at most LAST_LINKS links ``u, v``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([batch.column(k).to_numpy() for k in (0, 1)]) for batch in batches]
        if parts:
            node, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
            label = joined(len(node), *ends.reshape(2, -1))
            yield pa.RecordBatch.from_pydict({"node": node, "component": node[label]})

    return links.select("u", "v").coalesce(1).mapInArrow(join, "node long, component long")


def connected_components(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``, both long).

    The component is its smallest node.  Each round points the larger neighbours of every
    node, then the smaller ones, at the smallest of them; no node's neighbours are gathered
    in one row.  This ends when nothing changes, or when at most ``last_links`` links are left,
    which one task joins.  Links with a null end are ignored and an empty table gives an empty
    result.  Rounds are cut by checkpoints in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where("a is not null and b is not null")
    loops = ends.where("a = b").select(F.col("a").alias("u"), F.col("b").alias("v"))
    stars = ends.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = stars.union(loops).distinct().checkpoint()
    alone = stars.where("u = v").select("u")
    stars, before = stars.where("u <> v"), None
    # The components don't change between the rounds, so they may stop at any point.
    while stars.count() > last_links:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        stars = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = moved.union(lowest).distinct().checkpoint()
        now = stars.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            roots = stars.select("v").union(alone).distinct()
            return stars.union(roots.select("v", "v")).groupBy("u").agg(F.min("v")).toDF("node", "component")
        before = now
    return _joined_in_one_task(stars.union(alone.select("u", "u")))


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest one that the links ``a`` to ``b`` connect it with."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        while not np.array_equal(after, after[after]):
            after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def neighbours(boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of touching boxes, as indices; ``boxes`` has the three whole coordinates of each box once."""
    if not len(boxes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = boxes - boxes.min(axis=0) + 1
    size = place.max(axis=0) + 2
    step = np.array([size[1] * size[2], size[2], 1])
    keys = place @ step
    order = np.argsort(keys)
    ordered, found = keys[order], []
    for offset in FORWARD:
        wanted = keys + np.array(offset) @ step
        at = np.minimum(np.searchsorted(ordered, wanted), len(keys) - 1)
        own = np.flatnonzero(ordered[at] == wanted)
        found.append((own, order[at[own]]))
    return tuple(np.concatenate(part) for part in zip(*found))


def box_components(boxes: DataFrame, tile: tuple[int, int, int], linked: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray] | None = None,
                   *columns: str) -> DataFrame:
    """``node, component`` of boxes that touch: the smallest ``node`` of all that are connected.

    ``boxes`` has one row for each box: a unique ``node`` (long) and its whole coordinates
    ``c``, ``i`` and ``j``.  ``tile`` is the number of boxes of a tile along each of them.  With
    ``linked``, only those pairs of neighbours count for which it is true; it gets a tile's
    table with ``columns`` and the indices of the pairs.
    """
    checkpoint_root(boxes.sparkSession)
    near = boxes.select("node", "c", "i", "j", *columns)
    for name, size in zip("cij", tile):
        reach = [idiv(F.col(name) + k, size) for k in (-1, 0, 1)]
        near = near.withColumn(f"t{name}", F.explode(F.array_distinct(F.array(*reach))))
    own = [F.col(f"t{name}") == idiv(name, size) for name, size in zip("cij", tile)]
    near = near.withColumn("own", own[0] & own[1] & own[2])

    def label(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        a, b = neighbours(np.stack([table[name].to_numpy() for name in "cij"], axis=1))
        if linked:
            keep = linked(table, a, b)
            a, b = a[keep], b[keep]
        node = table["node"].to_numpy()
        return pa.table({"node": node, "label": node[joined(len(node), a, b)], "own": table["own"]})

    labels = near.groupBy("tc", "ti", "tj").applyInArrow(label, "node long, label long, own boolean").checkpoint()
    inner = labels.where("own").select("node", F.col("label").alias("a"))
    ties = labels.where("NOT own").select("node", F.col("label").alias("b")).join(inner, "node").where("a <> b").select("a", "b").distinct()
    roots = connected_components(ties).withColumnRenamed("node", "a")
    return inner.join(roots, "a", "left").select("node", F.coalesce("component", "a").alias("component"))
