"""Centroid clustering, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first.  A vector starts at some centroid
and goes through its list.  Once it meets a closer centroid, it goes on with that one's
list.  A centroid further from the present one than twice the vector's own distance can't
be closer, so there the search ends.  Components are whole numbers, so distances, sums and
centroids are exact and don't depend on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from flashgrid.session import checkpoint_root

#: The driver and every task hold a table of this many centroids squared.
MAX_CENTROIDS = 4096
_AT_ONCE = 8192


@dataclass(frozen=True)
class Orchard:
    """Centroids and, for each, all centroids by distance with the squared distances."""

    centroids: np.ndarray
    neighbours: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> Orchard:
        squares = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        order = np.argsort(squares, axis=1, kind="stable").astype(np.int32)
        return cls(centroids, order, np.take_along_axis(squares, order, axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; ties go to the smaller number."""
        count, size = len(vectors), len(self.centroids)
        # The centroid with the least distance to all others is the start.
        best = np.full(count, self.squares.sum(axis=1, dtype=float).argmin())
        least = ((vectors - self.centroids[best]) ** 2).sum(axis=1)
        visited = np.zeros((count, size), bool)
        visited[np.arange(count), best] = True
        place, active = np.zeros(count, np.int64), np.arange(count)
        while len(active):
            own, at = best[active], place[active]
            # At exactly twice the distance a centroid may still tie, so only beyond it is it left out.
            near = self.squares[own, at] <= 4 * least[active]
            active, own, at = active[near], own[near], at[near]
            place[active] += 1
            other = self.neighbours[own, at]
            fresh = ~visited[active, other]
            rows, other = active[fresh], other[fresh]
            visited[rows, other] = True
            squares = ((vectors[rows] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (squares < least[rows]) | ((squares == least[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], least[rows], place[rows] = other[closer], squares[closer], 0
            active = active[place[active] < size]
        return best, least


@dataclass(frozen=True)
class Clustering:
    """How vectors are clustered: each component ``x`` counts as ``floor(scale * x)``."""

    clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    #: Part of the hashed text that picks the first centroids.
    seed: str = "2"

    def usable(self, vector: str) -> Column:
        """Whether a vector has the right length and only finite components.

        Components so large that a squared distance exceeds 64 bits don't count as finite.
        """
        bound = float(int((2**61 / self.dimensions) ** 0.5) // 2)
        fits = F.forall(vector, lambda x: F.abs(x.cast("double") * self.scale) < bound)
        return F.coalesce((F.size(vector) == self.dimensions) & fits, F.lit(False))

    def whole(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """The scaled vectors as rows of whole numbers, some at a time."""
        for at in range(0, len(vectors), _AT_ONCE):
            values = vectors.slice(at, _AT_ONCE).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield np.floor(values * self.scale).astype(np.int64).reshape(-1, self.dimensions)


def _sums(usable: DataFrame, vector: str, orchard: Orchard, options: Clustering) -> dict[int, list[int]]:
    """The new centroid of every cluster that has vectors: the floor of their mean."""
    shared = usable.sparkSession.sparkContext.broadcast(orchard)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value.centroids)
        sums, counts = np.zeros((size, options.dimensions), np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for vectors in options.whole(batch.column(0)):
                best, _ = shared.value.nearest(vectors)
                order = np.argsort(best, kind="stable")
                own, first = np.unique(best[order], return_index=True)
                sums[own] += np.add.reduceat(vectors[order], first, axis=0)
                counts += np.bincount(best, minlength=size)
        own = np.flatnonzero(counts)
        if len(own):
            yield pa.RecordBatch.from_pydict({"cluster": own.astype(np.int32), "n": counts[own], "sums": pa.array(list(sums[own]))})

    # A task sends one row for each cluster, whatever number of vectors it read.
    parts = usable.select(vector).mapInArrow(add, "cluster int, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    found: dict[int, list[int]] = {}
    for row in totals.orderBy("cluster", "place").collect():
        found.setdefault(row.cluster, []).append(int(row.total) // row.n)
    shared.destroy()
    return found


def cluster_vectors(rows: DataFrame, options: Clustering = Clustering(), vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Cluster all usable vectors of ``rows``: their ``key``, ``cluster`` and squared ``distance``, and the centroids.

    The first centroids are the vectors whose keys have the smallest hashes.  Each round
    assigns every vector to its nearest centroid and moves the centroids to the means of
    their vectors; one without vectors stays.  Vectors that are null, of another length, or
    hold null or non-finite components are left out, other columns too.  Repeated rows
    count each time.  With fewer vectors than clusters there are fewer centroids, without
    vectors none and an empty result.  Only centroids and their sums reach the driver.
    """
    if not 0 < options.clusters <= MAX_CENTROIDS:
        raise ValueError(f"clusters must be between 1 and {MAX_CENTROIDS}")
    checkpoint_root(rows.sparkSession)
    usable = rows.select(key, vector).where(options.usable(vector))
    digest = F.sha2(F.concat(F.lit(f"{options.seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    first = usable.where(F.col(key).isNotNull()).orderBy(digest, vector).limit(options.clusters).select(vector).toArrow()
    starts = [part for chunk in first.column(0).chunks for part in options.whole(chunk)]
    centroids = np.concatenate([np.zeros((0, options.dimensions), np.int64), *starts])
    if not len(centroids):
        return usable.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), centroids
    for _ in range(options.rounds):
        for cluster, mean in _sums(usable, vector, Orchard.of(centroids), options).items():
            centroids[cluster] = mean
    shared = rows.sparkSession.sparkContext.broadcast(Orchard.of(centroids))

    @arrow_udf("cluster int, distance long")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.nearest(vectors) for vectors in options.whole(batch)]
            best, least = (np.concatenate([np.zeros(0, np.int64), *part]) for part in ([f[k] for f in found] for k in (0, 1)))
            yield pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(least)], ["cluster", "distance"])

    return usable.select(key, assign(vector).alias("found")).select(key, "found.*").checkpoint(), centroids
