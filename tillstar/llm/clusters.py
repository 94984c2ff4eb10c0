"""K-means over whole-number vectors, with Ptolemaic pivots to skip distance calculations.

For four points, Ptolemy's inequality bounds the distance from a vector x to a
centroid c by their distances to two pivots p and q:

    d(x, c) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)| / d(p, q)

The pivots are the first centroids and never move. Every vector's distances to
them are written once beside the vector and serve all passes. In each pass a
vector is compared with the centroid of the lowest bound, then only with those
whose bound does not exceed that distance. Bounds are rounded down by more than
any floating-point error, and distances are exact whole numbers, so results equal
a full comparison, ties included.

Spark deals the vectors to tasks. A pass sends one sum per task and cluster to the
driver, never vectors.

Vectors without exactly ``dimensions`` components, or with a component that is
null, not finite or beyond ``LARGEST`` after scaling, are left out. Repeated rows
and repeated or null ids count as vectors of their own. With fewer vectors than
clusters each vector starts one; an empty table gives an empty result. Further
columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored

# Squared distances between components of this size still fit 64 bits for up to 64 dimensions.
LARGEST = 1 << 27
# Relative error allowed for in a bound; double arithmetic stays far below it.
SLACK = 1e-9


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors as ``id`` and ``point``, each component x turned into floor(scale * x)."""
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_column) == dimensions) & F.forall(
        vector_column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    )
    return table.filter(usable).select(F.col(id_column).alias("id"), scaled.alias("point"))


def first_points(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The points with the smallest SHA-256 of ``seed`` and id; they start the clusters."""
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "point").limit(clusters).collect()
    return np.array([r.point for r in rows], np.int64)


def squared_distances(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number points to one target."""
    apart = points - target
    return np.einsum("ij,ij->i", apart, apart)


class PivotBounds:
    """Lower bounds of distances to centroids, from distances to fixed pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        between = np.sqrt([squared_distances(pivots, p) for p in pivots])
        self.pairs = [(i, j, between[i, j]) for i, j in combinations(range(len(pivots)), 2) if between[i, j] > 0]

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        """Distances of points to every pivot, one row per point."""
        return np.sqrt(np.stack([squared_distances(points, p) for p in self.pivots], axis=1))

    def squared(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """A lower bound of every point's squared distance to every centroid."""
        bounds = np.zeros((len(cached), len(centroids)))
        for c, to_c in enumerate(self.to_pivots(centroids)):
            for i, j, apart in self.pairs:
                one, other = cached[:, i] * to_c[j], cached[:, j] * to_c[i]
                bound = (np.abs(one - other) - SLACK * (one + other)) / apart
                np.maximum(bounds[:, c], bound, out=bounds[:, c])
        return bounds**2 * (1 - SLACK)


def nearest(points: np.ndarray, cached: np.ndarray, centroids: np.ndarray, bounds: PivotBounds) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid, its squared distance, and how many distances were calculated.

    Of equally near centroids the smallest number wins.
    """
    lowest = bounds.squared(cached, centroids)
    best = lowest.argmin(axis=1)
    distance = np.empty(len(points), np.int64)
    for c in range(len(centroids)):
        of_c = best == c
        distance[of_c] = squared_distances(points[of_c], centroids[c])
    first, calculated = best.copy(), len(points)
    for c in range(len(centroids)):
        open_ = np.flatnonzero((lowest[:, c] <= distance) & (first != c))
        calculated += len(open_)
        found = squared_distances(points[open_], centroids[c])
        closer = (found < distance[open_]) | ((found == distance[open_]) & (c < best[open_]))
        distance[open_[closer]] = found[closer]
        best[open_[closer]] = c
    return best, distance, calculated


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _with_pivot_distances(vectors: DataFrame, bounds: PivotBounds) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = bounds.to_pivots(_matrix(batch.column("point"), np.int64))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), far.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(measure, f"{kinds}, to_pivots array<double>")


def _cluster_sums(points: DataFrame, centroids: np.ndarray, bounds: PivotBounds) -> dict[int, tuple[int, list[int]]]:
    """Number of points and sum of their components per cluster, for the points nearest to each centroid."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                p = _matrix(batch.column("point"), np.int64)
                cluster, _, _ = nearest(p, _matrix(batch.column("to_pivots"), float), centroids, bounds)
                counts += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster):
                    sums[c] += p[cluster == c].sum(axis=0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    parts = points.select("point", "to_pivots").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    each = parts.select("cluster", "n", F.posexplode("sums").alias("axis", "part"))
    rows = each.groupBy("cluster", "axis").agg(F.sum("n").alias("n"), F.sum("part").alias("total")).orderBy("cluster", "axis").collect()
    found: dict[int, tuple[int, list[int]]] = {}
    for r in rows:
        found.setdefault(r.cluster, (r.n, []))[1].append(r.total)
    return found


def cluster_vectors(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: str = "3:",
) -> tuple[DataFrame, np.ndarray]:
    """The vectors with their ``cluster`` and squared ``distance`` to its centroid, and the centroids.

    Every round assigns all vectors and moves each centroid to the mean of its
    vectors, rounded down. A centroid without vectors stays. The result has the
    columns ``id_column``, ``cluster`` and ``distance``.
    """
    if math.ceil(math.log2(max(dimensions, 1))) > 6:
        raise ValueError("exact distances need at most 64 dimensions")
    vectors = whole_vectors(table, id_column, vector_column, dimensions, scale)
    centroids = first_points(vectors, clusters, seed)
    kind = vectors.schema["id"].dataType.simpleString()
    if not len(centroids):
        empty = vectors.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty, centroids
    bounds = PivotBounds(centroids)
    points = stored(_with_pivot_distances(vectors, bounds))
    for _ in range(rounds):
        moved = centroids.copy()
        for c, (n, total) in _cluster_sums(points, centroids, bounds).items():
            moved[c] = [t // n for t in total]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance, _ = nearest(
                    _matrix(batch.column("point"), np.int64), _matrix(batch.column("to_pivots"), float), centroids, bounds
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    names=[id_column, "cluster", "distance"],
                )

    return points.mapInArrow(assign, f"`{id_column}` {kind}, cluster int, distance long"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
