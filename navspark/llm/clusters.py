"""Clustering embeddings around centroids, with Ptolemaic pivots.

Vectors are scaled to integers once, so distances, sums and centroids are exact
and a rerun gives the same clusters wherever its tasks run. Fixed pairs of pivots
save comparisons: every vector keeps its distances to the pivots, and Ptolemy's
inequality turns them, with those of a centroid, into a lower bound of the
distance between the two,

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q).

A centroid whose bound lies beyond the vector's nearest one so far is passed
over. All others are compared exactly. The bound is close where a centroid is
near a pivot, so the pivots are the centroids of the first round, each paired
with the one farthest from it. How much they save depends on how far the
clusters are apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StructField, StructType

from navspark.llm.storage import stored

COMPONENT_LIMIT = 1 << 27
"""Scaled components are smaller than this, so that squared distances of up to 128 components fit 64 bits."""
MAX_DIMENSIONS = 128
SLACK = 1e-6
"""Relative error granted to stored distances and bounds, above that of 32-bit floating point."""
ROWS_AT_ONCE = 4096


@dataclass
class Clusters:
    """``members`` has ``vec_id``, ``cluster`` and ``distance`` (squared, in scaled units) of every kept vector;
    ``centroids`` has a row of scaled components per cluster."""

    members: DataFrame
    centroids: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance between vectors of integers, row by row."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


class Pivots(NamedTuple):
    """Fixed points, the number of the point that each is paired with, and the distance between the two."""

    points: np.ndarray
    partner: np.ndarray
    apart: np.ndarray


def pair_pivots(points: np.ndarray) -> Pivots:
    """Each point with the one farthest from it; equal points, which bound nothing, come down to one."""
    points = np.unique(points, axis=0)
    if len(points) < 2:
        points = points[:0]
    gaps = distances(points, points)
    partner = gaps.argmax(axis=1) if len(points) else np.zeros(0, int)
    return Pivots(points, partner, gaps[np.arange(len(points)), partner])


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every vector to every point."""
    out = np.zeros((len(vectors), len(points)))
    for k, point in enumerate(points):
        out[:, k] = np.sqrt(squared(vectors, point))
    return out


def lower_bounds(of_vectors: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """For all combinations, a squared distance that a vector is at least away from a centroid, rounded down.

    ``of_vectors`` has the distances of the vectors to the pivots. Each centroid uses its nearest pivot's pair.
    """
    bounds = np.zeros((len(of_vectors), len(centroids)))
    if len(pivots.points):
        of_centroids = distances(centroids, pivots.points)
        for k, p in enumerate(of_centroids.argmin(axis=1).tolist()):
            q = pivots.partner[p]
            one, other = of_vectors[:, p] * of_centroids[k, q], of_vectors[:, q] * of_centroids[k, p]
            bounds[:, k] = np.maximum(0, np.abs(one - other) - SLACK * (one + other)) / pivots.apart[p]
    return bounds * bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, of_vectors: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its squared distance."""
    bounds = lower_bounds(of_vectors, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = squared(vectors, centroids[cluster])
    for k in range(len(centroids)):
        at = np.flatnonzero(bounds[:, k] <= distance)
        own = squared(vectors[at], centroids[k])
        better = (own < distance[at]) | ((own == distance[at]) & (k < cluster[at]))
        cluster[at[better]], distance[at[better]] = k, own[better]
    return cluster, distance


def _matrix(column: pa.Array, dimensions: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), dimensions)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _with_pivot_distances(pivots: Pivots):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            far = distances(_matrix(batch.column(1), pivots.points.shape[1], np.int64), pivots.points).astype(np.float32)
            offsets = pa.array(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1])
            columns = [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(far.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "pivots"])

    return add


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: Pivots):
    for batch in _slices(batches):
        vectors = _matrix(batch.column(1), centroids.shape[1], np.int64)
        far = _matrix(batch.column(2), len(pivots.points), float) if len(pivots.points) else np.zeros((len(vectors), 0))
        yield batch, vectors, *nearest(vectors, far, centroids, pivots)


def _partial_sums(centroids: np.ndarray, pivots: Pivots):
    """Per task, the number and the component sums of the vectors nearest to each centroid."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first column counts; sums of a slice fit 64 bits and are sent on before they could outgrow them.
        total, rows = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64), 0
        for _, vectors, cluster, _ in _assigned(batches, centroids, pivots):
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            total[found, 1:] += np.add.reduceat(vectors[order], starts)
            total[found, 0] += np.diff(np.append(starts, len(order)))
            rows += len(order)
            if rows > 1 << 34:
                yield _as_rows(total)
                total[:], rows = 0, 0
        if rows:
            yield _as_rows(total)

    return add_up


def _as_rows(total: np.ndarray) -> pa.RecordBatch:
    cluster, column = np.nonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (cluster, column, total[cluster, column])], names=["cluster", "part", "total"])


def _labels(centroids: np.ndarray, pivots: Pivots):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, pivots):
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return label


def _moved(table: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """The mean, rounded down, of the vectors nearest to each centroid; one without vectors stays."""
    partial = table.mapInArrow(_partial_sums(centroids, pivots), "cluster long, part long, total long")
    sums = partial.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    counts = {r["cluster"]: int(r["total"]) for r in sums if r["part"] == 0}
    moved = centroids.copy()
    moved[list(counts)] = 0
    for r in sums:
        if r["part"]:
            moved[r["cluster"], r["part"] - 1] = int(r["total"]) // counts[r["cluster"]]
    return moved


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: the whole part, rounded down, of ``scale`` times each component."""
    given = F.col(vector_col).cast("array<double>")
    limit = float(COMPONENT_LIMIT) / scale
    usable = (F.size(given) == dimensions) & F.forall(given, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("vec_id"), F.transform(given, lambda x: F.floor(x * scale).cast("int")).alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 40,
    dimensions: int = 64,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> Clusters:
    """Group vectors around ``clusters`` centroids in ``rounds`` rounds.

    Centroids start as the vectors whose ids have the smallest hashes with
    ``seed``. Each round gives every vector to its nearest centroid, the first
    of equals, and moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. Vectors are given out once more at the end.

    Vectors with another number of components than ``dimensions``, or with one
    that is null, not finite or (scaled) of 2**27 or more, are left out. Rows
    with the same id are vectors of their own; ids that are null come last in
    the choice of the first centroids. With fewer vectors than ``clusters``,
    each starts a centroid; without any, the result has no rows. Other columns
    are ignored, whatever their names.
    """
    if not 0 < dimensions <= MAX_DIMENSIONS:
        raise ValueError(f"dimensions must be between 1 and {MAX_DIMENSIONS}")
    usable = scaled_vectors(vectors, id_col, vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    pivots, table = pair_pivots(centroids[:0]), usable
    for k in range(rounds if len(centroids) else 0):
        centroids = _moved(table, centroids, pivots)
        if k == 0:
            pivots = pair_pivots(centroids)
            known = [usable.schema["vec_id"], usable.schema["vector"], StructField("pivots", ArrayType(FloatType()))]
            table = stored(usable.mapInArrow(_with_pivot_distances(pivots), StructType(known)), "vectors")
    result = StructType([usable.schema["vec_id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    return Clusters(table.mapInArrow(_labels(centroids, pivots), result), centroids)
