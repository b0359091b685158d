"""Clusters against a plain version that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from navspark.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int, distance int"


def plain(rows, k, dimensions, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((str(i), cluster, distance) for (i, _), (distance, cluster) in zip(kept, assign())), centroids


def vectors(rng, n, dimensions):
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(6)]
    # Values that 32-bit floats hold exactly.
    return [[round(x + rng.gauss(0, 0.3) * (n % 3), 1) // 0.125 / 8 for x in rng.choice(centres)] for _ in range(n)]


@pytest.mark.parametrize(("n", "k", "dimensions"), [(300, 12, 8), (200, 5, 3), (7, 12, 8)])
def test_equals_comparing_all(spark, n, k, dimensions):
    rng = random.Random(n)
    rows = list(enumerate(vectors(rng, n, dimensions)))
    rows += [(3, rows[3][1]), (3, rows[5][1]), (None, rows[4][1]), (900, rows[1][1])]
    rows += [(901, None), (902, []), (903, [None] * dimensions), (904, [math.nan] * dimensions), (905, [math.inf] + [0.0] * (dimensions - 1)), (906, [1.0] * (dimensions + 1))]
    found = clusters.cluster_vectors(spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], SCHEMA), clusters=k, dimensions=dimensions)
    members, centroids = plain(rows, k, dimensions, 5)
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found.members.collect()) == members
    assert found.centroids.tolist() == centroids


def test_without_vectors_and_with_equal_ones(spark):
    empty = clusters.cluster_vectors(spark.createDataFrame([(1, None, "x", 1, 2)], SCHEMA))
    assert empty.members.collect() == [] and empty.centroids.shape == (0, 64)
    same = clusters.cluster_vectors(spark.createDataFrame([(i, [0.5] * 64, "x", 1, 2) for i in range(9)], SCHEMA), clusters=4)
    assert {(r["cluster"], r["distance"]) for r in same.members.collect()} == {(0, 0)}


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(3)
    points, centroids = rng.integers(-400, 400, (500, 16)), rng.integers(-400, 400, (20, 16))
    pivots = clusters.pair_pivots(np.concatenate([centroids[:10] + rng.integers(-9, 9, (10, 16)), centroids[:1]]))
    stored = clusters.distances(points, pivots.points).astype(np.float32).astype(float)
    bounds = clusters.lower_bounds(stored, centroids, pivots)
    exact = np.stack([clusters.squared(points, c) for c in centroids], axis=1)
    assert (bounds <= exact).all() and np.mean(bounds[:, :10] > 0.8 * exact[:, :10]) > 0.5
