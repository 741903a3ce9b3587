"""Vector clusters against plain distances to all centroids, and on odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from marketlake.llm.centroids import Simplex, cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int, apex string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "c", 1, "a", 2) for i, v in rows], SCHEMA)


def plain(rows, clusters, rounds, scale=64):
    """Cluster and squared distance of each row, with whole numbers of any size."""
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [p for _, p in order[:clusters]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for _, p in points]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(rounds):
        placed = assign()
        for k in range(len(centroids)):
            own = [p for (_, p), (c, _) in zip(points, placed) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, *p) for (i, _), p in zip(points, assign())], centroids


@pytest.mark.parametrize("count, size, clusters", [(300, 8, 5), (40, 3, 12), (3, 4, 6)])
def test_clusters_equal_those_from_all_distances(spark, count, size, clusters):
    draw = np.random.default_rng(count)
    rows = [(k, draw.normal(size=size).astype("float32").tolist()) for k in range(count)]
    rows += [(count, rows[0][1]), (count + 1, rows[0][1])]  # equal vectors tie
    want, centroids = plain(rows, clusters, 2)
    got = cluster_vectors(frame(spark, rows), size=size, clusters=clusters, rounds=2, pivots=3).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in want)


def test_bounds_leave_out_centroids_but_never_the_nearest():
    draw = np.random.default_rng(3)
    centroids = draw.integers(-500, 500, (20, 6))
    points = centroids[draw.integers(0, 20, 1000)] + draw.integers(-9, 9, (1000, 6))
    simplex = Simplex(centroids, 7)
    number, distance, compared = nearest(points, simplex.apexes(points), centroids, simplex.apexes(centroids))
    apart = np.square(points[:, None] - centroids[None]).sum(axis=2)
    assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
    assert compared < 0.1 * apart.size


def test_odd_rows_have_defined_results(spark):
    good = [0.5, -0.25]
    rows = [(1, good), (2, None), (3, []), (4, [0.5]), (5, [0.5, None]), (6, [0.5, float("nan")]),
            (7, [float("inf"), 0.0]), (8, good), (8, good), (None, good)]
    got = cluster_vectors(frame(spark, rows), size=2, clusters=2)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    kept = got.collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in kept) == [(0, 0, 0), (1, 0, 0), (8, 0, 0), (8, 0, 0)]
    assert kept[0]["centroid"] == [32, -16]
    assert cluster_vectors(frame(spark, rows[1:7]), size=2).collect() == []
