"""Cluster vectors around centroids, with distance bounds from an n-simplex projection.

Vectors are rounded down to whole numbers, so that distances and means are exact.  The distances of
a vector to a few pivots are turned once into the coordinates of an apex over the simplex that the
pivots span.  The distance between two apexes, and that with one of them mirrored below the simplex,
bound the distance of the vectors from below and above.  Only centroids that these bounds leave open
are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import staged

#: Whole components stay below this, so that a squared distance fits 64 bits.
LIMIT = 2 ** 28


class Simplex:
    """The simplex spanned by pivots; a pivot that adds no new direction is left out."""

    def __init__(self, candidates: np.ndarray, most: int):
        self.pivots = candidates[:1].astype(float)
        self.corners = np.zeros((1, 0))
        for candidate in candidates[1:].astype(float):
            apex = self.apexes(candidate[None])[0]
            if len(self.pivots) < most and apex[-1] > 1e-3 * (1 + np.linalg.norm(apex)):
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self.pivots = np.vstack([self.pivots, candidate])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """The apex of each point, from its distances to the pivots; the last coordinate is its height."""
        squares = np.stack([np.square(points - p).sum(axis=1) for p in self.pivots], axis=1)
        # |apex - corner|² is known for every corner, and the first corner is the origin.
        right = (squares[:, :1] - squares[:, 1:] + np.square(self.corners[1:]).sum(axis=1)) / 2
        flat = np.linalg.solve(self.corners[1:], right.T).T if right.shape[1] else right
        height = np.sqrt(np.maximum(0, squares[:, 0] - np.square(flat).sum(axis=1)))
        return np.column_stack([flat, height])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each point's nearest centroid, and how many were compared exactly.

    ``centres`` are the centroids' apexes.  Of equally near centroids the first counts.
    """
    flat = np.square(apexes[:, None, :-1] - centres[None, :, :-1]).sum(axis=2)
    lower = flat + np.square(apexes[:, None, -1] - centres[None, :, -1])
    upper = (flat + np.square(apexes[:, None, -1] + centres[None, :, -1])).min(axis=1)
    # The margin covers rounding in the projection.
    at, number = np.nonzero(lower <= (upper + 1e-6 * (1 + upper))[:, None])
    exact = np.square(points[at] - centroids[number]).sum(axis=1)
    order = np.lexsort((number, exact, at))
    first = order[np.searchsorted(at[order], np.arange(len(points)))]
    return number[first], exact[first], len(at)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """``vec_id, point``: vectors of the right size without null or non-finite components, in whole numbers."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) == size) & ~F.exists(vector, unusable)
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("point"))


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    scale: int = 64, clusters: int = 16, rounds: int = 3, pivots: int = 8) -> DataFrame:
    """Assign every usable vector to a centroid: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    A vector is usable if it has ``size`` components, none of them null or non-finite; others have no
    row.  Components are multiplied by ``scale`` and rounded down.  The first centroids are the vectors
    with the smallest SHA-256 of ``1:<id>``.  Every round assigns all vectors and moves each centroid to
    the mean of its vectors, rounded down; one without vectors stays.  ``distance`` is squared, and the
    inertias are its sums over the cluster and over all.  Repeated rows count once each.  An empty table
    gives no rows, and fewer vectors than ``clusters`` give fewer centroids.  Other columns are ignored.
    """
    whole = whole_vectors(vectors, id_column, vector_column, size, scale)
    rank = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(rank, "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], "int64").reshape(len(first), size)
    simplex = Simplex(centroids, pivots) if first else None

    @F.pandas_udf("array<double>")
    def apex(points: pd.Series) -> pd.Series:
        stacked = np.array(points.tolist(), "int64").reshape(len(points), size)
        if np.abs(stacked).max(initial=0) >= LIMIT:
            raise ValueError(f"a component times {scale} is {LIMIT} or more")
        return pd.Series(list(simplex.apexes(stacked)), dtype=object)

    points = staged(whole.withColumn("apex", apex("point")), "vectors")

    def assigned(batch: pd.DataFrame, centroids: np.ndarray, centres: np.ndarray):
        stacked = np.stack(batch["point"].to_numpy())
        return stacked, *nearest(stacked, np.stack(batch["apex"].to_numpy()), centroids, centres)[:2]

    for _ in range(rounds if first else 0):
        def sums(batches: Iterator[pd.DataFrame], centroids=centroids, centres=simplex.apexes(centroids)) -> Iterator[pd.DataFrame]:
            total, count = np.zeros((len(centroids), size), "int64"), np.zeros(len(centroids), "int64")
            for batch in batches:
                if len(batch):
                    stacked, number, _ = assigned(batch, centroids, centres)
                    np.add.at(total, number, stacked)
                    count += np.bincount(number, minlength=len(centroids))
            yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": count, "total": list(total)})

        parts = points.mapInPandas(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(size)]).alias("total"))
        centroids = centroids.copy()
        for r in parts.where("n > 0").collect():
            centroids[r["cluster"]] = [x // r["n"] for x in r["total"]]

    centres = simplex.apexes(centroids) if first else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, number, distance = assigned(batch, centroids, centres)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": number, "distance": distance})

    kind = points.schema["vec_id"].dataType.simpleString()
    placed = staged(points.mapInPandas(place, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = placed.sparkSession.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), c.tolist()) for k, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(known), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
