"""Cluster vectors around centroids, in exact integers.

Vectors are scaled and rounded down to integers, so every sum and squared distance is exact and a
result does not depend on how the rows are dealt out.  In each round the centroids are arranged in a
vantage-point tree that is sent to all tasks.  A vector opens the subtree that could hold the nearest
centroid first and passes over those that lie farther away than the nearest centroid found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Centroids in a leaf of the tree.
LEAF = 4
#: Rounding in square roots must never close a subtree that holds a centroid as near as the best one.
SLACK = 1e-6


@dataclass
class Node:
    """A ball around a vantage point; a leaf has ``members``, another node the numbers of two subtrees."""
    centre: int
    radius: float
    members: np.ndarray
    children: tuple[int, ...] = ()


class VantageTree:
    """Vantage-point tree over integer centroids: the nearest one of each vector, exactly."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        centre = int(members[0])
        away = np.sqrt(squared(self.centroids[members], self.centroids[centre]).astype("f8"))
        node, number = Node(centre, float(away.max()), members), len(self.nodes)
        self.nodes.append(node)
        if len(members) > LEAF:
            # The vantage point parts the nearer half from the farther half.
            order = np.argsort(away, kind="stable")
            half = len(members) // 2
            node.children = (self._grow(members[order[:half]]), self._grow(members[order[half:]]))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equally near ones the smallest number.

        All vectors search at once.  ``bound`` has, for each vector and subtree still closed, the least
        distance at which a centroid in it can lie; each vector opens its subtree with the lowest bound.
        Only subtrees whose bound is above the best distance stay closed, so ties are always met.
        """
        rows = np.arange(len(vectors))
        best, number = np.full(len(vectors), np.iinfo("i8").max), np.full(len(vectors), len(self.centroids))
        bound = np.full((len(vectors), len(self.nodes)), np.inf)
        bound[:, 0] = 0.0
        while len(rows):
            nearest_node = bound[rows].argmin(1)
            open_still = bound[rows, nearest_node] <= np.sqrt(best[rows].astype("f8")) + SLACK
            rows, nearest_node = rows[open_still], nearest_node[open_still]
            for n in np.unique(nearest_node):
                node, here = self.nodes[n], rows[nearest_node == n]
                bound[here, n] = np.inf
                if not node.children:
                    for c in node.members:
                        away = squared(vectors[here], self.centroids[c])
                        better = (away < best[here]) | ((away == best[here]) & (c < number[here]))
                        best[here[better]], number[here[better]] = away[better], c
                for child in node.children:
                    ball = self.nodes[child]
                    away = np.sqrt(squared(vectors[here], self.centroids[ball.centre]).astype("f8"))
                    bound[here, child] = np.maximum(away - ball.radius - SLACK, 0.0)
        return number, best


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = vectors - point
    return np.einsum("ij,ij->i", away, away)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(points: DataFrame, tree, size: int) -> DataFrame:
    """``cluster, n`` and the sum of each component, added up within each task before they are sent."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(tree.value.centroids)
        counts, sums = np.zeros(k, "i8"), np.zeros((k, size), "i8")
        for batch in batches:
            vectors = _matrix(batch.column("point"), size)
            number, _ = tree.value.nearest(vectors)
            counts += np.bincount(number, minlength=k)
            np.add.at(sums, number, vectors)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met]), *(pa.array(sums[met, i]) for i in range(size))],
                                         ["cluster", "n", *(f"s{i}" for i in range(size))])

    parts = points.select("point").mapInArrow(added, "cluster int, n long, " + ", ".join(f"s{i} long" for i in range(size)))
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col(f"s{i}").cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)))


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64,
                    clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``<key>, cluster, distance, cluster_inertia, inertia, centroid`` of each vector.

    Components become ``floor(scale * x)``.  The first centroids are the vectors whose key has the smallest
    SHA-256 with ``seed`` in front (equal keys: the smaller vector), numbered from 0.  In each round every vector goes to its nearest
    centroid (ties: the smaller number), which then moves to the mean of its vectors, rounded down; a
    centroid without vectors stays.  ``distance`` is the squared distance to the final centroid, and the
    inertias are its sums over the cluster and over all vectors.

    Vectors that are NULL, have another length than ``size`` or hold NULL or non-finite components are left
    out, and so are those with a component beyond 2**26 after scaling, whose distances no long could hold.
    A vector without key takes part but is no first centroid.  With fewer vectors than ``clusters`` there are
    fewer centroids; without any there are no rows.  Only centroids reach the driver.
    """
    spark = vectors.sparkSession
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= 2 ** 26))  # NaN counts as larger
    points = stored(vectors.where((F.size(vector) == size) & usable).select(F.col(key).alias("id"), scaled.alias("point")), "integer-vectors")
    first = (points.where("id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "point")
             .limit(clusters).collect())
    centroids = np.array([r["point"] for r in first], "i8").reshape(-1, size)
    if not first:
        return spark.createDataFrame([], f"{key} {dict(vectors.dtypes)[key]}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        for row in _sums(points, tree, size).collect():
            centroids[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(size)]
        tree.destroy()
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = tree.value.nearest(_matrix(batch.column("point"), size))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    found = stored(points.mapInArrow(assigned, f"id {dict(points.dtypes)['id']}, cluster int, distance long"), "clustered-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # one row for each centroid
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

