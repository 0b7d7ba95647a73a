"""Clustering vectors around centroids, exactly, with a vantage-point tree.

The vectors hold integers, so distances and means are exact and a rerun gives the same
clusters.  Each round builds a tree of the centroids and sends it to all tasks.  A vector visits
the branches that may hold its nearest centroid in the order of their least possible distance,
and leaves out only those that lie farther away than the best centroid so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.llm.components import saved

DIMENSIONS = 64
CLUSTERS, ROUNDS = 40, 5
UNITS = 256  # that a component of 1.0 is counted in
LARGEST_COMPONENT = 1 << 27  # squared distances of 64 such components still fit 64 bits
LEAF = 4  # centroids in a leaf of the tree
SLACK = 1e-12  # relative error of a bound that is worked out in floating point
ROWS_AT_ONCE = 4096


@dataclass
class CentroidTree:
    """Centroids as nested balls: a node has a vantage point, and its children lie within a range of distances from it.

    Leaves have no vantage point but up to ``LEAF`` centroids.  Searching ``k`` centroids holds some ``k``
    numbers for each vector in work, which suits up to some thousand centroids.
    """

    centroids: np.ndarray
    members: list[np.ndarray]  # of a leaf its centroids, of other nodes the vantage point
    children: list[list[tuple[int, float, float]]]  # node, and the least and largest distance from the vantage point

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidTree:
        tree = cls(centroids, [], [])
        if len(centroids):
            tree._add(np.arange(len(centroids)))
        return tree

    def _add(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        self.children.append([])
        if len(numbers) <= LEAF:
            self.members.append(numbers)
            return node
        self.members.append(numbers[:1])
        far = np.sqrt(_squared(self.centroids[numbers[1:]], self.centroids[numbers[0]]).astype(np.float64))
        order = np.argsort(far, kind="stable")
        for half in np.array_split(order, 2):
            self.children[node].append((self._add(numbers[1:][half]), float(far[half[0]]), float(far[half[-1]])))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector its nearest centroid, of equally near ones the first, and the squared distance."""
        rows = np.arange(len(vectors))
        best, chosen = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), dtype=np.int64)
        bounds = np.full((len(vectors), len(self.members)), np.inf)  # least distance to a node that is still to be visited
        bounds[:, 0] = 0
        while len(rows):
            visited = bounds[rows].argmin(axis=1)
            for node in np.unique(visited):
                here = rows[visited == node]
                reached, bounds[here, node] = bounds[here, node], np.inf
                for number in self.members[node]:
                    squared = _squared(vectors[here], self.centroids[number])
                    nearer = (squared < best[here]) | (squared == best[here]) & (number < chosen[here])
                    best[here[nearer]], chosen[here[nearer]] = squared[nearer], number
                for child, least, largest in self.children[node]:
                    distance = np.sqrt(squared.astype(np.float64))  # to the vantage point
                    gap = np.maximum(distance - largest, least - distance) - SLACK * (distance + largest)
                    bounds[here, child] = np.maximum(reached, gap)
            rows = rows[bounds[rows].min(axis=1) <= np.sqrt(best[rows].astype(np.float64)) * (1 + SLACK)]  # equally near ones count too
        return chosen, best


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = vectors - point
    return np.einsum("ij,ij->i", away, away)


def _assigned(batches: Iterator[pa.RecordBatch], tree: CentroidTree) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            vectors = part.column("point").flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)
            yield part.column("vec_id"), vectors, *tree.nearest(vectors)


def _totals(batches: Iterator[pa.RecordBatch], tree: CentroidTree) -> Iterator[pa.RecordBatch]:
    """Size and componentwise sum of each cluster among a task's vectors."""
    sizes, sums = np.zeros(len(tree.centroids), dtype=np.int64), np.zeros_like(tree.centroids)
    for _, vectors, chosen, _ in _assigned(batches, tree):
        sizes += np.bincount(chosen, minlength=len(sizes))
        np.add.at(sums, chosen, vectors)
    full = np.flatnonzero(sizes)
    yield pa.RecordBatch.from_pydict({"cluster": full.astype(np.int32), "size": sizes[full], "sums": pa.array(list(sums[full]), pa.list_(pa.int64()))})


def _clusters(batches: Iterator[pa.RecordBatch], tree: CentroidTree) -> Iterator[pa.RecordBatch]:
    for ids, _, chosen, squared in _assigned(batches, tree):
        yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": chosen.astype(np.int32), "distance": squared})


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and the integer ``point`` of each vector that has all its components.

    Vectors with another length, or with null, non-finite or huge (beyond 500,000) components, are left out.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(UNITS)))
    usable = lambda x: F.coalesce(F.abs(x) < LARGEST_COMPONENT, F.lit(False))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled"))
    return vectors.where((F.size("scaled") == dimensions) & F.forall("scaled", usable)).select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("point"))


def first_centroids(vectors: DataFrame, count: int, seed: int = 2) -> np.ndarray:
    """The points of the ``count`` vectors whose ids have the smallest hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(draw.alias("draw"), "point").orderBy("draw", "point").limit(count).collect()
    return np.array([row["point"] for row in rows], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree.build(centroids))
    found = vectors.mapInArrow(lambda batches: _totals(batches, tree.value), "cluster int, size long, sums array<long>")
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *total in found.groupBy("cluster").agg(F.sum("size"), *sums).collect():  # a row for each centroid
        moved[cluster] = np.array(total, dtype=np.int64) // size
    tree.unpersist()
    return moved


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The ``cluster`` and squared ``distance`` of each vector after ``rounds`` moves, and the final centroids.

    ``vectors`` has ``vec_id`` and an integer ``point``.  With fewer vectors than ``clusters``, each begins one.
    """
    vectors = saved(vectors)
    centroids = first_centroids(vectors, clusters)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree.build(centroids))
    return vectors.mapInArrow(lambda batches: _clusters(batches, tree.value), "vec_id long, cluster int, distance long"), centroids


def _centroid_digest(centroids: np.ndarray) -> Column:
    """The SHA-256 of the components of the row's centroid."""
    return F.sha2(F.element_at(F.array(*(F.lit(",".join(map(str, c))) for c in centroids.tolist())).cast("array<string>"), F.col("cluster") + 1), 256)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every whole vector, beside how closely its cluster and all clusters hold together.

    A sum of distances that exceeds 64 bits is null.
    """
    found, centroids = clustered(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    found = saved(found)
    sizes = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))  # a row for each centroid
    total = F.try_sum("cluster_inertia").over(Window.partitionBy())
    sizes = sizes.select("*", total.alias("inertia"), _centroid_digest(centroids).alias("centroid_sha256"))
    return found.join(F.broadcast(sizes), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
