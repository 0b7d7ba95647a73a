"""Exact clusters against a plain version that compares every vector with every centroid."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from support import data_folder

from aerostat.llm.clustering import CentroidTree, clustered, embedding_clusters, whole_vectors


def brute_force(embeddings, clusters=40, rounds=5):
    """{vec_id: (cluster, squared distance)} and the centroids, in plain integers."""
    points = {}
    for vec_id, vector in embeddings:
        if vector is not None and len(vector) == 64 and all(x is not None and np.isfinite(x) for x in vector):
            points[vec_id] = np.floor(256 * np.array(vector, dtype=np.float64)).astype(np.int64)
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]]

    def nearest():
        return {i: min((int(((p - c) ** 2).sum()), k) for k, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        held = nearest()
        for k in range(len(centroids)):
            own = [points[i] for i, (_, cluster) in held.items() if cluster == k]
            if own:
                centroids[k] = np.sum(own, axis=0) // len(own)
    return {i: (cluster, distance) for i, (distance, cluster) in nearest().items()}, centroids


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_clusters_are_those_of_brute_force(spark, name):
    frame = pd.read_parquet(f"{data_folder(name)}/embeddings.parquet").drop_duplicates("vec_id")
    expected, centroids = brute_force(zip(frame["vec_id"], frame["embedding"], strict=True))
    found = embedding_clusters(spark, data_folder(name)).collect()
    if name != "odd":  # which repeats ids
        assert len(found) == len(expected)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    for row in found:
        assert row.inertia == sum(r.distance for r in found)
        assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("spread", [2, 1000])
def test_tree_finds_the_first_of_the_nearest(spread):
    draw = np.random.default_rng(spread)
    centroids, vectors = (draw.integers(-spread, spread, (count, 5)) for count in (70, 5000))
    squared = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    chosen, best = CentroidTree.build(centroids).nearest(vectors)
    assert (chosen == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()


def test_vectors_that_are_not_whole_are_left_out(spark):
    good = [0.5] * 64
    rows = [(1, good, "x"), (2, good, "x"), (3, None, "x"), (4, [], "x"), (5, good[1:], "x"), (6, [None, *good[1:]], "x"),
            (7, [float("nan"), *good[1:]], "x"), (8, [float("-inf"), *good[1:]], "x"), (9, [1e30, *good[1:]], "x"), (None, good, "x")]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string"))
    found, centroids = clustered(vectors, clusters=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert centroids.tolist() == [[128] * 64] * 2
    assert clustered(vectors.where("false"))[0].count() == 0
