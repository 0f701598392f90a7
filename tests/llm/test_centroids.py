"""Clusters against a search of every centroid for every vector."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from thalassa.llm.centroids import CentroidSearch, cluster_vectors


def brute(vectors, centroids):
    distances = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("spread, centroids", [(0, 30), (400, 30), (30_000_000, 12), (5, 1)])
def test_search_finds_the_nearest_and_the_smaller_of_equals(spread, centroids):
    rng = np.random.default_rng(centroids)
    level = rng.integers(-spread, spread + 1, size=(500, 1))
    vectors = rng.integers(-3, 4, size=(500, 8)) + level
    chosen = np.concatenate([vectors[: centroids - 1], vectors[:1]])  # the first one twice
    cluster, distance, compared = CentroidSearch(chosen).nearest(vectors)
    expected = brute(vectors, chosen)
    assert (cluster == expected[0]).all() and (distance == expected[1]).all()
    if spread == 400:  # means tell these centroids apart, so most are never compared
        assert compared.mean() < 5


def test_deviations_reject_centroids_of_equal_mean():
    vectors = np.array([[k, -k] for k in range(0, 1000, 10)])
    _, distance, compared = CentroidSearch(vectors).nearest(vectors[:3])
    assert distance.tolist() == [0, 0, 0] and compared.max() < len(vectors) / 2


def cluster_rows(vectors, clusters, rounds):
    """Lloyd's rounds in plain Python over ``(id, components)``."""
    ids, rows = [i for i, _ in vectors], np.array([v for _, v in vectors])
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest()))
    centroids = rows[order[:clusters]].copy()
    for _ in range(rounds):
        cluster, _ = brute(rows, centroids)
        for k in set(cluster.tolist()):
            own = rows[cluster == k]
            centroids[k] = [sum(column) // len(own) for column in own.T.tolist()]
    cluster, distance = brute(rows, centroids)
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted(
        (-1 if i is None else i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), marks[c])
        for i, c, d in zip(ids, cluster, distance)
    )


def test_clusters_of_odd_rows(spark):
    rng = np.random.default_rng(5)
    good = [(i, rng.normal(size=4).round(3).tolist()) for i in range(60)]
    good += [(None, [0.5] * 4), (7, good[7][1]), (61, good[3][1])]  # no id, a repeated row, a copy
    odd = [(100, None), (101, []), (102, [1.0] * 3), (103, [1.0, None, 1.0, 1.0]), (104, [1.0, float("nan"), 0.0, 0.0]),
           (105, [float("inf"), 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "own") for i, v in good + odd], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(table, clusters=6, rounds=3, dimensions=4).drop("compared").collect()
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in good]
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == cluster_rows(whole, 6, 3)
    assert cluster_vectors(table.limit(0)).collect() == []
    few = cluster_vectors(table.where("vec_id < 3"), dimensions=4).collect()
    assert sorted(r["distance"] for r in few) == [0, 0, 0]
