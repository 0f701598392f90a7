"""Clusters of vectors around centroids, found without comparing every pair.

Each vector looks for its nearest centroid by equal-average equal-variance
search.  Centroids are sorted by the mean of their components.  The search
starts at the mean of the vector and goes outwards, and two inequalities spare
it most exact distances.  For ``d`` dimensions, with ``m`` the mean and ``v`` the
length of what is left of a vector when its mean is taken from each component,

    distance**2 >= d * (m1 - m2)**2 + (v1 - v2)**2

The first term alone ends the search once it exceeds the best distance, as all
further centroids lie further out; both together reject a single centroid.
What remains is compared exactly, in whole numbers.

Defined results: vectors that are missing, have another number of components or
one that is not finite belong to no cluster and are left out.  Rows that repeat
count as often as they occur.  A NULL ``vec_id`` is clustered, but starts a
cluster only where too few other vectors exist.  Fewer vectors than clusters
make one cluster for each.  Other columns are not read; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.llm.fixed_point import fixed_point, matrix
from thalassa.session import ship_code, stored
from thalassa.sources.catalog import read_table

CLUSTERS = 40
ROUNDS = 5
SEED = 2
DIMENSIONS = 64

# Share of the squared lengths by which rounding may raise a bound.
SLACK = 1e-9

NEAREST_DDL = "vec_id long, cluster int, distance long, compared int"


class CentroidSearch:
    """The nearest of a few centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray) -> None:
        sums = centroids.sum(axis=1)
        self.numbers = np.argsort(sums, kind="stable")
        self.centroids = centroids[self.numbers]
        self.sums, self.deviations, self.lengths = self._measures(self.centroids)
        # With an end on both sides, a search needs no test for running out.
        self.ends = np.r_[-np.inf, self.sums, np.inf]

    @staticmethod
    def _measures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum of the components, length without the mean, length."""
        dimensions = vectors.shape[1]
        sums, squares = vectors.sum(axis=1), np.einsum("ij,ij->i", vectors, vectors)
        deviations = np.sqrt((dimensions * squares - sums * sums) / dimensions)
        return sums.astype(np.float64), deviations, np.sqrt(squares)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per vector the number of its nearest centroid (the smaller one of
        equals), the squared distance, and how many distances were computed."""
        count, dimensions = vectors.shape
        sums, deviations, lengths = self._measures(vectors)
        best = np.full(count, np.iinfo(np.int64).max)
        cluster = np.full(count, len(self.numbers))
        compared = np.zeros(count, dtype=np.int32)
        above = np.searchsorted(self.sums, sums) + 1  # places in ``ends``
        below = above - 1
        searching = np.arange(count)
        while searching.size:
            mean = sums[searching]
            down, up = mean - self.ends[below[searching]], self.ends[above[searching]] - mean
            go_up = up < down
            at = np.where(go_up, above[searching], below[searching]) - 1
            bound = np.minimum(up, down) ** 2 / dimensions
            slack = SLACK * (lengths[searching] + self.lengths[at % len(self.lengths)]) ** 2
            going = bound <= best[searching] + slack
            going &= np.isfinite(bound)
            searching, at, bound, slack, go_up = (x[going] for x in (searching, at, bound, slack, go_up))
            above[searching[go_up]] += 1
            below[searching[~go_up]] -= 1
            bound += (deviations[searching] - self.deviations[at]) ** 2
            close = bound <= best[searching] + slack
            rows, at = searching[close], at[close]
            apart = vectors[rows] - self.centroids[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.numbers[at]
            compared[rows] += 1
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = distance[better], number[better]
        return cluster, best, compared


def nearest_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance, compared`` for ``vectors`` (``vec_id, components``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = CentroidSearch(centroids)
        for batch in batches:
            if batch.num_rows:
                cluster, distance, compared = searcher.nearest(matrix(batch.column(1)))
                found = pa.array(cluster, pa.int32()), pa.array(distance), pa.array(compared)
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["vec_id", "cluster", "distance", "compared"])

    ship_code()
    return vectors.select(F.col("vec_id").cast("long"), "components").mapInArrow(search, NEAREST_DDL)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean of their vectors, rounded down; those without vectors stay.

    Each task adds its vectors up, so what is shuffled and returned are sums
    per centroid and component.
    """
    count, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = CentroidSearch(centroids)
        sums = np.zeros((count, dimensions + 1), dtype=np.int64)  # the last column counts vectors
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column(0))
                cluster = searcher.nearest(rows)[0]
                order = np.argsort(cluster, kind="stable")
                there, first = np.unique(cluster[order], return_index=True)
                sums[there, :-1] += np.add.reduceat(rows[order], first, axis=0)
                sums[:, -1] += np.bincount(cluster, minlength=count)
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    ship_code()
    parts = vectors.select("components").mapInArrow(add, "cluster long, place long, total long")
    sums = np.zeros((count, dimensions + 1), dtype=np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster, place] = total
    size = sums[:, -1:]
    return np.where(size > 0, sums[:, :-1] // np.maximum(size, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS
) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id, embedding``).

    Components count as ``floor(256 * x)``.  The first centroids are the vectors
    whose ids, hashed with ``seed``, come first.  Returns ``vec_id, cluster``,
    the squared ``distance`` to its centroid, that distance summed over the
    cluster (``cluster_inertia``) and over all (``inertia``), and the SHA-256 of
    the centroid's components.
    """
    whole = vectors.select("vec_id", fixed_point(F.col("embedding")).alias("components"))
    whole = stored(whole.where(F.size("components") == dimensions), "clusters")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(mark.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([row["components"] for row in first], dtype=np.int64).reshape(len(first), dimensions)
    if first:
        for _ in range(rounds):
            centroids = moved_centroids(whole, centroids)
        whole = nearest_centroids(whole, centroids)
    else:
        whole = vectors.sparkSession.createDataFrame([], NEAREST_DDL)
    found = stored(whole, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    rows = [
        (number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
        if number in inertia
    ]
    ddl = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    totals = vectors.sparkSession.createDataFrame(rows, ddl)
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "compared"
    )


def clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector in the ``embeddings`` table."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
