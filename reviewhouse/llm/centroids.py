"""Clusters of vectors around centroids, exactly as if every distance were worked out.

Lloyd's rounds assign each vector to its nearest centroid and move every centroid to the
middle of its vectors. Few vectors change their cluster after the first round, so each
keeps two bounds: the largest possible distance to its own centroid and the least
possible one to any other. Only where they overlap after a move are distances worked out.
Such a search begins at the nearer of the two centroids that were nearest last time, and
goes through the others by their distance from it. What lies outside a ball cannot be
nearer than the two best so far, so the ball shrinks with each find and ends the search.

Bounds are floating-point numbers with a margin; distances that decide are integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.frames import read_table, stored, without

SIZE = 64  # components of a vector
SCALE = 64  # steps in which a component is counted
CLUSTERS = 16
ROUNDS = 3
SEED = 1

LARGEST = 1 << 27  # of a component in steps; sums of 64 squares of differences then fit into 64 bits
MARGIN = 1e-9  # relative; far above the error of a square root

STATE = "cluster int, second int, upper double, lower double, distance long"


def whole_vectors(vectors: DataFrame, column: str = "embedding", size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """Rows whose vector has ``size`` components, all of them finite, with ``steps``: each as floor(scale * x)."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    fits = F.forall(x, lambda v: F.abs(v) * scale < LARGEST)
    checked = F.when(fits, steps).otherwise(F.raise_error(F.lit("a component is too large for exact distances")))
    return without(vectors, "steps").where((F.size(x) == size) & finite).withColumn("steps", checked)


def first_centroids(vectors: DataFrame, id_column: str, k: int, seed: int) -> np.ndarray:
    """``k`` vectors that a hash of their ids picks, in the order of the hashes; equal ids go by their vectors."""
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_column).cast("string")), 256)
    rows = vectors.select(key.alias("key"), "steps").orderBy("key", "steps").limit(k).collect()
    return np.array([r.steps for r in rows], np.int64)


class Search:
    """Nearest centroids of many vectors at a time, from what is known about them since the last round."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray) -> None:
        self.centroids = centroids
        self.moved = moved
        # For each centroid the others by their distance from it, itself first.
        apart = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(-1).astype(float))
        np.fill_diagonal(apart, -1.0)
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, 1)
        # The longest way that any other centroid moved.
        self.others = np.array([max([0.0, *np.delete(moved, c)]) for c in range(len(moved))])

    def distances(self, x: np.ndarray, c: np.ndarray) -> np.ndarray:
        return ((x - self.centroids[c]) ** 2).sum(1)

    def __call__(self, x: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """New values of all but ``x``, and the squared distance to the centroid."""
        cluster, second = cluster.copy(), second.copy()
        upper, lower = upper + self.moved[cluster], lower - self.others[cluster]
        left = np.flatnonzero(~(upper * (1 + MARGIN) < lower))
        # Often the exact distance to its own centroid already settles it.
        upper[left] = np.sqrt(self.distances(x[left], cluster[left]))
        left = left[~(upper[left] * (1 + MARGIN) < lower[left])]
        if len(left):
            cluster[left], second[left], upper[left], lower[left] = self._scan(x[left], cluster[left], second[left])
        return cluster, second, upper, lower, self.distances(x, cluster)

    def _scan(self, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        da, db = self.distances(x, a), self.distances(x, b)
        swap = (db < da) | ((db == da) & (b < a))
        start, best, next_best = np.where(swap, b, a), np.where(swap, db, da), np.where(swap, da, db)
        known, second, cluster = np.where(swap, a, b), np.where(swap, a, b), np.where(swap, b, a)
        alone = a == b  # the first round, or a single centroid: no second one is known
        next_best = np.where(alone, np.iinfo(np.int64).max, next_best)
        centre = np.sqrt(best)
        rows = np.arange(len(x))
        for step in range(1, len(self.centroids)):
            # A centroid nearer than the second best is less than both distances away from the start.
            ball = (centre[rows] + np.sqrt(next_best[rows])) * (1 + MARGIN)
            rows = rows[self.apart[start[rows], step] <= ball]
            if not len(rows):
                break
            other = self.near[start[rows], step]
            new = alone[rows] | (other != known[rows])
            at, other = rows[new], other[new]
            d = self.distances(x[at], other)
            wins = (d < best[at]) | ((d == best[at]) & (other < cluster[at]))
            runs_up = ~wins & (d < next_best[at])
            i, j = at[wins], at[runs_up]
            second[i], next_best[i] = cluster[i], best[i]
            cluster[i], best[i] = other[wins], d[wins]
            second[j], next_best[j] = other[runs_up], d[runs_up]
        lower = np.where(next_best == np.iinfo(np.int64).max, np.inf, np.sqrt(next_best))
        return cluster, second, np.sqrt(best), lower


def assigned(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Assign each vector of ``steps`` to the nearest centroid; equally near ones go by their number.

    ``vectors`` has the columns of an earlier assignment, or none. ``moved`` tells how far each centroid has moved since.
    """
    kept = [c for c in vectors.columns if c not in ("cluster", "second", "upper", "lower", "distance")]
    fresh = "cluster" not in vectors.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids, moved)
        for batch in batches:
            n = batch.num_rows
            x = batch.column("steps").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, -1)
            if fresh:
                before = [np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n)]
            else:
                before = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "second", "upper", "lower")]
            cluster, second, upper, lower, distance = search(x, *before)
            state = [pa.array(cluster, pa.int32()), pa.array(second, pa.int32()), pa.array(upper), pa.array(lower), pa.array(distance, pa.int64())]
            yield pa.record_batch([*[batch.column(c) for c in kept], *state], [*kept, "cluster", "second", "upper", "lower", "distance"])

    own = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in kept)
    return vectors.mapInArrow(assign, own + STATE)


def moved_centroids(members: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster's vectors; a centroid without vectors stays."""
    total = lambda i: F.sum(F.get("steps", F.lit(i)).cast("long"))
    out = centroids.copy()
    for row in members.groupBy("cluster").agg(F.count(F.lit(1)), *[total(i) for i in range(centroids.shape[1])]).collect():
        cluster, n, *sums = row
        out[cluster] = [s // n for s in sums]
    return out


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", size: int = SIZE, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` in ``k`` groups; returns the rows with ``cluster`` and ``distance``, and the centroids.

    ``distance`` is squared and in steps. Rows whose vector is null, has another length or a component that is null or
    not finite are left out. Rows with equal ids or vectors count each on their own. With fewer than ``k`` rows there are
    as many centroids as rows. Of the input only the id column is kept, so other columns cannot clash.
    The centroids and their sums, ``k`` rows each, are all that reaches the driver.
    """
    whole = whole_vectors(vectors.select(F.col(id_column), F.col(column).alias("_vector")), "_vector", size)
    rows = stored(whole.select(id_column, "steps"), "vectors")
    centroids = first_centroids(rows, id_column, k, seed)
    if not len(centroids):
        return rows.select(id_column, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    moved = np.zeros(len(centroids))
    for _ in range(rounds):
        rows = stored(assigned(rows, centroids, moved), "clusters")
        after = moved_centroids(rows, centroids)
        moved = np.sqrt(((after - centroids) ** 2).sum(1).astype(float)) * (1 + MARGIN)
        centroids = after
    return stored(assigned(rows, centroids, moved).select(id_column, "cluster", "distance"), "clusters"), centroids


def fingerprint(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the sums of distances and the centroid's fingerprint."""
    members, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    sums = {r["cluster"]: r["d"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    # As many values as there are clusters.
    by_cluster = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("cluster")) if values else F.lit(None)
    cluster_sum: Column = by_cluster([sums.get(c, 0) for c in range(len(centroids))]).cast("long")
    prints = by_cluster([fingerprint(c) for c in centroids]).cast("string")
    return members.select("vec_id", "cluster", "distance", cluster_sum.alias("cluster_inertia"), F.lit(sum(sums.values())).cast("long").alias("inertia"), prints.alias("centroid_sha256"))
