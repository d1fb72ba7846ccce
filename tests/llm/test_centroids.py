"""Clusters against all distances worked out, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from reviewhouse.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, steps int"


def all_distances(rows, k, rounds):
    """Members, squared distances and centroids, by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    at, x = np.array([v for _, v in order[:k]]), np.array([v for _, v in kept])
    for n in range(rounds + 1):
        apart = ((x[:, None] - at[None]) ** 2).sum(-1)
        cluster = apart.argmin(1)
        if n < rounds:
            at = np.array([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else at[c] for c in range(len(at))])
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(kept, cluster, apart.min(1), strict=True)), at


def clustered(spark, rows, k=6, rounds=5):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    members, at = centroids.cluster_vectors(df, size=4, k=k, rounds=rounds)
    return sorted((r.vec_id, r.cluster, r.distance) for r in members.collect()), at


@pytest.mark.parametrize("spread", [0.02, 1.0, 40.0])
def test_clusters_match_all_distances(spark, spread):
    # A small spread gives many equal vectors and equal distances.
    draw = np.random.default_rng(3)
    rows = [(i, (spread * draw.normal(size=4) + i % 5).tolist()) for i in range(600)]
    rows += [(7, rows[7][1]), (1000, None), (1001, []), (1002, [1.0]), (1003, [1.0, None, 2.0, 3.0]), (1004, [1.0, float("nan"), 2.0, 3.0]), (1005, [1.0, float("-inf"), 2.0, 3.0])]
    found, at = clustered(spark, rows)
    wanted, centres = all_distances(rows, 6, 5)
    assert found == wanted and (at == centres).all()


def test_few_vectors(spark):
    assert clustered(spark, []) == ([], pytest.approx(np.zeros(0)))
    one = [(5, [0.5, -0.5, 0.0, 1.0])]
    assert clustered(spark, one)[0] == [(5, 0, 0)]
    same = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(9)]
    assert clustered(spark, same)[0] == [(i, 0, 0) for i in range(9)]


def test_huge_components_are_refused(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        clustered(spark, [(1, [1e30, 0.0, 0.0, 0.0])])
