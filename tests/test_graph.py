"""Graph operators against plain-Python union-find and power iteration."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from compare import bag
from reviewhouse.operators import graph
from reviewhouse.plans import graphs
from reviewhouse.plans.products import keyed_records


def _components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return [(v, min(g), len(g)) for g in groups.values() for v in g]


def _pagerank(vertices, edges, d=0.85, rounds=500):
    n = len(vertices)
    out = defaultdict(set)
    for s, t in edges:
        out[s].add(t)
    rank = {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in vertices if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in vertices}
        for s, targets in out.items():
            for t in targets:
                new[t] += d * rank[s] / len(targets)
        rank = new
    return rank


def test_components_on_built_graph(spark):
    # A chain, a star, a pair and an isolated vertex; ids chosen so the
    # smallest id of each group is not an endpoint of the first edge.
    edges = [("m", "k"), ("k", "z"), ("z", "b"), ("c", "x"), ("c", "y"), ("c", "w"), ("p", "q")]
    vertices = sorted({v for e in edges for v in e} | {"solo"})
    v_df = spark.createDataFrame([(v,) for v in vertices], "id string")
    e_df = graph.undirected_edges(spark.createDataFrame(edges, "src string, dst string"))
    got = graph.connected_components(v_df, e_df).collect()
    assert bag(got) == bag(_components(vertices, edges))


def test_pagerank_on_built_graph(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "a")]
    vertices = ["a", "b", "c", "d", "e"]
    v_df = spark.createDataFrame([(v,) for v in vertices], "id string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["rank"] for r in graph.pagerank(v_df, e_df).collect()}
    want = _pagerank(vertices, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in vertices:
        assert abs(got[v] - want[v]) <= 1e-3 * want[v]


@pytest.fixture(scope="module")
def sample_graph(spark):
    from conftest import data_root

    data_dir = os.path.join(data_root(), "sf0.001")
    links = graphs.related_links(keyed_records(spark, data_dir)).collect()
    records = keyed_records(spark, data_dir).select("asin").collect()
    vertices = sorted({r["asin"] for r in records} | {l["dst"] for l in links})
    edges = {(l["src"], l["dst"]) for l in links}
    return data_dir, vertices, edges


def test_components_on_sample(spark, sample_graph):
    data_dir, vertices, edges = sample_graph
    got = graphs.related_product_components(spark, data_dir).collect()
    assert bag(got) == bag(_components(vertices, edges))


def test_pagerank_on_sample(spark, sample_graph):
    data_dir, vertices, edges = sample_graph
    got = {r["asin"]: r["rank"] for r in graphs.related_product_rank(spark, data_dir).collect()}
    want = _pagerank(vertices, edges)
    assert set(got) == set(want)
    for v in vertices:
        assert abs(got[v] - want[v]) <= 1e-3 * want[v]
