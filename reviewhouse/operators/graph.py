"""Graph algorithms on edge DataFrames: connected components, PageRank and triangles.

The first two are iterations of joins and aggregations. No vertex's neighbourhood is
ever collected into one row or one task: per-vertex minima and rank sums are
partial aggregates, so a product listed by a third of all records is
combined inside every task before its shuffle. Lineage is cut every
round (``cut_lineage``): each round refers to the previous one several times,
so without the cut the query plan itself would grow exponentially; with it a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import cut_lineage


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (a, b) with a < b; self-links dropped."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .distinct()
    )


def _both_directions(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest vertex around ``u``."""
    nbr = _both_directions(e)
    low = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nbr.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("x"), F.col("m").alias("y"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    oriented = e.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(low, "u")
    return linked.select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
        low.select(F.col("u").alias("x"), F.col("m").alias("y"))
    )


def _normalise(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every vertex: the smallest vertex id connected to it.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    the edge set into stars centred on each component's smallest vertex in
    O(log^2 n) rounds. ``vertices`` has column ``id``; ``edges`` has ``a`` and
    ``b``. Returns ``id``, ``component`` and ``component_size``.
    """
    e = edges
    previous = None
    for _ in range(max_rounds):
        e = cut_lineage(_normalise(_small_star(_normalise(_large_star(e)))), "components")
        # A round that leaves the edge set unchanged has reached the fixed
        # point: stars centred on each component's smallest vertex.
        row = e.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h"),
        ).first()
        fingerprint = (row["n"], row["h"])
        if fingerprint == previous:
            break
        previous = fingerprint
    else:
        raise RuntimeError("connected components did not converge")
    leaf_of = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
    labelled = vertices.select("id").distinct().join(leaf_of, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("id", "component", "component_size")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> DataFrame:
    """PageRank by power iteration; ranks sum to 1.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + dangling/N)``
    where ``dangling`` is the rank held by vertices without out-edges.
    ``vertices`` has ``id``; ``edges`` has distinct ``src`` and ``dst``.
    Iterates until no rank changes by more than ``tolerance`` relative.
    """
    spark = vertices.sparkSession
    ids = vertices.select("id").distinct()
    ids = cut_lineage(ids, "pagerank-vertices")
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = cut_lineage(
        edges.join(out_degree, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")),
        "pagerank-edges",
    )
    has_out = out_degree.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = ids.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    )
    ranks = cut_lineage(ranks, "pagerank-ranks")
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        base = (1.0 - damping) / n + damping * dangling / n
        incoming = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new = ranks.join(incoming.withColumnRenamed("dst", "id"), "id", "left").select(
            "id",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("previous"),
        )
        new = cut_lineage(new, "pagerank-ranks")
        # One aggregate gives both the convergence test and the next round's
        # dangling mass.
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks = new.drop("previous")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    return ranks.select("id", "rank")


def triangles(edges: DataFrame) -> DataFrame:
    """For each vertex in a triangle: ``id``, ``neighbours`` and ``triangles``, the number that hold it.

    ``edges`` has distinct undirected edges ``a`` < ``b``. Each edge is turned from
    the vertex with fewer neighbours to the one with more. A triangle then has one
    vertex from which two edges go out, and no vertex has more than sqrt(2 * edges) of
    these, so a hub's neighbours are never paired with each other.
    """
    degree = _both_directions(edges).groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    order = lambda side: degree.select(F.col("u").alias(side), F.struct("degree", F.col("u").alias("id")).alias(f"of_{side}"))
    ranked = edges.join(order("a"), "a").join(order("b"), "b")
    turned = cut_lineage(ranked.select(F.least("of_a", "of_b").alias("low"), F.greatest("of_a", "of_b").alias("high")), "turned-edges")
    wedges = turned.select("low", F.col("high").alias("x")).join(turned.select("low", F.col("high").alias("y")), "low").where("x < y")
    found = wedges.join(turned.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    corners = found.select(F.explode(F.array("low", "x", "y")).alias("v"))
    return corners.groupBy("v").agg(F.count(F.lit(1)).alias("triangles")).select("v.id", F.col("v.degree").alias("neighbours"), "triangles")
