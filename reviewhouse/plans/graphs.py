"""Queries over the related-products graph of the product metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.operators import graph
from reviewhouse.plans.products import keyed_records
from reviewhouse.schemas import RELATED_LISTS

def _no_ids():
    return F.array().cast(T.ArrayType(T.StringType()))


def related_links(records: DataFrame) -> DataFrame:
    """Directed links from each record's key to every id in its four related
    lists (NULL ids and self-links dropped; duplicates kept)."""
    lists = [F.coalesce(F.col("related")[name], _no_ids()) for name in RELATED_LISTS]
    return (
        records.select(F.col("asin").alias("src"), F.explode(F.flatten(F.array(*lists))).alias("dst"))
        .where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
    )


def related_vertices(records: DataFrame, links: DataFrame) -> DataFrame:
    """Every keyed product and every id any of them lists."""
    return (
        records.select(F.col("asin").alias("id"))
        .unionByName(links.select(F.col("dst").alias("id")))
        .distinct()
    )


def related_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected related-products graph."""
    records = keyed_records(spark, data_dir)
    links = related_links(records)
    components = graph.connected_components(
        related_vertices(records, links), graph.undirected_edges(links)
    )
    return components.select(F.col("id").alias("asin"), "component", "component_size")


def related_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) over the directed related-products graph."""
    records = keyed_records(spark, data_dir)
    links = related_links(records)
    edges = links.distinct()
    ranks = graph.pagerank(related_vertices(records, links), edges, damping=0.85)
    return ranks.select(F.col("id").alias("asin"), "rank")
