"""How products relate: by common reviewers, by listed links and by their titles."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators import edit_distance, graph, pairs, recommend
from reviewhouse.plans import products
from reviewhouse.plans.graphs import related_links
from reviewhouse.plans.reviews import REVIEW_FACTS_CTE, fct_reviews
from reviewhouse.session import cut_lineage

CO_REVIEWED_PRODUCTS_SQL = REVIEW_FACTS_CTE + """
, links as (select distinct reviewer_id, product_id from facts),
sizes as (select product_id, count(*) as n from links group by product_id)
select p.product_a, p.product_b, p.common_reviewers, p.common_reviewers / (a.n + b.n - p.common_reviewers) as similarity
from (
    select x.product_id as product_a, y.product_id as product_b, count(*) as common_reviewers
    from links x join links y on x.reviewer_id = y.reviewer_id and x.product_id < y.product_id
    group by all having count(*) >= 2
) p join sizes a on a.product_id = p.product_a join sizes b on b.product_id = p.product_b
"""


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products with at least two common reviewers, and the share of common ones among all of theirs."""
    found = pairs.pairs_with_common_members(fct_reviews(spark, data_dir), "reviewer_id", "product_id")
    either = F.col("members_a") + F.col("members_b") - F.col("common")
    return found.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("common").alias("common_reviewers"), (F.col("common") / either).alias("similarity"))


def frequent_sets(links: DataFrame, basket: str, item: str, least: int, share: int) -> DataFrame:
    """Sets of two or more items that at least ``least`` baskets, and one in ``share`` of all, hold: ``items`` and ``support``.

    Items that are too rare on their own go first. So a basket has at most as
    many items as can be frequent, however many it began with.
    """
    links = links.select(F.col(basket).alias("basket"), F.col(item).alias("item")).where("basket IS NOT NULL AND item IS NOT NULL").distinct()
    baskets = links.select("basket").distinct().count()
    support = max(least, -(-baskets // share))
    frequent = links.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).select("item")
    held = cut_lineage(links.join(frequent, "item", "left_semi").groupBy("basket").agg(F.collect_list("item").alias("items")), "baskets")
    # The share is taken of the baskets that have a frequent item; half a basket less keeps rounding from changing the limit.
    share_of = (support - 0.5) / max(held.count(), support)
    sets = FPGrowth(itemsCol="items", minSupport=share_of).fit(held).freqItemsets
    return sets.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), F.col("freq").alias("support"))


def frequent_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that at least ten reviewers, and one in five hundred, all reviewed."""
    found = frequent_sets(fct_reviews(spark, data_dir), "reviewer_id", "product_id", least=10, share=500)
    return found.withColumnRenamed("items", "products")


def related_product_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the triangles of mutually related products, and their share of all pairs of its neighbours."""
    links = related_links(products.keyed_records(spark, data_dir))
    found = graph.triangles(graph.undirected_edges(links))
    pairs_around = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.select(F.col("id").alias("asin"), "neighbours", "triangles", (F.col("triangles") / pairs_around).alias("clustering"))


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product titles that differ by one or two characters."""
    titles = products.stored_rows(spark, data_dir).select("title")
    return edit_distance.similar_texts(titles, "title").toDF("title_a", "title_b", "distance")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each reviewer to try next, learned from all ratings."""
    return recommend.recommend(fct_reviews(spark, data_dir), "reviewer_id", "product_id", "rating")
