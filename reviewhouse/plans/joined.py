"""Queries joining the review facts to the product dimension.

One product holds about a tenth of all reviews, so facts are never joined row
by row to products. Each query first aggregates the facts to one row per
product (or per product and reviewer) -- a partial aggregate that collapses
the hot product inside every task -- and only then joins. Both join sides are
then at most one row per key; adaptive execution picks a broadcast at run time
when the product side is measured small, and splits any remaining skewed
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators import products as prod
from reviewhouse.plans import products as product_plans
from reviewhouse.plans import reviews as review_plans


def _fact_totals(facts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").cast("long").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products with no product record, and their fact rows."""
    per_product = _fact_totals(review_plans.facts(spark, data_dir), ("product_id",))
    known = product_plans.keyed_records(spark, data_dir).select(F.col("asin").alias("product_id")).distinct()
    return per_product.join(known, "product_id", "left_anti").select("product_id", "review_count")


def reviews_by_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewed products and mean rating per price bucket (NULL included).

    A product's bucket is the smallest non-NULL bucket among its records.
    """
    per_product = _fact_totals(review_plans.facts(spark, data_dir), ("product_id",))
    bucket = (
        product_plans.dim_products(spark, data_dir)
        .groupBy("product_id")
        .agg(F.min("bucket_id").alias("bucket_id"))
    )
    return (
        per_product.join(bucket, "product_id", "left")
        .groupBy("bucket_id")
        .agg(
            F.sum("review_count").cast("long").alias("review_count"),
            F.count(F.lit(1)).alias("reviewed_products"),
            (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
        )
    )


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category text: reviews, distinct reviewers and mean rating.

    A review counts once for each distinct category its product has.
    """
    per_pair = _fact_totals(review_plans.facts(spark, data_dir), ("product_id", "reviewer_id"))
    categories = (
        prod.product_rows(product_plans.keyed_records(spark, data_dir))
        .where(F.col("category").isNotNull())
        .select("product_id", "category")
        .distinct()
    )
    per_category_reviewer = (
        per_pair.join(categories, "product_id")
        .groupBy("category", "reviewer_id")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rated").alias("rated"),
        )
    )
    return per_category_reviewer.groupBy("category").agg(
        F.sum("review_count").cast("long").alias("review_count"),
        F.count(F.lit(1)).alias("reviewers"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
    )


def category_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node of the category tree: products placed there or below, their reviews and mean rating.

    ``path`` holds the labels from the top. A product counts once for a node, however
    many of its paths and records lead there.
    """
    records = product_plans.keyed_records(spark, data_dir).select(F.col("asin").alias("product_id"), F.explode("categories").alias("labels"))
    labels = records.select("product_id", F.array_compact("labels").alias("labels")).where(F.size("labels") > 0)
    upto = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.slice("labels", 1, n))
    placed = labels.select("product_id", F.explode(upto).alias("path")).distinct()
    per_product = _fact_totals(review_plans.facts(spark, data_dir), ("product_id",))
    return (
        placed.join(per_product, "product_id", "left")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("review_count"), F.lit(0)).cast("long").alias("review_count"),
            (F.sum("rating_sum") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating"),
        )
    )
