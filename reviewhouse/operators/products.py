"""Flattening of product records and the product-side dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import (
    category_or_null,
    category_text,
    empty_to_null,
    joined_category_path,
    joined_list,
    sales_rank_pos,
    sales_rank_type,
    trim_space,
)
from reviewhouse.schemas import RELATED_LISTS


def keyed_products(records: DataFrame) -> DataFrame:
    """Parsed product records that carry a key; repeated keys are kept."""
    return records.where(F.col("asin").isNotNull())


def flatten_products(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Thirteen flat columns per record: joined categories, the four related
    lists joined, and the first sales-rank entry. Text is not trimmed."""
    return records.select(
        *keep,
        "asin",
        joined_category_path("categories").alias("categories"),
        "title",
        "price",
        "imUrl",
        "description",
        "brand",
        *[joined_list(F.col("related")[name]).alias(name) for name in RELATED_LISTS],
        sales_rank_type("salesRank").alias("sales_rank_type"),
        sales_rank_pos("salesRank").alias("sales_rank_pos"),
    )


def flatten_categories(records: DataFrame) -> DataFrame:
    return records.select("line_id", joined_category_path("categories").alias("category_text"))


def flatten_related(records: DataFrame) -> DataFrame:
    return records.select(
        "line_id", *[joined_list(F.col("related")[name]).alias(name) for name in RELATED_LISTS]
    )


def sales_rank_entries(records: DataFrame) -> DataFrame:
    return records.select(
        "line_id",
        sales_rank_type("salesRank").alias("sales_rank_type"),
        sales_rank_pos("salesRank").alias("sales_rank_pos"),
    )


def product_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product dimension columns before bucketing: id, category, title, price.

    The category and title are trimmed and NULL when empty, as the warehouse
    stores them.
    """
    return records.select(
        *keep,
        F.col("asin").alias("product_id"),
        category_or_null("categories").alias("category"),
        empty_to_null(trim_space("title")).alias("title"),
        "price",
    )


def dim_categories(records: DataFrame) -> DataFrame:
    """Every distinct trimmed category path text; ``""`` for products without one.

    Trimming happens before the distinct, so ``A`` and ``A `` give one row.
    """
    return records.select(category_text("categories").alias("category")).distinct()


def known_category_filter(dim_products: DataFrame) -> DataFrame:
    """Rows whose category is not NULL and not exactly ``None`` (no wildcard)."""
    return dim_products.where(F.col("category").isNotNull() & (F.col("category") != "None"))


def priced_products(dim_products: DataFrame) -> DataFrame:
    """Rows whose price is neither NULL nor NaN."""
    return dim_products.where(F.col("price").isNotNull() & ~F.isnan("price"))


def price_range_filter(dim_products: DataFrame, low: float = 0.0, high: float = 150.0) -> DataFrame:
    """Prices strictly between ``low`` and ``high``; NULL and NaN are out."""
    p = F.col("price")
    return dim_products.where((p > low) & (p < high) & ~F.isnan(p)).select("price")
