"""Schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

STRING_LIST = T.ArrayType(T.StringType())

# The four lists of the ``related`` object of a product record, in the order
# they are declared and flattened.
RELATED_LISTS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")

RELATED = T.StructType([T.StructField(name, STRING_LIST) for name in RELATED_LISTS])

# Fixed schema of one product metadata record, in declaration order.
PRODUCT_RECORD = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("categories", T.ArrayType(STRING_LIST)),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("related", RELATED),
        T.StructField("brand", T.StringType()),
        T.StructField("salesRank", T.StringType()),
    ]
)

# Fields kept as the text of whatever value they have.
RAW_FIELDS = ("salesRank",)

# The nine fields of a raw review record.
REVIEW_RECORD = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

# Warehouse tables of the star schema.
FCT_REVIEWS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
)

DIM_REVIEWERS = T.StructType(
    [
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
    ]
)

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("bucket_id", T.IntegerType()),
    ]
)

DIM_PRICEBUCKET = T.StructType(
    [
        T.StructField("bucket_id", T.IntegerType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
    ]
)

DIM_CATEGORIES = T.StructType([T.StructField("category", T.StringType())])

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "fct_reviews": FCT_REVIEWS,
    "dim_reviewers": DIM_REVIEWERS,
    "dim_products": DIM_PRODUCTS,
    "dim_pricebucket": DIM_PRICEBUCKET,
    "dim_categories": DIM_CATEGORIES,
}

# Primary keys the warehouse enforces, and the fact table's described key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_pricebucket": ("bucket_id",),
    "dim_categories": ("category",),
}
FACT_REVIEW_KEY = ("reviewer_id", "product_id", "review_date")
