"""Product-side queries over the raw metadata lines.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame (fitting the price splits runs one small job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.operators import buckets, cleaning, reports
from reviewhouse.operators import products as prod
from reviewhouse.session import cut_lineage
from reviewhouse.sources import json_lines
from reviewhouse.sources.tables import read_meta_lines


def json_scan_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records of every metadata line that parses under the lenient rules."""
    return json_lines.parse_product_lines(read_meta_lines(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed product records with a key; repeated keys are kept."""
    return cleaning.drop_null_keys(json_scan_schema(spark, data_dir), ("asin",))


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_keys(spark, data_dir)


def corrupt_meta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: lines that do not parse, or parse without a key, with the reason."""
    rejects = json_lines.product_line_rejects(read_meta_lines(spark, data_dir))
    return rejects.select("line_id", "shard", "reason", "line")


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of keyed product records, as the product job logs it."""
    return keyed_records(spark, data_dir).agg(F.count(F.lit(1)).alias("clean_rows"))


def json_scan_lenient_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata lines read with lenient rules and a schema inferred from all lines."""
    return json_lines.read_json_inferred(read_meta_lines(spark, data_dir), lenient=True)


def generic_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic cleaning configured for product metadata.

    Parse, remove U+0000 from title and description, drop keyless records,
    drop ``line_id`` and ``imUrl``, then keep one row per distinct record.
    """
    return cleaning.generic_clean(
        json_scan_schema(spark, data_dir),
        nul_columns=("title", "description"),
        null_keys=("asin",),
        drop=("line_id", "imUrl"),
        distinct=True,
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.flatten_products(keyed_records(spark, data_dir))


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.flatten_categories(keyed_records(spark, data_dir))


def flatten_related(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.flatten_related(keyed_records(spark, data_dir))


def sales_rank_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.sales_rank_entries(keyed_records(spark, data_dir))


def exact_price_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact equal-frequency splits for 30 price buckets over keyed records."""
    return buckets.exact_price_splits(keyed_records(spark, data_dir))


def price_quantile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate splits (relative rank error 0.01) for 30 price buckets."""
    return buckets.approx_price_splits(keyed_records(spark, data_dir))


def stored_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product dimension rows before bucketing, stored so that several passes parse the lines once."""
    return cut_lineage(_product_rows(spark, data_dir, keep), "product-rows")


def bucketed_products(rows: DataFrame) -> DataFrame:
    """Product rows with their exact equal-frequency price bucket.

    The splits are fitted first (at most 29 values) and then applied as a
    plain expression.
    """
    splits = buckets.fitted_splits(buckets.exact_price_splits(rows))
    return rows.withColumn("bucket_id", buckets.bucket_of("price", splits))


def assign_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucketed_products(cut_lineage(keyed_records(spark, data_dir).select("line_id", "asin", "price"), "prices"))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with exact equal-frequency price buckets."""
    return bucketed_products(stored_rows(spark, data_dir))


def dim_pricebucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.dim_pricebucket(dim_products(spark, data_dir))


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.dim_categories(keyed_records(spark, data_dir))


def _product_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product dimension rows without the bucket, for queries that do not need it."""
    return prod.product_rows(keyed_records(spark, data_dir), keep)


def known_category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.known_category_filter(dim_products(spark, data_dir))


def priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.priced_products(dim_products(spark, data_dir))


def price_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.price_range_filter(_product_rows(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins over the prices strictly between 0 and 150."""
    return reports.price_histogram(price_range_filter(spark, data_dir))


def top10_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories(_product_rows(spark, data_dir), 10)


def top5_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories(_product_rows(spark, data_dir), 5)


def duplicate_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in two or more records, with their record, version and price counts.

    A version is a distinct record ignoring ``line_id``; records are compared
    through a 256-bit digest of their JSON form so the shuffle carries a short
    key instead of whole descriptions.
    """
    records = keyed_records(spark, data_dir)
    fields = [c for c in records.columns if c != "line_id"]
    digest = F.sha2(F.to_json(F.struct(*fields)), 256)
    return (
        records.select("asin", "price", digest.alias("version"))
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct("price").alias("prices"),
        )
        .where(F.col("records") >= 2)
    )


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per single category label, and how many have it first in a path."""
    records = keyed_records(spark, data_dir)
    labels = (
        records.select("asin", F.posexplode("categories").alias("path_no", "path"))
        .select("asin", F.posexplode("path").alias("pos", "label"))
        .where(F.col("label").isNotNull())
        .groupBy("label", "asin")
        .agg(F.max((F.col("pos") == 0).cast("int")).alias("first"))
    )
    return labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("products"), F.sum("first").cast("long").alias("depth_one")
    )


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand text: records, priced records and min, max and mean price."""
    rows = flatten_products(spark, data_dir).where(F.col("brand").isNotNull())
    valid = F.when(~F.isnan("price"), F.col("price"))
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(valid).alias("priced"),
        F.min(valid).alias("min_price"),
        F.max(valid).alias("max_price"),
        F.avg(valid).alias("avg_price"),
    )


def sales_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales-rank category: ranked records and the best and worst rank."""
    return (
        sales_rank_entry(spark, data_dir)
        .where(F.col("sales_rank_type").isNotNull())
        .groupBy("sales_rank_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("sales_rank_pos").alias("best_rank"),
            F.max("sales_rank_pos").alias("worst_rank"),
        )
    )


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered product pairs listed as bought together, with the records listing them.

    Each record pairs its own key with each listed id (a record counts once per
    pair), so the work is linear in the list lengths -- never all pairs within
    a list.
    """
    records = keyed_records(spark, data_dir)
    # Distinct ids per record, so a record counts once per pair.
    pairs = (
        records.select(
            "asin", F.explode(F.array_distinct(F.col("related.bought_together"))).alias("other")
        )
        .where(F.col("other").isNotNull() & (F.col("other") != F.col("asin")))
        .select(
            F.least("asin", "other").alias("product_a"),
            F.greatest("asin", "other").alias("product_b"),
        )
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("records"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's distinct prices in the order in which they first occur."""
    records = json_scan_schema(spark, data_dir).where(F.col("asin").isNotNull() & F.col("price").isNotNull())
    first = records.groupBy("asin", "price").agg(F.min("line_id").alias("first_line_id"))
    order = Window.partitionBy("asin").orderBy("first_line_id", "price")
    return first.select("asin", F.row_number().over(order).alias("position"), "price", "first_line_id")
