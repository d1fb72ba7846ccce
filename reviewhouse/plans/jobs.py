"""Jobs: pipelines that write warehouse tables and files.

The library-level jobs take DataFrames and a ``Warehouse`` and run eagerly;
the ``(spark, data_dir)`` functions below wire them to the input tables and
to a fresh folder under the shared root, then return what the job stored.

Scans are shared wherever possible: the product job parses the metadata lines
once (persisted narrow rows feed both the split fit and the write), and the
dimensions are derived from the tables just written rather than from the raw
input again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from reviewhouse.functions import truncate_label
from reviewhouse.operators import buckets, keys, reports
from reviewhouse.operators import products as prod
from reviewhouse.operators import reviews as rv
from reviewhouse.schemas import FACT_REVIEW_KEY, FCT_REVIEWS, PRIMARY_KEYS, WAREHOUSE_TABLES
from reviewhouse.session import cut_lineage, scratch_dir
from reviewhouse.sources import csv as csv_io
from reviewhouse.sources import json_lines, shards
from reviewhouse.sources.tables import read_meta_lines, read_review_lines, read_reviews
from reviewhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAR_TABLES = tuple(WAREHOUSE_TABLES)
REJECTS_TABLE = "review_rejects"


class KeyViolation(RuntimeError):
    """A dimension table would break its primary key."""


# ---------------------------------------------------------------- the jobs


def run_review_job(reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the review facts, the reviewer dimension and the impossible-date rejects.

    The reviewer dimension is derived from the facts just written, so the raw
    reviews are cleaned once. Returns the stored facts.
    """
    warehouse.write("fct_reviews", rv.fct_reviews(reviews))
    warehouse.write(REJECTS_TABLE, rv.review_date_rejects(reviews))
    facts = warehouse.table("fct_reviews")
    warehouse.write("dim_reviewers", facts.select("reviewer_id", "reviewer_name").distinct())
    return facts


def _check_keys(tables: dict[str, DataFrame]) -> None:
    reports_ = [keys.key_violations(df, name, PRIMARY_KEYS[name]) for name, df in tables.items()]
    bad = [
        r for r in reduce(DataFrame.unionByName, reports_).collect()
        if r["null_keys"] or r["repeated_keys"]
    ]
    if bad:
        raise KeyViolation(f"primary key violations: {[r.asDict() for r in bad]}")


def run_product_job(meta_lines: DataFrame, warehouse: Warehouse, exact: bool = True) -> DataFrame:
    """Parse, key, flatten and bucket the products; write the three product tables.

    The narrow product rows are persisted so the JSON is parsed once for both
    the split fit and the write. The number of keyed records is logged from
    an observation of the write itself, without another pass. The price
    bucket and category dimensions are checked for key violations before any
    of the three tables is replaced. Returns the stored product dimension.
    """
    records = prod.keyed_products(json_lines.parse_product_lines(meta_lines))
    rows = prod.product_rows(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = buckets.exact_price_splits(rows) if exact else buckets.approx_price_splits(rows)
        dim = rows.withColumn("bucket_id", buckets.bucket_of("price", buckets.fitted_splits(fit)))
        dims = {
            "dim_pricebucket": buckets.dim_pricebucket(dim),
            # dim_products stores a missing category as NULL; the category
            # dimension keeps it as the empty text.
            "dim_categories": dim.select(F.coalesce("category", F.lit("")).alias("category")).distinct(),
        }
        _check_keys(dims)
        observed = Observation("keyed_products")
        warehouse.write("dim_products", dim.observe(observed, F.count(F.lit(1)).alias("rows")))
        log.info("keyed product records: %s", observed.get["rows"])
        for name, df in dims.items():
            warehouse.write(name, df)
    finally:
        rows.unpersist()
    return warehouse.table("dim_products")


def refresh_star_schema(meta_lines: DataFrame, reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Full refresh: both raw inputs to the five typed tables, replacing earlier contents.

    Rows with impossible review dates go to the rejects table. The products
    come first: their key check stops the refresh before any table changes.
    Returns the stored row count of each star-schema table.
    """
    run_product_job(meta_lines, warehouse, exact=True)
    run_review_job(reviews, warehouse)
    return warehouse.row_counts(STAR_TABLES)


def report(warehouse: Warehouse) -> DataFrame:
    """The daily report over the warehouse tables, all charts stacked in one result.

    ``chart`` names the chart and ``position`` orders its rows; labels are cut
    to 7 characters for the treemap (top10) and 23 for the other charts.
    """
    products = warehouse.table("dim_products")
    facts = warehouse.table("fct_reviews")
    ratings = reports.rating_distribution(facts)
    rating_order = Window.orderBy(F.desc("review_count"), F.asc_nulls_first("rating"))
    ratings = ratings.select(
        F.lit("ratings").alias("chart"),
        F.row_number().over(rating_order).alias("position"),
        F.col("rating").cast("string").alias("full_label"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.col("review_count").alias("row_count"),
    )
    hist = reports.price_histogram(prod.price_range_filter(products)).select(
        F.lit("price_histogram").alias("chart"),
        (F.col("bin") + 1).alias("position"),
        F.lit(None).cast("string").alias("full_label"),
        F.col("bin_start").alias("lower"),
        F.col("bin_end").alias("upper"),
        F.col("product_count").alias("row_count"),
    )
    charts = [ratings, hist]
    for name, k in (("top10", 10), ("top5", 5)):
        top = reports.top_categories(products, k)
        order = Window.orderBy(F.desc("product_count"), F.asc("category"))
        charts.append(
            top.select(
                F.lit(name).alias("chart"),
                F.row_number().over(order).alias("position"),
                F.col("category").alias("full_label"),
                F.lit(None).cast("double").alias("lower"),
                F.lit(None).cast("double").alias("upper"),
                F.col("product_count").alias("row_count"),
            )
        )
    stacked = reduce(DataFrame.unionByName, charts)
    label = F.when(F.col("chart") == "top10", truncate_label("full_label", 7)).otherwise(
        truncate_label("full_label", 23)
    )
    return stacked.select(
        "chart",
        F.col("position").cast("int").alias("position"),
        label.alias("label"),
        "full_label",
        "lower",
        "upper",
        F.col("row_count").cast("long").alias("row_count"),
    )


def stage_and_load_facts(facts: DataFrame, staging_path: str, warehouse: Warehouse, num_files: int = 50) -> DataFrame:
    """Stage facts as ``num_files`` headerless gzip CSV files, then bulk-load them by position.

    Values are written untrimmed so they load back unchanged; a value that
    does not fit its column fails the load. Returns the loaded table.
    """
    csv_io.write_csv(facts, staging_path, num_files=num_files, compression="gzip", trim=False)
    loaded = csv_io.read_csv_records(facts.sparkSession, staging_path, FCT_REVIEWS)
    warehouse.write("fct_reviews", loaded)
    return warehouse.table("fct_reviews")


def latest_products(rows: DataFrame) -> DataFrame:
    """One row per product, from the record with the largest line id.

    A keyed aggregate, so repeated keys collapse inside every task before the
    shuffle.
    """
    return keys.latest_per_key(rows, ("product_id",), ("source_line_id",))


def upsert_products(warehouse: Warehouse, meta_lines: DataFrame, name: str = "products", buckets_: int = 64) -> DataFrame:
    """Merge new metadata lines into the stored product table in place; the latest line wins.

    The table is partitioned by a hash bucket of the key. Only the buckets that
    the new lines touch are read and overwritten; choose ``buckets_`` for the
    size of the table, so that a usual set of new lines touches few of them.
    Merging lines already merged changes nothing.
    """
    spark = meta_lines.sparkSession
    records = prod.keyed_products(json_lines.parse_product_lines(meta_lines))
    incoming = prod.product_rows(records, keep=("line_id",)).select(
        "product_id", "category", "title", "price", F.col("line_id").alias("source_line_id"),
        F.pmod(F.xxhash64("product_id"), F.lit(buckets_)).cast("int").alias("key_bucket"),
    )
    incoming = cut_lineage(latest_products(incoming), "new-products")
    try:
        current = warehouse.table(name)
    except AnalysisException:  # the table does not exist yet
        current = None
    merged = incoming
    if current is not None:
        touched = [r["key_bucket"] for r in incoming.select("key_bucket").distinct().collect()]
        old = current.where(F.col("key_bucket").isin(touched)).select(*incoming.columns)
        merged = cut_lineage(latest_products(old.unionByName(incoming)), "product-merge")
    with_dynamic_overwrite(spark, lambda: merged.write.mode("overwrite").partitionBy("key_bucket").parquet(warehouse.path(name)))
    return spark.read.schema(merged.schema).parquet(warehouse.path(name)).drop("key_bucket")


def with_dynamic_overwrite(spark: SparkSession, write) -> None:
    """Run ``write`` with partition overwrite limited to the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        write()
    finally:
        spark.conf.set(key, before)


def _review_arrivals(reviews: DataFrame, drop: DataFrame) -> DataFrame:
    """Facts of the history and of a new drop, with an arrival order.

    History rows arrive in ``ingest_ts`` order, then every row of the new drop
    in ``line_id`` order.
    """
    history = rv.fct_reviews(reviews, extra=("ingest_ts",)).select(
        *rv.FACT_COLUMNS, F.lit(0).alias("_batch"), F.unix_micros("ingest_ts").alias("_arrival")
    )
    new = rv.fct_reviews(drop, extra=("line_id",)).select(
        *rv.FACT_COLUMNS, F.lit(1).alias("_batch"), F.col("line_id").alias("_arrival")
    )
    return history.unionByName(new).where(F.col("reviewer_id").isNotNull() & F.col("product_id").isNotNull())


def merge_review_drop(reviews: DataFrame, drop: DataFrame) -> DataFrame:
    """One fact per review key, from its latest arrival (then higher rating, larger name)."""
    latest = keys.latest_per_key(
        _review_arrivals(reviews, drop), FACT_REVIEW_KEY, ("_batch", "_arrival", "rating", "reviewer_name")
    )
    return latest.select(*rv.FACT_COLUMNS)


def upsert_review_drop(warehouse: Warehouse, drop: DataFrame, name: str = "facts_by_month") -> DataFrame:
    """Merge a new review drop into facts stored by review month, in place.

    Only the months the drop touches are read, merged and overwritten; a drop
    of recent reviews rewrites a few partitions, not the table. Applying the
    same drop twice gives the same table.
    """
    spark = drop.sparkSession
    month = F.trunc("review_date", "month")
    new = rv.fct_reviews(drop, extra=("line_id",)).where(
        F.col("reviewer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    new = cut_lineage(new, "new-reviews")
    # Calendar months are few, and as plain values they prune the partitions that are read.
    touched = [r["review_month"] for r in new.select(month.alias("review_month")).distinct().collect()]
    current = warehouse.table(name).where(F.col("review_month").isin(touched))
    arrivals = current.select(
        *rv.FACT_COLUMNS, F.lit(0).alias("_batch"), F.col("_arrival")
    ).unionByName(new.select(*rv.FACT_COLUMNS, F.lit(1).alias("_batch"), F.col("line_id").alias("_arrival")))
    merged = keys.latest_per_key(arrivals, FACT_REVIEW_KEY, ("_batch", "_arrival", "rating", "reviewer_name"))
    # The merged rows of a drop count as settled history for the next drop.
    settled = merged.select(*rv.FACT_COLUMNS, F.col("_arrival"), month.alias("review_month"))
    staged = cut_lineage(settled, "review-merge")
    with_dynamic_overwrite(spark, lambda: staged.write.mode("overwrite").partitionBy("review_month").parquet(warehouse.path(name)))
    return warehouse.table(name).select(*rv.FACT_COLUMNS)


# ------------------------------------------------- queries over the inputs


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, "warehouse"))


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five warehouse tables and return their stored row counts."""
    warehouse = _fresh_warehouse(spark)
    return refresh_star_schema(read_meta_lines(spark, data_dir), read_reviews(spark, data_dir), warehouse)


def product_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product job with approximate price splits; returns the stored product dimension."""
    return run_product_job(read_meta_lines(spark, data_dir), _fresh_warehouse(spark), exact=False)


def review_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review job; returns the stored facts."""
    return run_review_job(read_reviews(spark, data_dir), _fresh_warehouse(spark))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, then build the stacked report from its tables."""
    warehouse = _fresh_warehouse(spark)
    refresh_star_schema(read_meta_lines(spark, data_dir), read_reviews(spark, data_dir), warehouse)
    return report(warehouse)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys of the keyed dimensions and of the facts' described key."""
    from reviewhouse.plans import products as product_plans
    from reviewhouse.plans import reviews as review_plans

    products = product_plans.dim_products(spark, data_dir)
    facts = review_plans.fct_reviews(spark, data_dir)
    categories = prod.dim_categories(product_plans.keyed_records(spark, data_dir))
    parts = [
        keys.key_violations(buckets.dim_pricebucket(products), "dim_pricebucket", PRIMARY_KEYS["dim_pricebucket"]),
        keys.key_violations(categories, "dim_categories", PRIMARY_KEYS["dim_categories"]),
        keys.key_violations(facts, "fct_reviews", FACT_REVIEW_KEY),
    ]
    return reduce(DataFrame.unionByName, parts)


def facts_partitioned_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by review year; report rows per stored partition."""
    warehouse = _fresh_warehouse(spark)
    facts = rv.fct_reviews(read_reviews(spark, data_dir)).withColumn("year", F.year("review_date"))
    warehouse.write("fct_reviews", facts, partition_by=("year",))
    stored = warehouse.table("fct_reviews")
    return stored.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def csv_sink_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviewer dimension as 15 headerless gzip CSV files; return the written records."""
    from reviewhouse.plans import reviews as review_plans
    from reviewhouse.schemas import DIM_REVIEWERS

    path = scratch_dir(spark, "dim_reviewers_csv")
    csv_io.write_csv(review_plans.dim_reviewers(spark, data_dir), path, num_files=15, compression="gzip")
    return csv_io.written_records(spark, path, DIM_REVIEWERS)


def csv_sink_empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension as gzip CSV with empty text and NULL alike; return the records."""
    from reviewhouse.plans import products as product_plans
    from reviewhouse.schemas import DIM_PRODUCTS

    path = scratch_dir(spark, "dim_products_csv")
    csv_io.write_csv(product_plans.dim_products(spark, data_dir), path, compression="gzip", empty_as_null=True)
    return csv_io.written_records(spark, path, DIM_PRODUCTS, empty_as_null=True)


def staged_csv_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the facts as 50 gzip CSV files and bulk-load them into a typed table."""
    facts = rv.fct_reviews(read_reviews(spark, data_dir))
    return stage_and_load_facts(facts, scratch_dir(spark, "fct_reviews_csv"), _fresh_warehouse(spark))


def reshard_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the metadata lines into plain text shards of at most 300,000 lines."""
    lines = read_meta_lines(spark, data_dir).select("line_id", "line")
    sharded = cut_lineage(shards.assign_shards(lines), "shards")
    shards.write_text_shards(sharded, scratch_dir(spark, "meta_shards"))
    return shards.shard_summary(sharded)


# The reviewer dimension as a SQL template over a working table.
DISTINCT_REVIEWERS_TEMPLATE = "SELECT DISTINCT reviewer_id, reviewer_name FROM {src}"


def run_sql_over_frame(
    df: DataFrame,
    query: str,
    write_path: str | None = None,
    num_files: int | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Run a SQL template over ``df`` (named ``{src}`` in the text); optionally write it as CSV.

    The frame is bound as a query parameter, not registered globally, so
    concurrent callers cannot collide on a view name.
    """
    result = df.sparkSession.sql(query, src=df)
    if write_path is not None:
        csv_io.write_csv(result, write_path, num_files=num_files, compression=compression)
    return result


def sql_over_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewer dimension produced by a SQL template over the facts, staged as 15 CSV files."""
    facts = rv.fct_reviews(read_reviews(spark, data_dir))
    return run_sql_over_frame(facts, DISTINCT_REVIEWERS_TEMPLATE, scratch_dir(spark, "sql_csv"), 15)


def parse_or_quarantine(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse raw review lines against the explicit review schema; write the ones that don't parse to ``quarantine``."""
    json_lines.review_line_rejects(lines).select("line_id", "line").write.parquet(quarantine)
    return json_lines.parse_review_lines(lines)


def review_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the newest review drop; its other lines go to a quarantine."""
    return parse_or_quarantine(read_review_lines(spark, data_dir), scratch_dir(spark, "review_quarantine"))


def review_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the newest review drop that are not one strict JSON object."""
    return json_lines.review_line_rejects(read_review_lines(spark, data_dir)).select("line_id", "line")


# Child table, parent table, and the columns that should agree.
REFERENCES = (
    ("fct_reviews", "product_id", "dim_products", "product_id"),
    ("fct_reviews", "reviewer_id", "dim_reviewers", "reviewer_id"),
    ("dim_products", "bucket_id", "dim_pricebucket", "bucket_id"),
    ("dim_products", "category", "dim_categories", "category"),
)

# Keys are counted on both sides before they meet, so a hot key is one row.
REFERENCE_CHECK = """
SELECT '{child}' AS child_table, '{parent}' AS parent_table,
       coalesce(sum(c.n), 0) AS child_rows,
       coalesce(sum(c.n) FILTER (WHERE c.k IS NULL), 0) AS null_keys,
       coalesce(sum(c.n) FILTER (WHERE c.k IS NOT NULL AND p.n IS NULL), 0) AS dangling_rows,
       coalesce(sum(c.n) FILTER (WHERE p.n > 1), 0) AS multiplied_rows
FROM (SELECT {child_key} AS k, count(*) AS n FROM {{{child}}} GROUP BY 1) c
LEFT JOIN (SELECT {parent_key} AS k, count(*) AS n FROM {{{parent}}} GROUP BY 1) p ON c.k = p.k
"""


def warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the references between the stored tables with SQL over the warehouse."""
    warehouse = _fresh_warehouse(spark)
    refresh_star_schema(read_meta_lines(spark, data_dir), read_reviews(spark, data_dir), warehouse)
    checks = [REFERENCE_CHECK.format(child=c, child_key=ck, parent=p, parent_key=pk) for c, ck, p, pk in REFERENCES]
    return warehouse.sql(" UNION ALL ".join(checks))


def review_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_lines.json_field_profile(read_review_lines(spark, data_dir))


def json_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest review drop read as strict JSON with an inferred schema."""
    return json_lines.read_json_inferred(read_review_lines(spark, data_dir), lenient=False)


def incremental_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier nine tenths of the metadata lines, then upsert the rest by product; the latest line wins."""
    lines, warehouse = read_meta_lines(spark, data_dir), _fresh_warehouse(spark)
    last = lines.agg(F.percentile_approx("line_id", 0.9)).first()[0]
    upsert_products(warehouse, lines.where(F.col("line_id") <= F.lit(last)))
    return upsert_products(warehouse, lines.where(F.col("line_id") > F.lit(last)))


def review_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one wide table: every review fact with its product's latest record.

    A product with several records gives one row to the join, so no review is
    repeated; reviews of unknown products stay, with NULLs.
    """
    from reviewhouse.plans import products as product_plans

    records = product_plans.bucketed_products(product_plans.stored_rows(spark, data_dir, keep=("line_id",)))
    latest = latest_products(records.withColumnRenamed("line_id", "source_line_id")).drop("source_line_id")
    warehouse = _fresh_warehouse(spark)
    facts = rv.fct_reviews(read_reviews(spark, data_dir))
    warehouse.write("review_mart", facts.join(latest, "product_id", "left").select(*rv.FACT_COLUMNS, "category", "title", "price", "bucket_id"))
    return warehouse.table("review_mart")


def refresh_from_dumps(spark: SparkSession, meta_dump: str, review_dump: str, warehouse: Warehouse) -> DataFrame:
    """Full refresh from two dumps of JSON lines, plain or compressed.

    A gzip file can only be read by one task, so each dump is first split into
    plain text files that later scans read in parallel. Returns the rows and
    the distinct rows of each table.
    """
    meta, reviews = (shards.split_dump(spark, dump, scratch_dir(spark, "dump")) for dump in (meta_dump, review_dump))
    refresh_star_schema(meta, json_lines.parse_review_lines(reviews), warehouse)
    distinct = [
        warehouse.table(name).distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("table_name", F.lit(name))
        for name in STAR_TABLES
    ]
    return warehouse.row_counts(STAR_TABLES).join(reduce(DataFrame.unionByName, distinct), "table_name")


def incremental_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review history, then merge the newest drop into it by review key."""
    warehouse = _fresh_warehouse(spark)
    history = rv.fct_reviews(read_reviews(spark, data_dir), extra=("ingest_ts",)).where(
        F.col("reviewer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    settled = keys.latest_per_key(
        history.withColumn("_arrival", F.unix_micros("ingest_ts")).drop("ingest_ts"),
        FACT_REVIEW_KEY,
        ("_arrival", "rating", "reviewer_name"),
    ).withColumn("review_month", F.trunc("review_date", "month"))
    warehouse.write("facts_by_month", settled, partition_by=("review_month",))
    drop = json_lines.parse_review_lines(read_review_lines(spark, data_dir))
    return upsert_review_drop(warehouse, drop)
