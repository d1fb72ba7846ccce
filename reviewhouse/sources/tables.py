"""Readers for the input tables stored as Parquet under one folder, and for text files of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw inputs of the warehouse, as the loading jobs receive them.
META_LINES = "meta_lines"  # product metadata, one lenient JSON text per row
REVIEWS = "reviews"  # review records already read from the review dump
REVIEW_LINES = "review_lines"  # the newest review drop, one strict JSON text per row


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, plain or gzip, as ``line_id``, ``shard`` (the file's name) and ``line``.

    ``path`` may be a folder or a glob. The ids are unique and rise within a
    file; they are given anew with each read.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("shard"), F.col("value").alias("line")
    )


def read_meta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, META_LINES)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWS)


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_LINES)
