"""Queries that are answered from small tables stored once: a word index and monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewhouse.plans.reviews import fct_reviews
from reviewhouse.session import scratch_dir
from reviewhouse.sources.sketches import MonthlySketches
from reviewhouse.sources.tables import read_reviews
from reviewhouse.sources.text_index import TextIndex

SEARCHES = ("broken charger", "great kettle for the price", "noisy speaker after a week", "très bien", "UPDATE")


def review_search(spark: SparkSession, data_dir: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Index all review texts, then find the ten most relevant ones for each search."""
    index = TextIndex(spark, scratch_dir(spark, "review-words"))
    index.store(read_reviews(spark, data_dir), "reviewText")
    return index.search(list(searches)).withColumnRenamed("text", "reviewText")


def stored_reviewer_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers of the twelve months that end with each month, from one stored summary a month."""
    sketches = MonthlySketches(spark, scratch_dir(spark, "reviewer-sketches"))
    sketches.store(fct_reviews(spark, data_dir), "review_date", "reviewer_id")
    return sketches.trailing(12).withColumnRenamed("distinct_ids", "reviewers")
