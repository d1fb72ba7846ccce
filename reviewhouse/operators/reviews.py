"""Cleaning of review records into review facts.

Every operator here is a projection and a filter: no shuffle, so the cleaning
runs in the same stage as the scan and scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import (
    DATE_IMPOSSIBLE,
    helpful_to_string,
    rating_to_int,
    review_date,
    review_date_complete,
    review_date_status,
    strip_nul,
    trim_space,
)
from reviewhouse.functions.reviews import DEFAULT_MONTH

FACT_COLUMNS = ("product_id", "rating", "reviewer_id", "reviewer_name", "review_date")


def with_review_date(reviews: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Add ``review_date`` (repaired, or NULL) and ``date_status`` to raw reviews."""
    return reviews.withColumns(
        {
            "review_date": review_date("reviewTime", default_month),
            "date_status": review_date_status("reviewTime", default_month),
        }
    )


def kept_reviews(reviews: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Raw review rows whose date repairs to a real date, with ``review_date`` and ``rating`` added.

    Repeated rows stay; every input column is kept.
    """
    # The date comes out of a one-row generator, so the optimizer cannot copy
    # its expression into the filter below: it is computed once per row, and
    # the generated code stays small enough to be compiled by the JIT.
    dated = F.inline(F.array(F.struct(review_date("reviewTime", default_month).alias("review_date"))))
    return (
        reviews.select("*", dated)
        .where(F.col("review_date").isNotNull())
        .withColumn("rating", rating_to_int("overall"))
    )


def fct_reviews(reviews: DataFrame, default_month: str = DEFAULT_MONTH, extra: tuple[str, ...] = ()) -> DataFrame:
    """The review fact table: one row per raw review with a real date.

    ``rating`` is the rating truncated toward zero, ``reviewer_name`` the name
    without surrounding white space. ``extra`` raw columns (such as
    ``ingest_ts``) can be carried along.
    """
    return kept_reviews(reviews, default_month).select(
        F.col("asin").alias("product_id"),
        "rating",
        F.col("reviewerID").alias("reviewer_id"),
        trim_space("reviewerName").alias("reviewer_name"),
        "review_date",
        *extra,
    )


def reviews_with_text(reviews: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Cleaned reviews keeping text, summary and Unix time; text is not altered."""
    return kept_reviews(reviews, default_month).select(
        "asin",
        F.col("rating").alias("overall"),
        "reviewText",
        "reviewerID",
        "reviewerName",
        "summary",
        "unixReviewTime",
        F.col("review_date").alias("reviewTime"),
    )


def review_date_rejects(reviews: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Raw rows whose date text has three tokens but names no real date, unchanged."""
    return reviews.where(review_date_status("reviewTime", default_month) == DATE_IMPOSSIBLE)


def drop_incomplete_dates(reviews: DataFrame) -> DataFrame:
    """Raw rows whose date text is present and has at least three tokens."""
    return reviews.where(review_date_complete("reviewTime"))


def parse_review_dates(reviews: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Every row's date text with its repaired date and status."""
    return reviews.select(
        "reviewTime",
        review_date("reviewTime", default_month).alias("review_date"),
        review_date_status("reviewTime", default_month).alias("status"),
    )


def impute_missing_month(reviews: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Rows whose month token is empty, with the date repaired to ``default_month``."""
    missing_month = review_date_complete("reviewTime") & (F.substring_index("reviewTime", " ", 1) == "")
    return reviews.where(missing_month).select(
        "reviewTime", review_date("reviewTime", default_month).alias("review_date")
    )


def rating_as_int(reviews: DataFrame) -> DataFrame:
    """Each row's rating and its integer truncation."""
    return reviews.select("overall", rating_to_int("overall").alias("rating"))


def helpful_as_text(reviews: DataFrame) -> DataFrame:
    """Each row's helpful list and its text form."""
    return reviews.select("helpful", helpful_to_string("helpful").alias("helpful_text"))


def strip_nul_bytes(df: DataFrame, columns: tuple[str, ...] = ("reviewText", "summary")) -> DataFrame:
    """Remove U+0000 from ``columns``; other columns and the column order stay."""
    return df.withColumns({c: strip_nul(c) for c in columns if c in df.columns})
