"""Review queries compared with their DuckDB statements on the sample tables."""

from __future__ import annotations

import pytest

from compare import assert_same_bag
from reviewhouse.plans import reviews as q

CASES = [
    (q.fct_reviews, q.FCT_REVIEWS_SQL),
    (q.rating_distribution, q.RATING_DISTRIBUTION_SQL),
    (q.dim_reviewers, q.DIM_REVIEWERS_SQL),
    (q.preview_reviews, q.PREVIEW_REVIEWS_SQL),
    (q.reviews_with_text, q.REVIEWS_WITH_TEXT_SQL),
    (q.strip_nul_bytes, q.STRIP_NUL_BYTES_SQL),
    (q.distinct_rows, q.DISTINCT_ROWS_SQL),
    (q.drop_incomplete_dates, q.DROP_INCOMPLETE_DATES_SQL),
    (q.rating_to_int, q.RATING_TO_INT_SQL),
    (q.parse_review_date, q.PARSE_REVIEW_DATE_SQL),
    (q.impute_missing_month, q.IMPUTE_MISSING_MONTH_SQL),
    (q.review_date_rejects, q.REVIEW_DATE_REJECTS_SQL),
    (q.ingest_drop_summary, q.INGEST_DROP_SUMMARY_SQL),
    (q.reviewer_activity, q.REVIEWER_ACTIVITY_SQL),
    (q.product_review_stats, q.PRODUCT_REVIEW_STATS_SQL),
    (q.monthly_review_volume, q.MONTHLY_REVIEW_VOLUME_SQL),
    (q.rating_by_year, q.RATING_BY_YEAR_SQL),
    (q.top_reviewed_products, q.TOP_REVIEWED_PRODUCTS_SQL),
    (q.helpful_vote_ratio, q.HELPFUL_VOTE_RATIO_SQL),
    (q.reviewer_name_conflicts, q.REVIEWER_NAME_CONFLICTS_SQL),
    (q.review_key_duplicates, q.REVIEW_KEY_DUPLICATES_SQL),
    (q.latest_review_per_key, q.LATEST_REVIEW_PER_KEY_SQL),
    (q.review_burst_reviewers, q.REVIEW_BURST_REVIEWERS_SQL),
    (q.late_review_share, q.LATE_REVIEW_SHARE_SQL),
    (q.unix_time_mismatch, q.UNIX_TIME_MISMATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, scale):
    from conftest import data_root
    import os

    data_dir = os.path.join(data_root(), scale)
    assert_same_bag(query(spark, data_dir), sql, data_dir)
