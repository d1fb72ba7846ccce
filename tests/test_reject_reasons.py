"""Reasons for rejected review dates cover every reject."""

from __future__ import annotations

from reviewhouse.plans import jobs, reviews


def test_reasons_sum_to_the_rejects(spark, sf0001):
    counts = {r.reason: r.review_count for r in reviews.review_rejects_by_reason(spark, sf0001).collect()}
    assert sum(counts.values()) == reviews.review_date_rejects(spark, sf0001).count() > 0


def test_quarantine_and_table_share_the_lines(spark, sf0001):
    bad = {r.line_id for r in jobs.review_lines_quarantine(spark, sf0001).collect()}
    good = {r.line_id for r in jobs.review_lines_ingest(spark, sf0001).collect()}
    assert not bad & good
    assert len(bad | good) == spark.read.parquet(f"{sf0001}/review_lines.parquet").count()
