"""Streams give the same results however drops fall into files and batches."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from compare import bag
from reviewhouse.operators import reviews as rv
from reviewhouse.sources.tables import read_reviews
from reviewhouse.streaming import jobs
from reviewhouse.streaming.sources import REVIEW_ROW, review_drops


@pytest.fixture(scope="module")
def drops(spark, sf0001):
    """Reviews of eight drops far apart, so that some rows are late, with repeats in later drops."""
    rows = read_reviews(spark, sf0001).select(*REVIEW_ROW.fieldNames()).limit(400)
    when = F.expr("timestamp'2012-01-01 01:01:00' + make_dt_interval(60 * CAST(pmod(xxhash64(reviewerID, asin), 8) AS INT))")
    rows = rows.withColumn("ingest_ts", when)
    again = rows.where("overall = 5").withColumn("ingest_ts", F.expr("ingest_ts + make_dt_interval(120)"))
    return rows.unionByName(again).persist()


def land(drops, path, order):
    for ts in order:
        drops.where(F.col("ingest_ts") == F.lit(ts)).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.02)  # files are read in the order of their times


def test_any_order_and_batches_give_the_same(spark, drops, tmp_path):
    times = sorted(r[0] for r in drops.select("ingest_ts").distinct().collect())
    mixed = times[::-1][::2] + times[::-1][1::2]
    results = []
    for name, order, files in (("one", times, 1000), ("many", mixed, 1)):
        root = str(tmp_path / name)
        land(drops, f"{root}/landing", order)
        source = review_drops(spark, f"{root}/landing", files)
        jobs.wait_all([jobs.windowed_daily_counts(source, f"{root}/daily", f"{root}/c1"), jobs.dedupe_reviews(source, f"{root}/first", f"{root}/c2")])
        results.append([bag(jobs.daily_counts(spark, f"{root}/daily").collect()), bag(jobs.late_rows(spark, f"{root}/daily").collect()), bag(jobs.passed_reviews(spark, f"{root}/first").collect())])
    assert results[0] == results[1]

    facts = rv.fct_reviews(drops, extra=("ingest_ts",)).collect()
    latest, late = None, []
    for ts in times:
        own = [f for f in facts if f["ingest_ts"] == ts]
        late += [f for f in own if latest and f["review_date"] < latest - dt.timedelta(days=7)]
        latest = max([f["review_date"] for f in own] + [latest or dt.date.min])
    assert late and results[0][1] == bag(late)
    assert sum(r[1] for r in results[0][0]) == len(facts) - len(late)


def test_no_late_rows(spark, drops, tmp_path):
    root = str(tmp_path)
    land(drops, f"{root}/landing", [drops.agg(F.min("ingest_ts")).first()[0]])
    jobs.wait_all([jobs.windowed_daily_counts(review_drops(spark, f"{root}/landing"), f"{root}/out", f"{root}/c")])
    assert jobs.late_rows(spark, f"{root}/out").count() == 0 < jobs.daily_counts(spark, f"{root}/out").count()
