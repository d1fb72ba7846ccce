"""Sessions and alerts kept by streams, stopped and restarted, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import bag
from reviewhouse.operators import reviews as rv
from reviewhouse.sources.tables import read_reviews
from reviewhouse.streaming import jobs, keyed
from reviewhouse.streaming.sources import REVIEW_ROW, review_drops


@pytest.fixture(scope="module")
def streamed(spark, sf0001, tmp_path_factory):
    """Facts of the sample, and the stored results after the later half of the drops came before the earlier one."""
    root = str(tmp_path_factory.mktemp("keyed"))
    reviews = read_reviews(spark, sf0001).select(*REVIEW_ROW.fieldNames())
    middle = F.lit(reviews.agg(F.percentile_approx("ingest_ts", 0.5)).first()[0])
    for half in (F.col("ingest_ts") > middle, F.col("ingest_ts") <= middle):
        reviews.where(half).write.mode("append").parquet(f"{root}/landing")
        source = review_drops(spark, f"{root}/landing", 1)
        jobs.wait_all([keyed.reviewer_sessions(source, f"{root}/sessions", f"{root}/c1"), keyed.rating_drop_alerts(source, f"{root}/alerts", f"{root}/c2", recent_hours=24 * 200)])
    return rv.fct_reviews(reviews, extra=("ingest_ts",)).collect(), root


def test_sessions(spark, streamed):
    facts, root = streamed
    days = defaultdict(list)
    for f in facts:
        days[f["reviewer_id"]].append((f["review_date"], f["product_id"]))
    wanted = []
    for reviewer, rows in days.items():
        rows.sort()
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][0] - rows[i - 1][0] > dt.timedelta(days=7):
                wanted.append((reviewer, rows[start][0], rows[i - 1][0], i - start, len({p for _, p in rows[start:i]})))
                start = i
    assert bag(keyed.sessions_so_far(spark, f"{root}/sessions").collect()) == bag(wanted)


def test_sessions_of_one_reviewer(spark):
    visits = [(20, "b"), (1, "a"), (8, None), (8, "a"), (27, "b"), (28, "c"), (16, "a")]
    rows = spark.createDataFrame([([(dt.date(2013, 5, day), product) for day, product in visits],)], "visits array<struct<review_date:date,product_id:string>>")
    found = rows.select(F.inline(keyed.sessions_of(F.col("visits"), 7))).collect()
    assert [tuple(r) for r in found] == [(dt.date(2013, 5, 1), dt.date(2013, 5, 8), 3, 1), (dt.date(2013, 5, 16), dt.date(2013, 5, 28), 4, 3)]


def wanted_alerts(facts, hours):
    ratings = defaultdict(list)
    for f in facts:
        if f["rating"] is not None:
            ratings[f["product_id"]].append((f["ingest_ts"], f["rating"]))
    out = []
    for product, rows in ratings.items():
        before = False
        for t in sorted({ts for ts, _ in rows}):
            limit = t - dt.timedelta(hours=hours)
            new, old = [r for ts, r in rows if limit < ts <= t], [r for ts, r in rows if ts <= limit]
            falling = len(new) >= 5 and len(old) >= 5 and sum(old) * len(new) - sum(new) * len(old) >= len(old) * len(new)
            if falling and not before:
                out.append((product, t, sum(new) / len(new), sum(old) / len(old)))
            before = falling
    return out


def test_alerts(spark, streamed):
    facts, root = streamed
    wanted = wanted_alerts(facts, 24 * 200)
    assert wanted and bag(keyed.alerts_so_far(spark, f"{root}/alerts").collect()) == bag(wanted)


def test_falls():
    hour = 1
    good, bad = [(t, 1, 5) for t in range(10)], [(t, 1, 2) for t in range(100, 110)]
    assert keyed.falls(good + bad, 50 * hour) == [(104, 2.0, 5.0)]
    assert keyed.falls([(0, 5, 20), (100, 5, 15)], 50) == [(100, 3.0, 4.0)]  # exactly one star
    assert keyed.falls([(0, 4, 20), (100, 5, 5)], 50) == keyed.falls([], 50) == []
