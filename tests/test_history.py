"""Change log, name history, erasure, category tree and recommendations against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from compare import assert_same_bag, bag
from reviewhouse.operators.recommend import Best, _best_for, recommend
from reviewhouse.plans import history, jobs, joined, products, reviews
from reviewhouse.sources.tables import read_reviews
from reviewhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def facts(spark, sf0001):
    return history.dated_facts(spark, sf0001)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_log_matches_duckdb(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_bag(history.review_change_log(spark, data_dir), history.REVIEW_CHANGE_LOG_SQL, data_dir)


def test_log_brings_a_copy_up_to_date(spark, sf0001, facts):
    log = history.review_change_log(spark, sf0001)
    middle = sorted(r["ingest_ts"] for r in log.collect())[log.count() // 2]
    nothing = facts.drop("ingest_ts").limit(0)
    old = history.caught_up(nothing, log.where(log.ingest_ts <= middle))
    new = history.caught_up(old, log.where(log.ingest_ts > middle))
    assert old.count() < new.count()
    wanted = {}
    for f in sorted(facts.collect(), key=lambda f: (f["ingest_ts"], -1 if f["rating"] is None else f["rating"], (f["reviewer_name"] or "").encode())):
        wanted[f["reviewer_id"], f["product_id"], f["review_date"]] = (f["product_id"], f["rating"], f["reviewer_id"], f["reviewer_name"], f["review_date"])
    assert bag(new.collect()) == bag(wanted.values())


def name_periods(rows):
    drops = defaultdict(lambda: defaultdict(list))
    for reviewer, ts, name in rows:
        drops[reviewer][ts].append(name)
    out = []
    for reviewer, by_time in drops.items():
        starts = []
        for ts in sorted(by_time):
            name = max((n for n in by_time[ts] if n is not None), key=str.encode, default=None)
            if name is not None and (not starts or starts[-1][1] != name):
                starts.append((ts, name))
        starts = [(min(by_time), starts[0][1] if starts else None), *starts[1:]]
        out += [(reviewer, ts, after, name) for (ts, name), after in zip(starts, [*[t for t, _ in starts[1:]], None], strict=True)]
    return out


def test_reviewer_names(spark, sf0001, facts, tmp_path):
    wanted = name_periods((f["reviewer_id"], f["ingest_ts"], f["reviewer_name"]) for f in facts.collect())
    assert bag(history.reviewer_dimension_history(spark, sf0001).collect()) == bag(wanted)

    day = lambda d: dt.datetime(2013, 1, d, 9)
    rows = [("a", day(1), None), ("a", day(2), "Ann"), ("a", day(3), "ann"), ("a", day(4), None), ("a", day(5), "Ann"), ("b", day(2), None), ("b", day(5), None), ("c", day(5), "Cy")]
    names = history.ReviewerNames(spark, str(tmp_path / "names"))
    for d in (1, 2, 3, 4, 5, 5):  # the last drop is loaded twice
        names.add(spark.createDataFrame([r for r in rows if r[1] == day(d)], "reviewer_id string, ingest_ts timestamp, reviewer_name string"), f"drop-{d}")
    found = [(r[0], r[1], r[2], r[3]) for r in names.periods().collect()]
    assert bag(found) == bag(name_periods(rows))


def test_inactive_reviewers_are_erased(spark, sf0001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    before = jobs.run_review_job(read_reviews(spark, sf0001), warehouse).collect()
    last = {}
    for f in before:
        last[f["reviewer_id"]] = max(f["review_date"], last.get(f["reviewer_id"], dt.date.min))
    limit = max(last.values()) - dt.timedelta(days=730)
    gone = {r for r, day in last.items() if day < limit}
    wanted = [(f["product_id"], f["rating"], *((None, None) if f["reviewer_id"] in gone else (f["reviewer_id"], f["reviewer_name"])), f["review_date"]) for f in before]
    for _ in range(2):  # a second run changes nothing
        assert gone and bag(history.erase_inactive(warehouse).collect()) == bag(wanted)
        assert {r["reviewer_id"] for r in warehouse.table("dim_reviewers").collect()} == set(last) - gone
        assert not {r["reviewerID"] for r in warehouse.table(jobs.REJECTS_TABLE).collect()} & gone


def test_category_tree(spark, sf0001):
    placed, rated = defaultdict(set), defaultdict(list)
    for r in products.keyed_records(spark, sf0001).collect():
        for path in r["categories"] or []:
            labels = [x for x in path or [] if x is not None]
            for n in range(1, len(labels) + 1):
                placed[tuple(labels[:n])].add(r["asin"])
    for f in reviews.fct_reviews(spark, sf0001).collect():
        rated[f["product_id"]].append(f["rating"])
    wanted = []
    for path, members in placed.items():
        ratings = [r for p in members for r in rated.get(p, [])]
        known = [r for r in ratings if r is not None]
        wanted.append((path, len(members), len(ratings), sum(known) / len(known) if known else None))
    assert bag(joined.category_tree_summary(spark, sf0001).collect()) == bag(wanted)


def test_recommendations_beat_popularity(spark):
    # Made-up tastes: each person rates items of one of four kinds well, and some of another kind badly.
    draw = random.Random(2)
    rated, left_out = {}, {}
    for person in range(240):
        own = [f"i{person % 4}-{k}" for k in range(25)]
        liked = draw.sample(own, 9)
        left_out[f"p{person}"] = liked.pop()
        rated |= {(f"p{person}", i): draw.choice([4, 5]) for i in liked}
        rated |= {(f"p{person}", f"i{(person + 1) % 4}-{draw.randrange(25)}"): 1 for _ in range(3)}
    rows = [(p, i, r) for (p, i), r in rated.items()] + [("p0", None, 5), (None, "i0-1", 5), ("p1", "i1-1", None), ("new", "i2-3", 5)]
    df = spark.createDataFrame(rows, "person string, item string, stars int")
    found = defaultdict(list)
    for r in recommend(df, "person", "item", "stars").orderBy("person", "position").collect():
        found[r["person"]].append(r["item"])
    assert set(found) == {p for p, i, _ in rows if p and i} and all(len(x) == len(set(x)) == 10 for x in found.values())
    assert not any((p, i) in rated for p, items in found.items() for i in items)
    popular = [i for i, _ in Counter(i for _, i in rated).most_common()]
    plain = sum(item in [i for i in popular if (p, i) not in rated][:10] for p, item in left_out.items())
    assert sum(item in found[p] for p, item in left_out.items()) > 1.5 * plain
    assert recommend(df.limit(0), "person", "item", "stars").count() == 0


def test_best_items_equal_those_of_all_scores(spark):
    draw = random.Random(5)
    pairs = sorted({(draw.randrange(60), int(draw.paretovariate(0.6)) % 400) for _ in range(900)} | {(60, i) for i in range(395)})
    seen = spark.createDataFrame(pairs, "member_n int, item_n int")
    model = ALS(rank=4, maxIter=2, implicitPrefs=True, userCol="member_n", itemCol="item_n", ratingCol="stars", seed=1).fit(seen.withColumn("stars", F.hash("member_n", "item_n") % 3 + 0.5))
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    wanted = {r.id: sorted((float(f @ r.features) for i, f in items.items() if (r.id, i) not in set(pairs)), reverse=True)[:10] for r in model.userFactors.collect()}
    # Slabs so small that many members need more than the first one.
    found = defaultdict(list)
    for r in _best_for(model, seen, 10, slab=20).orderBy("member_n", "position").collect():
        assert (r.member_n, r.item_n) not in pairs and r.position == len(found[r.member_n]) + 1
        found[r.member_n].append(r.score)
    assert set(found) == {m for m, scores in wanted.items() if scores}
    assert all(np.allclose(scores, wanted[m], atol=1e-5) for m, scores in found.items())


def test_short_vectors_are_not_looked_at():
    items = np.random.default_rng(3).normal(size=(20_000, 8)).astype(np.float32)
    items /= np.arange(1, 20_001, dtype=np.float32)[:, None]
    members = pa.table({"features": pa.array(list(np.eye(8, dtype=np.float32)), pa.list_(pa.float32())), "seen": pa.array([[3, 5]] * 8, pa.list_(pa.int32()))})
    looked = []

    class Counting(Best):
        def _take(self, members, items, *more):
            looked.append(len(members) * len(items))
            super()._take(members, items, *more)

    Counting(members, 10).look_through(np.arange(20_000, dtype=np.int32), items)
    assert 0 < sum(looked) < 8 * 20_000 / 10
