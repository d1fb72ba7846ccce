"""Relations between products and stored summaries against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, bag
from reviewhouse.operators import edit_distance, graph, pairs
from reviewhouse.plans import graphs, products, relations, reviews, stored
from reviewhouse.session import scratch_dir
from reviewhouse.sources.sketches import MonthlySketches
from reviewhouse.sources.tables import read_reviews


@pytest.fixture(scope="module")
def facts(spark, sf0001):
    return reviews.fct_reviews(spark, sf0001).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_match_duckdb(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_bag(relations.co_reviewed_products(spark, data_dir), relations.CO_REVIEWED_PRODUCTS_SQL, data_dir)
    assert_same_bag(reviews.rating_before_review(spark, data_dir), reviews.RATING_BEFORE_REVIEW_SQL, data_dir)


@pytest.mark.parametrize("block", [1, 7, 256])
def test_pairs_of_active_members(spark, block):
    # One member has all items, as a very active reviewer would.
    links = [("all", f"i{k}") for k in range(60)] + [(f"m{k}", f"i{(k * j) % 61}") for k in range(40) for j in range(1, 5)] + [("m1", None), (None, "i1"), ("all", "i3")]
    rows = spark.createDataFrame(links, "m string, i string")
    members = defaultdict(set)
    for m, i in links:
        if m and i:
            members[i].add(m)
    wanted = [(a, b, len(members[a]), len(members[b]), len(members[a] & members[b])) for a, b in itertools.combinations(sorted(members), 2) if len(members[a] & members[b]) >= 2]
    assert bag(pairs.pairs_with_common_members(rows, "m", "i", block=block).collect()) == bag(wanted)


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_most_active_members_make_no_pairs(spark, monkeypatch, least):
    # Two members have all items; all others have three.
    links = [(m, f"i{k}") for m in ("all", "too") for k in range(200)] + [(f"m{k}", f"i{(k * j) % 200}") for k in range(50) for j in (1, 2, 3)]
    made, make = [], pairs._pairs_of_others
    monkeypatch.setattr(pairs, "_pairs_of_others", lambda *a: made.append(make(*a)) or made[0])
    found = pairs.pairs_with_common_members(spark.createDataFrame(links, "m string, i string"), "m", "i", least).collect()
    members = defaultdict(set)
    for m, i in links:
        members[i].add(m)
    common = {(a, b): len(members[a] & members[b]) for a, b in itertools.combinations(sorted(members), 2)}
    assert {(r["item_a"], r["item_b"]): r["common"] for r in found} == {k: n for k, n in common.items() if n >= least}
    assert made[0].count() <= max(0, 3 - least) * 200 * 199 // 2 + 50 * 3


def test_frequent_sets(spark, sf0001, facts):
    baskets = defaultdict(set)
    for f in facts:
        baskets[f["reviewer_id"]].add(f["product_id"])
    for least, share in ((3, 10**9), (2, 100)):
        support = max(least, -(-len(baskets) // share))
        wanted, level = {}, {(i,): {b for b, items in baskets.items() if i in items} for i in set().union(*baskets.values())}
        while level := {k: v for k, v in level.items() if len(v) >= support}:
            wanted |= {k: len(v) for k, v in level.items() if len(k) > 1}
            level = {(*a, b[-1]): level[a] & level[b] for a, b in itertools.combinations(sorted(level), 2) if a[:-1] == b[:-1]}
        found = relations.frequent_sets(reviews.fct_reviews(spark, sf0001), "reviewer_id", "product_id", least, share).collect()
        assert wanted and {tuple(r["items"]): r["support"] for r in found} == wanted and len(found) == len(wanted)


def test_triangles(spark, sf0001):
    links = graphs.related_links(products.keyed_records(spark, sf0001)).collect()
    around = defaultdict(set)
    for link in links:
        around[link["src"]].add(link["dst"])
        around[link["dst"]].add(link["src"])
    wanted = []
    for v, near in around.items():
        n = sum(b in around[a] for a, b in itertools.combinations(near, 2))
        if n:
            wanted.append((v, len(near), n, n / (len(near) * (len(near) - 1) / 2)))
    assert bag(relations.related_product_triangles(spark, sf0001).collect()) == bag(wanted)
    hub = [("hub", f"v{k}") for k in range(50)] + [("v1", "v2")]
    edges = graph.undirected_edges(spark.createDataFrame(hub, "src string, dst string"))
    assert bag(graph.triangles(edges).collect()) == bag([("hub", 50, 1), ("v1", 2, 1), ("v2", 2, 1)])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts(spark):
    texts = ["", "a", "ab", "ba", "abc", "été", "ete", "kettle steel", "kettel steel", "kettle  steel", "xkettle steelx", "kettle", "kettles 12", "kettles 21", "a" * 30, "a" * 28 + "b", "😀 one", "one", None, "ab"]
    found = edit_distance.similar_texts(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    known = sorted({t for t in texts if t is not None}, key=str.encode)
    wanted = [(a, b, edits(a, b)) for a, b in itertools.combinations(known, 2) if edits(a, b) <= 2]
    assert bag(found) == bag(wanted)


def test_texts_with_a_common_start_stay_apart(spark):
    # Made-up titles: all begin with the same words, and each has a code of its own.
    texts = [f"Steel Kettle {k * 7919 % 10**4:04}{k * 104729 % 10**6:06}{k * 1299709 % 10**6:06}" for k in range(1000)]
    rows = spark.createDataFrame([(t,) for t in (*texts, texts[0][:-1] + "x", texts[1][1:])], "text string")
    assert edit_distance._meeting(rows, 2).distinct().count() < 10_000  # of a million
    found = {(r["text_a"], r["text_b"]) for r in edit_distance.similar_texts(rows, "text").collect()}
    assert {(texts[0], texts[0][:-1] + "x"), (texts[1], texts[1][1:])} <= found


def test_similar_titles(spark, sf0001):
    titles = sorted({r[0] for r in products.dim_products(spark, sf0001).select("title").collect() if r[0] is not None}, key=str.encode)
    near = [(a, b) for a, b in itertools.combinations(titles, 2) if abs(len(a) - len(b)) <= 2 and sum((Counter(a) - Counter(b)).values()) <= 2 and sum((Counter(b) - Counter(a)).values()) <= 2]
    wanted = [(a, b, edits(a, b)) for a, b in near if edits(a, b) <= 2]
    assert bag(relations.similar_product_titles(spark, sf0001).collect()) == bag(wanted)


def test_search_equals_full_scan(spark, sf0001):
    texts = {r[0] for r in read_reviews(spark, sf0001).select("reviewText").collect() if r[0]}
    words = {t: [w.lower() for w in re.findall(r"(?:[^\W_])+", t)] for t in texts}
    words = {t: Counter(w) for t, w in words.items() if w}
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    holders = Counter(w for c in words.values() for w in c)
    common = [w for w, _ in holders.most_common(40)]
    searches = (*stored.SEARCHES, "", "zzzz zzzz", *[f"{a} {b.upper()} {a}" for a, b in zip(common, common[5:], strict=False)])
    found = defaultdict(list)
    for r in stored.review_search(spark, sf0001, searches).orderBy("search", "position").collect():
        found[r["search"]].append((r["reviewText"], r["score"]))
    for search in searches:
        scores = []
        for text, c in words.items():
            size = sum(c.values())
            parts = [math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * size / mean)) for w in dict.fromkeys(re.findall(r"[^\W_]+", search.lower())) if w in c]
            if parts:
                scores.append((-sum(parts), text.encode(), text))
        best = sorted(scores)[:10]
        assert [s for _, s in found[search]] == pytest.approx([-s for s, _, _ in best], abs=2e-6), search


def test_sketches(spark, facts, sf0001, tmp_path):
    months = defaultdict(set)
    for f in facts:
        months[f["review_date"].replace(day=1)].add(f["reviewer_id"])
    back = lambda m, n: dt.date(m.year - (m.month <= n), (m.month - n - 1) % 12 + 1, 1)
    found = {r["month"]: r["reviewers"] for r in stored.stored_reviewer_sketches(spark, sf0001).collect()}
    assert set(found) == set(months)
    for m, n in found.items():
        exact = len(set().union(*[months.get(back(m, i), set()) for i in range(12)]))
        assert abs(n - exact) <= max(1, 0.05 * exact)

    sketches = MonthlySketches(spark, str(tmp_path / "s"))
    rows = spark.createDataFrame([(f"r{i}", dt.date(2012, 1 + i % 3, 5)) for i in range(90)], "id string, day date")
    sketches.store(rows, "day", "id")
    assert abs(sketches.distinct_between(dt.date(2012, 1, 1), dt.date(2012, 3, 1)) - 90) <= 2
    sketches.store(rows.where("month(day) = 2").limit(3), "day", "id")  # one month again
    assert abs(sketches.distinct_between(dt.date(2012, 1, 1), dt.date(2012, 3, 1)) - 63) <= 2
    assert sketches.distinct_between(dt.date(2013, 1, 1), dt.date(2013, 3, 1)) == 0
