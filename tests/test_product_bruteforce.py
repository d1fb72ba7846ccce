"""Product queries checked against a slow, independent Python computation.

The metadata lines are parsed by ``lenient_json`` and every derived table is
recomputed with plain Python, then compared with the Spark result as a bag.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import lenient_json
from compare import bag
from reviewhouse.plans import joined
from reviewhouse.plans import products as q

WS = " \t\n\r\f\x0b"
RELATED = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")
_NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity|inf)\s*$", re.I)


def _price(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUMERIC.match(v):
        return float(v)
    return None


def _record(line: str):
    try:
        root = lenient_json.loads(line)
    except (ValueError, IndexError):
        return None
    if not isinstance(root, list) or (root and not isinstance(root[0], tuple)):
        return None
    return dict(root)


def _related(v):
    rel = dict(v) if isinstance(v, list) else {}
    return {k: rel.get(k) for k in RELATED} if isinstance(v, list) else None


def _sales_rank(v):
    if not isinstance(v, list) or not v:
        return None, None
    if not all(isinstance(x, int) and not isinstance(x, bool) for _, x in v):
        return None, None
    return v[0][0], v[0][1]


def _joined_path(cats):
    if cats is None or any(p is None for p in cats):
        return ""
    return ",".join(label for p in cats for label in p if label is not None)


def _join_list(values):
    return "" if values is None else ",".join(x for x in values if x is not None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def meta(request):
    from conftest import data_root

    data_dir = os.path.join(data_root(), request.param)
    table = pq.read_table(os.path.join(data_dir, "meta_lines.parquet")).to_pylist()
    records = []
    rejects = {}
    for row in table:
        rec = _record(row["line"])
        if rec is None:
            rejects[row["line_id"]] = "unparseable"
            continue
        rec["line_id"] = row["line_id"]
        if rec.get("asin") is None:
            rejects[row["line_id"]] = "no_key"
        records.append(rec)
    keyed = [r for r in records if r.get("asin") is not None]
    return data_dir, records, keyed, rejects


def _valid_prices(keyed):
    out = []
    for r in keyed:
        p = _price(r.get("price"))
        if p is not None and not math.isnan(p):
            out.append(p)
    return sorted(out)


def _exact_splits(keyed, buckets=30):
    prices = _valid_prices(keyed)
    n = len(prices)
    splits = []
    for i in range(1, buckets):
        for k, v in enumerate(prices, start=1):
            if k * buckets >= i * n and (k == n or prices[k] != v):
                splits.append(v)
                break
    return sorted(set(splits))


def _bucket(p, splits):
    if p is None:
        return None
    if math.isnan(p):
        return len(splits) + 1
    return sum(1 for s in splits if s <= p)


def _dim_products(keyed):
    splits = _exact_splits(keyed)
    rows = []
    for r in keyed:
        cat = _joined_path(r.get("categories")).strip(WS) or None
        title = (r.get("title") or "").strip(WS) or None
        p = _price(r.get("price"))
        rows.append((r["asin"], cat, title, p, _bucket(p, splits)))
    return rows


def test_parse_and_rejects(spark, meta):
    data_dir, records, keyed, rejects = meta
    got = {r["line_id"]: r for r in q.json_scan_schema(spark, data_dir).collect()}
    assert set(got) == {r["line_id"] for r in records}
    for rec in records:
        row = got[rec["line_id"]]
        assert row["asin"] == rec.get("asin")
        assert row["title"] == rec.get("title")
        assert row["brand"] == rec.get("brand")
        want_price = _price(rec.get("price"))
        assert (row["price"] == want_price) or (
            want_price is not None and math.isnan(want_price) and math.isnan(row["price"])
        )
        cats = rec.get("categories")
        assert row["categories"] == cats
        if row["salesRank"] is None:
            assert rec.get("salesRank") is None
        else:
            assert dict(lenient_json.loads(row["salesRank"])) == dict(rec["salesRank"])
    bad = {r["line_id"]: r["reason"] for r in q.corrupt_meta_lines(spark, data_dir).collect()}
    assert bad == rejects
    assert q.clean_row_count(spark, data_dir).first()["clean_rows"] == len(keyed)


def test_flatten_products(spark, meta):
    data_dir, _, keyed, _ = meta
    want = []
    for r in keyed:
        rel = _related(r.get("related")) or {}
        srt, srp = _sales_rank(r.get("salesRank"))
        want.append(
            (r["asin"], _joined_path(r.get("categories")), r.get("title"), _price(r.get("price")),
             r.get("imUrl"), r.get("description"), r.get("brand"),
             *[_join_list(rel.get(k)) for k in RELATED], srt, srp)
        )
    assert bag(q.flatten_products(spark, data_dir).collect()) == bag(want)


def test_exact_splits_and_buckets(spark, meta):
    data_dir, _, keyed, _ = meta
    splits = _exact_splits(keyed)
    got = q.exact_price_splits(spark, data_dir).orderBy("split_no").collect()
    assert [r["split_no"] for r in got] == list(range(len(splits)))
    assert [r["split"] for r in got] == splits
    assert bag(q.dim_products(spark, data_dir).collect()) == bag(_dim_products(keyed))


def test_approx_splits_within_rank_error(spark, meta):
    data_dir, _, keyed, _ = meta
    prices = _valid_prices(keyed)
    n = len(prices)
    got = q.price_quantile_splits(spark, data_dir).orderBy("target_no").collect()
    assert [r["target_no"] for r in got] == list(range(1, 30))
    previous = -math.inf
    for r in got:
        ranks = [k for k, v in enumerate(prices, start=1) if v == r["split"]]
        target = r["target_no"] * n / 30
        assert any(abs(k - target) <= 0.01 * n for k in ranks)
        assert r["split"] >= previous
        previous = r["split"]


def test_dimensions_and_reports(spark, meta):
    data_dir, _, keyed, _ = meta
    dim = _dim_products(keyed)
    cats = {_joined_path(r.get("categories")).strip(WS) for r in keyed}
    assert bag(q.dim_categories(spark, data_dir).collect()) == bag((c,) for c in cats)

    per_bucket = defaultdict(list)
    for _, _, _, p, b in dim:
        if b is not None:
            per_bucket[b].append(p)
    want = []
    for b, ps in per_bucket.items():
        lo = min(ps, key=lambda x: (math.isnan(x), x))
        hi = max(ps, key=lambda x: (math.isnan(x), x))
        if math.isnan(hi) or hi >= 0:
            want.append((b, lo, hi))
    assert bag(q.dim_pricebucket(spark, data_dir).collect()) == bag(want)

    known = Counter(c for _, c, _, _, _ in dim if c is not None and c != "None")
    ranked = sorted(known.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [tuple(r) for r in q.top10_categories(spark, data_dir).collect()] == ranked[:10]
    assert [tuple(r) for r in q.top5_categories(spark, data_dir).collect()] == ranked[:5]

    prices = [p for _, _, _, p, _ in dim if p is not None and 0 < p < 150]
    lo, hi = min(prices), max(prices)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts = Counter(min(29, math.floor((p - lo) * 30 / (hi - lo))) for p in prices)
    hist = q.price_histogram(spark, data_dir).collect()
    assert [r["bin"] for r in hist] == list(range(30))
    assert [r["product_count"] for r in hist] == [counts.get(b, 0) for b in range(30)]
    assert hist[0]["bin_start"] == lo and hist[-1]["bin_end"] == hi
    assert sum(r["product_count"] for r in hist) == len(prices)


def test_product_analyses(spark, meta):
    data_dir, _, keyed, _ = meta
    labels = defaultdict(set)
    first = defaultdict(set)
    for r in keyed:
        for path in r.get("categories") or []:
            for pos, label in enumerate(path or []):
                if label is not None:
                    labels[label].add(r["asin"])
                    if pos == 0:
                        first[label].add(r["asin"])
    want = [(lab, len(a), len(first[lab])) for lab, a in labels.items()]
    assert bag(q.category_label_counts(spark, data_dir).collect()) == bag(want)

    pairs = Counter()
    for r in keyed:
        listed = (_related(r.get("related")) or {}).get("bought_together") or []
        for other in {x for x in listed if x is not None and x != r["asin"]}:
            pairs[tuple(sorted((r["asin"], other)))] += 1
    want = [(a, b, n) for (a, b), n in pairs.items()]
    assert bag(q.co_purchase_pairs(spark, data_dir).collect()) == bag(want)

    brands = defaultdict(list)
    for r in keyed:
        if r.get("brand") is not None:
            brands[r["brand"]].append(_price(r.get("price")))
    want = []
    for b, ps in brands.items():
        valid = [p for p in ps if p is not None and not math.isnan(p)]
        want.append((b, len(ps), len(valid), min(valid) if valid else None,
                     max(valid) if valid else None, sum(valid) / len(valid) if valid else None))
    assert bag(q.brand_price_summary(spark, data_dir).collect()) == bag(want)

    by_asin = defaultdict(list)
    for r in keyed:
        by_asin[r["asin"]].append(r)
    got = {r["asin"]: r for r in q.duplicate_product_records(spark, data_dir).collect()}
    assert set(got) == {a for a, rs in by_asin.items() if len(rs) >= 2}
    for a, row in got.items():
        rs = by_asin[a]
        assert row["records"] == len(rs)
        prices = {_price(r.get("price")) for r in rs} - {None}
        assert row["prices"] == len({"NaN" if math.isnan(p) else p for p in prices})


def test_reviews_joined_to_products(spark, meta):
    data_dir, _, keyed, _ = meta
    from reviewhouse.plans import reviews as rq

    facts = rq.fct_reviews(spark, data_dir).collect()
    known = {r["asin"] for r in keyed}
    orphans = Counter(f["product_id"] for f in facts if f["product_id"] not in known)
    assert bag(joined.orphan_reviews(spark, data_dir).collect()) == bag(orphans.items())

    dim = _dim_products(keyed)
    bucket = {}
    cats = defaultdict(set)
    for pid, cat, _, _, b in dim:
        if b is not None:
            bucket[pid] = min(b, bucket.get(pid, b))
        if cat is not None:
            cats[pid].add(cat)
    groups = defaultdict(list)
    for f in facts:
        groups[bucket.get(f["product_id"])].append(f)
    want = []
    for b, fs in groups.items():
        rated = [f["rating"] for f in fs if f["rating"] is not None]
        want.append((b, len(fs), len({f["product_id"] for f in fs}), sum(rated) / len(rated) if rated else None))
    assert bag(joined.reviews_by_price_bucket(spark, data_dir).collect()) == bag(want)

    per_cat = defaultdict(list)
    for f in facts:
        for c in cats.get(f["product_id"], ()):
            per_cat[c].append(f)
    want = []
    for c, fs in per_cat.items():
        rated = [f["rating"] for f in fs if f["rating"] is not None]
        want.append((c, len(fs), len({f["reviewer_id"] for f in fs}), sum(rated) / len(rated) if rated else None))
    assert bag(joined.category_rating_summary(spark, data_dir).collect()) == bag(want)
