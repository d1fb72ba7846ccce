"""Results of jobs and analyses, recomputed in plain Python from the queries they build on."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from compare import bag
from reviewhouse.plans import jobs, products, reviews
from reviewhouse.sources import shards
from reviewhouse.sources.tables import read_review_lines, read_reviews


@pytest.fixture(scope="module")
def facts(spark, sf0001):
    return reviews.fct_reviews(spark, sf0001).collect()


@pytest.fixture(scope="module")
def dim(spark, sf0001):
    return products.dim_products(spark, sf0001).collect()


def test_inferred_scans(spark, sf0001):
    good = []
    for row in read_review_lines(spark, sf0001).collect():
        try:
            good.append(json.loads(row["line"]))
        except ValueError:
            pass
    found = jobs.json_scan_infer(spark, sf0001)
    rows = found.where("_corrupt_record IS NULL" if "_corrupt_record" in found.columns else "true")
    assert bag(rows.select("asin", "reviewerID", "reviewText").collect()) == bag((r.get("asin"), r.get("reviewerID"), r.get("reviewText")) for r in good)
    parsed = products.json_scan_schema(spark, sf0001).select("asin", "title").where("asin IS NOT NULL")
    lenient = products.json_scan_lenient_infer(spark, sf0001).select("asin", "title").where("asin IS NOT NULL")
    assert bag(lenient.collect()) == bag(parsed.collect())


def test_generic_clean(spark, sf0001):
    rows = set()
    for r in products.json_scan_schema(spark, sf0001).where("asin IS NOT NULL").collect():
        values = {k: v for k, v in r.asDict(recursive=True).items() if k not in ("line_id", "imUrl")}
        for k in ("title", "description"):
            values[k] = values[k] and values[k].replace("\0", "")
        rows.add(repr(values))
    found = [repr(r.asDict(recursive=True)) for r in products.generic_clean(spark, sf0001).collect()]
    assert sorted(found) == sorted(rows)


def test_product_reports(spark, sf0001, dim):
    priced = [r for r in dim if r["price"] is not None and not math.isnan(r["price"])]
    assert bag(products.priced_products(spark, sf0001).collect()) == bag(priced)
    ranks = defaultdict(list)
    for r in products.sales_rank_entry(spark, sf0001).collect():
        if r["sales_rank_type"] is not None:
            ranks[r["sales_rank_type"]].append(r["sales_rank_pos"])
    assert bag(products.sales_rank_by_category(spark, sf0001).collect()) == bag((k, len(v), min(v), max(v)) for k, v in ranks.items())
    stored = jobs.product_dimensions_job(spark, sf0001).collect()
    assert bag(r[:4] for r in stored) == bag(r[:4] for r in dim)
    sizes = Counter(r["bucket_id"] for r in stored if r["price"] is not None)
    assert len(sizes) > 15 and all((r["bucket_id"] is None) == (r["price"] is None) for r in stored)


def test_csv_without_empty_text(spark, sf0001, dim):
    lines = [r["line"] for r in jobs.csv_sink_empty_as_null(spark, sf0001).collect()]
    assert len(lines) == len(dim)
    assert Counter(x.split(",")[0] for x in lines) == Counter(r["product_id"] for r in dim)
    assert not any(',"",' in x for x in lines)


def test_approximations(spark, sf0001, facts):
    years = defaultdict(set)
    for f in facts:
        years[f["review_date"].year].add(f["reviewer_id"])
    found = {r["year"]: r["reviewers"] for r in reviews.approx_distinct_reviewers(spark, sf0001).collect()}
    assert set(found) == set(years) and all(abs(found[y] - len(ids)) <= max(1, 0.05 * len(ids)) for y, ids in years.items())
    n = Counter(f["product_id"] for f in facts)
    assert bag(reviews.approx_heavy_products(spark, sf0001).collect()) == bag((k, c) for k, c in n.items() if c >= 0.01 * len(facts))
    lengths = defaultdict(list)
    for r in reviews.reviews_with_text(spark, sf0001).collect():
        if r["reviewText"] is not None:
            lengths["NaN" if r["overall"] is not None and math.isnan(r["overall"]) else r["overall"]].append(len(r["reviewText"]))
    for r in reviews.approx_review_length_quantiles(spark, sf0001).collect():
        own = sorted(lengths["NaN" if r["rating"] is not None and math.isnan(r["rating"]) else r["rating"]])
        for value, share in ((r["median_len"], 0.5), (r["p90_len"], 0.9)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below - 1 <= share * len(own) <= upto + 1


def test_facts_by_year_and_sql(spark, sf0001, facts):
    years = Counter(f["review_date"].year for f in facts)
    assert bag(jobs.facts_partitioned_by_year(spark, sf0001).collect()) == bag(years.items())
    assert bag(jobs.sql_over_frame(spark, sf0001).collect()) == bag({(f["reviewer_id"], f["reviewer_name"]) for f in facts})


def test_daily_report(spark, sf0001):
    charts = defaultdict(list)
    for r in jobs.daily_report(spark, sf0001).orderBy("chart", "position").collect():
        charts[r["chart"]].append(r)
    for name, query, width in (("top10", products.top10_categories, 7), ("top5", products.top5_categories, 23)):
        wanted = [tuple(r) for r in query(spark, sf0001).collect()]
        assert [(r["full_label"], r["row_count"]) for r in charts[name]] == wanted
        assert all(r["full_label"].startswith(r["label"][: width - 3]) for r in charts[name])
    assert [r["row_count"] for r in charts["ratings"]] == [r["review_count"] for r in reviews.rating_distribution(spark, sf0001).collect()]
    assert [r["row_count"] for r in charts["price_histogram"]] == [r["product_count"] for r in products.price_histogram(spark, sf0001).collect()]


def test_primary_key_check(spark, sf0001, facts):
    n = Counter((f["reviewer_id"], f["product_id"], f["review_date"]) for f in facts)
    repeated = [c for k, c in n.items() if c > 1 and None not in k]
    found = {r["table_name"]: tuple(r)[1:] for r in jobs.primary_key_check(spark, sf0001).collect()}
    assert found == {
        "dim_pricebucket": (0, 0, 0),
        "dim_categories": (0, 0, 0),
        "fct_reviews": (sum(c for k, c in n.items() if None in k), len(repeated), sum(repeated) - len(repeated)),
    }


def test_review_mart_keeps_every_review(spark, sf0001, facts):
    latest = {}
    records = products.bucketed_products(products.stored_rows(spark, sf0001, keep=("line_id",)))
    for r in records.orderBy("line_id").collect():
        latest[r["product_id"]] = (r["category"], r["title"], r["price"], r["bucket_id"])
    wanted = [(*f, *latest.get(f["product_id"], (None,) * 4)) for f in facts]
    assert bag(jobs.review_mart(spark, sf0001).collect()) == bag(wanted)


def test_reviewer_retention(spark, sf0001, facts):
    months = defaultdict(set)
    for f in facts:
        months[f["reviewer_id"]].add(f["review_date"].year * 12 + f["review_date"].month - 1)
    active = Counter((min(ms), m - min(ms)) for ms in months.values() for m in ms)
    wanted = [(f"{c // 12}-{c % 12 + 1:02}-01", since, n, active[c, 0], n / active[c, 0]) for (c, since), n in active.items()]
    assert bag(reviews.reviewer_retention(spark, sf0001).collect()) == bag(wanted)


def test_dumps_are_split(spark, tmp_path):
    lines = [f"line {i} é" for i in range(25)]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.option("compression", "gzip").text(str(tmp_path / "dump"))
    found = shards.split_dump(spark, str(tmp_path / "dump"), str(tmp_path / "parts"), lines_per_shard=10).collect()
    assert sorted(r["line"] for r in found) == sorted(lines)
    assert sorted(Counter(r["shard"] for r in found).values()) == [5, 10, 10]
    assert len({r["line_id"] for r in found}) == 25


def test_helpful_votes_as_text(spark, sf0001):
    rows = read_reviews(spark, sf0001).select("helpful").collect()
    found = reviews.helpful_to_string(spark, sf0001).select("helpful_text").collect()
    assert bag(found) == bag((None if r["helpful"] is None else str(r["helpful"]),) for r in rows)
