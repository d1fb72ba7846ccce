"""Jobs: warehouse refresh, CSV staging and load, shards, merges, strict parsing."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import bag
from reviewhouse.operators import reviews as rv
from reviewhouse.plans import jobs
from reviewhouse.plans import products as pq_plans
from reviewhouse.plans import reviews as rq
from reviewhouse.schemas import FCT_REVIEWS
from reviewhouse.sources import json_lines, shards
from reviewhouse.sources.tables import read_meta_lines, read_reviews
from reviewhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def odd(spark):
    from conftest import data_root

    return os.path.join(data_root(), "odd")


def test_refresh_twice_gives_same_tables(spark, odd, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    meta, reviews = read_meta_lines(spark, odd), read_reviews(spark, odd)
    first = {r["table_name"]: r["row_count"] for r in jobs.refresh_star_schema(meta, reviews, warehouse).collect()}
    snapshot = {t: bag(warehouse.table(t).collect()) for t in first}
    second = {r["table_name"]: r["row_count"] for r in jobs.refresh_star_schema(meta, reviews, warehouse).collect()}
    assert first == second
    for t in first:
        assert bag(warehouse.table(t).collect()) == snapshot[t]
    assert bag(warehouse.table("fct_reviews").collect()) == bag(rq.fct_reviews(spark, odd).collect())
    assert bag(warehouse.table("dim_products").collect()) == bag(pq_plans.dim_products(spark, odd).collect())
    rejects = warehouse.table(jobs.REJECTS_TABLE)
    assert bag(rejects.collect()) == bag(rq.review_date_rejects(spark, odd).collect())


def test_key_violation_fails_the_run(spark):
    dims = {"dim_categories": spark.createDataFrame([("A",), ("A",), (None,)], "category string")}
    with pytest.raises(jobs.KeyViolation):
        jobs._check_keys(dims)


def test_csv_round_trip_keeps_null_and_empty_apart(spark, tmp_path):
    # Made-up rows with the awkward values a loader must keep apart.
    rows = [
        ("p1", 5, "r1", "", None),
        ("p2", None, "r2", None, None),
        ("p3", 3, "r3", 'a"b,c', None),
        ("p4", 1, "r4", "line\nbreak", None),
        ("p5", 2, "r5", "\\N", None),
        ("p6", 4, "r6", " padded ", None),
        ("p7", 0, "r7", "Ünïcødé", None),
    ]
    import datetime as dt

    rows = [r[:4] + (dt.date(2012, 3, 4),) for r in rows]
    facts = spark.createDataFrame(rows, FCT_REVIEWS)
    loaded = jobs.stage_and_load_facts(facts, str(tmp_path / "csv"), Warehouse(spark, str(tmp_path / "wh")), num_files=3)
    assert bag(loaded.collect()) == bag(rows)
    assert len([f for f in os.listdir(tmp_path / "csv") if f.endswith(".csv.gz")]) == 3


def test_sharded_csv_records(spark, sf0001):
    got = [r["line"] for r in jobs.csv_sink_sharded(spark, sf0001).collect()]
    dim = rq.dim_reviewers(spark, sf0001).collect()

    def field(v):
        if v is None:
            return ""
        v = v.strip(" \t")
        if v == "":
            return '""'
        if any(c in v for c in ',"\n\r'):
            return '"' + v.replace('"', '""') + '"'
        return v

    assert sorted(got) == sorted(f"{field(r['reviewer_id'])},{field(r['reviewer_name'])}" for r in dim)


def test_reshard_counts(spark, sf0001):
    lines = read_meta_lines(spark, sf0001).select("line_id", "line")
    sharded = shards.assign_shards(lines, lines_per_shard=7)
    summary = shards.shard_summary(sharded).collect()
    ids = sorted(r["line_id"] for r in lines.collect())
    expected = [ids[i : i + 7] for i in range(0, len(ids), 7)]
    assert [(r["shard_no"], r["first_line_id"], r["last_line_id"], r["line_count"]) for r in summary] == [
        (n, chunk[0], chunk[-1], len(chunk)) for n, chunk in enumerate(expected)
    ]


def test_review_lines_parse_strictly(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "review_lines.parquet")).to_pylist()
    want, bad = [], set()
    for row in table:
        try:
            rec = json.loads(row["line"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            bad.add(row["line_id"])
            continue
        if not isinstance(rec, dict):
            bad.add(row["line_id"])
            continue
        overall = rec.get("overall")
        if isinstance(overall, str):
            try:
                overall = float(overall)
            except ValueError:
                overall = None
        want.append(
            (row["line_id"], row["shard"], rec.get("asin"), rec.get("helpful"),
             None if overall is None else float(overall), rec.get("reviewText"), rec.get("reviewTime"),
             rec.get("reviewerID"), rec.get("reviewerName"), rec.get("summary"), rec.get("unixReviewTime"))
        )
    got = jobs.review_lines_ingest(spark, sf001).collect()
    assert bag(got) == bag(want)
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    assert {r["line_id"] for r in json_lines.review_line_rejects(lines).collect()} == bad


def test_field_profile_counts(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "review_lines.parquet")).to_pylist()
    counts, bad = Counter(), 0

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    for row in table:
        try:
            rec = json.loads(row["line"])
        except ValueError:
            bad += 1
            continue
        if not isinstance(rec, dict):
            bad += 1
            continue
        for k, v in rec.items():
            counts[(k, kind(v))] += 1
    got = {(r["field"], r["kind"]): r["lines"] for r in jobs.review_field_profile(spark, sf001).collect()}
    assert got.pop(("*", "unparseable")) == bad
    assert got == dict(counts)


def test_product_merge_latest_line_wins_and_is_idempotent(spark, sf0001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    lines = read_meta_lines(spark, sf0001)
    first = bag(jobs.upsert_products(warehouse, lines).collect())
    again = bag(jobs.upsert_products(warehouse, lines).collect())
    assert first == again
    records = pq_plans.keyed_records(spark, sf0001).collect()
    latest = {}
    for r in records:
        if r["asin"] not in latest or r["line_id"] > latest[r["asin"]]:
            latest[r["asin"]] = r["line_id"]
    assert {row[0]: row[4] for row in first} == latest


def test_review_merge_matches_brute_force(spark, sf0001):
    history = rq.facts(spark, sf0001, extra=("ingest_ts",)).collect()
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    drop = rv.fct_reviews(json_lines.parse_review_lines(lines), extra=("line_id",)).collect()

    def rank(batch, arrival, r):
        return (batch, arrival, r["rating"] is not None, r["rating"] or 0,
                r["reviewer_name"] is not None, r["reviewer_name"] or "")

    best = {}
    for batch, rows, arrival_of in ((0, history, lambda r: r["ingest_ts"].timestamp()), (1, drop, lambda r: r["line_id"])):
        for r in rows:
            if r["reviewer_id"] is None or r["product_id"] is None:
                continue
            key = (r["reviewer_id"], r["product_id"], r["review_date"])
            candidate = (rank(batch, arrival_of(r), r), r)
            if key not in best or candidate[0] > best[key][0]:
                best[key] = candidate
    want = [(r["product_id"], r["rating"], r["reviewer_id"], r["reviewer_name"], r["review_date"]) for _, r in best.values()]
    got = jobs.incremental_review_merge(spark, sf0001).collect()
    assert bag(got) == bag(want)
    reviews = read_reviews(spark, sf0001)
    once = jobs.merge_review_drop(reviews, json_lines.parse_review_lines(lines))
    assert bag(once.collect()) == bag(want)


def test_review_drop_applied_twice_changes_nothing(spark, sf0001, tmp_path):
    from reviewhouse.operators import keys
    from reviewhouse.schemas import FACT_REVIEW_KEY
    from pyspark.sql import functions as F

    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    history = rq.facts(spark, sf0001, extra=("ingest_ts",)).where(
        F.col("reviewer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    settled = keys.latest_per_key(
        history.withColumn("_arrival", F.unix_micros("ingest_ts")).drop("ingest_ts"),
        FACT_REVIEW_KEY,
        ("_arrival", "rating", "reviewer_name"),
    ).withColumn("review_month", F.trunc("review_date", "month"))
    warehouse.write("facts_by_month", settled, partition_by=("review_month",))
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    drop = json_lines.parse_review_lines(lines)
    once = bag(jobs.upsert_review_drop(warehouse, drop).collect())
    twice = bag(jobs.upsert_review_drop(warehouse, drop).collect())
    assert once == twice
    assert once == bag(jobs.merge_review_drop(read_reviews(spark, sf0001), drop).collect())
