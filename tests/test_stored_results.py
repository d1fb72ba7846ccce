"""What jobs leave behind: files, quarantines and merged tables, read back and compared with plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from compare import bag
from reviewhouse.functions import truncate_label
from reviewhouse.operators.products import product_rows
from reviewhouse.plans import jobs, products
from reviewhouse.sources import shards
from reviewhouse.sources.tables import read_meta_lines, read_review_lines
from reviewhouse.sources.text_index import counted_words
from reviewhouse.sources.warehouse import Warehouse


def test_shard_files_hold_the_lines_in_order(spark, sf0001, tmp_path):
    lines = read_meta_lines(spark, sf0001).select("line_id", "line")
    shards.write_text_shards(shards.assign_shards(lines, lines_per_shard=20), str(tmp_path / "s"), lines_per_shard=20)
    texts = [r["line"] for r in lines.orderBy("line_id").collect()]
    wanted = [texts[i : i + 20] for i in range(0, len(texts), 20)]
    assert len(wanted) > 2 and len(os.listdir(tmp_path / "s")) >= len(wanted)
    for n, shard in enumerate(wanted):
        files = sorted((tmp_path / "s" / f"shard_no={n}").glob("part-*.txt"))
        assert len(files) == 1 and files[0].read_text(encoding="utf-8").removesuffix("\n").split("\n") == shard


def test_references_between_stored_tables(spark, sf0001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    columns = {"fct_reviews": ("product_id", "reviewer_id"), "dim_products": ("product_id", "bucket_id", "category"), "dim_reviewers": ("reviewer_id",), "dim_pricebucket": ("bucket_id",), "dim_categories": ("category",)}
    jobs.refresh_star_schema(read_meta_lines(spark, sf0001), jobs.read_reviews(spark, sf0001), warehouse)
    rows = {name: warehouse.table(name).select(*keys).collect() for name, keys in columns.items()}
    wanted = []
    for child, child_key, parent, parent_key in jobs.REFERENCES:
        held = Counter(r[parent_key] for r in rows[parent] if r[parent_key] is not None)
        keys = [r[child_key] for r in rows[child]]
        known = [k for k in keys if k is not None]
        wanted.append((child, parent, len(keys), len(keys) - len(known), sum(not held[k] for k in known), sum(held[k] > 1 for k in known)))
    assert bag(jobs.warehouse_query(spark, sf0001).collect()) == bag(wanted)


def test_labels_are_cut_to_their_length(spark):
    value = "Kitchen & Dining, Storage"
    found = spark.range(1).select(*[truncate_label(F.lit(value), n).alias(f"l{n}") for n in (7, 23, 99)], truncate_label(F.lit(4), 7).alias("n")).first()
    assert tuple(found) == (value[:7], value[:23], value, "4")
    report = jobs.daily_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).where("full_label IS NOT NULL").collect()
    assert all(r["label"] == r["full_label"][: 7 if r["chart"] == "top10" else 23] for r in report)
    assert any(len(r["full_label"]) > 23 for r in report)


def test_quarantined_lines(spark, sf0001, tmp_path):
    lines = read_review_lines(spark, sf0001)
    bad = spark.createDataFrame([(-1, "s", '{"asin": "b"}] x'), (-2, "s", "")], "line_id long, shard string, line string")
    everything = lines.unionByName(bad)
    parsed = jobs.parse_or_quarantine(everything, str(tmp_path / "q"))
    quarantined = {r["line_id"]: r["line"] for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    texts = {r["line_id"]: r["line"] for r in everything.collect()}
    assert {-1, -2} <= set(quarantined) and all(texts[i] == line for i, line in quarantined.items())
    assert sorted([*quarantined, *(r["line_id"] for r in parsed.collect())]) == sorted(texts)


def test_price_history(spark, sf0001):
    prices = defaultdict(dict)
    for r in products.json_scan_schema(spark, sf0001).orderBy("line_id").collect():
        if r["asin"] is not None and r["price"] is not None:
            prices[r["asin"]].setdefault("NaN" if math.isnan(r["price"]) else r["price"], r["line_id"])
    wanted = [(asin, n, price, line) for asin, found in prices.items() for n, (price, line) in enumerate(found.items(), 1)]
    assert any(n > 1 for _, n, _, _ in wanted)
    assert bag(products.product_price_history(spark, sf0001).collect()) == bag(wanted)


def test_merged_products_equal_the_latest_records(spark, sf0001):
    latest = {}
    records = products.keyed_records(spark, sf0001)
    for r in product_rows(records, keep=("line_id",)).orderBy("line_id").collect():
        latest[r["product_id"]] = (r["product_id"], r["category"], r["title"], r["price"], r["line_id"])
    found = jobs.incremental_product_merge(spark, sf0001).select("product_id", "category", "title", "price", "source_line_id").collect()
    assert len(latest) < records.count() and bag(found) == bag(latest.values())


def test_words_are_counted_in_their_text(spark):
    texts = spark.createDataFrame([("Tea, tea and TEA; très bien 2 b-b",), ("?",)], "text string").where("text <> '?'")
    found = texts.select(F.inline(counted_words(F.col("text")))).collect()
    assert {r["word"]: r["times"] for r in found} == {"tea": 3, "and": 1, "très": 1, "bien": 1, "2": 1, "b": 2} and len(found) == 6
    plan = texts.select(counted_words(F.col("text")))._jdf.queryExecution().toString()
    assert "Aggregate" not in plan
