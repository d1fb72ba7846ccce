"""Records with mistyped fields, trailing text and odd values, on made-up lines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewhouse.functions import date_defect, sales_rank_type
from reviewhouse.operators.products import flatten_products
from reviewhouse.sources import json_lines
from reviewhouse.sources.warehouse import Warehouse


def _lines(spark, texts):
    return spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "line_id long, shard string, line string")


def test_product_lines_keep_records_with_mistyped_fields(spark):
    texts = [
        "{'asin': 'a', 'categories': 'None', 'price': NaN}",
        "{'asin': 'b', 'related': [], 'price': '5d'}",
        "{'asin': 'c', 'categories': ['A', 'B'], 'related': {'also_bought': ['x']}}",
        "{'asin': 'd', 'categories': [['A', 'B'], ['C']], 'price': 12.5, 'salesRank': {'Toys': 7}}",
        "{'asin': 'e'} trailing",
        "{'asin': 'f'}{'asin': 'g'}",
        "{'asin': 'h'",
        "['asin']",
        "",
        None,
    ]
    lines = _lines(spark, texts)
    rows = {r.line_id: r for r in json_lines.parse_product_lines(lines).collect()}
    assert set(rows) == {0, 1, 2, 3}
    assert math.isnan(rows[0].price) and rows[0].categories is None and rows[1].price is None
    assert rows[2].categories is None and rows[2].related.also_bought == ["x"]
    assert rows[3].categories == [["A", "B"], ["C"]] and rows[3].price == 12.5
    assert {r.line_id for r in json_lines.product_line_rejects(lines).collect()} == {4, 5, 6, 7, 8, 9}
    flat = flatten_products(json_lines.parse_product_lines(lines)).where("asin = 'd'").first()
    assert (flat.categories, flat.sales_rank_type, flat.sales_rank_pos) == ("A,B,C", "Toys", 7)


def test_product_lines_are_parsed_once(spark):
    plan = json_lines.parse_product_lines(_lines(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("asin,StringType") == 1


def test_review_lines_keep_records_with_mistyped_fields(spark):
    texts = ['{"asin": "a", "helpful": "x", "unixReviewTime": "soon", "overall": "5d"}', ' {"asin": "b", "helpful": [1, 2], "overall": "4.0", "unixReviewTime": 5} ', '{"helpful": [1.5, 2]}', '{"asin": "c"} x', "{'asin': 'd'}", '{"overall": NaN}']
    lines = _lines(spark, texts)
    rows = {r.line_id: r for r in json_lines.parse_review_lines(lines).collect()}
    assert set(rows) == {0, 1, 2}
    assert (rows[0].helpful, rows[0].unixReviewTime, rows[0].overall) == (None, None, None)
    assert (rows[1].helpful, rows[1].unixReviewTime, rows[1].overall) == ([1, 2], 5, 4.0)
    assert {r.line_id for r in json_lines.review_line_rejects(lines).collect()} == {3, 4, 5}


def test_only_whole_objects_are_records(spark):
    bad = ['{"asin":"b"}] garbage', '{"asin":"b"}]', '{"asin":"b"},', '{"asin":"b"},{"asin":"c"}', '{"asin":"b"} x', "null", "1", "[]", '{"asin":"b"', "", '{"asin":"b"}, {"_mark":"x"}] x']
    good = ['{"asin":"b"}', ' {"asin":"b"}\t', "{}", '{"asin":"a","asin":"b"}', '{"asin":"b","other":{"x":1,"x":2}}']
    lines = _lines(spark, bad + good)
    wanted = set(range(len(bad), len(bad) + len(good)))
    assert {r.line_id for r in json_lines.parse_product_lines(lines).collect()} == wanted
    assert {r.line_id for r in json_lines.parse_review_lines(lines).collect()} == wanted
    assert {r.line_id for r in json_lines.review_line_rejects(lines).collect()} == set(range(len(bad)))
    profile = {(r.field, r.kind): r.lines for r in json_lines.json_field_profile(lines).collect()}
    assert profile == {("*", "unparseable"): len(bad), ("asin", "string"): 4, ("other", "object"): 1}


def test_text_fields_take_text_only(spark):
    rows = json_lines.parse_product_lines(_lines(spark, ["{'title': ['x'], 'brand': '[x]', 'price': 'NaN'}", "{'title': {'a': 1}, 'brand': '{', 'price': NaN}"])).orderBy("line_id").collect()
    assert [(r.title, r.brand) for r in rows] == [(None, "[x]"), (None, "{")]
    assert rows[0].price is None and math.isnan(rows[1].price)
    found = json_lines.parse_review_lines(_lines(spark, ['{"overall": "NaN", "summary": ["x"]}'])).first()
    assert found.overall is None and found.summary is None


def test_profile_tells_kinds_apart(spark):
    line = '{"a": "4.0", "b": 4.0, "c": null, "d": [1], "e": {}, "f": true}'
    profile = {r.field: (r.kind, r.lines) for r in json_lines.json_field_profile(_lines(spark, [line, line])).collect()}
    assert profile == {"a": ("string", 2), "b": ("number", 2), "c": ("null", 2), "d": ("array", 2), "e": ("object", 2), "f": ("boolean", 2), "*": ("unparseable", 0)}


def test_partitioned_tables_are_replaced_whole(spark, tmp_out):
    warehouse = Warehouse(spark, tmp_out)
    rows = spark.range(20).withColumn("year", F.col("id") % 2 + 2012)
    warehouse.write("t", rows, partition_by=("year",))
    assert len({r[0] for r in warehouse.table("t").select(F.input_file_name()).collect()}) == 2
    warehouse.write("t", rows.where("year = 2013"), partition_by=("year",))
    assert [r.year for r in warehouse.sql("SELECT DISTINCT year FROM {t}").collect()] == [2013]
