"""Physical plans: cleaners stay in the JVM without shuffles, scans are pruned,
top-k avoids a global sort, fact-product joins aggregate first."""

from __future__ import annotations

import os

import pytest

from reviewhouse.plans import joined, products, reviews


@pytest.fixture(scope="module")
def data_dir():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_cleaning_is_one_stage_without_python(spark, data_dir):
    plan = _plan(reviews.fct_reviews(spark, data_dir))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "reviewText" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_product_parsing_is_one_stage_without_python(spark, data_dir):
    plan = _plan(products.json_scan_schema(spark, data_dir))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_top_k_uses_take_ordered(spark, data_dir):
    plan = reviews.top_reviewed_products(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    plan = _plan(products.top10_categories(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_join_sides_are_aggregated_first(spark, data_dir):
    plan = joined.reviews_by_price_bucket(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert "Aggregate" in plan[join_at:]
