"""Equal-frequency price buckets.

Splits are fitted once and then applied as a plain expression, the way a
quantile discretizer works: fitting returns at most ``num_buckets - 1``
numbers, so the fitted model is small by construction whatever the data size.

Two fits are offered:

* approximate -- ``percentile_approx``, one pass with partial aggregation;
* exact -- the smallest price ``v`` with ``count(price <= v) * B >= i * n`` in
  integer arithmetic, computed from a distributed prefix sum over the distinct
  prices (no single task ever holds all of them).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import running_total

NUM_BUCKETS = 30
RELATIVE_ERROR = 0.01


def _valid_prices(df: DataFrame, price: str) -> DataFrame:
    p = F.col(price)
    return df.where(p.isNotNull() & ~F.isnan(p)).select(p.alias("price"))


def approx_price_splits(
    df: DataFrame,
    price: str = "price",
    num_buckets: int = NUM_BUCKETS,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """Approximate split points, one row per target ``i = 1 .. num_buckets - 1``.

    Each split is a price whose rank is within ``relative_error * n`` of
    ``i * n / num_buckets``. The sketch is built ten times finer than that
    bound so the guarantee holds with margin. NULL and NaN prices are ignored.
    """
    accuracy = int(math.ceil(10.0 / relative_error))
    fractions = [i / num_buckets for i in range(1, num_buckets)]
    fitted = _valid_prices(df, price).agg(
        F.percentile_approx("price", fractions, accuracy).alias("splits")
    )
    return (
        fitted.where(F.col("splits").isNotNull())
        .select(F.posexplode("splits").alias("pos", "split"))
        .select((F.col("pos") + 1).cast("int").alias("target_no"), "split")
    )


def _count_at_most(values: list[float], price: Column) -> Column:
    if not values:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(v)) for v in values]), lambda s: s <= price))


def exact_price_splits(df: DataFrame, price: str = "price", num_buckets: int = NUM_BUCKETS, ranges: int | None = None) -> DataFrame:
    """Exact equal-frequency splits, one row per distinct split value.

    For ``i = 1 .. B-1`` the split is the smallest price ``v`` such that
    ``count(prices <= v) * B >= i * n``; equal splits collapse and are numbered
    ``split_no = 0, 1, ...`` in ascending order. No rows when there is no price.

    Prices are first counted per distinct value (a partial aggregate, so a
    price shared by a third of all rows is one row), then a range-partitioned
    running total gives ``count(prices <= v)`` for each distinct ``v``.
    """
    counts = _valid_prices(df, price).groupBy("price").agg(F.count(F.lit(1)).alias("cnt"))
    cumulative = running_total(counts, "price", "cnt", out_col="cum", ranges=ranges)
    # Whole-number division keeps the comparison exact at any row count.
    hi_i = F.expr(f"(cum * {int(num_buckets)}) div total")
    lo_i = F.expr(f"((cum - cnt) * {int(num_buckets)}) div total")
    # ``v`` is split i for every i in (lo_i, hi_i] that is also below B.
    splits = cumulative.where((hi_i > lo_i) & (lo_i < num_buckets - 1)).select("price")
    # At most B - 1 rows reach this window.
    return splits.select(
        (F.row_number().over(Window.orderBy("price")) - 1).cast("int").alias("split_no"),
        F.col("price").alias("split"),
    )


def fitted_splits(splits: DataFrame) -> list[float]:
    """Collect fitted splits as a sorted list of distinct values (at most B - 1)."""
    return sorted({float(r["split"]) for r in splits.select("split").collect()})


def bucket_of(price: Column | str, splits: list[float]) -> Column:
    """Zero-based bucket: the number of splits at most ``price``.

    A price equal to a split goes to the upper bucket; NULL stays NULL; NaN
    gets one extra bucket beyond the last.
    """
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(p), F.lit(len(splits) + 1))
        .otherwise(_count_at_most(splits, p))
        .cast("int")
    )


def dim_pricebucket(dim_products: DataFrame) -> DataFrame:
    """Observed min and max price per non-empty bucket, keeping buckets whose
    max is at least 0 (NaN ranks above every number, so a NaN bucket stays)."""
    return (
        dim_products.where(F.col("bucket_id").isNotNull())
        .groupBy("bucket_id")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .where((F.col("max_price") >= 0) | F.isnan("max_price"))
    )
