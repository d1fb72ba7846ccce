"""Running totals in a global order without a single-partition window.

A window ordered over the whole table moves every row into one task. Here the
order column is cut into value ranges of roughly equal size (bounds from one
small ``percentile_approx`` aggregate); each range's total gives its offset,
and a window partitioned by range finishes the sum. Only the range totals --
one row per range -- ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, order_col: str, ranges: int) -> list:
    """At most ``ranges - 1`` distinct approximate quantiles of ``order_col``."""
    if ranges <= 1:
        return []
    fractions = [k / ranges for k in range(1, ranges)]
    row = df.agg(F.percentile_approx(order_col, fractions, 10_000).alias("b")).first()
    if row is None or row["b"] is None:
        return []
    return sorted(set(row["b"]))


def range_of(value: Column, bounds: list) -> Column:
    """Index of the value range holding ``value``: the number of bounds at most it."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= value))


def default_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(
    df: DataFrame,
    order_col: str,
    weight_col: str | None = None,
    out_col: str = "running_total",
    ranges: int | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``weight_col`` (1 per row if None) in
    ascending ``order_col`` order, plus the grand total as ``total``.

    Rows with equal order values are summed in an arbitrary but fixed order,
    so the column is a rank when the order values are distinct.
    """
    if ranges is None:
        ranges = default_ranges(df)
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    bounds = range_bounds(df, order_col, ranges)
    ranged = df.withColumns({"_range": range_of(F.col(order_col), bounds), "_w": weight})
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_range_total"))
    # At most ``ranges`` rows meet in this window.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_total").over(everything).alias("total"),
    )
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, F.col("_offset") + F.sum("_w").over(within))
        .drop("_range", "_w", "_offset")
    )
