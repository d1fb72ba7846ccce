"""Key checks and key-based deduplication.

Both are aggregations, so rows of a hot key are combined inside each task
before the shuffle: no key ever has to fit into a single task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row: NULL keys, repeated non-NULL key values, and the rows beyond the first of those."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    repeated = ~F.col("_null") & (F.col("_n") > 1)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(repeated).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n") - 1)), F.lit(0)).cast("long").alias("excess_rows"),
    ).select(F.lit(table_name).alias("table_name"), "null_keys", "repeated_keys", "excess_rows")


def latest_per_key(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (NULL lowest).

    Expressed as ``max(struct(order..., rest...))`` per key, which Spark
    aggregates partially in every task, so even a key holding a third of all
    rows is reduced before it is shuffled.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def key_duplicates(df: DataFrame, keys: tuple[str, ...], rating: str = "rating") -> DataFrame:
    """Keys held by two or more rows: the row count, distinct non-NULL ratings,
    and whether all of the key's rows are equal in every column."""
    rest = [c for c in df.columns if c not in keys]
    row_form = F.to_json(F.struct(*rest))
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(rating).alias("ratings"),
            F.count_distinct(row_form).alias("_forms"),
        )
        .where(F.col("row_count") >= 2)
        .select(*keys, "row_count", "ratings", (F.col("_forms") == 1).alias("identical"))
    )
