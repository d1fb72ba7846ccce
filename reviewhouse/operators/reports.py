"""The report's aggregates: ratings, price histogram and top categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.operators.products import known_category_filter

HISTOGRAM_BINS = 30

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("bin_start", T.DoubleType()),
        T.StructField("bin_end", T.DoubleType()),
        T.StructField("product_count", T.LongType()),
    ]
)


def rating_distribution(facts: DataFrame) -> DataFrame:
    """Fact rows per rating (NULL its own group), most frequent first.

    Only a handful of rating values exist, so the partial aggregate leaves a
    few rows per task and the final sort is trivial.
    """
    return (
        facts.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.desc("review_count"), F.asc_nulls_first("rating"))
    )


def top_categories(dim_products: DataFrame, k: int) -> DataFrame:
    """The ``k`` known categories with most product rows; ties by category text.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task -- no global sort.
    """
    return (
        known_category_filter(dim_products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc("category"))
        .limit(k)
    )


def price_histogram(prices: DataFrame, bins: int = HISTOGRAM_BINS, price: str = "price") -> DataFrame:
    """Equal-width bins over the observed price range, empty bins included.

    ``lo``/``hi`` are the observed minimum and maximum (widened by 0.5 on each
    side when equal). A price ``p`` goes to ``min(bins-1, floor((p-lo)*bins/(hi-lo)))``
    so ``hi`` lands in the last bin. The range is one small aggregate; the
    counts are a partial aggregate over at most ``bins`` keys.
    """
    spark = prices.sparkSession
    p = F.col(price)
    stats = prices.agg(F.min(p).alias("lo"), F.max(p).alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo
    bin_of = F.least(
        F.lit(bins - 1), F.floor((p - F.lit(lo)) * F.lit(float(bins)) / F.lit(span))
    ).cast("int")
    counts = prices.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    start = F.lit(lo) + F.col("bin") * F.lit(span) / F.lit(float(bins))
    end = F.when(
        F.col("bin") == bins - 1, F.lit(hi)
    ).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(span) / F.lit(float(bins)))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            start.alias("bin_start"),
            end.alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("product_count"),
        )
        .orderBy("bin")
    )
