"""Stored summaries of who was active in a month, for counts over any range of months.

Distinct counts of months cannot be added up, because people return. A HyperLogLog
sketch can be merged instead: it has a fixed size however many ids it has seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISION = 14  # 2^14 small counters; a standard error of 0.8 %


class MonthlySketches:
    """One sketch of distinct ids for each month, stored as a partition of its own under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(self, rows: DataFrame, date: str, member: str) -> None:
        """Summarise the months that occur in ``rows``; their earlier sketches are replaced, other months stay."""
        month = F.trunc(date, "month").alias("month")
        # Ids are hashed into sketches inside every task, so only sketches are shuffled.
        sketches = rows.where(F.col(date).isNotNull()).groupBy(month).agg(F.hll_sketch_agg(member, F.lit(PRECISION)).alias("sketch"))
        sketches.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema("sketch binary, month date").parquet(self.path)

    def distinct_between(self, first: dt.date, last: dt.date) -> int:
        """Estimated distinct ids of the months from ``first`` to ``last``."""
        chosen = self._stored().where(F.col("month").between(first, last))
        return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0

    def trailing(self, months: int = 12) -> DataFrame:
        """For each stored month the estimate over the ``months`` months that end with it: ``month`` and ``distinct_ids``."""
        stored = self._stored()
        # Each sketch counts for its own month and the ones after it.
        reach = stored.select("sketch", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i))).alias("month"))
        merged = reach.join(stored.select("month"), "month", "left_semi").groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
        return merged.select("month", F.hll_sketch_estimate("sketch").alias("distinct_ids"))
