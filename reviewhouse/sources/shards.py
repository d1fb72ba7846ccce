"""Re-splitting raw text lines into plain shard files that read in parallel.

A gzip dump is read by a single task; plain shards of a bounded number of
lines let every later scan split the input across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import running_total
from reviewhouse.sources.tables import read_line_files

LINES_PER_SHARD = 300_000


def assign_shards(lines: DataFrame, order_col: str = "line_id", lines_per_shard: int = LINES_PER_SHARD) -> DataFrame:
    """Number the lines in ``order_col`` order and cut them into consecutive shards.

    Adds ``shard_no`` (0-based); only the last shard may be shorter. The line
    numbers come from a range-partitioned running count, not a global window.
    """
    ranked = running_total(lines, order_col, out_col="_line_no")
    return ranked.withColumn(
        "shard_no", F.expr(f"(_line_no - 1) div {int(lines_per_shard)}").cast("int")
    ).drop("_line_no", "total")


def write_text_shards(sharded: DataFrame, path: str, line_col: str = "line", lines_per_shard: int = LINES_PER_SHARD) -> None:
    """Write each shard as one plain text file under ``path/shard_no=N/``.

    Rows are routed so each shard is written by one task, in line order.
    """
    num_shards_hint = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        sharded.repartition(num_shards_hint, "shard_no")
        .sortWithinPartitions("shard_no", "line_id")
        .select("shard_no", line_col)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", lines_per_shard)
        .partitionBy("shard_no")
        .text(path)
    )


def split_dump(spark: SparkSession, dump: str, path: str, lines_per_shard: int = LINES_PER_SHARD) -> DataFrame:
    """Split text files (``dump`` may be a glob, gzip or plain) into plain ones under ``path`` and read those."""
    spark.read.text(dump).write.option("maxRecordsPerFile", lines_per_shard).text(path)
    return read_line_files(spark, path)


def shard_summary(sharded: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Per shard: its number, first and last line id, and line count."""
    return (
        sharded.groupBy("shard_no")
        .agg(
            F.min(order_col).alias("first_line_id"),
            F.max(order_col).alias("last_line_id"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .orderBy("shard_no")
    )
