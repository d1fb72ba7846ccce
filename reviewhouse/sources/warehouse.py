"""The warehouse: typed tables stored as Parquet folders under one root.

Each table is written in full on every refresh (``mode("overwrite")``), so a
rerun replaces the previous contents and leaves the same tables. Columns are
bound by name and cast to the table's declared schema before writing, never
by position. Readers get column pruning and filter pushdown from Parquet.
"""

from __future__ import annotations

from functools import reduce
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.schemas import WAREHOUSE_TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Typed tables under ``root``, one Parquet folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Replace table ``name`` with ``df`` (conformed to its schema when it is a star-schema table)."""
        if name in WAREHOUSE_TABLES:
            schema = WAREHOUSE_TABLES[name]
            extra = [c for c in partition_by if c not in schema.fieldNames()]
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)
        if partition_by:
            # Rows of a partition meet in few tasks (a large one is split), so it gets few files.
            df = df.hint("rebalance", *partition_by)
        # Always the whole table, also in sessions that overwrite partitions one by one.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sql(self, text: str) -> DataFrame:
        """Run a SQL query in which ``{table}`` stands for the stored table of that name."""
        names = {name for _, name, _, _ in Formatter().parse(text) if name}
        return self.spark.sql(text, **{name: self.table(name) for name in names})

    def row_counts(self, names: tuple[str, ...]) -> DataFrame:
        """One row per table: its name and stored row count (one job for all)."""
        counts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
        return reduce(DataFrame.unionByName, counts)

    def export_jdbc(self, names: tuple[str, ...], url: str, properties: dict[str, str]) -> DataFrame:
        """Copy tables into a relational database, replacing each table there,
        and return the row count read back from the database for each.

        ``properties`` carries the driver class and credentials. Each table is
        written in parallel by its partitions; the counts are read with one
        ``SELECT COUNT(*)`` per table pushed down to the database.
        """
        counts = []
        for name in names:
            self.table(name).write.mode("overwrite").jdbc(url, name, properties=properties)
            back = self.spark.read.jdbc(url, f"(SELECT COUNT(*) AS row_count FROM {name}) counted", properties=properties)
            counts.append(back.select(F.lit(name).alias("table_name"), F.col("row_count").cast("long")))
        return reduce(DataFrame.unionByName, counts)

