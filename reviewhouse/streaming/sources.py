"""Streaming sources: review drops landing as files in a folder.

Each drop is one or more Parquet files written into the landing folder; the
file source picks them up in modification-time order and records what it has
read in the query's checkpoint, so a restarted query continues where it
stopped. Several drops may share a micro-batch; the streaming jobs keep the
per-drop semantics inside each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewhouse import schemas

# A review row as it arrives: the nine review fields and the arrival time.
REVIEW_ROW = T.StructType(schemas.REVIEW_RECORD.fields + [T.StructField("ingest_ts", T.TimestampType())])

# A raw review line of a drop file.
REVIEW_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def review_drops(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream of review rows from the drop files under ``landing``."""
    return _file_stream(spark, landing, REVIEW_ROW, files_per_trigger)


def review_line_drops(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream of raw review lines from the drop files under ``landing``."""
    return _file_stream(spark, landing, REVIEW_LINE, files_per_trigger)
