"""Structured Streaming jobs over review drops.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
with the next unread drop. Output is exactly-once in one of two ways:

* append-only results use Spark's file sink, whose commit log hides the
  files of an interrupted batch;
* per-batch results are written by ``foreachBatch`` into the partition
  ``batch_id=<n>`` with dynamic partition overwrite, so a batch that is
  replayed after a failure replaces exactly its own earlier output.

``trigger_once`` runs until the landing folder is drained and stops
(``availableNow``); without it the job polls for new drops.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewhouse import schemas
from reviewhouse.operators import keys
from reviewhouse.operators import reviews as rv
from reviewhouse.sources import json_lines

BATCH = "batch_id"


def start_query(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    """Start a query that keeps its progress in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append_files(df: DataFrame, path: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    return start_query(writer, checkpoint, trigger_once)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch_id``, replacing only
    that partition if the batch is being replayed."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query stops; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


# ------------------------------------------------------------ ingestion


def ingest_reviews(
    drops: DataFrame, facts_path: str, rejects_path: str, checkpoint_root: str, trigger_once: bool = True
) -> list[StreamingQuery]:
    """Clean each arriving review into the fact table (with its ``ingest_ts``);
    rows with impossible dates go to the rejects table, unchanged."""
    facts = rv.fct_reviews(drops, extra=("ingest_ts",))
    rejects = rv.review_date_rejects(drops)
    return [
        _append_files(facts, facts_path, f"{checkpoint_root}/facts", trigger_once),
        _append_files(rejects, rejects_path, f"{checkpoint_root}/rejects", trigger_once),
    ]


def ingest_review_lines(
    lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str, trigger_once: bool = True
) -> list[StreamingQuery]:
    """Parse arriving review lines into the raw review table; lines that do not
    parse go to the quarantine with their id and text."""
    parsed = json_lines.parse_review_lines(lines)
    quarantined = json_lines.review_line_rejects(lines).select("line_id", "line")
    return [
        _append_files(parsed, table_path, f"{checkpoint_root}/table", trigger_once),
        _append_files(quarantined, quarantine_path, f"{checkpoint_root}/quarantine", trigger_once),
    ]


# ------------------------------------------------------ running aggregates


def _running(agg: DataFrame, out_path: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_path, batch_id)
    )
    return start_query(writer, checkpoint, trigger_once)


def running_rating_counts(drops: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running fact count per rating (NULL its own key), kept in the state store.

    Each batch writes the ratings whose count changed.
    """
    facts = rv.fct_reviews(drops)
    agg = facts.groupBy("rating").agg(F.count(F.lit(1)).alias("review_count"))
    return _running(agg, out_path, checkpoint, trigger_once)


def running_product_counts(drops: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running fact count, mean rating and last arrival per product.

    The state holds one row per product; each batch writes only the products
    its drops touched, so output per batch is bounded by the batch, not by the
    number of products.
    """
    facts = rv.fct_reviews(drops, extra=("ingest_ts",))
    agg = facts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    return _running(agg, out_path, checkpoint, trigger_once)


def latest_running_values(spark: SparkSession, out_path: str, key: tuple[str, ...]) -> DataFrame:
    """Current value of every key of a running aggregate: its row from the latest batch."""
    updates = spark.read.parquet(out_path)
    latest = keys.latest_per_key(updates, key, (BATCH,))
    return latest.drop(BATCH)


# ------------------------------------------------- event-time daily counts


def _watermarks(daily: DataFrame, delay_days: int) -> DataFrame:
    """Per drop: the watermark in force, from the largest review date of all earlier drops.

    A drop is one row here, and a few arrive a day, so the window over all of them stays small.
    """
    drops = daily.groupBy("ingest_ts").agg(F.max("review_date").alias("_drop_max"))
    before = Window.orderBy("ingest_ts").rowsBetween(Window.unboundedPreceding, -1)
    return drops.select("ingest_ts", F.date_sub(F.max("_drop_max").over(before), delay_days).alias("_watermark"))


def _judged(rows: DataFrame, daily: DataFrame, delay_days: int) -> DataFrame:
    """Add ``_late``: whether the review date lies before the watermark of the row's drop."""
    is_late = F.coalesce(F.col("review_date") < F.col("_watermark"), F.lit(False))
    return rows.join(_watermarks(daily, delay_days), "ingest_ts").withColumn("_late", is_late).drop("_watermark")


def windowed_daily_counts(drops: DataFrame, out_root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Fact counts by drop and review date, from which ``daily_counts`` and ``late_rows`` are read.

    Which rows are late depends on all earlier drops, and their files may come in
    any order and in any batches. So each batch only stores its facts in ``rows/``
    and their counts in ``daily/``; the watermark is applied on reading.
    """
    facts = rv.fct_reviews(drops, extra=("ingest_ts",))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{out_root}/rows", batch_id)
        daily = batch.groupBy("ingest_ts", "review_date").agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
        write_batch(daily, f"{out_root}/daily", batch_id)
        batch.unpersist()

    writer = facts.writeStream.foreachBatch(process)
    return start_query(writer, checkpoint, trigger_once)


def daily_counts(spark: SparkSession, out_root: str, delay_days: int = 7) -> DataFrame:
    """The daily counts so far: accepted facts and mean rating per review date.

    The watermark of a drop is the largest review date of all earlier drops minus
    ``delay_days``; rows dated before it are late and not counted.
    """
    daily = spark.read.parquet(f"{out_root}/daily")
    return _judged(daily, daily, delay_days).where(~F.col("_late")).groupBy("review_date").agg(
        F.sum("review_count").cast("long").alias("review_count"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
    )


def late_rows(spark: SparkSession, out_root: str, delay_days: int = 7) -> DataFrame:
    """The facts that came too late to be counted."""
    daily = spark.read.parquet(f"{out_root}/daily")
    return _judged(spark.read.parquet(f"{out_root}/rows"), daily, delay_days).where("_late").select(*rv.FACT_COLUMNS, "ingest_ts")


# ------------------------------------------------------------ dedupe

REVIEW_FIELDS = tuple(schemas.REVIEW_RECORD.fieldNames())


def review_digest(columns: tuple[str, ...] = REVIEW_FIELDS) -> Column:
    """256-bit digest of a review's fields (all but the arrival time).

    NULL fields are left out of the JSON form and NaN is written as NaN, so
    equal reviews -- NULLs and NaNs included -- share a digest.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def dedupe_reviews(drops: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Pass each distinct review once, from its earliest arrival.

    Each batch is reduced to the first arrival of every digest. Reviews that an
    earlier batch passed are left out, unless the files came out of order and this
    arrival is earlier. ``passed_reviews`` reads the result.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        row = F.struct(*REVIEW_FIELDS, "ingest_ts")
        first = batch.groupBy(review_digest().alias("review_key")).agg(F.min_by(row, "ingest_ts").alias("review"))
        try:
            passed = batch.sparkSession.read.parquet(out_path).where(F.col(BATCH) < batch_id)
            known = passed.select("review_key", F.col("ingest_ts").alias("_known"))
            no_later = (first["review_key"] == known["review_key"]) & (known["_known"] <= first["review"]["ingest_ts"])
            first = first.join(known, no_later, "left_anti")
        except AnalysisException:  # no batch has committed yet
            pass
        write_batch(first.select("review_key", "review.*"), out_path, batch_id)

    return start_query(drops.writeStream.foreachBatch(process), checkpoint, trigger_once)


def passed_reviews(spark: SparkSession, out_path: str) -> DataFrame:
    """Each distinct review with the time of its first arrival."""
    passed = spark.read.parquet(out_path)
    row = F.struct(*REVIEW_FIELDS, "ingest_ts")
    return passed.groupBy("review_key").agg(F.min_by(row, "ingest_ts").alias("review")).select("review.*")
