"""Streaming jobs that remember something about each reviewer or product.

What is known about a key lies in the state store, so a batch loads only the keys that
its drops touch. Each batch writes the whole present answer for those keys as one row
with a list, and readers take a key's latest row. So a late review can also take an
earlier answer back, and a batch that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions.common import let
from reviewhouse.operators import keys
from reviewhouse.operators import reviews as rv
from reviewhouse.streaming.jobs import BATCH, start_query, write_batch


def _store_latest(found: DataFrame, out_path: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    """Store the present answers of the keys that each batch touched."""
    writer = found.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, out_path, batch_id))
    return start_query(writer, checkpoint, trigger_once)


def _present(spark: SparkSession, out_path: str, key: str, items: str) -> DataFrame:
    """One row for each item in the latest list of each key."""
    latest = keys.latest_per_key(spark.read.parquet(out_path), (key,), (BATCH,))
    return latest.select(key, F.inline(items))


# ------------------------------------------------------------ sessions

GAP_DAYS = 7


def sessions_of(visits: Column, gap_days: int) -> Column:
    """The sessions of an array of (``review_date``, ``product_id``): a new one begins more than ``gap_days`` after the date before."""

    def session(rows: Column) -> Column:
        return F.struct(
            F.get(rows, 0)["review_date"].alias("first_date"),
            F.element_at(rows, -1)["review_date"].alias("last_date"),
            F.size(rows).cast("long").alias("review_count"),
            F.size(F.array_distinct(F.array_compact(rows["product_id"]))).cast("long").alias("products"),
        )

    def cut(rows: Column) -> Column:
        gap = lambda i: F.datediff(F.get(rows, i)["review_date"], F.get(rows, i - 1)["review_date"])
        begins = F.filter(F.sequence(F.lit(0), F.size(rows) - 1), lambda i: (i == 0) | (gap(i) > gap_days))
        part = lambda begins: lambda at, n: let(F.slice(rows, at + 1, F.coalesce(F.get(begins, n + 1), F.size(rows)) - at), session)
        return let(begins, lambda begins: F.transform(begins, part(begins)))

    return let(F.sort_array(visits), cut)


def reviewer_sessions(drops: DataFrame, out_path: str, checkpoint: str, gap_days: int = GAP_DAYS, trigger_once: bool = True) -> StreamingQuery:
    """Keep each reviewer's sessions: reviews of which none is dated more than ``gap_days`` after the one before.

    The order in which reviews arrive doesn't matter; a late one can join two
    sessions. ``sessions_so_far`` reads the result. Reviewers without an id are left out.
    """
    facts = rv.fct_reviews(drops).where("reviewer_id IS NOT NULL")
    # The state of a reviewer is the date and product of each review.
    visits = facts.groupBy("reviewer_id").agg(F.collect_list(F.struct("review_date", "product_id")).alias("visits"))
    return _store_latest(visits.select("reviewer_id", sessions_of(F.col("visits"), gap_days).alias("sessions")), out_path, checkpoint, trigger_once)


def sessions_so_far(spark: SparkSession, out_path: str) -> DataFrame:
    """The sessions of all reviewers after the latest batch."""
    return _present(spark, out_path, "reviewer_id", "sessions")


# ------------------------------------------------------------ alerts

RECENT_HOURS = 720
LEAST_RATINGS = 5
FALL = 1  # star
HELD_ROWS = 500_000  # ratings summed at once in a task
ALERTS = pa.list_(pa.struct({"alert_us": pa.int64(), "recent_avg": pa.float64(), "earlier_avg": pa.float64()}))


def falls(drops: list[tuple[int, int, int]], recent: int, least: int = LEAST_RATINGS, fall: int = FALL) -> list[tuple[int, float, float]]:
    """When a product's recent ratings began to fall below its earlier ones.

    ``drops`` has arrival time, number and sum of ratings, in order of time. Returns
    the time and both means for each drop at which the recent mean is at least ``fall`` below
    the earlier one, unless it already was at the drop before.
    """
    out, falling = [], False
    old = old_n = old_sum = new_n = new_sum = 0
    for at, n, total in drops:
        new_n, new_sum = new_n + n, new_sum + total
        while drops[old][0] <= at - recent:
            _, gone, gone_sum = drops[old]
            old, old_n, old_sum, new_n, new_sum = old + 1, old_n + gone, old_sum + gone_sum, new_n - gone, new_sum - gone_sum
        # In whole numbers: old_sum / old_n - new_sum / new_n >= fall.
        before, falling = falling, min(old_n, new_n) >= least and old_sum * new_n - new_sum * old_n >= fall * old_n * new_n
        if falling and not before:
            out.append((at, new_sum / new_n, old_sum / old_n))
    return out


def rating_drop_alerts(drops: DataFrame, out_path: str, checkpoint: str, recent_hours: int = RECENT_HOURS, trigger_once: bool = True) -> StreamingQuery:
    """Watch each product's ratings and keep the alerts for when the recent ones fall.

    The state of a product is a sum for each drop that rated it, or a few where many tasks
    read one drop. ``alerts_so_far`` reads the result.
    """
    facts = rv.fct_reviews(drops, extra=("ingest_ts",)).where("rating IS NOT NULL AND product_id IS NOT NULL")
    rows = facts.select("product_id", F.unix_micros("ingest_ts").alias("at"), F.lit(1).cast("long").alias("n"), F.col("rating").cast("long").alias("total"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Even the most reviewed product leaves a task as about one row for each drop.
        held: list[pd.DataFrame] = []
        add = lambda: pd.concat(held).groupby(["product_id", "at"], as_index=False).sum()
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > HELD_ROWS:
                held = [add()]
                if len(held[0]) > HELD_ROWS // 2:
                    yield held.pop()
        if held:
            yield add()

    rated = rows.mapInPandas(summed, rows.schema).groupBy("product_id").agg(F.collect_list(F.struct("at", "n", "total")).alias("drops"))

    def alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drops = batch.column("drops")
            at, n, total = (c.to_numpy() for c in drops.flatten().flatten())
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(drops).to_numpy())
            # With fewer ratings a product has no alert, and never had one that a late rating could take back.
            enough = np.flatnonzero(np.bincount(row, n, len(batch)) >= 2 * LEAST_RATINGS)
            order = np.lexsort((at, row))
            row, at, n, total = row[order], at[order], n[order], total[order]
            starts = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1])])[: len(row)])
            row, at, n, total = row[starts], at[starts], np.add.reduceat(n, starts), np.add.reduceat(total, starts)
            found = []
            for first, end in zip(np.searchsorted(row, enough).tolist(), np.searchsorted(row, enough + 1).tolist(), strict=True):
                sums = [*zip(*(c[first:end].tolist() for c in (at, n, total)), strict=True)]
                found.append([{"alert_us": t, "recent_avg": new, "earlier_avg": old} for t, new, old in falls(sums, recent_hours * 3_600_000_000)])
            yield pa.record_batch([batch.column("product_id").take(pa.array(enough)), pa.array(found, ALERTS)], ["product_id", "alerts"])

    found = rated.mapInArrow(alerts, "product_id string, alerts array<struct<alert_us:bigint,recent_avg:double,earlier_avg:double>>")
    return _store_latest(found, out_path, checkpoint, trigger_once)


def alerts_so_far(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts after the latest batch."""
    return _present(spark, out_path, "product_id", "alerts").select("product_id", F.timestamp_micros("alert_us").alias("alert_ts"), "recent_avg", "earlier_avg")
