"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.common import let
from reviewhouse.session import scratch_dir
from reviewhouse.sources.tables import read_table

__all__ = ["id_key", "let", "parted", "read_table", "stored", "without"]

LAST_ID = 2**63 - 1
SLOTS = 1 << 20  # what every task gets of a set of ids, however many there are


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop input columns whose names an operator is about to give to its own results."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def id_key(name: str) -> Column:
    """A document id that can be compared and joined: rows without an id come last, as one document."""
    return F.coalesce(F.col(name).cast("long"), F.lit(LAST_ID))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Steps that use a result more than once read it from there, so nothing is worked out twice and the loss
    of an executor loses nothing.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parted(docs: DataFrame, key: Column, ids: DataFrame, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may have one of ``ids`` (a single column), and those that surely have none.

    A join by id sorts and sends the texts of both. Here ids are hashed into ``slots``, and only the numbers of
    the taken ones go to every task, so an exact join is left for the first part alone.
    """
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(slots))
    taken = F.broadcast(stored(ids.select(slot(F.col(ids.columns[0])).alias("_slot")).distinct(), "slots"))
    return docs.join(taken, slot(key) == F.col("_slot"), "left_semi"), docs.join(taken, slot(key) == F.col("_slot"), "left_anti")
