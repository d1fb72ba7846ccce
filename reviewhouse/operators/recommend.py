"""Recommendations learned from who rated what.

Matrix factorisation describes people and items by a few numbers each, so that their
products tell who would choose what. A rating above the middle counts for an item, one
below against it, the more the clearer it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import running_total
from reviewhouse.session import cut_lineage

MIDDLE = 2.5  # stars
UNRATED = 0.5  # weight of a review without a rating

FACTORS = 16
ROUNDS = 8
CONFIDENCE = 20.0  # how much more a rating says than no rating
RESTRAINT = 0.1

SLAB = 1 << 16  # items that are looked through in one go
GROUP = 1 << 15  # members that meet a slab in one task
MEMBERS_AT_ONCE, ITEMS_AT_ONCE = 512, 2048


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, numbered from 1 on: ALS wants small whole numbers."""
    ids = rows.select(column).distinct().withColumn("_order", F.xxhash64(column))
    return cut_lineage(running_total(ids, "_order", out_col=f"{column}_n").select(column, F.col(f"{column}_n").cast("int")), "ids")


class Best:
    """The ``best`` new items of some members so far. Items are looked through in slabs, from the longest vector on.

    A score is at most the product of both lengths. So a member is done as soon as not even the longest item
    that is left could take the last of their places.
    """

    def __init__(self, members: pa.Table, best: int) -> None:
        self.factors = _matrix(members.column("features"))
        self.length = _lengths(self.factors)
        seen = members.column("seen").combine_chunks()
        self.seen, self.seen_by = seen.flatten().to_numpy(), np.repeat(np.arange(len(members)), pc.list_value_length(seen).to_numpy())
        self.scores = np.full((len(members), best), -np.inf, np.float32)
        self.items = np.zeros((len(members), best), np.int32)
        self.least = np.full(len(members), -np.inf)  # what a score must exceed to count
        if "least" in members.column_names:
            self.least[:] = members.column("least").to_numpy()

    def look_through(self, items: np.ndarray, factors: np.ndarray) -> None:
        """Take in a slab of items, the longest first."""
        lengths = _lengths(factors)
        order = np.argsort(items)
        at = np.minimum(np.searchsorted(items[order], self.seen), len(items) - 1)
        here = items[order[at]] == self.seen
        seen, seen_by = order[at[here]], self.seen_by[here]
        for first in range(0, len(self.length), MEMBERS_AT_ONCE):
            cut = slice(*np.searchsorted(seen_by, (first, first + MEMBERS_AT_ONCE)))
            left = np.arange(first, min(first + MEMBERS_AT_ONCE, len(self.length)))
            begin, size = 0, ITEMS_AT_ONCE // 8  # few at first, as they tell most members that they are done
            while begin < len(items):
                left = left[self.length[left] * lengths[begin] > self.least[left]]
                if not len(left):
                    break
                self._take(left, items[begin : begin + size], factors[begin : begin + size], seen_by[cut], seen[cut] - begin)
                begin, size = begin + size, min(size * 2, ITEMS_AT_ONCE)

    def _take(self, members: np.ndarray, items: np.ndarray, factors: np.ndarray, seen_by: np.ndarray, seen: np.ndarray) -> None:
        scores = self.factors[members] @ factors.T
        row = np.minimum(np.searchsorted(members, seen_by), len(members) - 1)
        known = (seen >= 0) & (seen < len(items)) & (members[row] == seen_by)
        scores[row[known], seen[known]] = -np.inf
        better = np.flatnonzero(scores.max(axis=1) > self.least[members])
        members, best = members[better], self.scores.shape[1]
        scores = np.concatenate([self.scores[members], scores[better]], axis=1)
        top = np.argpartition(-scores, best - 1, axis=1)[:, :best]
        before = np.take_along_axis(self.items[members], np.minimum(top, best - 1), axis=1)
        self.items[members] = np.where(top < best, before, items[np.maximum(top - best, 0)])
        self.scores[members] = np.take_along_axis(scores, top, axis=1)
        self.least[members] = np.maximum(self.least[members], self.scores[members].min(axis=1))

    def offers(self) -> pa.Array:
        """A list of scores and items for each member."""
        found = self.scores > -np.inf
        ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(self.scores[found]), pa.array(self.items[found])], ["score", "item_n"]))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _lengths(factors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, a trace too long, so that rounded scores stay below their products."""
    return np.sqrt(np.square(factors, dtype=np.float64).sum(axis=1)) * (1 + 1e-5)


OFFER_LISTS = pa.list_(pa.struct({"score": pa.float32(), "item_n": pa.int32()}))
OFFERS = "offers array<struct<score:float,item_n:int>>"


def _best_for(model: ALSModel, seen: DataFrame, best: int, slab: int = SLAB) -> DataFrame:
    """The ``best`` items that are new to each member, out of all items.

    Most members are done after the ``slab`` items with the longest vectors, which go to every task. The others
    meet the slabs that they still need in groups of bounded size.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    items = model.itemFactors.select(F.col("id").alias("item_n"), "features", (-length).alias("_order"))
    ranked = running_total(items, "_order", out_col="rank").select("item_n", "features", "_order", F.floor((F.col("rank") - 1) / slab).cast("int").alias("slab"))
    items = cut_lineage(ranked, "items")
    longest = -np.array([r["least"] for r in items.groupBy("slab").agg(F.min("_order").alias("least")).orderBy("slab").collect()]) * (1 + 1e-5)
    head = items.where("slab = 0").orderBy("_order").select("item_n", "features").toArrow()
    head_items, head_factors = head.column("item_n").to_numpy(), _matrix(head.column("features"))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Best(pa.Table.from_batches([batch]), best)
            found.look_through(head_items, head_factors)
            # Lengths of slabs fall, so the slabs that a member still needs are the next ones.
            more = (found.length[:, None] * longest[1:] > found.least[:, None]).sum(axis=1)
            yield pa.record_batch([*batch.columns, found.offers(), pa.array(found.least), pa.array(more.astype(np.int32))], [*batch.schema.names, "offers", "least", "more"])

    def go_on(members: pa.Table, items: pa.Table) -> pa.Table:
        if not len(members):
            return members.select(["member_n"]).append_column("offers", pa.array([], OFFER_LISTS))
        found, items = Best(members, best), items.sort_by("_order")
        found.look_through(items.column("item_n").to_numpy(), _matrix(items.column("features")))
        return pa.table({"member_n": members.column("member_n"), "offers": found.offers()})

    lists = seen.groupBy("member_n").agg(F.collect_list("item_n").alias("seen"))
    members = model.userFactors.select(F.col("id").alias("member_n"), "features").join(lists, "member_n")
    # By number, so that Spark doesn't join small parts: the search takes far longer than their size tells.
    tasks = max(seen.sparkSession.sparkContext.defaultParallelism * 2, -(-model.userFactors.count() // GROUP))
    begun = cut_lineage(members.repartition(tasks, "member_n").mapInArrow(begin, f"member_n int, features array<float>, seen array<int>, {OFFERS}, least double, more int"), "begun")
    found = begun.select("member_n", "offers")
    waiting = begun.where("more > 0")
    groups = -(-waiting.count() // GROUP)
    if groups:
        group = F.pmod(F.xxhash64("member_n"), F.lit(groups)).cast("int")
        waiting = waiting.select("member_n", "features", "seen", "least", group.alias("group"), F.explode(F.sequence(F.lit(1), "more")).alias("slab"))
        needed = items.where("slab > 0").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        tasks = groups * (len(longest) - 1)
        waiting, needed = (x.repartition(tasks, "slab", "group") for x in (waiting, needed))
        rest = waiting.groupBy("slab", "group").cogroup(needed.groupBy("slab", "group")).applyInArrow(go_on, f"member_n int, {OFFERS}")
        found = found.unionByName(rest).groupBy("member_n").agg(F.flatten(F.collect_list("offers")).alias("offers"))
    placed = found.select("member_n", F.posexplode(F.slice(F.sort_array("offers", asc=False), 1, best)).alias("position", "offer"))
    return placed.select("member_n", (F.col("position") + 1).alias("position"), "offer.item_n", "offer.score")


def recommend(ratings: DataFrame, member: str, item: str, rating: str, best: int = 10, seed: int = 7) -> DataFrame:
    """For each member the ``best`` items that they have not rated yet: ``position`` from 1 on and ``score``.

    Several ratings of one item by a member are averaged. Rows without a member or item don't count.
    """
    known = ratings.select(F.col(member).alias("member"), F.col(item).alias("item"), F.col(rating).cast("double").alias("rating")).where("member IS NOT NULL AND item IS NOT NULL")
    known = cut_lineage(known.groupBy("member", "item").agg(F.avg("rating").alias("rating")), "known")
    members, items = _numbered(known, "member"), _numbered(known, "item")
    weight = F.coalesce(F.col("rating") - MIDDLE, F.lit(UNRATED)).cast("float")
    links = cut_lineage(known.join(members, "member").join(items, "item").select("member_n", "item_n", weight.alias("weight")), "ratings")
    if links.isEmpty():
        return members.join(items, F.lit(False)).select(F.col("member").alias(member), F.lit(1).alias("position"), F.col("item").alias(item), F.lit(0.0).alias("score"))
    als = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=RESTRAINT, alpha=CONFIDENCE, implicitPrefs=True, userCol="member_n", itemCol="item_n", ratingCol="weight", seed=seed)
    found = _best_for(als.fit(links), links.select("member_n", "item_n"), best)
    named = found.join(members, "member_n").join(items, "item_n")
    return named.select(F.col("member").alias(member), "position", F.col("item").alias(item), F.col("score").cast("double").alias("score"))
