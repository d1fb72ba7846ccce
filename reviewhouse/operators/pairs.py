"""Pairs of items that share members, such as products with common reviewers.

A member with n items makes n * n / 2 pairs, and the most active one holds a share of
all items, so its pairs would outgrow everything else. But a pair with two common members
has one beside the most active. So that one makes no pairs; it is only counted for those
that others make. The items of other active members are dealt into blocks of bounded
size, and every two blocks meet on a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import cut_lineage

BLOCK = 256  # items of a member that meet in one place, on average
MOST_ACTIVE = 62  # members that are counted by a bit each


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Add ``low`` and ``high``, the two blocks that meet, and ``own``, the row's block; a row for each of them."""
    sizes = rows.groupBy("member").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = rows.join(sizes, "member", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("member", "item", "held", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _pairs_of_others(links: DataFrame, items: DataFrame, active: list, block: int) -> DataFrame:
    """A row for each pair of items ``n_a`` < ``n_b`` of each member who is not one of ``active``; ``more`` counts those of ``active`` who hold both."""
    others = links.where(~F.col("member").isin(active)) if active else links
    met = _in_blocks(others.join(items.select("item", "n", "held"), "item").select("member", F.col("n").alias("item"), "held"), block)
    a, b = (met.select("member", "low", "high", *[F.col(c).alias(f"{name}_{side}") for c, name in (("item", "n"), ("held", "held"), ("own", "own"))]) for side in "ab")
    # Items of one block come together again and again, but count only where their own blocks are the two that meet.
    own = (F.least("own_a", "own_b") == F.col("low")) & (F.greatest("own_a", "own_b") == F.col("high"))
    pairs = a.join(b, ["member", "low", "high"]).where((F.col("n_a") < F.col("n_b")) & own)
    return pairs.select("n_a", "n_b", F.bit_count(F.col("held_a").bitwiseAND(F.col("held_b"))).alias("more"))


def pairs_with_common_members(rows: DataFrame, member: str, item: str, least: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs of items with at least ``least`` common members.

    Repeated rows count once; rows without member or item don't count. Returns
    ``item_a`` and ``item_b`` in order, ``members_a`` and ``members_b``, how many
    each has, and ``common``. Items with too few members are left out before pairs
    are made, and pairs are counted inside every task before they are shuffled, as
    two numbers each; only those that stay get their names back.
    """
    links = rows.select(F.col(member).alias("member"), F.col(item).alias("item")).where(F.col("member").isNotNull() & F.col("item").isNotNull()).distinct()
    links = cut_lineage(links, "links")
    by_items = links.groupBy("member").agg(F.count(F.lit(1)).alias("items")).orderBy(F.desc("items"), "member")
    active = [r["member"] for r in by_items.limit(min(least - 1, MOST_ACTIVE)).collect()]
    held = F.lit(0).cast("long")
    for bit, who in enumerate(active):
        held = F.when(F.col("member") == F.lit(who), F.lit(1 << bit).cast("long")).otherwise(held)
    shared = links.groupBy("item").agg(F.count(F.lit(1)).alias("members"), F.bit_or(held).alias("held")).where(F.col("members") >= least)
    # Stored, because the numbers are only fixed then.
    items = cut_lineage(shared.withColumn("n", F.monotonically_increasing_id()), "items")
    counted = _pairs_of_others(links, items, active, block).groupBy("n_a", "n_b", "more").agg(F.count(F.lit(1)).alias("others"))
    found = counted.select("n_a", "n_b", (F.col("others") + F.col("more")).alias("common")).where(F.col("common") >= least)
    x, y = (items.select(F.col("n").alias(f"n_{side}"), F.struct("item", "members").alias(side)) for side in "ab")
    named = found.join(x, "n_a").join(y, "n_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "common")
    return named.select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"), F.col("a.members").alias("members_a"), F.col("b.members").alias("members_b"), "common")
