"""Pairs of texts that differ by a few characters.

If d edits turn one text into another and the shorter one is cut into d + 9 parts,
nine parts are left untouched. They stand in the longer text, at most d places off.
So texts meet on all parts but d, and only those that share these are compared. With
fewer and longer parts, all texts that begin with the same common words would meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import default_ranges

UNTOUCHED = 9  # parts that texts meet on
MULTIPLIER = 0x9E3779B97F4A7C15

Place = tuple[int, tuple[int, ...], tuple[int, ...]]  # how much shorter the other text is, its edited parts, the shift after each but the last


def _places(distance: int) -> list[Place]:
    """Where the untouched parts of a shorter or equally long text can stand.

    Every step of the shift takes an edit. Of texts of equal length each is looked up in the other, so a
    shift and its opposite are the same.
    """
    found = []
    for shorter in range(distance + 1):
        for moves in product(range(-distance, distance + 1), repeat=distance - 1):
            steps = sum(abs(b - a) for a, b in zip((0, *moves), (*moves, shorter), strict=True))
            if steps <= distance and (shorter or moves >= tuple(-m for m in moves)):
                found += [(shorter, edited, moves) for edited in combinations(range(distance + UNTOUCHED), distance)]
    return found


def _keys(texts: pa.Array, places: list[Place], parts: int) -> pa.ListArray:
    """For each text a hash of the untouched parts at each place."""
    letters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = pc.utf8_length(texts).to_numpy().astype(np.int64)
    first = np.cumsum(length) - length
    # Sums of powers give the hash of any run of letters from its two ends.
    power = lambda x: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(letters), x, np.uint64)]))
    up, down = power(MULTIPLIER), power(pow(MULTIPLIER, -1, 1 << 64))
    letters = (letters + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters ^ (letters >> np.uint64(29))) * up[:-1])])
    keys = np.zeros((len(texts), len(places)), np.uint64)
    for i, (shorter, edited, moves) in enumerate(places):
        of = length - shorter
        key = of.astype(np.uint64)
        for before, after, move in zip((-1, *edited), (*edited, parts), (0, *moves, shorter), strict=True):
            start, end = (first + np.clip(of * k // parts + move, 0, length) for k in (before + 1, after))
            run = (total[end] - total[start]) * down[start]
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + run + np.uint64(after)
        keys[:, i] = key ^ (key >> np.uint64(32))
    fits = length[:, None] >= np.array([shorter for shorter, _, _ in places])
    ends = np.concatenate([[0], np.cumsum(fits.sum(1))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[fits].view(np.int64)))


def _meeting(texts: DataFrame, distance: int) -> DataFrame:
    """Pairs ``short`` and ``long`` of distinct texts, among them all that differ by up to ``distance`` edits."""
    parts, places = distance + UNTOUCHED, _places(distance)
    own = [(0, edited, (0,) * (distance - 1)) for edited in combinations(range(parts), distance)]

    def keyed(name: str, places: list[Place]) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.column("text").slice(start, 1000)
                    yield pa.record_batch([part, _keys(part, places, parts)], ["text", "keys"])

        return rows.mapInArrow(keys, "text string, keys array<long>").select(F.col("text").alias(name), F.explode("keys").alias("key"))

    # A few texts make many keys, so they are spread however small they are.
    rows = texts.repartition(default_ranges(texts), "text").distinct()
    # Merged, as the keys take far more room than the texts from whose size a broadcast would be planned.
    return keyed("short", own).hint("merge").join(keyed("long", places), "key").where(F.col("short") != F.col("long")).select("short", "long")


def similar_texts(texts: DataFrame, column: str, distance: int = 2) -> DataFrame:
    """Pairs of different texts whose edit distance is at most ``distance``, 1 or more.

    Returns ``text_a`` < ``text_b`` and ``distance``: the least number of inserted,
    deleted and replaced characters. Repeated texts count once, nulls not at all.
    """
    met = _meeting(texts.select(F.col(column).alias("text")).where("text IS NOT NULL"), distance)
    found = met.withColumn("distance", F.levenshtein("short", "long", distance)).where("distance > 0")
    return found.select(F.least("short", "long").alias("text_a"), F.greatest("short", "long").alias("text_b"), "distance").distinct()
