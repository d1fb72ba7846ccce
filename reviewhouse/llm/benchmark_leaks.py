"""Benchmark items that stand in documents, word for word or nearly so.

Windows as long as a benchmark item are reduced to 64-bit fingerprints (SimHash).
Fingerprints are cut into one block more than the bits that may differ, so any
two within that distance agree in a block; such pairs are then compared exactly,
by the runs of five words they share. Only windows that share a run with some
item are fingerprinted, as any other has nothing in common with it. Everything
runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.frames import id_key, let, read_table, stored

RUN = 5  # words in a shingle
SIMILARITY = 0.8
# Fingerprints of windows with a similarity of 0.8 differ in 9.7 bits on average, standard deviation 2.9.
RADIUS = 19
BROADCAST_ROWS = 1_000_000  # of 24 bytes
BLOCK_BITS = [4] * 4 + [3] * (RADIUS + 1 - 4)  # 64 bits in one block more than the radius


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; case and punctuation do not count."""

    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= RUN, F.transform(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)])))

    hashed = F.transform(F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return F.coalesce(let(hashed, runs), F.array().cast("array<bigint>"))


def _weighted(shingles: Column) -> Column:
    """Each repetition of a shingle as an element of its own, so that set sizes are sums of weights."""
    return F.transform(shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, 1, i + 1), lambda x: x == h))))


def _fingerprint(elements: Column) -> Column:
    """SimHash: each bit is the majority among the elements."""
    def majority(b: Column) -> Column:
        votes = F.aggregate(elements, F.lit(0), lambda total, h: total + F.when(F.getbit(h, b) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), majority), F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))


def _with_blocks(df: DataFrame) -> DataFrame:
    """One row for each block of the fingerprint."""
    blocks, start = [], 0
    for number, bits in enumerate(BLOCK_BITS):
        blocks.append(F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << bits) - 1)) + (number << 8))
        start += bits
    return df.withColumn("block", F.explode(F.array(*blocks)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` for every item that a document holds with a similarity of 0.8 or more.

    The similarity is the weighted Jaccard similarity of five-word runs between the item and the best window of
    its length. Null and empty texts hold nothing; items of fewer than five words, which ordinary prose holds
    by chance, are not searched. Rows with the same id count as one document; rows without an id are
    reported as id 2**63 - 1.
    """
    items = benchmark.select("item_id", _shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0)
    items = items.select("item_id", F.size("shingles").alias("length"), "shingles")
    items = stored(items.withColumn("elements", _weighted(F.col("shingles"))).withColumn("fingerprint", _fingerprint(F.col("elements"))), "items")

    docs = docs.select(id_key("doc_id").alias("id"), "text")
    places = stored(items.select("length", F.posexplode("shingles").alias("offset", "run")).distinct(), "places")
    # A usual benchmark is small enough to send to every task; a larger one is joined by its runs.
    places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places
    hits = docs.select("id", F.posexplode(_shingles(F.col("text"))).alias("place", "run")).join(places, "run")
    starts = hits.select("id", F.struct((F.col("place") - F.col("offset")).alias("start"), "length").alias("window"))
    starts = stored(starts.groupBy("id").agg(F.collect_set("window").alias("windows")), "windows")

    found = docs.join(starts, "id").select("id", "windows", F.inline(F.array(F.struct(_shingles(F.col("text")).alias("runs")))))
    windows = found.select("id", "runs", F.explode("windows").alias("window"))
    # A window that would begin before the text or end after it is cut there.
    begin, end = F.greatest(F.col("window.start"), F.lit(0)), F.least(F.col("window.start") + F.col("window.length"), F.size("runs"))
    windows = windows.where(end > begin).select("id", "window.length", F.slice("runs", begin + 1, end - begin).alias("shingles")).distinct()
    windows = windows.select("id", "length", _weighted(F.col("shingles")).alias("found"))
    windows = stored(windows.withColumn("fingerprint", _fingerprint(F.col("found"))), "fingerprints")

    own = _with_blocks(items).select("item_id", "length", "block", "elements", F.col("fingerprint").alias("item_fingerprint"))
    pairs = _with_blocks(windows).join(own, ["length", "block"]).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    similarity = F.size(F.array_intersect("found", "elements")) / F.size(F.array_union("found", "elements"))
    scored = pairs.select(F.col("id").alias("doc_id"), "item_id", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    return scored.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, id_key("doc_id") == F.col("_leaked"), "left_anti")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
