"""A stored word index over texts, and ranked searches in it.

The index is three Parquet tables: the distinct texts with an id, the words of each
text with their counts, and one row of totals. Words are stored by a hash bucket and
sorted inside it, so a search reads the few row groups that can hold its words and
no text but those it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions.common import let

WORD = r"[\p{L}\p{Nd}]+"
BUCKETS = 64

# BM25: how fast repeated words stop to count, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def counted_words(text: Column) -> Column:
    """An array of each different ``word`` of a text and the ``times`` it occurs."""

    def counts(words: Column) -> Column:
        # Equal words stand side by side; each begins where the word before is another one.
        begins = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        count = lambda begins: lambda at, n: F.struct(F.get(words, at).alias("word"), (F.coalesce(F.get(begins, n + 1), F.size(words)) - at).cast("long").alias("times"))
        return let(begins, lambda begins: F.transform(begins, count(begins)))

    return let(F.sort_array(words_of(text)), counts)


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


class TextIndex:
    """The word index stored under ``root``; ``store`` builds it, ``search`` answers from it."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def store(self, texts: DataFrame, column: str) -> None:
        """Index the distinct texts that have a word; replaces an earlier index."""
        found = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
        found = found.withColumn("length", F.size(words_of(F.col("text"))).cast("long")).where("length > 0")
        found.withColumn("text_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{self.root}/texts")
        # Read back, because ids are only fixed once they are written.
        stored = self._table("texts")
        stored.agg(F.count(F.lit(1)).alias("texts"), F.sum("length").alias("words")).write.mode("overwrite").parquet(f"{self.root}/totals")
        # Counted text by text, so no task holds the words of more than one.
        counted = stored.select("text_id", "length", F.inline(counted_words(F.col("text"))))
        placed = counted.withColumn("bucket", _bucket(F.col("word"), self.buckets)).hint("rebalance", "bucket")
        placed.sortWithinPartitions("bucket", "word", "text_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{self.root}/words")

    def search(self, searches: list[str], best: int = 10) -> DataFrame:
        """The ``best`` texts for each search: ``search``, ``position``, ``text`` and ``score``.

        A text scores for each different word of the search that it holds, more for rare
        words and for short texts. Equal scores go by the text.
        """
        schema = "search string, word string"
        asked = self.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
        wanted = [tuple(r) for r in asked.select("search", F.explode(F.array_distinct(words_of(F.col("search"))))).collect()]
        terms = self.spark.createDataFrame(wanted, schema)
        words = sorted({w for _, w in wanted})
        buckets = [r[0] for r in terms.select(_bucket(F.col("word"), self.buckets)).distinct().collect()]
        hits = self._table("words").where(F.col("bucket").isin(buckets) & F.col("word").isin(words))
        totals = self._table("totals").first()
        n, mean = totals["texts"], (totals["words"] or 0) / max(totals["texts"], 1)
        holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
        rarity = F.ln(1 + (n - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
        # A row for each word asked for.
        weights = F.broadcast(terms.join(holders.select("word", rarity.alias("rarity")), "word"))
        held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
        part = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
        scores = hits.join(weights, "word").groupBy("search", "text_id").agg(F.round(F.sum(part), 6).alias("score"))
        # All that tie with the last place stay until their texts decide.
        by_score = Window.partitionBy("search").orderBy(F.desc("score"))
        top = scores.withColumn("_rank", F.rank().over(by_score)).where(F.col("_rank") <= best)
        by_text = Window.partitionBy("search").orderBy(F.desc("score"), "text")
        named = top.join(self._table("texts").select("text_id", "text"), "text_id")
        return named.withColumn("position", F.row_number().over(by_text)).where(F.col("position") <= best).select("search", "position", "text", "score")
