"""Repeated runs of lines, found by short windows that begin or end at each line.

A window reaches from a line on (or back) until it holds eight words, so it is often a
single line. Every run of eight words or more is made up of such windows, wherever it
stands and whatever stands around it; a run that an earlier document holds goes as a
whole. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.frames import id_key, let, parted, read_table, stored, without

LEAST_WORDS = 8  # words in a run of lines that can be removed
WORD_BYTES = 12  # so many bytes count as a word at least, for scripts without spaces
BLANKS = " \t\r\f\v"

RESULTS = ("n_lines", "n_removed_lines")


def _words(line: Column) -> Column:
    """Words of a line, counted up to ``LEAST_WORDS``; 0 only for a blank one."""
    bare = F.btrim(line, F.lit(BLANKS))
    size = F.octet_length(bare)
    few = F.greatest(F.size(F.split(bare, f"[{BLANKS}]+")), F.floor(size / WORD_BYTES).cast("int"))
    return F.when(size == 0, 0).when(size >= LEAST_WORDS * WORD_BYTES, LEAST_WORDS).otherwise(F.least(few, F.lit(LEAST_WORDS)))


def line_windows(text: Column) -> Column:
    """The windows of a text: ``start`` and ``stop`` of their lines, and their non-blank lines as ``chunk``.

    Blank lines belong to the line before them, those on top to the first line.
    """

    def of(lines: Column, n_lines: Column) -> Column:
        def window(k: Column, n: int) -> Column:
            start = F.when(k == 0, 0).otherwise(F.get(lines, k)["at"])
            stop = F.coalesce(F.get(lines, k + n)["at"], n_lines)
            return F.struct(start.alias("start"), stop.alias("stop"), F.concat_ws("\n", *[F.get(lines, k + i)["line"] for i in range(n)]).alias("chunk"))

        def onwards(line: Column, k: Column) -> Column:
            found, words = F, line["words"]
            for n in range(1, LEAST_WORDS + 1):
                found = found.when(words >= LEAST_WORDS, window(k, n))
                words = words + F.get(lines, k + n)["words"]
            return found

        def back(line: Column, k: Column) -> Column:
            # A window that is too short without its last line is one of those above.
            found, words = F.when(line["words"] >= LEAST_WORDS, None), line["words"]
            for n in range(2, LEAST_WORDS + 1):
                words = words + F.get(lines, k - (n - 1))["words"]
                found = found.when(words >= LEAST_WORDS, F.when(words - line["words"] >= LEAST_WORDS, window(k - (n - 1), n)))
            return found

        return F.filter(F.concat(F.transform(lines, onwards), F.transform(lines, back)), lambda w: w.isNotNull())

    def cut(lines: Column) -> Column:
        counted = F.transform(lines, lambda line, i: F.struct(i.alias("at"), line.alias("line"), _words(line).alias("words")))
        return let(F.filter(counted, lambda x: x["words"] > 0), lambda full: of(full, F.size(lines)))

    return let(F.split(text, "\n"), cut)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Documents without runs of lines of eight or more words that an earlier document (or place) holds as well.

    The run in the document with the smallest ``doc_id``, and in it the first place, stays. Blank lines do not
    count when runs are compared. ``text`` is replaced; ``n_lines`` and ``n_removed_lines`` are added (and replace
    columns of those names). A null text stays null and has no lines. Rows with the same id count as one document:
    they keep what they share. Rows without an id come last.
    """
    docs = without(docs, *RESULTS, "_id", "_text", "_gone")
    # Rows with the same id can have different texts, so a place is one of an id and a text.
    windows = docs.select(id_key("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.inline(line_windows(F.col("text"))))
    windows = windows.withColumn("hash", F.xxhash64("chunk"))

    # Counted inside the tasks first: a line that a third of all documents hold is a row for each task.
    groups = windows.groupBy("hash").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = stored(windows.join(groups, "hash"), "repeated-lines")
    is_first = (F.col("id") == F.col("first.id")) & (F.col("start") == F.col("first.start"))
    kept = found.where(is_first).groupBy("hash").agg(F.min("chunk").alias("kept"))
    # Equal hashes only make candidates; the bytes decide.
    gone = found.where(~is_first).join(kept, "hash").where(F.col("chunk") == F.col("kept"))
    gone = gone.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text")).agg(F.collect_set(F.struct("start", "stop")).alias("_gone"))
    gone = stored(gone, "lines-to-remove")

    maybe, others = parted(docs, id_key("doc_id"), gone.select("_id"))
    joined = maybe.join(gone, (id_key("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left")
    joined = joined.unionByName(others, allowMissingColumns=True)
    places = F.flatten(F.transform("_gone", lambda w: F.sequence(w["start"], w["stop"] - 1)))
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda i: F.get(lines, i))
    rest = let(F.split("text", "\n"), lambda lines: let(left(lines), lambda x: F.struct(F.array_join(x, "\n").alias("text"), F.size(x).alias("left"))))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    result = joined.withColumn("_gone", F.when(F.col("_gone").isNotNull(), rest))
    names = [F.coalesce("_gone.text", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(n_lines - F.col("_gone.left")).cast("long")
    return result.select(*names, n_lines.alias("n_lines"), removed.alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier ones hold."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))
