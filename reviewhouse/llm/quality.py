"""Quality rules with thresholds learned for each language and source.

Fixed cut-offs treat a code archive and a novel alike. Here every document gets
a few shares (symbols, capitals, repeated words, ...); mergeable quantile
sketches of each share are kept for each (lang, source), merged upwards to the
language and to the whole corpus, and a document is rejected when a share lies
far above what is usual where it comes from. Everything runs in built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.frames import let, read_table, stored, without

WINDOW = 8  # words in a window that counts as repeated text
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Share: what is counted, of how many, and how many more than usual prove that it is no accident.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 20),
    "capital_share": ("n_capitals", "word_chars", 20),
    "mark_share": ("n_marks", "word_chars", 20),
    "dup_line_share": ("n_dup_lines", "n_lines", 20),
    "repeat_share": ("n_repeat_words", "n_words", 20 * WINDOW),
}
USUAL = 0.8  # part of a group's documents whose shares are taken as usual
SPREADS = 6.0  # beyond them, a share is unusual after so many distances from the median
GROUP_WEIGHT = 20  # a (lang, source) group of so many documents counts as much as its whole language
SKETCH_SIZE = 1000  # rank error of about 0.2 %

SYMBOLS = r"#*$%&|<>"
MARKS = r"!?=_~^"

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight that occur at least twice in the text, the first occurrence included."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        found = F.filter(ordered, lambda x, i: F.when(i > 0, same(x, F.get(ordered, i - 1))).otherwise(F.lit(False)) | same(x, F.get(ordered, i + 1)))
        return let(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    def among(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(ordered, repeated))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        # Not slice(), which copies the whole array each time.
        return let(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])), among)

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), windows))


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _stats(text: Column) -> Column:
    long = lambda c: c.cast("long")
    only = lambda value, chars: F.length(F.regexp_replace(value, f"[^{chars}]+", ""))

    def of(words: Column, special: Column) -> Column:
        return F.struct(
            long(F.size(words)).alias("n_words"),
            long(F.length(F.array_join(words, ""))).alias("word_chars"),
            long(only(special, SYMBOLS)).alias("n_symbols"),
            long(_dup_lines(text)).alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            long(only(special, MARKS)).alias("n_marks"),
            long(only(special, r"\p{Lu}")).alias("n_capitals"),
            long(F.size(F.split(text, "\n"))).alias("n_lines"),
        )

    special = F.regexp_replace(text, rf"[^{SYMBOLS}{MARKS}\p{{Lu}}]+", "")
    return let(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda words: let(special, lambda s: of(words, s)))


def with_stats(docs: DataFrame) -> DataFrame:
    """Add the counts of each text and the shares made from them.

    A null text counts as empty. Input columns with the names of new ones are replaced.
    """
    counts = [*STATS, "n_marks", "n_capitals", "n_lines"]
    docs = without(docs, *counts, *SHARES, "base_failed")
    # A generator of one row: the counts are worked out once, whatever is filtered or selected later.
    out = docs.select("*", F.inline(F.transform(F.array(F.coalesce("text", F.lit(""))), _stats)))
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return out.withColumns(
        {
            **{name: share(part, whole) for name, (part, whole, _) in SHARES.items()},
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        }
    )


def fit_thresholds(stats: DataFrame) -> DataFrame:
    """One row for each (lang, source): the largest usual value of each share, and the rows seen.

    Usual is what four of five documents have, and six times further than these reach from the median.

    Sketches are built inside the tasks that read the documents and merged, so a source that holds a
    third of all rows is one small sketch for each task. Documents that fail the base rules do not count.
    """
    good = stats.where(~F.col("base_failed"))
    sketches = good.groupBy("lang", "source").agg(F.count("*").alias("rows"), *[F.kll_sketch_agg_double(s, F.lit(SKETCH_SIZE)).alias(s) for s in SHARES])
    sketches = stored(sketches, "sketches")  # sketches are drawn at random; all later steps must see the same ones
    merged = lambda df: df.agg(F.sum("rows").alias("all_rows"), *[F.kll_merge_agg_double(s).alias(f"all_{s}") for s in SHARES])
    by_lang = merged(sketches.groupBy("lang")).withColumnRenamed("lang", "of_lang")
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(name: str) -> Column:
        def of(sketch: str) -> Column:
            at = lambda rank: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(rank))
            return at(USUAL) + SPREADS * (at(USUAL) - at(0.5))

        # The fewer documents a group has, the more its language counts.
        own = F.col("rows") / (F.col("rows") + GROUP_WEIGHT)
        return own * of(name) + (1 - own) * of(f"all_{name}")

    return joined.select("lang", "source", "rows", *[limit(s).alias(f"max_{s}") for s in SHARES])


def apply_rules(stats: DataFrame) -> DataFrame:
    """Rows of ``with_stats`` with their counts, ``base_failed`` and ``kept``.

    A document is kept unless it has fewer than 20 words, repeats itself in over 30 % of its words, or has
    far more of something than the threshold of its language and source allows for its length. Null languages and sources are groups of their own.
    """
    limits = [f"max_{s}" for s in SHARES]
    stats = stored(without(stats, "kept", *limits), "text-stats")
    thresholds = stored(fit_thresholds(stats), "thresholds").select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)
    joined = stats.join(thresholds, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for s, (part, whole, proof) in SHARES.items():
        usual &= F.coalesce(F.col(part) <= F.col(f"max_{s}") * F.col(whole) + proof, F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source", *limits)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return apply_rules(with_stats(docs).drop("text")).select("doc_id", *STATS, "base_failed", "kept")
