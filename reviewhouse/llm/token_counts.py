"""Token counts of every beginning of a text.

How much of a text fits a model's context, or a share of a training budget, is
usually answered by cutting and encoding again. Here each text is read once and
the exact number of tokens of each of its beginnings is stored, so such questions
become a look into an array.

Byte-pair encoding allows this by dynamic programming: a row of tokens is the
encoding of its text exactly if every two neighbours are the encoding of theirs.
So the last token of a beginning is the one piece that ends there and goes with the
last token of the beginning before it. Words are encoded on their own, and each
different word once.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewhouse.llm.frames import read_table, without
from reviewhouse.llm.words import pieces

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512  # tokens

# How byte-level tokenizers part a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ENDINGS = ("'re", "'ve", "'ll")  # cut after two characters, these are two words

HELD_WORDS = 1 << 19  # counted words and checked pairs that a task remembers before it starts afresh
HELD_COUNTS = 1 << 23


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it can be printed, else the next one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def _extended(held: np.ndarray, used: int, new: list) -> np.ndarray:
    """``held`` with ``new`` after its first ``used`` rows, and room for as many again once it has to grow."""
    if used + len(new) > len(held):
        held = np.concatenate([held[:used], np.zeros((used + 2 * len(new), *held.shape[1:]), held.dtype)])
    if new:
        held[used : used + len(new)] = new
    return held


class PrefixCounts:
    """Token counts of all beginnings of texts, by a byte-level BPE tokenizer in the JSON form of ``tokenizers``."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        words, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or words.get("type") != "ByteLevel" or words["add_prefix_space"] or not words.get("use_regex", True) or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
        special = [t["content"] for t in spec["added_tokens"]]
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take their surroundings into account are not supported")
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.model = Tokenizer.from_str(content).model
        self.pieces = frozenset(model["vocab"])
        self.longest = max(map(len, self.pieces))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.characters = dict(enumerate(byte_characters()))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        # Of each word: where its counts begin, how many, the last one, whether it is white space, and whether it begins so.
        self.words = np.zeros((1 << 12, 5), np.int64)
        self.counts = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.text, self.last, self.count = "", [""], [0]  # of the latest word: as bytes, and for each beginning its last token and number of tokens

    def _goes_with(self, left: str, right: str) -> bool:
        """Whether the two pieces are the encoding of the text that they make (``left`` may be empty)."""
        parts = self.model.tokenize(left + right)
        return len(parts) == 1 + bool(left) and parts[-1].value == right

    def word_counts(self, word: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a word.

        What the word has in common with the one before it is not worked out again.
        """
        raw = word.encode()
        text = raw.decode("latin-1").translate(self.characters)
        same = len(os.path.commonprefix((text, self.text)))
        last, count, vocabulary, pairs = self.last[: same + 1], self.count[: same + 1], self.pieces, self.pairs
        for end in range(same + 1, len(text) + 1):
            # Exactly one piece fits. It mostly extends the last one or has one character, so these are tried first.
            for start in chain((end - 1 - len(last[-1]), end - 1), range(max(0, end - self.longest), end - 1)):
                piece = text[start:end]
                if piece in vocabulary:
                    pair = last[start], piece
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._goes_with(*pair)
                    if fits:
                        last.append(piece)
                        count.append(count[start] + 1)
                        break
        self.text, self.last, self.count = text, last, count
        if word in ENDINGS:
            return [1, 2, count[3]]
        # Only whole characters are beginnings of a text.
        return count[1:] if len(raw) == len(word) else [n for n, after in zip(count[1:], [*raw[1:], 0], strict=True) if after & 0xC0 != 0x80]

    def _learn(self, words: set[str]) -> None:
        counts, facts = [], []
        for word in sorted(words):
            found = self.word_counts(word)
            self.number[word] = len(self.number)
            facts.append((self.used + len(counts), len(found), found[-1], word.isspace(), word[0].isspace()))
            counts += found
        self.counts = _extended(self.counts, self.used, counts)
        self.words = _extended(self.words, len(self.number) - len(facts), facts)
        self.used += len(counts)

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        """Counts for each text, in which special tokens are ordinary text."""
        if len(self.number) > HELD_WORDS or self.used > HELD_COUNTS:
            self.forget()
        if len(self.pairs) > HELD_WORDS:
            self.pairs = {}
        words = [WORDS.findall(text) for text in texts]
        self._learn({word for found in words for word in found}.difference(self.number))
        lengths = [len(found) for found in words]
        ids = np.fromiter((self.number[word] for found in words for word in found), np.int64, sum(lengths))
        first, size, total, blank, spaced = self.words[ids].T
        text_first = np.cumsum([0, *lengths])
        before = np.cumsum(total) - total
        before -= np.repeat(np.append(before, 0)[text_first[:-1]], lengths)
        place = np.cumsum(size) - size
        out = self.counts[np.repeat(first - place, size) + np.arange(size.sum())] + np.repeat(before, size).astype(np.int32)
        # White space before a word leaves its last character to the word. Up to there it is one word of its own.
        for i in np.flatnonzero(blank[:-1] & spaced[1:]):
            if i + 1 not in text_first:
                at = np.searchsorted(text_first, i, "right") - 1
                offset = int(place[i] - place[text_first[at]])
                out[place[i + 1]] = before[i] + self.word_counts(texts[at][offset : offset + int(size[i]) + 1])[-1]
        return np.split(out, np.concatenate([place, [len(out)]])[text_first[1:-1]]) if texts else []

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array: tokens of its first 1, 2, ... characters."""
        # A special token counts once it is complete; until then its characters are ordinary text.
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            start = 0
            for found in self.special.finditer(text) if self.special else ():
                parts.append(text[start : found.end() - 1])
                owner.append(i)
                special.append(found.start() - start)
                start = found.end()
            parts.append(text[start:])
            owner.append(i)
            special.append(-1)
        counts = self.plain(parts)
        if len(parts) == len(texts):
            return counts
        out, base = [[] for _ in texts], 0
        for i, n, inside in zip(owner, counts, special, strict=True):
            out[i].append(n + base)
            if inside < 0:
                base = 0
            else:
                base += int(n[inside - 1]) + 1 if inside else 1
                out[i].append(np.array([base], np.int32))
        return [np.concatenate(x) for x in out]


@functools.lru_cache(1)
def counter_of(content: str) -> PrefixCounts:
    """The counter of a process: later tasks in it know the words of earlier ones."""
    return PrefixCounts(content)


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_counts``: for each beginning of ``text``, in characters, its exact number of tokens.

    The counts are those that the tokenizer gives to the beginning on its own, without tokens that mark begin or
    end. A longer beginning can have fewer tokens. A null or empty text has an empty array. A text may be as long as
    a task has memory for about 100 bytes a character. An input column of that name is replaced.
    Characters that Unicode added in its latest versions may be parted from words differently.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # the tokenizer travels with the tasks
        content = file.read()
    docs = without(docs, "token_counts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(content)
        for batch in pieces(batches, "text"):
            found = counter([t or "" for t in batch.column("text").to_pylist()])
            ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32))
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, values)], [*batch.schema.names, "token_counts"])

    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(count, own + "token_counts array<int>")


def tokens_of_first(characters: Column | int, counts: str = "token_counts") -> Column:
    """Tokens of the first so many characters, at most the whole text."""
    at = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(counts))
    return F.coalesce(F.get(counts, at - 1), F.lit(0)).cast("long")


def longest_within(budget: int, counts: str = "token_counts") -> Column:
    """Characters of the longest beginning that has at most ``budget`` tokens."""
    fits = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1))
    return F.when(tokens_of_first(F.size(counts), counts) <= budget, F.size(counts)).otherwise(F.coalesce(F.array_max(fits), F.lit(0))).cast("long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, whether it is over the limit, and how many of its characters are within."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counts = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    n_tokens = tokens_of_first(F.size("token_counts"))
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > LIMIT).alias("over_limit"), longest_within(LIMIT).alias("n_chars_within"))
