"""Log-probabilities of texts under a word model learned from the corpus.

The model is a weighted automaton. Its root has an arc for every word of the training
texts. Every run of one or two words seen there (and the start of a text) is a state,
with an arc for each word that followed it and a failure arc to the next shorter run.
A text is read once from left to right: the state is carried from word to word, a word
without an arc falls back along failure arcs, and the weights of all arcs taken add up.

The model grows with the corpus, so no task holds it whole. Documents are packed into
blocks, and a block gets the counts of the n-grams that its own words can reach. Blocks
send their n-grams as sorted, packed slices of the hash range; each slice is added up in
one place, and only the counts return, in the order in which the n-grams were sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.blocks import packed
from reviewhouse.llm.frames import read_table, stored
from reviewhouse.llm.words import Words, mixed, pieces, words_of

# The share of a state's probability that its failure arc carries: falls slowly with how often the state was seen.
# Both were chosen on held-out texts. Absolute discounting would also need the number of arcs of each state.
FAIL_SHARE, FAIL_DECAY = 0.75, 0.05

# N-grams are known by 56-bit keys, odd for single words and even for longer ones.
KEY_BITS = 56
UNUSED = np.uint64(64 - KEY_BITS)
WORD = np.uint64(1)
END, START = mixed(np.array([2, 3], np.uint64)) >> UNUSED | WORD
ROOT = np.uint64(0)

BLOCK_BYTES = 4 << 20  # of documents in a block; scoring one takes about 240 MB of memory
SLICE_BYTES = 1 << 20  # of compressed texts for each slice of the hash range
LANE = 64  # words that are read one after the other; all lanes of a piece advance together

FOLDS, HELD_OUT_FOLD = 7, 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one fold of seven by the CRC of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


class Ngrams(NamedTuple):
    """Different n-grams by ascending key."""

    keys: np.ndarray
    n: np.ndarray  # how often each occurs in training texts
    history: np.ndarray  # key without the last word
    suffix: np.ndarray  # key without the first word


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and one end after them; where each text begins."""
    return np.insert(words.hashes >> UNUSED | WORD, words.first[1:], END), words.first + np.arange(len(words.first))


def _texts(block: bytes) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The documents of a block, a piece at a time, with their tokens."""
    for batch in pieces(pa.ipc.open_stream(block), "text"):
        yield batch, *_tokens(words_of(batch.column("text")))


def longer(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of n-grams that go on with one more word."""
    return mixed(mixed(history) + word) >> UNUSED & ~WORD


def _summed(parts: list[Ngrams]) -> Ngrams:
    # One column after the other, as all of them together are the largest data of a task.
    column = lambda i: np.concatenate([x[i] for x in parts])
    keys = column(0)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    keys, n, place = keys[new], column(1)[order], order[new]
    return Ngrams(keys, np.add.reduceat(n, new) if len(new) else n, column(2)[place], column(3)[place])


def block_ngrams(block: bytes) -> Ngrams:
    """All n-grams of up to three words in a block; those of held-out texts alone have a count of 0."""
    parts = []
    for batch, tokens, first in _texts(block):
        train = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(first)).astype(np.int64)
        begins = np.zeros(len(tokens), bool)
        begins[first[:-1]] = True
        before = np.where(begins, START, np.roll(tokens, 1))
        pairs = longer(before, tokens)
        pair_before = np.roll(pairs, 1)
        triples = Ngrams(longer(pair_before, tokens), train, pair_before, pairs)
        words = Ngrams(tokens, train, np.full(len(tokens), ROOT), np.full(len(tokens), ROOT))
        parts.append(_summed([words, Ngrams(pairs, train, before, tokens), Ngrams(*(x[~begins] for x in triples))]))
    return _summed(parts)


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers byte by byte, so that leading zeros take no room."""
    return pa.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()


def _sent(blocks: DataFrame, slices: int) -> DataFrame:
    """The n-grams of each block, cut where slices of the hash range begin."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = np.arange(slices, dtype=np.uint64) * np.uint64((1 << KEY_BITS) // slices)
        for block, docs in (row for b in batches for row in zip(b.column(0), b.column(1), strict=True)):
            ngrams = block_ngrams(docs.as_py())
            cuts = np.append(np.searchsorted(ngrams.keys, begin), len(ngrams.keys))
            for i in np.flatnonzero(np.diff(cuts)):
                keys, n = (x[cuts[i] : cuts[i + 1]] for x in (ngrams.keys, ngrams.n))
                yield pa.RecordBatch.from_pylist([{"block": block.as_py(), "slice": int(i), "size": len(keys), "keys": pack(np.diff(keys, prepend=ROOT)), "n": pack(n)}], SENT)

    return blocks.mapInArrow(send, "block long, slice long, size long, keys binary, n binary")


SENT = pa.schema([("block", pa.int64()), ("slice", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])


def add_up(parts: pa.Table) -> pa.Table:
    """For each block, how often other blocks have its n-grams of this slice; the slice's training words, once."""
    sizes = parts.column("size").to_numpy()
    unpacked = lambda name: [unpack(data.as_py(), size) for data, size in zip(parts.column(name), sizes, strict=True)]
    keys, n = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in unpacked("keys")]), np.concatenate(unpacked("n"))
    different, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(different), np.uint64)
    np.add.at(total, at, n)
    words = total[(different & WORD == 1) & (total > 0)]
    others = [pack(x) for x in np.split(total[at] - n, np.cumsum(sizes)[:-1])]
    once = np.arange(len(sizes)) == 0
    return pa.table({"block": parts.column("block"), "slice": parts.column("slice"), "size": parts.column("size"), "others": pa.array(others, pa.binary()), "tokens": once * int(words.sum()), "vocabulary": once * len(words)})


class Automaton:
    """The part of the model that the texts of one block can reach.

    States and arcs share their numbers: an arc is the n-gram of its state and its word. Number 0 is the root,
    and the arc that the root has for all unknown words.
    """

    def __init__(self, ngrams: Ngrams, tokens: int, vocabulary: int) -> None:
        texts = ngrams.n[ngrams.keys == END].sum()
        seen = ngrams.n > 0
        extra = np.array([ROOT, START])
        keys, n, history, suffix = (np.concatenate(x) for x in zip((extra, [0, texts], [ROOT] * 2, [ROOT] * 2), (x[seen] for x in ngrams), strict=True))
        order = np.argsort(keys)
        self.keys, n, history, suffix = keys[order], n[order], history[order].astype(np.uint64), suffix[order].astype(np.uint64)
        self.start = int(np.searchsorted(self.keys, START))
        self.fail = np.searchsorted(self.keys, suffix)

        single = (self.keys & WORD == 1) | (self.keys == ROOT)
        triple = ~single & (suffix & WORD == 0)
        chance = (n + 1) / (tokens + vocabulary + 1)
        state = np.searchsorted(self.keys, history)
        share = FAIL_SHARE * np.maximum(n, 1.0) ** -FAIL_DECAY
        for length in (~single & ~triple, triple):
            fails = share[state[length]]
            chance[length] = (1 - fails) * n[length] / n[state[length]] + fails * chance[self.fail[length]]
        self.weight = np.log10(chance)
        self.fail_weight = np.log10(share)
        self.target = np.where(triple, self.fail, np.arange(len(self.keys)))

    def arcs(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arc of each state for a word, and whether there is one. The root has one for every word."""
        wanted = np.where(state == 0, word, longer(self.keys[state], word))
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return np.where(found, at, 0), found | (state == 0)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each state: the next states, and the weights of the arcs taken."""
        state, weight, left = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(left):
            arc, found = self.arcs(state[left], word[left])
            done, arc, left = left[found], arc[found], left[~found]
            weight[done] += self.weight[arc]
            state[done] = self.target[arc]
            weight[left] += self.fail_weight[state[left]]
            state[left] = self.fail[state[left]]
        return state, weight

    def walk(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The weight that each token adds to its text.

        Long texts are cut into lanes. As a state is two words at most, a lane that starts at the root two words
        early is in the right state when its own words begin.
        """
        lanes = -(-np.diff(first) // LANE)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = np.repeat(first[:-1], lanes) + number * LANE
        end = np.minimum(begin + LANE, np.repeat(first[1:], lanes))
        state, weights = np.where(number == 0, self.start, 0), np.zeros(len(tokens))
        for i in range(-2, LANE):
            going = np.flatnonzero((begin + i < end) & ((number > 0) | (i >= 0)))
            state[going], weight = self.step(state[going], tokens[begin[going] + i])
            if i >= 0:
                weights[begin[going] + i] = weight
        return weights

    def roots(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each token at the root, and whether training texts have it."""
        arc, _ = self.arcs(np.zeros(len(tokens), np.int64), tokens)
        return self.weight[arc], arc > 0


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document by a model of those that are not ``held_out``.

    Takes ``doc_id``, ``text`` and ``held_out``; other columns are left out. Words are parted by white space,
    capital ASCII letters count as small ones, and every text ends with one more token. ``base_score`` uses
    the root alone (add-one smoothed word counts), ``score`` the whole automaton; both are log10
    probabilities. A null or empty text is its end alone. Rows with the same id are scored one by one.
    An empty table gives an empty result. A text is handled as a whole and needs about 100 bytes of memory a byte.
    """
    blocks = stored(packed(docs.select("doc_id", "text", "held_out"), BLOCK_BYTES), "blocks")
    size = blocks.agg(F.sum(F.octet_length("docs"))).first()[0] or 0

    # An n-gram is sent once by each block at most, so a frequent one makes no heavy slice.
    sent = _sent(blocks, 1 + size // SLICE_BYTES)
    counts = stored(sent.groupBy("slice").applyInArrow(add_up, "block long, slice long, size long, others binary, tokens long, vocabulary long"), "counts")
    tokens, vocabulary = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("vocabulary")).first())

    def score(held: pa.Table, counts: pa.Table) -> pa.Table:
        out = []
        for content in held.column("docs"):
            block = content.as_py()
            ngrams = block_ngrams(block)
            parts = counts.sort_by("slice").select(["others", "size"]).to_pylist()
            others = np.concatenate([unpack(x["others"], x["size"]) for x in parts]).astype(np.int64)
            model = Automaton(ngrams._replace(n=ngrams.n + others), tokens, vocabulary)
            for batch, words, first in _texts(block):
                low, known = model.roots(words)
                total = lambda x, at=first[:-1]: np.add.reduceat(x, at)
                out.append(pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, (np.diff(first), total(known.astype(np.int64)), total(low), total(model.walk(words, first))))], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]))
        return pa.Table.from_batches(out)

    scored = blocks.groupBy("block").cogroup(counts.select("block", "slice", "size", "others").groupBy("block")).applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, by a model of those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
