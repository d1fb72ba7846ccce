"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The Python operators of this package work on Arrow batches. A text column is
one byte buffer, so word boundaries and the hashes of all words come from a few
array operations instead of a loop over words. Equal words have equal hashes
everywhere; different words collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time: the arrays below take about 60 bytes a byte.
PIECE_BYTES = 1 << 20

MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# All ASCII but digits and letters.
PUNCTUATION = np.array([i < 0x80 and not chr(i).isalnum() for i in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value a byte; capital ASCII letters share that of the small ones.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_powers: dict[str, np.ndarray] = {}


def powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        n = max(n, PIECE_BYTES + 1)
        _powers.update(up=powers(MULTIPLIER, n), down=powers(INVERSE, n))
    return _powers["up"], _powers["down"]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (and the last ends). A null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of a sorted stream in tables that never part the rows of a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            cut = last if last else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


@dataclass
class Words:
    hashes: np.ndarray  # of every word, in order
    first: np.ndarray  # for each text, the index of its first word; one more entry at the end
    starts: np.ndarray  # byte offsets into the buffer
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts at separator bytes; capital ASCII letters count as small ones."""
    data, at = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = powers_up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, at), starts, ends)


def hash_of(word: str) -> int:
    """The hash that ``words_of`` gives to a single word."""
    return int(words_of(pa.array([word])).hashes[0])


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and where each text's runs begin.

    A text of fewer words has one run, all of them; a text without words none.
    """
    counts = words.counts()
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, n), runs)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    out = length.astype(np.uint64)
    for i in range(n):
        out = np.where(i < length, mixed(out * MULTIPLIER + padded[start + i]), out)
    return out, first
