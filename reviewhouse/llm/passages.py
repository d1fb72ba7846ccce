"""Repeated passages, removed byte by byte.

A byte goes when a string of 50 bytes that covers it also starts in a document
with a smaller id. Every 50-byte window chooses an anchor by its content alone
(the 16 bytes in it with the smallest hash), so equal windows choose equal
anchors wherever they stand. Only anchors that occur more than once are followed
up: the windows around equal anchors meet in one task, a suffix array puts equal
ones side by side, and the smallest document id among them keeps its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import words
from reviewhouse.llm.blocks import packed
from reviewhouse.llm.frames import LAST_ID, id_key, read_table, stored
from reviewhouse.llm.suffix_array import sorted_suffixes

WINDOW = 50
ANCHOR = 16
PRESSED = 6  # compression level of the packed texts
COMMON = 20_000  # an anchor with more occurrences is too common for one suffix array

LOW = np.uint64(0xFFFFFFFF)
BYTES = words.mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _rolled(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` bytes."""
    up, down = words.powers_up_to(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])
    return words.mixed((total[length:] - total[:-length]) * down[: len(total) - length])


class Anchors:
    """The anchors of some texts and, for each, the run of windows that chose it."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.at = words.text_buffer(texts)
        self.sizes = np.diff(self.at)
        none = np.zeros(0, np.int64)
        self.keys, self.first, self.last, self.text, self.place = none.view(np.uint64), none, none, none, none
        if len(self.data) < WINDOW:
            return
        hashes = _rolled(self.data, ANCHOR)
        # The low half holds the place, so a minimum also tells where it is; of equal hashes the first counts.
        best = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
        choices, width = WINDOW - ANCHOR + 1, 1
        while width * 2 <= choices:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        best = np.minimum(best[: len(best) - (choices - width)], best[choices - width :])
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)[: len(best)]
        starts = np.flatnonzero(np.arange(len(best)) + WINDOW <= self.at[text + 1])
        place = (best[starts] & LOW).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[starts][1:] != text[starts][:-1])])[: len(place)])
        self.first, self.text = starts[new], text[starts[new]]
        self.last = starts[np.concatenate([new[1:] - 1, [len(starts) - 1]])[: len(new)]]
        # 40 bits are enough to find fellows, as their bytes are compared in the end, and travel lighter.
        self.keys, self.place = hashes[place[new]] >> np.uint64(24), place[new]


def _blocks(column: pa.ChunkedArray) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pieces of packed documents, with the number of the first row of each."""
    for content in column:
        row = 0
        for batch in words.pieces(pa.ipc.open_stream(content.as_py()), "text"):
            yield row, batch
            row += len(batch)


def _text_keys(texts: pa.Array) -> np.ndarray:
    """A value for each whole text."""
    return np.array([int.from_bytes(hashlib.blake2b(t or b"", digest_size=8).digest(), "little", signed=True) for t in texts.cast(pa.binary()).to_pylist()], np.int64)


def _shared_keys(blocks: DataFrame) -> DataFrame:
    """``block``, ``key``, ``n`` and ``first`` for keys that occur more than once in the corpus.

    Keys of whole texts (``whole``) carry the smallest id of their documents; those of anchors do not.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs in (row for b in batches for row in zip(b.column(0), b.column(1), strict=True)):
            found, whole, ids = [np.zeros(0, np.uint64)], [], []
            for _, batch in _blocks([docs]):
                found.append(Anchors(batch.column("text")).keys)
                whole.append(_text_keys(batch.column("text")))
                ids.append(batch.column("id").to_numpy())
            key, n = np.unique(np.concatenate(found), return_counts=True)
            whole, ids = np.concatenate(whole), np.concatenate(ids)
            order = np.lexsort((ids, whole))
            whole, at, copies = np.unique(whole[order], return_index=True, return_counts=True)
            for name, k, count, first in ((False, key.view(np.int64), n, np.zeros(len(key), np.int64)), (True, whole, copies, ids[order][at])):
                yield pa.record_batch([pa.array(np.full(len(k), block.as_py())), pa.array(k), pa.array(np.full(len(k), name)), pa.array(count), pa.array(first)], ["block", "key", "whole", "n", "first"])

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by key: those of keys that occur again, with sums over the key."""
        for table in words.runs(batches, "key"):
            key = table.column("key").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            length = np.diff(np.append(starts, len(key)))
            n = np.repeat(np.add.reduceat(table.column("n").to_numpy(), starts), length)
            first = np.repeat(np.minimum.reduceat(table.column("first").to_numpy(), starts), length)
            use = np.flatnonzero(n > 1)
            yield pa.record_batch([table.column("block").combine_chunks().take(use), pa.array(key[use]), table.column("whole").combine_chunks().take(use), pa.array(n[use]), pa.array(first[use])], ["block", "key", "whole", "n", "first"])

    schema = "block long, key long, whole boolean, n long, first long"
    return blocks.mapInArrow(keys, schema).repartition("key").sortWithinPartitions("key").mapInArrow(several, schema)


# ``place`` holds the row in its block, the start of the windows and how far behind it the anchor stands, in 26, 31 and
# 6 bits: every column is a number more to send.
SPANS = pa.schema({"key": pa.int64(), "id": pa.int64(), "block": pa.int64(), "place": pa.int64(), "bytes": pa.binary()})
SPANS_SQL = "key long, id long, block long, place long, bytes binary"
START_BITS, ANCHOR_BITS = 31, 6


def _occurrences(held: pa.Table, shared: pa.Table, common_from: int) -> pa.Table:
    """The windows of a block's shared anchors, with their bytes.

    Windows of common anchors are rows of their own, keyed by their hash and without bytes. Copies of a
    whole text with a smaller id are left out.
    """
    whole = shared.column("whole").to_numpy()
    key, n, first = (shared.column(c).to_numpy() for c in ("key", "n", "first"))
    first_of = dict(zip(key[whole].tolist(), first[whole].tolist(), strict=True))
    order = np.argsort(key[~whole])
    known, n = key[~whole][order], n[~whole][order]
    block, out = held.column("block")[0].as_py() if len(held) else 0, []
    for row, batch in _blocks(held.column("docs")) if len(known) else ():
        anchors = Anchors(batch.column("text"))
        ids = batch.column("id").to_numpy()
        copy = np.array([first_of.get(k, i) < i for k, i in zip(_text_keys(batch.column("text")).tolist(), ids.tolist(), strict=True)], bool)
        keys = anchors.keys.view(np.int64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        use = (known[at] == keys) & ~copy[anchors.text]
        common = use & (n[at] > common_from)
        use &= ~common
        data, begin = anchors.data.tobytes(), anchors.at[anchors.text]

        def table(keys, text, start, anchor, strings, row=row, ids=ids):
            return pa.table([pa.array(keys), pa.array(ids[text]), pa.array(np.full(len(text), block)), pa.array(((row + text) << START_BITS | start) << ANCHOR_BITS | anchor), strings], schema=SPANS)

        first, last = anchors.first[use], anchors.last[use]
        strings = [data[a : b + WINDOW] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        out.append(table(keys[use], anchors.text[use], first - begin[use], anchors.place[use] - first, pa.array(strings, pa.binary())))
        if common.any():
            windows = (anchors.last - anchors.first + 1)[common]
            text = np.repeat(anchors.text[common], windows)
            start = np.repeat(anchors.first[common] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            hashes = _rolled(anchors.data, WINDOW)[start].view(np.int64)
            out.append(table(hashes, text, start - anchors.at[text], 0, pa.nulls(len(text), pa.binary())))
    return pa.concat_tables(out) if out else SPANS.empty_table()


def _buffer(strings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each begins (and the last ends). A null is empty."""
    strings = pc.fill_null(pa.concat_arrays(strings.chunks).cast(pa.large_binary()), b"")
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def _hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the stretches of ``data`` between given places."""
    up, down = words.powers_up_to(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])
    return lambda start, end: words.mixed((total[end] - total[start]) * down[start])


def _counted(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, in a row."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _alike_around(data: np.ndarray, at: np.ndarray, anchor: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which of the different strings can share a window with another one of their key.

    A window reaches at least half of its other bytes to the left or to the right of the anchor.
    """
    half, hashed = (WINDOW - ANCHOR) // 2, _hashes(data)
    found = np.zeros(len(key), bool)
    left, right = at[:-1] + anchor, at[:-1] + anchor + ANCHOR
    for fits, start in ((anchor >= half, left - half), (at[1:] - right >= half, right)):
        fits = np.flatnonzero(fits)
        around = words.mixed(hashed(start[fits], start[fits] + half) + key[fits].view(np.uint64))
        _, number, n = np.unique(around, return_inverse=True, return_counts=True)
        found[fits[n[number] > 1]] = True
    return found


def _first_documents(data: np.ndarray, at: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each string the smallest id of a string that has the same window, and how many windows each has."""
    windows = np.maximum(np.diff(at) - WINDOW + 1, 0)
    if not windows.any():
        return np.zeros(0, np.int64), windows
    place = np.repeat(at[:-1], windows) + _counted(windows)
    id_at = np.full(len(data), LAST_ID)
    id_at[place] = np.repeat(ids, windows)
    # Equal windows stand side by side in the suffix array. What runs over the end of its string has no say.
    order, rank = sorted_suffixes(data, WINDOW)
    ends = np.flatnonzero(np.concatenate([[True], np.diff(rank[order]) > 0]))
    return np.minimum.reduceat(id_at[order], ends)[rank[place]], windows


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by key and id: the stretches of bytes that a smaller id has as well."""
    for table in words.runs(batches, "key"):
        key, ids, block, place = (table.column(c).to_numpy() for c in ("key", "id", "block", "place"))
        row = (place >> START_BITS + ANCHOR_BITS).astype(np.int32)
        start, anchor = place >> ANCHOR_BITS & (1 << START_BITS) - 1, place & (1 << ANCHOR_BITS) - 1
        data, at = _buffer(table.column("bytes"))
        # Equal strings have equal anchors, so they have the same key. The first one has the smallest id.
        _, first, number = np.unique(_hashes(data)(at[:-1], at[1:]) + words.mixed(key.view(np.uint64)), return_index=True, return_inverse=True)
        later = ids > ids[first[number]]
        gone = np.flatnonzero(later)
        out = [(block[gone], row[gone], start[gone], start[gone] + np.maximum(np.diff(at)[gone], WINDOW))]

        # Different strings can share some of their windows.
        def strings(rows: np.ndarray, table=table) -> tuple[np.ndarray, np.ndarray]:
            return _buffer(pa.chunked_array([table.column("bytes").combine_chunks().take(pa.array(rows))]))

        _, of_key, n = np.unique(key[first], return_inverse=True, return_counts=True)
        several = first[n[of_key] > 1]
        several = several[_alike_around(*strings(several), anchor[several], key[several])]
        least, counts = _first_documents(*strings(several), ids[several])
        # Rows of the smallest id that has a string, repeated ones included.
        place = np.full(len(key), -1)
        place[several] = np.arange(len(several))
        place = np.where(later, -1, place[first[number]])
        own = np.flatnonzero(place >= 0)
        n = counts[place[own]]
        of, i = np.repeat(own, n), _counted(n)
        shared = least[np.repeat((np.cumsum(counts) - counts)[place[own]], n) + i] < ids[of]
        of, i = of[shared], i[shared]
        new = np.concatenate([[True], (of[1:] != of[:-1]) | (i[1:] != i[:-1] + 1)])[: len(of)]
        begin, end = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(of)])
        out.append((block[of[begin]], row[of[begin]], start[of[begin]] + i[begin], start[of[begin]] + i[end] + WINDOW))
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["block", "row", "start", "end"])


def _cut(held: pa.Table, gone: pa.Table, copies: dict[int, int]) -> Iterator[tuple]:
    """(id, text, spans) with the merged stretches to remove from each document of a block."""
    row, start, end = (gone.column(c).to_numpy() for c in ("row", "start", "end"))
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    for first, batch in _blocks(held.column("docs")):
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        cut = np.searchsorted(row, np.arange(first, first + len(texts) + 1)).tolist()
        for k, (i, text, value) in enumerate(zip(batch.column("id").to_pylist(), texts, _text_keys(batch.column("text")).tolist(), strict=True)):
            spans: list[list[int]] = []
            if copies.get(value, i) < i and len(text) >= WINDOW:
                spans = [[0, len(text)]]
            else:
                for a, b in zip(start[cut[k] : cut[k + 1]].tolist(), end[cut[k] : cut[k + 1]].tolist(), strict=True):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], b)
                    else:
                        spans.append([a, b])
            yield i, text, spans


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """``id``, ``kept`` (the remaining bytes), ``n_bytes`` and ``spans`` (removed [start, end) in bytes) for each document.

    Takes ``doc_id`` and ``text``. A null text is empty. Rows with the same id never remove each other's
    bytes; rows without an id come last, as id 2**63 - 1. Matches are judged on the texts as they came in.
    Windows of anchors that occur more than ``common`` times are matched one by one instead of in a suffix array.
    """
    # The texts are stored once and sent twice, so it pays to press them well.
    blocks = stored(packed(docs.select(id_key("doc_id").alias("id"), "text"), level=PRESSED), "blocks")
    shared = stored(_shared_keys(blocks), "shared-keys")
    spans = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(lambda held, keys: _occurrences(held, keys, common), SPANS_SQL)
    gone = spans.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_removed, "block long, row int, start long, end long")
    # Whole copies travel with the stretches: their key is in ``start`` and the first id in ``end``.
    copies = shared.where("whole").select("block", F.lit(-1).alias("row"), F.col("key").alias("start"), F.col("first").alias("end"))

    def finish(held: pa.Table, gone: pa.Table) -> pa.Table:
        whole = gone.column("row").to_numpy() == -1
        copies = dict(zip(gone.column("start").to_numpy()[whole].tolist(), gone.column("end").to_numpy()[whole].tolist(), strict=True))
        rows = []
        for i, text, spans in _cut(held, gone.filter(pa.array(~whole)), copies):
            ends = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
            rows.append((i, kept, len(text), [{"start": a, "end": b} for a, b in spans]))
        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.int64(), pa.list_(span)), strict=True)], ["id", "kept", "n_bytes", "spans"])

    both = gone.unionByName(copies).groupBy("block")
    return blocks.groupBy("block").cogroup(both).applyInArrow(finish, "id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>")


def documents_without_repeats(spark: SparkSession, data_dir: str, common: int = COMMON) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), common)
    return kept.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
