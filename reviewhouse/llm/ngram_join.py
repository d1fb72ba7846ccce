"""Documents linked by the Jaccard similarity of their word n-grams.

Each document's n-grams are hashed into groups, and the counts of the groups are
a point in space. The overlap of two documents is at most the sum of the smaller
coordinate in each dimension, so a tree of boxes over the points (an R-tree) finds
the few pairs that can be similar enough; their sets are then compared exactly.

A tree over a whole corpus fits no machine, and near copies lie anywhere in it. So
points first meet by a condition that no similar pair can miss: sets that differ
in at most T n-grams and are hashed into more than T parts agree in one part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.frames import id_key, parted, read_table, stored
from reviewhouse.llm.words import mixed, pieces, runs, shingle_hashes, words_of
from reviewhouse.operators.graph import connected_components

DIMENSIONS = 128  # unrelated sets of up to about 3,000 n-grams lie apart in so many dimensions
EXACT_DIMENSIONS = 512  # where the sets themselves are at hand
FULL = 255  # a larger count is kept as this and bounds nothing
LEAF = 32  # points in a box
RUN_LIMIT = 1 << 20  # points searched at once; more that share a part are taken as one candidate group unsearched
BLOCK = 3_000_000  # n-grams compared in one task; a larger candidate group is compared block by block


class Sets:
    """Distinct n-gram hashes of many texts, sorted within each text."""

    def __init__(self, texts: pa.Array, n: int) -> None:
        hashes, first = shingle_hashes(words_of(texts), n)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.hashes), dtype=np.uint64)])
        self.total = total
        # One value a set: documents with equal sets share it.
        self.nodes = mixed(total[self.first[1:]] - total[self.first[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def points(self, dimensions: int = DIMENSIONS) -> np.ndarray:
        group = (self.hashes & np.uint64(dimensions - 1)).astype(np.int64)
        counts = np.bincount(self.text * dimensions + group, minlength=len(self.sizes) * dimensions)
        return counts.reshape(-1, dimensions).astype(np.int32)

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def _levels(percent: int, largest: int) -> np.ndarray:
    """Upper ends of size classes: similar sets lie in the same class or in neighbouring ones."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return np.array([*ends, max(ends[-1] + 1, ends[-1] * 100 // percent)], np.int64)


def _parts(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) so that any two similar, unequal sets share a key.

    A set is cut into T + 1 parts and some spare ones by ranges of the hash, so T differing n-grams leave
    more than the spare ones alike. Each text can then leave out its weakest (smallest) parts: the strongest
    part alike in both is never among them.
    """
    ends = _levels(percent, int(sets.sizes.max(initial=1)))
    own = np.searchsorted(ends, sets.sizes)
    texts, keys = [], []
    for step in (0, 1):
        level = own + step
        differing = 2 * ends[level] * (100 - percent) // (100 + percent)
        spare = 1 + differing // 12
        parts = np.where((differing > 0) & (sets.sizes > 0), differing + 1 + spare, 0)
        base = np.concatenate([[0], np.cumsum(parts)])
        use = parts[sets.text] > 0
        place = np.full(len(sets.hashes), -1)
        place[use] = ((sets.hashes[use] >> np.uint64(32)) * parts[sets.text[use]].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + base[sets.text[use]]
        at = np.flatnonzero(use)
        cut = np.searchsorted(place[at], np.arange(base[-1] + 1))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets.hashes[at]), dtype=np.uint64)])
        content, count = total[cut[1:]] - total[cut[:-1]], np.diff(cut)
        text = np.repeat(np.arange(len(parts)), parts)
        number = np.arange(base[-1]) - base[text]
        order = np.lexsort((content, count, text))
        kept = order[number >= spare[text]]  # numbers in the sorted order: the first ones are the weakest
        seed = mixed((level[text[kept]] << 32 | number[kept]).astype(np.uint64))
        texts.append(text[kept])
        keys.append(mixed(content[kept] + seed).view(np.int64))
    return np.concatenate(texts), np.concatenate(keys)


def linked(points: np.ndarray, sizes: np.ndarray, percent: int, overlaps: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever similar pairs connect, searched in a tree of boxes.

    Without ``overlaps`` the bound alone decides. With it, pairs under the bound are checked exactly; pairs
    that are already connected are not looked at again, so a large group of near copies takes few checks.
    """
    order = np.lexsort((*points.T[:4], sizes))
    leaves = np.arange(0, len(points), LEAF)
    high = np.maximum.reduceat(points[order], leaves)
    least = sizes[order][leaves]
    label, links = np.arange(len(points)), []
    for rank, i in enumerate(order.tolist()):
        near = leaves[: rank // LEAF + 1]
        bound = np.minimum(high[: len(near)], points[i]).sum(1)
        near = near[(100 + percent) * bound >= percent * (sizes[i] + least[: len(near)])]
        at = (near[:, None] + np.arange(LEAF)).ravel()
        others = order[at[at < rank]]
        others = others[label[others] != label[i]]
        bound = np.minimum(points[others], points[i]).sum(1)
        others = others[(100 + percent) * bound >= percent * (sizes[i] + sizes[others])]
        tried = 1
        while len(others):
            now, others = others[:tried], others[tried:]
            for j in now.tolist() if overlaps is None else now[(100 + percent) * overlaps(i, now) >= percent * (sizes[i] + sizes[now])].tolist():
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    links.append((i, j))
            others = others[label[others] != label[i]]
            tried = 256
    return links


def _counts(points: np.ndarray) -> np.ndarray:
    return np.where(points == FULL, 1 << 20, points.astype(np.int32))


def _ends(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _features(docs: DataFrame, n: int) -> DataFrame:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = Sets(batch.column("text"), n)
            raw = np.minimum(sets.points(), FULL).astype(np.uint8)
            yield pa.record_batch([batch.column("id"), pa.array(sets.sizes), pa.array(sets.nodes), pa.array([x.tobytes() for x in raw], pa.binary())], ["id", "n_shingles", "node", "point"])

    return docs.mapInArrow(features, "id long, n_shingles long, node long, point binary")


def _candidates(docs: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between nodes so that every similar pair is connected, and few others."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies are sent once from each task
        for batch in pieces(batches, "text"):
            sets = Sets(batch.column("text"), n)
            text, key = _parts(sets, percent)
            new = np.array([node not in seen and not seen.add(node) for node in sets.nodes.tolist()], bool)
            use = new[text]
            yield pa.record_batch([pa.array(key[use]), pa.array(sets.nodes[text[use]])], ["key", "node"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by key and node: each node once where the key has several."""
        last = None
        for batch in batches:
            key, node = (batch.column(c).to_numpy() for c in ("key", "node"))
            if last is not None:
                key, node = np.insert(key, 0, last[0]), np.insert(node, 0, last[1])
            same = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
            # Both ends of every step to another node; those between two steps come twice.
            at = np.flatnonzero(same)
            at = np.union1d(at, at + 1)
            yield pa.record_batch([pa.array(key[at]), pa.array(node[at])], ["key", "node"])
            if len(key):
                last = key[-1], node[-1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # near copies share many keys: search each group once
        for table in runs(batches, "key"):
            key, node = (table.column(c).to_numpy() for c in ("key", "node"))
            points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8).reshape(-1, DIMENSIONS)
            sizes = table.column("n_shingles").to_numpy()
            ends, found = _ends(key), []
            # Most keys are shared by two nodes: all such pairs are bounded at once.
            pair = ends[:-1][np.diff(ends) == 2]
            bound = _counts(np.minimum(points[pair], points[pair + 1])).sum(1)
            pair = pair[(100 + percent) * bound >= percent * (sizes[pair] + sizes[pair + 1])]
            found += zip(node[pair].tolist(), node[pair + 1].tolist(), strict=True)
            group = np.add.reduceat(mixed(node.view(np.uint64)), ends[:-1])
            large = np.diff(ends) > 2
            for start, end, value in zip(ends[:-1][large].tolist(), ends[1:][large].tolist(), group[large].tolist(), strict=True):
                if value in done:
                    continue
                done.add(value)
                pairs = linked(_counts(points[start:end]), sizes[start:end], percent) if end - start <= RUN_LIMIT else [(i, i + 1) for i in range(end - start - 1)]
                found += [(int(node[start + i]), int(node[start + j])) for i, j in pairs]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = docs.mapInArrow(keys, "key long, node long").repartition("key").sortWithinPartitions("key", "node")
    rows = rows.mapInArrow(shared, "key long, node long").join(nodes.select("node", "n_shingles", "point"), "node")
    rows = rows.repartition("key").sortWithinPartitions("key", "node")
    return rows.mapInArrow(search, "a long, b long").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Exact links inside each group of rows with the same ``key``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "key"):
            ends, found = _ends(table.column("key").to_numpy()), []
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                part = table.slice(start, end - start).combine_chunks()
                arrays, nodes, points = [], [], []
                for batch in pieces(iter(part.to_batches()), "text"):
                    sets = Sets(batch.column("text"), n)
                    # A row whose text is another one under the same id is no member.
                    use = np.flatnonzero(sets.nodes == batch.column("node").to_numpy())
                    arrays += [sets.of(i).copy() for i in use]
                    nodes += sets.nodes[use].tolist()
                    points.append(sets.points(EXACT_DIMENSIONS)[use])

                def overlaps(i: int, others: np.ndarray, arrays=arrays) -> np.ndarray:
                    lengths = [len(arrays[j]) for j in others]
                    values = np.concatenate([arrays[j] for j in others])
                    at = np.minimum(np.searchsorted(arrays[i], values), len(arrays[i]) - 1)
                    return np.add.reduceat(arrays[i][at] == values, np.cumsum([0, *lengths[:-1]]), dtype=np.int64)

                if len(arrays) > 1:
                    found += [(nodes[i], nodes[j]) for i, j in linked(np.concatenate(points), np.array([len(x) for x in arrays]), percent, overlaps)]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return members.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long")


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    Two documents link when their sets of ``n``-word runs have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id that links lead to. White space parts words, and capital ASCII letters
    count as small ones. A text with fewer words is one run; a null or empty text links with nothing and is
    its own component. Rows without an id come last, as id 2**63 - 1.
    """
    docs = docs.select(id_key("doc_id").alias("id"), "text")
    features = stored(_features(docs, n), "ngram-sets")
    nodes = stored(features.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("point").alias("point")), "ngram-nodes")
    links = stored(_candidates(docs, nodes, n, percent), "candidate-links")
    members = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(members, links).select(F.col("id").alias("node"), "component", "component_size")

    # A group of up to BLOCK n-grams is compared in one task. A larger one is cut into blocks, and each pair of
    # blocks is a task: rows are sent once for each block, never once for each pair of documents.
    members = groups.drop("component_size").join(nodes.select("node", "id", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pair = lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other))
    keyed = stored(members.join(blocks, "component").select("id", "node", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)).alias("key")), "members")
    grouped, _ = parted(docs, F.col("id"), keyed.select("id"))
    exact = stored(_verified(grouped.join(keyed, "id").select("key", "node", "text"), n, percent), "links")
    linked_nodes = connected_components(exact.select(F.explode(F.array("a", "b")).alias("id")).distinct(), exact)

    classes = nodes.select("node", "id").join(linked_nodes.select(F.col("id").alias("node"), "component"), "node", "left")
    classes = classes.select("node", "id", F.coalesce("component", "node").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "component_id")
    return features.drop("point").join(classes, "node", "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def documents_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word runs."""
    linked_docs = link_documents(read_table(spark, data_dir, "documents"), n=3, percent=90)
    return linked_docs.withColumnRenamed("id", "doc_id")
