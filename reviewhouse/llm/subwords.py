"""SentencePiece tokens of texts, with sampled alternatives for training.

Models that see a text in several segmentations learn more about its words. The
lattice of a text has every piece of the vocabulary at every place where it fits; a
path is a segmentation. No piece reaches from one word into the next, so each
different word has its part of the lattice built once. Adding Gumbel noise to the
log-probabilities of all paths and taking the k largest draws k different
segmentations without replacement. No path is listed: whole subtrees get the
noise of their best path, and a best-first (A*) search opens the best one next.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm.frames import id_key, read_table, without
from reviewhouse.llm.words import pieces

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
BATCH_BYTES = 1 << 19  # of text whose words share a lattice
SHARPNESS = 0.5  # power of the pieces' estimated frequencies; 0 makes all segmentations alike


class Lattice:
    """All ways to write words in pieces of a vocabulary.

    Each place in a word is a node, and each piece that fits there an arc. Pieces are numbered by falling frequency,
    so the frequency of piece i is taken as 1 / i. The share of an arc is the weight of all paths through it among
    those through its node. Characters without a piece, which are written as bytes, have one way.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        n = model.piece_size()
        self.names = [model.id_to_piece(i) for i in range(n)]
        self.fixed = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)])
        self.opens = np.array([name.startswith("\u2581") for name in self.names])
        self.closes = np.array([name.endswith("\u2581") for name in self.names])
        self.log_weight = np.log(np.arange(n) + 2.0) * -SHARPNESS
        # A tree of the pieces' beginnings: a step is the node before it and a character, in one number.
        steps: dict[int, int] = {}
        ends = [-1]
        for i in np.flatnonzero(~self.fixed).tolist():
            node = 0
            for c in self.names[i]:
                node = steps.setdefault(node << 21 | ord(c), len(steps) + 1)
                if node == len(ends):
                    ends.append(-1)
            ends[node] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.after = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        self.ends = np.array(ends)  # the piece that ends at each node, or -1
        self.load([])

    def _words(self, ids: np.ndarray) -> list[bytes]:
        """The usual pieces of each word, as bytes."""
        fixed, raw = self.fixed[ids], ids.tobytes()
        new = (self.opens[ids[1:]] & ~self.closes[ids[:-1]]) | fixed[1:] | fixed[:-1]
        cuts = [0, *((np.flatnonzero(new) + 1) * ids.itemsize).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def load(self, texts: list[np.ndarray]) -> None:
        """Build the lattice of all words in these texts, in place of those before."""
        self.start: dict[bytes, int] = {}  # of each word, its first node
        new = list(dict.fromkeys(w for ids in texts if len(ids) for w in self._words(ids.astype(np.int32))))
        if not new:
            return
        pieces = [np.frombuffer(word, np.int32) for word in new]
        fixed = np.array([self.fixed[ids[0]] for ids in pieces])
        names = ["\0" if f else "".join([self.names[i] for i in ids]) for f, ids in zip(fixed.tolist(), pieces, strict=True)]
        size = np.array([len(name) for name in names])
        begin = np.cumsum(size) - size
        self.start.update(zip(new, begin.tolist(), strict=True))
        node, piece, end = self._fits(np.frombuffer("".join(names).encode("utf-32-le"), np.uint32), np.repeat(begin + size, size))
        # What is written as bytes, and control pieces, have one way.
        node, piece, end = np.concatenate([node, begin[fixed]]), np.concatenate([piece, [ids[0] for f, ids in zip(fixed.tolist(), pieces, strict=True) if f]]).astype(np.int64), np.concatenate([end, begin[fixed] + 1])
        log_share = self._log_shares(node, piece, end, np.repeat(begin + size, size))
        order = np.argsort(node, kind="stable")
        order = order[log_share[order] > -np.inf]  # pieces after which no way leads to the end don't fit
        node, piece, end, log_share = node[order], piece[order], end[order], log_share[order]
        last = np.zeros(size.sum() + 1, bool)
        last[begin + size] = True
        many = np.bincount(node, minlength=size.sum())
        share, upto = np.exp(log_share), np.cumsum(many)
        total = np.concatenate([[0.0], np.cumsum(share)])
        # Rising over all arcs of all nodes: a draw is a search for node number + uniform value.
        self.rising = node + np.minimum(total[1:] - total[(upto - many)[node]], 1.0)
        self.rising[upto[many > 0] - 1] = np.flatnonzero(many) + 1.0
        with np.errstate(divide="ignore"):
            self.log_rest = np.log(np.maximum(1 - share, 0) * (many[node] > 1))
        self.first, self.piece, self.node, self.following = np.append(0, upto), piece.astype(np.int32), node, np.where(last[end], -1, end)
        self.share, self.log_share = share, log_share

    def _fits(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece at every place where it fits: where it begins, the piece, and where it ends.

        All places go down the tree of pieces together, a character at a time.
        """
        place, at = np.arange(len(text)), np.zeros(len(text), np.int64)
        found = [(place[:0], at[:0], place[:0])]
        length = 0
        while len(place):
            key = at << 21 | text[place + length]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[step] == key
            place, at, length = place[on], self.after[step[on]], length + 1
            whole = self.ends[at] >= 0
            found.append((place[whole], self.ends[at[whole]], place[whole] + length))
            inside = place + length < word_end[place]
            place, at = place[inside], at[inside]
        begins, pieces_, ends = zip(*found, strict=True)
        return np.concatenate(begins), np.concatenate(pieces_), np.concatenate(ends)

    def _log_shares(self, node: np.ndarray, piece: np.ndarray, end: np.ndarray, word_end: np.ndarray) -> np.ndarray:
        """The log of each arc's share, from sums over all ways to the end of its word.

        The sums of all words are formed together, one place at a time from their ends.
        """
        left = (word_end[node] - node).astype(np.int64)
        order = np.lexsort((node, left))
        node, end, ways, left = node[order], end[order], self.log_weight[piece[order]], left[order]
        sums = np.full(len(word_end) + 1, -np.inf)  # a node without a piece leads nowhere
        new = np.flatnonzero(np.diff(node, prepend=-1))
        cuts = np.searchsorted(left, np.arange(1, left[-1] + 2)) if len(left) else np.zeros(1, np.int64)
        groups = np.searchsorted(new, cuts)
        for a, b, g, h in zip(cuts[:-1].tolist(), cuts[1:].tolist(), groups[:-1].tolist(), groups[1:].tolist(), strict=True):
            if a == b:
                continue
            to_end = end[a:b] == word_end[node[a:b]]
            value = ways[a:b] + np.where(to_end, 0.0, sums[end[a:b]])
            starts = new[g:h] - a
            most = np.maximum.reduceat(value, starts)
            most[most == -np.inf] = 0.0
            sizes = np.diff(np.append(starts, b - a))
            with np.errstate(divide="ignore"):
                total = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, sizes)), starts))
            sums[node[a + starts]] = total
            ways[a:b] = np.where(value > -np.inf, value - np.repeat(np.where(total > -np.inf, total, 0.0), sizes), -np.inf)
        out = np.empty(len(order))
        out[order] = ways
        return out

    def draw(self, nodes: np.ndarray, noise: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """A path from each node to the end of its word, by the shares: arcs, and for each the index of its start in ``nodes``."""
        arcs, words, word = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.arange(len(nodes))
        while len(nodes):
            arc = np.minimum(np.searchsorted(self.rising, nodes + noise.random(len(nodes)), "right"), self.first[nodes + 1] - 1)
            arcs.append(arc)
            words.append(word)
            nodes = self.following[arc]
            nodes, word = nodes[nodes >= 0], word[nodes >= 0]
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(arcs)[order], word[order]

    def sample(self, ids: np.ndarray, k: int, noise: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``k`` different segmentations: pieces, log-probability and log-probability to be among the k drawn."""
        if not len(ids):
            return [(ids, 0.0, 0.0)]
        words = self._words(ids.astype(np.int32))
        if not all(w in self.start for w in words):
            self.load([ids])
        starts = np.array([self.start[w] for w in words])
        # A subtree: its noisy score, the path it branches off from, where, and the arcs excluded there.
        queue: list[tuple[float, int, int, tuple[int, ...]]] = [(-noise.gumbel(), -1, 0, ())]
        paths: list[tuple[np.ndarray, np.ndarray]] = []
        scores: list[float] = []
        while queue and len(paths) < k:
            score, parent, at, excluded = heapq.heappop(queue)
            score = -score
            if parent < 0:
                path, word = self.draw(starts, noise)
            else:
                path, word = paths[parent]
                node, here = self.node[path[at]], word[at]
                ways = np.setdiff1d(np.arange(self.first[node], self.first[node + 1]), excluded)
                way = noise.choice(ways, p=self.share[ways] / self.share[ways].sum())
                # On to the end of this word, then through all later ones.
                inside = self.following[way] >= 0
                tail, later = self.draw(np.concatenate([self.following[[way]][[inside]], starts[here + 1 :]]), noise)
                path, word = np.concatenate([path[:at], [way], tail]), np.concatenate([word[: at + 1], later + here + (not inside)])
            logs = self.log_share[path]
            upto = np.cumsum(logs)
            paths.append((path, word))
            scores.append(float(upto[-1]))
            # What else branches off: at each later place any other arc, at this place those not yet taken.
            rest = upto - logs + self.log_rest[path]
            if parent >= 0:
                rest[:at] = -np.inf
                left = np.setdiff1d(ways, path[at])
                rest[at] = upto[at] - logs[at] + np.log(self.share[left].sum()) if len(left) else -np.inf
            # The best path of a subtree has Gumbel noise, known to be below the score it was split from.
            with np.errstate(invalid="ignore", over="ignore"):
                noisy = np.where(rest > -np.inf, rest - np.log(np.exp(rest - score) + noise.exponential(size=len(rest))), -np.inf)
            wanted = k + 1 - len(paths)
            best = np.argpartition(-noisy, wanted)[:wanted] if wanted < len(noisy) else np.arange(len(noisy))
            for i in best[noisy[best] > -np.inf].tolist():
                taken = (*excluded, int(path[i])) if i == at and parent >= 0 else (int(path[i]),)
                heapq.heappush(queue, (-float(noisy[i]), len(paths) - 1, i, taken))
        limit = -queue[0][0] if queue else -np.inf
        return [(self.piece[p], s, log_inclusion(s - limit)) for (p, _), s in zip(paths, scores, strict=True)]


def log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))): the chance that Gumbel noise lifts a path over the best one left out."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 30.0)))))


def token_ids(model: sentencepiece.SentencePieceProcessor, texts: list[str]) -> list[np.ndarray]:
    """Tokens of each text. No piece reaches over a single space, so each different word is encoded once."""
    # Longer runs of spaces have pieces of their own.
    plain = [t and "  " not in t and t[0] != " " and t[-1] != " " and "\u2581" not in t for t in texts]
    number: dict[str, int] = {}
    places = [[number.setdefault(w, len(number)) for w in t.split(" ")] if ok else [] for t, ok in zip(texts, plain, strict=True)]
    words = model.encode(list(number), num_threads=1)
    size = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((i for w in words for i in w), np.int32, int(size.sum()))
    first = np.cumsum(size) - size
    out = []
    for text, ok, place in zip(texts, plain, places, strict=True):
        if not ok:
            out.append(np.array(model.encode(text), np.int32))
            continue
        at = np.array(place)
        n = size[at]
        end = np.cumsum(n)
        out.append(flat[np.repeat(first[at] - end + n, n) + np.arange(end[-1])])
    return out


RESULTS = "token_ids array<int>, samples array<struct<token_ids:array<int>,log_prob:double,log_inclusion:double>>, decoded boolean"


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *values]).astype(np.int32)))


def encode_texts(docs: DataFrame, model_file: str, k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Replace ``text`` by ``token_ids``, ``k`` sampled segmentations and ``decoded``.

    ``samples`` are different from each other; there are fewer if the text has fewer segmentations. Each has
    its log-probability and ``log_inclusion``, the log of the chance that such a draw holds it, by which losses
    can be weighted. The noise depends on ``doc_id`` and ``seed`` alone, so a task that is run again draws the same.
    ``decoded`` tells whether the pieces of the first sample give the text back. A null text counts as empty:
    no tokens and one empty sample. Input columns with the names of results are replaced.
    """
    with open(model_file, "rb") as file:  # the model travels with the tasks
        content = file.read()
    docs = without(docs, "token_ids", "samples", "decoded", "_row")
    kept = [c for c in docs.columns if c != "text"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        lattice = Lattice(model)
        for batch in pieces(batches, "text", BATCH_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = token_ids(model, texts)
            lattice.load(ids)
            drawn = [lattice.sample(x, k, np.random.Generator(np.random.SFC64([seed, row & (2**64 - 1)]))) for x, row in zip(ids, batch.column("_row").to_pylist(), strict=True)]
            back = model.decode([s[0][0].tolist() for s in drawn], num_threads=1)
            flat = [s for found in drawn for s in found]
            sample = pa.StructArray.from_arrays([_lists([s[0] for s in flat]), pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64())], ["token_ids", "log_prob", "log_inclusion"])
            ends = pa.array(np.cumsum([0, *map(len, drawn)]).astype(np.int32))
            columns = [batch.column(c) for c in kept]
            yield pa.record_batch([*columns, _lists(ids), pa.ListArray.from_arrays(ends, sample), pa.array([a == b for a, b in zip(back, texts, strict=True)])], [*kept, "token_ids", "samples", "decoded"])

    own = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.withColumn("_row", id_key("doc_id")).mapInArrow(encoded, own + RESULTS)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Tokens and samples by the public model in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
