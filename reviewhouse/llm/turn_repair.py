"""Repair of the structure of conversations.

A training example should be an optional system turn followed by pairs of a user's and an
assistant's turn. Dumps of chats have lost, repeated, emptied and mislabelled turns. Here
every conversation gets the cheapest edits that bring it into that form, written as one
letter a step: Keep, Rerole, Delete a turn, or Insert an empty one.

Costs come from dynamic programming from the last turn to the first. A node is a place
between turns together with the role that has to come next; its arcs are the edits that
lead on at least cost. Many edits may cost the same, so nodes are ranked by the letters
that lie ahead of them: first by one letter, then by two, four and so on, as the rank of
a node and that of the node so many steps ahead give the next one. The same doubled
pointers list the letters of the chosen path. All conversations of a batch are worked on
at once.

Texts take no part in this. They come in a second pass, as a stream in which each turn
meets the edit made for it, so a task never holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.frames import LAST_ID, id_key
from reviewhouse.llm.words import runs

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; the last for each turn left whose text breaks off

LETTERS = np.frombuffer(b"\0DIKR", np.uint8)  # in ASCII order; the first ends a path
END, D, I, K, R = range(5)

# What a node waits for: the kept system turn, a user's turn that must come, an assistant's turn, a user's turn or the end.
SYSTEM, USER, ASSISTANT, OPEN = range(4)
FINE, BROKEN_OFF, USELESS = range(3)  # a turn's text
INITIALS = "sua"

WHITE_SPACE = " \t\n\x0b\f\r"


class Costs:
    """Least costs from a place in a conversation to its end, for each node there.

    Only the differences between the four nodes matter for what comes before. They take few values, so each case of
    these and of a turn's kind is worked out once.
    """

    def __init__(self) -> None:
        none = float("inf")
        # At the end a missing turn can only be inserted.
        self.ahead = [(none, 2.0 * INSERT, 1.0 * INSERT, 0.0)]
        self.number = {self.ahead[0]: 0}
        self.arcs = [((END, 0, SYSTEM), (I, 0, ASSISTANT), (I, 0, OPEN), (END, 0, OPEN))]
        self.steps: dict[tuple[int, int], tuple[int, int, int]] = {}

    def before(self, ahead: int, turn: int) -> tuple[int, int, int]:
        """Costs before a turn of this kind: their number, what to add to them, and the number of the arcs."""
        step = self.steps.get((ahead, turn))
        if step is None:
            step = self.steps[ahead, turn] = self._before(self.ahead[ahead], turn)
        return step

    def _before(self, after: tuple[float, ...], turn: int) -> tuple[int, int, int]:
        role, text = divmod(turn, 3)
        left = UNFINISHED if text == BROKEN_OFF else 0
        ways: list[list[tuple[float, int, int, int]]] = []
        for node in range(4):
            found = [(DELETE + after[node], D, 1, node)]
            wanted, then = (SYSTEM, USER) if node == SYSTEM else (ASSISTANT, OPEN) if node == ASSISTANT else (USER, ASSISTANT)
            if text != USELESS and role == wanted:
                found.append((left + after[then], K, 1, then))
            if text != USELESS and node != SYSTEM:
                found.append((left + REROLE + after[then], R, 1, then))
            ways.append(found)
        least = [min(w)[0] for w in ways]
        # An inserted turn leads to another node at the same place. Two in a row only help a user's turn that must come.
        least[ASSISTANT], least[OPEN] = min(least[ASSISTANT], INSERT + least[OPEN]), min(least[OPEN], INSERT + least[ASSISTANT])
        least[USER] = min(least[USER], INSERT + least[ASSISTANT])
        for node, then in ((USER, ASSISTANT), (ASSISTANT, OPEN), (OPEN, ASSISTANT)):
            ways[node].append((INSERT + least[then], I, 0, then))
        # The arcs of a node have different letters, so the least one is the only way to the least path.
        arcs = tuple(min(way[1:] for way in w if way[0] == cost) for w, cost in zip(ways, least, strict=True))
        base = min(least)
        costs = tuple(c - base for c in least)
        if costs not in self.number:
            self.number[costs] = len(self.ahead)
            self.ahead.append(costs)
        self.arcs.append(arcs)
        return self.number[costs], int(base), len(self.arcs) - 1


def cheapest_edits(turns: np.ndarray, sizes: np.ndarray, costs: Costs) -> tuple[list[int], list[str]]:
    """Least cost and ASCII-least cheapest edits of each conversation.

    ``turns`` holds 3 * role + text for all turns of all conversations in a row, ``sizes`` how many each has.
    """
    # Places: one before each turn and one at the end of each conversation.
    ends = np.cumsum(sizes + 1)
    place, arcs, total, start_costs = int(ends[-1]) if len(ends) else 0, [], [], []
    kinds, stop = turns.tolist(), len(turns)
    for size in reversed(sizes.tolist()):
        ahead, cost = 0, 0
        arcs.append(0)
        for turn in reversed(kinds[stop - size : stop]):
            ahead, more, arc = costs.before(ahead, turn)
            cost += more
            arcs.append(arc)
        stop -= size
        total.append(cost)
        start_costs.append(costs.ahead[ahead])
    letter, moves, then = np.array(costs.arcs, np.int64)[arcs[::-1]].reshape(-1, 3).T if place else np.zeros((3, 0), np.int64)
    jump = (np.arange(4 * place) // 4 + moves) * 4 + then
    rank, jumps = letter, []
    while (letter[jump] != END).any():
        jumps.append(jump)
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    jumps.append(jump)
    # A conversation may open with the system turn or without one.
    first = 4 * (ends - sizes - 1)
    opening = np.array(start_costs[::-1]).reshape(-1, 4)
    with_system, without_one = opening[:, SYSTEM], opening[:, OPEN]
    system = (with_system < without_one) | ((with_system == without_one) & (rank[first + SYSTEM] < rank[first + OPEN]))
    at, owner = np.where(system, first + SYSTEM, first + OPEN), np.arange(len(sizes))
    for jump in reversed(jumps):
        at, owner = np.stack([at, jump[at]], 1).ravel(), np.repeat(owner, 2)
        going = letter[at] != END
        at, owner = at[going], owner[going]
    letters = LETTERS[letter[at]].tobytes().decode()
    cuts = np.searchsorted(owner, np.arange(len(sizes) + 1)).tolist()
    least = np.minimum(with_system, without_one).astype(np.int64) + np.array(total[::-1], np.int64)
    return least.tolist(), [letters[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PLAN = "conv long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"


def _faults(conv: np.ndarray, role: np.ndarray, text: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns that repeat an earlier one of their conversation, and turns whose role may not follow the one before."""
    order = np.lexsort((digest, conv))
    again = np.zeros(len(conv), bool)
    again[order[1:]] = (conv[order[1:]] == conv[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]])
    allowed = np.zeros((4, 4), bool)
    allowed[[0, 1, 2], [1, 2, 1]] = True
    illegal = np.zeros(len(conv), bool)
    illegal[1:] = (conv[1:] == conv[:-1]) & ~allowed[role[:-1], role[1:]]
    return again & (text != USELESS), illegal


def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a stream sorted by conversation and turn: its faults and edits."""
    costs = Costs()
    for table in runs(batches, "conv"):
        ids, conv = np.unique(table.column("conv").to_numpy(), return_inverse=True)
        role = table.column("role").to_numpy()
        here = role >= 0  # the others only tell that the conversation exists
        n = np.bincount(conv[here], minlength=len(ids))
        turn, numbered = table.column("turn"), here & table.column("turn").is_valid().to_numpy()
        turn, of = turn.fill_null(0).to_numpy()[numbered], conv[numbered]
        new = np.ones(len(turn), bool)
        new[1:] = (of[1:] != of[:-1]) | (turn[1:] != turn[:-1])
        begin = np.searchsorted(of, np.arange(len(ids)))
        end = np.searchsorted(of, np.arange(len(ids)), "right")
        span = np.append(turn, 0)[end - 1] - np.append(turn, 0)[begin] + 1
        gaps = np.where(end > begin, span - np.bincount(of[new], minlength=len(ids)), 0)
        conv, role, text = conv[here], role[here].astype(np.int64), table.column("text").to_numpy()[here].astype(np.int64)
        again, illegal = _faults(conv, role, text, table.column("digest").to_numpy()[here])
        count = lambda which: pa.array(np.bincount(conv[which], minlength=len(ids)))
        cost, audit = cheapest_edits(3 * role + np.where(again, USELESS, text), n, costs)
        found = [count(text == USELESS), count(again), count((text == BROKEN_OFF) & ~again), count(illegal)]
        yield pa.record_batch([pa.array(ids), pa.array(gaps), *found, pa.array(cost, pa.int64()), pa.array(audit, pa.string())], ["conv", *COUNTS, "audit"])


class Writer:
    """Hashes a repaired conversation while its turns pass by."""

    def __init__(self, audit: str) -> None:
        self.edits = iter(audit)
        self.hash = hashlib.sha256()
        self.begun = False
        self.next_role = "user"

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) * self.begun}{role}:{text}".encode())
        self.begun = True
        self.next_role = "assistant" if role[:1] == "u" else "user"

    def turn(self, role: str | None, text: str | None) -> None:
        for edit in self.edits:
            if edit == "I":
                self._write(self.next_role, "")
                continue
            if edit != "D":
                self._write(role if edit == "K" else self.next_role, text)
            return

    def result(self) -> str:
        for _ in self.edits:  # only inserted turns can follow the last one
            self._write(self.next_role, "")
        return self.hash.hexdigest()


def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``repaired_sha256`` to the plans of a stream in which each is followed by the turns of its conversation."""
    names = ["conv", *COUNTS, "audit"]
    writer, plan = None, None
    for batch in batches:
        out = []
        for i, (audit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")), strict=True)):
            if audit is None:
                writer.turn(role, text)
                continue
            if writer:
                out.append((*plan, writer.result()))
            writer, plan = Writer(audit), [batch.column(c)[i].as_py() for c in names]
        if out:
            yield _rows(out)
    if writer:
        yield _rows([(*plan, writer.result())])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv", *COUNTS, "audit", "repaired_sha256"]
    return pa.record_batch([pa.array(c, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a hash of the repaired text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Conversations in ``ids`` are
    returned even if no turn of theirs is left. Turns go by number, those without one first; equal numbers go by a
    hash of role and text. A null role or text counts as one space. Turns without a ``conv_id`` are one conversation.

    ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles may not follow each other. Of the others each
    turn counts once: ``blank``, else ``duplicate`` (role and text appeared before), else ``truncated`` (the text does
    not end with a full stop, question or exclamation mark). ``audit`` has a letter for each edit and ``cost`` their
    sum. ``repaired_sha256`` is the hash of the lines ``role:text``. Besides the letters, a conversation takes about 200
    bytes a turn in one task, however long its texts are.
    """
    spaced = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(id_key("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), spaced("role").alias("role"), spaced("text").alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("role", "text"))
    ending: Column = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    kind = F.coalesce(*[F.when(initial == r, F.lit(i)) for i, r in enumerate(INITIALS)], F.lit(len(INITIALS)))
    state = F.when(ending == "", USELESS).when(F.right(ending, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(BROKEN_OFF)
    marks = rows.select("conv", "turn", "digest", kind.cast("int").alias("role"), state.cast("int").alias("text"))
    if ids is not None:
        present = ids.select(id_key("conv_id").alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit(0).cast("long").alias("digest"), F.lit(-1).alias("role"), F.lit(0).alias("text"))
        marks = marks.unionByName(present)
    plans = marks.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "digest").mapInArrow(planned, PLAN)
    stream = plans.unionByName(rows, allowMissingColumns=True).repartition("conv")
    stream = stream.sortWithinPartitions("conv", F.col("audit").isNull(), F.asc_nulls_first("turn"), "digest").drop("turn", "digest")
    repaired = stream.mapInArrow(written, PLAN + ", repaired_sha256 string")
    return repaired.select(F.nullif("conv", F.lit(LAST_ID)).alias("conv_id"), *COUNTS, "audit", "repaired_sha256")
