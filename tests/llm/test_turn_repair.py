"""Repaired conversations against a search over all edits. The chats are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from reviewhouse.llm.turn_repair import WHITE_SPACE, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """All result columns of one conversation, whose rows are (turn, role, text) in order."""
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, seen = [], set()
    for _, role, text in rows:
        left = text.strip(WHITE_SPACE)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", i, role[0], (*lines, role + ":")))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                cost += 3 * (faults[i] != "")
                if own[:1] == role[0] or (last == "" and own[:1] == "s"):
                    heapq.heappush(queue, (cost, audit + "K", i + 1, own[:1], (*lines, f"{own}:{text}")))
                heapq.heappush(queue, (cost + 3, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))


def test_repairs_match_all_edits(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["", " \n", "Well.", "And so", "Why?", "No way! ", "é.", None]
    rows = [(c, t if draw.random() < 0.9 else None, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Text {draw.random()}.", "x") for c in range(400) for t in range(draw.randint(1, 9)) if draw.random() < 0.9]
    rows += [(None, t, r, f"Turn {t}.", "x") for t, r in enumerate(["user", "assistant"])]
    # Turns without a number have no order of their own, so no conversation gets more than one.
    rows = list({(c, t): (c, t, r, x, e) for c, t, r, x, e in rows}.values())
    talks = defaultdict(list)
    for c, t, role, text, _ in rows:
        talks[c].append((t, " " if role is None else role, " " if text is None else text))
    wanted = {c: cheapest(sorted(talk, key=lambda r: (r[0] is not None, r[0]))) for c, talk in talks.items()}
    found = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)


def test_long_conversation_over_many_batches(spark):
    size = 50_001
    rows = spark.range(size).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    r = repair_conversations(rows).first()
    assert (r.cost, r.audit) == (3, "K" * size + "I")
    lines = [f"{'user' if i % 2 == 0 else 'assistant'}:{i}." for i in range(size)] + ["assistant:"]
    assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repeated_and_missing_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 0, "user", "Hi.", "x"), (1, 3, "assistant", "Hello.", "x")], TURNS)
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in repair_conversations(turns, ids).collect()}
    assert found == {1: (2, 0, 1, 0, 1, 4, "KDK"), 2: (0, 0, 0, 0, 0, 0, "")}
    assert repair_conversations(turns.limit(0)).count() == 0
