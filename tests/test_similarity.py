"""Near-duplicate review pairs against an exhaustive pairwise Jaccard computation."""

from __future__ import annotations

import os
import re
from itertools import combinations

import pyarrow.parquet as pq
from reviewhouse.plans import reviews as rq


def _shingles(text: str):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return words, {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def _exact_pairs(texts, threshold):
    docs = []
    for t in sorted(set(t for t in texts if t is not None)):
        words, sh = _shingles(t)
        if len(words) >= 20:
            docs.append((t, sh))
    out = {}
    for (ta, sa), (tb, sb) in combinations(docs, 2):
        sim = len(sa & sb) / len(sa | sb)
        if sim >= threshold:
            out[(min(ta, tb), max(ta, tb))] = sim
    return out


def test_sample_recall_and_precision(spark):
    from conftest import data_root

    data_dir = os.path.join(data_root(), "sf0.001")
    texts = pq.read_table(os.path.join(data_dir, "reviews.parquet"), columns=["reviewText"]).column(0).to_pylist()
    want = _exact_pairs(texts, 0.8)
    got = {(r["text_a"], r["text_b"]): r["similarity"] for r in rq.near_duplicate_reviews(spark, data_dir).collect()}
    for k, sim in got.items():
        assert k in want and abs(sim - want[k]) < 1e-12
    strong = [k for k, s in want.items() if s >= 0.9]
    assert sum(1 for k in strong if k in got) >= 0.9 * len(strong)


def test_odd_rows_precision(spark):
    from conftest import data_root

    data_dir = os.path.join(data_root(), "odd")
    for row in rq.near_duplicate_reviews(spark, data_dir).collect():
        assert row["text_a"] < row["text_b"]
        words_a, sa = _shingles(row["text_a"])
        words_b, sb = _shingles(row["text_b"])
        assert len(words_a) >= 20 and len(words_b) >= 20
        assert abs(len(sa & sb) / len(sa | sb) - row["similarity"]) < 1e-12
        assert row["similarity"] >= 0.8
