"""Corpus operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from reviewhouse.llm import benchmark_leaks, language_model, licenses, line_chunks, ngram_join, page_text, passages, quality, subwords, warc
from reviewhouse.llm.blocks import packed
from reviewhouse.llm.frames import id_key, parted
from reviewhouse.llm.suffix_array import sorted_suffixes, suffix_array

LAST_ID = 2**63 - 1
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "vex", "é", "so"]


def prose(n: int, seed: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


BASE = prose(120, 1).split()
EDITED = [*BASE[:60], "changed", *BASE[61:]]
PASSAGE = prose(30, 2)
ROWS = [
    (1, " ".join(BASE)),
    (2, " ".join(EDITED)),
    (3, " ".join(BASE).upper()),
    (3, " ".join(BASE).upper()),  # a repeated row
    (4, prose(50, 3) + "\n" + PASSAGE + "\n" + prose(40, 4)),
    (5, prose(60, 5) + "\n" + PASSAGE + "\n" + prose(45, 6)),
    (6, None),
    (7, ""),
    (8, "one two"),
    (9, " \t\n"),
    (None, " ".join(BASE)),
    (10, prose(4000, 7)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results must not get in the way.
    return spark.createDataFrame([(i, t, "en", "web", 5, True) for i, t in ROWS], "doc_id long, text string, lang string, source string, n_words long, kept boolean")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_links_match_all_pairs(docs, nothing, n, percent):
    sets = []
    for i, text in ROWS:
        w = words(lower(text))
        sets.append((LAST_ID if i is None else i, frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and 100 * both >= percent * len(sets[a][1] | sets[b][1]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(i for (i, _), h in zip(sets, group, strict=True) if h == g) for g in group}
    wanted = sorted((i, len(s), smallest[g]) for (i, s), g in zip(sets, group, strict=True))
    assert sorted(tuple(r) for r in ngram_join.link_documents(docs, n, percent).collect()) == wanted
    assert ngram_join.link_documents(nothing, n, percent).count() == 0


def test_texts_without_a_match_are_not_sent(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("text").alias("text"))
    wanted = {7, 8, 2999, LAST_ID}
    maybe, others = parted(rows, id_key("doc_id"), spark.createDataFrame([(i,) for i in wanted], "id long"))
    ids = lambda df: [LAST_ID if r.doc_id is None else r.doc_id for r in df.collect()]
    assert wanted <= set(ids(maybe)) and len(ids(maybe)) < 50
    assert sorted(ids(maybe) + ids(others)) == [*range(1, 3000), LAST_ID]
    for part in (maybe, others):
        assert "hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()


def test_suffix_array_sorts_suffixes():
    draw = random.Random(0)
    for size in range(40):
        text = bytes(draw.choices(b"ab\x00\xff", k=size))
        assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def test_long_texts_are_sorted_in_few_steps():
    text = bytes(random.Random(1).choices(b"abcd", k=1_500_000))
    began = time.process_time()
    order = suffix_array(text)
    assert time.process_time() - began < 4
    assert all(text[a : a + 60] <= text[b : b + 60] for a, b in zip(order, order[1:], strict=False))
    # By their first bytes only: equal ones share a rank.
    order, rank = sorted_suffixes(np.frombuffer(b"abcabcabd", np.uint8), 2)
    assert rank.tolist() == [0, 1, 3, 0, 1, 3, 0, 2, 4] and sorted(order.tolist()) == list(range(9))


@pytest.mark.parametrize("common", [passages.COMMON, 1])
def test_repeated_bytes_go(docs, nothing, common):
    rows = [(LAST_ID if i is None else i, (t or "").encode()) for i, t in ROWS]
    first = {}
    for i, t in rows:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], i))
    wanted = []
    for i, t in rows:
        gone = {b for k in range(len(t) - 49) if first[t[k : k + 50]] < i for b in range(k, k + 50)}
        wanted.append((i, bytes(c for k, c in enumerate(t) if k not in gone), len(t)))
    found = [(r.id, bytes(r.kept), r.n_bytes) for r in passages.remove_repeats(docs, common).collect()]
    assert sorted(found) == sorted(wanted)
    assert passages.remove_repeats(nothing).count() == 0


def test_benchmark_items_are_found(spark, docs, nothing):
    item = PASSAGE.split()
    benchmark = spark.createDataFrame([(1, PASSAGE.upper()), (2, prose(30, 99)), (3, "one two"), (4, None), (5, " ".join([*item[:-1], "other"]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(4, 1), (5, 1), (4, 5), (5, 5)}
    assert benchmark_leaks.without_leaks(docs, benchmark).count() == len(ROWS) - 2
    assert benchmark_leaks.find_leaks(nothing, benchmark).count() == benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quality_counts(docs, nothing):
    text = " ".join(["a b c d e f g h"] * 3 + ["x#", "<y>"]) + "\nsame\nsame\n \n "
    rows = docs.limit(1).selectExpr("*").drop("text").crossJoin(docs.sparkSession.createDataFrame([(text,)], "text string"))
    r = quality.apply_rules(quality.with_stats(docs.unionByName(rows))).where("n_symbols > 0").first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (28, 37, 3, 1, 24)
    assert r.base_failed and not r.kept
    found = {x.doc_id: (x.n_words, x.kept) for x in quality.apply_rules(quality.with_stats(docs)).collect()}
    assert found[1] == (120, True) and found[6] == (0, False) and found[8] == (2, False)
    assert quality.apply_rules(quality.with_stats(nothing)).count() == 0


def test_thresholds_follow_the_source(spark):
    # Code has many symbols everywhere, news have none; one text of each kind stands in both sources.
    code = lambda seed: " ".join(w + ("|$" if k % 4 == 0 else "") for k, w in enumerate(prose(150, seed).split()))
    rows = [(k, code(k), "en", "code") for k in range(300)] + [(1000 + k, prose(150, k), "en", "news") for k in range(300)]
    rows += [(1, code(7000), "en", "news"), (2, prose(150, 7001), "en", "code"), (3, code(7002), None, None), (4, prose(150, 7003).upper(), "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdicts = quality.apply_rules(quality.with_stats(docs)).groupBy("source", "kept").count().collect()
    assert {(r["source"], r["kept"]): r["count"] for r in verdicts} == {("code", True): 301, ("news", True): 300, ("news", False): 2, (None, True): 1}


def test_repeated_lines_go(spark, nothing):
    shared = "\n".join(prose(6, k) for k in range(40))
    rows = [(1, shared), (2, "new line on top\n" + shared), (3, "only this\nand that"), (4, None), (5, ""), (3, "only this\nand that")]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == shared and found[3].text == "only this\nand that" and found[4].text is None and found[5].text == ""
    assert found[2].n_lines == 41 and found[2].n_removed_lines >= 25
    assert set(found[2].text.split("\n")) <= {"new line on top", *shared.split("\n")}
    assert line_chunks.remove_repeated_chunks(nothing).count() == 0


def test_short_repeated_passages_go(spark):
    # Passages of 1 to 5 lines, the shorter lines of three words, each between other neighbours in the later document.
    passages = {n: [prose(12 if n == 1 else 3 + 9 * (k % 2), 100 * n + k) for k in range(n)] for n in range(1, 6)}
    own = lambda doc, n: prose(9, 7000 + 10 * doc + n)
    rows = [(doc, "\n".join(line for n, lines in passages.items() for line in (own(doc, n), *lines))) for doc in (1, 2)]
    rows += [(3, f"\n{passages[1][0]}\n\n"), (4, "}\n}\nend"), (5, "}\n}\nend"), (None, "\n".join(passages[2])), (None, "a\n" + passages[1][0])]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 9, r.text, r.n_removed_lines) for r in line_chunks.remove_repeated_chunks(found).collect()))
    assert found == [(1, rows[0][1], 0), (2, "\n".join(own(2, n) for n in passages), 15), (3, "", 4), (4, "}\n}\nend", 0), (5, "}\n}\nend", 0), (9, "", 2), (9, "a", 1)]


def test_repeated_lines_match_all_runs(spark):
    rng = random.Random(3)
    lines = ["", "a", "b c", "d e f", "g h i j k", prose(9, 1), prose(20, 2)]
    texts = [[rng.choice(lines) for _ in range(rng.randint(1, 12))] for _ in range(60)]
    seen, expected = {}, {}
    full = [[line for line in text if line] for text in texts]
    runs = [(doc, i, j) for doc, text in enumerate(full) for i in range(len(text)) for j in range(i + 1, len(text) + 1) if len(words(" ".join(text[i:j]))) >= 8]
    for doc, i, j in runs:
        seen.setdefault(tuple(full[doc][i:j]), (doc, i))
    for doc, i, j in runs:
        if seen[tuple(full[doc][i:j])] != (doc, i):
            expected.setdefault(doc, set()).update(range(i, j))
    rows = [(doc, "\n".join(text)) for doc, text in enumerate(texts)]
    for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        left = [line for k, line in enumerate(full[r.doc_id]) if k not in expected.get(r.doc_id, ())]
        assert [line for line in r.text.split("\n") if line] == left


def test_archives_round_trip(spark, tmp_path):
    page = prose(200, 5)
    rows = [(k, f"http://a.example/{k}", (page if k % 3 == 0 else prose(50 + k, k)).encode()) for k in range(40)] + [(50, None, b""), (51, "x y\n", b"small"), (52, "", b"small"), (None, "u", page.encode())]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows)
    for k, _, payload in rows:
        again = payload == page.encode() and k != 0
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 0) if again else ("response", None))
        assert found[k].payload == (None if again else payload)
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        warc.write_archives(pages.coalesce(1), str(tmp_path / "c"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert warc.read_archives(spark, str(tmp_path / "c")).count() == len(rows)
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_licences(spark, nothing):
    rows = [(1, "x All  Rights-reserved. Licensed under CC BY-NC 4.0"), (2, "Released under the MIT License."), (3, "all rights are reserved"), (4, None), (5, "all rights"), (6, "reserved")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    r = found[1]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (11, 2, 1, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert found[2].labels == "mit" and found[2].base_labels == ""
    assert all((found[k].n_base, found[k].first_word, found[k].labels, found[k].score) == (0, None, "", 0) for k in (3, 4, 5, 6))
    assert licenses.scan_licenses(nothing).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the MIT License", "mit"),
    ("The MIT License (MIT)\n\nCopyright (c) 2020 A. Person", "mit"),
    ("Apache License 2.0", "apache-2"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", "apache-2"),
    ("Mozilla Public License 2.0", "mpl-2"),
    ("BSD 3-Clause License", "bsd"),
    ("you can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "gpl,gpl-2"),
    ("Students of MIT, the Apache helicopter, a Mozilla browser and BSD sockets need a license.", ""),
    ("The software foundation released version 2 of the terms for the public.", ""),
])
def test_usual_notices(spark, text, labels):
    docs = spark.createDataFrame([(1, text), (2, "One more. " + text + "\nAnd on.")], "doc_id long, text string")
    assert {r.labels for r in licenses.scan_licenses(docs).collect()} == {labels}


ARTICLE = "<article><h1>Tides</h1><p>Body text of the article.</p></article>"
LONG = "We and our partners store small files on your device to measure how often our pages are read."


@pytest.mark.parametrize(("page", "text"), [
    ("<html><head><title>x</title><body>" + ARTICLE, "Tides Body text of the article."),
    ("<svg/>" + ARTICLE, "Tides Body text of the article."),
    ("<object data=x>" + ARTICLE, "Tides Body text of the article."),
    ("<div class='layout has-sidebar'>" + ARTICLE + "</div>", "Tides Body text of the article."),
    ("<div class=sidebar>" + ARTICLE + "</div>", "Tides Body text of the article."),
    ("<article><p>One two.</p><section class='side-effects'><p>Three four.</p></section></article>", "One two. Three four."),
    ("<p>Short one.</p><p>Short two.</p><p>Three.</p>", "Short one. Short two. Three."),
    (f"<div class=cookie-notice>{LONG}</div><p>Short text here.</p><aside>{LONG}</aside>", "Short text here."),
    ("<section id=comments><article class=comment>I liked it.</article></section>" + ARTICLE, "Tides Body text of the article."),
    ("<div class=related><article>Another story</article></div>" + ARTICLE, "Tides Body text of the article."),
    ("<article><p>One <b>two.</p></article><footer>Our address</footer>", "One two."),
    ("<nav><a href=/>Home</a></nav>", ""),
])
def test_main_text_of_unlike_pages(page, text):
    assert page_text.main_text(page, page_text.train()) == text


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_main_text(spark):
    page = "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two<p><b>th</b>ree</p><div class=comments><p>I liked this very long article about things a lot.</p></div></article><div id='cookie-notice'>We use cookies on this site for many reasons.</div><script>x('<p>')</script><footer>end</footer>"
    found = page_text.extract_text(spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "a < b <", "x")], "page_id long, html string, text string"))
    found = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    assert found[1] == ("A & B One two three", 19)
    assert found[2] == found[3] == ("", 0) and 4 in found


def test_language_model(docs, nothing):
    from pyspark.sql import functions as F

    held = docs.withColumn("held_out", F.coalesce(F.col("doc_id") == 2, F.lit(False)))
    train = Counter(w for i, t in ROWS if i != 2 for w in [*words(lower(t)), "</s>"])
    total, vocabulary = sum(train.values()), len(train)
    wanted = sorted((-1 if i is None else i, len(w), sum(x in train for x in w), round(sum(math.log10((train[x] + 1) / (total + vocabulary + 1)) for x in w), 6)) for i, t in ROWS for w in [[*words(lower(t)), "</s>"]])
    found = language_model.score_texts(held).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == wanted
    assert {r.train_tokens for r in found} == {total}
    # A text close to the training texts gains from its context.
    assert all(r.score > r.base_score for r in found if r.doc_id == 2)
    assert language_model.score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_language_model_uses_all_histories(spark):
    train = ["the cat sat on the mat", "a cat sat by a dog", "rare words stand here once", "the dog sat on a mat", ""]
    held = ["rare words stand here", "the cat sat on a dog", "unknown cat sat", "", " ".join(["the cat sat on a dog by the mat"] * 40)]
    tokens = lambda text: ["<s>", *text.split(), "</s>"]
    counts = Counter(tuple(t[i : i + n]) for t in map(tokens, train) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    known = {g: n for g, n in counts.items() if len(g) == 1 and g != ("<s>",)}

    def chance(history, word):
        if not history:
            return (known.get((word,), 0) + 1) / (sum(known.values()) + len(known) + 1)
        low = chance(history[1:], word)
        if not counts[history]:
            return low
        fails = language_model.FAIL_SHARE * counts[history] ** -language_model.FAIL_DECAY
        return (1 - fails) * counts[(*history, word)] / counts[history] + fails * low

    wanted = [sum(math.log10(chance(tuple(t[max(0, i - 2) : i]), t[i])) for i in range(1, len(t))) for t in map(tokens, train + held)]
    rows = [(i, t, i >= len(train)) for i, t in enumerate(train + held)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)).collect()
    assert [r.score for r in sorted(found, key=lambda r: r.doc_id)] == pytest.approx(wanted)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with tokenizer models")
def test_subwords(docs, nothing):
    found = subwords.encode_documents(docs).collect()
    assert len(found) == len(ROWS) and all(r.decoded for r in found)
    for r in found:
        samples = [tuple(s.token_ids) for s in r.samples]
        assert len(set(samples)) == len(samples) and all(s.log_inclusion <= 0 for s in r.samples)
    assert found == subwords.encode_documents(docs).collect()
    assert subwords.encode_documents(nothing).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with tokenizer models")
def test_samples_follow_their_probabilities():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    lattice, ids = subwords.Lattice(model), np.array(model.encode("hello nation"), np.int32)
    first, weight, chance, n = Counter(), Counter(), {}, 3000
    for seed in range(n):
        drawn = lattice.sample(ids, 3, np.random.default_rng(seed))
        first[tuple(drawn[0][0])] += 1
        for s, log, log_inclusion in drawn:
            chance[tuple(s)] = math.exp(log)
            weight[tuple(s)] += math.exp(log - log_inclusion) / n
    for s in sorted(chance, key=chance.get)[-3:]:
        assert abs(first[s] / n - chance[s]) < 0.04
        assert abs(weight[s] - chance[s]) < 0.04  # inverse inclusion weights give the share back


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with tokenizer models")
def test_all_segmentations_can_be_drawn():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    number = {model.id_to_piece(i): i for i in range(model.piece_size()) if not model.is_byte(i)}

    def ways(text):
        return [(number[text[:n]], *rest) for n in range(1, len(text) + 1) if text[:n] in number for rest in ways(text[n:])] if text else [()]

    for text in ("nation at", "international"):
        wanted = set(ways("\u2581" + text.replace(" ", "\u2581")))
        drawn = subwords.Lattice(model).sample(np.array(model.encode(text), np.int32), len(wanted) + 1, np.random.default_rng(1))
        assert {tuple(s.tolist()) for s, _, _ in drawn} == wanted and len(drawn) == len(wanted)
        assert sum(math.exp(log) for _, log, _ in drawn) == pytest.approx(1)


def test_texts_can_be_packed_smaller(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(3000)]
    rows = [(i, " ".join(words[int(draw.paretovariate(0.7)) % 3000] for _ in range(300))) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    size = lambda **how: sum(len(r.docs) for r in packed(docs, **how).collect())
    assert size(level=passages.PRESSED) < 0.95 * size()
