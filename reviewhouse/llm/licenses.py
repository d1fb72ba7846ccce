"""Licence scan with a positional index of rare licence words.

The words of the licence notices below are indexed with the places where they
stand. Of a file, only words that few notices share (those of high inverse
document frequency) are looked up; a notice is a candidate where several of its
words stand at the right distance from each other, or one that no other licence has,
and it counts once its key phrase is found word for word at that place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm.frames import read_table, without
from reviewhouse.llm.words import PUNCTUATION, Words, pieces, words_of

# Phrases that are reported wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices and headings as they stand in files: label, key phrase, text.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "mit license", "licensed under the mit license"),
    ("mit", "the mit license mit", "the mit license mit copyright"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "apache license version 2 0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "apache license version 2 0", "apache license version 2 0 january 2004"),
    ("apache-2", "apache license 2 0", "apache license 2 0"),
    ("apache-2", "apache 2 0 license", "licensed under the apache 2 0 license"),
    ("gpl-2", "general public license version 2", "under the terms of the gnu general public license version 2 as published by the free software foundation"),
    ("gpl-2", "either version 2 of the license", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-3", "general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "either version 3 of the license", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("mpl-2", "mozilla public license 2 0", "mozilla public license 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "bsd 3 clause", "bsd 3 clause license"),
    ("bsd", "3 clause bsd license", "licensed under the 3 clause bsd license"),
    ("bsd", "bsd 2 clause", "bsd 2 clause license"),
    ("bsd", "2 clause bsd license", "licensed under the 2 clause bsd license"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "isc license", "licensed under the isc license"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0", "cc0 1 0 universal"),
]

RARE_SHARE = 0.25  # a word is looked up when at most this share of the notices has it
LEAST_MATCHES = 2  # rare words of a notice that must stand at the right distance, unless one belongs to a single licence

RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
RESULT_NAMES = [x.split()[0] for x in RESULT.split(", ")]


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), PUNCTUATION).hashes


class NoticeIndex:
    """Places of rare words in the notices, sorted by word."""

    def __init__(self, notices: list[tuple[str, str, str]] = NOTICES) -> None:
        self.labels = [label for label, _, _ in notices]
        self.texts = [_hashes(text) for _, _, text in notices]
        self.keys = [_hashes(key) for _, key, _ in notices]
        words, having = np.unique(np.concatenate([np.unique(t) for t in self.texts]), return_counts=True)
        rare = words[having <= max(1, RARE_SHARE * len(notices))]
        postings = sorted((int(w), k, i) for k, t in enumerate(self.texts) for i, w in enumerate(t) if w in rare)
        self.words = np.array([p[0] for p in postings], np.uint64)
        self.notice = np.array([p[1] for p in postings], np.int64)
        self.place = np.array([p[2] for p in postings], np.int64)
        # A notice of few rare words needs them all. A word of one licence alone counts for as many.
        self.needed = np.minimum(LEAST_MATCHES, np.bincount(self.notice, minlength=len(notices)))
        licences: dict[int, set[str]] = {}
        for word, k, _ in postings:
            licences.setdefault(word, set()).add(self.labels[k])
        self.weight = np.array([LEAST_MATCHES if len(licences[p[0]]) == 1 else 1 for p in postings], np.int64)

    def matches(self, words: Words) -> list[tuple[int, int, float]]:
        """(text, notice, share of the notice's words found in place) for every notice found."""
        low, high = np.searchsorted(self.words, words.hashes, "left"), np.searchsorted(self.words, words.hashes, "right")
        at = np.flatnonzero(high > low)
        times = (high - low)[at]
        posting = np.repeat(low[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        begin = np.repeat(at, times) - self.place[posting]  # where the notice would begin
        text = np.searchsorted(words.first, np.repeat(at, times), "right") - 1
        places, place = np.unique(np.stack([text, self.notice[posting], begin]), axis=1, return_inverse=True)
        votes = np.bincount(place.ravel(), self.weight[posting], places.shape[1])
        found = []
        for (text, notice, begin), n in zip(places.T.tolist(), votes.tolist(), strict=True):
            if n < self.needed[notice]:
                continue
            start, end = max(begin, words.first[text]), min(begin + len(self.texts[notice]), words.first[text + 1])
            here = words.hashes[start:end]
            if len(starts_of(here, self.keys[notice])):
                wanted = self.texts[notice][start - begin : end - begin]
                found.append((text, notice, float((here == wanted).sum()) / len(self.texts[notice])))
        return found


def starts_of(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand in a row."""
    n = len(words) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hit = words[:n] == phrase[0]
    for i in range(1, len(phrase)):
        hit &= words[i : n + i] == phrase[i]
    return np.flatnonzero(hit)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Replace each document's ``text`` by the licences that it names.

    Words are runs of ASCII letters, digits and non-ASCII characters, small and capital ASCII letters being
    the same. ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of them (counted in words from 0), ``base_labels`` their labels; ``labels`` adds those of the notices found.
    ``score`` is 1 with a fixed phrase, else the best share of a notice's words in place, else 0. A null or
    empty text has no words and no labels. Input columns with the names of results are replaced.
    """
    docs = without(docs, *RESULT_NAMES)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex()
        phrases = [(_hashes(p), label) for p, label in PHRASES.items()]
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"), PUNCTUATION)
            base: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in phrases:
                for start in starts_of(words.hashes, phrase).tolist():
                    text = int(np.searchsorted(words.first, start, "right")) - 1
                    if start + len(phrase) <= words.first[text + 1]:
                        base.setdefault(text, []).append((start - int(words.first[text]), label))
            notices: dict[int, list[tuple[str, float]]] = {}
            for text, notice, share in index.matches(words):
                notices.setdefault(text, []).append((index.labels[notice], share))
            rows = []
            for i, n in enumerate(words.counts().tolist()):
                places, found = base.get(i, []), notices.get(i, [])
                starts, own = [p for p, _ in places], {label for _, label in places}
                joined = lambda labels: ",".join(sorted(labels))
                rows.append((n, len(places), min(starts, default=None), max(starts, default=None), joined(own), joined(own | {label for label, _ in found}), 1.0 if own else max((s for _, s in found), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            more = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            kept = batch.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, *more], [*kept.schema.names, *RESULT_NAMES])

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema)
    return docs.mapInArrow(scanned, f"{own}, {RESULT}" if own else RESULT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
